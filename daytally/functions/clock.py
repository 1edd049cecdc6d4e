"""Local time arithmetic in whole minutes, independent of the session time zone and daylight saving time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
# A diary day runs from 04:00 to 04:00.
DAY_START_MINUTE = 4 * 60

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_epoch_minutes(timestamp: Column) -> Column:
    """Convert a local timestamp to minutes since 1970-01-01 00:00."""
    return (timestamp - F.expr(_EPOCH)).cast("interval minute").cast("bigint")


def minute_of_diary_day(timestamp: Column) -> Column:
    """Return the minutes elapsed since the diary day started at 04:00."""
    return F.pmod(
        to_epoch_minutes(timestamp) - DAY_START_MINUTE, F.lit(MINUTES_PER_DAY)
    )


def has_plausible_duration() -> Column:
    """Check whether an episode's duration is between one minute and one day, inclusive."""
    return F.col("duration_min").between(1, MINUTES_PER_DAY)


def overlapping_slots(start: Column, end: Column, slot_minutes: int) -> Column:
    """Return the indices of the time slots that overlap the half-open interval [`start`, `end`)."""
    return F.sequence(F.floor(start / slot_minutes), F.floor((end - 1) / slot_minutes))


def minutes_in_slot(
    start: Column, end: Column, slot: Column, slot_minutes: int
) -> Column:
    """Return the overlap in minutes between [`start`, `end`) and a slot. Assumes that they overlap."""
    return F.least(end, (slot + 1) * slot_minutes) - F.greatest(
        start, slot * slot_minutes
    )
