"""Clean reported episodes into one non-overlapping timeline per respondent that covers the full diary day.

Overlaps resolve to the episode with the latest start, with ties broken by highest ID, so an interrupted episode
resumes. Short gaps are forward-filled from the previous episode. Longer gaps and leading gaps stay unassigned.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.clock import (
    MINUTES_PER_DAY,
    has_plausible_duration,
    minute_of_diary_day,
)
from daytally.notices import notify
from daytally.operators.skew import HotKeys, lookup_join
from daytally.sources.scratch import new_scratch_path
from daytally.sources.sinks import ValidationResult, write_and_count, write_and_read
from daytally.sources.tables import read_table

MAX_CLOSED_GAP_MINUTES = 15


def edit_timelines(episodes: DataFrame) -> DataFrame:
    """Return numbered timeline segments for the diary day in which each respondent's first valid episode starts."""
    window = Window.partitionBy("tucaseid").orderBy("begin")
    begin = F.col("begin")
    end = F.col("end")
    owner = F.col("owner")
    next_begin = F.lead(begin, default=MINUTES_PER_DAY).over(window)

    def build_gap_marker(minute: Column, flag_col: str) -> Column:
        return F.when(
            F.col(flag_col),
            F.struct(minute.alias("begin"), F.when(F.lit(False), owner).alias("owner")),
        )

    # A segment extends to the start of the next, so omitting the marker for a short gap forward-fills it.
    gap_flags = {
        "opens_late": F.lag(begin).over(window).isNull() & (begin > 0),
        "before_long_gap": next_begin - end > MAX_CLOSED_GAP_MINUTES,
    }
    markers = F.array(
        build_gap_marker(F.lit(0), "opens_late"),
        F.struct(begin, owner),
        build_gap_marker(end, "before_long_gap"),
    )
    boundaries = (
        _split_into_intervals(episodes)
        .withColumns(gap_flags)
        .select("tucaseid", "day", F.inline(F.array_compact(markers)))
    )
    is_new_segment = (begin == 0) | ~owner.eqNullSafe(F.lag(owner).over(window))
    return (
        boundaries.withColumn("changes", is_new_segment)
        .where("changes")
        .select(
            "tucaseid",
            F.row_number().over(window).alias("segment_no"),
            (F.col("day") + F.make_dt_interval(mins=begin)).alias("segment_start"),
            (next_begin - begin).alias("segment_minutes"),
            "owner.episode_id",
            "owner.activity_code",
        )
    )


def _split_into_intervals(episodes: DataFrame) -> DataFrame:
    """Split the day at episode boundaries and set each covered interval's `owner` to its highest-priority episode.

    A respondent has at most 1440 intervals regardless of episode count, and candidate episodes are partially
    aggregated before the shuffle.
    """
    hot_keys = HotKeys.find(episodes, ["tucaseid"])
    start = minute_of_diary_day(F.col("started_at")).cast("int")
    spans = episodes.where(F.isnotnull("started_at") & has_plausible_duration()).select(
        "tucaseid",
        (F.col("started_at") - F.make_dt_interval(mins=start)).alias("day"),
        F.struct(start.alias("start"), "episode_id", "activity_code").alias("claim"),
        F.least(start + F.col("duration_min"), F.lit(MINUTES_PER_DAY)).alias("stop"),
    )
    spans = hot_keys.distinct(spans)
    boundaries = F.sort_array(
        F.array_union(F.collect_set("claim.start"), F.collect_set("stop"))
    )
    respondent_days = spans.groupBy("tucaseid").agg(
        F.min("day").alias("first_day"), boundaries.alias("cuts")
    )

    start_pos, stop_pos = (
        F.array_position("cuts", F.col(name)).cast("int")
        for name in ("claim.start", "stop")
    )
    begins, ends = (
        F.slice("cuts", start_pos + offset, stop_pos - start_pos) for offset in (0, 1)
    )
    intervals = F.inline(F.arrays_zip(begins.alias("begin"), ends.alias("end")))
    candidates = hot_keys.join(
        spans, respondent_days, also=F.col("day") <= F.col("first_day")
    )
    candidates = candidates.select("tucaseid", "day", "claim", intervals)
    return candidates.groupBy("tucaseid", "begin", "end", "day").agg(
        F.max("claim").alias("owner")
    )


def write_timelines(episodes: DataFrame, path: str) -> ValidationResult:
    """Write the timelines to `<path>/timelines` and quarantine the unused episodes in `<path>/set_aside`."""
    timelines = write_and_read(edit_timelines(episodes), f"{path}/timelines")
    reason = F.when(F.isnull("started_at"), "no_start").when(
        has_plausible_duration(), "no_minute_kept"
    )
    unused_ids = (
        episodes.select("episode_id")
        .distinct()
        .join(timelines, "episode_id", "left_anti")
    )
    rejected = lookup_join(episodes, unused_ids, ["episode_id"], "left_semi").distinct()
    rejected = rejected.withColumn("reason", reason.otherwise("bad_duration"))
    result = ValidationResult(
        timelines, *write_and_count(rejected, f"{path}/set_aside")
    )
    notify(
        "%d episodes are in no timeline and were set aside in %s",
        result.rejected_count,
        path,
    )
    return result


def edited_day_timelines(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build one 24-hour timeline per respondent, resolving overlaps and filling short gaps."""
    return write_timelines(
        read_table(spark, data_dir, "episodes"),
        store or new_scratch_path(spark, "timelines"),
    ).accepted
