"""Normalize diaries and revisions to a common narrow schema of per-respondent timeline entries.

A respondent's current entry is the greatest by `PRECEDENCE_COLUMNS`. These are null for the original diary, so any
revision supersedes it. Entries that are not `counted` (withdrawn or outside the labor force) are retained as
tombstones, so a late-arriving older revision cannot restore the respondent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.activities import CLASSES
from daytally.functions.respondents import GROUP, group_labels, in_labor_force
from daytally.operators.summary import (
    HOURS_SCHEMA,
    LABELS_SCHEMA,
    class_hours,
    summarize_respondents,
)

PRECEDENCE_COLUMNS = ("revised_at", "revision_id")
VALUE_COLUMNS = (*GROUP, *CLASSES)
ENTRY_COLUMNS = (*PRECEDENCE_COLUMNS, "counted", *VALUE_COLUMNS)
ENTRY_SCHEMA = f"tucaseid bigint, revised_at timestamp_ntz, revision_id bigint, counted boolean, {LABELS_SCHEMA}, {HOURS_SCHEMA}"


def build_original_entries(diaries: DataFrame) -> DataFrame:
    """Build an entry for each labor-force respondent. Other diaries supersede nothing, so they need no tombstone."""
    return summarize_respondents(diaries).select(
        "tucaseid",
        F.lit(None).cast("timestamp_ntz").alias("revised_at"),
        F.lit(None).cast("bigint").alias("revision_id"),
        F.lit(True).alias("counted"),
        *VALUE_COLUMNS,
    )


def build_revision_entries(revisions: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Build an entry for each revision row, with `keep_cols` appended."""
    is_counted = F.coalesce(~F.col("withdrawn") & in_labor_force(), F.lit(False)).alias(
        "counted"
    )
    return revisions.select(
        "tucaseid",
        *PRECEDENCE_COLUMNS,
        is_counted,
        *group_labels(),
        *class_hours(revisions),
        *keep_cols,
    )


def entry_struct() -> Column:
    """Pack the entry columns into a struct that sorts by precedence."""
    return F.struct(*ENTRY_COLUMNS)


def compute_signed_deltas(pairs: DataFrame, *keep_cols: str) -> DataFrame:
    """Compute retractions and additions to the totals where the `new` entry supersedes `old`, which may be null.

    Returns `keep_cols`, a `sign` of -1 or 1, and the value columns.
    """
    updates = pairs.where(F.col("old").isNull() | (F.col("new") > F.col("old")))
    signs = {"old": -1, "new": 1}
    signed_entries = [
        F.struct(F.lit(sign).alias("sign"), F.col(name).alias("entry"))
        for name, sign in signs.items()
    ]
    deltas = updates.select(*keep_cols, F.inline(F.array(*signed_entries))).where(
        F.col("entry.counted")
    )
    return deltas.select(
        *keep_cols,
        "sign",
        *[F.col("entry")[name].alias(name) for name in VALUE_COLUMNS],
    )
