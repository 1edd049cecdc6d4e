"""Build the wide minutes table from episodes, or reconcile an existing table against them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.activities import CLASSES, activity_columns, class_of_name
from daytally.functions.clock import has_plausible_duration
from daytally.functions.wide import is_one_of
from daytally.notices import notify
from daytally.operators.cells import (
    build_column_lookup,
    column_name_at,
    unpivot_nonzero_cells,
    to_wide_days,
)
from daytally.operators.skew import HotKeys
from daytally.sources.scratch import new_scratch_path
from daytally.sources.sinks import ValidationResult, write_and_count, write_and_read
from daytally.sources.tables import diary_columns, read_table

COUNT_COLUMNS = ("placed_episodes", "unplaced_episodes", "used_columns")
# Approximate number of nonzero cells per diary. Used only for task sizing.
CELLS_PER_DAY = 15


def is_placed(codes: Sequence[str]) -> Column:
    """Check whether an episode has a plausible duration and a code that exactly matches an activity column."""
    return F.coalesce(
        has_plausible_duration() & is_one_of("activity_code", codes), F.lit(False)
    )


def _with_code_position(episodes: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Look up the `position` of each episode's activity code in `codes`; null for unmatched codes."""
    code_lookup = F.broadcast(
        build_column_lookup(episodes.sparkSession, codes, "activity_code")
    )
    return episodes.join(code_lookup, "activity_code", "left").select(
        "tucaseid", "episode_id", "position", "duration_min"
    )


def to_wide_table(episodes: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Pivot episodes to one row per respondent, with `COUNT_COLUMNS`, class hours and valid minutes for each of `codes`.

    Only populated cells are aggregated. The remaining cells are zero-filled per row afterwards.
    """
    position = F.when(has_plausible_duration(), F.col("position")).alias("position")
    cells = (
        HotKeys.find(episodes, ["tucaseid"])
        .distinct(_with_code_position(episodes, codes))
        .groupBy("tucaseid", position)
        .agg(F.count("*").alias("episodes"), F.sum("duration_min").alias("value"))
    )
    has_position = F.col("position").isNotNull()
    activity_class = column_name_at(list(map(class_of_name, codes)), F.col("position"))
    days = cells.groupBy("tucaseid").agg(
        F.sum(F.when(has_position, F.col("episodes")).otherwise(0)).alias(
            "placed_episodes"
        ),
        F.sum(F.when(has_position, 0).otherwise(F.col("episodes"))).alias(
            "unplaced_episodes"
        ),
        F.count("position").cast("int").alias("used_columns"),
        *[
            (
                F.sum(F.when(activity_class == label, F.col("value")).otherwise(0)) / 60
            ).alias(label)
            for label in CLASSES
        ],
        F.sort_array(
            F.collect_list(F.when(has_position, F.struct("position", "value")))
        ).alias("cells"),
    )
    return to_wide_days(days, codes)


def write_wide_table(
    episodes: DataFrame, codes: Sequence[str], path: str
) -> ValidationResult:
    """Write the wide table to `<path>/diaries` and quarantine rejected episodes in `<path>/unplaced`."""
    wide = write_and_read(to_wide_table(episodes, codes), f"{path}/diaries")
    result = ValidationResult(
        wide,
        *write_and_count(
            episodes.where(~is_placed(codes)).distinct(), f"{path}/unplaced"
        ),
    )
    notify(
        "%d episodes could not be placed and were set aside in %s",
        result.rejected_count,
        path,
    )
    return result


def reconcile(diaries: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return diary cells that differ from their episode totals, for respondents in both tables. Nulls always differ.

    Zero cells with no episodes match implicitly and are skipped. The rest are compared with their episodes in a single
    shuffle by respondent, which also identifies the respondents present in both tables.
    """
    codes = activity_columns(diaries.columns)
    # Add a marker row with a null position for each diary, so that all-zero diaries are still represented.
    diary_rows = unpivot_nonzero_cells(diaries, codes, "tucaseid").unionByName(
        diaries.select("tucaseid"), allowMissingColumns=True
    )
    episode_rows = _with_code_position(episodes, codes).withColumn("told", F.lit(True))
    combined = diary_rows.withColumn("stated", F.lit(True)).unionByName(
        episode_rows, allowMissingColumns=True
    )
    ids = episodes.select("tucaseid").union(
        diaries.select(F.explode(F.array_repeat("tucaseid", CELLS_PER_DAY)))
    )
    cells = (
        HotKeys.find(ids, ["tucaseid"])
        .distinct(combined.where(F.isnotnull("tucaseid")))
        .groupBy("tucaseid", "position")
        .agg(
            F.when(F.max("stated"), F.max("value")).otherwise(0).alias("diary_minutes"),
            F.coalesce(F.sum("duration_min"), F.lit(0)).alias("episode_minutes"),
            *[
                F.max(source_flag).alias(source_flag)
                for source_flag in ("stated", "told")
            ],
        )
    )
    respondent_window = Window.partitionBy("tucaseid")
    cells = cells.withColumn(
        "in_both",
        F.max("stated").over(respondent_window) & F.max("told").over(respondent_window),
    )
    comparable = cells.where(F.col("in_both") & F.isnotnull("position"))
    mismatches = comparable.where(
        ~F.col("diary_minutes").eqNullSafe(F.col("episode_minutes"))
    )
    code = column_name_at(codes, F.col("position")).alias("activity_code")
    return mismatches.select("tucaseid", code, "diary_minutes", "episode_minutes")


def episodes_to_diaries(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the wide minutes table from the episodes, and summarize what was written."""
    codes = activity_columns(diary_columns(spark, data_dir))
    episodes = read_table(spark, data_dir, "episodes")
    wide = write_wide_table(
        episodes, codes, store or new_scratch_path(spark, "wide-table")
    ).accepted
    return wide.select("tucaseid", *COUNT_COLUMNS, *CLASSES)


def episode_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cells of the wide table that don't match their episode totals."""
    return reconcile(
        read_table(spark, data_dir, "diaries"), read_table(spark, data_dir, "episodes")
    )
