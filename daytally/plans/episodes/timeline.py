"""Sequence analysis of each respondent's episodes: gaps, overlaps, activity transitions and work spells."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import is_activity_code, is_in_class
from daytally.functions.clock import has_plausible_duration, to_epoch_minutes
from daytally.functions.means import share_within
from daytally.operators.ordered import OrderedGroups
from daytally.operators.skew import HotKeys
from daytally.sources.tables import read_table


def order_episodes_by_time(
    episodes: DataFrame, *extra_cols: Column | str
) -> OrderedGroups:
    """Deduplicate each respondent's episodes and order them by start time, then ID. Null start times are dropped."""
    with_start = episodes.where(F.col("started_at").isNotNull()).select(
        "tucaseid", "episode_id", "started_at", *extra_cols
    )
    return OrderedGroups.of_distinct(
        with_start, HotKeys.find(with_start, ["tucaseid"]), ["started_at", "episode_id"]
    )


def _start_minute() -> Column:
    return to_epoch_minutes(F.col("started_at"))


def _end_minute() -> Column:
    return _start_minute() + F.col("duration_min")


def _with_covered_until(episodes: DataFrame) -> OrderedGroups:
    """Order episodes of plausible duration and add `covered_until`, the latest end of the respondent's prior episodes."""
    return order_episodes_by_time(
        episodes.where(has_plausible_duration()), "duration_min"
    ).max_before("covered_until", _end_minute())


def find_gaps_and_overlaps(episodes: DataFrame) -> DataFrame:
    """Return episodes that don't start at the latest end of prior episodes, with the gap or overlap in minutes."""
    covered_until = F.col("covered_until")
    is_gap = _start_minute() > covered_until
    minutes = F.when(is_gap, _start_minute() - covered_until).otherwise(
        F.least(_end_minute(), covered_until) - _start_minute()
    )
    misaligned = _with_covered_until(episodes).rows.where(
        _start_minute() != covered_until
    )
    fault_type = F.when(is_gap, "gap").otherwise("overlap")
    return misaligned.select(
        "episode_id",
        "tucaseid",
        fault_type.alias("fault"),
        minutes.alias("fault_minutes"),
    )


def merge_into_spells(episodes: DataFrame) -> DataFrame:
    """Merge each respondent's adjacent or overlapping episodes into numbered spells. Any gap ends a spell."""
    is_new_spell = F.coalesce(
        _start_minute() > F.col("covered_until"), F.lit(True)
    ).cast("int")
    sessionized = (
        _with_covered_until(episodes).sum_before("earlier_spells", is_new_spell).rows
    )
    spell_no = (F.col("earlier_spells") + is_new_spell).cast("int").alias("spell_no")
    return sessionized.groupBy("tucaseid", spell_no).agg(
        F.min("started_at").alias("spell_start"),
        (F.max(_end_minute()) - F.min(_start_minute())).alias("spell_minutes"),
        F.count("*").alias("episode_count"),
    )


def count_transitions(episodes: DataFrame) -> DataFrame:
    """Count transitions and respondents per pair of consecutive activity codes. An invalid code breaks the sequence."""
    code = F.when(
        is_activity_code(F.col("activity_code")), F.col("activity_code")
    ).alias("to_code")
    transitions = (
        order_episodes_by_time(episodes, code)
        .previous("from_code", F.col("to_code"))
        .rows
    )
    pair_counts = (
        transitions.dropna(subset=["from_code", "to_code"])
        .groupBy("tucaseid", "from_code", "to_code")
        .count()
        .groupBy("from_code", "to_code")
        .agg(F.sum("count").alias("transitions"), F.count("*").alias("respondents"))
    )
    return pair_counts.withColumn("share", share_within("transitions", "from_code"))


def episode_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and overlaps between each respondent's episodes."""
    return find_gaps_and_overlaps(read_table(spark, data_dir, "episodes"))


def work_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each respondent's work and commuting episodes into continuous spells."""
    episodes = read_table(spark, data_dir, "episodes")
    return merge_into_spells(
        episodes.where(is_in_class(F.col("activity_code"), "work"))
    )


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transition frequencies between consecutive activities."""
    return count_transitions(read_table(spark, data_dir, "episodes"))
