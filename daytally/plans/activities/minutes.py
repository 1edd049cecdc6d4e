"""Participation and duration statistics by activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.activities import (
    activity_columns,
    classify_code,
    class_of_name,
    explode_code_tiers,
)
from daytally.functions.means import share_within
from daytally.functions.respondents import (
    GROUP,
    group_labels,
    in_labor_force,
    sex_label,
)
from daytally.operators.cells import (
    explode_cells,
    build_column_lookup,
    column_name_at,
    unpivot_nonzero_cells,
    positive_cells,
    respondent_count,
    to_sparse_days,
)
from daytally.operators.column_stats import compute_column_stats
from daytally.operators.summary import select_labor_force
from daytally.sources.tables import read_table

TOP_ACTIVITIES = 10


def to_long_form(diaries: DataFrame) -> DataFrame:
    """Unpivot to one classified row per diary row and activity. Drop zeros, but keep null and negative values."""
    codes = activity_columns(diaries.columns)
    position = F.col("position")
    return unpivot_nonzero_cells(diaries, codes, "tucaseid").select(
        "tucaseid",
        column_name_at(codes, position).alias("activity_code"),
        column_name_at([class_of_name(code) for code in codes], position).alias(
            "activity_class"
        ),
        F.col("value").alias("activity_minutes"),
    )


def minutes_per_class(diaries: DataFrame) -> DataFrame:
    """Compute column counts, null counts, minutes and share of total minutes per class, including unclassified."""
    codes = activity_columns(diaries.columns)
    per_column = (
        unpivot_nonzero_cells(diaries, codes)
        .groupBy("position")
        .agg(
            F.max("value").alias("most"),
            F.count_if(F.isnull("value")).alias("nulls"),
            F.sum("value").alias("minutes"),
        )
    )
    per_class = (
        build_column_lookup(diaries.sparkSession, codes, "code")
        .join(per_column, "position", "left")
        .fillna(0)
        .groupBy(classify_code(F.col("code")).alias("activity_class"))
        .agg(
            F.count("*").cast("int").alias("column_count"),
            F.count_if(F.col("most") > 0).cast("int").alias("used_columns"),
            F.sum("nulls").alias("null_cells"),
            F.sum("minutes").alias("total_minutes"),
        )
    )
    # There are only four classes, so it is safe to collect them into one row with the grand total.
    collected = per_class.agg(
        F.collect_list(F.struct("*")).alias("classes"),
        F.sum("total_minutes").alias("everything"),
    )
    with_grand_total = collected.select(F.inline("classes"), "everything")
    return with_grand_total.withColumn(
        "share", F.try_divide("total_minutes", "everything")
    ).drop("everything")


def compute_participation(diaries: DataFrame, code_book: DataFrame) -> DataFrame:
    """Compute participants and mean minutes per category, group and full code. Null and negative values count as 0."""
    codes = activity_columns(diaries.columns)
    totals = _totals_per_prefix(diaries, codes)
    prefixes = (
        build_column_lookup(diaries.sparkSession, codes, "code")
        .select(explode_code_tiers(F.col("code")))
        .distinct()
    )
    participation = (
        prefixes.join(totals, "code_prefix", "left")
        .fillna(0)
        .withColumnRenamed("code_prefix", "activity_code")
    )
    return _with_labels(participation, code_book).select(
        "activity_code",
        "tier",
        "activity_label",
        "participants",
        F.try_divide("minutes", respondent_count(diaries)).alias("mean_minutes"),
        F.try_divide("minutes", "participants").alias("participant_minutes"),
    )


def _totals_per_prefix(diaries: DataFrame, codes: list[str]) -> DataFrame:
    """Aggregate participants and minutes by code prefix.

    Each day's codes are sorted, so a respondent is counted once per prefix: when the previous code lacks that prefix.
    """
    days = to_sparse_days(diaries, codes).select(positive_cells().alias("done"))
    previous_position = F.get("done", F.col("place") - 1)["position"].alias("before")
    pair_totals = (
        days.select("done", F.posexplode_outer("done").alias("place", "cell"))
        .groupBy(F.col("cell.position").alias("position"), previous_position)
        .agg(F.count("*").alias("days"), F.sum("cell.value").alias("minutes"))
    )
    is_counted = column_name_at(codes, F.col("before")).startswith(F.col("code_prefix"))
    new_participants = F.when(is_counted, 0).otherwise(F.col("days"))
    return (
        pair_totals.select(
            "*", explode_code_tiers(column_name_at(codes, F.col("position")))
        )
        .groupBy("code_prefix")
        .agg(
            F.sum(new_participants).alias("participants"),
            F.sum("minutes").alias("minutes"),
        )
    )


def top_activities(
    diaries: DataFrame, code_book: DataFrame, top_n: int = TOP_ACTIVITIES
) -> DataFrame:
    """Return each group's `top_n` activities by total minutes, breaking ties by the lower code."""
    codes = activity_columns(diaries.columns)
    performed = unpivot_nonzero_cells(
        diaries.where(in_labor_force()), codes, *group_labels()
    ).where(F.col("value") > 0)
    totals = performed.groupBy(*GROUP, "position").agg(
        F.sum("value").alias("total_minutes")
    )
    rank_window = Window.partitionBy(*GROUP).orderBy(
        F.desc("total_minutes"), "position"
    )
    ranked = totals.select(
        *GROUP,
        F.row_number().over(rank_window).alias("rank_no"),
        column_name_at(codes, F.col("position")).alias("activity_code"),
        "total_minutes",
        share_within("total_minutes", *GROUP).alias("share"),
    )
    return _with_labels(ranked.where(F.col("rank_no") <= top_n), code_book).select(
        *GROUP, "rank_no", "activity_code", "activity_label", "total_minutes", "share"
    )


def compute_sex_gaps(diaries: DataFrame) -> DataFrame:
    """Compute mean minutes by sex for each activity, with Welch's t-statistic for the difference."""
    codes = activity_columns(diaries.columns)
    days = to_sparse_days(diaries.where(in_labor_force()), codes, sex_label())
    stats = compute_column_stats(
        explode_cells(days, "sex"),
        select_labor_force(diaries, sex_label()),
        codes,
        by=["sex"],
    )
    pivot_exprs = [
        F.max(F.when(F.col("sex") == sex, F.col(statistic))).alias(f"{sex}_{name}")
        for statistic, name in (
            ("known_count", "count"),
            ("mean_value", "minutes"),
            ("variance", "variance"),
        )
        for sex in ("male", "female")
    ]
    all_codes = build_column_lookup(diaries.sparkSession, codes, "column_name")
    pivoted = (
        stats.unionByName(all_codes, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*pivot_exprs)
    )
    std_error = F.sqrt(
        F.try_divide("male_variance", "male_count")
        + F.try_divide("female_variance", "female_count")
    )
    return pivoted.fillna(0, ["male_count", "female_count"]).select(
        F.col("column_name").alias("activity_code"),
        "male_count",
        "female_count",
        "male_minutes",
        "female_minutes",
        F.try_divide(F.col("male_minutes") - F.col("female_minutes"), std_error).alias(
            "t_value"
        ),
    )


def _with_labels(df: DataFrame, code_book: DataFrame) -> DataFrame:
    return df.join(
        code_book.select("activity_code", "activity_label"), "activity_code", "left"
    )


def activity_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one classified row per respondent and reported activity."""
    return to_long_form(read_table(spark, data_dir, "diaries"))


def class_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column counts and minutes for the three activity classes and for unclassified activities."""
    return minutes_per_class(read_table(spark, data_dir, "diaries"))


def activity_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report participant counts and mean minutes at all three tiers of the activity code."""
    return compute_participation(
        read_table(spark, data_dir, "diaries"),
        read_table(spark, data_dir, "activity_codes"),
    )


def top_activities_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten activities by total minutes in each group."""
    return top_activities(
        read_table(spark, data_dir, "diaries"),
        read_table(spark, data_dir, "activity_codes"),
    )


def sex_gap_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare men's and women's mean daily minutes for each activity."""
    return compute_sex_gaps(read_table(spark, data_dir, "diaries"))
