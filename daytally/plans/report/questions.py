"""Queries that answer common questions about the report.

Each query averages diary rows rather than the report's group means, and reads only the classes it needs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import CLASSES
from daytally.functions.respondents import is_employed
from daytally.operators.summary import summarize
from daytally.plans.report.group_means import respondent_summary
from daytally.sources.tables import read_table


def compare_needs_with_rest(summary: DataFrame) -> DataFrame:
    """Compare mean hours of primary needs and all other activities, over rows where all three classes are non-null."""
    needs_hours = F.col("primary_needs")
    rest_hours = F.col("work") + F.col("other")
    is_complete = needs_hours.isNotNull() & rest_hours.isNotNull()
    means = summary.agg(
        F.count_if(is_complete).alias("diary_rows"),
        F.avg(F.when(is_complete, needs_hours)).alias("needs_hours"),
        F.avg(F.when(is_complete, rest_hours)).alias("rest_hours"),
    )
    return means.withColumn(
        "needs_share",
        F.try_divide("needs_hours", F.col("needs_hours") + F.col("rest_hours")),
    )


def compare_labels(
    summary: DataFrame,
    group_col: str,
    hours_col: str,
    baselines: dict[str, str],
    diff_col: str,
) -> DataFrame:
    """Average `hours_col` by `group_col`, adding each group's difference from its `baselines` group as `diff_col`."""
    means = summary.groupBy(group_col).agg(
        F.count(hours_col).alias("diary_rows"), F.avg(hours_col).alias("mean_hours")
    )
    # A grouping column has at most three distinct values, so all means can be collected into a single row.
    collected_means = means.where(F.col("diary_rows") > 0).agg(
        F.collect_list(F.struct(group_col, "diary_rows", "mean_hours")).alias("means"),
        F.map_from_entries(F.collect_list(F.struct(group_col, "mean_hours"))).alias(
            "mean_of"
        ),
    )
    baseline = F.create_map(
        *[F.lit(value) for pair in baselines.items() for value in pair]
    )[F.col(group_col)]
    gap = F.col("mean_hours") - F.col("mean_of")[baseline]
    return (
        collected_means.select(F.inline("means"), "mean_of")
        .withColumn(diff_col, gap)
        .drop("mean_of")
    )


def compare_elder_sexes(summary: DataFrame) -> DataFrame:
    """Compute mean hours per class for men and women in the elder age group, and the gap between them."""

    def mean_expr(sex: str, class_name: str) -> Column:
        return F.avg(F.when(F.col("sex") == sex, F.col(class_name))).alias(
            f"{sex}_hours"
        )

    class_means = [
        F.struct(
            F.lit(name).alias("activity_class"),
            mean_expr("male", name),
            mean_expr("female", name),
        )
        for name in CLASSES
    ]
    means = (
        summary.where(F.col("age") == "elder")
        .agg(F.array(*class_means).alias("means"))
        .select(F.inline("means"))
    )
    return means.withColumn("gap_hours", F.col("male_hours") - F.col("female_hours"))


def compare_elder_with_active_leisure(summary: DataFrame) -> DataFrame:
    """Return a single row comparing mean leisure hours of the elder and active age groups."""
    leisure_by_age = {
        age: F.when(F.col("age") == age, F.col("other")) for age in ("elder", "active")
    }
    means = summary.agg(
        *[F.count(hours).alias(f"{age}_rows") for age, hours in leisure_by_age.items()],
        *[F.avg(hours).alias(f"{age}_hours") for age, hours in leisure_by_age.items()],
    )
    return means.withColumn("gap_hours", F.col("elder_hours") - F.col("active_hours"))


def describe_work(summary: DataFrame) -> DataFrame:
    """Compute mean work hours over all diary days and over days with positive work hours."""
    positive_work_hours = F.when(F.col("work") > 0, F.col("work"))
    return summary.agg(
        F.count("work").alias("diary_rows"),
        F.avg("work").alias("mean_hours"),
        F.count(positive_work_hours).alias("days_worked"),
        F.avg(positive_work_hours).alias("mean_hours_when_worked"),
    )


def needs_versus_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare time spent on primary needs with all other activities."""
    return compare_needs_with_rest(respondent_summary(spark, data_dir))


def work_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean work hours of women and men."""
    baselines = {"male": "female", "female": "male"}
    return compare_labels(
        respondent_summary(spark, data_dir), "sex", "work", baselines, "gap_hours"
    )


def needs_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean hours of primary needs between consecutive age groups."""
    baselines = {"active": "young", "elder": "active"}
    return compare_labels(
        respondent_summary(spark, data_dir),
        "age",
        "primary_needs",
        baselines,
        "change_hours",
    )


def leisure_by_working(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean leisure hours of employed and unemployed respondents."""
    baselines = {"working": "not working", "not working": "working"}
    return compare_labels(
        respondent_summary(spark, data_dir), "working", "other", baselines, "gap_hours"
    )


def elder_men_versus_women(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean hours per class for men and women in the elder age group."""
    return compare_elder_sexes(respondent_summary(spark, data_dir))


def leisure_elder_versus_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean leisure hours of the elder and active age groups."""
    return compare_elder_with_active_leisure(respondent_summary(spark, data_dir))


def work_of_active_employed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean work hours of employed respondents in the active age group."""
    employed = summarize(
        read_table(spark, data_dir, "diaries").where(is_employed()), classes=["work"]
    )
    return describe_work(employed.where(F.col("age") == "active"))
