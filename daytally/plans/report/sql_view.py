"""Spark SQL version of the report, run against the summary registered as a user-named temporary view."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from daytally.functions.activities import CLASSES
from daytally.functions.means import rounded_mean_sql
from daytally.functions.respondents import GROUP
from daytally.functions.wide import quoted
from daytally.plans.report.group_means import respondent_summary


def build_report_sql(view_name: str) -> str:
    """Build the Spark SQL report query for the summary view `view_name`."""
    group_cols = ", ".join(GROUP)
    mean_exprs = ",\n       ".join(
        f"{rounded_mean_sql(class_name)} AS {class_name}" for class_name in CLASSES
    )
    return f"SELECT {group_cols},\n       {mean_exprs}\nFROM {quoted(view_name)}\nGROUP BY {group_cols}\nORDER BY {group_cols}"


def report_through_sql(summary: DataFrame, view_name: str | None = None) -> DataFrame:
    """Register `summary` as the temporary view `view_name` and run the report query against it.

    A named view remains available for further queries. Without a name, a uniquely named view is used and then dropped.
    """
    spark = summary.sparkSession
    name = view_name or f"summary_{uuid.uuid4().hex}"
    summary.createOrReplaceTempView(quoted(name))
    try:
        return spark.sql(build_report_sql(name))
    finally:
        if not view_name:
            spark.catalog.dropTempView(name)


def time_use_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report with a SQL query over the summary."""
    return report_through_sql(respondent_summary(spark, data_dir))
