"""Summary and report records with a fixed, non-nullable schema for downstream jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from daytally.functions.activities import CLASSES, SchemaMismatchError
from daytally.functions.respondents import GROUP
from daytally.notices import notify
from daytally.operators.summary import summarize
from daytally.operators.totals import rounded_hours, aggregate_totals
from daytally.plans.report.group_means import group_report
from daytally.sources.scratch import materialize, new_scratch_path
from daytally.sources.sinks import (
    ValidationResult,
    write_and_count,
    write_with_quarantine,
)
from daytally.sources.tables import read_table

RECORD_SCHEMA = StructType(
    [StructField(name, StringType(), nullable=False) for name in GROUP]
    + [StructField(name, DoubleType(), nullable=False) for name in CLASSES]
)


@dataclass(frozen=True)
class DayRecord:
    """Python representation of a `RECORD_SCHEMA` row."""

    working: str
    sex: str
    age: str
    primary_needs: float
    work: float
    other: float


def validate_record_schema(df: DataFrame) -> None:
    """Raise `SchemaMismatchError` unless each record field appears once with the expected type, in any order."""
    for expected in RECORD_SCHEMA:
        actual_types = [
            column.dataType for column in df.schema if column.name == expected.name
        ]
        if not actual_types:
            raise SchemaMismatchError(f"column '{expected.name}' is missing")
        if actual_types != [expected.dataType]:
            type_names = ", ".join(
                data_type.simpleString() for data_type in actual_types
            )
            raise SchemaMismatchError(
                f"column '{expected.name}' must be one {expected.dataType.simpleString()}, not {type_names}"
            )


def as_records(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select `keep_cols` and the record fields, marking the fields non-nullable. A null field fails the job."""
    validate_record_schema(df)
    # Spark needs a trailing literal to mark the column non-nullable. raise_error ensures it never fills a null.
    fields = [
        F.coalesce(
            F.col(field.name),
            F.raise_error(f"'{field.name}' is null in a typed record"),
            F.lit(0).cast(field.dataType),
        ).alias(field.name)
        for field in RECORD_SCHEMA
    ]
    return df.select(*keep_cols, *fields)


def quarantine_incomplete_records(
    summary: DataFrame, path: str, *keep_cols: str
) -> ValidationResult:
    """Write a summary to `path`, accepting complete records and quarantining rows with a null record field."""
    validate_record_schema(summary)
    result = write_with_quarantine(
        summary.select(*keep_cols, *RECORD_SCHEMA.names), _is_complete(), path
    )
    notify(
        "%d summary rows with missing hours were set aside in %s",
        result.rejected_count,
        path,
    )
    return result._replace(accepted=as_records(result.accepted, *keep_cols))


def typed_report(records: DataFrame) -> DataFrame:
    """Build the report from typed records. The output also conforms to `RECORD_SCHEMA`."""
    return as_records(group_report(as_records(records)))


def build_report_from_complete_rows(
    summary: DataFrame, rejected_path: str
) -> DataFrame:
    """Compute the `typed_report` of a summary's complete rows in a single pass, without persisting those rows.

    Incomplete rows are deduplicated and written to `rejected_path`, with their occurrence count in `copies`.
    """
    validate_record_schema(summary)
    flagged = summary.withColumn(
        "rejected", F.when(~_is_complete(), F.struct(*summary.columns))
    )
    totals = materialize(aggregate_totals(flagged, [*GROUP, "rejected"]))
    rejected = totals.where(F.isnotnull("rejected")).select(
        "rejected.*", F.col("diary_rows").alias("copies")
    )
    _, rejected_count = write_and_count(rejected, rejected_path, F.col("copies"))
    notify(
        "%d summary rows with missing hours were set aside in %s",
        rejected_count,
        rejected_path,
    )
    return as_records(
        totals.where(F.isnull("rejected"))
        .select(*GROUP, *rounded_hours())
        .orderBy(*GROUP)
    )


def _is_complete() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in RECORD_SCHEMA.names))


def collect_report(records: DataFrame) -> list[DayRecord]:
    """Collect the rows of `typed_report` (at most twelve) as `DayRecord` instances."""
    return [DayRecord(**row.asDict()) for row in typed_report(records).collect()]


def typed_summary(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the summary as non-nullable records, quarantining rows with missing hours."""
    summary = summarize(read_table(spark, data_dir, "diaries"), "tucaseid")
    return quarantine_incomplete_records(
        summary, store or new_scratch_path(spark, "typed-summary"), "tucaseid"
    ).accepted


def time_use_report_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report, excluding records with nulls."""
    return build_report_from_complete_rows(
        summarize(read_table(spark, data_dir, "diaries"), "tucaseid"),
        new_scratch_path(spark, "rejected"),
    )
