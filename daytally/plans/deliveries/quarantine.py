"""Quarantine invalid lines before they reach downstream tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.csv_text import first_field
from daytally.notices import notify
from daytally.operators.csv_rows import validate_lines
from daytally.sources.scratch import new_scratch_path
from daytally.sources.sinks import ValidationResult, write_with_quarantine
from daytally.sources.tables import diary_columns, read_table, spread


def quarantine_lines(
    lines: DataFrame, columns: Sequence[str], path: str
) -> ValidationResult:
    """Write valid and invalid lines separately, keeping the rejection reason and original text of invalid lines.

    Headers are excluded from both outputs. See `validate_lines` for the rejection reasons.
    """
    validated = validate_lines(
        lines.where(~first_field(F.col("raw_line")).eqNullSafe(columns[0])), columns
    )
    result = write_with_quarantine(validated, F.col("reason").isNull(), path)
    notify("%d lines were quarantined in %s", result.rejected_count, path)
    return result._replace(accepted=result.accepted.select(lines.columns))


def csv_line_quarantine(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the delivered lines that fail validation, with the rejection reason, file name and line number."""
    lines = spread(read_table(spark, data_dir, "diary_lines"))
    result = quarantine_lines(
        lines,
        diary_columns(spark, data_dir),
        store or new_scratch_path(spark, "quarantine"),
    )
    return result.rejected.select(
        "line_id", "file_name", "line_no", "reason", "field_count", "bad_column"
    )
