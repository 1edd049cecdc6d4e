"""Summarize wide diary rows into three group labels and three daily hour totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from daytally.functions.activities import CLASSES, SchemaMismatchError, classify_columns
from daytally.functions.respondents import (
    GROUP,
    GROUP_SOURCE_COLUMNS,
    group_labels,
    in_labor_force,
)
from daytally.functions.wide import quoted, row_sum

LABELS_SCHEMA = ", ".join(f"{label} string" for label in GROUP)
HOURS_SCHEMA = ", ".join(f"{label} double" for label in CLASSES)


def class_hours(diaries: DataFrame, classes: Sequence[str] = CLASSES) -> list[Column]:
    """Return total hours per activity class, classifying columns by name. Any null value makes its class total null."""
    columns_by_class = classify_columns(diaries.columns)
    column_types = {field.name: field.dataType for field in diaries.schema}
    hour_columns = []
    for label in classes:
        names = columns_by_class[label]
        if non_numeric := [
            name for name in names if not isinstance(column_types[name], NumericType)
        ]:
            raise SchemaMismatchError(
                f"activity columns must hold minutes as numbers: {', '.join(non_numeric)}"
            )
        hour_columns.append(
            (row_sum([f"cast({quoted(name)} AS double)" for name in names]) / 60).alias(
                label
            )
        )
    return hour_columns


def require_label_columns(column_names: Sequence[str]) -> None:
    """Raise `SchemaMismatchError` unless each source column for the three labels appears exactly once."""
    if invalid_columns := [
        name for name in GROUP_SOURCE_COLUMNS if list(column_names).count(name) != 1
    ]:
        raise SchemaMismatchError(
            f"expected exactly one column for each of: {', '.join(invalid_columns)}"
        )


def summarize(
    diaries: DataFrame, *extra_columns: Column | str, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Select `extra_columns`, group labels and class hours for each diary row in the labor force, without a shuffle."""
    require_label_columns(diaries.columns)
    return diaries.where(in_labor_force()).select(
        *extra_columns, *group_labels(), *class_hours(diaries, classes)
    )


def summarize_respondents(
    diaries: DataFrame, *extra_columns: Column | str, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Like `summarize`, but include `tucaseid` and return one row per respondent.

    Rows with the same id are exact duplicates, so they can be deduplicated after summarizing, when they are narrow.
    """
    return summarize(diaries, "tucaseid", *extra_columns, classes=classes).distinct()


def select_labor_force(diaries: DataFrame, *labels: Column) -> DataFrame:
    """Return the distinct `tucaseid` and `labels` of labor force respondents, without reading activity columns."""
    return diaries.where(in_labor_force()).select("tucaseid", *labels).distinct()


def unpivot_class_hours(summary: DataFrame) -> DataFrame:
    """Unpivot a summary to long format: three rows with `activity_class` and `hours` per input row."""
    id_columns = [name for name in summary.columns if name not in CLASSES]
    return summary.unpivot(id_columns, list(CLASSES), "activity_class", "hours")


def unpivot_non_null_class_hours(summary: DataFrame) -> DataFrame:
    """Like `unpivot_class_hours`, but drop rows with null hours."""
    return unpivot_class_hours(summary).where(F.col("hours").isNotNull())
