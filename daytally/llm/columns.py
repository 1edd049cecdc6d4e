"""Column helpers shared by the corpus operators."""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(col_name: str) -> Column:
    """Cast the named column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def to_valid_utf8(col_name: str) -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8 bytes, which would fail in Python code, with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(col_name))


def has_word(text: Column) -> Column:
    """Return whether `text` contains any character other than ASCII whitespace."""
    return text.rlike(r"\S")


def positions(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1, or an empty array if `count` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_held{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` to `df` as top-level columns, replacing any columns with the same names.

    The struct passes through a generator, so Spark evaluates it once instead of inlining it into downstream filters.
    """
    tmp_col = unused_column_name(df)
    df = df.withColumn(tmp_col, F.explode(F.array(struct_col)))
    return df.withColumns(
        {name: F.col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)
