"""Expressions over hundreds of columns or values.

Each expression is passed to Spark as a single string. Building it term by term would cost several Py4J calls per
column.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def row_sum(terms: Sequence[str]) -> Column:
    """Return the row-wise sum of SQL `terms`, or null if any term is null.

    The terms are added as a balanced tree. A chain of 346 additions overflows the JVM stack during analysis, and a
    fold over an array is interpreted instead of using codegen.
    """
    if not terms:
        raise ValueError("a row sum needs at least one term")
    return F.expr(_balanced_sum(terms))


def _balanced_sum(terms: Sequence[str]) -> str:
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"


def sum_ignoring_nulls(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of `columns` as a double, ignoring nulls."""
    return row_sum([f"coalesce({quoted(name)}, 0D)" for name in columns])


def count_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the numeric `columns`."""
    return F.size(F.filter(F.array_remove(array_of(columns), 0), F.isnull))


def array_of(columns: Sequence[str]) -> Column:
    """Combine `columns` into an array, preserving their order."""
    return F.expr(f"array({', '.join(map(quoted, columns))})")


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from `values`."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def is_one_of(name: str, values: Sequence[str]) -> Column:
    """Check whether the value of column `name` is in `values`."""
    literals = (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return F.expr(f"{quoted(name)} IN ({', '.join(literals)})")


def array_sum(numbers: Column) -> Column:
    """Sum a short array as a double. Returns 0 if it is empty and null if it contains a null."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def may_contain_null(numbers: Column) -> Column:
    """Check for nulls with a fast, codegen-friendly prefilter. The rare arrays containing -1 are false positives.

    Relies on SQL three-valued logic: `array_contains` returns null if there is no match and the array contains a null.
    """
    return ~F.array_contains(numbers, -1).eqNullSafe(False)
