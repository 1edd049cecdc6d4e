"""Activity codes and their classification into three activity classes."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code prefixes by class. The first match takes precedence, which excludes travel (t18) for personal care, for
# household members and for work from "other".
CLASS_PREFIXES = {
    "primary_needs": ("t01", "t03", "t11", "t1801", "t1803"),
    "work": ("t05", "t1805"),
    "other": (
        "t02",
        "t04",
        "t06",
        "t07",
        "t08",
        "t09",
        "t10",
        "t12",
        "t13",
        "t14",
        "t15",
        "t16",
        "t18",
    ),
}
CLASSES = tuple(CLASS_PREFIXES)
UNCLASSIFIED = "unclassified"

# Code prefixes of the activities that jobs analyze individually.
SLEEP, PAID_WORK, MEALS = "t010101", "t05", "t11"

CODE_PATTERN = "t[0-9]{6}"
CATEGORY_LENGTH = 3
# Prefix length for each tier of the code hierarchy: category, group and full code.
TIER_LENGTHS = {1: CATEGORY_LENGTH, 2: 5, 3: 7}


class SchemaMismatchError(ValueError):
    """Raised when the columns of a table or file don't match the schema a job expects."""


def class_of_name(name: str) -> str:
    """Return the activity class of a column name. Matching is case-sensitive."""
    return next(
        (
            label
            for label, prefixes in CLASS_PREFIXES.items()
            if name.startswith(prefixes)
        ),
        UNCLASSIFIED,
    )


def classify_code(code: Column) -> Column:
    """Map each code to its activity class using the same rule as `class_of_name`. Nulls are unclassified."""
    matches = [
        F.when(_starts_with_any(code, prefixes), label)
        for label, prefixes in CLASS_PREFIXES.items()
    ]
    return F.coalesce(*matches, F.lit(UNCLASSIFIED))


def is_in_class(code: Column, label: str) -> Column:
    """Check `classify_code(code) == label` for one of the three classes, allowing Parquet predicate pushdown."""
    excluded_prefixes = [
        prefix
        for other in CLASSES[: CLASSES.index(label)]
        for prefix in CLASS_PREFIXES[other]
    ]
    return _starts_with_any(code, CLASS_PREFIXES[label]) & ~_starts_with_any(
        code, excluded_prefixes
    )


def _starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    return reduce(or_, map(text.startswith, prefixes), F.lit(False))


def classify_columns(names: Iterable[str]) -> dict[str, list[str]]:
    """Group column names by activity class, including unclassified names and preserving input order.

    Raises `SchemaMismatchError` if a class has no columns, because its hours would otherwise silently be zero.
    """
    columns_by_class: dict[str, list[str]] = {
        label: [] for label in (*CLASSES, UNCLASSIFIED)
    }
    for name in names:
        columns_by_class[class_of_name(name)].append(name)
    for label, prefixes in CLASS_PREFIXES.items():
        if not columns_by_class[label]:
            raise SchemaMismatchError(
                f"no column for class '{label}': expected a name starting with {', '.join(prefixes)}"
            )
    return columns_by_class


def activity_columns(names: Iterable[str]) -> list[str]:
    """Return the sorted column names that are full activity codes. Raises `SchemaMismatchError` if there are none."""
    codes = sorted(name for name in names if re.fullmatch(CODE_PATTERN, name))
    if not codes:
        raise SchemaMismatchError(
            "no activity column: expected names made of 't' and six digits"
        )
    return codes


def is_activity_code(code: Column) -> Column:
    """Check whether a value is 't' followed by exactly six ASCII digits. Returns false for null."""
    return F.coalesce(code.rlike(rf"\A{CODE_PATTERN}\z"), F.lit(False))


def explode_code_tiers(code: Column) -> Column:
    """Explode a full code into one (`tier`, `code_prefix`) row per tier."""
    tiers = [
        F.struct(
            F.lit(tier).alias("tier"), F.substring(code, 1, length).alias("code_prefix")
        )
        for tier, length in TIER_LENGTHS.items()
    ]
    return F.inline(F.array(*tiers))
