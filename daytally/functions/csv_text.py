"""Parse fields and numbers from raw CSV lines. Input is assumed to be unquoted unless stated otherwise.

A valid number has an optional sign, ASCII digits, an optional fraction and an optional exponent, and fits in a double.
This is stricter than Spark's cast and CSV reader, which also accept `.5`, `5.`, `1d` and `NaN`. Leading and trailing
spaces are ignored.

About 90% of diary fields are a literal `0`. `regroup_fields` and `nonzero_fields` skip those in the raw text, which
is about twice as fast as parsing every field.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?+[0-9]++"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# Limits the digit count so that a match can't overflow a double.
BOUNDED_NUMBER_PATTERN = (
    r"[+-]?+[0-9]{1,200}+(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]{1,2}+)?+"
)

# Column types in widening order; each can represent all values of the preceding types.
FIELD_TYPES = ("int", "bigint", "double", "string")

_ZERO_BLOCK_SIZE = 8
# Within double quotes, a quote is escaped by a backslash or a second quote.
_QUOTED = r'"(?:[^"\\]++|\\.|"")*+"'
# A field and its trailing comma: quoted without escapes, quoted with escapes, or unquoted.
_ANY_FIELD = rf'(?s) *+(?:"([^"\\]*+)" *+|({_QUOTED}) *+|([^,]*+)),'
_SIMPLE_QUOTED_FIELD = r'"[^"\\]*+",'
_BARE_ZEROS = "0," * _ZERO_BLOCK_SIZE
_QUOTED_ZEROS = '"0",' * _ZERO_BLOCK_SIZE
# Consecutive fields that are all free of quotes or all quoted without escapes. Falls back to a single field.
_RUN_OF_FIELDS = f'(?:{_BARE_ZEROS}|[^",]*+,)++|(?:{_QUOTED_ZEROS}|{_SIMPLE_QUOTED_FIELD})++|{_ANY_FIELD}'


def split_fields(line: Column) -> Column:
    """Split a line into untrimmed fields."""
    return F.split(line, ",")


def split_quoted_fields(line: Column) -> Column:
    """Split a line into fields, ignoring commas inside double quotes.

    Enclosing quotes are stripped unless the field contains an escape, which `field_text_sql` handles. Consecutive
    fields with the same quoting are split together, which is much cheaper than matching and rewriting each one.
    """

    def split_run(run: Column) -> Column:
        unquoted_body = F.left(run, F.length(run) - 1)
        quoted_body = F.substr(run, F.lit(2), F.length(run) - 3)
        return (
            F.when(~run.contains('"'), split_fields(unquoted_body))
            .when(run.rlike(rf"\A{_SIMPLE_QUOTED_FIELD}"), F.split(quoted_body, '","'))
            .otherwise(F.array(F.regexp_replace(run, _ANY_FIELD, "$1$2$3")))
        )

    runs = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_RUN_OF_FIELDS), 0)
    return F.when(
        line.contains('"'), F.flatten(F.transform(runs, split_run))
    ).otherwise(split_fields(line))


def unquote_line(line: Column) -> Column:
    """Unquote a line, preserving numeric values and field positions. Embedded commas become semicolons."""
    unquoted = F.replace(
        F.replace(_one_field_per_line(line), F.lit(","), F.lit(";")),
        F.lit("\n"),
        F.lit(","),
    )
    return F.when(line.contains('"'), unquoted).otherwise(line)


def _one_field_per_line(line: Column) -> Column:
    return F.substr(
        F.regexp_replace(F.concat(line, F.lit(",")), _ANY_FIELD, "\n$1$2$3"), F.lit(2)
    )


def field_text_sql(field: str, has_quotes: bool) -> str:
    """Build SQL that trims a field. With `has_quotes`, it also unescapes a field from `split_quoted_fields`."""
    if not has_quotes:
        return f"trim({field})"
    unescaped = rf"""regexp_replace(substr({field}, 2, length({field}) - 2), r'\\(["\\])|"(")', '$1$2')"""
    return rf"trim(if({field} RLIKE r'(?s)\A{_QUOTED}\z', {unescaped}, {field}))"


def first_field(line: Column) -> Column:
    """Return the trimmed first field without splitting the rest of the line."""
    return F.trim(F.substring_index(line, ",", 1))


def field_at(line: Column, position: int) -> Column:
    """Return the field at zero-based `position`, or null if out of range, without splitting the rest of the line."""
    return F.get(F.split(line, ",", position + 2), position)


def count_fields(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def regroup_fields(line: Column, groups: Sequence[Sequence[int]]) -> Column:
    """Split a line in a single pass into an array of CSV strings, one for each of the disjoint `groups` of positions.

    Each string has the group's fields in their original order, followed by a trailing 0. Missing fields are empty.
    """
    group_by_position = {
        position: group_id
        for group_id, positions in enumerate(groups)
        for position in positions
    }
    num_fields = max(group_by_position) + 1
    runs = [
        (run_group, len(list(run)))
        for run_group, run in groupby(range(num_fields), group_by_position.get)
    ]
    pattern = "".join(f"({_fields_pattern(length)})" for _, length in runs)
    replacements = [
        "".join(
            f"${run_no}"
            for run_no, (run_group, _) in enumerate(runs, 1)
            if run_group == group_id
        )
        + r"\0"
        for group_id in range(len(groups))
    ]
    # "|" is the group delimiter, so replace it with "?" in the data. Affected fields are non-numeric either way.
    padded = F.concat(F.replace(line, F.lit("|"), F.lit("?")), F.lit("," * num_fields))
    return F.split(
        F.regexp_replace(padded, rf"(?s)\A{pattern}.*+", "|".join(replacements)), r"\|"
    )


def _fields_pattern(count: int) -> str:
    """Build a regex matching `count` comma-terminated fields. Blocks of zeros are matched as a single literal."""
    field, (blocks, remainder) = "(?:[^,]*+,)", divmod(count, _ZERO_BLOCK_SIZE)
    return f"(?:{'0,' * _ZERO_BLOCK_SIZE}|{field}{{{_ZERO_BLOCK_SIZE}}}+){{{blocks}}}+{field}{{{remainder}}}+"


def nonzero_fields(line: Column) -> Column:
    """Split a line into fields, skipping literal zeros except in the first and last positions."""
    return F.split(line, f",(?:{'0,' * _ZERO_BLOCK_SIZE}|0,)*+")


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def to_number(field: Column) -> Column:
    """Parse a field as a double, returning null if it is missing, empty or non-numeric."""
    number = field.try_cast("double")
    is_number = field.rlike(rf"\A *+{NUMBER_PATTERN} *+\z") & (
        F.abs(number) < float("inf")
    )
    # Fast path: most fields are zeros and can skip the regex.
    return F.when((field == "0") | (field == "0.0"), 0.0).when(is_number, number)


def is_garbled(field: Column) -> Column:
    """Check whether a field is malformed: neither blank nor a valid number."""
    return to_number(field).isNull() & ~is_blank(field)


def to_numbers(fields: Column) -> Column:
    """Apply `to_number` to every field in an array."""
    return F.transform(fields, to_number)


def type_rank(value: Column) -> Column:
    """Return the index in `FIELD_TYPES` of the narrowest type that can represent a trimmed, non-empty value."""
    integer = F.when(value.rlike(rf"\A{INTEGER_PATTERN}\z"), value.try_cast("bigint"))
    return (
        F.when((value == "0") | integer.between(-(2**31), 2**31 - 1), 0)
        .when(integer.isNotNull(), 1)
        .when(to_number(value).isNotNull(), 2)
        .otherwise(3)
    )


def matches_types_fast(line: Column, ranks: Sequence[int], has_quotes: bool) -> Column:
    """Check that no field exceeds its expected `type_rank`, without splitting. Only false negatives are possible."""
    number_patterns = (
        "[+-]?+[0-9]{1,9}+",
        "[+-]?+[0-9]{1,18}+",
        BOUNDED_NUMBER_PATTERN,
    )
    if has_quotes:
        fields = [
            f'(?:"(?:{number})?+",|(?:{number})?+,)' for number in number_patterns
        ] + [f"(?>{_ANY_FIELD})"]
    else:
        fields = [f"(?:(?:{number})?+,)" for number in number_patterns] + [
            "(?:[^,]*+,)"
        ]
    zeros = f"{_BARE_ZEROS}|{_QUOTED_ZEROS}" if has_quotes else _BARE_ZEROS
    pattern = ""
    for rank, run in groupby(ranks):
        blocks, remainder = divmod(len(list(run)), _ZERO_BLOCK_SIZE)
        pattern += f"(?:{zeros}|{fields[rank]}{{{_ZERO_BLOCK_SIZE}}}+){{{blocks}}}+{fields[rank]}{{{remainder}}}+"
    return F.concat(line, F.lit(",")).rlike(rf"\A{pattern}")
