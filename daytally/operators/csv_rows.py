"""Parse, summarize and validate CSV lines stored in the `raw_line` column.

Throughout, `field_names` is the declared schema: the respondent id first, then numeric fields. A missing, empty or
non-numeric field parses as null without affecting other fields; extra fields are ignored.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.activities import CLASSES, activity_columns, classify_columns
from daytally.functions.clock import MINUTES_PER_DAY
from daytally.functions.csv_text import (
    BOUNDED_NUMBER_PATTERN,
    count_fields,
    field_at,
    first_field,
    is_blank,
    is_garbled,
    nonzero_fields,
    regroup_fields,
    split_fields,
    to_number,
    to_numbers,
)
from daytally.functions.respondents import (
    GROUP_SOURCE_COLUMNS,
    group_labels,
    in_labor_force,
)
from daytally.functions.wide import array_sum, constant_array, quoted
from daytally.operators.rows import evaluate_once
from daytally.operators.summary import require_label_columns

HEADER = "header"
NOT_NUMERIC = "not_numeric"
MINUTES_RANGE = "minutes_range"
ID_PATTERN = "[0-9]{1,18}+"


def respondent_id(field_names: Sequence[str]) -> Column:
    """Return the first field as a string aliased to its declared name, or null if it is empty."""
    return F.nullif(first_field(F.col("raw_line")), F.lit("")).alias(field_names[0])


def is_valid_id(text: Column) -> Column:
    return text.rlike(rf"\A{ID_PATTERN}\z")


def parse_numeric_field(field_names: Sequence[str], name: str) -> Column:
    """Parse the field called `name` as a double."""
    return to_number(field_at(F.col("raw_line"), list(field_names).index(name)))


def parse_numeric_fields(field_names: Sequence[str]) -> Column:
    """Parse the fields after the id as an array of doubles. The array is not padded if the line has too few fields."""
    return to_numbers(F.slice(split_fields(F.col("raw_line")), 2, len(field_names) - 1))


def parse_typed_rows(
    lines_df: DataFrame, field_names: Sequence[str], *keep_columns: str
) -> DataFrame:
    """Return `keep_columns` and one column per field, with the id as a string and the rest as doubles.

    Headers and blank lines are skipped.
    """
    line = F.col("raw_line")
    records_df = lines_df.where(~is_blank(line) & (first_field(line) != field_names[0]))
    return expand_numeric_columns(
        records_df.select(
            *keep_columns,
            respondent_id(field_names),
            parse_numeric_fields(field_names).alias("numbers"),
        ),
        field_names[1:],
    )


def expand_numeric_columns(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the `numbers` array with one column for each name in `columns`."""
    other_columns = [quoted(name) for name in parsed_df.columns if name != "numbers"]
    return parsed_df.selectExpr(
        *other_columns,
        *[
            f"get(numbers, {position}) AS {quoted(name)}"
            for position, name in enumerate(columns)
        ],
    )


def summarize_lines(
    lines_df: DataFrame, field_names: Sequence[str], *keep_columns: Column | str
) -> DataFrame:
    """Return `keep_columns` and a summary of each labor-force record, without building the wide typed row.

    Headers and blank lines have no status, so the labor-force filter drops them too.
    """
    require_label_columns(field_names)
    columns_by_class = classify_columns(field_names)
    field_groups = {column: [column] for column in GROUP_SOURCE_COLUMNS} | {
        label: columns_by_class[label] for label in CLASSES
    }
    text_by_group = {
        name: F.col("parts")[index] for index, name in enumerate(field_groups)
    }
    responses = evaluate_once(
        *[
            to_number(first_field(text_by_group[column])).alias(column)
            for column in GROUP_SOURCE_COLUMNS
        ]
    )
    hours = [
        (array_sum(to_numbers(nonzero_fields(text_by_group[label]))) / 60).alias(label)
        for label in CLASSES
    ]
    parsed_df = lines_df.withColumn(
        "parts", _regroup_by_name(field_names, *field_groups.values())
    ).select("*", responses)
    return parsed_df.where(in_labor_force()).select(
        *keep_columns, *group_labels(), *hours
    )


def validate_lines(lines_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add `reason`, `field_count` and `bad_column` to every line.

    `reason` is null for a valid record, otherwise the first match among 'blank', 'header', 'field_count', 'bad_id',
    'not_numeric' and 'minutes_range'. For the last two, `bad_column` names the leftmost invalid field.
    """
    line, reason = F.col("raw_line"), F.col("reason")
    activities = sorted(activity_columns(field_names), key=list(field_names).index)

    def is_out_of_range(field: Column) -> Column:
        return ~to_number(field).between(0, MINUTES_PER_DAY)

    def find_first_invalid_column(
        columns: Sequence[str], is_invalid: Callable[[Column], Column]
    ) -> Column:
        position = F.array_position(
            F.transform(
                split_fields(_regroup_by_name(field_names, columns)[0]), is_invalid
            ),
            True,
        )
        return F.element_at(constant_array(columns, "string"), position.cast("int"))

    reason_expr = (
        F.when(F.col("field_count") == 0, "blank")
        .when(first_field(line) == field_names[0], HEADER)
        .when(F.col("field_count") != len(field_names), "field_count")
        .when(~is_valid_id(first_field(line)), "bad_id")
        .when(F.exists(nonzero_fields(line), is_garbled), NOT_NUMERIC)
        .when(
            F.exists(
                nonzero_fields(_regroup_by_name(field_names, activities)[0]),
                is_out_of_range,
            ),
            MINUTES_RANGE,
        )
    )
    bad_column = F.when(
        reason == NOT_NUMERIC, find_first_invalid_column(field_names[1:], is_garbled)
    )
    return (
        lines_df.withColumn(
            "field_count", F.when(is_blank(line), 0).otherwise(count_fields(line))
        )
        .withColumn("reason", reason_expr)
        .withColumn(
            "bad_column",
            bad_column.when(
                reason == MINUTES_RANGE,
                find_first_invalid_column(activities, is_out_of_range),
            ),
        )
    )


def is_well_formed() -> Column:
    """Return whether a validated line can be stored as a typed record, even if its minutes are out of range."""
    return F.col("reason").isNull() | (F.col("reason") == MINUTES_RANGE)


def is_well_formed_fast(field_names: Sequence[str]) -> Column:
    """Check a line by regex without splitting it. Accepts nearly all well-formed lines and no malformed ones."""
    field_pattern = rf",0(?![^,])|, *+(?:{BOUNDED_NUMBER_PATTERN})?+ *+"
    return (
        F.col("raw_line")
        .rlike(rf"\A *+{ID_PATTERN} *+(?:{field_pattern}){{{len(field_names) - 1}}}+\z")
        .eqNullSafe(True)
    )


def _regroup_by_name(field_names: Sequence[str], *groups: Sequence[str]) -> Column:
    """Apply `regroup_fields` to `raw_line`, with groups specified by field name."""
    positions = [
        [position for position, name in enumerate(field_names) if name in group]
        for group in map(set, groups)
    ]
    return regroup_fields(F.col("raw_line"), positions)
