"""Readers for diary CSV files, which have a header line followed by one line per respondent.

Fields may be double-quoted; quoting never changes a value or its type. Pass `has_quotes=False` for files in which
every comma is a delimiter. All files that are read together must have the same header.
"""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from daytally.functions.activities import SchemaMismatchError
from daytally.functions.csv_text import (
    FIELD_TYPES,
    field_text_sql,
    is_blank,
    matches_types_fast,
    split_quoted_fields,
    split_fields,
    to_number,
    type_rank,
)
from daytally.functions.wide import constant_array, quoted
from daytally.operators.rows import evaluate_once
from daytally.sources.tables import spread

_SPARK_TYPES = dict(
    zip(FIELD_TYPES, (IntegerType(), LongType(), DoubleType(), StringType()))
)
# Number of lines sampled for initial type inference. The types are then widened to fit the remaining lines.
SAMPLE_LINE_COUNT = 100


def diary_schema(names: Sequence[str]) -> StructType:
    """Build the schema of a diary file: the respondent id as a string, then all remaining columns as doubles."""
    return StructType(
        [
            StructField(names[0], StringType()),
            *[StructField(name, DoubleType()) for name in names[1:]],
        ]
    )


def read_header(
    spark: SparkSession,
    path: str,
    names: Sequence[str] = (),
    has_quotes: bool = True,
    compare_files: bool = True,
) -> list[str]:
    """Return the column names of the files at `path`, in header order.

    Raises `SchemaMismatchError`, naming the file, if any header differs from `names` (by default, the first file's
    header). This check scans the files, so callers that validate headers in their own scan disable `compare_files`.
    """
    lines = _read_first_splits(spark, path)
    expected = list(names) or _parse_first_header(lines, has_quotes)
    if not (expected and compare_files):
        return expected

    header_matches = F.first(_is_header(F.col("value"), expected, has_quotes)).alias(
        "agrees"
    )
    header_checks = lines.groupBy(F.col("_metadata.file_path")).agg(header_matches)
    for mismatch in header_checks.where(~F.col("agrees")).orderBy("file_path").take(1):
        raise _header_mismatch_error(
            lines,
            mismatch.file_path,
            expected,
            "the schema" if names else "the first file",
            has_quotes,
        )
    return expected


def read_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    has_quotes: bool = True,
) -> DataFrame:
    """Read records using `schema`, by default the header's `diary_schema`. Values that cannot be cast become null.

    Raises `SchemaMismatchError` for any type other than int, bigint, double or string.
    """
    if unsupported := [
        field.simpleString()
        for field in schema or ()
        if field.dataType not in _SPARK_TYPES.values()
    ]:
        raise SchemaMismatchError(
            f"a CSV column must be one of {', '.join(FIELD_TYPES)}, unlike {', '.join(unsupported)}"
        )
    names = _require_header(spark, path, schema.names if schema else (), has_quotes)
    numeric_fields = F.transform(
        "fields", lambda field: F.when(to_number(field).isNotNull(), field)
    )
    records = _records(read_lines(spark, path), names, has_quotes).withColumn(
        "numbers", numeric_fields
    )
    return _apply_schema(records, schema or diary_schema(names), has_quotes)


def read_with_inferred_schema(
    spark: SparkSession, path: str, has_quotes: bool = True
) -> DataFrame:
    """Read records, inferring the narrowest type that fits each column. Inference requires a full scan.

    Numbers are recognized as in `read_with_schema`; a single non-numeric value makes its column a string. The same
    scan validates the headers and raises `SchemaMismatchError` as `read_header` does.
    """
    names = _require_header(spark, path, (), has_quotes, compare_files=False)
    lines = read_lines(spark, path)
    sample_lines = (
        spark.read.text(path).toDF("raw_line").coalesce(1).limit(SAMPLE_LINE_COUNT)
    )
    ranks = _widen_type_ranks(
        [0] * len(names), _records(sample_lines, names, has_quotes)
    )
    ranks = _widen_type_ranks_from_files(spark, path, names, ranks, has_quotes)
    schema = StructType(
        [
            StructField(name, _SPARK_TYPES[FIELD_TYPES[rank]])
            for name, rank in zip(names, ranks)
        ]
    )
    return _apply_schema(
        _records(lines, names, has_quotes).withColumn("numbers", F.col("fields")),
        schema,
        has_quotes,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files as text into a `raw_line` column, for jobs that parse only the fields they need."""
    return spread(spark.read.text(path).toDF("raw_line"))


def _require_header(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    has_quotes: bool,
    compare_files: bool = True,
) -> list[str]:
    if not (names := read_header(spark, path, names, has_quotes, compare_files)):
        raise SchemaMismatchError(f"no file at {path} has a header")
    return names


def _read_first_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-blank lines of each file's first split. The first of these lines is the file's header."""
    return spark.read.text(path).where(
        (F.col("_metadata.file_block_start") == 0) & ~is_blank(F.col("value"))
    )


def _parse_first_header(lines: DataFrame, has_quotes: bool) -> list[str]:
    names = _extract_field_texts(_split_line(F.col("value"), has_quotes), has_quotes)
    return next((row[0] for row in lines.limit(1).select(names).collect()), [])


def _is_header(line: Column, names: Sequence[str], has_quotes: bool) -> Column:
    """Check whether a line's fields equal `names`. Only the few lines that contain the longest name are parsed."""
    is_candidate = line.contains(max(filter(str.isalnum, names), key=len, default=""))
    return is_candidate & (
        _extract_field_texts(_split_line(line, has_quotes), has_quotes)
        == constant_array(names, "string")
    )


def _header_mismatch_error(
    lines: DataFrame,
    file_path: str,
    names: Sequence[str],
    source: str,
    has_quotes: bool,
) -> SchemaMismatchError:
    header = _parse_first_header(
        lines.where(F.col("_metadata.file_path") == file_path), has_quotes
    )
    actual, expected = next(
        pair
        for pair in zip_longest(header, names, fillvalue="nothing")
        if pair[0] != pair[1]
    )
    return SchemaMismatchError(
        f"{file_path}: the header has {actual} where {source} has {expected}"
    )


def _split_line(line: Column, has_quotes: bool) -> Column:
    return split_quoted_fields(line) if has_quotes else split_fields(line)


def _extract_field_texts(fields: Column, has_quotes: bool) -> Column:
    return F.call_function(
        "transform", fields, F.expr(f"field -> {field_text_sql('field', has_quotes)}")
    )


def _records(lines: DataFrame, names: Sequence[str], has_quotes: bool) -> DataFrame:
    """Split each line into a `fields` array, skipping blank lines and headers."""
    line = F.col("raw_line")
    fields_df = lines.where(~is_blank(line)).select(
        evaluate_once(_split_line(line, has_quotes).alias("fields"))
    )
    return fields_df.where(_is_record(names, has_quotes))


def _is_record(names: Sequence[str], has_quotes: bool) -> Column:
    return _extract_field_texts(F.slice("fields", 1, 2), has_quotes) != constant_array(
        names[:2], "string"
    )


def _widen_type_ranks(ranks: Sequence[int], records: DataFrame) -> list[int]:
    """Widen each column's `type_rank` to fit all of its values in `records`."""
    value = F.trim("field")
    values = records.select(F.posexplode("fields").alias("place", "field")).where(
        ~value.isin("0", "")
    )
    # Collects at most one row per column.
    max_ranks = dict(
        values.where(F.col("place") < len(ranks))
        .groupBy("place")
        .agg(F.max(type_rank(value)))
        .collect()
    )
    return [max(rank, max_ranks.get(index, 0)) for index, rank in enumerate(ranks)]


def _widen_type_ranks_from_files(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    ranks: Sequence[int],
    has_quotes: bool,
) -> list[int]:
    """Widen `ranks` to fit all records at `path`, validating each file's header against `names` in the same scan."""
    line, value = F.col("value"), F.trim("field")
    line_no = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    ).alias("line_no")
    lines = spread(
        spark.read.text(path)
        .where(~is_blank(line))
        .select(line, "_metadata.file_path", line_no)
    )
    fields_to_check = F.when(
        ~matches_types_fast(line, ranks, has_quotes), _split_line(line, has_quotes)
    )
    annotated_lines = lines.withColumns(
        {"agrees": _is_header(line, names, has_quotes), "fields": fields_to_check}
    )

    fields = F.when(_is_record(names, has_quotes), F.slice("fields", 1, len(names)))
    values = annotated_lines.select(
        "file_path",
        "line_no",
        "agrees",
        F.posexplode_outer(fields).alias("place", "field"),
    )
    # Keep at least one row per line, since any line may be the first in its file.
    values = values.where((F.coalesce("place", F.lit(0)) == 0) | ~value.isin("0", ""))
    stats = values.groupingSets([["file_path"], ["place"]], "file_path", "place").agg(
        F.min_by("agrees", "line_no").alias("agrees"),
        F.max(F.when(value != "", type_rank(value))).alias("rank"),
    )

    # Header mismatches sort first. If there are none, the result has at most one row per column.
    mismatches_and_ranks = stats.where(
        F.when(F.isnull("file_path"), F.col("rank") > 0).otherwise(~F.col("agrees"))
    )
    widened = list(ranks)
    for row in mismatches_and_ranks.orderBy(F.asc_nulls_last("file_path")).take(
        len(names)
    ):
        if row.file_path:
            raise _header_mismatch_error(
                _read_first_splits(spark, path),
                row.file_path,
                names,
                "the first file",
                has_quotes,
            )
        widened[row.place] = max(ranks[row.place], row.rank)
    return widened


def _apply_schema(
    records: DataFrame, schema: StructType, has_quotes: bool
) -> DataFrame:
    """Select string columns from `fields` and cast the rest from `numbers`, which must hold only numeric fields."""

    def build_column_sql(index: int, column: StructField) -> str:
        if column.dataType == StringType():
            return f"nullif({field_text_sql(f'get(fields, {index})', has_quotes)}, '')"
        return f"try_cast(get(numbers, {index}) AS {column.dataType.simpleString()})"

    return records.selectExpr(
        [
            f"{build_column_sql(i, column)} AS {quoted(column.name)}"
            for i, column in enumerate(schema)
        ]
    )
