"""Tests for parsing CSV text and reading CSV files. All malformed fields and lines are synthetic."""

import logging
import math
import random
import re
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally.functions.activities import SchemaMismatchError
from daytally.functions.csv_text import (
    matches_types_fast,
    split_quoted_fields,
    to_number,
    unquote_line,
)
from daytally.operators.csv_rows import (
    is_well_formed_fast,
    is_well_formed,
    validate_lines,
    summarize_lines,
    parse_typed_rows,
)
from daytally.operators.summary import summarize
from daytally.plans.report.from_csv import run_csv_report, summarize_csv
from daytally.sources.csv_files import (
    SAMPLE_LINE_COUNT,
    diary_schema,
    read_with_schema,
    read_with_inferred_schema,
)
from daytally.sources.tables import read_table
from tests.comparing import assert_same_table, collect_sorted_rows

HEADER = "tucaseid,telfs,tesex,teage,t010101,t050101,t120303,t500101"
VALID_NUMBERS = {"0": 0.0, " -1 ": -1.0, "+22.5": 22.5, "4.8e+02": 480.0, "007": 7.0}
INVALID_NUMBERS = [
    "",
    " ",
    ".5",
    "5.",
    "1d",
    "0x10",
    "NaN",
    "Infinity",
    "1e999",
    "1:30",
    "1 2",
    "\t1",
    "1\n",
    "٤٢",
]


def write_files(directory, *files: list[str]) -> str:
    for index, lines in enumerate(files):
        (directory / f"{index}.csv").write_text("\n".join(lines) + "\n")
    return str(directory)


def test_to_number_accepts_only_valid_numeric_formats(spark):
    fields_df = spark.createDataFrame(
        [(text,) for text in [*VALID_NUMBERS, *INVALID_NUMBERS]], "field string"
    )
    assert dict(
        fields_df.select("field", to_number(F.col("field"))).collect()
    ) == VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS)


def test_numeric_parsing_matches_reference_for_all_short_fields(spark):
    def reference_parse(text: str) -> float | None:
        is_number = re.fullmatch(
            r" *[+-]?[0-9]+(\.[0-9]+)?(e[+-]?[0-9]+)? *", text
        ) and math.isfinite(float(text))
        return float(text) if is_number else None

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("09.e+- d", repeat=length)
    ]
    lines_df = spark.createDataFrame(
        pa.table({"field": texts, "raw_line": [f"1,{text},{text}" for text in texts]})
    )
    columns = ["id", "teage", "t010101"]
    result_df = validate_lines(lines_df, columns).select(
        "field",
        to_number(F.col("field")),
        is_well_formed(),
        is_well_formed_fast(columns),
    )

    for text, number, well_formed, well_formed_fast in result_df.collect():
        assert number == reference_parse(text)
        assert well_formed == (number is not None or not text.strip())
        assert well_formed_fast == (well_formed and not re.search("e[0-9]{3}", text))


def test_malformed_field_does_not_affect_other_fields(spark):
    raw_lines = ["id,a,b", " 01 ,x,2", ",1", "3,1,2,surplus", "  ", None]
    lines_df = spark.createDataFrame([(line,) for line in raw_lines], "raw_line string")
    assert collect_sorted_rows(parse_typed_rows(lines_df, ["id", "a", "b"])) == [
        (None, 1.0, None),
        ("01", None, 2.0),
        ("3", 1.0, 2.0),
    ]


def test_summarize_lines_matches_summary_of_typed_rows(spark):
    rng = random.Random(1)
    columns_to_shuffle = [
        "telfs",
        "tesex",
        "teage",
        *[f"t{category:02}{n:04}" for category in (1, 2, 5, 50) for n in range(9)],
    ]
    columns = [
        "id",
        *rng.sample(columns_to_shuffle, len(columns_to_shuffle)),
        *[f"t12{n:04}" for n in range(30)],
    ]
    fields = (
        ["0"] * 600
        + ["1", "30", "00", "0.5", " 7 "] * 20
        + ["", "|", "1|2", "$1", "\\", "0\n", "é"]
    )
    raw_lines = [
        ",".join(
            rng.choices(fields, k=len(columns) + rng.choice([0, 0, 0, -1, -40, 3]))
        )
        for _ in range(2000)
    ]
    lines_df = spark.createDataFrame(
        pa.table({"line_id": range(len(raw_lines)), "raw_line": raw_lines})
    )

    expected_df = summarize(parse_typed_rows(lines_df, columns, "line_id"), "line_id")
    assert_same_table(
        summarize_lines(lines_df, columns, "line_id").toArrow(), expected_df.toArrow()
    )


def test_full_width_diaries_round_trip_through_csv(spark, small_dir, tmp_path):
    diaries_df = read_table(spark, small_dir, "diaries")
    path = str(tmp_path / "csv")
    diaries_df.write.csv(path, header=True)

    parsed_df = read_with_schema(spark, path)
    assert parsed_df.schema == diary_schema(diaries_df.columns)
    original = diaries_df.toArrow()
    parsed = parsed_df.toArrow()
    assert_same_table(parsed, original.cast(parsed.schema))
    assert_same_table(read_with_inferred_schema(spark, path).toArrow(), original)


@pytest.mark.parametrize("infer_schema", [False, True])
@pytest.mark.parametrize("odd_line", ["", "3,1,1,30,N/A,60"])
def test_csv_report_aggregates_multiple_files(
    spark, tmp_path, capsys, caplog, infer_schema, odd_line
):
    path = write_files(
        tmp_path,
        [HEADER, "1,1,1,30,600,60,780,0", odd_line],
        [HEADER, "2,3,2,22.5,540,0,840,60"],
    )
    with caplog.at_level(logging.INFO, "daytally"):
        report_df = run_csv_report(spark, path, infer_schema=infer_schema)

    assert [tuple(row) for row in report_df.collect()] == [
        ("not working", "female", "elder", 9.0, 0.0, 14.0),
        ("working", "male", "active", 10.0, 1.0, 13.0),
    ]
    assert "|not working|female|elder |" in capsys.readouterr().out
    assert "tucaseid, telfs, tesex, teage, t500101" in caplog.text


@pytest.mark.parametrize("infer_schema", [False, True])
def test_quotes_are_honored_by_default(spark, tmp_path, infer_schema):
    quoted_header = ",".join(f'"{name}"' for name in HEADER.split(","))
    files = [HEADER, '"one, two","1",1,30, "600" ,"1,5",780,0'], [
        quoted_header,
        '2,1,1,30,"",60,0,"',
    ]
    path = write_files(tmp_path, *files)

    assert collect_sorted_rows(
        summarize_csv(spark, path, infer_schema=infer_schema)
    ) == [
        ("working", "male", "active", None, 1.0, 0.0),
        ("working", "male", "active", 10.0, None, 13.0),
    ]


def test_quoting_preserves_values_and_inferred_types(spark, tmp_path):
    unquoted_lines = [
        "id,text,small,large,real",
        r'1,C:\\a "b",7,1,2',
        "2,,,3000000000,2.5",
    ]
    path = write_files(
        tmp_path,
        unquoted_lines,
        ['"id", text,small,large,real', r'"3","a, \"b\" ""c""","-7","","1e3"'],
    )
    df = read_with_inferred_schema(spark, path)

    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "string",
        "int",
        "bigint",
        "double",
    ]
    assert collect_sorted_rows(df) == [
        (1, r'C:\\a "b"', 7, 1, 2),
        (2, None, None, 3e9, 2.5),
        (3, 'a, "b" "c"', -7, None, 1e3),
    ]


def test_unquote_line_matches_split_quoted_fields(spark):
    raw_lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('0," \\', repeat=length)
    ]
    raw_lines += ['"0",' * 9 + line + ",0" * 17 for line in raw_lines[:800]]
    line_col = F.col("line")
    lines_df = spark.createDataFrame(pa.table({"line": raw_lines}))

    for line, fields, unquoted in lines_df.select(
        line_col, split_quoted_fields(line_col), unquote_line(line_col)
    ).collect():
        assert [field.strip().replace(",", ";") for field in fields] == list(
            map(str.strip, unquoted.split(","))
        ), line


def test_fast_type_check_rejects_lines_that_may_widen_a_type(spark):
    matching_lines = ['1,"a, b",2.5' + ",0" * 9, '"","","3"' + ',"0"' * 8 + ',"-7"']
    widening_candidates = [
        "1.5,a,2" + ",0" * 9,
        '1,"a,2' + ",0" * 9 + ',",x',
        "1,a,2" + ",0" * 8 + ",3000000000",
    ]
    lines_df = spark.createDataFrame(
        pa.table({"line": matching_lines + widening_candidates})
    )
    matched_df = lines_df.where(
        matches_types_fast(F.col("line"), [0, 3, 2] + [0] * 9, has_quotes=True)
    )

    assert [row.line for row in matched_df.collect()] == matching_lines


@pytest.mark.parametrize("has_quotes, last_type", [(True, "int"), (False, "string")])
def test_record_outside_sample_widens_inferred_types(
    spark, tmp_path, has_quotes, last_type
):
    path = write_files(
        tmp_path,
        ["a,b,c,d", *["1,2,3,4"] * 3 * SAMPLE_LINE_COUNT, '2147483648,0.5,5.,"0"'],
    )
    df = read_with_inferred_schema(spark, path, has_quotes)

    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        last_type,
    ]
    assert df.count() == 3 * SAMPLE_LINE_COUNT + 1


def test_headers_and_types_are_checked_in_one_pass(spark, tmp_path):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    path = write_files(tmp_path, *[[HEADER, *["1,1,1,30,600,60,780,0"] * 20_000]] * 4)
    input_bytes = sum(file.stat().st_size for file in tmp_path.iterdir())
    bytes_before = get_bytes_read()
    read_with_inferred_schema(spark, path)

    assert input_bytes <= get_bytes_read() - bytes_before < 1.5 * input_bytes


@pytest.mark.parametrize("splits", [1, 8])
def test_inference_ignores_blank_lines_repeated_headers_and_extra_fields(
    spark, tmp_path, splits
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", splits)
    edge_case_lines = [
        "a,b,c",
        "a,b,other",
        " ",
        ",2.5",
        '"", 0 ,3000000000,surplus',
        "0",
    ]
    path = write_files(
        tmp_path,
        ["", "a,b,c", *["1,2,3"] * SAMPLE_LINE_COUNT, *edge_case_lines],
        [" "],
        ['"a","b","c"'],
    )
    df = read_with_inferred_schema(session, path)

    assert [dtype for _, dtype in df.dtypes] == ["int", "double", "bigint"]
    assert collect_sorted_rows(df) == [
        (None, 0, 3e9),
        (None, 2.5, None),
        (0, None, None),
        *[(1, 2, 3)] * SAMPLE_LINE_COUNT,
    ]

    (tmp_path / "late.csv").write_text("\n0, \na,b,c\n")
    with pytest.raises(
        SchemaMismatchError,
        match=r"late\.csv: the header has 0 where the first file has a",
    ):
        read_with_inferred_schema(session, path)


def test_splits_on_every_comma_when_quoting_is_disabled(spark, tmp_path):
    path = write_files(tmp_path, [HEADER, '"9,1,1,30,600,60,780,0"'])
    assert collect_sorted_rows(summarize_csv(spark, path, has_quotes=False)) == [
        ("working", "male", "active", 10.0, 1.0, 13.0)
    ]
    assert collect_sorted_rows(
        read_with_schema(spark, path, has_quotes=False), "tucaseid", "t500101"
    ) == [('"9', None)]


@pytest.mark.parametrize("infer_schema", [False, True])
def test_declared_and_inferred_schemas_parse_numbers_identically(
    spark, tmp_path, infer_schema
):
    files = [HEADER, "1,1,1,30,600,60,780,0"], [
        HEADER,
        "2,1,1,30,NaN,120.,.5,0",
        "3,1d,1,30,0,0,0,0",
    ]
    report_df = run_csv_report(
        spark, write_files(tmp_path, *files), infer_schema=infer_schema
    )
    assert collect_sorted_rows(report_df) == [
        ("working", "male", "active", 10.0, 1.0, 13.0)
    ]


@pytest.mark.parametrize(
    "options", [{}, {"infer_schema": True}, {"schema": diary_schema(HEADER.split(","))}]
)
@pytest.mark.parametrize(
    "first_line",
    [HEADER.replace("t010101,t050101", "t050101,t010101"), "1,1,1,30,0,0,0,0"],
)
def test_header_mismatch_error_includes_file_name(spark, tmp_path, options, first_line):
    valid_lines = [HEADER, *["1,1,1,30,600,60,780,0"] * 50]
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    with pytest.raises(SchemaMismatchError, match=r"/1\.csv: the header has"):
        summarize_csv(
            small_split_session,
            write_files(tmp_path, valid_lines, [first_line, HEADER], valid_lines, [""]),
            **options,
        )


def test_applies_declared_numeric_types_and_rejects_non_numeric_types(spark, tmp_path):
    def build_schema(sleep_type: str) -> StructType:
        types = dict.fromkeys(HEADER.split(","), "double") | {"t010101": sleep_type}
        return StructType.fromDDL(", ".join(map(" ".join, types.items())))

    path = write_files(
        tmp_path, [HEADER, "1,1,1,30,600,0,0,0"], [HEADER, "2,1,1,30,7.5,7.5,0,0"]
    )
    assert collect_sorted_rows(
        summarize_csv(spark, path, build_schema("int")), "primary_needs", "work"
    ) == [(None, 0.125), (10.0, 0.0)]
    for unsupported_type in ("string", "date"):
        with pytest.raises(SchemaMismatchError, match="t010101"):
            summarize_csv(spark, path, build_schema(unsupported_type))


def test_rejects_files_missing_an_activity_class(spark, tmp_path):
    path = write_files(tmp_path, [HEADER.replace("t050101", "T050101")])
    with pytest.raises(SchemaMismatchError, match="no column for class 'work'"):
        run_csv_report(spark, path)


def test_rejects_column_order_that_differs_from_schema(spark, tmp_path):
    path = write_files(tmp_path, [HEADER.replace("tesex,teage", "teage,tesex")])
    with pytest.raises(
        SchemaMismatchError, match="the header has teage where the schema has tesex"
    ):
        run_csv_report(spark, path, diary_schema(HEADER.split(",")))
