"""Tests for data quality checks and null imputation on the wide diaries table."""

import pyarrow.parquet as pq

from daytally.operators.summary import summarize
from daytally.plans.quality.days import find_implausible_days
from daytally.plans.quality.duckdb_sql import FILL_MISSING_MINUTES_SQL
from daytally.plans.quality.repair import fill_missing_minutes, impute_null_cells
from daytally.sources.tables import read_table
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.made_up import ACTIVITY_CODES, make_diary, frame


def test_implausible_day_check_at_boundary_values(spark):
    totals = [-1, 0, 1, 1445, 1446]
    diaries = [
        make_diary(total, t010101=total - 21, t050101=7, t020101=14, t500101=600)
        for total in totals
    ]
    summary = summarize(
        frame(spark, "diaries", [*diaries, make_diary(9, t010101=None)]), "tucaseid"
    )

    check = find_implausible_days(summary)
    assert (check.count, check.passed) == (3, False)
    assert collect_sorted_rows(check.days, "tucaseid") == [(-1,), (0,), (1446,)]
    assert find_implausible_days(summary.where("tucaseid IN (1, 9, 1445)")).passed


def test_missing_minutes_are_allocated_by_column_mean_with_equal_split_fallback(spark):
    diaries = [
        make_diary(1, t010101=300, t050101=100),
        make_diary(2, t010101=None, t050101=None, t020101=1040, t030101=-50),
        make_diary(3, t010101=300, t050101=100, t070101=None, t160101=None),
    ]
    assert collect_sorted_rows(impute_null_cells(frame(spark, "diaries", diaries))) == [
        (2, "t010101", 300.0),
        (2, "t050101", 100.0),
        (3, "t070101", 520.0),
        (3, "t160101", 520.0),
    ]


def test_repaired_table_is_deduplicated_and_changes_only_null_cells(
    spark, odd_dir, tmp_path
):
    diaries = read_table(spark, odd_dir, "diaries")
    imputed_rows = run_sql(odd_dir, FILL_MISSING_MINUTES_SQL).to_pylist()
    imputed_minutes = {
        (row["tucaseid"], row["activity_code"]): row["filled_minutes"]
        for row in imputed_rows
    }
    expected = [
        row
        | {
            code: imputed_minutes[row["tucaseid"], code]
            for code in ACTIVITY_CODES
            if row[code] is None
        }
        for row in diaries.distinct().toArrow().to_pylist()
    ]

    fill_missing_minutes(spark, odd_dir, store=str(tmp_path / "repaired"))
    repaired = spark.read.parquet(str(tmp_path / "repaired")).toArrow()
    assert_same_table(repaired, repaired.from_pylist(expected, repaired.schema))


def test_repaired_minutes_are_written_without_dictionary_encoding(spark, tmp_path):
    impute_null_cells(
        frame(spark, "diaries", [make_diary(case_id) for case_id in range(300)]),
        str(tmp_path / "repaired"),
    )
    row_group = pq.read_metadata(min(tmp_path.glob("repaired/*.parquet"))).row_group(0)
    columns = {
        column.path_in_schema: column
        for column in map(row_group.column, range(row_group.num_columns))
    }

    assert {
        (columns[code].has_dictionary_page, columns[code].compression)
        for code in ACTIVITY_CODES
    } == {(False, "ZSTD")}


def test_daily_totals_are_not_recomputed_per_null_cell(spark, capsys):
    imputed = impute_null_cells(
        frame(spark, "diaries", [make_diary(1, **dict.fromkeys(ACTIVITY_CODES))])
    )
    imputed.explain()

    assert "/ aggregate(" not in capsys.readouterr().out
    assert collect_sorted_rows(imputed) == [
        (1, code, 1440 / len(ACTIVITY_CODES)) for code in ACTIVITY_CODES
    ]


def test_imputation_preserves_null_ids_and_distinct_rows_with_the_same_id(
    spark, tmp_path
):
    over_24h = make_diary(1, t010101=None, t020101=2000)
    diaries = [
        over_24h,
        over_24h,
        make_diary(1, t050101=None),
        make_diary(None, t010101=None, t020101=-5),
        make_diary(2),
    ]
    imputed = impute_null_cells(
        frame(spark, "diaries", diaries), str(tmp_path / "repaired")
    )
    repaired = spark.read.parquet(str(tmp_path / "repaired"))

    assert collect_sorted_rows(imputed) == [
        (None, "t010101", 1440),
        (1, "t010101", 0),
        (1, "t050101", 1440),
    ]
    assert collect_sorted_rows(
        repaired, "tucaseid", "t010101", "t020101", "t050101"
    ) == [
        (None, 1440, -5, 0),
        (1, 0, 0, 1440),
        (1, 0, 2000, 0),
        (2, 0, 0, 0),
    ]
