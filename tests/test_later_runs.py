"""Tests that incremental jobs resume from stored state and read only unprocessed files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daytally.plans.deliveries.load import csv_load_by_year
from daytally.plans.report.partials import report_from_partials
from daytally.plans.revisions.editions import report_incremental_refresh
from daytally.plans.revisions.upsert import revisions_upsert
from daytally.sources.intake import Arrivals
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    to_arrow_table,
    make_diary,
    generate_edge_case_tables,
    write_tables,
)
from tests.statements import SQL_BY_JOB
from tests.stopping import stopped_at_write

INCREMENTAL_TABLES = {
    revisions_upsert: ["diaries", "diary_revisions"],
    report_incremental_refresh: ["diaries", "diary_revisions"],
    report_from_partials: ["diaries"],
    csv_load_by_year: ["diary_lines"],
}


@pytest.fixture
def files_read(monkeypatch) -> list[str]:
    file_names, original_read = [], Arrivals.rows

    def read_and_track_files(*args):
        df = original_read(*args)
        file_names.extend(Path(file).name for file in df.inputFiles())
        return df

    monkeypatch.setattr(Arrivals, "rows", read_and_track_files)
    return file_names


@pytest.mark.parametrize("job", INCREMENTAL_TABLES, ids=lambda job: job.__name__)
def test_reads_only_new_files_and_includes_late_arriving_rows(
    spark, tmp_path, files_read, job
):
    tables = generate_edge_case_tables()
    incremental_tables = INCREMENTAL_TABLES[job]
    store_dir = tmp_path / "store"
    data_dir = write_tables(
        tables | {name: tables[name][::2] for name in incremental_tables},
        tmp_path / "some data",
    )
    job(spark, data_dir, str(store_dir))
    paths_before = set(store_dir.rglob("*"))
    files_read.clear()

    assert_matches_sql(job(spark, data_dir, str(store_dir)), data_dir, SQL_BY_JOB[job])
    assert (files_read, set(store_dir.rglob("*"))) == ([], paths_before)

    write_tables(
        {name: tables[name][1::2] for name in incremental_tables}, Path(data_dir)
    )
    with stopped_at_write(1, published=True):
        job(spark, data_dir, str(store_dir))
    assert_matches_sql(job(spark, data_dir, str(store_dir)), data_dir, SQL_BY_JOB[job])
    assert set(files_read) == {"part-1.parquet"}


def test_rewritten_diaries_replace_their_totals_and_preserve_other_years(
    spark, tmp_path
):
    def compute_cumulative_counts(data_dir: str) -> list[tuple]:
        return collect_sorted_rows(
            report_from_partials(spark, data_dir, str(tmp_path / "store")),
            "through_year",
            "diary_rows",
        )

    first_dir = write_tables(
        {"diaries": [make_diary(1, tuyear=2019), make_diary(2)]}, tmp_path / "first"
    )
    assert compute_cumulative_counts(first_dir) == [(2019, 1), (2020, 2)]

    rewritten_table = to_arrow_table(
        "diaries", [make_diary(1, tuyear=2018), make_diary(2), make_diary(3)]
    )
    pq.write_table(rewritten_table, f"{first_dir}/diaries.parquet/part-0.parquet")
    assert compute_cumulative_counts(first_dir) == [(2018, 1), (2020, 3)]
    assert compute_cumulative_counts(
        write_tables({"diaries": [make_diary(2)]}, tmp_path / "second")
    ) == [(2018, 1), (2020, 2)]
