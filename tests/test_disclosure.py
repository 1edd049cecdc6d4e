"""Tests for small-group suppression, the k-anonymized public-use file and data erasure."""

import re
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from daytally.plans.disclosure import release
from daytally.plans.disclosure.duckdb_sql import WITHDRAWAL_ERASURE_SQL
from daytally.plans.disclosure.erasure import TABLES, ErasedCopies, withdrawal_erasure
from daytally.plans.disclosure.release import (
    QUASI_IDENTIFIERS,
    validate_k_anonymity,
    release_diaries,
)
from daytally.plans.disclosure.suppression import (
    DisclosureError,
    find_exposed_groups,
    suppress_small_groups,
)
from daytally.plans.duckdb_sql import AGE_SQL
from daytally.sources.sinks import write_and_read
from daytally.sources.tables import read_table
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql
from tests.made_up import ACTIVITY_CODES, make_diary, frame, write_tables
from tests.stopping import stopped_at_write
from tests.test_revisions import make_revision


def test_suppressed_group_cannot_be_recovered_by_differencing(spark):
    men = [make_diary(case_id, t010101=600) for case_id in range(5)]
    women = [make_diary(case_id, tesex=2, t010101=540) for case_id in range(10, 14)]
    diaries_df = frame(
        spark, "diaries", [*men, *men, *women, make_diary(20, teage=70, t010101=0)]
    )
    report_df = suppress_small_groups(diaries_df, min_respondents=3)

    assert collect_sorted_rows(
        report_df.where("working = 'all'"),
        "sex",
        "age",
        "status",
        "respondents",
        "primary_needs",
    ) == [
        ("all", "active", "hidden", None, None),
        ("all", "all", "shown", 10, 8.6),
        ("all", "elder", "small", None, None),
        ("female", "active", "shown", 4, 9.0),
        ("female", "all", "shown", 4, 9.0),
        ("male", "active", "hidden", None, None),
        ("male", "all", "shown", 6, 8.3),
        ("male", "elder", "small", None, None),
    ]
    assert find_exposed_groups(
        {("all",): "shown", ("male",): "shown", ("female",): "small"}
    ) == [("female",)]


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_release_matches_iterative_quasi_identifier_suppression(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    respondents = {
        row["tucaseid"]: row
        for row in run_sql(
            data_dir, f"SELECT *, {AGE_SQL} AS age FROM diaries"
        ).to_pylist()
    }
    expected = dict.fromkeys(respondents, (None, None))
    for level, suppressed_column in enumerate(
        ["tucaseid", "teage", "ptdtrace", "trchildnum", "peeduca", "tuyear"]
    ):
        pending_ids = [
            case_id for case_id in respondents if expected[case_id][0] is None
        ]
        respondents |= {
            case_id: respondents[case_id] | {suppressed_column: None}
            for case_id in pending_ids
        }
        profiles = {
            case_id: tuple(map(respondents[case_id].get, QUASI_IDENTIFIERS))
            for case_id in pending_ids
        }
        counts = Counter(profiles.values())
        expected |= {
            case_id: (level, counts[profile])
            for case_id, profile in profiles.items()
            if counts[profile] >= 5
        }

    crosswalk_rows = release_diaries(
        read_table(spark, data_dir, "diaries"), str(tmp_path / "out")
    ).collect()
    written_rows = spark.read.parquet(f"{tmp_path}/out/released").toArrow().to_pylist()
    released_by_id = {row.pop("release_id"): row for row in written_rows}

    assert sorted(row[:3] for row in crosswalk_rows) == sorted(
        (case_id, *level_and_count) for case_id, level_and_count in expected.items()
    )
    for row in filter(lambda row: row.detail_level is not None, crosswalk_rows):
        public_row = released_by_id.pop(row.release_id)
        assert (
            public_row.items() <= respondents[row.tucaseid].items()
            and {*QUASI_IDENTIFIERS, ACTIVITY_CODES[0]} <= public_row.keys()
        )
        assert all(
            name in QUASI_IDENTIFIERS or name[1:].isdigit() for name in public_row
        )
    assert not released_by_id


def test_release_ids_are_reproducible_only_with_same_secret(spark, tmp_path):
    diaries_df = frame(spark, "diaries", [make_diary(case_id) for case_id in range(9)])
    # Dummy secrets for testing only.
    first_ids, same_secret_ids, other_secret_ids = (
        collect_sorted_rows(
            release_diaries(diaries_df, f"{tmp_path}/{run}", secret),
            "tucaseid",
            "release_id",
        )
        for run, secret in enumerate(["pepper", "pepper", "salt"])
    )

    assert first_ids == same_secret_ids != sorted(
        first_ids, key=lambda row: row[1]
    ) and not set(first_ids) & set(other_secret_ids)
    with pytest.raises(DisclosureError, match="1 profiles"):
        validate_k_anonymity(
            spark.read.parquet(f"{tmp_path}/0/released"), min_lookalikes=10
        )


def test_release_keeps_null_ids_and_distinct_rows_with_same_id(spark, tmp_path):
    shared_profile_rows = [
        make_diary(1, t010101=1),
        make_diary(1, t010101=1),
        make_diary(1, t010101=None),
        make_diary(None, t010101=3),
    ]
    unique_profile_rows = [
        make_diary(1, teage=31, t010101=4),
        make_diary(2, teage=32, t010101=5),
        make_diary(3, teage=None, t010101=6),
    ]
    crosswalk_df = release_diaries(
        frame(spark, "diaries", shared_profile_rows + unique_profile_rows),
        str(tmp_path / "out"),
        min_lookalikes=2,
    )
    released_df = spark.read.parquet(f"{tmp_path}/out/released")
    joined_df = released_df.join(
        crosswalk_df.select("tucaseid", "release_id").distinct(), "release_id", "left"
    )

    expected_levels = [
        (None, 0, 3),
        (1, 0, 3),
        (1, 0, 3),
        (1, 1, 2),
        (2, 1, 2),
        (3, None, None),
    ]
    assert (
        collect_sorted_rows(crosswalk_df, "tucaseid", "detail_level", "lookalikes")
        == expected_levels
    )
    expected_diaries = [
        (None, 30, 3),
        (1, None, 4),
        (1, 30, None),
        (1, 30, 1),
        (2, None, 5),
    ]
    assert (
        collect_sorted_rows(joined_df, "tucaseid", "teage", "t010101")
        == expected_diaries
    )
    assert release_diaries(
        frame(spark, "diaries", []), str(tmp_path / "empty")
    ).isEmpty()


def test_files_are_sorted_by_release_id_without_shuffling_that_column(
    spark, tmp_path, tight_limits, monkeypatch, capsys
):
    def explain_and_write(df, path):
        df.explain("formatted")
        return write_and_read(df, path)

    monkeypatch.setattr(release, "write_and_read", explain_and_write)
    release_diaries(
        frame(spark, "diaries", [make_diary(case_id) for case_id in range(90)]),
        str(tmp_path / "out"),
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    ids_per_file = [
        pq.read_table(file)["release_id"].to_pylist()
        for file in tmp_path.glob("out/released/*.parquet")
    ]

    assert set(re.findall(r"(cells|value|release_id)#", str(exchange_inputs))) == {
        "value"
    }
    assert (
        ids_per_file == list(map(sorted, ids_per_file))
        and sum(map(len, ids_per_file)) == 90
    )


def test_erasure_handles_interrupted_run_and_later_withdrawal(spark, tmp_path):
    withdrawn = {"tucaseid": 1}
    reinstated = {"tucaseid": 2}
    tables = {
        "diaries": [make_diary(1), make_diary(1), make_diary(2), make_diary(3)],
        "episodes": [withdrawn, reinstated],
        "replicate_factors": [reinstated],
        "diary_revisions": [
            make_revision(1, 2, withdrawn, True),
            make_revision(2, 1, make_diary(1)),
            make_revision(3, 1, reinstated, True),
        ],
    }
    write_tables(
        {"diary_revisions": [make_revision(4, 1, make_diary(2))]}, tmp_path / "data"
    )
    data_dir = write_tables(tables, tmp_path / "data")
    store_dir = str(tmp_path / "store")

    def read_stored_ids() -> set[int]:
        stored_df = spark.read.schema("tucaseid bigint").parquet(
            *(f"{store_dir}/{name}/data/*" for name in TABLES)
        )
        return {row.tucaseid for row in stored_df.collect()}

    with stopped_at_write(2):
        withdrawal_erasure(spark, data_dir, store_dir)
    assert_matches_sql(
        withdrawal_erasure(spark, data_dir, store_dir), data_dir, WITHDRAWAL_ERASURE_SQL
    )
    assert read_stored_ids() == {2, 3}
    audit_df = ErasedCopies(spark, store_dir).record.read()
    assert collect_sorted_rows(audit_df) == [
        ("diaries", 1, 2),
        ("diary_revisions", 1, 2),
        ("episodes", 1, 1),
    ]

    write_tables(
        {"diary_revisions": [make_revision(5, 3, {"tucaseid": 3}, True)]},
        tmp_path / "data",
    )
    with pytest.raises(DisclosureError, match="delete these") as exc_info:
        withdrawal_erasure(spark, data_dir, store_dir)
    for stale_dir in filter(
        lambda token: token.startswith(store_dir), str(exc_info.value).split()
    ):
        shutil.rmtree(stale_dir)
    assert read_stored_ids() == {2}

    paths_before = set(tmp_path.glob("store/**/*"))
    assert_matches_sql(
        withdrawal_erasure(spark, data_dir, store_dir), data_dir, WITHDRAWAL_ERASURE_SQL
    )
    assert set(tmp_path.glob("store/**/*")) == paths_before
