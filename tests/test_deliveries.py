"""Tests for landing, validating and loading deliveries. All malformed lines are synthetic."""

import pytest

from daytally.plans.deliveries.conflicts import find_conflicts
from daytally.plans.deliveries.drift import detect_delivery_drift
from daytally.plans.deliveries.landing import land_files
from daytally.plans.deliveries.load import DiaryArchive
from daytally.plans.deliveries.quarantine import quarantine_lines
from daytally.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.made_up import DIARY_COLUMNS, to_csv_line, make_delivery, make_diary, frame
from tests.stopping import stopped_at_write

EARLY_DELIVERY = make_delivery(
    "early.csv",
    [
        to_csv_line(make_diary(1, tuyear=2019, t010101=1)),
        to_csv_line(make_diary(2)),
        "cut,short",
    ],
    1,
    day=1,
)
LATE_DELIVERY = make_delivery(
    "late.csv",
    [
        to_csv_line(make_diary(1, tuyear=2021, t010101="2e000")),
        to_csv_line(make_diary(3, tuyear=20.5)),
    ],
    10,
    day=2,
)
EXPECTED_LOADED_ROWS = [("1", 2021, 2.0), ("2", 2020, 0.0), ("3", -1, 0.0)]


def test_landing_numbers_lines_across_splits_and_skips_landed_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    data_dir = str(tmp_path / "data")
    input_dir.mkdir()
    raw_lines = [
        f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)
    ] + ["last"]
    (input_dir / "a.csv").write_text("\n".join(raw_lines))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")

    assert land_files(small_split_session, str(input_dir), data_dir) == 400
    (input_dir / "b.csv").write_text("only\n")
    assert land_files(spark, str(input_dir), data_dir) == 1

    expected = [
        (line_no, "a.csv", line_no, line) for line_no, line in enumerate(raw_lines, 1)
    ] + [(401, "b.csv", 1, "only")]
    assert (
        collect_sorted_rows(
            read_table(spark, data_dir, "diary_lines").drop("received_at")
        )
        == expected
    )


def test_landing_ingests_appended_lines_and_rejects_modified_lines(spark, tmp_path):
    file = tmp_path / "inbox" / "a [1].csv"
    data_dir = str(tmp_path / "data")
    file.parent.mkdir()

    def write_and_land(*lines: str) -> int:
        file.write_text("\n".join(lines))
        return land_files(spark, str(file.parent), data_dir)

    assert [
        write_and_land("a", "b"),
        write_and_land("a", "b", "c", "d"),
        write_and_land("a", "b", "c", "d"),
    ] == [2, 2, 0]
    with pytest.raises(ValueError, match="has changed since it was landed"):
        write_and_land("a", "x", "c", "d", "e")
    assert collect_sorted_rows(
        read_table(spark, data_dir, "diary_lines"), "line_no", "raw_line"
    ) == list(enumerate("abcd", 1))


def test_drift_baseline_includes_all_strictly_earlier_deliveries(spark):
    def build_delivery(file_no: int, day: int, *minutes: float) -> list[dict]:
        return make_delivery(
            f"{file_no}.csv",
            [to_csv_line(make_diary(1, t050101=value)) for value in minutes],
            100 * file_no,
            day,
        )

    deliveries = [
        build_delivery(1, 1, *[0, 10] * 5),
        build_delivery(2, 1, *[10.9, 20] * 5),
        build_delivery(3, 2, 10, 10),
        build_delivery(4, 3, *[30] * 9),
    ]
    drift_df = detect_delivery_drift(
        frame(spark, "diary_lines", sum(deliveries, [])), DIARY_COLUMNS
    ).where("activity_class = 'work'")

    assert collect_sorted_rows(drift_df.drop("activity_class")) == [
        ("1.csv", 10, 0, None, False),
        ("2.csv", 10, 0, None, False),
        ("3.csv", 2, 20, 0.25, False),
        ("4.csv", 9, 22, 1.0, True),
    ]


def test_landing_rejects_duplicate_file_names(spark, tmp_path):
    for office in ("north", "south"):
        (tmp_path / office).mkdir()
        (tmp_path / office / "a.csv").write_text("line\n")
    with pytest.raises(ValueError, match="called a.csv"):
        land_files(spark, f"{tmp_path}/*/a.csv", str(tmp_path / "data"))


def test_quarantine_records_first_failure_reason_and_raw_line(spark, tmp_path):
    invalid_cases = [
        (" ", "blank", None),
        ("x,y", "field_count", None),
        (to_csv_line(make_diary("-1", teage="old")), "bad_id", None),
        (
            to_csv_line(make_diary(1, t010101=-1, t020101="N/A", t050101="?")),
            "not_numeric",
            "t020101",
        ),
        (
            to_csv_line(make_diary(1, teage=-1, t030101=1440.5, t050101=-1)),
            "minutes_range",
            "t030101",
        ),
    ]
    valid_line = to_csv_line(make_diary(1, t010101=1440, t020101=None))
    lines_df = frame(
        spark,
        "diary_lines",
        make_delivery(
            "a.csv",
            [
                ",".join(DIARY_COLUMNS),
                valid_line,
                *[line for line, _, _ in invalid_cases],
            ],
        ),
    )

    result = quarantine_lines(lines_df, DIARY_COLUMNS, str(tmp_path / "lines"))

    assert collect_sorted_rows(
        result.rejected, "raw_line", "reason", "bad_column"
    ) == sorted(invalid_cases)
    assert collect_sorted_rows(result.accepted, "raw_line") == [(valid_line,)]


@pytest.mark.parametrize(
    "runs",
    [
        [EARLY_DELIVERY + LATE_DELIVERY],
        [EARLY_DELIVERY, LATE_DELIVERY],
        [LATE_DELIVERY, EARLY_DELIVERY, LATE_DELIVERY],
    ],
)
def test_load_is_order_independent(spark, tmp_path, runs):
    archive = DiaryArchive(spark, str(tmp_path))
    for lines in runs:
        archive.load(frame(spark, "diary_lines", lines), DIARY_COLUMNS)

    assert set(DIARY_COLUMNS) < set(archive.records().columns)
    assert (
        collect_sorted_rows(archive.records(), "tucaseid", "survey_year", "t010101")
        == EXPECTED_LOADED_ROWS
    )
    assert collect_sorted_rows(archive.invalid_lines(), "raw_line", "reason") == [
        ("cut,short", "field_count")
    ]


def test_interrupted_load_can_be_retried(spark, tmp_path):
    archive = DiaryArchive(spark, str(tmp_path))
    archive.load(frame(spark, "diary_lines", EARLY_DELIVERY), DIARY_COLUMNS)
    with stopped_at_write(2):
        archive.load(frame(spark, "diary_lines", LATE_DELIVERY), DIARY_COLUMNS)
    assert collect_sorted_rows(archive.records(), "tucaseid", "survey_year") == [
        ("1", 2019),
        ("2", 2020),
    ]

    archive.load(frame(spark, "diary_lines", LATE_DELIVERY), DIARY_COLUMNS)
    assert (
        collect_sorted_rows(archive.records(), "tucaseid", "survey_year", "t010101")
        == EXPECTED_LOADED_ROWS
    )


def test_conflict_detection_compares_parsed_values(spark):
    records = [
        make_diary(1, t010101=480),
        make_diary(1, t010101="4.8e2"),
        make_diary(2),
        make_diary(2),
        make_diary(2, teage=31, t050101=None),
    ]
    lines_df = frame(
        spark,
        "diary_lines",
        make_delivery("a.csv", [to_csv_line(record) for record in records]),
    )
    assert collect_sorted_rows(find_conflicts(lines_df, DIARY_COLUMNS)) == [
        ("2", 3, 2, 1, 2, "teage")
    ]
