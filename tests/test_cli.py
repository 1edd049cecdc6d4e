"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from daytally.cli import EXIT_BAD_INPUT, EXIT_CHECK_FAILED, main
from daytally.jobs import discover_jobs
from tests.made_up import DIARY_COLUMNS, to_csv_line, make_diary, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def csv_file(tmp_path):
    path = tmp_path / "diaries.csv"
    path.write_text(
        f"{','.join(DIARY_COLUMNS)}\n{to_csv_line(make_diary(1, t010101=630, t050101=810))}\n"
    )
    return path


def test_jobs_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert job_descriptions.keys() == discover_jobs().keys()


def test_report_prints_group_means(csv_file, capsys):
    assert main(["report", str(csv_file)]) == 0
    assert "|working|male|active|10.5         |13.5|0.0  |" in capsys.readouterr().out


def test_job_reads_landed_files(spark, csv_file, tmp_path):
    data_dir = write_tables({"diaries": []}, tmp_path / "data")
    output_dir = str(tmp_path / "counts")

    assert main(["land", str(csv_file), data_dir]) == 0
    assert (
        main(
            [
                "run",
                "csv_load_by_year",
                data_dir,
                "--store",
                str(tmp_path / "archive"),
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert [tuple(row) for row in spark.read.parquet(output_dir).collect()] == [
        (2020, 1, 1, 1440.0)
    ]


@pytest.mark.parametrize("minutes, status", [(1440, 0), (1446, EXIT_CHECK_FAILED)])
def test_check_exit_code_reflects_validation_result(tmp_path, minutes, status):
    assert (
        main(
            [
                "check",
                write_tables({"diaries": [make_diary(1, t010101=minutes)]}, tmp_path),
            ]
        )
        == status
    )


def test_invalid_input_exits_with_error_message(csv_file, capsys):
    csv_file.write_text("tucaseid,telfs,tesex,teage,t010101\n")
    error_cases = {
        "no column for class 'work'": ["report", str(csv_file)],
        "there is no job 'naps'": ["run", "naps", "data"],
        "takes no --store": ["run", "work_by_sex", "data", "--store", "kept"],
    }
    for message, argv in error_cases.items():
        with pytest.raises(SystemExit) as exc_info:
            main(argv)
        assert exc_info.value.code == EXIT_BAD_INPUT
        assert message in capsys.readouterr().err
