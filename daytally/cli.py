"""Command-line interface. See `python -m daytally --help`."""

import argparse
import logging
from collections.abc import Sequence

from daytally.functions.activities import SchemaMismatchError
from daytally.jobs import discover_jobs, accepts_store
from daytally.operators.summary import summarize
from daytally.plans.deliveries.landing import land_files
from daytally.plans.quality.days import find_implausible_days
from daytally.plans.report.from_csv import run_csv_report
from daytally.plans.report.group_means import print_report
from daytally.session import build_session
from daytally.sources.tables import read_table

EXIT_CHECK_FAILED = 1
EXIT_BAD_INPUT = 2


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is _run:
        job = discover_jobs().get(arguments.job)
        if job is None:
            parser.error(
                f"there is no job '{arguments.job}'; the command 'jobs' lists them"
            )
        if arguments.store and not accepts_store(job):
            parser.error(f"{arguments.job} keeps no tables, so it takes no --store")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("daytally").setLevel(logging.INFO)
    try:
        return arguments.command(arguments) or 0
    except SchemaMismatchError as error:
        parser.exit(EXIT_BAD_INPUT, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="daytally", description="Spark jobs for time-use diaries."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    report = subparsers.add_parser(
        "report", help="print the main report over CSV files"
    )
    report.add_argument(
        "path", help="a file, folder or pattern of files that share one header"
    )
    report.add_argument(
        "--infer-schema",
        action="store_true",
        help="infer the column types from all records",
    )
    report.add_argument(
        "--unquoted",
        action="store_true",
        help="every comma separates fields, also within quotes",
    )
    report.set_defaults(command=_report)

    land = subparsers.add_parser(
        "land", help="append new CSV files to a table of lines"
    )
    land.add_argument("path")
    land.add_argument("data_dir")
    land.add_argument(
        "--table", choices=["diary_lines", "partner_lines"], default="diary_lines"
    )
    land.set_defaults(command=_ingest)

    check = subparsers.add_parser(
        "check", help="exit with 1 if any day's hours are implausible"
    )
    check.add_argument("data_dir")
    check.set_defaults(command=_check)

    run = subparsers.add_parser(
        "run", help="run a job over the tables of a data folder"
    )
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--store", help="the folder of the tables that the job keeps")
    run.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing a preview",
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _report(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    run_csv_report(
        spark,
        arguments.path,
        infer_schema=arguments.infer_schema,
        has_quotes=not arguments.unquoted,
    )


def _ingest(arguments: argparse.Namespace) -> None:
    added_count = land_files(
        build_session(arguments.master),
        arguments.path,
        arguments.data_dir,
        arguments.table,
    )
    print(f"{added_count} lines added to {arguments.table}")


def _check(arguments: argparse.Namespace) -> int:
    diaries = read_table(build_session(arguments.master), arguments.data_dir, "diaries")
    result = find_implausible_days(summarize(diaries, "tucaseid"))
    if result.passed:
        return 0
    print_report(result.days)
    return EXIT_CHECK_FAILED


def _run(arguments: argparse.Namespace) -> None:
    options = {"store": arguments.store} if arguments.store else {}
    result = discover_jobs()[arguments.job](
        build_session(arguments.master), arguments.data_dir, **options
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        print_report(result)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")
