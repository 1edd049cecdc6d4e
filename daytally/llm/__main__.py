"""Run a single corpus job. See `python -m daytally.llm --help`."""

import argparse
import inspect

from daytally.llm import queries
from daytally.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="daytally.llm", description="Spark jobs for text corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            job_parser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
            job_parser.add_argument("data_dir", help="the folder of the corpus tables")
            job_parser.add_argument(
                "output", help="a new Parquet folder for the result"
            )
            job_parser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    arguments.job(build_session(), arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
