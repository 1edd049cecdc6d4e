"""Job discovery. A job is a public function in `plans` or `streaming` that takes `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from daytally import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs.update(
                {
                    name: job
                    for name, job in functions
                    if job.__module__ == module.name and _is_job(job)
                }
            )
    return jobs


def accepts_store(job: Job) -> bool:
    """Check whether a job accepts `store`, the directory where it persists its tables."""
    return "store" in inspect.signature(job).parameters


def _is_job(function: Job) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "data_dir",
    ]
