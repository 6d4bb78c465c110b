"""Registry of the jobs available from the command line."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
J = TypeVar("J", bound=Job)

JOB_PACKAGES = ("plumbline.plans", "plumbline.streaming")

_jobs: dict[str, Job] = {}


def job(function: J) -> J:
    """Register a function taking `(spark, source_dir, ...)` as a job and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
