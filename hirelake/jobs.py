"""Job discovery. A job is a public function in ``plans`` or ``streaming`` taking ``(spark, location, ...)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from hirelake import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in definition order within each module."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and _is_job(member)
                    and member.__module__ == module_info.name
                ):
                    jobs[name] = member
    return jobs


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "location"]


def get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters after ``spark`` and ``location``."""
    return list(inspect.signature(job).parameters.values())[2:]
