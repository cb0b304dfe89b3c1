"""Discover the jobs defined in :mod:`cupel.jobs`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

import cupel.jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions in this package that take ``(spark, data_dir)``, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(cupel.jobs.__path__, "cupel.jobs.")
    )
    return {
        name: func
        for module in map(importlib.import_module, module_names)
        for name, func in inspect.getmembers(module, _is_job)
        if func.__module__ == module.__name__
    }


def get_job_summary(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
