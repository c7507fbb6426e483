"""Job discovery: collects the public functions in each subpackage's ``jobs`` module."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def get_jobs_by_area() -> dict[str, dict[str, Job]]:
    packages = pkgutil.iter_modules(import_module(__package__).__path__)
    modules = {
        pkg.name: f"{__package__}.{pkg.name}.jobs" for pkg in packages if pkg.ispkg
    }
    return {
        area: _get_public_functions(name)
        for area, name in modules.items()
        if find_spec(name)
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name. Each takes a SparkSession and the feed directory."""
    return {
        name: job for jobs in get_jobs_by_area().values() for name, job in jobs.items()
    }


def _get_public_functions(module_name: str) -> dict[str, Job]:
    return {
        name: member
        for name, member in vars(import_module(module_name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
    }
