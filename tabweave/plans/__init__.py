"""Predefined jobs over the team's tables.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. When rerun with the same directory, a job resumes or, if it is ``versioned``,
adds a version. Each ``*_sql`` module holds DuckDB SQL equivalents of the exact jobs in its sibling module.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Jobs are the public functions of this package's job modules."""
    module_names = [info.name for info in pkgutil.iter_modules(__path__)]
    modules = [
        importlib.import_module(f"{__name__}.{n}")
        for n in module_names
        if n != "catalog" and not n.endswith("_sql")
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
