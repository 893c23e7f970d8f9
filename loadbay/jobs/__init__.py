"""Built-in jobs over a directory of Parquet tables. Each job takes ``(spark, data_dir)``.

Load jobs run from a JSON config in a sandbox and return the resulting contents of the target.
Each module has a companion ``*_sql`` module that defines the expected results in DuckDB SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = (
    "transfers",
    "conversions",
    "discovery",
    "quality",
    "monitoring",
    "warehouse",
    "streams",
    "prices",
)


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in ``JOB_MODULES``, keyed by job name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in JOB_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
