"""Predefined banking jobs and reports that apply the library's operators to the tables of a `Lake`.

Every plan takes a Spark session and the lake's directory, and returns its result as a DataFrame. A plan that
writes output also takes `out_dir`; rerunning it with the same `out_dir` resumes from the state stored
there. Without it, the plan starts from scratch in a new folder under `spark.checkpoint.dir`.

For plans with an exact result, `sql/<plan>.sql` provides a reference query in plain DuckDB SQL, which is not
designed to scale. The tests compare each plan's output with its reference query.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

_SQL_DIR = resources.files(__name__) / "sql"


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def stores_output(plan: Callable[..., DataFrame]) -> bool:
    return "out_dir" in inspect.signature(plan).parameters


def has_plain_sql(plan_name: str) -> bool:
    return (_SQL_DIR / f"{plan_name}.sql").is_file()


def read_plain_sql(plan_name: str) -> str:
    """Return a plan's DuckDB reference query, which reads views named after the lake's tables."""
    return (_SQL_DIR / f"{plan_name}.sql").read_text(encoding="utf-8")
