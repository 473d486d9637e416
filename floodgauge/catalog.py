"""Catalog of named queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("floodgauge.plans", "floodgauge.streaming", "floodgauge.models")


def discover_queries() -> dict[str, Query]:
    """Find all public ``(spark, data_dir)`` functions in the job packages, excluding loaders."""
    queries = {}
    for package in map(importlib.import_module, _QUERY_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                has_query_params = list(inspect.signature(func).parameters) == [
                    "spark",
                    "data_dir",
                ]
                if has_query_params and not name.startswith(("_", "load_")):
                    queries[name] = func
    return dict(sorted(queries.items()))


def get_expected_sql(query: Query) -> str | None:
    """Return a query's reference DuckDB SQL, or ``None`` if it has no fixed expected result.

    The statement runs on the input tables and is stored in the ``sql`` directory next to its
    query. It may reference shared views from the operators package, which are prepended as CTEs.
    The SQL favors obvious correctness over speed, and the tests compare every query against it.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return inline_shared_views(sql_file.read_text()) if sql_file.is_file() else None


def inline_shared_views(statement: str) -> str:
    """Make a statement self-contained by prepending the shared views it references as CTEs."""
    sql_dir = resources.files("floodgauge.operators") / "sql"
    unused_views = {
        file.name.removesuffix(".sql"): file.read_text() for file in sql_dir.iterdir()
    }
    ctes = []

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in unused_views:
                view_sql = unused_views.pop(name)
                collect_ctes(view_sql)
                ctes.append(f"{name} AS (\n{view_sql})")

    collect_ctes(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"
