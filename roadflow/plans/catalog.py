"""Look up queries and their reference SQL definitions by name.

A definition expresses a query's result in plain DuckDB SQL over the input tables and is not designed
to scale. Tests compare the Spark implementations against these definitions. A ``-- uses:`` line lists
a definition's dependencies; ``a(b = c) as d`` includes ``a`` as a CTE named ``d``, with its
dependency ``b`` replaced by ``c``.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "lake",
    "kpis",
    "sensors",
    "congestion",
    "roads",
    "network",
    "live",
    "learned",
)

# Columns omitted from the SQL definitions because they depend on when or how the query ran.
NONDETERMINISTIC_COLUMNS = {
    "stream_ingest": "ingestion_time",
    "dead_letters": "timestamp",
    "congestion_alerts": "alert_time",
    "publish_readings": "payload",
}


def get_queries(area: str) -> dict[str, Query]:
    """Return the queries for one of :data:`AREAS`, keyed by name."""
    module = import_module(f"{__package__}.{area}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries for all areas, keyed by name."""
    return {name: query for area in AREAS for name, query in get_queries(area).items()}


@cache
def _load_sql_definitions() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_sql(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _load_sql_definitions()


def sql(name: str, **overrides: str) -> str:
    """Render a definition as a self-contained SQL statement, with its dependencies as CTEs."""
    if name in overrides:
        return overrides[name]
    sql_text, ctes = _load_sql_definitions()[name], []
    for line in re.findall(r"^-- uses: (.+)$", sql_text, re.MULTILINE):
        for dependency, old_name, new_name, alias in re.findall(
            r"(\w+)(?:\((\w+) = (\w+)\) as (\w+))?", line
        ):
            local_overrides = {old_name: sql(new_name, **overrides)} if old_name else {}
            ctes.append(
                f"{alias or dependency} AS MATERIALIZED (\n{sql(dependency, **overrides | local_overrides)})"
            )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql_text})" if ctes else sql_text
