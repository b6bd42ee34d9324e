"""Registry of named queries, with reference SQL for most of them."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from lendscope.jobs import queries as job_queries
from lendscope.models import queries as model_queries
from lendscope.plans import queries as plan_queries
from lendscope.streaming import queries as stream_queries

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (plan_queries, job_queries, stream_queries, model_queries)


def named_queries() -> dict[str, Query]:
    """Return all queries that run on a data directory, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return a complete DuckDB reference statement over the input tables for each query with a unique correct result.

    The statements favor clarity over speed, and the tests validate the queries against them. Each is a
    file in its package's ``sql`` directory and builds on the relations in ``shared_relations.sql``.
    """
    return {
        file.name.removesuffix(".sql"): with_shared_relations(file.read_text("utf-8"))
        for module in _MODULES
        for file in sorted(
            files(module.__package__).joinpath("sql").iterdir(),
            key=lambda file: file.name,
        )
    }


def with_shared_relations(statement: str) -> str:
    """Prepend the relations defined in ``shared_relations.sql`` to a DuckDB statement."""
    shared_sql = files("lendscope").joinpath("shared_relations.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement}\n)"
