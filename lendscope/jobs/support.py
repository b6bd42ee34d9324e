"""Shared utilities for the batch jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.stored import store

Result = TypeVar("Result")


class DataCheckError(RuntimeError):
    """Raised when a reconciliation or an enforced data quality check fails."""


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that the cluster is not idle between them."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def write_tables(
    results: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each result as the table ``output_dir/<name>``, and return the written tables."""
    spark = next(iter(results.values())).sparkSession
    writes = (
        partial(store, df, f"{output_dir}/{name}") for name, df in results.items()
    )
    return dict(zip(results, run_concurrently(spark, writes)))
