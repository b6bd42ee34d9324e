"""Ranking operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    isnull,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def ranking_sort_keys(name_column: str) -> list[Column]:
    """Return ascending sort keys that rank by total descending, then ``name_column`` by code point, both nulls last."""
    return [
        isnull("total_checkouts"),
        -col("total_checkouts"),
        isnull(name_column),
        col(name_column),
    ]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows by ascending ``order_by``, with their ``position``. Each task emits at most ``k``."""
    sortable_row = struct(struct(*order_by).alias("keys"), struct("*").alias("row"))
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(posexplode(sort_array(collect_list(sortable_row))))
        .selectExpr("col.row.*", "pos + 1 AS position")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order_by``, with their ``position``.

    Spark plans a filter on ``row_number`` as a group limit before the shuffle, so a group receives at
    most ``k`` rows from each task regardless of its size. This applies for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1000).
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def count_total_frequencies(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each group's rows equal to (``at_level``) and greater than (``above``) each ``total_checkouts`` value.

    Exact ranks, medians and concentration can be derived from this frequency table. Positive integers summing
    to N have fewer than sqrt(2N) distinct values, so a trillion checkouts yield under 1.5 million rows per group.
    """
    descending_window = Window.partitionBy(*keys).orderBy(desc("total_checkouts"))
    return (
        totals.groupBy(*keys, "total_checkouts")
        .agg(count("*").alias("at_level"))
        .withColumn(
            "above", F.sum("at_level").over(descending_window) - col("at_level")
        )
    )
