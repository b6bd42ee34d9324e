"""Checkout totals, and transformations that turn small aggregate tables into chart data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, try_divide, when

from lendscope.functions.columns import ColumnOrName
from lendscope.functions.formats import bucket_formats
from lendscope.functions.ratios import percent

# A pie slice below this share of its period is too thin to be labelled.
MIN_SHARE = 0.001


def totals_by(
    df: DataFrame, *keys: ColumnOrName, value: str = "checkout_count"
) -> DataFrame:
    """Sum ``value`` per key as ``total_checkouts``, which is null if all values are null."""
    return df.groupBy(*keys).agg(F.sum(value).alias("total_checkouts"))


def collapse_long_tail(
    totals: DataFrame, key: str, keep_values: Sequence[str], tail_label: str
) -> DataFrame:
    """Sum the totals of all keys not in ``keep_values`` into one ``tail_label`` row, which is 0 if there are none."""
    default_tail = totals.sparkSession.range(0, 1, 1, 1).select(
        lit(tail_label).alias(key), lit(0).cast("bigint").alias("total_checkouts")
    )
    relabeled = totals.select(
        bucket_formats(key, keep_values, tail_label).alias(key), "total_checkouts"
    )
    return totals_by(relabeled.unionByName(default_tail), key, value="total_checkouts")


def with_pie_shares(
    totals: DataFrame, period: str, min_share: float = MIN_SHARE
) -> DataFrame:
    """Add ``share_pct``, each total's percentage in its period's pie chart, or null if the slice is hidden.

    The ``min_share`` threshold applies to the share of the full period total. Percentages are then
    normalized over the visible slices only, so the labels add up to 100.
    """
    period_window = Window.partitionBy(period)
    total = col("total_checkouts")
    period_total = F.sum(total).over(period_window)
    is_shown = (
        (total > 0)
        & (period_total > 0)
        & (try_divide(total, period_total) >= min_share)
    )
    return (
        totals.withColumn("shown", when(is_shown, total))
        .withColumn(
            "share_pct", percent("shown", F.sum("shown").over(period_window), digits=1)
        )
        .drop("shown")
    )


def fill_missing_months(totals: DataFrame, key: str) -> DataFrame:
    """Zero-fill each key's missing months between the table's minimum and maximum ``month_index``.

    One row per key is collected into a single task, so use this only for a small, fixed key set such as format groups.
    """
    return (
        totals.groupBy(key)
        .agg(
            expr(
                "map_from_entries(collect_list((month_index, total_checkouts)))"
            ).alias("by_month")
        )
        .selectExpr(
            f"collect_list(({key}, by_month)) AS series",
            "min(array_min(map_keys(by_month))) AS first_month",
            "max(array_max(map_keys(by_month))) AS last_month",
        )
        .select(inline("series"), "first_month", "last_month")
        .withColumn("month_index", expr("explode(sequence(first_month, last_month))"))
        .selectExpr(
            key,
            "month_index",
            "coalesce(try_element_at(by_month, month_index), 0) AS total_checkouts",
        )
    )
