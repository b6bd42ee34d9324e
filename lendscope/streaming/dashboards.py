"""Streaming versions of the format mix and the title ranking.

Spark keeps the running totals in its state store and emits only those updated by a batch. Totals never decrease,
so taking the maximum of the stored and updated values is idempotent when a batch is replayed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from lendscope.functions.formats import material_group
from lendscope.operators.ranking import ranking_sort_keys, top_k_per_group
from lendscope.operators.rows import filter_loans, filter_monthly_loans, filter_titled
from lendscope.operators.totals import totals_by
from lendscope.sources.stored import StoredTable, read_stored_table
from lendscope.streaming.redeliveries import deduplicate_stream
from lendscope.streaming.runner import start_foreach_batch

_MONTH_KEYS = ["checkout_year", "checkout_month"]
_GROUP_KEYS = [*_MONTH_KEYS, "material_group"]


def start_format_mix(
    feed: DataFrame, history: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``format_mix``: each format group's monthly total and share across ``history`` and the feed."""
    table = StoredTable(history.sparkSession, f"{output_dir}/format_mix")
    if not table.exists():
        table.overwrite(
            _compute_format_mix(
                _aggregate_monthly_totals(history).selectExpr(
                    *_GROUP_KEYS, "total_checkouts AS earlier", "0L AS fed"
                )
            )
        )

    def upsert_months(updates: DataFrame, _batch_id: int) -> None:
        existing = table.read()
        subtotals = (
            existing.join(updates, _MONTH_KEYS, "left_semi")
            .selectExpr(
                *_GROUP_KEYS,
                "total_checkouts - feed_checkouts AS earlier",
                "feed_checkouts AS fed",
            )
            .union(updates.selectExpr(*_GROUP_KEYS, "0L", "total_checkouts"))
        )
        table.overwrite(
            existing.join(updates, _MONTH_KEYS, "left_anti")
            .unionByName(_compute_format_mix(subtotals))
            .hint("rebalance")
        )

    messages = feed.select("message_id", "material_type", *_MONTH_KEYS, "checkouts")
    return start_foreach_batch(
        _aggregate_monthly_totals(deduplicate_stream(messages)),
        upsert_months,
        table.path,
        interval,
    )


def read_format_mix(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the monthly format mix, with the feed's contribution to each total in ``feed_checkouts``."""
    return read_stored_table(spark, f"{output_dir}/format_mix")


def start_top_titles(
    feed: DataFrame, output_dir: str, interval: str | None = None, k: int = 5
) -> StreamingQuery:
    """Maintain ``top_titles``: the feed's top ``k`` titles by checkouts in each format group.

    A title can enter the top ``k`` only in a batch that increases its total, so each batch ranks only the
    stored top titles and the titles it updated.
    """
    totals = (
        deduplicate_stream(
            filter_loans(filter_titled(feed)).select(
                "message_id", "material_type", "title", "checkout_count"
            )
        )
        .groupBy(material_group(), "title")
        .agg(
            F.sum("checkout_count").alias("total_checkouts"),
            count("*").alias("messages"),
        )
    )
    table = StoredTable(feed.sparkSession, f"{output_dir}/top_titles")
    table.create(totals.withColumn("position", lit(1)).schema)

    def update_top_titles(updates: DataFrame, _batch_id: int) -> None:
        candidates = (
            table.read()
            .drop("position")
            .unionByName(updates)
            .groupBy("material_group", "title")
            .agg(
                F.max("total_checkouts").alias("total_checkouts"),
                F.max("messages").alias("messages"),
            )
        )
        table.overwrite(
            top_k_per_group(
                candidates, ["material_group"], ranking_sort_keys("title"), k
            )
        )

    return start_foreach_batch(totals, update_top_titles, table.path, interval)


def read_top_titles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current top titles per format group."""
    top_titles = read_stored_table(spark, f"{output_dir}/top_titles")
    return top_titles.select(
        "material_group", "position", "title", "total_checkouts", "messages"
    )


def _aggregate_monthly_totals(df: DataFrame) -> DataFrame:
    return totals_by(filter_monthly_loans(df), *_MONTH_KEYS, material_group())


def _compute_format_mix(subtotals: DataFrame) -> DataFrame:
    """Compute totals and shares from the history (``earlier``) and feed (``fed``) counts of all groups in a month."""
    return (
        subtotals.groupBy(*_GROUP_KEYS)
        .agg(
            (F.max("earlier") + F.max("fed")).alias("total_checkouts"),
            F.max("fed").alias("feed_checkouts"),
        )
        .withColumn(
            "share",
            col("total_checkouts")
            / F.sum("total_checkouts").over(Window.partitionBy(*_MONTH_KEYS)),
        )
    )
