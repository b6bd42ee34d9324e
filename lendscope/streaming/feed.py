"""Ingest the feed of newly published checkout rows and track its health metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    month,
    struct,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from lendscope.functions.months import is_calendar_month, month_index
from lendscope.operators.rows import with_count
from lendscope.sources.stored import StoredTable, read_stored_table
from lendscope.streaming.redeliveries import deduplicate_stream
from lendscope.streaming.runner import start_foreach_batch, start_query

_MESSAGE_COLUMNS = (
    "message_id",
    "published_at",
    "material_type",
    "checkout_year",
    "checkout_month",
    "title",
    "checkout_count",
)
_DAILY_KEYS = ["checkout_type", "published_on"]


def lag_months() -> Column:
    """Return the calendar months from the reported month to ``published_at``, or null if the month is invalid."""
    published_month = month_index(year("published_at"), month("published_at"))
    return when(is_calendar_month(), published_month - month_index()).alias(
        "lag_months"
    )


def start_feed_append(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append every message exactly once to ``messages``, with its parsed count and its reporting lag."""
    path = f"{output_dir}/messages"
    messages = deduplicate_stream(
        with_count(feed).select(*_MESSAGE_COLUMNS, lag_months())
    )
    return start_query(
        feed.sparkSession,
        messages.writeStream.format("parquet").option("path", path),
        path,
        interval,
    )


def read_messages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the appended messages. The file sink's metadata log excludes files from uncommitted batches."""
    return spark.read.parquet(f"{output_dir}/messages")


def start_feed_health(
    feed: DataFrame, output_dir: str, interval: str | None = None, late_from: int = 2
) -> StreamingQuery:
    """Maintain ``feed_health``: daily deliveries and distinct, late and unparseable messages per lending system.

    A message is late if it is published ``late_from`` or more calendar months after the month it reports.
    """
    dated_feed = with_count(feed).withColumn(
        "published_on", col("published_at").cast("date")
    )
    deliveries = dated_feed.select(
        "message_id", *_DAILY_KEYS, "checkout_count", lag_months()
    )
    # Union deduplicated messages (with an id) and raw deliveries (null id) so one aggregation counts both.
    daily_metrics = (
        deduplicate_stream(deliveries)
        .unionByName(deliveries.select(*_DAILY_KEYS), allowMissingColumns=True)
        .groupBy(*_DAILY_KEYS)
        .agg(
            expr("count_if(message_id IS NULL)").alias("deliveries"),
            count("message_id").alias("messages"),
            count_if(col("lag_months") >= late_from).alias("late_messages"),
            expr("count(message_id) - count(checkout_count)").alias(
                "unreadable_messages"
            ),
            zeroifnull(F.sum("checkout_count")).alias("total_checkouts"),
        )
    )
    table = StoredTable(feed.sparkSession, f"{output_dir}/feed_health").create(
        daily_metrics.schema
    )

    def upsert_daily_metrics(updates: DataFrame, _batch_id: int) -> None:
        # Daily delivery counts only increase, so the row with the highest count is the latest, even on batch replay.
        metrics = struct(
            "deliveries", *updates.drop(*_DAILY_KEYS, "deliveries").columns
        )
        latest = (
            table.read()
            .unionByName(updates)
            .groupBy(*_DAILY_KEYS)
            .agg(F.max(metrics).alias("figures"))
        )
        table.overwrite(latest.select(*_DAILY_KEYS, "figures.*"))

    return start_foreach_batch(
        daily_metrics, upsert_daily_metrics, table.path, interval
    )


def read_feed_health(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the daily health metrics for each lending system."""
    return read_stored_table(spark, f"{output_dir}/feed_health")
