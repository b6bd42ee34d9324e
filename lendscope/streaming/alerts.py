"""Alerts for title series on the watchlist that reach a monthly checkout threshold.

Every message adds at least one checkout, so a threshold of n is always reached within the n earliest publication
timestamps. The table stores only those per series and month, which is enough for a late-arriving message to move
an alert to an earlier time, regardless of the series' message volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_list, inline, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lendscope.operators.joins import join_lookup
from lendscope.operators.ranking import top_k_per_group
from lendscope.operators.rows import filter_monthly_loans, filter_titled
from lendscope.operators.totals import totals_by
from lendscope.operators.watchlist import match_series
from lendscope.sources.scratch import materialize
from lendscope.sources.stored import StoredTable, read_stored_table
from lendscope.streaming.redeliveries import deduplicate_stream
from lendscope.streaming.runner import start_foreach_batch

ALERT_THRESHOLD = 20

_ITEM_KEY = ["title", "material_type"]
_ALERT_KEY = ["series_name", "checkout_year", "checkout_month"]
_PROGRESS_SCHEMA = (
    "series_name string, checkout_year int, checkout_month int, reached_at timestamp_ntz, "
    "earliest array<struct<published_at: timestamp_ntz, amount: bigint>>, total_checkouts bigint"
)


def start_watchlist_alerts(
    feed: DataFrame,
    watchlist: DataFrame,
    output_dir: str,
    interval: str | None = None,
    threshold: int = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Maintain ``series_progress``: each watchlist series' monthly total and when it reached ``threshold``."""
    table = StoredTable(feed.sparkSession, f"{output_dir}/series_progress").create(
        StructType.fromDDL(_PROGRESS_SCHEMA)
    )
    messages = deduplicate_stream(
        filter_monthly_loans(filter_titled(feed)).drop("checkouts", "checkout_type")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.tag() == batch_id:
            return
        # Wrapping the join key in a struct makes the join null-safe.
        item_key = struct(*_ITEM_KEY).alias("item")
        series = match_series(
            batch_df.select(*_ITEM_KEY).distinct(), watchlist, _ITEM_KEY
        ).select(item_key, "series_name")
        matches = join_lookup(
            batch_df.select("*", item_key),
            materialize(series, "watched"),
            ["item"],
            ["message_id"],
        )
        batch_totals = totals_by(matches, *_ALERT_KEY, "published_at")
        table.overwrite(
            _update_progress(table.read(), batch_totals, threshold), tag=batch_id
        )

    return start_foreach_batch(messages, process_batch, table.path, interval)


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read one alert per series and month that reached the threshold, with its timestamp and current total."""
    progress = read_stored_table(spark, f"{output_dir}/series_progress")
    return progress.filter("reached_at IS NOT NULL").select(
        *_ALERT_KEY, "reached_at", "total_checkouts"
    )


def _update_progress(
    progress: DataFrame, batch_totals: DataFrame, threshold: int
) -> DataFrame:
    """Merge a batch's totals per publication timestamp into the existing progress."""
    amounts = progress.select(*_ALERT_KEY, "total_checkouts").union(
        batch_totals.drop("published_at")
    )
    timestamp_totals = progress.select(*_ALERT_KEY, inline("earliest")).union(
        batch_totals
    )
    earliest = (
        top_k_per_group(timestamp_totals, _ALERT_KEY, [asc("published_at")], threshold)
        .withColumn(
            "so_far",
            F.sum("amount").over(
                Window.partitionBy(*_ALERT_KEY).orderBy("published_at")
            ),
        )
        .groupBy(*_ALERT_KEY)
        .agg(
            F.min(when(col("so_far") >= threshold, col("published_at"))).alias(
                "reached_at"
            ),
            collect_list(struct("published_at", "amount")).alias("earliest"),
        )
    )
    return earliest.join(
        totals_by(amounts, *_ALERT_KEY, value="total_checkouts"), _ALERT_KEY
    )
