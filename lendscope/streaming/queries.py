"""Run each streaming job over all available input in a data directory and read back its stored result."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.scratch import scratch_path
from lendscope.sources.tables import read_checkouts, read_table, stream_table
from lendscope.streaming import alerts, dashboards, exports, feed, revisions


def stream_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of what was loaded from each export file."""
    output_dir = _create_output_path(spark)
    exports.start_export_load(
        stream_table(spark, data_dir, "export_lines"), output_dir
    ).awaitTermination()
    return exports.IncrementalExportLoad(spark, output_dir).ledger()


def stream_feed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated feed messages with their reporting lag."""
    output_dir = _create_output_path(spark)
    feed.start_feed_append(
        stream_table(spark, data_dir, "checkout_feed"), output_dir
    ).awaitTermination()
    return feed.read_messages(spark, output_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics on redeliveries, late messages and unparseable counts per lending system."""
    output_dir = _create_output_path(spark)
    feed.start_feed_health(
        stream_table(spark, data_dir, "checkout_feed"), output_dir
    ).awaitTermination()
    return feed.read_feed_health(spark, output_dir)


def stream_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly format mix across historical checkouts and the feed."""
    output_dir = _create_output_path(spark)
    history = read_checkouts(spark, data_dir)
    dashboards.start_format_mix(
        stream_table(spark, data_dir, "checkout_feed"), history, output_dir
    ).awaitTermination()
    return dashboards.read_format_mix(spark, output_dir)


def stream_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top five titles by checkouts for each format."""
    output_dir = _create_output_path(spark)
    dashboards.start_top_titles(
        stream_table(spark, data_dir, "checkout_feed"), output_dir
    ).awaitTermination()
    return dashboards.read_top_titles(spark, output_dir)


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts recording when each watchlist series reached 20 checkouts for a month."""
    output_dir = _create_output_path(spark)
    rules = read_table(spark, data_dir, "title_watchlist")
    alerts.start_watchlist_alerts(
        stream_table(spark, data_dir, "checkout_feed"), rules, output_dir
    ).awaitTermination()
    return alerts.read_alerts(spark, output_dir)


def stream_revision_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each revised title and month."""
    output_dir = _create_output_path(spark)
    revisions.start_revision_state(
        stream_table(spark, data_dir, "checkout_revisions"), output_dir
    ).awaitTermination()
    return revisions.read_revision_state(spark, output_dir)


def _create_output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "stream-output")
