"""Run each model with its default settings on the checkout table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.models import (
    era_adjustment,
    forecasts,
    format_classifier,
    seasonal_clusters,
    topics,
)
from lendscope.models.results import store_results
from lendscope.sources.scratch import scratch_path
from lendscope.sources.tables import read_checkouts


def era_adjusted_title_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's monthly demand, adjusted for each month's overall checkout volume."""
    return era_adjustment.era_adjusted_title_demand(read_checkouts(spark, data_dir))


def seasonal_title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal cluster of each long-lived title."""
    results = seasonal_clusters.seasonal_title_clusters(read_checkouts(spark, data_dir))
    return store_results(results, _create_output_path(spark)).titles


def format_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each format's year-ahead forecast of monthly checkouts alongside the actuals."""
    results = forecasts.format_demand_forecast(read_checkouts(spark, data_dir))
    return store_results(results, _create_output_path(spark)).predictions


def title_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's year-ahead checkout forecast alongside the actuals."""
    results = forecasts.title_demand_forecast(read_checkouts(spark, data_dir))
    return store_results(results, _create_output_path(spark)).predictions


def missing_format_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's format from its catalog text."""
    results = format_classifier.missing_format_prediction(
        read_checkouts(spark, data_dir)
    )
    return store_results(results, _create_output_path(spark)).predictions


def subject_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learned topic's share of checkouts by year and format."""
    results = topics.subject_topics(read_checkouts(spark, data_dir))
    return store_results(results, _create_output_path(spark)).shares


def _create_output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "model-output")
