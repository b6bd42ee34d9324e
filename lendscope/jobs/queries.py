"""Run the batch jobs on the tables in a data directory. Each writes to a new path under the checkpoint directory."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.jobs import (
    corrections,
    downloads,
    ingest,
    publish,
    refresh,
    reports,
    summaries,
    validation,
    warehouse,
)
from lendscope.operators.export_records import LINE_KEY
from lendscope.sources.scratch import scratch_path
from lendscope.sources.tables import (
    CORE_COLUMNS,
    read_checkouts,
    read_table,
    table_path,
)

_FORMAT_AND_MONTH = ("material_type", "checkout_year", "checkout_month")


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into one typed table."""
    records = ingest.load_exports(
        spark, _exports_path(data_dir), _output_path(spark)
    ).records()
    return records.select(
        *LINE_KEY, *_FORMAT_AND_MONTH, "checkouts", "checkout_count", "title"
    )


def export_multiline_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports, including multiline records."""
    records = ingest.load_exports(
        spark, _exports_path(data_dir), _output_path(spark), multiline=True
    ).records()
    return records.select(
        *LINE_KEY, "line_count", *_FORMAT_AND_MONTH, "checkout_count", "title"
    )


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected export line with its rejection reason."""
    return ingest.quarantine_exports(
        spark, _exports_path(data_dir), _output_path(spark)
    )


def download_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records across overlapping downloads."""
    records = downloads.consolidate_downloads(
        spark, table_path(data_dir, "download_lines"), _output_path(spark)
    ).records()
    return records.select(
        *LINE_KEY, *_FORMAT_AND_MONTH, "checkout_count", "title", "first_export_id"
    )


def download_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals that were added, removed or changed between consecutive downloads."""
    return downloads.log_download_changes(
        spark, table_path(data_dir, "download_lines"), _output_path(spark)
    )


def catalog_fact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item dimension with stable surrogate keys and per-item fact aggregates."""
    return (
        warehouse.Warehouse(spark, _output_path(spark))
        .load(read_checkouts(spark, data_dir))
        .item_summary()
    )


def raw_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the merged schema of all exports and any conflicts between them."""
    return reports.raw_schema_report(
        spark, _exports_path(data_dir), _output_path(spark)
    )


def basic_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the exports: row count, ranges, top books, format totals and uncataloged share."""
    return reports.basic_profile_report(
        spark, _exports_path(data_dir), _output_path(spark)
    )


def holiday_seasonality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checkouts of holiday titles by calendar month, directly from the exports."""
    return reports.holiday_seasonality_report(
        spark, _exports_path(data_dir), _output_path(spark)
    )


def format_trends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the format mix by year and by calendar month, directly from the exports."""
    return reports.format_trends_report(
        spark, _exports_path(data_dir), _output_path(spark)
    )


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the summaries, and return the row count and checkout total of each."""
    return refresh.refresh_summaries(
        read_checkouts(spark, data_dir), _output_path(spark)
    )


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the checkout table as CSV and read it back."""
    output_dir = _output_path(spark)
    publish.publish_csv(read_checkouts(spark, data_dir), output_dir)
    return publish.read_published_csv(spark, output_dir)


def strict_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable count values that would fail a strict run."""
    return validation.check_counts(read_checkouts(spark, data_dir), _output_path(spark))


def row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid rows with their validation errors."""
    validated = validation.validate_rows(
        read_checkouts(spark, data_dir), _output_path(spark)
    )
    return validated.quarantine().select(*CORE_COLUMNS, "faults")


def checkout_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and distinct title counts for every combination of year, month and format."""
    return summaries.store_cube(read_checkouts(spark, data_dir), _output_path(spark))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct title counts."""
    return summaries.store_title_sketches(
        read_checkouts(spark, data_dir), _output_path(spark)
    )


def sampled_format_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly format totals with error bars from a stored one-in-ten sample."""
    return summaries.store_sample(read_checkouts(spark, data_dir), _output_path(spark))


def revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all corrections into the monthly title totals."""
    revisions = read_table(spark, data_dir, "checkout_revisions")
    return corrections.merge_revisions(
        read_checkouts(spark, data_dir), revisions, _output_path(spark)
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every corrected value with its validity interval."""
    return corrections.update_revision_history(
        read_table(spark, data_dir, "checkout_revisions"), _output_path(spark)
    )


def restated_format_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly format totals before and after the corrections."""
    revisions = read_table(spark, data_dir, "checkout_revisions")
    return corrections.restate_format_trends(
        read_checkouts(spark, data_dir), revisions, _output_path(spark)
    )


def _exports_path(data_dir: str) -> str:
    return table_path(data_dir, "export_lines")


def _output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "job-output")
