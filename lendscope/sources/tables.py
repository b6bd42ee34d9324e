"""Readers for the input tables, each stored as ``<name>.parquet`` (a file or directory) in a data directory.

Schemas are declared explicitly, so reading a table does not trigger a schema inference job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from lendscope.sources.stored import StoredTable

# Maps checkout table columns to their CSV header names.
CSV_NAMES = {
    "material_type": "MaterialType",
    "checkout_year": "CheckoutYear",
    "checkout_month": "CheckoutMonth",
    "checkouts": "Checkouts",
    "title": "Title",
    "usage_class": "UsageClass",
    "checkout_type": "CheckoutType",
    "isbn": "ISBN",
    "creator": "Creator",
    "subjects": "Subjects",
    "publisher": "Publisher",
    "publication_year": "PublicationYear",
}
INTEGER_COLUMNS = ("checkout_year", "checkout_month")
CORE_COLUMNS = (
    "material_type",
    "checkout_year",
    "checkout_month",
    "checkouts",
    "title",
)

# Table names for an export load's lines and ledger (streaming loads only), and the three outcomes of a line.
LOADED_LINES, LEDGER = "lines", "ledger"
HEADER = "header"
RECORD = "record"
REJECTED = "rejected"

_CORE_SCHEMA = "material_type string, checkout_year int, checkout_month int, checkouts string, title string"
_CHECKOUTS_SCHEMA = (
    f"{_CORE_SCHEMA}, usage_class string, checkout_type string, isbn string, creator string, "
    "subjects string, publisher string, publication_year string"
)
_LINES_SCHEMA = "export_id bigint, file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "title_checkouts": _CHECKOUTS_SCHEMA,
    "untitled_checkouts": _CHECKOUTS_SCHEMA,
    "export_lines": _LINES_SCHEMA,
    "download_lines": _LINES_SCHEMA,
    "checkout_feed": f"message_id bigint, published_at timestamp_ntz, checkout_type string, {_CORE_SCHEMA}",
    "checkout_revisions": f"revision_id bigint, revised_at timestamp_ntz, change_kind string, {_CORE_SCHEMA}",
    "title_watchlist": "rule_id bigint, series_name string, match_kind string, phrase string, formats array<string>",
    "material_types": "material_type string, display_label string, format_family string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables declared in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the checkout table: checkout counts by title, format and month, with no unique key.

    ``data_dir`` may also be the output directory of an export load, in which case its records are returned.
    """
    if StoredTable(spark, f"{data_dir}/{LOADED_LINES}").exists():
        return (
            read_loaded_lines(spark, data_dir)
            .filter(col("outcome") == RECORD)
            .select(*CSV_NAMES)
        )
    return read_table(spark, data_dir, "title_checkouts")


def read_loaded_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines of an export load. For a streaming load, include only batches committed to its ledger."""
    lines = StoredTable(spark, f"{output_dir}/{LOADED_LINES}").read()
    if "batch_id" not in lines.columns:
        return lines
    return lines.filter(
        col("batch_id") <= StoredTable(spark, f"{output_dir}/{LEDGER}").tag()
    )


def ensure_min_partitions(df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition a file scan that has too few splits to use the whole cluster, before expensive per-row work.

    A scan that already has enough splits, as any large one does, is returned unchanged, without a shuffle.
    """
    target_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, min_partitions
    )
    return (
        df.repartition(target_partitions)
        if df.rdd.getNumPartitions() < target_partitions
        else df
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that accepts old files. By default Spark skips those with a week-old timestamp."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing files, followed by any that are added later."""
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )
