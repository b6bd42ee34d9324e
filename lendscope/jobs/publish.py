"""Publish the checkout table as CSV files in the layout of the original downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendscope.sources.csv_files import RFC_4180_OPTIONS
from lendscope.sources.stored import StoredTable
from lendscope.sources.tables import CSV_NAMES, ensure_min_partitions

# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
ROWS_PER_FILE = 1_000_000

# An explicit line separator preserves carriage returns inside fields.
_CSV_OPTIONS = {
    **RFC_4180_OPTIONS,
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "maxRecordsPerFile": ROWS_PER_FILE,
}


def publish_csv(checkouts: DataFrame, output_dir: str, min_files: int = 4) -> str:
    """Replace the published CSV files, each with a header, and return the directory containing the new files.

    Afterwards ``csv/*/*.csv`` matches only the new files. Files from earlier runs are archived in ``csv/_replaced``.
    """
    rows = checkouts.select(
        *(col(column).alias(name) for column, name in CSV_NAMES.items())
    )
    published = _get_csv_table(checkouts.sparkSession, output_dir).overwrite(
        ensure_min_partitions(rows, min_files)
    )
    published.archive_unused_folders()
    return published.current_folders()[0]


def read_published_csv(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published files as a checkout table. All values round-trip, except that empty strings become null."""
    return _get_csv_table(spark, output_dir).read().toDF(*CSV_NAMES)


def _get_csv_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/csv", file_format="csv", options=_CSV_OPTIONS
    )
