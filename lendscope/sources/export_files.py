"""Group CSV files into exports and resolve the header of each export.

An export is a single download, often split into part files with suffixes such as ``_aa``, ``_zaaa`` or ``_01``.

* Files named ``export_<number>`` plus a part suffix belong to the export with that id, regardless of directory.
* Other files are grouped if they share a directory and differ only in their suffix. A file with its own
  header starts a new export. These exports use a negative hash of their path as their id.
* An explicit mapping from export ids to paths overrides the naming rules.

No file is skipped silently. A second file with the same name in an export is skipped, and recorded as a duplicate,
only if it contains the same lines. Any file that cannot be assigned to an export raises :class:`ExportFileError`.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    element_at,
    expr,
    first,
    last,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    when,
    xxhash64,
)

from lendscope.functions.csv_fields import tokenize_csv
from lendscope.session import session_settings
from lendscope.sources.scratch import materialize
from lendscope.sources.tables import CSV_NAMES

ExportPaths = str | Sequence[str] | Mapping[int, str | Sequence[str]]

FILE_KEY = ("export_id", "file_name")

_EXTENSION_PATTERN = r"(\.[A-Za-z0-9.]+)?\z"
_PART_SUFFIX_PATTERN = rf"(_[a-z]{{2,}}|(?<!/export)_[0-9]+){_EXTENSION_PATTERN}"
_NUMBERED_EXPORT_PATTERN = rf"/export_([0-9]{{1,18}}){_EXTENSION_PATTERN}"

# Force one task per file, so that each task can stop after reading the first line.
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

_log = logging.getLogger(__name__)


class ExportFileError(ValueError):
    """Raised when files cannot be grouped into exports without losing or corrupting data."""


def read_text(spark: SparkSession, paths: ExportPaths) -> DataFrame:
    """Read each ``line_text`` without its line ending, with its ``path``, ``split`` offset and any ``given_id``."""
    path_groups = paths.items() if isinstance(paths, Mapping) else [(None, paths)]
    text_dfs = (
        spark.read.text(
            [group] if isinstance(group, str) else list(group), lineSep="\n"
        ).select(
            lit(export_id).cast("bigint").alias("given_id"),
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
            expr(
                r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
            ),
        )
        for export_id, group in path_groups
    )
    return reduce(DataFrame.union, text_dfs)


def read_first_lines(
    spark: SparkSession, paths: ExportPaths, arrival: int = 0
) -> DataFrame:
    """Read the ``first_line`` of each non-empty file on the executors, without scanning the rest of the file."""
    with session_settings(spark, _TASK_PER_FILE_SETTINGS):
        first_lines = materialize(
            _first_row_per_partition(read_text(spark, paths).drop("split")),
            "first-lines",
        )
    return (
        first_lines.distinct()
        .withColumnRenamed("line_text", "first_line")
        .withColumn("arrival", lit(arrival))
    )


def assign_files_to_exports(
    files: DataFrame, arrival: int = 0, known_columns: bool = True
) -> DataFrame:
    """Add ``export_id``, ``file_name``, ``header_text`` and ``copy_of`` to the output of :func:`read_first_lines`.

    Only files from the latest ``arrival`` are materialized and returned; earlier files supply their headers. With
    ``known_columns``, a header containing no checkout column is treated as a missing first file.
    """
    stem = regexp_replace("path", _PART_SUFFIX_PATTERN, "")
    explicit_id = coalesce(
        "given_id", regexp_extract(stem, _NUMBERED_EXPORT_PATTERN, 1).try_cast("bigint")
    )
    export_window = Window.partitionBy(
        coalesce(explicit_id.cast("string"), stem)
    ).orderBy("arrival", "file_name", "path")
    file_header = when(
        (row_number().over(export_window) == 1)
        | (_count_known_columns("first_line") >= 2),
        col("first_line"),
    )
    original_path = first("path").over(
        Window.partitionBy(*FILE_KEY).orderBy("arrival", "path")
    )
    latest_files = materialize(
        files.withColumn(
            "file_name",
            expr("url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"),
        )
        .withColumn("header_text", file_header)
        .withColumn(
            "header_text", last("header_text", ignorenulls=True).over(export_window)
        )
        .withColumn("first_header", first("header_text").over(export_window))
        .withColumn(
            "changes_layout",
            explicit_id.isNotNull() & expr("header_text != first_header"),
        )
        .withColumn(
            "export_id",
            coalesce(explicit_id, xxhash64(stem, "header_text").bitwiseOR(-(2**63))),
        )
        .withColumn("copy_of", nullif(original_path, col("path")))
        .filter(col("arrival") == arrival),
        "export-files",
    )

    # An export whose header is malformed CSV is quarantined line by line, so it does not need to raise.
    is_header_missing = (element_at(tokenize_csv("header_text"), -1) == "") & (
        _count_known_columns("header_text") == 0
    )
    duplicate_count, mismatched_path, headerless_path = latest_files.select(
        count("copy_of"),
        *(
            F.min(when(condition, col("path")))
            for condition in (col("changes_layout"), is_header_missing)
        ),
    ).first()
    if mismatched_path:
        raise ExportFileError(
            f"{mismatched_path} begins with another header than the first file of its export"
        )
    if headerless_path and known_columns:
        raise ExportFileError(
            f"{headerless_path} has no header with a known column; name its export's files explicitly"
        )
    if duplicate_count:
        _validate_duplicate_files(latest_files.filter("copy_of IS NOT NULL"))
    return latest_files.drop("first_header", "changes_layout")


def to_literal_paths(uris: Sequence[str]) -> list[str]:
    """Decode file metadata URIs and escape glob characters, so that Spark reads exactly those files."""
    return [
        unquote(uri).translate({ord(char): f"\\{char}" for char in "\\*?[]{}"})
        for uri in uris
    ]


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition by dropping the GlobalLimit from a limit plan, leaving its LocalLimit.

    Stopping early in Python is not enough, because the JVM may keep reading input for a worker that has finished.
    """
    spark = df.sparkSession
    limit_plan = df.limit(1)._jdf.queryExecution().analyzed()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, limit_plan.child()), spark
    )


def _count_known_columns(line_column: str) -> Column:
    known_tokens = [
        token for name in CSV_NAMES.values() for token in (f",{name}", f',"{name}"')
    ]
    return size(array_intersect(tokenize_csv(line_column), lit(known_tokens)))


def _validate_duplicate_files(duplicates: DataFrame) -> None:
    """Compare each duplicate with its original by line checksum. Only these files are collected and read."""
    path_pairs = duplicates.select("path", "copy_of").collect()
    lines = read_text(
        duplicates.sparkSession,
        to_literal_paths(sorted({path for pair in path_pairs for path in pair})),
    )
    checksums = dict(
        lines.groupBy("path")
        .agg(F.sum(xxhash64("line_text").cast("decimal(38, 0)")))
        .collect()
    )
    for duplicate, original in path_pairs:
        if checksums[duplicate] != checksums[original]:
            raise ExportFileError(
                f"{duplicate} and {original} have one name but other lines; give each export its own id"
            )
        _log.warning("Skipping %s, which is a copy of %s", duplicate, original)
