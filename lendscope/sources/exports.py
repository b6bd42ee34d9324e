"""Read CSV exports into a single table of lines: ``export_id``, ``file_name``, ``line_no``, ``line_text``.

A large file is read in parallel, one split per task, so line numbers are known only after all splits are counted.
Lines from CSV files therefore carry their ``split`` and a provisional ``line_no`` that is consecutive within the split
but starts at an arbitrary offset. A job stores its result first, then calls :func:`with_line_numbers` to assign the
final numbers. This way the files are scanned once and their text is never copied.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from lendscope.operators.joins import join_lookup
from lendscope.sources.export_files import (
    FILE_KEY,
    ExportPaths,
    read_first_lines,
    assign_files_to_exports,
    read_text,
)
from lendscope.sources.scratch import materialize
from lendscope.sources.tables import (
    SCHEMAS,
    ensure_min_partitions,
    create_file_stream_reader,
)

# Headers within these count and size limits (16 MB in total) are inlined in the plan instead of materialized.
_MAX_LOCAL_HEADERS = 1000
_MAX_LOCAL_HEADER_BYTES = 2**14


class Exports(NamedTuple):
    """The ``lines`` of a set of exports, with each export's ``header_text`` in ``headers``."""

    lines: DataFrame
    headers: DataFrame


def read_exports(
    spark: SparkSession, paths: ExportPaths, known_columns: bool = True
) -> Exports:
    """Read exports from files, directories or glob patterns; see :mod:`lendscope.sources.export_files`.

    Paths ending in ``.parquet`` are archives that already store exports as a table of numbered lines.
    """
    if archive_paths := get_archive_paths(paths):
        lines = spark.read.schema(SCHEMAS["export_lines"]).parquet(*archive_paths)
        return Exports(ensure_min_partitions(lines), extract_archive_headers(lines))
    return build_exports_from_files(
        read_text(spark, paths), list_export_files(spark, paths, known_columns)
    )


def get_archive_paths(paths: ExportPaths) -> list[str]:
    """Return the paths if they are Parquet archives of lines, or an empty list if they are CSV files."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    archive_paths = (
        []
        if isinstance(paths, Mapping)
        else [path for path in path_list if path.rstrip("/").endswith(".parquet")]
    )
    if not path_list or (archive_paths and archive_paths != path_list):
        raise ValueError("Give either CSV files or Parquet archives of lines.")
    return archive_paths


def list_export_files(
    spark: SparkSession, paths: ExportPaths, known_columns: bool = True
) -> DataFrame:
    """List each non-empty CSV file with its export, its header and the file it duplicates, if any."""
    files = assign_files_to_exports(
        read_first_lines(spark, paths), known_columns=known_columns
    )
    if files.isEmpty():
        raise FileNotFoundError(f"There are no export files in {paths}")
    return files


def build_exports_from_files(raw_lines: DataFrame, files: DataFrame) -> Exports:
    """Join ``raw_lines`` to the export assignments in ``files``, excluding duplicate files."""
    original_files = files.filter("copy_of IS NULL").select("path", *FILE_KEY)
    lines = raw_lines.withColumn("line_no", monotonically_increasing_id())
    lines = join_lookup(lines, original_files, ["path"], spread_by=["split"])
    headers = files.select("export_id", "header_text").distinct()
    return Exports(lines.select(*FILE_KEY, "line_no", "line_text", "split"), headers)


def extract_archive_headers(lines: DataFrame) -> DataFrame:
    """Return each export's ``header_text``: its first line, ordered by file name and line number.

    Line numbers normally start at 1. That predicate is pushed down to the Parquet scan, which skips nearly all of
    the text, while a separate scan without the text column verifies the assumption.
    """
    file_starts = lines.groupBy(*FILE_KEY).agg(F.min("line_no").alias("line_no"))

    def find_headers(max_line_no: int) -> DataFrame:
        candidates = lines.filter(col("line_no") <= max_line_no).unionByName(
            file_starts, allowMissingColumns=True
        )
        first_line = F.min(
            struct("file_name", "line_no", isnull("line_text"), "line_text")
        )
        return candidates.groupBy("export_id").agg(
            first_line["line_text"].alias("header_text")
        )

    short_header = when(
        octet_length("header_text") <= _MAX_LOCAL_HEADER_BYTES, col("header_text")
    )
    local_headers = (
        find_headers(1)
        .withColumn("header_text", short_header)
        .limit(_MAX_LOCAL_HEADERS)
        .toArrow()
    )
    if (
        len(local_headers) < _MAX_LOCAL_HEADERS
        and not local_headers["header_text"].null_count
    ):
        return lines.sparkSession.createDataFrame(local_headers)
    return materialize(
        find_headers(file_starts.agg(F.max("line_no")).first()[0]), "export-headers"
    )


def get_position_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a line's position, including ``split`` while ``line_no`` is provisional."""
    return [*FILE_KEY, *(["split"] if "split" in df.columns else []), "line_no"]


def compute_split_sizes(df: DataFrame) -> DataFrame:
    """Compute each split's ``size`` and provisional ``first_line_no``. ``df`` must have one row per line."""
    return df.groupBy(*FILE_KEY, "split").agg(
        count("*").alias("size"), F.min("line_no").alias("first_line_no")
    )


def with_line_numbers(df: DataFrame, split_sizes: DataFrame | None = None) -> DataFrame:
    """Assign the final ``line_no`` to stored rows. If ``df`` omits any lines, pass :func:`compute_split_sizes`.

    A line's number is its position in its split plus the sizes of preceding splits, so no line is sorted or shuffled.
    """
    if "split" not in df.columns:
        return df
    preceding_splits = (
        Window.partitionBy(*FILE_KEY)
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(F.sum("size").over(preceding_splits)) + 1 - col("first_line_no")
    split_sizes = compute_split_sizes(df) if split_sizes is None else split_sizes
    offsets = materialize(
        split_sizes.select(*FILE_KEY, "split", offset.alias("shift")), "export-splits"
    )
    joined = join_lookup(df, offsets, [*FILE_KEY, "split"], spread_by=["line_no"])
    return joined.withColumn("line_no", col("line_no") + col("shift")).select(
        *df.drop("split").columns
    )


def stream_export_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``path`` of each file that arrives in a landing directory, without reading its content."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = (
        create_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(schema)
        .load(landing_dir)
    )
    return files.select(col("_metadata.file_path").alias("path"))
