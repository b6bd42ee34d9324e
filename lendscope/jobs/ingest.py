"""Ingest CSV exports without silently dropping any line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from lendscope.functions.counts import sum_where
from lendscope.jobs.support import DataCheckError
from lendscope.operators.export_records import (
    QUARANTINE_COLUMNS,
    RECORD_COLUMNS,
    classify_lines,
    has_outcome,
    with_record_columns,
)
from lendscope.operators.multiline import classify_multiline_records
from lendscope.sources.export_files import FILE_KEY, ExportPaths
from lendscope.sources.exports import (
    get_position_columns,
    read_exports,
    with_line_numbers,
)
from lendscope.sources.scratch import materialize, scratch_scope
from lendscope.sources.stored import StoredTable, store
from lendscope.sources.tables import (
    HEADER,
    LOADED_LINES,
    RECORD,
    REJECTED,
    read_loaded_lines,
)


class ExportLoadResult:
    """The output of :func:`load_exports` in ``output_dir``.

    Records, rejected lines and headers are partitions of one table, so the exports are parsed only once
    and the checkout table and its quarantine are always updated together.
    """

    _partition_by = ("outcome",)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = StoredTable(
            spark, f"{output_dir}/{LOADED_LINES}", self._partition_by
        )
        self._spark, self._output_dir = spark, output_dir

    def exists(self) -> bool:
        """Return whether the output directory contains a completed load."""
        return self.table.exists()

    def records(self) -> DataFrame:
        """Return the typed checkout table, with each record's source file and line number."""
        records = with_line_numbers(self._lines()).filter(has_outcome(RECORD))
        return records.select(*FILE_KEY, "line_no", "line_count", *RECORD_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source position and rejection reason."""
        return (
            with_line_numbers(self._lines())
            .filter(has_outcome(REJECTED))
            .select(*QUARANTINE_COLUMNS)
        )

    def ledger(self) -> DataFrame:
        """Return the line counts and checkout total for each file."""
        return summarize_files(self._lines())

    def _lines(self) -> DataFrame:
        return read_loaded_lines(self._spark, self._output_dir)


@scratch_scope()
def load_exports(
    spark: SparkSession, exports: ExportPaths, output_dir: str, multiline: bool = False
) -> ExportLoadResult:
    """Load export files into one checkout table, and quarantine lines that are neither a header nor a valid record.

    Exports may differ in their columns, column order and quoting, and later files need not repeat the
    header. With ``multiline``, quoted fields may span multiple lines, which costs one shuffle.
    """
    classify = classify_multiline_records if multiline else classify_lines
    result = ExportLoadResult(spark, output_dir)
    result.table.overwrite(to_stored_lines(classify(*read_exports(spark, exports))))
    return result


@scratch_scope()
def quarantine_exports(
    spark: SparkSession, exports: ExportPaths, output_dir: str
) -> DataFrame:
    """Write the rejected lines to ``quarantine`` without loading the valid records.

    Raises ``DataCheckError`` unless each file's header, valid and written quarantine lines sum to its line count.
    """
    classified = classify_lines(*read_exports(spark, exports))
    # Aggregate valid lines into a count per split, so one parse yields both the line counts and the rejected lines.
    *split_key, _ = get_position_columns(classified)
    rejected_struct = when(
        has_outcome(REJECTED), struct("line_no", "reason", "field_count", "line_text")
    )
    counts = classified.groupBy(*split_key, "outcome", rejected_struct.alias("line"))
    counts = materialize(
        counts.agg(count("*").alias("count"), F.min("line_no").alias("first")),
        "line-tally",
    )
    splits = counts.groupBy(*split_key).agg(
        F.sum("count").alias("size"), F.min("first").alias("first_line_no")
    )
    rejected_lines = with_line_numbers(
        counts.filter(has_outcome(REJECTED)).select(*split_key, "line.*"), splits
    )
    quarantine = store(rejected_lines, f"{output_dir}/quarantine")

    mismatch = (
        splits.selectExpr(*FILE_KEY, "size AS lines")
        .union(counts.filter(~has_outcome(REJECTED)).selectExpr(*FILE_KEY, "-count"))
        .union(quarantine.selectExpr(*FILE_KEY, "-1L"))
        .groupBy(*FILE_KEY)
        .agg(F.sum("lines").alias("unaccounted_lines"))
        .filter("unaccounted_lines != 0")
        .first()
    )
    if mismatch:
        raise DataCheckError(f"The lines of a file do not add up: {mismatch.asDict()}")
    return quarantine


def to_stored_lines(classified: DataFrame) -> DataFrame:
    """Convert classified lines to the storage schema: typed columns for records, raw text only for rejected lines."""
    line_count = (
        col("line_count")
        if "line_count" in classified.columns
        else lit(1).cast("bigint")
    )
    return with_record_columns(classified).select(
        *get_position_columns(classified),
        line_count.alias("line_count"),
        *RECORD_COLUMNS,
        "reason",
        "field_count",
        when(has_outcome(REJECTED), col("line_text")).alias("line_text"),
        "outcome",
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`to_stored_lines` into per-file line counts by outcome and checkout totals."""
    return lines.groupBy(*FILE_KEY).agg(
        F.sum("line_count").alias("total_lines"),
        *(
            sum_where(has_outcome(outcome), "line_count").alias(f"{outcome}_lines")
            for outcome in (HEADER, RECORD, REJECTED)
        ),
        zeroifnull(F.sum("checkout_count")).alias("total_checkouts"),
    )
