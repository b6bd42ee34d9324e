"""Incrementally load export files from a landing directory.

Files must arrive atomically (write them elsewhere, then move them in). An export's first file must arrive no
later than its other files, because its header is stored and reused for them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lendscope.jobs.ingest import ExportLoadResult, summarize_files, to_stored_lines
from lendscope.operators.export_records import classify_lines
from lendscope.operators.joins import join_lookup
from lendscope.sources.export_files import (
    FILE_KEY,
    read_first_lines,
    to_literal_paths,
    assign_files_to_exports,
    read_text,
)
from lendscope.sources.exports import (
    Exports,
    extract_archive_headers,
    build_exports_from_files,
)
from lendscope.sources.scratch import scratch_scope
from lendscope.sources.stored import StoredTable
from lendscope.sources.tables import LEDGER
from lendscope.streaming.runner import start_query

COMPACTION_INTERVAL = 50


class IncrementalExportLoad(ExportLoadResult):
    """The checkout table, quarantine and ledger that :func:`start_export_load` maintains in ``output_dir``.

    Each batch writes its own partition of the lines and ledger tables, which a replay overwrites. The ledger is
    committed last and readers see only the batches it records, so the two are always consistent. The ``files``
    table lists every CSV file received, including duplicates.
    """

    _partition_by = ("batch_id", "outcome")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._ledger = StoredTable(
            spark, f"{output_dir}/{LEDGER}", partition_by=["batch_id"]
        )
        self._files = StoredTable(
            spark, f"{output_dir}/files", partition_by=["batch_id"]
        )
        self._headers = StoredTable(spark, f"{output_dir}/headers")

    def exists(self) -> bool:
        """Return whether any batch has been committed to the output directory."""
        return self._ledger.exists()

    def ledger(self) -> DataFrame:
        """Return the load summary for each file."""
        return self._ledger.read().drop("batch_id")

    def add_files(self, paths: list[str], batch_id: int) -> None:
        """Append CSV files, skipping duplicates of earlier files."""
        files = read_first_lines(self._spark, paths, arrival=batch_id)
        if self._files.exists():
            files = files.union(
                self._files.read()
                .filter(col("batch_id") < batch_id)
                .select(*files.columns)
            )
        assigned_files = assign_files_to_exports(files, arrival=batch_id)
        self._files.overwrite_partitions(
            assigned_files.withColumn("batch_id", lit(batch_id))
        )
        self._append(
            build_exports_from_files(read_text(self._spark, paths), assigned_files),
            batch_id,
        )

    def add_archived_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Append complete files from an archive, skipping any whose export id and file name are already loaded."""
        if self._ledger.exists():
            loaded_files = (
                self._ledger.read()
                .filter(col("batch_id") < batch_id)
                .select(*FILE_KEY, "batch_id")
            )
            lines = join_lookup(
                lines, loaded_files, FILE_KEY, spread_by=["line_no"], how="left"
            )
            lines = lines.filter("batch_id IS NULL").drop("batch_id")
        self._append(
            Exports(lines, self._remember(extract_archive_headers(lines))), batch_id
        )

    def compact(self, batch_ids: range) -> None:
        """Compact the partitions of completed batches into the last batch's partition, rebalancing file sizes."""
        for table in (self.table, self._files, self._ledger):
            if table.exists():
                df = table.read().filter(
                    col("batch_id").between(batch_ids[0], batch_ids[-1])
                )
                compacted = df.withColumn("batch_id", lit(batch_ids[-1])).hint(
                    "rebalance"
                )
                table.overwrite_partitions(compacted, table.tag(), dropping=batch_ids)

    def _append(self, exports: Exports, batch_id: int) -> None:
        self.table.overwrite_partitions(
            to_stored_lines(classify_lines(*exports)).withColumn(
                "batch_id", lit(batch_id)
            )
        )
        ledger_entries = summarize_files(
            self.table.read().filter(col("batch_id") == batch_id)
        )
        self._ledger.overwrite_partitions(
            ledger_entries.withColumn("batch_id", lit(batch_id)), tag=batch_id
        )

    def _remember(self, headers: DataFrame) -> DataFrame:
        """Store the headers of new exports and return the headers of all exports."""
        if self._headers.exists():
            existing_headers = self._headers.read()
            headers = existing_headers.unionByName(
                headers.join(existing_headers, "export_id", "left_anti")
            )
        return self._headers.overwrite(headers.hint("rebalance")).read()


def start_export_load(
    exports: DataFrame,
    output_dir: str,
    interval: str | None = None,
    compact_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Load a stream of export files into an :class:`IncrementalExportLoad`.

    ``exports`` comes from ``stream_export_files`` for a landing directory of CSV files, or from ``stream_table``
    for a directory of Parquet archives whose lines are already numbered.
    """
    load = IncrementalExportLoad(exports.sparkSession, output_dir)

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            load.compact(range(batch_id - compact_every, batch_id))
        if "line_no" in batch_df.columns:
            load.add_archived_lines(batch_df, batch_id)
        else:
            # Collecting is safe because the source limits the number of files per batch.
            load.add_files(
                to_literal_paths([row.path for row in batch_df.collect()]), batch_id
            )

    return start_query(
        exports.sparkSession,
        exports.writeStream.foreachBatch(process_batch),
        load.table.path,
        interval,
    )
