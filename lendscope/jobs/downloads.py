"""Consolidate overlapping downloads of one source. A higher ``export_id`` means a more recent download."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, lit, when, zeroifnull

from lendscope.domain import CHECKOUT_KEY
from lendscope.functions.months import is_calendar_month
from lendscope.jobs.ingest import summarize_files, to_stored_lines
from lendscope.jobs.support import write_tables
from lendscope.jobs.yearly import (
    affected_partitions_filter,
    with_year_partition,
    yearly_table,
)
from lendscope.operators.export_records import (
    LINE_KEY,
    QUARANTINE_COLUMNS,
    RECORD_COLUMNS,
    classify_lines,
    has_outcome,
    with_record_columns,
)
from lendscope.operators.joins import join_lookup
from lendscope.operators.revisions import with_key
from lendscope.sources.export_files import FILE_KEY, ExportFileError, ExportPaths
from lendscope.sources.exports import get_archive_paths, read_exports, with_line_numbers
from lendscope.sources.scratch import materialize, scratch_scope
from lendscope.sources.stored import StoredTable
from lendscope.sources.tables import RECORD, REJECTED

_MONTH_COLUMNS = ["checkout_year", "checkout_month"]


class ConsolidatedDownloads:
    """The tables that :func:`consolidate_downloads` maintains in ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._checkouts = yearly_table(spark, f"{output_dir}/checkouts")
        self._quarantine = StoredTable(
            spark, f"{output_dir}/quarantine", partition_by=["export_id"]
        )
        self._files = StoredTable(
            spark, f"{output_dir}/files", partition_by=["export_id"]
        )

    def records(self) -> DataFrame:
        """Return the deduplicated records with their source position and the ``first_export_id`` of their key."""
        return self._checkouts.read().drop("year_partition")

    def quarantine(self) -> DataFrame:
        """Return the lines from all downloads that are neither a header nor a valid record."""
        return self._quarantine.read()

    def ledger(self) -> DataFrame:
        """Return per-file counts of header, retained, superseded and quarantined lines, which sum to the total."""
        retained_counts = self.records().groupBy(*FILE_KEY).count()
        return (
            self._files.read()
            .join(retained_counts, list(FILE_KEY), "left")
            .selectExpr(
                *FILE_KEY,
                "total_lines",
                "header_lines",
                "coalesce(count, 0) AS staying_lines",
                "record_lines - coalesce(count, 0) AS superseded_lines",
                "rejected_lines AS quarantined_lines",
            )
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert the stored lines of complete downloads, rewriting only the affected year partitions."""
        self._quarantine.overwrite_partitions(
            lines.filter(has_outcome(REJECTED)).select(*QUARANTINE_COLUMNS)
        )
        rows = lines.filter(has_outcome(RECORD)).selectExpr(
            *LINE_KEY, *RECORD_COLUMNS, "export_id AS first_export_id", "true AS is_new"
        )
        if self._checkouts.exists():
            existing = (
                self._checkouts.read()
                .filter(affected_partitions_filter(rows))
                .drop("year_partition")
            )
            rows = rows.unionByName(existing.withColumn("is_new", lit(False)))
        self._checkouts.overwrite_partitions(
            with_year_partition(_get_latest_records(rows)).hint(
                "rebalance", "year_partition"
            )
        )
        self._files.overwrite_partitions(summarize_files(lines))


@scratch_scope()
def consolidate_downloads(
    spark: SparkSession, downloads: ExportPaths, output_dir: str
) -> ConsolidatedDownloads:
    """Merge downloads into one checkout table, deduplicating across downloads.

    For each title, format and month, the records from the latest download containing that key supersede all
    others. The load is idempotent: downloads may be reloaded, loaded individually or loaded out of order, and an
    interrupted load can be rerun, provided that an id always refers to the same download.
    """
    consolidated = ConsolidatedDownloads(spark, output_dir)
    consolidated.merge(
        with_line_numbers(
            materialize(
                to_stored_lines(_classify_download_lines(spark, downloads)),
                "download-lines",
            )
        )
    )
    return consolidated


@scratch_scope()
def log_download_changes(
    spark: SparkSession, downloads: ExportPaths, output_dir: str
) -> DataFrame:
    """Write and return ``change_log``: the totals by title and format that the source added, removed or changed.

    Each month of a download is compared with the most recent earlier download containing that month. Also writes
    ``rejected_lines``, which counts each download's unparseable lines, since these can appear as removals.
    """
    grouped = with_record_columns(_classify_download_lines(spark, downloads)).groupBy(
        "export_id", "outcome", *CHECKOUT_KEY
    )
    totals = grouped.agg(
        count("*").alias("lines"), zeroifnull(F.sum("checkout_count")).alias("total")
    )
    totals = materialize(totals, "download-totals")
    rejected_count = F.sum(
        when(has_outcome(REJECTED), col("lines")).otherwise(0)
    ).alias("rejected_lines")
    results = {
        "change_log": _diff_consecutive_downloads(
            totals.filter(col("checkout_year").isNotNull() & is_calendar_month())
        ),
        "rejected_lines": totals.groupBy("export_id").agg(
            F.sum("lines").alias("total_lines"), rejected_count
        ),
    }
    return write_tables(results, output_dir)["change_log"]


def _classify_download_lines(spark: SparkSession, downloads: ExportPaths) -> DataFrame:
    lines, headers = read_exports(spark, downloads)
    if (
        not get_archive_paths(downloads)
        and not headers.filter("export_id < 0").isEmpty()
    ):
        raise ExportFileError(
            "The order of the downloads is unknown: name them export_<number>, or give their ids"
        )
    return classify_lines(lines, headers)


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Return the rows from each key's latest download. If it was reloaded, new rows replace the stored ones."""
    latest_versions = (
        with_key(df)
        .groupBy("key")
        .agg(
            F.max("export_id").alias("export_id"),
            expr("max(export_id) <=> max(export_id) FILTER (WHERE is_new)").alias(
                "is_new"
            ),
            F.min("first_export_id").alias("first_export_id"),
        )
    )
    candidates = with_key(df).drop("first_export_id")
    latest_versions = materialize(latest_versions, "deciders")
    latest_records = join_lookup(
        candidates, latest_versions, ["key", "export_id", "is_new"], spread_by=LINE_KEY
    )
    return latest_records.select(*df.drop("is_new").columns)


def _diff_consecutive_downloads(totals: DataFrame) -> DataFrame:
    """Diff consecutive downloads of each month. Each total is compared with both the previous and the next download."""
    month_window = Window.partitionBy(*_MONTH_COLUMNS).orderBy("export_id")
    adjacent_exports = (
        totals.select("export_id", *_MONTH_COLUMNS)
        .distinct()
        .withColumns(
            {
                "before": lag("export_id").over(month_window),
                "after": lead("export_id").over(month_window),
            }
        )
    )
    stack_expr = "stack(2, export_id, before, bigint(NULL), total, after, export_id, total, bigint(NULL))"
    kind_expr = "CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END"
    diff_keys = [
        "export_id",
        "previous_export_id",
        *_MONTH_COLUMNS,
        "title",
        "material_type",
    ]
    return (
        join_lookup(
            totals,
            materialize(adjacent_exports, "download-months"),
            ["export_id", *_MONTH_COLUMNS],
            spread_by=["title"],
        )
        .selectExpr(
            *CHECKOUT_KEY,
            f"{stack_expr} AS (export_id, previous_export_id, earlier, later)",
        )
        .filter("export_id IS NOT NULL AND previous_export_id IS NOT NULL")
        .groupBy(*diff_keys)
        .agg(F.max("earlier").alias("earlier"), F.max("later").alias("later"))
        .filter("NOT earlier <=> later")
        .selectExpr(
            *diff_keys,
            f"{kind_expr} AS change_kind",
            "earlier AS previous_checkouts",
            "later AS total_checkouts",
        )
    )
