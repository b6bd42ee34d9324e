"""Apply batches of corrections to stored tables.

A correction upserts or deletes the total for one title, format and month. For each key, the latest correction
by timestamp and id wins. All tables retain tombstones, so batches can be replayed or arrive out of order. The
tables are partitioned by year, and a batch rewrites at most the affected years.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, zeroifnull

from lendscope.domain import CHECKOUT_KEY, REPORTING_YEARS, YearRange
from lendscope.functions.formats import material_group
from lendscope.jobs.yearly import (
    affected_partitions_filter,
    with_year_partition,
    yearly_table,
)
from lendscope.operators.joins import fits_broadcast, join_lookup
from lendscope.operators.ordered import with_block_window_columns, with_sorted_blocks
from lendscope.operators.revisions import (
    CHANGE_COLUMNS,
    extract_changes,
    is_known_kind,
    get_latest_changes,
    with_key,
    with_original_totals,
)
from lendscope.operators.rows import filter_years, with_count
from lendscope.operators.totals import totals_by
from lendscope.sources.scratch import materialize, scratch_scope
from lendscope.sources.stored import StoredTable

COMPACTION_INTERVAL = 20


@scratch_scope()
def merge_revisions(
    checkouts: DataFrame,
    revisions: DataFrame,
    output_dir: str,
    fold_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Merge corrections into ``monthly_totals``, initializing it from ``checkouts`` on the first call.

    Each batch writes only its revised keys, to a negatively numbered pending partition. Once ``fold_every`` of
    these accumulate, they are compacted into the year partitions. Revisions of unknown kind are written to
    ``quarantined_revisions``. Returns :func:`read_monthly_totals`, which merges pending revisions on read.
    """
    spark = checkouts.sparkSession
    table = yearly_table(spark, f"{output_dir}/monthly_totals")
    if not table.exists():
        baseline = totals_by(with_count(checkouts), *CHECKOUT_KEY).selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS revised_at",
            "bigint(NULL) AS revision_id",
            "false AS is_deleted",
        )
        table.overwrite(with_year_partition(baseline))

    _quarantine(
        revisions.filter(~is_known_kind()).distinct(),
        f"{output_dir}/quarantined_revisions",
    )

    pending_ids = range(
        -1 - sum(int(partition) < 0 for partition in table.partitions()), 0
    )
    changes = get_latest_changes(extract_changes(revisions)).withColumnRenamed(
        "checkout_count", "total_checkouts"
    )
    table.overwrite_partitions(
        changes.withColumn("year_partition", lit(pending_ids[0])).to(
            table.read().schema
        )
    )
    if len(pending_ids) >= fold_every:
        totals = table.read()
        affected = totals.filter(
            affected_partitions_filter(totals.filter("year_partition < 0"))
            | expr("year_partition < 0")
        )
        table.overwrite_partitions(
            with_year_partition(_apply_pending_revisions(affected)),
            dropping=pending_ids,
        )
    return read_monthly_totals(spark, output_dir)


def read_monthly_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current total for each non-deleted key, with the ``revision_id`` that set it, if any."""
    totals = _apply_pending_revisions(
        yearly_table(spark, f"{output_dir}/monthly_totals").read()
    )
    return totals.filter("NOT is_deleted").select(
        *CHECKOUT_KEY, "total_checkouts", "revision_id"
    )


@scratch_scope()
def update_revision_history(revisions: DataFrame, output_dir: str) -> DataFrame:
    """Add corrections to ``revision_history`` and return :func:`read_revision_history`.

    Validity intervals and versions are recomputed for every key in the batch, so late-arriving revisions
    are ordered correctly among the existing ones.
    """
    spark = revisions.sparkSession
    table = yearly_table(spark, f"{output_dir}/revision_history")
    batch = extract_changes(revisions)
    if table.exists():
        batch_keys = materialize(
            with_key(batch).selectExpr("key", "true AS is_revised").distinct(),
            "revised-keys",
        )
        existing = with_key(table.read().filter(affected_partitions_filter(batch)))
        existing = join_lookup(
            existing, batch_keys, ["key"], spread_by=["revision_id"], how="left"
        )
        history = _build_change_timelines(
            batch.unionByName(existing.filter("is_revised").select(*batch.columns))
        )
        table.overwrite_partitions(
            history.unionByName(
                existing.filter("is_revised IS NULL").select(*history.columns)
            )
        )
    else:
        table.overwrite(_build_change_timelines(batch))
    return read_revision_history(spark, output_dir)


def read_revision_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the SCD Type 2 history: each upsert with its version, validity interval and closing change type."""
    history = yearly_table(spark, f"{output_dir}/revision_history").read()
    return history.filter("NOT is_deleted").selectExpr(
        "revision_id",
        *CHECKOUT_KEY,
        "checkout_count",
        "version",
        "revised_at AS valid_from",
        "valid_to",
        "ended_by",
    )


def restate_format_trends(
    checkouts: DataFrame,
    revisions: DataFrame,
    output_dir: str,
    years: YearRange = REPORTING_YEARS,
) -> DataFrame:
    """Update ``format_trends`` and return the original and restated yearly totals per format group.

    The first call initializes the table from ``checkouts``. ``corrections`` stores the latest revision for
    each corrected key, and only those keys are aggregated at the title level.
    """
    spark = checkouts.sparkSession
    summary = yearly_table(spark, f"{output_dir}/format_trends")
    corrections = yearly_table(spark, f"{output_dir}/corrections")
    parsed_checkouts = with_count(filter_years(checkouts, years))
    if not summary.exists():
        baseline = totals_by(parsed_checkouts, "checkout_year", material_group())
        summary.overwrite(
            _to_baseline_summary(
                baseline.withColumn("original_total", zeroifnull("total_checkouts"))
            )
        )

    batch = extract_changes(filter_years(revisions, years))
    # Filter on literal years so that predicate pushdown also prunes the checkouts scan.
    year_filter = col("checkout_year").isin(
        [year for (year,) in batch.select("checkout_year").distinct().collect()]
    )
    if corrections.exists():
        batch = batch.unionByName(
            corrections.read().filter(year_filter).select(*batch.columns)
        )
    changes = (
        corrections.overwrite_partitions(with_year_partition(get_latest_changes(batch)))
        .read()
        .filter(year_filter)
    )

    restated = (
        _to_baseline_summary(summary.read().filter(year_filter))
        .unionByName(
            _compute_summary_deltas(parsed_checkouts.filter(year_filter), changes)
        )
        .groupBy("checkout_year", "material_group", "year_partition")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("original_total", "restated_total", "changed_keys")
            )
        )
    )
    return summary.overwrite_partitions(restated).read().drop("year_partition")


def _quarantine(invalid_revisions: DataFrame, path: str) -> None:
    """Append revisions that are not already in the quarantine table."""
    table = StoredTable(invalid_revisions.sparkSession, path, partition_by=["batch"])
    if table.exists():
        invalid_revisions = invalid_revisions.join(
            table.read(), "revision_id", "left_anti"
        )
    table.overwrite_partitions(
        invalid_revisions.withColumn("batch", lit(len(table.partitions()) + 1))
    )


def _apply_pending_revisions(totals: DataFrame) -> DataFrame:
    """Return the latest row per key in the monthly totals. Unrevised rows bypass the aggregation."""
    pending = with_key(totals.filter("year_partition < 0")).select("key")
    baseline = with_key(totals.filter("revision_id IS NULL"))
    unchanged = baseline.join(
        broadcast(pending) if fits_broadcast(pending) else pending, "key", "left_anti"
    )
    changes = totals.filter("revision_id IS NOT NULL").withColumnRenamed(
        "total_checkouts", "checkout_count"
    )
    latest_changes = get_latest_changes(changes).withColumnRenamed(
        "checkout_count", "total_checkouts"
    )
    return unchanged.drop("key", "year_partition").unionByName(latest_changes)


def _build_change_timelines(all_changes: DataFrame) -> DataFrame:
    """Deduplicate changes and add, per key, the running upsert count and the next change's timestamp and type."""
    order_cols = CHANGE_COLUMNS[:2]
    timelines = with_block_window_columns(
        with_sorted_blocks(all_changes.distinct(), [*CHECKOUT_KEY, *order_cols]),
        CHECKOUT_KEY,
        order_cols,
        running_sums={"version": expr("int(NOT is_deleted)")},
        next_values={"valid_to": col("revised_at"), "next_deletes": col("is_deleted")},
    )
    ended_by = expr(
        "CASE WHEN next_deletes THEN 'delete' WHEN NOT next_deletes THEN 'upsert' END"
    )
    history = timelines.withColumns(
        {"version": col("version").cast("int"), "ended_by": ended_by}
    )
    return with_year_partition(history.drop("next_deletes"))


def _to_baseline_summary(summary: DataFrame) -> DataFrame:
    """Reset summary rows to their values before any corrections."""
    metric_exprs = (
        "original_total",
        "original_total AS restated_total",
        "0L AS changed_keys",
    )
    return with_year_partition(
        summary.selectExpr("checkout_year", "material_group", *metric_exprs)
    )


def _compute_summary_deltas(checkouts: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the delta that each corrected key contributes to its summary row."""
    return (
        with_original_totals(changes, checkouts)
        .withColumn("movement", zeroifnull("checkout_count") - col("original"))
        .select(
            "checkout_year",
            material_group(),
            expr("0L AS original_total"),
            expr("movement AS restated_total"),
            expr("bigint(movement != 0) AS changed_keys"),
            "year_partition",
        )
    )
