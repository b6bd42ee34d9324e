"""Data quality checks to run before analysis: detect unparseable counts and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lendscope.domain import REPORTING_YEARS, YearRange
from lendscope.jobs.support import DataCheckError, run_concurrently
from lendscope.plans.quality import ROW_FAULTS, unreadable_counts, with_faults
from lendscope.sources.stored import StoredTable, read_stored_table, store


def check_counts(checkouts: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``unreadable_counts``, and write the ``verdict`` table for :func:`require_readable_counts`."""
    invalid_counts = store(
        unreadable_counts(checkouts), f"{output_dir}/unreadable_counts"
    )
    check_result = invalid_counts.selectExpr(
        "count(*) = 0 AS passed", "coalesce(sum(num_rows), 0) AS unreadable_rows"
    )
    store(check_result, f"{output_dir}/verdict")
    return invalid_counts


def require_readable_counts(spark: SparkSession, output_dir: str) -> None:
    """Fail fast if the last :func:`check_counts` found counts that would fail a strict run."""
    check_result = read_stored_table(spark, f"{output_dir}/verdict").first()
    if not check_result.passed:
        raise DataCheckError(
            f"{check_result.unreadable_rows} counts are unreadable; see {output_dir}/unreadable_counts"
        )


class ValidatedRows:
    """The output of :func:`validate_rows` in ``output_dir``. Accepted and quarantined rows are written in one pass."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = StoredTable(spark, f"{output_dir}/rows", partition_by=["outcome"])
        self.fault_counts = StoredTable(spark, f"{output_dir}/fault_counts")

    def accepted(self) -> DataFrame:
        """Return the valid rows, with the parsed ``checkout_count`` alongside the raw value."""
        return (
            self.table.read().filter("outcome = 'accepted'").drop("outcome", "faults")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected rows unchanged, with all their validation errors in ``faults``."""
        return (
            self.table.read()
            .filter("outcome = 'quarantined'")
            .drop("outcome", "checkout_count")
        )


def validate_rows(
    checkouts: DataFrame, output_dir: str, years: YearRange = REPORTING_YEARS
) -> ValidatedRows:
    """Split the table into accepted and quarantined rows, count failures per rule, and reconcile the row counts."""
    spark = checkouts.sparkSession
    result = ValidatedRows(spark, output_dir)
    outcome = when(col("faults") == "", "accepted").otherwise("quarantined")
    result.table.overwrite(with_faults(checkouts, years).withColumn("outcome", outcome))

    quarantine = result.quarantine()
    stack_args = ", ".join(
        f"'{fault}', count_if(find_in_set('{fault}', faults) > 0)"
        for fault in ROW_FAULTS
    )
    fault_counts = quarantine.selectExpr(
        f"stack({len(ROW_FAULTS)}, {stack_args}) AS (fault, num_rows)"
    )
    result.fault_counts.overwrite(fault_counts)

    num_input, num_accepted, num_rejected = run_concurrently(
        spark, [checkouts.count, result.accepted().count, quarantine.count]
    )
    if num_accepted + num_rejected != num_input:
        raise DataCheckError(
            f"{num_accepted} accepted and {num_rejected} quarantined rows do not make {num_input}."
        )
    return result
