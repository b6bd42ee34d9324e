"""Rebuild the summary tables for all three reports in one restartable run.

A run writes its summaries under ``runs/<number>``. The ``published`` table switches to that run only after all
summaries are written and reconciled, so readers always see a consistent snapshot of all five.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lendscope.domain import HOLIDAY_FORMATS
from lendscope.functions.formats import material_group
from lendscope.jobs.support import DataCheckError, run_concurrently
from lendscope.operators.rows import filter_years, with_count
from lendscope.operators.totals import totals_by
from lendscope.plans.seasonality import title_seasonality
from lendscope.sources.scratch import materialize, scratch_scope
from lendscope.sources.stored import StoredTable, read_stored_table

# These summaries roll up from one ``checkout_count`` per format, year and month.
ROLLUPS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "formats": lambda df: totals_by(df, "material_type"),
    "by_year": lambda df: totals_by(
        filter_years(df), "checkout_year", material_group()
    ),
    "by_month": lambda df: totals_by(
        filter_years(df), "checkout_month", material_group()
    ),
}
TITLE_SUMMARIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "book_titles": lambda checkouts: totals_by(
        with_count(checkouts.filter("material_type = 'BOOK'")), "title"
    ),
    "holidays": title_seasonality,
}


@scratch_scope()
def refresh_summaries(checkouts: DataFrame, output_dir: str) -> DataFrame:
    """Rebuild and publish all summaries in three scans, and return each table's row count and checkout total.

    If a run is interrupted, the next call resumes it. Completed summaries are reused unless the
    rows of ``checkouts`` have changed since they were written.
    """
    spark = checkouts.sparkSession
    published = StoredTable(spark, f"{output_dir}/published")
    run_id = (published.tag() or 0) + 1
    monthly_totals = materialize(_aggregate_by_format_month(checkouts), "format-cells")
    source_checksum = (
        monthly_totals.selectExpr("bit_xor(xxhash64(to_json(struct(*))))").first()[0]
        or 0
    )

    summaries = {name: summarize(monthly_totals) for name, summarize in ROLLUPS.items()}
    summaries |= {
        name: summarize(checkouts) for name, summarize in TITLE_SUMMARIES.items()
    }
    tables = {
        name: StoredTable(spark, f"{output_dir}/runs/{run_id}/{name}")
        for name in summaries
    }
    pending = [name for name, table in tables.items() if table.tag() != source_checksum]
    run_concurrently(
        spark,
        (
            partial(tables[name].overwrite, summaries[name], source_checksum)
            for name in pending
        ),
    )

    # Collects only one row per summary to the driver.
    stats = reduce(
        DataFrame.union,
        (_compute_summary_stats(name, table.read()) for name, table in tables.items()),
    ).toArrow()
    totals = {row["summary_name"]: row["total_checkouts"] for row in stats.to_pylist()}
    if totals["by_year"] != totals["by_month"]:
        raise DataCheckError(
            f"Yearly totals make {totals['by_year']}, but monthly ones {totals['by_month']}."
        )
    return published.overwrite(spark.createDataFrame(stats), tag=run_id).read()


def read_summary(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the named summary from the latest published run."""
    run_id = StoredTable(spark, f"{output_dir}/published").tag()
    if run_id is None:
        raise FileNotFoundError(f"No summaries have been published in {output_dir}")
    return read_stored_table(spark, f"{output_dir}/runs/{run_id}/{name}")


def _compute_summary_stats(name: str, summary: DataFrame) -> DataFrame:
    return summary.selectExpr(
        f"'{name}' AS summary_name",
        "count(*) AS result_rows",
        "coalesce(sum(total_checkouts), 0) AS total_checkouts",
    )


def _aggregate_by_format_month(checkouts: DataFrame) -> DataFrame:
    """Sum checkouts by format, year and month, with a checksum of the other values that the summaries depend on."""
    row_hash = when(
        col("material_type").isin("BOOK", *HOLIDAY_FORMATS),
        F.hash("title", "checkouts"),
    )
    return (
        with_count(checkouts)
        .groupBy("material_type", "checkout_year", "checkout_month")
        .agg(
            F.sum("checkout_count").alias("checkout_count"),
            F.sum(row_hash).alias("checksum"),
        )
    )
