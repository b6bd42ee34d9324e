"""Summary of a checkout table: schema, row count and value ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, lit, posexplode, when

from lendscope.domain import REPORTING_YEARS, YearRange
from lendscope.functions.columns import with_pushdown_barrier
from lendscope.functions.counts import parse_count
from lendscope.functions.months import is_calendar_month
from lendscope.operators.rows import filter_years


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column of ``df``, with its 1-based position, name and Spark data type."""
    names, types = (lit(list(values)) for values in zip(*df.dtypes))
    columns = arrays_zip(names.alias("column_name"), types.alias("data_type"))
    return (
        df.sparkSession.range(0, 1, 1, 1)
        .select(posexplode(columns).alias("offset", "column"))
        .selectExpr("offset + 1 AS position", "column.*")
    )


def row_count(checkouts: DataFrame) -> DataFrame:
    """Return the number of rows."""
    return checkouts.selectExpr("count(*) AS num_rows")


def year_range(checkouts: DataFrame) -> DataFrame:
    """Return the minimum and maximum year. Implausible years are included so that outliers stay visible."""
    return checkouts.selectExpr(
        "min(checkout_year) AS min_year", "max(checkout_year) AS max_year"
    )


def material_count(checkouts: DataFrame) -> DataFrame:
    """Return the number of distinct format codes, counting null as a value."""
    return (
        checkouts.select("material_type")
        .distinct()
        .selectExpr("count(*) AS num_material_types")
    )


def table_overview(checkouts: DataFrame) -> DataFrame:
    """Return :func:`row_count`, :func:`year_range` and :func:`material_count` as one row, using a single scan."""
    format_stats = checkouts.groupBy("material_type").agg(
        count("*").alias("num_rows"),
        F.min("checkout_year").alias("min_year"),
        F.max("checkout_year").alias("max_year"),
    )
    return overview_of_formats(format_stats)


def overview_of_formats(format_stats: DataFrame) -> DataFrame:
    """Roll up per-format ``num_rows``, ``min_year`` and ``max_year`` into the :func:`table_overview` row."""
    return format_stats.selectExpr(
        "coalesce(sum(num_rows), 0) AS num_rows",
        "min(min_year) AS min_year",
        "max(max_year) AS max_year",
        "count(*) AS num_material_types",
    )


def checkout_range(checkouts: DataFrame, material: str = "BOOK") -> DataFrame:
    """Return the minimum and maximum checkout count for one format, as raw strings and as parsed numbers.

    Raw strings are compared lexicographically, so '9' is greater than '1,204'.
    """
    # The raw counts have low cardinality, so deduplicate first to parse each value only once.
    raw_counts = (
        checkouts.filter(col("material_type") == material)
        .select("checkouts")
        .distinct()
    )
    return raw_counts.withColumn(
        "checkout_count", with_pushdown_barrier(parse_count())
    ).selectExpr(
        "min(checkouts) AS min_text",
        "max(checkouts) AS max_text",
        "min(checkout_count) AS min_checkouts",
        "max(checkout_count) AS max_checkouts",
    )


def years_covered(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return each year in the range that has data, the number of such years and its count of distinct valid months."""
    periods = filter_years(checkouts, years).select(
        "checkout_year", when(is_calendar_month(), col("checkout_month")).alias("month")
    )
    return (
        periods.distinct()
        .groupBy("checkout_year")
        .agg(count("month").alias("months_present"))
        .selectExpr(
            "count(*) AS num_years",
            "sort_array(collect_list((checkout_year, months_present))) AS years",
        )
        .select("num_years", inline("years"))
        .select("checkout_year", "num_years", "months_present")
    )
