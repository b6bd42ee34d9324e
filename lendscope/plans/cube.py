"""A cube of totals and distinct title counts by year, month and format, for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, expr, zeroifnull

from lendscope.domain import REPORTING_YEARS, YearRange
from lendscope.functions.formats import material_group
from lendscope.operators.rows import filter_dated_loans

DIMENSIONS = ("checkout_year", "checkout_month", "material_group")


def checkout_cube(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Compute exact row, checkout and distinct title counts for every subset of the dimensions; null means all."""
    loans = filter_dated_loans(checkouts, years).withColumn(
        "material_group", material_group()
    )
    measures = [
        F.sum(measure).alias(measure) for measure in ("num_rows", "total_checkouts")
    ]
    totals = (
        loans.groupBy(*DIMENSIONS)
        .agg(
            count("*").alias("num_rows"),
            F.sum("checkout_count").alias("total_checkouts"),
        )
        .cube(*DIMENSIONS)
        .agg(*measures)
    )
    return (
        totals.unionByName(_title_counts(loans), allowMissingColumns=True)
        .groupBy(*DIMENSIONS)
        .agg(*measures, zeroifnull(F.sum("titles")).alias("distinct_titles"))
    )


def _title_counts(loans: DataFrame) -> DataFrame:
    """Return partial counts, ``titles``, that sum to the distinct title count of each cube cell.

    A distinct count over a cube would shuffle every title eight times for each of its months. Encoding a
    title's months as a 12-bit mask removes the month from both the grouping key and the cube expansion.
    """
    grouping_sets = [
        [],
        ["checkout_year"],
        ["material_group"],
        ["checkout_year", "material_group"],
    ]
    months_with_rollup_sql = "array_append(filter(sequence(1, 12), month -> getbit(months, month) = 1), NULL)"
    return (
        loans.filter("title IS NOT NULL")
        .groupBy("title", "checkout_year", "material_group")
        .agg(expr("bit_or(shiftleft(1, checkout_month))").alias("months"))
        .groupingSets(
            [["title", *keys] for keys in grouping_sets],
            "title",
            "checkout_year",
            "material_group",
        )
        .agg(bit_or("months").alias("months"))
        .groupBy("checkout_year", "material_group", "months")
        .agg(count("*").alias("titles"))
        .selectExpr(
            "checkout_year",
            "material_group",
            "titles",
            f"explode({months_with_rollup_sql}) AS checkout_month",
        )
    )
