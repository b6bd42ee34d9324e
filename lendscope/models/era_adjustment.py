"""Title demand adjusted for each month's overall checkout volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, explode, lit, size

from lendscope.domain import REPORTING_YEARS, YearRange
from lendscope.functions.columns import double_array_literal
from lendscope.functions.months import (
    month_index_bounds,
    presence_flags,
    present_offsets,
)
from lendscope.operators.rows import filter_dated_loans, filter_titled
from lendscope.operators.totals import totals_by
from lendscope.sources.scratch import materialize


def era_adjusted_title_demand(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS, iterations: int = 10
) -> DataFrame:
    """Estimate each title's demand per active month, adjusted to be comparable across eras.

    A title's monthly total is modeled as its demand times a month factor, and the two are fitted alternately
    (iterative proportional fitting). Months without a row are treated as unobserved, not as zero.

    The data is shuffled by title once, into rows that list each title's active months. Each iteration then
    scans those rows and collects one value per month in the year range.
    """
    start, end = month_index_bounds(years)
    loans = filter_dated_loans(filter_titled(checkouts), years).withColumn(
        "month", col("month_index") - start
    )
    month_totals = totals_by(loans, "month").collect()
    titles = materialize(
        loans.groupBy("title")
        .agg(
            presence_flags("month", 0, end - start).alias("flags"),
            F.sum("checkout_count").alias("total"),
        )
        .select("title", present_offsets("flags").alias("months"), "total"),
        "title-months",
    )

    factors = [1.0] * (end - start + 1)
    for _ in range(iterations - 1):
        demands = titles.withColumn("demand", _estimate_demand(factors)).select(
            "demand", explode("months").alias("month")
        )
        month_demands = dict(demands.groupBy("month").sum("demand").collect())
        for month, total in month_totals:
            factors[month] = total / month_demands[month]

    return titles.select(
        "title",
        size("months").alias("active_months"),
        col("total").alias("total_checkouts"),
        _estimate_demand(factors).alias("adjusted_demand"),
    )


def _estimate_demand(factors: list[float]) -> Column:
    month_factors = double_array_literal(factors)
    return col("total") / aggregate(
        "months", lit(0.0), lambda acc, month: acc + month_factors[month]
    )
