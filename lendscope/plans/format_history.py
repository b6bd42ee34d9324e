"""Time series analyses of formats: growth, decline, seasonality and change points.

Each analysis first aggregates the table to totals per period and format in a single scan. Window functions
then run over those totals, which have at most one row per format and month in the year range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lag,
    lead,
    least,
    lit,
    rank,
    regr_slope,
    sequence,
    struct,
    try_divide,
    when,
)

from lendscope.domain import REPORTING_YEARS, YearRange
from lendscope.functions.formats import material_group
from lendscope.functions.months import calendar_month, month_start
from lendscope.operators.rows import filter_dated_loans
from lendscope.operators.totals import fill_missing_months, totals_by

# Change point scores within this fraction of the mean share are treated as ties, to absorb floating-point error.
_TIE_TOLERANCE = 1e-12


def monthly_series(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return monthly totals per format group, zero-filled between the first and last observed months."""
    return fill_missing_months(
        totals_by(
            filter_dated_loans(checkouts, years), "month_index", material_group()
        ),
        "material_group",
    )


def format_year_over_year(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Compute each group's year-over-year growth over the calendar months present in both years.

    A partial year is therefore compared with the same months of the previous year.
    """
    monthly_totals = totals_by(
        filter_dated_loans(checkouts, years),
        "checkout_year",
        "checkout_month",
        material_group(),
    )
    current_and_prior = monthly_totals.selectExpr(
        "checkout_month",
        "material_group",
        "stack(2, checkout_year, total_checkouts, 0L, checkout_year + 1, 0L, total_checkouts)"
        " AS (checkout_year, this_year, last_year)",
    )
    month_window = Window.partitionBy("checkout_year", "checkout_month")
    is_in_both_years = (F.max("this_year").over(month_window) > 0) & (
        F.max("last_year").over(month_window) > 0
    )
    return (
        current_and_prior.withColumn("is_shared", is_in_both_years)
        .filter("is_shared")
        .withColumn(
            "shared_months",
            expr("size(collect_set(checkout_month) OVER (PARTITION BY checkout_year))"),
        )
        .groupBy("checkout_year", "material_group", "shared_months")
        .agg(
            F.sum("this_year").alias("total_checkouts"),
            F.sum("last_year").alias("previous_checkouts"),
        )
        .withColumn(
            "growth",
            expr(
                "try_divide(total_checkouts - previous_checkouts, previous_checkouts)"
            ),
        )
    )


def format_rise_and_fall(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Summarize each format code's yearly share: first and last year, peak, first drop below half peak, and slope."""
    format_totals = totals_by(
        filter_dated_loans(checkouts, years), "material_type", "checkout_year"
    )
    year_totals = format_totals.groupBy("checkout_year").agg(
        F.sum("total_checkouts").alias("year_total")
    )
    # Generate a row per format for each year in the range; the inner join keeps only years with checkouts.
    year_sequence = when(
        col("material_type").isNotNull(), sequence(lit(years.first), lit(years.last))
    )
    shares = (
        format_totals.groupBy("material_type")
        .agg(
            expr(
                "map_from_entries(collect_list((checkout_year, total_checkouts)))"
            ).alias("by_year")
        )
        .withColumn("checkout_year", explode(year_sequence))
        .join(broadcast(year_totals), "checkout_year")
        .withColumn("share", expr("coalesce(by_year[checkout_year], 0) / year_total"))
    )
    peak_window = Window.partitionBy("material_type").orderBy(
        desc("share"), "checkout_year"
    )
    return (
        shares.withColumn("peak_year", first("checkout_year").over(peak_window))
        .withColumn("peak_share", first("share").over(peak_window))
        .groupBy("material_type")
        .agg(
            expr("min(checkout_year) FILTER (WHERE share > 0)").alias("first_year"),
            expr("max(checkout_year) FILTER (WHERE share > 0)").alias("last_year"),
            F.max("peak_year").alias("peak_year"),
            F.max("peak_share").alias("peak_share"),
            expr(
                "min(checkout_year) FILTER (WHERE checkout_year > peak_year AND share < peak_share / 2)"
            ).alias("halved_year"),
            regr_slope("share", "checkout_year").alias("share_slope"),
        )
    )


def format_rolling_share(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS, months: int = 12
) -> DataFrame:
    """Compute each group's total, share and rank over the trailing ``months``, to show when one overtakes another."""
    rolling_window = (
        Window.partitionBy("material_group")
        .orderBy("month_index")
        .rowsBetween(1 - months, 0)
    )
    month_window = Window.partitionBy("month_index")
    return (
        monthly_series(checkouts, years)
        .withColumn("rolling_checkouts", F.sum("total_checkouts").over(rolling_window))
        .select(
            month_start().alias("month_start"),
            "material_group",
            "total_checkouts",
            "rolling_checkouts",
            try_divide(
                "rolling_checkouts", F.sum("rolling_checkouts").over(month_window)
            ).alias("rolling_share"),
            rank()
            .over(month_window.orderBy(desc("rolling_checkouts")))
            .alias("rolling_rank"),
        )
    )


def with_trend_ratio(monthly_totals: DataFrame) -> DataFrame:
    """Add ``ratio``: the monthly total divided by its centered 12-month moving average, where that is positive."""
    time_window = Window.partitionBy("material_group").orderBy("month_index")
    endpoint_sum = lag("total_checkouts", 6).over(time_window) + lead(
        "total_checkouts", 6
    ).over(time_window)
    trend = (
        F.sum("total_checkouts").over(time_window.rowsBetween(-5, 5)) + endpoint_sum / 2
    ) / 12
    return monthly_totals.withColumn("ratio", try_divide("total_checkouts", trend))


def format_seasonal_index(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Compute each group's seasonal index, the mean ratio to trend per calendar month; 1 means no seasonal effect."""
    return (
        with_trend_ratio(monthly_series(checkouts, years))
        .filter("ratio IS NOT NULL")
        .groupBy("material_group", calendar_month().alias("checkout_month"))
        .agg(
            avg("ratio").alias("seasonal_index"),
            count("*").cast("int").alias("years_used"),
        )
    )


def format_change_points(
    checkouts: DataFrame,
    years: YearRange = REPORTING_YEARS,
    min_segment_months: int = 12,
) -> DataFrame:
    """Find the best single change point in each group's mean share, with at least ``min_segment_months`` per side.

    Splitting n values after the k-th reduces the squared error by k(n-k)/n times the squared difference of
    the two means, so running sums score all candidate splits at once. Ties go to the earliest month.
    """
    month_total = F.sum("total_checkouts").over(Window.partitionBy("month_index"))
    shares = (
        monthly_series(checkouts, years)
        .withColumn("share", try_divide("total_checkouts", month_total))
        .filter("share IS NOT NULL")
    )
    group_window = Window.partitionBy("material_group")
    before_window = group_window.orderBy("month_index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = group_window.orderBy("month_index").rowsBetween(
        0, Window.unboundedFollowing
    )
    candidate_splits = shares.withColumns(
        {
            "n_before": count("*").over(before_window),
            "n_after": count("*").over(after_window),
            "share_before": avg("share").over(before_window),
            "share_after": avg("share").over(after_window),
            "noise": avg("share").over(group_window) * _TIE_TOLERANCE,
        }
    ).filter(least("n_before", "n_after") >= min_segment_months)
    score = expr(
        "sqrt(n_before * n_after / (n_before + n_after)) * abs(share_before - share_after)"
    )
    return (
        candidate_splits.withColumn("score", score)
        .withColumn("best_score", F.max("score").over(group_window))
        .filter("score >= best_score - noise")
        .groupBy("material_group")
        .agg(
            F.min(
                struct(
                    month_start().alias("break_month"), "share_before", "share_after"
                )
            ).alias("cut")
        )
        .select("material_group", "cut.*")
    )
