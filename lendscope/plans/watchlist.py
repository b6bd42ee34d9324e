"""Batch title analyses driven by a table of search rules.

A watchlist rule assigns titles that contain, start with or equal its phrase to a series, optionally restricted
to a list of formats. A row counts once per series, even if it matches several of that series' rules.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from lendscope.domain import CALENDAR_MONTHS, REPORTING_YEARS, YearRange
from lendscope.functions.formats import material_group
from lendscope.functions.months import (
    is_calendar_month,
    sum_by_calendar_month,
    sum_by_period,
    sum_month_arrays,
)
from lendscope.operators.rows import filter_dated_loans, filter_titled, with_count
from lendscope.operators.totals import totals_by
from lendscope.operators.watchlist import match_series

_ITEM_KEY = ("title", "material_type")


def watchlist_seasonality(checkouts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the row count, distinct titles and checkouts per series and calendar month, filling gaps with zeros."""
    item_totals = (
        with_count(filter_titled(checkouts).filter(is_calendar_month()))
        .groupBy(*_ITEM_KEY)
        .agg(
            sum_by_calendar_month("1").alias("rows"),
            sum_by_calendar_month().alias("totals"),
        )
    )
    zeros_sql = "array_repeat(0L, 12)"
    has_rows_sql = ", ".join(
        f"int(element_at(rows, {month}) > 0)" for month in CALENDAR_MONTHS
    )
    return (
        match_series(item_totals, watchlist, _ITEM_KEY)
        .select("series_name", "title", "rows", "totals")
        .union(watchlist.selectExpr("series_name", "NULL", zeros_sql, zeros_sql))
        .groupBy("series_name", "title")
        .agg(
            sum_month_arrays("rows").alias("rows"),
            sum_month_arrays("totals").alias("totals"),
        )
        .withColumn("titles", expr(f"array({has_rows_sql})"))
        .groupBy("series_name")
        .agg(
            *(
                sum_month_arrays(metric).alias(metric)
                for metric in ("rows", "titles", "totals")
            )
        )
        .withColumn("checkout_month", expr("explode(sequence(1, 12))"))
        .selectExpr(
            "series_name",
            "checkout_month",
            "element_at(rows, checkout_month) AS num_rows",
            "element_at(titles, checkout_month) AS distinct_titles",
            "element_at(totals, checkout_month) AS total_checkouts",
        )
    )


def watchlist_format_trends(
    checkouts: DataFrame, watchlist: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return each format group's checkouts and share of the total per series and year."""
    by_year = sum_by_period("checkout_year", range(years.first, years.last + 1))
    item_totals = (
        filter_dated_loans(filter_titled(checkouts), years)
        .groupBy(*_ITEM_KEY)
        .agg(by_year.alias("by_year"))
    )
    matched = (
        match_series(item_totals, watchlist, _ITEM_KEY)
        .select(
            "series_name",
            material_group(),
            posexplode("by_year").alias("offset", "checkout_count"),
        )
        .filter("checkout_count > 0")
    )
    totals = totals_by(
        matched,
        "series_name",
        (col("offset") + years.first).alias("checkout_year"),
        "material_group",
    )
    series_total = F.sum("total_checkouts").over(
        Window.partitionBy("series_name", "checkout_year")
    )
    return totals.withColumn("share", col("total_checkouts") / series_total)
