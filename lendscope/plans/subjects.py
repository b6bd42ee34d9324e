"""Yearly checkout trends by subject heading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, explode, expr, lower

from lendscope.domain import REPORTING_YEARS, YearRange
from lendscope.functions.months import (
    peak_month,
    sum_by_calendar_month,
    sum_month_arrays,
)
from lendscope.functions.titles import parse_list_entries
from lendscope.operators.rows import filter_dated_loans


def subject_trends(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return checkouts, distinct titles, yearly share and peak month per lowercased subject heading and year.

    A row counts in full toward each heading it lists, so a year's shares can sum to more than 1.
    """
    loans = filter_dated_loans(checkouts, years)
    # Safe to broadcast: one row per year in the range.
    year_totals = loans.groupBy("checkout_year").agg(
        F.sum("checkout_count").alias("year_total")
    )
    # Pre-aggregate by title and year so that far fewer subject lists need to be parsed.
    title_subjects = (
        loans.filter("subjects IS NOT NULL")
        .groupBy("title", "subjects", "checkout_year")
        .agg(
            F.sum("checkout_count").alias("total_checkouts"),
            sum_by_calendar_month().alias("by_month"),
        )
        .withColumn("subject", explode(parse_list_entries(lower("subjects"))))
    )
    return (
        title_subjects.groupBy("subject", "checkout_year")
        .agg(
            F.sum("total_checkouts").alias("total_checkouts"),
            count_distinct("title").alias("distinct_titles"),
            sum_month_arrays("by_month").alias("by_month"),
        )
        .join(broadcast(year_totals), "checkout_year")
        .select(
            "subject",
            "checkout_year",
            "total_checkouts",
            "distinct_titles",
            expr("total_checkouts / year_total AS year_share"),
            peak_month("by_month").alias("peak_month"),
        )
    )
