"""Common checkout row filters used by the analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendscope.domain import REPORTING_YEARS, YearRange
from lendscope.functions.counts import parse_count
from lendscope.functions.months import is_calendar_month, month_index


def with_count(checkouts: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``checkout_count``, parsed from the raw ``checkouts`` string column."""
    return checkouts.withColumn("checkout_count", parse_count(strict=strict))


def filter_years(checkouts: DataFrame, years: YearRange = REPORTING_YEARS) -> DataFrame:
    """Return rows whose year is within the inclusive range ``years``."""
    return checkouts.filter(col("checkout_year").between(*years))


def filter_titled(checkouts: DataFrame) -> DataFrame:
    """Return rows with a non-null title, including empty and placeholder titles."""
    return checkouts.filter("title IS NOT NULL")


def filter_loans(checkouts: DataFrame) -> DataFrame:
    """Add ``checkout_count`` and return the rows where it is positive."""
    return with_count(checkouts).filter("checkout_count > 0")


def filter_monthly_loans(checkouts: DataFrame) -> DataFrame:
    """Apply :func:`filter_loans` to rows with a non-null year and a valid calendar month."""
    return filter_loans(
        checkouts.filter(col("checkout_year").isNotNull() & is_calendar_month())
    )


def filter_dated_loans(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Apply :func:`filter_loans` to rows with a valid calendar month within ``years``, and add ``month_index``.

    The result has at most twelve distinct months per year of the range, which bounds the window and
    array sizes in the time series analyses.
    """
    return filter_monthly_loans(filter_years(checkouts, years)).withColumn(
        "month_index", month_index()
    )
