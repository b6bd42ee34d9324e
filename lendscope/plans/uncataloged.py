"""Checkout metrics and title recovery for items with missing or placeholder titles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    trim,
    zeroifnull,
)

from lendscope.domain import (
    REPORTING_YEARS,
    UNCATALOGED_PREFIX,
    UNKNOWN_TITLE,
    YearRange,
)
from lendscope.functions.counts import sum_where
from lendscope.functions.formats import material_group
from lendscope.functions.ratios import percent
from lendscope.functions.titles import parse_isbns, is_placeholder
from lendscope.operators.joins import join_lookup
from lendscope.operators.rows import filter_dated_loans, with_count
from lendscope.sources.scratch import materialize


def uncataloged_share(
    checkouts: DataFrame,
    exact: Sequence[str] = (UNKNOWN_TITLE,),
    prefixes: Sequence[str] = (UNCATALOGED_PREFIX,),
    strict: bool = False,
) -> DataFrame:
    """Return placeholder-title checkouts, total checkouts and the placeholder share as a percentage."""
    return compute_placeholder_share(
        with_count(checkouts, strict), is_placeholder("title", exact, prefixes)
    )


def compute_placeholder_share(
    df: DataFrame, placeholder_condition: Column, count_col: str = "checkout_count"
) -> DataFrame:
    """Compute the :func:`uncataloged_share` summary row from row-level counts or pre-aggregated totals."""
    totals = df.agg(
        sum_where(placeholder_condition, count_col).alias("uncataloged_checkouts"),
        F.sum(count_col).alias("total_checkouts"),
    )
    return totals.withColumn(
        "share_pct", percent("uncataloged_checkouts", "total_checkouts", digits=2)
    )


def uncataloged_trend(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Sum checkouts with an unknown, uncataloged or missing title per year and format group."""
    title = col("title")
    return (
        filter_dated_loans(checkouts, years)
        .groupBy("checkout_year", material_group())
        .agg(
            F.sum("checkout_count").alias("total_checkouts"),
            sum_where(title == UNKNOWN_TITLE).alias("unknown_checkouts"),
            sum_where(title.startswith(UNCATALOGED_PREFIX)).alias(
                "uncataloged_checkouts"
            ),
            sum_where(title.isNull() | (title == "")).alias("untitled_checkouts"),
        )
        .withColumn(
            "placeholder_share",
            expr("(unknown_checkouts + uncataloged_checkouts) / total_checkouts"),
        )
    )


def missing_title_recovery(checkouts: DataFrame) -> DataFrame:
    """Suggest a title by ISBN lookup for rows whose title is null, blank or a placeholder.

    Returns one row per distinct ``isbn`` string among those rows. Each ISBN in the string maps to the valid title it
    appears with on the most rows; ``confidence`` is that title's share of the ISBN's rows with a valid title.
    The candidate with the highest confidence is chosen, with ties broken by ascending title. Unmatched rows get null.
    """
    has_title = coalesce((trim("title") != "") & ~is_placeholder(), lit(False))
    rows_with_isbn = checkouts.filter("isbn IS NOT NULL")
    exploded_isbn = explode(parse_isbns()).alias("number")

    title_lookup = (
        rows_with_isbn.filter(has_title)
        .groupBy("title", "isbn")
        .count()
        .select("title", "count", exploded_isbn)
        .groupBy("number", "title")
        .agg(F.sum("count").alias("count"))
        .groupBy("number")
        .agg(
            expr("min((-count, title)).title AS owner"),
            expr("max(count) / sum(count) AS confidence"),
        )
    )
    untitled_totals = (
        with_count(rows_with_isbn.filter(~has_title))
        .groupBy("isbn")
        .agg(
            count("*").alias("num_rows"),
            zeroifnull(F.sum("checkout_count")).alias("total_checkouts"),
        )
        .select("*", exploded_isbn)
    )
    return (
        join_lookup(
            untitled_totals,
            materialize(title_lookup, "number-owners"),
            ["number"],
            spread_by=["isbn"],
            how="left",
        )
        .groupBy("isbn", "num_rows", "total_checkouts")
        .agg(
            expr("min((-coalesce(confidence, 0), owner)).owner AS recovered_title"),
            F.max("confidence").alias("confidence"),
        )
    )
