"""Monthly checkout seasonality for selected holiday series and titles with similar patterns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from lendscope.domain import (
    CALENDAR_MONTHS,
    HOLIDAY_FORMATS,
    HOLIDAY_PHRASES,
    REPORTING_YEARS,
    YearRange,
)
from lendscope.functions.columns import any_of, with_pushdown_barrier, literal
from lendscope.functions.months import (
    count_present,
    peak_month,
    presence_flags,
    sum_by_calendar_month,
    sum_month_arrays,
)
from lendscope.functions.titles import series_conditions
from lendscope.operators.rows import filter_dated_loans, filter_titled, with_count
from lendscope.operators.totals import totals_by
from lendscope.sources.views import register_view, run_sql

SEASONALITY_STATEMENT = """
    SELECT series_name, checkout_month, sum(checkout_count) AS total_checkouts
    FROM library LATERAL VIEW explode(:phrases) AS series_name, phrase
    WHERE material_type IN (:formats) AND contains(title, phrase)
    GROUP BY series_name, checkout_month
    ORDER BY series_name, checkout_month
"""

# Minimum number of distinct years with checkouts for a title's monthly pattern to indicate seasonality.
MIN_ACTIVE_YEARS = 3


def match_series_rows(
    checkouts: DataFrame,
    phrases: Mapping[str, str] = HOLIDAY_PHRASES,
    formats: Sequence[str] = HOLIDAY_FORMATS,
) -> DataFrame:
    """Return each row once per series whose phrase its title contains, adding ``series_name``, in a single scan."""
    conditions = series_conditions(phrases, formats)
    series_names = array(
        *(when(condition, series) for series, condition in conditions.items())
    )
    matched = checkouts.filter(any_of(conditions.values()))
    return matched.withColumn("series_name", explode(series_names)).filter(
        "series_name IS NOT NULL"
    )


def title_match_counts(
    checkouts: DataFrame,
    phrases: Mapping[str, str] = HOLIDAY_PHRASES,
    formats: Sequence[str] = HOLIDAY_FORMATS,
) -> DataFrame:
    """Count the matching rows per series, including zero counts, to validate a phrase before charting it."""
    counts = (
        struct(lit(series).alias("series_name"), count_if(condition).alias("num_rows"))
        for series, condition in series_conditions(phrases, formats).items()
    )
    return checkouts.filter(col("material_type").isin(*formats)).select(
        inline(array(*counts))
    )


def title_seasonality(
    checkouts: DataFrame,
    phrases: Mapping[str, str] = HOLIDAY_PHRASES,
    formats: Sequence[str] = HOLIDAY_FORMATS,
    strict: bool = False,
) -> DataFrame:
    """Sum checkouts per series and month number across all years. Months with no matching rows are omitted."""
    matched = with_count(match_series_rows(checkouts, phrases, formats), strict)
    return totals_by(matched, "series_name", "checkout_month").orderBy(
        "series_name", "checkout_month"
    )


def title_seasonality_sql(
    checkouts: DataFrame,
    statement: str = SEASONALITY_STATEMENT,
    phrases: Mapping[str, str] = HOLIDAY_PHRASES,
    formats: Sequence[str] = HOLIDAY_FORMATS,
    strict: bool = False,
) -> DataFrame:
    """Compute :func:`title_seasonality` with SQL on the ``library`` view, binding ``:phrases`` and ``:formats``."""
    register_view(checkouts, strict=strict)
    return run_sql(
        checkouts.sparkSession,
        statement,
        {"phrases": phrases, "formats": list(formats)},
    )


def title_month_profiles(
    checkouts: DataFrame,
    years: YearRange = REPORTING_YEARS,
    min_years: int = MIN_ACTIVE_YEARS,
) -> DataFrame:
    """Return the twelve ``by_month`` totals and their sum for each title borrowed in at least ``min_years`` years."""
    return (
        filter_dated_loans(filter_titled(checkouts), years)
        .groupBy("title")
        .agg(
            sum_by_calendar_month().alias("by_month"),
            F.sum("checkout_count").alias("total_checkouts"),
            count_present(presence_flags("checkout_year", *years)).alias(
                "active_years"
            ),
        )
        .filter(col("active_years") >= min_years)
    )


def seasonal_title_discovery(
    checkouts: DataFrame,
    years: YearRange = REPORTING_YEARS,
    min_years: int = MIN_ACTIVE_YEARS,
    min_share: float = 1 / 3,
) -> DataFrame:
    """Find titles whose checkouts are concentrated in one calendar month.

    ``peak_years`` counts the years in which no other month exceeded the peak month, which distinguishes recurring
    seasonality from a one-off spike.
    """
    peak_flags_sql = ", ".join(
        f"int(element_at(by_month, {month}) = array_max(by_month))"
        for month in CALENDAR_MONTHS
    )
    title_profiles = (
        filter_dated_loans(filter_titled(checkouts), years)
        .groupBy("title", "checkout_year")
        .agg(
            sum_by_calendar_month().alias("by_month"),
            F.sum("checkout_count").alias("total_checkouts"),
        )
        .withColumn("is_best", expr(f"array({peak_flags_sql})"))
        .groupBy("title")
        .agg(
            sum_month_arrays("by_month").alias("by_month"),
            sum_month_arrays("is_best").alias("years_best"),
            F.sum("total_checkouts").alias("total_checkouts"),
            count("*").cast("int").alias("active_years"),
        )
    )
    return (
        title_profiles.withColumn("peak_month", peak_month("by_month"))
        .selectExpr(
            "title",
            "peak_month",
            "array_max(by_month) / total_checkouts AS peak_share",
            "total_checkouts",
            "active_years",
            "int(element_at(years_best, peak_month)) AS peak_years",
        )
        .filter((col("active_years") >= min_years) & (col("peak_share") >= min_share))
    )


def holiday_lookalike_titles(
    checkouts: DataFrame,
    phrases: Mapping[str, str] = HOLIDAY_PHRASES,
    formats: Sequence[str] = HOLIDAY_FORMATS,
    years: YearRange = REPORTING_YEARS,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Find other titles whose seasonality resembles that of a series, by cosine similarity of monthly totals."""
    # Safe to broadcast: one row of twelve totals per phrase, regardless of input size.
    series_profiles = (
        filter_dated_loans(match_series_rows(checkouts, phrases, formats), years)
        .groupBy("series_name")
        .agg(sum_by_calendar_month().alias("pattern"))
        .withColumn("pattern_squares", _dot_product("pattern", "pattern"))
    )
    similarity = _dot_product("by_month", "pattern") / sqrt(
        _dot_product("by_month", "by_month") * col("pattern_squares")
    )
    return (
        title_month_profiles(checkouts, years)
        .select("*", explode(literal(phrases)).alias("series_name", "phrase"))
        .filter("NOT contains(title, phrase)")
        .join(broadcast(series_profiles), "series_name")
        .select(
            "series_name",
            "title",
            with_pushdown_barrier(similarity).alias("similarity"),
            "total_checkouts",
        )
        .filter(col("similarity") >= min_similarity)
    )


def _dot_product(left: str, right: str) -> Column:
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (sum, product) -> sum + product)"
    )
