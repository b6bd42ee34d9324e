"""The mix of formats by year and by calendar month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    get,
    isnull,
    lit,
    regexp_substr,
    zeroifnull,
)

from lendscope.domain import (
    HISTORY_END,
    REPORTING_YEARS,
    TREND_FORMATS,
    TREND_OTHER_LABEL,
    YearRange,
)
from lendscope.functions.counts import sum_where
from lendscope.functions.formats import display_label, material_group
from lendscope.functions.months import is_calendar_month, month_label
from lendscope.functions.ratios import format_percent
from lendscope.operators.rows import filter_dated_loans, filter_years, with_count
from lendscope.operators.totals import MIN_SHARE, totals_by, with_pie_shares
from lendscope.sources.views import register_view, run_sql

MONTHLY_MIX_STATEMENT = """
    SELECT checkout_year,
           checkout_month,
           if(material_type IN (:keep), material_type, :tail) AS material_group,
           sum(checkout_count) AS total_checkouts
    FROM library
    WHERE checkout_year BETWEEN :first_year AND :last_year
    GROUP BY ALL
"""


def material_by_year(
    checkouts: DataFrame,
    keep: Sequence[str] = TREND_FORMATS,
    years: YearRange = REPORTING_YEARS,
    strict: bool = False,
) -> DataFrame:
    """The total of each format group in each year, in that order."""
    return _period_totals(checkouts, "checkout_year", keep, years, strict).orderBy(
        "checkout_year", "material_group"
    )


def material_by_month(
    checkouts: DataFrame,
    keep: Sequence[str] = TREND_FORMATS,
    years: YearRange = REPORTING_YEARS,
    strict: bool = False,
) -> DataFrame:
    """The total of each format group in each month number, years pooled. Impossible months are kept."""
    return _period_totals(checkouts, "checkout_month", keep, years, strict).orderBy(
        "checkout_month", "material_group"
    )


def monthly_mix_sql(
    checkouts: DataFrame,
    keep: Sequence[str] = TREND_FORMATS,
    years: YearRange = REPORTING_YEARS,
    strict: bool = False,
) -> DataFrame:
    """The total per year, month and format group, asked in SQL. Yearly and monthly mix both roll up from it."""
    parameters = {
        "keep": list(keep),
        "tail": TREND_OTHER_LABEL,
        "first_year": years.first,
        "last_year": years.last,
    }
    register_view(checkouts, strict=strict)
    return run_sql(checkouts.sparkSession, MONTHLY_MIX_STATEMENT, parameters)


def material_share_by_year(
    checkouts: DataFrame,
    keep: Sequence[str] = TREND_FORMATS,
    years: YearRange = REPORTING_YEARS,
    min_share: float = MIN_SHARE,
    strict: bool = False,
) -> DataFrame:
    """Pie-chart data: each year's labelled format mix. Slivers are dropped, not added to the tail."""
    return _build_pie_chart_data(
        _period_totals(checkouts, "checkout_year", keep, years, strict),
        "checkout_year",
        min_share,
    )


def material_share_by_month(
    checkouts: DataFrame,
    keep: Sequence[str] = TREND_FORMATS,
    years: YearRange = REPORTING_YEARS,
    min_share: float = MIN_SHARE,
    history_end: tuple[int, int] = HISTORY_END,
    strict: bool = False,
) -> DataFrame:
    """Pie-chart data: each calendar month's format mix, with a caption that names the pooled years."""
    totals = _period_totals(
        checkouts.filter(is_calendar_month()), "checkout_month", keep, years, strict
    )
    caption = month_label("checkout_month", years, history_end)
    return _build_pie_chart_data(totals, "checkout_month", min_share).withColumn(
        "month_caption", caption
    )


def format_year_pivot(
    checkouts: DataFrame,
    keep: Sequence[str] = TREND_FORMATS,
    years: YearRange = REPORTING_YEARS,
) -> DataFrame:
    """One wide row per year for spreadsheets: a column per format group, their sum and the two leaders."""
    per_year = (
        totals_by(
            filter_dated_loans(checkouts, years), "checkout_year", material_group(keep)
        )
        .groupBy("checkout_year")
        .agg(
            expr(
                "map_from_entries(collect_list((material_group, total_checkouts)))"
            ).alias("by_group"),
            expr(
                "sort_array(collect_list((-total_checkouts AS rank, material_group)))"
            ).alias("ranked"),
            F.sum("total_checkouts").alias("total_checkouts"),
        )
    )
    return per_year.select(
        "checkout_year",
        *(
            zeroifnull(col("by_group")[group]).alias(group.lower())
            for group in (*keep, TREND_OTHER_LABEL)
        ),
        "total_checkouts",
        get("ranked.material_group", 0).alias("leader"),
        get("ranked.material_group", 1).alias("runner_up"),
    )


def format_mix_dependence(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """How strongly the format mix depends on the year and on the calendar month: chi-square and Cramér's V."""
    monthly = totals_by(
        filter_dated_loans(checkouts, years),
        "checkout_year",
        "checkout_month",
        material_group(),
    )
    cells = (
        monthly.selectExpr(
            "stack(2, 'year', checkout_year, 'month', checkout_month) AS (grain, period)",
            "*",
        )
        .groupBy("grain", "period", "material_group")
        .agg(F.sum("total_checkouts").alias("observed"))
        .withColumn("whole", expr("sum(observed) OVER (PARTITION BY grain)"))
        .withColumn(
            "in_group", expr("sum(observed) OVER (PARTITION BY grain, material_group)")
        )
        .withColumn(
            "in_period", expr("sum(observed) OVER (PARTITION BY grain, period)")
        )
        .withColumn("expected", expr("in_period * (in_group / whole)"))
    )
    # An empty cell adds exactly its expected value, so the groups that a period lacks make one term.
    periods = cells.groupBy("grain", "period", "whole", "in_period").agg(
        expr("sum(pow(observed - expected, 2) / expected)").alias("of_present"),
        expr("in_period * ((whole - sum(in_group)) / whole)").alias("of_absent"),
        collect_list("material_group").alias("groups"),
    )
    tables = periods.groupBy("grain", "whole").agg(
        expr("sum(of_present + of_absent)").alias("chi_square"),
        count("*").alias("periods"),
        expr("size(array_distinct(flatten(collect_list(groups))))").alias("groups"),
    )
    return tables.selectExpr(
        "grain",
        "whole AS total_checkouts",
        "chi_square",
        "int((periods - 1) * (groups - 1)) AS degrees_of_freedom",
        "sqrt(try_divide(chi_square / whole, least(periods, groups) - 1)) AS cramers_v",
    )


def publication_age_mix(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS, new_age: int = 1
) -> DataFrame:
    """Whether a format's checkouts go to new releases or to the backlist, year by year.

    An item was published in the first four-digit number of its ``publication_year``. The median age is
    weighted by checkouts and exact, being read from the totals per year of age.
    """
    published = (
        regexp_substr("publication_year", lit("[0-9]{4}"))
        .cast("int")
        .alias("published")
    )
    by_age = totals_by(
        filter_dated_loans(checkouts, years),
        "checkout_year",
        material_group(),
        published,
    ).selectExpr(
        "*",
        "if(published > checkout_year, 0, checkout_year - published) AS age",
        "if(published IS NULL, 0, total_checkouts) AS dated",
    )
    same_group = Window.partitionBy("checkout_year", "material_group")
    reaches_half = 2 * F.sum("dated").over(same_group.orderBy("age")) >= F.sum(
        "dated"
    ).over(same_group)
    return (
        by_age.withColumn("reaches_half", reaches_half)
        .groupBy("checkout_year", "material_group")
        .agg(
            F.sum("total_checkouts").alias("total_checkouts"),
            sum_where(isnull("age"), "total_checkouts").alias("undated_checkouts"),
            sum_where(col("age") <= new_age, "total_checkouts").alias("new_checkouts"),
            expr("min(age) FILTER (WHERE reaches_half)").alias("median_age"),
        )
    )


def _period_totals(
    checkouts: DataFrame,
    period: str,
    keep: Sequence[str],
    years: YearRange,
    strict: bool,
) -> DataFrame:
    return totals_by(
        with_count(filter_years(checkouts, years), strict), period, material_group(keep)
    )


def _build_pie_chart_data(
    totals: DataFrame, period: str, min_share: float
) -> DataFrame:
    slices = with_pie_shares(totals, period, min_share).filter("share_pct IS NOT NULL")
    return slices.select(
        period,
        "material_group",
        "total_checkouts",
        display_label("material_group").alias("display_label"),
        "share_pct",
        format_percent("share_pct").alias("share_label"),
    ).orderBy(period, "material_group")
