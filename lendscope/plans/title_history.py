"""Title checkout history: lifetimes, cohort retention and demand spikes.

Per-title windows run after aggregating by period, so their partition size is bounded by the year range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    expr,
    length,
    lit,
    regexp_extract_all,
    zeroifnull,
)

from lendscope.domain import REPORTING_YEARS, YearRange
from lendscope.functions.formats import material_group
from lendscope.functions.months import (
    count_present,
    month_index_bounds,
    month_start,
    presence_flags,
)
from lendscope.operators.rows import filter_dated_loans, filter_titled
from lendscope.operators.totals import totals_by


def title_lifetimes(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return each title's first and last active month, longest streak and gap, and months since its last checkout.

    This distinguishes titles in steady demand from dormant ones that are candidates for removal.
    """
    loans = filter_dated_loans(filter_titled(checkouts), years)
    start, end = month_index_bounds(years)
    title_activity = loans.groupBy("title").agg(
        presence_flags("month_index", start, end).alias("flags"),
        F.sum("checkout_count").alias("total_checkouts"),
    )
    lifetimes = title_activity.selectExpr(
        "title",
        "total_checkouts",
        "regexp_substr(flags, '1(.*1)?') AS life",
        f"{start} + instr(flags, '1') - 1 AS first",
    ).withColumn("last", expr("first + length(life) - 1"))
    return lifetimes.select(
        "title",
        month_start("first").alias("first_month"),
        month_start("last").alias("last_month"),
        count_present("life").alias("active_months"),
        _longest_run("life", "1").alias("longest_streak"),
        _longest_run("life", "0").alias("longest_gap"),
        (loans.select(F.max("month_index")).scalar() - col("last"))
        .cast("int")
        .alias("idle_months"),
        "total_checkouts",
    )


def title_cohort_decay(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Compute title retention by cohort age, with cohorts defined by format group and first checkout year."""
    yearly_totals = totals_by(
        filter_dated_loans(filter_titled(checkouts), years),
        material_group(),
        "title",
        "checkout_year",
    )
    cohort_activity = (
        yearly_totals.withColumn(
            "cohort_year",
            F.min("checkout_year").over(Window.partitionBy("title", "material_group")),
        )
        .groupBy(
            "material_group", "cohort_year", expr("checkout_year - cohort_year AS age")
        )
        .agg(
            count("*").alias("active_titles"),
            F.sum("total_checkouts").alias("total_checkouts"),
        )
    )
    # Every title in a cohort is active at age 0, so the maximum equals the cohort size.
    cohort_size = F.max("active_titles").over(
        Window.partitionBy("material_group", "cohort_year")
    )
    return cohort_activity.withColumn("cohort_titles", cohort_size).selectExpr(
        "material_group",
        "cohort_year",
        "age",
        "cohort_titles",
        "active_titles",
        "total_checkouts",
        "active_titles / cohort_titles AS retention",
    )


def title_demand_spikes(
    checkouts: DataFrame,
    years: YearRange = REPORTING_YEARS,
    min_checkouts: int = 20,
    min_factor: int = 5,
) -> DataFrame:
    """Find months in which a title at least a year old reaches ``min_factor`` times its trailing 12-month mean.

    A spike is flagged as recurring (seasonal) if the same month a year earlier had at least half as many checkouts.
    """
    title_window = Window.partitionBy("title").orderBy("month_index")
    total = col("total_checkouts")
    monthly_totals = totals_by(
        filter_dated_loans(filter_titled(checkouts), years), "title", "month_index"
    ).withColumns(
        {
            "age": col("month_index") - F.min("month_index").over(title_window),
            "prior_checkouts": zeroifnull(
                F.sum(total).over(title_window.rangeBetween(-12, -1))
            ),
            "year_ago": zeroifnull(
                F.sum(total).over(title_window.rangeBetween(-12, -12))
            ),
        }
    )
    is_spike = (
        (col("age") >= 12)
        & (total >= min_checkouts)
        & (12 * total >= min_factor * col("prior_checkouts"))
    )
    return monthly_totals.filter(is_spike).select(
        "title",
        month_start().alias("month_start"),
        total,
        "prior_checkouts",
        (2 * col("year_ago") >= total).alias("is_recurring"),
    )


def _longest_run(flags_col: str, digit: str) -> Column:
    """Return the length of the longest run of ``digit``, which is also the lexicographically greatest run."""
    return zeroifnull(
        length(array_max(regexp_extract_all(flags_col, lit(f"{digit}+"), 0)))
    )
