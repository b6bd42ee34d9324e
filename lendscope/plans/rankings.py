"""Title and creator rankings, and demand concentration metrics.

Rows are always aggregated by title first. Map-side partial aggregation limits the effect of skew: even a title
that accounts for a large part of the table is shuffled as one row per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, expr, lit, when

from lendscope.domain import REPORTING_YEARS, YearRange
from lendscope.functions.columns import with_pushdown_barrier
from lendscope.functions.formats import material_group
from lendscope.functions.titles import creator_key, is_placeholder
from lendscope.operators.ordered import with_block_window_columns, with_sorted_blocks
from lendscope.operators.ranking import (
    ranking_sort_keys,
    top_k,
    top_k_per_group,
    count_total_frequencies,
)
from lendscope.operators.rows import (
    filter_dated_loans,
    filter_loans,
    filter_titled,
    with_count,
)
from lendscope.operators.totals import totals_by

_YEAR_AND_GROUP = ["checkout_year", "material_group"]


def top_titles(
    checkouts: DataFrame, material: str = "BOOK", k: int = 5, strict: bool = False
) -> DataFrame:
    """Return the top ``k`` exact titles by checkouts for one format, including null and placeholder titles."""
    totals = totals_by(
        with_count(checkouts.filter(col("material_type") == material), strict), "title"
    )
    return top_k(totals, ranking_sort_keys("title"), k).select(
        "position", "title", "total_checkouts"
    )


def top_titles_by_year_format(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS, k: int = 5
) -> DataFrame:
    """Return the top ``k`` cataloged titles per year and format group, with their share of the group's checkouts."""
    cataloged_loans = filter_dated_loans(
        filter_titled(checkouts).filter(~is_placeholder()), years
    )
    totals = totals_by(cataloged_loans, "checkout_year", material_group(), "title")
    # Small enough to broadcast: one row per format group and year in the range.
    group_totals = totals.groupBy(*_YEAR_AND_GROUP).agg(
        F.sum("total_checkouts").alias("whole")
    )
    return (
        top_k_per_group(totals, _YEAR_AND_GROUP, ranking_sort_keys("title"), k)
        .join(broadcast(group_totals), _YEAR_AND_GROUP)
        .selectExpr(
            *_YEAR_AND_GROUP,
            "position",
            "title",
            "total_checkouts",
            "total_checkouts / whole AS share"
        )
    )


def top_creators_by_year(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS, k: int = 5
) -> DataFrame:
    """Return each year's top ``k`` creators by checkouts, normalizing names across the physical and digital catalogs."""
    loans = filter_dated_loans(checkouts.filter("creator IS NOT NULL"), years)
    creator_title_totals = totals_by(loans, "checkout_year", "creator", "title")
    creator_totals = (
        creator_title_totals.withColumn(
            "creator_key", with_pushdown_barrier(creator_key())
        )
        .filter("creator_key != ''")
        .groupBy("checkout_year", "creator_key")
        .agg(
            F.sum("total_checkouts").alias("total_checkouts"),
            count_distinct("title").alias("distinct_titles"),
        )
    )
    return top_k_per_group(
        creator_totals, ["checkout_year"], ranking_sort_keys("creator_key"), k
    ).select(
        "checkout_year", "position", "creator_key", "total_checkouts", "distinct_titles"
    )


def title_pareto_ranking(
    checkouts: DataFrame, tier_a_pct: int = 80, tier_b_pct: int = 95
) -> DataFrame:
    """Rank all titles by descending checkouts, with running totals and Pareto tiers A, B and C.

    A title is assigned to the first tier whose threshold exceeds the cumulative share of the preceding titles.
    """
    sort_keys = ["falling", "title"]
    totals = totals_by(filter_loans(filter_titled(checkouts)), "title").withColumn(
        "falling", -col("total_checkouts")
    )
    blocks = with_sorted_blocks(totals, sort_keys)
    ranked = with_block_window_columns(
        blocks,
        [],
        sort_keys,
        {"position": lit(1), "cumulative_checkouts": col("total_checkouts")},
    )

    grand_total = col("whole")
    scaled_preceding_total = (
        col("cumulative_checkouts") - col("total_checkouts")
    ) * 100
    tier = (
        when(scaled_preceding_total < grand_total * tier_a_pct, "A")
        .when(scaled_preceding_total < grand_total * tier_b_pct, "B")
        .otherwise("C")
    )
    return ranked.withColumn(
        "whole", blocks.select(F.sum("total_checkouts")).scalar()
    ).select(
        "title",
        "position",
        "total_checkouts",
        "cumulative_checkouts",
        (col("cumulative_checkouts") / grand_total).alias("cumulative_share"),
        tier.alias("tier"),
    )


def title_rank_movers(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS, max_rank: int = 100
) -> DataFrame:
    """Return each year's top titles, including ties, with their rank among all titles in the previous year."""
    yearly_totals = totals_by(
        filter_dated_loans(filter_titled(checkouts), years), "checkout_year", "title"
    )
    join_keys = ["checkout_year", "total_checkouts"]
    previous_join_keys = ["previous_year", "previous_total"]
    ranks = count_total_frequencies(yearly_totals, ["checkout_year"]).selectExpr(
        *join_keys, "above + 1 AS year_rank"
    )
    # Small enough to broadcast: at most ``max_rank`` distinct totals per year, regardless of ties.
    top_ranks = broadcast(ranks.filter(col("year_rank") <= max_rank))

    previous_year_window = (
        Window.partitionBy("title").orderBy("checkout_year").rangeBetween(-1, -1)
    )
    return (
        yearly_totals.withColumn(
            "previous_year", F.max("checkout_year").over(previous_year_window)
        )
        .withColumn(
            "previous_total", F.max("total_checkouts").over(previous_year_window)
        )
        .join(top_ranks, join_keys)
        .join(
            ranks.toDF(*previous_join_keys, "previous_rank"), previous_join_keys, "left"
        )
        .selectExpr(
            "checkout_year",
            "title",
            "total_checkouts",
            "year_rank",
            "previous_rank",
            "previous_rank - year_rank AS places_gained",
        )
    )


def title_concentration(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return the median, top-decile share and Gini coefficient of title checkouts per year and format group.

    All three are computed exactly from the frequency distribution of title totals. In the Gini sum of pairwise
    differences, a total is added once for each smaller total and subtracted once for each larger one.
    """
    totals = totals_by(
        filter_dated_loans(filter_titled(checkouts), years),
        "checkout_year",
        material_group(),
        "title",
    )
    frequencies = (
        count_total_frequencies(totals, _YEAR_AND_GROUP)
        .withColumnRenamed("total_checkouts", "level")
        .withColumn(
            "num_titles", F.sum("at_level").over(Window.partitionBy(*_YEAR_AND_GROUP))
        )
        .withColumn("below", expr("num_titles - above - at_level"))
        .withColumn(
            "in_top_tenth",
            expr("greatest(0, least(at_level, (num_titles + 9) DIV 10 - above))"),
        )
    )
    return frequencies.groupBy(*_YEAR_AND_GROUP, "num_titles").agg(
        expr("sum(level * at_level)").alias("total_checkouts"),
        expr(
            "avg(level) FILTER (WHERE 2 * greatest(above, below) <= num_titles)"
        ).alias("median_checkouts"),
        expr("sum(level * in_top_tenth) / sum(level * at_level)").alias(
            "top_tenth_share"
        ),
        expr(
            "sum(double(level * at_level) * (below - above)) / num_titles / sum(level * at_level)"
        ).alias("gini"),
    )
