"""Sketch- and sample-based aggregations, for when an exact result is not worth the shuffle cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from lendscope.domain import REPORTING_YEARS, YearRange
from lendscope.functions.formats import material_group
from lendscope.operators.rows import (
    filter_dated_loans,
    filter_years,
    filter_loans,
    filter_titled,
    with_count,
)
from lendscope.operators.totals import totals_by

# 2^14 registers give a standard error of about 0.8% in at most 16 KB.
SKETCH_PRECISION = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}

SAMPLE_FRACTION = 0.1


def title_sketches(
    checkouts: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Count rows with a title and build a mergeable HyperLogLog sketch of titles per year and format group."""
    # Hash the titles first because the sketch ignores empty strings.
    return (
        filter_years(filter_titled(checkouts), years)
        .groupBy("checkout_year", material_group())
        .agg(
            count("*").alias("num_rows"),
            hll_sketch_agg(xxhash64("title"), SKETCH_PRECISION).alias("sketch"),
        )
    )


def distinct_title_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate each group's yearly and cumulative distinct title counts using only :func:`title_sketches`."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("material_group").orderBy("checkout_year")
    )
    return sketches.select(
        "checkout_year",
        "material_group",
        "num_rows",
        hll_sketch_estimate("sketch").alias("titles_in_year"),
        hll_sketch_estimate(cumulative_sketch).alias("titles_to_date"),
    )


def approx_count_quantiles(checkouts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the min, max and approximate quantiles of ``checkout_count`` per format code.

    The relative rank error is at most 1/``accuracy``.
    """
    valid_counts = with_count(checkouts).filter("checkout_count IS NOT NULL")
    quantiles = percentile_approx("checkout_count", list(QUANTILES.values()), accuracy)
    return valid_counts.groupBy("material_type").agg(
        count("*").alias("num_rows"),
        F.min("checkout_count").alias("min_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("checkout_count").alias("max_count"),
    )


def approx_heavy_titles(
    checkouts: DataFrame, min_share: float = 0.005, counters: int = 16_384
) -> DataFrame:
    """Find heavy hitters, titles with at least ``min_share`` of their format group, without aggregating every title.

    The first pass hashes titles into a fixed number of counters. A heavy hitter's counter must also reach
    ``min_share``, and a group has at most 1/``min_share`` such counters, which bounds the broadcast size. The second
    pass aggregates only the titles in those counters, so there are no false negatives and the totals are exact.
    """
    loans = filter_loans(filter_titled(checkouts)).select(
        material_group(),
        "title",
        "checkout_count",
        pmod(xxhash64("title"), counters).alias("counter"),
    )
    heavy_counters = (
        totals_by(loans, "material_group", "counter")
        .withColumn(
            "group_checkouts",
            F.sum("total_checkouts").over(Window.partitionBy("material_group")),
        )
        .filter(col("total_checkouts") / col("group_checkouts") >= min_share)
        .drop("total_checkouts")
    )
    return (
        loans.join(broadcast(heavy_counters), ["material_group", "counter"])
        .groupBy("material_group", "title")
        .agg(
            F.sum("checkout_count").alias("estimated_checkouts"),
            F.max("group_checkouts").alias("group_checkouts"),
        )
        .filter(col("estimated_checkouts") / col("group_checkouts") >= min_share)
    )


def sample_loans(
    checkouts: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 1,
    years: YearRange = REPORTING_YEARS,
) -> DataFrame:
    """Return a Bernoulli sample of dated loans, with each row's inverse-probability ``weight``."""
    sample = filter_dated_loans(checkouts.sample(fraction=fraction, seed=seed), years)
    return sample.withColumn("weight", lit(1 / fraction))


def estimate_format_totals(sample: DataFrame) -> DataFrame:
    """Estimate yearly format totals and their standard errors from :func:`sample_loans` (Horvitz-Thompson)."""
    return sample.groupBy("checkout_year", material_group()).agg(
        count("*").alias("sampled_rows"),
        expr("bigint(round(sum(weight * checkout_count)))").alias(
            "estimated_checkouts"
        ),
        expr(
            "sqrt(sum(weight * (weight - 1) * checkout_count * checkout_count))"
        ).alias("standard_error"),
    )
