"""Small summary tables that serve dashboards and previews without scanning the raw rows."""

from pyspark.sql import DataFrame

from lendscope.plans.cube import checkout_cube
from lendscope.plans.estimates import (
    SAMPLE_FRACTION,
    distinct_title_estimates,
    estimate_format_totals,
    sample_loans,
    title_sketches,
)
from lendscope.sources.stored import store


def store_cube(checkouts: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``cube``, the totals and title counts for every grouping set of year, month and format."""
    return store(checkout_cube(checkouts), f"{output_dir}/cube")


def store_title_sketches(checkouts: DataFrame, output_dir: str) -> DataFrame:
    """Write ``title_sketches``, which are mergeable across years and formats, and return distinct title estimates."""
    return distinct_title_estimates(
        store(title_sketches(checkouts), f"{output_dir}/title_sketches")
    )


def store_sample(
    checkouts: DataFrame,
    output_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 1,
) -> DataFrame:
    """Write a weighted random ``sample`` for previews, and return the yearly format totals estimated from it."""
    return estimate_format_totals(
        store(sample_loans(checkouts, fraction, seed), f"{output_dir}/sample")
    )
