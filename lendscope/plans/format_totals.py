"""All-time checkout totals per format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lendscope.domain import MAIN_FORMATS, MAIN_OTHER_LABEL
from lendscope.functions.counts import format_count
from lendscope.operators.ranking import ranking_sort_keys, top_k
from lendscope.operators.rows import with_count
from lendscope.operators.totals import collapse_long_tail, totals_by


def material_totals(checkouts: DataFrame, strict: bool = False) -> DataFrame:
    """Return total checkouts per format code, including null and misspelled codes."""
    return totals_by(with_count(checkouts, strict), "material_type")


def material_totals_folded(
    checkouts: DataFrame,
    keep: Sequence[str] = MAIN_FORMATS,
    other_label: str = MAIN_OTHER_LABEL,
    strict: bool = False,
) -> DataFrame:
    """Return labelled bar chart data for the main formats and one "other" group, ranked by total checkouts."""
    return build_format_bar_data(material_totals(checkouts, strict), keep, other_label)


def build_format_bar_data(
    totals: DataFrame,
    keep: Sequence[str] = MAIN_FORMATS,
    other_label: str = MAIN_OTHER_LABEL,
) -> DataFrame:
    """Build the output of :func:`material_totals_folded` from any DataFrame of ``total_checkouts`` by format."""
    collapsed_totals = collapse_long_tail(totals, "material_type", keep, other_label)
    labelled_totals = collapsed_totals.withColumn(
        "total_label", format_count("total_checkouts")
    )
    return top_k(labelled_totals, ranking_sort_keys("material_type"), len(keep) + 1)


def labelled_format_totals(
    checkouts: DataFrame, material_types: DataFrame
) -> DataFrame:
    """Return each format's total checkouts, display label and share of its family, such as audio or video.

    A missing label falls back to the format code. Codes with a null family are treated as one family.
    """
    format_totals = material_totals(checkouts).join(
        material_types, "material_type", "left"
    )
    family_totals = format_totals.groupBy(col("format_family").alias("family")).agg(
        F.sum("total_checkouts").alias("whole")
    )
    return format_totals.join(
        family_totals, expr("format_family <=> family")
    ).selectExpr(
        "material_type",
        "coalesce(display_label, material_type) AS display_label",
        "format_family",
        "total_checkouts",
        "try_divide(total_checkouts, whole) AS family_share",
    )
