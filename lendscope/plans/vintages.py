"""Point-in-time snapshots (vintages) of the yearly format totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    struct,
    zeroifnull,
)

from lendscope.domain import CHECKOUT_KEY, REPORTING_YEARS, YearRange
from lendscope.functions.formats import material_group
from lendscope.operators.revisions import (
    CHANGE_COLUMNS,
    extract_changes,
    with_original_totals,
)
from lendscope.operators.rows import filter_years, with_count
from lendscope.operators.totals import totals_by

_GROUP_KEYS = ["checkout_year", "material_group"]


def format_trend_vintages(
    checkouts: DataFrame, revisions: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return the total per year and format group as of the end of each month in which it was revised.

    This explains discrepancies between reports for the same year. ``revised_month`` is the first day of the month,
    and ``movement`` is the net change within it. Deleted keys and unparseable counts are treated as 0.
    """
    base_rows = with_count(filter_years(checkouts, years))
    # Keep only the latest value per key and revision month.
    month_end_values = (
        extract_changes(filter_years(revisions, years))
        .groupBy(
            *CHECKOUT_KEY, expr("trunc(date(revised_at), 'month') AS revised_month")
        )
        .agg(
            zeroifnull(F.max(struct(*CHANGE_COLUMNS))["checkout_count"]).alias("value")
        )
    )
    previous_value = lag("value").over(
        Window.partitionBy("key").orderBy("revised_month")
    )
    monthly_deltas = (
        with_original_totals(month_end_values, base_rows)
        .withColumn("movement", col("value") - coalesce(previous_value, "original"))
        .groupBy("checkout_year", material_group(), "revised_month")
        .agg(F.sum("movement").alias("movement"))
    )
    # Safe to broadcast: one row per year in the range and format group.
    original_totals = broadcast(totals_by(base_rows, "checkout_year", material_group()))
    cumulative_delta = F.sum("movement").over(
        Window.partitionBy(*_GROUP_KEYS).orderBy("revised_month")
    )
    return monthly_deltas.join(original_totals, _GROUP_KEYS, "left").withColumn(
        "total_checkouts", zeroifnull("total_checkouts") + cumulative_delta
    )
