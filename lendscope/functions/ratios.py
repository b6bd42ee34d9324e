"""Percentages with deterministic, platform-independent rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, format_string, nullifzero, when

from lendscope.functions.columns import ColumnOrName, as_column


def scaled_ratio(part: ColumnOrName, total: ColumnOrName, scale: int) -> Column:
    """Return ``scale * part / total`` as an integer, rounded half away from zero; null if ``total`` is null or 0.

    Uses integer division because doubles cannot reliably distinguish an exact tie from nearby values.
    """
    part, total = (
        as_column(operand).cast("decimal(20,0)") for operand in (part, total)
    )
    magnitude = call_function(
        "div", F.abs(part) * (2 * scale) + F.abs(total), nullifzero(F.abs(total) * 2)
    )
    return when((part < 0) == (total < 0), magnitude).otherwise(-magnitude)


def percent(part: ColumnOrName, total: ColumnOrName, digits: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to ``digits`` decimal places; null if undefined."""
    return scaled_ratio(part, total, 100 * 10**digits) / 10**digits


def format_percent(percentage: ColumnOrName) -> Column:
    """Format a percentage with one decimal place and a percent sign, such as ``23.0%``, preserving nulls."""
    percentage = as_column(percentage)
    return when(percentage.isNotNull(), format_string("%.1f%%", percentage))
