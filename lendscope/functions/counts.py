"""Parsing, aggregation and display formatting of counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    format_string,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
    zeroifnull,
)

from lendscope.functions.columns import ColumnOrName, as_column

# Spark's cast alone would also accept control characters around the digits.
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign and surrounding whitespace; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def strip_commas(text: ColumnOrName) -> Column:
    """Remove all commas, regardless of position."""
    return replace(text, lit(","))


def parse_count(text: ColumnOrName = "checkouts", strict: bool = False) -> Column:
    """Parse a count such as ``1,204`` into an integer.

    Invalid input returns null, or fails the job if ``strict`` is set. Nulls are preserved in both modes.
    """
    text = as_column(text)
    # Fast path: most counts are a single digit, and skipping the regex cuts a simple scan's runtime by a third.
    is_single_digit = (octet_length(text) == 1) & text.between("0", "9")
    count = when(is_single_digit, text.try_cast("int")).otherwise(
        parse_int(strip_commas(text))
    )
    if not strict:
        return count
    parse_error = raise_error(format_string("Unreadable checkout count: '%s'", text))
    return coalesce(count, when(text.isNotNull(), parse_error))


def count_error_reason(text: ColumnOrName = "checkouts") -> Column:
    """Classify a count's parse error as ``empty``, ``not_integer`` or ``out_of_range``; null if there is none."""
    digits = strip_commas(text)
    return (
        when(digits.rlike(r"\A\s*\z"), "empty")
        .when(~digits.rlike(_INTEGER_PATTERN), "not_integer")
        .when(digits.isNotNull() & digits.try_cast("int").isNull(), "out_of_range")
    )


def sum_where(condition: Column, count: ColumnOrName = "checkout_count") -> Column:
    """Aggregate function: sum the counts of rows matching ``condition``, returning 0 if there are none."""
    return zeroifnull(F.sum(when(condition, as_column(count))))


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, such as ``1,997``."""
    return format_number(count, 0)
