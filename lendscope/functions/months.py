"""Calendar arithmetic on separate year and month numbers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_position,
    date_format,
    expr,
    format_string,
    least,
    length,
    lit,
    make_date,
    replace,
    when,
)

from lendscope.domain import CALENDAR_MONTHS, HISTORY_END, REPORTING_YEARS, YearRange
from lendscope.functions.columns import ColumnOrName, as_column

_BITS_PER_WORD = 63


def is_calendar_month(month: ColumnOrName = "checkout_month") -> Column:
    """Check whether a month number is between 1 and 12."""
    return as_column(month).between(1, 12)


def month_index(
    year: ColumnOrName = "checkout_year", month: ColumnOrName = "checkout_month"
) -> Column:
    """Return months since January of year 0, so consecutive months differ by one across year boundaries."""
    return as_column(year).cast("bigint") * 12 + as_column(month) - 1


def month_index_bounds(years: YearRange) -> tuple[int, int]:
    """Return the :func:`month_index` of the first and last months in a year range."""
    return years.first * 12, years.last * 12 + 11


def month_start(index: ColumnOrName = "month_index") -> Column:
    """Convert a :func:`month_index` to the first day of that month."""
    return add_months(expr("DATE'0000-01-01'"), as_column(index).cast("int"))


def calendar_month(index: ColumnOrName = "month_index") -> Column:
    """Convert a :func:`month_index` to a month number from 1 to 12."""
    return (as_column(index) % 12 + 1).cast("int")


def month_label(
    month: ColumnOrName,
    years: YearRange = REPORTING_YEARS,
    history_end: tuple[int, int] = HISTORY_END,
) -> Column:
    """A calendar month's name and the years pooled in it, such as ``November (2005-2024)``."""
    end_year, end_month = history_end
    last_year = when(as_column(month) <= end_month, end_year).otherwise(end_year - 1)
    month_name = date_format(make_date(lit(2000), month, lit(1)), "MMMM")
    return format_string(
        f"%s ({years.first}-%d)", month_name, least(last_year, lit(years.last))
    )


def sum_by_period(
    period_col: str, periods: Iterable[int], value_col: str = "checkout_count"
) -> Column:
    """Aggregate function: return an array with the sum of ``value_col`` per period, using 0 for missing periods.

    Pivoting a bounded set of periods out of the grouping key leaves only one row per title to shuffle.
    """
    sum_exprs = (
        f"sum(if({period_col} = {period}, coalesce({value_col}, 0), 0))"
        for period in periods
    )
    return expr(f"array({', '.join(sum_exprs)})")


def sum_by_calendar_month(value_col: str = "checkout_count") -> Column:
    """Aggregate function: apply :func:`sum_by_period` to the twelve values of ``checkout_month``."""
    return sum_by_period("checkout_month", CALENDAR_MONTHS, value_col)


def sum_month_arrays(monthly_totals: str) -> Column:
    """Aggregate function: return the element-wise sum of arrays produced by :func:`sum_by_calendar_month`."""
    sum_exprs = (
        f"sum(element_at({monthly_totals}, {month}))" for month in CALENDAR_MONTHS
    )
    return expr(f"array({', '.join(sum_exprs)})")


def peak_month(monthly_totals: ColumnOrName) -> Column:
    """Return the calendar month with the largest of twelve values, breaking ties by earliest month."""
    return array_position(monthly_totals, array_max(monthly_totals)).cast("int")


def presence_flags(period_col: str, first_period: int, last_period: int) -> Column:
    """Aggregate function: return a bit string starting at ``first_period``, with 1 for each period in the group.

    Bitmasks keep the aggregation buffer small and fixed-size, whereas a set or a distinct count of the
    periods would require a sort or a second shuffle.
    """
    word_exprs = []
    for start in range(first_period, last_period + 1, _BITS_PER_WORD):
        in_range = f"{period_col} BETWEEN {start} AND {start + _BITS_PER_WORD - 1}"
        bitmask = f"if({in_range}, shiftleft(1L, int({period_col} - {start})), 0)"
        word_exprs.append(
            f"rpad(reverse(bin(bit_or({bitmask}))), {_BITS_PER_WORD}, '0')"
        )
    return expr(f"concat({', '.join(word_exprs)})")


def count_present(flags: ColumnOrName) -> Column:
    """Count the set bits in a :func:`presence_flags` string."""
    return length(replace(flags, lit("0")))


def present_offsets(flags: str) -> Column:
    """Return the zero-based offsets of set bits in a :func:`presence_flags` string. At least one must be set."""
    ordinals = f"sequence(1, length(replace({flags}, '0')))"
    return expr(
        f"transform({ordinals}, mark -> octet_length(substring_index({flags}, '1', mark)))"
    )
