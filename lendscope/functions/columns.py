"""Helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, create_map, explode, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def literal(value: object) -> Column:
    """Create a literal column. Lists and tuples become arrays, and dicts become maps."""
    if isinstance(value, Mapping):
        return create_map(*(literal(item) for entry in value.items() for item in entry))
    if isinstance(value, list | tuple):
        return array(*(literal(item) for item in value))
    return lit(value)


def double_array_literal(values: Sequence[float]) -> Column:
    """Create a literal array of doubles, sent to the JVM in one call rather than one per element."""
    return from_json(lit(json.dumps(list(values))), "array<double>")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown through ``column`` so that downstream filters do not recompute it.

    Catalyst pushes a filter through a projection by inlining the projected expression at every reference.
    It does not inline generator output, which matters for regular expressions evaluated on every row.
    """
    return explode(array(column))
