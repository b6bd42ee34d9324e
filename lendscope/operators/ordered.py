"""Running sums and lead values over arbitrarily large groups.

A standard window processes each group in a single task. Here each group is split into consecutive blocks.
Each block is aggregated to one row, and a small window over those rows computes the values carried across
block boundaries, so the window over the full data can be partitioned by block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, min_by, struct

from lendscope.sources.scratch import materialize

ROWS_PER_BLOCK = 2**14


def with_sorted_blocks(
    df: DataFrame, order_by: Sequence[str], rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Sort ascending by ``order_by`` and add a ``block`` ID to consecutive runs of at most ``rows_per_block`` rows.

    Range partitioning samples its boundaries, so the result is materialized to give all readers the same blocks.
    """
    block_id = expr(f"monotonically_increasing_id() DIV {rows_per_block}")
    return materialize(
        df.orderBy(*order_by).withColumn("block", block_id), "sorted-blocks"
    )


def with_block_window_columns(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running_sums: Mapping[str, Column],
    next_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and lead values, partitioned by ``keys``.

    ``blocks`` needs a ``block`` column that is non-decreasing along ``order_by``, which is ascending and unique
    within a group. Null keys compare equal, and empty ``keys`` means a single group. The input values must
    not be null; a lead value is null only on a group's last row.
    """
    next_values = next_values or {}
    # A struct key makes the join null-safe and lets the join and the window share a shuffle.
    group_key = ["_group"] if keys else []
    keyed_rows = blocks.withColumns({name: struct(*keys) for name in group_key})

    block_stats = keyed_rows.groupBy(*group_key, "block").agg(
        *(F.sum(value).alias(name) for name, value in running_sums.items()),
        *(
            min_by(value, struct(*order_by)).alias(name)
            for name, value in next_values.items()
        ),
    )
    group_window = Window.partitionBy(*group_key).orderBy("block")
    boundary_columns = {
        **{
            f"_before_{name}": F.sum(name).over(group_window) - col(name)
            for name in running_sums
        },
        **{f"_after_{name}": lead(name).over(group_window) for name in next_values},
    }
    boundaries = block_stats.withColumns(boundary_columns).select(
        *group_key, "block", *boundary_columns
    )

    block_window = Window.partitionBy("block", *group_key).orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    output_columns = {
        **{
            name: col(f"_before_{name}") + F.sum(value).over(running_window)
            for name, value in running_sums.items()
        },
        **{
            name: coalesce(lead(value).over(block_window), f"_after_{name}")
            for name, value in next_values.items()
        },
    }
    return (
        keyed_rows.join(boundaries, ["block", *group_key])
        .withColumns(output_columns)
        .drop("block", *group_key, *boundary_columns)
    )
