"""A bounded-size Bloom filter, implemented with built-in Spark functions, to avoid shuffling unmatched rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# The filter is a table of at most this many 64-bit cells (32 MB), regardless of the number of keys.
FILTER_CELLS = 2**21

# Beyond this many keys, the false positive rate reaches about 50%.
FILTER_CAPACITY = 32 * FILTER_CELLS


class BloomSplit(NamedTuple):
    """A disjoint split of the input: ``possible`` has all matches and some false positives, ``unknown`` the rest."""

    possible: DataFrame
    unknown: DataFrame


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str
) -> BloomSplit:
    """Split ``probe_df`` without shuffling it. ``key`` is SQL for a non-null 64-bit hash in both DataFrames."""
    cell = expr(f"shiftrightunsigned({key}, 18) % {FILTER_CELLS}").alias("_cell")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    filter_df = build_df.groupBy(cell).agg(bit_or(bitmask).alias("_filled"))
    joined_df = probe_df.select("*", cell).join(broadcast(filter_df), "_cell", "left")
    might_match = col("_filled").bitwiseAND(bitmask) == bitmask
    return BloomSplit(
        *(
            joined_df.filter(condition).drop("_cell", "_filled")
            for condition in (might_match, ~might_match.eqNullSafe(True))
        )
    )
