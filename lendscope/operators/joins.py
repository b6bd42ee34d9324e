"""Skew-tolerant joins against lookup tables of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from lendscope.session import shuffle_partitions
from lendscope.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.lendscope.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_BYTES_PER_HASH_ENTRY = 48


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the broadcast limit. Triggers a Spark job."""
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    size_bytes = df.selectExpr(
        f"sum(octet_length(to_json(struct(*))) + {_BYTES_PER_HASH_ENTRY})"
    ).first()[0]
    return (size_bytes or 0) <= limit_bytes


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, broadcasting ``lookup`` if it fits and falling back to a salted join.

    ``lookup`` is read twice, so it should be materialized or cheap to compute.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, spread_by, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys in ``facts`` into buckets of half an average partition.

    ``spread_by`` names columns that vary within a join key. The salt is a hash of these columns rather than
    a random number, so a recomputed row gets the same salt. Only lookup rows for hot keys are replicated.
    There are fewer hot keys than twice the number of shuffle partitions, which bounds their broadcast size.
    """
    key_hash = xxhash64(*on)
    key_counts = materialize(facts.groupBy(key_hash.alias("_key")).count(), "key-sizes")
    rows_per_salt = (key_counts.agg(F.sum("count")).first()[0] or 0) // (
        2 * shuffle_partitions(facts.sparkSession)
    ) + 1
    hot_keys = key_counts.filter(f"count > {rows_per_salt}").selectExpr(
        "_key", f"ceil(count / {rows_per_salt}) AS _slices"
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key", key_hash)
            .join(broadcast(hot_keys), "_key", "left")
            .fillna(1, "_slices")
        )

    salted_facts = with_salt_count(facts).withColumn(
        "_slice", pmod(xxhash64(*spread_by), "_slices")
    )
    replicated_lookup = with_salt_count(lookup).withColumn(
        "_slice", expr("explode(sequence(0, _slices - 1))")
    )
    temp_columns = ("_key", "_slices")
    return (
        salted_facts.drop(*temp_columns)
        .join(replicated_lookup.drop(*temp_columns).hint("merge"), [*on, "_slice"], how)
        .drop("_slice")
    )
