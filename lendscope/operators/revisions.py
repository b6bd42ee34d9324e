"""Upsert and delete semantics shared by the batch and streaming jobs that apply corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, when, xxhash64

from lendscope.domain import CHECKOUT_KEY
from lendscope.functions.counts import parse_count
from lendscope.operators.joins import fits_broadcast

# Changes are ordered by the first two columns.
CHANGE_COLUMNS = ("revised_at", "revision_id", "is_deleted", "checkout_count")


def is_known_kind() -> Column:
    """Return whether ``change_kind`` is exactly ``upsert`` or ``delete``; never null."""
    return expr("coalesce(change_kind IN ('upsert', 'delete'), false)")


def extract_changes(revisions: DataFrame) -> DataFrame:
    """Select the checkout key and :data:`CHANGE_COLUMNS` of upserts and deletes. Redeliveries are not deduplicated."""
    is_deleted = col("change_kind") == "delete"
    return revisions.filter(is_known_kind()).select(
        *CHECKOUT_KEY,
        "revised_at",
        "revision_id",
        is_deleted.alias("is_deleted"),
        when(~is_deleted, parse_count()).alias("checkout_count"),
    )


def get_latest_changes(changes: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest change for each key, with optional ``aggregates`` over all its changes.

    ``max`` is unaffected by duplicates or input order, and partial aggregation reduces hot keys within each task.
    """
    return (
        changes.groupBy(*CHECKOUT_KEY)
        .agg(
            F.max(struct(*CHANGE_COLUMNS)).alias("last"),
            *(value.alias(name) for name, value in aggregates.items()),
        )
        .select(*CHECKOUT_KEY, "last.*", *aggregates)
    )


def with_key(df: DataFrame) -> DataFrame:
    """Add the checkout key as a struct column, ``key``, for null-safe joins."""
    return df.withColumn("key", struct(*CHECKOUT_KEY))


def with_original_totals(corrections: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Add ``key`` and ``original``, the key's summed ``checkout_count`` in ``checkouts``, defaulting to 0.

    If the corrected keys fit in a broadcast, a semi join filters out other rows before the shuffle.
    """
    checkouts = with_key(checkouts)
    corrections = with_key(corrections)
    key_hashes = corrections.select(xxhash64("key").alias("key_hash"))
    if fits_broadcast(key_hashes):
        checkouts = checkouts.join(
            broadcast(key_hashes), xxhash64("key") == col("key_hash"), "left_semi"
        )
    original_totals = checkouts.groupBy("key").agg(
        F.sum("checkout_count").alias("original")
    )
    return corrections.join(original_totals, "key", "left").fillna(0, "original")
