"""Maintain the latest state per key from the revision stream.

The table of revised keys is too large to rewrite for every batch, so it is merge-on-read: each batch writes only
the keys it changed, readers select the latest row per key, and the batch partitions are compacted periodically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from lendscope.domain import CHECKOUT_KEY
from lendscope.operators.revisions import extract_changes, get_latest_changes
from lendscope.sources.stored import StoredTable, read_stored_table
from lendscope.streaming.redeliveries import deduplicate_stream
from lendscope.streaming.runner import start_foreach_batch

_COMPACTED_BATCH_ID = -1


def start_revision_state(
    revisions: DataFrame,
    output_dir: str,
    interval: str | None = None,
    fold_every: int = 50,
) -> StreamingQuery:
    """Maintain ``revision_state``: the latest revision (including deletes) and revision count for each revised key.

    Revisions are ordered by event time and id, so a late arrival never overwrites a newer revision.
    """
    spark = revisions.sparkSession
    states = get_latest_changes(
        deduplicate_stream(extract_changes(revisions), "revision_id"),
        revisions=count("*"),
    )
    table = StoredTable(
        spark, f"{output_dir}/revision_state", partition_by=["batch_id"]
    ).create(states.schema)

    def upsert_keys(updates: DataFrame, batch_id: int) -> None:
        table.overwrite_partitions(updates.withColumn("batch_id", lit(batch_id)))
        if (batch_id + 1) % fold_every == 0:
            table.overwrite(
                read_revision_state(spark, output_dir).withColumn(
                    "batch_id", lit(_COMPACTED_BATCH_ID)
                )
            )

    return start_foreach_batch(states, upsert_keys, table.path, interval)


def read_revision_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest state, with one row per revised key."""
    states = get_latest_changes(
        read_stored_table(spark, f"{output_dir}/revision_state"),
        revisions=F.max("revisions"),
    )
    return states.select(
        *CHECKOUT_KEY,
        "revision_id",
        "revised_at",
        "is_deleted",
        "checkout_count",
        "revisions",
    )
