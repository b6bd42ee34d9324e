"""Start streaming queries with checkpoints stored next to their output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendscope.session import session_settings
from lendscope.sources.scratch import materialize, scratch_scope

# Redeliveries must be detected no matter how late they arrive, so there is no watermark to evict ids from the state.
# RocksDB keeps that state off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_query(
    spark: SparkSession, writer: DataStreamWriter, table_path: str, interval: str | None
) -> StreamingQuery:
    """Start the query that maintains the table at ``table_path``, with its checkpoint next to that directory."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query clones the session on start, so defaults for settings the user left unset are only needed until then.
    defaults = {
        name: value
        for name, value in _STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    with session_settings(spark, defaults):
        return (
            writer.option("checkpointLocation", f"{table_path}.checkpoint")
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    table_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass the new or updated rows of a stateful stream to ``apply_batch``, which must be idempotent on replay."""

    @scratch_scope()
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the stateful operators run exactly once, however often ``apply_batch`` reads it.
        # Read it back in the caller's session because adaptive query execution is disabled in the stream's session.
        apply_batch(materialize(batch, "batch", reader=stream.sparkSession), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start_query(stream.sparkSession, writer, table_path, interval)
