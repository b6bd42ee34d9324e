"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.filesystem import SharedFolder

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``, in a folder named after the application."""
    app_id = spark.sparkContext.applicationId
    return f"{_checkpoint_dir(spark).rstrip('/')}/lendscope-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a shared Parquet table and read it back, using the ``reader`` session if given.

    This truncates the lineage in a way that survives executor loss. Downstream steps read only the columns
    they need, and Spark knows the table's actual size when planning joins.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    if cleanup := _cleanup.get():
        parent, name = path.rsplit("/", 1)
        cleanup.callback(SharedFolder(spark, parent).remove, name)
    df.write.parquet(path)
    return (reader or spark).read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created within the block or decorated function.

    Tables created outside a scope are retained, like Spark's checkpoints, since a lazy result may still depend on them.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendscope-"))
    return sc.getCheckpointDir()
