"""Shared helpers for document operators: process text in size-bounded batches and attach results to the input."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from lendscope.llm.arrays import lengths_to_offsets, run_starts
from lendscope.llm.bloom import FILTER_CAPACITY, split_by_bloom_filter
from lendscope.operators.joins import fits_broadcast

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# NumPy code processes about this much text at a time, which bounds memory use and keeps data in the CPU cache.
SLICE_BYTES = 2**19
_BYTES_PER_ROW = 256


def doc_id() -> Column:
    """Return the ``doc_id`` column as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key(*extra_columns: str) -> Column:
    """Build the join key ``row``: a struct of the document ID and a hash of the text and any ``extra_columns``.

    The hash distinguishes rows with null or duplicate IDs, and joins compare the struct's fields null-safely.
    """
    return struct(doc_id(), xxhash64("text", *extra_columns).alias("content")).alias(
        "row"
    )


def pack_with_row_key(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the :func:`row_key` and nest all columns in an ``input`` struct to avoid name collisions."""
    return docs_df.select(row_key(*extra_columns), struct("*").alias("input"))


def join_on_row_key(
    rows: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join materialized results that are unique on ``row``, shuffling as few of the large ``rows`` as possible.

    Small results are broadcast. Otherwise, only rows that pass a Bloom filter of the result keys are shuffled,
    provided the keys fit the filter's capacity. In that case, a left or anti join scans ``rows`` twice.
    """
    if fits_broadcast(results_df):
        return rows.join(broadcast(results_df), "row", how)
    if results_df.count() > FILTER_CAPACITY:
        return rows.join(results_df, "row", how)
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, results_df, "xxhash64(row)"
    )
    joined_df = candidates_df.join(results_df, "row", how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def unpack_input(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``input`` struct and append ``new_columns``, replacing any columns of the same name."""
    passthrough_names = [
        name
        for name in rows.schema["input"].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *(col("input")[name].alias(name) for name in passthrough_names),
        *(column.alias(name) for name, column in new_columns.items())
    )


def with_struct_fields(docs_df: DataFrame, result: Column) -> DataFrame:
    """Add every field of the struct ``result`` as a column."""
    packed_df = docs_df.select(struct("*").alias("input"), result.alias("result"))
    return unpack_input(
        packed_df,
        **{
            name: col("result")[name]
            for name in packed_df.schema["result"].dataType.names
        }
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on size-bounded slices. The first input column must be the text."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # Mark as nondeterministic so the optimizer cannot inline the UDF into a filter on its result and run it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def map_text_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map ``func`` over size-bounded Arrow batches of ``rows``, which must have a ``text`` column."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, split_batches(batches))

    return rows.mapInArrow(apply, schema)


def split_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``slice_bytes`` of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], slice_bytes)
    )


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return contiguous row slices of at most ``slice_bytes`` each, not counting each slice's last row."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // slice_bytes).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]
