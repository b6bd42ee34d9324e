"""Hashed text features, document frequencies and stratified sampling of training data."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from lendscope.llm.arrays import lengths_to_offsets, run_starts, segment_sums
from lendscope.llm.documents import SLICE_BYTES, slice_by_bytes
from lendscope.operators.joins import join_lookup
from lendscope.sources.scratch import materialize

# Split oversized texts into chunks, breaking after whitespace where possible.
_CHUNK_PATTERN = re.compile(
    rf".{{1,{SLICE_BYTES}}}(?:\Z|(?<=\s))|.{{{SLICE_BYTES}}}", re.DOTALL
)


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` has the ``features`` and ``values`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        return segment_sums(
            weights.take(self.features, axis=0) * self.values[:, None], self.offsets
        )

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets), axis=0)

    def with_unit_length(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with the given positive ``values``, L2-normalized per row."""
        return self._replace(
            values=values
            / self.spread(np.sqrt(segment_sums(values * values, self.offsets)))
        )

    def rows(self, start: int, end: int) -> "SparseRows":
        """Return the rows in the range ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        value_slice = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.features[value_slice], self.values[value_slice]
        )


Featurizer = Callable[[pa.Array], SparseRows]


def stack_rows(matrices: Sequence[SparseRows]) -> SparseRows:
    """Stack sparse matrices vertically."""
    offsets, features, values = zip(*matrices)
    lengths = np.concatenate([np.diff(matrix_offsets) for matrix_offsets in offsets])
    return SparseRows(
        lengths_to_offsets(lengths), np.concatenate(features), np.concatenate(values)
    )


def count_features(
    occurrences: Sequence[tuple[np.ndarray, np.ndarray]], n_rows: int, bits: int
) -> SparseRows:
    """Count feature occurrences per row, given paired arrays of row indices and unsigned hashes.

    The feature index is the top ``bits`` bits of a hash. Occurrences with the sentinel row index ``n_rows`` are dropped.
    """
    dtype = np.uint32 if n_rows < 2 ** (32 - bits) else np.uint64
    keys = np.concatenate(
        [
            row_ids.astype(dtype, copy=False) << bits
            | (hashes >> (8 * hashes.itemsize - bits)).astype(dtype, copy=False)
            for row_ids, hashes in occurrences
        ]
    )
    keys.sort()
    starts = run_starts(keys)
    keys, counts = keys[starts], np.diff(starts, append=len(keys))
    offsets = np.searchsorted(keys, np.arange(n_rows + 1, dtype=dtype) << bits)
    return SparseRows(
        offsets, (keys & (2**bits - 1)).astype(np.int32), counts.astype(np.float32)
    ).rows(0, n_rows)


def count_features_in_chunks(featurize: Featurizer, texts: pa.Array) -> SparseRows:
    """Count features per text, summing over chunks of oversized texts to bound memory use."""
    if pc.max(pc.binary_length(texts)).as_py() <= SLICE_BYTES:
        return featurize(texts)
    rows = []
    for doc_text in texts.to_pylist():
        chunk_counts = stack_rows(
            [
                featurize(pa.array([chunk]))
                for chunk in _CHUNK_PATTERN.findall(doc_text) or [""]
            ]
        )
        features, inverse = np.unique(chunk_counts.features, return_inverse=True)
        rows.append(
            SparseRows(
                np.array([0, len(features)]),
                features,
                np.bincount(inverse, chunk_counts.values).astype("f4"),
            )
        )
    return stack_rows(rows)


def document_frequencies(texts_df: DataFrame, featurize: Featurizer) -> DataFrame:
    """Return each ``feature`` found in ``text`` with the number of ``documents`` that contain it."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            features = np.concatenate(
                [
                    featurize(texts[row_slice]).features
                    for row_slice in slice_by_bytes(texts, SLICE_BYTES)
                ]
            )
            yield pa.record_batch(
                list(np.unique(features, return_counts=True)), ["feature", "documents"]
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "feature int, documents long"
    )
    return partial_counts_df.groupBy("feature").agg(
        F.sum("documents").alias("documents")
    )


def sample_by_label(df: DataFrame, max_per_label: int) -> DataFrame:
    """Materialize a sample of at most ``max_per_label`` distinct ``text`` values for each ``label``.

    The sampling key ``ticket`` is a hash of the text, so the sample is independent of row order and partitioning.
    Rows are downsampled on this key before any shuffle, so the remaining rows of each label fit in one task.
    """
    label_counts_df = materialize(df.groupBy("label").count(), "label-sizes")
    sampled_df = (
        join_lookup(
            df.withColumn("ticket", xxhash64("text")),
            label_counts_df,
            ["label"],
            spread_by=["ticket"],
        )
        .filter((col("ticket") / 2.0**64 + 0.5) * col("count") <= max_per_label)
        .select("label", "ticket", "text")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("ticket"))
    return materialize(
        sampled_df.withColumn("place", row_number)
        .filter(col("place") <= max_per_label)
        .drop("place"),
        "sample",
    )
