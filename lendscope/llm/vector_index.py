"""An inverted file (IVF) index of randomly rotated vectors, stored in column blocks.

A random rotation preserves distances and spreads them evenly across dimensions. The first few columns therefore
approximate the full distance, which lets a search prune most candidates early.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, lit, pmod, size, xxhash64

from lendscope.functions.columns import double_array_literal
from lendscope.llm.arrays import list_array, lengths_to_offsets
from lendscope.sources.scratch import materialize

COLUMNS_PER_BLOCK = 16
PART_ROWS = 2048
MAX_LISTS = 4096
MAX_SAMPLE_VALUES = 2**22

_KMEANS_ITERATIONS = 10
_DISTANCES_PER_BATCH = 2**21


@dataclass(frozen=True)
class VectorIndex:
    """The rotation matrix, the centroid and size of each inverted list, and the lists' stored ``parts``.

    Each part has a ``list`` and ``part`` number and three binary columns: ``ids``, the rotated ``column_blocks``,
    and the ``originals``. Large lists, such as that of a very common vector, are split into many parts.
    """

    rotation: np.ndarray
    centroids: np.ndarray
    sizes: np.ndarray
    n_parts: np.ndarray
    parts: DataFrame

    def lists_to_probe(self, n_lists: int, n_vectors: int) -> Column:
        """Return the ``n_lists`` lists nearest to ``vector`` in order, or more if needed to cover ``n_vectors``."""
        centroids, sizes = self.centroids, self.sizes

        def probe(vectors: pa.Array) -> pa.Array:
            probe_lists = []
            for distances in _centroid_distances(vectors_to_matrix(vectors), centroids):
                order = np.argsort(distances, axis=1, kind="stable").astype(np.int32)
                mask = (np.arange(len(sizes)) < n_lists) | (
                    sizes[order].cumsum(axis=1) - sizes[order] < n_vectors
                )
                probe_lists.append(
                    list_array(order[mask], lengths_to_offsets(mask.sum(axis=1)))
                )
            return pa.concat_arrays(probe_lists)

        return arrow_udf(probe, "array<int>").asNondeterministic()("vector")


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (``embedding`` cast to doubles) for the rows that are valid for search.

    Drops rows with a null id, and vectors that are null, all zero, or contain a null or non-finite value.
    """
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    is_nonzero = "exists(vector, x -> x != 0)"
    return vectors.filter(f"vec_id IS NOT NULL AND {is_finite} AND {is_nonzero}")


def build_index(
    embeddings: DataFrame,
    max_sample_values: int = MAX_SAMPLE_VALUES,
    part_rows: int = PART_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Index the distinct rows from :func:`filter_valid_vectors` that have the most common vector length.

    Centroids are fitted on a sample capped at ``max_sample_values`` scalar values, or one vector if that is larger.
    """
    vectors = filter_valid_vectors(embeddings)
    length_counts = (
        vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
    )
    dim, n_rows = length_counts.first() or (1, 0)
    vectors = vectors.filter(size("vector") == dim)

    sample_rows = max(max_sample_values // dim, 1)
    row_hash = xxhash64("vec_id", "vector", lit(seed))
    sample = (
        vectors.filter((row_hash / 2.0**64 + 0.5) * n_rows <= sample_rows)
        .orderBy(row_hash)
        .limit(sample_rows)
    )
    sample = pc.list_flatten(sample.toArrow()["vector"]).to_numpy().reshape(-1, dim)
    centroids = _fit_centroids(
        sample if len(sample) else np.zeros((1, dim)),
        min(math.isqrt(n_rows) + 1, MAX_LISTS),
    )
    padded_dim = -(-dim // COLUMNS_PER_BLOCK) * COLUMNS_PER_BLOCK
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(padded_dim, dim)))[
        0
    ].T

    def nearest_list(column: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroid(vectors_to_matrix(column), centroids), pa.int32()
        )

    def serialize_part(part: pa.Table) -> pa.Table:
        originals = vectors_to_matrix(part["vector"])
        arrays = (
            part["vec_id"].to_numpy(),
            to_column_blocks(originals, rotation),
            originals,
        )
        columns = [
            part["list"][:1],
            part["part"][:1],
            *([values.tobytes()] for values in arrays),
        ]
        return pa.table(columns, ["list", "part", "ids", "column_blocks", "originals"])

    assignments = vectors.distinct().withColumn(
        "list", arrow_udf(nearest_list, "int")("vector")
    )
    assignments = materialize(assignments, "vector-lists")
    sizes = count_rows_per_list(assignments, len(centroids))
    n_parts = np.maximum(-(-sizes // part_rows), 1)
    parts = (
        assignments.withColumn(
            "part",
            pmod(xxhash64("vec_id", "vector"), lookup_by_list(n_parts)).cast("int"),
        )
        .groupBy("list", "part")
        .applyInArrow(
            serialize_part,
            "list int, part int, ids binary, column_blocks binary, originals binary",
        )
    )
    return VectorIndex(
        rotation, centroids, sizes, n_parts, materialize(parts, "vector-index")
    )


def to_column_blocks(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Rotate the vectors and lay them out as (block, row, column), so each block is contiguous in memory."""
    return np.ascontiguousarray(
        (vectors @ rotation).reshape(len(vectors), -1, COLUMNS_PER_BLOCK).swapaxes(0, 1)
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def count_rows_per_list(df: DataFrame, n_lists: int) -> np.ndarray:
    """Count the rows for each value of ``list``."""
    counts = df.groupBy("list").count().toArrow()
    sizes = np.zeros(n_lists, np.int64)
    sizes[counts["list"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def lookup_by_list(values: np.ndarray) -> Column:
    """Look up the entry of ``values`` indexed by each row's ``list``."""
    return double_array_literal(values.tolist())[col("list")].cast("int")


def _fit_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Run a few k-means iterations from the first rows of a shuffled sample. More would only speed up searches."""
    centroids = np.unique(sample[:n_lists], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroid(sample, centroids)
        counts = np.bincount(labels)
        sums = np.stack([np.bincount(labels, column) for column in sample.T], axis=1)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            distances.argmin(axis=1)
            for distances in _centroid_distances(vectors, centroids)
        ]
    )


def _centroid_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield squared distances to all centroids in bounded batches, omitting each vector's own squared norm."""
    batch_size = max(_DISTANCES_PER_BATCH // len(centroids), 1)
    sq_norms = (centroids**2).sum(axis=1)
    return (
        sq_norms - 2 * vectors[i : i + batch_size] @ centroids.T
        for i in range(0, len(vectors), batch_size)
    )
