"""Nearest-neighbour search using adaptive dimension sampling (Gao and Long, 2023) over an index's inverted lists.

Each query first scans one part of its nearest list to get a search radius, an upper bound on the distance to its
neighbours. It then probes all its lists, accumulating distances one column block at a time. After each block, a
hypothesis test prunes candidates whose partial distance makes them unlikely to lie within the radius. The remaining
candidates are re-ranked by exact distance on the original vectors. Each task holds one bounded part of a list and a
bounded block of its queries.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)

from lendscope.llm.vector_index import (
    COLUMNS_PER_BLOCK,
    VectorIndex,
    lookup_by_list,
    to_column_blocks,
    vectors_to_matrix,
    count_rows_per_list,
    filter_valid_vectors,
)
from lendscope.sources.scratch import materialize

TARGET_RECALL = 0.98
TUNING_QUERIES = 100
# Pruning margin, in units of about 1.4 standard deviations of a partial distance; 2.1 keeps 99.9% of true neighbours.
PRUNING_SAFETY_FACTOR = 2.1

_QUERIES_PER_BLOCK = 4096
_PAIRS_PER_BATCH = 2**14
_ROUNDING_TOLERANCE = 1e-12
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "probe": pa.int32(),
    }
)

_log = logging.getLogger(__name__)


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 10, n_probe: int | None = None
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    ``queries`` must have ``vec_id`` and ``embedding`` columns. Returns ``query_id``, ``rank``, ``vec_id`` and the
    Euclidean distance as ``score``.

    Self-matches are excluded, ties go to the smaller id, and a query returns fewer than ``k`` rows only if the index
    has too few vectors. Queries that are not valid for the index return no rows. Duplicate query ids are resolved by
    keeping the smallest vector. ``n_probe`` defaults to the result of :func:`tune_n_probe`.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour")
    n_probe = n_probe or tune_n_probe(index, queries, k)
    prepared_queries = materialize(_prepare_queries(index, queries), "vector-queries")
    initial_neighbours = _search(
        index, prepared_queries, k, n_probe=1, first_parts_only=True
    )
    radii = initial_neighbours.filter(col("rank") == k).selectExpr(
        "query_id", "score AS found"
    )
    bounded_queries = (
        prepared_queries.join(radii, "query_id", "left")
        .withColumn("radius", coalesce("found", "radius"))
        .drop("found")
    )
    return _search(
        index, materialize(bounded_queries, "vector-radii"), k, n_probe
    ).drop("probe")


def tune_n_probe(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = TARGET_RECALL,
    sample_size: int = TUNING_QUERIES,
) -> int:
    """Estimate how many lists to probe to reach ``recall``, using brute-force search on ``sample_size`` queries."""
    sampled_queries = (
        _prepare_queries(index, queries)
        .orderBy(xxhash64("query_id"))
        .limit(sample_size)
    )
    exact_neighbours = _search(
        index,
        materialize(sampled_queries, "vector-trials"),
        k,
        n_probe=len(index.centroids),
    )
    n_probe = (
        int(
            exact_neighbours.selectExpr(
                f"percentile_disc({recall}) WITHIN GROUP (ORDER BY probe)"
            ).first()[0]
            or 0
        )
        + 1
    )
    _log.info(
        "A recall of %s takes %d of %d lists.", recall, n_probe, len(index.centroids)
    )
    return n_probe


def prune_candidates(
    queries: np.ndarray, radii: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass every pruning test.

    Both ``queries`` and ``candidates`` must be in column-block layout.
    """
    n_blocks, n_candidates, _ = candidates.shape
    query_idx, candidate_idx = np.divmod(
        np.arange(len(radii) * n_candidates), n_candidates
    )
    sq_radii = (
        radii * (1 + _ROUNDING_TOLERANCE)
        + _ROUNDING_TOLERANCE * np.sqrt((queries**2).sum(axis=(0, 2)))
    ) ** 2
    partial_sq_dist = np.zeros(len(query_idx))
    for n_scanned, (query_block, candidate_block) in enumerate(
        zip(queries, candidates), start=1
    ):
        diffs = query_block.take(query_idx, axis=0) - candidate_block.take(
            candidate_idx, axis=0
        )
        partial_sq_dist += np.einsum("ij,ij->i", diffs, diffs)
        max_fraction = min(
            1,
            n_scanned
            / n_blocks
            * (1 + PRUNING_SAFETY_FACTOR / math.sqrt(n_scanned * COLUMNS_PER_BLOCK))
            ** 2,
        )
        retained = np.flatnonzero(partial_sq_dist <= max_fraction * sq_radii[query_idx])
        query_idx = query_idx[retained]
        candidate_idx = candidate_idx[retained]
        partial_sq_dist = partial_sq_dist[retained]
    return query_idx, candidate_idx


def _prepare_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    vectors = filter_valid_vectors(queries).filter(
        size("vector") == len(index.rotation)
    )
    deduplicated = vectors.groupBy(col("vec_id").alias("query_id")).agg(
        F.min("vector").alias("vector")
    )
    return deduplicated.withColumn("radius", lit(math.inf))


def _search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probe: int,
    first_parts_only: bool = False,
) -> DataFrame:
    """Return each query's top ``k`` matches within its ``radius``, with the zero-based ``probe`` that found each."""
    probes = queries.select(
        "*", posexplode(index.lists_to_probe(n_probe, k + 1)).alias("probe", "list")
    )
    n_blocks = lookup_by_list(
        np.maximum(
            -(-count_rows_per_list(probes, len(index.sizes)) // _QUERIES_PER_BLOCK), 1
        )
    )
    n_parts = lit(1) if first_parts_only else lookup_by_list(index.n_parts)

    routed_queries = probes.withColumn(
        "block", pmod(xxhash64("query_id"), n_blocks).cast("int")
    )
    routed_queries = routed_queries.withColumn(
        "part", explode(sequence(lit(0), n_parts - 1))
    )
    parts = index.parts.filter(col("part") < n_parts)
    parts = parts.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
    matches = (
        routed_queries.groupBy("list", "part", "block")
        .cogroup(parts.groupBy("list", "part", "block"))
        .applyInArrow(
            partial(_scan_part, index.rotation, k),
            "query_id long, vec_id long, score double, probe int",
        )
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "probe"
    ).filter(col("rank") <= k)


def _scan_part(
    rotation: np.ndarray, k: int, visitors: pa.Table, part: pa.Table
) -> pa.Table:
    """Return the ``k`` nearest unpruned candidates in one part of a list for each query in ``visitors``."""
    if not (len(visitors) and len(part)):
        return _RESULT_SCHEMA.empty_table()
    ids = np.frombuffer(part["ids"][0].as_py(), np.int64)
    candidates = np.frombuffer(part["column_blocks"][0].as_py()).reshape(
        -1, len(ids), COLUMNS_PER_BLOCK
    )
    originals = np.frombuffer(part["originals"][0].as_py()).reshape(len(ids), -1)

    result_batches = []
    for batch in visitors.to_batches(max(_PAIRS_PER_BATCH // len(ids), 1)):
        query_ids = batch["query_id"].to_numpy()
        vectors = vectors_to_matrix(batch["vector"])
        query_idx, candidate_idx = prune_candidates(
            to_column_blocks(vectors, rotation), batch["radius"].to_numpy(), candidates
        )
        non_self_pairs = np.flatnonzero(query_ids[query_idx] != ids[candidate_idx])
        query_idx = query_idx[non_self_pairs]
        candidate_idx = candidate_idx[non_self_pairs]
        distance = np.sqrt(
            ((vectors[query_idx] - originals[candidate_idx]) ** 2).sum(axis=1)
        )
        order = np.lexsort((ids[candidate_idx], distance, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = [
            query_ids[query_idx[top_k]],
            ids[candidate_idx[top_k]],
            distance[top_k],
            batch["probe"].take(query_idx[top_k]),
        ]
        result_batches.append(pa.record_batch(columns, schema=_RESULT_SCHEMA))
    return pa.Table.from_batches(result_batches).combine_chunks()
