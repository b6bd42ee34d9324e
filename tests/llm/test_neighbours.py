"""Test approximate nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from lendscope.llm import queries
from lendscope.llm.neighbours import (
    find_nearest_neighbours,
    tune_n_probe,
    prune_candidates,
)
from lendscope.llm.vector_index import build_index, to_column_blocks
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def compute_recall(neighbours_df, vectors, query_ids):
    """Return recall@10, asserting that each query has ten ranked results with exact distances."""
    rows, hits = neighbours_df.collect(), 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        ranked = sorted(
            (row.rank, row.score, row.vec_id)
            for row in rows
            if row.query_id == query_id
        )
        assert [rank for rank, *_ in ranked] == list(range(1, 11)) and ranked == sorted(
            ranked, key=lambda row: row[1:]
        )
        assert [score for _, score, _ in ranked] == pytest.approx(
            [distances[vec_id] for *_, vec_id in ranked], rel=1e-12
        )
        hits += len({vec_id for *_, vec_id in ranked}.intersection(nearest_ids))
    return hits / (10 * len(query_ids))


def test_clustered_vectors_with_duplicates_reach_high_recall_with_few_probes(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 40))[rng.integers(0, 30, 3000)] + rng.normal(
        0, 0.3, (3000, 40)
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, part_rows=100)
    query_df = embeddings_df.filter("vec_id % 20 = 0")
    assert (
        index.sizes.sum() == 3000
        and index.parts.selectExpr("max(length(ids)) / 8").first()[0] < 150
    )
    n_probe = tune_n_probe(index, query_df)
    assert n_probe < len(index.sizes) / 4
    assert (
        compute_recall(
            find_nearest_neighbours(index, query_df, n_probe=n_probe),
            vectors,
            range(0, 3000, 20),
        )
        >= 0.95
    )


def test_pruning_has_low_false_negative_rate():
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(5000, 64))
    within_radius = to_column_blocks(
        0.99 * directions / np.linalg.norm(directions, axis=1, keepdims=True),
        np.eye(64),
    )
    origin = to_column_blocks(np.zeros((1, 64)), np.eye(64))
    assert len(prune_candidates(origin, np.ones(1), within_radius)[1]) >= 4980
    # Expected false negative: this vector is within the radius, but its leading dimensions suggest otherwise.
    assert (
        len(
            prune_candidates(
                origin, np.ones(1), to_column_blocks(0.9 * np.eye(64)[:1], np.eye(64))
            )[1]
        )
        == 0
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [1.0, 3.0]),
        (7, [1.0, 3.0]),
        (5, [1.0, -3.0]),
        (9, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(
            spark,
            [
                *valid_rows,
                (None, [1.0, 1.0]),
                *zip(range(100, 800, 100), invalid_vectors),
            ],
        )
    )
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 100 = 0"), n_probe=1
    )
    assert_rows(neighbours_df, [(0, 1, 9, 0.0), (0, 2, 5, 3.0), (0, 3, 7, 3.0)])


def test_empty_input_returns_no_neighbours(spark):
    assert find_nearest_neighbours(
        build_index(make_embeddings_df(spark, [])), make_embeddings_df(spark, [])
    ).isEmpty()


def test_recall_on_sample_data(spark, sample_dir):
    embeddings_df = queries.read_corpus_table(spark, sample_dir, "embeddings").orderBy(
        "vec_id"
    )
    vectors = np.array([row.embedding for row in embeddings_df.collect()])
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, sample_dir),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )
