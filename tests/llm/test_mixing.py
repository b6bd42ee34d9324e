"""Test that source mixing meets its targets, samples documents without bias and is independent of partitioning."""

from collections import Counter

import numpy as np
import pytest

from lendscope.llm import queries
from lendscope.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    pivotal_sample,
    plan_mix,
)
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    tokenize,
)
from tests.support import assert_rows, collect_tuples


def make_sized_documents(spark, sizes_by_source):
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark,
        [
            (index, "w " * size, None, source)
            for index, (source, size) in enumerate(rows)
        ],
    )


def test_pivotal_sampling_preserves_total_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(0.05, 0.95, 9)
    sizes = rng.integers(1, 50, 9)
    outcomes = np.array(
        [
            pivotal_sample(probabilities, sizes, rng.integers(-(2**62), 2**62, 9))
            for _ in range(4000)
        ]
    )
    assert np.allclose(outcomes @ sizes, probabilities @ sizes)
    assert (np.abs(outcomes - outcomes.round()) > 1e-6).sum(axis=1).max() == 1
    assert np.abs(outcomes.mean(axis=0) - probabilities).max() < 0.03


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # The weights are B 1, a 2, é 3 and null 1. Capping é pushes source a over its cap too.
    docs = make_sized_documents(spark, {"B": [400], "a": [100], "é": [10], None: [490]})
    plan = plan_mix(docs, cyclic_weights((1, 2, 3)))
    assert_rows(
        plan.select("source", "target"),
        [("B", 335.0), ("a", 300.0), ("é", 30.0), (None, 335.0)],
    )


def test_deep_sampling_tree_is_within_half_a_document_of_target_for_any_partitioning(
    spark, as_if_large
):
    docs = make_sized_documents(
        spark,
        {
            "hot": [5 + index % 16 for index in range(600)],
            "rare": [20] * 150,
            "unwanted": [7] * 5,
        },
    )
    weight_fn = named_weights({"hot": 1, "rare": 1.7})
    plan = plan_mix(docs, weight_fn, fan_in=8).drop("row")
    rows = plan.collect()
    for source in ("hot", "rare", "unwanted"):
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 10
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1 for row in source_rows
        )
    assert collect_row_counts(
        plan_mix(docs.repartition(3), weight_fn, fan_in=8).drop("row")
    ) == collect_row_counts(plan)


def test_edge_case_rows_are_planned_and_copied_unchanged(odd_docs):
    plan = plan_mix(odd_docs, cyclic_weights((1, 2, 3))).collect()
    expected_sizes = Counter(
        (doc_id, len(tokenize(text))) for doc_id, text, *_ in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.size) for row in plan) == expected_sizes
    assert all(row.copies == 0 for row in plan if row.size == 0)

    mixed = mix_sources(odd_docs, cyclic_weights((1, 2, 3)))
    assert mixed.columns == odd_docs.columns and set(collect_tuples(mixed)) <= set(
        collect_tuples(odd_docs)
    )
    assert collect_row_counts(mixed.select("doc_id")) == Counter(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )


def test_empty_input_returns_empty_output(no_docs):
    assert mix_sources(no_docs, cyclic_weights((1,))).isEmpty()


def test_sample_mix_preserves_corpus_size(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    corpus_size = sum(row.size for row in rows)
    assert sum(
        target for _, target in {(row.source_size, row.target) for row in rows}
    ) == pytest.approx(corpus_size)
    assert sum(row.taken for row in rows) == pytest.approx(corpus_size, rel=0.02)
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
