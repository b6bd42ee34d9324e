"""Test that recompression gives identical windows the same anchor and that passage removal matches brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendscope.llm import queries
from lendscope.llm.arrays import run_starts, splitmix64
from lendscope.llm.recompression import (
    NO_ANCHOR,
    iter_compression_levels,
    compute_window_anchors,
)
from lendscope.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    collect_row_counts,
    run_reference_query,
    documents,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support import assert_rows, collect_tuples


def expected_retained_words(rows, window):
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        words = tokenize(text)
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, passage in enumerate(windows)
            if passage in seen
            for offset in range(window)
        }
        retained_words[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
        seen.update(windows)
    return retained_words


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 5), min_size=1, max_size=6), st.integers(1, 5)
        ),
        min_size=8,
    )
)
def test_anchor_depends_only_on_window_contents(patterns):
    words = splitmix64(
        np.array([word for pattern, repeats in patterns for word in pattern * repeats])
    )
    expected = [
        compute_window_anchors(words[start : start + 30], 30, 3)[0]
        for start in range(len(words) - 29)
    ]
    assert compute_window_anchors(words, 30, 3).tolist() == expected


def test_recompression_shortens_text_and_yields_sparse_anchors():
    words = splitmix64(np.random.default_rng(0).zipf(1.3, 300_000))
    *_, top_level = iter_compression_levels(words, 50)
    assert top_level.length.sum() == len(words) and len(top_level.name) < len(words) / 4
    anchors = compute_window_anchors(words, 50, 5)
    assert (
        len(run_starts(anchors)) < len(words) / 10
        and (anchors == NO_ANCHOR).mean() < 0.1
    )
    assert np.array_equal(compute_window_anchors(words[777:], 50, 5), anchors[777:])


def test_preserves_whitespace_outside_removed_spans(spark):
    docs = documents(
        spark,
        [
            (1, "a b c d"),
            (2, " x\ta  b\nc y\n\nb c d "),
            (3, "a b x y x y x y"),
            (4, "A b c"),
        ],
    )
    cleaned_df = remove_repeated_passages(docs, window=3).orderBy("doc_id")
    assert collect_tuples(
        cleaned_df.select("text", "n_words", "n_removed", "removed")
    ) == [
        ("a b c d", 4, 0, []),
        (" x\ty\n\n", 8, 6, [(1, 3), (5, 3)]),
        ("a b x y x y x y", 8, 0, []),
        ("A b c", 3, 0, []),
    ]


@pytest.mark.parametrize("window", [7, 50])
def test_shared_and_periodic_passages_match_brute_force(spark, as_if_large, window):
    rng = random.Random(window)
    passages = [
        generate_text(0, window - 1),
        generate_text(1, window),
        generate_text(2, 3 * window),
    ]
    passages += ["la " * window, "la " * 130, "ha ho " * 60]
    rows = [
        (
            doc_id,
            " ".join(
                rng.choice([*passages, generate_text(rng.random(), 30, "bb")])
                for _ in range(rng.randint(0, 4))
            ),
        )
        for doc_id in rng.sample(range(-100, 1000), 120)
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows), window)
    assert {
        row.doc_id: tokenize(row.text) for row in cleaned_df.collect()
    } == expected_retained_words(rows, window)


def test_removes_only_later_duplicate_text_from_edge_case_rows(odd_docs):
    cleaned_df = remove_repeated_passages(odd_docs).select(
        "doc_id", "text", "n_removed", "row"
    )
    assert collect_row_counts(cleaned_df) == Counter(
        (6, "", 80, "mine") if doc_id == 6 else (doc_id, text or "", 0, "mine")
        for doc_id, text, *_ in make_edge_case_rows()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()


def test_matches_sql_definition_on_sample_data(spark, sample_dir):
    expected = run_reference_query(
        queries.sql_definition("repeated_passages"), sample_dir
    )
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)
