"""Test that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendscope.llm import queries
from lendscope.llm.minhash import BitMinHash, build_shingle_sets
from lendscope.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    collect_row_counts,
    run_reference_query,
    documents,
    generate_text,
    replace_words,
    tokenize,
)
from tests.support import assert_rows


def shingles(text, size):
    words = [word.encode().lower() for word in tokenize(text)]
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def brute_force_duplicate_groups(rows, shingle_size):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if (
            shingle_sets[a]
            and group_ids[a] != group_ids[b]
            and 5 * len(shingle_sets[a] & shingle_sets[b])
            >= 4 * len(shingle_sets[a] | shingle_sets[b])
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in group_ids.items()
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \t\n\xa0", max_size=30), min_size=1), st.integers(1, 5))
def test_shingle_set_sizes_match_reference(texts, shingle_size):
    set_sizes = np.diff(build_shingle_sets(pa.array(texts), shingle_size).offsets)
    assert set_sizes.tolist() == [len(shingles(text, shingle_size)) for text in texts]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimate_corrects_for_hash_collisions(bits):
    # Adjacent texts share 100 of their 300 distinct words.
    texts = [
        " ".join(f"w{index}" for index in range(start, start + 200))
        for start in range(0, 10_000, 100)
    ]
    minhash = BitMinHash(bits=bits)
    _, signatures = minhash.sketch(build_shingle_sets(pa.array(texts), 1))
    assert signatures[0].nbytes == 256 * bits // 8
    assert minhash.estimate(signatures[1:], signatures[:-1]).mean() == pytest.approx(
        1 / 3, abs=0.02
    )
    assert minhash.estimate(signatures[2:], signatures[:-2]).mean() == pytest.approx(
        0, abs=0.02
    )


def test_similarity_threshold_is_exact_and_grouping_is_transitive(spark):
    def make_text(start, stop):
        return " ".join(f"w{index}" for index in range(start, stop))

    # Documents 9 and 8 share exactly 80 of 100 shingles, 8 and 7 share 100 of 125, and 6 and 5 only 79 of 100.
    rows = [
        (9, make_text(0, 81)),
        (8, make_text(0, 101)),
        (7, make_text(0, 126)),
        (6, make_text(500, 580)),
        (5, make_text(500, 601)),
    ]
    rows += [(4, "Solo"), (3, " sOLO\n"), (2, "É"), (1, "é")]
    groups = find_near_duplicate_groups(documents(spark, rows), 2).select(
        "doc_id", "component_id"
    )
    assert_rows(
        groups, [(9, 7), (8, 7), (7, 7), (6, 6), (5, 5), (4, 3), (3, 3), (2, 2), (1, 1)]
    )


def test_large_buckets_and_duplicate_groups_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    base_text = generate_text(0, 100)
    texts = [
        replace_words(base_text, rng.sample(range(100), rng.randint(2, 9)))
        for _ in range(150)
    ]
    rows = list(
        enumerate(texts + [generate_text(seed % 10, 40, "bb") for seed in range(60)])
    )
    groups = find_near_duplicate_groups(documents(spark, rows), 2, tile_members=8)
    assert_rows(groups.drop("row"), brute_force_duplicate_groups(rows, 2))


def test_drops_only_duplicates_from_edge_case_rows(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert collect_row_counts(deduplicated) == collect_row_counts(
        odd_docs.filter("doc_id IS DISTINCT FROM 6").distinct()
    )


def test_empty_input_returns_empty_output(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


def test_sample_results_match_reference_sql(spark, sample_dir):
    expected = run_reference_query(
        queries.sql_definition("near_duplicates"), sample_dir
    )
    assert_rows(queries.near_duplicates(spark, sample_dir), expected)
