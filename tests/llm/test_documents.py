"""Test that results join to documents identically on every code path, and unmatched documents skip the shuffle."""

import pytest

from lendscope.llm.bloom import split_by_bloom_filter
from lendscope.llm.documents import join_on_row_key, pack_with_row_key, row_key
from tests.llm.corpus import collect_row_counts


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    candidates, unmatched = split_by_bloom_filter(
        df, df.filter("id % 4 = 0"), "xxhash64(id)"
    )
    assert unmatched.filter("id % 4 = 0").isEmpty()
    assert 50_000 <= candidates.count() == 200_000 - unmatched.count() < 50_100


@pytest.mark.parametrize("capacity", [0, 100])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_row_key_join_matches_plain_join_for_large_results(
    odd_docs, as_if_large, monkeypatch, how, capacity
):
    monkeypatch.setattr("lendscope.llm.documents.FILTER_CAPACITY", capacity)
    results = (
        odd_docs.filter("doc_id IS NULL OR doc_id IN (1, 3) OR lang = 'bb'")
        .select(row_key(), "lang")
        .distinct()
    )
    assert collect_row_counts(
        join_on_row_key(pack_with_row_key(odd_docs), results, how)
    ) == collect_row_counts(pack_with_row_key(odd_docs).join(results, "row", how))
