"""Test that spaced seeds find exactly the same overlaps as a brute-force search of all alignments."""

from itertools import combinations

import pytest

from lendscope.llm import queries
from lendscope.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.corpus import collect_row_counts, documents, generate_text, replace_words
from tests.support import assert_rows, make_df, collect_tuples

BENCHMARK_TEXT = " ".join(f"token{index}" for index in range(13))


def make_benchmark_df(spark, *texts):
    return make_df(spark, list(enumerate(texts)), "item_id bigint, text string")


def get_contamination_flags(spark, texts, *benchmark_texts):
    result = flag_contamination(
        documents(spark, list(enumerate(texts))),
        make_benchmark_df(spark, *benchmark_texts),
    )
    return [row.contaminated for row in result.orderBy("doc_id").collect()]


def test_matching_tolerates_at_most_two_substitutions(spark, as_if_large):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        f"{generate_text(seed, seed % 9)} {replace_words(BENCHMARK_TEXT, positions)} {generate_text(seed, seed % 4)}"
        for seed, positions in enumerate(substitutions)
    ]
    assert get_contamination_flags(spark, texts, BENCHMARK_TEXT) == [
        len(positions) <= 2 for positions in substitutions
    ]


def test_matching_ignores_case_and_punctuation_and_reports_token_span(spark):
    text = f"{generate_text(0, 30_000)}\n«{BENCHMARK_TEXT.upper().replace(' ', ',  ')}»! {generate_text(1, 5)}"
    benchmark = make_benchmark_df(
        spark, generate_text(2, 40, "bb"), f"so {BENCHMARK_TEXT} what"
    )
    overlaps = find_benchmark_overlaps(documents(spark, [(7, text)]), benchmark)
    assert collect_tuples(
        overlaps.select("row.doc_id", "item_id", "first_token", "last_token")
    ) == [(7, 1, 30_000, 30_012)]


def test_short_items_require_full_match_and_minimum_length(spark):
    short_item = "one two three four five six seven eight"
    too_short_item = "to be or not to be"
    texts = [
        f"say {short_item} now",
        short_item,
        replace_words(short_item, [4]),
        too_short_item,
        f"so {too_short_item} it is",
        "",
    ]
    assert get_contamination_flags(
        spark, texts, short_item, too_short_item, "", None
    ) == [True, True, False, False, False, False]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("1111111",))


def test_edge_case_rows_are_filtered_by_their_own_text(spark, odd_docs):
    clean_docs = drop_contaminated(
        odd_docs,
        make_benchmark_df(
            spark,
            generate_text(3, 20, "bb"),
            generate_text(4, 20, "cc"),
            generate_text(4, 20, "cc"),
        ),
    )
    assert clean_docs.columns == odd_docs.columns
    assert collect_row_counts(clean_docs) == collect_row_counts(
        odd_docs.filter("lang IS NULL OR lang = 'aa'")
    )


def test_handles_empty_corpus_or_benchmark(spark, odd_docs, no_docs):
    assert drop_contaminated(
        no_docs, make_benchmark_df(spark, BENCHMARK_TEXT)
    ).isEmpty()
    assert (
        drop_contaminated(odd_docs, make_benchmark_df(spark)).count()
        == odd_docs.count()
    )


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_docs
):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = [
        normalize(row.text)
        for row in queries.read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = {row.doc_id: normalize(row.text) for row in sample_docs.collect()}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
