"""Test that the token files reflect the results of every corpus pipeline stage."""

from collections import Counter

import pytest

import corpus_pipeline
from lendscope.llm.__main__ import main
from lendscope.llm.token_files import read_tokens
from lendscope.sources.scratch import materialize
from tests.llm.corpus import collect_row_counts, documents, generate_text, replace_words
from tests.support import make_df


def test_pipeline_filters_bad_documents_and_mixes_sources(spark, tmp_path):
    # The source weights are 1 and 2. Source "b" is too small for its target share, so it is upsampled 3x.
    clean_rows = [
        (seed, generate_text(seed, 200, lang), lang, "a")
        for seed, lang in enumerate(["aa", "bb"] * 20)
    ]
    small_source_rows = [
        (seed, generate_text(seed, 200), "aa", "b") for seed in range(50, 55)
    ]
    bad_rows = [
        (100, "12345 ...", "aa", "b"),
        (101, small_source_rows[0][1].upper(), "aa", "b"),
        (102, replace_words(small_source_rows[1][1], [100]), "aa", "b"),
        (
            103,
            f"{generate_text(90, 100)} {replace_words(generate_text(91, 20), [7, 12])}",
            "aa",
            "b",
        ),
    ]
    documents(spark, clean_rows + small_source_rows + bad_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(
        spark, [(0, generate_text(91, 20))], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/tokens")
    doc_counts = Counter(row.doc_id for row in result_df.collect())
    assert {
        doc_id: count for doc_id, count in doc_counts.items() if doc_id >= 50
    } == dict.fromkeys(range(50, 55), 3)
    assert [count for doc_id, count in doc_counts.items() if doc_id < 50] == [1] * 30
    stored_df = read_tokens(spark, f"{tmp_path}/tokens")
    assert collect_row_counts(
        stored_df.select("doc_id", "start")
    ) == collect_row_counts(result_df.select("doc_id", "start"))


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_stages_preserve_schema_and_retained_rows(spark, sample_dir, request, table):
    docs = request.getfixturevalue(table)
    *filter_stages, (_, output_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, sample_dir), name)
        assert filtered_df.dtypes == docs.dtypes and set(
            collect_row_counts(filtered_df)
        ) <= set(collect_row_counts(docs))
        docs = filtered_df
    assert collect_row_counts(
        output_stage(spark, docs, sample_dir).select("doc_id")
    ) == collect_row_counts(docs.select("doc_id"))


def test_cli_runs_operator(spark, sample_dir, sample_docs, tmp_path):
    main(["token_counts", "--data", sample_dir, "--out", f"{tmp_path}/counts"])
    assert spark.read.parquet(f"{tmp_path}/counts").count() == sample_docs.count()
