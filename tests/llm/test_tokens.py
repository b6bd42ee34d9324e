"""Test token counts and token files against the tokenizer libraries' output for unchunked text."""

import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendscope.llm import queries, simple8b
from lendscope.llm.token_counts import count_tokens
from lendscope.llm.token_files import read_tokens, write_tokens
from lendscope.llm.tokenizer import JsonEncoder
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows

# Text fragments that trigger special handling in tokenizers.
EDGE_CASE_FRAGMENTS = (
    *(
        "a",
        "Wo",
        "rd",
        "it",
        "'s",
        "'ll",
        "'",
        ".",
        ",",
        "...",
        "!",
        "12",
        "İ",
        "Σ",
        "ß",
        "漢字",
        "😀",
        "\x00",
        "▁",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u3000",
        "\x1c",
        "e\u0301",
        "\u0301\u0323",
        "\u1100\u1161",
        "\u11a8",
    ),
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|", "</s>"),
)


def get_vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name=queries.TOKENIZER_FILE):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_vocabulary_path(name)).encode
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def remembering_encoder():
    return JsonEncoder(Path(queries.tokenizer_path()).read_bytes())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1)
)
def test_caching_encoder_matches_reference_tokenizer(texts):
    ids, offsets = remembering_encoder().encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        library()(text) for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_are_exact_even_when_overlap_must_grow(spark, name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(20, 300)))
        for _ in range(200)
    ]
    texts += [
        generate_text(0, 500)[:size]
        for size in (99, 100, 101, 163, 164, 165, 264, 265, 3000)
    ]
    long_runs = ("ab" * 700, " " * 900, "e" + "\u0301" * 400, "7" * 500)
    texts += [
        f"{generate_text(1, 50)} {run} {generate_text(2, 50)}" for run in long_runs
    ]
    counts_df = count_tokens(
        documents(spark, list(enumerate(texts))),
        get_vocabulary_path(name),
        chunk=100,
        overlap=64,
    )
    expected = [(index, len(library(name)(text))) for index, text in enumerate(texts)]
    assert_rows(counts_df.select("doc_id", "n_tokens"), expected)


def test_edge_case_rows_are_counted_independently(odd_docs, as_if_large):
    counts_df = count_tokens(odd_docs, queries.tokenizer_path(), chunk=400).select(
        "doc_id", "n_bytes", "n_tokens", "row"
    )
    texts = [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()]
    assert collect_row_counts(counts_df) == Counter(
        (doc_id, len(text.encode()), len(library()(text)), "mine")
        for doc_id, text in texts
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 32), st.integers(1, 300)), min_size=1),
        min_size=1,
    )
)
def test_simple8b_blocks_round_trip_together_and_individually(block_specs):
    rng = np.random.default_rng(0)
    arrays = [
        np.concatenate(
            [rng.integers(0, 2**bits, size, np.uint32) for bits, size in runs]
        )
        for runs in block_specs
    ]
    words, blocks = simple8b.pack(
        np.concatenate(arrays), np.array([len(array) for array in arrays])
    )
    assert np.array_equal(simple8b.unpack(words, blocks), np.concatenate(arrays))
    assert np.array_equal(
        simple8b.unpack(
            words, simple8b.BlockDirectory(*(column[-1:] for column in blocks))
        ),
        arrays[-1],
    )


def test_simple8b_word_bit_layout():
    words, _ = simple8b.pack(
        np.array([1, 2, 3, 30_000] + [0] * 240, np.uint32), np.array([4, 240])
    )
    assert words.tolist() == [12 << 60 | 30_000 << 45 | 3 << 30 | 2 << 15 | 1, 0]


def test_simple8b_escapes_outliers_without_increasing_bit_width_and_detects_corruption():
    ids = np.array([2] * 15 + [2**32 - 1] + [2] * 14, np.uint32)
    words, blocks = simple8b.pack(ids, np.array([30]))
    assert (len(words), blocks.limit.tolist()) == (2, [3]) and np.array_equal(
        simple8b.unpack(words, blocks), ids
    )
    with pytest.raises(ValueError, match="escapes"):
        simple8b.unpack(words, blocks._replace(n_words=np.array([1])))


def test_edge_case_rows_produce_contiguous_token_stream(
    spark, odd_docs, tmp_path, as_if_large
):
    write_tokens(odd_docs, str(tmp_path), queries.tokenizer_path(), end_id=70_000)
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [
        -(2**63),
        1,
        1,
        2,
        2,
        3,
        4,
        5,
        6,
        2**63 - 1,
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    expected = Counter(
        (doc_id, *library()(text or ""), 70_000)
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == expected


def test_empty_input_has_no_tokens_and_existing_output_is_not_overwritten(
    spark, no_docs, tmp_path
):
    assert count_tokens(no_docs, queries.tokenizer_path()).isEmpty()
    assert queries.write_and_describe_tokens(no_docs, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        queries.write_and_describe_tokens(no_docs, str(tmp_path))


def test_matches_reference_tokenizer_on_sample_data(spark, sample_dir, sample_docs):
    expected_counts = []
    expected_stream = []
    start = 0
    for row in sample_docs.orderBy("doc_id").collect():
        ids = library()(row.text)
        expected_counts.append(
            (row.doc_id, len(row.text.encode()), len(ids), len(ids) > 2048)
        )
        expected_stream.append(
            (row.doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert_rows(queries.token_counts(spark, sample_dir), expected_counts)
    assert_rows(queries.token_stream(spark, sample_dir), expected_stream)
