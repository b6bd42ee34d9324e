"""Exact token counts, with large documents encoded in parallel as overlapping chunks.

A tokenizer splits text into units (pre-tokens) in a stateless left-to-right pass and encodes each independently. A
chunk that starts mid-text may split incorrectly at first, but once it shares a unit boundary with the previous chunk,
the two stay aligned. Adjacent chunks are therefore merged at a unit that has the same position and ids in both and is
clear of both chunk edges. Documents with an overlap that contains no such unit are retried with larger overlaps.
"""

import unicodedata
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lead, octet_length, when

from lendscope.llm.documents import (
    join_on_row_key,
    pack_with_row_key,
    row_key,
    text,
    make_text_udf,
    unpack_input,
)
from lendscope.llm.tokenizer import (
    ENCODER_SLICE_BYTES,
    Encoder,
    EncodingWithOffsets,
    broadcast_encoder,
)
from lendscope.session import shuffle_partitions
from lendscope.sources.scratch import materialize

CHUNK_CHARACTERS = 2**15
OVERLAP_CHARACTERS = 2**8
_OVERLAP_GROWTH_FACTOR = 8

# Besides special tokens, a chunk boundary can break a contraction or composed character within this distance.
_EDGE_CHARACTERS = 4

_UNITS_TYPE = pa.map_(pa.int64(), pa.int64())
_CHUNK_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "head": _UNITS_TYPE, "tail": _UNITS_TYPE}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk: int = CHUNK_CHARACTERS,
    overlap: int = OVERLAP_CHARACTERS,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, which matches the tokenizer library's count for the full text.

    BOS, EOS and padding tokens are not counted. Chunks start every ``chunk`` characters and overlap by ``overlap``
    characters; texts of at most ``chunk`` bytes are encoded whole, without a shuffle. Neither setting affects
    the result. Null and empty texts have zero tokens, and document ids may be null or duplicated.
    """
    if not 0 < overlap <= chunk:
        raise ValueError("The overlap must be positive and at most a chunk")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    needs_chunking = octet_length(text()) > chunk
    chunked_counts = _count_in_chunks(
        docs.filter(needs_chunking).select(row_key(), text()),
        get_encoder,
        chunk,
        overlap,
    )

    count_udf = make_text_udf(
        lambda texts: pa.array(np.diff(get_encoder().encode(texts).offsets)),
        "long",
        ENCODER_SLICE_BYTES,
    )
    joined = join_on_row_key(
        pack_with_row_key(docs), chunked_counts, "left"
    ).withColumn("text", col("input.text"))
    n_tokens = coalesce(
        "n_tokens", count_udf(when(needs_chunking, "").otherwise(text()))
    )
    return unpack_input(
        joined, n_bytes=octet_length(text()).cast("long"), n_tokens=n_tokens
    )


def _count_in_chunks(
    docs: DataFrame, get_encoder: Callable[[], Encoder], chunk: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``row``. Chunks grow with the overlap, so each attempt encodes at most twice the text."""
    results = []
    while True:
        counts = materialize(
            _merge_chunk_counts(_encode_chunks(docs, get_encoder, chunk, overlap)),
            "token-counts",
        )
        results.append(counts.filter("n_tokens IS NOT NULL"))
        unaligned = counts.filter("n_tokens IS NULL")
        if unaligned.isEmpty():
            return reduce(DataFrame.union, results)
        docs = join_on_row_key(docs, unaligned, "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR
        chunk = max(chunk, overlap)


def _encode_chunks(
    docs: DataFrame, get_encoder: Callable[[], Encoder], chunk: int, overlap: int
) -> DataFrame:
    """Return each chunk's ``n_tokens`` and the token offsets of the stable units in its ``head`` and ``tail``."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, full_text in enumerate(
                scalar.as_py() for scalar in batch["text"]
            ):
                starts = range(0, max(len(full_text) - overlap, 1), chunk)
                chunk_texts = [
                    full_text[start : start + chunk + overlap] for start in starts
                ]
                row_keys = batch["row"].take([index] * len(starts))
                yield pa.record_batch(
                    {"row": row_keys, "start": starts, "text": chunk_texts}
                )

    def summarize_chunk(chunk_text: str) -> dict:
        encoding = get_encoder().locate(chunk_text)
        margin = get_encoder().longest_special + _EDGE_CHARACTERS
        head, tail = (
            _find_stable_units(chunk_text, encoding, start, overlap, margin)
            for start in (0, chunk)
        )
        return {"n_tokens": len(encoding.ids), "head": head, "tail": tail}

    encode_udf = make_text_udf(
        lambda chunk_texts: pa.array(
            map(summarize_chunk, chunk_texts.to_pylist()), _CHUNK_TYPE
        ),
        "n_tokens long, head map<long, long>, tail map<long, long>",
    )
    return (
        docs.mapInArrow(
            split_into_chunks,
            f"row {docs.schema['row'].dataType.simpleString()}, start long, text string",
        )
        .repartition(shuffle_partitions(docs.sparkSession), "row", "start")
        .dropDuplicates(["row", "start"])
        .select("row", "start", encode_udf("text").alias("chunk"))
        .select("row", "start", "chunk.*")
    )


def _find_stable_units(
    chunk_text: str,
    encoding: EncodingWithOffsets,
    start: int,
    overlap: int,
    margin: int,
) -> dict[int, int]:
    """Return the token offset of each unit inside the overlap's margins, keyed by a hash of its position and ids.

    Units that start with a combining mark are skipped, as their normalization can depend on arbitrarily distant text.
    """
    ids, token_offsets, char_offsets = encoding
    return {
        hash((begin - start, end - start, *ids[token_start:token_end])): token_start
        for begin, end, token_start, token_end in zip(
            char_offsets, char_offsets[1:], token_offsets, token_offsets[1:]
        )
        if start + margin <= begin < end <= start + overlap - margin
        and unicodedata.category(chunk_text[begin])[0] != "M"
    }


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return ``n_tokens`` per document, or null if any two adjacent chunks share no stable unit."""
    next_head = lead("head").over(Window.partitionBy("row").orderBy("start"))
    return (
        chunks.withColumn("next_head", next_head)
        .withColumn(
            "unit", expr("get(array_intersect(map_keys(tail), map_keys(next_head)), 0)")
        )
        .withColumn(
            "advance",
            expr("if(next_head IS NULL, n_tokens, tail[unit] - next_head[unit])"),
        )
        .groupBy("row")
        .agg(
            expr("if(count(advance) = count(*), sum(advance), NULL)").alias("n_tokens")
        )
    )
