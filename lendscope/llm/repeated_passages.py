"""Cross-document passage deduplication using recompression anchors.

1. Recompress each text and assign every window an anchor: a high-level symbol shared by all copies of the window.
   Finding anchors that occur in multiple documents shuffles about one row per twenty words.
2. Only windows with a shared anchor are duplicate candidates. Verify them with a full-window fingerprint and find
   the first occurrence of each. Map-side partial aggregation keeps very common passages from causing skew.
3. Join the first occurrences back to the documents and remove the words of the remaining candidate windows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    expr,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from lendscope.llm.arrays import (
    binary_array,
    ngram_hashes,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
    segment_sums,
    struct_array,
)
from lendscope.llm.bloom import split_by_bloom_filter
from lendscope.llm.documents import (
    join_on_row_key,
    pack_with_row_key,
    map_text_batches,
    row_key,
    text,
    make_text_udf,
    unpack_input,
)
from lendscope.llm.recompression import compute_window_anchors
from lendscope.llm.words import TokenizedWords, split_words
from lendscope.operators.joins import join_lookup
from lendscope.sources.scratch import materialize

WINDOW_WORDS = 50
ANCHOR_WORDS = 5

_ANCHOR_SPAN_SCHEMA = (
    "anchor long, row struct<doc_id: long, content: long>, start int, length int"
)
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, length: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed`` and ``removed``, which lists each removed span's starting word index and length.
    Words are removed with their trailing whitespace; all other text is unchanged. Duplicates are detected on the
    input, so the first occurrence of a passage is kept, and repetition within a document does not trigger removal.
    ``anchor_words`` only affects performance. Null text becomes empty. Rows with a null id are excluded from
    matching, duplicate rows get identical results, and distinct texts with the same id are ordered by hash.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = docs.filter("doc_id IS NOT NULL").select(row_key(), text())
    candidates = _find_candidate_windows(texts, window, anchor_words)
    first_occurrences = _find_first_occurrences(
        join_on_row_key(texts, candidates), window
    )
    with_duplicates = (
        candidates.join(first_occurrences, "rank", "left")
        .filter("NOT suspect <=> original")
        .drop("rank")
    )

    joined = join_on_row_key(
        pack_with_row_key(docs),
        materialize(with_duplicates, "passage-decisions"),
        "left",
    )
    dedup_udf = make_text_udf(
        partial(_remove_duplicate_windows, window), _CLEANED_SCHEMA
    )
    joined = joined.withColumn("text", col("input.text")).withColumn(
        "cut", dedup_udf(text(), "suspect", "original")
    )
    return unpack_input(
        joined,
        **{
            name: col("cut")[name]
            for name in ("text", "n_words", "n_removed", "removed")
        }
    )


def _find_candidate_windows(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the spans of windows that share an anchor with another document, for each ``row`` that has any.

    ``rank`` increases with ``row``. This numeric key allows hash aggregation, whereas a struct would require a sort.
    """
    extract_anchors = partial(_extract_anchor_spans, window, anchor_words)
    anchors = materialize(
        map_text_batches(texts, extract_anchors, _ANCHOR_SPAN_SCHEMA), "anchors"
    )
    row_hash = xxhash64("row")
    shared = (
        anchors.groupBy("anchor")
        .agg((F.min(row_hash) != F.max(row_hash)).alias("shared"))
        .filter("shared")
    )
    shared = materialize(shared.select("anchor"), "shared-anchors")
    matched = join_lookup(
        split_by_bloom_filter(anchors, shared, "anchor").possible,
        shared,
        ["anchor"],
        spread_by=["row"],
    )
    spans = _merge_adjacent_spans(
        collect_list("start"), collect_list(expr("start + length"))
    )
    candidates = materialize(
        matched.groupBy("row").agg(spans.alias("suspect")), "suspect-windows"
    )
    return materialize(
        candidates.orderBy("row").withColumn("rank", monotonically_increasing_id()),
        "suspect-ranks",
    )


def _find_first_occurrences(candidate_texts: DataFrame, window: int) -> DataFrame:
    """Return the spans of candidate windows that are first occurrences, for each ``rank`` that has any."""
    windows = map_text_batches(
        candidate_texts,
        partial(_deduplicate_windows, window),
        "high long, low int, rank long, start int",
    )
    earliest = windows.groupBy("high", "low").agg(
        F.min("rank").alias("rank"), min_by("start", "rank").alias("start")
    )
    starts = collect_list("start")
    spans = _merge_adjacent_spans(starts, transform(starts, lambda start: start + 1))
    return earliest.groupBy("rank").agg(spans.alias("original"))


def _merge_adjacent_spans(starts: Column, ends: Column) -> Column:
    """Merge adjacent, non-overlapping spans into a sorted array of ``start`` and ``length`` structs."""
    return zip_with(
        sort_array(array_except(starts, ends)),
        sort_array(array_except(ends, starts)),
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )


def _extract_anchor_spans(
    window: int, anchor_words: int, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one row per span of consecutive windows in a text that share an anchor."""
    words = split_words(rows["text"])
    # An anchor depends only on its window, so parse all texts together and skip windows that cross a text boundary.
    positions = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts() - window + 1, 0)
    )
    anchors = compute_window_anchors(words.hashes(), window, anchor_words)[positions]
    text_idx = offsets_to_segment_ids(words.offsets)[positions]
    first_idx = run_starts(anchors, text_idx)
    return pa.record_batch(
        {
            "anchor": anchors[first_idx].view(np.int64),
            "row": rows["row"].take(text_idx[first_idx]),
            "start": (positions[first_idx] - words.offsets[text_idx[first_idx]]).astype(
                np.int32
            ),
            "length": np.diff(first_idx, append=len(positions)).astype(np.int32),
        }
    )


def _deduplicate_windows(window: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return the 96-bit fingerprint and first start position of each distinct candidate window in each text."""
    words = split_words(rows["text"])
    text_idx, positions = _window_positions(words, rows["suspect"])
    high, low, first_positions = _fingerprint_windows(
        words, text_idx, positions, window
    )
    first_idx = np.flatnonzero(first_positions == positions)
    return pa.record_batch(
        {
            "high": high[first_idx].view(np.int64),
            "low": low[first_idx].astype(np.int32),
            "rank": rows["rank"].take(text_idx[first_idx]),
            "start": (positions[first_idx] - words.offsets[text_idx[first_idx]]).astype(
                np.int32
            ),
        }
    )


def _window_positions(
    words: TokenizedWords, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each text's spans into windows, returning their text indices and start positions in ``words``."""
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    text_idx = offsets_to_segment_ids(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    return np.repeat(text_idx, lengths), concat_ranges(
        words.offsets[text_idx] + starts, lengths
    )


def _fingerprint_windows(
    words: TokenizedWords, text_idx: np.ndarray, positions: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return two independent hashes of each window and the position of its first occurrence in the same text."""
    hashes = words.hashes()
    high = ngram_hashes(hashes, window)[positions]
    low = ngram_hashes(~hashes, window)[positions]
    order = np.argsort(high, kind="stable")
    bounds = np.append(run_starts(high[order], low[order], text_idx[order]), len(order))
    first_positions = np.empty_like(positions)
    first_positions[order] = np.repeat(positions[order[bounds[:-1]]], np.diff(bounds))
    return high, low, first_positions


def _remove_duplicate_windows(
    window: int, texts: pa.Array, suspect: pa.Array, original: pa.Array
) -> pa.Array:
    """Remove the words of each ``suspect`` window that does not match an ``original`` window in the same text."""
    words = split_words(texts)
    text_idx, positions = _window_positions(words, suspect)
    _, _, first_positions = _fingerprint_windows(words, text_idx, positions, window)
    duplicate_starts = positions[
        ~np.isin(first_positions, _window_positions(words, original)[1])
    ]

    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + window] -= 1
    removed = np.flatnonzero(np.cumsum(coverage_deltas))

    text_idx = offsets_to_segment_ids(words.offsets)[removed]
    first_idx = run_starts(removed - np.arange(len(removed)), text_idx)
    starts = removed[first_idx]
    lengths = np.diff(first_idx, append=len(removed))
    text_idx = text_idx[first_idx]
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return struct_array(
        text=_remove_spans(words, text_idx, starts, lengths),
        n_words=words.counts(),
        n_removed=segment_sums(lengths, span_offsets),
        removed=list_array(
            struct_array(start=starts - words.offsets[text_idx], length=lengths),
            span_offsets,
        ),
    )


def _remove_spans(
    words: TokenizedWords, text_idx: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    text_ends = words.text_offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[starts + lengths],
            text_ends[text_idx],
        )
        - byte_starts
    )
    remaining_lengths = (
        np.diff(words.text_offsets)
        - 1
        - np.bincount(text_idx, byte_lengths, len(text_ends)).astype(np.int64)
    )
    data = np.delete(
        words.data, np.append(concat_ranges(byte_starts, byte_lengths), text_ends)
    )
    return binary_array(data, lengths_to_offsets(remaining_lengths)).cast(pa.string())
