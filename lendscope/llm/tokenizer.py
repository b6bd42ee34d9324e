"""A common encoder interface for ``tokenizers`` and ``sentencepiece`` vocabulary files."""

import json
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendscope.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from lendscope.llm.words import hash_spans, is_white_space, split_words

# Each distinct word is looked up once per slice of text, so larger slices lower the cost per word.
ENCODER_SLICE_BYTES = 2**21
_MAX_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 1024

# Normalizers that act within a word, and pre-tokenizers that drop whitespace and split after a run of letters.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class EncodedBatch(NamedTuple):
    """Flattened token ids for a batch of texts, where text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    ids: np.ndarray
    offsets: np.ndarray


class EncodingWithOffsets(NamedTuple):
    """Token ids for one text, with the token and character offsets of each independently encoded unit."""

    ids: list[int]
    unit_tokens: list[int]
    unit_characters: list[int]


class JsonEncoder:
    """Encoder for a ``tokenizers`` JSON file. Does not add special tokens, truncate or pad."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        self.longest_special = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = (
            _WordCache(self._tokenizer) if _supports_wordwise_encoding(config) else None
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Return the token ids that the library produces for each full text."""
        if self._memory:
            return self._memory.encode(texts)
        return _flatten_ids(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )

    def locate(self, text: str) -> EncodingWithOffsets:
        """Encode with offsets, treating each pre-tokenizer split as a unit."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        unit_tokens = run_starts(np.array(encoding.word_ids)).tolist()
        offsets = encoding.offsets
        return EncodingWithOffsets(
            encoding.ids,
            unit_tokens,
            [offsets[token_idx][0] for token_idx in unit_tokens],
        )


class SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` model. Does not add BOS or EOS tokens."""

    longest_special = 0

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        self._splits_at_spaces = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Return the token ids that the library produces for each full text."""
        return _flatten_ids(
            [self._processor.encode(text) for text in texts.to_pylist()]
        )

    def locate(self, text: str) -> EncodingWithOffsets:
        """Encode with offsets. Each run of spaces starts a unit, provided no vocabulary piece spans multiple words."""
        encoding = self._processor.encode(text, out_type="offset_mapping")
        units = [
            (token_idx, begin)
            for token_idx, (begin, end) in enumerate(encoding["offsets"])
            if self._splits_at_spaces
            and 0 < begin < end
            and text[begin] == " "
            and not text[begin - 1].isspace()
        ]
        return EncodingWithOffsets(
            encoding["ids"],
            [token_idx for token_idx, _ in units],
            [begin for _, begin in units],
        )


Encoder = JsonEncoder | SentencePieceEncoder


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a local ``.json`` or ``.model`` file and return a getter for the current Python worker's encoder."""
    encoder_classes = {".json": JsonEncoder, ".model": SentencePieceEncoder}
    if (suffix := Path(path).suffix) not in encoder_classes:
        raise ValueError(
            f"{path} is neither a tokenizers .json nor a sentencepiece .model file"
        )
    encoder_cls = encoder_classes[suffix]
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_encoder() -> Encoder:
        # Workers keep broadcast values across tasks, so the encoder and its word cache are reused too.
        state = broadcast.value
        if "encoder" not in state:
            state["encoder"] = encoder_cls(state["content"])
        return state["encoder"]

    return get_encoder


class _WordCache:
    """Cache of token ids per distinct word, cleared when it exceeds its size limit."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()
        # Each word is tokenized only once, so the model's own cache would just add overhead.
        if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
            resize_cache(0)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        words, offsets = _split_words_and_trailing_punctuation(texts)
        dict_encoded = words.dictionary_encode()
        entries = self._entries(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        starts = self._offsets[entries]
        ends = self._offsets[entries + 1]
        lengths = (ends - starts)[codes]
        return EncodedBatch(
            self._ids[concat_ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, adding any misses. Hash lookups are verified by value."""
        data, offsets = to_bytes_and_offsets(words)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        positions = np.searchsorted(self._sorted_hashes, hashes[order])
        entries = np.empty(len(words), np.int32)
        entries[order] = self._sorted_entries[positions]

        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )[order]
        miss_idx = order[is_miss]
        entries[miss_idx] = len(self._words) + np.arange(len(miss_idx))
        self._sorted_hashes = np.insert(
            self._sorted_hashes, positions[is_miss], hashes[miss_idx]
        )
        self._sorted_entries = np.insert(
            self._sorted_entries, positions[is_miss], entries[miss_idx]
        )
        self._learn(words.take(miss_idx))
        return entries

    def _learn(self, words: pa.Array) -> None:
        ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).cast(pa.string()).to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            ids.append(np.array(encoding.ids, np.uint32))
            offsets.append(offsets[-1][-1] + lengths.cumsum())
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

    def _forget(self) -> None:
        """Reset the cache to a sentinel (an empty word with the maximum hash) that keeps every lookup in bounds."""
        self._words, self._ids, self._offsets = (
            pa.array([b""]),
            np.zeros(0, np.uint32),
            np.zeros(2, np.int64),
        )
        self._sorted_hashes, self._sorted_entries = np.array(
            [2**64 - 1], np.uint64
        ), np.zeros(1, np.int32)


def _split_words_and_trailing_punctuation(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray]:
    """Return the words and per-text offsets. A trailing period or comma after a-z becomes a separate word."""
    words = split_words(texts)
    last_byte, prev_byte = (
        words.data[words.starts + words.lengths - from_end] for from_end in (1, 2)
    )
    needs_split = (
        ((last_byte == ord(".")) | (last_byte == ord(",")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    split_idx = np.flatnonzero(needs_split)
    lengths = np.insert(words.lengths - needs_split, split_idx + 1, 1)
    word_array = binary_array(
        words.data[~is_white_space(words.data)], lengths_to_offsets(lengths)
    )
    return word_array, words.offsets + np.searchsorted(split_idx, words.offsets)


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether the config guarantees that encoding word by word gives the same ids as encoding the full text."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first_step in _WHITESPACE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _flatten_ids(id_lists: list[list[int]]) -> EncodedBatch:
    lengths = np.array([len(ids) for ids in id_lists], np.int64)
    return EncodedBatch(
        np.fromiter(chain.from_iterable(id_lists), np.uint32),
        lengths_to_offsets(lengths),
    )
