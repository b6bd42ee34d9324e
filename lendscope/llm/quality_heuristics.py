"""Heuristic labelling functions that vote on text quality. They overlap, and each one is noisy."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendscope.llm.arrays import hash_combine, offsets_to_segment_ids, segment_sums
from lendscope.llm.features import count_features
from lendscope.llm.words import TokenizedWords, split_words

GOOD, ABSTAIN, BAD = 1, 0, -1

# Word shape bit flags: character classes, trailing punctuation, length, and whether the word repeats the previous one.
LOWER = 1
UPPER = 2
FOREIGN = 4
DIGIT = 8
PUNCTUATION = 16
SYMBOL = 32
SENTENCE_END = 64
HEAPED_MARKS = 128
SHORT = 256
ECHO = 512

# Abstain on texts with fewer words than this, since their ratios are unreliable.
_MIN_WORDS = 8


class LabellingFunction(NamedTuple):
    """A rule that votes ``GOOD`` for a metric within ``good``, ``BAD`` outside ``tolerated``, and otherwise abstains."""

    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]


LABELLING_FUNCTIONS = (
    LabellingFunction("plain_words", good=(0.85, 1), tolerated=(0.6, 1)),
    LabellingFunction("symbol_words", good=(0, 0.03), tolerated=(0, 0.2)),
    LabellingFunction("letterless_words", good=(0, 0.05), tolerated=(0, 0.3)),
    LabellingFunction("shouted_words", good=(0, 0.1), tolerated=(0, 0.4)),
    LabellingFunction("heaped_marks", good=(0, 0.05), tolerated=(0, 0.3)),
    LabellingFunction("sentence_ends", good=(0.02, 0.25), tolerated=(0.002, 0.5)),
    LabellingFunction("function_words", good=(0.15, 0.6), tolerated=(0.05, 0.9)),
    LabellingFunction("echoed_words", good=(0, 0.05), tolerated=(0, 0.25)),
    LabellingFunction("distinct_pairs", good=(0.8, 1), tolerated=(0.5, 1)),
    LabellingFunction("vocabulary_growth", good=(0.85, 1), tolerated=(0.72, 1)),
)


def compute_votes(texts: pa.Array) -> np.ndarray:
    """Return one row of votes per text, with columns in the order of :data:`LABELLING_FUNCTIONS`."""
    words = split_words(texts)
    metrics = _compute_metrics(words)
    votes = np.full((len(texts), len(LABELLING_FUNCTIONS)), ABSTAIN, np.int8)
    for vote_column, (metric_name, good, tolerated) in zip(
        votes.T, LABELLING_FUNCTIONS
    ):
        value = metrics[metric_name]
        vote_column[(value >= good[0]) & (value <= good[1])] = GOOD
        vote_column[(value < tolerated[0]) | (value > tolerated[1])] = BAD
    votes[words.counts() < _MIN_WORDS] = ABSTAIN
    return votes


def word_shapes(words: TokenizedWords, hashes: np.ndarray) -> np.ndarray:
    """Return a bitmask of word shape flags for each word."""
    char_classes = np.full(256, SYMBOL, np.uint8)
    for byte_values, char_class in (
        (range(ord("a"), ord("z") + 1), LOWER),
        (range(ord("A"), ord("Z") + 1), UPPER),
        (range(0x80, 0x100), FOREIGN),
        (b"0123456789", DIGIT),
        (b".,;:!?'\"()-", PUNCTUATION),
        (b" \t\n\v\f\r", 0),
    ):
        char_classes[list(byte_values)] = char_class
    char_classes = char_classes.take(words.data)
    last_byte_idx = words.starts + words.lengths - 1
    is_punct_or_symbol = char_classes >= PUNCTUATION

    shapes = np.bitwise_or.reduceat(char_classes, words.starts).astype(np.uint16)
    shapes[np.isin(words.data[last_byte_idx], list(b".!?"))] |= SENTENCE_END
    shapes[
        is_punct_or_symbol[last_byte_idx] & is_punct_or_symbol[last_byte_idx - 1]
    ] |= HEAPED_MARKS
    shapes[words.lengths <= 3] |= SHORT
    shapes[hashes == previous_word_values(hashes, words)] |= ECHO
    return shapes


def previous_word_values(values: np.ndarray, words: TokenizedWords) -> np.ndarray:
    """Lag ``values`` by one word within each text, using 0 for the first word."""
    shifted = np.roll(values, 1)
    shifted[words.offsets[:-1][words.counts() > 0]] = 0
    return shifted


def _compute_metrics(words: TokenizedWords) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.offsets)
    n_words = np.maximum(words.counts(), 2)
    shapes = word_shapes(words, hashes)

    def has_any(flags: int) -> np.ndarray:
        return shapes & flags != 0

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, words.offsets) / n_words

    def count_distinct(values: np.ndarray) -> np.ndarray:
        return np.diff(count_features([(text_ids, values)], len(n_words), 31).offsets)

    has_letters = has_any(LOWER | UPPER | FOREIGN)
    is_all_caps = has_any(UPPER) & ~has_any(LOWER) & (words.lengths > 1)
    is_plain = has_letters & ~is_all_caps & ~has_any(DIGIT | SYMBOL | HEAPED_MARKS)
    return {
        "plain_words": word_fraction(is_plain),
        "symbol_words": word_fraction(has_any(SYMBOL)),
        "letterless_words": word_fraction(~has_letters),
        "shouted_words": word_fraction(is_all_caps),
        "heaped_marks": word_fraction(has_any(HEAPED_MARKS)),
        "sentence_ends": word_fraction(has_any(SENTENCE_END)),
        "function_words": word_fraction(is_plain & has_any(SHORT)),
        "echoed_words": word_fraction(has_any(ECHO)),
        "distinct_pairs": count_distinct(
            hash_combine(previous_word_values(hashes, words), hashes)
        )
        / n_words,
        # Herdan's C (log type-token ratio), which is largely independent of text length.
        "vocabulary_growth": np.log(np.maximum(count_distinct(hashes), 1))
        / np.log(n_words),
    }
