"""Apply recompression (Jeż, 2016) to a word sequence and select an anchor symbol for each sliding window.

Each round first replaces every run of equal symbols with one symbol. It then partitions the alphabet into left and
right symbols, and merges each left symbol with a right symbol that directly follows it. A new symbol's id is a hash
of its parts and determines its side of the partition, so all tasks use one global alphabet without exchanging a
dictionary.

Identical passages therefore produce identical symbols, except near their boundaries. To identify the unaffected
symbols, each one tracks its context: the range of words that determined how it was formed. A symbol whose context
lies within a window is interior to it, and appears in every occurrence of that window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lendscope.llm.arrays import hash_combine, run_starts

# Sentinel for the few windows with no sufficiently long interior symbol, such as those inside one long run.
NO_ANCHOR = np.uint64(2**64 - 1)

# Longer sequences are parsed in overlapping chunks, which does not affect the anchors.
_WINDOWS_PER_PIECE = 2**17


class Symbols(NamedTuple):
    """A symbol sequence as parallel arrays: id (``name``), length in words, and half-open context range."""

    name: np.ndarray
    length: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray


def compute_window_anchors(
    words: np.ndarray, window: int, anchor_words: int
) -> np.ndarray:
    """Return an anchor for each sliding window of ``window`` word hashes.

    An anchor identifies an interior symbol spanning at least ``anchor_words`` words. It depends only on the window's
    words, so identical windows get identical anchors. Narrow contexts are preferred because they fit the most
    windows, so adjacent windows usually share an anchor.
    """
    starts = range(0, len(words) - window + 1, _WINDOWS_PER_PIECE)
    chunk_size = _WINDOWS_PER_PIECE + window - 1
    chunk_anchors = [
        _select_anchors(words[start : start + chunk_size], window, anchor_words)
        for start in starts
    ]
    return np.concatenate([words[:0], *chunk_anchors])


def iter_compression_levels(words: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield the symbol sequence after each compression step, for as long as any context fits in a window."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, np.ones_like(positions), positions, positions + 1)
    for bit in range(64):
        if (
            len(symbols.name) < 3
            or (symbols.context_end - symbols.context_start).min() >= window
        ):
            return
        yield (symbols := _compress_runs(symbols, len(words)))
        yield (symbols := _compress_pairs(symbols, len(words), bit))


def _compress_runs(symbols: Symbols, n_words: int) -> Symbols:
    """Collapse each run of equal symbols into one symbol.

    The context of a run, even of length one, includes both neighbours because they determine its boundaries.
    """
    run_offsets = run_starts(symbols.name)
    run_lengths = np.diff(run_offsets, append=len(symbols.name))
    ids = symbols.name[run_offsets]
    repeated = np.flatnonzero(run_lengths > 1)
    ids[repeated] = hash_combine(ids[repeated], run_lengths[repeated])
    start, end = _widen_contexts(symbols, n_words)
    return Symbols(
        ids,
        symbols.length[run_offsets] * run_lengths.astype(np.int32),
        start[run_offsets],
        end[run_offsets + run_lengths - 1],
    )


def _compress_pairs(symbols: Symbols, n_words: int, bit: int) -> Symbols:
    """Merge each adjacent left-right pair into one symbol.

    Whether a symbol is merged depends on the next symbol if it is a left symbol, and on the previous one otherwise.
    """
    is_left = (symbols.name & np.uint64(1 << bit)) != 0
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    ids = symbols.name.copy()
    length = symbols.length.copy()
    ids[pair_starts] = hash_combine(ids[pair_starts], ids[pair_starts + 1])
    length[pair_starts] += length[pair_starts + 1]

    start, end = _widen_contexts(symbols, n_words)
    start = np.where(is_left, symbols.context_start, start)
    end = np.where(is_left, end, symbols.context_end)
    retained = np.flatnonzero(np.append(True, is_left[1:] | ~is_left[:-1]))
    return Symbols(ids[retained], length[retained], start[retained], end[retained])


def _widen_contexts(symbols: Symbols, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Extend each context by one symbol on each side. The first and last go out of bounds, so they fit no window."""
    return np.insert(symbols.context_start[:-1], 0, -1), np.append(
        symbols.context_end[1:], np.int32(n_words + 1)
    )


def _select_anchors(words: np.ndarray, window: int, anchor_words: int) -> np.ndarray:
    n_windows = len(words) - window + 1
    first_windows = [np.zeros(0, np.int32)]
    last_windows = [np.zeros(0, np.int32)]
    ranks = [words[:0]]
    for ids, length, start, end in iter_compression_levels(words, window):
        eligible = np.flatnonzero(
            (length >= anchor_words)
            & (end - start <= window)
            & (start >= 0)
            & (end <= len(words))
        )
        ids = ids[eligible]
        start = start[eligible]
        end = end[eligible]
        first_windows.append(np.maximum(end - window, 0))
        last_windows.append(np.minimum(start, n_windows - 1))
        ranks.append(((end - start) * 63 // window).astype(np.uint64) << 58 | ids >> 6)
    return _min_over_covering_ranges(
        n_windows, *map(np.concatenate, (first_windows, last_windows, ranks))
    )


def _min_over_covering_ranges(
    size: int, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the minimum value among the inclusive ranges that cover each position.

    Uses a reverse sparse table: each range is recorded as two power-of-two spans, which are then repeatedly halved
    down to single positions.
    """
    minima = np.full(size, NO_ANCHOR)
    levels = np.log2(ends - starts + 1).astype(np.int8)
    for level in range(levels.max(initial=0), -1, -1):
        span = 2**level
        range_idx = np.flatnonzero(levels == level)
        minima[span:] = np.minimum(minima[span:], minima[:-span])
        np.minimum.at(minima, starts[range_idx], values[range_idx])
        np.minimum.at(minima, ends[range_idx] - span + 1, values[range_idx])
    return minima
