"""Block-based Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, 2010), with escapes for outliers.

The top four bits of each 64-bit word select how many values are packed into the other 60, starting at the least
significant bits. One large id would widen the slots of all its neighbours, so each block has a ``limit`` that few
ids reach. Those ids are escaped: they are replaced by the limit, and the excess is stored after the block's last id.

Words never cross block boundaries, so any subset of blocks can be decoded together from their offsets.
"""

from typing import NamedTuple

import numpy as np

from lendscope.llm.arrays import lengths_to_offsets, concat_ranges

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = 60
_ID_BITS = 32
_IDS_PER_ESCAPE = 16


class BlockDirectory(NamedTuple):
    """Per-block metadata: word offset, word count, id count and the value that marks an escape."""

    word_offset: np.ndarray
    n_words: np.ndarray
    n_ids: np.ndarray
    limit: np.ndarray


def pack(ids: np.ndarray, n_ids: np.ndarray) -> tuple[np.ndarray, BlockDirectory]:
    """Encode ``ids`` into packed words and a block directory. The block sizes ``n_ids`` must be positive."""
    offsets = lengths_to_offsets(n_ids)
    limit = _escape_limits(ids, n_ids)
    limit_per_id = np.repeat(limit, n_ids)
    escape_idx = np.flatnonzero(ids >= limit_per_id)
    block_ends = offsets[np.searchsorted(offsets, escape_idx, side="right")]
    values = np.insert(
        np.minimum(ids, limit_per_id),
        block_ends,
        ids[escape_idx] - limit_per_id[escape_idx],
    )
    offsets += np.searchsorted(escape_idx, offsets)

    value_offsets, selectors = _choose_words(_bit_lengths(values), offsets)
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.unique(selectors):
        word_idx = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        words[word_idx] |= np.bitwise_or.reduce(
            values[value_offsets[word_idx] + slots].astype(np.uint64) << shifts
        )
    word_offsets = np.searchsorted(value_offsets, offsets)
    return words, BlockDirectory(
        word_offsets[:-1], np.diff(word_offsets), n_ids, limit.astype(np.int64)
    )


def unpack(words: np.ndarray, blocks: BlockDirectory) -> np.ndarray:
    """Decode ``blocks`` into one flat array of ids. Raises ``ValueError`` if the words do not match the directory."""
    words = words[concat_ranges(blocks.word_offset, blocks.n_words)]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    value_offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.empty(value_offsets[-1], np.uint32)
    for selector in np.unique(selectors):
        word_idx = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        values[value_offsets[word_idx] + slots] = (words[word_idx] >> shifts) & (
            (1 << int(SELECTOR_WIDTHS[selector])) - 1
        )

    offsets = value_offsets[lengths_to_offsets(blocks.n_words)]
    n_escapes = np.diff(offsets) - blocks.n_ids
    if (n_escapes < 0).any():
        raise ValueError("A block holds fewer ids than its directory says")
    excess_idx = concat_ranges(offsets[1:] - n_escapes, n_escapes)
    ids = np.delete(values, excess_idx)
    escape_idx = np.flatnonzero(
        ids == np.repeat(blocks.limit.astype(np.uint32), blocks.n_ids)
    )
    if len(escape_idx) != len(excess_idx):
        raise ValueError("The escapes of a block do not match its ids")
    ids[escape_idx] += values[excess_idx]
    return ids


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot indices and bit offsets for a selector as column vectors."""
    slots = np.arange(SELECTOR_COUNTS[selector])[:, None]
    return slots, (slots * SELECTOR_WIDTHS[selector]).astype(np.uint64)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    masks = values.copy()
    for shift in (1, 2, 4, 8, 16):
        masks |= masks >> shift
    return np.bitwise_count(masks)


def _escape_limits(ids: np.ndarray, n_ids: np.ndarray) -> np.ndarray:
    """Return each block's escape limit: the maximum value of the narrowest slot that fits all but a few ids."""
    n_bins = _ID_BITS + 1
    bin_idx = np.repeat(np.arange(len(n_ids)) * n_bins, n_ids) + _bit_lengths(ids)
    cumulative_counts = (
        np.bincount(bin_idx, minlength=len(n_ids) * n_bins)
        .reshape(-1, n_bins)
        .cumsum(axis=1)
    )
    widths = np.minimum(SELECTOR_WIDTHS[SELECTOR_WIDTHS > 0], _ID_BITS)
    is_wide_enough = (
        cumulative_counts[:, widths] >= (n_ids - n_ids // _IDS_PER_ESCAPE)[:, None]
    )
    return ((1 << widths[is_wide_enough.argmax(axis=1)]) - 1).astype(np.uint32)


def _choose_words(
    bit_lengths: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily assign each block's values to words, returning each word's first value index and selector."""
    # Insert a sentinel too wide for any slot after each block, so that words cannot cross block boundaries.
    max_bits = np.insert(bit_lengths, offsets[1:], _PAYLOAD_BITS + 1)
    is_value = max_bits <= _PAYLOAD_BITS
    window_size = 1
    best_selectors = np.full(len(max_bits), len(SELECTOR_COUNTS) - 1, np.uint8)
    for count, width in zip(
        SELECTOR_COUNTS[-2::-1].tolist(), SELECTOR_WIDTHS[-2::-1].tolist()
    ):
        max_bits = np.maximum(
            max_bits[: window_size - count], max_bits[count - window_size :]
        )
        window_size = count
        best_selectors[: len(max_bits)] -= max_bits <= width
    best_selectors = best_selectors[is_value]

    is_word_start = np.zeros(len(best_selectors), bool)
    cursors, ends = offsets[:-1], offsets[1:]
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[best_selectors[cursors]]
        unfinished = cursors < ends
        cursors = cursors[unfinished]
        ends = ends[unfinished]
    value_offsets = np.flatnonzero(is_word_start)
    return value_offsets, best_selectors[value_offsets]
