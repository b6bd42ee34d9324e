"""Vectorized tokenization and hashing of text batches, without creating a Python object per word."""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendscope.llm.arrays import hash_combine, to_bytes_and_offsets

# Hashing takes one NumPy pass per eight bytes, so longer words are cheaper to hash individually.
_LONG_WORD_BYTES = 64


class TokenizedWords(NamedTuple):
    """Byte spans delimited by ASCII whitespace. Text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1]``.

    ``data`` holds the concatenated texts, each followed by a space. Text ``i`` starts at byte ``text_offsets[i]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize non-null texts on ASCII whitespace."""
    data, offsets = to_bytes_and_offsets(texts)
    data = np.insert(data, offsets[1:], 0x20)
    text_offsets = offsets + np.arange(len(offsets))
    boundaries = np.flatnonzero(np.diff(is_white_space(data), prepend=True))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return TokenizedWords(
        data, text_offsets, starts, ends - starts, np.searchsorted(starts, text_offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span in ``data``."""
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

    hashes = hash_combine(
        lengths, uint64_windows[starts] & masks[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = hash_combine(
            hashes[pending],
            uint64_windows[starts[pending] + offset] & masks[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
    for index in pending:
        digest = hashlib.blake2b(
            data[starts[index] : starts[index] + lengths[index]], digest_size=8
        ).digest()
        hashes[index] = int.from_bytes(digest, "little")
    return hashes
