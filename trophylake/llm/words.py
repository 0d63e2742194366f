"""Vectorized tokenization and hashing that avoids a Python object per word. Texts must be non-null Arrow strings."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"


class TokenizedTexts(NamedTuple):
    """Flattened words for a batch of texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


class Runs(NamedTuple):
    """A ragged integer array with one segment per text. Segment ``i`` is ``keys[bounds[i]:bounds[i + 1]]``."""

    keys: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def as_sets(self) -> "Runs":
        """Return a copy with each segment's keys deduplicated and sorted in ascending order."""
        keys = self.keys.copy()
        for start, end in pairwise(self.bounds.tolist()):
            keys[start:end].sort()
        is_first = np.ones(len(keys) + 1, bool)
        is_first[1:-1] = keys[1:] != keys[:-1]
        is_first[self.bounds] = True
        unique_indices = np.flatnonzero(is_first)
        return Runs(
            keys[unique_indices[:-1]], np.searchsorted(unique_indices, self.bounds)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return TokenizedTexts(
        word_lists.flatten(),
        lengths_to_offsets(pc.list_value_length(word_lists).fill_null(0).to_numpy()),
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase tokens of Unicode letters, marks and digits."""
    data, offsets = to_utf8_buffer(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
        )
    )
    normalized = data.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE)
    return split_words(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(normalized)
        )
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each one."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full word in 8-byte blocks. Hashes are stable across processes."""
    data, offsets = to_utf8_buffer(words)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = np.diff(offsets)
    hashes = mix64(
        (uint64_view[offsets[:-1]] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )

    long_word_indices = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, tail_block_counts)
    block_offsets = 8 * (positions_within_segments(tail_block_counts) + 1)
    tail_blocks = (
        uint64_view[offsets[word_indices] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
    )
    hashes[long_word_indices] = mix64(
        hashes[long_word_indices]
        + sum_segments(
            mix64(tail_blocks ^ mix64(block_offsets.view(np.uint64))),
            lengths_to_offsets(tail_block_counts),
        )
    )
    return hashes


def hash_windows(hashes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Combine the word hashes at the given offsets from each position, zero-padding past the end."""
    padded = np.pad(hashes, (0, max(offsets)))
    multipliers = mix64(np.array(offsets, np.uint64) + _HASH_MULTIPLIER) | np.uint64(1)
    window_hashes = np.zeros(len(hashes), np.uint64)
    for offset, multiplier in zip(offsets, multipliers):
        window_hashes += padded[offset : offset + len(hashes)] * multiplier
    return window_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals
