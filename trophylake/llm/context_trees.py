"""Prediction by partial matching (Cleary and Witten 1984; escape method C, Moffat 1990) with static counts.

A context tree path (a context plus the next byte) is encoded as an integer: a leading 1 followed
by its bytes. Dropping the last byte gives the path of the context itself.
"""

import numpy as np
import pyarrow as pa

from trophylake.llm.words import to_utf8_buffer

MAX_ORDER = 6


def extract_context_paths(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the path of each byte with its ``order`` preceding bytes, and each text's offsets into the paths.

    Contexts at the start of a text are left-padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = to_utf8_buffer(texts)
    leading_bit = 1 << 8 * (order + 1)
    paths = (
        np.ndarray(len(data), ">i8", np.pad(data, (7, 1)), strides=(1,))
        & (leading_bit - 1)
        | leading_bit
    )
    for prefix_len in range(1, order + 1):
        paths[
            offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
        ] |= leading_bit - (1 << 8 * prefix_len)
    return paths, offsets


def truncate_contexts(paths: np.ndarray, order: int) -> np.ndarray:
    """Truncate each path's context to its last ``order`` bytes."""
    leading_bit = 1 << 8 * (order + 1)
    return paths & (leading_bit - 1) | leading_bit


class ContextTree:
    """Path counts for one language, for all orders up to ``order``. Each path's truncations must also be present."""

    def __init__(self, paths: np.ndarray, counts: np.ndarray, order: int):
        sort_idx = np.argsort(paths)
        self._order = order
        self._paths = paths[sort_idx]
        self._counts = counts[sort_idx]
        self._contexts, starts, self._distinct = np.unique(
            self._paths >> 8, return_index=True, return_counts=True
        )
        self._totals = np.add.reduceat(self._counts, starts)

        # PPM exclusion: after an escape, bytes seen in that context are excluded from the next lower order's counts.
        lower_order_counts = np.zeros_like(self._counts)
        for length in range(1, order + 1):
            idx = np.flatnonzero(self._paths >> 8 * (length + 1) == 1)
            lower_order_counts[idx] = self._counts[
                np.searchsorted(
                    self._paths, truncate_contexts(self._paths[idx], length - 1)
                )
            ]
        self._ruled_out = np.add.reduceat(lower_order_counts, starts)

    def has_context(self, paths: np.ndarray) -> np.ndarray:
        """Check whether each path's context is present in the tree."""
        return _search_sorted(self._contexts, paths >> 8)[1]

    def code_lengths(self, paths: np.ndarray) -> np.ndarray:
        """Return the ideal arithmetic code length in bits for the last byte of each path, including escapes."""
        bits = np.zeros(len(paths))
        pending = np.arange(len(paths))
        excluded_counts = 0
        for order in range(self._order, -1, -1):
            truncated = truncate_contexts(paths[pending], order)
            context_idx, has_context = _search_sorted(self._contexts, truncated >> 8)
            path_idx, has_path = _search_sorted(self._paths, truncated)
            escape_counts = self._distinct[context_idx]
            denominator = np.where(
                has_context,
                self._totals[context_idx] - excluded_counts + escape_counts,
                escape_counts,
            )
            bits[pending] += np.log2(
                denominator / np.where(has_path, self._counts[path_idx], escape_counts)
            )
            pending = pending[~has_path]
            excluded_counts = (self._ruled_out[context_idx] * has_context)[~has_path]
        bits[pending] += np.log2(256 - self._distinct[0])
        return bits


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_values, queries), len(sorted_values) - 1)
    return idx, sorted_values[idx] == queries
