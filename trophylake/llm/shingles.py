"""Vectorized extraction of word shingles as 60-bit keys."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trophylake.llm.words import (
    Runs,
    lengths_to_offsets,
    hash_windows,
    hash_words,
    mix64,
    owners,
    positions_within_segments,
    split_words,
)

KEY_BITS = 60

_HASH_BITS = 54
_MAX_ENCODED_LENGTH = (1 << KEY_BITS - _HASH_BITS) - 1


def extract_shingles(texts: pa.Array, width: int) -> Runs:
    """Return a key for each ``width``-word shingle after ASCII lowercasing; a shorter non-empty text is one shingle.

    A key stores the shingle's inverted byte length in its high bits and a hash in its low bits, so
    that long shingles, which are the rare ones in any corpus, sort first.
    """
    words = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx = owners(shingle_counts)
    starts = words.bounds[text_idx] + positions_within_segments(shingle_counts)

    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded_hashes = np.insert(
        hash_words(words.values), np.repeat(words.bounds[1:], width - 1), 0
    )
    hashes = (
        mix64(
            hash_windows(padded_hashes, list(range(width)))[
                starts + text_idx * (width - 1)
            ]
        )
        >> 64 - _HASH_BITS
    )

    byte_offsets = lengths_to_offsets(pc.binary_length(words.values).to_numpy())
    lengths = (
        byte_offsets[np.minimum(starts + width, words.bounds[text_idx + 1])]
        - byte_offsets[starts]
    )
    return Runs(
        np.maximum(_MAX_ENCODED_LENGTH - lengths, 0) << _HASH_BITS
        | hashes.view(np.int64),
        lengths_to_offsets(shingle_counts),
    )
