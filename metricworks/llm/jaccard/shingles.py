"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metricworks.llm.batches import (
    splitmix64_mix,
    sizes_to_offsets,
    ranges,
    to_byte_buffer,
    word_bounds,
)

# Words longer than this many bytes are rare and are hashed individually.
_MAX_BATCHED_WIDTH = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    Texts are split on ASCII whitespace and A-Z is lowercased. A shingle is ``width`` consecutive
    words, or all words of a shorter text. A text without words has no shingles.
    """
    content, offsets = to_byte_buffer(pc.ascii_lower(texts))
    starts, ends = word_bounds((content != 0x20) & (content - 0x09 > 4), offsets)
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)

    # Zero-pad after each text's words so that a short text still yields one shingle.
    padded_starts = word_offsets[:-1] + np.arange(len(texts)) * (width - 1)
    word_hashes = np.zeros(len(starts) + (len(texts) + 1) * (width - 1), np.uint64)
    word_hashes[ranges(padded_starts, word_counts)] = _hash_words(
        content, starts, ends - starts
    )
    rolling_hashes = word_hashes[: len(word_hashes) - width + 1].copy()
    for shift in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    hashes = splitmix64_mix(rolling_hashes[ranges(padded_starts, shingle_counts)]).view(
        np.int64
    )
    bounds = sizes_to_offsets(shingle_counts)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return hashes[is_first[:-1]], sizes_to_offsets(is_first[:-1])[bounds]


def _hash_words(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all words with vectorized operations, eight bytes at a time."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))

    def read_block(indices: np.ndarray | slice, offset: int) -> np.ndarray:
        return (
            uint64_view[starts[indices] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[indices] - offset, 8)]
        )

    hashes = splitmix64_mix(
        lengths.astype(np.uint64) * _HASH_MULTIPLIER ^ read_block(slice(None), 0)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_BATCHED_WIDTH, 8):
        hashes[pending] = splitmix64_mix(hashes[pending] ^ read_block(pending, offset))
        pending = pending[lengths[pending] > offset + 8]
    for index in pending:
        word_bytes = content[starts[index] : starts[index] + lengths[index]]
        hashes[index] = int.from_bytes(
            hashlib.blake2b(word_bytes, digest_size=8).digest()
        )
    return hashes
