"""Byte-level BPE vocabulary for encoding pre-tokens to token ids and decoding ids to bytes."""

from __future__ import annotations

import base64
import heapq
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from metricworks.llm.batches import (
    binary_array,
    list_array,
    list_offsets,
    sizes_to_offsets,
    ranges,
    to_byte_buffer,
    iter_slice_bounds,
)

_NO_MERGE = np.iinfo(np.int32).max
# Longer pre-tokens are rare and are merged individually with a heap to avoid quadratic time.
_MAX_BATCHED_WIDTH = 64


class Vocabulary:
    """Tokens indexed by rank. A rank is both the token id and its merge priority, lowest first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        vocab_size = max(tokens_by_rank) + 1
        # Map each mergeable token pair, packed into one integer key, to the merged token's rank.
        merges = {
            ranks[token[:split]] * vocab_size + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # Flat arrays keep the per-task deserialisation cost low.
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(vocab_size)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ids = np.array([*merges.values(), _NO_MERGE], np.int32)

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each non-empty pre-token, encoding each distinct value once."""
        dict_encoded = pretokens.cast(pa.binary()).dictionary_encode()
        distinct = dict_encoded.dictionary
        content, offsets = to_byte_buffer(distinct)
        starts, counts = offsets[:-1], np.diff(offsets)
        # A pre-token never has more ids than bytes, so merge results can be written in place.
        ids = self._byte_ids[content]

        vocab_ids = pc.index_in(distinct, self._tokens).fill_null(-1).to_numpy()
        in_vocab = vocab_ids >= 0
        ids[starts[in_vocab]], counts[in_vocab] = vocab_ids[in_vocab], 1
        is_long = counts > _MAX_BATCHED_WIDTH
        self._merge_batched(ids, starts, counts, np.flatnonzero(~in_vocab & ~is_long))
        for index in np.flatnonzero(is_long):
            merged_ids = self._merge_long(distinct[index].as_py())
            counts[index] = len(merged_ids)
            ids[starts[index] : starts[index] + len(merged_ids)] = merged_ids
        return list_array(ids[ranges(starts, counts)], sizes_to_offsets(counts)).take(
            dict_encoded.indices
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of token ids to raw bytes. Null lists decode to empty bytes."""
        decoded_batches = []
        for start, stop in iter_slice_bounds(4 * np.diff(list_offsets(sequences))):
            batch = sequences[start:stop]
            tokens = self._tokens.take(batch.flatten())
            if tokens.null_count:
                raise ValueError("an id is not in the vocabulary")
            content, offsets = to_byte_buffer(tokens)
            decoded_batches.append(binary_array(content, offsets[list_offsets(batch)]))
        return pa.concat_arrays(decoded_batches)

    def _merge_batched(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        pretoken_indices: np.ndarray,
    ) -> None:
        """Apply vectorised BPE merges, updating ``ids`` and ``counts`` in place.

        After each merge, a pre-token is one id shorter and is batched with others of that length.
        """
        widths = counts[pretoken_indices]
        max_width = int(widths.max(initial=1))
        active = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_indices = pretoken_indices[widths == width]
            new_tokens = ids[starts[new_indices, None] + np.arange(width)]
            active = np.concatenate([active, new_indices])
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._merged_ids(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = merged_ids != _NO_MERGE
            finished = active[~can_merge]
            ids[starts[finished, None] + np.arange(width)] = tokens[~can_merge]
            counts[finished] = width

            keep_mask = (np.arange(width) != merge_pos[:, None]) & can_merge[:, None]
            active = active[can_merge]
            merge_pos = merge_pos[can_merge]
            merged_ids = merged_ids[can_merge]
            tokens = tokens[keep_mask].reshape(len(active), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(active), width - 2)
            tokens[np.arange(len(merge_pos)), merge_pos] = merged_ids
            for left in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((left >= 0) & (left < width - 2))
                left = left[rows]
                ranks[rows, left] = self._merged_ids(
                    tokens[rows, left], tokens[rows, left + 1]
                )
        ids[starts[active]], counts[active] = tokens[:, 0], 1

    def _merge_long(self, pretoken: bytes) -> list[int]:
        """Encode one pre-token using a min-heap of adjacent pairs, breaking ties leftmost first."""
        size = len(pretoken)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and next_start[start] < size:
                end = next_start[next_start[start]]
                if (rank := self._ranks.get(pretoken[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_start[start]
            if middle < size and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = (
                    end,
                    size,
                    start,
                )
                push_candidate(prev_start[start])
                push_candidate(start)

        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[pretoken[start : next_start[start]]])
            start = next_start[start]
        return ids

    def _merged_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merged id. Misses get index -1, the ``_NO_MERGE`` sentinel entry."""
        keys = left.astype(np.int64) * len(self._tokens) + right
        return self._pair_ids[self._pairs.get_indexer(keys.ravel())].reshape(keys.shape)

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {
            token: rank for rank, token in enumerate(self._tokens.to_pylist()) if token
        }
