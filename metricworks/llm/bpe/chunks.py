"""Executor-side text chunking, pre-tokenisation and BPE encoding."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex

from metricworks.llm.batches import list_array, sizes_to_offsets, iter_text_slices
from metricworks.llm.bpe.vocabulary import Vocabulary

# The GPT-2 pre-tokenisation pattern, which the public rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Boundaries this close to the end of a chunk may be caused by truncation, e.g. 're becoming 'r.
_BOUNDARY_MARGIN_CHARS = 4


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokeniser with configurable chunking. ``pattern`` must not use lookbehind."""

    vocabulary: Vocabulary
    pattern: str = SPLIT_PATTERN
    chunk_chars: int = 65_536
    overlap_chars: int = 512

    def __post_init__(self) -> None:
        if not _BOUNDARY_MARGIN_CHARS < self.overlap_chars <= self.chunk_chars:
            raise ValueError(
                f"the overlap must be over {_BOUNDARY_MARGIN_CHARS} and at most one chunk"
            )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split ``(text_key, text)`` rows into one row per chunk, indexed by ``number``."""
        schema = pa.schema(
            {"text_key": pa.binary(), "number": pa.int32(), "text": pa.string()}
        )
        stride = self.chunk_chars
        overlap = self.overlap_chars
        for batch, texts in iter_text_slices(batches):
            chunks = [
                {
                    "text_key": key,
                    "number": index,
                    "text": text[start : start + stride + overlap],
                }
                for key, text in zip(batch["text_key"].to_pylist(), texts.to_pylist())
                for index, start in enumerate(range(0, len(text) - overlap, stride))
            ]
            yield pa.RecordBatch.from_pylist(chunks, schema)

    def boundaries(self, chunks: pa.Array) -> tuple[list, ...]:
        """Return each chunk's pre-token lengths, head and tail overlap boundaries, and stride.

        The stride is the offset at which the next chunk starts, and is larger for merged chunks.
        """
        max_safe_offset = self.overlap_chars - _BOUNDARY_MARGIN_CHARS
        lengths = [
            np.fromiter(map(len, pretokens), np.int32)
            for pretokens in self._pretokenise(chunks)
        ]
        bounds = [sizes_to_offsets(sizes).astype(np.int32) for sizes in lengths]
        strides = [int(offsets[-1]) - self.overlap_chars for offsets in bounds]
        tails = [
            offsets[offsets >= stride] - stride
            for offsets, stride in zip(bounds, strides)
        ]
        return (
            lengths,
            *(
                [offsets[offsets <= max_safe_offset] for offsets in side]
                for side in (bounds, tails)
            ),
            strides,
        )

    def encode_between_seams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode each chunk's pre-tokens from ``start`` to ``stop`` (or to the end, if null)."""
        for batch, _ in iter_text_slices(batches):
            pretoken_lists = []
            for chunk in batch.to_pylist():
                text, bounds = chunk["text"], sizes_to_offsets(chunk["lengths"])
                stop = len(text) if chunk["stop"] is None else chunk["stop"]
                bounds_in_range = bounds[
                    (bounds >= chunk["start"]) & (bounds <= stop)
                ].tolist()
                pretoken_lists.append(
                    [text[start:end] for start, end in pairwise(bounds_in_range)]
                )
            yield batch.select(["text_key", "number"]).append_column(
                "ids", self._encode(pretoken_lists)
            )

    def encode_single_chunks(self, texts: pa.Array) -> list[pa.Array]:
        """Encode single-chunk texts, which need no boundary alignment."""
        return [self._encode(self._pretokenise(texts))]

    def _pretokenise(self, texts: pa.Array) -> list[list[str]]:
        return list(map(regex.compile(self.pattern).findall, texts.to_pylist()))

    def _encode(self, pretoken_lists: list[list[str]]) -> pa.Array:
        """Encode each list of pre-tokens as a flat list of token ids."""
        encoded = self.vocabulary.encode(
            pa.array(list(chain.from_iterable(pretoken_lists)), pa.string())
        )
        bounds = encoded.offsets.to_numpy()[
            sizes_to_offsets([len(pretokens) for pretokens in pretoken_lists])
        ]
        return list_array(encoded.values, bounds)
