"""Encode texts with two tokenizers and compute the alignment links and groups."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from metricworks.llm.alignment.merge_path import Alignment, align
from metricworks.llm.batches import (
    binary_array,
    byte_lengths,
    list_array,
    to_byte_buffer,
    with_computed_columns,
)
from metricworks.llm.pretrained import PretrainedTokenizer, Tokens

ID_COLUMNS = ("a_ids", "b_ids")

# Delimiters in serialised groups: between ids, between A and B, between groups, and at end of text.
_SEPARATORS = (",", "|", ";", "")
_ALIGNMENT_DDL = """
    a_tokens array<int>, b_tokens array<int>, links array<struct<a: int, b: int>>,
    groups array<struct<a_stop: int, b_stop: int>>
"""


class TokenizerPair:
    """Tokenizers A and B. If only one adds a prefix space, it is prepended to the other's input."""

    def __init__(self, a: PretrainedTokenizer, b: PretrainedTokenizer):
        self._sides = a, b
        self._adds_space = [
            tok.decode(tok.encode(["a"]))[0].as_py() == b" a" for tok in (a, b)
        ]
        self.aligner = Aligner(byte_lengths(a.spellings), byte_lengths(b.spellings))

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the packed token ids from both tokenizers.

        A text gets no ids if it is empty or fails to round-trip through either tokenizer.
        """
        prefixed = pc.binary_join_element_wise(" " * any(self._adds_space), texts, "")
        encoded, skip_mask = [], byte_lengths(texts) == 0
        for tokenizer, adds_space in zip(self._sides, self._adds_space):
            encoded.append(
                tokenizer.encode((texts if adds_space else prefixed).to_pylist())
            )
            mismatched = pc.not_equal(
                tokenizer.decode(encoded[-1]), prefixed.cast(pa.binary())
            )
            skip_mask |= mismatched.to_numpy(zero_copy_only=False)
        return [
            tokens.emptied(skip_mask).pack(self.aligner.id_type) for tokens in encoded
        ]


@dataclass(frozen=True)
class AlignedTexts:
    """Tokens and alignment for a batch of texts, with positions relative to the whole batch."""

    a: Tokens
    b: Tokens
    path: Alignment

    @cached_property
    def link_offsets(self) -> np.ndarray:
        """Start offset of each text's links, followed by the final end offset."""
        return np.searchsorted(self.path.link_a, self.a.offsets)

    @cached_property
    def group_offsets(self) -> np.ndarray:
        """Start offset of each text's groups, followed by the final end offset."""
        return np.searchsorted(self.path.a_stops, self.a.offsets, "right")

    def pairs(self) -> np.ndarray:
        """Pack each link into an int64: the A id in the upper 32 bits and the B id in the lower."""
        a_ids = self.a.ids.take(self.path.link_a).astype(np.int64)
        return a_ids << 32 | self.b.ids.take(self.path.link_b)


@dataclass(frozen=True)
class Aligner:
    """Aligns token sequences using only the byte length of each token in the two vocabularies."""

    a_widths: np.ndarray
    b_widths: np.ndarray

    @property
    def id_type(self) -> str:
        """NumPy dtype of the packed ids."""
        return "<u2" if self._id_count <= 2**16 else "<u4"

    def align(self, a_ids: pa.Array, b_ids: pa.Array) -> AlignedTexts:
        """Align a batch of texts in a single merge.

        Links never span texts, because both sides have a token boundary at the end of each text.
        """
        a = Tokens.unpack(a_ids, self.id_type)
        b = Tokens.unpack(b_ids, self.id_type)
        end_offsets = (
            self.a_widths.take(a.ids).cumsum(),
            self.b_widths.take(b.ids).cumsum(),
        )
        return AlignedTexts(a, b, align(*end_offsets))

    def written_groups(self, texts: AlignedTexts) -> pa.Array:
        """Serialise each text's groups as delimited decimal ids, e.g. ``a1,a2|b1;a3|b2,b3``."""
        a_stops = texts.path.a_stops
        b_stops = texts.path.b_stops
        a_sizes = np.diff(a_stops, prepend=0)
        b_sizes = np.diff(b_stops, prepend=0)
        bounds = texts.a.offsets + texts.b.offsets
        group_ends = a_stops + b_stops
        codes = np.empty(bounds[-1], np.int32)
        codes[np.arange(len(texts.a.ids)) + np.repeat(b_stops - b_sizes, a_sizes)] = (
            texts.a.ids
        )
        codes[np.arange(len(texts.b.ids)) + np.repeat(a_stops, b_sizes)] = texts.b.ids
        codes *= len(_SEPARATORS)
        codes[group_ends - b_sizes - 1] += _SEPARATORS.index("|")
        codes[group_ends - 1] += _SEPARATORS.index(";")
        codes[np.unique(bounds[bounds > 0]) - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        buffer, offsets = to_byte_buffer(self._words.take(codes))
        return binary_array(buffer, offsets[bounds]).view(pa.string())

    @property
    def _id_count(self) -> int:
        return max(len(self.a_widths), len(self.b_widths))

    @cached_property
    def _words(self) -> pa.Array:
        ids = pa.array(np.arange(self._id_count).repeat(len(_SEPARATORS))).cast(
            pa.string()
        )
        separators = pa.array(_SEPARATORS).take(np.arange(len(ids)) % len(_SEPARATORS))
        return pc.binary_join_element_wise(ids, separators, "")


def encode_both(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add ``a_ids`` and ``b_ids``, the packed ids of each row's full ``text``, without a shuffle.

    Both columns are empty if the text is null, empty, or does not round-trip byte for byte through
    both tokenizers. All rows are preserved, including duplicates, and empty input produces empty
    output. Existing columns with these names are overwritten. Encoding is the expensive step, so
    materialise the result if it is read more than once.
    """
    return with_computed_columns(
        docs, tokenizers.encode, ["text"], "a_ids binary, b_ids binary"
    )


def with_alignment(encoded: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add ``a_tokens``, ``b_tokens``, ``links`` and ``groups`` to the output of ``encode_both``.

    A link holds the zero-based positions of its two tokens. A group holds its exclusive end
    position on each side. All four arrays are empty for a text with no tokens.
    """
    aligner = tokenizers.aligner

    def align_batch(a_ids: pa.Array, b_ids: pa.Array) -> list[pa.Array]:
        texts = aligner.align(a_ids, b_ids)

        def split_by_text(offsets: np.ndarray, **positions: np.ndarray) -> pa.Array:
            local_positions = [
                (
                    batch_positions - np.repeat(side.offsets[:-1], np.diff(offsets))
                ).astype(np.int32)
                for batch_positions, side in zip(positions.values(), (texts.a, texts.b))
            ]
            return list_array(
                pa.StructArray.from_arrays(local_positions, list(positions)), offsets
            )

        path = texts.path
        return [
            *(
                list_array(side.ids.astype(np.int32), side.offsets)
                for side in (texts.a, texts.b)
            ),
            split_by_text(texts.link_offsets, a=path.link_a, b=path.link_b),
            split_by_text(
                texts.group_offsets, a_stop=path.a_stops, b_stop=path.b_stops
            ),
        ]

    return with_computed_columns(encoded, align_batch, ID_COLUMNS, _ALIGNMENT_DDL)
