"""Word tokenisation and term matching.

A term is a whole lower-case word such as ``idiot``, or a stem such as ``idiot*``, which matches
strictly longer words with that prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metricworks.llm.batches import (
    binary_array,
    sizes_to_offsets,
    segment_ids,
    to_byte_buffer,
    word_bounds,
)

STEM_LENGTHS = range(3, 13)

# ASCII letters and digits, and all bytes of non-ASCII characters.
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])


class Matches(NamedTuple):
    """Parallel arrays with one entry per (text, distinct word, matching term)."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


class Words:
    """A bag-of-words representation of a batch of texts."""

    def __init__(self, texts: pa.Array):
        content, offsets = to_byte_buffer(pc.utf8_lower(texts))
        in_word = _IS_WORD_BYTE[content]
        # In UTF-8, Latin-1 symbols start with C2, and typographic quotes and dashes with E2 80.
        symbols = np.flatnonzero(content == 0xC2)
        lead_idx = np.flatnonzero(content[:-1] == 0xE2)
        punct = lead_idx[content[lead_idx + 1] == 0x80]
        in_word[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = (
            False
        )

        starts, ends = word_bounds(in_word, offsets)
        words = binary_array(content[in_word], sizes_to_offsets(ends - starts))
        encoded = words.view(pa.string()).dictionary_encode()
        self.per_text = np.diff(np.searchsorted(starts, offsets))
        self._distinct = encoded.dictionary
        pairs = segment_ids(self.per_text) << 32 | encoded.indices.to_numpy()
        pairs, self._counts = np.unique(pairs, return_counts=True)
        self._texts = pairs >> 32
        self._words = pairs & 0xFFFFFFFF

    def matches(self, terms: Sequence[str]) -> Matches:
        """Find the occurrences of ``terms``, which must be distinct."""
        stem_lengths = {len(term) - 1 for term in terms if term.endswith("*")}
        query_terms = pa.array(terms, pa.string())
        matches = [
            self._matches(word_idx, pc.index_in(word_terms, query_terms).fill_null(-1))
            for word_idx, word_terms in self._terms(stem_lengths)
        ]
        return Matches(*map(np.concatenate, zip(*matches)))

    def all_matches(self) -> Iterator[tuple[pa.Array, Matches]]:
        """Yield all observed terms and their matches, for whole words and each stem length."""
        for word_idx, word_terms in self._terms(STEM_LENGTHS):
            encoded = word_terms.dictionary_encode()
            yield encoded.dictionary, self._matches(word_idx, encoded.indices)

    def _matches(self, word_idx: np.ndarray, terms: pa.Array) -> Matches:
        """Map occurrences of the given words to their term indices, skipping an index of -1."""
        word_to_term = np.full(len(self._distinct), -1, np.int32)
        word_to_term[word_idx] = terms
        term_idx = word_to_term[self._words]
        hits = np.flatnonzero(term_idx >= 0)
        return Matches(self._texts[hits], term_idx[hits], self._counts[hits])

    def _terms(
        self, stem_lengths: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield vocabulary indices and their terms, for whole words and each stem length."""
        yield np.arange(len(self._distinct)), self._distinct
        word_lengths = pc.utf8_length(self._distinct).to_numpy()
        for length in stem_lengths:
            word_idx = np.flatnonzero(word_lengths > length)
            yield word_idx, pc.utf8_replace_slice(
                self._distinct.take(word_idx), length, 2**31, "*"
            )
