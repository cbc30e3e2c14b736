"""Tokenise documents and split those that exceed the sequence capacity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from metricworks.llm.batches import sizes_to_offsets, segment_ids, iter_text_slices
from metricworks.llm.pretrained import PretrainedTokenizer, Tokens

_PIECES_DDL = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def cut_pieces(
    docs: DataFrame, tokenizer: PretrainedTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and return one row per ``piece``, with no shuffle.

    A document of at most ``capacity`` tokens is a single piece. Longer documents are split into
    full-length pieces, except for the first, which holds the remainder. ``start`` is the piece's
    token offset within the document, and ``ids`` holds its ``length`` token ids as little-endian
    unsigned 32-bit integers.

    Null or empty text yields only ``end_id``, and texts are never truncated. Duplicate rows and
    rows with a null id each produce their own pieces, and empty input returns no rows. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    if capacity < 1:
        raise ValueError(f"a sequence holds at least one token, not {capacity}")
    split_fn = partial(
        _tokenize_and_split, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        split_fn, _PIECES_DDL
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    tokenizer: PretrainedTokenizer,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        ids, offsets = tokenizer.encode(texts.to_pylist())
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = segment_ids(piece_counts)
        piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
        stop = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(stop - capacity, 0)
        piece_tokens = Tokens(
            np.insert(ids, offsets[1:], end_id), sizes_to_offsets(stop - start)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": piece_tokens.pack("<u4"),
            }
        )
