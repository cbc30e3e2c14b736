"""Document fingerprints that ignore paragraph order and can be updated incrementally.

Each paragraph (a non-empty line) is hashed to a vector of 32-bit lanes, and a fingerprint is the
sum of these vectors modulo 2 ** 32, as in the lattice hash of Bellare and Micciancio. Inserting a
paragraph adds its vector and deleting one subtracts it, so an edit never rereads the rest. No text
within Spark's size limit can repeat a paragraph often enough to overflow a lane back to zero.

The first lanes are uniformly distributed and make accidental collisions negligible. The others are
+1 or -1, so the cosine similarity of their sums estimates the paragraph overlap of two texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from metricworks.functions.columns import ColumnOrName
from metricworks.llm.batches import fill_null_texts, with_computed_columns

UNIFORM_LANES, SIGN_LANES = 64, 256
LANES = UNIFORM_LANES + SIGN_LANES

_LANE_DTYPE = np.dtype("<u4")
_UNIFORM_BYTES = UNIFORM_LANES * _LANE_DTYPE.itemsize
_HASH_BYTES = _UNIFORM_BYTES + SIGN_LANES // 8
_PARAGRAPH_BATCH_SIZE = 4096


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add the binary ``fingerprint`` of each row's full ``text``, without a shuffle.

    Texts with the same multiset of paragraphs have the same fingerprint, which is all zeros if the
    text is null or has no paragraphs. Texts are never truncated, duplicate rows are preserved,
    empty input returns no rows, and an existing ``fingerprint`` column is replaced.
    """
    return with_computed_columns(
        docs, _fingerprint_batch, ["text"], "fingerprint binary"
    )


def update_fingerprint(
    fingerprint: ColumnOrName, inserted: ColumnOrName, deleted: ColumnOrName
) -> Column:
    """Add the paragraphs of ``inserted`` to a fingerprint and subtract those of ``deleted``.

    A null fingerprint or text is treated as empty.
    """

    @arrow_udf("binary")
    def update(
        fingerprints: pa.Array, insertions: pa.Array, deletions: pa.Array
    ) -> pa.Array:
        lanes = (
            _deserialize_fingerprints(fingerprints)
            + _sum_paragraph_vectors(_split_paragraphs(insertions))
            - _sum_paragraph_vectors(_split_paragraphs(deletions))
        )
        return pa.array(_serialize_fingerprints(lanes), pa.binary())

    return update(fingerprint, inserted, deleted)


def fingerprint_similarity(left_col: ColumnOrName, right_col: ColumnOrName) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts from their fingerprints.

    The result ranges from 0 to 1, is 1 for equal fingerprints, and has a standard error of at most
    1/16. A null fingerprint is treated as that of the empty text, which scores 0 against any other.
    """

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            _estimate_cosine_similarity(
                _deserialize_fingerprints(left), _deserialize_fingerprints(right)
            )
        )

    return compare(left_col, right_col)


def compare_revisions(docs: DataFrame, revision_col: str, other_col: str) -> DataFrame:
    """Fingerprint ``text`` and compare it with a revision and with another text.

    ``revision_col`` and ``other_col`` name text columns. Adds ``fingerprint``;
    ``revised_fingerprint``, computed by hashing only the changed paragraphs; and the similarity of
    ``text`` to each column, ``near_revision`` and ``near_other``. Null texts are treated as empty,
    and every row is returned.
    """
    ddl = "fingerprint binary, revised_fingerprint binary, near_revision double, near_other double"
    return with_computed_columns(
        docs, _compare_revisions_batch, ["text", revision_col, other_col], ddl
    )


def _fingerprint_batch(texts: pa.Array) -> list[list[bytes]]:
    return [_serialize_fingerprints(_sum_paragraph_vectors(_split_paragraphs(texts)))]


def _compare_revisions_batch(
    texts: pa.Array, revisions: pa.Array, others: pa.Array
) -> tuple[Sequence, ...]:
    old_counts, new_counts = (
        [Counter(lines) for lines in _split_paragraphs(column)]
        for column in (texts, revisions)
    )
    lanes = _sum_paragraph_vectors([counts.elements() for counts in old_counts])
    inserted = _sum_paragraph_vectors(
        [(after - before).elements() for before, after in zip(old_counts, new_counts)]
    )
    deleted = _sum_paragraph_vectors(
        [(before - after).elements() for before, after in zip(old_counts, new_counts)]
    )
    revised = lanes + inserted - deleted
    other_similarity = _estimate_cosine_similarity(
        lanes, _sum_paragraph_vectors(_split_paragraphs(others))
    )
    return (
        _serialize_fingerprints(lanes),
        _serialize_fingerprints(revised),
        _estimate_cosine_similarity(lanes, revised),
        other_similarity,
    )


def _split_paragraphs(texts: pa.Array) -> list[list[bytes]]:
    encoded = fill_null_texts(texts).cast(pa.binary()).to_pylist()
    return [[line for line in text.split(b"\n") if line] for text in encoded]


def _sum_paragraph_vectors(texts: Sequence[Iterable[bytes]]) -> np.ndarray:
    """Sum each text's paragraph vectors into an array of shape (texts, lanes)."""
    sums = np.zeros((len(texts), LANES), _LANE_DTYPE)
    indexed_lines = [
        (text_index, line) for text_index, lines in enumerate(texts) for line in lines
    ]
    for start in range(0, len(indexed_lines), _PARAGRAPH_BATCH_SIZE):
        text_indices, lines = zip(*indexed_lines[start : start + _PARAGRAPH_BATCH_SIZE])
        unique_indices, offsets = np.unique(text_indices, return_index=True)
        sums[unique_indices] += np.add.reduceat(
            _vectors(lines), offsets, dtype=_LANE_DTYPE
        )
    return sums


def _vectors(paragraphs: Sequence[bytes]) -> np.ndarray:
    digests = b"".join(
        hashlib.shake_128(line).digest(_HASH_BYTES) for line in paragraphs
    )
    hash_bytes = np.frombuffer(digests, np.uint8).reshape(-1, _HASH_BYTES)
    sign_bits = np.unpackbits(hash_bytes[:, _UNIFORM_BYTES:], axis=1).astype(
        _LANE_DTYPE
    )
    return np.hstack(
        [hash_bytes[:, :_UNIFORM_BYTES].view(_LANE_DTYPE), 2 * sign_bits - 1]
    )


def _estimate_cosine_similarity(
    left_lanes: np.ndarray, right_lanes: np.ndarray
) -> np.ndarray:
    left, right = (
        lanes[:, UNIFORM_LANES:].astype(np.int32).astype(float)
        for lanes in (left_lanes, right_lanes)
    )
    norms = np.sqrt((left * left).sum(axis=1) * (right * right).sum(axis=1))
    cosine = (left * right).sum(axis=1) / np.maximum(norms, 1)
    return np.where((left_lanes == right_lanes).all(axis=1), 1.0, cosine.clip(0, 1))


def _serialize_fingerprints(lanes: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in lanes]


def _deserialize_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    empty_fingerprint = bytes(LANES * _LANE_DTYPE.itemsize)
    buffer = b"".join(value or empty_fingerprint for value in fingerprints.to_pylist())
    return np.frombuffer(buffer, _LANE_DTYPE).reshape(len(fingerprints), LANES)
