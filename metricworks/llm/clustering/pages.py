"""Executor-side encoding, assignment and aggregation for pages of dictionary-encoded vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from metricworks.llm.batches import list_array, sizes_to_offsets

PAGES_DDL = "vec_ids array<bigint>, dictionaries array<array<bigint>>, codes binary"
TOTALS_DDL = "cluster int, totals array<bigint>"
ASSIGNMENTS_DDL = "vec_id bigint, cluster int, distance bigint"

_CODE_DTYPE = np.dtype("<u2")
_COMPONENTS_PER_PAGE = 1 << 20
_CENTROID_BATCH_SIZE = 128


@dataclass(frozen=True)
class Page:
    """A batch of vectors, stored as a subvector dictionary and codes per block of dimensions."""

    dictionaries: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def encode(cls, vectors: np.ndarray, width: int) -> Page:
        """Encode up to 65,536 vectors in blocks of ``width`` dimensions (the last may be narrower)."""
        dictionaries, codes = [], []
        for start in range(0, vectors.shape[1], width):
            block = vectors[:, start : start + width]
            block_codes = 0
            for component in block.T:
                block_codes, _ = pd.factorize(
                    block_codes * len(vectors) + pd.factorize(component)[0]
                )
            dictionary = np.empty((block_codes.max() + 1, block.shape[1]), np.int64)
            dictionary[block_codes] = block
            dictionaries.append(dictionary)
            codes.append(block_codes)
        return cls(dictionaries, np.array(codes, _CODE_DTYPE))

    def decode(self) -> np.ndarray:
        """Reconstruct the original vectors losslessly."""
        return np.hstack(
            [
                dictionary[block_codes]
                for dictionary, block_codes in zip(self.dictionaries, self.codes)
            ]
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid and squared distance. Ties go to the lowest index."""
        self._require_exact(centroids)
        labels = np.zeros(self.codes.shape[1], np.int32)
        min_distances = np.full(len(labels), np.iinfo(np.int64).max)
        for start in range(0, len(centroids), _CENTROID_BATCH_SIZE):
            distances = self._distances(centroids[start : start + _CENTROID_BATCH_SIZE])
            batch_labels = distances.argmin(axis=1)
            batch_min = distances[np.arange(len(labels)), batch_labels]
            is_nearer = batch_min < min_distances
            labels[is_nearer], min_distances[is_nearer] = (
                start + batch_labels[is_nearer],
                batch_min[is_nearer],
            )
        return labels, min_distances

    def _distances(self, centroids: np.ndarray) -> np.ndarray:
        distances, start = np.zeros((self.codes.shape[1], len(centroids)), np.int64), 0
        for dictionary, block_codes in zip(self.dictionaries, self.codes):
            block_distances = sum(
                np.subtract.outer(component, centroids[:, dimension]) ** 2
                for dimension, component in enumerate(dictionary.T, start)
            )
            distances += block_distances.take(block_codes, axis=0)
            start += dictionary.shape[1]
        return distances

    def _require_exact(self, centroids: np.ndarray) -> None:
        mins = (
            np.concatenate([dictionary.min(axis=0) for dictionary in self.dictionaries])
            * 1.0
        )
        maxs = (
            np.concatenate([dictionary.max(axis=0) for dictionary in self.dictionaries])
            * 1.0
        )
        distance_bound = (
            (np.maximum(maxs - centroids, centroids - mins) ** 2).sum(axis=1).max()
        )
        if (
            max(distance_bound, np.abs([mins, maxs]).max() * self.codes.shape[1])
            >= 2.0**63
        ):
            raise OverflowError(
                "the vectors are too long for 64-bit distances; scale them down"
            )


def encode_pages(
    batches: Iterator[pa.RecordBatch], dimensions: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode a partition's ``(vec_id, vector)`` rows, yielding one row per page."""
    rows_per_page = min(
        max(_COMPONENTS_PER_PAGE // dimensions, 1), np.iinfo(_CODE_DTYPE).max + 1
    )
    for table in _rebatch(batches, rows_per_page):
        vectors = table["vector"].combine_chunks()
        components = vectors.flatten()
        if (
            components.null_count
            or (vectors.value_lengths().to_numpy() != dimensions).any()
        ):
            raise ValueError(
                f"every vector must have {dimensions} components, none of them null"
            )
        page = Page.encode(components.to_numpy().reshape(-1, dimensions), width)
        entries = np.concatenate(
            [dictionary.ravel() for dictionary in page.dictionaries]
        )
        blocks = list_array(
            entries,
            sizes_to_offsets([dictionary.size for dictionary in page.dictionaries]),
        )
        yield pa.record_batch(
            {
                "vec_ids": list_array(
                    table["vec_id"].combine_chunks(), [0, len(table)]
                ),
                "dictionaries": list_array(blocks, [0, len(blocks)]),
                "codes": [page.codes.tobytes()],
            }
        )


def total_pages(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per page and cluster.

    ``totals`` holds the vector count, the sums of the high and low 32 bits of the squared
    distances, and the element-wise vector sum.
    """
    for _, page in _deserialize_pages(batches):
        labels, distances = page.nearest(centroids)
        terms = np.column_stack(
            [np.ones_like(distances), *divmod(distances, 2**32), page.decode()]
        )
        order = np.argsort(labels)
        cluster_ids, group_starts = np.unique(labels[order], return_index=True)
        sums = np.add.reduceat(terms[order], group_starts)
        totals = list_array(
            sums.ravel(), np.arange(len(cluster_ids) + 1) * terms.shape[1]
        )
        yield pa.record_batch({"cluster": cluster_ids, "totals": totals})


def assign_pages(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row per vector with its nearest centroid and squared distance."""
    for vec_ids, page in _deserialize_pages(batches):
        labels, distances = page.nearest(centroids)
        yield pa.record_batch(
            {"vec_id": vec_ids, "cluster": labels, "distance": distances}
        )


def _deserialize_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Page]]:
    for batch in batches:
        for vec_ids, blocks, code_bytes in zip(
            batch["vec_ids"], batch["dictionaries"], batch["codes"]
        ):
            codes = np.frombuffer(code_bytes.as_buffer(), _CODE_DTYPE).reshape(
                len(blocks), len(vec_ids)
            )
            dictionaries = [
                block.values.to_numpy().reshape(int(block_codes.max()) + 1, -1)
                for block, block_codes in zip(blocks, codes)
            ]
            yield vec_ids.values, Page(dictionaries, codes)


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``size`` rows. The last table may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) >= size:
            yield table.slice(0, size)
            table = table.slice(size)
        pending = table.to_batches()
    if sum(map(len, pending)):
        yield pa.Table.from_batches(pending)
