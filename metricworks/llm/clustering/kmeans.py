"""Lloyd's algorithm over materialised pages, using integer arithmetic for deterministic results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    concat,
    floor,
    forall,
    isnotnull,
    lit,
    posexplode,
    sha2,
    transform,
)
from pyspark.sql.types import StructType

from metricworks.llm.clustering import pages
from metricworks.sources.constants import constant_table
from metricworks.sources.scratch import materialize

Centroids = Sequence[Sequence[int]]


@dataclass(frozen=True)
class Clustering:
    """K-means result with each cluster's centroid, size and inertia (sum of squared distances).

    ``assignments`` has one row per vector: ``vec_id``, ``cluster`` and squared ``distance``.
    """

    centroids: list[list[int]]
    sizes: list[int]
    inertias: list[int]
    assignments: DataFrame


def quantised(embeddings: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """Quantise ``embedding`` element-wise as floor(scale * x), returning ``vec_id`` and ``vector``.

    Embeddings are dropped if they are null, have a length other than ``dimensions``, or contain a
    null or non-finite component. Other columns are ignored.
    """
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_embeddings = embeddings.filter(
        (array_size("embedding") == dimensions) & is_finite
    )
    return valid_embeddings.select("vec_id", vector.alias("vector"))


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    *,
    seed: int = 0,
    block_width: int = 2,
) -> Clustering:
    """Run k-means on ``(vec_id, vector)`` rows, where vectors are equal-length integer arrays.

    Centroids are initialised to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in
    hash order. Each iteration assigns every vector to its nearest centroid and updates each
    centroid to the floor of its cluster's mean; empty clusters keep their centroid. A final pass
    reassigns the vectors. Only per-cluster sums are shuffled and collected. ``block_width`` only
    affects speed, which is best when a block has far fewer distinct subvectors than a page has
    vectors.

    Ties go to the lowest centroid index. Duplicate rows are all counted and returned. Null vectors
    are dropped, and null ids sort last during initialisation. With fewer vectors than ``clusters``,
    each vector becomes a centroid, so empty input produces none. Other columns are ignored.
    Distances that overflow 64 bits raise an error. Triggers Spark jobs eagerly.
    """
    if clusters < 1 or rounds < 0 or block_width < 1:
        raise ValueError(
            "need at least one cluster, a positive block width and no negative rounds"
        )
    centroids = _init_centroids(_select_non_null_vectors(vectors), clusters, seed)
    if not centroids.size:
        schema = StructType.fromDDL(pages.ASSIGNMENTS_DDL)
        return Clustering([], [], [], constant_table(vectors.sparkSession, [], schema))
    return refine_clusters(vectors, centroids, rounds, block_width=block_width)


def refine_clusters(
    vectors: DataFrame,
    initial_centroids: Centroids,
    rounds: int,
    *,
    block_width: int = 2,
) -> Clustering:
    """Warm-start k-means from the given centroids, such as those of a previous run.

    Cluster ids are preserved, so labels stay comparable as a corpus grows. Two consecutive runs are
    equivalent to one run with their combined ``rounds``. Rows are handled as in
    ``cluster_vectors``; empty input leaves the centroids unchanged.
    """
    centroids = _as_matrix(initial_centroids)
    encoded_pages = materialize(
        _encode_vector_pages(vectors, centroids, block_width), large_rows=True
    )
    sizes, inertias, sums = _compute_cluster_totals(encoded_pages, centroids)
    for _ in range(rounds):
        means = (sums // np.maximum(sizes, 1)[:, None]).astype(np.int64)
        new_centroids = np.where((sizes > 0)[:, None], means, centroids)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
        sizes, inertias, sums = _compute_cluster_totals(encoded_pages, centroids)

    assignments = _assign_to_centroids(encoded_pages, centroids)
    return Clustering(
        centroids.tolist(), sizes.tolist(), inertias.tolist(), assignments
    )


def assign_vectors(
    vectors: DataFrame, centroids: Centroids, *, block_width: int = 2
) -> DataFrame:
    """Assign vectors to fixed centroids, returning ``vec_id``, ``cluster`` and squared ``distance``.

    This is a single lazy pass with no materialisation or shuffle, so it supports streaming input.
    Ties, nulls, duplicate rows and other columns are handled as in ``cluster_vectors``.
    """
    matrix = _as_matrix(centroids)
    return _assign_to_centroids(
        _encode_vector_pages(vectors, matrix, block_width), matrix
    )


def _select_non_null_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(isnotnull("vector")).select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )


def _as_matrix(centroids: Centroids) -> np.ndarray:
    matrix = np.array(centroids)
    if matrix.ndim != 2 or not matrix.size or not np.can_cast(matrix.dtype, np.int64):
        raise ValueError("need at least one centroid, and whole numbers as components")
    return matrix.astype(np.int64)


def _encode_vector_pages(
    vectors: DataFrame, centroids: np.ndarray, block_width: int
) -> DataFrame:
    encode = partial(
        pages.encode_pages, dimensions=centroids.shape[1], width=block_width
    )
    return _select_non_null_vectors(vectors).mapInArrow(encode, pages.PAGES_DDL)


def _assign_to_centroids(encoded_pages: DataFrame, centroids: np.ndarray) -> DataFrame:
    return encoded_pages.mapInArrow(
        partial(pages.assign_pages, centroids=centroids), pages.ASSIGNMENTS_DDL
    )


def _init_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    candidates = vectors.select(id_hash.alias("draw"), "vector").orderBy(
        asc_nulls_last("draw"), "vector"
    )
    return np.array([row.vector for row in candidates.take(clusters)], np.int64)


def _compute_cluster_totals(
    encoded_pages: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each cluster's size, inertia and vector sum as arbitrary-precision integers."""
    page_totals = encoded_pages.mapInArrow(
        partial(pages.total_pages, centroids=centroids), pages.TOTALS_DDL
    )
    cluster_totals = (
        page_totals.select("cluster", posexplode("totals").alias("place", "total"))
        .groupBy("cluster", "place")
        .agg(F.sum(col("total").cast("decimal(28,0)")))
    )
    totals = np.zeros((len(centroids), 3 + centroids.shape[1]), object)
    for cluster, position, total in cluster_totals.collect():
        totals[cluster, position] = int(total)
    return totals[:, 0], totals[:, 1] * 2**32 + totals[:, 2], totals[:, 3:]
