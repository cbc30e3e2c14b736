"""Test k-means on dictionary-encoded vectors against a reference Lloyd's algorithm."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricworks.llm.clustering import (
    assign_vectors,
    cluster_vectors,
    pages,
    quantised,
    refine_clusters,
)
from metricworks.llm.queries import embedding_clusters
from tests.comparison import assert_same_rows
from tests.frames import make_df, get_physical_plan
from tests.llm.corpus import with_conflicting_columns

DDL = "vec_id bigint, vector array<bigint>"


def nearest(vector, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_kmeans(rows, clusters, rounds):
    def sampling_key(row):
        digest = hashlib.sha256(f"0:{row[0]}".encode()).hexdigest()
        return row[0] is None, digest, row[1]

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:clusters]]
    for _ in range(rounds):
        labels = [nearest(vector, centroids)[0] for _, vector in rows]
        for cluster in set(labels):
            members = [
                vector for (_, vector), label in zip(rows, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, [(vec_id, *nearest(vector, centroids)) for vec_id, vector in rows]


@settings(max_examples=50, deadline=None, database=None)
@given(
    st.integers(1, 7),
    st.integers(1, 8),
    st.sampled_from([2, 9, 10**8]),
    st.integers(1, 200),
)
def test_page_round_trips_and_finds_nearest_centroids(
    dimensions, width, bound, clusters
):
    rng = np.random.default_rng(bound)
    vectors, centroids = (
        rng.integers(-bound, bound, (n, dimensions)) for n in (40, clusters)
    )
    page = pages.Page.encode(vectors, width)
    assert np.array_equal(page.decode(), vectors)
    assert all(
        len(np.unique(entries, axis=0)) == len(entries) for entries in page.dictionaries
    )
    expected = [nearest(vector, centroids.tolist()) for vector in vectors.tolist()]
    assert list(zip(*page.nearest(centroids))) == expected


def test_partition_with_more_vectors_than_codes_is_split_into_pages():
    vectors = np.arange(140_000).reshape(-1, 2)
    batches = pa.table(
        {"vec_id": np.arange(70_000), "vector": list(vectors)}
    ).to_batches(9000)
    encoded = list(pages.encode_pages(iter(batches), dimensions=2, width=2))
    result = pa.Table.from_batches(
        pages.assign_pages(iter(encoded), np.zeros((1, 2), np.int64))
    )
    assert len(encoded) == 2
    assert result["vec_id"].to_pylist() == list(range(70_000))
    assert np.array_equal(result["distance"], (vectors**2).sum(axis=1))


@pytest.mark.parametrize("clusters, rounds, width", [(6, 3, 2), (3, 0, 1), (500, 1, 9)])
def test_handles_ties_duplicates_and_null_ids(spark, clusters, rounds, width):
    vectors = np.random.default_rng(3).integers(-3, 3, (200, 5)).tolist()
    rows = [
        *enumerate(vectors),
        *[(7, vectors[7])] * 100,
        (None, [9] * 5),
        (8, [-(10**8)] * 5),
    ]
    df = with_conflicting_columns(
        make_df(spark, DDL, [*rows, (-1, None)]), "cluster", "distance", "draw"
    )
    result = cluster_vectors(df.repartition(3), clusters, rounds, block_width=width)

    centroids, expected = reference_kmeans(rows, clusters, rounds)
    assert result.centroids == centroids
    assert_same_rows(result.assignments.collect(), expected)
    distances = [
        [d for _, cluster, d in expected if cluster == n] for n in range(len(centroids))
    ]
    assert (result.sizes, result.inertias) == (
        list(map(len, distances)),
        list(map(sum, distances)),
    )
    assert "Exchange" not in get_physical_plan(result.assignments)


def test_only_complete_finite_embeddings_are_quantised(spark):
    invalid = [
        None,
        [],
        [0.5],
        [1.0] * 3,
        [None, 0.0],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    rows = enumerate([[-0.01, 0.26], *invalid])
    embeddings = make_df(spark, "vec_id bigint, embedding array<float>", rows)
    assert quantised(
        with_conflicting_columns(embeddings, "vector"), 2, 4
    ).collect() == [(0, [-1, 1])]
    assert embedding_clusters(spark, {"embeddings": embeddings}).collect() == []


def test_distance_overflow_raises():
    page = pages.Page.encode(np.array([[0, 0], [2**32, 0]]), 2)
    with pytest.raises(OverflowError, match="scale them down"):
        page.nearest(np.zeros((1, 2), np.int64))


def test_warm_start_matches_uninterrupted_run(spark):
    rows = list(enumerate(np.random.default_rng(4).integers(-9, 9, (300, 5)).tolist()))
    initial = cluster_vectors(make_df(spark, DDL, rows), clusters=6, rounds=1)
    result = refine_clusters(make_df(spark, DDL, rows), initial.centroids, rounds=2)
    centroids, assignments = reference_kmeans(rows, 6, 3)
    assert result.centroids == centroids != initial.centroids
    assert_same_rows(result.assignments.collect(), assignments)

    empty_result = refine_clusters(make_df(spark, DDL, []), centroids, rounds=2)
    assert (empty_result.centroids, empty_result.sizes) == (centroids, [0] * 6)


def test_assign_vectors_avoids_shuffle_and_supports_streaming(spark, tmp_path):
    centroids = [[2, 0, 0], [0, 0, 0], [0, 0, 0]]
    rows = [(1, [1, 0, 0]), (1, [1, 0, 0]), (None, [-3, 4, 1]), (2, None)]
    expected = [
        (vec_id, *nearest(vector, centroids)) for vec_id, vector in rows if vector
    ]
    make_df(spark, DDL, rows).write.parquet(input_path := str(tmp_path / "arrived"))
    labelled = assign_vectors(spark.read.parquet(input_path), centroids)
    assert "Exchange" not in get_physical_plan(labelled)
    assert_same_rows(labelled.collect(), expected)

    stream = assign_vectors(spark.readStream.schema(DDL).parquet(input_path), centroids)
    writer = stream.writeStream.option("checkpointLocation", str(tmp_path / "progress"))
    writer.trigger(availableNow=True).start(
        str(tmp_path / "labelled")
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(str(tmp_path / "labelled")).collect(), expected)


@pytest.mark.parametrize("centroids", [[], [[]], [1, 2], [[0.5, 1]]])
def test_rejects_invalid_centroids(spark, centroids):
    with pytest.raises(ValueError, match="centroid"):
        assign_vectors(make_df(spark, DDL, []), centroids)
