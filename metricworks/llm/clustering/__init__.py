"""Exact k-means over dictionary-encoded integer vectors.

Quantised embeddings have low cardinality across any two or three dimensions. Each page of vectors
therefore stores a dictionary of distinct subvectors per block of dimensions, plus one code per
vector and block. Each iteration computes the distances from every distinct subvector to the
centroids once, then sums each vector's partial distances by looking up its codes. Results are exact
and vectors are never shuffled.
"""

from metricworks.llm.clustering.kmeans import (
    Clustering,
    assign_vectors,
    cluster_vectors,
    quantised,
    refine_clusters,
)

__all__ = [
    "Clustering",
    "assign_vectors",
    "cluster_vectors",
    "quantised",
    "refine_clusters",
]
