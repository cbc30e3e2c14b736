"""Prefix filtering for shingle sets, ordered by ascending corpus frequency.

Two linked sets always share a prefix shingle. Private shingles, which occur in only one document,
sort first and cannot match, so most documents have no prefix left to join on. A cheap first pass
prunes those documents, and only the rest have their shingles fully counted and sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from metricworks.llm.batches import list_array, segment_ids, iter_text_slices
from metricworks.llm.jaccard.shingles import shingle_sets
from metricworks.llm.jaccard.similarity import Similarity
from metricworks.operators.joins import join_lookup
from metricworks.session import shuffle_partitions
from metricworks.sources.scratch import materialize

_SHINGLES_PER_BUCKET = 1_000_000
# Partitioning a slice of texts into more buckets than this leaves only a few shingles in each.
_MOST_BUCKETS_AT_ONCE = 4096
# The first pass samples this multiple of the prefix length from each set.
_PREFIX_SCREEN_FACTOR = 2.5


def count_private_shingles(
    docs: DataFrame, similarity: Similarity, shingles: int
) -> DataFrame:
    """Return partial ``private`` counts that sum to a lower bound on shingles unique to ``doc_id``.

    ``shingles``, the total shingle count over all rows, determines the number of buckets. The same
    hash range is sampled from every row, and hashes are shuffled as 32-bit keys within a bucket.
    Both optimizations can only lower the bound, which sends more documents to the full count, so no
    link is lost.
    """
    share = min(1.0, _PREFIX_SCREEN_FACTOR * max(1 - similarity.threshold, 0.05))
    buckets = max(
        4 * shuffle_partitions(docs.sparkSession),
        int(share * shingles) // _SHINGLES_PER_BUCKET,
    )
    # With many buckets, shuffle in two stages: first by bundle of buckets, then by bucket.
    bundle = math.isqrt(buckets) if buckets > _MOST_BUCKETS_AT_ONCE else 1
    partition = partial(
        _partition_shingles,
        width=similarity.width,
        share=share,
        buckets=buckets,
        bundle=bundle,
    )
    partitioned = docs.mapInArrow(partition, _bundle_ddl(bundle))
    if bundle > 1:
        salted = partitioned.withColumn(
            "lane", pmod(xxhash64("owners", "again"), lit(bundle))
        )
        partitioned = salted.groupBy("bucket", "lane").applyInArrow(
            _split_bundle_into_buckets, _bundle_ddl(1)
        )
    return partitioned.groupBy("bucket").applyInArrow(
        _count_private, "doc_id bigint, private bigint"
    )


def shared_prefixes(
    sets: DataFrame, set_count: int, similarity: Similarity
) -> DataFrame:
    """Return each set's ``prefix`` without its private shingles, which cannot match.

    Sets with no remaining prefix are omitted. ``shared`` counts the set's shingles from the start
    of that prefix on. ``family`` is their minimum hash, which similar sets are likely to share.
    """
    postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    frequencies = materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    ordered = (
        join_lookup(
            postings,
            frequencies,
            ["shingle"],
            spread_by="set_id",
            most_per_key=set_count,
        )
        .groupBy("set_id", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "ordered"
            )
        )
        .withColumn("shared", size("ordered").cast("bigint"))
    )
    length = similarity.prefix_length(col("size")) - (col("size") - col("shared"))
    prefix = F.slice("ordered", 1, length.cast("int")).alias("prefix")
    family = array_min("ordered").alias("family")
    return ordered.filter(length > 0).select("set_id", "size", "shared", prefix, family)


def _bundle_ddl(bundle: int) -> str:
    """Return the bundle row schema. Multi-bucket bundles store the bucket in a key's top 32 bits."""
    keys_type = "array<int>" if bundle == 1 else "array<bigint>"
    return f"bucket int, once {keys_type}, owners array<bigint>, again {keys_type}"


def _partition_shingles(
    batches: Iterator[pa.RecordBatch],
    width: int,
    share: float,
    buckets: int,
    bundle: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text slice and bundle, deduplicating shingles within each slice."""
    for rows, texts in iter_text_slices(batches):
        hashes, offsets = shingle_sets(texts, width)
        hashes = hashes.view(np.uint64)
        is_sampled = hashes >> 56 < 256 * share
        hashes = hashes[is_sampled]
        text_index = segment_ids(np.diff(offsets))[is_sampled]
        keys = (hashes >> 32) % buckets << 32 | hashes & 0xFFFFFFFF
        keys, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        yield _build_bundle_rows(
            keys,
            rows["doc_id"].to_numpy()[text_index[first_indices]],
            counts == 1,
            bundle,
        )


def _split_bundle_into_buckets(bundle: pa.Table) -> pa.Table:
    return pa.table(_build_bundle_rows(*_merge_bundle_rows(bundle), bundle=1))


def _count_private(bucket: pa.Table) -> pa.Table:
    _, ids, is_unique = _merge_bundle_rows(bucket)
    ids, private_counts = np.unique(ids[is_unique], return_counts=True)
    return pa.table({"doc_id": ids, "private": private_counts})


def _build_bundle_rows(
    keys: np.ndarray, ids: np.ndarray, is_unique: np.ndarray, bundle: int
) -> pa.RecordBatch:
    """Group sorted keys into one row per bundle, keeping the document id of keys seen only once."""
    bundle_ids = (keys >> 32).astype(np.int32) // bundle
    distinct_bundles = np.unique(bundle_ids)
    encoded_keys = keys.astype(np.int32 if bundle == 1 else np.int64)

    def group_by_bundle(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        offsets = np.append(
            np.searchsorted(bundle_ids[mask], distinct_bundles), mask.sum()
        )
        return list_array(values[mask], offsets)

    return pa.record_batch(
        {
            "bucket": distinct_bundles,
            "once": group_by_bundle(encoded_keys, is_unique),
            "owners": group_by_bundle(ids, is_unique),
            "again": group_by_bundle(encoded_keys, ~is_unique),
        }
    )


def _merge_bundle_rows(
    bundle_rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their document ids (valid if seen once), and a seen-once mask."""
    unique_keys, ids, repeated_keys = (
        bundle_rows[name].combine_chunks().flatten().to_numpy()
        for name in ("once", "owners", "again")
    )
    keys, first_indices, counts = np.unique(
        np.append(unique_keys, repeated_keys), return_index=True, return_counts=True
    )
    return (
        keys,
        np.append(ids, 0).take(first_indices, mode="clip"),
        (counts == 1) & (first_indices < len(unique_keys)),
    )
