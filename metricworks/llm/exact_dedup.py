"""Exact deduplication against a perfect-hash index of previously seen texts.

Texts are duplicates if they are identical after lower-casing A-Z, with null treated as empty. The
index is a table of shards, each a minimal perfect hash whose slots store a full SHA-256 digest and
the id of its canonical document. It takes about 41 bytes per distinct text, and can be written as
Parquet, then reused and extended for each incremental batch.

Only digests are shuffled, and they are aggregated to one row per distinct text before the index
lookup. Texts are shuffled only for duplicate candidates, which are compared byte for byte with the
canonical document.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    sha2,
    translate,
    unhex,
    xxhash64,
)

from metricworks.llm.batches import binary_array, to_byte_buffer, with_computed_columns
from metricworks.llm.perfect_hash import NO_SLOT, PerfectHash
from metricworks.llm.selection import join_on_id, select_kept_documents
from metricworks.llm.tables import text_or_empty
from metricworks.operators.joins import equi_join, join_lookup
from metricworks.operators.reshape import union_all
from metricworks.session import rows_per_task, shuffle_partitions
from metricworks.sources.scratch import materialize, materialize_observed

INDEX_DDL = "shard int, levels array<binary>, digests binary, winners binary"

Digest = Callable[[bytes], bytes]
"""Hashes a normalised text to 32 bytes. Collisions between two ids only affect performance."""

# Including the digest distinguishes different texts that share an id.
_DOCUMENT_KEY = ["doc_id", "digest"]
_DIGEST_BYTES = 32
_WORD, _ID = np.dtype("<u8"), np.dtype("<i8")


def sha256(content: bytes) -> bytes:
    """Return the SHA-256 digest of ``content``. This is the default digest function."""
    return hashlib.sha256(content).digest()


def build_index(history: DataFrame, *, digest: Digest = sha256) -> DataFrame:
    """Build the index of a corpus. The largest non-null ``doc_id`` of each text is canonical."""
    return _build_index_with_shard_count(_compute_digests(history, digest))


def extend_index(
    index: DataFrame, docs: DataFrame, *, digest: Digest = sha256
) -> DataFrame:
    """Return the index with ``docs`` added, without reading the historical texts.

    Indexed texts keep their canonical id, and new texts get the one ``match_history`` assigns, so
    adding a batch is idempotent. The shard count grows as needed.
    """
    existing_entries = index.mapInArrow(
        _iter_index_entries, "digest binary, held_id bigint"
    )
    canonical_id = coalesce(F.max("held_id"), F.max("doc_id")).alias("doc_id")
    return _build_index_with_shard_count(
        union_all([existing_entries, _compute_digests(docs, digest)])
        .groupBy("digest")
        .agg(canonical_id)
    )


def match_history(
    docs: DataFrame, history: DataFrame, index: DataFrame, *, digest: Digest = sha256
) -> DataFrame:
    """Check a new batch for duplicates against ``history`` and the ``index`` built from it.

    Returns ``doc_id``, ``keep_id`` and ``kept`` per document. If a text is already in the history,
    the historical document is kept. Other texts are deduplicated within the batch, keeping the
    largest id of each group.
    """
    digests = materialize(_compute_digests(docs, digest))
    num_shards = index.agg(F.max("shards")).first()[0] or 1
    texts = docs.select("doc_id", "text").union(history.select("doc_id", "text"))
    duplicates, _ = _resolve_hash_collisions(
        _find_duplicate_candidates(digests, index, num_shards), texts, digest
    )
    return _assign_keep_ids(digests, duplicates).select("doc_id", "keep_id", _is_kept())


def find_exact_duplicates(docs: DataFrame, *, digest: Digest = sha256) -> DataFrame:
    """Return one row per document with its ``keep_id``, the largest id that has the same text.

    Also returns ``group_size``, ``kept``, the normalised text's ``digest``, and ``listings``, the
    document's input row count; repeated rows count as one document. Null ids rank lowest. The upper
    half of the ids, which always takes precedence, is indexed as the history, and all documents are
    then looked up in it. Texts of any length are compared in full, other columns are ignored, and
    empty input returns no rows. Triggers Spark jobs eagerly.
    """
    digests, metrics = materialize_observed(
        _compute_digests(docs, digest), middle=percentile_approx("doc_id", 0.5, 100)
    )
    num_shards = _shard_count(docs.sparkSession, metrics["rows"])
    index = _build_index_from_digests(
        digests.filter(col("doc_id") >= lit(metrics["middle"])), num_shards
    )
    candidates = _find_duplicate_candidates(digests, index, num_shards)
    duplicates, num_candidates = _resolve_hash_collisions(
        candidates, docs.select("doc_id", "text"), digest
    )
    group_keys = ["digest", "keep_id"]
    with_counts = join_lookup(
        _assign_keep_ids(digests, duplicates),
        duplicates.groupBy(*group_keys).count(),
        group_keys,
        "left",
        match_nulls=True,
        spread_by="doc_id",
        sample_from=duplicates,
        most_per_key=num_candidates,
    )
    group_size = coalesce("count", lit(1)).alias("group_size")
    return with_counts.select(
        "doc_id", "keep_id", group_size, _is_kept(), "digest", "listings"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one unchanged row per distinct text, as selected by ``find_exact_duplicates``.

    This also holds for null or duplicate ids. Extra columns pass through, whatever their names.
    """
    normalised = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return select_kept_documents(
        docs, find_exact_duplicates(docs), unhex(sha2(normalised, 256))
    )


def _compute_digests(docs: DataFrame, digest: Digest) -> DataFrame:
    hashed = with_computed_columns(
        docs.select(col("doc_id").cast("bigint"), "text"),
        lambda texts: _normalise_and_hash(texts, digest)[:1],
        ["text"],
        "digest binary",
    )
    return hashed.drop("text")


def _normalise_and_hash(
    texts: pa.Array, digest: Digest
) -> tuple[list[bytes], pa.Array]:
    contents = pc.ascii_lower(texts).cast(pa.binary())
    return [digest(content) for content in contents.to_pylist()], contents


def _shard_count(spark: SparkSession, num_rows: int) -> int:
    # Use several shards per task to reduce skew when shard ids hash to the same partition.
    return max(4 * shuffle_partitions(spark), num_rows // rows_per_task(spark))


def _group_by_shard(digests: DataFrame, num_shards: int) -> GroupedData:
    """Group the distinct digests by shard, each with its largest id and a duplicate flag."""
    distinct_digests = digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), (count("*") > 1).alias("is_repeated")
    )
    shard = pmod(xxhash64("digest"), lit(num_shards)).cast("int")
    return distinct_digests.withColumn("shard", shard).groupBy("shard")


def _build_index_from_digests(digests: DataFrame, num_shards: int) -> DataFrame:
    digests_with_id = digests.filter(isnotnull("doc_id"))
    return _group_by_shard(digests_with_id, num_shards).applyInArrow(
        _build_shard, INDEX_DDL
    )


def _build_index_with_shard_count(digests: DataFrame) -> DataFrame:
    digests, metrics = materialize_observed(digests)
    num_shards = _shard_count(digests.sparkSession, metrics["rows"])
    return _build_index_from_digests(digests, num_shards).withColumn(
        "shards", lit(num_shards)
    )


def _iter_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for digests, canonical_ids in zip(batch["digests"], batch["winners"]):
            content = np.frombuffer(digests.as_py(), "u1")
            ids = np.frombuffer(canonical_ids.as_py(), _ID)
            digest_array = binary_array(
                content, _DIGEST_BYTES * np.arange(len(ids) + 1)
            )
            yield pa.record_batch({"digest": digest_array, "held_id": ids})


def _build_shard(entries: pa.Table) -> pa.Table:
    keys = _keys(entries)
    perfect_hash = PerfectHash.of(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "levels": [perfect_hash.levels],
            "digests": [keys[slot_order].tobytes()],
            "winners": [
                entries["keep_id"].to_numpy().astype(_ID)[slot_order].tobytes()
            ],
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    """Return each duplicated digest's ``keep_id``: the indexed id, or the probe's own on a miss."""
    keep_ids = probes["keep_id"]
    has_duplicates = probes["is_repeated"]
    if len(probes) and len(shard):
        (shard_row,) = shard.to_pylist()
        keys = _keys(probes)
        slots = PerfectHash(shard_row["levels"]).slots(keys)
        stored_keys = np.frombuffer(shard_row["digests"], _WORD).reshape(
            -1, keys.shape[1]
        )[slots]
        is_indexed = (slots != NO_SLOT) & (stored_keys == keys).all(axis=1)
        keep_ids = pc.if_else(
            is_indexed, np.frombuffer(shard_row["winners"], _ID)[slots], keep_ids
        )
        has_duplicates = pc.or_(
            has_duplicates, pc.not_equal(keep_ids, probes["keep_id"]).fill_null(True)
        )
    return pa.table({"digest": probes["digest"], "keep_id": keep_ids}).filter(
        has_duplicates
    )


def _keys(table: pa.Table) -> np.ndarray:
    content, _ = to_byte_buffer(table["digest"].combine_chunks().cast(pa.binary()))
    return content.view(_WORD).reshape(len(table), -1)


def _find_duplicate_candidates(
    digests: DataFrame, index: DataFrame, num_shards: int
) -> DataFrame:
    """Return documents that share a digest, including canonical ones, with their ``keep_id``."""
    probes = _group_by_shard(digests, num_shards).cogroup(index.groupBy("shard"))
    keep_ids = probes.applyInArrow(_probe_shard, "digest binary, keep_id bigint")
    candidates = join_lookup(
        digests, materialize(keep_ids), ["digest"], spread_by="doc_id"
    )
    return candidates.withColumn(
        "doc_id", explode(array("doc_id", "keep_id"))
    ).distinct()


def _resolve_hash_collisions(
    candidates: DataFrame, texts: DataFrame, digest: Digest
) -> tuple[DataFrame, int]:
    """Regroup texts that differ from their canonical text; return all candidates and their count."""
    candidates, metrics = materialize_observed(candidates)
    candidate_texts = join_on_id(
        texts, candidates.withColumnRenamed("digest", "claimed"), metrics["rows"]
    )
    normalise = partial(_normalise_and_hash, digest=digest)
    ddl = "digest binary, content binary"
    contents = materialize(
        with_computed_columns(candidate_texts, normalise, ["text"], ddl)
        .filter(col("digest") == col("claimed"))
        .select(*candidates.columns, "content")
    )
    skew_join = partial(join_lookup, spread_by="doc_id", most_per_key=metrics["rows"])
    canonical = contents.filter(_is_kept()).select("keep_id", "content")
    collisions, collision_metrics = materialize_observed(
        skew_join(
            contents.filter(~_is_kept()), canonical, canonical.columns, "anti"
        ).drop("keep_id")
    )
    if collision_metrics["rows"]:
        new_keep_ids = collisions.groupBy("content").agg(
            F.max("doc_id").alias("keep_id")
        )
        regrouped = (
            skew_join(collisions, new_keep_ids, ["content"]).drop("content").distinct()
        )
        confirmed = equi_join(
            candidates, collisions, _DOCUMENT_KEY, "anti", match_nulls=True
        )
        candidates = materialize(confirmed.unionByName(regrouped))
    return candidates, metrics["rows"]


def _assign_keep_ids(digests: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each document's ``keep_id`` (its own id if unique) and row count, ``listings``."""
    return (
        union_all([digests.withColumn("listings", lit(1)), duplicates])
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            coalesce(F.max("keep_id"), "doc_id").alias("keep_id"),
            F.sum("listings").alias("listings"),
        )
        .dropna(subset="listings")
    )


def _is_kept() -> Column:
    return equal_null("doc_id", "keep_id").alias("kept")
