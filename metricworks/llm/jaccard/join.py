"""Near-duplicate groups from an exact Jaccard self-join."""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from metricworks.llm.batches import list_array, with_computed_columns
from metricworks.llm.jaccard.blocks import Blocks
from metricworks.llm.jaccard.components import merge_set_components
from metricworks.llm.jaccard.prefixes import count_private_shingles, shared_prefixes
from metricworks.llm.jaccard.shingles import shingle_sets
from metricworks.llm.jaccard.similarity import Similarity
from metricworks.llm.selection import join_on_id, select_kept_documents
from metricworks.operators.joins import join_lookup
from metricworks.operators.reshape import union_all
from metricworks.sources.scratch import materialize, materialize_observed

_SUMMARY_DDL = "size bigint, digest binary"
_SHINGLE_SET_DDL = f"{_SUMMARY_DDL}, shingles array<bigint>"


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    count_links: bool = False,
    block_sets: int = 256,
) -> DataFrame:
    """One row per ``doc_id`` with its ``component_id``, the smallest id that its links reach.

    Also returns ``n_shingles``, the size of its set, and ``listings``, the number of its rows. The
    components are exact, and a pair just at the threshold links. Shingles are compared by 64-bit
    hashes. Documents with the same set go through the join as one, and a task compares about
    ``block_sets`` sets with as many others.

    ``count_links`` adds ``n_links``, the number of other documents that each links to. Every link
    is then verified, so a family of different texts that all resemble each other takes quadratic
    work. Otherwise links inside a known component are skipped, and that work grows with the family.

    A text that is null or has no words links to nothing, nor does a null id, whose component is
    null. Rows with the same id are one document, with the largest of their sets. Texts of any
    length are read whole, other columns are ignored, and an empty table gives no rows. Runs jobs
    when called.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    describe = partial(_compute_shingle_columns, width=similarity.width)
    summaries, totals = materialize_observed(
        with_computed_columns(
            texts, lambda some: describe(some)[:2], ["text"], _SUMMARY_DDL
        ).drop("text"),
        shingles=zeroifnull(F.sum("size")),
    )
    named = texts.filter(isnotnull("doc_id"))
    private = count_private_shingles(named, similarity, totals["shingles"])
    classes, found = materialize_observed(
        _distinct_candidate_sets(summaries, private, similarity),
        repeated=count_if(col("listings") > 1),
    )
    wanted = classes.select("doc_id", col("digest").alias("wanted"), "copies")
    chosen = join_on_id(named, wanted, found["rows"])
    sets = (
        with_computed_columns(chosen, describe, ["text"], _SHINGLE_SET_DDL)
        .filter(col("digest") == col("wanted"))
        .select(col("doc_id").alias("set_id"), "size", "copies", "shingles")
    )
    sets = materialize(sets.dropDuplicates(["set_id"]) if found["repeated"] else sets)

    prefixes = shared_prefixes(sets, found["rows"], similarity)
    blocks = Blocks(sets, prefixes, similarity, block_sets)
    outcomes = _assign_set_components(
        classes, blocks.all_links() if count_links else blocks.connecting_links()
    )
    documents = _aggregate_per_document(summaries).withColumn(
        "digest", when(_is_linkable(), col("digest"))
    )
    judged = join_lookup(
        documents,
        outcomes,
        ["digest"],
        "left",
        spread_by="doc_id",
        sample_from=summaries,
    )
    return judged.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        *([zeroifnull("n_links").alias("n_links")] if count_links else []),
        "listings",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """One unchanged row for each group of ``near_duplicates``: that of its smallest id."""
    groups = near_duplicates(docs, similarity)
    return select_kept_documents(
        docs, groups.withColumn("kept", equal_null("doc_id", "component_id"))
    )


def _compute_shingle_columns(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, list[bytes], pa.Array]:
    hashes, offsets = shingle_sets(texts, width)
    digests = [
        hashlib.sha256(hashes[start:stop]).digest()[:16]
        for start, stop in pairwise(offsets)
    ]
    return np.diff(offsets), digests, list_array(hashes, offsets)


def _is_linkable() -> Column:
    return isnotnull("doc_id") & (col("size") > 0)


def _aggregate_per_document(summaries: DataFrame, *more: Column) -> DataFrame:
    largest = F.max(struct("size", "digest")).alias("set")
    documents = summaries.groupBy("doc_id").agg(
        largest, count("size").alias("listings"), *more
    )
    return documents.select("*", "set.*").drop("set")


def _distinct_candidate_sets(
    summaries: DataFrame, private: DataFrame, similarity: Similarity
) -> DataFrame:
    """One row per distinct set that may have links, under its smallest id, with its ``copies``."""
    has_no_prefix = zeroifnull("private") >= similarity.prefix_length(col("size"))
    # The count of an id with several rows may include shingles of its other texts.
    is_alone = has_no_prefix & (col("listings") == 1)
    return (
        _aggregate_per_document(
            union_all([summaries, private]), F.sum("private").alias("private")
        )
        .filter(_is_linkable() & ~is_alone)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            F.max("listings").alias("listings"),
        )
    )


def _assign_set_components(classes: DataFrame, linked: DataFrame) -> DataFrame:
    """The component of every set that has copies or links, and its links as far as counted."""
    own = classes.select("digest", "doc_id", "doc_id", col("copies") - 1)
    sets = merge_set_components(
        union_all([own.toDF("digest", "set_id", "root", "partners"), linked]),
        digest=F.max("digest"),
        n_links=F.sum("partners"),
    )
    is_grouped = (col("n_links") > 0) | (col("root") != col("set_id"))
    return sets.filter(is_grouped).select(
        "digest", col("root").alias("component_id"), "n_links"
    )
