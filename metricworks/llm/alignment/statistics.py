"""Corpus-wide link counts for token id pairs, and per-text alignment metrics based on them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    length,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    zeroifnull,
)

from metricworks.llm.alignment.encoding import ID_COLUMNS, Aligner, TokenizerPair
from metricworks.llm.batches import (
    byte_lengths,
    fill_null_texts,
    list_array,
    sizes_to_offsets,
    iter_slice_bounds,
    with_computed_columns,
)
from metricworks.llm.tables import pack_row, unpack_row
from metricworks.sources.scratch import materialize

# A task aggregates its buffered counts above this size, and flushes them if over half remain.
_PAIRS_PER_TASK = 1_000_000
_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_SUMMARY_DDL = f"{' bigint, '.join(_METRIC_COLUMNS)} bigint, groups string, rare_pairs array<bigint>"


def count_links(encoded: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count the ``links`` for each linked (``a_id``, ``b_id``) pair and materialise the result.

    ``is_best`` flags the most frequent pairs for each B id, including ties, giving a natural
    mapping from B's vocabulary to A's. Duplicate rows in ``encoded`` are each counted. Counts are
    pre-aggregated map-side, so a frequent pair is shuffled once per task.
    """
    count_partition = partial(_count_pairs, aligner=tokenizers.aligner)
    task_counts = encoded.select(*ID_COLUMNS).mapInArrow(
        count_partition, "pair bigint, links bigint"
    )
    counts = materialize(
        task_counts.groupBy(
            shiftright("pair", 32).cast("int").alias("a_id"),
            col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"),
        ).agg(F.sum("links").alias("links"))
    )
    # Safe to broadcast: at most one row per token in B's vocabulary.
    max_counts = broadcast(counts.groupBy("b_id").agg(F.max("links").alias("highest")))
    is_best = (col("links") == col("highest")).alias("is_best")
    return materialize(counts.join(max_counts, "b_id").select(*counts.columns, is_best))


def summarise_alignment(
    encoded: DataFrame,
    tokenizers: TokenizerPair,
    counts: DataFrame,
    *,
    broadcast_pairs: int = 2_000_000,
) -> DataFrame:
    """Replace the token id columns from ``encode_both`` with per-row alignment metrics.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are the token, group and link counts. Each link
    is looked up in ``counts``, the output of ``count_links``: ``n_best`` is the number flagged
    ``is_best`` and ``count_sum`` is the sum of their pair counts over all links, with missing pairs
    contributing 0. ``groups`` holds the serialised ids, e.g. ``a1,a2|b1;a3|b2,b3``. A text with no
    tokens gets zeros and an empty ``groups``. All rows are preserved, with or without an id, and
    existing columns with these names are overwritten.

    Up to ``broadcast_pairs`` of the most frequent pairs are broadcast to all tasks. The rest are
    looked up with a shuffle join and are too rare to cause skew. The limit does not affect results.
    """
    pair_key = shiftleft(col("a_id").cast("bigint"), 32).bitwiseOR(col("b_id"))
    counts = counts.select(pair_key.alias("pair"), "links", "is_best")
    threshold = _frequent_pair_threshold(counts, broadcast_pairs)
    frequent_pairs = _FrequentPairTable.of(
        counts.where(col("links") >= threshold).toArrow()
    )
    summarise = partial(_summarise, aligner=tokenizers.aligner, common=frequent_pairs)
    df = pack_row(encoded, *ID_COLUMNS, without=ID_COLUMNS)
    df = with_computed_columns(df, summarise, ID_COLUMNS, _SUMMARY_DDL).drop(
        *ID_COLUMNS
    )
    if threshold:
        df = _add_rare_pair_stats(df, counts.where(col("links") < threshold))
    return unpack_row(df, **{name: col(name) for name in (*_METRIC_COLUMNS, "groups")})


@dataclass(frozen=True)
class _FrequentPairTable:
    """Hash table of pair counts. Value arrays end in a zero sentinel for misses (index -1)."""

    pairs: pd.Index
    links: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> _FrequentPairTable:
        pairs, links, is_best = (column.to_numpy() for column in counts.columns)
        return cls(pd.Index(pairs), np.append(links, 0), np.append(is_best, False))


def _frequent_pair_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return a minimum link count that selects at most ``max_pairs`` pairs, or 0 if all fit."""
    histogram = counts.groupBy(length(F.bin("links"))).count().collect()
    for bit_length, n_pairs in sorted(histogram, reverse=True):
        max_pairs -= n_pairs
        if max_pairs < 0:
            return 2**bit_length
    return 0


def _add_rare_pair_stats(df: DataFrame, rare_counts: DataFrame) -> DataFrame:
    indexed = materialize(df.withColumn("serial", monotonically_increasing_id()))
    rare_stats = (
        indexed.select("serial", explode("rare_pairs").alias("pair"))
        .join(rare_counts, "pair")
        .groupBy("serial")
        .agg(
            count_if("is_best").alias("more_n_best"),
            F.sum("links").alias("more_count_sum"),
        )
    )
    totals = {
        name: col(name) + zeroifnull(f"more_{name}") for name in ("n_best", "count_sum")
    }
    return indexed.join(rare_stats, "serial", "left").withColumns(totals)


def _summarise(
    a_ids: pa.Array, b_ids: pa.Array, aligner: Aligner, common: _FrequentPairTable
) -> list[np.ndarray | pa.Array]:
    texts = aligner.align(a_ids, b_ids)
    pairs = texts.pairs()
    link_offsets = texts.link_offsets
    lookup_indices = common.pairs.get_indexer(pairs)
    rare_indices = np.flatnonzero(lookup_indices < 0)
    return [
        *map(
            np.diff,
            (texts.a.offsets, texts.b.offsets, texts.group_offsets, link_offsets),
        ),
        np.diff(sizes_to_offsets(common.is_best[lookup_indices])[link_offsets]),
        np.diff(sizes_to_offsets(common.links[lookup_indices])[link_offsets]),
        aligner.written_groups(texts),
        list_array(pairs[rare_indices], np.searchsorted(rare_indices, link_offsets)),
    ]


def _count_pairs(
    batches: Iterator[pa.RecordBatch], aligner: Aligner
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start, stop in iter_slice_bounds(sum(map(byte_lengths, batch.columns))):
            texts = aligner.align(
                *(fill_null_texts(ids[start:stop]) for ids in batch.columns)
            )
            pair_counts = pa.array(texts.pairs()).value_counts()
            buffer.append(pa.record_batch(pair_counts.flatten(), ["pair", "links"]))
            if sum(map(len, buffer)) > _PAIRS_PER_TASK:
                buffer = _sum_pair_counts(buffer)
                if sum(map(len, buffer)) > _PAIRS_PER_TASK // 2:
                    yield from buffer
                    buffer = []
    yield from _sum_pair_counts(buffer)


def _sum_pair_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if not counts:
        return []
    by_pair = pa.Table.from_batches(counts).group_by("pair", use_threads=False)
    totals = by_pair.aggregate([("links", "sum")])
    return pa.table({"pair": totals["pair"], "links": totals["links_sum"]}).to_batches()
