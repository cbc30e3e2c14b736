"""Assign each piece a position in the planned sequences, then assemble the sequences."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from metricworks.llm.packing.patterns import Pattern, plan_patterns
from metricworks.llm.tables import pack_row, unpack_row
from metricworks.session import shuffle_partitions
from metricworks.sources.constants import constant_table
from metricworks.sources.scratch import materialize

# A run maps a rank range of equal-length pieces to the same position in consecutive sequences.
_RUNS_DDL = """
    length bigint, first_rank bigint, last_rank bigint, first_sequence bigint, first_offset bigint,
    per_sequence bigint
"""
# Use several salt buckets per task to reduce skew from hash collisions.
_SALT_BUCKETS_PER_TASK = 8


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to each row based on its ``length`` in tokens.

    Sequences are numbered from 0, hold at most ``capacity`` tokens, and are filled without gaps.
    Only the length histogram is collected to the driver. Rows are materialized when this is called
    and shuffled once, so drop any columns that are not needed downstream first.

    Pieces of equal length are assigned in materialized order, and duplicate rows are placed
    separately. Both columns are null for rows whose length is null, below 1 or above the capacity.
    Existing columns with those names are overwritten, and empty input returns no rows.
    """
    length = col("length").cast("bigint")
    valid_length = (
        when(length.between(1, capacity), length).otherwise(0).alias("length")
    )
    # Materialize so that the generated row ids stay stable across task retries.
    materialized = materialize(
        pack_row(pieces, valid_length, monotonically_increasing_id().alias("serial"))
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in materialized.groupBy("length").count().collect():
        histogram[size] = count

    # Safe to broadcast: the plan has a few patterns per length, regardless of the piece count.
    runs = _iter_placement_runs(plan_patterns(histogram))
    plan = broadcast(
        constant_table(pieces.sparkSession, runs, StructType.fromDDL(_RUNS_DDL))
    )
    ranked = _rank_within_length(materialized, histogram)
    rank = col("rank")
    in_run = rank.between(col("first_rank"), col("last_rank"))
    placements = ranked.join(
        plan, (ranked["length"] == plan["length"]) & in_run, "left"
    )
    rank_in_run = rank - col("first_rank")
    per_sequence = col("per_sequence")
    return unpack_row(
        placements,
        sequence_id=col("first_sequence")
        + call_function("div", rank_in_run, per_sequence),
        offset=col("first_offset") + rank_in_run % per_sequence * plan["length"],
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int, pad_id: int | None = None
) -> DataFrame:
    """Build one row per sequence from ``cut_pieces`` output placed by ``pack_pieces``.

    ``ids`` holds the ``n_tokens`` token ids, padded to ``capacity`` with ``pad_id`` if provided.
    ``segments`` lists the pieces in order so that a trainer can build its attention mask.
    """
    segment = struct("offset", "length", "doc_id", "piece")
    sorted_pieces = sort_array(collect_list(struct(segment.alias("segment"), "ids")))
    ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    if pad_id is not None:
        ids = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    # The collected list is bounded: a sequence has at most as many pieces as tokens.
    return (
        pieces.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            ids.alias("ids"),
            sorted_pieces["segment"].alias("segments"),
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting frequent lengths to avoid skew."""
    num_tasks = shuffle_partitions(pieces.sparkSession)
    rows_per_bucket = 1 + histogram.sum() // (num_tasks * _SALT_BUCKETS_PER_TASK)
    num_buckets = get(lit(1 + histogram // rows_per_bucket), col("length").cast("int"))
    salted = pieces.withColumn("lane", pmod(xxhash64("serial"), num_buckets))

    # Safe to broadcast: one row per salt bucket, so at most one per length plus a few per task.
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("lane")) - col(
        "count"
    )
    offsets = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("earlier", offset)
        .drop("count")
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("serial")) - 1
    )
    joined = salted.join(broadcast(offsets), ["length", "lane"])
    return joined.select(
        "row", "length", (col("earlier") + rank_in_bucket).alias("rank")
    )


def _iter_placement_runs(plan: Counter[Pattern]) -> Iterator[dict[str, int]]:
    next_rank, next_sequence_id = Counter(), 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "last_rank": next_rank[length] + per_sequence * repeats - 1,
                "first_sequence": next_sequence_id,
                "first_offset": offset,
                "per_sequence": per_sequence,
            }
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        next_sequence_id += repeats
