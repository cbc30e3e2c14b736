"""Select documents by id while shuffling as little text as possible.

A small id table is broadcast. For a larger one, a bitmap of the id hashes is broadcast as a
prefilter, and only the documents that pass it are shuffled for the join. If there are too many ids
for a bitmap, all documents are shuffled. All three strategies return the same rows.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    bool_or,
    broadcast,
    col,
    conv,
    count_if,
    floor,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
    zeroifnull,
)

from metricworks.llm.tables import pack_row
from metricworks.operators.joins import BROADCAST_ROWS, equi_join, join_lookup
from metricworks.session import rows_per_task
from metricworks.sources.scratch import materialize, materialize_observed

_JOIN_KEY = ["doc_id"]
# Row limit for a broadcast id table, as a multiple of the rows per task.
_TASKS_PER_BROADCAST = 4
# Spark builds bitmaps in 4 kB pages, so the largest bitmap takes 64 MB.
_PAGE_BITS, _MOST_PAGES = 32_768, 16_384
# These sizes give false positive rates of 3% and 39%, respectively.
_BITS_PER_ID, _FEWEST_BITS_PER_ID = 32, 2


def join_on_id(
    docs: DataFrame,
    ids: DataFrame,
    id_count: int,
    how: Literal["inner", "semi", "anti"] = "inner",
) -> DataFrame:
    """Join documents to ``ids`` on ``doc_id``.

    ``ids`` must be a narrow, materialized table of at most ``id_count`` rows. The join is
    null-safe. An inner join adds the other columns of ``ids``.
    """
    join_key = col("doc_id").cast("bigint").alias("doc_id")
    packed = pack_row(docs, join_key)
    ids = ids.withColumn("doc_id", join_key)
    if id_count <= min(
        BROADCAST_ROWS, _TASKS_PER_BROADCAST * rows_per_task(docs.sparkSession)
    ):
        joined = equi_join(packed, broadcast(ids), _JOIN_KEY, how, match_nulls=True)
    else:
        candidates, unmatched = _prefilter_by_id(packed, ids, id_count)
        joined = join_lookup(
            candidates, ids, _JOIN_KEY, how, match_nulls=True, sample_from=packed
        )
        if how == "anti":
            joined = joined.union(unmatched)
    return joined.select("row.*", *joined.columns[len(packed.columns) :])


def select_kept_documents(
    docs: DataFrame, verdicts: DataFrame, digest: Column | None = None
) -> DataFrame:
    """Return the documents marked ``kept`` in ``verdicts``, deduplicated and with all columns.

    ``verdicts`` also holds ``listings``, each document's row count in ``docs``. If it uses a
    ``digest`` to distinguish documents that share an id, pass the expression that computes it;
    it is needed only for rows with duplicate ids.
    """
    per_id = verdicts.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), F.sum("listings").alias("listings")
    )
    flagged_ids, metrics = materialize_observed(
        per_id.filter(~col("kept") | (col("listings") > 1)), repeated=count_if("kept")
    )
    unique_docs = join_on_id(
        docs, flagged_ids.select(_JOIN_KEY), metrics["rows"], "anti"
    )
    if not metrics["repeated"]:
        return unique_docs
    duplicates = join_on_id(
        docs, flagged_ids.filter("kept").select(_JOIN_KEY), metrics["repeated"], "semi"
    )
    if digest is None:
        return unique_docs.union(duplicates.dropDuplicates(["doc_id", "text"]))
    dedup_keys = ["doc_id", "digest"]
    deduplicated = pack_row(
        duplicates, "doc_id", digest.alias("digest")
    ).dropDuplicates(dedup_keys)
    kept_docs = equi_join(
        deduplicated, verdicts.filter("kept"), dedup_keys, "semi", match_nulls=True
    )
    return unique_docs.union(kept_docs.select("row.*"))


def _prefilter_by_id(
    df: DataFrame, ids: DataFrame, id_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a bitmap of id hashes."""
    num_pages = min(1 + id_count * _BITS_PER_ID // _PAGE_BITS, _MOST_PAGES)
    if id_count * _FEWEST_BITS_PER_ID > num_pages * _PAGE_BITS:
        return df, df.limit(0)
    bit_index = pmod(xxhash64("doc_id"), lit(num_pages * _PAGE_BITS))
    page = floor(bit_index / _PAGE_BITS)
    bit = (bit_index % _PAGE_BITS).cast("int")
    # Repartition first: ids are cheaper to shuffle than each task's nearly empty partial bitmaps.
    by_page = (
        ids.select(page.alias("page"), bit.alias("bit")).distinct().repartition("page")
    )
    bitmap = materialize(
        by_page.groupBy("page").agg(bitmap_construct_agg("bit").alias("bits"))
    )

    byte = conv(F.hex(substring("bits", shiftright(bit, 3) + 1, 1)), 16, 10).cast("int")
    is_set = zeroifnull(bit_get(byte, bit % 8)) == 1
    joined = equi_join(df.withColumn("page", page), broadcast(bitmap), ["page"], "left")
    return joined.filter(is_set).select(df.columns), joined.filter(~is_set).select(
        df.columns
    )
