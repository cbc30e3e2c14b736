"""Encoding a table of texts, and decoding columns of ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    col,
    collect_list,
    count_if,
    flatten,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    octet_length,
    sha2,
    sort_array,
    struct,
    substr,
    unhex,
    when,
)

from metricworks.functions.columns import ColumnOrName
from metricworks.llm.batches import binary_array, list_offsets, with_computed_columns
from metricworks.llm.bpe.chunks import Tokenizer
from metricworks.llm.bpe.vocabulary import Vocabulary
from metricworks.llm.tables import pack_row, text_or_empty
from metricworks.operators.joins import join_lookup
from metricworks.session import shuffle_partitions
from metricworks.sources.scratch import materialize, materialize_observed

_CHUNK_KEY = ["text_key", "number"]


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, the ids of each row's whole ``text``, without special tokens.

    Null and empty texts have no ids. Every row is returned, repeated ones too, and no id column is
    needed. Of equally ranked merges the leftmost comes first. If a pre-token outruns the overlap,
    so that two chunks never agree, just those chunks are merged. An empty table stays empty, and an
    input column ``token_ids`` is replaced. Texts of several chunks are stored when this is called.
    """
    text = text_or_empty()
    reach = tokenizer.chunk_chars + tokenizer.overlap_chars
    # Counting bytes is free, and spares counting the characters of nearly every text.
    is_long = (octet_length(text) > reach) & (length(text) > reach)
    in_place = _encode_unchunked(docs.filter(~is_long), tokenizer)
    key = unhex(sha2("text", 256)).alias("text_key")
    long_rows, found = materialize_observed(pack_row(docs.filter(is_long), key))
    if not found["rows"]:
        return in_place

    encoded = materialize(
        _encode_chunked(long_rows.select("text_key", "row.text"), tokenizer)
    )
    joined = join_lookup(long_rows, encoded, ["text_key"])
    rows = joined.select(
        col("row").withField("token_ids", col("token_ids")).alias("row")
    )
    return in_place.unionByName(rows.select("row.*"))


def decoded(token_ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """The raw bytes that a column of ids stands for; empty for null.

    They need not be valid UTF-8 if the ids are only part of a text. An unknown id is an error.
    """

    @arrow_udf("binary")
    def decode(sequences: pa.Array) -> pa.Array:
        return vocabulary.decode(sequences)

    return decode(token_ids)


def as_uint32_bytes(token_ids: ColumnOrName) -> Column:
    """Ids as little-endian unsigned 32-bit integers, the form in which trainers map them."""

    @arrow_udf("binary")
    def pack(sequences: pa.Array) -> pa.Array:
        content = sequences.flatten().to_numpy().astype("<i4", copy=False)
        return binary_array(content, 4 * list_offsets(sequences))

    return pack(token_ids)


def _encode_unchunked(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return with_computed_columns(
        docs, tokenizer.encode_single_chunks, ["text"], "token_ids array<int>"
    )


def pretokenize_chunks(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The pre-tokenised chunks of each distinct ``text_key``, each with its ``start`` and ``stop``.

    Chunks around a seam that fails are merged and pre-tokenised again, until all seams hold.
    """

    def pretokenised(chunks: DataFrame) -> DataFrame:
        spread = chunks.repartition(shuffle_partitions(texts.sparkSession), *_CHUNK_KEY)
        ddl = "lengths array<int>, head array<int>, tail array<int>, step int"
        return with_computed_columns(spread, tokenizer.boundaries, ["text"], ddl)

    cut = texts.mapInArrow(tokenizer.cut, "text_key binary, number int, text string")
    chunks = materialize(pretokenised(cut.distinct()))
    while True:
        seams, found = materialize_observed(
            _resolve_chunk_boundaries(chunks), failed=count_if(isnull("start"))
        )
        placed = chunks.join(seams, _CHUNK_KEY)
        is_merged = isnotnull("merged_into")
        if not found["failed"]:
            return placed.select(*_CHUNK_KEY, "text", "lengths", "start", "stop")
        merged = pretokenised(
            _merge_chunks(placed.filter(is_merged), tokenizer.overlap_chars)
        )
        chunks = materialize(
            placed.filter(~is_merged).select(chunks.columns).unionByName(merged)
        )


def _encode_chunked(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The ``token_ids`` of each distinct ``text_key``."""
    parts = pretokenize_chunks(texts, tokenizer).mapInArrow(
        tokenizer.encode_between_seams, "text_key binary, number int, ids array<int>"
    )
    return parts.groupBy("text_key").agg(
        flatten(_collect_in_chunk_order(col("ids"))).alias("token_ids")
    )


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Where each chunk's own pieces ``start`` and ``stop``; the start is null if its seam fails.

    On either side of such a seam, ``merged_into`` is the first chunk of the run to be merged.
    """
    in_order = Window.partitionBy("text_key").orderBy("number")
    start = col("start")
    first_shared = array_min(array_intersect("head", lag("tail").over(in_order)))
    starts = when(col("number") == 0, 0).otherwise(first_shared).alias("start")
    at_failure = start.isNull() | lead(start.isNull()).over(in_order)
    first_of_run = F.max(when(start.isNotNull(), col("number"))).over(in_order)
    return chunks.select(*_CHUNK_KEY, "step", starts).select(
        *_CHUNK_KEY,
        start,
        (lead(start).over(in_order) + col("step")).alias("stop"),
        when(at_failure, first_of_run).alias("merged_into"),
    )


def _merge_chunks(chunks: DataFrame, overlap: int) -> DataFrame:
    skipped = when(col("number") == col("merged_into"), 0).otherwise(overlap)
    text = array_join(_collect_in_chunk_order(substr("text", skipped + 1)), "").alias(
        "text"
    )
    return chunks.groupBy("text_key", "merged_into").agg(text).toDF(*_CHUNK_KEY, "text")


def _collect_in_chunk_order(part: Column) -> Column:
    return sort_array(collect_list(struct("number", part.alias("part"))))["part"]
