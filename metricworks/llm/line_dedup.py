"""Line-level deduplication of repeated passages, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from metricworks.llm.tables import pack_row, text_or_empty
from metricworks.operators.joins import equi_join, join_lookup
from metricworks.sources.scratch import materialize

# The text hash distinguishes different texts that share an id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
# Two 64-bit hashes make a collision unlikely even across a trillion windows.
_WINDOW_KEY = ["high", "low"]


def remove_repeated_lines(docs: DataFrame, *, width: int = 3) -> DataFrame:
    """Remove from ``text`` every run of ``width`` lines that already occurred in the corpus.

    A window is ``width`` consecutive non-blank lines, compared after trimming whitespace. Its first
    occurrence, ordered by ``doc_id`` and then position, is kept. All lines spanned by a later
    occurrence are removed, including blank ones, even if both are in the same document. Adds
    ``n_lines``, ``n_removed`` and ``removed``, the merged spans of 0-based line numbers.

    Every row is returned. Texts with fewer than ``width`` lines are unchanged, null text becomes an
    empty string with zero lines, and a text may end up empty. Null ids sort first. Identical rows
    count as one occurrence and all get the same result. Texts are never truncated, empty input
    returns no rows, and the new columns overwrite existing columns with the same names.
    """
    if width < 1:
        raise ValueError(f"a window needs at least one line, not {width}")
    text = text_or_empty()
    rows = pack_row(
        docs, "doc_id", xxhash64(text).alias("text_hash"), text.alias("text")
    )
    windows = materialize(_hash_line_windows(rows, width))
    position = struct(*_DOCUMENT_KEY, "first")
    duplicate_windows = materialize(
        windows.groupBy(*_WINDOW_KEY)
        .agg(F.min(position).alias("original"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
        .drop("occurrences")
    )
    duplicate_spans = (
        join_lookup(windows, duplicate_windows, _WINDOW_KEY, spread_by="doc_id")
        .filter(position > col("original"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_set(struct("first", "last"))).alias("spans"))
        .select(*_DOCUMENT_KEY, *_merge_spans(col("spans")))
    )
    return _remove_spans(
        equi_join(rows, duplicate_spans, _DOCUMENT_KEY, "left", match_nulls=True)
    )


def _hash_line_windows(rows: DataFrame, width: int) -> DataFrame:
    """Return one row per window with its document key, ``first`` and ``last`` line, and hashes."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return when(
            line != "",
            struct(line_number.alias("number"), xxhash64(line).alias("hash")),
        )

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r\f\v")))
    hashed = rows.select(
        *_DOCUMENT_KEY, array_compact(transform(trimmed, hash_line)).alias("lines")
    )
    num_windows = greatest(size("lines") - width + 1, lit(0))
    names = [f"line_{n}" for n in range(width)]
    shifted = [
        F.slice("lines", n + 1, num_windows).alias(name) for n, name in enumerate(names)
    ]
    hashes = [f"{name}.hash" for name in names]
    return hashed.select(*_DOCUMENT_KEY, inline(arrays_zip(*shifted))).select(
        *_DOCUMENT_KEY,
        col(f"{names[0]}.number").alias("first"),
        col(f"{names[-1]}.number").alias("last"),
        *[xxhash64(lit(key_name), *hashes).alias(key_name) for key_name in _WINDOW_KEY],
    )


def _merge_spans(spans: Column) -> list[Column]:
    """Merge overlapping or adjacent sorted spans into ``firsts`` and ``lasts`` boundary arrays."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later["first"] > earlier["last"] + 1, lit(True))

    start_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
    end_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
    return [start_spans["first"].alias("firsts"), end_spans["last"].alias("lasts")]


def _remove_spans(rows: DataFrame) -> DataFrame:
    empty_spans = array().cast("array<int>")
    rows = rows.select(
        "row",
        when(col("text") != "", split("text", "\n")).otherwise(array()).alias("lines"),
        *[coalesce(name, empty_spans).alias(name) for name in ("firsts", "lasts")],
    )
    retained_segments = zip_with(
        array_prepend("lasts", -1),
        array_append("firsts", size("lines")),
        lambda prev_end, next_start: F.slice(
            "lines", prev_end + 2, next_start - prev_end - 1
        ),
    )
    fields = {
        "text": array_join("kept", "\n"),
        "n_lines": size("lines").cast("bigint"),
        "n_removed": (size("lines") - size("kept")).cast("bigint"),
        "removed": arrays_zip(col("firsts").alias("first"), col("lasts").alias("last")),
    }
    result = col("row")
    for name, value in fields.items():
        result = result.withField(name, value)
    return (
        rows.withColumn("kept", flatten(retained_segments))
        .select(result.alias("row"))
        .select("row.*")
    )
