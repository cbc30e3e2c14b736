"""Read CSV deliveries as unmodified strings, splitting large files across tasks.

Quoted fields can contain newlines, so a task starting mid-file cannot identify record boundaries.
Spark's multiline reader uses one task per file and also normalizes line endings inside quotes.
Here, each task divides its split into chunks and finds record boundaries for both possible initial
states: inside and outside quotes. A window over these offsets resolves the actual state.
Records that span chunks are reassembled in a small shuffle; all others are parsed in place.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    length,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from metricworks.operators.joins import join_lookup
from metricworks.operators.reshape import explode_labelled_rows
from metricworks.sources.csv_records import (
    RECORD_MB,
    SCANNED_CHUNKS_DDL,
    fields_ddl,
    parse_chunks,
    scan_chunks,
)
from metricworks.sources.deliveries import DeliveredFiles
from metricworks.sources.file_chunks import CHUNK_KEY, file_order_window, read_lines
from metricworks.sources.scratch import materialize

_CSV_GLOB = "*.[cC][sS][vV]"
# Common separators in CSV exports, most likely first.
_SEPARATORS = ",;\t|"


def read_csv_text(
    spark: SparkSession,
    folder: str,
    header: Sequence[str] | None = None,
    multiline: bool = True,
    record_mb: int = RECORD_MB,
    separator: str = ",",
) -> DataFrame:
    """Read a folder's UTF-8 CSV files into string columns named after the header.

    Every file must start with ``header``, which defaults to the header of an arbitrary file. A
    header mismatch, an incorrect field count, or a quote not closed within ``record_mb`` megabytes
    fails the job with an error naming the file. Empty lines and zero-byte files are skipped.

    Chunks are materialized eagerly, so the result is cheap to reuse. Disable ``multiline`` for
    files known to have one record per line to use Spark's native parser and skip materialization.
    ``separator`` must be a single ASCII character; see ``detect_separator``.
    """
    if len(separator) != 1 or not separator.isascii() or separator in '"\\\r\n\0':
        raise ValueError(f"{separator!r} cannot separate fields")
    files = DeliveredFiles.of(spark, folder, _CSV_GLOB)
    if not multiline:
        header = header or _parse_first_record(
            _read_first_lines(files), folder, separator
        )
        schema = StructType([StructField(name, StringType()) for name in header])
        return files.reader.option("sep", separator).csv(
            files.paths,
            schema,
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            escape='"',
        )
    chunks = _build_record_aligned_chunks(read_lines(files), record_mb, separator)
    header_chunks = chunks.where("has_header").select("content")
    header = list(header or _parse_first_record(header_chunks, folder, separator))
    parse = partial(parse_chunks, header=header, separator=separator)
    return chunks.mapInArrow(parse, fields_ddl(header)).toDF(*header)


def detect_separator(spark: SparkSession, folder: str) -> str:
    """Detect the separator from the unquoted text in the first line of a header.

    Tries comma, semicolon, tab and pipe in that order, defaulting to comma. Sampling one file is
    enough because loading rejects any file whose header parses differently.
    """
    lines = _read_first_lines(DeliveredFiles.of(spark, folder, _CSV_GLOB)).take(1)
    unquoted = b"".join(part for (line,) in lines for part in line.split(b'"')[::2])
    return next((sep for sep in _SEPARATORS if sep.encode() in unquoted), ",")


def _read_first_lines(files: DeliveredFiles) -> DataFrame:
    is_empty = col("line").isin(b"", b"\r")
    return read_lines(files).where((col("split") == 0) & ~is_empty).select("line")


def _parse_first_record(contents: DataFrame, folder: str, separator: str) -> list[str]:
    for (content,) in contents.take(1):
        stream = io.StringIO(content.decode(errors="replace"), "")
        for fields in filter(None, csv.reader(stream, delimiter=separator)):
            return fields
    raise FileNotFoundError(f"{folder} holds no CSV file with a header")


def _build_record_aligned_chunks(
    lines: DataFrame, record_mb: int, separator: str
) -> DataFrame:
    """Return ``(file, has_header, content)`` chunks with each record intact in exactly one."""
    schema = StructType.fromDDL(SCANNED_CHUNKS_DDL)
    observation = Observation()
    scan = partial(scan_chunks, schema=to_arrow_schema(schema), separator=separator)
    chunks = lines.mapInArrow(scan, schema)
    open_quote_count = count_if(col("last_end") < col("size")).alias("left_open")
    chunks = materialize(chunks.observe(observation, open_quote_count), large_rows=True)
    if not observation.get["left_open"]:
        return chunks.select("file", "has_header", "content")

    boundaries = materialize(_find_quoted_boundaries(chunks.drop("content")))
    _require_bounded_records(boundaries, record_mb)
    contents = chunks.select(*CHUNK_KEY, "has_header", "content")
    joined = join_lookup(contents, boundaries, CHUNK_KEY, "left", most_per_key=1)
    trimmed = coalesce(_slice_content(col("start"), col("stop")), "content").alias(
        "content"
    )

    fragment = struct(
        "split", "number", _slice_content(col("start"), col("stop")).alias("bytes")
    )
    sorted_parts = sort_array(collect_list(fragment))["bytes"]
    reassembled = (
        _record_fragments(joined, keep=[*CHUNK_KEY, "content"])
        .groupBy("file", "record")
        .agg(
            aggregate(sorted_parts, lit(b""), lambda acc, x: concat(acc, x)).alias(
                "content"
            )
        )
        .select("file", (col("record") == 0).alias("has_header"), "content")
    )
    return (
        joined.select("file", "has_header", trimmed)
        .where(length("content") > 0)
        .union(reassembled)
    )


def _find_quoted_boundaries(chunks: DataFrame) -> DataFrame:
    """Find chunks that start or end inside quotes.

    ``start`` and ``stop`` delimit the chunk's complete records. ``closings`` is a per-file running
    count of chunks in which a record ends. Quote state propagates between chunks the same way it
    does between lines in ``find_record_ends``.
    """
    window, size = file_order_window(), col("size")
    open_if_outside = col("last_end") < size
    open_if_inside = col("last_end_inside") < size
    reset_state = when(
        open_if_outside == open_if_inside, open_if_outside.cast("int") + col("flips")
    )
    last_reset_state = zeroifnull(last(reset_state, ignorenulls=True).over(window))
    starts_inside = lag("ends_inside", default=False).over(window)
    stop = when(starts_inside, col("last_end_inside")).otherwise(col("last_end"))
    return (
        chunks.withColumn(
            "flips", count_if(open_if_outside & ~open_if_inside).over(window)
        )
        .withColumn("ends_inside", (last_reset_state + col("flips")) % 2 == 1)
        .select(
            *CHUNK_KEY,
            size,
            when(starts_inside, col("first_end_inside")).otherwise(0).alias("start"),
            stop.alias("stop"),
        )
        .withColumn("closings", count_if(col("stop") > 0).over(window))
        .where((col("start") > 0) | (col("stop") < size))
    )


def _record_fragments(boundaries: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the offsets of each chunk head or tail that belongs to a multi-chunk ``record``."""
    start, stop, size, closings = map(col, ("start", "stop", "size", "closings"))
    fragments = {
        "head": {"record": closings - 1, "start": lit(0), "stop": start},
        "tail": {"record": closings, "start": stop, "stop": size},
    }
    return explode_labelled_rows(boundaries, "end", fragments, keep).where(start < stop)


def _require_bounded_records(boundaries: DataFrame, record_mb: int) -> None:
    is_too_long = F.sum(col("stop") - col("start")) > record_mb << 20
    is_unclosed = ~bool_or(col("end") == "head")
    records = _record_fragments(boundaries, ["file"]).groupBy("file", "record")
    if (
        invalid := records.agg((is_too_long | is_unclosed).alias("faulty"))
        .where("faulty")
        .head()
    ):
        raise ValueError(
            f"cannot load {unquote(invalid.file)}: a quote is not closed within {record_mb} MB"
        )


def _slice_content(start: Column, stop: Column) -> Column:
    return substring("content", start + 1, stop - start)
