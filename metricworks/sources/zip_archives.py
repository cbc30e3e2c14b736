"""Read CSV files inside ZIP archives, which Spark's built-in readers cannot decompress.

All I/O goes through Spark data sources, so any file system the cluster can read is supported. A
small archive is decompressed by the task that reads it. A large archive is stored in chunks: its
central directory is read from the trailing chunks, its members are assigned to tasks by size, and
each task receives the chunks containing its members. Members are decompressed block by block and
never fully loaded into memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricworks.operators.joins import join_lookup
from metricworks.operators.ordering import running_totals
from metricworks.sources import zip_members
from metricworks.sources.csv_records import RECORD_MB, fields_ddl
from metricworks.sources.deliveries import DeliveredFiles
from metricworks.sources.file_chunks import (
    CHUNK_KEY,
    CHUNKS_DDL,
    chunk_rows,
    file_order_window,
    read_lines,
)
from metricworks.sources.scratch import materialize, materialize_observed
from metricworks.sources.storage import Folder

ARCHIVE_GLOB = "*.[zZ][iI][pP]"
# Default size limit, in megabytes, for reading an archive in a single task.
MAX_WHOLE_ARCHIVE_MB = 32

_MIN_TASK_BYTES = 4 << 20
_MAX_TASK_BYTES = 128 << 20
# Large enough for the end-of-central-directory records plus a maximum-length comment.
_TAIL_BYTES = 1 << 17
# Bin size for the range join of chunks to byte ranges, to avoid a cross join within each archive.
_RANGE_BIN_BYTES = 64 << 20


def read_zipped_csv_text(
    spark: SparkSession,
    folder: str,
    header: Sequence[str],
    record_mb: int = RECORD_MB,
    whole_mb: int = MAX_WHOLE_ARCHIVE_MB,
    pattern: str = ARCHIVE_GLOB,
) -> DataFrame:
    """Read all CSV files from the archives in ``folder`` matching ``pattern``, as string columns.

    A corrupt archive, a file that does not start with ``header`` or a record over ``record_mb``
    megabytes fails the job with an error naming the archive. Archives over ``whole_mb`` megabytes
    are split across tasks, which produces the same rows. Triggers Spark jobs when called.
    """
    files = DeliveredFiles.of(spark, folder, pattern)
    max_whole_bytes = whole_mb << 20
    archives_df = files.reader.load(
        files.paths, "binaryFile", pathGlobFilter=pattern
    ).select(
        col("_metadata.file_path").alias("file"),
        col("length").alias("file_bytes"),
        "content",
    )
    is_large = col("file_bytes") > max_whole_bytes
    archive_count, large_count = archives_df.agg(count("*"), count_if(is_large)).first()
    _require_non_empty_archives(Folder(spark, folder), pattern, archive_count)

    options = {"header": list(header), "record_mb": record_mb}
    ddl = fields_ddl(list(header))
    read_whole = partial(zip_members.read_whole_archives, **options)
    records_df = archives_df.where(~is_large).mapInArrow(read_whole, ddl)
    if large_count:
        lines = read_lines(files, pattern, max_whole_bytes)
        task_chunks_df = _assign_chunks_to_tasks(
            archives_df.where(is_large).drop("content"), _FileChunks(lines)
        )
        records_df = records_df.union(
            task_chunks_df.mapInArrow(partial(zip_members.read_spans, **options), ddl)
        )
    return records_df.toDF(*header)


class _FileChunks:
    """Materialized file chunks that can be looked up by byte range."""

    def __init__(self, lines: DataFrame):
        schema = StructType.fromDDL(CHUNKS_DDL)
        chunks_df = lines.mapInArrow(
            partial(chunk_rows, schema=to_arrow_schema(schema)), schema
        )
        self._contents = materialize(chunks_df, large_rows=True)
        end = F.sum("size").over(file_order_window())
        offsets_df = self._contents.withColumns(
            {"offset": end - col("size"), "end": end}
        )
        self._places = materialize(offsets_df.drop("size", "content"))

    def covering(self, ranges_df: DataFrame) -> DataFrame:
        """Join each byte range to the chunks it overlaps, adding ``content`` and ``offset``."""
        overlaps_df = (
            _explode_range_bins(ranges_df, "start", "stop")
            .join(
                _explode_range_bins(self._places, "offset", "end"), ["file", "stretch"]
            )
            .where((col("offset") < col("stop")) & (col("start") < col("end")))
            .drop("stretch", "end")
            .distinct()
        )
        overlaps_df, metrics = materialize_observed(overlaps_df, reach=F.max("to_end"))
        # Central directories are at the end of each archive, so their lookups skip most chunks.
        candidates_df = self._contents.where(
            col("to_end") <= lit(metrics["reach"])
        ).drop("to_end")
        return join_lookup(candidates_df, overlaps_df, CHUNK_KEY, most_per_key=1)


def _assign_chunks_to_tasks(archives_df: DataFrame, chunks: _FileChunks) -> DataFrame:
    """Partition chunks by task, with each archive's central directory before its members."""
    file_size = col("file_bytes")
    tails_df = archives_df.withColumns(
        {"start": greatest(file_size - _TAIL_BYTES, lit(0)), "stop": file_size}
    )
    central_dirs_df = materialize(
        _sort_in_read_order(chunks.covering(tails_df).repartition("file")).mapInArrow(
            zip_members.locate_directories, zip_members.SPANS_DDL
        )
    )
    members_df = _sort_in_read_order(
        chunks.covering(central_dirs_df).repartition("file")
    ).mapInArrow(zip_members.list_members, zip_members.MEMBERS_DDL)
    cumulative_df = running_totals(members_df, ["text_bytes"], ["file", "start"])
    member_count, total_bytes = cumulative_df.agg(
        count("*"), zeroifnull(F.sum("text_bytes"))
    ).first()
    task_count = _estimate_task_count(
        archives_df.sparkSession, member_count, total_bytes
    )
    # Split the cumulative uncompressed size evenly across tasks and assign members by midpoint.
    midpoint = col("text_bytes_through") - col("text_bytes") / 2
    task_id = (midpoint * task_count / (total_bytes + 1)).cast("int").alias("task")
    member_ranges_df = cumulative_df.groupBy("file", file_size, task_id).agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    ranges_df = member_ranges_df.unionByName(
        member_ranges_df.select("file", "task").join(central_dirs_df, "file")
    )
    return _sort_in_read_order(
        chunks.covering(ranges_df).repartitionById(task_count, "task")
    )


def _explode_range_bins(
    ranges_df: DataFrame, start_col: str, stop_col: str
) -> DataFrame:
    first_bin, last_bin = (
        floor(col(name) / _RANGE_BIN_BYTES) for name in (start_col, stop_col)
    )
    return ranges_df.withColumn("stretch", explode(sequence(first_bin, last_bin)))


def _sort_in_read_order(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.sortWithinPartitions("file", desc("stop"), "offset")


def _estimate_task_count(
    spark: SparkSession, member_count: int, total_bytes: int
) -> int:
    """Estimate the task count as Spark does for file splits, using clamped bytes per core."""
    bytes_per_core = total_bytes / spark.sparkContext.defaultParallelism
    bytes_per_task = min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    return max(1, min(member_count, round(total_bytes / bytes_per_task)))


def _require_non_empty_archives(
    folder: Folder, pattern: str, scanned_count: int
) -> None:
    """Raise on a zero-byte archive, which Spark's file scans would silently skip."""
    if folder.count_matching(pattern) > scanned_count:
        for name in folder.empty_files(pattern):
            raise ValueError(
                f"cannot load archive {folder.location}/{name}: it has no bytes"
            )
