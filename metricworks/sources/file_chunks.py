"""Read large files in parallel as byte chunks using Spark's text source.

The text source splits files across tasks and uses the cluster's file systems and credentials. With
an explicit line separator, it preserves all other bytes. Restoring the separators yields
line-aligned chunks of the original file, whether it is text or binary.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col

from metricworks.sources.deliveries import DeliveredFiles

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_KEY = ["file", "split", "number"]
# ``to_end`` is an upper bound on the bytes from a chunk to the end of an uncompressed file.
CHUNKS_DDL = (
    "file string, split bigint, number int, to_end bigint, size int, content binary"
)

_CHUNK_BYTES = 1 << 20


def read_lines(
    files: DeliveredFiles, pattern: str = "*", threshold_bytes: int = 0
) -> DataFrame:
    """Read lines with file and split metadata from matching files over ``threshold_bytes``."""
    lines = files.reader.text(files.paths, lineSep="\n", pathGlobFilter=pattern)
    return lines.filter(col("_metadata.file_size") > threshold_bytes).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("_metadata.file_size").alias("file_bytes"),
        col("value").cast("binary").alias("line"),
    )


def iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, Any], pa.Array]]:
    """Group a task's ``read_lines`` output into chunks of about 1 MB.

    Yields each ``CHUNKS_DDL`` row with its lines. A file's last line always ends with a line feed,
    even if the original did not.
    """
    chunk_counts, bytes_read = Counter(), Counter()
    for batch in batches:
        lines = batch["line"].cast(pa.binary())
        keys = [
            batch["file"].dictionary_encode().indices.to_numpy(),
            batch["split"].to_numpy(),
            np.cumsum(pc.binary_length(lines).to_numpy() + 1) // _CHUNK_BYTES,
        ]
        starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0)).tolist()
        for start, stop in pairwise([*starts, len(lines)]):
            file, split, file_bytes = (
                column[start].as_py() for column in batch.columns[:3]
            )
            joined = pc.binary_join(
                pa.ListArray.from_arrays([start, stop], lines), b"\n"
            )
            content = joined[0].as_py() + b"\n"
            chunk_key = {
                "file": file,
                "split": split,
                "number": chunk_counts[file, split],
            }
            bytes_left = file_bytes - split - bytes_read[file, split]
            chunk_counts[file, split] += 1
            bytes_read[file, split] += len(content)
            yield chunk_key | {
                "to_end": bytes_left,
                "size": len(content),
                "content": content,
            }, lines[start:stop]


def chunk_rows(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert a task's lines to ``CHUNKS_DDL`` rows with the matching Arrow ``schema``."""
    for chunk, _ in iter_chunks(batches):
        yield pa.RecordBatch.from_pylist([chunk], schema)


def file_order_window() -> WindowSpec:
    """Return a window over each file's chunks in file order.

    Drop ``content`` before applying it, because all of a file's chunks go to a single task.
    """
    return Window.partitionBy("file").orderBy("split", "number")
