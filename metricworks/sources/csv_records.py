"""Executor-side functions for finding CSV record boundaries and parsing records.

Parsing uses Arrow because it preserves field values exactly as written.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle

from metricworks.sources.file_chunks import CHUNKS_DDL, iter_chunks

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Default maximum record size. Prevents an unmatched quote from consuming the rest of a file.
RECORD_MB = 16

# Adds record end offsets: the last if the chunk starts outside quotes, and the first and last if
# it starts inside quotes. Each is 0 if no record ends in the chunk.
SCANNED_CHUNKS_DDL = f"""
    {CHUNKS_DDL}, has_header boolean, last_end int, first_end_inside int, last_end_inside int
"""

# A quote only begins quoting at the start of a field; elsewhere it is a literal character.
_QUOTED = r'"(?:[^"]|"")*'
_BARE = r'(?:[^"{separator}\r][^{separator}\r]*)?'
_ENDS_IN_QUOTES = rf'^(?:(?:{_QUOTED}")?{_BARE}[{{separator}}\r])*{_QUOTED}$'


def fields_ddl(header: list[str]) -> str:
    """Return the DDL for parsed records. Names are positional, as headers can have duplicates."""
    return ", ".join(f"{name} string" for name in _field_names(header))


def read_records(
    source: BinaryIO | pa.Buffer,
    header: list[str],
    block_bytes: int,
    has_header: bool = True,
    separator: str = ",",
) -> Iterator[pa.RecordBatch]:
    """Parse UTF-8 CSV into batches of string columns. Each record must fit in ``block_bytes``.

    If ``has_header`` is set, the first record is validated against ``header`` and skipped.
    """
    names = _field_names(header)
    reader = arrow_csv.open_csv(
        source if isinstance(source, pa.Buffer) else _CrlfSafeStream(source),
        arrow_csv.ReadOptions(
            block_size=block_bytes, use_threads=False, column_names=names
        ),
        arrow_csv.ParseOptions(delimiter=separator, newlines_in_values=True),
        arrow_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string())),
    )
    for batch in reader:
        if has_header and len(batch):
            if (
                actual_header := [column[0].as_py() for column in batch.columns]
            ) != header:
                raise ValueError(f"found the header {actual_header}, not {header}")
            batch, has_header = batch.slice(1), False
        yield batch


def parse_chunks(
    batches: Iterator[pa.RecordBatch], header: list[str], separator: str
) -> Iterator[pa.RecordBatch]:
    """Parse record-aligned ``(file, has_header, content)`` chunks into record batches."""
    for batch in batches:
        for file, has_header, content in zip(
            batch["file"], batch["has_header"], batch["content"]
        ):
            # Prepend an empty line so leading field bytes are not mistaken for a byte order mark.
            buffer = pa.py_buffer(b"\n" + content.as_py())
            try:
                yield from read_records(
                    buffer, header, len(buffer), has_header.as_py(), separator
                )
            except ValueError as error:
                raise ValueError(
                    f"cannot load {unquote(file.as_py())}: {error}"
                ) from error


def scan_chunks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, separator: str
) -> Iterator[pa.RecordBatch]:
    """Convert a task's lines to ``SCANNED_CHUNKS_DDL`` rows with the matching Arrow ``schema``."""
    files_with_header = set()
    for chunk, lines in iter_chunks(batches):
        expects_header = chunk["split"] == 0 and chunk["file"] not in files_with_header
        if has_header := expects_header and bool(chunk["content"].strip(b"\r\n")):
            files_with_header.add(chunk["file"])
        has_quotes = b'"' in chunk["content"]
        ends_if_outside, ends_if_inside = (
            find_record_ends(lines, separator) if has_quotes else ([chunk["size"]], [])
        )
        metadata = {
            "has_header": has_header,
            "last_end": max(ends_if_outside, default=0),
            "first_end_inside": min(ends_if_inside, default=0),
            "last_end_inside": max(ends_if_inside, default=0),
        }
        yield pa.RecordBatch.from_pylist([chunk | metadata], schema)


def find_record_ends(
    lines: pa.Array, separator: str = ","
) -> tuple[list[int], list[int]]:
    """Return record end offsets for both initial states: outside quotes, then inside quotes.

    Each line resets the quote state to a fixed value, preserves it, or toggles it. The state after
    any line is therefore determined by the last reset and the number of toggles since.
    """
    quote_prefixed = pc.binary_join_element_wise(b'"', lines, b"")
    open_quote_pattern = _ENDS_IN_QUOTES.format(separator=rf"\x{ord(separator):02x}")
    open_if_outside, open_if_inside = (
        pc.match_substring_regex(variant, open_quote_pattern).to_numpy(
            zero_copy_only=False
        )
        for variant in (lines, quote_prefixed)
    )
    toggle_parity = np.logical_xor.accumulate(open_if_outside & ~open_if_inside)
    is_reset = open_if_outside == open_if_inside
    last_reset_index = np.maximum.accumulate(
        np.where(is_reset, np.arange(len(lines)), -1)
    )
    line_ends = np.cumsum(pc.binary_length(lines).to_numpy() + 1)

    def get_end_offsets(starts_inside: bool) -> list[int]:
        reset_state = np.append(open_if_outside ^ toggle_parity, starts_inside)[
            last_reset_index
        ]
        return line_ends[reset_state == toggle_parity].tolist()

    return get_end_offsets(False), get_end_offsets(True)


class _CrlfSafeStream(io.RawIOBase):
    """A stream that never splits CRLF across reads, as Arrow would drop the LF even in quotes."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._held = stream, b""

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        block, self._held = self._held + self._stream.read(size - len(self._held)), b""
        if len(block) > 1 and block.endswith(b"\r"):
            block, self._held = block[:-1], b"\r"
        return block


def _field_names(header: list[str]) -> list[str]:
    return [f"field_{index}" for index in range(len(header))]
