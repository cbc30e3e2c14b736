"""Executor-side functions for reading ZIP archives, either whole or from chunks."""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle

from metricworks.sources.csv_records import read_records

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPANS_DDL = "file string, file_bytes bigint, start bigint, stop bigint"
MEMBERS_DDL = f"{SPANS_DDL}, text_bytes bigint"

Batches = Iterator[pa.RecordBatch]


def read_whole_archives(batches: Batches, header: list[str], record_mb: int) -> Batches:
    """Yield the records of all CSV members, given one ``file``, ``content`` row per archive."""
    for row in _iter_rows(batches):
        with _wrap_archive_errors(row["file"]), zipfile.ZipFile(
            io.BytesIO(row["content"])
        ) as archive:
            yield from _read_members(
                archive, range(len(row["content"])), header, record_mb
            )


def locate_directories(batches: Batches) -> Batches:
    """Yield the byte range of each archive's central directory, given its trailing chunks."""
    for file, partial_file in _iter_partial_files(batches):
        with _wrap_archive_errors(file):
            try:
                start = zipfile.ZipFile(partial_file).start_dir
            except _OffsetUnavailableError as error:
                (start,) = error.args
        byte_range = {
            "file": file,
            "file_bytes": partial_file.size,
            "start": start,
            "stop": partial_file.size,
        }
        yield pa.RecordBatch.from_pylist([byte_range])


def list_members(batches: Batches) -> Batches:
    """Yield each CSV member's byte range and uncompressed size, given central directory chunks."""
    for file, partial_file in _iter_partial_files(batches):
        with _wrap_archive_errors(file), zipfile.ZipFile(partial_file) as archive:
            entries = sorted(archive.infolist(), key=attrgetter("header_offset"))
            end_offsets = [
                *(entry.header_offset for entry in entries[1:]),
                archive.start_dir,
            ]
        members = [
            {
                "file": file,
                "file_bytes": partial_file.size,
                "start": entry.header_offset,
                "stop": end_offset,
                "text_bytes": entry.file_size,
            }
            for entry, end_offset in zip(entries, end_offsets)
            if _is_csv(entry)
        ]
        if members:
            yield pa.RecordBatch.from_pylist(members)


def read_spans(batches: Batches, header: list[str], record_mb: int) -> Batches:
    """Yield the CSV records in one byte range of each archive.

    The input must contain the central directory chunks followed by the chunks of that range.
    """
    for file, partial_file in _iter_partial_files(batches):
        with _wrap_archive_errors(file), zipfile.ZipFile(partial_file) as archive:
            yield from _read_members(archive, partial_file.span, header, record_mb)


class _OffsetUnavailableError(LookupError):
    """Raised when reading an offset outside the chunks available to the task."""


class _PartialFile(io.RawIOBase):
    """A file view that buffers the tail and streams one earlier byte range (``span``) once."""

    def __init__(self, chunks: Iterator[dict[str, Any]]):
        tail_chunks = []
        self.span = range(0)
        self._passing = iter(())
        for chunk in chunks:
            if chunk["stop"] < chunk["file_bytes"]:
                self.span = range(chunk["start"], chunk["stop"])
                self._passing = chain([chunk], chunks)
                break
            tail_chunks.append(chunk)
        self.size = tail_chunks[0]["file_bytes"]
        self._end = tail_chunks[0]["offset"], b"".join(
            chunk["content"] for chunk in tail_chunks
        )
        self._current, self._position = (0, b""), 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max((0, self._position, self.size)[whence] + offset, 0)
        return self._position

    def read(self, size: int = -1) -> bytes:
        stop = self.size if size < 0 else min(self._position + size, self.size)
        parts = []
        while self._position < stop:
            offset, content = self._bytes_around(self._position)
            parts.append(content[self._position - offset : stop - offset])
            self._position += len(parts[-1])
        return b"".join(parts)

    def _bytes_around(self, position: int) -> tuple[int, bytes]:
        while True:
            for offset, content in (self._end, self._current):
                if offset <= position < offset + len(content):
                    return offset, content
            if (chunk := next(self._passing, None)) is None:
                raise _OffsetUnavailableError(position)
            self._current = chunk["offset"], chunk["content"]


def _iter_partial_files(batches: Batches) -> Iterator[tuple[str, _PartialFile]]:
    for file, chunks in groupby(_iter_rows(batches), itemgetter("file")):
        yield file, _PartialFile(chunks)


def _iter_rows(batches: Batches) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _read_members(
    archive: zipfile.ZipFile, byte_range: range, header: list[str], record_mb: int
) -> Batches:
    for entry in sorted(archive.infolist(), key=attrgetter("header_offset")):
        if entry.header_offset in byte_range and _is_csv(entry):
            with archive.open(entry) as stream:
                yield from read_records(stream, header, record_mb << 20)


def _is_csv(entry: zipfile.ZipInfo) -> bool:
    return entry.filename.lower().endswith(".csv") and not entry.filename.startswith(
        "__MACOSX/"
    )


@contextmanager
def _wrap_archive_errors(file: str) -> Iterator[None]:
    error_types = (
        OSError,
        EOFError,
        ValueError,
        RuntimeError,
        _OffsetUnavailableError,
        zipfile.BadZipFile,
        zlib.error,
    )
    try:
        yield
    except error_types as error:
        raise ValueError(f"cannot load archive {unquote(file)}: {error}") from error
