"""Utilities for applying NumPy and Arrow functions to text columns in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricworks.functions.columns import ColumnOrName, as_column
from metricworks.llm.tables import pack_row, unpack_row

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20

TextFunction = Callable[..., Sequence]


def with_computed_columns(
    df: DataFrame, compute_fn: TextFunction, texts: Sequence[ColumnOrName], ddl: str
) -> DataFrame:
    """Apply ``compute_fn`` to the ``texts`` columns and add the outputs declared in ``ddl``.

    ``compute_fn`` receives one Arrow array per string or binary column, with nulls replaced by
    empty values, and returns one sequence per output column. Only the text columns are serialised
    to Python. Output columns overwrite existing columns with the same name.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            # Spark passes a single input column as an array rather than a tuple.
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start, stop in iter_slice_bounds(sum(map(byte_lengths, columns))):
                values = compute_fn(
                    *[fill_null_texts(column[start:stop]) for column in columns]
                )
                arrays = [
                    pa.array(value, field.type) for value, field in zip(values, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Python workers are reused, so release unused Arrow memory for the next task.
        pa.default_memory_pool().release_unused()

    # Wrap the UDF in explode so it is evaluated once, even if a downstream filter uses its result.
    result_col = explode(array(compute_udf(*map(as_column, texts)))).alias("new")
    return unpack_row(
        pack_row(df, result_col), **{name: col("new")[name] for name in schema.names}
    )


def iter_text_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield size-bounded batch slices, each paired with its null-filled ``text`` column."""
    for batch in batches:
        for start, stop in iter_slice_bounds(byte_lengths(batch["text"])):
            batch_slice = batch.slice(start, stop - start)
            yield batch_slice, fill_null_texts(batch_slice["text"])


def iter_slice_bounds(
    sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return consecutive slice bounds. Each slice is under ``limit``, excluding its last row."""
    # A fixed per-row overhead also caps the number of empty texts in a slice.
    costs = sizes.astype(np.int64) + 64
    slice_ids = (np.cumsum(costs) - costs) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def fill_null_texts(texts: pa.Array) -> pa.Array:
    """Cast to Arrow ``string`` or ``binary`` and replace nulls with empty values."""
    if texts.type in (pa.binary(), pa.large_binary()):
        return texts.cast(pa.binary()).fill_null(b"")
    return texts.cast(pa.string()).fill_null("")


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the end offset."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, offsets.astype(np.int64) - offsets[0]


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def word_bounds(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values, split at text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    np.logical_and(word_mask[:-1], word_mask[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    return (
        np.flatnonzero(word_mask > continues_word[:-1]),
        np.flatnonzero(word_mask > continues_word[1:]) + 1,
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return offsets into the flattened values, including the end offset. Nulls count as empty."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the ``content`` buffer and byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
