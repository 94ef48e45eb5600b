"""Arrow text columns as one flat byte array, and slices of it gathered at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: The ASCII white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes one after another, and where each value starts (one more entry than values).

    Nulls count as empty values.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string()).cast(pa.large_binary())
    else:
        column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices data[start:start + length], one after another, and their offsets."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    index = np.repeat(starts - offsets[:-1], lengths)
    index += np.arange(offsets[-1])
    return data[index], offsets


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary Arrow column over flat bytes."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def value_ranges(offsets: np.ndarray, most: int):
    """Ranges of consecutive values that hold about `most` bytes each (a longer value stands alone)."""
    lo, count = 0, len(offsets) - 1
    while lo < count:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
        yield lo, min(hi, count)
        lo = hi
