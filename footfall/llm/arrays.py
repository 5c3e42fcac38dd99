"""Helpers for the Arrow and NumPy arrays that a task works on."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
SLICE_ROWS = 256


def iter_byte_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a string or binary column into stretches of about ``size`` bytes, between values."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = [*find_run_starts(ends // size).tolist(), len(column)]
    return (slice(begin, end) for begin, end in pairwise(cuts))


def iter_values(column: pa.Array) -> Iterator[bytes]:
    """The bytes of each value, null as empty, without copying the whole column at once."""
    for part in iter_byte_slices(column):
        yield from column[part].cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a partition as tuples, without copying a whole batch at once."""
    for batch in batches:
        for begin in range(0, len(batch), SLICE_ROWS):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(begin, SLICE_ROWS))
            )


def to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Tuples as one batch."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch([list(column) for column in columns], schema=schema)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, null as empty, and the offsets that bound values."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = values.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The reverse of ``flat_bytes``; ``data`` is not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit word at each position up to the end, where zeros follow."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(words: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit words in which each bit affects all others (SplitMix64's last step)."""
    words = (words ^ words >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ words >> 27) * np.uint64(0x94D049BB133111EB)
    return words ^ words >> 31


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The first position, and each one at which any of ``keys`` changes."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(starts)
