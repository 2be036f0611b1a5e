"""Small helpers for Arrow batches inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_TEXT_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = MAX_TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``max_bytes`` at most
    (a single larger value makes a batch of its own)."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    return_freed_memory()


def return_freed_memory() -> None:
    """Python workers serve many tasks; what this one has freed goes back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library keeps it otherwise
    if trim:
        trim(0)


def binary_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values: the bytes of ``values[bounds[i]:bounds[i + 1]]`` for each i."""
    values = np.ascontiguousarray(values)
    offsets = np.asarray(bounds, dtype=np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def list_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Lists: ``values[bounds[i]:bounds[i + 1]]`` for each i."""
    return pa.ListArray.from_arrays(pa.array(np.asarray(bounds, dtype=np.int32)), pa.array(values))


def of_schema(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """A batch of ``schema`` from arrays of compatible types."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
    return pa.RecordBatch.from_arrays(
        [a if a.type == f.type else a.cast(f.type) for a, f in zip(arrays, schema)], schema=schema)
