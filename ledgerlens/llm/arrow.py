"""Running Arrow functions over the partitions of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    return df.mapInArrow(run, schema)


def whole_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 20_000, size: int = 1 << 26
) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal keys is cut in two.

    The input is sorted by ``keys``. A table is given out once it holds ``rows``
    rows or ``size`` bytes, so long texts don't pile up in memory. Beyond that it
    holds no more than twice the longest run and one batch.
    """
    held: list[pa.RecordBatch] = []
    n_rows = n_bytes = 0
    for batch in batches:
        held.append(batch)
        n_rows += batch.num_rows
        n_bytes += batch.nbytes
        if n_rows < rows and n_bytes < size:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        starts = run_starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, int(starts[-1]))
            table = table.slice(int(starts[-1]))
        held, n_rows, n_bytes = table.to_batches(), table.num_rows, table.nbytes
        # A long run is joined a few times, not at each batch.
        rows, size = max(rows, 2 * n_rows), max(size, 2 * n_bytes)
    if n_rows:
        yield pa.Table.from_batches(held).combine_chunks()


def run_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions at which a new run of equal keys begins; keys are not null."""
    if table.num_rows == 0:
        return np.zeros(0, np.int64)
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for name in keys:
        column = table[name]
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    return np.flatnonzero(new)


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A numeric column without nulls as a NumPy array."""
    return column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()


def lists_of(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    """A list column from n + 1 offsets into ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def fixed_bytes(matrix: np.ndarray) -> pa.Array:
    """A binary column whose value i is the bytes of row i of ``matrix``."""
    rows = np.ascontiguousarray(matrix)
    width = rows.dtype.itemsize * rows.shape[1]
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(rows.tobytes())]
    )


def matrix_of(column: pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    """The inverse of ``fixed_bytes``; every value holds ``width`` items."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype).reshape(-1, width)
