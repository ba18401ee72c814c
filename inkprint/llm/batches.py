"""Executor-side helpers for Arrow record batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_ROW_OVERHEAD_BYTES = 200


def values(column: pa.Array) -> Iterator[Any]:
    """Lazily convert a column to Python values, avoiding a second copy of all its strings."""
    return (value.as_py() for value in column)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, max_bytes: int = 4 << 20
) -> Batches:
    """Convert Python rows to size-limited batches, estimating row size from the last field."""
    buffer = []
    n_bytes = 0
    row_type = pa.struct(schema)
    for row in rows:
        buffer.append(row)
        n_bytes += len(row[-1] or b"") + _ROW_OVERHEAD_BYTES
        if n_bytes >= max_bytes:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), dtype=bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def rebatch_by_group(batches: Batches, key_col: str, batch_size: int) -> Batches:
    """Resize batches sorted by ``key_col`` to about ``batch_size`` rows, keeping groups intact."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), batch_size):
            combined = pa.concat_batches([*pending, batch.slice(offset, batch_size)])
            last_group_start = find_run_starts(combined[key_col].to_numpy())[-1]
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    yield from pending


def split_batches_by_bytes(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches so that each holds at most ``max_bytes`` of text, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        yield from map(batch.slice, starts, np.diff(starts, append=len(batch)))


def coalesce_batches(batches: Batches, batch_size: int) -> Batches:
    """Concatenate small batches into batches of about ``batch_size`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= batch_size:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find each entry's root by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents
