"""Groups of rows inside sorted partitions, without a call per group from Spark."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _changes(column: pa.ChunkedArray) -> np.ndarray:
    """Places where a column's value differs from the row before; NULL equals NULL."""
    before, after = column.slice(0, len(column) - 1), column.slice(1)
    differs = pc.fill_null(pc.not_equal(before, after), False).to_numpy(zero_copy_only=False)
    return differs | (before.is_null().to_numpy() != after.is_null().to_numpy())


def key_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, each as one table, however the batches cut them.

    The partition must hold all rows of a key, sorted by the keys. Only the run
    that is being read is kept.
    """
    kept: list[pa.RecordBatch] = []

    def last_key(batch: pa.RecordBatch, row: int) -> tuple:
        return tuple(batch.column(k)[row].as_py() for k in keys)

    for batch in batches:
        if not batch.num_rows:
            continue
        if kept and last_key(kept[-1], kept[-1].num_rows - 1) != last_key(batch, 0):
            yield pa.Table.from_batches(kept).combine_chunks()
            kept = []
        changed = np.zeros(max(0, batch.num_rows - 1), bool)
        for k in keys if batch.num_rows > 1 else ():
            changed |= _changes(pa.chunked_array([batch.column(k)]))
        begin = 0
        for end in np.flatnonzero(changed) + 1:
            kept.append(batch.slice(begin, end - begin))
            yield pa.Table.from_batches(kept).combine_chunks()
            kept, begin = [], int(end)
        kept.append(batch.slice(begin))
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()


def whole_runs(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """The rows of a partition in tables of many runs each, none of which is cut.

    A table has at most ``rows`` rows, or is one longer run. The partition must hold
    all rows of a key, sorted by it; the key is a number and never NULL.
    """
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*kept, batch])
        borders = np.flatnonzero(np.diff(table.column(key).to_numpy())) + 1
        begin = 0
        while table.num_rows - begin > rows:
            low, high = np.searchsorted(borders, [begin, begin + rows], "right")
            if low == len(borders):
                break
            end = int(borders[max(low, high - 1)])
            yield table.slice(begin, end - begin)
            begin = end
        kept = table.slice(begin).to_batches()
    if kept:
        yield pa.Table.from_batches(kept)
