"""Groups of a sorted partition, a bounded number of rows at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """The rows of a partition in tables of about ``rows`` that never cut a group.

    Equal keys must stand together. One group is held whole, however large.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= rows:
            table = pa.Table.from_batches(waiting)
            keys = table[key].to_numpy()
            whole = len(keys) - int(np.argmax(np.append(keys[::-1] != keys[-1], True)))
            if whole:  # the last group may go on
                yield table.slice(0, whole)
            waiting = table.slice(whole).combine_chunks().to_batches()
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting)


def starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and number of rows of each group."""
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return start, np.diff(np.append(start, len(keys)))


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
