"""Vector columns as numpy matrices, and sorted batches cut by key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F


def usable(vector: str) -> F.Column:
    """Whether a vector is there and has no null or non-finite component."""
    v = F.col(vector)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.isNotNull() & ~odd


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def whole_units(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew so that rows with equal first ``keys`` columns stay together."""
    left = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if left is None else [left, batch]).combine_chunks()
        if table.num_rows < 2:
            left = next(iter(table.to_batches()), left)
            continue
        differs = np.zeros(table.num_rows - 1, dtype=bool)
        for k in range(keys):
            value = table.column(k).to_numpy()
            differs |= value[1:] != value[:-1]
        cuts = np.flatnonzero(differs)
        cut = int(cuts[-1]) + 1 if len(cuts) else 0
        if cut:
            yield table.slice(0, cut).combine_chunks().to_batches()[0]
        left = table.slice(cut).combine_chunks().to_batches()[0]
    if left is not None and left.num_rows:
        yield left
