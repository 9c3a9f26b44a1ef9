"""What the operators on embedding vectors share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has a direction that can be compared with others'.

    Null and zero vectors go, and those with null or non-finite components. Vectors of any
    length stay; only those of equal length can be compared.
    """
    x = F.col(column)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    return vectors.where(finite & F.exists(x, lambda v: v != 0))


def by_length(batches: Iterable[pa.RecordBatch], column: str = "vector") -> Iterator[pa.RecordBatch]:
    """The rows of each batch, those with vectors of one length at a time."""
    for batch in batches:
        lengths = pc.list_value_length(batch[column])
        for length in pc.unique(lengths):
            yield batch.filter(pc.equal(lengths, length))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of lists of equal length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of each distinct key of a stream that is sorted by its keys."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch[k].to_numpy() for k in keys])
        starts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        if waiting and any(waiting[-1][k][0].as_py() != batch[k][0].as_py() for k in keys):
            yield pa.concat_batches(waiting)
            waiting = []
        for start, end in zip([0, *starts], [*starts, len(batch)]):
            if start:
                yield pa.concat_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield pa.concat_batches(waiting)
