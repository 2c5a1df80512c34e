"""Packing vectors into blocks, shared by the vector joins.

Vectors come as ``vec_id`` and ``embedding``. A vector that is NULL or holds a
NULL or non-finite component takes no part. Only vectors of equal length can be
compared, so each length is joined apart. Sorted rows are packed into blocks of a fixed number of
vectors, so a group of any size is spread over as many tasks as its size asks
for, and each task works on whole matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))), F.lit(False))


def lengths(vectors: DataFrame) -> list[int]:
    """The lengths that vectors have; a table holds few."""
    return sorted(r["n"] for r in vectors.select(F.size("embedding").alias("n")).distinct().collect())


def sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """Up to ``rows`` vectors of one length, picked by a hash of their ids."""
    picked = vectors.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).collect()
    return np.array([r["embedding"] for r in picked], dtype=np.float64).reshape(len(picked), -1 if picked else 0)


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column of equal lengths."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(batches: Iterator[pa.RecordBatch], group: list[str], size: int, block: Callable[[pa.Table], dict]) -> Iterator[pa.RecordBatch]:
    """One row per ``size`` consecutive rows of equal ``group``, described by ``block``."""
    held: list[pa.RecordBatch] = []
    key = None

    def flush() -> Iterator[pa.RecordBatch]:
        if held:
            row = {g: held[0].column(g).slice(0, 1) for g in group}
            row |= {name: pa.array([value]) for name, value in block(pa.Table.from_batches(held)).items()}
            yield pa.RecordBatch.from_pydict(row)
            held.clear()

    for batch in batches:
        keys = list(zip(*(batch.column(g).to_pylist() for g in group)))
        at = 0
        while at < len(keys):
            room = size - sum(map(len, held))
            if keys[at] != key or not room:
                yield from flush()
                key, room = keys[at], size
            end = at
            while end < len(keys) and end - at < room and keys[end] == key:
                end += 1
            held.append(batch.slice(at, end - at))
            at = end
    yield from flush()
