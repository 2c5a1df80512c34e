"""Exact top-k search by inner product with a Voronoi join.

Vectors become integers, floor(64 x) for each component, and a query's score for
a candidate is the inner product of the two. The join avoids comparing every
query with every vector:

1. A bounded set of pivots divides queries and data into Voronoi cells, each
   described by its size, its radius and its pivot.
2. For each query cell, the summaries give a score that at least k candidates
   are sure to reach, and for each data cell a score that none of its vectors
   can exceed. A data cell is sent to a query cell only if the second is not
   below the first.
3. Both sides are packed into blocks of bounded size, so a crowded cell is
   shared out over many tasks. Each task keeps the best k of its blocks, and a
   last step takes the best k of those.

Of equal integer vectors only the k + 1 smallest ids can be in any result, so
a vector that a third of the table repeats stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import stored
from bazaar.llm.vectors import finite, lengths, matrix, packed, sample

PIVOTS = 128
DATA_BLOCK = 2048
QUERY_BLOCK = 512
BLOCKS_PER_TASK = 64
NONE = -(2**62)  # below any score or rank
RESULT = "query_id long, vec_id long, score long"


def _to_bytes(ints: np.ndarray) -> bytes:
    """Row-major numbers, in two bytes each where all of them fit."""
    return ints.astype("<i2" if np.abs(ints).max(initial=0) < 2**15 else "<f8").tobytes()


def _from_bytes(data: bytes, numbers: int) -> np.ndarray:
    return np.frombuffer(data, "<i2" if len(data) == 2 * numbers else "<f8").astype(np.float64)


def _cells(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot of each vector and the distance to it."""
    squares = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(axis=1)
    cell = squares.argmin(axis=1)
    return cell, np.linalg.norm(vectors - pivots[cell], axis=1)


def needed_cells(pivots: np.ndarray, queries: dict[int, float], data: dict[int, tuple[int, float]], k: int) -> list[tuple[int, int]]:
    """(query cell, data cell) pairs that can hold a result.

    ``queries`` has the radius of each query cell, ``data`` the size and the
    radius of each data cell. For a query within r of pivot p and a vector
    within s of pivot q, the inner product differs from p.q by at most
    r |q| + s |p| + r s.
    """
    cells = sorted(data)
    sizes, radii = np.array([data[c][0] for c in cells]), np.array([data[c][1] for c in cells])
    lengths = np.linalg.norm(pivots, axis=1)
    pairs = []
    for cell, radius in queries.items():
        middle = pivots[cells] @ pivots[cell]
        spread = radius * lengths[cells] + radii * lengths[cell] + radius * radii + 1e-6 * (1 + np.abs(middle))
        order = np.argsort(-(middle - spread))
        # One candidate more than k, as a query may itself be among them.
        enough = np.searchsorted(np.cumsum(sizes[order]), k + 1)
        sure = (middle - spread)[order[enough]] if enough < len(order) else -np.inf
        pairs += [(cell, cells[i]) for i in np.flatnonzero(middle + spread >= sure)]
    return pairs


class _Best:
    """The best k candidates so far for each query of a block."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, k: int):
        self.queries, self.vectors, self.k = queries, vectors, k
        self.scores = np.zeros((len(queries), 0), dtype=np.int64)
        self.ids = np.zeros((len(queries), 0), dtype=np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare with a block whose ids ascend."""
        scores = np.rint(self.vectors @ vectors.T).astype(np.int64)
        # Rank by score, then by smaller id, in one number; a query's own row comes last.
        ranks = scores * len(ids) + np.arange(len(ids) - 1, -1, -1)
        ranks[self.queries[:, None] == ids] = NONE
        top = np.argpartition(-ranks, self.k - 1, axis=1)[:, : self.k] if len(ids) > self.k else np.broadcast_to(np.arange(len(ids)), ranks.shape)
        own = np.take_along_axis(ranks, top, axis=1) == NONE
        scores = np.concatenate([self.scores, np.where(own, NONE, np.take_along_axis(scores, top, axis=1))], axis=1)
        ids = np.concatenate([self.ids, ids[top]], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores, self.ids = np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)

    def rows(self) -> pa.RecordBatch:
        kept = self.scores != NONE
        queries = np.broadcast_to(self.queries[:, None], kept.shape)
        return pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (queries, self.ids, self.scores)], names=["query_id", "vec_id", "score"])


def _blocks(vectors: DataFrame, size: int, area: str) -> DataFrame:
    """Rows of equal cell packed into blocks, ids ascending in each."""

    def describe(rows: pa.Table) -> dict:
        ids = rows["vec_id"].to_numpy()
        order = np.argsort(ids)
        return {"block": int(ids.min()), "ids": ids[order].astype("<i8").tobytes(), "data": _to_bytes(matrix(rows["ints"].combine_chunks())[order])}

    ordered = vectors.select("cell", "vec_id", "ints").repartitionByRange("cell", "vec_id").sortWithinPartitions("cell", "vec_id")
    return stored(ordered.mapInArrow(lambda batches: packed(batches, ["cell"], size, describe), "cell int, block long, ids binary, data binary"), area)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows of ``vectors`` for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; a query's own id is no candidate for
    it. Equal scores go to the smaller id. A query is compared with the vectors of
    its own length. Vectors that are NULL or hold NULL or non-finite components take
    no part. Scores are exact up to 2^53.
    """
    usable = [v.where(finite(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding") for v in (vectors, queries)]
    found = [_top_k(*[v.where(F.size("embedding") == n) for v in usable], k) for n in lengths(usable[1]) if n]
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")


def _top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """:func:`top_k` for vectors and queries of one length that all take part."""
    spark, usable = vectors.sparkSession, (vectors, queries)
    some = np.unique(np.floor(64 * sample(vectors, 8 * PIVOTS)), axis=0)
    if not some.size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Cells of about one block each, up to the bound on pivots.
    pivots = np.random.default_rng(5).permutation(some)[: min(PIVOTS, 1 + usable[0].count() // DATA_BLOCK)]
    dims = pivots.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ints = np.floor(64 * matrix(batch.column("embedding")).astype(np.float64))
                cell, distance = _cells(ints, pivots)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cell.astype(np.int32)), pa.array(distance), pa.array(list(ints))], names=["vec_id", "cell", "distance", "ints"])

    placed = [v.mapInArrow(place, "vec_id long, cell int, distance double, ints array<double>") for v in usable]
    first = F.row_number().over(Window.partitionBy("ints").orderBy("vec_id"))
    data = stored(placed[0].withColumn("copy", first).where(F.col("copy") <= k + 1).drop("copy"), "knn-data")
    asked = stored(placed[1], "knn-queries")

    summary = {r["cell"]: (r["n"], r["r"]) for r in data.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("r")).collect()}  # a row per pivot
    radii = {r["cell"]: r["r"] for r in asked.groupBy("cell").agg(F.max("distance").alias("r")).collect()}
    needed = spark.createDataFrame([(int(q), int(d)) for q, d in needed_cells(pivots, radii, summary, k)], "q_cell int, cell int")

    data_blocks, query_blocks = _blocks(data, DATA_BLOCK, "knn-data-blocks"), _blocks(asked, QUERY_BLOCK, "knn-query-blocks")
    shares = max(1, data_blocks.count() // BLOCKS_PER_TASK)
    wanted = query_blocks.select(F.col("cell").alias("q_cell"), F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
    work = (
        wanted.join(F.broadcast(needed), "q_cell")  # at most PIVOTS squared narrow rows
        .join(data_blocks, "cell")
        .withColumn("share", F.pmod(F.xxhash64("block"), F.lit(shares)))
        .repartition("q_cell", "q_block", "share")
        .sortWithinPartitions("q_cell", "q_block", "share")
        .select("q_cell", "q_block", "q_ids", "q_data", "ids", "data")
    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, at = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if (row["q_cell"], row["q_block"]) != at:
                    if best:
                        yield best.rows()
                    at = row["q_cell"], row["q_block"]
                    ids = np.frombuffer(row["q_ids"], "<i8")
                    best = _Best(ids, _from_bytes(row["q_data"], len(ids) * dims).reshape(len(ids), dims), k)
                ids = np.frombuffer(row["ids"], "<i8")
                best.add(ids, _from_bytes(row["data"], len(ids) * dims).reshape(len(ids), dims))
        if best:
            yield best.rows()

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return work.mapInArrow(solve, RESULT).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
