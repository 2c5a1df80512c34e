"""Near-duplicate vectors by an epsilon grid order join.

Two vectors of one label are linked if their cosine is at least a threshold,
which for vectors of length 1 is a largest distance epsilon. The join works on
the order of a grid:

1. Equal vectors are counted and joined as one.
2. Each vector is projected on the leading principal axes and gets the grid
   cell, of side epsilon, that it falls into. Axes are fitted on a bounded
   sample; they only decide how much can be skipped, never what is found.
3. Vectors are sorted by label and cell and cut into blocks of consecutive ones.
4. Blocks are paired only if their cells touch on the first axis and the boxes
   around their projections are no further apart than epsilon.
5. Within a pair of blocks the intervals are halved and joined recursively, and
   halves further apart than epsilon are skipped. What remains is compared in
   double precision.

A pair of blocks returns link counts and a spanning set of links, at most one
row per vector, so a group of thousands of near copies never becomes a list of
all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import stored
from bazaar.llm.vectors import finite, lengths, matrix, packed, sample
from bazaar.operators.components import connected_components

AXES = 6
BLOCK = 1024
LEAF = 128
SAMPLE = 4096
SLACK = 1e-6  # on distances of projections, for rounding


def _gap(low_a, high_a, low_b, high_b) -> float:
    """Least distance between two boxes."""
    apart = np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))
    return math.sqrt(float(apart @ apart))


class _Side:
    """One block, with its vectors, their lengths and their projections."""

    def __init__(self, nodes: bytes, copies: bytes, vectors: bytes, places: bytes):
        self.nodes, self.copies = np.frombuffer(nodes, "<i8"), np.frombuffer(copies, "<i8")
        self.vectors = np.frombuffer(vectors, "<f4").reshape(len(self.nodes), -1).astype(np.float64)
        self.lengths = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        self.places = np.frombuffer(places, "<f8").reshape(len(self.nodes), -1)


def _near(a: _Side, b: _Side, least: float, epsilon: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (in ``a``, in ``b``) of all linked vectors; each link once."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    todo = [(0, len(a.nodes), 0, len(b.nodes))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        if same and b1 <= a0:
            continue  # the other half of a block joined with itself
        pa_, pb = a.places[a0:a1], b.places[b0:b1]
        if _gap(pa_.min(axis=0), pa_.max(axis=0), pb.min(axis=0), pb.max(axis=0)) > epsilon + SLACK:
            continue
        if max(a1 - a0, b1 - b0) > LEAF:
            if a1 - a0 >= b1 - b0:
                middle = (a0 + a1) // 2
                todo += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
            else:
                middle = (b0 + b1) // 2
                todo += [(a0, a1, b0, middle), (a0, a1, middle, b1)]
            continue
        cosine = a.vectors[a0:a1] @ b.vectors[b0:b1].T / np.outer(a.lengths[a0:a1], b.lengths[b0:b1])
        i, j = np.nonzero(cosine >= least)
        i, j = i + a0, j + b0
        kept = i < j if same else slice(None)
        found.append((i[kept], j[kept]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _links(a: _Side, b: _Side, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each linked vector: its node, how many it links to, and the smallest node it reaches here."""
    nodes, place = np.unique(np.concatenate([a.nodes[i], b.nodes[j]]), return_inverse=True)
    left, right = place[: len(i)], place[len(i) :]
    counts = np.bincount(left, b.copies[j], len(nodes)) + np.bincount(right, a.copies[i], len(nodes))
    reached = np.arange(len(nodes))
    while True:
        before = reached.copy()
        np.minimum.at(reached, left, before[right])
        np.minimum.at(reached, right, before[left])
        reached = reached[reached]
        if (reached == before).all():
            return nodes, counts.astype(np.int64), nodes[reached]


def link_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Only vectors of equal length and equal label that is not NULL are linked, at a
    cosine of at least ``least_cosine``. Vectors that are NULL, zero or hold a NULL
    or non-finite component link with nothing.
    """
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = vectors.where(F.col("label").isNotNull() & finite(F.col("embedding"))).where(length > 0).select("vec_id", "label", "embedding")
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id")]
    found = [_linked(usable.where(F.size("embedding") == n), least_cosine) for n in lengths(usable)]
    if found:
        linked = reduce(DataFrame.unionByName, found)
        found.append(vectors.join(linked.select("vec_id"), "vec_id", "left_anti").select("vec_id", *alone))
    every = reduce(DataFrame.unionByName, found) if found else vectors.select("vec_id", *alone)
    return every.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _linked(usable: DataFrame, least_cosine: float) -> DataFrame:
    """(vec_id, n_links, component_id) for vectors of one length that all take part."""
    epsilon = math.sqrt(2 - 2 * least_cosine)
    some = sample(usable, SAMPLE)
    some /= np.linalg.norm(some, axis=1, keepdims=True)
    axes = np.linalg.svd(some - some.mean(axis=0), full_matrices=False)[2][:AXES].T

    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"))
    distinct = stored(distinct, "vector-copies")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("embedding")).astype(np.float64)
            places = values / np.linalg.norm(values, axis=1, keepdims=True) @ axes
            cells = np.floor(places / epsilon).astype(np.int32)
            yield batch.append_column("places", pa.array(list(places))).append_column("cells", pa.array(list(cells)))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    placed = distinct.mapInArrow(place, f"{kinds}, places array<double>, cells array<int>")

    def describe(rows: pa.Table) -> dict:
        rows = rows.combine_chunks()
        places = matrix(rows["places"].combine_chunks())
        return {
            "block": int(rows["node"][0].as_py()),
            "low": places.min(axis=0).tolist(),
            "high": places.max(axis=0).tolist(),
            "nodes": rows["node"].to_numpy().astype("<i8").tobytes(),
            "copies": rows["copies"].to_numpy().astype("<i8").tobytes(),
            "vectors": matrix(rows["embedding"].combine_chunks()).astype("<f4").tobytes(),
            "places": places.astype("<f8").tobytes(),
        }

    schema = f"label {distinct.schema['label'].dataType.simpleString()}, block long, low array<double>, high array<double>, nodes binary, copies binary, vectors binary, places binary"
    ordered = placed.repartitionByRange("label", "cells", "node").sortWithinPartitions("label", "cells", "node")
    blocks = stored(ordered.mapInArrow(lambda batches: packed(batches, ["label"], BLOCK, describe), schema), "vector-blocks")

    # Each block is listed under the cells it covers on the first axis, its partner also under the next ones.
    cell = lambda name, at: F.floor(F.col(name)[0] / epsilon) + at
    boxes = blocks.select("label", "block", "low", "high")
    a = boxes.select("label", *[F.col(c).alias(f"a_{c}") for c in ("block", "low", "high")], F.explode(F.sequence(cell("low", -2), cell("high", 2))).alias("cell"))
    b = boxes.select("label", *[F.col(c).alias(f"b_{c}") for c in ("block", "low", "high")], F.explode(F.sequence(cell("low", 0), cell("high", 0))).alias("cell"))
    apart = F.zip_with(
        F.arrays_zip("a_low", "a_high"), F.arrays_zip("b_low", "b_high"), lambda x, y: F.greatest(F.lit(0.0), x["a_low"] - y["b_high"], y["b_low"] - x["a_high"])
    )
    gap = F.aggregate(apart, F.lit(0.0), lambda s, x: s + x * x)
    once = F.col("cell") == F.greatest(F.floor(F.col("a_low")[0] / epsilon) - 2, F.floor(F.col("b_low")[0] / epsilon))
    pairs = a.join(b, ["label", "cell"]).where((F.col("a_block") <= F.col("b_block")) & once & (gap <= (epsilon + SLACK) ** 2)).select("a_block", "b_block")
    side = lambda name: blocks.select(F.col("block").alias(f"{name}_block"), F.struct("nodes", "copies", "vectors", "places").alias(f"{name}_data"))
    work = pairs.join(side("a"), "a_block").join(side("b"), "b_block").select("a_block", "b_block", "a_data", "b_data")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                left, right = _Side(**row["a_data"]), _Side(**row["b_data"])
                i, j = _near(left, right, least_cosine, epsilon, row["a_block"] == row["b_block"])
                if len(i):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links(left, right, i, j)], names=["node", "links", "reached"])

    links = stored(work.mapInArrow(solve, "node long, links long, reached long"), "vector-links")
    components = connected_components(links.select(F.col("node").alias("src"), F.col("reached").alias("dst")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = distinct.join(counted, "node", "left").join(components.withColumnRenamed("label", "component"), "node", "left")
    return usable.join(classes, ["label", "embedding"]).select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
