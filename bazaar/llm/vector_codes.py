"""Short codes for vectors: product quantisation with memoised grid cells.

A vector's components become whole numbers and are cut into ``PARTS`` equal parts.
Each part is replaced by the number of the nearest entry in that part's codebook,
so 16 bytes stand for the whole vector. The codebooks start from the vectors with
the smallest ids and move to the mean of their vectors in a few rounds.

Most entries can't be the nearest for a given part. Space is cut into a coarse
grid. For a cell met for the first time, each entry gets its least and greatest
distance to the cell's box. An entry whose least distance exceeds another's
greatest is never the nearest in that box. The entries that remain are kept for
the cell, and only they are measured exactly for the parts that fall into it.

All arithmetic is in whole numbers, so results do not depend on how rows are
spread over tasks. A round sends one row for each entry's component from every
task, whatever the number of vectors.

Vectors of different lengths have codebooks of their own. A length that
``PARTS`` does not divide is filled up with zeros, which change no distance.
Vectors that are NULL or hold a NULL or non-finite component are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.vectors import finite, matrix

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 26  # larger components count as this, so that squared distances fit a long
CELLS = 1 << 15  # cells a task remembers for each part

Codebooks = dict[int, np.ndarray]  # by vector length: (PARTS, entries, components of a part)


def whole_parts(vectors: np.ndarray) -> np.ndarray:
    """Vectors as (PARTS, vectors, components) whole numbers."""
    scaled = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    width = -(-scaled.shape[1] // PARTS)
    filled = np.pad(scaled, ((0, 0), (0, PARTS * width - scaled.shape[1])))
    return filled.reshape(len(scaled), PARTS, width).transpose(1, 0, 2)


class NearestEntry:
    """Finds the nearest entry of one codebook, remembering which entries each grid cell needs."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.width = max(1, int(entries.std(axis=0).mean())) if entries.size else 1
        self.cells: dict[bytes, np.ndarray] = {}

    def _contenders(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell the entries that no other entry beats everywhere in the cell's box."""
        low = cells[:, None, :] * self.width
        high = low + self.width - 1
        entries = self.entries[None]
        outside = np.maximum(np.maximum(low - entries, entries - high), 0)
        farthest = np.maximum(np.abs(entries - low), np.abs(entries - high))
        least, most = (outside**2).sum(axis=2), (farthest**2).sum(axis=2)
        return [np.flatnonzero(row) for row in least <= most.min(axis=1, keepdims=True)]

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry for each part; the lowest number on a tie."""
        cells, of_part = np.unique(parts // self.width, axis=0, return_inverse=True)
        names = [cell.tobytes() for cell in cells]
        if len(self.cells) > CELLS:
            self.cells.clear()
        new = [i for i, name in enumerate(names) if name not in self.cells]
        for at in range(0, len(new), 1024):
            self.cells.update(zip([names[i] for i in new[at : at + 1024]], self._contenders(cells[new[at : at + 1024]])))
        listed = [self.cells[name] for name in names]
        order = np.argsort(of_part.reshape(-1), kind="stable")
        sizes = np.bincount(of_part.reshape(-1), minlength=len(cells))
        number, distance, start = np.zeros(len(parts), dtype=np.int64), np.zeros(len(parts), dtype=np.int64), 0
        for contenders, size in zip(listed, sizes):
            rows = order[start : start + size]
            measured = ((parts[rows][:, None, :] - self.entries[contenders][None]) ** 2).sum(axis=2)
            best = measured.argmin(axis=1)
            number[rows], distance[rows] = contenders[best], measured[np.arange(size), best]
            start += size
        return number, distance


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, row numbers, vectors) for each vector length in a column."""
    lengths = column.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), rows, matrix(column.take(pa.array(rows))) if length else np.zeros((len(rows), 0))


def _first_entries(vectors: DataFrame, entries: int) -> Codebooks:
    """The vectors with the smallest ids of each length."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict[int, list[float]]] = {}
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for length, rows, found in _by_length(batch.column(1)):
                known = held.setdefault(length, {})
                least = np.unique(ids[rows])[:entries][-1]
                for i in np.flatnonzero(ids[rows] <= least):
                    key, vector = int(ids[rows[i]]), found[i].tolist()
                    known[key] = min(vector, known.get(key, vector))  # rows that repeat an id count once
                held[length] = {key: known[key] for key in sorted(known)[:entries]}
        rows = [(length, key, vector) for length, known in held.items() for key, vector in known.items()]
        lengths, keys, found = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64()), pa.array(keys, pa.int64()), pa.array(found, pa.list_(pa.float64()))], names=["length", "vec_id", "vector"])

    picked = vectors.mapInArrow(smallest, "length long, vec_id long, vector array<double>").groupBy("length", "vec_id").agg(F.min("vector").alias("vector"))
    ranked = picked.withColumn("place", F.row_number().over(Window.partitionBy("length").orderBy("vec_id"))).where(F.col("place") <= entries)
    found: dict[int, list] = {}
    for row in ranked.orderBy("length", "place").collect():
        found.setdefault(row["length"], []).append(row["vector"])
    return {length: whole_parts(np.array(rows, dtype=np.float64).reshape(len(rows), length)) for length, rows in found.items()}


def usable(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` whose ``embedding`` takes part."""
    return vectors.where(F.col("embedding").isNotNull() & finite(F.col("embedding")))


def train_codebooks(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks from all rows of ``vectors`` (vec_id, embedding).

    Entries start as the vectors with the smallest ids, ascending; there are
    fewer where there are fewer vectors. In each round an entry moves to the mean
    of the parts nearest to it, rounded down. An entry without parts stays.
    """
    rows = usable(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    books = _first_entries(rows, entries)
    for _ in range(rounds if books else 0):
        shared = rows.sparkSession.sparkContext.broadcast(books)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finders = {length: [NearestEntry(part) for part in book] for length, book in shared.value.items()}
            totals = {length: np.zeros((*book.shape[:2], book.shape[2] + 1), dtype=np.int64) for length, book in shared.value.items()}
            for batch in batches:
                for length, _, found in _by_length(batch.column(0)):
                    for finder, total, parts in zip(finders[length], totals[length], whole_parts(found)):
                        np.add.at(total, finder.find(parts)[0], np.pad(parts, ((0, 0), (0, 1)), constant_values=1))
            for length, total in totals.items():
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), length)), pa.array(at), pa.array(total.reshape(-1)[at])], names=["length", "at", "total"])

        summed = rows.select("embedding").mapInArrow(add, "length long, at long, total long").groupBy("length", "at").agg(F.sum("total").alias("total")).toArrow()
        moved = {}
        for length, book in books.items():
            total = np.zeros((*book.shape[:2], book.shape[2] + 1), dtype=np.int64)
            mine = summed["length"].to_numpy() == length
            total.reshape(-1)[summed["at"].to_numpy()[mine]] = summed["total"].to_numpy()[mine]
            count = total[:, :, -1:]
            moved[length] = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), book)
        books = moved
    return books


def fingerprint(book: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, book.reshape(-1).tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """(vec_id, label, code, error, codebooks_sha256) for every usable row of ``vectors``.

    ``code`` holds two hexadecimal digits for each part, ``error`` is the squared
    distance between the whole-number vector and what its code stands for.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = {length: [NearestEntry(part) for part in book] for length, book in shared.value.items()}
        prints = {length: fingerprint(book) for length, book in shared.value.items()}
        for batch in batches:
            codes, errors, marks = np.zeros((len(batch), PARTS), dtype=np.uint8), np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=object)
            for length, rows, found in _by_length(batch.column(2)):
                marks[rows] = prints[length]
                for part, (finder, parts) in enumerate(zip(finders[length], whole_parts(found))):
                    number, distance = finder.find(parts)
                    codes[rows, part] = number
                    errors[rows] += distance
            columns = [batch.column(0), batch.column(1), pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(errors), pa.array(marks, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error", "codebooks_sha256"])

    label = vectors.schema["label"].dataType.simpleString()
    rows = usable(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    return rows.mapInArrow(encode, f"vec_id long, label {label}, code string, error long, codebooks_sha256 string")


def decode_vector(code: str, book: np.ndarray, length: int) -> np.ndarray:
    """The vector that a code stands for, in the components' own scale."""
    parts = [entries[number] for entries, number in zip(book, bytes.fromhex(code))]
    return np.concatenate(parts)[:length] / SCALE
