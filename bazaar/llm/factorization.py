"""Factorisation machines over sparse features.

A factorisation machine scores a row x as

    w0 + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

with a short vector v_i per feature, so it learns how two features act
together without a weight for every pair. The pair term is computed in time
linear in the row's features, as half of (sum v_i x_i)^2 - sum (v_i x_i)^2
added up over the vector's components.

Rows come as flat arrays: feature numbers, their values and where each row
starts. Every row needs at least one feature; callers give each row a constant
one. Features never met in training have zero weights and do not move a score.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np


@dataclass
class SparseRows:
    features: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray]]) -> SparseRows:
        sizes = np.fromiter((len(f) for f, _ in rows), dtype=np.int64, count=len(rows))
        return cls(
            np.concatenate([f for f, _ in rows]).astype(np.int64),
            np.concatenate([v for _, v in rows]).astype(np.float32),
            np.concatenate([[0], np.cumsum(sizes)[:-1]]),
        )


def telling_features(rows: SparseRows, labels: np.ndarray, features: int, common: float = 0.2, least_z: float = 6.0) -> np.ndarray:
    """Mask of the features worth learning from.

    These are the features of at least a ``common`` share of the rows, whose
    interactions may tell what they alone do not, and those that go with one
    label more often than chance explains (``least_z`` standard deviations).
    The many terms of one or two rows would only be learned by heart.
    """
    owner = np.repeat(labels, np.diff(np.append(rows.starts, len(rows.features))))
    met = np.bincount(rows.features, minlength=features)
    positive = np.bincount(rows.features, owner, minlength=features)
    rate = labels.mean()
    spread = np.sqrt(np.maximum(met, 1) * max(rate * (1 - rate), 1e-9))
    return (met >= common * len(labels)) | (np.abs(positive - met * rate) >= least_z * spread)


class TermNumbers(dict):
    """Feature number of a term: its CRC-32 in ``buckets`` buckets, remembered.

    The memory is emptied when it holds ``most`` terms, so it stays bounded
    over any number of texts.
    """

    def __init__(self, buckets: int, most: int = 500_000):
        super().__init__()
        self.buckets, self.most = buckets, most

    def __missing__(self, term: str) -> int:
        if len(self) >= self.most:
            self.clear()
        number = self[term] = zlib.crc32(term.encode("utf-8", "surrogatepass")) % self.buckets
        return number


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class FactorizationMachine:
    """Binary classifier trained by AdaGrad on the logistic loss."""

    def __init__(self, features: int, rank: int = 4, seed: int = 7):
        # Column 0 holds the linear weights, the rest the interaction vectors.
        self.table = np.zeros((features, 1 + rank), dtype=np.float32)
        self.seed = seed

    def raw(self, rows: SparseRows, table: np.ndarray | None = None) -> np.ndarray:
        part = (self.table if table is None else table)[rows.features] * rows.values[:, None]
        sums = np.add.reduceat(part, rows.starts, axis=0)
        squares = np.add.reduceat(np.einsum("ij,ij->i", part[:, 1:], part[:, 1:]), rows.starts)
        return sums[:, 0] + (np.einsum("ij,ij->i", sums[:, 1:], sums[:, 1:]) - squares) / 2

    def score(self, rows: SparseRows) -> np.ndarray:
        """Probability of label 1 for each row."""
        return _sigmoid(self.raw(rows).astype(np.float64))

    def fit(self, rows: SparseRows, labels: np.ndarray, epochs: int = 12, rate: float = 0.1, decay: float = 1e-5, batch: int = 64) -> FactorizationMachine:
        """Train on all rows; the order of the rows is shuffled by a fixed seed."""
        rng = np.random.default_rng(self.seed)
        seen = np.unique(rows.features)
        local = np.searchsorted(seen, rows.features)
        table = np.zeros((len(seen), self.table.shape[1]), dtype=np.float32)
        table[:, 1:] = rng.normal(0, 0.01, (len(seen), table.shape[1] - 1))
        history = np.full_like(table, 1e-4)
        ends = np.append(rows.starts[1:], len(rows.features))
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                picked = order[at : at + batch]
                sizes = ends[picked] - rows.starts[picked]
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                flat = np.repeat(rows.starts[picked] - starts, sizes) + np.arange(sizes.sum())
                one = SparseRows(local[flat], rows.values[flat], starts)
                error = (_sigmoid(self.raw(one, table)) - labels[picked]).astype(np.float32)
                part = table[one.features] * one.values[:, None]
                sums = np.add.reduceat(part, starts, axis=0)
                slope = np.repeat(sums, sizes, axis=0) - part
                slope[:, 0] = 1
                slope *= (np.repeat(error, sizes) * one.values)[:, None]
                touched, where = np.unique(one.features, return_inverse=True)
                step = np.stack([np.bincount(where, slope[:, c], len(touched)) for c in range(slope.shape[1])], axis=1)
                step += decay * table[touched]
                history[touched] += step**2
                table[touched] -= rate * step / np.sqrt(history[touched])
        self.table[seen] = table
        return self
