"""Language of texts: a bidirectional gated recurrent network over bytes.

One recurrent layer reads the bytes from the left, another from the right. At
every position their two states give the probabilities of the languages, and a
text's probabilities are the mean over its positions. A text is read whole, in
windows of ``WINDOW`` bytes that start from an empty state, so long texts take
no more memory than short ones and many windows are worked on at once.

The network is trained with numpy by backpropagation through time on windows
spread over a bounded number of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import stored

WINDOW = 64
STATES = 8
TRAINING_TEXTS = 4_000
WINDOWS_PER_TEXT = 4
WINDOWS_AT_ONCE = 4096
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Reader:
    """One direction: gated recurrent states over the positions of each window."""

    def __init__(self, rng: np.random.Generator):
        self.bytes = rng.normal(0, 0.3, (256, 3 * STATES)).astype(np.float32)
        self.gates = rng.normal(0, STATES**-0.5, (STATES, 2 * STATES)).astype(np.float32)
        self.memory = rng.normal(0, STATES**-0.5, (STATES, STATES)).astype(np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.bytes, self.gates, self.memory]

    def read(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States by position: (positions, windows, STATES). ``windows`` is (positions, windows)."""
        state = np.zeros((windows.shape[1], STATES), dtype=np.float32)
        states = np.empty((*windows.shape, STATES), dtype=np.float32)
        for t, column in enumerate(windows):
            given = self.bytes[column]
            gate = _sigmoid(given[:, : 2 * STATES] + state @ self.gates)
            keep, reset = gate[:, :STATES], gate[:, STATES:]
            recalled = state @ self.memory
            new = np.tanh(given[:, 2 * STATES :] + reset * recalled)
            if trace is not None:
                trace.append((column, state, keep, reset, recalled, new))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def slopes(self, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the slopes at every state."""
        out = [np.zeros_like(p) for p in self.parameters()]
        carried = np.zeros_like(wanted[0])
        for t in range(len(trace) - 1, -1, -1):
            column, state, keep, reset, recalled, new = trace[t]
            d = wanted[t] + carried
            d_new = d * (1 - keep) * (1 - new * new)
            d_recalled = d_new * reset
            d_gate = np.concatenate([d * (state - new) * keep * (1 - keep), d_new * recalled * reset * (1 - reset)], axis=1)
            np.add.at(out[0], column, np.concatenate([d_gate, d_new], axis=1))
            out[1] += state.T @ d_gate
            out[2] += state.T @ d_recalled
            carried = d * keep + d_gate @ self.gates.T + d_recalled @ self.memory.T
        return out


class LanguageNetwork:
    """Both readers and the layer that turns their states into language probabilities."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.left, self.right = Reader(rng), Reader(rng)
        self.out = rng.normal(0, 0.2, (2 * STATES, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def positions(self, windows: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """States and language probabilities at every position of every window."""
        states = np.concatenate([self.left.read(windows, traces[0]), self.right.read(windows[::-1], traces[1])[::-1]], axis=2)
        scores = states @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return states, scores / scores.sum(axis=2, keepdims=True)

    def fit(self, windows: np.ndarray, used: np.ndarray, answers: np.ndarray, epochs: int = 3, rate: float = 0.02, batch: int = 256) -> LanguageNetwork:
        """Train by Adam. ``windows`` and ``used`` are (windows, positions), ``answers`` language numbers."""
        rng = np.random.default_rng(11)
        weights = [*self.left.parameters(), *self.right.parameters(), self.out, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                picked = order[at : at + batch]
                traces = ([], [])
                states, error = self.positions(windows[picked].T, traces)
                error[:, np.arange(len(picked)), answers[picked]] -= 1
                error *= used[picked].T[:, :, None] / max(1, used[picked].sum())
                back = error @ self.out.T
                slopes = [
                    *self.left.slopes(traces[0], back[:, :, :STATES]),
                    *self.right.slopes(traces[1], back[::-1, :, STATES:]),
                    np.tensordot(states, error, axes=([0, 1], [0, 1])),
                    error.sum(axis=(0, 1)),
                ]
                step += 1
                for w, g, a, b in zip(weights, slopes, first, second):
                    a += 0.1 * (g - a)
                    b += 0.01 * (g * g - b)
                    w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
        return self

    def texts(self, texts: list[str]) -> np.ndarray:
        """Mean probabilities over all positions of each text; zeros for an empty text."""
        windows, used, owner = cut(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            found = self.positions(windows[part].T)[1]
            np.add.at(total, owner[part], np.einsum("twl,wt->wl", found, used[part]))
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def cut(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts, their used positions, and each window's text."""
    raw = [t.encode("utf-8") for t in texts]
    counts = [-(-len(r) // WINDOW) for r in raw]
    joined = b"".join(r.ljust(n * WINDOW, b"\0") for r, n in zip(raw, counts))
    windows = np.frombuffer(joined, dtype=np.uint8).reshape(-1, WINDOW)
    used = np.ones(windows.shape, dtype=np.float32)
    ends = np.cumsum(counts, dtype=np.int64) if counts else np.zeros(0, dtype=np.int64)
    for text, end in enumerate(ends):
        if over := counts[text] * WINDOW - len(raw[text]):
            used[end - 1, WINDOW - over :] = 0
    return windows, used, np.repeat(np.arange(len(texts)), counts)


def train_language(docs: DataFrame, max_training_texts: int = TRAINING_TEXTS) -> LanguageNetwork:
    """Learn every ``lang`` of ``docs`` (text, lang) from a bounded number of different texts.

    The languages come from all rows. They share ``max_training_texts`` evenly, at
    least one text each, picked by a hash of the text, so copies count once. From
    each picked text come WINDOWS_PER_TEXT windows spread evenly over its length.
    A language with fewer texts has its windows repeated until it weighs as much as
    the others. Rows without text or lang are left out.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text", F.xxhash64("text").alias("h"))
    texts = stored(known.select("lang", "h").distinct(), "labelled-texts")
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}  # a row per language
    languages = sorted(counts)
    network = LanguageNetwork(languages or [UNKNOWN])
    if len(languages) < 2:
        return network
    share = max(1, max_training_texts // len(languages))
    # Hashes are cut to a few times the share before any are sorted, whatever the size of a language.
    every = F.create_map(*[F.lit(x) for language, n in counts.items() for x in (language, max(1, n // (4 * share)))])
    few = texts.where(F.pmod("h", every[F.col("lang")]) == 0)
    picked = few.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("place") <= share).drop("place")
    piece = F.array(*[F.expr(f"substring(text, 1 + cast(length(text) * {i} / {WINDOWS_PER_TEXT} as int), {WINDOW})") for i in range(WINDOWS_PER_TEXT)])
    rows = known.select("lang", "h", piece.alias("pieces")).join(F.broadcast(picked), ["lang", "h"]).groupBy("lang", "h").agg(F.min("pieces").alias("pieces")).orderBy("lang", "h").collect()
    windows, used, answers = [], [], []
    for number, language in enumerate(languages):
        pieces = [p.encode("utf-8")[:WINDOW].decode("utf-8", "ignore") for r in rows if r["lang"] == language for p in r["pieces"] if p]
        found, marks, _ = cut(pieces)
        again = np.resize(np.arange(len(found)), share * WINDOWS_PER_TEXT)
        windows.append(found[again])
        used.append(marks[again])
        answers.append(np.full(len(again), number))
    return network.fit(np.concatenate(windows), np.concatenate(used), np.concatenate(answers))


def language_of(docs: DataFrame, text: Column, network: LanguageNetwork) -> Column:
    """A column (lang, score) for each whole text; ``und`` with score 0 for texts without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(network)  # a few thousand weights

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(shared.value.languages, dtype=object)
        for batch in texts:
            values = [t if t and LETTER.search(t) else "" for t in batch]
            found, at = [], 0
            while at < len(values):
                size, start = 0, at
                while at < len(values) and size < WINDOW * WINDOWS_AT_ONCE:
                    size += len(values[at])
                    at += 1
                found.append(shared.value.texts(values[start:at]))
            means = np.concatenate(found) if found else np.zeros((0, len(names)))
            blank = np.array([not v for v in values], dtype=bool)
            yield pd.DataFrame({"lang": np.where(blank, UNKNOWN, names[means.argmax(axis=1)] if len(means) else ""), "score": np.where(blank, 0.0, means.max(axis=1)) if len(means) else means.sum(axis=1)})

    return F.pandas_udf(judge, "lang string, score double")(text)


def identify_languages(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``."""
    found = docs.select("doc_id", language_of(docs, F.col("text"), network).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")


def with_known_language(docs: DataFrame, network: LanguageNetwork, least_score: float = 0.35) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is clearly in a learned language."""
    found = language_of(docs, F.col("text"), network)
    return docs.where(found["score"] >= least_score)
