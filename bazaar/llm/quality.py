"""Quality of texts: a factorisation machine over words, structure and length.

Beside hashed words, each text is described by statistics of its structure
(shares of letters, capitals, digits, symbols and distinct words, word and line
lengths) and by its length as metadata. Each statistic is cut into steps, and
each step is a feature of its own, so the interactions can tell, for example,
a short text in capitals from a long one.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.factorization import FactorizationMachine, TermNumbers
from bazaar.llm.text_scores import TRAINING_ROWS, Features, score, train

WORD_BUCKETS = 1 << 16
STEPS = 16
STATISTICS = 9
FEATURES = 1 + STATISTICS * STEPS + WORD_BUCKETS
LETTER = re.compile(r"[^\W\d_]+")
UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]+")
DIGIT = re.compile(r"\d+")


def _share(pattern: re.Pattern, text: str) -> float:
    return sum(map(len, pattern.findall(text))) / max(1, len(text))


def structure(text: str, words: list[str], distinct: int) -> list[float]:
    """The text's statistics, each between 0 and 1."""
    letters, spaces = _share(LETTER, text), (len(text) - sum(map(len, words))) / max(1, len(text))
    digits = _share(DIGIT, text)
    lines = text.count("\n") + 1
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return [
        letters,
        _share(UPPER, text),
        digits,
        max(0.0, 1 - letters - digits - spaces),
        distinct / max(1, len(words)),
        repeats / max(1, len(words)),
        min(1.0, len(text) / max(1, len(words)) / 20),
        min(1.0, len(words) / lines / 100),
        min(1.0, math.log2(1 + len(text)) / 20),
    ]


def quality_features() -> Features:
    """Reader of a text's features: steps of its statistics, its words and the constant."""
    numbers = TermNumbers(WORD_BUCKETS)
    first_word = 1 + STATISTICS * STEPS

    def read(text: str) -> tuple[np.ndarray, np.ndarray]:
        words = text.split()
        terms = set(words)
        steps = [1 + i * STEPS + min(STEPS - 1, int(s * STEPS)) for i, s in enumerate(structure(text, words, len(terms)))]
        hashed = np.unique(np.fromiter(map(numbers.__getitem__, terms), dtype=np.int64, count=len(terms))) + first_word
        # All words together weigh as much as one statistic, whatever the length.
        weights = np.full(len(hashed), 1 / math.sqrt(max(1, len(hashed))), dtype=np.float32)
        return np.concatenate([[0], steps, hashed]).astype(np.int64), np.concatenate([np.ones(1 + len(steps), dtype=np.float32), weights])

    return read


def train_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Learn ``quality`` from ``labels`` (doc_id, quality) and the texts of ``docs``."""
    return train(docs, labels, "quality", quality_features, FEATURES, max_training_rows)


def score_quality(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; NULL and empty texts are scored as texts without words."""
    return docs.select("doc_id", score(docs, F.col("text"), model, quality_features).alias("score"))
