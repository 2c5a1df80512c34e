"""Toxicity of texts: a factorisation machine over hashed terms.

Each text is the set of its words and of the stems of its longer words (their
first letters), hashed into a fixed number of buckets. A linear model weighs
terms one by one; the interaction vectors add what two terms say together,
such as an insult beside the mention of a group. The stems let an inflected or
compound form share what its relatives taught.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.factorization import FactorizationMachine, TermNumbers
from bazaar.llm.text_scores import TRAINING_ROWS, Features, score, train

BUCKETS = 1 << 18
STEM = 5
WORDS = re.compile(r"\w+")


def term_features() -> Features:
    """Reader of a text's features: every distinct term once, and the constant."""
    numbers = TermNumbers(BUCKETS - 1)

    def read(text: str) -> tuple[np.ndarray, np.ndarray]:
        words = set(WORDS.findall(text.lower()))
        terms = words | {"^" + w[:STEM] for w in words if len(w) > STEM}
        found = np.fromiter(map(numbers.__getitem__, terms), dtype=np.int64, count=len(terms))
        found = np.append(np.unique(found) + 1, 0)
        return found, np.ones(len(found), dtype=np.float32)

    return read


def train_toxicity(docs: DataFrame, labels: DataFrame, max_training_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Learn ``toxic`` from ``labels`` (doc_id, toxic) and the texts of ``docs``."""
    return train(docs, labels, "toxic", term_features, BUCKETS, max_training_rows)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; NULL and empty texts are scored as texts without terms."""
    return docs.select("doc_id", score(docs, F.col("text"), model, term_features).alias("score"))


def without_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``threshold``."""
    return docs.where(score(docs, F.col("text"), model, term_features) < threshold)
