"""Scoring whole texts with a factorisation machine trained on labelled ones.

The quality and the toxicity classifier share these steps and differ in the
features they read from a text. Training takes a bounded sample of the labelled
texts (``max_training_rows``): the sample is picked from the narrow label
table by a hash of the id, only those texts are read for their features, and
the features, not the texts, come to the driver. Scoring runs on every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.factorization import FactorizationMachine, SparseRows, telling_features

# A text's features: numbers and values of equal length, at least one of each.
Features = Callable[[str], tuple[np.ndarray, np.ndarray]]

TRAINING_ROWS = 12_000
TEXTS_AT_ONCE = 256


def _feature_bytes(make: Callable[[], Features]) -> Callable:
    def rows(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        read = make()
        for batch in texts:
            found = [read(t or "") for t in batch]
            yield pd.DataFrame({"f": [f.astype("<i4").tobytes() for f, _ in found], "v": [v.astype("<f4").tobytes() for _, v in found]})

    return F.pandas_udf(rows, "f binary, v binary")


def train(docs: DataFrame, labels: DataFrame, label_col: str, make: Callable[[], Features], features: int, max_training_rows: int = TRAINING_ROWS, epochs: int = 12) -> FactorizationMachine:
    """Fit on ``labels`` (doc_id, ``label_col``) joined with ``docs`` (doc_id, text).

    Labels that are NULL or name no document are left out. Without any usable
    label the model scores every text 0.5.
    """
    picked = (
        labels.where(F.col(label_col).isNotNull())
        .select("doc_id", F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_training_rows)
    )
    # The picked labels are at most max_training_rows narrow rows.
    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = found.select("doc_id", "label", _feature_bytes(make)("text").alias("x")).select("doc_id", "label", "x.*").collect()
    model = FactorizationMachine(features)
    if rows:
        rows.sort(key=lambda r: (r["doc_id"], r["label"]))
        read = [(np.frombuffer(r["f"], "<i4"), np.frombuffer(r["v"], "<f4")) for r in rows]
        labelled = np.array([r["label"] for r in rows], dtype=np.float32)
        kept = telling_features(SparseRows.of(read), labelled, features)
        kept[0] = True  # the constant
        model.fit(SparseRows.of([(f[kept[f]], v[kept[f]]) for f, v in read]), labelled, epochs=epochs)
    return model


def score(docs: DataFrame, text: Column, model: FactorizationMachine, make: Callable[[], Features]) -> Column:
    """A column with the probability of label 1 for each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one fixed-size weight table

    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = make()
        for batch in texts:
            out = []
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                out.append(shared.value.score(SparseRows.of([read(t or "") for t in batch.iloc[at : at + TEXTS_AT_ONCE]])))
            yield pd.Series(np.concatenate(out) if out else np.empty(0))

    return F.pandas_udf(scores, "double")(text)
