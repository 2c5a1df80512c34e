"""From raw documents to token counts for training, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes
each stage's result as Parquet below the session's workspace and reads it back
as the next stage's ``docs``, so a stopped or failed stage can start again from
what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import language, minhash, mixing, queries, toxicity
from bazaar.llm.tables import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts without letters and texts that are in none of the learned languages."""
    return language.with_known_language(docs, language.train_language(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic texts, as learned from the labelled documents."""
    return toxicity.without_toxic(docs, toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return minhash.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which every stretch has the sources' target weights."""
    return mixing.in_mixed_order(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document, and count and fingerprint its tokens.

    ``turn`` and ``place`` are the document's position in the mix, which depends on
    nothing but the documents and so is the same as when they were put in order.
    """
    mixed = mixing.mix(docs.select("doc_id", "source")).groupBy("row.doc_id").agg(F.min(F.struct("turn", "place")).alias("at"))
    encoded = queries.encoded_digest(docs, queries.tokenizer_model())
    return encoded.join(mixed, "doc_id").select(*encoded.columns, "at.turn", "at.place")


STAGES = [
    ("known_language", known_language),
    ("not_toxic", not_toxic),
    ("one_of_each", one_of_each),
    ("mixed_sources", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
