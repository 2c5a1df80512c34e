"""Jobs over the landed text and vector tables, one function per result.

Each takes (spark, sf_dir), applies one operator with its production parameters
to the whole table and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import byte_bpe, epsilon_join, html_text, language, minhash, mixing, quality, sentencepiece_codec, toxicity, url_filter, vector_codes, voronoi_knn
from bazaar.llm.tables import id_fold, read_table, stored


def _judged(scores: DataFrame, folds: int, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        (id_fold("doc_id", folds) == 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is never learned from."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(id_fold("doc_id", 5) != 0)
    return _judged(quality.score_quality(docs, quality.train_quality(docs, labels)), 5, 0.3)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is never learned from."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(id_fold("doc_id", 5) != 0)
    return _judged(toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)), 5, 0.5)


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is never learned from."""
    docs = read_table(spark, sf_dir, "documents")
    network = language.train_language(docs.where(id_fold("doc_id", 4) != 2))
    return language.identify_languages(docs, network).select("doc_id", (id_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Block or allow decision for every page, by rule or by its other addresses."""
    pages = read_table(spark, sf_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.page_links(pages), URL_RULES)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page with its length."""
    pages = read_table(spark, sf_dir, "pages")
    found = pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def tokenizer_model(name: str = "piece_bpe_32k.model") -> bytes:
    """A tokenizer file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_digest(docs: DataFrame, model: bytes) -> DataFrame:
    """Token count and fingerprints of the token ids and the decoded text of each document."""
    encoded = sentencepiece_codec.encode_texts(docs, model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again."""
    return encoded_digest(read_table(spark, sf_dir, "documents"), tokenizer_model())


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups among the vectors of each label, at a cosine of 0.98."""
    return epsilon_join.link_vectors(read_table(spark, sf_dir, "embeddings"), 0.98)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches in the whole table for every vector whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return voronoi_knn.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, at a similarity of 0.8."""
    return minhash.near_duplicates(read_table(spark, sf_dir, "documents"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's turn in a mix of the sources, weighted by the root of their size."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs).select("row.doc_id", "source_name", "block", "turn", "place")


def document_byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded into byte-level BPE ids and decoded again."""
    encoded = byte_bpe.encode_texts(read_table(spark, sf_dir, "documents"), tokenizer_model("byte_bpe_multi_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable vector as a 16-byte code, with its error and that of all vectors with its label."""
    vectors = read_table(spark, sf_dir, "embeddings")
    coded = stored(vector_codes.encode_vectors(vectors, vector_codes.train_codebooks(vectors)), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, coded["label"].eqNullSafe(totals["of_label"])).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
