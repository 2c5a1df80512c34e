"""The whole pipeline over a small made-up corpus."""

import hashlib
import random

import sentencepiece

import corpus_pipeline
from bazaar.llm import mixing
from bazaar.llm.queries import tokenizer_model
from bazaar.llm.tables import read_table

WORDS = {"en": "the and that with this from have water house morning little people".split(), "de": "und der nicht mit ein haus wasser morgen kleine leute auch wenn".split()}


def test_pipeline_keeps_one_clean_copy_of_each_text_in_mixed_order(spark, tmp_path):
    # Made-up texts; "grumble" stands for an insult.
    rng = random.Random(5)
    rows, toxic, copies = [], set(), set()
    for i in range(600):
        lang = "en" if i % 3 else "de"
        words = rng.choices(WORDS[lang], k=80)
        if i % 10 == 1:
            toxic.add(i)
            words[5:5] = ["grumble"] * 3
        rows.append((i, " ".join(words), lang, "web" if i % 4 else "books", 1))
    for i in range(600, 640):
        copies.add(i)
        rows.append((i, rows[3 if i < 620 else 12][1] + "!", "en", "web", 1))
    rows += [(700, None, None, "web", None), (701, "12 34 !!", "en", None, 8)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got.keys() == set(range(600)) - toxic
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_model())
    for i in (0, 3, 599):
        ids = library.encode(rows[i][1])
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    left = read_table(spark, str(tmp_path), "documents").where(f"doc_id IN ({', '.join(map(str, got))})")
    order = [r.doc_id for r in mixing.mix(left).orderBy("turn", "place").select("row.doc_id").collect()]
    assert sorted(got, key=lambda i: (got[i].turn, got[i].place)) == order
