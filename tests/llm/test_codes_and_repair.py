"""Byte tokens against their library, vector codes and conversation repair against brute force, on made-up rows."""

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from bazaar.llm import byte_bpe, conversation_repair, vector_codes
from bazaar.llm.queries import tokenizer_model

NAN = float("nan")
ODD_TEXTS = [None, "", " ", "  \n ", "!!!", "a", "word " * 30_000, "x" * 5_000, "é è\u0000\n\t日本語 🙂👩‍👩‍👧 it's 2²Ⅷ", "\x1c\x85　 a", "<|endoftext|>", "same text", "same text"]


def test_byte_tokens_equal_the_library_and_spans_rebuild_the_text(spark):
    ranks = tokenizer_model("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    rng = random.Random(4)
    bits = ["a", "the", " ", "  ", "\n", "é", "中", "🙂", "1", "!", "'s", "'ll", "_", "́", "क्", "\r\n", "ab"]
    texts = ODD_TEXTS + ["".join(rng.choices(bits, k=rng.randrange(1, 30))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    for row in byte_bpe.encode_texts(docs, ranks).collect():
        text = texts[row.doc_id] or ""
        raw = text.encode()
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == raw
        starts = [0, *row.byte_ends]
        assert [raw[a:b] for a, b in zip(starts, row.byte_ends)] == [library.decode_single_token_bytes(i) for i in row.ids]
        assert row.char_ends == [sum((b & 0xC0) != 0x80 for b in raw[:end]) for end in row.byte_ends] if len(raw) < 100 else row.char_ends[-1] == len(text)
    assert byte_bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_byte_tokens_decode_with_split_characters(spark):
    ranks = tokenizer_model("byte_bpe_multi_50k.tiktoken")
    coder = byte_bpe.codec(ranks)
    ids = coder.encode("a🙂b")
    assert "".join(coder.decode_parts(ids)) == "a🙂b" and "" in coder.decode_parts(ids)
    rows = [(1, ids.tolist()), (2, ids.tolist()[:-2]), (3, []), (4, None)]
    got = {r.doc_id: r.text for r in byte_bpe.decode_ids(spark.createDataFrame(rows, "doc_id int, ids array<int>"), ranks).collect()}
    assert got == {1: "a🙂b", 2: "a�", 3: "", 4: None}
    with pytest.raises(ValueError):
        coder.decode(np.array([10**6]))


def vectors():
    rng = np.random.default_rng(2)
    rows = [(1000 - i, rng.normal(scale=0.3, size=32).tolist(), i % 3 or None) for i in range(400)]
    rows += [(2000 + i, rows[0][1], 1) for i in range(50)] + [rows[5]] * 20
    rows += [(3000 + i, rng.normal(size=5).tolist(), 7) for i in range(30)]  # another length
    return rows + [(1, None, 0), (2, [NAN] + [1.0] * 31, 0), (3, [None] + [1.0] * 31, 0), (4, [float("inf")] * 32, 0), (5, [], 0), (6, [1e30] * 32, 0)]


def brute_codes(rows):
    """Codes and errors of vectors of one length, every entry measured for every part."""
    values = np.array([r[1] for r in rows], dtype=np.float32).astype(np.float64)
    whole = np.clip(np.floor(256 * values), -(2**26), 2**26).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % 16))).reshape(len(rows), 16, -1)
    first = {r[0]: i for i, r in enumerate(rows)}
    books = whole[[first[i] for i in sorted(first)[:64]]].copy()
    for _ in range(2):
        nearest = ((whole[:, None] - books[None]) ** 2).sum(axis=3).argmin(axis=1)
        for part in range(16):
            for entry in set(nearest[:, part]):
                books[entry, part] = whole[nearest[:, part] == entry, part].sum(axis=0) // (nearest[:, part] == entry).sum()
    distance = ((whole[:, None] - books[None]) ** 2).sum(axis=3)
    codes = ["".join(f"{e:02x}" for e in row) for row in distance.argmin(axis=1)]
    return sorted((r[0], code, int(error)) for r, code, error in zip(rows, codes, distance.min(axis=1).sum(axis=1)))


def test_vector_codes_equal_brute_force_for_each_length(spark):
    rows = vectors()
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(5)
    books = vector_codes.train_codebooks(df)
    coded = vector_codes.encode_vectors(df, books).collect()
    for length in (32, 5):
        mine = [r for r in rows if r[1] and len(r[1]) == length and all(c is not None and np.isfinite(c) for c in r[1])]
        ids = {r[0] for r in mine}
        assert sorted((r.vec_id, r.code, r.error) for r in coded if r.vec_id in ids) == brute_codes(mine)
        assert {r.codebooks_sha256 for r in coded if r.vec_id in ids} == {vector_codes.fingerprint(books[length])}
    assert {r.vec_id for r in coded} == {r[0] for r in rows} - {1, 2, 3, 4}
    assert len(vector_codes.decode_vector(coded[0].code, books[32], 32)) == 32
    assert vector_codes.train_codebooks(df.limit(0)) == {} and vector_codes.encode_vectors(df.limit(0), {}).count() == 0


FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def every_repair(turns):
    """The cheapest repair among all, by listing them. Turns are (role, text, must go, cut off)."""

    def inserted(ways):
        more = [(FOLLOWS[way[0], r], way[1] + 5, way[2] + "I", (*way[3], f"{NAMES[r]}:")) for way in ways for r in "ua" if (way[0], r) in FOLLOWS]
        return ways + more

    ways = [("", 0, "", ())]
    for role, text, must_go, cut_off in turns:
        new = []
        for last, cost, audit, lines in inserted(inserted(ways)):
            new.append((last, cost + 2, audit + "D", lines))
            for edit, price, name in [] if must_go else [("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")]:
                if (last, name[:1]) in FOLLOWS:
                    new.append((FOLLOWS[last, name[:1]], cost + price + 5 * cut_off, audit + edit, (*lines, f"{name}:{text}")))
        least = min(way[1] for way in new)
        ways = [way for way in new if way[1] <= least + 12]
    return min(way[1:] for way in inserted(inserted(ways)) if way[0] in ("", "a"))


def test_repairs_equal_the_cheapest_of_all():
    rng = random.Random(7)
    for _ in range(1500):
        turns = [(rng.choice(["user", "assistant", "assistant", "system", " "]), f"t{i}", rng.random() < 0.1, rng.random() < 0.2) for i in range(rng.randrange(5))]
        repair, edits = conversation_repair.Repair(), []
        for turn in turns:
            edits += repair.add(*turn)
        cost, rest = repair.end()
        edits += rest
        assert (cost, "".join(e[0] for e in edits), tuple(f"{r}:{t}" for e, r, t in edits if e != "D")) == every_repair(turns)


def test_sound_conversation_of_any_length_holds_few_turns():
    repair, final = conversation_repair.Repair(), 0
    for i in range(50_000):
        final += len(list(repair.add("assistant" if i % 2 else "user", "Yes.", i % 10 == 7, False)))
        assert i - final < 50
    assert repair.end()[0] > 0


def test_report_and_repaired_turns_of_odd_conversations(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 5, "assistant", "It is"), (2, 7, "user", "Hi!"),
        (3, None, None, None), (3, None, "user", " \t"),
        (4, 3, "assistant", "Yes."),
        (5, 1, "user", "Go?"), (5, 2, "assistant", "No "),
    ]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("edit", F.lit(1))
    got = {r.conv_id: tuple(r)[1:8] for r in conversation_repair.repair_report(df).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (5, 0, 2, 1, 1, 8, "DDDD"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 0, 0, 2, "D"),
        5: (0, 0, 0, 1, 0, 4, "DD"),
    }
    turns = conversation_repair.repaired_turns(df).where("conv_id = 1 and edit != 'D'").orderBy("place").collect()
    assert [(r.role, r.text) for r in turns] == [r[2:] for r in rows[:3]]
    assert conversation_repair.repair_report(df.limit(0)).count() == 0
