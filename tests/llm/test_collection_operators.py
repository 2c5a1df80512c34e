"""Joins over whole collections, against brute-force versions on small made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import epsilon_join, minhash, mixing, voronoi_knn

NAN = float("nan")
VECTOR = "vec_id bigint, embedding array<float>, label int"


def odd_vectors():
    """Clusters of near copies, repeated and unusable vectors."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.05, size=8)).tolist(), i % 2) for i in range(120)]
    rows += [(200 + i, rows[0][1], 0) for i in range(30)]
    return rows + [(300, None, 0), (301, [0.0] * 8, 0), (302, [NAN] + [1.0] * 7, 0), (303, [None] + [1.0] * 7, 0), (304, rows[0][1], None), (305, [1.0, 2.0], 0)]


def test_linked_vectors_equal_brute_force(spark):
    df = spark.createDataFrame(odd_vectors(), VECTOR)
    rows = {r.vec_id: (np.array(r.embedding, dtype=float), r.label) for r in df.collect() if r.vec_id < 300}
    links = {i: {j for j in rows if j != i and rows[i][1] == rows[j][1] and rows[i][0] @ rows[j][0] / np.linalg.norm(rows[i][0]) / np.linalg.norm(rows[j][0]) >= 0.98} for i in rows}

    def smallest(i):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    wanted = {i: (len(links[i]), smallest(i)) for i in rows} | {i: (0, i) for i in range(300, 306)}
    got = epsilon_join.link_vectors(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == wanted
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert epsilon_join.link_vectors(df.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    df = spark.createDataFrame(odd_vectors(), VECTOR)
    ints = {r.vec_id: np.floor(64 * np.array(r.embedding, dtype=float)) for r in df.collect() if r.vec_id < 300 or r.vec_id == 304}
    wanted = {}
    for q in (i for i in ints if i % 20 == 0):
        best = sorted((-int(ints[q] @ ints[i]), i) for i in ints if i != q)[:5]
        wanted |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    got = voronoi_knn.top_k(df, df.where("vec_id % 20 = 0"), 5).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == wanted
    assert voronoi_knn.top_k(df.limit(0), df, 5).count() == 0
    assert voronoi_knn.top_k(df.where("vec_id < 4"), df.where("vec_id = 0"), 5).count() == 3


def mixed_vectors():
    """Near copies of two lengths, enough for several blocks and cells."""
    rng = np.random.default_rng(6)
    rows = []
    for length, count in ((12, 5_000), (3, 600)):
        centres = rng.normal(size=(count // 4, length))
        rows += [(centres[rng.integers(len(centres))] + rng.normal(scale=0.03, size=length)).tolist() for _ in range(count)]
    return [(int(i), vector, int(i) % 2) for i, vector in zip(rng.permutation(len(rows)), rows)]


def test_links_and_nearest_vectors_of_every_length_equal_brute_force(spark):
    rows = mixed_vectors()
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").withColumn("cell", F.lit("clash"))
    links, best = {}, {}
    for length in (12, 3):
        mine = sorted(r for r in rows if len(r[1]) == length)
        ids, labels, values = np.array([r[0] for r in mine]), np.array([r[2] for r in mine]), np.array([r[1] for r in mine])
        unit = values / np.linalg.norm(values, axis=1, keepdims=True)
        near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
        links |= dict(zip(ids.tolist(), (near.sum(axis=1) - 1).tolist()))
        whole = np.floor(64 * values).astype(np.int64)
        for q in np.flatnonzero(ids % 40 == 0):
            scores = whole @ whole[q]
            order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
            best |= {(int(ids[q]), rank): (int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {r.vec_id: r.n_links for r in epsilon_join.link_vectors(df).collect()} == links
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in voronoi_knn.top_k(df, df.where("vec_id % 40 = 0"), 5).collect()} == best


def test_near_duplicates_are_grouped_and_others_left(spark):
    # Made-up words: an original with edited copies, exact copies, unrelated and odd texts.
    rng = random.Random(4)
    words = ["w" + format(rng.randrange(10**6), "x") for _ in range(4000)]
    original = words[:300]
    rows = [(i, " ".join(original[: 7 * i] + ["edit%d" % i] + original[7 * i + 1 :])) for i in range(1, 40)]
    rows += [(100 + i, " ".join(original)) for i in range(20)] + [(200 + i, " ".join(words[300 + 60 * i : 360 + 60 * i])) for i in range(40)]
    rows += [(300, None), (301, ""), (302, " "), (303, "!!!"), (304, "!!!"), (305, "one"), (306, "One."), (307, "x " * 50_000)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, node string")
    got = {r.doc_id: r.class_id for r in minhash.near_duplicates(df).collect()}
    wanted = {i: 1 if i < 200 else i for i, _ in rows} | {304: 303, 306: 305}
    assert got == wanted
    left = minhash.without_near_duplicates(df)
    assert left.columns == df.columns and left.count() == len(set(wanted.values()))
    assert minhash.near_duplicates(df.limit(0)).count() == 0


def test_rows_for_each_band_of_a_text_hold_only_ids(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(minhash, "stored", lambda df, area, store=minhash.stored: kept.setdefault(area, store(df, area)))
    text = " ".join(f"w{i * i}" for i in range(200))
    df = spark.createDataFrame([(1, text), (2, text + " more"), (3, "another text")], "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in minhash.near_duplicates(df).collect()} == {1: 1, 2: 1, 3: 3}
    assert {t for _, t in kept["text-buckets"].dtypes} == {"bigint"}


def test_only_texts_to_compare_are_sent_between_tasks(spark, monkeypatch, capsys):
    kept = {}
    monkeypatch.setattr(minhash, "stored", lambda df, area, store=minhash.stored: store(kept.setdefault(area, df), area))
    # Made-up words: two of 400 texts are near copies.
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(50))) for i in range(399)]
    df = spark.createDataFrame([*rows, (399, rows[7][1] + " more"), (7, rows[7][1]), (None, "no id")], "doc_id bigint, text string")
    matching = minhash.Matching(df, spark.sparkContext.broadcast(minhash.word_rarity(df)), 0.8)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with too many ids for every task
    try:
        links = matching.links(spark.createDataFrame([(399, 7), (8, 7)], "a bigint, b bigint"))
        assert [tuple(r) for r in links.collect()] == [(399, 7)]
        assert sorted(r.doc_id for r in kept["compared-texts"].collect()) == [7, 8, 399]
        capsys.readouterr()
        kept["compared-texts"].explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    sent = [int(n) for n in re.findall(r"ShuffleQueryStage.*rowCount=(\d+)", capsys.readouterr().out)]
    assert sent and max(sent) < 10


def test_short_texts_that_differ_in_common_words_are_found(spark):
    # Made-up words: each text has a copy that adds some words that all copies hold.
    rng = random.Random(8)
    common, rows = ["common%d" % i for i in range(12)], []
    for i in range(200):
        own = ["w%d" % rng.randrange(10**9) for _ in range(24)]
        rows += [(2 * i, " ".join(own)), (2 * i + 1, " ".join(own + rng.sample(common, 12)))]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    rarity = minhash.word_rarity(df)
    read = [minhash.shingles(minhash.word_hashes(text), rarity) for _, text in rows]
    near = {i for i in range(0, 400, 2) if minhash.similarity(read[i], read[i + 1]) >= 0.8}
    assert len(near) == 200
    got = {r.doc_id: r.class_id for r in minhash.near_duplicates(df).collect()}
    assert all(got[i] in (i, i & ~1) for i in got)
    assert sum(got[i + 1] == i for i in near) >= 198  # sixteen bands miss one pair in 700 at this similarity


def test_large_group_just_below_the_threshold_keeps_its_links(spark):
    # Made-up words: every text changes a part of one original, most pairs by slightly too much.
    rng = random.Random(9)
    original, rows = ["w%d" % rng.randrange(10**9) for _ in range(200)], []
    for i in range(700):
        words = list(original)
        for at in rng.sample(range(200), rng.choice([2, 3, 3, 3])):
            words[at] = "new%d" % rng.randrange(10**9)
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    rarity = minhash.word_rarity(df)
    read = [minhash.shingles(minhash.word_hashes(text), rarity) for _, text in rows]
    near = [(a, b) for a in range(700) for b in range(a) if minhash.similarity(read[a], read[b]) >= 0.8]
    assert 100 < len(near) < 10_000
    got = {r.doc_id: r.class_id for r in minhash.near_duplicates(df).collect()}
    assert sum(got[a] == got[b] for a, b in near) >= 0.9 * len(near)


def test_blocks_of_texts_join_all_groups_that_have_a_link():
    rng = np.random.default_rng(3)
    texts = [np.unique(rng.integers(0, 60, 40).astype(np.uint64)) for _ in range(60)]
    read = [(t, 1.0 + (t % 5)) for t in texts]
    groups = np.arange(60) // 2

    def block(rows):
        starts = np.cumsum([0, *(len(texts[i]) for i in rows[:-1])])
        return minhash.TextBlock(np.array(rows), groups[rows], starts, np.concatenate([read[i][0] for i in rows]), np.concatenate([read[i][1] for i in rows]))

    a, b = list(range(25)), list(range(25, 60))
    near = [(i, j) for i in a for j in b if minhash.similarity(read[i], read[j]) >= 0.4 and groups[i] != groups[j]]
    links = minhash.links_between(block(a), block(b), 0.4)
    assert near and set(links) <= set(near)

    def joined(pairs):
        label = dict(enumerate(groups.tolist()))
        for i, j in pairs:
            old, new = label[i], label[j]
            label = {k: new if v == old else v for k, v in label.items()}
        return {frozenset(k for k in label if label[k] == v) for v in label.values()}

    assert joined(links) == joined(near) and len(links) < len(near)


@pytest.mark.parametrize("heavy, light", [(1, 1), (20, 20), (300, 400)])
def test_draws_agree_as_often_as_texts_are_similar_by_weight(heavy, light):
    rng = np.random.default_rng(heavy)
    agreed, similar = [], []
    for _ in range(200):
        found = np.sort(rng.integers(0, 2**63, heavy + light).astype(np.uint64))
        weights = rng.permutation(np.r_[rng.uniform(5, 20, heavy), rng.uniform(1, 2, light)])
        a, b = (found[weights > 4], weights[weights > 4]), (found, weights)
        agreed.append((minhash.draws(*a) == minhash.draws(*b)).mean())
        similar.append(minhash.similarity(a, b))
    assert abs(np.mean(agreed) - np.mean(similar)) < 0.015


@pytest.mark.parametrize(
    "weights",
    [{"a": 1}, {"a": 5, "b": 3, "c": 1}, {"big": 0.5} | {f"s{i}": 0.01 for i in range(50)}, {"big": 19**0.5} | {f"s{i}": 1 for i in range(19)}, {"a": 2**0.5, "b": 3**0.5, "c": 0.001}],
)
def test_every_stretch_of_the_mix_is_within_a_block_of_its_target(spark, weights):
    blocks, total = 20_000, sum(weights.values())
    order = sorted((r.turn, r.source_name, r.block) for r in mixing.schedule(spark, mixing.shares(weights), blocks).collect())
    assert [t for t, _, _ in order] == list(range(blocks))
    taken = dict.fromkeys(weights, 0)
    for at, (_, source, block) in enumerate(order, 1):
        assert block == taken[source]
        taken[source] += 1
        assert all(abs(taken[s] - at * w / total) < 1 + 1e-9 for s, w in weights.items())


@pytest.mark.parametrize("seed", range(4))
def test_stretches_of_the_mix_join_to_one_schedule(spark, seed):
    rng = random.Random(seed)
    shares = mixing.shares({f"s{i}": rng.choice([1, 2, 3, 7, 50, rng.random() * 40 + 0.2]) for i in range(rng.randrange(2, 12))})
    period, until = sum(shares.values()), 9_000
    taken, wanted = dict.fromkeys(shares, 0), []
    for turn in range(until):
        released = [s for s, n in shares.items() if taken[s] * period // n <= turn]
        source = min(released, key=lambda s: (-(-(taken[s] + 1) * period // shares[s]), sorted(shares).index(s)))
        wanted.append((turn, source, taken[source]))
        taken[source] += 1
    found = mixing.schedule(spark, shares, until, stretch=1)
    assert sorted((r.turn, r.source_name, r.block) for r in found.collect()) == wanted


def test_sources_without_blocks_left_leave_the_others_in_proportion(spark):
    counts, weights = {"a": 10, "b": 500, "c": 240}, {"a": 0.70001, "b": 0.2, "c": 0.09999}
    rows = [(f"{s}{i}", s) for s, n in counts.items() for i in range(n)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id string, source string"), weights, block_size=1).toPandas()
    assert mixed.groupby("source_name").size().to_dict() == counts and mixed.turn.is_unique
    for source in counts:
        found = mixed[mixed.source_name == source].sort_values("block")
        assert list(found.block) == list(range(counts[source]))
        assert ((found.turn * weights[source] - found.block).abs() < 1 + 1e-9).all()


def test_mix_keeps_every_row_and_follows_the_weights(spark):
    rows = [(i, "a" if i % 3 else None if i % 2 else "b", "x") for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, turn string")
    mixed = mixing.mix(df, {"a": 3, "b": 1, "": 1}, block_size=10).select("row.*", "source_name", "block", "turn", "place").toPandas()
    assert sorted(mixed.doc_id) == list(range(900))
    start = mixed.iloc[:, [0, 3, 4, 5, 6]].set_axis(["doc_id", "source", "block", "turn", "place"], axis=1).sort_values(["turn", "place"]).head(500)
    assert abs((start.source == "a").sum() - 300) <= 10 and start.groupby("turn").source.nunique().max() == 1
    uneven = mixing.mix(df, {"a": 2**0.5, "b": 1, "": 0.3}, block_size=1).toPandas().sort_values("turn")
    assert len(uneven) == 900 and uneven.turn.is_unique
    assert abs((uneven.source_name.head(400) == "a").sum() - 400 * 2**0.5 / (2**0.5 + 1.3)) < 1
    ordered = mixing.in_mixed_order(df)
    assert ordered.columns == df.columns and ordered.count() == 900
    assert mixing.in_mixed_order(df.limit(0)).count() == 0
