"""Near-duplicate texts by consistent weighted sampling over TF-IDF shingles.

A text is the set of its five-word shingles, each weighted by how often it
occurs in the text times the mean inverse document frequency of its words. Word
frequencies are counted over all texts in a fixed number of hash buckets, so the
table every task needs has the same size for any corpus. Two texts are linked
if the weighted Jaccard similarity of their shingles is high enough.

1. Texts with the same words are one text from here on.
2. Consistent weighted sampling draws ``BINS`` shingles of each text, every draw
   over all its shingles. Two texts draw the same shingle as often as they are
   similar, by weight and whatever their length.
3. Draws are joined to bands. Texts that agree in a band share a bucket.
4. In each bucket every text is compared with the text that shares the most
   buckets with others, usually the original of a group of copies. Linked texts
   form groups (connected components).
5. Texts of one bucket that are still in different groups are compared in blocks.
   A task takes two blocks, skips what is in one group already, and returns at most
   one link for each pair of groups it joins, never a list of pairs. A group of
   thousands of copies costs one comparison a text.

Before two texts are compared in full, their draws must agree in a share that
lies four standard deviations below the similarity asked for. In step 5 the texts
themselves are read only where a block of draws has such a partner for them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import stored
from bazaar.llm.vectors import matrix, packed
from bazaar.operators.components import connected_components

WORDS = 5
BUCKETS = 1 << 18
BANDS, ROWS = 16, 5
BINS = BANDS * ROWS
LOWEST = 8.0  # weight up to which a shingle has one series of points
DRAWN_BLOCK = 512  # texts compared by their draws at once
TEXT_BLOCK, BLOCK_WORDS = 256, 1 << 18  # texts compared in full at once, and their most words unless it is one text
REMEMBERED, SHORT = 2048, 10_000  # texts whose shingles a task keeps, and their most characters
MARKS, PAGE = 1 << 24, 1 << 15  # places for marked ids, and how many of them one of Spark's bitmaps holds
GAPS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def word_hashes(text: str | None) -> np.ndarray:
    """A 32-bit hash for each word, in lower case and without ASCII punctuation.

    A text of punctuation alone keeps it as its words.
    """
    raw = (text or "").lower().encode("utf-8")
    words = raw.translate(GAPS).split() or raw.split()
    return np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of each number, another for each salt."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of a text and their weights. A shorter text is one shingle."""
    size = min(WORDS, len(words))
    count = len(words) - size + 1
    hashed, rare = np.zeros(count, dtype=np.uint64), np.zeros(count)
    scores = rarity[words % np.uint64(BUCKETS)]
    for i in range(size):
        hashed = hashed * np.uint64(0x100000001B3) + _mixed(words[i : i + count], 1)
        rare += scores[i : i + count]
    found, first, times = np.unique(hashed, return_index=True, return_counts=True)
    return found, times * rare[first] / size


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def _uniform(x: np.ndarray, salt: int) -> np.ndarray:
    return ((_mixed(x, salt) >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def draws(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``BINS`` draws, each over all shingles.

    Every shingle has an endless random series of points in time, the same in
    all texts. A point belongs to one draw and has a height; it counts in the
    texts where the shingle weighs more than that. A draw is its earliest point
    that counts, so two texts agree in it with the probability of their weighted
    Jaccard similarity. Only the points up to the time when all draws are made
    are looked at, which are few for each shingle of a long text.
    """
    # Heights are cut into [0, 8), [8, 16), [16, 32) and so on, each with a series of its own.
    levels = 1 + np.ceil(np.log2(np.maximum(weights, LOWEST) / LOWEST)).astype(np.int64)
    owner = np.repeat(np.arange(len(found)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    floor = np.where(level > 0, LOWEST * 2.0 ** (level - 1), 0.0)
    span = np.where(level > 0, floor, LOWEST)
    series, most = _mixed(found[owner] + level.astype(np.uint64), 2), weights[owner]
    end = (np.log(BINS) + 3) / weights.sum()  # by then all draws are made in 19 of 20 texts
    while True:
        drawn, made = _points_until(end, series, floor, span, most)
        if made.all():
            return drawn
        end *= 2


def _points_until(end: float, series: np.ndarray, floor: np.ndarray, span: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest point that counts of each draw up to ``end``, and whether there is one."""
    times, points = [], []
    alive, now, seen = np.arange(len(series)), np.zeros(len(series)), 0
    while len(alive):
        step = 1 + int(BINS * end * span[alive].mean())
        ids = _mixed(series[alive][:, None] + np.arange(seen, seen + step, dtype=np.uint64), 3)
        at = now[:, None] + np.cumsum(-np.log(_uniform(ids, 4)), axis=1) / (BINS * span[alive])[:, None]
        row, column = np.nonzero((at <= end) & (floor[alive][:, None] + span[alive][:, None] * _uniform(ids, 5) < most[alive][:, None]))
        times.append(at[row, column])
        points.append(ids[row, column])
        going = at[:, -1] <= end
        alive, now, seen = alive[going], at[going, -1], seen + step
    at, ids = np.concatenate(times), np.concatenate(points)
    order = np.argsort(-at)  # the earliest point of a draw is written last
    of_draw = (_mixed(ids[order], 6) % np.uint64(BINS)).astype(np.int64)
    drawn, made = np.zeros(BINS, dtype=np.uint64), np.zeros(BINS, dtype=bool)
    drawn[of_draw], made[of_draw] = ids[order], True
    return drawn, made


def word_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by word bucket, counted over all rows of ``texts`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(BUCKETS + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen[np.unique(word_hashes(text.as_py()) % np.uint64(BUCKETS)).astype(np.int64)] += 1
            rows += len(batch)
        seen[BUCKETS] = rows
        met = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(seen[met])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(BUCKETS + 1)
    seen[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return (1 + np.log((1 + seen[BUCKETS]) / (1 + seen[:BUCKETS]))).astype(np.float32)


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of ``texts`` (doc_id, text) for each of the distinct ``ids`` (doc_id).

    Few texts have a partner to be compared with, so only they should be sent
    between tasks. Every task gets bitmaps in which the hashes of the ids are
    marked, of the same size for any corpus, and leaves out the other texts. The
    join then drops those that share a mark by chance.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    page, at = F.floor(mark / PAGE), mark % PAGE
    marks = ids.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(at).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = texts.join(F.broadcast(marks), page == F.col("page")).where(F.getbit(byte, (at % 8).cast("int")) == 1)
    # Spark would move a semi join ahead of the marks, and with it send every text.
    return marked.select("doc_id", "text").join(ids, "doc_id").dropDuplicates(["doc_id"])


@dataclass
class Matching:
    """What every comparison of texts needs."""

    texts: DataFrame
    rarity: object  # broadcast, BUCKETS numbers
    least: float

    @property
    def least_agreeing(self) -> int:
        """How many draws of two texts must be equal for a full comparison."""
        return int((self.least - 4 * (self.least * (1 - self.least) / BINS) ** 0.5) * BINS)

    def agree(self, a: str, b: str) -> Column:
        """Whether enough draws of two texts are equal for a full comparison."""
        return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) >= F.lit(self.least_agreeing)

    def links(self, pairs: DataFrame) -> DataFrame:
        """The (a, b) pairs whose texts are similar enough."""
        rarity, least = self.rarity, self.least

        def similar(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            # A text meets many partners within a group, so short ones are remembered.
            remembered = lru_cache(REMEMBERED)(lambda text: shingles(word_hashes(text), rarity.value))

            def read(text: str) -> tuple[np.ndarray, np.ndarray]:
                return remembered(text) if len(text) <= SHORT else shingles(word_hashes(text), rarity.value)

            for text_a, text_b in parts:
                last, other, out = None, None, []
                for first, second in zip(text_a, text_b):
                    if second != last:  # rows arrive sorted by b, so its shingles serve all its partners
                        last, other = second, read(second)
                    out.append(similarity(read(first), other) >= least)
                yield pd.Series(out, dtype=bool)

        pairs = stored(pairs, "text-pairs")
        texts = stored(texts_of(self.texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()), "compared-texts")
        a, b = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
        judged = pairs.join(a, "a").join(b, "b").select("a", "b", F.pandas_udf(similar, "boolean")("text_a", "text_b").alias("near"))
        return stored(judged.where("near").select("a", "b"), "text-links")


def _block_pairs(blocks: DataFrame, columns: list[str]) -> DataFrame:
    """Every two blocks of a bucket, and each block with itself, unless all of both is one group."""
    narrow = blocks.select("bucket", "block", "lowest", "highest")
    a, b = [narrow.select("bucket", *[F.col(c).alias(f"{side}_{c}") for c in ("block", "lowest", "highest")]) for side in "ab"]
    one_group = F.greatest("a_highest", "b_highest") == F.least("a_lowest", "b_lowest")
    pairs = a.join(b, "bucket").where((F.col("a_block") <= F.col("b_block")) & ~one_group).select("bucket", "a_block", "b_block")
    for side in "ab":
        pairs = pairs.join(blocks.select("bucket", F.col("block").alias(f"{side}_block"), F.struct(*columns).alias(side)), ["bucket", f"{side}_block"])
    return pairs.select("bucket", "a", "b")


def _with_partners(members: DataFrame, least_agreeing: int) -> DataFrame:
    """(bucket, node, group) of the texts with a partner of another group in their bucket whose draws agree enough.

    ``members`` has (bucket, node, group, draws).
    """

    def describe(rows: pa.Table) -> dict:
        groups = rows["group"].to_numpy()
        return {
            "block": rows["node"][0].as_py(),
            "lowest": int(groups.min()),
            "highest": int(groups.max()),
            "nodes": rows["node"].to_numpy().tobytes(),
            "groups": groups.tobytes(),
            "draws": matrix(rows["draws"].combine_chunks()).astype("<i2").tobytes(),
        }

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nodes, groups, draws = [[np.frombuffer(row[side][c], kind) for side in "ab"] for c, kind in (("nodes", "<i8"), ("groups", "<i8"), ("draws", "<i2"))]
                left, right = [np.ascontiguousarray(d.reshape(-1, BINS).T) for d in draws]
                agreeing = np.zeros((len(nodes[0]), len(nodes[1])), dtype=np.int16)
                for x, y in zip(left, right):
                    agreeing += x[:, None] == y
                partners = (agreeing >= least_agreeing) & (groups[0][:, None] != groups[1])
                found = [partners.any(axis=1), partners.any(axis=0)]
                if found[0].any():
                    columns = [np.concatenate([values[side][found[side]] for side in (0, 1)]) for values in (nodes, groups)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), row["bucket"])), *map(pa.array, columns)], names=["bucket", "node", "group"])

    ordered = members.select("bucket", "group", "node", "draws").repartitionByRange("bucket", "group", "node").sortWithinPartitions("bucket", "group", "node")
    schema = "bucket long, block long, lowest long, highest long, nodes binary, groups binary, draws binary"
    blocks = stored(ordered.mapInArrow(lambda batches: packed(batches, ["bucket"], DRAWN_BLOCK, describe), schema), "draw-blocks")
    return _block_pairs(blocks, ["nodes", "groups", "draws"]).mapInArrow(compare, "bucket long, node long, group long").distinct()


@dataclass
class TextBlock:
    """Shingles of several texts, end to end."""

    nodes: np.ndarray
    groups: np.ndarray
    starts: np.ndarray  # where each text's shingles begin
    found: np.ndarray
    weights: np.ndarray

    @staticmethod
    def read(row: dict, rarity: np.ndarray) -> TextBlock:
        """The texts' shingles, from their word hashes, which take a quarter of the room."""
        nodes, groups, starts, words = [np.frombuffer(row[c], kind) for c, kind in (("nodes", "<i8"), ("groups", "<i8"), ("starts", "<i8"), ("words", "<u4"))]
        found, weights = zip(*[shingles(text, rarity) for text in np.split(words.astype(np.uint64), starts[1:])])
        return TextBlock(nodes, groups, np.cumsum([0, *map(len, found[:-1])]), np.concatenate(found), np.concatenate(weights))


def links_between(a: TextBlock, b: TextBlock, least: float) -> list[tuple[int, int]]:
    """Links of similar texts that join all groups which have one; each link joins two groups."""
    _, places = np.unique(np.concatenate([a.found, b.found]), return_inverse=True)
    left, right = places[: len(a.found)], places[len(a.found) :]
    weight, totals = np.zeros(len(places)), np.add.reduceat(b.weights, b.starts)
    joined: dict[int, int] = {}

    def root(group: int) -> int:
        while group in joined:
            group = joined[group]
        return group

    links = []
    for i, (start, end) in enumerate(zip(a.starts, [*a.starts[1:], len(left)])):
        weight[left[start:end]] = a.weights[start:end]
        shared = np.add.reduceat(np.minimum(weight[right], b.weights), b.starts)
        weight[left[start:end]] = 0
        near = np.flatnonzero((shared >= least * (a.weights[start:end].sum() + totals - shared)) & (b.groups != a.groups[i]))
        groups, first = np.unique(b.groups[near], return_index=True)
        for group, j in zip(groups.tolist(), near[first].tolist()):
            mine, other = root(int(a.groups[i])), root(group)
            if mine != other:
                joined[mine] = other
                links.append((int(a.nodes[i]), int(b.nodes[j])))
    return links


def _links_across_groups(members: DataFrame, matching: Matching) -> DataFrame:
    """(a, b) links that join groups of one bucket. ``members`` has (bucket, node, group)."""
    rarity, least = matching.rarity, matching.least

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket, size = [], None, 0

        def block() -> pa.RecordBatch:
            nodes, groups, words = zip(*held)
            starts = np.cumsum([0, *map(len, words[:-1])])
            row = {"bucket": bucket, "block": nodes[0], "lowest": min(groups), "highest": max(groups)}
            row |= {"nodes": np.array(nodes, "<i8").tobytes(), "groups": np.array(groups, "<i8").tobytes(), "starts": starts.astype("<i8").tobytes()}
            row["words"] = np.concatenate(words).astype("<u4").tobytes()
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                words = word_hashes(row[3])
                if held and (row[0] != bucket or len(held) == TEXT_BLOCK or size + len(words) > BLOCK_WORDS):
                    yield block()
                    held, size = [], 0
                bucket, size = row[0], size + len(words)
                held.append((row[2], row[1], words))
        if held:
            yield block()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a = TextBlock.read(row["a"], rarity.value)
                b = a if row["a"] == row["b"] else TextBlock.read(row["b"], rarity.value)
                if links := links_between(a, b, least):
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    texts = texts_of(matching.texts, members.select(F.col("node").alias("doc_id")).distinct()).withColumnRenamed("doc_id", "node")
    read = members.join(texts, "node").select("bucket", "group", "node", "text")
    ordered = read.repartitionByRange("bucket", "group", "node").sortWithinPartitions("bucket", "group", "node")
    schema = "bucket long, block long, lowest long, highest long, nodes binary, groups binary, starts binary, words binary"
    blocks = stored(ordered.mapInArrow(pack, schema), "text-blocks")
    return stored(_block_pairs(blocks, ["nodes", "groups", "starts", "words"]).mapInArrow(compare, "a long, b long"), "text-links")


def near_duplicates(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """(doc_id, class_id, kept) for every row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id of the document's group, and that one
    document is kept. NULL and blank texts are groups of their own. Rows that
    repeat a doc_id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rarity = docs.sparkSession.sparkContext.broadcast(word_rarity(texts))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, drawn = [], []
            for text in batch.column(1):
                words = word_hashes(text.as_py())
                keys.append(xxhash.xxh3_128_digest(words.tobytes()) if len(words) else None)
                drawn.append(draws(*shingles(words, rarity.value)).astype(np.int64) if len(words) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), pa.array(drawn, pa.list_(pa.int64()))], names=["doc_id", "words", "draws"])

    bands = F.array(*[F.xxhash64(F.lit(i), F.slice("draws", i * ROWS + 1, ROWS)) for i in range(BANDS)])
    short = F.transform("draws", lambda x: (x % 32_749).cast("short"))
    signed = texts.mapInArrow(sign, "doc_id long, words binary, draws array<long>")
    signed = stored(signed.select("doc_id", "words", bands.alias("bands"), short.alias("draws")), "text-draws")
    distinct = signed.where(F.col("words").isNotNull()).groupBy("words")
    distinct = stored(distinct.agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("draws").alias("draws")), "distinct-texts")

    # A text has a row for each band, so these rows hold only ids; draws are looked up for the few that
    # need them. They are as many as the texts, so they never go to all tasks.
    drawn = distinct.select("node", "draws").hint("merge")
    listed = distinct.select("node", F.explode("bands").alias("bucket"))
    sizes = listed.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    shared = stored(listed.join(sizes, "bucket"), "text-buckets")
    matching = Matching(texts, rarity, least_similarity)

    central = shared.groupBy("node").agg(F.sum("n").alias("met"))
    heads = shared.join(central, "node").groupBy("bucket").agg(F.max(F.struct("met", (-F.col("node")).alias("least"))).alias("head"))
    heads = heads.select("bucket", (-F.col("head.least")).alias("head"))
    first = shared.join(heads, "bucket").where(F.col("node") != F.col("head")).select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()
    for side in "ab":
        first = first.join(drawn.select(F.col("node").alias(side), F.col("draws").alias(f"draws_{side}")), side)
    links = matching.links(first.where(matching.agree("draws_a", "draws_b")).select("a", "b").distinct())

    groups = connected_components(links, "a", "b")
    placed = shared.join(groups, "node", "left").select("bucket", "node", F.coalesce("label", "node").alias("group"))
    parts = placed.select("bucket", "group").distinct()
    several = parts.groupBy("bucket").agg(F.count("*").alias("groups")).where(F.col("groups") > 1)
    open_buckets = placed.join(several.select("bucket"), "bucket").join(drawn, "node")
    more = _links_across_groups(stored(_with_partners(open_buckets, matching.least_agreeing), "open-texts"), matching)
    groups = connected_components(links.unionByName(more), "a", "b") if more.take(1) else groups

    classes = distinct.select("words", "node").join(groups, "node", "left").select("words", F.coalesce("label", "node").alias("class_id"))
    found = signed.select("doc_id", "words").join(classes, "words", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def without_near_duplicates(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns, with one document left of each group."""
    dropped = near_duplicates(docs, least_similarity).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
