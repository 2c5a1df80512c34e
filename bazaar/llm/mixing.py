"""Mixing sources to target weights by proportionate fair scheduling.

Each source is cut into blocks of equal size. With target weight w, block k of a
source (from 0) is released at k / w and due at (k + 1) / w, counted in blocks of
the whole mix. Always taking the released block that is due first keeps every
source within one block of its target share at every point of the mix.

The schedule is worked out in stretches, each apart from the others. Wherever this
rule starts, with as many blocks taken as there were turns, it takes the same
blocks as a run from the first turn once everything released by then is due. So a
stretch starts that many turns early (the lightest source's distance between two
blocks), and its own turns are those of the one schedule.

No row is dropped or repeated. When a source has no blocks left, its turns stay
empty and the others go on in the same proportions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from fractions import Fraction
from math import gcd, lcm

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import stored

ROWS_PER_BUCKET = 4096
FINEST = 2**31  # weights are shares of at most this many turns
STEP = 1024  # turns listed at once


def shares(weights: Mapping[str, float]) -> dict[str, int]:
    """The weights as whole numbers in the same proportions.

    They are exact where their sum stays within ``FINEST``. Others are rounded to
    it, which moves no source by a whole block in the first ``FINEST`` turns.
    """
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    scale = lcm(*(w.denominator for w in exact.values()))
    whole = {s: int(w * scale) for s, w in exact.items()}
    common, total = gcd(*whole.values()), sum(whole.values())
    if total // common <= FINEST:
        return {s: n // common for s, n in whole.items()}
    return {s: max(1, round(Fraction(n * FINEST, total))) for s, n in whole.items()}


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _released(block: Column, share: Column, period: int) -> Column:
    return _div(block * F.lit(period), share)


def _due(block: Column, share: Column, period: int) -> Column:
    return _div((block + 1) * F.lit(period) + share - 1, share)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def schedule(spark: SparkSession, of_source: Mapping[str, int], until: int, stretch: int = 4 * STEP) -> DataFrame:
    """(source_name, block, turn) for every turn before ``until``, as if no source ran out of blocks.

    ``stretch`` is the least number of turns worked out by one row of the plan.
    """
    names, period = sorted(of_source), sum(of_source.values())
    early = 2 + period // min(of_source.values())
    stretch = -(-max(stretch, early) // STEP) * STEP

    def waiting(source: Column, share: Column, block: Column) -> Column:
        """A source's next block; in order of these, the one due first comes first."""
        return F.struct(_due(block, share, period).alias("due"), source.alias("source"), block.alias("block"), _released(block, share, period).alias("released"), share.alias("share"))

    def first_due(state: Column, turn: Column) -> Column:
        return F.array_min(F.filter(state, lambda b: b["released"] <= turn))

    def without(state: Column, taken: Column) -> Column:
        return F.transform(state, lambda b: F.when(b["source"] == taken["source"], waiting(b["source"], b["share"], b["block"] + 1)).otherwise(b))

    def take(state: Column, turn: Column) -> Column:
        return _with(first_due(state, turn), lambda taken: without(state, taken))

    def take_and_list(so_far: Column, turn: Column) -> Column:
        return _with(
            first_due(so_far["state"], turn),
            lambda taken: F.struct(
                without(so_far["state"], taken).alias("state"),
                F.concat(so_far["turns"], F.array(F.struct(taken["source"].alias("source"), taken["block"].alias("block"), turn.alias("turn")))).alias("turns"),
            ),
        )

    def list_step(so_far: Column, start: Column) -> Column:
        nothing = F.array().cast("array<struct<source:int,block:bigint,turn:bigint>>")
        turns = F.sequence(start, F.least(start + STEP, F.lit(until)) - 1)
        listed = F.aggregate(turns, F.struct(so_far["state"].alias("state"), nothing.alias("turns")), take_and_list)
        return _with(listed, lambda step: F.struct(step["state"].alias("state"), F.concat(so_far["steps"], F.array(step["turns"])).alias("steps")))

    # Where a stretch starts early, every source has its share of blocks behind it, rounded
    # down, and those due first have one more, so that as many are taken as there were turns.
    sources = F.array(*[F.struct(F.lit(i).alias("source"), F.lit(of_source[s]).cast("bigint").alias("share")) for i, s in enumerate(names)])
    stretches = spark.range(-(-until // stretch)).select((F.col("id") * stretch).alias("start")).withColumn("from", F.greatest(F.col("start") - early, F.lit(0)))
    behind = stretches.withColumn("state", F.transform(sources, lambda s: waiting(s["source"], s["share"], _div(s["share"] * F.col("from"), F.lit(period)))))
    missing = (F.col("from") - F.aggregate("state", F.lit(0).cast("bigint"), lambda n, b: n + b["block"])).cast("int")
    begun = F.array_sort(F.filter("state", lambda b: (b["share"] * F.col("from")) % period > 0))
    ahead = behind.withColumn("ahead", F.transform(F.slice(begun, F.lit(1), missing), lambda b: b["source"]))
    started = ahead.withColumn("state", F.transform("state", lambda b: F.when(F.array_contains("ahead", b["source"]), waiting(b["source"], b["share"], b["block"] + 1)).otherwise(b)))
    early_turns = F.when(F.col("from") < F.col("start"), F.sequence("from", F.col("start") - 1)).otherwise(F.array().cast("array<bigint>"))
    ready = started.withColumn("state", F.aggregate(early_turns, F.col("state"), take))

    none = F.array().cast("array<array<struct<source:int,block:bigint,turn:bigint>>>")
    steps = F.sequence("start", F.least(F.col("start") + stretch, F.lit(until)) - 1, F.lit(STEP).cast("bigint"))
    listed = ready.select(F.aggregate(steps, F.struct(F.col("state").alias("state"), none.alias("steps")), list_step, lambda done: done["steps"]).alias("steps"))
    turns = listed.select(F.explode("steps").alias("step")).select(F.inline("step"))
    return turns.select(F.array(*[F.lit(s) for s in names])[F.col("source")].alias("source_name"), "block", "turn")


def mix(rows: DataFrame, weights: Mapping[str, float] | None = None, size: Column | None = None, block_size: int = 64, power: float = 0.5) -> DataFrame:
    """``rows`` as a struct ``row`` with its ``source_name``, ``block``, ``turn`` and ``place``.

    Sorted by (turn, place) the rows are in mixed order. ``size`` is what a row
    counts for (1 by default) and ``block_size`` what a block holds. Rows need
    ``doc_id`` and ``source``; a NULL source is the source with the empty name.
    Without ``weights`` a source weighs its size to the ``power``, so that large
    sources do not drown small ones. Sources that ``weights`` does not name
    weigh as little as the lightest one named.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    named = rows.select(F.struct("*").alias("row"), source.alias("source_name"), F.greatest(F.coalesce(size or F.lit(1), F.lit(0)), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id").alias("deal"))
    totals = {r["source_name"]: (r["n"], r["size"]) for r in named.groupBy("source_name").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()}  # a row per source
    wanted = {s: max(1, z) ** power for s, (_, z) in totals.items()} if weights is None else {s: weights.get(s, min(weights.values())) for s in totals}
    whole = shares(wanted) if totals else {}
    period = sum(whole.values())
    # From the turn on at which one source alone has blocks left, they need no schedule.
    ends = sorted(-(-(1 + z // block_size) * period // whole[s]) for s, (_, z) in totals.items())
    planned = stored(schedule(rows.sparkSession, whole, ends[-2]), "mix") if len(ends) > 1 else None
    plans = rows.sparkSession.createDataFrame([(s, 1 + n // ROWS_PER_BUCKET, whole[s]) for s, (n, _) in totals.items()], "source_name string, buckets long, share long")

    # A source's rows are dealt into buckets of a few thousand, numbered apart and laid end to end.
    dealt = named.join(F.broadcast(plans), "source_name").withColumn("bucket", F.pmod("deal", "buckets"))
    held = dealt.groupBy("source_name", "bucket").agg(F.sum("size").alias("held"))
    before = Window.partitionBy("source_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("source_name", "bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source_name", "bucket").orderBy("deal", "row.doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["source_name", "bucket"])
    place = F.col("start") + F.col("within")
    placed = placed.select("row", "source_name", F.floor(place / block_size).alias("block"), place.alias("place"), "share")
    alone = _due(F.col("block"), F.col("share"), period) - 1
    if planned is None:
        return placed.select("row", "source_name", "block", alone.alias("turn"), "place")
    return placed.join(planned, ["source_name", "block"], "left").select("row", "source_name", "block", F.coalesce("turn", alone).alias("turn"), "place")


def in_mixed_order(rows: DataFrame, **options) -> DataFrame:
    """The rows themselves, all columns, stored in mixed order across partitions."""
    return mix(rows, **options).repartitionByRange("turn", "place").sortWithinPartitions("turn", "place").select("row.*")
