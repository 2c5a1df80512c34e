"""Tables kept as a base plus small deltas of changed rows.

A batch of changes touches few keys of a large table, so it is stored as a
delta holding only the changed and new rows, never as a rewrite of the
table. The current table is the base without the keys any delta holds, plus
the newest delta row of each such key. The anti join only needs the set of
changed keys, which adaptive execution broadcasts when it is small, so the
base is scanned but neither shuffled nor rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_state(base: DataFrame, deltas: list[DataFrame], key: str | tuple[str, ...]) -> DataFrame:
    """The base with every key (one column or several) replaced by its newest delta row; later deltas win."""
    if not deltas:
        return base
    keys = [key] if isinstance(key, str) else list(key)
    tagged = None
    for i, d in enumerate(deltas):
        part = d.select(*base.columns, F.lit(i).alias("_v"))
        tagged = part if tagged is None else tagged.unionByName(part)
    others = [c for c in base.columns if c not in keys]
    newest = tagged.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("_v")).alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in others]
    )
    kept = base.join(tagged.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(newest.select(*base.columns))


def newest_rows(base: DataFrame, deltas: list[DataFrame], wanted: DataFrame, key: str) -> DataFrame:
    """The rows of :func:`newest_state` whose key is in ``wanted``.

    The base and all deltas are filtered by the same keys, which are sent to the tasks
    once. The keys that earlier deltas changed are not sent at all.
    """
    keys = wanted.select(key).distinct()
    if not deltas:
        return base.join(keys, key, "left_semi").select(*base.columns)
    layers = base.withColumn("_v", F.lit(-1))
    for i, d in enumerate(deltas):
        layers = layers.unionByName(d.select(*base.columns, F.lit(i).alias("_v")))
    found = layers.join(keys, key, "left_semi")
    of_key = Window.partitionBy(key)
    ranked = found.select("*", F.max("_v").over(of_key).alias("_last"), F.row_number().over(of_key.orderBy(F.desc("_v"))).alias("_rank"))
    return ranked.where("_last = -1 OR _rank = 1").select(*base.columns)


def difference(before: DataFrame, after: DataFrame, key: str, ignore: tuple[str, ...] = ()) -> DataFrame:
    """One row comparing two versions of a table by key.

    ``rows_before`` and ``rows_after`` count rows, ``rows_added`` the keys found only
    after, ``rows_changed`` those found in both with a difference in a column not
    ignored. NULL equals NULL.
    """
    compared = [c for c in before.columns if c != key and c not in ignore]
    old = before.select(F.col(key), F.lit(True).alias("_old"), *[F.col(c).alias(f"_old_{c}") for c in compared])
    new = after.select(F.col(key), F.lit(True).alias("_new"), *compared)
    same = F.lit(True)
    for c in compared:
        same &= F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return old.join(new, key, "full_outer").agg(
        F.count("_old").alias("rows_before"),
        F.count("_new").alias("rows_after"),
        F.count_if(F.col("_old").isNull()).alias("rows_added"),
        F.count_if(F.col("_old").isNotNull() & F.col("_new").isNotNull() & ~same).alias("rows_changed"),
    )
