"""Type-2 history (timestamp strategy) of a keyed table.

History is kept as two parts: versions that are closed, which never change
again, and the open version of every key. A snapshot compares source rows with
the open versions of their keys only, so its cost follows what changed,
not the whole history, and each snapshot appends just the versions it
closes. Validity is half-open, ``[valid_from, valid_to)``; an open version has
``valid_to`` NULL.

Rules, comparing a source row with its key's open version:

* key has no version yet: a new open version from ``updated_at``;
* ``updated_at`` strictly later than the open version's ``valid_from``: that
  version closes at ``updated_at`` and a new one opens there, even if no
  other column changed;
* ``updated_at`` equal or earlier: nothing, even if other columns changed;
* key missing from the source: its version stays open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar import schemas


class MissingTimestampError(ValueError):
    """A source row has no updated_at, so it can never be compared."""


def scd2_initial(source: DataFrame, updated_at: str = "updated_at") -> DataFrame:
    """Every row becomes an open version starting at its ``updated_at``."""
    return source.withColumn("valid_from", F.col(updated_at)).withColumn(
        "valid_to", F.lit(None).cast(schemas.TS)
    )


def require_timestamps(source: DataFrame, updated_at: str = "updated_at") -> DataFrame:
    if not source.where(F.col(updated_at).isNull()).isEmpty():
        raise MissingTimestampError(f"source rows with NULL {updated_at} cannot be snapshotted")
    return source


def scd2_changes(open_versions: DataFrame, source: DataFrame, key: str, updated_at: str = "updated_at") -> DataFrame:
    """One snapshot step: rows tagged ``kind`` 'open' or 'closed', for the keys of both inputs.

    Written partitioned by ``kind`` in a single pass, this appends the newly
    closed versions and replaces the open versions of those keys.
    """
    cols = source.columns
    o = open_versions.select(
        F.col(key), *[F.col(c).alias(f"_o_{c}") for c in cols if c != key], F.col("valid_from").alias("_o_from"),
        F.lit(True).alias("_o")
    )
    s = source.select(F.col(key), *[F.col(c).alias(f"_s_{c}") for c in cols if c != key], F.lit(True).alias("_s"))
    j = o.join(s, key, "full_outer")
    has_o = F.col("_o").isNotNull()
    has_s = F.col("_s").isNotNull()
    take_new = has_s & (~has_o | (F.col(f"_s_{updated_at}") > F.col("_o_from")))

    def version(prefix: str, valid_from, valid_to):
        return F.struct(
            F.col(key).alias(key),
            *[F.col(f"{prefix}{c}").alias(c) for c in cols if c != key],
            valid_from.alias("valid_from"),
            valid_to.cast(schemas.TS).alias("valid_to"),
        )

    new_open = version("_s_", F.col(f"_s_{updated_at}"), F.lit(None))
    kept_open = version("_o_", F.col("_o_from"), F.lit(None))
    closed = version("_o_", F.col("_o_from"), F.col(f"_s_{updated_at}"))
    rows = F.array(
        F.struct(F.lit("open").alias("kind"), F.when(take_new, new_open).otherwise(kept_open).alias("v")),
        F.struct(F.lit("closed").alias("kind"), F.when(take_new & has_o, closed).alias("v")),
    )
    exploded = j.select(F.explode(F.filter(rows, lambda r: r["v"].isNotNull())).alias("r"))
    return exploded.select("r.v.*", F.col("r.kind").alias("kind")).select(*cols, "valid_from", "valid_to", "kind")


def snapshot_report(snapshots: DataFrame, at_first: DataFrame, states: DataFrame, written: DataFrame, key: str, columns) -> DataFrame:
    """What each snapshot opened and closed, and how many rows it left behind.

    ``snapshots`` lists (snapshot_no, batch_at), 0 being the initial one; ``at_first`` is one
    row with the number of ``customers`` it read. ``states`` holds the rows that each later
    batch left, with whether it ``added`` them, and ``written`` the versions that its snapshot wrote for them. A row is
    missed from the snapshot on in which ``columns`` differ from its open version, until
    a later batch touches it again. Only touched rows are compared.
    """
    at = [key, "snapshot_no"]
    opened = written.where("kind = 'open'").select(*at, *[F.col(c).alias(f"_open_{c}") for c in columns])
    closed = written.where("kind = 'closed'").select(*at, F.lit(1).alias("_closed"))
    same = F.lit(True)
    for c in columns:
        same &= F.col(c).eqNullSafe(F.col(f"_open_{c}"))
    touched = states.join(opened, at).join(closed, at, "left").withColumn("_missed", (~same).cast("int"))
    before = Window.partitionBy(key).orderBy("snapshot_no")
    events = touched.select(
        "snapshot_no",
        F.col("added").cast("int").alias("added"),
        F.coalesce("_closed", F.lit(0)).alias("closed"),
        (F.col("_missed") - F.lag("_missed", 1, 0).over(before)).alias("missed"),
    )
    per_snapshot = events.groupBy("snapshot_no").agg(*[F.sum(c).alias(c) for c in ("added", "closed", "missed")])
    initial = at_first.select(F.lit(0).alias("snapshot_no"), F.col("customers").alias("added"), F.lit(0).alias("closed"), F.lit(0).alias("missed"))
    counts = snapshots.join(per_snapshot.unionByName(initial), "snapshot_no", "left").fillna(0, ["added", "closed", "missed"])
    so_far = Window.orderBy("snapshot_no")  # a row per snapshot
    return counts.select(
        "snapshot_no",
        "batch_at",
        F.sum("added").over(so_far).alias("customers"),
        (F.col("added") + F.col("closed")).alias("versions_opened"),
        F.col("closed").alias("versions_closed"),
        F.sum("missed").over(so_far).alias("missed_changes"),
        F.sum(F.col("added") + F.col("closed")).over(so_far).alias("versions"),
    )


def as_of(history: DataFrame, instant) -> DataFrame:
    """The version of every key valid at ``instant``."""
    t = F.lit(instant).cast(schemas.TS)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
