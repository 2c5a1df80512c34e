"""All change batches of a table at once, in one pass over the keys they touch.

Applying batches one after another reads and joins the table once for each. Here
every touched row and its changes are put in the order of the batches, and one
window per key carries each value forward to the next change. The result holds
each row as each batch left it, so it is the history of the whole backfill, the
rows that any batch wrote, and (where ``latest``) the newest state in one table.
A key has at most one row for each batch, so no window grows with the table.

Every result has the table's columns and

- ``batch_at``: the batch that left the row like this,
- ``step``: what the batch did to the row,
- ``latest``: whether no later batch touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.changes import replay_status_requests

MARKS = ("batch_at", "step", "latest")


def replayed_patches(base: DataFrame, added: DataFrame, patches: DataFrame, key: str, columns, steps: tuple[str, str], timestamp: str | None = None) -> DataFrame:
    """Rows of ``base`` and ``added`` as each batch of partial updates left them.

    ``added`` has the table's columns and the ``batch_at`` that appended each row.
    A batch's patches come before its appended rows, so a row can be patched from the
    next batch on. Patches of unknown keys change nothing. A NULL value keeps the
    old one; ``timestamp`` is taken from the patch. ``steps`` names patching and
    appending. ``patches`` has one row per key and batch.
    """
    touched = base.join(patches.select(key).distinct(), key, "left_semi").withColumn("batch_at", F.lit(None).cast("timestamp_ntz"))
    rows = touched.unionByName(added.select(*base.columns, "batch_at")).withColumn("step", F.lit(steps[1]))
    born = rows.select(key, F.col("batch_at").alias("_born"))
    known = patches.join(born, key).where(F.col("_born").isNull() | (F.col("batch_at") > F.col("_born")))
    given = {*columns, key, "batch_at", *([timestamp] if timestamp else [])} & set(patches.columns)
    types = {f.name: f.dataType for f in base.schema.fields}
    changes = known.select(*[F.col(c) if c in given else F.lit(None).cast(types[c]).alias(c) for c in base.columns], "batch_at", F.lit(steps[0]).alias("step"))
    order = Window.partitionBy(key).orderBy(F.asc_nulls_first("batch_at"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = [F.col(c) if c in (key, timestamp) else F.last(c, ignorenulls=True).over(so_far).alias(c) for c in base.columns]
    states = rows.unionByName(changes).select(*carried, "batch_at", "step", F.lead("step").over(order).isNull().alias("latest"))
    return states.where(F.col("batch_at").isNotNull())


def replayed_moves(orders: DataFrame, requests: DataFrame, step: str) -> DataFrame:
    """Orders as each batch with an accepted status request left them."""
    moves = replay_status_requests(orders, requests).where("changes > 0").select("order_id", F.filter("log", lambda r: r["accepted"]).alias("moves"))
    listed = orders.drop("status", "updated_at").join(moves, "order_id").select("*", F.posexplode("moves").alias("at", "move"))
    latest = F.col("at") == F.size("moves") - 1
    return listed.select(
        *[F.col(f"move.{'requested' if c == 'status' else c}").alias(c) if c in ("status", "updated_at") else F.col(c) for c in orders.columns],
        F.col("move.batch_at").alias("batch_at"),
        F.lit(step).alias("step"),
        latest.alias("latest"),
    )


def state_after(base: DataFrame, replayed: DataFrame, key: str, batch_at=None) -> DataFrame:
    """The whole table as ``batch_at`` left it, or as the last batch did."""
    if batch_at is None:
        newest = replayed.where("latest")
    else:
        until = replayed.where(F.col("batch_at") <= F.lit(batch_at).cast("timestamp_ntz"))
        newest = until.groupBy(key).agg(F.max_by(F.struct(*base.columns), "batch_at").alias("row")).select("row.*")
    return base.join(newest.select(key), key, "left_anti").unionByName(newest.select(*base.columns))


def changed_values(base: DataFrame, replayed: DataFrame, key: str, columns) -> DataFrame:
    """(row_id, column_name, old_value, new_value) for every value of ``base`` that the replay altered, as text."""
    old = base.select(key, *[F.col(c).cast("string").alias(f"_old_{c}") for c in columns])
    new = replayed.where("latest").select(key, *[F.col(c).cast("string").alias(f"_new_{c}") for c in columns])
    values = [F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").alias("old_value"), F.col(f"_new_{c}").alias("new_value")) for c in columns]
    differing = F.filter(F.array(*values), lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return old.join(new, key).select(F.col(key).cast("bigint").alias("row_id"), F.explode(differing).alias("v")).select("row_id", "v.*")


def versions_by_value(base: DataFrame, replayed: DataFrame, key: str, columns) -> DataFrame:
    """Type-2 history of a table without timestamps: a new version where a value of ``columns`` changed.

    NULL equals NULL and differs from every value. The first version of a row of
    ``base`` is valid from the start (``valid_from`` NULL), that of an appended row from
    its batch. ``valid_to`` is NULL while a version is open. Rows that no batch
    touched never reach a window.
    """
    kept = [*base.columns, "batch_at"]
    touched = base.join(replayed.select(key).distinct(), key, "left_semi").withColumn("batch_at", F.lit(None).cast("timestamp_ntz"))
    order = Window.partitionBy(key).orderBy(F.asc_nulls_first("batch_at"))
    same = F.lit(True)
    for c in columns:
        same &= F.col(c).eqNullSafe(F.lag(c).over(order))
    states = touched.select(*kept).unionByName(replayed.select(*kept)).withColumn("_opens", (F.row_number().over(order) == 1) | ~same)
    versions = states.where("_opens").select(
        *base.columns,
        F.row_number().over(order).alias("version"),
        F.col("batch_at").alias("valid_from"),
        F.lead("batch_at").over(order).alias("valid_to"),
    )
    never = F.lit(None).cast("timestamp_ntz")
    untouched = base.join(replayed.select(key).distinct(), key, "left_anti")
    return untouched.select("*", F.lit(1).alias("version"), never.alias("valid_from"), never.alias("valid_to")).unionByName(versions)
