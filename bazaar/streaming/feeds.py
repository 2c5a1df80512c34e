"""Structured Streaming jobs over the shop's change and fact feeds.

Each job reads a landing folder of Parquet files as a stream, with the
feed's declared schema, and keeps all of its progress below one folder of
the shared workspace: Spark's own checkpoint (offsets, commits and the
state store of streaming deduplication and aggregation) and the tables it
maintains. Run again over the same folder, a job resumes after the last
committed micro-batch; run with ``Trigger.AvailableNow`` it reads what has
landed and stops.

Tables that a stream upserts into are kept as a base table plus one delta
per micro-batch holding only the keys that micro-batch changed. A delta is
written to a fresh attempt folder and then committed by a marker named after
the micro-batch id; a micro-batch re-run after a failure finds its marker
and is skipped, so no micro-batch is applied twice even though Spark runs
``foreachBatch`` at least once. The current table is the newest committed
row per key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.operators import changes as ch
from bazaar.operators.staging import delivered_orders
from bazaar.operators.versions import newest_rows, newest_state
from bazaar.session import ensure_checkpoint_dir
from bazaar.sources.io import glob_paths, read_marker, resumable_run_dir, write_marker

# Files read per micro-batch. Change feeds land one batch per file and are
# applied in that order; payments and order lines come in any order.
ORDERED_FILES = 1
UNORDERED_FILES = 1000

# Status requests are put in order of their batches within a micro-batch, so one
# can take several files. Each looks up current statuses in the whole orders table,
# so files that wait are taken together, up to a size that bounds a task's share.
STATUS_BYTES = 64 * 1024 * 1024


def read_feed(spark: SparkSession, landing_dir: str, schema: T.StructType, limit: int, unit: str = "Files"):
    """The landing folder as a stream, oldest file first; a micro-batch takes ``limit`` files, or so many bytes of them."""
    return (
        spark.readStream.schema(schema)
        .option(f"max{unit}PerTrigger", limit)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


class KeyedDeltaTable:
    """A table upserted by micro-batches: a base table plus committed per-batch deltas.

    Every ``compact_every`` committed deltas the current table is written
    out once as a new base (a compaction, committed by its own marker), so
    reading the current table touches at most that many deltas however long
    the stream has run.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame, key: str, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.key = key
        self.columns = base.columns
        self.compact_every = compact_every

    def _markers(self, kind: str) -> list[tuple[int, str]]:
        found = []
        for path in glob_paths(self.spark, f"{self.root}/{kind}-*.committed"):
            name = path.rsplit("/", 1)[-1]
            batch = int(name.removeprefix(f"{kind}-").removesuffix(".committed"))
            found.append((batch, read_marker(self.spark, path).strip()))
        return sorted(found)

    def is_committed(self, batch_id: int) -> bool:
        return read_marker(self.spark, f"{self.root}/delta-{batch_id:010d}.committed") is not None

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Store the changed rows of one micro-batch, once."""
        if self.is_committed(batch_id):
            return
        attempt = f"{self.root}/delta-{batch_id:010d}/attempt-{uuid.uuid4().hex[:12]}"
        rows.select(*self.columns).write.mode("errorifexists").parquet(attempt)
        write_marker(self.spark, f"{self.root}/delta-{batch_id:010d}.committed", attempt)
        _, deltas = self._layers()
        if len(deltas) >= self.compact_every:
            self._compact(batch_id)

    def _compact(self, batch_id: int) -> None:
        attempt = f"{self.root}/compact-{batch_id:010d}/attempt-{uuid.uuid4().hex[:12]}"
        self.current().write.mode("errorifexists").parquet(attempt)
        write_marker(self.spark, f"{self.root}/compact-{batch_id:010d}.committed", attempt)

    def _layers(self) -> tuple[DataFrame, list[tuple[int, str]]]:
        """The newest base (compaction or the initial table) and the deltas after it."""
        compactions = self._markers("compact")
        if compactions:
            upto, path = compactions[-1]
            base = self.spark.read.parquet(path)
        else:
            upto, base = -1, self.base
        return base, [(b, p) for b, p in self._markers("delta") if b > upto]

    def current(self) -> DataFrame:
        """The newest committed row per key (the base is scanned, never shuffled)."""
        base, deltas = self._layers()
        parts = [self.spark.read.parquet(path) for _, path in deltas]
        return newest_state(base.select(*self.columns), parts, self.key)

    def current_of(self, wanted: DataFrame) -> DataFrame:
        """The newest committed rows of the keys in ``wanted``.

        A micro-batch can touch many keys. Join these rows with the "merge" hint, so
        that they are shuffled rather than sent through the driver to every task.
        """
        base, deltas = self._layers()
        parts = [self.spark.read.parquet(path) for _, path in deltas]
        return newest_rows(base.select(*self.columns), parts, wanted, self.key)


def _run(stream: DataFrame, checkpoint: str, sink: Callable | None = None, **write) -> None:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    for k, v in write.items():
        writer = getattr(writer, k)(*v) if isinstance(v, tuple) else getattr(writer, k)(v)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _job_dir(spark: SparkSession, name: str, landing_dir: str, state_paths: list[str]) -> str:
    ensure_checkpoint_dir(spark)
    return resumable_run_dir(spark, f"stream_{name}", state_paths, params=landing_dir)


# ------------------------------------------------------------------ jobs


def stream_payment_dedup(spark: SparkSession, landing_dir: str, schema: T.StructType, target: str | None = None):
    """Append each payment of the feed once to a landed Parquet table; returns the table.

    Streaming deduplication keeps every payment_id seen in the state store,
    so repeats are dropped however far apart they arrive; the file sink's
    commit log makes the appends exactly once across restarts.
    """
    job = _job_dir(spark, "payments", landing_dir, [])
    target = target or f"{job}/payments"
    deduped = read_feed(spark, landing_dir, schema, UNORDERED_FILES).dropDuplicates(["payment_id"])
    _run(deduped, f"{job}/checkpoint", format="parquet", outputMode="append", option=("path", target))
    return spark.read.schema(schema).parquet(target)


def stream_daily_delivered_revenue(
    spark: SparkSession, landing_dir: str, schema: T.StructType, orders: DataFrame, orders_path: str
) -> DataFrame:
    """Daily delivered revenue from order lines arriving as a stream.

    Lines are deduplicated on order_item_id in the state store, joined to
    the delivered orders (a stream-static join) and summed per day in a
    streaming aggregation whose updated days are upserted each micro-batch.
    Delivered order counts come from the orders table itself, so days whose
    orders have no lines yet are reported too.
    """
    job = _job_dir(spark, "daily_revenue", landing_dir, [orders_path])
    days = delivered_orders(orders).select("order_id", F.col("order_date").cast("date").alias("order_day"))
    lines = read_feed(spark, landing_dir, schema, UNORDERED_FILES).dropDuplicates(["order_item_id"]).where(F.col("order_id").isNotNull())
    per_day = (
        lines.join(days, "order_id")
        .groupBy("order_day")
        .agg(F.count("*").alias("lines"), F.sum("total_price").alias("revenue"))
    )
    empty = spark.createDataFrame([], "order_day date, lines bigint, revenue decimal(20,2)")
    table = KeyedDeltaTable(spark, f"{job}/daily", empty, "order_day")

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, batch.select("order_day", "lines", F.col("revenue").cast("decimal(20,2)")))

    _run(per_day, f"{job}/checkpoint", sink, outputMode="update")
    counts = days.groupBy("order_day").agg(F.count("*").alias("delivered_orders"))
    streamed = table.current()
    return counts.join(streamed, "order_day", "left").select(
        "order_day",
        "delivered_orders",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def stream_order_status_current(
    spark: SparkSession, landing_dir: str, schema: T.StructType, orders: DataFrame, orders_path: str
) -> DataFrame:
    """Every order's current status, kept up to date from the status change stream.

    Requests are deduplicated on (batch_at, order_id) in the state store.
    Each micro-batch folds its requests, oldest batch first, onto the current
    status of the orders they touch and upserts those orders only. Files that
    wait are taken together, so the feed has to land in the order of its batches.
    """
    job = _job_dir(spark, "order_status", landing_dir, [orders_path])
    base = orders.select("order_id", "status", "updated_at", F.lit(0).cast("bigint").alias("changes"))
    table = KeyedDeltaTable(spark, f"{job}/orders", base, "order_id")
    feed = read_feed(spark, landing_dir, schema, STATUS_BYTES, "Bytes").dropDuplicates(["batch_at", "order_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        if table.is_committed(batch_id):
            return
        requests = batch.persist()
        current = table.current_of(requests).persist()
        before = current.select("order_id", F.col("changes").alias("_before")).hint("merge")
        folded = ch.replay_status_requests(current.select("order_id", "status", "updated_at").hint("merge"), requests).where("known")
        rows = folded.join(before, "order_id").select(
            "order_id", "status", "updated_at", (F.col("_before") + F.col("changes")).alias("changes")
        )
        table.commit(batch_id, rows)
        current.unpersist()
        requests.unpersist()

    _run(feed, f"{job}/checkpoint", sink)
    return table.current()


PATCH_COLUMNS = ch.CUSTOMER_PATCH_COLUMNS


def stream_customer_patch_upsert(
    spark: SparkSession, landing_dir: str, schema: T.StructType, customers: DataFrame, customers_path: str
) -> DataFrame:
    """Merge the customer patch stream into the customers table as partial upserts.

    Within a micro-batch, each column takes the value of the customer's
    latest batch that has it non-NULL, and updated_at that of the latest
    batch; the result merges onto the stored row (NULL keeps). Unknown
    customers add nothing.
    """
    job = _job_dir(spark, "customer_patches", landing_dir, [customers_path])
    table = KeyedDeltaTable(spark, f"{job}/customers", customers, "customer_id")
    feed = read_feed(spark, landing_dir, schema, ORDERED_FILES).dropDuplicates(["batch_at", "customer_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        if table.is_committed(batch_id):
            return
        patches = batch.persist()
        latest = patches.groupBy("customer_id").agg(
            *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("batch_at"))).alias(f"_p_{c}") for c in PATCH_COLUMNS],
            F.max_by(F.col("updated_at"), F.col("batch_at")).alias("_p_updated_at"),
        )
        current = table.current_of(patches)
        merged = current.hint("merge").join(latest, "customer_id", "inner").select(
            *[
                F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in PATCH_COLUMNS
                else F.col("_p_updated_at").alias(c) if c == "updated_at"
                else F.col(c)
                for c in current.columns
            ]
        )
        table.commit(batch_id, merged)
        patches.unpersist()

    _run(feed, f"{job}/checkpoint", sink)
    return table.current()


PAY_WITHIN = "INTERVAL 24 HOURS"


def stream_overdue_orders(
    spark: SparkSession, orders_dir: str, payments_dir: str, orders_schema: T.StructType, payments_schema: T.StructType
) -> DataFrame:
    """Orders that no completed payment reached within 24 hours, from orders and payments as two streams.

    An order and its payments can arrive in any order and any distance apart, so
    both streams feed one streaming aggregation per order, which keeps the order's
    fields and its earliest completed payment. Both are the same however often a
    row is repeated. Payments without a date count nowhere, and those of orders that
    have not arrived wait for them.
    """
    job = _job_dir(spark, "overdue_orders", f"{orders_dir}|{payments_dir}", [])
    kept = ["customer_id", "order_date", "status", "total_amount"]
    placed = read_feed(spark, orders_dir, orders_schema, UNORDERED_FILES).select(
        "order_id", F.struct(*kept).alias("placed"), F.lit(None).cast("timestamp_ntz").alias("paid_at")
    )
    paid = read_feed(spark, payments_dir, payments_schema, UNORDERED_FILES).where("status = 'completed' AND payment_date IS NOT NULL")
    paid = paid.select("order_id", F.lit(None).cast(placed.schema["placed"].dataType).alias("placed"), F.col("payment_date").alias("paid_at"))
    per_order = placed.unionByName(paid).groupBy("order_id").agg(F.max("placed").alias("placed"), F.min("paid_at").alias("paid_at"))
    table = KeyedDeltaTable(spark, f"{job}/orders", spark.createDataFrame([], per_order.schema), "order_id")
    _run(per_order, f"{job}/checkpoint", lambda batch, batch_id: table.commit(batch_id, batch), outputMode="update")
    late = F.col("paid_at").isNull() | (F.col("paid_at") > F.col("placed.order_date") + F.expr(PAY_WITHIN))
    return table.current().where(F.col("placed").isNotNull() & late).select("order_id", *[f"placed.{c}" for c in kept], "paid_at")
