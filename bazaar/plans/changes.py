"""Jobs that apply the change feeds: one batch, every batch, and the history.

A replay folds all batches of a table in one pass and stores the rows that each
batch changed or added, never a rewrite of the table. It keeps its progress in
the workspace, in a folder named after the input files: each table is written to
a fresh attempt folder and then recorded in a marker file. A rerun after a stop
reads the markers and goes on with the tables that are missing, so no batch is
applied twice. Attempts that were cut off are simply never referenced.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.operators import changes as ch
from bazaar.operators import history as hist
from bazaar.operators import replay as rp
from bazaar.operators.marts import dim_customers as build_dim_customers
from bazaar.operators.marts import fct_customer_summary as build_customer_summary
from bazaar.operators.versions import newest_state
from bazaar.plans.common import load, store
from bazaar.plans.marts import AGE_AS_OF
from bazaar.session import ensure_checkpoint_dir
from bazaar.sources.io import (
    materialize_table,
    new_run_dir,
    path_exists,
    read_marker,
    resumable_run_dir,
    source_scan,
    table_path,
    write_marker,
)
from bazaar.sources.published import publish, published_folders

STATE_TABLES = ("shop_customers", "shop_products", "shop_orders")
STATE_KEYS = {"shop_customers": "customer_id", "shop_products": "product_id", "shop_orders": "order_id"}
BATCH_FEEDS = ("customer_patches", "product_patches", "order_status_changes", "customer_signups", "product_listings")
STEPS = ("customer_patch", "product_patch", "order_status", "new_customers", "new_products")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ one batch


class StepCounts:
    """Rows applied per step of a batch, observed while the batch's deltas are written."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.observations: dict[str, Observation] = {}

    def observe(self, step: str, df: DataFrame) -> DataFrame:
        self.observations[step] = Observation(f"{step}_{uuid.uuid4().hex[:12]}")
        return df.observe(self.observations[step], F.count(F.lit(1)).alias("rows"))

    def frame(self) -> DataFrame:
        """(step, rows_applied); call after the deltas are written."""
        values = [(step, int(obs.get["rows"])) for step, obs in self.observations.items()]
        return self.spark.createDataFrame(values, "step string, rows_applied bigint")


def apply_batch(
    state: dict[str, DataFrame],
    feeds: dict[str, DataFrame],
    batch_at,
    partitions=None,
):
    """Apply one batch's five steps under one batch time.

    Returns the deltas (per table, only the rows the batch changed or added)
    and the :class:`StepCounts` that the deltas' writes fill in. Each step reads just the rows
    of the keys its feed names, so a batch costs a scan of each table and
    joins against the small feeds, never a rewrite. Patch rows for unknown
    keys and refused moves count nowhere.
    """
    rows = {name: ch.batch_rows(feeds[name], batch_at) for name in BATCH_FEEDS}
    customers, products, orders = (state[t] for t in STATE_TABLES)
    cp = rows["customer_patches"].drop("batch_at").distinct()
    pp = rows["product_patches"].drop("batch_at").distinct()
    osc = rows["order_status_changes"].drop("batch_at").distinct()
    # One job checks all three feeds for two different changes to one key.
    ch.require_one_change_per_key_each(
        [("customer_patches", cp, "customer_id"), ("product_patches", pp, "product_id"), ("order_status_changes", osc, "order_id")]
    )
    touched_c = customers.join(cp.select("customer_id"), "customer_id", "left_semi")
    touched_p = products.join(pp.select("product_id"), "product_id", "left_semi")
    touched_o = orders.join(osc.select("order_id"), "order_id", "left_semi")
    patched_c = ch.patch_table(touched_c, cp, "customer_id", ch.CUSTOMER_PATCH_COLUMNS, "updated_at")
    patched_p = ch.patch_table(touched_p, pp, "product_id", ch.PRODUCT_PATCH_COLUMNS)
    moved = ch.apply_status_moves(touched_o, osc).where("changed").drop("changed")
    added_c = ch.new_customers(customers, rows["customer_signups"], partitions)
    added_p = ch.new_products(products, rows["product_listings"], partitions)

    # Each step's rows are counted while its delta is written (an observed
    # metric of the write), so the counts cost no job of their own.
    counts = StepCounts(customers.sparkSession)
    patched_c, patched_p, moved = (
        counts.observe("customer_patch", patched_c),
        counts.observe("product_patch", patched_p),
        counts.observe("order_status", moved),
    )
    added_c, added_p = counts.observe("new_customers", added_c), counts.observe("new_products", added_p)
    deltas = {
        "shop_customers": ch.append_rows(patched_c, added_c),
        "shop_products": ch.append_rows(patched_p, added_p),
        "shop_orders": moved,
    }
    return deltas, counts


def read_state(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: source_scan(spark, source_dir, t) for t in STATE_TABLES}


def read_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {f: source_scan(spark, source_dir, f) for f in BATCH_FEEDS}


def batch_times(feeds: dict[str, DataFrame]) -> list[dt.datetime]:
    """Distinct batch times of all feeds, ascending.

    One value per batch reaches the driver; the batches are what the driver
    loops over, never the rows.
    """
    times = _union([f.select("batch_at").distinct() for f in feeds.values()]).distinct()
    return sorted(r.batch_at for r in times.where(F.col("batch_at").isNotNull()).collect())


def apply_change_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the earliest customer-patch batch to the sources; counts per step.

    Writes, per table, only the rows the batch changed or added, and publishes
    the landed table with those rows laid over it as the new table. Read it
    with ``current_table(spark, "batch", name, key)``.
    """
    ensure_checkpoint_dir(spark)
    feeds = read_feeds(spark, source_dir)
    first = feeds["customer_patches"].agg(F.min("batch_at").alias("b")).collect()[0].b
    deltas, counts = apply_batch(read_state(spark, source_dir), feeds, first)
    run = new_run_dir(spark, "batch")
    for name, df in deltas.items():
        materialize_table(df, f"{run}/{name}")
    applied = materialize_table(counts.frame(), f"{run}/step_counts")
    publish(spark, "batch", {t: [table_path(source_dir, t), f"{run}/{t}"] for t in STATE_TABLES})
    return applied


# ----------------------------------------------------------------- replay


@dataclass
class ReplayRun:
    """Where the rows of every batch are stored, by table."""

    source_dir: str
    batches: list[dt.datetime]
    folders: dict[str, str]

    def rows(self, spark: SparkSession, table: str) -> DataFrame:
        """Rows of one table as each batch left them (see :mod:`bazaar.operators.replay`)."""
        return spark.read.parquet(self.folders[table])

    def delta(self, spark: SparkSession, table: str, index: int) -> DataFrame:
        """Rows that batch ``index`` changed or added."""
        of_batch = F.col("batch_at") == F.lit(self.batches[index]).cast(schemas.TS)
        return self.rows(spark, table).where(of_batch).drop(*rp.MARKS)

    def state(self, spark: SparkSession, table: str, index: int | None = None) -> DataFrame:
        """A table as it stands after batch ``index``, or after the last one."""
        after = None if index is None else self.batches[index]
        return rp.state_after(source_scan(spark, self.source_dir, table), self.rows(spark, table), STATE_KEYS[table], after)

    def counts(self, spark: SparkSession) -> DataFrame:
        """(batch_at, step, rows_applied) of every step that applied rows."""
        return _union([self.rows(spark, t).groupBy("batch_at", "step").agg(F.count("*").alias("rows_applied")) for t in self.folders])


# The feeds that change each table.
TABLE_FEEDS = {
    "shop_customers": ("customer_patches", "customer_signups"),
    "shop_products": ("product_patches", "product_listings"),
    "shop_orders": ("order_status_changes",),
}


def _inputs(source_dir: str, names) -> list[str]:
    return [table_path(source_dir, n) for n in names]


def _changes_of_all_batches(feed: DataFrame, key: str) -> DataFrame:
    """Exact repeats once; two different changes for one key in one batch are an error."""
    changes = feed.where(F.col("batch_at").isNotNull()).distinct()
    ch.require_one_change_per_key(changes.select(F.struct(key, "batch_at").alias("change")), "change")
    return changes


def replayed_rows(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The rows of ``table`` as each batch left them."""
    base, *feeds = load(spark, source_dir, table, *TABLE_FEEDS[table])
    changes = _changes_of_all_batches(feeds[0], STATE_KEYS[table])
    if table == "shop_orders":
        return rp.replayed_moves(base, changes, "order_status")
    # Keys follow the order of the batches, so one numbering serves all of them.
    arrived = feeds[1].where(F.col("batch_at").isNotNull()).distinct()
    if table == "shop_customers":
        added = ch.new_customers(base, arrived).withColumn("batch_at", F.col("created_at"))
        return rp.replayed_patches(base, added, changes, "customer_id", ch.CUSTOMER_PATCH_COLUMNS, ("customer_patch", "new_customers"), "updated_at")
    added = ch.new_products(base, arrived).withColumn("batch_at", F.col("created_at"))
    return rp.replayed_patches(base, added, changes, "product_id", ch.PRODUCT_PATCH_COLUMNS, ("product_patch", "new_products"))


def replay(spark: SparkSession, source_dir: str, tables=STATE_TABLES) -> ReplayRun:
    """Apply every batch to ``tables``, going on after a stop with the tables not yet stored."""
    ensure_checkpoint_dir(spark)
    feeds = {f: source_scan(spark, source_dir, f) for t in tables for f in TABLE_FEEDS[t]}
    folders = {}
    for table in tables:
        run = resumable_run_dir(spark, f"replay/{table}", _inputs(source_dir, (table, *TABLE_FEEDS[table])))
        folder = read_marker(spark, f"{run}/committed")
        if folder is None:
            folder = f"{run}/attempt-{uuid.uuid4().hex[:12]}"
            materialize_table(replayed_rows(spark, source_dir, table), folder)
            write_marker(spark, f"{run}/committed", folder)
        folders[table] = folder
    return ReplayRun(source_dir, batch_times(feeds), folders)


def replay_change_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill every batch oldest first; the final customers table.

    Publishes the final customers, products and orders. Read them with
    ``current_table(spark, "replayed", name, key)``.
    """
    run = replay(spark, source_dir)
    states = {t: run.state(spark, t) for t in STATE_TABLES}
    folder = new_run_dir(spark, "replayed")
    written = {t: materialize_table(df, f"{folder}/{t}") for t, df in states.items()}
    publish(spark, "replayed", {t: [f"{folder}/{t}"] for t in STATE_TABLES})
    return written["shop_customers"]


def replay_product_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every patch and new listing of the catalogue, oldest batch first; the final products, stored."""
    return store(spark, replay(spark, source_dir, ("shop_products",)).state(spark, "shop_products"), "replayed_products", "products")


def product_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of the catalogue: a version for every batch that changed a product's price, cost or kind."""
    (products,) = load(spark, source_dir, "shop_products")
    replayed = replay(spark, source_dir, ("shop_products",)).rows(spark, "shop_products")
    return store(spark, rp.versions_by_value(products, replayed, "product_id", ch.PRODUCT_PATCH_COLUMNS), "history", "products")


# The columns that a replay can change.
AUDITED = {"shop_customers": ch.CUSTOMER_PATCH_COLUMNS, "shop_products": ch.PRODUCT_PATCH_COLUMNS, "shop_orders": ("status",)}


def audit_replayed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored value that the backfill altered, with its old and new value."""
    run = replay(spark, source_dir)
    parts = [
        rp.changed_values(source_scan(spark, source_dir, t), run.rows(spark, t), STATE_KEYS[t], columns).select(F.lit(t.removeprefix("shop_")).alias("table_name"), "*")
        for t, columns in AUDITED.items()
    ]
    return _union(parts)


def customer_summary_after_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer summary fact rebuilt on the replayed customers and orders."""
    run = replay(spark, source_dir, ("shop_customers", "shop_orders"))
    items, payments = load(spark, source_dir, "shop_order_items", "shop_payments")
    dim = build_dim_customers(run.state(spark, "shop_customers"), AGE_AS_OF)
    fact = build_customer_summary(dim, run.state(spark, "shop_orders"), items, payments)
    return store(spark, fact, "marts_after_replay", "fct_customer_summary")


# ------------------------------------------------------- single-feed jobs


def _first_batch(feed: DataFrame) -> DataFrame:
    return ch.batch_rows(feed, ch.earliest_batch(feed))


def patch_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the earliest customer-patch batch; the new customers table."""
    customers, patches = load(spark, source_dir, "shop_customers", "customer_patches")
    return store(spark, ch.patch_customers(customers, _first_batch(patches)), "patched", "customers")


def patch_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the earliest product-patch batch; the new products table."""
    products, patches = load(spark, source_dir, "shop_products", "product_patches")
    return store(spark, ch.patch_products(products, _first_batch(patches)), "patched", "products")


def advance_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the earliest status-change batch; writes the orders, returns status per order."""
    orders, changes = load(spark, source_dir, "shop_orders", "order_status_changes")
    moved = ch.advance_order_status(orders, _first_batch(changes))
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "patched")
    written = materialize_table(moved, f"{run}/orders")
    publish(spark, "advanced_orders", {"shop_orders": [f"{run}/orders"]})
    return written.select("order_id", "status", "updated_at", "changed")


def reprice_products(spark: SparkSession, source_dir: str) -> DataFrame:
    products, rates = load(spark, source_dir, "shop_products", "product_rate_changes")
    return ch.reprice_products(products, rates)


def append_new_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-ups with consecutive new ids; publishes customers with them appended."""
    customers, signups = load(spark, source_dir, "shop_customers", "customer_signups")
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "appended")
    added = materialize_table(ch.new_customers(customers, signups), f"{run}/new_customers")
    publish(spark, "appended_customers", {"shop_customers": [table_path(source_dir, "shop_customers"), f"{run}/new_customers"]})
    return added


def append_new_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings with consecutive new ids and names; publishes products with them appended."""
    products, listings = load(spark, source_dir, "shop_products", "product_listings")
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "appended")
    added = materialize_table(ch.new_products(products, listings), f"{run}/new_products")
    publish(spark, "appended_products", {"shop_products": [table_path(source_dir, "shop_products"), f"{run}/new_products"]})
    return added


def replay_order_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every status batch oldest first, folded per order; writes the final orders."""
    orders, changes = load(spark, source_dir, "shop_orders", "order_status_changes")
    folded = ch.replay_status_requests(orders, changes).where("changes > 0").select("order_id", F.struct("status", "updated_at", "changes").alias("_final"))
    # Few orders are asked to change, so their outcome is laid over the table.
    final = orders.join(folded, "order_id", "left").select(
        *[F.coalesce(F.col(f"_final.{c}"), F.col(c)).alias(c) if c in ("status", "updated_at") else F.col(c) for c in orders.columns],
        F.coalesce("_final.changes", F.lit(0)).cast("bigint").alias("changes"),
    )
    return store(spark, final, "replayed_orders", "orders").select("order_id", "status", "updated_at", "changes")


def refused_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests the replay refuses, with the status the order had just before."""
    orders, changes = load(spark, source_dir, "shop_orders", "order_status_changes")
    folded = ch.replay_status_requests(orders, changes)
    log = folded.select("order_id", "known", F.explode("log").alias("r"))
    return log.where(~F.col("r.accepted")).select(
        "order_id",
        F.col("r.batch_at").alias("batch_at"),
        F.col("r.requested").alias("requested"),
        F.col("r.current_status").alias("current_status"),
        F.when(F.col("known"), F.lit("not_allowed")).otherwise(F.lit("unknown_order")).alias("reason"),
    )


def stale_customer_patches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patches that arrived late, or carry a timestamp not after the stored one."""
    patches, customers = load(spark, source_dir, "customer_patches", "shop_customers")
    p = patches.select("customer_id", "batch_at", "updated_at").distinct()
    stored = customers.select("customer_id", F.col("updated_at").alias("_stored"))
    j = p.join(stored, "customer_id", "left")
    late = F.col("updated_at") < F.col("batch_at")
    behind = F.coalesce(F.col("updated_at") <= F.col("_stored"), F.lit(False))
    return j.select("customer_id", "batch_at", "updated_at", late.alias("late"), behind.alias("behind")).where(
        F.col("late") | F.col("behind")
    )


# ---------------------------------------------------------------- history


@dataclass
class HistoryRun:
    snapshots: list[str]  # committed attempt folder per snapshot, in order

    def _written(self, spark: SparkSession, kind: str) -> list[DataFrame]:
        folders = [f"{a}/kind={kind}" for a in self.snapshots]
        return [spark.read.parquet(f) for f in folders if path_exists(spark, f)]

    def open_versions(self, spark: SparkSession) -> DataFrame:
        """Every customer's open version: the first snapshot's, or the newest written since."""
        first, *later = self._written(spark, "open")
        return newest_state(first, later, "customer_id")

    def history(self, spark: SparkSession) -> DataFrame:
        current = self.open_versions(spark)
        return _union([current] + [c.select(*current.columns) for c in self._written(spark, "closed")])

    def folders(self, spark: SparkSession) -> list[str]:
        """Every folder of versions: a version that a later snapshot closed is found again in its folder."""
        found = [f"{a}/kind={kind}" for a in self.snapshots for kind in ("open", "closed")]
        return [f for f in found if path_exists(spark, f)]

    def written_later(self, spark: SparkSession) -> DataFrame:
        """The versions that the snapshots after the first wrote, with their ``snapshot_no`` and ``kind``."""
        parts = [
            df.select("*", F.lit(i).alias("snapshot_no"), F.lit(kind).alias("kind"))
            for i, a in enumerate(self.snapshots)
            for kind in ("open", "closed")
            if i and path_exists(spark, f"{a}/kind={kind}")
            for df in [spark.read.parquet(f"{a}/kind={kind}")]
        ]
        return _union([self.open_versions(spark).select("*", F.lit(0).alias("snapshot_no"), F.lit("open").alias("kind")).limit(0), *parts])


# A published version of a customer is known by these.
VERSION_KEY = ("customer_id", "valid_from")


def customer_history(spark: SparkSession, source_dir: str) -> HistoryRun:
    """Initial snapshot, then one timestamp-strategy snapshot per replayed batch.

    The first snapshot writes every customer's open version. Later ones write,
    in one pass, only the open versions of the customers their batch touched and
    the versions they closed (partitioned by ``kind``). Progress is recorded per
    snapshot, so a rerun resumes after the last snapshot taken.

    Each finished snapshot is published. Readers find the history so far with
    ``current_table(spark, "history", "customers", VERSION_KEY)``.
    """
    ensure_checkpoint_dir(spark)
    replayed = replay(spark, source_dir, ("shop_customers",))
    run = resumable_run_dir(spark, "history", _inputs(source_dir, ("shop_customers", *TABLE_FEEDS["shop_customers"])))
    snapshots: list[str] = []
    sources = [None] + list(range(len(replayed.batches)))
    for i, batch_index in enumerate(sources):
        marker = f"{run}/snapshot-{i:04d}.committed"
        done = read_marker(spark, marker)
        if done:
            snapshots.append(done.strip())
            continue
        attempt = f"{run}/snapshot-{i:04d}/attempt-{uuid.uuid4().hex[:12]}"
        if batch_index is None:
            customers = hist.require_timestamps(source_scan(spark, source_dir, "shop_customers"))
            step = hist.scd2_initial(customers).withColumn("kind", F.lit("open"))
        else:
            # Customers the batch did not touch keep their updated_at, which the
            # timestamp strategy ignores, so the batch's delta is the whole source.
            customers = hist.require_timestamps(replayed.delta(spark, "shop_customers", batch_index))
            open_versions = HistoryRun(snapshots).open_versions(spark).join(customers.select("customer_id"), "customer_id", "left_semi")
            step = hist.scd2_changes(open_versions, customers, "customer_id")
        step.write.mode("errorifexists").partitionBy("kind").parquet(attempt)
        write_marker(spark, marker, attempt)
        snapshots.append(attempt)
        publish(spark, "history", {"customers": HistoryRun(snapshots).folders(spark)})
    taken = HistoryRun(snapshots)
    # A run that found all snapshots taken may follow one over other input, or one stopped before publishing.
    if published_folders(spark, "history").get("customers") != taken.folders(spark):
        publish(spark, "history", {"customers": taken.folders(spark)})
    return taken


def customer_snapshot_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """First history snapshot: every customer an open version from its updated_at."""
    (customers,) = load(spark, source_dir, "shop_customers")
    return store(spark, hist.scd2_initial(hist.require_timestamps(customers)), "history", "customers_snapshot")


def customer_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full type-2 customer history over all replayed batches."""
    return customer_history(spark, source_dir).history(spark)


def publish_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the history snapshot by snapshot; what each one recorded and what it missed.

    A snapshot misses a change whose ``updated_at`` is not after that of the version it has.
    """
    run = customer_history(spark, source_dir)
    replayed = replay(spark, source_dir, ("shop_customers",))
    snapshots = spark.createDataFrame([(0, None), *enumerate(replayed.batches, 1)], "snapshot_no int, batch_at timestamp_ntz")
    states = replayed.rows(spark, "shop_customers").join(F.broadcast(snapshots), "batch_at").withColumn("added", F.col("step") == "new_customers")
    at_first = source_scan(spark, source_dir, "shop_customers").agg(F.count("*").alias("customers"))
    return hist.snapshot_report(snapshots, at_first, states, run.written_later(spark), "customer_id", ch.CUSTOMER_PATCH_COLUMNS)


# Instant of the point-in-time customer view.
AS_OF_INSTANT = dt.datetime(2025, 1, 25)


def customers_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer as recorded at a fixed instant, from the history."""
    h = customer_history(spark, source_dir).history(spark)
    return hist.as_of(h, AS_OF_INSTANT).drop("valid_to")


def order_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the customer's history version valid at its order_date.

    An equi-join on customer_id with the validity range as an extra
    condition: a customer has one version per snapshot at most, so a customer
    with very many orders meets only a handful of versions.
    """
    h = customer_history(spark, source_dir).history(spark).select(
        F.col("customer_id").alias("_cid"), "valid_from", "valid_to", "email", "phone"
    )
    (orders,) = load(spark, source_dir, "shop_orders")
    o = orders.select("order_id", "customer_id", "order_date")
    cond = (
        (F.col("customer_id") == F.col("_cid"))
        & (F.col("valid_from") <= F.col("order_date"))
        & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to")))
    )
    return o.join(h, cond, "left").select("order_id", "customer_id", "order_date", "valid_from", "email", "phone")


# Reference SQL (DuckDB) for the single-batch jobs.
PATCH_CUSTOMERS_SQL = """
WITH b AS (SELECT DISTINCT * FROM customer_patches WHERE batch_at = (SELECT MIN(batch_at) FROM customer_patches))
SELECT c.customer_id, COALESCE(b.first_name, c.first_name) AS first_name, COALESCE(b.last_name, c.last_name) AS last_name,
  COALESCE(b.email, c.email) AS email, COALESCE(b.phone, c.phone) AS phone, c.date_of_birth, c.gender, c.created_at,
  CASE WHEN b.customer_id IS NOT NULL THEN b.updated_at ELSE c.updated_at END AS updated_at
FROM shop_customers c LEFT JOIN b ON c.customer_id = b.customer_id
"""

PATCH_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT * FROM product_patches WHERE batch_at = (SELECT MIN(batch_at) FROM product_patches))
SELECT p.product_id, p.name, COALESCE(b.category, p.category) AS category,
  COALESCE(b.subcategory, p.subcategory) AS subcategory, COALESCE(b.brand, p.brand) AS brand,
  COALESCE(b.price, p.price) AS price, COALESCE(b.cost, p.cost) AS cost, p.weight_kg, p.created_at
FROM shop_products p LEFT JOIN b ON p.product_id = b.product_id
"""

ADVANCE_ORDER_STATUS_SQL = """
WITH b AS (SELECT DISTINCT * FROM order_status_changes
           WHERE batch_at = (SELECT MIN(batch_at) FROM order_status_changes)),
j AS (SELECT o.order_id, o.status, o.updated_at, b.status AS req, b.updated_at AS req_at,
        COALESCE((o.status = 'pending' AND b.status IN ('confirmed', 'cancelled'))
          OR (o.status = 'confirmed' AND b.status = 'shipped')
          OR (o.status = 'shipped' AND b.status = 'delivered'), false) AS ok
      FROM shop_orders o LEFT JOIN b ON o.order_id = b.order_id)
SELECT order_id, CASE WHEN ok THEN req ELSE status END AS status,
  CASE WHEN ok THEN req_at ELSE updated_at END AS updated_at, ok AS changed
FROM j
"""

REPRICE_PRODUCTS_SQL = """
WITH r AS (SELECT DISTINCT product_id, price_rate, cost_rate FROM product_rate_changes)
SELECT p.product_id,
  CASE WHEN p.price IS NULL OR r.price_rate IS NULL THEN NULL
       ELSE CAST(ROUND(GREATEST(p.price * (1 + r.price_rate), 50), 2) AS DECIMAL(10,2)) END AS price,
  CASE WHEN p.cost IS NULL OR r.cost_rate IS NULL THEN NULL
       ELSE CAST(ROUND(GREATEST(p.cost * (1 + r.cost_rate), 20), 2) AS DECIMAL(10,2)) END AS cost
FROM shop_products p JOIN r ON p.product_id = r.product_id
"""

APPEND_NEW_CUSTOMERS_SQL = """
SELECT (SELECT COALESCE(MAX(customer_id), 0) FROM shop_customers)
         + ROW_NUMBER() OVER (ORDER BY batch_at, signup_ref) AS customer_id,
  signup_ref, first_name, last_name, email, phone, date_of_birth, gender, batch_at AS created_at, batch_at AS updated_at
FROM customer_signups
"""

APPEND_NEW_PRODUCTS_SQL = """
SELECT (SELECT COALESCE(MAX(product_id), 0) FROM shop_products)
         + ROW_NUMBER() OVER (ORDER BY batch_at, listing_ref) AS product_id,
  listing_ref, CASE WHEN brand IS NULL AND subcategory IS NULL THEN NULL ELSE concat_ws(' ', brand, subcategory) END AS name,
  category, subcategory, brand, price, cost, weight_kg, batch_at AS created_at
FROM product_listings
"""

STALE_CUSTOMER_PATCHES_SQL = """
WITH p AS (SELECT DISTINCT customer_id, batch_at, updated_at FROM customer_patches)
SELECT p.customer_id, p.batch_at, p.updated_at, p.updated_at < p.batch_at AS late,
  COALESCE(p.updated_at <= c.updated_at, false) AS behind
FROM p LEFT JOIN shop_customers c ON p.customer_id = c.customer_id
WHERE p.updated_at < p.batch_at OR COALESCE(p.updated_at <= c.updated_at, false)
"""

CUSTOMER_SNAPSHOT_INITIAL_SQL = "SELECT *, updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to FROM shop_customers"
