"""Applying change batches: partial updates, status moves, repricing, appends.

Every operator returns the new table state and leaves its inputs untouched;
the caller writes the state to a new folder. A change feed is small next to
the table it changes, so each update is one left join of the table to the
feed on the key: the feed side has one row per key (checked), so the join
never multiplies rows, and adaptive execution broadcasts the feed when its
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.functions.expressions import COST_FLOOR, PRICE_FLOOR, is_allowed_move, product_name
from bazaar.operators.ranking import consecutive_numbers

CUSTOMER_PATCH_COLUMNS = ("first_name", "last_name", "email", "phone")
PRODUCT_PATCH_COLUMNS = ("price", "cost", "category", "subcategory", "brand")


class ConflictingChangeError(ValueError):
    """A batch holds two different changes for one key."""


def earliest_batch(feed: DataFrame, at: str = "batch_at") -> Column:
    """The feed's earliest batch time, as a scalar subquery (no collect)."""
    return feed.agg(F.min(at)).scalar()


def batch_rows(feed: DataFrame, batch_at, at: str = "batch_at") -> DataFrame:
    """Rows of one batch, exact repeats once."""
    value = batch_at if isinstance(batch_at, Column) else F.lit(batch_at).cast(schemas.TS)
    return feed.where(F.col(at) == value).distinct()


def require_one_change_per_key(changes: DataFrame, key: str) -> DataFrame:
    """Raise if a key has two different rows; exact repeats must already be gone."""
    bad = changes.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    if not bad.isEmpty():
        sample = [r[key] for r in bad.limit(5).collect()]
        raise ConflictingChangeError(f"two different changes for {key} {sample} in one batch")
    return changes


def require_one_change_per_key_each(changes: list[tuple[str, DataFrame, str]]) -> None:
    """:func:`require_one_change_per_key` for several (name, feed, key) at once, in one job."""
    bad = None
    for name, df, key in changes:
        part = (
            df.groupBy(key)
            .agg(F.count("*").alias("_n"))
            .where(F.col("_n") > 1)
            .select(F.lit(name).alias("feed"), F.col(key).cast("string").alias("key"))
        )
        bad = part if bad is None else bad.unionByName(part)
    if bad is not None and not bad.isEmpty():
        sample = [(r.feed, r.key) for r in bad.limit(5).collect()]
        raise ConflictingChangeError(f"two different changes for one key in one batch: {sample}")


def _patch_columns(patches: DataFrame, base: DataFrame, columns) -> list[Column]:
    """Patch values, or typed NULLs for columns the patch table lacks."""
    types = {f.name: f.dataType for f in base.schema.fields}
    return [
        (F.col(c).cast(types[c]) if c in patches.columns else F.lit(None).cast(types[c])).alias(f"_p_{c}")
        for c in columns
    ]


def patch_table(
    base: DataFrame, patches: DataFrame, key: str, columns, timestamp: str | None = None
) -> DataFrame:
    """Keyed partial update: non-NULL patch values replace, NULL keeps.

    A matched row takes the patch's ``timestamp`` column unconditionally; keys
    unknown to ``base`` add no rows. ``patches`` must hold one row per key.
    """
    cols = _patch_columns(patches, base, columns)
    if timestamp:
        cols.append(F.col(timestamp).alias(f"_p_{timestamp}"))
    p = patches.select(F.col(key), *cols, F.lit(True).alias("_matched"))
    j = base.join(p, key, "left")
    out = []
    for c in base.columns:
        if c in columns:
            out.append(F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c))
        elif timestamp and c == timestamp:
            out.append(F.when(F.col("_matched"), F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def matched_count(base: DataFrame, patches: DataFrame, key: str) -> DataFrame:
    """One-row count of patch keys that exist in ``base``."""
    return patches.select(key).join(base.select(key), key, "left_semi").agg(F.count("*").alias("rows_applied"))


def patch_customers(customers: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply one batch of customer patches (names, email, phone, updated_at)."""
    patches = require_one_change_per_key(patches.drop("batch_at").distinct(), "customer_id")
    return patch_table(customers, patches, "customer_id", CUSTOMER_PATCH_COLUMNS, "updated_at")


def patch_products(products: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply one batch of product patches; a missing patch column means keep."""
    patches = require_one_change_per_key(patches.drop("batch_at").distinct(), "product_id")
    return patch_table(products, patches, "product_id", PRODUCT_PATCH_COLUMNS)


def status_moves(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders with the batch's requested status and whether the move is allowed."""
    req = changes.select(
        "order_id", F.col("status").alias("_req_status"), F.col("updated_at").alias("_req_updated_at")
    )
    j = orders.join(req, "order_id", "left")
    return j.withColumn("changed", is_allowed_move(F.col("status"), F.col("_req_status")))


def advance_order_status(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one batch of status requests, accepting only the allowed one-step moves.

    Returns the full orders table plus a ``changed`` flag.
    """
    changes = require_one_change_per_key(changes.drop("batch_at").distinct(), "order_id")
    return apply_status_moves(orders, changes)


def apply_status_moves(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """:func:`advance_order_status` for requests already checked to be one per order."""
    j = status_moves(orders, changes)
    out = [
        F.when(F.col("changed"), F.col("_req_status")).otherwise(F.col("status")).alias("status")
        if c == "status"
        else F.when(F.col("changed"), F.col("_req_updated_at")).otherwise(F.col("updated_at")).alias("updated_at")
        if c == "updated_at"
        else F.col(c)
        for c in orders.columns
    ]
    return j.select(*out, "changed")


def _repriced(value: Column, rate: Column, floor: int) -> Column:
    raw = value * (F.lit(1) + rate)
    floored = F.when(raw < F.lit(floor), F.lit(floor).cast(schemas.MONEY)).otherwise(raw)
    return F.when(value.isNotNull() & rate.isNotNull(), F.round(floored, 2).cast(schemas.MONEY))


def reprice_products(products: DataFrame, rates: DataFrame) -> DataFrame:
    """Turn relative rate proposals into a product patch with price and cost floors.

    price = max(price * (1 + price_rate), 50), cost = max(cost * (1 + cost_rate), 20),
    exact in decimals, rounded half up to cents; NULL (keep) without a rate.
    """
    r = rates.select("product_id", "price_rate", "cost_rate").distinct()
    r = require_one_change_per_key(r, "product_id")
    j = products.select("product_id", "price", "cost").join(r, "product_id", "inner")
    return j.select(
        "product_id",
        _repriced(F.col("price"), F.col("price_rate"), PRICE_FLOOR).alias("price"),
        _repriced(F.col("cost"), F.col("cost_rate"), COST_FLOOR).alias("cost"),
    )


def append_with_keys(base: DataFrame, new_rows: DataFrame, key: str, order_by: list[str], partitions=None) -> DataFrame:
    """Give new rows consecutive keys after the current maximum (0 for an empty table).

    The maximum is a scalar subquery and the numbering is distributed
    (:func:`bazaar.operators.ranking.consecutive_numbers`), so no step runs
    the new rows through one task.
    """
    start = base.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    numbered = consecutive_numbers(new_rows, order_by, "_rank", partitions)
    return numbered.withColumn(key, start + F.col("_rank")).drop("_rank")


def new_customers(customers: DataFrame, signups: DataFrame, partitions=None) -> DataFrame:
    """Sign-ups as customers: ids after the maximum by (batch_at, signup_ref), stamped at batch_at."""
    rows = append_with_keys(customers, signups, "customer_id", ["batch_at", "signup_ref"], partitions)
    return rows.select(
        "customer_id",
        "signup_ref",
        "first_name",
        "last_name",
        "email",
        "phone",
        "date_of_birth",
        "gender",
        F.col("batch_at").alias("created_at"),
        F.col("batch_at").alias("updated_at"),
    )


def new_products(products: DataFrame, listings: DataFrame, partitions=None) -> DataFrame:
    """Listings as products: ids after the maximum, named from brand and subcategory."""
    rows = append_with_keys(products, listings, "product_id", ["batch_at", "listing_ref"], partitions)
    return rows.select(
        "product_id",
        "listing_ref",
        product_name(F.col("brand"), F.col("subcategory")).alias("name"),
        "category",
        "subcategory",
        "brand",
        "price",
        "cost",
        "weight_kg",
        F.col("batch_at").alias("created_at"),
    )


def append_rows(base: DataFrame, rows: DataFrame) -> DataFrame:
    """The table with the new rows added, in the table's columns."""
    return base.unionByName(rows.select(*base.columns))


def replay_status_requests(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold every order's status requests, oldest batch first, in one pass.

    Requests are grouped per order (one per batch, so an order's list is as
    long as the number of batches that touched it) and folded with the
    higher-order ``aggregate`` function: each request is judged against the
    status the previous batch left. The result has one row per requested order
    id, with ``known`` (the order exists), the final status and
    updated_at, the number of accepted moves and a log of every request with
    the status just before it and whether it was accepted.
    """
    reqs = require_one_change_per_key(
        changes.select("order_id", "batch_at", "status", "updated_at")
        .distinct()
        .withColumn("_k", F.struct("order_id", "batch_at")),
        "_k",
    ).drop("_k")
    grouped = reqs.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("batch_at", "status", "updated_at"))).alias("_reqs")
    )
    base = orders.select("order_id", "status", "updated_at", F.lit(True).alias("known"))
    j = grouped.join(base, "order_id", "left")
    log_type = "array<struct<batch_at:timestamp_ntz,updated_at:timestamp_ntz,requested:string,current_status:string,accepted:boolean>>"
    init = F.struct(
        F.col("status").alias("s"),
        F.col("updated_at").alias("u"),
        F.lit(0).cast("bigint").alias("c"),
        F.array().cast(log_type).alias("log"),
    )

    def step(acc, x):
        ok = is_allowed_move(acc["s"], x["status"])
        entry = F.struct(
            x["batch_at"].alias("batch_at"),
            x["updated_at"].alias("updated_at"),
            x["status"].alias("requested"),
            acc["s"].alias("current_status"),
            ok.alias("accepted"),
        )
        return F.struct(
            F.when(ok, x["status"]).otherwise(acc["s"]).alias("s"),
            F.when(ok, x["updated_at"]).otherwise(acc["u"]).alias("u"),
            (acc["c"] + F.when(ok, 1).otherwise(0)).alias("c"),
            F.concat(acc["log"], F.array(entry)).alias("log"),
        )

    folded = F.aggregate("_reqs", init, step)
    return j.select(
        "order_id",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        folded["s"].alias("status"),
        folded["u"].alias("updated_at"),
        folded["c"].alias("changes"),
        folded["log"].alias("log"),
    )
