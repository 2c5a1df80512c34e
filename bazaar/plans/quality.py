"""Jobs that load, guard and check the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.functions import expressions as fx
from bazaar.operators import quality as q
from bazaar.operators import staging as stg
from bazaar.operators.dedupe import strict_distinct
from bazaar.operators.marts import dim_customers as build_dim_customers
from bazaar.plans.common import load, store
from bazaar.plans.marts import AGE_AS_OF
from bazaar.session import ensure_checkpoint_dir
from bazaar.sources.io import materialize_table, new_run_dir, source_scan

SOURCE_NAMES = tuple(schemas.SOURCES)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows stored in each source table, repeats and NULL keys included."""
    return _union(
        [
            source_scan(spark, source_dir, name).agg(F.count("*").alias("row_count")).select(
                F.lit(schemas.SHORT_NAMES[name]).alias("table_name"), "row_count"
            )
            for name in SOURCE_NAMES
        ]
    )


def modified_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers changed since creation (updated_at later than created_at), and all customers."""
    (customers,) = load(spark, source_dir, "shop_customers")
    return customers.agg(
        F.count_if(F.col("updated_at") > F.col("created_at")).alias("modified_customers"),
        F.count("*").alias("total_customers"),
    )


def max_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest key of each source, 0 for an empty table: the base for new keys."""
    parts = []
    for name, (_, key) in schemas.SOURCES.items():
        parts.append(
            source_scan(spark, source_dir, name)
            .agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("max_key"))
            .select(F.lit(schemas.SHORT_NAMES[name]).alias("table_name"), F.lit(key).alias("key_column"), "max_key")
        )
    return _union(parts)


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values stored more than once in any source, with their row counts."""
    parts = []
    for name, (_, key) in schemas.SOURCES.items():
        dupes = q.check_unique(source_scan(spark, source_dir, name), key)
        parts.append(
            dupes.select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("bigint").alias("key_value"),
                F.col("occurrences").cast("bigint"),
            )
        )
    return _union(parts)


# Columns each source declares not null.
NOT_NULL_COLUMNS = {
    "shop_customers": ["customer_id", "first_name", "last_name"],
    "shop_orders": ["order_id", "customer_id", "order_date", "total_amount"],
    "shop_order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
    "shop_payments": ["payment_id", "order_id", "payment_method", "amount", "payment_date"],
    "shop_products": ["product_id", "name", "price"],
}


def check_not_null_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored row with NULL in a declared not-null column, keyed by its first column.

    Each table is scanned once: the NULL columns of a row are exploded into
    one violation each, then copies collapse.
    """
    parts = []
    for name, cols in NOT_NULL_COLUMNS.items():
        df = source_scan(spark, source_dir, name)
        key = df.columns[0]
        nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
        parts.append(
            df.select(F.col(key).cast("bigint").alias("row_key"), F.explode(nulls).alias("column_name")).select(
                F.lit(name).alias("table_name"), "column_name", "row_key"
            )
        )
    return _union(parts).distinct()


def orphan_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lines whose non-NULL order_id matches no order."""
    items, orders = load(spark, source_dir, "shop_order_items", "shop_orders")
    orphans = q.check_relationship(items, "order_id", orders, "order_id")
    return orphans.select("order_item_id", "order_id", "product_id").dropDuplicates(["order_item_id"])


def orders_of_unknown_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose non-NULL customer_id matches no customer."""
    orders, customers = load(spark, source_dir, "shop_orders", "shop_customers")
    return q.check_relationship(orders, "customer_id", customers, "customer_id").select(
        "order_id", "customer_id", "status", "order_date"
    )


def enforce_order_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the orders table only if order_id is never NULL or repeated; else raise."""
    (orders,) = load(spark, source_dir, "shop_orders")
    return store(spark, q.enforce_primary_key(orders, "order_id"), "guarded", "orders")


def dedupe_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments with each payment_id once; differing rows for one id fail the job."""
    (payments,) = load(spark, source_dir, "shop_payments")
    ensure_checkpoint_dir(spark)
    return store(spark, strict_distinct(payments, "payment_id"), "deduped", "payments")


QUARANTINE_REASONS = ("null_order_id", "unknown_order", "null_product_id", "unknown_product", "null_unit_price", "bad_quantity")


def quarantine_reasons(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with an array of the reasons they cannot be trusted."""
    lines = items.dropDuplicates(["order_item_id"])
    order_ids = orders.select(F.col("order_id").alias("_known_order")).distinct()
    product_ids = products.select(F.col("product_id").alias("_known_product")).distinct()
    j = lines.join(order_ids, F.col("order_id") == F.col("_known_order"), "left").join(
        product_ids, F.col("product_id") == F.col("_known_product"), "left"
    )
    reasons = F.array(
        F.when(F.col("order_id").isNull(), F.lit("null_order_id")),
        F.when(F.col("order_id").isNotNull() & F.col("_known_order").isNull(), F.lit("unknown_order")),
        F.when(F.col("product_id").isNull(), F.lit("null_product_id")),
        F.when(F.col("product_id").isNotNull() & F.col("_known_product").isNull(), F.lit("unknown_product")),
        F.when(F.col("unit_price").isNull(), F.lit("null_unit_price")),
        F.when(F.col("quantity") < 1, F.lit("bad_quantity")),
    )
    return j.select(*lines.columns, F.filter(reasons, lambda x: x.isNotNull()).alias("reasons"))


def quarantine_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split lines into a clean table and a quarantine with reasons; return the quarantine."""
    items, orders, products = load(spark, source_dir, "shop_order_items", "shop_orders", "shop_products")
    ensure_checkpoint_dir(spark)
    flagged = quarantine_reasons(items, orders, products).checkpoint()
    run = new_run_dir(spark, "quarantine")
    materialize_table(flagged.where(F.size("reasons") == 0).drop("reasons"), f"{run}/order_items_clean")
    quarantine = flagged.select("order_item_id", F.explode("reasons").alias("reason"))
    return materialize_table(quarantine, f"{run}/order_items_quarantine")


def run_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 38 declared data tests, one pass or fail row each."""
    tables = {}
    for view, (table, select) in stg.STAGING.items():
        tables[view] = select(source_scan(spark, source_dir, table))
    tables["dropoff_locations"] = source_scan(spark, source_dir, "dropoff_locations")
    tables["dim_customers"] = build_dim_customers(tables["stg__customers"], AGE_AS_OF)
    return q.quality_report(tables)


def load_keyed(source: DataFrame, key: str, folder: str, name: str) -> DataFrame:
    """Write ``source`` as a table with one row per key, and its other rows as a quarantine.

    Exact repeats collapse. Every stored row with a NULL key, or with a key
    whose rows differ, goes to ``<name>_quarantine``. Returns the counts.
    """
    per_key, _ = q.split_by_key(source, key)
    per_key = per_key.checkpoint()
    written = materialize_table(per_key.where("_loadable").select("_row.*"), f"{folder}/{name}")
    q.enforce_primary_key(written, key)
    rejected = per_key.where(~F.col("_loadable")).select(F.col(key).alias("_rejected"))
    materialize_table(source.join(rejected, source[key].eqNullSafe(rejected["_rejected"]), "left_semi"), f"{folder}/{name}_quarantine")
    return q.load_stats(per_key, name)


def load_shop_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the five sources and the location list into typed, keyed tables, and count their rows.

    Each typed table is written, then re-read and checked to hold exactly one
    row per non-NULL key before the run counts as done.
    """
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "typed")
    tables = {**schemas.SOURCES, **schemas.SEEDS}
    return _union([load_keyed(source_scan(spark, source_dir, name), key, run, name) for name, (_, key) in tables.items()])


def payment_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments breaking a rule: unknown order, amount differing from the total, bad transaction id."""
    payments, orders = load(spark, source_dir, "shop_payments", "shop_orders")
    pays = payments.dropDuplicates(["payment_id"])
    totals = orders.select(F.col("order_id").alias("_oid"), "total_amount", F.lit(True).alias("_known"))
    j = pays.join(totals, F.col("order_id") == F.col("_oid"), "left")
    rules = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_order")),
        F.when(
            F.col("_known") & F.col("amount").isNotNull() & F.col("total_amount").isNotNull()
            & (F.col("amount") != F.col("total_amount")),
            F.lit("amount_mismatch"),
        ),
        F.when(~fx.transaction_id_ok(F.col("payment_method"), F.col("transaction_id")), F.lit("bad_transaction_id")),
    )
    return j.select("payment_id", "order_id", F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule"))


def line_totals_recomputed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct line's total recomputed from its parts, flagged when it disagrees."""
    (items,) = load(spark, source_dir, "shop_order_items")
    lines = items.dropDuplicates(["order_item_id"])
    computed = fx.line_total(F.col("unit_price"), F.col("quantity"), F.col("discount_amount"))
    return lines.select(
        "order_item_id",
        "total_price",
        computed.alias("computed_total"),
        (computed != F.col("total_price")).alias("mismatch"),
    )


def _expected_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with ``base_amount`` and ``computed_total``: base plus shipping minus discount, NULL without a base."""
    orders, bases = load(spark, source_dir, "shop_orders", "order_base_amounts")
    j = orders.join(bases.distinct(), "order_id", "left")
    return j.withColumn("computed_total", fx.order_total(F.col("base_amount"), F.col("shipping_cost"), F.col("discount_amount")))


def order_total_recomputed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's total recomputed from its amount at checkout, beside the stored total.

    ``difference`` is NULL where either total is unknown.
    """
    difference = (F.col("total_amount") - F.col("computed_total")).cast(schemas.MONEY_SUM).alias("difference")
    return _expected_totals(spark, source_dir).select("order_id", "base_amount", "shipping_cost", "discount_amount", "computed_total", "total_amount", difference)


def order_total_mismatch_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, how many orders store another total than the recomputed one, and by how much."""
    gap = F.abs(F.col("total_amount") - F.col("computed_total"))
    wrong = gap != 0
    money = lambda value: F.coalesce(F.sum(F.when(wrong, value)), F.lit(0)).cast(schemas.MONEY_SUM)
    return _expected_totals(spark, source_dir).groupBy(fx.month_start(F.col("order_date")).alias("month")).agg(
        F.count("*").alias("orders"),
        F.count(gap).alias("checked_orders"),
        F.count_if(wrong).alias("mismatched_orders"),
        money(F.col("total_amount")).alias("mismatched_amount"),
        money(gap).alias("difference_amount"),
    )


def product_name_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's name rebuilt from brand and subcategory; stale names flagged."""
    (products,) = load(spark, source_dir, "shop_products")
    refreshed = fx.product_name(F.col("brand"), F.col("subcategory"))
    return products.select(
        "product_id",
        F.col("name").alias("stored_name"),
        refreshed.alias("refreshed_name"),
        (F.col("name").isNull() | ~F.col("name").eqNullSafe(refreshed)).alias("stale"),
    )


TABLE_ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM shop_customers
UNION ALL SELECT 'products', COUNT(*) FROM shop_products
UNION ALL SELECT 'orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM shop_order_items
UNION ALL SELECT 'payments', COUNT(*) FROM shop_payments
"""

MODIFIED_CUSTOMER_COUNT_SQL = """
SELECT COUNT(*) FILTER (WHERE updated_at > created_at) AS modified_customers, COUNT(*) AS total_customers
FROM shop_customers
"""

MAX_KEYS_SQL = """
SELECT 'customers' AS table_name, 'customer_id' AS key_column, COALESCE(MAX(customer_id), 0) AS max_key FROM shop_customers
UNION ALL SELECT 'products', 'product_id', COALESCE(MAX(product_id), 0) FROM shop_products
UNION ALL SELECT 'orders', 'order_id', COALESCE(MAX(order_id), 0) FROM shop_orders
UNION ALL SELECT 'order_items', 'order_item_id', COALESCE(MAX(order_item_id), 0) FROM shop_order_items
UNION ALL SELECT 'payments', 'payment_id', COALESCE(MAX(payment_id), 0) FROM shop_payments
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'shop_customers' AS table_name, customer_id AS key_value, COUNT(*) AS occurrences FROM shop_customers
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_products', product_id, COUNT(*) FROM shop_products
  WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_orders', order_id, COUNT(*) FROM shop_orders
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_order_items', order_item_id, COUNT(*) FROM shop_order_items
  WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_payments', payment_id, COUNT(*) FROM shop_payments
  WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING COUNT(*) > 1
"""

CHECK_NOT_NULL_COLUMNS_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {cols[0]} AS row_key FROM {t} WHERE {c} IS NULL"
    for t, cols in NOT_NULL_COLUMNS.items()
    for c in cols
)

ORPHAN_ORDER_ITEMS_SQL = """
SELECT DISTINCT order_item_id, order_id, product_id FROM shop_order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""

ORDERS_OF_UNKNOWN_CUSTOMERS_SQL = """
SELECT order_id, customer_id, status, order_date FROM shop_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
"""

ENFORCE_ORDER_KEY_SQL = "SELECT * FROM shop_orders"

DEDUPE_PAYMENTS_SQL = "SELECT DISTINCT * FROM shop_payments"

QUARANTINE_ORDER_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_items)
SELECT order_item_id, 'null_order_id' AS reason FROM l WHERE order_id IS NULL
UNION ALL SELECT order_item_id, 'unknown_order' FROM l
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT order_item_id, 'null_product_id' FROM l WHERE product_id IS NULL
UNION ALL SELECT order_item_id, 'unknown_product' FROM l
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
UNION ALL SELECT order_item_id, 'null_unit_price' FROM l WHERE unit_price IS NULL
UNION ALL SELECT order_item_id, 'bad_quantity' FROM l WHERE quantity < 1
"""

PAYMENT_RULE_VIOLATIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM shop_payments),
j AS (SELECT p.*, o.order_id AS oid, o.total_amount FROM p LEFT JOIN shop_orders o ON p.order_id = o.order_id)
SELECT payment_id, order_id, 'unknown_order' AS rule FROM j WHERE oid IS NULL
UNION ALL SELECT payment_id, order_id, 'amount_mismatch' FROM j
  WHERE oid IS NOT NULL AND amount IS NOT NULL AND total_amount IS NOT NULL AND amount <> total_amount
UNION ALL SELECT payment_id, order_id, 'bad_transaction_id' FROM j
  WHERE (payment_method IN ('eSewa', 'Khalti', 'IME Pay', 'Credit Card', 'Debit Card')
         AND NOT COALESCE(regexp_full_match(transaction_id, '.{3}[0-9]{6}')
                          AND substr(transaction_id, 1, 3) = upper(substr(payment_method, 1, 3)), false))
     OR (payment_method IN ('Cash on Delivery', 'Bank Transfer') AND transaction_id IS NOT NULL)
"""

LINE_TOTALS_RECOMPUTED_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_items)
SELECT order_item_id, total_price,
  CAST(ROUND(unit_price * quantity - discount_amount, 2) AS DECIMAL(38,2)) AS computed_total,
  CAST(ROUND(unit_price * quantity - discount_amount, 2) AS DECIMAL(38,2)) <> total_price AS mismatch
FROM l
"""

PRODUCT_NAME_REFRESH_SQL = """
SELECT product_id, name AS stored_name,
  CASE WHEN brand IS NULL AND subcategory IS NULL THEN NULL ELSE concat_ws(' ', brand, subcategory) END AS refreshed_name,
  name IS NULL OR name IS DISTINCT FROM
    (CASE WHEN brand IS NULL AND subcategory IS NULL THEN NULL ELSE concat_ws(' ', brand, subcategory) END) AS stale
FROM shop_products
"""

def _data_tests_sql() -> str:
    src = {
        "stg__customers": "shop_customers",
        "stg__products": "shop_products",
        "stg__orders": "shop_orders",
        "stg__order_items": "shop_order_items",
        "stg__payments": "shop_payments",
        "stg__dropoff_locations": "dropoff_locations",
        "dropoff_locations": "dropoff_locations",
        "dim_customers": "(SELECT customer_id AS customer_key FROM shop_customers)",
    }
    parts = []
    for t in q.declared_tests():
        rel = src[t.table]
        if t.check == "not_null":
            expr = f"(SELECT COUNT(*) FROM {rel} x WHERE {t.column} IS NULL)"
        elif t.check == "unique":
            expr = (
                f"(SELECT COUNT(*) FROM (SELECT {t.column} FROM {rel} x WHERE {t.column} IS NOT NULL "
                f"GROUP BY {t.column} HAVING COUNT(*) > 1))"
            )
        else:
            expr = (
                f"(SELECT COUNT(*) FROM {rel} x WHERE {t.column} IS NOT NULL AND {t.column} NOT IN "
                f"(SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL))"
            )
        parts.append(
            f"SELECT '{t.table}' AS table_name, '{t.column}' AS column_name, '{t.check}' AS check_name, "
            f"{expr} AS failures, {expr} = 0 AS passed"
        )
    return "\nUNION ALL ".join(parts)


RUN_DATA_TESTS_SQL = _data_tests_sql()

ORDER_TOTAL_MISMATCH_BY_MONTH_SQL = """
WITH o AS (SELECT date_trunc('month', order_date)::DATE AS month, total_amount,
             base_amount + shipping_cost - discount_amount AS expected
           FROM shop_orders LEFT JOIN (SELECT DISTINCT * FROM order_base_amounts) USING (order_id))
SELECT month, COUNT(*) AS orders, COUNT(total_amount - expected) AS checked_orders,
  COUNT(*) FILTER (total_amount <> expected) AS mismatched_orders,
  COALESCE(SUM(total_amount) FILTER (total_amount <> expected), 0) AS mismatched_amount,
  COALESCE(SUM(ABS(total_amount - expected)), 0) AS difference_amount
FROM o GROUP BY month
"""
