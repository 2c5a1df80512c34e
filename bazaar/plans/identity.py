"""Jobs that find customer accounts belonging to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import identity as ident
from bazaar.operators.marts import fct_customer_summary
from bazaar.plans.common import load
from bazaar.session import ensure_checkpoint_dir
from bazaar.sources.io import materialize_table, new_run_dir
from bazaar.sources.published import publish


def duplicate_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts linked directly or through a chain by email or phone, with their group."""
    (customers,) = load(spark, source_dir, "shop_customers")
    return ident.duplicate_accounts(customers)


def signups_matching_existing_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-ups whose email or phone already belongs to an existing customer."""
    signups, customers = load(spark, source_dir, "customer_signups", "shop_customers")
    return ident.signups_matching_accounts(signups, customers)


def merge_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the accounts of one person into the oldest, move their orders, and rebuild the customer summary.

    Stores and publishes which account each one was merged into, the moved orders and the
    summary as ``account_survivors``, ``orders`` and ``customer_summary`` of the area
    ``merged_accounts``. ``accounts`` counts the accounts that a row stands for.
    """
    customers, orders, items, payments = load(spark, source_dir, "shop_customers", "shop_orders", "shop_order_items", "shop_payments")
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "merged_accounts")
    survivors = materialize_table(ident.surviving_accounts(customers), f"{run}/account_survivors")
    moved = materialize_table(ident.with_survivors(orders, survivors), f"{run}/orders")
    people = survivors.groupBy(F.col("survivor_id").alias("customer_key")).agg(F.count("*").alias("accounts"))
    summary = fct_customer_summary(people, moved, items, payments).join(people, "customer_key")
    written = materialize_table(summary, f"{run}/customer_summary")
    publish(spark, "merged_accounts", {name: [f"{run}/{name}"] for name in ("account_survivors", "orders", "customer_summary")})
    return written


_KEYS = """
  SELECT {id} AS id, 'email' AS kind, NULLIF(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS value FROM {t}
  UNION ALL
  SELECT {id}, 'phone', NULLIF(regexp_replace(phone, '^\\s+|\\s+$', '', 'g'), '') FROM {t}"""

SIGNUPS_MATCHING_EXISTING_ACCOUNTS_SQL = f"""
WITH n AS ({_KEYS.format(id="signup_ref", t="customer_signups")}),
o AS ({_KEYS.format(id="customer_id", t="shop_customers")}),
m AS (SELECT DISTINCT n.id AS signup_ref, o.id AS customer_id, n.kind
      FROM n JOIN o ON n.kind = o.kind AND n.value = o.value WHERE n.value IS NOT NULL)
SELECT signup_ref, customer_id,
  CASE WHEN COUNT(DISTINCT kind) = 2 THEN 'both' ELSE MIN(kind) END AS matched_on
FROM m GROUP BY signup_ref, customer_id
"""
