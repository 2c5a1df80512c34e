"""Matching customer accounts that belong to one person.

Accounts link through an equal email (trimmed, lower-cased) or an equal phone
(trimmed); NULL and empty values link nothing. Linked accounts form groups
by any chain of links: the connected components of the link graph.

The graph is never built from all pairs of accounts sharing a value: each
account links to the smallest account id holding the same value, so a value
shared by a million accounts gives a million edges, not a trillion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.expressions import normalized_email, normalized_phone
from bazaar.operators.components import connected_components


def match_keys(accounts: DataFrame, id_col: str) -> DataFrame:
    """(id, kind, value) for every usable email and phone of the accounts."""
    emails = accounts.select(F.col(id_col).alias("id"), F.lit("email").alias("kind"), normalized_email(F.col("email")).alias("value"))
    phones = accounts.select(F.col(id_col).alias("id"), F.lit("phone").alias("kind"), normalized_phone(F.col("phone")).alias("value"))
    return emails.unionByName(phones).where(F.col("value").isNotNull())


def star_edges(keys: DataFrame) -> DataFrame:
    """Link each id to the smallest id sharing its (kind, value)."""
    heads = keys.groupBy("kind", "value").agg(F.min("id").alias("head"))
    return (
        keys.join(heads, ["kind", "value"])
        .where(F.col("id") != F.col("head"))
        .select(F.col("id").alias("src"), F.col("head").alias("dst"))
        .distinct()
    )


def duplicate_accounts(customers: DataFrame) -> DataFrame:
    """(customer_id, group_id, group_size) for every account linked to another."""
    comps = connected_components(star_edges(match_keys(customers, "customer_id")))
    sizes = comps.groupBy("label").agg(F.count("*").alias("group_size"))
    return comps.join(sizes, "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("group_id"), "group_size"
    )


def signups_matching_accounts(signups: DataFrame, customers: DataFrame) -> DataFrame:
    """(signup_ref, customer_id, matched_on) for every sign-up and existing account that share a value."""
    new = match_keys(signups, "signup_ref").withColumnRenamed("id", "signup_ref")
    old = match_keys(customers, "customer_id").withColumnRenamed("id", "customer_id")
    pairs = new.join(old, ["kind", "value"]).select("signup_ref", "customer_id", "kind").distinct()
    kinds = pairs.groupBy("signup_ref", "customer_id").agg(
        F.bool_or(F.col("kind") == "email").alias("_e"), F.bool_or(F.col("kind") == "phone").alias("_p")
    )
    matched = F.when(F.col("_e") & F.col("_p"), "both").when(F.col("_e"), "email").otherwise("phone")
    return kinds.select("signup_ref", "customer_id", matched.alias("matched_on"))


def surviving_accounts(customers: DataFrame) -> DataFrame:
    """(customer_id, survivor_id) for every account; the smallest id of a group survives, a single account stays."""
    groups = duplicate_accounts(customers).select("customer_id", "group_id")
    return customers.select("customer_id").join(groups, "customer_id", "left").select("customer_id", F.coalesce("group_id", "customer_id").alias("survivor_id"))


def with_survivors(rows: DataFrame, survivors: DataFrame, column: str = "customer_id") -> DataFrame:
    """``rows`` with merged accounts in ``column`` replaced by the accounts they were merged into.

    Only merged accounts are looked up, so most rows and hot customers meet no
    partner. Unknown and NULL ids stay.
    """
    merged = survivors.where("customer_id != survivor_id").select(F.col("customer_id").alias("_merged"), "survivor_id")
    found = rows.join(merged, F.col(column) == F.col("_merged"), "left")
    return found.select(*[F.coalesce("survivor_id", c).alias(c) if c == column else F.col(c) for c in rows.columns])
