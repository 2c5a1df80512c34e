"""Block and allow decisions for URLs, shared by all addresses of one page.

Rules name a host and the start of a path. A URL takes the longest rule that
fits it. A URL without a rule takes the decision of its equals: addresses that
redirect to one another or name the same canonical address form groups, the
connected components of those links, found by Spark across the whole table. In
a group one allowed address allows the others; failing that, one blocked
address blocks them; a group without any decision is allowed.

Only links between different addresses enter the graph. Addresses that differ
in scheme, a leading ``www.`` or ``m.``, fragment, a trailing slash or ``.html``
are equal from the start, as sites redirect between those forms. A query can name
another page, so addresses with different queries need a link to be equal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A decision for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Host in lower case (A to Z only); empty without ``://`` or for NULL."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty without ``://`` or for NULL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or NULL.

    The rules are part of the expression, so this suits curated lists of up to
    some thousands. Of equally long rules the first in the list wins.
    """
    found = None
    for rule in sorted(rules, key=lambda r: -len(r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        answer = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, answer) if found is None else found.when(fits, answer)
    return found if found is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def address(url: Column) -> Column:
    """What stays of a URL that sites redirect to another form; NULL for a URL without host."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(F.regexp_replace(url_path(url), r"\.html?$", ""), "/+$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1)
    return F.when(host != "", F.concat(host, F.lit("/"), F.ltrim(path, F.lit("/")), query))


def resolved(target: Column, base: Column) -> Column:
    """The URL that a link's ``target`` means on the page ``base``; ``base`` itself for an empty target."""
    origin, path = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1), url_path(base)
    folder = F.concat(F.lit("/"), F.regexp_replace(path, r"^/|[^/]*$", ""))
    whole = (
        F.when(target == "", base)
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.rlike("^[?#]"), F.concat(origin, path, target))
        .otherwise(F.concat(origin, folder, target))
    )
    steps = F.split(F.regexp_replace(url_path(whole), r"(/\.\.?)$", "$1/"), "/")
    walked = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    plain = F.concat(F.regexp_extract(whole, r"(?s)^(.*?://[^/?#]*)", 1), F.array_join(walked, "/"), F.regexp_extract(whole, r"(?s)([?#].*)$", 1))
    return F.when(url_path(whole).contains("/."), plain).otherwise(whole)


def page_links(pages: DataFrame) -> DataFrame:
    """(src, dst) URLs: each page's canonical link and its refresh to another address.

    Relative targets are resolved against the page's URL, or its base element.
    What stands in a comment links nothing.
    """
    html = F.regexp_replace("html", r"(?s)<!--.*?(-->|\z)", "")
    canonical = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
    refresh = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
    base = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
    found = F.explode(F.array(F.regexp_extract("html", canonical, 1), F.regexp_extract("html", refresh, 1)))
    read = pages.where(F.col("html").isNotNull()).select("url", html.alias("html"))
    targets = read.select("url", "html", found.alias("target")).where(F.col("target") != "")
    based = targets.select("url", "target", resolved(F.regexp_extract("html", base, 1), F.col("url")).alias("base"))
    return based.select(F.col("url").alias("src"), resolved(F.col("target"), F.col("base")).alias("dst")).where(F.col("dst").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``links`` (src, dst) are redirects and canonical links between URLs. A NULL
    or malformed URL has empty host and path, no rule, and is allowed.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), rule_for(host, path, rules).alias("own"), address(F.col("url")).alias("address"))
    ends = links.select(address(F.col("src")).alias("src"), address(F.col("dst")).alias("dst")).where(F.col("src") != F.col("dst"))
    groups = connected_components(ends).select(F.col("node").alias("address"), F.col("label").alias("page_group"))
    grouped = judged.join(groups, "address", "left").withColumn("page_group", F.coalesce("page_group", "address"))
    # One row per group that has a decision; a group's many addresses are counted before the shuffle.
    # A linked address can have a rule without being a page itself.
    linked = links.select(F.explode(F.array("src", "dst")).alias("url")).select(
        address(F.col("url")).alias("address"), rule_for(url_host(F.col("url")), url_path(F.col("url")), rules).alias("own")
    )
    linked = linked.where(F.col("own").isNotNull()).join(groups, "address").select("page_group", "own.verdict")
    decided = grouped.where(F.col("own").isNotNull()).select("page_group", "own.verdict").unionByName(linked)
    group_verdicts = decided.groupBy("page_group").agg(F.min("verdict").alias("shared"))  # "allow" sorts before "block"
    return grouped.join(group_verdicts, "page_group", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "shared", F.lit("allow")).alias("verdict")
    )
