"""Connected components of a link graph, as a general helper.

The method alternates two star operations until the links stop changing:

- large star: every node hands the smallest node it knows to its larger
  neighbours;
- small star: every node hands that smallest node to its smaller neighbours.

Each pass keeps the components as they are and shortens the paths, so chains
of any length settle in a number of passes that grows with the logarithm of
their length. At the end every node links straight to the smallest node of its
component. Each pass is checkpointed to the shared checkpoint folder, which
cuts the lineage and lets another executor re-read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    handed_down = links.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return handed_down.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links: equal for equal link sets."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, label): every node of ``edges`` with the smallest node of its component.

    Edges may come in either or both directions and repeat. Rows with a NULL
    end are ignored; a node linked only to itself is its own component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    pairs = edges.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    links = pairs.where(F.col("u") != F.col("v"))
    state = _state(links)
    while state[0]:
        links = _small_star(_large_star(links)).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    roots = pairs.select(F.col("v").alias("node")).distinct().join(links.select(F.col("u").alias("node")), "node", "left_anti")
    return links.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(roots.select("node", F.col("node").alias("label")))
