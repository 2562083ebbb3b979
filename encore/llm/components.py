"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import save


def large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node next to it or itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    rest = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.union(least.select("a", F.col("m").alias("b"))).distinct()


def summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node with a link: the smallest node that links lead to.

    ``links`` has columns ``a`` and ``b`` of one ordered type. The two star steps alternate
    until no link changes; each step only needs minima per node, which Spark combines before
    the shuffle, so a node with very many links does not weigh on one task. Each round is
    written to shared storage. Links to oneself or to null are ignored.
    """
    found = save(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before, now = None, summary(found)
    while now[0] and now != before:
        found = save(small_star(large_star(found)), "links")
        before, now = now, summary(found)
    nodes = found.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(nodes.select(F.col("root").alias("node"), "root").distinct())
