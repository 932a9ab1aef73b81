"""Connected components of a link table, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stable


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Attach to each row (u, v) the smallest node ``m`` among u and its partners."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(smallest, "u")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label the nodes of undirected links with the smallest node they can reach.

    Returns one row ``(node, root)`` per node that has a link to another node.
    Self links and repeated links are harmless. Each pass hooks every node's
    larger neighbours, then its smaller ones, onto the smallest node it knows;
    the number of passes grows with the logarithm of the longest chain. Minima
    are combined before the shuffle, so a node with very many links costs no
    single task its whole neighbourhood.
    """
    a, b = F.col(a), F.col(b)
    links = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hooked = _to_smallest(large)
        small = hooked.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stable(small.unionByName(hooked.select("u", F.col("m").alias("v"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
