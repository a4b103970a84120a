"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import cut_lineage


def _with_least(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Each link (``a``, ``b``) with the smallest node ``m`` among ``a`` and its neighbours."""
    least = neighbours.groupBy(F.col("a").alias("_a")).agg(F.min(F.least("a", "b")).alias("m"))
    return links.join(least, F.col("a") == F.col("_a")).select("a", "b", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node in ``edges`` (``a``, ``b``, not null): ``node``, ``component``.

    A component is named by its smallest node. Alternates two steps until
    nothing changes: every node links its larger neighbours, then itself and its
    smaller ones, to the smallest node it knows. The number of rounds grows with
    the logarithm of the number of nodes. Self-links and repeated edges are ignored.
    """
    links = cut_lineage(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        upward = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        larger = _with_least(upward, links.union(upward)).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = _with_least(larger, larger).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = cut_lineage(smaller.where("a != b").distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
