"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import stored


def _towards_smallest(pairs: DataFrame, keep) -> DataFrame:
    """For pairs (node, other): every ``other`` accepted by ``keep``, and the
    node itself, linked to the smallest of the node's neighbourhood."""
    lowest = stored(
        pairs.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low")),
        "component-lows",
    )
    moved = pairs.join(lowest, "node").filter(keep).select(F.col("other").alias("high"), "low")
    own = lowest.select(F.col("node").alias("high"), "low")
    return moved.union(own).filter("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-links don't matter.  Returns ``node, component`` for the nodes of
    links between different nodes.  Each round rewires every node's neighbours
    to its smallest neighbour, first the larger ones, then the smaller ones;
    the number of links never grows, and long chains shrink geometrically.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .filter("high <> low")
        .distinct(),
        "component-links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select("low", "high")
        )
        larger = stored(_towards_smallest(both, F.col("other") > F.col("node")), "component-links")
        down = larger.select(F.col("high").alias("node"), F.col("low").alias("other"))
        edges = stored(_towards_smallest(down, F.lit(True)), "component-links")
