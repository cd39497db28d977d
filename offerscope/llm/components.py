"""Connected components of a table of links, by star contraction.

Rounds of two steps run until nothing changes: every node links its larger
neighbours to its smallest one, then every node links all its smaller
neighbours to the smallest.  Each step is an aggregation (partial before its
shuffle) and a join, so a node with very many links is never gathered in one
place, and the number of links does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.session import materialize


def _link_to_smallest(neighbours: DataFrame) -> DataFrame:
    """For (node, other) pairs: (other, smallest of the node and its others)."""
    smallest = neighbours.groupBy("node").agg(F.min("other").alias("low"))
    return (
        neighbours.join(smallest, "node")
        .select("node", "other", F.least("node", "low").alias("low"))
    )


def components(links: DataFrame) -> DataFrame:
    """node, component for every node of ``links`` (columns a, b); a component is named by its smallest node."""
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        large = _link_to_smallest(both).where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        down = large.distinct().select(F.col("a").alias("node"), F.col("b").alias("other"))
        small = _link_to_smallest(down)
        links = materialize(
            small.select(F.col("other").alias("a"), F.col("low").alias("b"))
            .union(small.select(F.col("node").alias("a"), F.col("low").alias("b")))
            .where("a <> b")
            .distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
