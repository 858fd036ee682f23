"""Connected components of large graphs by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that isn't the smallest of its component.

    Each pass links the neighbours of a node to the smallest of them, first
    those above the node, then the node with those below it, until nothing
    changes.  The number of passes grows with the logarithm of a component's
    size.  No node's neighbours are gathered in one place: they are joined to
    their minimum, a join that adaptive execution can split.  Links with a
    null end and links of a node to itself are left out.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (state := links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = staged(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "least")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # A node that has no larger neighbour is reached by its smaller ones.
        links = staged(larger.where("a <> b").distinct(), "links")
        least = staged(links.groupBy("a").agg(F.min("b").alias("least")), "least")
        lower = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(lower.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
