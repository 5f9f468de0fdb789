"""Connected components of a graph given by its edges, without collecting it.

Alternates two steps until nothing changes: every node's larger neighbours
are linked to its smallest neighbour, then every node and its smaller
neighbours are. Both keep the components and turn each into a star around its
smallest node. A node's neighbours never meet in one task: their minimum is a
partial aggregate, and the join that spreads it can be split on a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.llm.batches import Scratch


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, longs);
    component is the smallest node that can be reached. Loops and repeated
    edges do no harm."""
    edges = scratch.save(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := _signature(edges)) != before and now[0]:
        before, last = now, scratch.made
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = scratch.save(larger.filter("a <> b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
        edges = scratch.save(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct())
        scratch.drop(last)
        scratch.drop(last + 1)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
