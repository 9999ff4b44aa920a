"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import Shelf


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Move each node's neighbours to the smallest of them: larger ones, or all smaller ones."""
    pairs = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if large:
        pairs = pairs.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = pairs.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = pairs.join(least, "node")
    if large:
        moved = moved.where(F.col("near") > F.col("node")).select(F.col("near").alias("a"),
                                                                  F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("near").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b): the smallest node that it reaches.

    Alternates two steps that hang neighbours under smaller nodes until every component is a
    star around its smallest node. Each round is written, so rounds don't add up in the plan;
    their number grows with the logarithm of the graph. Loops and repeated edges are allowed.
    """
    edges = (edges.where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    shelf, before = Shelf(), None
    edges = shelf.settle(edges, "edges")
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        edges = shelf.settle(_stars(_stars(edges, True), False), "edges")
        shelf.clear(edges)
