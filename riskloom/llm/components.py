"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch


def _round(edges: DataFrame) -> DataFrame:
    """One large-star step and one small-star step over edges (a, b) with a > b.

    The minimum of each neighbourhood is aggregated before it is joined back, so
    a node with very many neighbours is combined map-side and its join can be split.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(low, "a").selectExpr("inline(array(struct(a, m), struct(b AS a, m)))")
    return small.where("a > m").select("a", F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label the nodes of ``edges`` (columns a, b; any order, repeats allowed) with their component.

    Returns (node, component): every node that has an edge to another node, with
    the smallest node that can be reached from it. Null ends and loops are ignored.
    The number of rounds grows with the logarithm of the longest path; each
    round's edges are written to the shared folder.
    """
    now = scratch.keep(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        new = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            break
        state = new
        now = scratch.keep(_round(now), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
