"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import materialize


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Point each node's neighbours (the larger ones, or the smaller ones and the node itself) to the least of them."""
    if large:
        edges = edges.union(edges.select("v", "u"))
    # Minima are combined before the shuffle and joined back, so that no task needs all neighbours of a hub.
    near = edges.join(edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "u")
    if large:
        out = near.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = near.select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e")).select(
            F.col("e.v").alias("u"), F.col("e.m").alias("v"))
    return out.where("u > v").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (u, v); a component's id is its least node.

    Large-star and small-star steps alternate until nothing changes, which
    takes a number of rounds that grows with the logarithm of the graph.
    """
    spark = edges.sparkSession
    edges = materialize(spark, edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct(), "edges")
    mark = None
    while True:
        edges = materialize(spark, _stars(_stars(edges, large=True), large=False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
