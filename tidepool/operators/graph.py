"""PageRank over a weighted directed graph, by distributed power iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
              max_iter: int = 1000, check_every: int = 4) -> DataFrame:
    """Stationary ranks (summing to 1) of a graph given as (src, dst, weight) rows.

    rank(p) = (1 - d)/N + d * (sum over edges a->p of rank(a) * w(a,p)/out(a)
                               + sum over dangling nodes of rank/N)

    Each step is a join of the edges with the current ranks and a sum per
    destination; the dangling mass is a scalar subquery.  Every step's
    ranks are checkpointed, which cuts the lineage, and the loop stops when
    the largest relative change is below ``tol``.  Ranks that don't settle
    within ``max_iter`` steps are an error.
    """
    spark = edges.sparkSession
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    out_w = e.groupBy("src").agg(F.sum("weight").alias("out"))
    norm = (e.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p"))
            .checkpoint())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "page string, rank double")
    ranks = (nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling")),
                        "node", "left")
             .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"),
                     F.lit(1.0 / n).alias("rank"))
             .checkpoint())
    for step in range(1, max_iter + 1):
        contrib = (norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        dangling = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        new = (ranks.join(contrib, "node", "left")
               .select("node", "dangling",
                       ((1 - damping) / n + damping * (F.coalesce("c", F.lit(0.0)) + dangling / n))
                       .alias("rank"),
                       F.col("rank").alias("old"))
               .checkpoint())
        ranks = new.select("node", "dangling", "rank")
        if step % check_every:
            continue
        change = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).first()[0]
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps")
    return ranks.select(F.col("node").alias("page"), "rank")
