"""Mixing sources to target weights by dependent rounding.

To bring a source to its target, each of its documents should be taken
target / size times, which is rarely a whole number.  The fractions are rounded
in pairs: words move at random between two documents, in the direction and
with the odds that keep both expectations, until one of the two is taken a
whole number of times.  As each step keeps the pair's words, a source misses
its target by less than the words of its last undecided document.

Pairs are first formed within buckets of a few thousand documents; what each
bucket leaves undecided, one document, goes to the next level of a tree of
buckets, up to one per source.  Draws come from hashes, so reruns agree.

Documents without words, or with a null text, have size 0 and are never taken.
Rows with equal ids are separate documents.  Null is a source of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import materialize

#: Documents that one step of the tree rounds together.
BUCKET_ROWS = 4096


def word_count(text: Column) -> Column:
    """Number of runs without space, tab, line feed, vertical tab, form feed or carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, documents, source_size, target): words to take from each source.

    Sources by name, null last, have the weights in turn.  Together they keep
    the size of the whole; no target is above ``most`` times its source's
    size, and what that cuts off is shared by weight among the others.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    # One row per source: the order is taken over this short table, not over documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    totals = materialize(spark, totals.withColumn("weight", turn), "mix-sources")
    full, level = most * F.col("source_size"), None
    whole = totals.agg(F.sum("source_size")).first()[0] or 0
    capped, rate = F.lit(False), 0.0
    while level != rate:
        level = rate
        left = totals.agg(F.sum(F.when(capped, full).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        if not left[1]:
            break
        rate = max(level, (whole - left[0]) / left[1])
        capped = F.col("weight") * rate >= full
    return totals.select("source", "documents", "source_size", F.least(F.col("weight") * rate, full).alias("target"))


def round_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Round ``part`` (0 to 1) of all rows but at most one, keeping the sum of size * part."""
    rows = rows.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
    size, draw, part = rows["size"].tolist(), rows["draw"].tolist(), rows["part"].tolist()
    held = None
    for i, p in enumerate(part):
        if not 0 < p < 1:
            continue
        if held is None:
            held = i
            continue
        q, v, w = part[held], size[held], size[i]
        up, down = min((1 - q) * v, p * w), min(q * v, (1 - p) * w)      # words to or from the held document
        moved = up if draw[i] * (up + down) < down else -down
        q, p = q + moved / v, p - moved / w
        q, p = (0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x for x in (q, p))
        part[held], part[i] = q, p
        held = held if 0 < q < 1 else i if 0 < p < 1 else None
    return rows.assign(part=part)


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Every document with the number of times the mix takes it.

    Returns doc_id, source, size (words), source_size and target of its
    source, and copies, at most ``most`` rounded up.
    """
    spark = documents.sparkSession
    sizes = materialize(spark, documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, most)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = sizes["source"].eqNullSafe(targets["source"])
    rows = (sizes.join(targets, same).select(
        "doc_id", sizes["source"], "size", "source_size", "target",
        F.floor(share + 1e-9).cast("int").alias("whole"),
        F.ceil(F.col("documents") / BUCKET_ROWS).alias("buckets"),
        F.when(F.col("size") > 0, F.greatest(F.lit(0.0), share - F.floor(share + 1e-9))).otherwise(0.0).alias("part")))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit("bucket")), F.col("buckets"))).drop("buckets")
    done, level = [], 0
    while True:
        rows = rows.withColumn("draw", F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(1 << 30)) / float(1 << 30))
        rounded = materialize(spark, rows.groupBy("source", "bucket").applyInPandas(round_bucket, rows.schema), "mix-rounded")
        open_, level = (F.col("part") > 0) & (F.col("part") < 1), level + 1
        done.append(rounded.where(~open_))
        rows = rounded.where(open_)
        if not rows.where("bucket > 0").limit(1).count():
            break
        rows = rows.withColumn("bucket", F.floor(F.col("bucket") / BUCKET_ROWS))
    done.append(rows.withColumn("part", F.when(F.col("draw") < F.col("part"), 1.0).otherwise(0.0)))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    taken = F.when(F.col("size") > 0, F.col("whole") + F.col("part").cast("int")).otherwise(0)
    return out.select("doc_id", "source", "size", "source_size", "target", taken.alias("copies"))
