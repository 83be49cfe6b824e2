"""Placement of rows in shards by a weighted hash tree.

The shards hang in racks and the racks in regions.  A key descends from the
top: at each level every child draws a number from the hash of the key and its
name, scaled by its weight, and the highest draw wins.  Where a weight changes,
keys move only into or out of that child; all other subtrees keep theirs.  A
shard added in a region of its own therefore takes keys only into itself.

Only the key and the tree decide, so reruns and other tables with the same key
agree.  A null key has a place like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, per_rack: int = 5, racks: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 with weight 1, filled rack by rack."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _winner(key: Column, children: dict) -> Column:
    """Name of the child with the highest weighted draw: log(u) / weight, u uniform from 0 to 1."""
    draws = []
    for name, node in children.items():
        if (weight := _weight(node)) > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11)
            draws.append(F.struct((F.log((bits + F.lit(0.5)) * F.lit(2.0 ** -53)) / F.lit(weight)).alias("draw"),
                                  F.lit(name).alias("name")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["name"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The key's shard."""

    def descend(children: dict, depth: int) -> Column:
        if depth == 0:
            return _winner(key, children)
        chosen, (first, *rest) = _winner(key, children), children
        out = descend(children[first], depth - 1)
        for name in rest:
            out = F.when(chosen == name, descend(children[name], depth - 1)).otherwise(out)
        return out

    return descend(tree, 2)


def number_in_shards(rows: DataFrame, key: str, chunks: int = 1024) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each value of ``shard``, without gaps.

    Each shard's rows are cut into ``chunks`` by a hash of the key and numbered
    there; the chunk's first number comes from counts of at most ``chunks``
    rows per shard, so no task sees a whole shard.
    """
    chunk = F.pmod(F.xxhash64(key, F.lit("chunk")), F.lit(chunks)).alias("chunk")
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.select("shard", chunk).groupBy("shard", "chunk").count()
              .select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("shard", "chunk").orderBy(*(c for c in [key, *rows.columns] if c != "shard"))
    return (rows.select("*", chunk).withColumn("place", F.row_number().over(inside))
            .join(F.broadcast(starts), ["shard", "chunk"])
            .withColumn("slot", F.col("start") + F.col("place") - 1).drop("chunk", "place", "start"))


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Every document with its size, shard and slot, and its shard if there were one more.

    The size is the text's length in UTF-8 bytes (null: none) plus 16 for the
    row itself; ``text_crc32`` lets a copy of the shard be checked.
    """
    tree = even_tree(shards)
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).cast("int").alias("shard"),
        shard_of(F.col("doc_id"), grown(tree, shards)).cast("int").alias("grown_shard"))
    return number_in_shards(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
