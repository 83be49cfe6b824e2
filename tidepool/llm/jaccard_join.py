"""Exact similarity join of texts on word shingles, with prefix filters under several token orders.

A text is the set of its runs of ``words`` words.  Two texts link when their
sets' Jaccard similarity reaches ``percent``.  Sets that similar share a token
among the first few of any order of all tokens, so:

1. Texts with equal sets are joined first and go on as one.
2. Tokens are ordered by how often they occur in all texts, rare ones first: the
   first order tells frequencies apart finely, the others coarsely, and tokens of
   a class stand in a random order of their own.  Frequencies are estimated by a
   table of counters with a fixed size.
3. Texts that share a token of their prefixes form a group, and its most
   ordinary text is the group's pivot.  Somewhat longer prefixes must share more
   than one token, so texts that meet others in too few tokens drop out.  Only texts that have a group under every
   order go on, and two texts are compared only if they share one under each.
4. Every text is compared with its pivots.  What is left are pairs in which at
   least one text is not linked to the pivot.  These can only link if most of
   their differences from the pivot are the same, so they are found by a second
   prefix filter on the differences that several texts have.  Thus a group of thousands of near copies costs about as
   many comparisons as it has members, not the square of it.

Every pair that links is found or is already connected through a pivot, so
connected components are exact.  Null and empty texts have no tokens and link
with nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.components import connected
from tidepool.llm.text import WordHashes, mix, shingles
from tidepool.session import materialize

#: Counters of the frequency table, and the part of it that travels in one row.
COUNTERS = 1 << 23
_SLICE = 1 << 19
#: Linked texts must share one prefix token and one more for every so many tokens of the smaller set.
SHARED = 25
#: A set with more than one in so many rows is reduced to one row before anything is grouped by token.
HOT_SETS = 10_000
#: Most document ids that are sent to all executors instead of being joined by a shuffle.
SENT_IDS = 1_000_000


def set_digests(texts: DataFrame, words: int) -> DataFrame:
    """(doc_id, n, same): size and hash of each text's set; and, in further rows, (slice, counts): how often tokens occur.

    Counts cover all tokens of all texts; a token's counter is its hash modulo ``COUNTERS``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            sizes, same = [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), words, hashes)
                np.add.at(counts, (found % np.uint64(COUNTERS)).astype(np.int64), 1)
                sizes.append(len(found))
                same.append(xxhash.xxh3_128_digest(found.tobytes()))
            none = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                                              none.cast(pa.int32()), none.cast(pa.binary())], names)
        packed = [zlib.compress(s.tobytes(), 1) for s in counts.reshape(-1, _SLICE)]
        none = pa.nulls(len(packed))
        yield pa.RecordBatch.from_arrays([none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.binary()),
                                          pa.array(range(len(packed)), pa.int32()), pa.array(packed, pa.binary())], names)

    names = ["doc_id", "n", "same", "slice", "counts"]
    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, same binary, slice int, counts binary")


def token_frequencies(slices: DataFrame) -> np.ndarray:
    """About four times the binary logarithm of each counter: one byte per counter, whatever the input."""
    def add(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in rows:
            for k, counts in zip(batch["slice"], batch["counts"]):
                total[k] = total.get(k, 0) + np.frombuffer(zlib.decompress(counts), np.uint32).astype(np.uint64)
        yield pd.DataFrame({"slice": list(total), "counts": [np.uint8(4 * np.log2(1.0 + t)).tobytes() for t in total.values()]})

    sums = slices.repartition(COUNTERS // _SLICE, "slice").mapInPandas(add, "slice int, counts binary")
    found = {row.slice: row.counts for row in sums.collect()}
    return np.frombuffer(b"".join(found.get(k, bytes(_SLICE)) for k in range(COUNTERS // _SLICE)), np.uint8)


def prefixes(texts: DataFrame, frequency: np.ndarray, often: dict[bytes, int], words: int, percent: int, orders: int) -> DataFrame:
    """(doc_id, n, prefix0, prefix1, ...): set size, and first tokens under each order.

    ``often`` has the sets of which there are many copies; only the document named there gets a row.
    """
    shared = texts.sparkSession.sparkContext.broadcast((frequency, often))
    names = ["doc_id", "n", *(f"prefix{k}" for k in range(orders))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, (frequency, often) = WordHashes(), shared.value
        for batch in batches:
            ids, sizes, firsts = [], [], [[] for _ in range(orders)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(text.as_py(), words, hashes)
                n = len(found)
                if not n or often.get(xxhash.xxh3_128_digest(found.tobytes()), doc_id) != doc_id:
                    continue
                ids.append(doc_id)
                sizes.append(n)
                length = n - -(-percent * n // 100) + 1 + n // SHARED
                rarity = frequency[(found % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
                for k in range(orders):
                    rank = (rarity >> np.uint64(3 if k else 0)) << np.uint64(56) | mix(found + np.uint64(k + 1)) >> np.uint64(8)
                    firsts[k].append(found[np.argsort(rank)[:length]].view(np.int64))
            lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, f)], dtype=np.int32), np.concatenate(f) if f else np.empty(0, np.int64))
                     for f in firsts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], names)

    schema = "doc_id long, n long" + "".join(f", prefix{k} array<long>" for k in range(orders))
    return texts.select("doc_id", "text").mapInArrow(run, schema)


def token_sets(texts: DataFrame, words: int) -> DataFrame:
    """(doc_id, tokens) of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(t.as_py(), words, hashes).view(np.int64) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "tokens"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens array<long>")


def _groups(firsts: DataFrame, prefix: str, percent: int) -> DataFrame:
    """(doc, pivot): texts that share a token of this prefix with another text of about their size, and the
    text that holds it earliest.

    Linked sets differ in size by less than a factor of 100 / percent.  Sizes are cut into bands of that width,
    and each text is in its own band and the next, so linked texts share one.
    """
    n, token, near = F.shiftright("both", 32), Window.partitionBy("token"), Window.partitionBy("token", "band")
    band = F.floor(F.log(n) / F.lit(np.log(100 / percent) if percent < 100 else 1.0))
    needed = 1 + F.floor(F.floor(n * percent / 100) / SHARED)
    # Size and place travel as one number, as these are the most rows of all steps.
    return (firsts.select("doc_id", "n", F.posexplode(prefix).alias("place", "token"))
            .select(F.col("doc_id").alias("doc"), (F.shiftleft("n", 32) + F.col("place")).alias("both"), "token")
            .withColumn("size", F.count("*").over(token)).where("size > 1")
            .withColumn("band", F.explode(F.array(band, band + 1)))
            .select("doc", "both", "band", F.min(F.struct(F.col("both").bitwiseAND(2**32 - 1), "doc")).over(near)["doc"].alias("pivot"),
                    F.count("*").over(near).alias("size")).where("size > 1")
            .withColumn("found", F.count("*").over(Window.partitionBy("doc", "band"))).where(F.col("found") >= needed)
            .select("doc", "pivot").distinct())


def _similar(n: Column, m: Column, apart: Column, percent: int) -> Column:
    """Whether sets of n and m tokens that differ in ``apart`` tokens reach the similarity."""
    return 100 * (n + m - apart) >= percent * (n + m + apart)


def _only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose doc_id is in ``ids``, which is stored; it is sent to all executors only if it is small."""
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", "left_semi")


def _shared_differences(members: DataFrame, percent: int, orders: int) -> DataFrame:
    """(pivot, doc, linked, groups1, ..., token, place, probe, index): the differences from the pivot by which members can meet.

    Tokens in which only one member differs from the pivot can't be shared, though they keep texts apart.  Those in
    which the same members differ go on as one, named by these members.  Each member's tokens are ordered, rare ones
    first, and ``place`` is the number of tokens before.  Linked members share one at ``probe`` or before it, or at
    ``index`` if the other isn't linked to the pivot.  Most members have too few shared tokens for either and drop out.
    """
    own, both, less = F.size("delta"), 100 + percent, 100 - percent
    least = F.greatest(F.lit(1), -F.floor((less * (F.col("n") + F.col("m")) - own * both) / 200))
    # The other text is further from the pivot than linked texts are, so more than half of the differences must be shared.
    most = F.greatest(least, F.floor((own * both - less * (F.col("n") - F.col("m"))) / (2 * both)) + 1)
    tokens = members.select("pivot", "doc", F.explode("delta").alias("token"))
    alike = tokens.groupBy("pivot", "token").agg(F.count("*").alias("often"), F.bit_xor(F.xxhash64("doc")).alias("alike")).where("often > 1")
    shared = tokens.join(alike, ["pivot", "token"]).groupBy("pivot", "doc", "often", F.col("alike").alias("token")).agg(F.count("*").alias("weight"))
    text = Window.partitionBy("pivot", "doc")
    placed = shared.select("pivot", "doc", "token", F.sum("weight").over(text).alias("all"), (
        F.sum("weight").over(text.orderBy("often", "token").rowsBetween(Window.unboundedPreceding, 0)) - F.col("weight")).alias("place"))
    needs = members.select("pivot", "doc", "linked", *(f"groups{k}" for k in range(1, orders)), least.alias("least"), most.alias("most"))
    found = placed.join(needs, ["pivot", "doc"]).withColumns({"probe": F.col("all") - F.col("least"), "index": F.col("all") - F.col("most")})
    return found.where("place <= index or (not linked and place <= probe)").drop("all", "least", "most")


def links(texts: DataFrame, firsts: DataFrame, copies: DataFrame, words: int, percent: int, orders: int) -> DataFrame:
    """(u, v): linked pairs that connect whatever links connect.

    ``copies`` has (doc, first) for texts whose set another text stands for.
    """
    spark, groups = texts.sparkSession, None
    for k in range(orders):
        some = firsts if groups is None else _only(firsts, materialize(spark, groups.select(F.col("doc").alias("doc_id")).distinct(), "join-left"))
        other = _groups(some, f"prefix{k}", percent)
        if groups is None:
            groups = materialize(spark, other, "join-groups")
            continue
        # Keep members that share a group under this order, too, with another member of the same group.
        shared = F.count("*").over(Window.partitionBy("pivot", "other"))
        both = groups.join(other.toDF("doc", "other"), "doc").withColumn("shared", shared).where("shared > 1")
        kept = [c for c in groups.columns if c not in ("doc", "pivot")]
        groups = materialize(spark, both.groupBy("doc", "pivot").agg(*(F.first(c).alias(c) for c in kept),
                                                                     F.collect_set("other").alias(f"groups{k}")), "join-groups")
    groups = groups.join(copies, "doc", "left_anti")
    groups = materialize(spark, groups.join(copies.toDF("pivot", "first"), "pivot", "left")
                         .withColumn("pivot", F.coalesce("first", "pivot")).groupBy("doc", "pivot")
                         .agg(F.count("*").alias("pivots"), *(F.array_distinct(F.flatten(F.collect_list(f"groups{k}"))).alias(f"groups{k}")
                                                              for k in range(1, orders))).drop("pivots"), "join-filtered")
    involved = materialize(spark, groups.where("doc != pivot").select(F.explode(F.array("doc", "pivot")).alias("doc_id")).distinct(), "join-involved")
    sets = materialize(spark, token_sets(_only(texts, involved), words), "join-sets")
    x, c = sets.toDF("doc", "x"), sets.toDF("pivot", "c")
    added, removed = F.array_except("x", "c"), F.array_except("c", "x")
    members = groups.where("doc != pivot").withColumn("members", F.count("*").over(Window.partitionBy("pivot")))
    delta = F.concat(added, removed)
    apart = materialize(
        spark, members.join(x, "doc").join(c, "pivot")
        .select(*members.columns, F.size("x").alias("n"), F.size("c").alias("m"),
                _similar(F.size("x"), F.size("c"), F.size(delta), percent).alias("linked"), F.when(F.col("members") > 1, delta).alias("delta")),
        "join-apart")
    to_pivot = apart.where("linked").select(F.col("doc").alias("u"), F.col("pivot").alias("v"))

    # Pairs of members with at least one that isn't linked to the pivot.
    loose = apart.where("members > 1 and not linked").select("pivot").distinct()
    tokens = materialize(spark, _shared_differences(apart.join(loose, "pivot", "left_semi"), percent, orders), "join-tokens")
    a, b = tokens.where("not linked and place <= probe").alias("a"), tokens.where("place <= index").alias("b")
    meet = (F.col("a.pivot") == F.col("b.pivot")) & (F.col("a.token") == F.col("b.token")) & (F.col("a.doc") != F.col("b.doc"))
    for k in range(1, orders):
        meet &= F.arrays_overlap(f"a.groups{k}", f"b.groups{k}")
    pairs = a.join(b, meet).select("a.pivot", F.least("a.doc", "b.doc").alias("u"), F.greatest("a.doc", "b.doc").alias("v"))
    pairs = materialize(spark, pairs.distinct(), "join-pairs")
    one = apart.select("pivot", F.col("doc").alias("u"), F.col("n").alias("nu"), F.col("delta").alias("du"))
    two = apart.select("pivot", F.col("doc").alias("v"), F.col("n").alias("nv"), F.col("delta").alias("dv"))
    differ = F.size("du") + F.size("dv") - 2 * F.size(F.array_intersect("du", "dv"))
    between = pairs.join(one, ["pivot", "u"]).join(two, ["pivot", "v"]).where(_similar(F.col("nu"), F.col("nv"), differ, percent))
    return to_pivot.union(between.select("u", "v"))


def similar_texts(documents: DataFrame, words: int = 3, percent: int = 90, orders: int = 2) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row; the component's id is the least doc_id reachable by links.

    Rows with equal doc_id count as one text with several forms.  A row with a
    null doc_id is returned with a null component and takes no part.
    """
    spark, form = documents.sparkSession, F.xxhash64("text")
    several = materialize(spark, documents.where("doc_id is not null").groupBy("doc_id").agg(F.min(form).alias("own"), F.max(form).alias("other"))
                          .where("own != other").select("doc_id", "own"), "join-forms")
    if several.isEmpty():
        return _similar_texts(documents, None, words, percent, orders)
    # Each further form is joined under a key of its own, which is linked to its document.
    keyed = documents.select("doc_id", "text").join(several, "doc_id", "left").select(
        F.when(F.col("own") != form, F.xxhash64("doc_id", form)).otherwise(F.col("doc_id")).alias("key"), "doc_id", "text")
    forms = materialize(spark, keyed.where("key != doc_id").select("key", "doc_id").distinct(), "join-keys")
    found = materialize(spark, _similar_texts(keyed.select(F.col("key").alias("doc_id"), "text"), forms, words, percent, orders), "join-found")
    named = found.withColumnRenamed("doc_id", "key").join(forms, "key", "left").withColumn("doc_id", F.coalesce("doc_id", "key"))
    least = named.groupBy("component_id").agg(F.min("doc_id").alias("least"))
    return named.join(least, "component_id", "left").select("doc_id", "n_shingles", F.col("least").alias("component_id"))


def _similar_texts(documents: DataFrame, linked: DataFrame | None, words: int, percent: int, orders: int) -> DataFrame:
    """As similar_texts, for one text per doc_id; ``linked`` has pairs of ids that belong together whatever their texts."""
    spark, texts = documents.sparkSession, documents.where("doc_id is not null")
    digests = materialize(spark, set_digests(documents, words), "join-digests")
    table = digests.where("slice is null").drop("slice", "counts")
    same = materialize(spark, table.where("n > 0 and doc_id is not null").groupBy("same")
                       .agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1"), "join-same")
    # Sets that make up more than one row in HOT_SETS: there are fewer than HOT_SETS of them.
    often = {bytes(r["same"]): r["first"] for r in same.where(F.col("rows") > table.count() / HOT_SETS).select("same", "first").collect()}
    copies = materialize(spark, table.join(same, "same").where("doc_id != first").select(F.col("doc_id").alias("doc"), "first").distinct(),
                         "join-copies")
    frequency = token_frequencies(digests.where("slice is not null").select("slice", "counts"))
    firsts = materialize(spark, prefixes(texts, frequency, often, words, percent, orders), "join-prefixes")
    edges = links(texts, firsts, copies, words, percent, orders).union(copies)
    component = connected(edges.union(linked) if linked else edges)
    return (table.select("doc_id", F.col("n").alias("n_shingles")).join(component, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
