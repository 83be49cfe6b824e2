"""Runs of repeated words: stretches in which a piece of text comes several times on end.

A run is a stretch of words with a smallest period: words that many places apart
are equal, and no neighbouring word continues the stretch.  Two equal pieces of a
text that can't both be extended to the left or to the right are a maximal pair.
If its halves are so close that they overlap by enough, the stretch that they
cover together is a run, and every run is found in this way.

The pairs come from the tree of the text's suffixes.  Suffixes with a longer
common beginning are joined first, so each join is a node of the tree, from the
bottom up.  A node keeps its places in text order, each with the class of the word
to its left.  Where two nodes are joined, their words to the right differ, so
neighbouring places of different classes are a maximal pair.  Places that belong
to a run's shortest pair are always neighbours, hence only these are looked at.

Texts in which no beginning of a run is repeated, which are most, need no tree.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.text import mix

Run = tuple[int, int, int]


def _suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their suffixes, and how many words each suffix shares with the next.

    Ranks of pieces of one, two, four ... words are made from those of half the length.
    """
    n, ranks = len(words), [np.append(words, -1)]
    while True:
        last, half = ranks[-1], 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)
        after[:max(0, n - half)] = last[half:n] + 1
        distinct, rank = np.unique(last[:n] * np.int64(n + 2) + after, return_inverse=True)
        ranks.append(np.append(rank, -1))
        if len(distinct) == n:
            break
    order = np.argsort(ranks[-1][:n])
    one, two = order[:-1].copy(), order[1:].copy()
    for k in range(len(ranks) - 1, -1, -1):
        same = ranks[k][one] == ranks[k][two]
        one[same] += 1 << k
        two[same] += 1 << k
    return order, one - order[:-1]


def find_runs(words: np.ndarray, least_words: int = 6, times: int = 4) -> list[Run]:
    """(start, length, period) of every run with at least ``least_words`` words and ``times`` periods, by start.

    ``words`` has a number from 0 for each word, equal for equal words.  ``times`` is 2 at least.
    """
    shortest = min(max(least_words, times * q) - q for q in range(1, least_words + 1))
    if len(words) <= shortest:
        return []
    pieces = np.zeros(len(words) - shortest + 1, np.uint64)
    for k in range(shortest):
        pieces = mix(pieces + words[k:k + len(pieces)].astype(np.uint64) + np.uint64(1))
    pieces.sort()
    if not (pieces[1:] == pieces[:-1]).any():
        return []
    order, shared = _suffixes(words)
    left = [-1, *words[:-1].tolist()]
    joins = np.flatnonzero(shared >= shortest)
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    # A node is a range of ``order``; its places are known at both ends of the range.
    first, last, places = {}, {}, order.tolist()
    found: dict[tuple[int, int], int] = {}
    for r, length in zip(joins.tolist(), shared[joins].tolist()):
        low, one = last.pop(r, None) or (r, [places[r]])
        high, two = first.pop(r + 1, None) or (r + 1, [places[r + 1]])
        few, many = (one, two) if len(one) < len(two) else (two, one)
        spots = [bisect(many, i) for i in few]
        for i, spot in zip(few, spots):
            for j in many[max(0, spot - 1):spot + 1]:
                apart = abs(i - j)
                if apart * (times - 1) <= length and apart + length >= least_words and left[i] != left[j]:
                    run = min(i, j), length + apart
                    found[run] = min(apart, found.get(run, apart))      # the others are multiples of the period
        for i, spot in zip(reversed(few), reversed(spots)):
            many.insert(spot, i)
        first[low], last[high] = (high, many), (low, many)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(documents: DataFrame, least_words: int = 6, times: int = 4) -> DataFrame:
    """(doc_id, runs, text) for every row: its runs, and its text with each run cut to its first period.

    Words are separated by white space in the sense of ASCII and compared exactly.
    The words that stay are joined by one space.  A word that several runs hold
    stays only if it is in the first period of each.  A null or empty text has no
    runs and gives an empty text; rows may repeat, and other columns play no part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                number: dict[bytes, int] = {}
                found = find_runs(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words)), least_words, times)
                if found:
                    stays = np.ones(len(words), bool)
                    for start, length, period in found:
                        stays[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "runs", "text"])

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    return documents.selectExpr("doc_id", "cast(text as binary) as text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def digests(collapsed: DataFrame) -> DataFrame:
    """One row per row of ``collapse``: its most repeated run, and SHA-256 digests of all runs and of the text.

    The most repeated run has the highest length for its period, then the least
    start, then the least period; its columns are null without runs.
    """
    # Fractions are compared by their products, so that no rounding decides.
    best = F.expr("""reduce(runs, cast(null as struct<start: long, length: long, period: long>), (a, b) ->
        if(a is null or b.length * a.period > a.length * b.period, b, a))""")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapsed.select("doc_id", "runs", "text", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
