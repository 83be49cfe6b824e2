"""Fixed-size text fingerprints by one-permutation MinHash.

Each five-word shingle of a text is hashed once: the hash picks one of 256
bins and a value, and a bin keeps its least value.  An empty bin takes the
value of a bin that a fixed series of draws reaches first (optimal
densification), so that short texts compare as reliably as long ones.  Only
the lowest four bits of each value are stored, 128 bytes in all; the estimate
of likeness allows for the bits that agree by chance.

Equal texts have equal fingerprints.  A text without words, or null, has the
fingerprint ``""``, which is like another empty one and unlike all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.text import WordHashes, mix, shingles

BINS = 256
BITS = 4
_LOW = np.uint64((1 << BITS) - 1)


def _draws(first: int, last: int) -> np.ndarray:
    """Bins that attempts ``first`` to ``last`` of each bin look at, one row per attempt."""
    n = np.arange(first * BINS, last * BINS, dtype=np.uint64).reshape(-1, BINS)
    return (mix(n + np.uint64(1)) % np.uint64(BINS)).astype(np.int64)


class Fingerprinter:
    def __init__(self, words: int = 5):
        self.words = words
        self.hashes = WordHashes()
        self.draws = [_draws(0, 16), _draws(16, 256), _draws(256, 8192)]

    def __call__(self, text: str | None) -> str:
        found = shingles(text, self.words, self.hashes)
        if not len(found):
            return ""
        bins = (found % np.uint64(BINS)).astype(np.int64)
        least = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, bins, found // np.uint64(BINS))
        full = np.zeros(BINS, bool)
        full[bins] = True
        source = np.where(full, np.arange(BINS), -1)
        for draws in self.draws:
            empty = np.flatnonzero(source < 0)
            if not len(empty):
                break
            hit = full[draws[:, empty]]
            first = hit.argmax(0)
            reached = hit[first, np.arange(len(empty))]
            source[empty[reached]] = draws[first, empty][reached]
        source[source < 0] = np.flatnonzero(full)[0]
        low = (least[source] & _LOW).astype(np.uint8)
        return (low[::2] << BITS | low[1::2]).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated Jaccard similarity of two texts' shingles, from 0 to 1."""
    if not a or not b:
        return float(a == b)
    x = np.frombuffer(bytes.fromhex(a), np.uint8) ^ np.frombuffer(bytes.fromhex(b), np.uint8)
    equal = (np.count_nonzero(x >> BITS == 0) + np.count_nonzero(x & int(_LOW) == 0)) / BINS
    chance = 2.0 ** -BITS
    return max(0.0, (equal - chance) / (1 - chance))


def edit(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the start of another."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


def _followed(documents: DataFrame, parts: int) -> DataFrame:
    """Documents in parts by descending doc_id; at the end of each part stands the document that follows it.

    The bounds are ids of the table, so the document that follows a part's
    last one is known to be the bound below it, and only that one is copied.
    """
    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                             F.coalesce("doc_id", F.lit(-2**63)).cast("long").alias("key"))
    found = keyed.agg(F.percentile_approx("key", [k / parts for k in range(1, parts)] or [0.5], 100 * parts).alias("inner"),
                      F.max("key").alias("last")).first()
    bounds = np.unique(np.array([*(found.inner or []), *([] if found.last is None else [found.last])], np.int64))

    @F.pandas_udf("array<struct<part:int,tail:boolean>>")
    def place(keys: pd.Series) -> pd.Series:
        at = np.searchsorted(bounds, keys.to_numpy())
        bound = bounds[at] == keys.to_numpy()
        return pd.Series([[(int(p), False), (int(p + 1) % len(bounds), True)] if b else [(int(p), False)]
                          for p, b in zip(at, bound)])

    return (keyed.select("doc_id", "key", "text", F.explode(place("key")).alias("at"))
            .select("doc_id", "text", "key", "at.part", "at.tail")
            .repartition("part").sortWithinPartitions("part", "tail", F.desc("key"), "text"))


def compare_edits(documents: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprints of every text and of the text as ``edit`` changes it with the next document.

    The next document is that with the next lower doc_id; after the lowest
    comes the highest.  Rows with equal doc_id follow each other by text; a
    null doc_id is the lowest.
    """
    parts = parts or 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        fingerprint = Fingerprinter()
        part, held, done = None, None, []

        def compared(text_of, following):
            doc_id, text, mark = text_of
            edited = edit(text, following[1])
            edited_mark = fingerprint(edited)
            done.append((doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), mark, edited_mark,
                         likeness(mark, edited_mark), likeness(mark, following[2])))

        for batch in batches:
            for doc_id, text, at, tail in zip(*(batch.column(i) for i in range(4))):
                at, tail, text = at.as_py(), tail.as_py(), text.as_py()
                if at != part:
                    part, held = at, None
                if tail and held is None:
                    continue            # a second copy of the bound's id
                row = (doc_id.as_py(), text, fingerprint(text))
                if held is not None:
                    compared(held, row)
                held = None if tail else row
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*done)) or [[]] * len(kinds), kinds)],
                                             names)
            done.clear()

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, ["long", "long", "string", "string", "string", "double", "double"]))
    return _followed(documents, parts).select("doc_id", "text", "part", "tail").mapInArrow(run, schema)
