"""Quality scores from pairwise preferences (a Bradley-Terry model).

Each labelled good text is preferred to each labelled bad one.  The model is
linear, and its weights minimise the logistic loss on the difference between
the features of the preferred text and those of the other.  The scores have no
natural zero, so a threshold is set at a quantile of the scores.

Features describe form, not topic: the shares of the text's words that have a
given shape (letter case and the signs around the letters), hashed to 512
columns, how much of the text repeats itself, and its length.  For null and
empty texts all of them are 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tidepool.llm.text import KEPT_WORDS

SHAPES = 508
COLUMNS = SHAPES + 4
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")


class Shapes(dict):
    """Feature column of a word's shape, such as ``A`` + ``!!`` for ``STOP!!``."""

    def __missing__(self, word: str) -> int:
        kind = "A" if len(word) > 2 and word.isupper() else "a"
        shape = _DIGITS.sub("0", _LETTERS.sub(kind, word))[:12]
        column = xxhash.xxh3_64_intdigest(shape.encode("utf-8", "replace")) % SHAPES
        if len(self) < KEPT_WORDS:
            self[word] = column
        return column

    def features(self, text: str | None) -> np.ndarray:
        found = (text or "").split()
        columns = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        x = np.sqrt(np.bincount(columns, minlength=COLUMNS) / max(1, len(found)))
        if found:
            lines = text.split("\n")
            x[SHAPES:] = (len(set(found)) / len(found), sum(map(eq, found, found[1:])) / len(found),
                          len(set(lines)) / len(lines), np.log1p(len(found)) / 10)
        return x


def fit(texts: list[str], labels: list[int], pairs: int = 50_000, steps: int = 200, rate: float = 0.3,
        decay: float = 1e-4, seed: int = 1) -> np.ndarray:
    """Weights of the features, from ``pairs`` random (good, bad) pairs of the given texts.

    Without texts of both labels there are no preferences and all weights are 0.
    """
    shapes, y = Shapes(), np.asarray(labels, int)
    good, bad = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    w = np.zeros(COLUMNS)
    if not len(good) or not len(bad):
        return w
    x = np.stack([shapes.features(t) for t in texts])
    rng = np.random.default_rng(seed)
    better, worse = rng.choice(good, pairs), rng.choice(bad, pairs)
    squares = np.full(COLUMNS, 1e-8)
    for _ in range(steps):
        s = x @ w
        pull = 1 / (1 + np.exp(np.clip(s[better] - s[worse], -35, 35))) / pairs
        share = np.bincount(better, pull, len(x)) - np.bincount(worse, pull, len(x))
        step = share @ x - decay * w
        squares += step ** 2
        w += rate * step / np.sqrt(squares)
    return w


def train(sample: DataFrame, **settings) -> np.ndarray:
    """Fit on a bounded frame of (text, label), which the driver reads row by row."""
    texts, labels = [], []
    for row in sample.toLocalIterator():
        texts.append(row.text)
        labels.append(row.label)
    return fit(texts, labels, **settings)


def strength(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, strength) for every row of ``documents``: higher is better, on no fixed scale."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Shapes()
        for batch in batches:
            values = [float(shapes.features(t.as_py()) @ weights) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.float64())], ["doc_id", "strength"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, strength double")
