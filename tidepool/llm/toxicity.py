"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its terms: words in lower case without the punctuation
around them, and their first four to eight bytes, which inflected forms share.
Terms are hashed to 2^20 numbers.  Besides a weight per term the model has
a short vector per term, and the product of two vectors is the weight of the
pair, so that two terms can count for more together than their sum.

The model is fitted on a bounded sample and has a bounded size; every text is
scored whole, inside Spark's tasks.  Null and empty texts get the score of a
text without known terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tidepool.llm.text import KEPT_WORDS, WordHashes, shingles, words
from tidepool.session import materialize

HASHED_TERMS = 1 << 20
AROUND = b"".join(bytes([c]) for c in range(33, 127) if not chr(c).isalnum())


class Terms(dict):
    """Places of a raw word's terms in the model, without those it doesn't know."""

    def __init__(self, places: np.ndarray | None = None):
        self.places = places

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        term = word.strip(AROUND)
        terms = (term, *(b"^" + term[:n] for n in range(4, min(8, len(term)) + 1))) if term else ()
        found = tuple(xxhash.xxh3_64_intdigest(t) % HASHED_TERMS for t in terms)
        if self.places is not None:
            found = tuple(p for p in map(self.places.item, found) if p >= 0)
        if len(self) < KEPT_WORDS:
            self[word] = found
        return found

    def of(self, text: str | None) -> np.ndarray:
        found = set(chain.from_iterable(map(self.__getitem__, set(words(text)))))
        return np.sort(np.fromiter(found, np.int64, len(found)))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _total(values: np.ndarray, by: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(by, values, size)


def _in_pairs(found: list[np.ndarray], y: np.ndarray, apart: np.ndarray, often: float = 0.1, chance: float = 0.01) -> np.ndarray:
    """Which terms change another term's share of label 1 more than their own shares explain.

    ``found`` has the term numbers of each text.  The other term is one of ``apart``, which stand out by themselves,
    or one in more than ``often`` of the texts.  By Bernstein's bound, all pairs together yield a false one with a
    probability of ``chance``.
    """
    size, mean = len(apart), y.mean()
    text, term = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found]), np.concatenate(found)
    seen, toxic = np.bincount(term, minlength=size), np.bincount(np.concatenate([f for f, label in zip(found, y) if label]), minlength=size)
    share = (toxic + mean) / (seen + 1)
    odds = np.log(share / (1 - share)) - np.log(mean / (1 - mean))
    others, paired = np.flatnonzero(apart | (seen > often * len(found))), np.zeros(size, bool)
    holders, ends = text[np.argsort(term, kind="stable")], np.cumsum(seen)
    del text, term
    bound = np.log(2 * size * max(1, len(others)) / chance)
    for k in others:
        texts = holders[ends[k] - seen[k]:ends[k]]
        hits, rest = (np.bincount(np.concatenate([np.empty(0, np.int32), *(found[i] for i in texts if y[i] == label)]), minlength=size) for label in (1, 0))
        both = hits + rest
        expected = _sigmoid(np.log(mean / (1 - mean)) + odds[k] + odds)
        needed = bound / 3 + np.sqrt(bound ** 2 / 9 + 2 * bound * both * expected * (1 - expected))
        stands_out = np.abs(hits - both * expected) >= needed
        stands_out[k] = False
        paired |= stands_out
        paired[k] |= stands_out.any()
    return paired


@dataclass
class FactorizationMachine:
    """places: model row of each hashed term, or -1; weights: per row; factors: per row a vector."""

    bias: float
    places: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray) -> float:
        """Probability of label 1 for a text with these model rows."""
        v = self.factors[rows]
        pairs = (v.sum(0) ** 2).sum() - (v ** 2).sum()
        return float(_sigmoid(self.bias + self.weights[rows].sum() + pairs / 2))


def _example(text: str | None, terms: Terms, hashes: WordHashes) -> tuple[int, np.ndarray]:
    """A number that copies of a text share, exact or nearly always near ones, and the text's terms."""
    pieces = shingles(text, 5, hashes)
    return int(pieces[:1].view(np.int64)[0]) if len(pieces) else -1, terms.of(text).astype(np.int32)


def fit(texts: list[str], labels: list[int], **settings) -> FactorizationMachine:
    """Fit to texts at hand; see ``fit_terms``."""
    terms, hashes = Terms(), WordHashes()
    return fit_terms(((*_example(text, terms, hashes), label) for text, label in zip(texts, labels)), **settings)


def fit_terms(examples: Iterable[tuple[int, np.ndarray, int]], rank: int = 4, epochs: int = 8, least_texts: int = 4, deviation: float = 4.0,
              batch: int = 128, rate: float = 0.1, decay: float = 1e-3, seed: int = 1) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss, to (copy, terms, label) of each text.

    Copies of a text, exact or near, count once.  The model has the terms that
    at least ``least_texts`` texts hold and whose share of label 1 differs from
    the sample's by ``deviation`` standard errors, alone or more clearly in a
    pair; the many others would only learn the sample by heart.  Without texts every score is 0.5; with a single
    label, close to it.
    """
    copies, found, y = set(), [], []
    for copy, terms, label in examples:
        if copy not in copies:
            copies.add(copy)
            found.append(terms)
            y.append(label)
    y = np.asarray(y, np.float64)
    seen, toxic = np.zeros(HASHED_TERMS), np.zeros(HASHED_TERMS)
    for rows, label in zip(found, y):
        seen[rows] += 1
        toxic[rows] += label
    mean = y.mean() if len(y) else 0.0
    apart = np.abs(toxic - seen * mean) >= deviation * np.sqrt(seen * mean * (1 - mean))
    known = np.flatnonzero(seen >= least_texts) if 0 < mean < 1 else np.empty(0, int)
    if len(known):
        places = np.full(HASHED_TERMS, -1, np.int32)
        places[known] = np.arange(len(known))
        known = known[apart[known] | _in_pairs([p[p >= 0] for p in (places[t] for t in found)], y, apart[known])]
    places = np.full(HASHED_TERMS, -1, np.int32)
    places[known] = np.arange(len(known))
    found = [p[p >= 0] for p in (places[t] for t in found)]
    rng = np.random.default_rng(seed)
    n, share = len(known), (y.sum() + 0.5) / (len(y) + 1)
    model = FactorizationMachine(float(np.log(share / (1 - share))), places, np.zeros(n), rng.normal(0, 0.01, (n, rank)))
    if not n:
        return model
    w, v, gw, gv, gb = model.weights, model.factors, np.full(n, 1e-6), np.full((n, rank), 1e-6), 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(found))
        for some in np.split(order, range(batch, len(order), batch)):
            size = np.array([len(found[i]) for i in some])
            text, col = np.repeat(np.arange(len(some)), size), np.concatenate([found[i] for i in some])
            here = v[col]
            sums = np.stack([_total(here[:, k], text, len(some)) for k in range(rank)], 1)
            pairs = (sums ** 2).sum(1) - _total((here ** 2).sum(1), text, len(some))
            miss = (_sigmoid(model.bias + _total(w[col], text, len(some)) + pairs / 2) - y[some]) / len(some)
            step = _total(miss[text], col, n)
            gw += step ** 2
            w -= rate * step / np.sqrt(gw)
            for k in range(rank):
                step = _total(miss[text] * (sums[text, k] - here[:, k]), col, n)
                gv[:, k] += step ** 2
                v[:, k] -= rate * step / np.sqrt(gv[:, k])
            w *= 1 - decay
            v *= 1 - decay
            gb += miss.sum() ** 2
            model.bias -= rate * miss.sum() / np.sqrt(gb)
    return model


def train(sample: DataFrame, **settings) -> FactorizationMachine:
    """Fit on a bounded frame of (text, label).  Texts become terms in Spark's tasks, and the driver reads only these."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, hashes = Terms(), WordHashes()
        for batch in batches:
            copies, found = zip(*(_example(t.as_py(), terms, hashes) for t in batch.column(0))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(copies, pa.int64()), pa.array([f.tobytes() for f in found], pa.binary()), batch.column(1)],
                                             ["copy", "terms", "label"])

    found = sample.selectExpr("text", "cast(label as int) as label").mapInArrow(run, "copy long, terms binary, label int")
    rows = materialize(sample.sparkSession, found, "toxicity-terms").toLocalIterator()      # stored, as partitions are read one by one
    return fit_terms(((r["copy"], np.frombuffer(r["terms"], np.int32), r["label"]) for r in rows), **settings)


def score(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score) for every row of ``documents``, score from 0 to 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        terms = Terms(model.places)
        for batch in batches:
            scores = [model.score(terms.of(t.as_py())) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
