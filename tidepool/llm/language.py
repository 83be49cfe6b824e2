"""The language of texts, by character language models with interpolated Kneser-Ney smoothing.

Each language has a model of how its characters follow each other.  The model whose
cross-entropy per character is lowest names the text's language.  A text that is
unlikelier than nearly all known texts of that language and length is rejected.

Texts are read in lower case, with one space for whatever isn't a letter.  All
labelled texts are counted, in Spark: pieces of ``ORDER`` characters by how often
they occur, and shorter ones by how many characters they follow, which is what
makes the smoothing good.  A model is then a sorted array of hashed pieces for each
length, with what a piece adds to the probability of its last character, and one
of hashed contexts, with the weight of the next shorter context.

Pieces that make up less than one in ``RAREST`` of their language are left to the
shorter contexts, which get their weight.  So a language has at most ``RAREST``
pieces of each length, however much text there is, and the models can be sent to
all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.text import mix
from tidepool.session import materialize

ORDER = 5
RAREST = 1 << 18
#: Letters that a character without any history is drawn from.
LETTERS = 1 << 17
#: Characters that are handled in one step; a longer text is read in pieces of this size.
STEP_CHARACTERS = 1 << 19
#: What a difference of cross-entropies may be multiplied by, to get probabilities.
SHARPNESSES = [2.0 ** k for k in range(9)]
_SPACE = 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _steps(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts, or pieces of long ones, in groups of a bounded size, with the number of the text of each."""
    numbers, some, size = [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text or ""), STEP_CHARACTERS):
            piece = text[start:start + STEP_CHARACTERS].lower()
            if some and size + len(piece) > STEP_CHARACTERS:
                yield np.array(numbers), some
                numbers, some, size = [], [], 0
            numbers.append(number)
            some.append(piece)
            size += len(piece)
    if some:
        yield np.array(numbers), some


def _characters(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and single spaces of all pieces in one array, where each has its characters, and whose they are.

    Each piece stands behind ``ORDER`` - 1 spaces and ends with one, so no context reaches into another piece.
    """
    codes = np.frombuffer(" ".join(pieces).encode("utf-32-le", "surrogatepass") + b" \0\0\0", np.uint32)
    owner = np.repeat(np.arange(len(pieces)), [len(p) + 1 for p in pieces])
    letter = _letters()[codes]
    # Of several signs in a row one counts, and none at the start.
    stays = letter | np.append(False, letter[:-1])
    codes, owner = np.where(letter, codes, _SPACE)[stays], owner[stays]
    places = np.arange(len(codes)) + (ORDER - 1) * (owner + 1)
    out = np.full(len(codes) + (ORDER - 1) * len(pieces), _SPACE, np.uint64)
    out[places] = codes
    return out, places, owner


def _hashes(codes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` characters before each end."""
    found = np.zeros(len(ends), np.uint64)
    for k in range(length, 0, -1):
        found = found * _FACTOR + codes[ends - k]
    return mix(found)


def _distinct(codes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct piece of ``ORDER`` characters, and for every place the number of the piece that ends there."""
    hashes = np.zeros(max(0, len(codes) - ORDER + 1), np.uint64)
    for k in range(ORDER):
        hashes = hashes * _FACTOR + codes[k:k + len(hashes)]
    number, found = pd.factorize(hashes[places - ORDER + 1])
    first = np.empty(len(found), np.int64)
    first[number] = places
    return first, number


def count_pieces(texts: DataFrame) -> DataFrame:
    """(lang, piece, times): how often ``ORDER`` characters follow each other in the texts (lang, text) of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_pylist()
            for lang in sorted(set(langs)):
                for _, some in _steps([t for t, known in zip(texts, langs) if known == lang]):
                    codes, places, _ = _characters(some)
                    first, number = _distinct(codes, places)
                    times = np.bincount(number)
                    flat = codes[first[:, None] + np.arange(1 - ORDER, 1)].astype(np.uint32).tobytes().decode("utf-32-le")
                    pieces = [flat[k:k + ORDER] for k in range(0, len(flat), ORDER)]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(pieces), pa.string()), pa.array(pieces, pa.string()), pa.array(times, pa.int64())],
                                                     ["lang", "piece", "times"])

    return texts.select("lang", "text").mapInArrow(run, "lang string, piece string, times long").groupBy("lang", "piece").agg(F.sum("times").alias("times"))


def with_shorter(counted: DataFrame) -> DataFrame:
    """(lang, piece, times) for pieces of all lengths; for shorter ones, ``times`` says how many characters they follow."""
    ends = F.explode(F.transform(F.sequence(F.lit(2), F.lit(ORDER)), lambda n: F.right("piece", n)))
    return counted.unionByName(counted.select("lang", ends.alias("longer")).distinct()
                               .groupBy("lang", F.expr("substring(longer, 2)").alias("piece")).agg(F.count("*").alias("times")))


def weigh(counted: DataFrame) -> DataFrame:
    """(lang, size, piece, own): what a piece adds to the probability of its last character, without pieces that are too rare."""
    once, twice, size = F.count_if(F.col("times") == 1), F.count_if(F.col("times") == 2), F.length("piece")
    discount = F.coalesce(F.greatest(F.lit(0.1), F.least(F.lit(0.9), F.try_divide(once, once + 2 * twice))), F.lit(0.5))
    counted = counted.withColumn("size", size)
    known = counted.groupBy("lang", "size").agg(discount.alias("discount"), F.sum("times").alias("all"))
    # A context is followed by letters only, so its group is small.
    context = Window.partitionBy("lang", "size", F.expr("left(piece, size - 1)"))
    return (counted.withColumn("followed", F.sum("times").over(context)).join(known, ["lang", "size"])
            .where(F.col("times") * RAREST >= F.col("all"))
            .select("lang", "size", "piece", ((F.col("times") - F.col("discount")) / F.col("followed")).alias("own")))


def _hashed(weights: DataFrame) -> pd.DataFrame:
    """(lang, size, hash, context, own) with hashes of each piece and its context; at most ``RAREST`` for a language and size."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                codes = np.frombuffer("".join(rows["piece"]).encode("utf-32-le"), np.uint32).astype(np.uint64)
                ends = np.arange(1, len(rows) + 1) * size
                yield pd.DataFrame({"lang": rows["lang"].array, "size": size, "hash": _hashes(codes, ends, size).view(np.int64),
                                    "context": _hashes(codes, ends - 1, size - 1).view(np.int64), "own": rows["own"].array})

    return weights.mapInPandas(run, "lang string, size int, hash long, context long, own double").toPandas()


@dataclass
class LanguageModels:
    """Sorted hashes of pieces and of contexts by language and length, each with its weights.

    ``sharpness`` turns differences of cross-entropies into probabilities; ``usual`` and ``spread`` tell for each
    language the cross-entropy of its texts and how far it may be exceeded, for a text of one character.
    """

    languages: list[str]
    pieces: list[list[tuple[np.ndarray, np.ndarray]]]
    contexts: list[list[tuple[np.ndarray, np.ndarray]]]
    sharpness: float = 1.0
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None

    def costs(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Negative natural logarithm of each character's probability, for each language."""
        out = np.empty((len(self.languages), len(ends)))
        hashes = [_hashes(codes, ends, n) for n in range(1, ORDER + 1)]
        before = [_hashes(codes, ends - 1, n) for n in range(ORDER)]
        for row, pieces, contexts in zip(out, self.pieces, self.contexts):
            row[:] = 1 / LETTERS
            for n in range(ORDER):
                row *= _found(contexts[n], before[n], 1.0)
                row += _found(pieces[n], hashes[n], 0.0)
        return -np.log(out)

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of characters of each text, and its cross-entropy under each language, in nats per character."""
        size, total = np.zeros(len(texts)), np.zeros((len(self.languages), len(texts)))
        for numbers, some in _steps(texts):
            codes, places, owner = _characters(some)
            # A piece costs the same wherever it is.
            first, same = _distinct(codes, places)
            owner = numbers[owner]
            size += np.bincount(owner, minlength=len(texts))
            for row, cost in zip(total, self.costs(codes, first + 1)):
                row += np.bincount(owner, cost[same], len(texts))
        return size, total / np.maximum(size, 1)


def _found(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, missing: float) -> np.ndarray:
    known, weights = table
    if not len(known):
        return np.full(len(hashes), missing)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[place] == hashes, weights[place], missing)


def _table(weights: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes with their weights."""
    hashes = weights.index.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], weights.to_numpy(np.float32)[order]


def fit(texts: DataFrame) -> LanguageModels:
    """Models of all languages in (lang, text), from every text."""
    counted = materialize(texts.sparkSession, count_pieces(texts), "language-pieces")
    rows = _hashed(weigh(with_shorter(counted)))
    languages, pieces, contexts = sorted(set(rows["lang"])), [], []
    for lang in languages:
        sizes = [rows[(rows["lang"] == lang) & (rows["size"] == n)] for n in range(1, ORDER + 1)]
        pieces.append([_table(own.set_index("hash")["own"]) for own in sizes])
        # Whatever the kept pieces leave of a context's probability goes to the next shorter context.
        contexts.append([_table(1 - own.groupby("context")["own"].sum()) for own in sizes])
    return LanguageModels(languages, pieces, contexts)


def calibrate(models: LanguageModels, texts: DataFrame, accepted: float = 0.995) -> LanguageModels:
    """Set when a text is rejected and how sure a difference makes, from all of ``texts`` (lang, text), which the models shouldn't know."""
    shared, languages = texts.sparkSession.sparkContext.broadcast(models), pd.Index(models.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, entropy = shared.value.cross_entropies(batch.column(1).to_pylist())
            own = entropy[languages.get_indexer(batch.column(0).to_pylist()), np.arange(batch.num_rows)]
            losses = np.stack([np.logaddexp.reduce(s * (own - entropy), 0) for s in SHARPNESSES], 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(own), pa.array(list(losses), pa.list_(pa.float64()))],
                                             ["lang", "size", "own", "losses"])

    known = materialize(texts.sparkSession, texts.where(F.col("lang").isin(models.languages)).select("lang", "text").mapInArrow(
        run, "lang string, size double, own double, losses array<double>").where("size > 0"), "language-calibration")
    usual = known.groupBy("lang").agg((F.sum(F.col("own") * F.col("size")) / F.sum("size")).alias("usual"))
    # Rounded, so that the values which the quantile counts stay few, however many texts there are.
    excess = F.round((F.col("own") - F.col("usual")) * F.sqrt("size"), 3)
    models.usual, models.spread = np.full(len(languages), np.inf), np.zeros(len(languages))
    for row in known.join(usual, "lang").groupBy("lang", "usual").agg(F.percentile(excess, accepted).alias("spread")).collect():
        k = languages.get_loc(row.lang)
        models.usual[k], models.spread[k] = row.usual, max(0.0, row.spread)
    mean = known.agg(*(F.avg(F.col("losses")[k]) for k in range(len(SHARPNESSES)))).first()
    if mean[0] is not None:
        models.sharpness = SHARPNESSES[int(np.argmin(mean))]
    return models


def train(texts: DataFrame) -> LanguageModels:
    """Fit models to nine tenths of the texts (lang, text), chosen by their hash, and calibrate them on others."""
    texts = texts.where("lang is not null and text is not null")
    kept_out = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    models = fit(texts.where(~kept_out))
    return calibrate(models, texts.where(kept_out)) if models.languages else models


def identify(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """(doc_id, lang, score, cross_entropy, rejected) for every row.

    ``lang`` is the likeliest language, with its probability as ``score``; rejected texts have one, too.  A null
    text, one without letters, and every text if there are no models have 'und', a score of 0 and are rejected.
    Rows may repeat; ties go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)
    schema = "doc_id long, lang string, score double, cross_entropy double, rejected boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            langs, score = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            least, rejected = np.full(batch.num_rows, np.nan), np.ones(batch.num_rows, bool)
            if models.languages:
                size, entropy = models.cross_entropies(batch.column(1).to_pylist())
                best, some = entropy.argmin(0), size > 0
                langs[some] = np.array(models.languages, object)[best[some]]
                least[some] = entropy.min(0)[some]
                score[some] = np.exp(-np.logaddexp.reduce(models.sharpness * (entropy.min(0) - entropy), 0))[some]
                if models.usual is not None:
                    rejected[some] = (least > models.usual[best] + models.spread[best] / np.sqrt(np.maximum(size, 1)))[some]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(score), pa.array(least, from_pandas=True),
                                              pa.array(rejected)], ["doc_id", "lang", "score", "cross_entropy", "rejected"])

    return documents.select("doc_id", "text").mapInArrow(run, schema)
