"""Language models against a plain version of Kneser-Ney smoothing, and on documents they never saw."""

import os
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tidepool.llm import jobs, language

# Short texts made up for the test.
TEXTS = {"en": ["the cat sat on the mat", "The dog, and the cat!", "that hat is on the cat"], "de": ["der hund und die katze", "die katze ist auf dem dach", "und der hund?"]}


def smoothed(texts):
    """{piece: probability of its last character after the others}, worked out by the textbook."""
    lines = [" " * 4 + " ".join(re.findall(r"[^\W\d_]+", t.lower())) + " " for t in texts]
    counts = {5: Counter(line[k - 4:k + 1] for line in lines for k in range(4, len(line)))}
    for n in range(4, 0, -1):
        counts[n] = Counter(piece[1:] for piece in {p[-n - 1:] for p in counts[5]})
    discount = {}
    for n, c in counts.items():
        once, twice = (sum(v == k for v in c.values()) for k in (1, 2))
        discount[n] = min(0.9, max(0.1, once / (once + 2 * twice))) if once + twice else 0.5
    followed = {n: defaultdict(list) for n in counts}
    for n, c in counts.items():
        for piece, times in c.items():
            followed[n][piece[:-1]].append(times)

    def probability(piece):
        if not piece:
            return 1 / language.LETTERS
        n, others = len(piece), followed[len(piece)].get(piece[:-1])
        shorter = probability(piece[1:])
        if not others:
            return shorter
        own = counts[n][piece]
        return (max(0, own - discount[n]) if own else 0) / sum(others) + discount[n] * len(others) / sum(others) * shorter

    return probability


@pytest.fixture(scope="module")
def models(spark):
    return language.fit(spark.createDataFrame([(lang, t) for lang, ts in TEXTS.items() for t in ts], "lang string, text string"))


def test_costs_match_the_textbook(models):
    for k, lang in enumerate(models.languages):
        probability = smoothed(TEXTS[lang])
        for text in ("the hat", "die katze", "zebra", "ж"):
            line = "    " + text + " "
            expected = -np.mean([np.log(probability(line[i - 4:i + 1])) for i in range(4, len(line))])
            size, entropy = models.cross_entropies([text])
            assert size[0] == len(text) + 1 and entropy[k, 0] == pytest.approx(expected, rel=1e-5)


def test_long_texts_are_read_whole(models, monkeypatch):
    monkeypatch.setattr(language, "STEP_CHARACTERS", 1000)
    size, _ = models.cross_entropies(["der hund " * 1000, None, "1 2", "die katze"])
    assert abs(size[0] - 9000) < 20 and size.tolist()[1:] == [0, 0, 10]


def test_odd_rows(spark, models):
    rows = [(1, "the cat"), (2, None), (3, "12 $"), (4, ""), (1, "the cat"), (None, "die katze und der hund")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("'xx' as lang", "*")
    found = [(r.doc_id, r.lang) for r in language.identify(documents, models).collect()]
    assert found == [(1, "en"), (2, "und"), (3, "und"), (4, "und"), (1, "en"), (None, "de")]
    none = language.train(spark.createDataFrame([(None, "x"), ("en", None)], "lang string, text string"))
    assert [(r.lang, r.score) for r in language.identify(documents, none).collect()] == [("und", 0.0)] * 6


def test_all_texts_set_the_thresholds(spark, models):
    words = ["the", "cat", "hat", "dog", "mat", "sat", "xylophone", "on"]
    texts = [" ".join(words[n // 8 ** k % 8] for k in range(5)) for n in range(6000)]
    found = language.calibrate(replace(models), spark.createDataFrame([("en", t) for t in texts], "lang string, text string"))
    en, (size, entropy) = models.languages.index("en"), models.cross_entropies(texts)
    usual = np.average(entropy[en], weights=size)
    assert found.usual[en] == pytest.approx(usual, rel=1e-9)
    assert found.spread[en] == pytest.approx(np.quantile((entropy[en] - usual) * np.sqrt(size), 0.995), abs=1e-3)


def test_documents_the_models_never_saw(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = jobs.document_languages(spark, folder).collect()
    assert len(rows) == len(known) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert np.mean([r.lang_pred == known[r.doc_id] for r in unseen]) > 0.995
    assert np.mean([r.rejected for r in unseen]) < 0.03
