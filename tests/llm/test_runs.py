"""Repeated words against a search that tries every period."""

import random

import numpy as np
import pytest

from tidepool.llm.runs import collapse, digests, find_runs


def all_runs(words, least_words, times):
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length, piece = end - start + period, words[start:end + period]
            if length >= max(least_words, times * period) and not any(piece[p:] == piece[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("least_words, times", [(6, 4), (3, 2), (10, 3)])
def test_runs_match_a_search_of_all_periods(least_words, times):
    draw = random.Random(least_words)
    for _ in range(1500):
        words = []
        while len(words) < draw.randint(0, 60):
            piece = [draw.randint(0, draw.choice([1, 2, 4])) for _ in range(draw.randint(1, 6))]
            words += piece * draw.choice([1, 1, 2, 4, 5, 7])
        assert find_runs(np.array(words, np.int64), least_words, times) == all_runs(words, least_words, times)


def test_one_word_a_hundred_thousand_times():
    assert find_runs(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]


def test_texts_keep_one_period_of_each_run(spark):
    rows = [(1, "a b a b a b a b c"), (2, None), (3, ""), (4, " \n"), (5, "x X x X x X"), (1, "go  go\tgo go go go now"), (None, "é é é é é é")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("'other' as runs", "*")
    found = collapse(documents)
    texts = sorted(((r.doc_id or 0), r.text) for r in found.collect())
    assert texts == [(0, "é"), (1, "a b c"), (1, "go now"), (2, ""), (3, ""), (4, ""), (5, "x X x X x X")]
    best = {(r.doc_id, r.n_runs): tuple(r)[2:6] for r in digests(found).collect()}
    assert best[None, 1] == (0, 6, 1, 6000) and best[2, 0] == (None,) * 4
    assert collapse(documents.limit(0)).count() == 0
