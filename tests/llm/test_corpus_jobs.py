"""The text jobs over the small tables, against plain-Python versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import fingerprints, jobs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [(r.doc_id, r.text or "", r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def shingle_set(text, words):
    lowered = WORDS.findall(text.translate({c: c + 32 for c in range(65, 91)}))
    if 0 < len(lowered) < words:
        return {tuple(lowered)}
    return {tuple(lowered[k:k + words]) for k in range(len(lowered) - words + 1)}


def brute_force_components(texts):
    """{doc_id: component} by comparing all pairs that share a shingle."""
    sets, holders, parent = [(d, shingle_set(t, 3)) for d, t in texts], defaultdict(list), {d: d for d, _ in texts}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for k, (_, s) in enumerate(sets):
        for g in s:
            holders[g].append(k)
    for a, b in {p for ks in holders.values() for p in combinations(ks, 2)}:
        (i, x), (j, y) = sets[a], sets[b]
        if 100 * len(x & y) >= 90 * len(x | y):
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    return {d: root(d) for d, _ in texts}


def test_similar_documents_match_brute_force(spark, folder, documents):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.similar_documents(spark, folder).collect()}
    expected = brute_force_components([(d, t) for d, t, _ in documents])
    assert found == {d: (len(shingle_set(t, 3)), expected[d]) for d, t, _ in documents}
    assert len(set(expected.values())) < len(expected)


@pytest.mark.parametrize("label, job, modulus, fold", [("toxic", jobs.toxicity_scores, 5, 0), ("quality", jobs.quality_scores, 3, 1)])
def test_classifiers_on_documents_they_never_saw(spark, folder, label, job, modulus, fold):
    folder = folder.replace("sf0.01", "sf0.1")
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = job(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % modulus == fold) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    unseen = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([p == y for p, y in unseen]) > 0.97
    assert min(np.mean([p == y for p, y in unseen if y == k]) for k in (0, 1)) > 0.85


def test_tokens_match_the_reference_tokenizer(spark, folder, documents):
    tiktoken = pytest.importorskip("tiktoken")
    from tidepool.llm import bpe

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {d: t for d, t, _ in documents}
    for row in jobs.token_round_trip(spark, folder).collect():
        ids = own.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_shards(spark, folder, documents):
    rows = jobs.document_shards(spark, folder).collect()
    texts = {d: t.encode() for d, t, _ in documents}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {d: (len(t) + 16, zlib.crc32(t)) for d, t in texts.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 40)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = sum(r.grown_shard == 40 for r in rows)
    assert 0 < moved < 3 * len(rows) / 41


def test_fingerprints_estimate_likeness(spark, folder, documents):
    order = sorted(documents, reverse=True)
    following = {a[0]: b[1] for a, b in zip(order, order[1:] + order[:1])}
    errors, marks = [], {}
    texts = {d: t for d, t, _ in documents}
    for r in jobs.document_fingerprints(spark, folder).collect():
        text, after = texts[r.doc_id], following[r.doc_id]
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert marks.setdefault(text, r.fingerprint) == r.fingerprint
        for other, near in ((edited, r.near_edited), (after, r.near_next)):
            a, b = shingle_set(text, 5), shingle_set(other, 5)
            errors.append(near - (len(a & b) / len(a | b) if a | b else 1.0))
    assert len(marks) > 500 and abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05


def test_fingerprints_of_texts_without_words():
    mark = fingerprints.Fingerprinter()
    assert mark(None) == mark("") == mark(" \n") == "" and fingerprints.likeness("", "") == 1.0
    assert fingerprints.likeness("", mark("one")) == 0.0 and fingerprints.likeness(mark("one"), mark("ONE ")) == 1.0


def test_archive_holds_every_page(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = jobs.page_archive(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in rows} == {
        p: (len(h), hashlib.sha1(h).hexdigest()) for p, h in pages.items()}
    assert len(rows) == len(pages)


def test_mix_meets_its_targets(spark, folder, documents):
    rows = {r.doc_id: r for r in jobs.document_mix(spark, folder).collect()}
    size = {d: len(WORDS.findall(t)) for d, t, _ in documents}
    assert {d: r["size"] for d, r in rows.items()} == size
    sources = sorted({s for _, _, s in documents}, key=lambda s: (s is None, s or ""))
    total = {s: sum(size[d] for d, _, x in documents if x == s) for s in sources}
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sources)}
    full, rate = set(), 0.0
    while True:
        left = sum(total.values()) - sum(3 * total[s] for s in full)
        rate = left / sum(w for s, w in weight.items() if s not in full)
        more = {s for s in sources if s not in full and weight[s] * rate > 3 * total[s]}
        if not more:
            break
        full |= more
    for s in sources:
        own = [rows[d] for d, _, x in documents if x == s]
        target = 3 * total[s] if s in full else weight[s] * rate
        assert all(r.source_size == total[s] and r.target == pytest.approx(target) for r in own)
        assert all(r.taken % r["size"] == 0 and r.taken <= 3 * r["size"] if r["size"] else r.taken == 0 for r in own)
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own)
    assert rows == {r.doc_id: r for r in jobs.document_mix(spark, folder).collect()}


def test_nearest_embeddings_match_all_products(spark, folder):
    vectors = {r.vec_id: np.floor(64 * np.array(r.embedding, np.float64)).astype(int)
               for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    found = defaultdict(list)
    for r in jobs.nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert set(found) == {v for v in vectors if v % 20 == 0}
    for q, rows in found.items():
        scores = sorted((-int(x @ vectors[q]), v) for v, x in vectors.items() if v != q)[:20]
        assert rows == [(k + 1, v, -s) for k, (s, v) in enumerate(scores)]


def test_private_data_is_gone(spark, folder, documents):
    private = re.compile(r"[\w.]+@mail\d\.example\.com|\+1 \(\d{3}\) 555-\d{4}|\b\d{16}\b|\b\d{1,3}(?:\.\d{1,3}){3}\b|\b[0-9a-f]{40}\b")
    texts, known = {d: t for d, t, _ in documents}, {}
    rows = jobs.private_data_replaced(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        before = private.findall(texts[r.doc_id])
        after = [x for x in before if x in r.text]
        assert not after
        if not before:
            assert r.text == texts[r.doc_id] or r.replaced
        gaps = private.split(texts[r.doc_id])
        assert all(g in r.text for g in gaps) or r.replaced > len(before)
    assert sum(r.replaced for r in rows) > 20
