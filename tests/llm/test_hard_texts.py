"""Texts and tables that are hard on single operators, made up for these tests."""

import base64
import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm import bpe, surrogates, warc


def replaced(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.replace(rows, "k").orderBy("doc_id").collect()]


def test_long_texts_without_spaces_take_seconds(spark):
    start = time.monotonic()
    letters, address = "x" * 1_000_000, "me@a" + ".a" * 20_000 + ".com"
    plain, mail, many = replaced(spark, letters, f"write to {address}.", "a@" * 200_000)
    assert plain == letters and re.fullmatch(r"write to \S+\.example\.org\.", mail) and many == "a@" * 200_000
    assert time.monotonic() - start < 60


def test_addresses_end_where_their_domain_does(spark):
    found = replaced(spark, "ann@mail.example.com.", "ann@mail.example.com, 5@3.50, a@b", "<ann@mail.example.com>")
    name = re.fullmatch(r"(\S+@\S+\.example\.org)\.", found[0])[1]
    assert found[1] == f"{name}, 5@3.50, a@b" and found[2] == f"<{name}>"


def test_both_spellings_of_an_account_number_share_a_surrogate(spark):
    spaced, plain = replaced(spark, "IBAN GB82 WEST 1234 5698 7654 32", "IBAN GB82WEST12345698765432")
    assert re.fullmatch(r"IBAN GB\d\d [A-Z]{4}( \d{4}){3} \d\d", spaced)
    assert spaced.replace(" ", "") == plain.replace(" ", "") != "IBANGB82WEST12345698765432"


def test_archives_read_alike_however_they_are_cut(spark, tmp_path, monkeypatch):
    pages = [(k, "u", (warc.MAGIC + f"Content-Length: 3\r\n\r\n{k}") * 40 if k % 3 else f"page {k}") for k in range(60)]
    path, key = str(tmp_path / "warc"), "spark.sql.files.maxPartitionBytes"
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
    store, before = warc.materialize, spark.conf.get(key)

    def cut_anew(session, frame, label):
        out = store(session, frame, label)
        spark.conf.set(key, "3000")         # from the first result on, files are read in other splits
        return out

    monkeypatch.setattr(warc, "materialize", cut_anew)
    try:
        found = {r.page_id: r.payload_digest for r in warc.read(spark, path).collect()}
    finally:
        spark.conf.set(key, before)
    assert found == {k: hashlib.sha1(html.encode()).hexdigest() for k, _, html in pages}


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[1:4]])
def test_stages_keep_columns_with_any_name(spark, stage):
    text = "Write to ann@mail1.example.com about " + " ".join(f"w{k}" for k in range(40))
    names = ["key", "form", "row", "known", "names", "copies", "replaced", "count", "size", "n"]
    docs = spark.createDataFrame([(1, text, "a", 9), (2, text, "a", 9), (3, "other words", "b", 9), (None, None, None, 9)], "doc_id long, text string, source string, n_chars long")
    docs = docs.select("*", *(F.lit(n).alias(n) for n in names))
    rows = dict(corpus_pipeline.STAGES)[stage](spark, docs, "").collect()
    assert rows and all(r[n] == n for r in rows for n in names) and list(rows[0].asDict()) == docs.columns
    if stage == "near copies":
        assert sorted((r.doc_id or 0) for r in rows) == [0, 1, 3]
    if stage == "personal data":
        assert not any("ann@" in (r.text or "") for r in rows) and {r.n_chars for r in rows if r.doc_id == 3} == {11}


def test_ids_handed_on_in_slices_are_those_of_whole_batches(spark, tmp_path):
    # A made-up vocabulary: all single bytes and one merged pair.
    tokens = [bytes([b]) for b in range(256)] + [b"ab"]
    (tmp_path / "ranks").write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    codec = bpe.Codec(spark, str(tmp_path / "ranks"))
    texts = spark.range(0, 2 * bpe.SLICE + 7, 1, 1).select("id", F.expr("if(id % 9 = 0, null, concat('ab é ', id))").alias("text"))
    rows = texts.select("id", "text", codec.encode_slices(F.col("text")).alias("ids")).collect()
    whole = {r.id: r.ids for r in texts.select("id", codec.encode(F.col("text")).alias("ids")).collect()}
    assert len(rows) == 2 * bpe.SLICE + 7 and all(r.ids == whole[r.id] for r in rows)
    assert all((r.ids == b"") == (r.text is None) for r in rows)
