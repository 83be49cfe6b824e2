"""The audit of filters against plain lists that are filtered in every order."""

import re
from itertools import permutations

from pyspark.sql import functions as F

from tidepool.llm import filter_audit

SCHEMA = "doc_id long, source string, text string"


def failures(documents):
    words = re.compile(r"[^\x20\x09-\x0D]+")
    for doc_id, source, text in documents:
        text = text or ""
        found = words.findall(text)
        same = [d for d, _, t in documents if (t or "") == text and d is not None]
        tests = {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": any(doc_id is None or d < doc_id for d in same)}
        yield doc_id, source or "", {k for k, fails in tests.items() if fails}


def by_hand(documents, labels):
    out, failed = {}, list(failures(documents))
    for part in {p for _, p, _ in failed}:
        own = [(labels.get(d, (0, 0)), f) for d, p, f in failed if p == part]
        removed = {letter: 0 for letter in "ABCDE"}
        for order in permutations("ABCDE"):
            left, gone = own, []
            for step, letter in enumerate(order, 1):
                here, again = [x for x in left if letter in x[1]], [x for x in gone if letter in x[1]]
                left, gone = [x for x in left if letter not in x[1]], gone + here
                removed[letter] += len(here)
                out[part, "".join(order), step] = [len(left), len(here), len(again), sum(f == {letter} for _, f in own),
                                                   sum(y[0] == 1 for y, _ in here), sum(y[1] == 1 for y, _ in here)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def stored(spark, folder, rows, files):
    """One file after another, so that smaller ids of a text can arrive later."""
    for k in range(files):
        spark.createDataFrame(rows[k::files], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_every_order_matches_plain_filtering(spark, tmp_path):
    long = " ".join(f"w{k}" for k in range(220))            # texts made up for the test
    texts = [long, long + " #", long.upper(), "short", "", None, "a " * 300, "é" * 50 + " A"]
    rows = [(100 - k, ["x", "y", None][k % 3], texts[k * k % len(texts)]) for k in range(60)] + [(None, "x", long), (None, "y", long)]
    labels = {100 - k: (k % 2, k % 5 == 0) for k in range(0, 60, 2)}
    frame = spark.createDataFrame([(d, int(q), int(t)) for d, (q, t) in labels.items()] + [(100, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    path = stored(spark, str(tmp_path / "documents.parquet"), rows, 6)
    found = filter_audit.audit(spark, path, frame, batches=6).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == by_hand(rows, labels) and len(found) == 3 * 600


def test_a_repeated_row_is_no_copy_of_itself(spark, tmp_path):
    path = stored(spark, str(tmp_path / "documents.parquet"), [(2, "x", "t"), (1, "x", "t"), (1, "x", "t")], 3)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counters = filter_audit.count_failures(spark, path, labels, {}, batches=3)
    assert {(r.failed, r.documents) for r in counters.collect()} == {(0, 2), (1, 1)}


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(spark, path, labels).agg(F.count("*")).first()[0] == 0
