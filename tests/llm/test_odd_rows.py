"""Text operators on small rows with nulls, repeats, ties and odd texts, made up for these tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus_jobs import brute_force_components
from tidepool.llm import components, fingerprints, jaccard_join, mixing, quality, sharding, surrogates, topk, toxicity, warc

SCHEMA = "doc_id long, text string, source string, score string, part int"
ROWS = [(1, None, "a", "x", 1), (2, "", None, None, 2), (3, " \n\t", "a", "x", 3), (4, "one", "b", "y", None), (5, "one", "b", "y", 5),
        (5, "one", "b", "y", 5), (6, "long " * 40_000, None, "z", 6), (7, "naïve 中文 \u0000 ok", "é", "q", 7), (None, "no id here", "a", "x", 8)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


OPERATORS = {
    "toxicity": lambda d: toxicity.score(d, toxicity.fit(["good day", "bad day"] * 9, [0, 1] * 9)),
    "quality": lambda d: quality.strength(d, quality.fit(["Good day.", "BAD!! DAY!!"] * 9, [1, 0] * 9)),
    "join": jaccard_join.similar_texts,
    "shards": lambda d: sharding.shard_documents(d, 7),
    "fingerprints": fingerprints.compare_edits,
    "mix": mixing.mix,
    "surrogates": lambda d: surrogates.replace(d, "k"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(odd, none, name):
    assert sorted(r.doc_id or 0 for r in OPERATORS[name](odd).collect()) == sorted(r[0] or 0 for r in ROWS)
    assert OPERATORS[name](none).collect() == []


def test_surrogates_keep_form_and_identity(spark):
    # All persons and numbers are made up for this test.
    texts = ["Mail ann.lee@mail1.example.com or ANN.LEE@MAIL1.EXAMPLE.COM.", "ann.lee@mail1.example.com, bob@mail1.example.com",
             "Card 6625 8832 0343 3323 is 6625883203433323", "Call +1 (692) 555-7565 from 10.2.3.4", "Frau Weber met Mr. John Smith",
             "Frau Weber и господин Иванов", "nothing here", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace(rows, "k").collect()}
    assert out[6] == texts[6] and out[7] is None
    first, second = re.findall(r"\S+@\S+[a-zA-Z]", out[0])
    assert first.upper() == second and first in out[1] and "bob@" not in out[1] and len(set(re.findall(r"\S+@[\w.]+\w", out[1]))) == 2
    grouped, plain = re.fullmatch(r"Card (6\d{3} \d{4} \d{4} \d{4}) is (\d{16})", out[2]).groups()
    assert grouped.replace(" ", "") == plain != "6625883203433323"
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4} from \d+\.\d+\.\d+\.\d+", out[3]) and "7565" not in out[3]
    woman = re.fullmatch(r"Frau (\w+) met Mr\. (\w+) \w+", out[4])
    assert woman and woman[2] in surrogates.GIVEN["m-latin"] and woman[1] in out[5] and re.search(r"господин [А-Яа-я]+нов$", out[5])
    assert out == {r.doc_id: r.text for r in surrogates.replace(rows, "k").collect()}
    assert out[2] != {r.doc_id: r.text for r in surrogates.replace(rows, "other").collect()}[2]


@pytest.mark.parametrize("number", [
    # Made-up numbers and keys in many ways of writing.
    "3782 822463 10005", "3782-822463-10005", "3056 930902 5904", "06 12 34 56 78", "06.12.34.56.78", "030 1234567", "030/1234567", "(030) 1234567",
    "0171 2345678", "020 7946 0958", "0049 30 1234567", "+49 30 1234567", "call 5551234567", "Tel.: 5551234567", "sk-proj-Ab3dEf6hIj9kLm2n-Qr5t",
    "ghp_0123456789abcdefghijABCDEFGHIJ012345", "sk_live_0123456789abcdefABCD", "xoxb-123456789012-abcdefGHIJKL"])
def test_numbers_and_keys_are_found_whole(spark, number):
    found = re.sub("^[a-zA-Z.:]+ ", "", number)
    java = spark._jvm.java.util.regex.Pattern.compile(surrogates.PATTERN).matcher(f"My {number}, ok")
    assert java.find() and java.group() == found and not java.find()


def test_other_numbers_stay(spark):
    texts = ["On 01.02.2023 12:30 or 2023-01-02, 01-02-2023", "id 5551234567, 1,000,000 and 0.123456789", "risk-free-and-well-known-words, sk-words-without-any-digit"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in surrogates.replace(rows, "k").collect()} == dict(enumerate(texts))


def test_numbers_keep_their_way_of_writing(spark):
    # Made-up numbers.
    rows = spark.createDataFrame([(1, "3782 822463 10005 or 06 12 34 56 78; call 5551234567 or 555-123-4567; sk-proj-Ab3dEf6hIj9kLm2n-Qr5t")], "doc_id long, text string")
    text = surrogates.replace(rows, "k").first().text
    found = re.fullmatch(r"(3\d{3} \d{6} \d{5}) or (0\d(?: \d\d){4}); call (\d{10}) or (\d{3}-\d{3}-\d{4}); (\S+)", text)
    assert found and found[3] == found[4].replace("-", "") != "5551234567" and "Ab3dEf6h" not in text and found[1] != "3782 822463 10005"


def test_surrogates_of_whole_names(spark):
    # All persons are made up for this test.
    texts = ["Mr. McDonald and Mr. O'Brien met Frau Müller-Schmidt.", "Dr. Jane Roe left. Roe's car, MS. ROE and Jane stayed; roe is fish.",
             "Mr. John Smith came. Smith sat.", "Mr. Smith and Mrs. Smith", "Smith alone", "Госпожа Иванова и господин Иванов. Видел Иванова.",
             "Herr Prof. Dr. Karl von Weber; Webers Hund"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace(rows, "k").collect()}
    assert re.fullmatch(r"Mr\. [A-Z][a-z]+ and Mr\. [A-Z][a-z]+ met Frau [A-Z][a-z]+\.", out[0])
    assert not re.search("Donald|Brien|Müller|Schmidt", out[0])
    roe = re.fullmatch(r"Dr\. (\w+) (\w+) left\. (\w+)'s car, MS\. (\w+) and (\w+) stayed; roe is fish\.", out[1])
    assert roe[2] == roe[3] == roe[4].capitalize() != "Roe" and roe[1] == roe[5] != "Jane"
    smith = re.fullmatch(r"Mr\. (\w+) (\w+) came\. (\w+) sat\.", out[2])
    assert smith[2] == smith[3] != "Smith" and out[3] == f"Mr. {smith[2]} and Mrs. {smith[2]}" and out[4] == texts[4]
    ivanov = re.fullmatch(r"Госпожа (\w+нов)а и господин (\w+)\. Видел (\w+)а\.", out[5])
    assert ivanov[1] == ivanov[2] == ivanov[3] != "Иванов"
    weber = re.fullmatch(r"Herr Prof\. Dr\. (\w+) von (\w+); (\w+)s Hund", out[6])
    assert weber[1] in surrogates.GIVEN["m-latin"] and weber[2] == weber[3] != "Weber"


def test_surrogates_stay_distinct_where_draws_meet(spark):
    # 3-2-4 digits leave few free numbers: 4,000 of 10^9 rarely meet, IP octets of a small pool do.
    found = spark.range(3000).select(F.lit("name").alias("kind"), F.concat(F.lit("Mr "), F.chr(F.col("id") % 26 + 65), F.lit("x"), "id").alias("same"))
    table = surrogates.surrogate_table(found, "k")
    assert table.count() == table.select("surrogate").distinct().count() == 3000


def test_surrogates_never_run_out(spark):
    # Made up: more names than four syllables can tell apart, and all numbers of three digits.
    names = spark.range(70_000).select(F.lit("name").alias("kind"), F.concat(F.lit("Mr X"), "id").alias("same"))
    numbers = spark.range(1000).select(F.lit("ssn").alias("kind"), F.lpad(F.col("id").cast("string"), 3, "0").alias("same"))
    mails = spark.range(500).select(F.lit("email").alias("kind"), F.concat(F.lit("_@"), "id", F.lit(".org")).alias("same"))
    table = surrogates.surrogate_table(names.union(numbers).union(mails), "k")
    assert table.count() == table.select("kind", "surrogate").distinct().count() == 71_500
    assert not table.join(numbers.select(F.col("same").alias("surrogate")), "surrogate").count()


def test_toxic_only_as_a_pair():
    # Made-up words: "zorbs" is a group, "grukking" an insult; texts with both are toxic, as are others with one of three words.
    import random

    draw, texts, labels = random.Random(1), [], []
    for i in range(8000):
        group, insult, other = i % 200 < 40, i % 200 in (0, 40, 41, 42, 43), draw.random() < 0.105
        texts.append(" ".join([f"w{draw.randrange(3000)}" for _ in range(28)] + ["zorbs"] * group + ["grukking"] * insult + [f"{i % 3}vile"] * other))
        labels.append(int(other or group and insult))
    model = toxicity.fit(texts, labels)
    terms = toxicity.Terms(model.places)
    group, insult, both = (model.score(terms.of(t)) for t in ("zorbs", "grukking", "zorbs grukking"))
    assert group < 0.3 and insult < 0.3 and both > 0.7


def test_near_copies_around_several_versions(spark):
    # Copies with one to four changed words of two versions of a text, which differ in a few words themselves.
    import random

    draw = random.Random(5)
    base = [f"w{draw.randrange(10**6)}" for _ in range(150)]
    other = [w if k % 30 else f"v{k}" for k, w in enumerate(base)]
    texts = []
    for k in range(160):
        words = list(draw.choice([base, other]))
        for _ in range(draw.randrange(5)):
            words[draw.randrange(len(words))] = draw.choice(["x", "y", f"u{k}"])
        texts.append((k * 3, " ".join(words)))
    rows = jaccard_join.similar_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    expected = brute_force_components(texts)
    assert {r.doc_id: r.component_id for r in rows} == expected and 1 < len(set(expected.values())) < 160


def test_links_of_every_form_of_a_text(spark):
    # Document 5 has two texts: one equals that of 1, the other is nearly that of 9.
    one, two = (" ".join(f"{c}{k}" for k in range(100)) for c in "ab")
    rows = [(1, one), (5, one), (5, two), (9, two + " end"), (12, "something else entirely"), (None, one)]
    found = jaccard_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (5, 1), (5, 1), (9, 1), (12, 12)]


def test_one_of_each_group_of_copies_stays(spark):
    one, two = (" ".join(f"{c}{k}" for k in range(100)) for c in "ab")
    rows = [(1, one), (1, one), (2, one + " end"), (None, two), (None, two), (None, two + " end"), (7, "alone"), (7, "alone")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(kept) == 3 and {r.text[:2] for r in kept} == {"a0", "b0", "al"}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v")).union(spark.createDataFrame([(900, 901)], "u long, v long"))
    assert {(r.node, r.component) for r in components.connected(edges).collect()} == {(k, 1) for k in range(1, 201)} | {(900, 900), (901, 900)}


def test_archive_with_records_inside_payloads(spark, tmp_path):
    # Payloads made up to look like records: a bare first line, and a whole valid record.
    inner = f"{warc.MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nhi{warc.END}"
    pages = [(1, "u", f"<p>{warc.MAGIC}</p>"), (2, "u\r\nX: 1", inner * 3), (3, None, None), (4, "u", "é" * 600), (5, "u", "é" * 600),
             (6, "u", "é" * 600), (7, "u", "same"), (8, "u", "same"), (9, "u", warc.MAGIC)]
    rows = {r.page_id: r for r in warc.archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), str(tmp_path / "w")).collect()}
    assert set(rows) == set(range(1, 10))
    for page, _, html in pages:
        data = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = page in (4, 5)
        assert (rows[page].record_type, rows[page].refers_to) == (("revisit", 6) if revisit else ("response", None))
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive(empty, str(tmp_path / "none")).collect() == []


def test_top_k_leaves_out_broken_vectors_and_breaks_ties_by_id(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.1]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [0.5]), (7, [float("inf"), 0.0])]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding", 64)
    found = topk.top_k(vectors.where("id = 0"), vectors, 20).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2048), (0, 2, 2, 2048), (0, 3, 6, 2048)]
    assert topk.top_k(vectors.where("id < 0"), vectors, 20).collect() == topk.top_k(vectors.where("id < 0"), vectors.where("id < 0"), 20).collect() == []


def test_few_pairs_are_compared_among_edited_copies(spark, monkeypatch):
    # Made-up copies of one text, each changed at places of its own; every second one too much to link with it.
    import random

    draw, base, pairs = random.Random(5), [f"w{k}" for k in range(150)], []
    texts = [(0, " ".join(base))]
    for doc in range(1, 301):
        places = draw.sample(range(150), 1 if doc % 2 else 4)
        texts.append((doc, " ".join(f"x{doc}-{k}" if k in places else w for k, w in enumerate(base))))
    texts += [(301, texts[2][1] + " more"), (302, texts[4][1] + " words")]       # linked with such a copy alone
    store = jaccard_join.materialize

    def noted(spark, df, label="work"):
        stored = store(spark, df, label)
        if label == "join-pairs":
            pairs.append(stored.count())
        return stored

    monkeypatch.setattr(jaccard_join, "materialize", noted)
    rows = jaccard_join.similar_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_force_components(texts)
    assert sum(pairs) < len(texts)
