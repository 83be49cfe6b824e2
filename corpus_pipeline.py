"""Preparation of a text corpus for training, as stages over whole tables.

Each stage is a function of (spark, docs, folder): ``docs`` is what the stage
before kept, with the columns of the documents table, and ``folder`` holds the
other tables.  ``run`` writes each stage's result in the shared folder and reads
it back for the next, so a lost executor costs part of one stage.

The order: toxic documents go, then near copies, so that later stages see each
text once; personal data is replaced; sources are mixed to their weights, which
repeats some documents; and what is left is encoded to tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bpe, examples, jaccard_join, jobs, mixing, surrogates, toxicity
from tidepool.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5.  Rows with equal doc_id go or stay by their highest score."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    texts = spark.read.parquet(f"{folder}/documents.parquet")
    scores = toxicity.score(docs, toxicity.train(examples.labelled_sample(texts, labels, "toxic")))
    toxic = materialize(spark, scores.where("score >= 0.5").select(F.col("doc_id").alias("toxic_id")).distinct(), "toxic")
    return docs.join(toxic, F.col("doc_id").eqNullSafe(F.col("toxic_id")), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents connected by a similarity of 0.8 or more on five-word shingles, the one with the least doc_id.

    Of rows with equal doc_id and text one stays.  Rows without a doc_id are told apart by their text.
    """
    form = F.xxhash64("text")
    # The documents' own columns travel in one, so that none can have the name of another.
    keyed = docs.select(F.coalesce("doc_id", form).alias("key"), form.alias("form"), F.struct("*").alias("row"))
    found = jaccard_join.similar_texts(keyed.select(F.col("key").alias("doc_id"), "row.text"), words=5, percent=80)
    copies = materialize(spark, found.where("component_id != doc_id").select(F.col("doc_id").alias("key")).distinct(), "copies")
    repeated = materialize(spark, keyed.groupBy("key", "form").count().where("count > 1").select("key", "form"), "repeated")
    once = keyed.join(repeated, ["key", "form"], "left_anti").unionByName(
        keyed.join(repeated, ["key", "form"], "left_semi").withColumn("text", F.col("row.text")).dropDuplicates(["key", "text"]).drop("text"))
    return once.join(copies, "key", "left_anti").select("row.*")


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and ``n_chars`` counted anew."""
    return surrogates.replace(docs, jobs.SURROGATE_KEY, count=None).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it; some not at all."""
    copies = materialize(spark, mixing.mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")), "mix-copies").where("copies > 0")
    # Counts that every executor can hold are sent there, so that no text has to be moved.
    sent = F.broadcast(copies) if copies.count() <= jaccard_join.SENT_IDS else copies
    taken = docs.select(F.struct("*").alias("row")).join(sent, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return taken.select("row", F.explode(F.expr("array_repeat(0, copies)"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit numbers."""
    codec = bpe.Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    encoded = docs.select("doc_id", "source", codec.encode_slices(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "source", codec.count(F.col("ids")).alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", replace_private_data),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
