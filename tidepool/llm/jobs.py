"""The text operators as jobs over the tables of a folder.

Each job takes the session and the folder, reads whole tables and returns one
row per document, page or query.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (
    bpe, examples, filter_audit, fingerprints, jaccard_join, language, mixing, quality, sharding, surrogates, topk, toxicity, warc)
from tidepool.session import materialize, shared_folder

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Key of surrogates; a real release needs a secret one in the environment variable of this name.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "tidepool")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the fifth marked ``held_out``."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    sample = examples.labelled_sample(documents, labels.where(examples.remainder("doc_id", 5) != 0), "toxic")
    return toxicity.score(documents, toxicity.train(sample)).select(
        "doc_id", (examples.remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose three-word shingles are at least 90 % alike."""
    return jaccard_join.similar_texts(_table(spark, folder, "documents"), words=3, percent=90)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = materialize(spark, topk.whole_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", 64), "vectors")
    return topk.top_k(vectors.where("id % 20 = 0"), vectors, 20)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the third marked ``held_out``.

    The threshold is the quantile of the labelled documents' scores at their
    share of low quality, over all of them that the model may learn from.
    """
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where((examples.remainder("doc_id", 3) != 1) & F.col("quality").isin(0, 1))
    weights = quality.train(examples.labelled_sample(documents, labels, "quality"))
    strength = materialize(spark, quality.strength(documents, weights), "strength")
    rated = strength.join(labels.select("doc_id", "quality"), "doc_id")
    steps = [k / 1000 for k in range(1001)]
    found = rated.agg(F.percentile_approx("strength", steps, 100_000), F.avg(1.0 - F.col("quality"))).first()
    threshold = found[0][round(1000 * found[1])] if found[0] else 0.0
    score = 1 / (1 + F.exp(F.lit(threshold) - F.col("strength")))
    return strength.select("doc_id", (examples.remainder("doc_id", 3) == 1).alias("held_out"), score.alias("score"),
                           (score >= 0.5).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    codec = bpe.Codec(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = _table(spark, folder, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", codec.count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards, and its shard if there were 41."""
    return sharding.shard_documents(_table(spark, folder, "documents"), 40)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are."""
    return fingerprints.compare_edits(_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files in the shared folder and read them back."""
    return warc.archive(_table(spark, folder, "pages"), f"{shared_folder(spark)}/tidepool/warc/{uuid.uuid4().hex}")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that gives sources the weights 5, 2, 1 in turn."""
    return mixing.mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def private_data_replaced(spark: SparkSession, folder: str, key: str = SURROGATE_KEY) -> DataFrame:
    """Every document with surrogates for its personal data, and how many mentions were replaced."""
    return surrogates.replace(_table(spark, folder, "documents").select("doc_id", "text"), key)


def filter_interaction(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source in every order: short, repetitive, capital and marked-up texts, and copies."""
    return filter_audit.audit(spark, f"{folder}/documents.parquet", _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models that never saw the fifth marked ``held_out``."""
    documents, held_out = _table(spark, folder, "documents"), examples.remainder("doc_id", 5) == 0
    return language.identify(documents, language.train(documents.where(~held_out).select("lang", "text"))).select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")
