"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled texts that a classifier is fitted on.
SAMPLE_ROWS = 8_000


def remainder(key: str, modulus: int):
    """CRC-32 of the key's decimal text, modulo ``modulus``: the fold of a row."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(modulus))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, drawn by a hash of doc_id.

    Labels other than 0 and 1 are left out; if a doc_id is labelled twice the
    higher label counts.  The draw is the same for the same labels.
    """
    drawn = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), "doc_id").select("text", "label")


def best_labels(labels: DataFrame, *names: str) -> DataFrame:
    """(doc_id, ...) with the highest value of each label, for one row per doc_id."""
    return labels.where("doc_id is not null").groupBy("doc_id").agg(*(F.max(name).alias(name) for name in names))
