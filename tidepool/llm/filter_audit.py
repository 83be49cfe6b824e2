"""How the filters of a corpus interact: what each removes in every order, and what only it removes.

Documents are read as a stream of files, in micro-batches.  Most filters look at
one text alone.  The last one drops a text that a document with a smaller id has
as well, wherever that is, and so it needs memory: keyed state holds the least id
of every text seen so far.  A document counts as the first of its text until a
smaller id arrives.  Then its count is taken back from its part and it counts
again as a copy.  The sum of these changes over all batches is exact, whatever
the order of the files, and a batch that is run again replaces its own changes.

What is left of the corpus is a counter for each part and set of failed filters,
from which all orders follow without another look at the documents.

Texts are known by a 128-bit hash.  State is kept for ranges of hashes, not for
single texts, so that a task handles many texts in one step and a small state store does.  Copies within a
batch of rows are combined before they are sent to their key, so a text that
makes up much of the corpus costs no more than others.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.llm.examples import best_labels
from tidepool.session import shared_folder

#: A filter: whether a text fails, given the text as UTF-8 and its words.
Filter = Callable[[bytes, list[bytes]], bool]
CAPITALS = bytes(range(65, 91))
SIGNS = b"#$%&*|"


def _characters(text: bytes) -> int:
    return len(text.decode("utf-8", "surrogatepass"))


#: Too short; too few different words; too many capitals; signs of markup.
FILTERS: dict[str, Filter] = {
    "A": lambda text, words: len(words) < 200,
    "B": lambda text, words: 100 * len(set(words)) < 50 * len(words),
    "C": lambda text, words: 100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * _characters(text),
    "D": lambda text, words: len(text.translate(None, SIGNS)) < len(text),
}
_CELL = ["part", "failed", "good", "toxic"]
_TEXT = ["text_high", "text_low"]
_ROW = "key int, text_high long, text_low long, doc_id long, part string, failed int, good int, toxic int, documents long, settled boolean"
_NO_ID = np.iinfo(np.int64).max


def judge(documents: DataFrame, filters: Mapping[str, Filter]) -> DataFrame:
    """(doc_id, part, text_high, text_low, failed): a hash of each text, and a bit for each filter that it fails."""
    tests = list(filters.values())
    names = ["doc_id", "part", *_TEXT, "failed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, marks = [], []
            for value in batch.column(2):
                text = value.as_py()
                words = text.split()
                failed.append(sum(test(text, words) << k for k, test in enumerate(tests)))
                marks.append(xxhash.xxh3_128_digest(text))
            halves = np.frombuffer(b"".join(marks), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                                              pa.array(failed, pa.int32())], names)

    texts = documents.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, part string, text_high long, text_low long, failed int")


def _is_first(rows: pd.DataFrame) -> pd.Series:
    return rows["doc_id"] == rows.groupby(_TEXT)["doc_id"].transform("min")


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby(_CELL, as_index=False)["documents"].sum()


def combine(judged: DataFrame, keys: int, copy: int) -> DataFrame:
    """Rows for the keyed state: the first documents of each text within a batch of rows, and sums of the others.

    ``copy`` is the bit of a document that isn't the first of its text.  The sums are settled: no later
    document changes them, so they may go to any key.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["documents"] = 1
            first = _is_first(batch)
            rows = batch[first].assign(settled=False)
            rows["key"] = rows["text_high"] % keys
            later = batch[~first]
            sums = _summed(later.assign(failed=later["failed"] | copy)).assign(text_high=0, text_low=0, settled=True)
            sums["doc_id"] = batch["doc_id"].iloc[0] if len(batch) else 0
            sums["key"] = (sums["doc_id"] + sums.index) % keys
            yield pd.concat([rows, sums])[[field.split()[0] for field in _ROW.split(", ")]]

    return judged.mapInPandas(run, _ROW)


def _changes(copy: int):
    """The stateful step: what a micro-batch changes in the counters of parts."""
    kept = [*_TEXT, "doc_id", *_CELL, "documents"]

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, changes = pd.read_feather(io.BytesIO(state.get[0])) if state.exists else None, []
        for batch in batches:
            settled = batch["settled"].astype(bool)
            new = batch.loc[~settled, kept].assign(known=False)
            rows = new if known is None else pd.concat([known.assign(known=True), new], ignore_index=True)
            first, before = _is_first(rows), rows["known"].astype(bool)
            again = rows[~first]
            back = rows[~first & before]
            changes += [batch.loc[settled, [*_CELL, "documents"]], rows[first & ~before], again.assign(failed=again["failed"] | copy),
                        back.assign(documents=-back["documents"])]
            known = rows.loc[first, kept].reset_index(drop=True)
        packed = io.BytesIO()
        known.to_feather(packed)
        state.update((packed.getvalue(),))
        yield _summed(pd.concat([c[[*_CELL, "documents"]] for c in changes]))

    return run


def count_failures(spark: SparkSession, path: str, labels: DataFrame, filters: Mapping[str, Filter] = FILTERS, batches: int = 4) -> DataFrame:
    """(part, failed, good, toxic, documents): documents by part, set of failed filters and labels.

    ``path`` has Parquet files with doc_id, source and text, which are read in about as many micro-batches as
    ``batches`` says.  ``failed`` has a bit for each filter in order, and the next one for copies.  A part is a
    source; documents without one are in the part ''.  A null text counts as empty, a null doc_id as the largest.
    Rows with equal doc_id and text are not copies of each other.
    """
    folder = f"{shared_folder(spark)}/tidepool/filter-audit/{uuid.uuid4().hex}"
    stored = spark.read.parquet(path)
    # The last letter in brackets makes a pattern of the path, as a stream reads a single file only through one.
    documents = (spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", max(1, -(-len(stored.inputFiles()) // batches)))
                 .parquet(f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"))
    keys, copy = 8 * int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << len(filters)
    marked = judge(documents, filters).join(best_labels(labels, "quality", "toxic"), "doc_id", "left").select(
        "doc_id", "part", *_TEXT, "failed", (F.coalesce("quality", F.lit(0)) == 1).cast("int").alias("good"),
        (F.coalesce("toxic", F.lit(0)) == 1).cast("int").alias("toxic"))
    counters = "part string, failed int, good int, toxic int, documents long"
    changes = combine(marked, keys, copy).groupBy("key").applyInPandasWithState(
        _changes(copy), counters, "texts binary", "update", GroupStateTimeout.NoTimeout)

    def store(batch: DataFrame, number: int) -> None:
        batch.groupBy(_CELL).agg(F.sum("documents").alias("documents")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    spark.createDataFrame([], counters).write.parquet(f"{folder}/changes/batch=-1")
    (changes.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return (spark.read.schema(counters).parquet(f"{folder}/changes").groupBy(_CELL)
            .agg(F.sum("documents").alias("documents")).where("documents != 0"))


def compare_orders(counters: DataFrame, filters: str) -> DataFrame:
    """One row for each part, order of the filters and step, from the counters of ``count_failures``.

    ``filters`` has a letter for each bit.  Columns: part, filter_order, step (from 1) and, for the step's
    filter, how many documents of the part are ``kept`` after it, ``removed`` by it, ``redundant`` (they fail it,
    but an earlier one removed them) and ``unique_fails`` (they fail no other); ``good_lost`` and ``toxic_lost``
    count the removed ones with these labels, and ``shapley`` sums ``removed`` over all orders.
    """
    failed, size = np.arange(1 << len(filters)), len(filters)
    orders = list(permutations(range(size)))
    steps = [(order, k) for order in orders for k in range(size)]
    own = np.array([1 << order[k] for order, k in steps])
    earlier = np.array([sum(1 << f for f in order[:k]) for order, k in steps])
    fails, gone = failed[:, None] & own != 0, failed[:, None] & earlier != 0
    removes = (fails & ~gone).astype(np.int64)
    kept, redundant, unique = (x.astype(np.int64) for x in (~fails & ~gone, fails & gone, failed[:, None] == own))
    shapley = np.stack([removes[:, own == 1 << f].sum(1) for f in range(size)], 1)[:, np.log2(own).astype(int)]
    names = ["".join(filters[f] for f in order) for order, _ in steps]
    places = [k + 1 for _, k in steps]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, cells in zip(batch["part"], batch["cells"]):
                every, good, toxic = np.zeros((3, len(failed)), np.int64)
                for cell in cells:
                    every[cell["failed"]] += cell["documents"]
                    good[cell["failed"]] += cell["documents"] * cell["good"]
                    toxic[cell["failed"]] += cell["documents"] * cell["toxic"]
                yield pd.DataFrame({"part": part, "filter_order": names, "step": places, "kept": every @ kept, "removed": every @ removes,
                                    "redundant": every @ redundant, "unique_fails": every @ unique, "good_lost": good @ removes,
                                    "toxic_lost": toxic @ removes, "shapley": every @ shapley})

    measures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return (counters.groupBy("part").agg(F.collect_list(F.struct("failed", "good", "toxic", "documents")).alias("cells"))
            .mapInPandas(run, "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in measures)))


def audit(spark: SparkSession, path: str, labels: DataFrame, filters: Mapping[str, Filter] = FILTERS, copies: str = "E", batches: int = 4) -> DataFrame:
    """Compare all orders of ``filters`` and the filter of copies, whose letter is ``copies``, over the documents in ``path``."""
    return compare_orders(count_failures(spark, path, labels, filters, batches), "".join(filters) + copies)
