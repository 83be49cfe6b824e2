"""WARC archives: writing pages as records, and reading records back from any place in a file.

Pages with equal payloads of some size are stored once: one of them is a
``response`` record and the others are ``revisit`` records that refer to it.

A payload can hold the line that starts a record, so a reader that looks for
this line also finds false records.  Reading therefore takes two steps.  Tasks
scan the files in splits and give, for each candidate, its offset and that of
the record that would follow it.  Then the chain of successors is followed from
the start of each file by pointer jumping, and only records on it are kept.

Null payloads count as empty.  Ids must not be null.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import materialize

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Records in one archive file, which bounds what is known about it in one task.
RECORDS_PER_FILE = 50_000


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))


def write(pages: DataFrame, path: str, least_bytes: int = 1000, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write (page_id, url, html) as WARC files in a new folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one
    with the highest page_id is stored and the others refer to it.
    """
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\r\n]", "").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    digest, size = F.sha1(F.col("html").cast("binary")), F.octet_length("html")
    copies = materialize(
        pages.sparkSession,
        pages.where(size >= least_bytes).select("page_id", digest.alias("digest"))
        .groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "warc-copies")
    page = pages.withColumn("digest", digest).join(copies, "digest", "left")
    revisit = F.col("stored").isNotNull() & (F.col("stored") != F.col("page_id")) & (size >= least_bytes)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _line("Content-Length", size), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(MAGIC), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        _line("WARC-Date", F.lit(date)), _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            _line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("stored"), F.lit(">"))),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), _line("Content-Length", F.octet_length(block)),
        F.lit("\r\n"), block)
    page.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _field(header: Column, name: str) -> Column:
    """A header field's value, or null without it."""
    return F.when(F.instr(header, f"\r\n{name}: ") > 0,
                  F.substring_index(F.substring_index(header, f"\r\n{name}: ", -1), "\r\n", 1))


def _page(urn: Column) -> Column:
    return F.regexp_extract(urn, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def _parsed(value: Column) -> list[Column]:
    """What a record says of itself, and its payload's digest; ``value`` is all that follows its first line."""
    header = F.substring_index(value, END, 1)
    fields = F.concat(F.lit("\r\n"), header)
    start, http = F.octet_length(header) + 4, F.octet_length(F.substring_index(value, END, 2)) + 4
    stated = F.coalesce(_field(fields, "Content-Length").try_cast("long"), F.lit(-1))
    size = stated + start - http
    return [
        stated.alias("stated"), (start + stated + 4).alias("span"), F.octet_length(value).alias("octets"),
        _field(fields, "WARC-Type").alias("record_type"), _page(_field(fields, "WARC-Record-ID")).alias("page_id"),
        _page(_field(fields, "WARC-Refers-To")).alias("refers_to"), _field(fields, "WARC-Target-URI").alias("url"),
        size.alias("payload_bytes"),
        F.sha1(F.substring(value.cast("binary"), (http + 1).cast("int"), size.cast("int"))).alias("payload_digest")]


def _on_chain(pieces: pd.DataFrame) -> pd.DataFrame:
    """Pieces of one file with the offset of the true record that each belongs to.

    True records are those on the chain that starts at offset 0.  It is found
    by pointer jumping: in each round a record's pointer doubles its reach, so
    n records take log2(n) rounds.
    """
    pieces = pieces.sort_values(["block", "place"], kind="stable").reset_index(drop=True)
    lengths = pieces["octets"].to_numpy() + len(MAGIC)
    pieces["record"] = offset = np.cumsum(lengths) - lengths - len(MAGIC)
    after = np.where(pieces["stated"] >= 0, offset + len(MAGIC) + pieces["span"], -1)
    end = len(pieces)
    jump = np.searchsorted(offset, after)
    jump = np.append(np.where(np.append(offset, -2)[jump] == after, jump, end), end)
    true = np.append(offset == 0, False)
    while True:
        true[jump[true]] = True
        if (jump == end).all():
            break
        jump = jump[jump]
    starts = np.flatnonzero(true[:end])
    owner = np.searchsorted(starts, np.arange(end), side="right") - 1
    pieces = pieces[owner >= 0]
    owner = starts[owner[owner >= 0]]
    pieces["record"] = offset[owner]
    pieces["parts"] = np.bincount(owner, minlength=end)[owner]
    return pieces


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per true record of all archives in a folder.

    Returns page_id, url, record_type, refers_to, payload_bytes and
    payload_digest (SHA-1 in hexadecimal), the last two computed from the
    bytes that are stored, so a revisit has those of an empty payload.
    """
    pieces = (spark.read.option("lineSep", MAGIC).text(path)
              .select("value", F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")))
    mark = F.md5(F.col("value").cast("binary")).alias("mark")
    found = pieces.select("file", "block", "place", mark, *_parsed(F.col("value")))
    schema = found.withColumn("record", F.lit(0).cast("long")).withColumn("parts", F.lit(0).cast("long")).schema
    known = materialize(spark, found.groupBy("file").applyInPandas(_on_chain, schema), "warc-records")
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    # A payload that holds the first line of a record came in several pieces, which are read again and joined.
    # They are known by their content, as another read may cut the files in other places.  They are few; stored
    # on their own, their size is known, and the archives needn't be shuffled to find them.
    split = materialize(spark, known.where("parts > 1").select("file", "block", "place", "record", "mark"), "warc-split")
    texts = pieces.select("value", mark).join(split.select("mark").distinct(), "mark", "left_semi").dropDuplicates(["mark"])
    parts = F.collect_list(F.struct("block", "place", "value"))
    whole = F.array_join(F.transform(F.sort_array(parts), lambda x: x["value"]), MAGIC)
    joined = split.join(texts, "mark").groupBy("file", "record").agg(whole.alias("value"))
    return known.where("parts = 1").select(columns).unionByName(joined.select(*_parsed(F.col("value"))).select(columns))


def archive(pages: DataFrame, path: str) -> DataFrame:
    """Write pages to ``path``, read the archives back and return one row per page.

    Revisits have the size and digest of the payload that they refer to.
    """
    spark = pages.sparkSession
    write(pages, path)
    records = materialize(spark, read(spark, path), "warc-read")
    stored = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"),
        F.col("payload_digest").alias("full_digest")).dropDuplicates(["refers_to"])
    revisits = records.where("record_type = 'revisit'").join(stored, "refers_to", "left")
    return records.where("record_type = 'response'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").unionByName(revisits.select(
            "page_id", F.col("full_bytes").alias("payload_bytes"), F.col("full_digest").alias("payload_digest"),
            "record_type", "refers_to"))
