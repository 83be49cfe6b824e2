"""Streaming jobs over newly landed raw objects.

Each job reads a stream of lake lines (file_path, line_no, body, landed_at)
and runs with a checkpoint, so a restart resumes after the last committed
micro-batch.  Sinks are written so that replaying a batch after a failure
cannot double its rows: staging has a partition per batch, small result tables are
replaced whole, and per-batch outputs go to a folder named by batch id.
Keyed state (deduplication, running counts) lives in the state store; the
RocksDB provider keeps it on disk when it outgrows memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.time import day_of_week, utc_date
from tidepool.operators.conform import conform, widened
from tidepool.operators.model import MODEL_COLUMNS, flatten_records
from tidepool.operators.quality import flat_with_lineage
from tidepool.operators.staging import add_lineage
from tidepool.sources.lake import EnvelopeSchema, nested_records, records
from tidepool.sources.tables import Warehouse

LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

#: Envelope fields that a new staging table has from the start; batches add those they bring.
STAGING_ENVELOPE = EnvelopeSchema(payload=("browser", "extra", "page", "user_name"))

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_COUNT_STATE = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_WEEK_MICROS = 7 * 24 * 3_600_000_000


def line_stream(spark: SparkSession, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lake lines as a stream from a folder of Parquet line files (oldest files first)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed)


def use_disk_state(spark: SparkSession) -> None:
    """Keep keyed streaming state in RocksDB, unless the session chose a provider.

    Unless the session says otherwise, rows of the state aren't counted, since
    that costs a lookup for each row that is written.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    if spark.conf.get(_COUNT_STATE, None) is None:
        spark.conf.set(_COUNT_STATE, "false")


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def replace_whole(wh: Warehouse, name: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that replaces a small result table with the batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        wh.overwrite(batch, name, partition_by=[], keep_definition=False)
    return sink


# ------------------------------------------------------------------ jobs
def stream_load_staging(lines: DataFrame, wh: Warehouse, lake_uri: str, checkpoint: str,
                        once: bool = True, name: str = "staging.page_load_v1",
                        start_empty: bool = False) -> StreamingQuery:
    """Append each batch's v1 records to staging with lineage (loaded_at = batch time).

    A batch is one partition (column ``batch``), which a replay of it
    replaces; so an object's lines may arrive in several batches.  Payload
    fields that the table lacks are added to it.  The table is created if
    absent; ``start_empty`` replaces an existing one with an empty table
    first, for a stream that starts a new staging.
    """
    wh.create_namespace(name.split(".")[0])
    empty = wh.spark.createDataFrame([], T.StructType(
        list(STAGING_ENVELOPE.stored().fields) + [T.StructField("loaded_at", T.TimestampType()),
                                                  T.StructField("loaded_from", T.StringType()),
                                                  T.StructField("batch", T.StringType())]))
    if start_empty or not wh.exists(name):
        wh.overwrite(empty, name, partition_by=["batch"], keep_definition=False)
    elif wh.partition_columns(name) != ["batch"]:
        raise ValueError(f"{name} was not made by a stream: give another name, or start_empty to replace it")
    # Batch ids count from 0 in each checkpoint.
    stream = hashlib.md5(checkpoint.encode()).hexdigest()[:12]

    def sink(batch: DataFrame, batch_id: int) -> None:
        staged = add_lineage(nested_records(records(batch), keep=("file_path",)), lake_uri).drop("file_path")
        wh.widen(name, widened(wh.schema(name), staged.schema))
        wh.replace_partitions(conform(staged.withColumn("batch", F.lit(f"{stream}-{batch_id}")), wh.schema(name)), name)

    return _run(lines.writeStream.foreachBatch(sink), checkpoint, once)


def deduplicated_model(lines: DataFrame) -> DataFrame:
    """Distinct model rows of a line stream; a row seen in any earlier batch is dropped.

    No watermark: the state keeps every distinct row, so copies arriving
    days later are still recognised.
    """
    return flatten_records(records(lines)).dropDuplicates(list(MODEL_COLUMNS))


def stream_build_model(lines: DataFrame, model_path: str, checkpoint: str,
                       once: bool = True, wh: Warehouse | None = None,
                       name: str = "model.page_load") -> StreamingQuery:
    """Append new distinct model rows to the model folder (exactly once, file sink).

    With a warehouse, the folder is also the catalog table ``name``.
    """
    use_disk_state(lines.sparkSession)
    model = deduplicated_model(lines)
    if wh is not None:
        wh.register(name, model_path, model.schema)
    return _run(model.writeStream.format("parquet").outputMode("append")
                .option("path", model_path), checkpoint, once)


def stream_page_loads_by_browser_weekday(lines: DataFrame, wh: Warehouse, checkpoint: str,
                                         once: bool = True,
                                         name: str = "reports.page_loads_by_browser_weekday"
                                         ) -> StreamingQuery:
    """Running flagship counts over distinct page loads; the table is replaced each batch."""
    use_disk_state(lines.sparkSession)
    model = deduplicated_model(lines)
    counts = model.groupBy(F.col("browser"),
                           day_of_week(utc_date(F.col("event_ts"))).alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("num_page_loads"))
    return _run(counts.writeStream.outputMode("complete").foreachBatch(replace_whole(wh, name)),
                checkpoint, once)


def user_days(lines: DataFrame) -> DataFrame:
    """Distinct (date, user_name) of a line stream, without those that lack either.

    They are left out only after deduplication: a filter on parsed fields before
    it would be planned below the parse's projection and read each time text twice.
    """
    pairs = flatten_records(records(lines)).select(utc_date(F.col("event_ts")).alias("date"), "user_name")
    return pairs.dropDuplicates(["date", "user_name"]).where("date is not null and user_name is not null")


def stream_active_users_per_day(lines: DataFrame, wh: Warehouse, checkpoint: str,
                                once: bool = True,
                                name: str = "reports.active_users_per_day") -> StreamingQuery:
    """Running distinct users per event date; late events update old dates."""
    use_disk_state(lines.sparkSession)
    pairs = user_days(lines)
    counts = pairs.groupBy("date").agg(F.count(F.lit(1)).alias("active_users"))
    return _run(counts.writeStream.outputMode("complete").foreachBatch(replace_whole(wh, name)),
                checkpoint, once)


def late_events_per_object(batch: DataFrame) -> DataFrame:
    """Per object: records, late ones (over 7 days before landing) and future ones."""
    flat = flat_with_lineage(records(batch))
    lag = F.unix_micros("landed_at") - F.unix_micros("event_ts")
    return flat.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("num_records"),
        F.count_if(lag > _WEEK_MICROS).alias("num_late"),
        F.count_if(lag < 0).alias("num_future"))


def stream_late_event_monitor(lines: DataFrame, out_path: str, checkpoint: str,
                              once: bool = True, wh: Warehouse | None = None,
                              name: str = "reports.late_event_monitor") -> StreamingQuery:
    """One row per arriving object with its late and future record counts.

    Objects arrive whole, so each batch is aggregated on its own and no
    state is kept.  A batch's rows go to ``out_path/batch_id=<id>``, which a
    replay of that batch overwrites; with a warehouse the folder is also the
    catalog table ``name``, partitioned by batch_id.
    """
    if wh is not None:
        schema = T.StructType([
            T.StructField("file_path", T.StringType()), T.StructField("landed_at", T.TimestampType()),
            T.StructField("num_records", T.LongType()), T.StructField("num_late", T.LongType()),
            T.StructField("num_future", T.LongType()), T.StructField("batch_id", T.LongType())])
        wh.register(name, out_path, schema, ["batch_id"])
    def sink(batch: DataFrame, batch_id: int) -> None:
        late_events_per_object(batch).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return _run(lines.writeStream.foreachBatch(sink), checkpoint, once)


def stream_hourly_loads_with_watermark(lines: DataFrame, out_path: str, checkpoint: str,
                                       once: bool = True, watermark: str = "2 days") -> StreamingQuery:
    """Page loads per page in hourly event-time windows, emitted when the watermark closes them.

    Records more than ``watermark`` behind the latest event time seen are
    dropped; copies within the watermark are counted once.
    """
    use_disk_state(lines.sparkSession)
    flat = flatten_records(records(lines)).where(F.col("event_ts").isNotNull())
    counted = (flat.withWatermark("event_ts", watermark)
               .dropDuplicatesWithinWatermark(list(MODEL_COLUMNS))
               .groupBy(F.window("event_ts", "1 hour"), "page")
               .agg(F.count(F.lit(1)).alias("num_page_loads"))
               .select(F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), "page", "num_page_loads"))
    return _run(counted.writeStream.format("parquet").outputMode("append").option("path", out_path),
                checkpoint, once)


# --------------------------------------------------------------------------
# Final results of the streams once every object has arrived, stated in SQL
# for DuckDB over the landed lines.
# --------------------------------------------------------------------------

def _sql():
    from tidepool.plans.inputs import PAGE_LOAD_FLAT_SQL, with_model
    active = with_model("""
SELECT CAST(event_ts AS DATE) AS date, count(DISTINCT user_name) AS active_users FROM model
WHERE event_ts IS NOT NULL AND user_name IS NOT NULL GROUP BY 1""")
    late = f"""
SELECT file_path, max(landed_at) AS landed_at, count(*) AS num_records,
       count(*) FILTER (WHERE event_ts < landed_at - INTERVAL 7 DAY) AS num_late,
       count(*) FILTER (WHERE event_ts > landed_at) AS num_future
FROM ({PAGE_LOAD_FLAT_SQL}) GROUP BY 1"""
    return active, late


ACTIVE_USERS_PER_DAY_SQL, LATE_EVENTS_PER_OBJECT_SQL = _sql()
