"""Streaming jobs on a feed the test writes, stopped and restarted between appends."""

import tempfile

from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidepool.plans import elt
from tidepool.session import run_warehouse
from tidepool.streaming import pipelines as sp


def _feed_in_two_parts(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/landed_lines.parquet")
    cut = lines.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    first = lines.where(F.unix_micros("landed_at") <= cut)
    second = lines.where(F.unix_micros("landed_at") > cut)
    return [first, second]


def _replay(spark, data_dir, start):
    root = tempfile.mkdtemp(prefix="tidepool-stream-")
    for part in _feed_in_two_parts(spark, data_dir):
        part.write.mode("append").parquet(f"{root}/feed")
        start(sp.line_stream(spark, f"{root}/feed"), root).awaitTermination()
    return root


def test_stream_model_equals_batch_model(spark, sf001):
    root = _replay(spark, sf001, lambda s, r: sp.stream_build_model(s, f"{r}/model", f"{r}/ck"))
    assert_same(spark.read.parquet(f"{root}/model"), elt.DISTINCT_PAGE_LOADS_SQL, sf001)


def test_stream_flagship_equals_batch(spark, sf001):
    wh = run_warehouse(spark, "test_stream_flagship")
    _replay(spark, sf001, lambda s, r: sp.stream_page_loads_by_browser_weekday(s, wh, f"{r}/ck"))
    out = wh.read_path(wh.location("reports.page_loads_by_browser_weekday"))
    assert_same(out, elt.PAGE_LOADS_BY_BROWSER_WEEKDAY_SQL, sf001)


def test_stream_active_users(spark, sf001):
    wh = run_warehouse(spark, "test_stream_users")
    _replay(spark, sf001, lambda s, r: sp.stream_active_users_per_day(s, wh, f"{r}/ck"))
    out = wh.read_path(wh.location("reports.active_users_per_day"))
    assert_same(out, sp.ACTIVE_USERS_PER_DAY_SQL, sf001)


def test_stream_late_monitor(spark, sf001):
    root = _replay(spark, sf001, lambda s, r: sp.stream_late_event_monitor(s, f"{r}/late", f"{r}/ck"))
    out = spark.read.parquet(f"{root}/late").drop("batch_id")
    assert_same(out, sp.LATE_EVENTS_PER_OBJECT_SQL, sf001)


def test_stream_staging_stages_every_line_once(spark, sf001):
    wh = run_warehouse(spark, "test_stream_staging")
    started = []

    def start(s, r):
        query = sp.stream_load_staging(s, wh, "file:///lake", f"{r}/ck", start_empty=not started)
        started.append(query)
        return query

    _replay(spark, sf001, start)
    staged = wh.table("staging.page_load_v1")
    from tidepool.plans.inputs import page_load_records
    recs = page_load_records(spark, sf001)
    assert staged.count() == recs.count()
    got = staged.groupBy("loaded_from").count()
    want = recs.groupBy(F.concat(F.lit("file:///lake/"), "file_path").alias("loaded_from")).count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _line(ts, page, user="u1"):
    # a made-up page-load line
    return ('{"metadata":{"name":"page_load","version":"v1","timestamp":"%s"},'
            '"payload":{"page":"%s","user_name":"%s","browser":"Edge"}}' % (ts, page, user))


def test_watermark_closes_windows_and_drops_late_rows(spark):
    import datetime as dt
    root = tempfile.mkdtemp(prefix="tidepool-wm-")
    landed = dt.datetime(2026, 2, 20)
    batches = [
        [_line("2026-02-10T10:05:00", "/home"), _line("2026-02-10T10:50:00", "/home"),
         _line("2026-02-10T10:50:00", "/home"), _line("2026-02-13T09:00:00", "/cart")],
        # 2026-02-09 is more than two days behind the latest time seen: dropped
        [_line("2026-02-09T08:00:00", "/home", "u2"), _line("2026-02-16T00:00:00", "/cart")],
    ]
    for i, bodies in enumerate(batches):
        rows = [(f"raw/page_load/v1/2026/2/20/o{i}.jsonl", n + 1, b, landed) for n, b in enumerate(bodies)]
        spark.createDataFrame(rows, sp.LINE_SCHEMA).write.mode("append").parquet(f"{root}/feed")
        sp.stream_hourly_loads_with_watermark(sp.line_stream(spark, f"{root}/feed"), f"{root}/out",
                                              f"{root}/ck").awaitTermination()
    got = {(r.window_start.replace(tzinfo=None), r.page, r.num_page_loads)
           for r in spark.read.parquet(f"{root}/out").collect()}
    assert (dt.datetime(2026, 2, 10, 10), "/home", 2) in got
    assert all(r[0] != dt.datetime(2026, 2, 9, 8) for r in got)
    assert (dt.datetime(2026, 2, 16, 0), "/cart", 1) not in got


def test_staging_keeps_objects_that_span_batches_and_new_fields(spark):
    import datetime as dt
    root = tempfile.mkdtemp(prefix="tidepool-span-")
    wh = run_warehouse(spark, "test_span", own_namespaces=True)
    landed = dt.datetime(2026, 2, 20)
    bodies = [_line("2026-02-10T10:05:00", "/home"), _line("2026-02-10T10:50:00", "/cart").replace('"page"', '"campaign":"x","page"')]
    for n, body in enumerate(bodies):
        spark.createDataFrame([("raw/page_load/v1/2026/2/20/o.jsonl", n + 1, body, landed)], sp.LINE_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{root}/feed")
    sp.stream_load_staging(sp.line_stream(spark, f"{root}/feed", max_files_per_trigger=1), wh, "file:///lake",
                           f"{root}/ck").awaitTermination()
    wh.refresh("staging.page_load_v1")
    rows = wh.table("staging.page_load_v1").collect()
    assert sorted((r.payload.page, r.payload.campaign) for r in rows) == [("/cart", "x"), ("/home", None)]
    assert len({r.batch for r in rows}) == 2


def test_user_days_parse_each_line_once(spark):
    root = tempfile.mkdtemp(prefix="tidepool-days-")
    spark.createDataFrame([("raw/page_load/v1/2026/2/20/o.jsonl", 1, _line("2026-02-10T10:05:00", "/home"), None)],
                          sp.LINE_SCHEMA).write.parquet(f"{root}/feed")
    query = (sp.user_days(sp.line_stream(spark, f"{root}/feed")).writeStream.format("noop")
             .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    above, below = query._jsq.explainInternal(False).split("StreamingDeduplicate", 1)
    assert "Filter" in above
    # Below, only the choice of record lines is a filter.
    assert not [line for line in below.splitlines() if "Filter" in line and "_raw" in line]


def test_state_rows_are_not_counted_unless_asked(spark):
    key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    session = spark.newSession()
    sp.use_disk_state(session)
    assert session.conf.get(key) == "false"
    session.conf.set(key, "true")
    sp.use_disk_state(session)
    assert session.conf.get(key) == "true"
