"""Warehouse tables: create-if-absent, appends by name, atomic overwrites, compaction."""

import pytest
from pyspark.sql import functions as F

from tidepool.session import run_warehouse, scale_settings
from tidepool.sources.tables import file_stats


def test_create_if_absent_and_append_by_name(spark):
    wh = run_warehouse(spark, "test_tables")
    assert wh.create_table("staging.hello", "greeting STRING, name STRING")
    assert not wh.create_table("staging.hello", "greeting STRING, name STRING")
    # made-up rows, columns given in the other order
    rows = spark.createDataFrame([("Ana", "Hello"), (None, "Hello"), ("Ana", "Hello")],
                                 "name string, greeting string")
    wh.append(rows, "staging.hello")
    wh.append(rows, "staging.hello")
    got = {tuple(r) for r in wh.table("staging.hello").groupBy("greeting", "name").count().collect()}
    assert got == {("Hello", None, 2), ("Hello", "Ana", 4)}


def test_failed_overwrite_keeps_previous_rows(spark):
    wh = run_warehouse(spark, "test_atomic")
    wh.overwrite(spark.range(5).withColumnRenamed("id", "x"), "model.t", partition_by=[],
                 keep_definition=False)
    bad = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom")))
                                 .otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        wh.overwrite(bad, "model.t", partition_by=[])
    assert sorted(r.x for r in wh.table("model.t").collect()) == [0, 1, 2, 3, 4]


def test_failed_partitioned_overwrite_keeps_previous_rows(spark):
    wh = run_warehouse(spark, "test_atomic_parts")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "x int, p string")
    wh.overwrite(first, "staging.t", partition_by=["p"], keep_definition=False)
    bad = first.select(F.when(F.col("x") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("x"))
                       .cast("int").alias("x"), "p")
    with pytest.raises(Exception):
        wh.overwrite(bad, "staging.t", partition_by=["p"], keep_definition=False)
    assert sorted(tuple(r) for r in wh.table("staging.t").collect()) == [(1, "a"), (2, "b")]


def test_overwrite_keeps_declared_columns(spark):
    wh = run_warehouse(spark, "test_keep")
    wh.create_table("model.k", "a BIGINT, b STRING")
    wh.overwrite(spark.createDataFrame([("x", 1)], "b string, a int"), "model.k")
    assert [(f.name, f.dataType.simpleString()) for f in wh.table("model.k").schema.fields] == \
        [("a", "bigint"), ("b", "string")]


def test_replace_partitions_keeps_others(spark):
    wh = run_warehouse(spark, "test_parts")
    wh.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "x int, p string"), "s.t",
                 partition_by=["p"], keep_definition=False)
    wh.replace_partitions(spark.createDataFrame([(9, "b"), (8, "c")], "x int, p string"), "s.t")
    assert sorted(tuple(r) for r in wh.table("s.t").collect()) == [(1, "a"), (8, "c"), (9, "b")]


def test_compact_reduces_files_and_keeps_rows(spark):
    wh = run_warehouse(spark, "test_compact")
    df = spark.range(1000).repartition(20).withColumn("p", (F.col("id") % 3).cast("string"))
    wh.overwrite(df, "s.c", partition_by=["p"], keep_definition=False, cluster=False)
    before = file_stats(wh.table("s.c")).count()
    out = wh.compact("s.c")
    after = file_stats(out).count()
    assert out.count() == 1000 and after == 3 < before


def test_split_write_fills_each_table(spark):
    wh = run_warehouse(spark, "test_split")
    df = spark.createDataFrame([(1, "ok"), (2, "bad"), (3, "ok")], "x int, o string")
    out = wh.overwrite_split(df, "o", {"ok": "q.good", "bad": "q.bad", "none": "q.empty"})
    assert sorted(r.x for r in out["q.good"].collect()) == [1, 3]
    assert [r.x for r in out["q.bad"].collect()] == [2]
    assert out["q.empty"].count() == 0


def test_scale_settings_size_partitions():
    s = scale_settings(100 * 2**40)
    assert int(s["spark.sql.shuffle.partitions"]) == 409600
    assert scale_settings(1)["spark.sql.shuffle.partitions"] == "200"


def test_partitioned_overwrite_moves_location_in_place(spark):
    wh = run_warehouse(spark, "test_swap")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, p string")
    wh.overwrite(df, "s.swap", partition_by=["p"], keep_definition=False)
    first = wh.location("s.swap")
    assert not wh._tracks_partitions("s.swap")
    wh.overwrite(spark.createDataFrame([(3, "c")], "x int, p string"), "s.swap")
    assert wh.location("s.swap") != first
    assert [tuple(r) for r in wh.table("s.swap").collect()] == [(3, "c")]
    assert wh.partition_columns("s.swap") == ["p"]


def test_few_tasks_list_many_folders(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        run_warehouse(spark, "t")
        assert int(spark.conf.get(key)) == 4 * spark.sparkContext.defaultParallelism
        spark.conf.set(key, "7")
        run_warehouse(spark, "t")
        assert spark.conf.get(key) == "7"
    finally:
        spark.conf.set(key, before) if before else spark.conf.unset(key)


def test_split_write_keeps_a_file_open_for_each_table(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"

    def seen(batches):
        from pyspark import TaskContext
        for batch in batches:
            yield batch.assign(open_files=TaskContext.get().getLocalProperty(key))

    before = spark.conf.get(key)
    df = spark.createDataFrame([("ok",), ("bad",)], "o string").mapInPandas(seen, "o string, open_files string")
    out = run_warehouse(spark, "test_open_files").overwrite_split(df, "o", {"ok": "q.open_good", "bad": "q.open_bad"})
    assert int(out["q.open_good"].first().open_files) >= 2
    assert spark.conf.get(key) == before


def test_bounds_of_texts_are_taken_without_sorting_the_rows(spark, tmp_path):
    rows = [("b", 1), ("é", None), (None, 3), ("", 4), ("Z", 5), ("a", 6)]
    spark.createDataFrame(rows, "name string, n int").repartition(3).write.parquet(f"{tmp_path}/t")
    spark.createDataFrame([(None, None)], "name string, n int").write.mode("append").parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    found = file_stats(table, ["name", "n"])
    expected = table.groupBy(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size_bytes")).agg(
        F.count("*").alias("num_rows"), F.min("name").alias("min_name"), F.max("name").alias("max_name"), F.min("n").alias("min_n"), F.max("n").alias("max_n"))
    assert found.schema.names == expected.schema.names and sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
    read = found._jdf.queryExecution().sparkPlan().toString().split("MapInArrow")     # what lies below is done to each row
    assert len(read) == 2 and "Sort" not in read[1]
