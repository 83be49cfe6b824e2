"""The batch ELT jobs against DuckDB statements of what they return."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidepool.plans import elt

CASES = [
    (elt.page_loads_by_browser_weekday, elt.PAGE_LOADS_BY_BROWSER_WEEKDAY_SQL),
    (elt.build_model, elt.DISTINCT_PAGE_LOADS_SQL),
    (elt.staging_row_count, elt.STAGING_ROW_COUNT_SQL),
    (elt.model_top20_by_time, elt.FIRST_20_PAGE_LOADS_BY_TIME_SQL),
    (elt.build_dim_user, elt.DIM_USER_SQL),
    (elt.build_dim_page, elt.DIM_PAGE_SQL),
    (elt.build_dim_browser, elt.DIM_BROWSER_SQL),
    (elt.dim_page_normalized, elt.DIM_PAGE_NORMALIZED_SQL),
    (elt.build_dim_date, elt.DIM_DATE_SQL),
    (elt.build_fact_page_load, elt.FACT_PAGE_LOAD_SQL),
    (elt.run_elt, elt.PAGE_LOADS_BY_BROWSER_WEEKDAY_SQL),
    (elt.star_integrity_report, elt.STAR_INTEGRITY_SQL),
    (elt.orders_star_by_status_weekday, elt.ORDERS_BY_STATUS_WEEKDAY_SQL),
    (elt.hello_world_load, elt.HELLO_WORLD_TWICE_SQL),
    (elt.hello_world_name_counts, elt.HELLO_WORLD_NAME_COUNTS_SQL),
    (elt.read_raw_page_loads, elt.RAW_PAGE_LOADS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_job_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def test_star_laws(spark, sf001):
    fact = elt.build_fact_page_load(spark, sf001)
    model = elt.build_model(spark, sf001)
    report = elt.page_loads_by_browser_weekday(spark, sf001)
    total = report.groupBy().sum("num_page_loads").collect()[0][0]
    assert fact.count() == model.count() == total


def test_run_elt_is_repeatable(spark, sf001):
    first = sorted(elt.run_elt(spark, sf001).collect(), key=str)
    second = sorted(elt.run_elt(spark, sf001).collect(), key=str)
    assert first == second


def test_hello_world_load_doubles_rows(spark, sf001):
    out = elt.hello_world_load(spark, sf001)
    n = spark.read.parquet(f"{sf001}/hello_world.parquet").count()
    assert out.groupBy().sum("num_rows").collect()[0][0] == 2 * n


def test_load_staging_rows_at_a_fixed_time(spark, odd):
    import datetime as dt

    from tidepool.plans.inputs import lake_uri
    at = dt.datetime(2026, 3, 1, 2, 30)
    out = elt.load_staging(spark, odd, loaded_at=at.replace(tzinfo=dt.timezone.utc))
    sql = elt.STAGING_ROWS_SQL_TEMPLATE.format(loaded_at=at.isoformat(sep=" "),
                                               lake_uri=lake_uri(odd))
    assert_same(out, sql, odd)


def test_star_does_not_depend_on_partitioning(spark, sf001):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set(key, n)
            results.append((sorted(map(tuple, elt.build_fact_page_load(spark, sf001).collect()), key=str),
                            sorted(map(tuple, elt.build_dim_user(spark, sf001).collect()), key=str)))
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1]


def test_model_build_reports_counts(spark, sf001):
    from tidepool.operators.model import flatten_records
    from tidepool.plans.inputs import page_load_records
    from tidepool.session import run_warehouse
    wh = run_warehouse(spark, "test_model_runs", own_namespaces=True)
    built = elt.store_model(wh, flatten_records(page_load_records(spark, sf001)))
    row = elt.staging_row_count(spark, sf001).collect()[0]
    assert (built.records, built.model_rows) == (row.staged_records, row.model_rows)
    runs = wh.table(elt.MODEL_RUNS).collect()
    assert [(r.records, r.model_rows) for r in runs] == [(built.records, built.model_rows)]


def test_run_elt_twice_stores_the_same_tables(spark, sf001):
    names = [elt.MODEL, elt.DIM_USER, elt.DIM_PAGE, elt.DIM_BROWSER, elt.DIM_DATE, elt.FACT]

    def snapshot():
        elt.run_elt(spark, sf001).collect()
        return {n: sorted(map(tuple, spark.table(n).collect()), key=str) for n in names}

    assert snapshot() == snapshot()


def test_a_small_load_is_shared_by_all_cores(spark):
    lines = spark.range(40).selectExpr("concat('o', id % 9) as file_path", "cast(id as string) as body").coalesce(1)
    shared = elt.share_out(lines)
    assert shared.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert shared.groupBy("file_path", F.spark_partition_id()).count().count() == 9
    assert sorted(shared.collect()) == sorted(lines.collect())
