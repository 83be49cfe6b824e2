"""Reports, summaries and layouts for readers, against SQL and against the model itself."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tests.test_upkeep import DAYS, same
from tests.test_incremental import _event, _objects
from tidepool.operators.model import build_model
from tidepool.plans import elt, marts, reports
from tidepool.session import run_warehouse
from tidepool.sources.lake import records


@pytest.mark.parametrize("job,sql", [
    (marts.publish_reports_from_star, marts.STANDING_REPORTS_SQL),
    (marts.daily_loads_as_of_build, marts.DAILY_LOADS_AS_OF_BUILD_SQL),
], ids=["reports", "builds"])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert assert_same(job(spark, odd), sql, odd) > 0


def test_stored_reports_have_all_columns_and_survive_a_failed_run(spark, odd, monkeypatch):
    wh, model = run_warehouse(spark, "reports", own_namespaces=True), reports.page_load_model(spark, odd)
    stored = elt.store_star(wh, elt.store_model(wh, model).table)
    marts.publish_reports(wh, stored)
    assert_same(wh.table("mart.page_loads_by_user"), reports.PAGE_LOADS_BY_USER_SQL, odd)
    assert_same(wh.table("mart.top_pages_per_browser"), reports.TOP_3_PAGES_PER_BROWSER_SQL, odd)
    before = set(wh.table("mart.daily_active_users").inputFiles())
    good = marts.standing_reports(stored)
    broken = good["hourly_load_profile"].withColumn("hour", F.raise_error(F.lit("stopped")).cast("int"))
    monkeypatch.setattr(marts, "standing_reports", lambda _: good | {"hourly_load_profile": broken})
    with pytest.raises(Exception, match="stopped"):
        marts.publish_reports(wh, stored)
    assert set(wh.table("mart.daily_active_users").inputFiles()) == before


def test_users_of_every_range_are_close_to_the_exact_numbers(spark, sf01):
    found = {(x.from_date, x.to_date): x.approx_users for x in marts.distinct_users_any_range(spark, sf01).collect()}
    exact = {(a, b): n for a, b, n in duck(sf01).execute(marts.EXACT_USERS_PER_RANGE_SQL).fetchall()}
    errors = [abs(found[k] - n) / n for k, n in exact.items()]
    assert found.keys() == exact.keys() and max(errors) <= 0.1 and sum(errors) / len(errors) <= 0.05


def test_summaries_that_grow_equal_fresh_ones(spark):
    wh, one, all_ = run_warehouse(spark, "sketches"), *(build_model(records(_objects(spark, d))) for d in (DAYS[0], sum(DAYS, [])))
    later = _objects(spark, [(4, "d", [_event("/9", user_name=""), _event("/9", user_name="c")])])
    all_ = all_.union(build_model(records(later)))
    wh.overwrite(marts.user_summaries(one), marts.USERS_BY_DAY, partition_by=["date"], keep_definition=False)
    for _ in range(2):      # rows that come again change nothing
        marts.add_to_summaries(wh, all_)
        ranges = marts.users_in_every_range(wh.table(marts.USERS_BY_DAY)).collect()
        assert sorted(ranges) == sorted(marts.users_in_every_range(marts.user_summaries(all_)).collect())
    assert round(ranges[0].approx_users) == all_.where("event_ts is not null").agg(F.count_distinct("user_name")).first()[0]


@pytest.mark.parametrize("size", ["odd", "sf001", "sf01"])
def test_filters_skip_most_files_of_the_clustered_model(spark, size, request):
    folder = request.getfixturevalue(size)
    rows = marts.cluster_model_files(spark, folder)
    assert_same(rows.select("filter_column", "filter_value", "num_rows"), marts.MODEL_FILTERS_SQL, folder)
    assert rows.where("num_files_read < 1 or num_files_read > num_files").isEmpty()
    if size != "odd":
        shares = {r[0]: r[1] for r in rows.groupBy("filter_column").agg(F.avg(F.col("num_files_read") / F.col("num_files"))).collect()}
        assert shares.keys() == {"date", "user_name"} and max(shares.values()) <= 0.5


def test_the_clustered_model_has_the_same_rows_and_exact_bounds(spark, odd):
    wh = run_warehouse(spark, "clustered", own_namespaces=True)
    before = elt.store_model(wh, reports.page_load_model(spark, odd)).table
    table = marts.cluster_model(wh)
    assert same(before, wh.table(elt.MODEL)) and before.count() == table.count()
    bounds = [(f.min_user_name, f.max_user_name) for f in marts.file_stats(table, ["user_name"]).collect() if f.min_user_name is not None]
    for row in marts.files_read_by_filters(table, {"user_name": F.col("user_name")}).collect():
        assert row.num_files_read == sum(lo <= row.filter_value <= hi for lo, hi in bounds)
