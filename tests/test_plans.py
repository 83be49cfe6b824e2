"""Physical plans: no cartesian or nested-loop joins, no per-row Python, pushdown and pruning."""

import pytest

from tidepool.plans import elt, lake, reports, sequences
from tidepool.plans.inputs import page_load_model, page_load_records

BAD_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

LAZY_JOBS = [
    elt.page_loads_by_browser_weekday, elt.model_top20_by_time, elt.staging_row_count,
    elt.orders_star_by_status_weekday, elt.hello_world_name_counts,
    reports.page_loads_by_page_day, reports.daily_active_users, reports.page_loads_by_user,
    reports.top_pages_per_browser, reports.browser_share_by_day, reports.hourly_load_profile,
    reports.weekday_browser_pivot, reports.page_load_cube, reports.new_vs_returning_users,
    reports.rolling_7day_active_users, reports.top_users_by_loads, reports.user_page_matrix,
    reports.gap_filled_date_dimension, reports.weekly_retention_cohorts,
    reports.hourly_volume_anomalies, reports.approx_distinct_users_per_day,
    reports.approx_loads_per_user_quantiles, reports.heavy_hitter_users,
    reports.sampled_page_shares,
    lake.raw_object_inventory, lake.records_by_object, lake.bad_timestamp_quarantine,
    lake.browser_value_report, lake.schema_drift_report, lake.late_arrival_report,
    lake.arrival_lag_matrix, lake.duplicate_event_report, lake.duplicate_object_report,
    lake.unloaded_objects, lake.manifest_orphans, lake.build_model_all_versions,
    sequences.user_sessions, sequences.session_stats_by_day, sequences.entry_exit_pages,
    sequences.page_transitions, sequences.page_transition_probabilities,
    sequences.checkout_funnel,
]


def plan_text(df) -> str:
    """The formatted physical plan, as df.explain("formatted") prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_cartesian_or_row_python(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in BAD_NODES:
        assert node not in text, f"{job.__name__} plans a {node}"


def test_record_scan_pushes_prefix_and_prunes_columns(spark, sf001):
    text = plan_text(page_load_model(spark, sf001))
    assert "StringStartsWith(file_path,raw/page_load/v1/)" in text
    assert "ReadSchema: struct<file_path:string,body:string>" in text


def test_counts_combine_before_shuffle(spark, sf001):
    text = plan_text(reports.daily_active_users(spark, sf001))
    assert text.count("HashAggregate") >= 2


def test_staged_model_reads_only_used_nested_fields(spark, sf001):
    from tidepool.operators.model import flatten_envelope
    from tidepool.session import run_warehouse
    wh = run_warehouse(spark, "test_plan_nested")
    elt.store_staging(wh, page_load_records(spark, sf001), "file:///lake")
    text = plan_text(flatten_envelope(wh.table(elt.STAGING)))
    assert ("ReadSchema: struct<metadata:struct<name:string,timestamp:string,version:string>,"
            "payload:struct<browser:string,page:string,user_name:string>>") in text
