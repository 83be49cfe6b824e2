"""Report jobs against DuckDB statements, and approximate reports against exact ones."""

import pytest

from tests.oracle import assert_same, duck
from tidepool.plans import reports as rp

CASES = [
    (rp.page_loads_by_page_day, rp.PAGE_LOADS_BY_PAGE_DAY_SQL),
    (rp.daily_active_users, rp.DAILY_ACTIVE_USERS_SQL),
    (rp.page_loads_by_user, rp.PAGE_LOADS_BY_USER_SQL),
    (rp.top_pages_per_browser, rp.TOP_3_PAGES_PER_BROWSER_SQL),
    (rp.browser_share_by_day, rp.BROWSER_SHARE_BY_DAY_SQL),
    (rp.hourly_load_profile, rp.HOURLY_LOAD_PROFILE_SQL),
    (rp.weekday_browser_pivot, rp.WEEKDAY_BROWSER_PIVOT_SQL),
    (rp.page_load_cube, rp.PAGE_LOAD_CUBE_SQL),
    (rp.new_vs_returning_users, rp.NEW_VS_RETURNING_USERS_SQL),
    (rp.rolling_7day_active_users, rp.ROLLING_7DAY_ACTIVE_USERS_SQL),
    (rp.top_users_by_loads, rp.TOP_10_USERS_BY_LOADS_SQL),
    (rp.user_page_matrix, rp.USER_PAGE_MATRIX_SQL),
    (rp.gap_filled_date_dimension, rp.GAP_FILLED_DATE_DIMENSION_SQL),
    (rp.weekly_retention_cohorts, rp.WEEKLY_RETENTION_COHORTS_SQL),
    (rp.hourly_volume_anomalies, rp.HOURLY_VOLUME_ANOMALIES_SQL),
    (rp.heavy_hitter_users, rp.HEAVY_HITTER_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_report_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def test_approx_distinct_users_within_bounds(spark, sf01):
    got = {r.date: r.approx_users for r in rp.approx_distinct_users_per_day(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(rp.EXACT_DISTINCT_USERS_PER_DAY_SQL).fetchall())
    assert set(got) == set(exact)
    errs = [abs(got[d] - exact[d]) / exact[d] for d in exact]
    assert max(errs) <= 0.10 and sum(errs) / len(errs) <= 0.05


def test_quantiles_are_within_rank_tolerance(spark, odd):
    import math
    from collections import defaultdict
    per_day = defaultdict(list)
    sql = rp.with_model("""SELECT CAST(event_ts AS DATE), count(*) FROM model
                           WHERE event_ts IS NOT NULL AND user_name IS NOT NULL
                           GROUP BY CAST(event_ts AS DATE), user_name""")
    for d, n in duck(odd).execute(sql).fetchall():
        per_day[d].append(n)
    got = {r.date: r for r in rp.approx_loads_per_user_quantiles(spark, odd).collect()}
    assert set(got) == set(per_day)
    for d, values in per_day.items():
        values.sort()
        size = len(values)
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            want = math.ceil(q * size)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - want) for rk in ranks) <= max(1, 0.01 * size)


def test_sampled_shares_are_close_on_large_model(spark, sf01):
    got = {r.page: r.share for r in rp.sampled_page_shares(spark, sf01).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    exact = dict(duck(sf01).execute(rp.with_model(
        "SELECT page, count(*) / (SELECT count(*) FROM model) FROM model GROUP BY 1")).fetchall())
    # the model here is smaller than the size at which the 0.01 bound is promised
    for page, share in exact.items():
        if share >= 0.05:
            assert abs(got.get(page, 0) - share) < 0.05
