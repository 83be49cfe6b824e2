"""Sessions, transitions, funnel and PageRank against DuckDB and brute force."""

import datetime as dt

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from tidepool.operators import sequences as sq
from tidepool.plans import sequences as jobs

CASES = [
    (jobs.user_sessions, jobs.USER_SESSIONS_SQL),
    (jobs.session_stats_by_day, jobs.SESSION_STATS_BY_DAY_SQL),
    (jobs.entry_exit_pages, jobs.ENTRY_EXIT_PAGES_SQL),
    (jobs.page_transitions, jobs.PAGE_TRANSITIONS_SQL),
    (jobs.page_transition_probabilities, jobs.PAGE_TRANSITION_PROBABILITIES_SQL),
    (jobs.checkout_funnel, jobs.CHECKOUT_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sequence_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd, digits=6)


def _model(spark, rows):
    return spark.createDataFrame(
        [("page_load", "v1", ts, page, user, browser) for user, ts, page, browser in rows],
        "event_name string, event_version string, event_ts timestamp, page string, "
        "user_name string, browser string")


def t(minutes):
    return dt.datetime(2026, 2, 1, 23, 0) + dt.timedelta(minutes=minutes)


def test_sessions_cross_bucket_edges(spark):
    # made-up loads: gaps of exactly 30 minutes, ties, a NULL page and a day change
    rows = [("a", t(0), "/home", "Chrome"), ("a", t(30), "/cart", "Chrome"),
            ("a", t(60), None, "Chrome"), ("a", t(60), "/home", None),
            ("a", t(91), "/home", "Edge"), ("a", t(200), "/x", "Edge"),
            ("b", t(10), "/home", "Safari"), ("b", t(5000), "/home", "Safari")]
    got = sorted(tuple(r) for r in sq.user_sessions(_model(spark, rows)).collect())
    assert got == [("a", t(0), t(60), 4, 2), ("a", t(91), t(91), 1, 1), ("a", t(200), t(200), 1, 1),
                   ("b", t(10), t(10), 1, 1), ("b", t(5000), t(5000), 1, 1)]


def test_sessions_do_not_depend_on_bucket_size(spark, sf001):
    from tidepool.plans.inputs import page_load_model
    loads = sq.user_loads(page_load_model(spark, sf001))
    small = sq.sessionize(loads, bucket_micros=60_000_000).select("user_name", "event_ts", "page",
                                                                   "browser", "session_start")
    large = sq.sessionize(loads, bucket_micros=10**13).select("user_name", "event_ts", "page",
                                                              "browser", "session_start")
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0


def test_transition_sum_law(spark, sf001):
    from tidepool.plans.inputs import with_model
    total = jobs.page_transitions(spark, sf001).groupBy().sum("num_transitions").collect()[0][0]
    rows, users = duck(sf001).execute(with_model(
        "SELECT count(*), count(DISTINCT user_name) FROM model "
        "WHERE user_name IS NOT NULL AND event_ts IS NOT NULL")).fetchall()[0]
    assert total == rows - users


def test_page_rank_matches_dense_solution(spark, odd):
    from tidepool.plans.inputs import with_model
    edges = duck(odd).execute(with_model(jobs._ORDERED + """
        SELECT prev_page, page, count(*) FROM marked WHERE rn > 1 AND prev_page IS NOT NULL
        AND page IS NOT NULL GROUP BY 1, 2""")).fetchall()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    a = np.eye(n) - 0.85 * m
    rank = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = {r.page: r.rank for r in jobs.page_rank_of_pages(spark, odd).collect()}
    assert set(got) == set(nodes)
    for p, i in idx.items():
        assert abs(got[p] - rank[i]) <= 1e-6 * rank[i]


def test_page_rank_counts_transitions_once(spark, sf001, monkeypatch):
    read, count = spark.sparkContext.accumulator(0), jobs.sq.page_transitions

    def watched(model):
        def see(batches):
            for batch in batches:
                read.add(len(batch))
                yield batch
        found = count(model)
        return found.mapInPandas(see, found.schema)

    expected = jobs.page_transitions(spark, sf001).count()
    monkeypatch.setattr(jobs.sq, "page_transitions", watched)
    jobs.page_rank_of_pages(spark, sf001).collect()
    assert read.value == expected
