"""One user with a third of all rows: sequence operators stay exact and split the hot user.

The page loads are made up for the test."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from tidepool.operators import sequences as sq

BASE = dt.datetime(2026, 2, 1)


def made_up_model(spark, seed=3):
    rnd = random.Random(seed)
    rows = []
    pages = ["/home", "/cart", "/checkout", None, "/products"]
    for i in range(2000):
        user = "hot" if i % 3 == 0 else f"u{rnd.randrange(60)}"
        ts = BASE + dt.timedelta(minutes=rnd.randrange(0, 5 * 24 * 60), seconds=rnd.choice([0, 30]))
        rows.append(("page_load", "v1", ts, rnd.choice(pages), user, rnd.choice(["Edge", None])))
    return spark.createDataFrame(rows, "event_name string, event_version string, event_ts timestamp, "
                                       "page string, user_name string, browser string").dropDuplicates()


def brute_sessions(pdf, gap=pd.Timedelta(minutes=30)):
    out = []
    key = lambda r: (r.event_ts, r.page is not None, r.page or "", r.browser is not None, r.browser or "")
    for user, g in pdf.groupby("user_name"):
        loads = sorted(g.itertuples(), key=key)
        start = prev = None
        pages, n = set(), 0
        for r in loads:
            if prev is None or r.event_ts - prev.event_ts > gap:
                if start is not None:
                    out.append((user, start.event_ts, prev.event_ts, n, len(pages)))
                start, pages, n = r, set(), 0
            n += 1
            if r.page is not None:
                pages.add(r.page)
            prev = r
        out.append((user, start.event_ts, prev.event_ts, n, len(pages)))
    return sorted(out)


def test_sessions_exact_with_hot_user(spark):
    model = made_up_model(spark)
    pdf = model.toPandas()
    pdf["page"] = pdf["page"].astype(object).where(pdf["page"].notna(), None)
    pdf["browser"] = pdf["browser"].astype(object).where(pdf["browser"].notna(), None)
    want = brute_sessions(pdf)
    got = sorted((r.user_name, pd.Timestamp(r.session_start), pd.Timestamp(r.session_end),
                  r.num_page_loads, r.num_pages) for r in sq.user_sessions(model).collect())
    assert got == want


def test_hot_user_is_spread_over_buckets(spark):
    model = made_up_model(spark)
    p = sq.with_previous_load(sq.user_loads(model))
    groups = p.where(F.col("user_name") == "hot").select("_bucket").distinct().count()
    assert groups > 50
    hot = model.where(F.col("user_name") == "hot").count()
    assert p.where((F.col("user_name") == "hot") & F.col("prev").isNull()).count() == 1
    assert p.where(F.col("user_name") == "hot").count() == hot


def test_transitions_exact_with_hot_user(spark):
    model = made_up_model(spark)
    pdf = model.toPandas()
    counts = {}
    for _, g in pdf.groupby("user_name"):
        g = g.assign(pk=g.page.isna().map(lambda x: not x), pv=g.page.fillna(""),
                     bk=g.browser.isna().map(lambda x: not x), bv=g.browser.fillna(""))
        g = g.sort_values(["event_ts", "pk", "pv", "bk", "bv"])
        pages = [None if pd.isna(x) else x for x in g.page]
        for a, b in zip(pages, pages[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    got = {(r.from_page, r.to_page): r.num_transitions for r in sq.page_transitions(model).collect()}
    assert got == counts
