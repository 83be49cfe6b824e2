"""Learning jobs: held-out accuracy and shape checks."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.operators import learning as ml
from tidepool.plans import learning as jobs
from tidepool.plans.inputs import page_load_model


def test_kmeans_assigns_every_user(spark, sf01):
    out = jobs.kmeans_user_segments(spark, sf01)
    model = page_load_model(spark, sf01)
    users = model.where(F.col("user_name").isNotNull()).select("user_name").distinct().count()
    assert out.count() == users
    segs = {r.segment for r in out.select("segment").distinct().collect()}
    assert segs <= set(range(4)) and len(segs) > 1


def test_propensity_beats_chance_on_held_out_users(spark, sf01):
    fitted = ml.checkout_propensity(ml.checkout_examples(page_load_model(spark, sf01)).cache())
    assert fitted.test_auc > 0.6
    assert fitted.scores.where(~F.col("checkout_probability").between(0, 1)).count() == 0


def test_propensity_features_stop_before_checkout(spark):
    # made-up loads of one user on one day
    t = dt.datetime(2026, 2, 2, 10)
    rows = [("page_load", "v1", t + dt.timedelta(minutes=m), p, "u", "Edge")
            for m, p in [(0, "/home"), (1, "/cart"), (2, "/checkout"), (3, "/cart"), (4, "/home")]]
    df = spark.createDataFrame(rows, "event_name string, event_version string, event_ts timestamp, "
                                     "page string, user_name string, browser string")
    r = ml.checkout_examples(df).collect()[0]
    assert (r.home, r.cart, r.loads_before, r.label) == (1, 1, 2, 1)


def test_forecast_covers_next_week(spark, sf01):
    out = jobs.daily_load_forecast(spark, sf01).orderBy("date").collect()
    last = page_load_model(spark, sf01).where(F.col("event_ts").isNotNull()) \
        .agg(F.max(F.to_date("event_ts"))).first()[0]
    assert [r.date for r in out] == [last + dt.timedelta(days=i) for i in range(1, 8)]
    assert all(r.forecast_page_loads >= 0 for r in out)


def test_forecast_against_a_known_week(spark):
    # Made-up counts: a trend with quiet Sundays, strays before the start and a last day that is still landing.
    import datetime as dt

    from tidepool.operators.learning import daily_load_forecast

    start = dt.date(2026, 1, 5)
    expected = {start + dt.timedelta(k): 1000 + 5 * k - 400 * (k % 7 == 6) for k in range(70)}
    known = [(d, n) for d, n in expected.items() if d < start + dt.timedelta(60)]
    rows = [(start - dt.timedelta(9), 3), *known, (start + dt.timedelta(60), 11)]
    out = daily_load_forecast(spark.createDataFrame(rows, "date date, n long")).collect()
    assert len(out) == 7
    assert all(abs(r.forecast_page_loads - expected[r.date]) < 30 for r in out)


def test_forecast_keeps_busy_days_and_lasting_falls(spark):
    # Made-up counts: one very busy day; a lasting fall; a month of late strays before the first full day.
    start = dt.date(2026, 1, 5)
    for counts, low, high in [([1000] * 14 + [7000] + [1000] * 15, 500, 2500), ([1000] * 60 + [300] * 20, 0, 600),
                              ([5, 9, 7, 8] * 8 + [180] + [1000] * 40 + [400, 2], 990, 1010)]:
        days = spark.createDataFrame([(start + dt.timedelta(k), n) for k, n in enumerate(counts)], "date date, n long")
        out = [r.forecast_page_loads for r in ml.daily_load_forecast(days).collect()]
        assert len(out) == 7 and low <= min(out) and max(out) <= high
