"""Analytic reports over the page-load model.

Every report is one or two grouped aggregations.  Counts are combined
map-side before the shuffle, so a hot user or page (a monitoring account can
send a large share of all events) only adds rows to the partial aggregates of
the tasks that read it.  Windows run only over already-aggregated rows whose number per
partition is bounded by days, weeks, pages or browsers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import calendar_parts, day_of_week, utc_date, utc_hour, utc_hour_start, week_start



def with_date(model: DataFrame) -> DataFrame:
    return model.withColumn("date", utc_date(F.col("event_ts")))


def page_loads_by_page_day(model: DataFrame) -> DataFrame:
    """Page loads per (UTC event date, page); NULL date and page are groups."""
    return with_date(model).groupBy("date", "page").agg(F.count(F.lit(1)).alias("num_page_loads"))


def daily_active_users(model: DataFrame) -> DataFrame:
    """Distinct non-NULL users and page loads per date (NULL date is one row)."""
    return with_date(model).groupBy("date").agg(
        F.count_distinct("user_name").alias("active_users"),
        F.count(F.lit(1)).alias("num_page_loads"))


def page_loads_by_user(model: DataFrame) -> DataFrame:
    """Per user: loads, distinct pages, active days, first and last seen."""
    return with_date(model).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("num_page_loads"),
        F.count_distinct("page").alias("num_pages"),
        F.count_distinct("date").alias("active_days"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"))


def page_loads_by_browser_page(model: DataFrame) -> DataFrame:
    """Page loads per browser and page."""
    return model.groupBy("browser", "page").agg(F.count(F.lit(1)).alias("num_page_loads"))


def most_loaded_pages(counts: DataFrame, k: int = 3) -> DataFrame:
    """Of counts per browser and page, each browser's k greatest; ties by page, NULL page last."""
    w = Window.partitionBy("browser").orderBy(F.col("num_page_loads").desc(),
                                              F.col("page").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("browser", "rank", "page", "num_page_loads")


def top_pages_per_browser(model: DataFrame, k: int = 3) -> DataFrame:
    """The k most loaded pages per browser; ties by page, NULL page last."""
    return most_loaded_pages(page_loads_by_browser_page(model), k)


def browser_share_by_day(model: DataFrame) -> DataFrame:
    """Each browser's share of the date's page loads (rows with a time only)."""
    counts = (with_date(model).where(F.col("event_ts").isNotNull())
              .groupBy("date", "browser").agg(F.count(F.lit(1)).alias("num_page_loads")))
    total = F.sum("num_page_loads").over(Window.partitionBy("date"))
    return counts.withColumn("share", F.col("num_page_loads") / total)


def hourly_load_profile(model: DataFrame) -> DataFrame:
    """Page loads per (UTC weekday, hour of day)."""
    ts = F.col("event_ts")
    return model.groupBy(day_of_week(utc_date(ts)).alias("day_of_week"),
                         utc_hour(ts).alias("hour")).agg(F.count(F.lit(1)).alias("num_page_loads"))


#: Browser columns of the weekday pivot and the exact browser text each counts.
PIVOT_BROWSERS = {"chrome": "Chrome", "firefox": "Firefox", "safari": "Safari", "edge": "Edge"}


def weekday_browser_pivot(model: DataFrame) -> DataFrame:
    """One row per weekday, one count column per browser, plus other and unknown."""
    b = F.col("browser")
    aggs = [F.count_if(b == text).alias(name) for name, text in PIVOT_BROWSERS.items()]
    aggs.append(F.count_if(b.isNotNull() & ~b.isin(*PIVOT_BROWSERS.values())).alias("other"))
    aggs.append(F.count_if(b.isNull()).alias("unknown"))
    return (model.groupBy(day_of_week(utc_date(F.col("event_ts"))).alias("day_of_week"))
            .agg(*aggs))


def page_load_cube(model: DataFrame) -> DataFrame:
    """Page loads for all 8 subsets of (browser, page, weekday) with grouping_id."""
    dated = model.select("browser", "page",
                         day_of_week(utc_date(F.col("event_ts"))).alias("day_of_week"))
    return dated.cube("browser", "page", "day_of_week").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("num_page_loads")).select(
        "browser", "page", "day_of_week", "grouping_id", "num_page_loads")


def active_user_days(model: DataFrame) -> DataFrame:
    """Distinct (user_name, date) of rows with a user and a time."""
    return (with_date(model).where(F.col("user_name").isNotNull() & F.col("event_ts").isNotNull())
            .select("user_name", "date").distinct())


def new_vs_returning_users(model: DataFrame) -> DataFrame:
    """Per date: users seen for the first time, and users seen before.

    A user's first date is a window minimum over that user's active dates,
    which are at most one row per calendar day.
    """
    days = active_user_days(model)
    first = days.withColumn("first_date", F.min("date").over(Window.partitionBy("user_name")))
    return first.groupBy("date").agg(
        F.count_if(F.col("first_date") == F.col("date")).alias("new_users"),
        F.count_if(F.col("first_date") < F.col("date")).alias("returning_users"))


def calendar(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Every date from the least to the greatest non-NULL date, gaps included.

    The bounds are one aggregate row; the dates are generated from it.
    """
    bounds = dates.where(F.col(date_col).isNotNull()).agg(
        F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))


def rolling_7day_active_users(model: DataFrame, days: int = 7) -> DataFrame:
    """Distinct users active in the ``days`` days ending on each calendar date.

    Each active (user, date) is fanned out to the days dates it counts for,
    a fixed factor, so the distinct count per date is one aggregation.
    """
    ud = active_user_days(model)
    cover = ud.select("user_name", F.explode(
        F.sequence(F.col("date"), F.date_add(F.col("date"), days - 1))).alias("date"))
    window_users = cover.groupBy("date").agg(F.count_distinct("user_name").alias("active_users_7d"))
    day_users = ud.groupBy("date").agg(F.count(F.lit(1)).alias("active_users_1d"))
    cal = calendar(ud)
    return (cal.join(day_users, "date", "left").join(window_users, "date", "left")
            .select("date",
                    F.coalesce("active_users_1d", F.lit(0)).cast("bigint").alias("active_users_1d"),
                    F.coalesce("active_users_7d", F.lit(0)).cast("bigint").alias("active_users_7d")))


def top_users_by_loads(model: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most page loads, numbered from 1 (a top-k)."""
    counts = (model.where(F.col("user_name").isNotNull())
              .groupBy("user_name").agg(F.count(F.lit(1)).alias("num_page_loads")))
    order = [F.col("num_page_loads").desc(), F.col("user_name").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "user_name", "num_page_loads")


#: Feature columns of the user-page matrix and the exact page text each counts.
SITE_PAGES = {"home": "/home", "about": "/about", "contact": "/contact",
              "products": "/products", "cart": "/cart", "checkout": "/checkout"}


def user_page_matrix(model: DataFrame) -> DataFrame:
    """Per user, page loads on each site page and on any other page."""
    p = F.col("page")
    aggs = [F.count_if(p == text).alias(name) for name, text in SITE_PAGES.items()]
    aggs.append(F.count_if(p.isNull() | ~p.isin(*SITE_PAGES.values())).alias("other_pages"))
    return model.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(*aggs)


def gap_filled_date_dimension(model: DataFrame) -> DataFrame:
    """Continuous calendar from the first to the last event date with page loads (0 if none)."""
    dated = with_date(model).where(F.col("event_ts").isNotNull())
    per_day = dated.groupBy("date").agg(F.count(F.lit(1)).alias("num_page_loads"))
    cal = calendar_parts(calendar(per_day), "date")
    return (cal.join(per_day, "date", "left")
            .select("date", "year", "month", "day", "day_of_week", "week_of_year",
                    F.coalesce("num_page_loads", F.lit(0)).cast("bigint").alias("num_page_loads")))


def weekly_retention_cohorts(model: DataFrame) -> DataFrame:
    """Users by first active ISO week (Monday start) and how many are active each later week."""
    weeks = active_user_days(model).select("user_name", week_start(F.col("date")).alias("week")).distinct()
    cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_name")))
    counts = cohort.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("num_users"))
    size = F.sum(F.when(F.col("week") == F.col("cohort_week"), F.col("num_users"))).over(
        Window.partitionBy("cohort_week"))
    return counts.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "num_users", size.cast("bigint").alias("cohort_size"))


def hourly_volume_anomalies(model: DataFrame, z: float = 3.0) -> DataFrame:
    """Clock hours whose volume is more than z standard deviations from their slot's mean.

    A slot is (UTC weekday, hour of day); mean and population deviation are
    over the hours with rows in that slot, the hour itself included.
    """
    hours = (model.where(F.col("event_ts").isNotNull())
             .groupBy(utc_hour_start(F.col("event_ts")).alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("num_page_loads")))
    slot = Window.partitionBy(day_of_week(utc_date(F.col("hour_start"))),
                              utc_hour(F.col("hour_start")))
    stats = hours.select("hour_start", "num_page_loads",
                         F.avg("num_page_loads").over(slot).alias("mean"),
                         F.stddev_pop("num_page_loads").over(slot).alias("stddev"))
    return stats.where((F.col("stddev") > 0) &
                       (F.abs(F.col("num_page_loads") - F.col("mean")) > z * F.col("stddev")))


# ------------------------------------------------------------ approximate
def approx_distinct_users_per_day(model: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per date; memory per date is fixed."""
    return (with_date(model).where(F.col("event_ts").isNotNull() & F.col("user_name").isNotNull())
            .groupBy("date").agg(F.approx_count_distinct("user_name", rsd).alias("approx_users")))


def approx_loads_per_user_quantiles(model: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of page loads per active user, per date."""
    per_user = (with_date(model).where(F.col("event_ts").isNotNull() & F.col("user_name").isNotNull())
                .groupBy("date", "user_name").agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_user.groupBy("date").agg(q.alias("q")).select(
        "date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def user_load_counts(model: DataFrame) -> DataFrame:
    """Model rows per user_name, NULL included (one partially aggregated count)."""
    return model.groupBy("user_name").agg(F.count(F.lit(1)).alias("num_page_loads"))


def heavy_hitter_users(counts: DataFrame, share: float = 0.01) -> DataFrame:
    """Users with at least ``share`` of all model rows (NULL names excluded).

    ``counts`` is user_load_counts of the model (NULL user included, so it
    sums to all model rows).  Counts are exact; the total is a scalar
    subquery over the counts, so no row reaches the driver and no task
    sees all users.
    """
    total = counts.agg(F.sum("num_page_loads")).scalar()
    return (counts.where(F.col("user_name").isNotNull() &
                         (F.col("num_page_loads") >= F.lit(share) * total))
            .select("user_name", F.col("num_page_loads").alias("approx_loads")))


def sampled_page_counts(model: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows per page in a Bernoulli sample of the model.

    A row is kept when a seeded hash of its values falls below the fraction,
    so the sample does not depend on partitioning or run.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in model.columns]), F.lit(buckets))
    return (model.where(h < int(fraction * buckets))
            .groupBy("page").agg(F.count(F.lit(1)).alias("sampled_rows")))


def with_share(counts: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Each row's share of the column total (a scalar subquery over ``counts``)."""
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, F.col(count_col) / total)
