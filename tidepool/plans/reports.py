"""Report jobs over the page-load model of a data folder's raw lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import reports as r
from tidepool.plans.inputs import page_load_model, with_model
from tidepool.session import materialize


def _model(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_load_model(spark, data_dir)


def page_loads_by_page_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page loads per page and UTC event date."""
    return r.page_loads_by_page_day(_model(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and page loads per event date."""
    return r.daily_active_users(_model(spark, data_dir))


def page_loads_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: loads, distinct pages, active days, first and last seen."""
    return r.page_loads_by_user(_model(spark, data_dir))


def top_pages_per_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most loaded pages for each browser."""
    return r.top_pages_per_browser(_model(spark, data_dir))


def browser_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each browser's share of the day's page loads."""
    return r.browser_share_by_day(_model(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page loads by weekday and hour of day."""
    return r.hourly_load_profile(_model(spark, data_dir))


def weekday_browser_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship counts as one row per weekday and one column per browser."""
    return r.weekday_browser_pivot(_model(spark, data_dir))


def page_load_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page loads over all subsets of browser, page and weekday."""
    return r.page_load_cube(_model(spark, data_dir))


def new_vs_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning active users per event date."""
    return r.new_vs_returning_users(_model(spark, data_dir))


def rolling_7day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users in the seven days ending on each date of a gap-free calendar."""
    return r.rolling_7day_active_users(materialize(spark, _model(spark, data_dir), "model"))


def top_users_by_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most page loads."""
    return r.top_users_by_loads(_model(spark, data_dir))


def user_page_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, page loads on each site page: a wide feature table."""
    return r.user_page_matrix(_model(spark, data_dir))


def gap_filled_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous calendar with calendar parts and page loads per date."""
    return r.gap_filled_date_dimension(materialize(spark, _model(spark, data_dir), "model"))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts by first active week and their later weekly activity."""
    return r.weekly_retention_cohorts(_model(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock hours far from the usual volume of their weekday and hour."""
    return r.hourly_volume_anomalies(_model(spark, data_dir))


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per date, with fixed memory per date."""
    return r.approx_distinct_users_per_day(_model(spark, data_dir))


def approx_loads_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of loads per user per day."""
    return r.approx_loads_per_user_quantiles(_model(spark, data_dir))


def heavy_hitter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least one percent of all page loads."""
    counts = materialize(spark, r.user_load_counts(_model(spark, data_dir)), "user_counts")
    return r.heavy_hitter_users(counts)


def sampled_page_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page shares estimated from a 1% sample of the model."""
    counts = materialize(spark, r.sampled_page_counts(_model(spark, data_dir)), "page_sample")
    return r.with_share(counts, "sampled_rows")


# --------------------------------------------------------------------------
# What the reports return, stated in SQL for DuckDB over the same tables.
# --------------------------------------------------------------------------

PAGE_LOADS_BY_PAGE_DAY_SQL = with_model("""
SELECT CAST(event_ts AS DATE) AS date, page, count(*) AS num_page_loads FROM model GROUP BY ALL""")

DAILY_ACTIVE_USERS_SQL = with_model("""
SELECT CAST(event_ts AS DATE) AS date, count(DISTINCT user_name) AS active_users,
       count(*) AS num_page_loads
FROM model GROUP BY ALL""")

PAGE_LOADS_BY_USER_SQL = with_model("""
SELECT user_name, count(*) AS num_page_loads, count(DISTINCT page) AS num_pages,
       count(DISTINCT CAST(event_ts AS DATE)) AS active_days,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM model GROUP BY ALL""")

TOP_3_PAGES_PER_BROWSER_SQL = with_model("""
SELECT browser, rank, page, num_page_loads FROM (
  SELECT browser, page, count(*) AS num_page_loads,
         CAST(row_number() OVER (PARTITION BY browser
              ORDER BY count(*) DESC, page ASC NULLS LAST) AS INTEGER) AS rank
  FROM model GROUP BY browser, page)
WHERE rank <= 3""")

BROWSER_SHARE_BY_DAY_SQL = with_model("""
SELECT date, browser, n AS num_page_loads, n / sum(n) OVER (PARTITION BY date) AS share
FROM (SELECT CAST(event_ts AS DATE) AS date, browser, count(*) AS n FROM model
      WHERE event_ts IS NOT NULL GROUP BY 1, 2)""")

HOURLY_LOAD_PROFILE_SQL = with_model("""
SELECT CAST(dayofweek(event_ts) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(event_ts) AS INTEGER) AS hour, count(*) AS num_page_loads
FROM model GROUP BY ALL""")

WEEKDAY_BROWSER_PIVOT_SQL = with_model("""
SELECT CAST(dayofweek(event_ts) + 1 AS INTEGER) AS day_of_week,
       count(*) FILTER (WHERE browser = 'Chrome') AS chrome,
       count(*) FILTER (WHERE browser = 'Firefox') AS firefox,
       count(*) FILTER (WHERE browser = 'Safari') AS safari,
       count(*) FILTER (WHERE browser = 'Edge') AS edge,
       count(*) FILTER (WHERE browser NOT IN ('Chrome', 'Firefox', 'Safari', 'Edge')) AS other,
       count(*) FILTER (WHERE browser IS NULL) AS unknown
FROM model GROUP BY ALL""")

PAGE_LOAD_CUBE_SQL = with_model("""
SELECT browser, page, day_of_week,
       CAST(grouping(browser, page, day_of_week) AS INTEGER) AS grouping_id,
       count(*) AS num_page_loads
FROM (SELECT browser, page, CAST(dayofweek(event_ts) + 1 AS INTEGER) AS day_of_week FROM model)
GROUP BY CUBE (browser, page, day_of_week)""")

_ACTIVE_DAYS = """active AS (SELECT DISTINCT user_name, CAST(event_ts AS DATE) AS date FROM model
             WHERE user_name IS NOT NULL AND event_ts IS NOT NULL)"""

NEW_VS_RETURNING_USERS_SQL = with_model(f""", {_ACTIVE_DAYS},
firsts AS (SELECT user_name, min(date) AS first_date FROM active GROUP BY 1)
SELECT date, count(*) FILTER (WHERE first_date = date) AS new_users,
       count(*) FILTER (WHERE first_date < date) AS returning_users
FROM active JOIN firsts USING (user_name) GROUP BY date""")

ROLLING_7DAY_ACTIVE_USERS_SQL = with_model(f""", {_ACTIVE_DAYS},
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
        FROM active)
SELECT cal.date,
       (SELECT count(*) FROM active a WHERE a.date = cal.date) AS active_users_1d,
       (SELECT count(DISTINCT user_name) FROM active a
         WHERE a.date BETWEEN cal.date - INTERVAL 6 DAY AND cal.date) AS active_users_7d
FROM cal""")

TOP_10_USERS_BY_LOADS_SQL = with_model("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_name) AS INTEGER) AS position,
       user_name, count(*) AS num_page_loads
FROM model WHERE user_name IS NOT NULL GROUP BY user_name
ORDER BY position LIMIT 10""")

USER_PAGE_MATRIX_SQL = with_model("""
SELECT user_name,
       count(*) FILTER (WHERE page = '/home') AS home,
       count(*) FILTER (WHERE page = '/about') AS about,
       count(*) FILTER (WHERE page = '/contact') AS contact,
       count(*) FILTER (WHERE page = '/products') AS products,
       count(*) FILTER (WHERE page = '/cart') AS cart,
       count(*) FILTER (WHERE page = '/checkout') AS checkout,
       count(*) FILTER (WHERE page IS NULL OR page NOT IN
                        ('/home', '/about', '/contact', '/products', '/cart', '/checkout'))
         AS other_pages
FROM model WHERE user_name IS NOT NULL GROUP BY user_name""")

GAP_FILLED_DATE_DIMENSION_SQL = with_model("""
, per_day AS (SELECT CAST(event_ts AS DATE) AS date, count(*) AS n FROM model
              WHERE event_ts IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
        FROM per_day)
SELECT cal.date, CAST(year(cal.date) AS INTEGER) AS year, CAST(month(cal.date) AS INTEGER) AS month,
       CAST(day(cal.date) AS INTEGER) AS day,
       CAST(dayofweek(cal.date) + 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(cal.date) AS INTEGER) AS week_of_year,
       coalesce(n, 0) AS num_page_loads
FROM cal LEFT JOIN per_day USING (date)""")

WEEKLY_RETENTION_COHORTS_SQL = with_model(f""", {_ACTIVE_DAYS},
weeks AS (SELECT DISTINCT user_name, CAST(date_trunc('week', date) AS DATE) AS week FROM active),
cohorts AS (SELECT user_name, min(week) AS cohort_week FROM weeks GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, n AS num_users,
       sum(CASE WHEN week = cohort_week THEN n END) OVER (PARTITION BY cohort_week) AS cohort_size
FROM (SELECT cohort_week, week, count(*) AS n FROM weeks JOIN cohorts USING (user_name)
      GROUP BY 1, 2)""")

HOURLY_VOLUME_ANOMALIES_SQL = with_model("""
, hours AS (SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS n FROM model
            WHERE event_ts IS NOT NULL GROUP BY 1),
stats AS (SELECT hour_start, n,
                 avg(n) OVER (PARTITION BY dayofweek(hour_start), hour(hour_start)) AS mean,
                 stddev_pop(n) OVER (PARTITION BY dayofweek(hour_start), hour(hour_start)) AS sd
          FROM hours)
SELECT hour_start, n AS num_page_loads, mean, sd AS stddev FROM stats
WHERE sd > 0 AND abs(n - mean) > 3 * sd""")

EXACT_DISTINCT_USERS_PER_DAY_SQL = with_model("""
SELECT CAST(event_ts AS DATE) AS date, count(DISTINCT user_name) AS approx_users FROM model
WHERE event_ts IS NOT NULL AND user_name IS NOT NULL GROUP BY 1""")

HEAVY_HITTER_USERS_SQL = with_model("""
SELECT user_name, count(*) AS approx_loads FROM model WHERE user_name IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM model)""")
