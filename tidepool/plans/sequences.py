"""Jobs over users' ordered page loads: sessions, transitions, funnel, PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import sequences as sq
from tidepool.operators.graph import page_rank
from tidepool.plans.inputs import page_load_model, with_model
from tidepool.session import materialize, shared_folder


def _loads_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model, written once: sequence jobs read it in several branches."""
    return materialize(spark, page_load_model(spark, data_dir), "model")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that end after thirty minutes without a load."""
    return sq.user_sessions(_loads_model(spark, data_dir))


def session_stats_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily session counts, users, mean size and mean length."""
    return sq.session_stats_by_day(sq.user_sessions(_loads_model(spark, data_dir)))


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page opens and closes a session."""
    return sq.entry_exit_pages(_loads_model(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive page pairs of the same user."""
    return sq.page_transitions(_loads_model(spark, data_dir))


def page_transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each next page given the current page."""
    return sq.transition_probabilities(sq.page_transitions(_loads_model(spark, data_dir)))


def page_rank_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of pages over the weighted transition graph.

    The graph is written once: the iteration reads it in several steps, each of
    which would count the transitions anew.
    """
    shared_folder(spark)
    t = materialize(spark, sq.page_transitions(_loads_model(spark, data_dir)), "transitions")
    edges = t.select(F.col("from_page").alias("src"), F.col("to_page").alias("dst"),
                     F.col("num_transitions").cast("double").alias("weight"))
    return page_rank(edges)


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, users who went home, products, cart, checkout in that order."""
    return sq.checkout_funnel(_loads_model(spark, data_dir))


# --------------------------------------------------------------------------
# What the jobs return, stated in SQL for DuckDB over the same tables.
# --------------------------------------------------------------------------

_ORDERED = """, loads AS (
  SELECT user_name, event_ts, page, browser,
         lag(event_ts) OVER w AS prev_ts, lag(page) OVER w AS prev_page,
         row_number() OVER w AS rn
  FROM model WHERE user_name IS NOT NULL AND event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY event_ts, page NULLS FIRST, browser NULLS FIRST)
), marked AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(event_ts) - epoch_us(prev_ts) > 1800000000
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_name ORDER BY event_ts, page NULLS FIRST, browser NULLS FIRST
                    ROWS UNBOUNDED PRECEDING) AS session_no
  FROM loads
)"""

USER_SESSIONS_SQL = with_model(_ORDERED + """
SELECT user_name, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS num_page_loads, count(DISTINCT page) AS num_pages
FROM marked GROUP BY user_name, session_no""")

SESSION_STATS_BY_DAY_SQL = with_model(_ORDERED + """
, sessions AS (
  SELECT user_name, min(event_ts) AS s, max(event_ts) AS e, count(*) AS n
  FROM marked GROUP BY user_name, session_no)
SELECT CAST(s AS DATE) AS date, count(*) AS num_sessions, count(DISTINCT user_name) AS num_users,
       avg(n) AS avg_page_loads, avg((epoch_us(e) - epoch_us(s)) / 1e6) AS avg_duration_seconds
FROM sessions GROUP BY 1""")

ENTRY_EXIT_PAGES_SQL = with_model(_ORDERED + """
, ends AS (
  SELECT arg_min_null(page, rn) AS first_page, arg_max_null(page, rn) AS last_page
  FROM marked GROUP BY user_name, session_no)
SELECT page, sum(e) AS entries, sum(x) AS exits FROM (
  SELECT first_page AS page, 1 AS e, 0 AS x FROM ends
  UNION ALL SELECT last_page, 0, 1 FROM ends) GROUP BY page""")

PAGE_TRANSITIONS_SQL = with_model(_ORDERED + """
SELECT prev_page AS from_page, page AS to_page, count(*) AS num_transitions
FROM marked WHERE rn > 1 GROUP BY 1, 2""")

PAGE_TRANSITION_PROBABILITIES_SQL = with_model(_ORDERED + """
SELECT from_page, to_page, n / sum(n) OVER (PARTITION BY from_page) AS probability
FROM (SELECT prev_page AS from_page, page AS to_page, count(*) AS n
      FROM marked WHERE rn > 1 GROUP BY 1, 2)""")

CHECKOUT_FUNNEL_SQL = with_model("""
, loads AS (SELECT user_name, CAST(event_ts AS DATE) AS date, event_ts, page FROM model
            WHERE user_name IS NOT NULL AND event_ts IS NOT NULL),
s1 AS (SELECT user_name, date, min(event_ts) AS t FROM loads WHERE page = '/home' GROUP BY 1, 2),
s2 AS (SELECT l.user_name, l.date, min(l.event_ts) AS t FROM loads l JOIN s1 USING (user_name, date)
       WHERE l.page = '/products' AND l.event_ts >= s1.t GROUP BY 1, 2),
s3 AS (SELECT l.user_name, l.date, min(l.event_ts) AS t FROM loads l JOIN s2 USING (user_name, date)
       WHERE l.page = '/cart' AND l.event_ts >= s2.t GROUP BY 1, 2),
s4 AS (SELECT l.user_name, l.date, min(l.event_ts) AS t FROM loads l JOIN s3 USING (user_name, date)
       WHERE l.page = '/checkout' AND l.event_ts >= s3.t GROUP BY 1, 2)
SELECT d.date,
       (SELECT count(*) FROM s1 WHERE s1.date = d.date) AS home_users,
       (SELECT count(*) FROM s2 WHERE s2.date = d.date) AS products_users,
       (SELECT count(*) FROM s3 WHERE s3.date = d.date) AS cart_users,
       (SELECT count(*) FROM s4 WHERE s4.date = d.date) AS checkout_users
FROM (SELECT DISTINCT date FROM loads) d""")
