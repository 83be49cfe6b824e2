"""Per-user ordered sequences: previous loads, sessions, transitions, funnels.

A user's loads are ordered by (event_ts, page, browser), NULL first, text by
code point.  A window over each whole user would put a hot account (a
monitoring account can send a large share of all events) into one task, so
sequences are cut into
time buckets of each user: windows run per (user, bucket), and what crosses
a bucket edge -- the previous bucket's last load, the session still open at
its end -- comes from a small per-bucket summary whose windows run per user
over at most one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import utc_date

#: Default bucket length: one hour of event time.
BUCKET_MICROS = 3_600_000_000

KEY = "user_name"


def user_loads(model: DataFrame) -> DataFrame:
    """Model rows that have a user and a time: user_name, event_ts, page, browser."""
    return (model.where(F.col(KEY).isNotNull() & F.col("event_ts").isNotNull())
            .select(KEY, "event_ts", "page", "browser"))


def _order() -> list[Column]:
    return [F.col("event_ts").asc_nulls_first(), F.col("page").asc_nulls_first(),
            F.col("browser").asc_nulls_first()]


def _load_struct() -> Column:
    # Struct order equals the load order: NULL fields sort first.
    return F.struct("event_ts", "page", "browser")


def with_previous_load(loads: DataFrame, bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Add ``prev``: the user's previous load (struct event_ts, page, browser) or NULL.

    Adds ``_bucket`` too, for callers that continue per bucket.
    """
    b = loads.withColumn("_bucket", F.floor(F.unix_micros("event_ts") / bucket_micros))
    last = b.groupBy(KEY, "_bucket").agg(F.max(_load_struct()).alias("_last"))
    last = last.select(KEY, "_bucket", F.lag("_last").over(
        Window.partitionBy(KEY).orderBy("_bucket")).alias("_carry"))
    w = Window.partitionBy(KEY, "_bucket").orderBy(*_order())
    joined = b.join(last, [KEY, "_bucket"])
    return joined.withColumn("prev", F.coalesce(F.lag(_load_struct()).over(w), F.col("_carry"))) \
                 .drop("_carry")


def sessionize(loads: DataFrame, gap_seconds: int = 1800,
               bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Add ``session_start``: the time of the first load of the load's session.

    A load opens a session when it is the user's first or comes more than
    ``gap_seconds`` after the previous one; a gap of exactly that length
    stays in the session.
    """
    gap = gap_seconds * 1_000_000
    p = with_previous_load(loads, bucket_micros)
    opens = p.withColumn("_opens", F.col("prev").isNull() |
                         (F.unix_micros("event_ts") - F.unix_micros(F.col("prev.event_ts")) > gap))
    w = (Window.partitionBy(KEY, "_bucket").orderBy(*_order())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    opened = opens.withColumn("_start_here", F.max(F.when(F.col("_opens"), F.col("event_ts"))).over(w))
    per_bucket = opened.groupBy(KEY, "_bucket").agg(
        F.max(F.when(F.col("_opens"), F.col("event_ts"))).alias("_last_start"))
    carry = per_bucket.select(KEY, "_bucket", F.last("_last_start", ignorenulls=True).over(
        Window.partitionBy(KEY).orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)).alias("_open_start"))
    out = opened.join(carry, [KEY, "_bucket"])
    return out.withColumn("session_start", F.coalesce("_start_here", "_open_start")) \
              .drop("_opens", "_start_here", "_open_start")


def user_sessions(model: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per session: user, start, end, loads and distinct pages."""
    s = sessionize(user_loads(model), gap_seconds)
    return s.groupBy(KEY, "session_start").agg(
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("num_page_loads"),
        F.count_distinct("page").alias("num_pages"))


def session_stats_by_day(sessions: DataFrame) -> DataFrame:
    """Sessions per UTC start date: count, users, mean size and mean length in seconds."""
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000
    return sessions.groupBy(utc_date(F.col("session_start")).alias("date")).agg(
        F.count(F.lit(1)).alias("num_sessions"),
        F.count_distinct(KEY).alias("num_users"),
        F.avg("num_page_loads").alias("avg_page_loads"),
        F.avg(seconds).alias("avg_duration_seconds"))


def entry_exit_pages(model: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """How often each page (NULL included) opens and closes a session."""
    s = sessionize(user_loads(model), gap_seconds)
    ends = s.groupBy(KEY, "session_start").agg(F.min(_load_struct()).alias("first"),
                                               F.max(_load_struct()).alias("last"))
    marks = ends.select(F.col("first.page").alias("page"), F.lit(1).alias("e"), F.lit(0).alias("x")) \
        .unionByName(ends.select(F.col("last.page").alias("page"), F.lit(0).alias("e"),
                                 F.lit(1).alias("x")))
    return marks.groupBy("page").agg(F.sum("e").cast("bigint").alias("entries"),
                                     F.sum("x").cast("bigint").alias("exits"))


def page_transitions(model: DataFrame) -> DataFrame:
    """Pairs of consecutive loads of one user, counted by (from_page, to_page)."""
    p = with_previous_load(user_loads(model))
    return (p.where(F.col("prev").isNotNull())
            .groupBy(F.col("prev.page").alias("from_page"), F.col("page").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("num_transitions")))


def transition_probabilities(transitions: DataFrame) -> DataFrame:
    """P(next page | current page) from transition counts (one row per page pair)."""
    total = F.sum("num_transitions").over(Window.partitionBy("from_page"))
    return transitions.select("from_page", "to_page",
                              (F.col("num_transitions") / total).alias("probability"))


#: Steps of the checkout funnel, by exact page text.
FUNNEL_STEPS = ("/home", "/products", "/cart", "/checkout")


def checkout_funnel(model: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Per date, users reaching each funnel step in order on that date.

    Step k's time is the user's earliest load of the step's page at or after
    step k-1's time, on the same UTC date.  Each step is one join of that
    page's loads with the previous step's times (one row per user and date)
    and a minimum.
    """
    loads = user_loads(model).withColumn("date", utc_date(F.col("event_ts")))
    keys = [KEY, "date"]
    reached = (loads.where(F.col("page") == steps[0]).groupBy(*keys)
               .agg(F.min("event_ts").alias("t")))
    counts = [reached.groupBy("date").agg(F.count(F.lit(1)).alias("s1"))]
    for i, page in enumerate(steps[1:], start=2):
        step = loads.where(F.col("page") == page).select(*keys, "event_ts")
        reached = (step.join(reached, keys).where(F.col("event_ts") >= F.col("t"))
                   .groupBy(*keys).agg(F.min("event_ts").alias("t")))
        counts.append(reached.groupBy("date").agg(F.count(F.lit(1)).alias(f"s{i}")))
    out = loads.select("date").distinct()
    for c in counts:
        out = out.join(c, "date", "left")
    names = ["home_users", "products_users", "cart_users", "checkout_users"]
    return out.select("date", *[F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("bigint").alias(n)
                                for i, n in enumerate(names, start=1)])
