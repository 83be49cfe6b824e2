"""Tables laid out for their readers: standing reports, summaries that answer any date range, a model that
filters can skip through, and the model as each earlier build left it."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import utc_date
from tidepool.operators import reports as r
from tidepool.operators import star
from tidepool.operators.model import MODEL_COLUMNS, flatten_records
from tidepool.plans import reports
from tidepool.plans.elt import MODEL, PAGE_LOADS_BY_BROWSER_WEEKDAY_SQL, Star, store_model, store_star
from tidepool.plans.inputs import PAGE_LOAD_FLAT_SQL, page_load_model, page_load_records, read_table, with_model
from tidepool.session import materialize, run_concurrently, run_warehouse
from tidepool.sources.tables import Warehouse, file_stats

USERS_BY_DAY = "mart.users_by_day"
MODEL_BY_BUILD = "model.page_load_by_build"
#: Binary logarithm of a user summary's registers: 8 KB a day, and a standard error of about 1.2 %.
REGISTERS = 13


# --------------------------------------------------- distinct users of any range
def user_summaries(model: DataFrame) -> DataFrame:
    """(date, users): a sketch of each date's distinct users, of bounded size.  Rows without a time or a user don't count."""
    known = r.with_date(model).where("event_ts is not null and user_name is not null")
    # Sketches leave out empty text, but not its hash.
    return known.groupBy("date").agg(F.hll_sketch_agg(F.xxhash64("user_name"), F.lit(REGISTERS)).alias("users"))


def add_to_summaries(wh: Warehouse, new_rows: DataFrame) -> None:
    """Bring the stored summaries up to date after ``new_rows`` came into the model; only their dates are rewritten.

    A user who is already in a date's sketch doesn't change it, so rows that are added again do no harm.
    """
    new = materialize(wh.spark, user_summaries(new_rows), "new-summaries")
    both = wh.table(USERS_BY_DAY).join(new.select("date"), "date", "left_semi").unionByName(new)
    wh.replace_partitions(materialize(wh.spark, both.groupBy("date").agg(F.hll_union_agg("users").alias("users")), "summaries"), USERS_BY_DAY)


def users_in_every_range(summaries: DataFrame) -> DataFrame:
    """(from_date, to_date, approx_users) for every two dates of the summaries, which are all that is read.

    From each first date the sketches are united in order, one more for each later date.
    """
    pairs = summaries.select(F.col("date").alias("from_date")).join(summaries.withColumnRenamed("date", "to_date"), F.col("from_date") <= F.col("to_date"))
    so_far = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pairs.select("from_date", "to_date", F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)).cast("double").alias("approx_users"))


def distinct_users_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day's users, and estimate the distinct users of every date range from the sketches alone."""
    wh = run_warehouse(spark, "distinct_users_any_range")
    return users_in_every_range(wh.overwrite(user_summaries(page_load_model(spark, data_dir)), USERS_BY_DAY, partition_by=["date"], keep_definition=False))


# ------------------------------------------------------ a model filters can skip
def cluster_model(wh: Warehouse, rows_per_file: int = 4_000_000) -> DataFrame:
    """Lay the stored model out so that filters on event date and on user name both skip most files; its rows stay the same.

    Dates are cut into bands with about equal numbers of rows, and each band is
    cut into as many ranges of user names.  So a date is in the files of one band,
    and a name in about one file of each.  Readers see the old files until the new ones are complete.
    """
    model = wh.table(MODEL)
    day = F.unix_date(utc_date(F.col("event_ts")))
    rows = model.count()
    bands = max(8, math.ceil(math.sqrt(rows / rows_per_file)))
    cuts = model.agg(F.percentile_approx(day, [k / bands for k in range(1, bands)], 100 * bands)).first()[0] or []
    band = reduce(lambda n, cut: n + F.when(day > cut, 1).otherwise(0), sorted(set(cuts)), F.lit(0))

    def same_rows(stored: DataFrame) -> None:
        if stored.count() != rows:
            raise RuntimeError(f"the new layout of {MODEL} did not keep its {rows} rows")

    laid_out = model.repartitionByRange(bands * bands, band, "user_name").sortWithinPartitions("user_name", "event_ts")
    return wh.overwrite(laid_out, MODEL, validate=same_rows)


def _files_enclosing(bounds: list[tuple[str, str]]) -> Column:
    """For the text ``filter_value``, how many of the (least, greatest) bounds enclose it: those that start by then less those that ended before."""
    starts, ends = (np.array(sorted(b[k] for b in bounds), dtype=object) for k in (0, 1))

    @F.pandas_udf("long")
    def enclosing(values: pd.Series) -> pd.Series:
        wanted = values.to_numpy(dtype=object)
        return pd.Series(np.searchsorted(starts, wanted, "right") - np.searchsorted(ends, wanted, "left"))

    return enclosing("filter_value")


def files_read_by_filters(table: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """For each value of each filter, its rows and how many of the table's data files can't be skipped by their bounds."""
    named = table.select(*(value.cast("string").alias(name) for name, value in filters.items()), "_metadata")
    files = file_stats(named, list(filters)).collect()       # a row per data file
    found = []
    for name in filters:
        bounds = [(f[f"min_{name}"], f[f"max_{name}"]) for f in files if f[f"min_{name}"] is not None]
        values = named.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("filter_value")).agg(F.count("*").alias("num_rows"))
        found.append(values.select(F.lit(name).alias("filter_column"), "filter_value", "num_rows", F.lit(len(files)).cast("long").alias("num_files"),
                                   _files_enclosing(bounds).alias("num_files_read")))
    return reduce(DataFrame.unionByName, found)


def cluster_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the model in a layout for date and user filters; returns how many files each such filter reads."""
    wh = run_warehouse(spark, "cluster_model_files")
    store_model(wh, flatten_records(page_load_records(spark, data_dir)))
    return files_read_by_filters(cluster_model(wh), {"date": utc_date(F.col("event_ts")), "user_name": F.col("user_name")})


# ------------------------------------------------------------- standing reports
def standing_reports(stored: Star) -> dict[str, DataFrame]:
    """The standing reports by name, from the tables of a star.

    Facts are counted by their keys; names are joined to the counts, which are far fewer.
    """
    loads = stored.fact.select("event_ts", F.col("page_id").alias("page"), F.col("user_id").alias("user_name"), F.col("browser_id").alias("browser"))

    def named(counts: DataFrame, *columns: str) -> DataFrame:
        order = counts.columns
        for column in columns:
            member = getattr(stored, f"dim_{column.removesuffix('_name')}").toDF("member_id", "member")
            counts = counts.join(member, F.col(column) == F.col("member_id"), "left").drop("member_id", column).withColumnRenamed("member", column)
        return counts.select(*order)

    return {
        "page_loads_by_browser_weekday": star.page_loads_by_browser_weekday(stored.fact, stored.dim_browser, stored.dim_date),
        "page_loads_by_page_day": named(r.page_loads_by_page_day(loads), "page"),
        "daily_active_users": r.daily_active_users(loads),
        "page_loads_by_user": named(r.page_loads_by_user(loads), "user_name"),
        "hourly_load_profile": r.hourly_load_profile(loads),
        "top_pages_per_browser": r.most_loaded_pages(named(r.page_loads_by_browser_page(loads), "browser", "page")),
    }


REPORT_COLUMNS = {"date": "date", "day_of_week": "int", "hour": "int", "page": "string", "browser": "string", "user_name": "string", "num_page_loads": "bigint"}


def publish_reports(wh: Warehouse, stored: Star) -> dict[str, DataFrame]:
    """Store every standing report as mart.<name>; the tables are switched only when all are written."""
    wh.create_namespace("mart")
    written = run_concurrently({name: lambda name=name, report=report: wh.prepare(report, f"mart.{name}", keep_definition=False)
                                for name, report in standing_reports(stored).items()})
    for _, publish in written.values():
        publish()
    return {name: report for name, (report, _) in written.items()}


def publish_reports_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the star, then all standing reports from it alone; returns the reports' rows together."""
    wh = run_warehouse(spark, "publish_reports_from_star")
    stored = store_star(wh, store_model(wh, flatten_records(page_load_records(spark, data_dir))).table)
    return reduce(DataFrame.unionByName, (
        report.select(F.lit(name).alias("report"), *((F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c)
                                                     for c, kind in REPORT_COLUMNS.items()))
        for name, report in publish_reports(wh, stored).items()))


# ------------------------------------------------- the model as of earlier builds
def first_builds(objects: DataFrame, builds: DataFrame) -> DataFrame:
    """(file_path, build): the number of the first build that started when the object was committed."""
    after = objects.join(builds, F.col("committed_at") <= F.col("started_at"))
    return after.groupBy("file_path").agg(F.min("build").alias("build"))


def model_as_of(wh: Warehouse, build_id: int) -> DataFrame:
    """The model's rows as that build stored them."""
    table = wh.table(MODEL_BY_BUILD)
    build = wh.table("model.builds").where(F.col("build_id") == build_id).first()
    if build is None:
        raise ValueError(f"no finished build {build_id}")
    return table.where(F.col("build") <= build["build"]).select(*MODEL_COLUMNS)


def store_model_by_build(wh: Warehouse, recs: DataFrame, manifest: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store each model row once, with the first build that had it; returns these rows and the numbered builds.

    A build rebuilds the model from all objects committed when it starts, so a row stays in all later builds.
    """
    finished = log.where("status = 'succeeded' and finished_at is not null").select("build_id", "started_at").distinct()
    order = Window.orderBy("started_at", "build_id")        # a row per build
    builds = wh.overwrite(finished.withColumn("build", F.row_number().over(order)), "model.builds", keep_definition=False)
    committed = manifest.where("status = 'committed'").groupBy("file_path").agg(F.min("loaded_at").alias("committed_at"))
    flat = flatten_records(recs, keep=("file_path",)).join(first_builds(committed, builds), "file_path")
    rows = flat.groupBy(*MODEL_COLUMNS).agg(F.min("build").alias("build"))
    # The first build has most rows; a range of times of its own lets several tasks write them.
    return wh.overwrite(rows.repartitionByRange("build", "event_ts"), MODEL_BY_BUILD, partition_by=["build"], keep_definition=False, cluster=False), builds


def daily_loads_as_of_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per earlier build and event date: the page loads its model had, and how many the build before lacked."""
    wh = run_warehouse(spark, "daily_loads_as_of_build", own_namespaces=True)
    rows, builds = store_model_by_build(wh, page_load_records(spark, data_dir), read_table(spark, data_dir, "loaded_files"),
                                        read_table(spark, data_dir, "model_builds"))
    added = r.with_date(rows).groupBy("date", "build").agg(F.count("*").alias("added"))
    later = added.withColumnRenamed("build", "since").join(builds, F.col("since") <= F.col("build"))
    return later.groupBy("build_id", "date").agg(
        F.sum("added").alias("num_page_loads"), F.sum(F.when(F.col("since") == F.col("build"), F.col("added")).otherwise(0)).alias("num_added"))


# --------------------------------------------------------------------------
# What the jobs return, stated in SQL for DuckDB over the same tables.
# --------------------------------------------------------------------------

#: The exact numbers that distinct_users_any_range estimates.
EXACT_USERS_PER_RANGE_SQL = with_model("""
, days AS (SELECT DISTINCT CAST(event_ts AS DATE) AS date, user_name FROM model WHERE event_ts IS NOT NULL AND user_name IS NOT NULL),
dates AS (SELECT DISTINCT date FROM days)
SELECT a.date AS from_date, b.date AS to_date, count(DISTINCT user_name) AS users
FROM dates a JOIN dates b ON a.date <= b.date JOIN days d ON d.date BETWEEN a.date AND b.date GROUP BY ALL""")

#: (filter_column, filter_value, num_rows): the filters of cluster_model_files; the files depend on the layout.
MODEL_FILTERS_SQL = with_model("""
SELECT 'date' AS filter_column, strftime(CAST(event_ts AS DATE), '%Y-%m-%d') AS filter_value, count(*) AS num_rows
FROM model WHERE event_ts IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'user_name', user_name, count(*) FROM model WHERE user_name IS NOT NULL GROUP BY ALL""")

_REPORTS = {
    "page_loads_by_browser_weekday": (PAGE_LOADS_BY_BROWSER_WEEKDAY_SQL, ("day_of_week", "browser")),
    "page_loads_by_page_day": (reports.PAGE_LOADS_BY_PAGE_DAY_SQL, ("date", "page")),
    "daily_active_users": (reports.DAILY_ACTIVE_USERS_SQL, ("date",)),
    "page_loads_by_user": (reports.PAGE_LOADS_BY_USER_SQL, ("user_name",)),
    "hourly_load_profile": (reports.HOURLY_LOAD_PROFILE_SQL, ("day_of_week", "hour")),
    "top_pages_per_browser": (reports.TOP_3_PAGES_PER_BROWSER_SQL, ("page", "browser")),
}
STANDING_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, " + ", ".join(c if c in (*own, "num_page_loads") else f"CAST(NULL AS {kind}) AS {c}" for c, kind in REPORT_COLUMNS.items())
    + f" FROM ({sql})" for name, (sql, own) in _REPORTS.items())

DAILY_LOADS_AS_OF_BUILD_SQL = f"""
WITH flat AS ({PAGE_LOAD_FLAT_SQL}),
builds AS (SELECT build_id, started_at FROM model_builds WHERE status = 'succeeded' AND finished_at IS NOT NULL),
models AS (
  SELECT DISTINCT build_id, started_at, event_name, event_version, event_ts, page, user_name, browser
  FROM builds JOIN loaded_files l ON l.status = 'committed' AND l.loaded_at <= started_at JOIN flat USING (file_path)),
counts AS (SELECT build_id, CAST(event_ts AS DATE) AS date, count(*) AS n FROM models GROUP BY ALL),
ordered AS (SELECT build_id, lag(build_id) OVER (ORDER BY started_at, build_id) AS previous FROM builds)
SELECT c.build_id, c.date, c.n AS num_page_loads, c.n - coalesce(p.n, 0) AS num_added
FROM counts c JOIN ordered o USING (build_id) LEFT JOIN counts p ON p.build_id = o.previous AND p.date IS NOT DISTINCT FROM c.date"""
