"""The batch ELT: raw lake -> staging -> model -> star -> flagship report."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import star
from tidepool.operators.conform import conform, widened
from tidepool.operators.model import (
    MODEL_COLUMNS,
    dedup_rows,
    flatten_envelope,
    flatten_records,
    order_events,
)
from tidepool.operators.staging import stage_records, without_users
from tidepool.plans.inputs import (
    PAGE_LOAD_FLAT_SQL,
    PAGE_LOAD_RECORDS_SQL,
    lake_uri,
    page_load_model,
    page_load_records,
    read_table,
    with_model,
)
from tidepool.session import materialize, run_concurrently, run_warehouse
from tidepool.sources.lake import nested_records, object_prefix, read_text_lines, records
from tidepool.sources.tables import Warehouse

log = logging.getLogger(__name__)

STAGING = "staging.page_load_v1"
MODEL = "model.page_load"
DIM_USER = "star.dim_user"
DIM_PAGE = "star.dim_page"
DIM_BROWSER = "star.dim_browser"
DIM_DATE = "star.dim_date"
FACT = "star.fact_page_load"
#: Users whose records no load may bring back.
ERASED = "staging.erased_users"
#: Staging layout whose number of folders and files doesn't grow with the number of objects.
BY_DAY = ("landing_date",)


# ----------------------------------------------------------------- steps
def allowed(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Staged rows without those of erased users."""
    return without_users(staged, wh.table(ERASED)) if wh.exists(ERASED) else staged


def store_staging(wh: Warehouse, recs: DataFrame, uri: str,
                  loaded_at: datetime | None = None,
                  partition_by: tuple[str, ...] = ("loaded_from",), name: str = STAGING) -> DataFrame:
    """Full refresh of staging: all records, partitioned by source object.

    All previous partitions are replaced, not only those with new rows.
    A lake read keeps each object's lines together, so the write needs no
    shuffle: every task writes about one file per object after a local sort.
    One partition per object mirrors the lake, but making, listing and opening
    a file for each takes longer than the rows do.  ``partition_by=BY_DAY`` adds
    the object's UTC landing date and keeps one partition per day (a day's
    reload then replaces exactly one partition).
    """
    at = loaded_at or datetime.now(timezone.utc)
    staged = allowed(wh, stage_records(recs, uri, at, landing_date="landing_date" in partition_by))
    return wh.overwrite(staged, name, partition_by=list(partition_by), keep_definition=False, cluster=False)


def share_out(recs: DataFrame) -> DataFrame:
    """Records that would be read by fewer tasks than there are cores, dealt to all cores by object; others as they are.

    A small load comes in a file or two, but is written as one file per object.
    """
    cores = recs.sparkSession.sparkContext.defaultParallelism
    return recs if recs.rdd.getNumPartitions() >= cores else recs.repartition(cores, "file_path")


def replace_objects(wh: Warehouse, recs: DataFrame, uri: str, loaded_at: datetime, name: str = STAGING) -> DataFrame:
    """Stage records in place of all staged rows of their objects; rows of other objects stay.  Returns the staged records.

    Payload fields that the stored table lacks are added to it.  In a table
    with one partition per object, its objects' partitions are replaced.  In
    one with a partition per day, the days that hold or get these objects are
    rewritten, with the other objects' rows as they were; if the table has none
    of the objects yet, their rows are added to it.  A table with another
    layout, such as one that a stream fills, is rewritten as a whole.
    """
    recs = share_out(materialize(wh.spark, recs, "to-stage"))
    if not wh.exists(name):
        return store_staging(wh, recs, uri, loaded_at, partition_by=BY_DAY, name=name)
    layout = wh.partition_columns(name)
    by_day = layout == list(BY_DAY)
    staged = allowed(wh, stage_records(recs, uri, loaded_at, landing_date=by_day))
    wh.widen(name, widened(wh.schema(name), staged.schema))
    rows = conform(staged, wh.schema(name))
    if not by_day and layout != ["loaded_from"]:
        others = wh.table(name).join(staged.select("loaded_from").distinct(), "loaded_from", "left_anti")
        wh.overwrite(others.unionByName(rows), name)
        return staged
    if by_day:
        stored, objects = wh.table(name), staged.select("loaded_from").distinct()
        held = {r[0] for r in stored.join(objects, "loaded_from", "left_semi").select("landing_date").distinct().collect()}
        if not held:
            wh.append(rows, name)
            return staged
        days = held | {r[0] for r in staged.select("landing_date").distinct().collect()}
        # Literal days, so that the folders of all others are neither listed for the scan nor read.
        touched = F.col("landing_date").isin([d for d in days if d]) | (F.col("landing_date").isNull() if None in days else F.lit(False))
        others = stored.where(touched).join(objects, "loaded_from", "left_anti")
        rows = materialize(wh.spark, rows.unionByName(others), "staged-days").repartitionByRange("landing_date", "loaded_from")
    wh.replace_partitions(rows, name)
    return staged


MODEL_RUNS = "model.page_load_runs"


@dataclass
class ModelBuild:
    """The stored model, the records it was built from and the rows it kept."""

    table: DataFrame
    records: int
    model_rows: int


def store_model(wh: Warehouse, flat: DataFrame) -> ModelBuild:
    """Deduplicate flat rows and replace the model table with them.

    The record count before deduplication and the row count after it are
    observed during the write, so the input is scanned once; both are
    appended to model.page_load_runs with the build time.  Files are sorted
    by event time so that time filters can skip row groups.
    """
    seen, kept = Observation("model_input"), Observation("model_output")
    counted = flat.observe(seen, F.count(F.lit(1)).alias("records"))
    distinct = dedup_rows(counted).observe(kept, F.count(F.lit(1)).alias("rows"))
    stored = wh.overwrite(distinct, MODEL, partition_by=[], sort_within=["event_ts"],
                          keep_definition=False)
    try:
        n, m = seen.get["records"], kept.get["rows"]
    except Exception:  # an input planned away as empty reports no metrics
        n, m = flat.count(), stored.count()
    log.info("model built from %d records: %d distinct rows", n, m)
    wh.create_table(MODEL_RUNS, "built_at TIMESTAMP, records BIGINT, model_rows BIGINT")
    wh.append(wh.spark.createDataFrame([(datetime.now(timezone.utc), n, m)],
                                       "built_at timestamp, records bigint, model_rows bigint"),
              MODEL_RUNS)
    return ModelBuild(stored, n, m)


@dataclass
class Star:
    """Frames over the stored star tables."""

    dim_user: DataFrame
    dim_page: DataFrame
    dim_browser: DataFrame
    dim_date: DataFrame
    fact: DataFrame


def store_dimension(wh: Warehouse, dim: DataFrame, name: str, id_col: str) -> DataFrame:
    """Replace the dimension's rows; keys are checked for uniqueness on the
    written files before the table is switched to them."""
    return wh.overwrite(dim, name, partition_by=[], keep_definition=False,
                        validate=lambda stored: star.assert_unique_keys(stored, id_col))


def store_star(wh: Warehouse, model: DataFrame) -> Star:
    """Build and store the four dimensions and the fact from the model.

    Fact keys are computed from natural keys, so all five tables are written
    at the same time.  They are put in place only when every one of them is
    written and every dimension's keys are unique, the fact last; until then
    the previous star stays readable.
    """
    wh.create_namespace("star")

    def dimension(name: str, dim: DataFrame, id_col: str):
        return lambda: wh.prepare(dim, name, partition_by=[], keep_definition=False,
                                  validate=lambda stored: star.assert_unique_keys(stored, id_col))

    written = run_concurrently({
        "dim_user": dimension(DIM_USER, star.build_dimension(model, "user_name", "user_id"), "user_id"),
        "dim_page": dimension(DIM_PAGE, star.build_dimension(model, "page", "page_id"), "page_id"),
        "dim_browser": dimension(DIM_BROWSER, star.build_dimension(model, "browser", "browser_id"), "browser_id"),
        "dim_date": dimension(DIM_DATE, star.build_date_dimension(model), "date_id"),
        "fact": lambda: wh.prepare(star.build_fact(model), FACT, partition_by=[], keep_definition=False),
    })
    for _, publish in written.values():
        publish()
    return Star(**{name: stored for name, (stored, _) in written.items()})


# ------------------------------------------------------------------ jobs
def read_raw_page_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested v1 records with an inferred schema; corrupt lines in _corrupt_record."""
    return nested_records(page_load_records(spark, data_dir))


def load_staging(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    """Full refresh of staging.page_load_v1 from every raw v1 object."""
    wh = run_warehouse(spark, "load_staging")
    return store_staging(wh, page_load_records(spark, data_dir), lake_uri(data_dir), loaded_at)


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, type and deduplicate v1 records into model.page_load."""
    wh = run_warehouse(spark, "build_model")
    return store_model(wh, flatten_records(page_load_records(spark, data_dir))).table


def staging_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records before and after deduplication, as one row.

    One pass: records are counted per distinct model tuple, and the tuple
    counts are summed (records) and counted (model rows).
    """
    per_tuple = flatten_records(page_load_records(spark, data_dir)).groupBy(*MODEL_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"))
    return per_tuple.agg(F.sum("n").alias("staged_records"),
                         F.count(F.lit(1)).alias("model_rows")).select(
        F.coalesce("staged_records", F.lit(0)).cast("bigint").alias("staged_records"),
        "model_rows",
        (F.coalesce("staged_records", F.lit(0)) - F.col("model_rows")).cast("bigint")
        .alias("duplicate_records"))


def model_top20_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty model rows in event-time order, numbered 1 to 20."""
    return order_events(page_load_model(spark, data_dir), limit=20)


def _dimension_job(spark, data_dir, job, natural_key, id_col, name) -> DataFrame:
    wh = run_warehouse(spark, job)
    model = page_load_model(spark, data_dir)
    return store_dimension(wh, star.build_dimension(model, natural_key, id_col), name, id_col)


def build_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """star.dim_user: each distinct user name with its key."""
    return _dimension_job(spark, data_dir, "build_dim_user", "user_name", "user_id", DIM_USER)


def build_dim_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """star.dim_page: each distinct page with its key."""
    return _dimension_job(spark, data_dir, "build_dim_page", "page", "page_id", DIM_PAGE)


def dim_page_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """star.dim_page_normalized: each distinct page with its key, its normalised path and the path's key."""
    def unique(stored: DataFrame) -> None:
        star.assert_unique_keys(stored, "page_id")
        star.assert_unique_keys(stored.select("path_id", "path").distinct(), "path_id")

    return run_warehouse(spark, "dim_page_normalized").overwrite(
        star.build_normalized_page_dimension(page_load_model(spark, data_dir)), "star.dim_page_normalized",
        partition_by=[], keep_definition=False, validate=unique)


def build_dim_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """star.dim_browser: each distinct browser text with its key."""
    return _dimension_job(spark, data_dir, "build_dim_browser", "browser", "browser_id", DIM_BROWSER)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """star.dim_date: observed UTC event dates with calendar parts."""
    wh = run_warehouse(spark, "build_dim_date")
    model = page_load_model(spark, data_dir)
    return store_dimension(wh, star.build_date_dimension(model), DIM_DATE, "date_id")


def build_fact_page_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """star.fact_page_load, stored with the model and the four dimensions its keys point into."""
    wh = run_warehouse(spark, "build_fact_page_load")
    model = store_model(wh, flatten_records(page_load_records(spark, data_dir))).table
    return store_star(wh, model).fact


def page_loads_by_browser_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: page loads per browser and weekday, through the star schema.

    The model is written once to the shared folder; the fact and the two
    dimensions are read from that copy.
    """
    model = materialize(spark, page_load_model(spark, data_dir), "model")
    return star.page_loads_by_browser_weekday(
        star.build_fact(model),
        star.build_dimension(model, "browser", "browser_id"),
        star.build_date_dimension(model))


def refresh_all(wh: Warehouse, recs: DataFrame, uri: str, loaded_at: datetime | None = None) -> DataFrame:
    """Full refresh from records: staging, model, dimensions, fact; returns the flagship report over the stored star.

    Each step reads the table the previous step stored.  A failed step
    leaves every table stored before it readable.
    """
    store_staging(wh, recs, uri, loaded_at, partition_by=BY_DAY)
    store_model(wh, flatten_envelope(wh.table(STAGING)))
    store_star(wh, wh.table(MODEL))
    return star.page_loads_by_browser_weekday(wh.table(FACT), wh.table(DIM_BROWSER), wh.table(DIM_DATE))


def run_elt(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    """Full refresh: staging, model, dimensions, fact, then the flagship report."""
    return refresh_all(run_warehouse(spark, "run_elt"), page_load_records(spark, data_dir), lake_uri(data_dir), loaded_at)


def run_elt_on_files(spark: SparkSession, lake_root: str, loaded_at: datetime | None = None) -> DataFrame:
    """Full refresh from the JSON Lines files under ``lake_root/raw/page_load/v1/``, then the flagship report."""
    lines = read_text_lines(spark, lake_root, object_prefix("page_load", "v1"))
    return refresh_all(run_warehouse(spark, "run_elt_on_files"), records(lines), lake_uri(lake_root), loaded_at)


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts that shows whether the star is complete and consistent."""
    from tidepool.operators.checks import star_integrity
    model = materialize(spark, page_load_model(spark, data_dir), "model")
    fact = star.build_fact(model)
    dims = {
        "user": star.build_dimension(model, "user_name", "user_id"),
        "page": star.build_dimension(model, "page", "page_id"),
        "browser": star.build_dimension(model, "browser", "browser_id"),
        "date": star.build_date_dimension(model),
    }
    report = star.page_loads_by_browser_weekday(fact, dims["browser"], dims["date"])
    return star_integrity(model, fact, dims, report)


# ----------------------------------------------------- other star inputs
def orders_star_by_status_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star operators on orders: status and date dimensions, a fact, a report.

    o_orderdate is a date-time without zone; its date is taken as stored.
    """
    orders = read_table(spark, data_dir, "orders")
    order_date = F.to_date(F.col("o_orderdate"))
    dim_status = star.build_dimension(orders, "o_orderstatus", "status_id")
    dim_date = star.build_date_dimension(orders, date_expr=order_date)
    k = star.fact_keys(orders, {"status_id": "o_orderstatus"}, date_expr=order_date)
    fact = orders.select("o_orderkey", k["status_id"].alias("status_id"),
                         k["date_id"].alias("date_id"))
    joined = star.star_join(fact, [(dim_status, "status_id"),
                                   (dim_date.select("date_id", "day_of_week"), "date_id")])
    return star.count_by(joined, ["o_orderstatus", "day_of_week"], "num_orders")


def hello_world_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create staging.hello_world if absent, append the greetings twice, count the pairs.

    Each run is a fresh environment (its own namespaces), so the table
    starts empty and the counts are twice the input's.
    """
    wh = run_warehouse(spark, "hello_world_load", own_namespaces=True)
    wh.create_namespace("staging")
    wh.create_table("staging.hello_world", "greeting STRING, name STRING")
    rows = read_table(spark, data_dir, "hello_world")
    wh.append(rows, "staging.hello_world")
    wh.append(rows, "staging.hello_world")
    return star.count_by(wh.read_path(wh.location("staging.hello_world")),
                         ["greeting", "name"], "num_rows")


def hello_world_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per name, and how many greet exactly 'Hello'; NULL names are one group."""
    rows = read_table(spark, data_dir, "hello_world")
    return rows.groupBy("name").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(F.col("greeting") == "Hello").alias("num_hello"))


# --------------------------------------------------------------------------
# What the jobs return, stated in SQL for DuckDB over the same tables.
# --------------------------------------------------------------------------

PAGE_LOADS_BY_BROWSER_WEEKDAY_SQL = with_model("""
SELECT browser, CAST(dayofweek(CAST(event_ts AS DATE)) + 1 AS INTEGER) AS day_of_week,
       count(*) AS num_page_loads
FROM model GROUP BY ALL""")

DISTINCT_PAGE_LOADS_SQL = with_model("SELECT * FROM model")

STAGING_ROW_COUNT_SQL = f"""
WITH flat AS ({PAGE_LOAD_FLAT_SQL}),
counts AS (
  SELECT (SELECT count(*) FROM flat) AS staged_records,
         (SELECT count(*) FROM (SELECT DISTINCT event_name, event_version, event_ts, page,
                                       user_name, browser FROM flat)) AS model_rows)
SELECT staged_records, model_rows, staged_records - model_rows AS duplicate_records FROM counts"""

FIRST_20_PAGE_LOADS_BY_TIME_SQL = with_model("""
SELECT CAST(row_number() OVER (ORDER BY event_ts NULLS FIRST, event_name NULLS FIRST,
            event_version NULLS FIRST, page NULLS FIRST, user_name NULLS FIRST,
            browser NULLS FIRST) AS INTEGER) AS position, *
FROM model ORDER BY position LIMIT 20""")

#: Key of a text value as the jobs compute it: first 15 hex digits of its MD5; NULL member -1.
TEXT_KEY_SQL = "coalesce(CAST('0x' || substr(md5({x}), 1, 15) AS BIGINT), -1)"

DIM_USER_SQL = with_model(
    f"SELECT DISTINCT {TEXT_KEY_SQL.format(x='user_name')} AS user_id, user_name FROM model")
DIM_PAGE_SQL = with_model(
    f"SELECT DISTINCT {TEXT_KEY_SQL.format(x='page')} AS page_id, page FROM model")
DIM_PAGE_NORMALIZED_SQL = with_model(f"""
, pages AS (SELECT DISTINCT page, lower(regexp_extract(page, '^[^?#]*')) AS cut FROM model),
paths AS (SELECT page, CASE WHEN cut <> '' AND rtrim(cut, '/') = '' THEN '/' ELSE rtrim(cut, '/') END AS path FROM pages)
SELECT {TEXT_KEY_SQL.format(x='page')} AS page_id, page, {TEXT_KEY_SQL.format(x='path')} AS path_id, path FROM paths""")
DIM_BROWSER_SQL = with_model(
    f"SELECT DISTINCT {TEXT_KEY_SQL.format(x='browser')} AS browser_id, browser FROM model")

FACT_PAGE_LOAD_SQL = with_model("""
SELECT event_name, event_version, event_ts,
       CAST(strftime(CAST(event_ts AS DATE), '%Y%m%d') AS BIGINT) AS date_id,
       CAST('0x' || substr(md5(user_name), 1, 15) AS BIGINT) AS user_id,
       CAST('0x' || substr(md5(page), 1, 15) AS BIGINT) AS page_id,
       CAST('0x' || substr(md5(browser), 1, 15) AS BIGINT) AS browser_id
FROM model""")

DIM_DATE_SQL = with_model("""
SELECT DISTINCT coalesce(CAST(strftime(CAST(event_ts AS DATE), '%Y%m%d') AS BIGINT), -1) AS date_id,
       CAST(event_ts AS DATE) AS date,
       CAST(year(CAST(event_ts AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(event_ts AS DATE)) AS INTEGER) AS month,
       CAST(day(CAST(event_ts AS DATE)) AS INTEGER) AS day,
       CAST(dayofweek(CAST(event_ts AS DATE)) + 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(CAST(event_ts AS DATE)) AS INTEGER) AS week_of_year
FROM model""")

ORDERS_BY_STATUS_WEEKDAY_SQL = """
SELECT o_orderstatus, CAST(dayofweek(CAST(o_orderdate AS DATE)) + 1 AS INTEGER) AS day_of_week,
       count(*) AS num_orders
FROM orders GROUP BY ALL"""

HELLO_WORLD_TWICE_SQL = """
SELECT greeting, name, 2 * count(*) AS num_rows FROM hello_world GROUP BY ALL"""

HELLO_WORLD_NAME_COUNTS_SQL = """
SELECT name, count(*) AS num_rows, count(*) FILTER (WHERE greeting = 'Hello') AS num_hello
FROM hello_world GROUP BY ALL"""

STAR_INTEGRITY_SQL = with_model("""
SELECT count(*) AS model_rows, count(*) AS fact_rows, count(*) AS report_total,
       count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS num_users,
       count(DISTINCT page) + max(CASE WHEN page IS NULL THEN 1 ELSE 0 END) AS num_pages,
       count(DISTINCT browser) + max(CASE WHEN browser IS NULL THEN 1 ELSE 0 END) AS num_browsers,
       count(DISTINCT CAST(event_ts AS DATE)) + max(CASE WHEN event_ts IS NULL THEN 1 ELSE 0 END)
         AS num_dates,
       count(*) FILTER (WHERE user_name IS NULL) AS null_user_ids,
       count(*) FILTER (WHERE page IS NULL) AS null_page_ids,
       count(*) FILTER (WHERE browser IS NULL) AS null_browser_ids,
       count(*) FILTER (WHERE event_ts IS NULL) AS null_date_ids,
       0 AS orphan_ids
FROM model""")

#: Nested v1 records as read_raw_page_loads returns them on these tables
#: (payload keys browser, extra, page, user_name).
RAW_PAGE_LOADS_SQL = """
SELECT CASE WHEN json_type(j, '$.metadata') = 'OBJECT' THEN struct_pack(
         name := j->>'$.metadata.name', timestamp := j->>'$.metadata.timestamp',
         version := j->>'$.metadata.version') END AS metadata,
       CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN struct_pack(
         browser := j->>'$.payload.browser', extra := j->>'$.payload.extra',
         page := j->>'$.payload.page', user_name := j->>'$.payload.user_name') END AS payload,
       CASE WHEN NOT is_object THEN body END AS _corrupt_record
FROM (""" + PAGE_LOAD_RECORDS_SQL + ")"

#: Staging rows for a load at a given time and lake URI ({loaded_at}, {lake_uri}).
STAGING_ROWS_SQL_TEMPLATE = RAW_PAGE_LOADS_SQL.replace(
    "CASE WHEN NOT is_object THEN body END AS _corrupt_record",
    "CASE WHEN NOT is_object THEN body END AS _corrupt_record, "
    "TIMESTAMP '{loaded_at}' AS loaded_at, '{lake_uri}/' || file_path AS loaded_from")
