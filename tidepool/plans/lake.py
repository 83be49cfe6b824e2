"""Raw-lake inspection and quarantine jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import quality as q
from tidepool.plans.inputs import (
    ISO_TIMESTAMP_SQL,
    PAGE_LOAD_FLAT_SQL,
    PAGE_LOAD_RECORDS_SQL,
    landed_lines,
    page_load_model,
    page_load_records,
    read_table,
    with_model,
)
from tidepool.session import run_warehouse
from tidepool.sources.lake import object_prefix


def raw_object_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects, lines and empty lines per event version and landing-date folder."""
    return q.raw_object_inventory(landed_lines(spark, data_dir))


def records_by_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record, corrupt and event-time counts per raw v1 object."""
    return q.records_by_object(page_load_records(spark, data_dir))


def corrupt_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """v1 lines that are not JSON objects, stored in quality.corrupt_lines."""
    wh = run_warehouse(spark, "corrupt_line_quarantine")
    bad = q.corrupt_lines(page_load_records(spark, data_dir))
    return wh.overwrite(bad, "quality.corrupt_lines", partition_by=[], keep_definition=False)


def bad_timestamp_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """v1 records whose event time is present but unreadable."""
    return q.bad_timestamps(page_load_records(spark, data_dir))


def browser_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw browser values of v1 records: missing, JSON null, or the text as sent."""
    return q.browser_values(page_load_records(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared fields per object, over every page_load version."""
    return q.schema_drift(page_load_records(spark, data_dir, version=None))


def validate_page_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """First failing rule of every v1 record; passing and failing records are stored apart.

    The checked records are written once, split by outcome into
    quality.valid_page_load_records and quality.page_load_quarantine.
    """
    wh = run_warehouse(spark, "validate_page_load_records")
    checked = q.validation_reasons(page_load_records(spark, data_dir))
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    stored = wh.overwrite_split(checked.withColumn("outcome", outcome), "outcome",
                                {"valid": "quality.valid_page_load_records",
                                 "quarantine": "quality.page_load_quarantine"})
    return (stored["quality.valid_page_load_records"].select("file_path", "line_no", "reason")
            .unionByName(stored["quality.page_load_quarantine"].select("file_path", "line_no", "reason")))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and early records per landing date."""
    return q.late_arrival_report(page_load_records(spark, data_dir))


def arrival_lag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records by landing date and event date."""
    return q.arrival_lag_matrix(page_load_records(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model events that arrived more than once, with record and object counts."""
    return q.duplicate_events(page_load_records(spark, data_dir))


def duplicate_object_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw objects that re-upload an earlier object, with the earliest original."""
    return q.duplicate_objects(landed_lines(spark, data_dir))


def unloaded_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """v1 objects never loaded, or started and not committed by the last run."""
    return q.unloaded_objects(landed_lines(spark, data_dir), read_table(spark, data_dir, "loaded_files"),
                              object_prefix("page_load", "v1"))


def manifest_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries whose objects are no longer in the lake."""
    return q.manifest_orphans(landed_lines(spark, data_dir), read_table(spark, data_dir, "loaded_files"))


def user_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """User names that differ only in case, white space or Unicode form."""
    return q.user_name_variants(page_load_model(spark, data_dir))


def object_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing date, how many v1 objects were loaded and how long loading took."""
    return q.object_load_latency(landed_lines(spark, data_dir),
                                 read_table(spark, data_dir, "loaded_files"),
                                 object_prefix("page_load", "v1"))


def model_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing date, the hours from an object's landing to the first stored model that contains it."""
    return q.model_freshness(landed_lines(spark, data_dir), read_table(spark, data_dir, "loaded_files"),
                             read_table(spark, data_dir, "model_builds"), object_prefix("page_load", "v1"))


def page_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page texts that differ only in case, trailing '/', query string or fragment."""
    return q.page_path_variants(page_load_model(spark, data_dir))


def build_model_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One distinct flat model over every page_load version folder."""
    return q.model_all_versions(page_load_records(spark, data_dir, version=None))


# --------------------------------------------------------------------------
# What the jobs return, stated in SQL for DuckDB over the same tables.
# --------------------------------------------------------------------------

_ALL_VERSIONS_FLAT_SQL = PAGE_LOAD_FLAT_SQL.replace("'raw/page_load/v1/'", "'raw/page_load/'")
_V1_FLAT = f"({PAGE_LOAD_FLAT_SQL})"

RAW_OBJECT_INVENTORY_SQL = r"""
SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
       count(DISTINCT file_path) AS num_objects, count(*) AS num_lines,
       count(*) FILTER (WHERE regexp_matches(body, '^\s*$')) AS num_empty_lines,
       min(landed_at) AT TIME ZONE 'UTC' AS first_landed_at,
       max(landed_at) AT TIME ZONE 'UTC' AS last_landed_at
FROM landed_lines GROUP BY 1"""

MODEL_FRESHNESS_SQL = """
WITH objects AS (SELECT file_path, min(landed_at) AS landed FROM landed_lines
                 WHERE starts_with(file_path, 'raw/page_load/v1/') GROUP BY 1),
staged AS (SELECT file_path, min(loaded_at) AS staged FROM loaded_files WHERE status = 'committed' GROUP BY 1),
delays AS (
  SELECT file_path, landed, (epoch_us(min(finished_at)) - epoch_us(landed)) / 3600000000.0 AS hours
  FROM objects LEFT JOIN staged USING (file_path)
  LEFT JOIN model_builds b ON b.status = 'succeeded' AND b.finished_at IS NOT NULL AND b.started_at >= staged
  GROUP BY file_path, landed)
SELECT CAST(landed AT TIME ZONE 'UTC' AS DATE) AS landing_date, count(*) AS num_objects, count(hours) AS num_in_model,
       count(*) - count(hours) AS num_waiting, avg(hours) AS avg_delay_hours, max(hours) AS max_delay_hours
FROM delays GROUP BY 1"""

RECORDS_BY_OBJECT_SQL = f"""
SELECT file_path, count(*) AS num_records, count(*) FILTER (WHERE NOT is_object) AS num_corrupt,
       min(event_ts) AS min_event_ts, max(event_ts) AS max_event_ts
FROM {_V1_FLAT} GROUP BY 1"""

CORRUPT_LINES_SQL = f"""
SELECT file_path, line_no, landed_at, body FROM ({PAGE_LOAD_RECORDS_SQL}) WHERE NOT is_object"""

BAD_TIMESTAMPS_SQL = r"""
SELECT file_path, line_no, j->>'$.metadata.timestamp' AS raw_timestamp
FROM (SELECT file_path, line_no,
             CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS j
      FROM landed_lines
      WHERE starts_with(file_path, 'raw/page_load/v1/') AND NOT regexp_matches(body, '^\s*$'))
WHERE json_type(j, '$.metadata.timestamp') = 'VARCHAR'
  AND NOT coalesce(regexp_matches(j->>'$.metadata.timestamp',
      '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
      AND try_cast(CASE WHEN regexp_matches(j->>'$.metadata.timestamp', '(Z|[+-]\d{2}:\d{2})$')
                        THEN j->>'$.metadata.timestamp' ELSE (j->>'$.metadata.timestamp') || 'Z' END
                   AS TIMESTAMPTZ) IS NOT NULL, false)"""

BROWSER_VALUES_SQL = r"""
SELECT CASE WHEN json_type(j, '$.payload.browser') NOT IN ('NULL') THEN j->>'$.payload.browser' END
         AS browser_value,
       CASE WHEN json_type(j, '$.payload.browser') IS NULL THEN 'missing'
            WHEN json_type(j, '$.payload.browser') = 'NULL' THEN 'null' ELSE 'present' END AS state,
       count(*) AS num_records
FROM (SELECT CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS j
      FROM landed_lines
      WHERE starts_with(file_path, 'raw/page_load/v1/') AND NOT regexp_matches(body, '^\s*$'))
WHERE j IS NOT NULL GROUP BY ALL"""

SCHEMA_DRIFT_SQL = r"""
WITH recs AS (
  SELECT file_path, j FROM (
    SELECT file_path,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS j
    FROM landed_lines
    WHERE starts_with(file_path, 'raw/page_load/') AND NOT regexp_matches(body, '^\s*$'))
  WHERE j IS NOT NULL
), keys AS (
  SELECT file_path, unnest(list_distinct(
           list_filter(json_keys(j), lambda k: k NOT IN ('metadata', 'payload'))
           || coalesce(list_transform(CASE WHEN json_type(j, '$.metadata') = 'OBJECT'
                                           THEN json_keys(j, '$.metadata') END, lambda k: 'metadata.' || k), [])
           || coalesce(list_transform(CASE WHEN json_type(j, '$.payload') = 'OBJECT'
                                           THEN json_keys(j, '$.payload') END, lambda k: 'payload.' || k), [])
         )) AS field
  FROM recs
)
SELECT file_path, field, count(*) AS num_records FROM keys
WHERE field NOT IN ('metadata.name', 'metadata.version', 'metadata.timestamp',
                    'payload.page', 'payload.user_name', 'payload.browser')
GROUP BY ALL"""

VALIDATION_REASONS_SQL = r"""
WITH recs AS (
  SELECT file_path, line_no,
         CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS j
  FROM landed_lines
  WHERE starts_with(file_path, 'raw/page_load/v1/') AND NOT regexp_matches(body, '^\s*$')
), fields AS (
  SELECT file_path, line_no, j,
         CASE WHEN json_type(j, '$.metadata') = 'OBJECT' THEN j->>'$.metadata.name' END AS name,
         CASE WHEN json_type(j, '$.metadata') = 'OBJECT' THEN j->>'$.metadata.version' END AS version,
         CASE WHEN json_type(j, '$.metadata') = 'OBJECT' THEN j->>'$.metadata.timestamp' END AS ts,
         CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN j->>'$.payload.user_name' END AS user_name,
         CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN j->>'$.payload.page' END AS page,
         CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN j->>'$.payload.browser' END AS browser
  FROM recs
)
SELECT file_path, line_no,
  CASE WHEN j IS NULL THEN 'corrupt'
       WHEN NOT coalesce(name = 'page_load' AND version = 'v1', false) THEN 'bad_header'
       WHEN ts IS NULL THEN 'no_timestamp'
       WHEN NOT coalesce(regexp_matches(ts,
              '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
            AND try_cast(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN ts ELSE ts || 'Z' END
                         AS TIMESTAMPTZ) IS NOT NULL, false) THEN 'bad_timestamp'
       WHEN coalesce(user_name, '') = '' THEN 'no_user'
       WHEN coalesce(page, '') = '' THEN 'no_page'
       WHEN coalesce(browser, '') = '' THEN 'no_browser'
  END AS reason
FROM fields"""

LATE_ARRIVAL_SQL = f"""
SELECT CAST(landed_at AS DATE) AS landing_date, count(*) AS num_records,
       count(*) FILTER (WHERE event_ts < landed_at - INTERVAL 7 DAY) AS num_late,
       count(*) FILTER (WHERE event_ts > landed_at) AS num_future,
       max(epoch_us(landed_at) - epoch_us(event_ts)) / 3600e6 AS max_lateness_hours
FROM {_V1_FLAT} WHERE event_ts IS NOT NULL GROUP BY 1"""

ARRIVAL_LAG_SQL = f"""
SELECT CAST(landed_at AS DATE) AS landing_date, CAST(event_ts AS DATE) AS event_date,
       CAST(CAST(landed_at AS DATE) - CAST(event_ts AS DATE) AS INTEGER) AS lag_days,
       count(*) AS num_records
FROM {_V1_FLAT} WHERE event_ts IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_EVENTS_SQL = f"""
SELECT event_name, event_version, event_ts, page, user_name, browser,
       count(*) AS num_records, count(DISTINCT file_path) AS num_objects
FROM {_V1_FLAT} GROUP BY ALL HAVING count(*) >= 2"""

UNLOADED_OBJECTS_SQL = """
SELECT o.file_path, o.landed_at AT TIME ZONE 'UTC' AS landed_at,
       CASE WHEN EXISTS (SELECT 1 FROM loaded_files m WHERE m.file_path = o.file_path
                         AND m.status = 'started') THEN 'interrupted' ELSE 'never_loaded' END AS state
FROM (SELECT file_path, max(landed_at) AS landed_at FROM landed_lines
      WHERE starts_with(file_path, 'raw/page_load/v1/') GROUP BY 1) o
WHERE NOT EXISTS (SELECT 1 FROM loaded_files m WHERE m.file_path = o.file_path
                  AND m.status = 'committed')"""

MANIFEST_ORPHANS_SQL = """
SELECT file_path, max(loaded_at) AT TIME ZONE 'UTC' AS last_loaded_at, count(*) AS num_rows
FROM loaded_files WHERE file_path NOT IN (SELECT file_path FROM landed_lines) GROUP BY 1"""

MODEL_ALL_VERSIONS_SQL = f"""
SELECT DISTINCT split_part(file_path, '/', 3) AS folder_version, event_name, event_version,
       event_ts, page, user_name, browser
FROM ({_ALL_VERSIONS_FLAT_SQL})"""

OBJECT_LOAD_LATENCY_SQL = """
WITH objects AS (SELECT file_path, max(landed_at) AT TIME ZONE 'UTC' AS landed_at FROM landed_lines
                 WHERE starts_with(file_path, 'raw/page_load/v1/') GROUP BY 1),
committed AS (SELECT file_path, min(loaded_at) AT TIME ZONE 'UTC' AS committed_at FROM loaded_files
              WHERE status = 'committed' GROUP BY 1)
SELECT CAST(landed_at AS DATE) AS landing_date, count(*) AS num_objects,
       count(committed_at) AS num_loaded, count(*) FILTER (WHERE committed_at IS NULL) AS num_pending,
       avg((epoch_us(committed_at) - epoch_us(landed_at)) / 3600e6) AS avg_latency_hours,
       max((epoch_us(committed_at) - epoch_us(landed_at)) / 3600e6) AS max_latency_hours
FROM objects LEFT JOIN committed USING (file_path) GROUP BY 1"""

PAGE_PATH_VARIANTS_SQL = with_model(r"""
, pages AS (SELECT page, count(*) AS n, lower(regexp_replace(page, '[?#].*$', '')) AS bare
            FROM model WHERE page IS NOT NULL GROUP BY page)
SELECT CASE WHEN regexp_replace(bare, '/+$', '') = '' THEN CASE WHEN bare = '' THEN '' ELSE '/' END
            ELSE regexp_replace(bare, '/+$', '') END AS page_path,
       count(*) AS num_variants, sum(n) AS num_page_loads
FROM pages GROUP BY 1""")

#: Copies stated directly: each object's lines, in order, joined into one text.
DUPLICATE_OBJECTS_SQL = r"""
WITH lines AS (
  SELECT file_path, line_no, landed_at AT TIME ZONE 'UTC' AS landed_at,
         CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN
           'j' || to_json(struct_pack(
             n := try_cast(body AS JSON)->>'$.metadata.name',
             v := try_cast(body AS JSON)->>'$.metadata.version',
             t := epoch_us(""" + ISO_TIMESTAMP_SQL.format(
    x="(try_cast(body AS JSON)->>'$.metadata.timestamp')") + r"""),
             p := try_cast(body AS JSON)->>'$.payload.page',
             u := try_cast(body AS JSON)->>'$.payload.user_name',
             b := try_cast(body AS JSON)->>'$.payload.browser'))
         ELSE 'b' || body END AS line
  FROM landed_lines
), objects AS (
  SELECT file_path, max(landed_at) AS landed_at, count(*) AS n,
         string_agg(line, chr(1) ORDER BY line_no) AS content
  FROM lines GROUP BY file_path
), ranked AS (
  SELECT file_path, first_value(file_path) OVER (PARTITION BY n, content
           ORDER BY landed_at, file_path) AS original_path
  FROM objects
)
SELECT file_path, original_path FROM ranked WHERE file_path <> original_path"""

#: Unicode White_Space as an RE2 character class.
WHITE_SPACE_CLASS = (r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                     r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

#: Names grouped by NFC form, lower case and squeezed white space.
USER_NAME_VARIANTS_SQL = with_model(f"""
, names AS (SELECT user_name, count(*) AS n FROM model WHERE user_name IS NOT NULL GROUP BY 1),
normed AS (
  SELECT n, regexp_replace(regexp_replace(lower(nfc_normalize(user_name)),
           '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g'),
           '{WHITE_SPACE_CLASS}+', ' ', 'g') AS normalized_name
  FROM names)
SELECT normalized_name, count(*) AS num_spellings, sum(n) AS num_page_loads
FROM normed GROUP BY 1 HAVING count(*) >= 2""")
