"""Input tables of the jobs, read from a data folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.model import build_model
from tidepool.sources.lake import read_landed_lines, records


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every raw object, with its object key and landing time."""
    return read_landed_lines(spark, table_path(data_dir, "landed_lines"))


def lake_uri(data_dir: str) -> str:
    """URI under which the raw objects of a data folder are addressed."""
    if "://" in data_dir or data_dir.startswith("file:"):
        return data_dir.rstrip("/")
    return "file://" + os.path.abspath(data_dir)


def page_load_records(spark: SparkSession, data_dir: str, version: str | None = "v1") -> DataFrame:
    """Record lines of page_load objects (one version, or all with None)."""
    return records(landed_lines(spark, data_dir), "page_load", version)


def page_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct page loads of the v1 objects (the model, not stored)."""
    return build_model(page_load_records(spark, data_dir))


# ---------------------------------------------------------------------------
# The same inputs stated in SQL for DuckDB, used to test the jobs.
# ---------------------------------------------------------------------------

#: v1 record lines: under the v1 prefix, not empty or only white space.
PAGE_LOAD_RECORDS_SQL = r"""
SELECT file_path, line_no, body, landed_at AT TIME ZONE 'UTC' AS landed_at,
       CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS j,
       j IS NOT NULL AS is_object
FROM landed_lines
WHERE starts_with(file_path, 'raw/page_load/v1/') AND NOT regexp_matches(body, '^\s*$')
"""

#: ISO-8601 text to a UTC wall-clock TIMESTAMP, NULL when it does not parse;
#: no offset means UTC.
ISO_TIMESTAMP_SQL = r"""CASE WHEN regexp_matches({x}, '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?$')
  THEN try_cast(CASE WHEN regexp_matches({x}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {x} ELSE {x} || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"""

#: One flat row per record (before deduplication), with its line's lineage.
PAGE_LOAD_FLAT_SQL = f"""
SELECT file_path, line_no, landed_at, is_object,
       j->>'$.metadata.name' AS event_name,
       j->>'$.metadata.version' AS event_version,
       {ISO_TIMESTAMP_SQL.format(x="(j->>'$.metadata.timestamp')")} AS event_ts,
       j->>'$.payload.page' AS page,
       j->>'$.payload.user_name' AS user_name,
       j->>'$.payload.browser' AS browser
FROM ({PAGE_LOAD_RECORDS_SQL})
"""

#: The model: distinct flat rows.
PAGE_LOAD_MODEL_SQL = f"""
SELECT DISTINCT event_name, event_version, event_ts, page, user_name, browser
FROM ({PAGE_LOAD_FLAT_SQL})
"""


def with_model(query: str) -> str:
    """A DuckDB query over a CTE ``model`` of distinct page loads.

    Timestamps are UTC wall-clock values, so their dates and hours are UTC.
    """
    return f"WITH model AS ({PAGE_LOAD_MODEL_SQL}){'' if query.lstrip().startswith(',') else ' '}{query}"
