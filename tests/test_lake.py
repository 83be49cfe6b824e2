"""Raw-lake inspection jobs against DuckDB statements and brute-force checks."""

import pytest

from tests.oracle import assert_same, duck
from tidepool.sources.lake import with_envelope
from tidepool.operators.quality import normalize_name
from tidepool.plans import lake

CASES = [
    (lake.raw_object_inventory, lake.RAW_OBJECT_INVENTORY_SQL),
    (lake.records_by_object, lake.RECORDS_BY_OBJECT_SQL),
    (lake.corrupt_line_quarantine, lake.CORRUPT_LINES_SQL),
    (lake.bad_timestamp_quarantine, lake.BAD_TIMESTAMPS_SQL),
    (lake.browser_value_report, lake.BROWSER_VALUES_SQL),
    (lake.schema_drift_report, lake.SCHEMA_DRIFT_SQL),
    (lake.validate_page_load_records, lake.VALIDATION_REASONS_SQL),
    (lake.late_arrival_report, lake.LATE_ARRIVAL_SQL),
    (lake.arrival_lag_matrix, lake.ARRIVAL_LAG_SQL),
    (lake.duplicate_event_report, lake.DUPLICATE_EVENTS_SQL),
    (lake.unloaded_objects, lake.UNLOADED_OBJECTS_SQL),
    (lake.manifest_orphans, lake.MANIFEST_ORPHANS_SQL),
    (lake.build_model_all_versions, lake.MODEL_ALL_VERSIONS_SQL),
    (lake.object_load_latency, lake.OBJECT_LOAD_LATENCY_SQL),
    (lake.model_freshness_report, lake.MODEL_FRESHNESS_SQL),
    (lake.page_path_variants, lake.PAGE_PATH_VARIANTS_SQL),
    (lake.duplicate_object_report, lake.DUPLICATE_OBJECTS_SQL),
    (lake.user_name_variants, lake.USER_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lake_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd, digits=6)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_lake_job_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def _objects(data_dir):
    """Every object's lines as Python lists, in line order (brute force)."""
    con = duck(data_dir)
    rows = con.execute("SELECT file_path, landed_at, line_no, body FROM landed_lines "
                       "ORDER BY file_path, line_no").fetchall()
    objs = {}
    for path, landed, _, body in rows:
        objs.setdefault(path, [landed, []])[1].append(body)
    return objs


def test_duplicate_objects_against_brute_force(spark, sf001):
    import json

    from tidepool.plans.inputs import PAGE_LOAD_FLAT_SQL
    flat_all = PAGE_LOAD_FLAT_SQL.replace(
        "WHERE starts_with(file_path, 'raw/page_load/v1/') AND NOT regexp_matches(body, '^\\s*$')", "")
    con = duck(sf001)
    keyed = {}
    for path, line_no, is_obj, *tup in con.execute(
            f"SELECT file_path, line_no, is_object, event_name, event_version, event_ts, page, "
            f"user_name, browser FROM ({flat_all})").fetchall():
        keyed[(path, line_no)] = ("j", tuple(tup)) if is_obj else None
    objs = _objects(sf001)
    sig = {}
    for path, (landed, bodies) in objs.items():
        lines = tuple(keyed[(path, i + 1)] or ("b", b) for i, b in enumerate(bodies))
        sig.setdefault(lines, []).append((landed, path))
    want = set()
    for members in sig.values():
        members.sort()
        for _, path in members[1:]:
            want.add((path, members[0][1]))
    got = {(r.file_path, r.original_path) for r in lake.duplicate_object_report(spark, sf001).collect()}
    assert got == want and want
    assert json  # the brute force compares parsed tuples, not text


def test_normalize_name_rules():
    # made-up names for the test
    assert normalize_name("  Zoe   Brand ") == "zoe brand"
    assert normalize_name("Zoé") == normalize_name("Zoé") == "zoé"
    assert normalize_name("ÉLAN") == "élan"


def test_user_name_variants_brute_force(spark, odd):
    from collections import defaultdict

    from tidepool.plans.inputs import with_model
    counts = duck(odd).execute(with_model(
        "SELECT user_name, count(*) FROM model WHERE user_name IS NOT NULL GROUP BY 1")).fetchall()
    groups = defaultdict(list)
    for name, n in counts:
        groups[normalize_name(name)].append(n)
    want = {(k, len(v), sum(v)) for k, v in groups.items() if len(v) >= 2}
    got = {tuple(r) for r in lake.user_name_variants(spark, odd).collect()}
    assert got == want


def test_page_path_rules(spark):
    from pyspark.sql import functions as F

    from tidepool.operators.quality import page_path
    pages = ["/home", "/home/", "/Home?x=1", "/", "//", "", "/cart#top", "404", None]
    df = spark.createDataFrame([(p,) for p in pages], "page string")
    got = [r.p for r in df.select(page_path(F.col("page")).alias("p")).collect()]
    assert got == ["/home", "/home", "/home", "/", "/", "", "/cart", "404", None]


def test_number_text_is_kept(spark):
    lines = ['{"metadata": {"name": "n"}, "payload": {"page": 1.10, "user_name": "a \\\": 2.50,", "browser": 1e5}}',
             '{"metadata": {"name": "n"}, "payload": {"page": 404, "user_name": "x"}}', '{"metadata": {"name": 1.10}, "payload": {"page": 2.50']
    rows = with_envelope(spark.createDataFrame([(x,) for x in lines], "body string")).select("env.*").collect()
    assert tuple(rows[0].payload) == ("1e5", "1.10", 'a ": 2.50,') and rows[1].payload.page == "404"
    assert rows[2]._corrupt_record == lines[2]
