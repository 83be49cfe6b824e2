"""A small hand-written lake: copies across objects, NULL keys, a bad time, an offset
time and a corrupt line.  The lines are made up for the test."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from tidepool.operators.model import build_model
from tidepool.sources.lake import land_jsonl, nested_records, read_text_objects, records

A = "raw/page_load/v1/2025/1/2/a.jsonl"
B = "raw/page_load/v1/2025/1/10/b.jsonl"
LINES = [
    (A, '{"metadata":{"name":"page_load","version":"v1","timestamp":"2024-01-07T10:00:00"},'
        '"payload":{"page":"/home","user_name":"u1","browser":"Chrome"}}'),
    (A, '{"metadata":{"name":"page_load","version":"v1","timestamp":"2024-01-14T23:59:59.999999"},'
        '"payload":{"page":"/cart","user_name":"u2","browser":"Chrome"}}'),
    (A, '{"metadata":{"name":"page_load","version":"v1","timestamp":"2024-12-30T00:00:00"},'
        '"payload":{"page":"/home","user_name":"u1"}}'),
    (A, '{"metadata":{"name":"page_load","version":"v1","timestamp":"not a time"},'
        '"payload":{"page":"/home","user_name":"u2","browser":"Edge"}}'),
    (B, '{"metadata":{"name":"page_load","version":"v1","timestamp":"2024-01-07T10:00:00.000000"},'
        '"payload":{"page":"/home","user_name":"u1","browser":"Chrome","extra":"x"}}'),
    (B, '{"metadata":{"name":"page_load","version":"v1","timestamp":"2024-01-07T01:00:00+02:00"},'
        '"payload":{"page":"/about","user_name":"u3","browser":"Safari"}}'),
    (B, '{broken'),
    (B, '   '),
]


def lines_frame(spark):
    rows = []
    for path in (A, B):
        mine = [body for p, body in LINES if p == path]
        rows += [(path, i + 1, body, dt.datetime(2025, 1, 2)) for i, body in enumerate(mine)]
    return spark.createDataFrame(rows, "file_path string, line_no int, body string, landed_at timestamp")


def test_inferred_schema_has_found_keys(spark):
    nested = nested_records(records(lines_frame(spark)))
    assert nested.schema.simpleString() == (
        "struct<metadata:struct<name:string,timestamp:string,version:string>,"
        "payload:struct<browser:string,extra:string,page:string,user_name:string>,"
        "_corrupt_record:string>")


def test_land_and_read_back_real_files(spark):
    root = tempfile.mkdtemp(prefix="tidepool-lake-")
    bodies = spark.createDataFrame([(b,) for _, b in LINES if b.strip()], "body string")
    folder = land_jsonl(bodies, root, "page_load", "v1", dt.date(2026, 3, 2), rows_per_file=3)
    land_jsonl(bodies, root, "page_load", "v1", dt.date(2026, 3, 2), rows_per_file=3)
    assert folder.endswith("raw/page_load/v1/2026/3/2")
    back = read_text_objects(spark, root, "raw/page_load/v1/")
    got = sorted(r.body for r in back.collect())
    assert got == sorted([b for _, b in LINES if b.strip()] * 2)
    assert back.select("file_path").distinct().count() >= 6
    assert all(r.file_path.startswith("raw/page_load/v1/2026/3/2/") for r in back.collect())
    per_object = back.groupBy("file_path").agg(F.collect_list("line_no").alias("n")).collect()
    assert all(sorted(r.n) == list(range(1, len(r.n) + 1)) for r in per_object)


def test_line_numbers_of_real_objects(spark):
    import os
    root = tempfile.mkdtemp(prefix="tidepool-lines-")
    folder = os.path.join(root, "raw/page_load/v1/2026/2/3")
    os.makedirs(folder)
    # made-up objects: blank lines, CRLF endings, no final newline, an empty object
    with open(os.path.join(folder, "a.jsonl"), "w", newline="") as fh:
        fh.write('{"a":1}\r\n\r\n{"b":2}\n')
    with open(os.path.join(folder, "b.jsonl"), "w", newline="") as fh:
        fh.write('{"c":3}\n  \n{broken')
    open(os.path.join(folder, "c.jsonl"), "w").close()
    got = sorted((r.file_path.rsplit("/", 1)[1], r.line_no, r.body)
                 for r in read_text_objects(spark, root, "raw/page_load/").collect())
    assert got == [("a.jsonl", 1, '{"a":1}'), ("a.jsonl", 2, ""), ("a.jsonl", 3, '{"b":2}'),
                   ("b.jsonl", 1, '{"c":3}'), ("b.jsonl", 2, "  "), ("b.jsonl", 3, "{broken")]


def test_read_jsonl_from_real_files(spark):
    import os
    from tidepool.sources.lake import read_jsonl
    root = tempfile.mkdtemp(prefix="tidepool-raw-")
    for path in (A, B):
        os.makedirs(os.path.join(root, os.path.dirname(path)), exist_ok=True)
        with open(os.path.join(root, path), "w", encoding="utf-8") as fh:
            fh.write("\n".join(body for p, body in LINES if p == path) + "\n")
    df = read_jsonl(spark, root, "page_load", "v1")
    assert df.count() == 7
    # Spark refuses a raw-file query on the corrupt column alone, so whole rows are read
    assert [r._corrupt_record for r in df.collect() if r._corrupt_record] == ["{broken"]
    assert "year" not in df.columns and df.schema["payload"].dataType.fieldNames() == \
        ["browser", "extra", "page", "user_name"]


def test_staging_by_landing_day(spark):
    from tidepool.plans.elt import STAGING, store_staging
    from tidepool.session import run_warehouse
    wh = run_warehouse(spark, "test_by_day")
    out = store_staging(wh, records(lines_frame(spark)), "s3a://lake", partition_by=("landing_date",))
    assert out.columns[-1] == "landing_date" and out.count() == 7
    assert wh.partition_columns(STAGING) == ["landing_date"]


def test_empty_lake_stages_nothing(spark):
    from tidepool.plans.elt import store_model, store_staging
    from tidepool.operators.model import flatten_records
    from tidepool.session import run_warehouse
    wh = run_warehouse(spark, "test_empty", own_namespaces=True)
    # a lake whose only line is blank
    lines = spark.createDataFrame([(A, 1, "  ", dt.datetime(2025, 1, 2))],
                                  "file_path string, line_no int, body string, landed_at timestamp")
    staged = store_staging(wh, records(lines), "s3a://lake")
    assert staged.count() == 0
    assert store_model(wh, flatten_records(records(lines))).model_rows == 0


def test_only_standard_json_is_an_object(spark):
    from tidepool.sources.lake import with_envelope
    # made-up lines: single quotes and NaN are not standard JSON
    bodies = ["{'metadata': {'name': 'x'}}", '{"metadata":{"name":"x"},"payload":{"page":NaN}}',
              '{"metadata":{"name":"x"}} trailing', '{"metadata":{"name":"x"}} \t']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    envs = [r.env for r in with_envelope(df).collect()]
    assert [e._corrupt_record is not None for e in envs] == [True, True, True, False]
    assert envs[2].metadata is None and envs[3].metadata.name == "x"


def test_key_maps_when_metadata_is_not_an_object(spark):
    from tidepool.operators.quality import validation_reasons, with_key_maps
    # made-up lines: metadata as text, and a payload with a JSON null browser
    bodies = ['{"metadata":"x","payload":{"page":"/home","browser":"Edge"}}',
              '{"metadata":{"name":"page_load","version":"v1","timestamp":"2024-01-07T10:00:00"},'
              '"payload":{"page":"/home","user_name":"u","browser":null}}']
    df = spark.createDataFrame([(A, i + 1, b, dt.datetime(2025, 1, 2)) for i, b in enumerate(bodies)],
                               "file_path string, line_no int, body string, landed_at timestamp")
    rows = with_key_maps(df).collect()
    assert [r.is_object for r in rows] == [True, True]
    assert rows[0].meta is None and rows[0].pay["page"] == "/home"
    assert "browser" in rows[1].pay and rows[1].pay["browser"] is None
    reasons = [r.reason for r in validation_reasons(df).orderBy("line_no").collect()]
    assert reasons == ["bad_header", "no_browser"]
