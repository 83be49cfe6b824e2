"""Incremental loads, reloads, merges, compaction, landing and user-key merges."""

import datetime as dt
import json
import math

import pytest
from tidepool.operators import quality, star
from tidepool.plans import elt
from tidepool.plans.inputs import  page_load_model
from tidepool.session import run_warehouse
from tidepool.sources.lake import records
from tidepool.streaming.pipelines import LINE_SCHEMA


# Events made up for these tests.
def _event(page, **more):
    return json.dumps({"metadata": {"name": "page_load", "version": "v1", "timestamp": "2026-02-01T10:00:00.000000"},
                       "payload": {"page": page, "user_name": "a", "browser": "Edge", **more}})


def _objects(spark, objects):
    return spark.createDataFrame([(f"raw/page_load/v1/2026/2/{day}/{name}.jsonl", i + 1, body, dt.datetime(2026, 2, day, 12))
                                  for day, name, bodies in objects for i, body in enumerate(bodies)], LINE_SCHEMA)


def test_any_json_object_is_staged_and_modelled(spark):
    text = '{"metadata": "x", "payload": {"page": "/text", "a.b": 1}}'
    listed = '{"metadata": {"name": "n", "timestamp": 5}, "payload": [1]}'
    lines = _objects(spark, [(1, "a", [_event("/1", Page="P", **{"a.b": "q"}), text, listed, '{"file_path": 1, "a.b": 2}', '{"metadata": {', "[1]"])])
    wh = run_warehouse(spark, "test_objects")
    elt.store_staging(wh, records(lines), "file:///lake")
    rows = wh.table(elt.STAGING).collect()
    assert sorted(r._corrupt_record for r in rows if r._corrupt_record) == ["[1]", '{"metadata": {']
    assert {r.payload.page: r.payload["a.b"] for r in rows if r.payload} == {"/1": "q", "/text": "1"}
    assert sorted(r.metadata.name for r in rows if r.metadata) == ["n", "page_load"]
    assert {r.page for r in elt.flatten_envelope(wh.table(elt.STAGING)).collect()} == {"/1", "/text", None}
    assert quality.corrupt_lines(records(lines)).count() == 2
    assert quality.bad_timestamps(records(lines)).count() == 0


def test_refused_dimension_leaves_the_old_star(spark, monkeypatch):
    wh = run_warehouse(spark, "test_star_whole")
    model = elt.flatten_records(records(_objects(spark, [(1, "a", [_event("/1")])])))
    elt.store_star(wh, model)

    def refuse(dim, id_col):
        if id_col == "user_id":
            raise star.DuplicateKeyError(id_col)
    monkeypatch.setattr(star, "assert_unique_keys", refuse)
    with pytest.raises(star.DuplicateKeyError):
        elt.store_star(wh, model.limit(0))
    assert [wh.table(t).count() for t in (elt.DIM_USER, elt.DIM_PAGE, elt.FACT)] == [1, 1, 1]


def _files(df):
    return {r[0] for r in df.select("_metadata.file_path").distinct().collect()}


def test_full_refresh_writes_no_file_per_object(spark):
    wh = run_warehouse(spark, "test_few_files", own_namespaces=True)
    lines = _objects(spark, [(1 + i % 2, f"o{i}", [_event(f"/{i}")]) for i in range(30)]).coalesce(1)
    elt.refresh_all(wh, records(lines), "file:///lake")
    assert wh.table(elt.STAGING).count() == 30 and len(_files(wh.table(elt.STAGING))) == 2


def test_new_objects_leave_stored_files_as_they_are(spark):
    wh = run_warehouse(spark, "test_new_objects", own_namespaces=True)
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    for name in "ab":
        before = _files(wh.table(elt.STAGING)) if wh.exists(elt.STAGING) else set()
        elt.replace_objects(wh, records(_objects(spark, [(1, name, [_event(f"/{name}")])])), "file:///lake", at)
        assert before < _files(wh.table(elt.STAGING))
    assert sorted(r.page for r in wh.table(elt.STAGING).select("payload.page").collect()) == ["/a", "/b"]
