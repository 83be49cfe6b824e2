"""Growing, undoing, erasing, publishing and refreshing, against SQL and against full rebuilds."""

import datetime as dt
import glob
import json

import pytest
from tests.test_incremental import _event
from tidepool.operators.model import build_model
from tidepool.plans import elt
from tidepool.sources.lake import records
NOW = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def same(one, two):
    return one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


# Events and users made up for these tests.
DAYS = [[(1, "a", [_event("/1"), _event("/2")])], [(2, "b", [_event("/2"), _event("/3", user_name="b"), "{cut"])], [(3, "c", [_event("/3", user_name="b"), _event(None)])]]


def test_files_may_be_split_and_merged(spark, tmp_path):
    lines, folder = [_event(f"/{k}") for k in range(9)], "raw/page_load/v1/2026/2/1"
    for name, files in {"one": [lines], "many": [lines[:2] + ["", " "], lines[2:3], lines[3:]]}.items():
        (tmp_path / name / folder).mkdir(parents=True)
        for k, some in enumerate(files):
            (tmp_path / name / folder / f"{k}.jsonl").write_text("\r\n".join(some))
    one, many = ({tuple(r) for r in elt.run_elt_on_files(spark, str(tmp_path / n)).collect()} for n in ("one", "many"))
    assert one == many == {("Edge", 1, 9)}
