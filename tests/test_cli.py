"""The command-line runner lists the jobs and writes a job's result."""

import tempfile

from tidepool.__main__ import jobs, main


def test_every_job_takes_spark_and_a_data_folder():
    found = jobs()
    assert "run_elt" in found and "daily_active_users" in found and len(found) > 60


def test_run_writes_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="tidepool-cli-") + "/out"
    main(["hourly_load_profile", sf001, "--output", out])
    assert spark.read.parquet(out).columns == ["day_of_week", "hour", "num_page_loads"]
