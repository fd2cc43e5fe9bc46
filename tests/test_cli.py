"""The command-line runner writes a job's result and never writes over an existing folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from rebound.__main__ import job_names, main
from rebound.plans import jobs
from tests.conftest import assert_same_rows


def test_runner_writes_job_result(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "daily_effort_fleet")
    assert "daily_effort_fleet" in job_names()
    assert main(["daily_effort_fleet", root, out, "--partition-by", "year"]) == 0
    written = spark.read.parquet(out).select(*jobs.daily_effort_fleet(spark, root).columns)
    assert_same_rows(written.collect(), jobs.daily_effort_fleet(spark, root).collect())
    with pytest.raises(AnalysisException):
        main(["daily_effort_fleet", root, out])


def test_runner_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "in", "out"])
