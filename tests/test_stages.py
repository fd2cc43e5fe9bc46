"""Stage tables: replacement, restarts and results without rows. Inputs are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from rebound.operators.activity import consecutive_positions
from rebound.operators.vessels import eligible_vessels
from rebound.plans import jobs
from rebound.plans.study import STAGES, run_study
from rebound.session import job_folder
from rebound.sources import stages
from rebound.sources.tables import STUDY_TABLES, conform, read_inputs, take_snapshot
from tests.conftest import assert_same_rows

NAMES = [name for _, name, _ in STAGES]


def _copy(spark, data_dir: str, keep: str = "true") -> str:
    """The smallest input tables in a folder of their own, with the reports that ``keep`` names."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, table in zip(STUDY_TABLES, read_inputs(spark, os.path.join(data_dir, "sf0.001"))):
        (table.where(keep) if name == "pings" else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_positions_with_many_uneven_files(spark):
    sizes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")  # files are read largest first
    try:
        keys = spark.range(30_000).selectExpr("concat(if(id < 9000, repeat('0', int(id % 50)), ''), id) AS k").distinct()
        found = consecutive_positions(keys, "k").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.files.maxPartitionBytes", sizes)
    assert {r.k: r.position for r in found} == {k: i for i, k in enumerate(sorted(r.k for r in found), 1)}


def test_study_resumes_only_on_the_same_inputs(spark, data_dir):
    root = _copy(spark, data_dir)
    home = job_folder(spark, "recovery_study", root)
    stopped = run_study(spark, root, home, stop_after="landings")
    assert stopped.stages_run == NAMES[:3] and stopped.recovery_fleet is None
    whole = jobs.recovery_study_run(spark, root)  # goes on in the same folder
    versions = {n: len(stages.committed_versions(spark, home, layer, n)) for layer, n, _ in STAGES}
    assert set(versions.values()) == {1}
    assert_same_rows(whole.collect(), jobs.recovery_fleet(spark, root).collect())

    run_study(spark, root, home, stop_after="landings")
    before = stages.load_stage(spark, home, "raw", "daily_activity")
    kept = before.count()
    spark.read.parquet(f"{root}/pings.parquet").limit(50).write.mode("append").parquet(f"{root}/pings.parquet")
    changed = run_study(spark, root, home)
    assert changed.stages_run == NAMES
    assert before.count() == kept  # a reader keeps the version it has
    assert_same_rows(changed.recovery_fleet.collect(), jobs.recovery_fleet(spark, root).collect())


def test_jobs_replace_their_stage(spark, data_dir):
    root = _copy(spark, data_dir)
    home = job_folder(spark, "stages", root)
    first = jobs.daily_activity(spark, root)
    jobs.daily_activity(spark, root)
    assert len(stages.committed_versions(spark, home, "raw", "daily_activity")) == 2
    assert_same_rows(stages.load_stage(spark, home, "raw", "daily_activity").collect(), first.collect())


@pytest.mark.parametrize("job", ["daily_activity", "daily_activity_merge", "clean_landings", "panel_fleet", "fit_fleet", "recovery_fleet", "recovery_study_run"])
def test_jobs_without_qualifying_reports(spark, data_dir, job):
    root = _copy(spark, data_dir, "speed < 0")
    result = getattr(jobs, job)(spark, root)
    assert result.count() == 0 and result.columns


def test_a_snapshot_keeps_its_files(spark, data_dir):
    root = _copy(spark, data_dir)
    snapshot = take_snapshot(spark, root, f"{root}/listed.json")
    home = job_folder(spark, "recovery_study", snapshot)
    run_study(spark, snapshot, home, stop_after="daily_activity")
    before = jobs.daily_activity(spark, snapshot).collect()
    spark.read.parquet(f"{root}/pings.parquet").limit(50).write.mode("append").parquet(f"{root}/pings.parquet")
    assert_same_rows(jobs.daily_activity(spark, snapshot).collect(), before)
    assert run_study(spark, snapshot, home).stages_run == NAMES[1:]  # goes on in spite of the new reports


def test_inputs_with_dated_names(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS dated")
    try:
        for name, table in {"pings": "positions_v_20230419", "registry": "vessel_info_v_20230803", "raw_landings": "raw_landings"}.items():
            spark.sql(f"CREATE TABLE dated.{table} USING parquet LOCATION '{folder}/{name}.parquet'")
        wanted = jobs.classify_vessels(spark, folder).collect()
        for root in ("catalog:dated?pings=positions_v_20230419&registry=vessel_info_v_20230803", f"{folder}?registry=dated.vessel_info_v_20230803"):
            assert_same_rows(jobs.classify_vessels(spark, root).collect(), wanted)
    finally:
        spark.sql("DROP DATABASE dated CASCADE")


def test_inputs_from_a_catalog(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS landed")
    try:
        for name in STUDY_TABLES:
            spark.sql(f"CREATE TABLE landed.{name} USING parquet LOCATION '{folder}/{name}.parquet'")
        assert_same_rows(jobs.daily_effort_fleet(spark, "catalog:landed").collect(), jobs.daily_effort_fleet(spark, folder).collect())
    finally:
        spark.sql("DROP DATABASE landed CASCADE")


def test_further_vessel_columns_are_kept(spark, data_dir):
    registry = read_inputs(spark, os.path.join(data_dir, "sf0.001"))[1]
    more = registry.selectExpr("*", "'x' AS vessel_hull", "'y' AS crew")
    assert "vessel_hull" in eligible_vessels(conform(more, "registry")).columns
    assert "crew" not in conform(more, "registry").columns
