"""Incremental upkeep of the vessel-day table: batch merges, replays, resumes and streams.

Reports here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from rebound.operators.activity import daily_activity, moving_pings
from rebound.operators.effort import daily_effort, vessel_day_effort
from rebound.plans.merge import done_batches, fold, merge_arrivals, merge_backlog, pending_reports, read_vessel_days
from rebound.sources.stages import read_text, write_text
from rebound.sources.tables import PINGS_SCHEMA
from rebound.streaming.activity_stream import read_effort, run_fleet_effort_stream, run_vessel_day_stream, store_report_batch
from tests.conftest import assert_same_rows

UTC = dt.timezone.utc


def _ts(y, m, d, h=12):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def _pings(spark):
    rows = [
        # vessel, datetime, stored year, speed, hours, received_at
        ("a", _ts(2019, 12, 31, 23), 2019, 3.0, 1.0, _ts(2020, 1, 1, 1)),   # crosses the year
        ("a", _ts(2019, 12, 31, 23), 2019, 3.0, 1.0, _ts(2020, 1, 1, 1)),   # exact repeat
        ("a", _ts(2020, 3, 1), 2020, 3.0, 2.0, _ts(2020, 3, 1, 13)),
        ("a", _ts(2020, 3, 1), 2020, 3.0, 2.0, _ts(2020, 5, 20)),            # re-sent 80 days late
        ("b", _ts(2020, 3, 1), 2020, 3.0, None, _ts(2020, 3, 1, 13)),        # null hours
        ("b", _ts(2020, 3, 1), 2020, 3.0, 4.0, _ts(2020, 4, 2)),             # late non-null
        (None, _ts(2020, 3, 1), 2020, 3.0, 0.5, _ts(2020, 3, 2)),            # null key
        (None, _ts(2020, 3, 1), 2020, 3.0, 0.25, _ts(2020, 3, 3)),
        ("c", _ts(2020, 3, 1), 2020, 0.0, 9.0, _ts(2020, 3, 1, 13)),         # idle
        ("c", _ts(2020, 3, 1), 2020, None, 9.0, _ts(2020, 3, 1, 13)),        # null speed
        ("c", _ts(2023, 1, 1, 2), 2022, 5.0, 1.5, _ts(2023, 1, 1, 3)),       # stored year decides
        ("d", _ts(2020, 6, 1), 2020, 5.0, None, _ts(2020, 6, 1, 13)),        # all-null group
    ]
    cols = [(v, t, y, 1.0, 2.0, s, 0.0, h, r) for v, t, y, s, h, r in rows]
    return spark.createDataFrame(cols, PINGS_SCHEMA)


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_merge_in_steps_equals_batch(spark):
    pings = _pings(spark)
    table = f"{_folder()}/vessel_days"
    for until in (dt.date(2020, 1, 1), dt.date(2020, 3, 1), dt.date(2020, 4, 30), None):
        merge_arrivals(spark, pings, table, until=until)
    assert_same_rows(read_vessel_days(spark, table).collect(), daily_activity(pings).collect())
    assert done_batches(spark, table).agg(F.sum("n_reports")).first()[0] == 10


def test_replaying_merges_counts_nothing_twice(spark):
    pings = _pings(spark)
    table = f"{_folder()}/vessel_days"
    merge_arrivals(spark, pings, table, until=dt.date(2020, 3, 2))
    merge_arrivals(spark, pings, table, until=dt.date(2020, 3, 2))
    merge_arrivals(spark, pings, table)
    merge_arrivals(spark, pings, table)
    assert_same_rows(read_vessel_days(spark, table).collect(), daily_activity(pings).collect())


def test_resume_after_partial_commit(spark):
    """A stop after some months were brought up to date, and before the batches were recorded."""
    pings = _pings(spark)
    table = f"{_folder()}/vessel_days"
    merge_arrivals(spark, pings, table, until=dt.date(2020, 1, 1))
    batch = F.to_date("received_at").cast("string")
    fold(spark, table, moving_pings(pings.where("vessel_rnpa = 'c'")).withColumn("batch", batch))
    merge_arrivals(spark, pings, table)
    assert_same_rows(read_vessel_days(spark, table).collect(), daily_activity(pings).collect())


def test_merge_takes_reports_of_a_day_it_has_merged_before(spark):
    pings = _pings(spark)
    table = f"{_folder()}/vessel_days"
    early = pings.where((F.col("received_at") < F.lit(_ts(2020, 3, 1, 13))) | (F.col("vessel_rnpa") == "b"))
    merge_arrivals(spark, early, table, until=dt.date(2020, 3, 1))
    merge_arrivals(spark, pings, table)
    assert_same_rows(read_vessel_days(spark, table).collect(), daily_activity(pings).collect())
    assert done_batches(spark, table).where("batch = '2020-03-01'").first().n_reports == 2


def test_merge_takes_reports_without_an_arrival_time(spark):
    pings = _pings(spark)
    lost = pings.withColumn("received_at", F.when(F.col("vessel_rnpa") != "a", F.col("received_at")))
    table = f"{_folder()}/vessel_days"
    for until in (dt.date(2020, 3, 1), None, None):
        merge_arrivals(spark, lost, table, until=until)
    assert_same_rows(read_vessel_days(spark, table).collect(), daily_activity(pings).collect())


def test_files_and_recent_batches_stay_few(spark):
    start = dt.datetime(2020, 3, 1, tzinfo=UTC)
    rows = [("a", start + dt.timedelta(hours=i % 3), 2020, 1.0, 2.0, 3.0, 0.0, 1.0, start + dt.timedelta(days=i)) for i in range(40)]
    pings, folder = spark.createDataFrame(rows, PINGS_SCHEMA), _folder()
    assert merge_backlog(spark, pings, f"{folder}/days", days=2) == 20
    stored = spark.read.parquet(f"{folder}/days/days")
    assert len(stored.inputFiles()) == 2 and {len(r.recent) for r in stored.collect()} <= {2, 3, 4}
    assert_same_rows(read_vessel_days(spark, f"{folder}/days").collect(), daily_activity(pings).collect())
    assert merge_backlog(spark, pings, f"{folder}/days") == 1  # only the last day again
    assert read_vessel_days(spark, f"{folder}/days").first().hours == 40


def test_a_cut_off_state_is_passed_over(spark):
    pings, table = _pings(spark), f"{_folder()}/vessel_days"
    merge_arrivals(spark, pings, table)
    before = read_vessel_days(spark, table).collect()
    newest = max((json.loads(read_text(spark, f"{table}/state-{i}"))["version"], i) for i in (0, 1))[1]
    write_text(spark, f"{table}/state-{1 - newest}", '{"version": 99, "slo', overwrite=True)
    assert_same_rows(read_vessel_days(spark, table).collect(), before)


def test_fleet_effort_keeps_its_vessel_counts(spark):
    pings, base = _pings(spark), _folder()
    vessels = spark.createDataFrame([("a", "tuna", "X", 10.0), ("c", "tuna", "X", 20.0), ("b", "shark", "Y", 5.0), ("b", "shark", "Y", 5.0)], "vessel_rnpa string, species_group string, state string, engine_power_kw double")
    arrival = F.to_date("received_at")
    for part in (arrival < "2020-03-02", arrival >= "2020-03-02"):
        pings.where(part).coalesce(1).write.parquet(f"{base}/feed", mode="append")
        run_fleet_effort_stream(spark, f"{base}/feed", vessels, f"{base}/days", f"{base}/effort", f"{base}/checkpoint")
    wanted = daily_effort(vessel_day_effort(daily_activity(pings), vessels), ("species_group",))
    assert_same_rows(read_effort(spark, f"{base}/effort").collect(), wanted.collect())


def test_merge_of_nothing_gives_an_empty_table(spark):
    idle = _pings(spark).where("speed = 0")
    table = f"{_folder()}/vessel_days"
    assert read_vessel_days(spark, table).count() == 0
    merge_arrivals(spark, idle, table)
    stored = read_vessel_days(spark, table)
    assert stored.count() == 0 and stored.schema == daily_activity(idle).schema


def test_merge_reads_only_files_from_the_last_day_on(spark):
    folder = _folder()
    _pings(spark).write.parquet(f"{folder}/pings")
    pings, table = spark.read.parquet(f"{folder}/pings"), f"{folder}/vessel_days"
    merge_arrivals(spark, pings, table, until=dt.date(2020, 4, 30))
    plan = pending_reports(spark, pings, table)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(received_at,2020-04-02" in plan


def test_stream_restart_from_checkpoint(spark):
    pings = _pings(spark)
    base = _folder()
    feed, table, checkpoint = f"{base}/feed", f"{base}/table", f"{base}/checkpoint"
    arrival = F.to_date("received_at")
    pings.where(arrival < "2020-03-02").coalesce(1).write.parquet(feed, mode="append")
    run_vessel_day_stream(spark, feed, table, checkpoint)
    first = read_vessel_days(spark, table).collect()
    assert_same_rows(first, daily_activity(pings.where(arrival < "2020-03-02")).collect())
    # New reports land; the restarted job continues from its checkpoint.
    pings.where(arrival >= "2020-03-02").coalesce(1).write.parquet(feed, mode="append")
    run_vessel_day_stream(spark, feed, table, checkpoint)
    run_vessel_day_stream(spark, feed, table, checkpoint)
    assert_same_rows(read_vessel_days(spark, table).collect(), daily_activity(pings).collect())


def test_replayed_micro_batches_count_nothing_twice(spark):
    pings = _pings(spark)
    moving = moving_pings(pings)
    arrival = F.to_date("received_at")
    first, second = moving.where(arrival < "2020-03-02"), moving.where(arrival >= "2020-03-02")
    table = f"{_folder()}/vessel_days"
    assert sorted(store_report_batch(spark, table, first, 0)) == [2019, 2020]
    store_report_batch(spark, table, first, 0)  # replay after a restart
    # A half-finished commit of batch 1: only its 2023 partition landed before the stop.
    landed = second.where(F.col("year") == 2022)
    store_report_batch(spark, table, landed, 1)
    assert sorted(store_report_batch(spark, table, second, 1)) == [2020, 2023]
    store_report_batch(spark, table, second, 1)
    assert_same_rows(read_vessel_days(spark, table).collect(), daily_activity(pings).collect())
