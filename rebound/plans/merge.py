"""Keep the vessel-day table current as reports keep arriving.

Reports are folded in by batch: one UTC day of ``received_at``, or one micro-batch of a stream. Each
vessel-day has its total hours, the part that is *settled*, and what each *recent* batch added. A recent
batch may come again, after a stop or because it has grown, and then replaces what it added. Once
later batches are done it is settled and can't come again. So no report counts twice, and neither the
files of a month nor the cost of a merge grow with the number of batches.

Each month lies in one of two places. A fold writes the months that it touches to their other place, and a
small state file then makes these the current ones. A fold that stops half way changes nothing, and
readers keep what they have until the next fold but one. A table has one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL
from rebound.functions.columns import calendar_parts, utc_date
from rebound.operators.activity import ACTIVITY_COLUMNS, moving_pings
from rebound.session import cut_lineage
from rebound.sources import stages

#: The batch of reports that have no arrival time. It is never settled.
NO_ARRIVAL = "unknown"
#: Arrival days that one step of a long backlog takes.
STEP_DAYS = 366

TABLE_COLUMNS = {
    "date": "date", "vessel_rnpa": "string", "hours": "double", "settled": "double",
    "recent": "array<struct<batch:string,hours:double>>", "slot": "int", "year": "int", "month": "int",
}
TABLE_SCHEMA = ", ".join(" ".join(column) for column in TABLE_COLUMNS.items())


def _state(spark: SparkSession, table: str) -> dict:
    """The newest whole state: the current place of each month, and the reports of each arrival day done."""
    newest = {"version": 0, "slots": {}, "done": {}}
    for path in (f"{table}/state-0", f"{table}/state-1"):
        if stages.path_exists(spark, path):
            try:
                found = json.loads(stages.read_text(spark, path))
            except ValueError:  # writing it was cut off, so the other one holds
                continue
            newest = max(newest, found, key=lambda s: s["version"])
    return newest


def _commit(spark: SparkSession, table: str, state: dict) -> None:
    """Write the next state over the one before the current."""
    version = state["version"] + 1
    stages.write_text(spark, f"{table}/state-{version % 2}", json.dumps({**state, "version": version}), overwrite=True)


def _stored(spark: SparkSession, table: str, state: dict, months: list[str] | None = None) -> DataFrame:
    wanted = [m for m in state["slots"] if months is None or m in months]
    if not wanted:
        return spark.createDataFrame([], TABLE_SCHEMA)
    base = f"{table}/days"
    paths = ["{}/slot={}/year={}/month={}".format(base, state["slots"][m], *m.split("-")) for m in wanted]
    return spark.read.schema(TABLE_SCHEMA).option("basePath", base).parquet(*paths)


def read_vessel_days(spark: SparkSession, table: str, months: list[str] | None = None) -> DataFrame:
    """The stored vessel-day table with its calendar columns, as ``daily_activity`` returns it.

    ``months`` (like ``2020-3``) reads only these.
    """
    stored = _stored(spark, table, _state(spark, table), months).select("date", "vessel_rnpa", "hours")
    return calendar_parts(stored).select(*ACTIVITY_COLUMNS)


def month_of(date: str) -> Column:
    return F.concat_ws("-", F.year(date), F.month(date))


def fold(spark: SparkSession, table: str, moving: DataFrame, finished: Column | None = None) -> DataFrame:
    """Fold moving reports, each with its ``batch``, into the table; return batches and their reports.

    All reports of these batches must be there, as what a batch added before is replaced. ``finished`` is a
    condition on ``batch`` that holds for batches which won't come again.
    """
    finished = F.lit(False) if finished is None else finished
    sums = cut_lineage(
        moving.groupBy("batch", "date", "vessel_rnpa").agg(F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("n"))
    )
    months = [r[0] for r in sums.select(month_of("date")).distinct().collect()]  # at most one row per calendar month
    if months:
        state = _state(spark, table)
        stored = _stored(spark, table, state, months)
        before = stored.select("date", "vessel_rnpa", F.lit(None).cast("string").alias("batch"), F.col("settled").alias("hours"))
        recent = stored.select("date", "vessel_rnpa", F.inline("recent"))
        again = F.broadcast(sums.select("batch").distinct())  # at most one row per arrival day
        parts = before.unionByName(recent.join(again, "batch", "left_anti")).unionByName(sums.drop("n"))
        is_settled = F.col("batch").isNull() | finished
        rows = parts.groupBy("date", "vessel_rnpa").agg(
            F.sum("hours").alias("hours"),
            F.sum(F.when(is_settled, F.col("hours"))).alias("settled"),
            F.collect_list(F.when(~is_settled, F.struct("batch", "hours"))).alias("recent"),
        )
        slots = {m: 1 - state["slots"].get(m, 1) for m in months}
        in_slot_1 = month_of("date").isin([m for m, slot in slots.items() if slot])
        rows = rows.withColumns({"slot": in_slot_1.cast("int"), "year": F.year("date"), "month": F.month("date")})
        # Files of an even size, whatever a month holds.
        rows = rows.select(*TABLE_COLUMNS).hint("rebalance", "slot", "year", "month")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("slot", "year", "month").parquet(f"{table}/days")
        _commit(spark, table, {**state, "slots": {**state["slots"], **slots}})
    return sums.groupBy("batch").agg(F.sum("n").alias("n_reports"))


def done_batches(spark: SparkSession, table: str) -> DataFrame:
    """Arrival days merged so far, with the reports each of them had when it was last merged."""
    return spark.createDataFrame(list(_state(spark, table)["done"].items()), "batch string, n_reports long")


def last_merged_day(spark: SparkSession, table: str) -> dt.date | None:
    days = [batch for batch in _state(spark, table)["done"] if batch != NO_ARRIVAL]
    return dt.date.fromisoformat(max(days)) if days else None


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def pending_reports(spark: SparkSession, pings: DataFrame, table: str, until: dt.date | None = None) -> DataFrame:
    """Reports that arrived from the last merged day on, which may have gone on since.

    Both bounds are literals, so they reach the Parquet scan and older files are skipped.
    """
    arrived, since = F.col("received_at"), last_merged_day(spark, table)
    if since is not None:
        pings = pings.where(arrived.isNull() | (arrived >= F.lit(_midnight(since))))
    if until is not None:
        pings = pings.where(arrived.isNull() | (arrived < F.lit(_midnight(until + dt.timedelta(days=1)))))
    return pings


def merge_arrivals(
    spark: SparkSession, pings: DataFrame, table: str, until: dt.date | None = None, config: StudyConfig = TOTAL
) -> DataFrame:
    """Merge the last merged arrival day and all later ones, up to ``until``, into the table; return these batches.

    Days before that are settled: reports that turn up later with such a ``received_at`` are not taken. Reports
    without an arrival time are a batch of their own, which every call takes anew.
    """
    last = last_merged_day(spark, table)
    moving = moving_pings(pending_reports(spark, pings, table, until), config)
    batch = F.coalesce(utc_date("received_at").cast("string"), F.lit(NO_ARRIVAL))
    finished = F.lit(False) if last is None else (F.col("batch") != NO_ARRIVAL) & (F.col("batch") < last.isoformat())
    found = fold(spark, table, moving.withColumn("batch", batch), finished)
    # Recorded last: after a stop, the next call starts with the same day again.
    counts = {r.batch: r.n_reports for r in found.collect()}  # one row per arrival day
    if counts:
        state = _state(spark, table)
        _commit(spark, table, {**state, "done": {**state["done"], **counts}})
    return found


def merge_backlog(
    spark: SparkSession, pings: DataFrame, table: str, days: int = STEP_DAYS, config: StudyConfig = TOTAL
) -> int:
    """Merge all that has arrived, oldest first, in steps of at most ``days`` arrival days; return the steps taken.

    After a stop, the next call goes on behind the last whole step.
    """
    pending = pending_reports(spark, pings, table).agg(F.min(utc_date("received_at")), F.max(utc_date("received_at")))
    start, end = pending.first()
    if start is None:
        merge_arrivals(spark, pings, table, config=config)
        return 1
    steps = 0
    while start <= end:
        merge_arrivals(spark, pings, table, start + dt.timedelta(days=days - 1), config)
        start, steps = start + dt.timedelta(days=days), steps + 1
    return steps
