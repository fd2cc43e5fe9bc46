"""Vessel-day hours and fleet effort maintained continuously from the position feed.

The feed is a folder that receives Parquet files of reports in arrival order. The stream itself keeps no
state: reports may arrive months late and none may be dropped, so a streaming aggregation would
have to hold every vessel-day ever seen. Instead, a ``foreachBatch`` sink folds each micro-batch into
the vessel-day table (see ``plans.merge``), which rewrites only the months that the batch touches.
A micro-batch that is replayed after a restart replaces what it added before, so nothing counts
twice. A table belongs to the checkpoint that fills it.

The fleet job then adds up the days of the touched months anew. Every day of a year is also divided by that
year's vessel count. So that a new vessel doesn't change all of these days, the job keeps, beside them, which vessels were
seen in each year, and readers divide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL
from rebound.functions.columns import calendar_parts
from rebound.operators.activity import moving_pings
from rebound.operators.effort import EFFORT_COLUMNS, daily_sums, per_vessel_effort, vessel_day_effort
from rebound.plans.merge import fold, month_of, read_vessel_days
from rebound.session import cut_lineage
from rebound.sources.stages import path_exists
from rebound.sources.tables import PINGS_SCHEMA, conform


def report_stream(
    spark: SparkSession, feed: str, config: StudyConfig = TOTAL, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Moving reports of the study years from the report files arriving in ``feed``."""
    reader = spark.readStream.schema(PINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return moving_pings(conform(reader.parquet(feed), "pings"), config)


def store_report_batch(spark: SparkSession, table: str, reports: DataFrame, batch_id: int) -> list[int]:
    """Fold one micro-batch of moving reports into the table at ``table``; return the years it touches."""
    reports = reports.withColumn("batch", F.lit(str(batch_id)))
    # One value per calendar year.
    years = [r[0] for r in reports.select(F.year("date")).distinct().collect()]
    fold(spark, table, reports, finished=F.col("batch").cast("long") < batch_id)  # only the last one can be replayed
    return years


def store_seen_vessels(spark: SparkSession, seen: str, joined: DataFrame, batch_id: int) -> None:
    """Add the vessels that this micro-batch shows for the first time in a year."""
    new = joined.select("year", "vessel_rnpa").distinct()
    if path_exists(spark, seen):
        before = spark.read.schema("vessel_rnpa string, batch long, year int").parquet(seen).where(F.col("batch") != batch_id)
        new = new.join(before, ["year", "vessel_rnpa"], "left_anti")
    new = new.withColumn("batch", F.lit(batch_id).cast("long")).coalesce(1)  # new vessels are few
    writer = new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch", "year").parquet(seen)


def run_vessel_day_stream(
    spark: SparkSession,
    feed: str,
    table: str,
    checkpoint: str,
    config: StudyConfig = TOTAL,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the vessel-day job; with ``available_now`` it processes what has arrived and stops."""
    reports = report_stream(spark, feed, config, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        store_report_batch(spark, table, batch, batch_id)

    writer = reports.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_fleet_effort_stream(
    spark: SparkSession,
    feed: str,
    vessels: DataFrame,
    vessel_day_table: str,
    effort_table: str,
    checkpoint: str,
    by: Sequence[str] = ("species_group",),
    config: StudyConfig = TOTAL,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the per-group daily effort job over the feed, with ``vessels`` (the classified
    vessels) as a fixed table."""
    reports = report_stream(spark, feed, config, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)
        if not store_report_batch(spark, vessel_day_table, batch, batch_id):
            return
        months = [r[0] for r in batch.select(month_of("date")).distinct().collect()]  # one row per calendar month
        days = calendar_parts(batch.select("date", "vessel_rnpa", "hours"))
        store_seen_vessels(spark, f"{effort_table}/seen", vessel_day_effort(days, vessels), batch_id)
        sums = daily_sums(vessel_day_effort(read_vessel_days(spark, vessel_day_table, months), vessels), by, config)
        writer = sums.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")  # days times groups
        writer.partitionBy("year", "month").parquet(f"{effort_table}/days")

    writer = reports.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_effort(spark: SparkSession, effort_table: str, by: Sequence[str] = ("species_group",)) -> DataFrame:
    """The stored daily effort in its published column order, by the vessels seen so far in each year; no rows before
    the first report."""
    if not path_exists(spark, f"{effort_table}/days"):
        kinds = {"date": "date", "yday": "int", "year": "int", "month": "int", "n_vessels": "long"}
        return spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'string' if c in by else 'double')}" for c in (*by, *EFFORT_COLUMNS)))
    counts = spark.read.parquet(f"{effort_table}/seen").groupBy("year").agg(F.count(F.lit(1)).alias("n_vessels"))
    return per_vessel_effort(spark.read.parquet(f"{effort_table}/days"), counts, by)
