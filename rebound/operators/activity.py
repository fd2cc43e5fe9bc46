"""From position reports to vessel-day activity, and reports over it.

The heavy input is ``pings``. Everything here is a filter that reaches the Parquet scan
followed by one hash aggregation with map-side partial sums, so a vessel that sends a large
share of all reports is already reduced to one row per day and task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL
from rebound.functions.columns import MICROS_PER_DAY, calendar_parts, hours_between, seven_day_week, utc_date
from rebound.session import cut_lineage

ACTIVITY_COLUMNS = ("date", "vessel_rnpa", "hours", "yday", "month", "year", "week")


def moving_pings(pings: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Reports of moving vessels (speed above 0) whose stored year is a study year.

    The stored ``year`` decides, not the timestamp. Each kept report gets its UTC date.
    """
    lo, hi = config.years
    return pings.where((F.col("speed") > 0) & F.col("year").between(lo, hi)).select(
        "vessel_rnpa",
        "datetime",
        utc_date("datetime").alias("date"),
        "year",
        "speed",
        "hours",
        "received_at",
    )


def vessel_day_hours(moving: DataFrame) -> DataFrame:
    """Hours per UTC date and vessel; an all-null group stays null, a null key is one group."""
    return moving.groupBy("date", "vessel_rnpa").agg(F.sum("hours").alias("hours"))


def daily_activity(pings: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Vessel-day table: hours of moving activity per vessel and UTC day, with calendar parts."""
    daily = vessel_day_hours(moving_pings(pings, config))
    return calendar_parts(daily).select(*ACTIVITY_COLUMNS)


def tracked_vessels(activity: DataFrame) -> DataFrame:
    """Distinct non-null vessel keys with their 1-based rank in ascending key order.

    The keys are range-partitioned and sorted, then numbered within each partition and
    offset by the sizes of the partitions before it, so no single task sees every key.
    """
    keys = activity.where(F.col("vessel_rnpa").isNotNull()).select("vessel_rnpa").distinct()
    return consecutive_positions(keys, "vessel_rnpa").select("position", "vessel_rnpa")


def consecutive_positions(df: DataFrame, key: str, name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ascending ``key`` order (keys distinct).

    The id of row i of partition p is (p << 33) + i. It is taken while the rows are in order and
    written with them, as files come back in another order. Only one count per partition is
    broadcast back.
    """
    ordered = df.repartitionByRange(key).sortWithinPartitions(key)
    ordered = cut_lineage(ordered.withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    numbered = ordered.withColumns({"_part": part, "_offset": F.col("_id") - F.shiftleft(part, 33) + 1}).drop("_id")
    sizes = numbered.groupBy("_part").agg(F.max("_offset").alias("_n"))
    # One row per partition: the running total over it is tiny and bounded.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (
        numbered.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_start") + F.col("_offset")).cast("int"))
        .drop("_part", "_offset", "_start")
    )


def weekly_vessel_hours(activity: DataFrame) -> DataFrame:
    """Hours and active days per vessel and seven-day block of each year."""
    return activity.groupBy("year", "week", "vessel_rnpa").agg(
        F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("active_days")
    )


def vessel_year_activity(activity: DataFrame) -> DataFrame:
    """Active days, hours and first and last active date per vessel and year."""
    return (
        activity.where(F.col("vessel_rnpa").isNotNull())
        .groupBy("vessel_rnpa", "year")
        .agg(
            F.count(F.lit(1)).alias("active_days"),
            F.sum("hours").alias("hours"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def late_ping_report(moving: DataFrame) -> DataFrame:
    """Per activity date: reports, reports that arrived only after the next UTC day had
    ended, and the largest arrival delay in fractional hours."""
    two_days_later = (F.unix_date(F.col("date")).cast("long") + 2) * F.lit(MICROS_PER_DAY)
    late = F.unix_micros(F.col("received_at")) >= two_days_later
    return moving.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(hours_between("datetime", "received_at")).alias("max_delay_hours"),
    )


def daily_active_vessels_approx(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vessels active per UTC day (1% target error)."""
    return activity.groupBy("date").agg(
        F.approx_count_distinct("vessel_rnpa", rsd).cast("double").alias("n_vessels_approx")
    )


def vessel_day_hours_quantiles_approx(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of vessel-day hours per year.

    ``percentile_approx`` keeps a bounded sketch per group and returns observed values
    with rank error at most 1/accuracy of the count.
    """
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return (
        activity.where(F.col("hours").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("year", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"))
    )


__all__ = [
    "ACTIVITY_COLUMNS",
    "consecutive_positions",
    "daily_activity",
    "daily_active_vessels_approx",
    "late_ping_report",
    "moving_pings",
    "seven_day_week",
    "tracked_vessels",
    "vessel_day_hours",
    "vessel_day_hours_quantiles_approx",
    "vessel_year_activity",
    "weekly_vessel_hours",
]
