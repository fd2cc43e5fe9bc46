"""Data-quality and summary reports over the raw inputs and the vessel-day table."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL
from rebound.functions.columns import MICROS_PER_HOUR, utc_date, utc_year
from rebound.operators.activity import vessel_year_activity


def ping_quality_report(pings: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Defect counts per stored year: missing values, idle or invalid speed, exact repeats,
    re-sends (copies that differ only in arrival time), late arrivals, year mismatches.

    One shuffle brings the reports of a vessel and time together. All later grouping is by more
    columns than these, so it needs no other; within a group the row count and the number of
    distinct arrival times give repeats and re-sends.
    """
    identity = [c for c in pings.columns if c != "received_at"]
    late = (F.unix_micros("received_at") - F.unix_micros("datetime")) > F.lit(int(late_hours * MICROS_PER_HOUR))
    copies = pings.repartition("vessel_rnpa", "datetime").groupBy(*identity).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("received_at").alias("_arrivals"),
        F.count(F.when(late, 1)).alias("_late"),
    )

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("_rows")).otherwise(0)).cast("long")

    return copies.groupBy("year").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        rows_where(F.col("speed") > 0).alias("n_moving"),
        rows_where(F.col("vessel_rnpa").isNull()).alias("n_null_key"),
        rows_where(F.col("speed").isNull()).alias("n_null_speed"),
        rows_where(F.col("hours").isNull()).alias("n_null_hours"),
        rows_where(F.col("speed") < 0).alias("n_negative_speed"),
        (F.sum("_rows") - F.sum("_arrivals")).cast("long").alias("n_repeat"),
        (F.sum("_arrivals") - F.count(F.lit(1))).cast("long").alias("n_resent"),
        F.sum("_late").cast("long").alias("n_late"),
        rows_where(F.col("year") != utc_year("datetime")).alias("n_year_mismatch"),
    )


def vessel_year_summary(activity: DataFrame, landings: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Activity and landings of each vessel and study year side by side (full outer join)."""
    lo, hi = config.years
    active = vessel_year_activity(activity.where(F.col("year").between(lo, hi))).select(
        "vessel_rnpa", "year", "active_days", "hours"
    )
    landed = landings.groupBy("vessel_rnpa", "year").agg(
        F.sum("landed_weight").alias("landed_weight"), F.sum("value").alias("value")
    )
    return active.join(landed, ["vessel_rnpa", "year"], "full").select(
        "vessel_rnpa", "year", "active_days", "hours", "landed_weight", "value"
    )


def study_coverage(
    pings: DataFrame, registry: DataFrame, eligible: DataFrame, landings: DataFrame, vessels: DataFrame, config: StudyConfig = TOTAL
) -> DataFrame:
    """Reports, vessels and hours per stored year and outcome: used by the study, or the first step that leaves them out.

    Reports are added up per vessel before they meet what is known about it.
    """
    lo, hi = config.years
    first = (
        F.when(F.col("year").between(lo, hi), None).otherwise("other year"),
        F.when(F.col("speed") > 0, None).otherwise("not moving"),
        F.when(F.col("vessel_rnpa").isNull(), "no key"),
    )
    late = F.dayofyear(utc_date("datetime")) > config.season[1]
    sums = pings.groupBy("year", "vessel_rnpa", F.coalesce(*first).alias("dropped"), late.alias("late"))
    sums = sums.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"))
    steps = [t.select("vessel_rnpa", F.lit(i).alias("step"), F.lit(0).alias("rows")).distinct() for i, t in enumerate((registry, eligible, landings), 1)]
    steps.append(vessels.groupBy("vessel_rnpa").agg(F.lit(4).alias("step"), F.count(F.lit(1)).cast("int").alias("rows")))
    # A vessel passes the steps in their order; the first missing one decides.
    known = functools.reduce(DataFrame.unionByName, steps).groupBy("vessel_rnpa").agg(F.collect_set("step").alias("steps"), F.max("rows").alias("rows"))
    has = lambda step: F.coalesce(F.array_contains("steps", step), F.lit(False))
    missing = [F.when(~has(i), name) for i, name in enumerate(("not registered", "not eligible", "no landings", "no group"), 1)]
    outcome = F.coalesce("dropped", *missing, F.when(F.col("late"), "out of season"), F.lit("used"))
    rows = sums.join(known, "vessel_rnpa", "left").withColumn("outcome", outcome)
    counted = F.when(F.col("outcome") == "used", F.col("hours") * F.col("rows")).otherwise(0.0)
    return rows.groupBy("year", "outcome").agg(
        F.sum("n").alias("n_reports"), F.count_distinct("vessel_rnpa").alias("n_vessels"), F.sum("hours").alias("hours"), F.sum(counted).alias("counted_hours")
    )
