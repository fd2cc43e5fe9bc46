"""Treated / control / difference panels around the shock.

Daily effort rows are aligned by day number: ``event = yday - yday(shock)``. The treated
arm is the shock year, every other year is a control. One aggregation keyed by
``(*by, event)`` computes both arms' means and sample standard deviations with conditional
aggregates, and the three arm rows are then produced from that one row, so the panel costs a
single shuffle of a table that is already only days x groups in size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL

PANEL_COLUMNS = ("event", "yday", "lockdown", "prepost", "grp", "hours", "hours_sd", "kwh", "kwh_sd")
MEASURES = ("hours", "kwh")


def label_event_time(daily: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Keep the season and add ``event``, ``lockdown`` (whole shock year), ``prepost`` and ``grp``."""
    lo, hi = config.season
    return daily.where(F.col("yday").between(lo, hi)).withColumns(
        {
            "event": (F.col("yday") - F.lit(config.shock_yday)).cast("int"),
            "lockdown": F.when(F.col("year") == config.treated_year, "Yes").otherwise("No"),
        }
    ).withColumns(
        {"prepost": F.when(F.col("event") < 0, "pre").otherwise("post"), "grp": F.lit("TC")}
    )


def panel(daily: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    """Three-arm panel per ``(*by, event)`` from daily effort rows.

    ``No`` and ``Yes`` rows hold the mean of each measure over the years present and its
    sample standard deviation (null for a single year); absent days are not zeros. The
    ``Difference`` row is ``Yes - No``: null when an arm is absent, or with the absent arm
    counted as ``config.absent_arm_fill`` when that is set.
    """
    labelled = label_event_time(daily, config)
    treated = F.col("lockdown") == "Yes"
    aggs = [
        F.count(F.when(~treated, 1)).alias("n_No"),
        F.count(F.when(treated, 1)).alias("n_Yes"),
    ]
    for arm, cond in (("No", ~treated), ("Yes", treated)):
        for m in MEASURES:
            aggs.append(F.avg(F.when(cond, F.col(m))).alias(f"{m}_{arm}"))
            aggs.append(F.stddev_samp(F.when(cond, F.col(m))).alias(f"{m}_sd_{arm}"))
    stats = labelled.groupBy(*by, "event").agg(*aggs)

    fill = config.absent_arm_fill
    null = F.lit(None).cast("double")

    def arm_value(m: str, arm: str):
        v = F.col(f"{m}_{arm}")
        return v if fill is None else F.coalesce(v, F.lit(float(fill)))

    def arm_row(arm: str):
        return F.struct(
            (F.col(f"n_{arm}") > 0).alias("_present"),
            F.lit(arm).alias("lockdown"),
            F.lit("TC").alias("grp"),
            F.col(f"hours_{arm}").alias("hours"),
            F.col(f"hours_sd_{arm}").alias("hours_sd"),
            F.col(f"kwh_{arm}").alias("kwh"),
            F.col(f"kwh_sd_{arm}").alias("kwh_sd"),
        )

    diff_row = F.struct(
        F.lit(True).alias("_present"),
        F.lit("Difference").alias("lockdown"),
        F.lit("Diff").alias("grp"),
        (arm_value("hours", "Yes") - arm_value("hours", "No")).alias("hours"),
        null.alias("hours_sd"),
        (arm_value("kwh", "Yes") - arm_value("kwh", "No")).alias("kwh"),
        null.alias("kwh_sd"),
    )
    rows = stats.select(*by, "event", F.inline(F.array(arm_row("No"), arm_row("Yes"), diff_row)))
    return rows.where("_present").select(
        *by,
        "event",
        (F.col("event") + F.lit(config.shock_yday)).cast("int").alias("yday"),
        "lockdown",
        F.when(F.col("event") < 0, "pre").otherwise("post").alias("prepost"),
        "grp",
        "hours",
        "hours_sd",
        "kwh",
        "kwh_sd",
    )


def panel_wide(panel_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Control and treated means side by side per ``(*by, event)``; an absent arm is null."""
    tc = panel_df.where(F.col("grp") == "TC")
    aggs = []
    for m in MEASURES:
        for arm in ("No", "Yes"):
            aggs.append(F.max(F.when(F.col("lockdown") == arm, F.col(m))).alias(f"{m}_{arm}"))
    return tc.groupBy(*by, "event", "yday", "prepost").agg(*aggs)
