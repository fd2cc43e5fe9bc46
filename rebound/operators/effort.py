"""Daily fishing effort of classified vessels.

The vessel-day table (already one row per vessel and day, so free of per-report skew) is
joined to the classified vessels, a table that grows with the registry rather than with the
reports. Spark's adaptive execution turns the join into a broadcast join at run time when the
vessel side is measured to be small, and keeps the sort-merge join otherwise. The yearly vessel
count has one row per calendar year, a size bounded by design, so it is always broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL

EFFORT_COLUMNS = ("date", "yday", "year", "month", "n_vessels", "hours", "kwh", "norm_hours", "norm_kwh")


def vessel_day_effort(activity: DataFrame, vessels: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Vessel-days joined to every classified row of their vessel (fan-out kept).

    ``kwh_vessel`` is the vessel-day's energy, hours times engine power in kW. ``extra``
    names further classified-vessel columns to carry (such as ``vessel_home_port``), appended
    after the standard ones.
    """
    extra = [c for c in extra if c not in ("species_group", "state", "engine_power_kw")]
    return activity.join(
        vessels.select("vessel_rnpa", "species_group", "state", "engine_power_kw", *extra), "vessel_rnpa", "inner"
    ).select(
        "date",
        "vessel_rnpa",
        "year",
        "yday",
        "hours",
        "species_group",
        "state",
        "engine_power_kw",
        (F.col("hours") * F.col("engine_power_kw")).alias("kwh_vessel"),
        *extra,
    )


def yearly_vessel_counts(joined: DataFrame) -> DataFrame:
    """Exact distinct vessels per activity year, over all groups and days."""
    return joined.groupBy("year").agg(F.count_distinct("vessel_rnpa").alias("n_vessels"))


def yearly_vessel_count_approx(joined: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vessels per activity year (1% target error)."""
    return joined.groupBy("year").agg(
        F.approx_count_distinct("vessel_rnpa", rsd).cast("double").alias("n_vessels_approx")
    )


def joined_vessel_count(joined: DataFrame) -> DataFrame:
    return joined.agg(F.count_distinct("vessel_rnpa").alias("n_vessels"))


def daily_sums(joined: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    """Hours and effort per ``(*by, date)`` of the joined vessel-days.

    ``kwh_mode="reference"``: kwh = (sum of hours) x (sum of kW) over the day's rows, the
    published definition; ``"weighted"``: kwh = sum of hours x kW per row. Empty sums are 0.
    """
    hours = F.coalesce(F.sum("hours"), F.lit(0.0))
    if config.kwh_mode == "reference":
        kwh = hours * F.coalesce(F.sum("engine_power_kw"), F.lit(0.0))
    elif config.kwh_mode == "weighted":
        kwh = F.coalesce(F.sum(F.col("hours") * F.col("engine_power_kw")), F.lit(0.0))
    else:
        raise ValueError(f"unknown kwh_mode {config.kwh_mode!r}")
    return (
        joined.groupBy(*by, "date")
        .agg(hours.alias("hours"), kwh.alias("kwh"))
        .withColumns(
            {
                "yday": F.dayofyear("date").cast("int"),
                "year": F.year("date").cast("int"),
                "month": F.month("date").cast("int"),
            }
        )
    )


def daily_effort(joined: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    """Daily effort per ``(*by, date)`` with the year's vessel count and per-vessel effort.

    ``n_vessels`` counts distinct vessels of the whole join in the date's year (all groups,
    all days, before any season filter), so the per-vessel columns divide by that count.
    """
    return per_vessel_effort(daily_sums(joined, by, config), yearly_vessel_counts(joined), by)


def per_vessel_effort(sums: DataFrame, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily sums with their year's ``n_vessels`` from ``counts`` (one row per year), also divided by it."""
    return sums.join(F.broadcast(counts), "year", "left").select(
        *by,
        *EFFORT_COLUMNS[:5],
        "hours",
        "kwh",
        F.try_divide(F.col("hours"), F.col("n_vessels")).alias("norm_hours"),
        F.try_divide(F.col("kwh"), F.col("n_vessels")).alias("norm_kwh"),
    )


def monthly_effort(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monthly sums of daily hours and effort, and active days, per ``(*by, year, month)``."""
    return daily.groupBy(*by, "year", "month").agg(
        F.sum("hours").alias("hours"), F.sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("active_days")
    )


def vessel_year_effort_change(activity: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Per vessel, season hours in the shock year against the mean of its control years.

    Both sides count only days inside the season window. A control year counts for a vessel
    when the vessel has any activity in that year (inside or outside the season), so vessels
    that joined the fleet late are compared with the years they fished, and a year fished
    only outside the season counts as zero season hours. ``ratio`` is null when the control
    mean is zero or there is no control year. Vessels without a key are left out.

    One shuffle keyed by vessel: the year sets are bounded by the study years, and the sums
    are combined map-side, so a vessel with many days costs no more than one with few.
    """
    lo, hi = config.years
    treated = config.treated_year
    in_season = F.col("yday").between(*config.season)
    control = (F.col("year") != treated) & F.col("year").between(lo, hi)
    season_hours = F.coalesce(F.col("hours"), F.lit(0.0))
    per_vessel = (
        activity.where(F.col("vessel_rnpa").isNotNull() & F.col("year").between(lo, hi))
        .groupBy("vessel_rnpa")
        .agg(
            F.coalesce(F.sum(F.when((F.col("year") == treated) & in_season, season_hours)), F.lit(0.0)).alias(
                "shock_hours"
            ),
            F.coalesce(F.sum(F.when(control & in_season, season_hours)), F.lit(0.0)).alias("control_hours"),
            F.size(F.collect_set(F.when(control, F.col("year")))).alias("control_years"),
            F.max((F.col("year") == treated).cast("int")).cast("boolean").alias("active_in_shock_year"),
        )
    )
    mean = F.try_divide(F.col("control_hours"), F.col("control_years").cast("double"))
    return per_vessel.select(
        "vessel_rnpa",
        "control_years",
        mean.alias("control_mean_hours"),
        "shock_hours",
        "active_in_shock_year",
        (F.col("shock_hours") - mean).alias("change_hours"),
        F.when(mean > 0, F.col("shock_hours") / mean).alias("ratio"),
    )
