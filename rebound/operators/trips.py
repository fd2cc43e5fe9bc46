"""Effort of logged trips, and what changed about trips after the shock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL
from rebound.functions.columns import MICROS_PER_HOUR, utc_date


def trip_intervals(trips: DataFrame) -> DataFrame:
    """One row per vessel and departure, with the latest logged return and the time ``until`` which
    reports belong to it: the return or the vessel's next departure; null if there is neither."""
    merged = trips.groupBy("vessel_rnpa", "departed_at").agg(F.max("returned_at").alias("returned_at"))
    following = F.lead("departed_at").over(Window.partitionBy("vessel_rnpa").orderBy("departed_at"))
    return merged.withColumn("until", F.least("returned_at", following))


def logged_reports(intervals: DataFrame, moving: DataFrame) -> DataFrame:
    """The reports sent during a logged trip, with its ``departed_at``.

    Trips are spread over the days they cover, and reports meet them by vessel and day. So no task
    gets all reports of a vessel that sends very many, and no pair is formed that is days apart.
    """
    last = moving.agg(F.max("date").alias("last"))  # trips without an end go on to the last report
    days = intervals.where("until IS NULL OR until > departed_at").crossJoin(F.broadcast(last))  # one row
    end = F.least(utc_date("until"), F.col("last"))  # a return may be logged in a far-off year
    start = utc_date("departed_at")
    days = days.where(end >= start).withColumn("date", F.explode(F.sequence(start, end)))
    during = (F.col("datetime") >= F.col("departed_at")) & (F.col("until").isNull() | (F.col("datetime") < F.col("until")))
    reports = moving.select("vessel_rnpa", "date", "datetime", "hours")
    return reports.join(days.select("vessel_rnpa", "date", "departed_at", "until"), ["vessel_rnpa", "date"]).where(during)


def trip_effort(trips: DataFrame, moving: DataFrame, vessels: DataFrame) -> DataFrame:
    """Reports, hours and energy per trip and classified row of its vessel; trips without either stay."""
    intervals = trip_intervals(trips)
    sums = logged_reports(intervals, moving).groupBy("vessel_rnpa", "departed_at")
    sums = sums.agg(F.count(F.lit(1)).alias("n_reports"), F.sum("hours").alias("hours"))
    classes = vessels.select("vessel_rnpa", "species_group", "engine_power_kw")
    rows = intervals.join(sums, ["vessel_rnpa", "departed_at"], "left").join(classes, "vessel_rnpa", "left")
    hours = F.coalesce("hours", F.lit(0.0))
    return rows.select(
        "vessel_rnpa",
        "departed_at",
        "returned_at",
        "species_group",
        "engine_power_kw",
        F.coalesce("n_reports", F.lit(0)).cast("long").alias("n_reports"),
        hours.alias("hours"),
        (hours * F.col("engine_power_kw")).alias("kwh"),
    )


def rebuilt_trips(trips: DataFrame, moving: DataFrame, max_gap_hours: float = 24) -> DataFrame:
    """Voyages: longest runs of a vessel's reports without a longer gap, and how many of these the trip log covers.

    Time is cut into blocks as long as the gap, so reports of one block always belong together. They are added up first;
    what is left to put in order is a row per vessel and block, however many reports a vessel sends.
    """
    gap = F.lit(int(max_gap_hours * MICROS_PER_HOUR))
    block = F.floor(F.unix_micros("datetime") / gap).alias("block")
    reports = moving.where("vessel_rnpa IS NOT NULL")
    blocks = reports.groupBy("vessel_rnpa", block).agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("hours").alias("hours")
    )
    logged = logged_reports(trip_intervals(trips), reports).groupBy("vessel_rnpa", block).agg(F.count(F.lit(1)).alias("logged"))
    in_order = Window.partitionBy("vessel_rnpa").orderBy("block")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    voyages = blocks.join(logged, ["vessel_rnpa", "block"], "left").withColumn("starts", (since.isNull() | (since > gap)).cast("int"))
    voyages = voyages.withColumn("voyage", F.sum("starts").over(in_order)).groupBy("vessel_rnpa", "voyage")
    return voyages.agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_reports"),
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"), F.coalesce(F.sum("logged"), F.lit(0)).alias("n_logged"),
    ).drop("voyage")


def trip_loss_split(effort: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Per species group, the energy lost after the shock through fewer trips and through less per trip.

    Compares trips that left from the shock's day of the year to the season's end, in the shock year
    and on average over the other study years. Both parts add up to ``lost_kwh``.
    """
    lo, hi = config.years
    date = utc_date("departed_at")
    rows = effort.where(
        F.col("species_group").isNotNull()
        & F.col("kwh").isNotNull()
        & F.year(date).between(lo, hi)
        & F.dayofyear(date).between(config.shock_yday, config.season[1])
    )
    shock = F.year(date) == config.treated_year
    years = float(hi - lo)
    sums = rows.groupBy("species_group").agg(
        F.count(F.when(shock, 1)).alias("trips_shock"),
        F.count(F.when(~shock, 1)).alias("n_control"),
        F.coalesce(F.sum(F.when(shock, F.col("kwh"))), F.lit(0.0)).alias("shock"),
        F.coalesce(F.sum(F.when(~shock, F.col("kwh"))), F.lit(0.0)).alias("control"),
    )
    per_shock = F.try_divide("shock", "trips_shock")
    per_control = F.try_divide("control", "n_control")
    less = F.when(F.col("trips_shock") == 0, 0.0).otherwise(F.col("trips_shock") * (per_control - per_shock))
    return sums.select(
        "species_group",
        "trips_shock",
        (F.col("n_control") / years).alias("trips_control"),
        per_shock.alias("kwh_per_trip_shock"),
        per_control.alias("kwh_per_trip_control"),
        (F.col("control") / years - F.col("shock")).alias("lost_kwh"),
        ((F.col("n_control") / years - F.col("trips_shock")) * per_control).alias("lost_fewer_trips"),
        F.when(F.col("n_control") > 0, less).alias("lost_per_trip"),
    )
