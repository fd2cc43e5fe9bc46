"""Where, how fast and at what yield the fleet fished after the shock, against the other years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL
from rebound.functions.columns import utc_date


def effort_change_map(pings: DataFrame, vessels: DataFrame, config: StudyConfig = TOTAL, cell: float = 0.5) -> DataFrame:
    """Hours after the shock's day of the year per species group and grid cell: in the shock year, on
    average in the other study years, and the difference.

    Reports are summed per vessel and cell before they meet the vessels' groups, so a vessel that
    sends very many costs no more than one that sends few.
    """
    lo, hi = config.years
    date = utc_date("datetime")
    lower = lambda c: (F.floor(F.col(c) / cell) * cell).cast("double")
    shock = F.year(date) == config.treated_year
    sums = (
        pings.where((F.col("speed") > 0) & F.col("year").between(lo, hi))
        .where(F.year(date).between(lo, hi) & F.dayofyear(date).between(config.shock_yday, config.season[1]))
        .groupBy("vessel_rnpa", lower("latitude").alias("lat_cell"), lower("longitude").alias("lon_cell"))
        .agg(F.sum(F.when(shock, F.col("hours"))).alias("shock"), F.sum(F.when(~shock, F.col("hours"))).alias("control"))
    )
    groups = vessels.select("vessel_rnpa", "species_group").distinct()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return (
        sums.join(groups, "vessel_rnpa")
        .groupBy("species_group", "lat_cell", "lon_cell")
        .agg(total("shock").alias("hours_shock"), (total("control") / float(hi - lo)).alias("hours_control"))
        .withColumn("hours_change", F.col("hours_shock") - F.col("hours_control"))
    )


def landings_map(pings: DataFrame, landings: DataFrame, config: StudyConfig = TOTAL, cell: float = 0.5) -> DataFrame:
    """Landed weight and value per species group, year and grid cell: each vessel's landings of a year spread over its
    positions in that year, by hours. Landings of vessels without positions get null cells.

    Hours are summed per vessel, year and cell first, so the join with landings doesn't see single reports.
    """
    lo, hi = config.years
    lower = lambda c: (F.floor(F.col(c) / cell) * cell).cast("double")
    usable = (F.col("speed") > 0) & F.col("year").between(lo, hi) & (F.col("hours") > 0)
    for c in ("hours", "latitude", "longitude"):
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c)
    hours = (
        pings.where(usable)
        .groupBy("vessel_rnpa", F.year(utc_date("datetime")).alias("year"), lower("latitude").alias("lat_cell"), lower("longitude").alias("lon_cell"))
        .agg(F.sum("hours").alias("hours"))
    )
    of_year = hours.groupBy("vessel_rnpa", "year").agg(F.sum("hours").alias("all_hours"))
    shares = hours.join(of_year, ["vessel_rnpa", "year"]).withColumn("share", F.col("hours") / F.col("all_hours"))
    spread = landings.join(shares, ["vessel_rnpa", "year"], "left").withColumn("share", F.coalesce("share", F.lit(1.0)))
    return spread.groupBy("species_group", "year", "lat_cell", "lon_cell").agg(
        *(F.sum(F.col(c) * F.col("share")).alias(c) for c in ("landed_weight", "value")), F.count_distinct("vessel_rnpa").alias("n_vessels")
    )


def fleet_return_curve(joined: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Of the vessels that fished before the shock's day of the year, how many have gone out again by each
    day after it, per species group and year."""
    lo, hi = config.years
    first_day = config.shock_yday
    days = config.season[1] - first_day
    after = F.min(F.when(F.col("yday") >= first_day, F.col("yday") - first_day))
    vessels = (
        joined.where(F.col("year").between(lo, hi))
        .groupBy("species_group", "year", "vessel_rnpa")
        .agg(F.min("yday").alias("first"), after.alias("event"))
        .where(F.col("first") < first_day)
    )
    back = vessels.groupBy("species_group", "year", "event").agg(F.count(F.lit(1)).alias("n"))
    base = back.groupBy("species_group", "year").agg(F.sum("n").alias("n_base"))
    grid = base.withColumn("event", F.explode(F.sequence(F.lit(0), F.lit(days))))
    so_far = Window.partitionBy("species_group", "year").orderBy("event")  # one row per day of the season
    returned = F.coalesce(F.sum("n").over(so_far), F.lit(0))
    return (
        grid.join(back, ["species_group", "year", "event"], "left")
        .select("species_group", "year", "event", "n_base", returned.alias("n_returned"))
        .withColumn("share", F.col("n_returned") / F.col("n_base"))
    )


def landings_per_effort(summary: DataFrame, vessels: DataFrame) -> DataFrame:
    """Landed weight and value per hour at sea for each species group and year.

    ``summary`` has hours and landings per vessel and year; a vessel counts in each of its groups.
    """
    groups = vessels.select("vessel_rnpa", "species_group").distinct()
    rows = summary.where("hours IS NOT NULL AND landed_weight IS NOT NULL").join(groups, "vessel_rnpa")
    sums = rows.groupBy("species_group", "year").agg(
        F.count_distinct("vessel_rnpa").alias("n_vessels"), *(F.sum(c).alias(c) for c in ("hours", "landed_weight", "value"))
    )
    return sums.withColumns(
        {"weight_per_hour": F.try_divide("landed_weight", "hours"), "value_per_hour": F.try_divide("value", "hours")}
    )
