"""How far a group's loss depends on single vessels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.config import FLEET, StudyConfig
from rebound.functions.columns import join_on_keys
from rebound.operators.effort import daily_sums
from rebound.operators.panel import panel
from rebound.operators.recovery import recovery_observed


def vessel_influence(joined: DataFrame, config: StudyConfig = FLEET) -> DataFrame:
    """Lost effort and return day of each species group without one of its vessels, for every vessel in turn.

    A vessel's own share is taken from the group's sums of each day, so a group's vessels are never read again for
    each of them. There is a row per vessel and day of the seasons, however many reports there are.
    """
    lo, hi = config.season
    group = ["species_group"]
    season = joined.where(F.col("yday").between(lo, hi))
    sums = [F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"), F.coalesce(F.sum("engine_power_kw"), F.lit(0.0)).alias("power"), F.count(F.lit(1)).alias("rows")]
    days = season.groupBy("species_group", "date").agg(*sums)
    own = season.groupBy("species_group", "vessel_rnpa", "date").agg(*(s.alias(f"own_{n}") for s, n in zip(sums, ("hours", "power", "rows"))))
    vessels = joined.select("species_group", "vessel_rnpa").distinct()
    rest = join_on_keys(join_on_keys(vessels, days, group), own, ["species_group", "vessel_rnpa", "date"], "left")
    less = lambda c: F.col(c) - F.coalesce(F.col(f"own_{c}"), F.lit(0))
    rest = rest.where(less("rows") > 0).select(
        "species_group", "vessel_rnpa", less("hours").alias("hours"), (less("hours") * less("power")).alias("kwh"),
        F.dayofyear("date").alias("yday"), F.year("date").alias("year"),
    )
    keys = ["species_group", "vessel_rnpa"]
    without = recovery_observed(panel(rest, keys, config), keys, config).select(*keys, "missing_effort", "return_date")
    whole = recovery_observed(panel(daily_sums(joined, group, config), group, config), group, config)
    whole = whole.select("species_group", F.col("missing_effort").alias("missing_all"), F.col("return_date").alias("return_all"))
    return join_on_keys(join_on_keys(vessels, without, keys, "left"), whole, group, "left")
