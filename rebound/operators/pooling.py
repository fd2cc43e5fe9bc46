"""Changes of small groups, drawn towards what is usual as far as they are uncertain."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL


def vessel_day_change(activity: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """``vessel_rnpa`` and ``change``: its days at sea after the shock, minus their mean over its other years.

    Only vessels with activity in the shock year and in another study year have a row.
    """
    lo, hi = config.years
    days = F.count(F.when(F.col("yday").between(config.shock_yday, config.season[1]), 1)).alias("days")
    yearly = activity.where(F.col("vessel_rnpa").isNotNull() & F.col("year").between(lo, hi)).groupBy("vessel_rnpa", "year").agg(days)
    shock = F.col("year") == config.treated_year
    change = F.max(F.when(shock, F.col("days"))) - F.avg(F.when(~shock, F.col("days")))
    return yearly.groupBy("vessel_rnpa").agg(change.alias("change")).where("change is not null")


@dataclass(frozen=True)
class Spread:
    """A common mean with its variance, and the variances between groups and within them."""

    mean: float
    mean_variance: float
    between: float
    within: float


def estimate_spread(sizes: list[tuple[int, int, float, float]], within: float) -> Spread:
    """Restricted maximum likelihood for groups around a common mean.

    ``sizes`` has, for each group size, the number of groups, the sum of their means and that of their squares;
    ``within`` is the sum of squares inside all groups. So the size of the data doesn't matter here.
    """
    n, groups, means, squares = np.array(sizes, float).T
    total = float(n @ groups)

    def at(ratio: float) -> tuple[float, float, float, float, float]:
        """Mean, weight, variance, minus twice the log-likelihood and its slope, for a ratio of both variances."""
        weight = n / (1 + n * ratio)
        all_weights = weight @ groups
        mean = (weight @ means) / all_weights
        off = np.maximum(squares - 2 * mean * means + groups * mean**2, 0)
        left = within + weight @ off
        value = (total - 1) * math.log(left or 5e-324) + groups @ np.log1p(n * ratio) + math.log(all_weights)
        slope = -(total - 1) * (weight**2 @ off) / (left or 5e-324) + weight @ groups - (weight**2 @ groups) / all_weights
        return mean, all_weights, left / (total - 1), value, slope

    grid = [0.0, *np.logspace(-9, 9, 361)]
    best = min(range(len(grid)), key=lambda i: at(grid[i])[3])
    low, high = grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]
    if best == 0 and at(0.0)[4] >= 0:
        low = high = 0.0
    for _ in range(200):  # the slope changes its sign at the lowest value
        middle = (low + high) / 2
        low, high = (low, middle) if at(middle)[4] > 0 else (middle, high)
    mean, weight, variance, *_ = at(high)
    return Spread(mean, variance / weight, high * variance, variance)


def port_change(activity: DataFrame, vessels: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Mean change in days at sea per home port, its own and drawn towards that of all ports.

    ``pooled`` is the best linear unbiased prediction and ``pooled_se`` its standard error. Both are null if there is
    only one port, or none with two vessels. A vessel counts in each of its ports.
    """
    ports = vessels.select("vessel_rnpa", "vessel_home_port").where("vessel_home_port is not null").distinct()
    own = vessel_day_change(activity, config).join(ports, "vessel_rnpa").groupBy("vessel_home_port").agg(
        F.count(F.lit(1)).alias("n_vessels"), F.avg("change").alias("own_mean"), (F.var_pop("change") * F.count(F.lit(1))).alias("inside")
    )
    # Few rows: there can't be many different sizes.
    sizes = own.groupBy("n_vessels").agg(
        F.count(F.lit(1)).alias("ports"), F.sum("own_mean").alias("means"), F.sum(F.col("own_mean") ** 2).alias("squares"), F.sum("inside").alias("inside")
    ).collect()
    if sum(r.ports for r in sizes) < 2 or max(r.n_vessels for r in sizes) < 2:
        return own.select("vessel_home_port", "n_vessels", "own_mean", *(F.lit(None).cast("double").alias(c) for c in ("pooled", "pooled_se")))
    found = estimate_spread(sorted((r.n_vessels, r.ports, r.means, r.squares) for r in sizes), sum(r.inside for r in sizes))
    trust = F.coalesce(F.try_divide(found.between * F.col("n_vessels"), found.within + found.between * F.col("n_vessels")), F.lit(0.0))
    error = F.sqrt(found.between * (1 - trust) + (1 - trust) ** 2 * found.mean_variance)
    return own.select(
        "vessel_home_port", "n_vessels", "own_mean", (found.mean + trust * (F.col("own_mean") - found.mean)).alias("pooled"), error.alias("pooled_se")
    )
