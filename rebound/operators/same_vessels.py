"""How much less the same vessels fished in each week of the shock year."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL
from rebound.session import cut_lineage

#: Weeks of each year that are compared.
WEEKS = 30


def _own_design(years: int, shock: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums of squares and products of a vessel's week and effect columns, their sums, and its observations.

    All vessels with as many years share them, as every year gives the same weeks.
    """
    same = np.eye(WEEKS)
    products = np.block([[years * same, shock * same], [shock * same, shock * same]])
    return products, np.repeat([years, shock], WEEKS).astype(float), years * WEEKS


def _without_vessel_mean(years: int, shock: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same products, and those with hours, after taking off the vessel's own mean.

    ``values``: hours per week over all years, then in the shock year; one row per vessel.
    """
    products, sums, n = _own_design(years, shock)
    mean = values[:, :WEEKS].sum(1, keepdims=True) / n
    return products - np.outer(sums, sums) / n, values - mean * sums


def same_vessel_effect(weekly: DataFrame, vessels: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """``effect`` of each week of the shock year on a vessel's hours, per species group, from least squares with a
    constant per vessel and per week; ``se`` allows for errors that a vessel's weeks have in common.

    ``weekly`` has hours per vessel and week. A year counts for a vessel if it has any row in it; weeks without one
    are 0 hours. A vessel is one row of sums. Only sums over vessels are needed for the fit, and one more pass over
    the vessels for the errors.
    """
    lo, hi = config.years
    in_shock = F.col("year") == config.treated_year
    hours = lambda week, when: F.coalesce(F.sum(F.when(when & (F.col("week") == week), F.col("hours"))), F.lit(0.0))
    sums = weekly.where(F.col("year").between(lo, hi)).groupBy("vessel_rnpa").agg(
        F.count_distinct("year").cast("int").alias("years"), F.max(in_shock.cast("int")).alias("shock"),
        F.array(*(hours(w, when) for when in (F.lit(True), in_shock) for w in range(1, WEEKS + 1))).alias("hours"),
    )
    each = cut_lineage(sums.join(vessels.select("species_group", "vessel_rnpa").distinct(), "vessel_rnpa"))
    # One row per species group and number of years.
    totals = each.groupBy("species_group", "years", "shock").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.sum(F.col("hours")[i]) for i in range(2 * WEEKS))).alias("hours")
    )
    kinds = defaultdict(list)
    for r in totals.collect():
        kinds[r.species_group].append(r)
    fits = {}
    for group, rows in kinds.items():
        if not any(r.shock and r.years > 1 for r in rows):
            continue  # nothing to compare the shock year with
        products, right = np.zeros((2 * WEEKS, 2 * WEEKS)), np.zeros(2 * WEEKS)
        for r in rows:
            own, with_hours = _without_vessel_mean(r.years, r.shock, np.array([r.hours]))
            products, right = products + r.n * own, right + with_hours[0]
        inverse = np.zeros_like(products)  # the first week's constant is part of the vessels' own
        inverse[1:, 1:] = np.linalg.inv(products[1:, 1:])
        fits[group] = inverse, inverse @ right, sum(r.n for r in rows)

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (group, years, shock), rows in batch.groupby(["species_group", "years", "shock"], dropna=False):
                group = None if pd.isna(group) else group
                if group in fits:
                    inverse, found, _ = fits[group]
                    own, with_hours = _without_vessel_mean(years, shock, np.stack(rows["hours"]))
                    apart = (with_hours - own @ found) @ inverse
                    yield pd.DataFrame({"species_group": group, "week": np.arange(1, WEEKS + 1), "squares": (apart[:, WEEKS:] ** 2).sum(0)})

    errors = each.mapInPandas(squares, "species_group string, week int, squares double").groupBy("species_group", "week").agg(F.sum("squares").alias("squares"))
    rows = [(g, w + 1, float(found[WEEKS + w]), n) for g, (_, found, n) in fits.items() for w in range(WEEKS)]
    effects = each.sparkSession.createDataFrame(rows, "_group string, _week int, effect double, n_vessels long")
    both = errors.join(F.broadcast(effects), F.col("species_group").eqNullSafe(F.col("_group")) & (F.col("week") == F.col("_week")))
    n = F.col("n_vessels")
    return both.select("species_group", "week", "effect", F.when(n > 1, F.sqrt(n / (n - 1) * F.col("squares"))).alias("se"), "n_vessels")
