"""Find from the data alone when a group's activity moved to another level."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL
from rebound.functions.columns import seven_day_week

WEEKS = 52


def level_stretches(values: np.ndarray, least: int = 4) -> list[tuple[int, int]]:
    """Divide a series into stretches of at least ``least`` values with the lowest total cost.

    The cost is the squared distance from each stretch's mean, and for each break twice the noise (from
    successive differences) times the logarithm of the length. Of equally good ways, the one with the fewest
    stretches counts, then the one with the earliest breaks.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    start, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    size = end - start
    apart = squares[None, :] - squares[:, None] - (sums[None, :] - sums[:, None]) ** 2 / np.maximum(size, 1)
    cost = np.where(size >= least, np.maximum(apart, 0), np.inf)
    penalty = np.sum(np.diff(values) ** 2) / (n - 1) * math.log(n)
    best = [cost[:, n]]  # from each place to the end, in one stretch, in two, ...
    while len(best) < n // least:
        best.append((cost + penalty + best[-1][None, :]).min(1))
    near = lambda a, b: np.isclose(a, b, rtol=1e-9, atol=1e-12 * squares[-1])
    totals = np.array([b[0] for b in best])
    left, at, found = int(np.flatnonzero(near(totals, totals.min()))[0]), 0, []
    for k in range(left, 0, -1):
        ways = cost[at] + penalty + best[k - 1]
        to = int(np.flatnonzero(np.isfinite(ways) & near(ways, ways.min()))[0])
        found.append((at, to))
        at = to
    return [*found, (at, n)]


def effort_breaks(joined: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Stretches of weeks in which a species group's activity kept its distance from what is usual in that week.

    Activity counts vessel-days; usual is the median of the other years. Each group is one short series of
    weekly numbers, whatever the number of vessels.
    """
    lo, hi = config.years
    days = joined.select("species_group", "date", "vessel_rnpa").distinct().where(F.year("date").between(lo, hi))
    weekly = days.groupBy("species_group", F.year("date").alias("year"), seven_day_week("date").alias("week"))
    weekly = weekly.agg(F.count(F.lit(1)).alias("n"))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        active = np.zeros((hi - lo + 1, WEEKS))
        rows = rows[rows.week <= WEEKS]  # the last day or two of a year are no whole week
        active[rows.year - lo, rows.week - 1] = rows.n
        gaps = np.stack([active[i] - np.median(np.delete(active, i, 0), axis=0) for i in range(len(active))]).ravel()
        first_day = lambda i: dt.date(lo + i // WEEKS, 1, 1) + dt.timedelta(days=7 * (i % WEEKS))
        return pd.DataFrame(
            [(first_day(a), first_day(z - 1) + dt.timedelta(days=6), z - a, gaps[a:z].mean()) for a, z in level_stretches(gaps)],
            columns=["start_date", "end_date", "n_weeks", "mean_gap"],
        )

    def each(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = find(rows)
        found.insert(0, "species_group", key[0])
        return found

    schema = "species_group string, start_date date, end_date date, n_weeks int, mean_gap double"
    return weekly.groupBy("species_group").applyInPandas(each, schema)
