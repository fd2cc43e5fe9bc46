"""Compare the shock year with the mix of other years that matched it best before the shock."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.config import FLEET, StudyConfig


def best_mix(wanted: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``others``, at least 0 and 1 in all, that come nearest to ``wanted`` with an offset.

    The best weights are those of the best unbounded mix of some of the columns, and there are few columns.
    """
    wanted, others = wanted - wanted.mean(), others - others.mean(0)
    best, lowest = None, np.inf
    for size in range(1, others.shape[1] + 1):
        for chosen in itertools.combinations(range(others.shape[1]), size):
            base, rest = others[:, chosen[0]], others[:, chosen[1:]]
            part = np.linalg.lstsq(rest - base[:, None], wanted - base, rcond=None)[0]
            weights = np.zeros(others.shape[1])
            weights[list(chosen)] = [1 - part.sum(), *part]
            left = np.sum((wanted - others @ weights) ** 2)
            if weights.min() >= 0 and left < lowest * (1 - 1e-12):
                best, lowest = weights, left
    return best


def fitted_control(daily: DataFrame, config: StudyConfig = FLEET) -> DataFrame:
    """Effort that each species group lost after the shock, against its best mix of control years.

    ``daily`` has ``kwh`` per group and day. Days without a row count as 0. The mix is fitted on the days before
    the shock and compared on those after it; the days around it that the study leaves out take no part.
    """
    (lo, hi), shock, last = config.years, config.treated_year, config.season[1]
    around = config.donut or (0, -1)
    before, after = config.shock_yday + around[0] - 1, config.shock_yday + around[1] + 1  # last and first day
    controls = [year for year in range(lo, hi + 1) if year != shock]
    rows = daily.where(F.col("year").between(lo, hi) & F.col("yday").between(1, last)).select("species_group", "year", "yday", "kwh")

    def compare(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        found = sorted(set(days.year) - {shock})
        columns = ["species_group", "weights", "observed_kwh", "expected_kwh", "missing_effort"]
        if not found or shock not in set(days.year):
            return pd.DataFrame(columns=columns)
        table = np.zeros((hi - lo + 1, last + 1))
        table[days.year - lo, days.yday] = days.kwh
        wanted, others = table[shock - lo], table[[year - lo for year in found]].T
        weights = best_mix(wanted[1 : before + 1], others[1 : before + 1])
        offset = (wanted - others @ weights)[1 : before + 1].mean()
        observed, expected = wanted[after:].sum(), (offset + others[after:] @ weights).sum()
        of_year = dict(zip(found, weights.tolist()))
        return pd.DataFrame([(key[0], [of_year.get(y) for y in controls], observed, expected, expected - observed)], columns=columns)

    schema = "species_group string, weights array<double>, observed_kwh double, expected_kwh double, missing_effort double"
    return rows.groupBy("species_group").applyInPandas(compare, schema)
