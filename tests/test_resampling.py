"""Ranges of the return day from resampled series. All series are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebound.config import FLEET
from rebound.operators.models import fit_panel
from rebound.operators.panel import panel
from rebound.operators.recovery import recovery_from_fit
from rebound.operators.resampling import recovery_spread, resampled_curves

EVENTS, KNOTS = np.arange(5, 114.0), np.array([10.0, 59.0, 108.0])


def first_return(curves: np.ndarray) -> np.ndarray:
    return np.where(curves >= 0, EVENTS, np.inf).min(1)


@pytest.mark.parametrize("shared", [0, 0.5])
def test_range_covers_a_known_return_day_as_often_as_stated(shared):
    rng, hits, trials = np.random.default_rng(8), 0, 300
    for _ in range(trials):
        errors = rng.normal(size=200)
        for day in range(1, 200):
            errors[day] += shared * errors[day - 1]
        curves = resampled_curves(EVENTS, (EVENTS - 60.5) * 0.05 + errors[-109:], KNOTS, 7, 400, rng)
        low, high = np.quantile(first_return(curves), [0.025, 0.975], method="inverted_cdf")
        hits += low <= 61 <= high
    assert 0.91 <= hits / trials <= 0.985


def test_curves_spread_like_those_of_new_series():
    rng = np.random.default_rng(6)
    spread = lambda curves: curves.sum(1).std()
    one = [spread(resampled_curves(EVENTS, EVENTS + rng.normal(size=109), KNOTS, 7, 300, rng)) for _ in range(60)]
    assert np.mean(one) == pytest.approx(np.sqrt(109), rel=0.12)  # the sum of a fit is that of its values


def test_missing_days_and_short_series():
    rng = np.random.default_rng(1)
    kwh = EVENTS - 60.5
    kwh[[0, 30, 31, 108]] = np.nan
    assert np.allclose(resampled_curves(EVENTS, kwh, KNOTS, 7, 5, rng), EVENTS - 60.5)
    assert resampled_curves(EVENTS[:4], EVENTS[:4], KNOTS, 7, 5, rng) is None
    assert resampled_curves(EVENTS, np.full(109, np.nan), KNOTS, 7, 5, rng) is None


def test_spread_per_group(spark):
    rng = np.random.default_rng(2)
    rows = []
    for group, lost in (("back", lambda d: 40.0 if d < 150 else -20.0), ("gone", lambda d: 90.0), (None, lambda d: 40.0 if d < 150 else -20.0)):
        for year in (2018, 2019, 2020, 2021):
            rows += [(group, year, d, 8.0, 100 + rng.normal() - (year == 2020 and d > 82) * lost(d)) for d in range(1, 214)]
    rows += [("short", 2020, d, 1.0, 1.0) for d in (1, 2, 3, 4, 90, 91, 92, 93)]
    daily = spark.createDataFrame(rows, "species_group string, year int, yday int, hours double, kwh double")
    config, by = FLEET.with_(ties="fewest"), ["species_group"]
    study = fit_panel(panel(daily, by, config), by, config)
    found = {r.species_group: r for r in recovery_spread(study, config, times=500).collect()}
    for r in recovery_from_fit(study.fitted, by, config).collect():
        assert found[r.species_group].return_date == r.return_date
        assert found[r.species_group].missing_effort == pytest.approx(r.missing_effort)
    back, gone = found["back"], found["gone"]
    assert back.return_low <= back.return_date <= back.return_high and back.share_returned == 1
    assert back.missing_low < back.missing_effort < back.missing_high and back.missing_se > 0
    assert (gone.return_date, gone.return_low, gone.return_high, gone.share_returned) == (None, None, None, 0)
    assert None in found and found[None].return_high is not None
    assert "short" not in found or found["short"].missing_se is None
    again = recovery_spread(study, config, times=500).repartition(3).where(F.col("species_group") == "back").first()
    assert again == back
    assert recovery_spread(fit_panel(panel(daily.where("false"), by, config), by, config), config).collect() == []
