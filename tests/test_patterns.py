"""Groups of vessels by their weekly activity after the shock. Vessels are made up."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from rebound.operators.patterns import return_patterns


def activity_of(spark, weeks: dict[str, dict[int, list[int]]]):
    """Vessel-days from the number of days at sea in each week after the shock, per vessel and year."""
    rows = [(v, y, 83 + 7 * w + d) for v, years in weeks.items() for y, own in years.items() for w, n in enumerate(own) for d in range(n)]
    rows += [(v, y, 5) for v, years in weeks.items() for y in years]  # a day before the shock counts as activity in that year
    return spark.createDataFrame(rows, "vessel_rnpa string, year int, yday int")


def vessels_of(spark, names):
    return spark.createDataFrame([(v,) for v in names] * 2, "vessel_rnpa string")


def squares(x: np.ndarray, groups: np.ndarray) -> float:
    return sum(((x[groups == g] - x[groups == g].mean(0)) ** 2).sum() for g in set(groups.tolist()))


def test_patterns_equal_the_best_of_all_divisions(spark):
    rng = np.random.default_rng(3)
    weeks = {f"v{i}": {y: rng.integers(0, 8, 18).tolist() for y in years} for i, years in enumerate([(2018, 2020), (2018, 2019, 2020, 2022), (2020, 2021, 2022)] * 3)}
    more = {"new": {2020: [7] * 18}, "gone": {2019: [7] * 18}, "unknown": weeks["v0"]}
    activity = activity_of(spark, weeks | more)
    found = {r.vessel_rnpa: r for r in return_patterns(activity, vessels_of(spark, [*weeks, "new", "gone"]), patterns=3).collect()}
    assert set(found) == set(weeks)
    x = np.array([np.subtract(own[2020], np.mean([n for y, n in own.items() if y != 2020], axis=0)) for own in weeks.values()])
    assert np.array([found[v].changes for v in weeks]) == pytest.approx(x)
    groups = np.array([found[v].pattern for v in weeks])
    ways = (np.array(w) for w in itertools.product(range(3), repeat=9) if w[0] == 0 and len(set(w)) == 3)
    assert squares(x, groups) == pytest.approx(min(squares(x, w) for w in ways))
    means = [x[groups == g].mean(0) for g in (1, 2, 3)]
    assert [m.mean() for m in means] == sorted(m.mean() for m in means)
    assert [found[v].distance for v in weeks] == pytest.approx([np.linalg.norm(a - means[g - 1]) for a, g in zip(x, groups)])


def test_search_goes_on_over_all_vessels(spark):
    rng = np.random.default_rng(6)
    weeks = {}
    for i in range(300):
        now = rng.binomial(7, [0.05, 0.9][i % 2] if i % 3 else 0.4, 18)
        weeks[f"v{i}"] = {2019: [5] * 18, 2020: now.tolist()}
    activity, vessels = activity_of(spark, weeks), vessels_of(spark, weeks)
    found = return_patterns(activity, vessels, patterns=3, sample=12).collect()
    x, groups = np.array([r.changes for r in found]), np.array([r.pattern for r in found])
    means = np.array([x[groups == g].mean(0) for g in (1, 2, 3)])
    far = np.linalg.norm(x[:, None] - means, axis=2)
    assert [r.distance for r in found] == pytest.approx(far[np.arange(300), groups - 1])
    assert (far[np.arange(300), groups - 1] <= far.min(1) + 1e-9).all()
    whole = return_patterns(activity.repartition(13), vessels, patterns=3).collect()
    assert {(r.vessel_rnpa, r.pattern) for r in found} == {(r.vessel_rnpa, r.pattern) for r in whole}


def test_few_courses_give_few_patterns(spark):
    weeks = {v: {2019: [3] * 18, 2020: [n] * 18} for v, n in (("a", 3), ("b", 0), ("c", 0))}
    found = return_patterns(activity_of(spark, weeks), vessels_of(spark, weeks)).collect()
    assert {(r.vessel_rnpa, r.pattern, r.distance) for r in found} == {("a", 2, 0.0), ("b", 1, 0.0), ("c", 1, 0.0)}
    assert return_patterns(activity_of(spark, weeks), vessels_of(spark, ["x"])).collect() == []
