"""Breaks in activity, fitted controls, pooled port changes and the influence of single vessels. Inputs are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebound.config import FLEET
from rebound.operators.breaks import effort_breaks, level_stretches
from rebound.operators.controls import best_mix, fitted_control
from rebound.operators.influence import vessel_influence
from rebound.operators.panel import panel
from rebound.operators.activity import daily_active_vessels_approx, vessel_day_hours_quantiles_approx
from rebound.operators.effort import daily_sums, yearly_vessel_count_approx, yearly_vessel_counts
from rebound.operators.models import arm_order
from rebound.operators.ols import fit_series
from rebound.operators.pooling import estimate_spread, port_change
from rebound.operators.recovery import figure_series, recovery_observed
from rebound.operators.same_vessels import same_vessel_effect
from rebound.plans.study import Study
from tests.conftest import assert_same_rows


def test_stretches_equal_the_best_of_all_divisions():
    rng = np.random.default_rng(5)
    for _ in range(30):
        values = np.repeat(rng.integers(0, 9, 4), 4) + rng.integers(0, 3, 16)
        noise = np.sum(np.diff(values) ** 2) / 15 * math.log(16)
        ways = []
        for n in range(5):
            for cuts in itertools.combinations(range(1, 16), n):
                parts = list(itertools.pairwise([0, *cuts, 16]))
                if all(z - a >= 3 for a, z in parts):
                    cost = sum(np.sum((values[a:z] - values[a:z].mean()) ** 2) for a, z in parts) + noise * n
                    ways.append((round(cost, 8), len(parts), parts))
        assert level_stretches(values.astype(float), 3) == min(ways)[2]


def test_breaks_are_found_at_their_date_and_none_in_flat_data(spark):
    days = spark.sql("SELECT explode(sequence(date'2018-01-01', date'2022-12-31')) AS date").crossJoin(spark.range(6).withColumnRenamed("id", "v"))
    flat = days.selectExpr("'flat' AS species_group", "date", "cast(v AS string) AS vessel_rnpa")
    gone = flat.withColumn("species_group", F.lit("fell")).where("NOT (date BETWEEN '2020-03-25' AND '2020-07-14' AND vessel_rnpa > '1')")
    found = effort_breaks(flat.unionByName(gone).unionByName(gone)).orderBy("start_date").collect()
    assert [tuple(r)[1:] for r in found if r.species_group == "flat"] == [(dt.date(2018, 1, 1), dt.date(2022, 12, 30), 260, 0.0)]
    low = [r for r in found if r.species_group == "fell" and r.mean_gap < 0]
    assert [(r.start_date, r.end_date, r.n_weeks, r.mean_gap) for r in low] == [(dt.date(2020, 3, 25), dt.date(2020, 7, 14), 16, -28.0)]


def test_mix_of_years_is_the_nearest_of_all():
    rng = np.random.default_rng(2)
    grid = [np.array(w) / 20 for w in itertools.product(range(21), repeat=4) if sum(w) == 20]
    for case in range(20):
        others = rng.normal(size=(79, 4))
        wanted = others @ [0.6, 0.4, 0, 0] + 7 + (0 if case == 0 else rng.normal(size=79))
        far = lambda w: np.var(wanted - others @ w)
        weights = best_mix(wanted, others)
        assert weights.sum() == pytest.approx(1) and weights.min() >= 0 and far(weights) <= min(map(far, grid)) + 1e-12
        assert case or weights == pytest.approx([0.6, 0.4, 0, 0])


def test_fitted_control_ignores_a_constant_gap(spark):
    rng = np.random.default_rng(3)
    rows = [("a", y, d, float(rng.integers(50, 90))) for y in (2018, 2019, 2020, 2022) for d in range(1, 214)]
    rows += [("b", y, d, v + 11 * (y == 2020)) for _, y, d, v in rows] + [("c", 2020, 5, 1.0), ("d", 2019, 5, 1.0)]
    found = {r.species_group: r for r in fitted_control(spark.createDataFrame(rows, "species_group string, year int, yday int, kwh double")).collect()}
    assert set(found) == {"a", "b"} and found["a"].weights[2] is None and len(found["a"].weights) == 4
    assert found["a"].missing_effort == pytest.approx(found["b"].missing_effort)
    assert found["a"].observed_kwh == sum(v for g, y, d, v in rows if (g, y) == ("a", 2020) and d >= 88)


def test_pooled_changes_equal_a_dense_mixed_model(spark):
    rng = np.random.default_rng(9)
    ports = [[round(rng.normal(m, 3)) for _ in range(n)] for m, n in zip(rng.normal(-10, 6, 9), (1, 1, 2, 2, 3, 5, 8, 8, 20))]
    activity = [(f"{p}-{i}", year, day) for p, own in enumerate(ports) for i, change in enumerate(own) for year, days in ((2019, 60), (2020, 60 + change)) for day in range(90, 90 + days)]
    vessels = spark.createDataFrame([(f"{p}-{i}", str(p)) for p, own in enumerate(ports) for i in range(len(own))] * 2, "vessel_rnpa string, vessel_home_port string")
    found = port_change(spark.createDataFrame(activity, "vessel_rnpa string, year int, yday int"), vessels).collect()

    y = np.concatenate(ports).astype(float)
    z = np.repeat(np.eye(9), [len(p) for p in ports], axis=0)
    one = np.ones((len(y), 1))

    def likelihood(between: float, within: float) -> float:  # minus twice its logarithm
        v = within * np.eye(len(y)) + between * z @ z.T
        inverse = np.linalg.inv(v)
        rest = y - one @ np.linalg.solve(one.T @ inverse @ one, one.T @ inverse @ y)
        return np.linalg.slogdet(v)[1] + np.linalg.slogdet(one.T @ inverse @ one)[1] + rest @ inverse @ rest

    sizes = [(len(p), 1, np.mean(p), np.mean(p) ** 2) for p in ports]
    spread = estimate_spread(sizes, sum(len(p) * np.var(p) for p in ports))
    best = likelihood(spread.between, spread.within)
    assert all(best <= likelihood(spread.between * a, spread.within * b) + 1e-9 for a in (0.5, 0.99, 1, 1.01, 2) for b in (0.5, 0.99, 1, 1.01, 2))
    v = spread.within * np.eye(len(y)) + spread.between * z @ z.T
    # The mixed model equations give the predictions and their errors at once.
    design, extra = np.hstack([one, z]), np.diag([0.0] + [1 / spread.between] * 9)
    errors = np.linalg.inv(design.T @ design / spread.within + extra)
    solved = errors @ design.T @ y / spread.within
    for r in found:
        pick = np.eye(10)[0] + np.eye(10)[1 + int(r.vessel_home_port)]
        assert (r.pooled, r.pooled_se) == pytest.approx((pick @ solved, math.sqrt(pick @ errors @ pick)), rel=1e-6)
        assert r.own_mean == pytest.approx(np.mean(ports[int(r.vessel_home_port)])) and r.n_vessels == len(ports[int(r.vessel_home_port)])
    alone = port_change(spark.createDataFrame(activity, "vessel_rnpa string, year int, yday int"), vessels.where("vessel_home_port = '8'")).collect()
    assert [(r.n_vessels, r.pooled, r.pooled_se) for r in alone] == [(20, None, None)]


def test_spread_without_differences_between_ports():
    same = estimate_spread([(2, 4, 40.0, 400.0)], 8.0)
    assert (same.between, same.mean) == (0.0, 10.0)


def test_effects_on_the_same_vessels_equal_a_dense_regression(spark):
    rng = np.random.default_rng(4)
    years = {"a": (2018, 2020), "b": (2019, 2020, 2022), "c": (2021,), "d": (2020,), "e": (2018, 2019), "f": (2018, 2020)}
    hours = {(v, y, w): float(rng.integers(0, 50)) for v, own in years.items() for y in own for w in range(1, 31) if rng.random() > 0.2}
    rows = [(*k, h) for k, h in hours.items()] + [("a", 2018, 40, 9.0), ("x", 2020, 1, 5.0)]
    weekly = spark.createDataFrame(rows, "vessel_rnpa string, year int, week int, hours double")
    vessels = spark.createDataFrame([(v, "tuna") for v in years] * 2 + [("x", "shark")], "vessel_rnpa string, species_group string")
    found = {r.week: r for r in same_vessel_effect(weekly, vessels).collect()}
    cells = [(v, y, w) for v, own in years.items() for y in own for w in range(1, 31)]
    y = np.array([hours.get(c, 0.0) for c in cells])
    columns = [[v == k for v, _, _ in cells] for k in years] + [[w == k for *_, w in cells] for k in range(2, 31)]
    x = np.array(columns + [[w == k and t == 2020 for _, t, w in cells] for k in range(1, 31)], float).T
    inverse = np.linalg.inv(x.T @ x)
    beta = inverse @ x.T @ y
    scores = np.array([x[[v == k for v, _, _ in cells]].T @ (y - x @ beta)[[v == k for v, _, _ in cells]] for k in years])
    se = np.sqrt(np.diag(6 / 5 * inverse @ scores.T @ scores @ inverse))
    assert sorted(found) == list(range(1, 31)) and {r.n_vessels for r in found.values()} == {6}
    assert [(found[w].effect, found[w].se) for w in range(1, 31)] == [pytest.approx(p) for p in zip(beta[-30:], se[-30:])]


def test_lag_follows_how_long_errors_stay_alike():
    rng = np.random.default_rng(8)
    for keep in (0.0, 0.9):
        t = np.arange(400)
        errors = np.zeros(400)
        for i in t[1:]:
            errors[i] = keep * errors[i - 1] + rng.normal()
        x = np.column_stack([np.ones(400), np.cos(t / 60)])
        found = fit_series(x, errors, np.zeros(400), t, lag="data")
        rest = errors - x @ np.array(found["beta"])
        score = x[:, 1] * rest  # the plain formulas of the rule
        near = [sum(score[i] * score[i - j] for i in range(j, 400)) for j in range(int(4 * 4 ** (2 / 9)) + 1)]
        ratio = 2 * sum(j * s for j, s in enumerate(near)) / (near[0] + 2 * sum(near[1:]))
        assert found["lag"] == math.floor(1.1447 * (ratio**2) ** (1 / 3) * 400 ** (1 / 3))
        assert found["lag"] > 8 if keep else found["lag"] < 8


def test_chart_rows_have_labels_bands_and_markers(spark):
    kinds = "event int, yday int, lockdown string, prepost string, grp string, knots int, kwh double, kwh_sd double, fit double, lwr_hac double, upr_hac double"
    rows = [(3, 86, "Difference", "post", "Diff", 4, -5.0, None, -4.0, -6.0, -2.0), (3, 86, "No", "post", "TC", 4, 10.0, 2.0, 9.0, 8.0, 10.0), (-2, 81, "Yes", "pre", "TC", 3, 7.0, None, 7.5, 7.0, 8.0)]
    metrics = spark.createDataFrame([(120,)], "return_date int")
    found = arm_order(figure_series(spark.createDataFrame(rows, kinds), metrics)).collect()
    assert [(r.series, r.facet, r.kwh_low, r.kwh_high, r.shock_day, r.return_date) for r in found] == [
        ("Yes pre", "TC", None, None, 82, 120), ("No post", "TC", 8.0, 12.0, 82, 120), ("Difference post", "Diff", None, None, 82, 120)
    ]


def test_approximate_counts_stay_near_exact_ones(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    study = Study.from_folder(spark, root)
    exact = {r.date: r.n for r in study.activity.groupBy("date").agg(F.count_distinct("vessel_rnpa").alias("n")).collect()}
    assert all(abs(r.n_vessels_approx - exact[r.date]) <= max(1, 0.05 * exact[r.date]) for r in daily_active_vessels_approx(study.activity).collect())
    years = {r.year: r.n_vessels for r in yearly_vessel_counts(study.joined).collect()}
    assert all(abs(r.n_vessels_approx - years[r.year]) <= max(1, 0.05 * years[r.year]) for r in yearly_vessel_count_approx(study.joined).collect())
    hours = study.activity.where("hours IS NOT NULL").toPandas().groupby("year")["hours"]
    for r in vessel_day_hours_quantiles_approx(study.activity).collect():
        own = np.sort(hours.get_group(r.year))
        assert r.n == len(own) and all(abs(np.searchsorted(own, v) - q * len(own)) <= 2 + (own == v).sum() for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)))


def test_influence_equals_a_study_without_the_vessel(spark, data_dir):
    study = Study.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    joined, group = study.joined, ("species_group",)
    found = vessel_influence(joined)
    keys = joined.select("species_group", "vessel_rnpa").distinct().orderBy("vessel_rnpa", "species_group")
    assert found.count() == keys.count()
    vessel = keys.collect()[3].vessel_rnpa
    rest = joined.where(F.col("vessel_rnpa") != vessel)
    wanted = recovery_observed(panel(daily_sums(rest, group, FLEET), group, FLEET), group, FLEET).select("species_group", "missing_effort", "return_date")
    own = found.where(F.col("vessel_rnpa") == vessel)
    mine = [r.species_group for r in own.collect()]
    assert_same_rows(own.select("species_group", "missing_effort", "return_date").dropna("all", subset=["missing_effort"]).collect(), wanted.where(F.col("species_group").isin(mine)).collect())
