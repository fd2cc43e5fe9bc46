"""Spline fits against an independent dense NumPy computation, and the identities the full
arm x spline interaction implies."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from rebound.config import FLEET, TOTAL
from rebound.functions.splines import knot_probabilities
from rebound.operators import models as mdl
from rebound.operators import ols
from rebound.operators import recovery as rec
from rebound.operators.placebo import placebo_recovery
from rebound.plans import jobs

ARMS = ("No", "Yes", "Difference")


def np_knots(values: np.ndarray, k: int) -> np.ndarray:
    xs = np.sort(values)
    q = np.quantile(xs, knot_probabilities(k), method="linear")
    if len(xs) < 100:
        q[0], q[-1] = xs[min(4, len(xs) - 1)], xs[max(len(xs) - 5, 0)]
    return np.unique(q)


def np_basis(x: np.ndarray, t: np.ndarray) -> np.ndarray:
    m = len(t)
    cols = [x.astype(float)]
    for j in range(m - 2):
        c = lambda u: np.maximum(u, 0.0) ** 3
        term = (c(x - t[j]) - c(x - t[m - 2]) * (t[m - 1] - t[j]) / (t[m - 1] - t[m - 2])
                + c(x - t[m - 1]) * (t[m - 2] - t[j]) / (t[m - 1] - t[m - 2])) / (t[m - 1] - t[0]) ** 2
        cols.append(term)
    return np.column_stack(cols)


def np_design(side: pd.DataFrame, t: np.ndarray, intercept: bool) -> np.ndarray:
    b = np_basis(side["event"].to_numpy(), t)
    yes = (side["lockdown"] == "Yes").to_numpy(float)[:, None]
    diff = (side["lockdown"] == "Difference").to_numpy(float)[:, None]
    first = np.ones_like(yes) if intercept else (side["lockdown"] == "No").to_numpy(float)[:, None]
    return np.hstack([first, yes, diff, b, yes * b, diff * b])


def np_coefficients(side: pd.DataFrame, t: np.ndarray, intercept: bool):
    """Rank-based column dropping and lstsq over the rows with a value."""
    used = side[side["kwh"].notna()]
    x = np_design(used, t, intercept)
    keep: list[int] = []
    for j in range(x.shape[1]):
        if np.linalg.matrix_rank(x[:, keep + [j]], tol=1e-7 * max(1.0, np.abs(x).max())) > len(keep):
            keep.append(j)
    beta = np.linalg.lstsq(x[:, keep], used["kwh"].to_numpy(float), rcond=None)[0]
    return keep, beta


def np_fit(side: pd.DataFrame, t: np.ndarray, intercept: bool):
    """Dense reference: rank-based column dropping, lstsq, and HAC by explicit row pairs."""
    used = side[side["kwh"].notna()]
    keep, beta = np_coefficients(side, t, intercept)
    xk = np_design(used, t, intercept)[:, keep]
    y = used["kwh"].to_numpy(float)
    e = y - xk @ beta
    n, p = xk.shape
    rss = float(e @ e)
    tss = float(((y - y.mean()) ** 2).sum())
    times = np.unique(used["event"])
    rank = {v: i for i, v in enumerate(times)}
    t_idx = np.array([rank[v] for v in used["event"]])
    arm = used["lockdown"].to_numpy()
    T = len(times)
    L = int(math.floor(T ** 0.25))
    s = xk * e[:, None]
    meat = np.zeros((p, p))
    for i in range(n):
        for j in range(n):
            if arm[i] != arm[j]:
                continue
            lag = abs(t_idx[i] - t_idx[j])
            if lag <= L:
                meat += (1 - lag / (L + 1)) * np.outer(s[i], s[j])
    bread = np.linalg.inv(xk.T @ xk)
    v = (n - 1) / (n - p) * T / (T - 1) * bread @ meat @ bread
    aic = n * (math.log(2 * math.pi * rss / n) + 1) + 2 * p
    return dict(keep=keep, beta=beta, v=v, n=n, p=p, rss=rss, tss=tss, aic=aic)


@pytest.fixture(scope="module")
def total_study(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    panel = jobs.panel_total(spark, root)
    return panel.toPandas(), mdl.fit_panel(panel, (), TOTAL.with_(covariance="all"))


def test_knots_match_dense(total_study):
    panel, study = total_study
    got = study.knot_table().toPandas()
    for (side, k), g in got.groupby(["prepost", "knots"]):
        expected = np_knots(panel.loc[panel["prepost"] == side, "event"].to_numpy(), k)
        assert np.allclose(g.sort_values("knot_index")["knot"].to_numpy(), expected, rtol=1e-12)


def test_models_match_dense(total_study):
    panel, study = total_study
    knots = {(r.prepost, r.knots): np.array(r.knot_values) for r in study.knots.collect()}
    models = {(r.prepost, r.knots): r for r in study.models.collect()}
    cov = study.covariance_table().toPandas()
    for (side, k), t in knots.items():
        ref = np_fit(panel[panel["prepost"] == side], t, intercept=True)
        m = models[(side, k)]
        assert m.kept == ref["keep"]
        assert m.nobs == ref["n"] and m.p == ref["p"]
        assert np.allclose(m.beta, ref["beta"], rtol=1e-6, atol=1e-6 * np.abs(ref["beta"]).max())
        assert m.AIC == pytest.approx(ref["aic"], rel=1e-10)
        assert m.sigma == pytest.approx(math.sqrt(ref["rss"] / (ref["n"] - ref["p"])), rel=1e-9)
        adj = 1 - ref["rss"] / ref["tss"] * (ref["n"] - 1) / (ref["n"] - ref["p"])
        assert m.adj_r_squared == pytest.approx(adj, rel=1e-9)
        c = cov[(cov["prepost"] == side) & (cov["knots"] == k)]
        v = np.zeros_like(ref["v"])
        v[c["row_index"] - 1, c["col_index"] - 1] = c["cov"]
        assert np.allclose(v, ref["v"], rtol=1e-5, atol=1e-7 * np.abs(ref["v"]).max())
        assert np.allclose(v, v.T)
        assert np.linalg.eigvalsh(v).min() >= -1e-8 * np.abs(v).max()


def test_fitted_rows_cover_panel(total_study):
    panel, study = total_study
    fitted = study.fitted.toPandas()
    best = study.best_table().toPandas()
    for side, b in best.groupby("prepost"):
        n_side = int((panel["prepost"] == side).sum())
        assert len(fitted[fitted["prepost"] == side]) == n_side * len(b)
    assert (fitted["upr_hac"] - fitted["fit"]).sub(fitted["se_fit_hac"]).abs().max() < 1e-6


def test_recovery_sensitivity_matches_dense(total_study):
    panel, study = total_study
    got = rec.recovery_sensitivity(study, TOTAL).toPandas().set_index("knots")
    knots = {r.knots: np.array(r.knot_values) for r in study.knots.collect() if r.prepost == "post"}
    assert sorted(got.index) == sorted(knots)
    post = panel[panel["prepost"] == "post"]
    diff = post[post["lockdown"] == "Difference"]
    for k, t in knots.items():
        keep, beta = np_coefficients(post, t, intercept=True)
        curve = np_design(diff, t, intercept=True)[:, keep] @ beta
        back = diff["yday"][(curve >= 0) & (diff["event"] > TOTAL.return_after_event).to_numpy()]
        row = got.loc[k]
        if len(back):
            assert row["return_date"] == back.min()
            assert row["duration"] == back.min() - TOTAL.origin_day
        else:
            assert pd.isna(row["return_date"])
        assert row["missing_effort"] == pytest.approx(-curve.sum(), rel=1e-6, abs=1e-6 * np.abs(curve).max())
    chosen = got[got["chosen"]].reset_index()
    best = rec.recovery_from_fit(study.fitted, (), TOTAL).toPandas()
    assert len(chosen) == 1 and chosen.loc[0, "deltaAIC"] == 0.0
    for c in rec.RECOVERY_COLUMNS:
        assert chosen.loc[0, c] == pytest.approx(best.loc[0, c], rel=1e-12)


def _synthetic_panel(spark, seed=7, by=None):
    """A complete panel (every arm on every day) with a dip after the shock; made-up values."""
    rng = np.random.default_rng(seed)
    rows = []
    groups = [None] if by is None else ["a", "b"]
    for g in groups:
        for e in range(-82, 131):
            no = 100 + 10 * math.sin(e / 9) + rng.normal(0, 3)
            yes = no * (0.4 + 0.6 / (1 + math.exp(-(e - 40) / 8)) if e >= 0 else 1.0) + rng.normal(0, 3)
            for arm, v in (("No", no), ("Yes", yes), ("Difference", yes - no)):
                row = dict(event=e, yday=e + 83, lockdown=arm, prepost="pre" if e < 0 else "post",
                           grp="Diff" if arm == "Difference" else "TC", hours=v, hours_sd=None, kwh=v, kwh_sd=None)
                if by:
                    row = {by: g, **row}
                rows.append(row)
    schema = ("event int, yday int, lockdown string, prepost string, grp string, hours double, "
              "hours_sd double, kwh double, kwh_sd double")
    if by:
        schema = f"{by} string, " + schema
    return spark.createDataFrame(pd.DataFrame(rows), schema)


def test_identities_on_complete_panel(spark):
    panel = _synthetic_panel(spark)
    study = mdl.fit_panel(panel, (), TOTAL)
    fitted = study.fitted.toPandas()
    knots = {(r.prepost, r.knots): np.array(r.knot_values) for r in study.knots.collect()}
    for (side, k), f in fitted.groupby(["prepost", "knots"]):
        wide = f.pivot(index="event", columns="lockdown", values="fit")
        # fit(Difference) = fit(Yes) - fit(No) when the arms cover the same days
        assert np.allclose(wide["Difference"], wide["Yes"] - wide["No"], atol=1e-6 * wide.abs().max().max())
        # the stacked fit equals one fit per arm with the same knots
        for arm in ARMS:
            a = f[f["lockdown"] == arm].sort_values("event")
            xb = np.column_stack([np.ones(len(a)), np_basis(a["event"].to_numpy(), knots[(side, k)])])
            beta = np.linalg.lstsq(xb, a["kwh"].to_numpy(), rcond=None)[0]
            assert np.allclose(xb @ beta, a["fit"].to_numpy(), atol=1e-6 * np.abs(a["kwh"]).max())
            # each arm's residuals sum to zero
            assert abs((a["kwh"] - a["fit"]).sum()) < 1e-6 * np.abs(a["kwh"]).sum()
    # so, with one best model, the fitted loss equals the observed loss
    if study.best.where("prepost = 'post'").count() == 1:
        fit_loss = rec.recovery_from_fit(study.fitted, (), TOTAL).collect()[0].missing_effort
        obs_loss = rec.recovery_observed(panel, (), TOTAL).collect()[0].missing_effort
        assert fit_loss == pytest.approx(obs_loss, rel=1e-9)


def test_result_independent_of_partitioning(spark):
    panel = _synthetic_panel(spark, by="species_group")
    a = mdl.fit_panel(panel.repartition(1), ("species_group",), FLEET).fitted.toPandas()
    b = mdl.fit_panel(panel.repartition(7, "event"), ("species_group",), FLEET).fitted.toPandas()
    key = ["species_group", "event", "lockdown", "knots"]
    a, b = a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True)
    assert np.allclose(a["fit"], b["fit"], rtol=1e-9) and np.allclose(a["se_fit_hac"], b["se_fit_hac"], rtol=1e-9)


def test_fleet_preset_matches_dense(spark):
    panel = _synthetic_panel(spark, by="species_group").where("event % 7 != 3 OR lockdown != 'Yes'")
    study = mdl.fit_panel(panel, ("species_group",), FLEET.with_(covariance="all", knot_counts=(3, 6)))
    knots = {(r.species_group, r.prepost, r.knots): np.array(r.knot_values) for r in study.knots.collect()}
    rows = panel.where("event NOT BETWEEN -3 AND 4").toPandas()
    models = study.models.collect()
    assert len(models) == len(knots) == 8
    for m in models:
        side = rows[(rows["species_group"] == m.species_group) & (rows["prepost"] == m.prepost)]
        ref = np_fit(side, knots[m.species_group, m.prepost, m.knots], intercept=False)
        assert m.AIC == pytest.approx(ref["aic"], rel=1e-10) and m.kept == ref["keep"]
        assert m.sigma == pytest.approx(math.sqrt(ref["rss"] / (ref["n"] - ref["p"])), rel=1e-9)
        adj = 1 - ref["rss"] / ref["tss"] * ref["n"] / (ref["n"] - ref["p"])
        assert m.adj_r_squared == pytest.approx(adj, rel=1e-9)
        assert np.allclose(np.array(m.vcov), ref["v"], rtol=1e-5, atol=1e-7 * np.abs(ref["v"]).max())


def test_options_of_the_fit(spark):
    panel = _synthetic_panel(spark)
    wide = mdl.fit_panel(panel, (), TOTAL.with_(band_width=1.96)).fitted.toPandas()
    assert np.allclose(wide["upr_hac"] - wide["fit"], 1.96 * wide["se_fit_hac"])
    bare = mdl.fit_panel(panel, (), TOTAL.with_(hac_small_sample=False)).models.where("vcov IS NOT NULL").collect()
    full = mdl.fit_panel(panel, (), TOTAL).models.where("vcov IS NOT NULL").collect()
    assert len(full) == len(bare) == 2  # only the chosen model of each side
    for a, b in zip(sorted(full, key=lambda r: r.prepost), sorted(bare, key=lambda r: r.prepost)):
        factor = (a.nobs - 1) / (a.nobs - a.p) * a.n_times / (a.n_times - 1)
        assert np.allclose(np.array(a.vcov), factor * np.array(b.vcov))
    assert {r.lag for r in mdl.fit_panel(panel, (), TOTAL.with_(hac_lag=60)).models.collect()} == {60}
    tied = spark.createDataFrame([("pre", 5, 1.0), ("pre", 4, 1.0), ("pre", 3, 2.0)], "prepost string, knots int, AIC double")
    assert mdl.best_models(tied).count() == 2
    assert [r.knots for r in mdl.best_models(tied, (), TOTAL.with_(ties="fewest")).collect()] == [4]


def test_placebo_years_show_no_loss(spark):
    """Made-up daily effort with a dip in the shock year only."""
    rng = np.random.default_rng(2)
    days = pd.date_range("2018-01-01", "2022-12-31")
    dip = (days.year == 2020) & (days.dayofyear >= 83) & (days.dayofyear < 123)
    kwh = 100 + rng.normal(0, 1, len(days)) - 60 * dip
    daily = spark.createDataFrame(pd.DataFrame({"yday": days.dayofyear, "year": days.year, "hours": kwh, "kwh": kwh}))
    found = {r.shock_year: r for r in placebo_recovery(daily).collect()}
    assert sorted(found) == [2018, 2019, 2020, 2021, 2022]
    assert found[2020].missing_effort == pytest.approx(60 * 40, rel=0.1) and found[2020].loss_rank == 1
    assert all(abs(r.missing_effort) < 150 for y, r in found.items() if y != 2020)
    assert sorted(r.loss_rank for r in found.values()) == [1, 2, 3, 4, 5]


def test_loss_uncertainty_matches_dense(spark):
    config = FLEET.with_(ties="fewest", band_width=1.96)
    panel = _synthetic_panel(spark, by="species_group")
    study = mdl.fit_panel(panel, ("species_group",), config)
    knots = {(r.species_group, r.prepost, r.knots): np.array(r.knot_values) for r in study.knots.collect()}
    best = {r.species_group: r.knots for r in study.best.where("prepost = 'post'").collect()}
    rows = panel.where("event NOT BETWEEN -3 AND 4 AND prepost = 'post'").toPandas()
    found = rec.loss_uncertainty(study, config).collect()
    assert len(found) == 2
    for r in found:
        side = rows[rows["species_group"] == r.species_group]
        t = knots[r.species_group, "post", best[r.species_group]]
        ref = np_fit(side, t, intercept=False)
        diff = side[side["lockdown"] == "Difference"]
        x = np_design(diff, t, intercept=False)[:, ref["keep"]]
        s, fit, se = x.sum(0), x @ ref["beta"], np.sqrt(np.einsum("ij,jk,ik->i", x, ref["v"], x))
        assert r.missing_effort == pytest.approx(-fit.sum(), rel=1e-6) and r.missing_se == pytest.approx(math.sqrt(s @ ref["v"] @ s), rel=1e-4)
        assert r.missing_high - r.missing_low == pytest.approx(2 * 1.96 * r.missing_se)
        days = [diff["yday"][fit + k * se >= 0].min() for k in (1.96, -1.96)]
        assert [r.return_earliest, r.return_latest] == [None if pd.isna(d) else d for d in days]


def test_short_series_get_no_candidates(spark):
    panel = _synthetic_panel(spark, by="vessel_rnpa").where("vessel_rnpa = 'a' OR event BETWEEN 5 AND 7")
    study = mdl.fit_panel(panel, ("vessel_rnpa",), FLEET.with_(min_side_rows=10))
    sides = {(r.vessel_rnpa, r.prepost) for r in study.knots.select("vessel_rnpa", "prepost").distinct().collect()}
    assert ("b", "post") not in sides and ("a", "post") in sides


@pytest.mark.parametrize("config", [TOTAL, FLEET], ids=["intercept", "arm dummies"])
def test_fit_step_design_equals_spark_design(spark, config):
    panel = _synthetic_panel(spark)
    knots = mdl.spline_knots(panel, (), config)
    design = mdl.design_rows(panel, knots, (), config).toPandas()
    rank = {a: i for i, a in enumerate(ARMS)}
    for (side, k), g in design.groupby(["prepost", "knots"]):
        t = np.array(g["knot_values"].iloc[0])
        arm = g["lockdown"].map(rank).to_numpy()
        local = ols.interaction_design(ols.spline_basis(g["event"].to_numpy(), t), arm, config.intercept)
        spark_x = np.vstack(g["x"].to_numpy())
        assert local.shape == spark_x.shape
        assert np.allclose(local, spark_x, rtol=1e-12, atol=1e-12)
