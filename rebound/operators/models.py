"""Grouped restricted-cubic-spline regressions with panel Newey-West errors.

Every series (the pooled panel, one species group, one state or one vessel) is split into its
pre and post sides, and each side is fitted once per candidate knot count. Knots are Spark
aggregates. The fits shuffle each panel row once, beside one small row per candidate holding
its knots, and one Python call per side (through ``applyInPandas``) builds every candidate's
design and solves it; shipping Spark-built design arrays instead would move each row once per
candidate. A side holds at most three arms times
the days of one season, so the Python step is bounded per task while the number of series
(and therefore models) can grow without limit across the cluster. Predictions and their
standard errors are computed back in Spark from the design expressions, only for the chosen
candidates, row by row, so the n x n hat matrix is never formed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebound.config import ARM_LEVELS, StudyConfig, TOTAL
from rebound.functions.columns import join_on_keys, level_order, nan_to_null
from rebound.functions.splines import basis_expr, knots_expr
from rebound.operators import ols
from rebound.session import cut_lineage

# The per-model solver travels to Python workers by value, so executors need only NumPy.
cloudpickle.register_pickle_by_value(ols)


def side_rows(panel: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Panel rows that take part in the fits: everything outside the donut days."""
    if config.donut is None:
        return panel
    lo, hi = config.donut
    return panel.where(~F.col("event").between(lo, hi))


def spline_knots(panel: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    """One row per ``(*by, prepost, knots)`` candidate with its sorted distinct knot array.

    Knots use the event values of all the side's rows, arms stacked and repeats counted. The
    per-side value list is bounded by the season (three arms times its days).
    """
    sides = (
        side_rows(panel, config)
        .groupBy(*by, "prepost")
        .agg(F.sort_array(F.collect_list("event")).alias("_xs"))
        .where(F.size("_xs") >= max(config.min_side_rows, 1))
    )
    candidates = F.array(
        *[F.struct(F.lit(k).alias("knots"), knots_expr(F.col("_xs"), k).alias("knot_values")) for k in config.knot_counts]
    )
    return sides.select(*by, "prepost", F.inline(candidates))


def knots_long(knots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Knot table in long form: one row per knot with its 1-based index."""
    return knots.select(*by, "prepost", "knots", F.posexplode("knot_values").alias("_i", "knot")).select(
        *by, "prepost", "knots", (F.col("_i") + 1).cast("int").alias("knot_index"), "knot"
    )


def spline_basis(panel: DataFrame, knots: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    """Every fitted-side panel row crossed with the candidates of its side, with its basis."""
    rows = side_rows(panel, config)
    return join_on_keys(rows, knots, [*by, "prepost"]).withColumn(
        "basis", basis_expr(F.col("event"), F.col("knot_values"))
    )


def design_expr(config: StudyConfig) -> Column:
    """Full arm x spline interaction: ``[1 or No, Yes, Diff, B, Yes*B, Diff*B]``."""
    yes = (F.col("lockdown") == "Yes").cast("double")
    diff = (F.col("lockdown") == "Difference").cast("double")
    first = F.lit(1.0) if config.intercept else (F.col("lockdown") == "No").cast("double")
    b = F.col("basis")
    return F.concat(
        F.array(first, yes, diff),
        b,
        F.transform(b, lambda v: v * yes),
        F.transform(b, lambda v: v * diff),
    )


def design_rows(panel: DataFrame, knots: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    return spline_basis(panel, knots, by, config).withColumn("x", design_expr(config))


def _model_schema(by_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(
        by_fields
        + [
            T.StructField("prepost", T.StringType()),
            T.StructField("knots", T.IntegerType()),
            T.StructField("status", T.StringType()),
            T.StructField("nobs", T.LongType()),
            T.StructField("p", T.IntegerType()),
            T.StructField("rss", T.DoubleType()),
            T.StructField("tss", T.DoubleType()),
            T.StructField("n_times", T.IntegerType()),
            T.StructField("lag", T.IntegerType()),
            T.StructField("kept", T.ArrayType(T.IntegerType())),
            T.StructField("beta", T.ArrayType(T.DoubleType())),
            T.StructField("vcov", T.ArrayType(T.ArrayType(T.DoubleType()))),
        ]
    )


def _fitter(key_names: list[str], config: StudyConfig):
    arm_rank = {a: i for i, a in enumerate(ARM_LEVELS)}
    fields = ("status", "nobs", "p", "rss", "tss", "n_times", "lag", "kept", "beta", "vcov")
    tol, intercept = config.collinearity_tol, config.intercept
    lag, small_sample, every = config.hac_lag, config.hac_small_sample, config.covariance == "all"

    def fit_side(pdf: pd.DataFrame) -> pd.DataFrame:
        """All candidate models of one side of one series."""
        out = {k: [] for k in (*key_names, "knots", *fields)}
        is_candidate = pdf["knots"].notna().to_numpy()
        obs, candidates = pdf[~is_candidate], pdf[is_candidate].sort_values("knots")
        if obs.empty or candidates.empty:
            # Object columns, so Arrow can give the empty result its list-typed schema.
            return pd.DataFrame({k: pd.Series([], dtype=object) for k in out})
        first = {k: pdf[k].iloc[0] for k in key_names}
        arm = obs["lockdown"].map(arm_rank).to_numpy()
        event = obs["event"].to_numpy()
        order = np.lexsort((event, arm))  # fixed order: reproducible sums
        arm, event = arm[order], event[order]
        y = obs["kwh"].to_numpy(dtype=float)[order]

        def fit(knots, covariance: bool) -> dict:
            x = ols.interaction_design(ols.spline_basis(event, np.asarray(knots, dtype=float)), arm, intercept)
            return ols.fit_series(x, y, arm, event, tol, lag, small_sample, covariance)

        fits = [fit(knots, every) for knots in candidates["knot_values"]]
        if not every:
            for i in ols.lowest_aic(fits):
                fits[i] = fit(candidates["knot_values"].iloc[i], True)
        for k, res in zip(candidates["knots"], fits):
            for name in key_names:
                out[name].append(first[name])
            out["knots"].append(int(k))
            for name in fields:
                out[name].append(res[name])
        return pd.DataFrame(out)

    return fit_side


def fit_models(panel: DataFrame, knots: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    """One model row per ``(*by, prepost, knots)``: least squares of ``kwh`` on the design
    over rows with non-null ``kwh``, with kept columns, coefficients and HAC covariance (of the
    models with the lowest AIC of their side, unless the config asks for all).

    The fitted panel rows and the candidate rows of ``knots`` travel together, grouped by
    side, and one Python call fits every candidate of a side. The rows are hash-partitioned
    by side into an explicit number of partitions (at least the cluster's cores), so the fits
    spread over every core even when the panel is small in bytes and adaptive execution would
    otherwise pack it into a single task.
    """
    side = [*by, "prepost"]
    by_fields = [panel.schema[c] for c in by]
    spark = panel.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = (
        side_rows(panel, config)
        .where(F.col("kwh").isNotNull())
        .select(
            *side,
            F.col("event").cast("int").alias("event"),
            "lockdown",
            "kwh",
            F.lit(None).cast("int").alias("knots"),
            F.lit(None).cast("array<double>").alias("knot_values"),
        )
    )
    candidates = knots.select(
        *side,
        F.lit(None).cast("int").alias("event"),
        F.lit(None).cast("string").alias("lockdown"),
        F.lit(None).cast("double").alias("kwh"),
        F.col("knots").cast("int").alias("knots"),
        F.col("knot_values").cast("array<double>").alias("knot_values"),
    )
    return (
        rows.unionByName(candidates)
        .repartition(parts, *side)
        .groupBy(*side)
        .applyInPandas(_fitter(side, config), _model_schema(by_fields))
    )


def model_statistics(models: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """AIC, sigma and adjusted R^2 of each model (null when the model could not be fitted).

    A perfect fit (RSS = 0) gets an AIC of minus infinity explicitly.
    """
    n = F.col("nobs").cast("double")
    p = F.col("p").cast("double")
    rss = F.col("rss")
    ok = (F.col("status") == "ok") & rss.isNotNull()
    intercept = 1.0 if config.intercept else 0.0
    aic = F.when(ok & (rss == 0), F.lit(-math.inf)).when(
        ok, n * (F.log(F.lit(2 * math.pi) * rss / n) + 1) + 2 * p
    )
    return models.withColumns(
        {
            "AIC": aic,
            "sigma": F.when(ok, F.sqrt(rss / (n - p))),
            "adj_r_squared": F.when(
                ok, F.lit(1.0) - F.try_divide(rss, F.col("tss")) * (n - F.lit(intercept)) / (n - p)
            ),
        }
    )


def compare_models(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """AIC relative to the side's best: ``deltaAIC = AIC_ref - AIC`` and ``AIC_w = exp(deltaAIC/2)``."""
    w = Window.partitionBy(*by, "prepost")
    ref = F.min("AIC").over(w)
    delta = F.when(F.col("AIC") == F.col("AIC_ref"), F.lit(0.0)).otherwise(F.col("AIC_ref") - F.col("AIC"))
    return (
        stats.withColumn("AIC_ref", ref)
        .withColumn("deltaAIC", delta)
        .withColumn("AIC_w", F.exp(F.col("deltaAIC") / 2))
    )


def best_models(stats: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    """Every model whose AIC equals its side's minimum, or of these the one with the fewest knots
    if the config says so; null AIC is never chosen."""
    order = [F.asc("AIC"), F.asc("knots")] if config.ties == "fewest" else [F.asc("AIC")]
    w = Window.partitionBy(*by, "prepost").orderBy(*order)
    return (
        stats.where(F.col("AIC").isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def hac_covariance(models: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Covariance matrices in long form, indices 1-based over the kept design columns."""
    rows = models.where(F.col("vcov").isNotNull()).select(
        *by, "prepost", "knots", F.posexplode("vcov").alias("_r", "_row")
    )
    return rows.select(
        *by, "prepost", "knots",
        (F.col("_r") + 1).cast("int").alias("row_index"),
        F.posexplode("_row").alias("_c", "cov"),
    ).select(*by, "prepost", "knots", "row_index", (F.col("_c") + 1).cast("int").alias("col_index"), "cov")


def dot(a: Column, b: Column) -> Column:
    """Dot product of two arrays of numbers."""
    return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda acc, v: acc + v)


def predict(design: DataFrame, models: DataFrame, by: Sequence[str] = (), width: float = 1.0) -> DataFrame:
    """In-sample fit ``x.beta``, its standard error ``sqrt(x'Vx)`` and a band of ``width`` standard
    errors to each side, for every design row of a chosen model, including rows left out of the fit
    because their ``kwh`` is null."""
    chosen = models.select(*by, "prepost", "knots", "kept", "beta", "vcov")
    joined = join_on_keys(design, chosen, [*by, "prepost", "knots"])
    xk = F.transform(F.col("kept"), lambda i: F.col("x")[i])
    fit = dot(xk, F.col("beta"))
    vx = F.transform(F.col("vcov"), lambda row: dot(row, xk))
    quad = dot(xk, vx)
    se = F.when(F.col("vcov").isNotNull(), F.sqrt(F.greatest(quad, F.lit(0.0))))
    return joined.withColumns({"fit": nan_to_null(fit), "se_fit_hac": nan_to_null(se)}).withColumns(
        {
            "lwr_hac": F.col("fit") - width * F.col("se_fit_hac"),
            "upr_hac": F.col("fit") + width * F.col("se_fit_hac"),
        }
    )


PANEL_COLUMNS = ("event", "yday", "lockdown", "prepost", "grp", "hours", "hours_sd", "kwh", "kwh_sd")
COMPARISON_COLUMNS = ("prepost", "knots", "adj_r_squared", "sigma", "nobs", "AIC", "AIC_ref", "deltaAIC", "AIC_w")
FIT_COLUMNS = ("knots", "fit", "se_fit_hac", "lwr_hac", "upr_hac")


@dataclass
class SplineStudy:
    """The fitted spline study of one panel: candidates, models, choice and fitted curves."""

    by: tuple[str, ...]
    knots: DataFrame
    models: DataFrame
    comparison: DataFrame
    best: DataFrame
    fitted: DataFrame
    # Design rows of every candidate (one row per series, side, knot count and panel row).
    design: DataFrame | None = None

    def knot_table(self) -> DataFrame:
        return knots_long(self.knots, self.by)

    def comparison_table(self) -> DataFrame:
        return self.comparison.select(*self.by, *COMPARISON_COLUMNS)

    def best_table(self) -> DataFrame:
        return self.best.select(*self.by, "prepost", "knots", "AIC")

    def covariance_table(self) -> DataFrame:
        return hac_covariance(self.models, self.by)

    def candidate_curves(self, prepost: str = "post") -> DataFrame:
        """Fitted curves of every candidate model of one side, not only the AIC-best."""
        side = F.col("prepost") == prepost
        models = self.models.where(side)
        return predict(self.design.where(side), models, self.by).select(*self.by, *PANEL_COLUMNS, *FIT_COLUMNS)


def fit_panel(panel: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> SplineStudy:
    """Knots, candidate fits, AIC comparison, best models and fitted curves of a panel.

    The panel and the model table each feed several later steps, so both are materialised
    once in the checkpoint folder (when the session names one).
    """
    by = tuple(by)
    panel = cut_lineage(panel)
    knots = spline_knots(panel, by, config)
    models = cut_lineage(model_statistics(fit_models(panel, knots, by, config), config))
    comparison = compare_models(models, by)
    best = best_models(models, by, config)
    model_keys = [*by, "prepost", "knots"]
    chosen = join_on_keys(knots, best.select(*model_keys), model_keys, "left_semi")
    fitted = predict(design_rows(panel, chosen, by, config), best, by, config.band_width).select(*by, *PANEL_COLUMNS, *FIT_COLUMNS)
    return SplineStudy(by, knots, models, comparison, best, fitted, design_rows(panel, knots, by, config))


def arm_order(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows sorted by key, side, arm level order and event (for display)."""
    return df.orderBy(*by, level_order("prepost", ("pre", "post")), level_order("lockdown", ARM_LEVELS), "event")


__all__ = [
    "SplineStudy",
    "arm_order",
    "best_models",
    "compare_models",
    "design_rows",
    "fit_models",
    "fit_panel",
    "hac_covariance",
    "knots_long",
    "model_statistics",
    "predict",
    "spline_basis",
    "spline_knots",
]
