"""Recovery metrics and chart-ready tables.

All metrics read the post-shock rows of the Difference curve (treated minus control).
``return_date`` is the first day number at which the curve is back at or above zero (it need
not stay there), ``duration`` counts days from ``origin_day`` and ``missing_effort`` is minus
the sum of the curve over the whole post side, so later surplus offsets the loss. Each metric
is one conditional aggregate per series; per-series results join back by key, and the pooled
study (no key) reads its one-row result as a scalar subquery instead of a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL
from rebound.functions.columns import cap_day, join_on_keys, series_key
from rebound.operators.models import SplineStudy, dot

RECOVERY_COLUMNS = ("return_date", "duration", "missing_effort", "mean_missing")


def recovery_metrics(
    curve: DataFrame,
    value: str,
    by: Sequence[str] = (),
    config: StudyConfig = TOTAL,
    min_event: int | None = None,
) -> DataFrame:
    """Return day, duration, lost effort and mean daily loss per ``by`` from a post-side
    Difference curve held in column ``value`` (a fit or an observed difference).

    ``config.return_after_event`` requires ``event`` above it for a day to count as a return;
    ``min_event`` drops earlier rows altogether. A series that never returns keeps its row with
    null return day, duration and mean loss.
    """
    rows = curve.where((F.col("grp") == "Diff") & (F.col("prepost") == "post"))
    if min_event is not None:
        rows = rows.where(F.col("event") >= min_event)
    returned = F.col(value) >= 0
    if config.return_after_event is not None:
        returned = returned & (F.col("event") > config.return_after_event)
    agg = rows.groupBy(*by).agg(
        F.min(F.when(returned, F.col("yday"))).cast("int").alias("return_date"),
        (-F.sum(value)).alias("missing_effort"),
    )
    duration = (F.col("return_date") - F.lit(config.origin_day)).cast("int")
    return agg.select(
        *by,
        "return_date",
        duration.alias("duration"),
        "missing_effort",
        F.try_divide(F.col("missing_effort"), duration.cast("double")).alias("mean_missing"),
    )


def recovery_from_fit(fitted: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    return recovery_metrics(fitted, "fit", by, config)


def recovery_sensitivity(study: SplineStudy, config: StudyConfig = TOTAL) -> DataFrame:
    """Recovery metrics of every post-side candidate knot count, beside its AIC.

    The chosen model is one candidate among several, and the return day can move with it;
    this table shows by how much. ``chosen`` marks the candidates the study keeps (the
    side's lowest AIC, ties kept). A candidate that could not be fitted keeps its row with
    its status and null metrics.
    """
    by = list(study.by)
    keys = [*by, "knots"]
    metrics = recovery_metrics(study.candidate_curves("post"), "fit", keys, config)
    models = study.comparison.where(F.col("prepost") == "post").select(
        *keys,
        "status",
        "AIC",
        "deltaAIC",
        F.coalesce(F.col("AIC") == F.col("AIC_ref"), F.lit(False)).alias("chosen"),
    )
    return join_on_keys(models, metrics, keys, "left").select(
        *keys, "status", "AIC", "deltaAIC", "chosen", *RECOVERY_COLUMNS
    )


def loss_uncertainty(study: SplineStudy, config: StudyConfig = TOTAL) -> DataFrame:
    """Lost effort with its standard error and band, and the earliest and latest day of return that the
    bands of the fitted curve allow. Bands are ``config.band_width`` standard errors wide to each side.

    The loss is minus the sum of fitted values, so its variance is ``s'Vs`` with ``s`` the sum of the
    design rows.
    """
    by, width = list(study.by), config.band_width
    after = (F.col("grp") == "Diff") & (F.col("prepost") == "post")
    keys = [*by, "prepost", "knots"]
    models = study.best.select(*keys, "kept", "vcov")
    rows = join_on_keys(study.design.where(after), models, keys)
    kept = rows.select(*by, "vcov", F.transform("kept", lambda i: F.col("x")[i]).alias("x"))
    # At most one row per day of the season.
    sums = kept.groupBy(*by).agg(F.first("vcov").alias("vcov"), F.collect_list("x").alias("x"))
    add = lambda a, b: F.zip_with(a, b, lambda u, v: u + v)
    zeros = F.transform(F.col("x")[0], lambda _: F.lit(0.0))
    sums = sums.withColumn("s", F.aggregate("x", zeros, add))
    variance = dot(F.col("s"), F.transform("vcov", lambda row: dot(row, F.col("s"))))
    errors = sums.select(*by, F.sqrt(F.greatest(variance, F.lit(0.0))).alias("missing_se"))
    curve = study.fitted.where(after).groupBy(*by).agg(
        (-F.sum("fit")).alias("missing_effort"),
        F.min(F.when(F.col("upr_hac") >= 0, F.col("yday"))).cast("int").alias("return_earliest"),
        F.min(F.when(F.col("lwr_hac") >= 0, F.col("yday"))).cast("int").alias("return_latest"),
    )
    loss, error = F.col("missing_effort"), width * F.col("missing_se")
    return join_on_keys(curve, errors, by, "left").select(
        *by, "missing_effort", "missing_se", (loss - error).alias("missing_low"), (loss + error).alias("missing_high"),
        "return_earliest", "return_latest",
    )


def recovery_observed(panel: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    """Model-free metrics from the observed Difference rows (null differences left out);
    the donut days are dropped as in the fits."""
    rows = panel.where(F.col("kwh").isNotNull())
    min_event = config.donut[1] + 1 if config.donut is not None else None
    return recovery_metrics(rows, "kwh", by, config, min_event=min_event)


def _attach(df: DataFrame, metrics: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Add metric columns to every row: a left join by key, or scalar subqueries when the
    metrics are a single global row."""
    if by:
        return join_on_keys(df, metrics.select(*by, *cols), by, "left")
    return df.withColumns({c: metrics.select(c).scalar() for c in cols})


def deficit_region(fitted: DataFrame, metrics: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    """Difference-curve rows from ``origin_day`` to the return day: the shaded loss region.

    With ``deficit_negative_only`` only rows with ``fit <= 0`` count and a series that never
    returns runs to the season end; otherwise a series without return has no rows.
    """
    rows = _attach(fitted.where(F.col("grp") == "Diff"), metrics, by, ["return_date"])
    last_day = config.season[1]
    if config.deficit_negative_only:
        end: Column = cap_day("return_date", last_day)
        keep = (F.col("fit") <= 0) & (F.col("yday") >= config.origin_day) & (F.col("yday") <= end)
    else:
        keep = F.col("yday").between(F.lit(config.origin_day), F.col("return_date"))
    return rows.where(keep).select(*by, "event", "yday", "prepost", "knots", "fit")


def figure_series(fitted: DataFrame, metrics: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    """Chart-ready rows: series and facet labels, observed effort with a one-sd band on control
    rows, the fitted band, the shock marker and the series' return day."""
    rows = _attach(fitted, metrics, by, ["return_date"])
    return rows.select(
        *by,
        "event",
        "yday",
        "lockdown",
        "prepost",
        "knots",
        series_key("lockdown", "prepost").alias("series"),
        F.col("grp").alias("facet"),
        "kwh",
        (F.col("kwh") - F.col("kwh_sd")).alias("kwh_low"),
        (F.col("kwh") + F.col("kwh_sd")).alias("kwh_high"),
        "fit",
        "lwr_hac",
        "upr_hac",
        F.lit(config.origin_day).cast("int").alias("shock_day"),
        F.col("return_date").cast("int").alias("return_date"),
    )
