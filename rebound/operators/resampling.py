"""How far the return day and the lost effort move when the days after the shock fall out differently."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebound.config import StudyConfig, TOTAL
from rebound.functions.columns import join_on_keys
from rebound.operators.models import SplineStudy
from rebound.operators.ols import spline_basis

SPREAD = "return_date int, return_low int, return_high int, share_returned double, missing_effort double, missing_se double, missing_low double, missing_high double"
# Largest share of an error that may come from the day before, and days after which the first one no longer matters.
MOST_SHARED, WARM_UP = 0.95, 60


def resampled_curves(event: np.ndarray, kwh: np.ndarray, knots: np.ndarray, block: int, times: int, rng: np.random.Generator) -> np.ndarray | None:
    """Fitted curves, one per row, of series made from the fit of ``kwh`` and its own errors in another order.

    What each error shares with that of the day before is taken out, the rest is drawn in runs of ``block`` days, and
    the shared part is put back (post-blackening, Davison and Hinkley 1997). Both parts are corrected for what the
    fit took out of them. Days without a value get a place on the curve but no part in the fit. None if
    there are too few values for the curve's coefficients.
    """
    design = np.column_stack([np.ones(len(event)), spline_basis(event, knots)])
    design /= np.linalg.norm(design, axis=0).clip(1e-300)
    known = ~np.isnan(kwh)
    n, rank = known.sum(), np.linalg.matrix_rank(design[known]) if known.any() else 0
    if n <= rank + 2:
        return None
    solve = np.linalg.pinv(design[known])
    fit = design[known] @ (solve @ kwh[known])
    errors = kwh[known] - fit
    # A fit makes errors look less alike than they are: by (rank + (rank + 2) * shared) / n.
    shared = errors[1:] @ errors[:-1] / max(errors @ errors, 1e-300)
    shared = np.clip((n * shared + rank) / (n - rank - 2), -MOST_SHARED, MOST_SHARED)
    news = (errors[1:] - shared * errors[:-1]) * np.sqrt(n / (n - rank))
    # All runs of days, less the mean at each place in a run: days near the ends are in fewer runs.
    runs = np.lib.stride_tricks.sliding_window_view(news, min(block, n - 1))
    runs = runs - runs.mean(0)
    needed = n + WARM_UP
    drawn = runs[rng.integers(0, len(runs), (times, -(-needed // runs.shape[1])))].reshape(times, -1)[:, :needed]
    for day in range(1, needed):
        drawn[:, day] += shared * drawn[:, day - 1]
    return (fit + drawn[:, WARM_UP:]) @ solve.T @ design.T


def recovery_spread(study: SplineStudy, config: StudyConfig = TOTAL, block: int = 7, times: int = 2000) -> DataFrame:
    """Return day and lost effort of each series' best models, with the range that holds 95 % of resampled series.

    Unlike bands around the curve, the range follows the return day itself. ``return_high`` is null if more than
    2.5 % of the resampled series don't return before the season ends, and ``return_low`` if more than 97.5 % don't.
    ``share_returned`` is the share that does. Ranges are null where there are too few days for the model.
    Each series is drawn from its own key, so a repeated task gives the same result. A call holds the days
    after the shock of one series.
    """
    keys = [*study.by, "knots"]
    rows = study.fitted.where((F.col("grp") == "Diff") & (F.col("prepost") == "post")).select(*keys, "prepost", "event", "yday", "kwh", "fit")
    rows = join_on_keys(rows, study.knots, ["prepost", *keys]).select(*keys, "event", "yday", "kwh", "fit", "knot_values")
    schema = T.StructType([rows.schema[k] for k in keys] + T.StructType.fromDDL(SPREAD).fields)
    first = -np.inf if config.return_after_event is None else config.return_after_event

    def spread(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("event")
        event, yday = days.event.to_numpy(float), days.yday.to_numpy(float)

        def return_days(curves: np.ndarray) -> np.ndarray:  # infinite for those that don't return
            return np.where((curves >= 0) & (event > first), yday, np.inf).min(1)

        whole = lambda day: int(day) if np.isfinite(day) else None
        fit = days.fit.to_numpy(float)
        found = {"return_date": whole(return_days(fit[None])[0]), "missing_effort": -np.nansum(fit)}
        rng = np.random.default_rng(zlib.crc32(repr([str(k) for k in key]).encode()))
        curves = resampled_curves(event, days.kwh.to_numpy(float), np.array(days.knot_values.iloc[0], float), block, times, rng)
        if curves is not None:
            back, lost = return_days(curves), -curves.sum(1)
            low, high = np.quantile(back, [0.025, 0.975], method="inverted_cdf")
            found |= {"return_low": whole(low), "return_high": whole(high), "share_returned": np.isfinite(back).mean(), "missing_se": lost.std(ddof=1)}
            found["missing_low"], found["missing_high"] = np.quantile(lost, [0.025, 0.975])
        return pd.DataFrame([dict(zip(keys, key)) | found], columns=schema.names)

    return rows.groupBy(*keys).applyInPandas(spread, schema)
