"""How unusual the shock year's loss is among the other years."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL
from rebound.operators.models import fit_panel
from rebound.operators.panel import panel
from rebound.operators.recovery import recovery_from_fit


def placebo_panels(daily: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    """The panel of each study year taken for the shock year, with that year as ``shock_year``.

    Years align by day number. The real shock year is never a control. ``daily`` has daily effort.
    """
    lo, hi = config.years
    tables = []
    for year in range(lo, hi + 1):
        as_if = config.with_(shock_date=dt.date(year, 1, 1) + dt.timedelta(config.shock_yday - 1))
        rows = daily.where((F.col("year") == year) | (F.col("year") != config.treated_year))
        tables.append(panel(rows, by, as_if).select(F.lit(year).alias("shock_year"), "*"))
    return functools.reduce(DataFrame.unionByName, tables)


def placebo_recovery(daily: DataFrame, by: Sequence[str] = (), config: StudyConfig = TOTAL) -> DataFrame:
    """Recovery metrics of every placebo panel, with the place of its loss among all years.

    If other years come close to the shock year's loss, chance explains that as well. All years are
    fitted together, each as a series of its own.
    """
    keys = ["shock_year", *by]
    found = recovery_from_fit(fit_panel(placebo_panels(daily, by, config), keys, config).fitted, keys, config)
    rank = F.rank().over(Window.partitionBy(*by).orderBy(F.desc_nulls_last("missing_effort")))
    return found.withColumn("loss_rank", F.when(F.col("missing_effort").isNotNull(), rank).cast("int"))
