"""How the recovery looked at earlier dates, from the reports received by then."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.config import FLEET, StudyConfig
from rebound.functions.columns import calendar_parts
from rebound.operators import effort as eff
from rebound.operators import landings as land
from rebound.operators import vessels as ves
from rebound.operators.activity import ACTIVITY_COLUMNS, moving_pings
from rebound.operators.models import fit_panel
from rebound.operators.panel import panel
from rebound.operators.recovery import recovery_from_fit
from rebound.session import cut_lineage


def compute_vintages(
    pings: DataFrame,
    registry: DataFrame,
    raw_landings: DataFrame,
    months: Iterable[int],
    by: tuple[str, ...] = ("species_group",),
    config: StudyConfig = FLEET,
) -> DataFrame:
    """``as_of`` and the recovery metrics per group at the start of each of ``months`` of the shock year.

    Reports are read once and summed by vessel, day and the first vintage that has them; a vintage
    adds up what it and those before it have. All vintages are fitted together, each as a series of
    its own. Days from ``as_of`` on lie ahead of a vintage and are left out.
    """
    dates = [dt.date(config.treated_year, month, 1) for month in months]
    starts = [dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) for d in dates]
    known_from = functools.reduce(
        lambda rest, i: F.when(F.col("received_at") < F.lit(starts[i]), i).otherwise(rest), reversed(range(len(dates))), F.lit(None)
    )
    moving = moving_pings(pings.where(F.col("received_at") < F.lit(starts[-1])), config)
    sums = cut_lineage(
        moving.groupBy("date", "vessel_rnpa", known_from.cast("int").alias("known_from")).agg(F.sum("hours").alias("hours"))
    )
    eligible = cut_lineage(ves.eligible_vessels(registry, config))
    panels = []
    for i, as_of in enumerate(dates):
        days = sums.where(F.col("known_from") <= i).groupBy("date", "vessel_rnpa").agg(F.sum("hours").alias("hours"))
        activity = cut_lineage(calendar_parts(days).select(*ACTIVITY_COLUMNS))
        landings = cut_lineage(land.clean_landings(raw_landings, activity, config))
        joined = eff.vessel_day_effort(activity, ves.classify_vessels(eligible, landings, config))
        rows = panel(eff.daily_sums(joined, by, config), by, config).where(F.col("yday") < as_of.timetuple().tm_yday)
        panels.append(cut_lineage(rows.select(F.lit(as_of).alias("as_of"), "*")))
    keys = ("as_of", *by)
    return recovery_from_fit(fit_panel(functools.reduce(DataFrame.unionByName, panels), keys, config).fitted, keys, config)
