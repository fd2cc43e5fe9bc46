"""A recovery study over one set of inputs, and its staged end-to-end run.

``Study`` wires the operators together: every attribute is a DataFrame plan, and only the
tables that feed several later steps are written once when first used. ``run_study`` executes
the stages in order,
writes each one as a stage table that readers only see complete, and after a stop goes on at the
first unfinished stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rebound.config import FLEET, TOTAL, StudyConfig
from rebound.operators import activity as act
from rebound.operators import effort as eff
from rebound.operators import landings as land
from rebound.operators import models as mdl
from rebound.operators import panel as pnl
from rebound.operators import recovery as rec
from rebound.operators import vessels as ves
from rebound.session import cut_lineage
from rebound.sources import stages
from rebound.sources.tables import STUDY_TABLES, read_inputs, table_files


class Study:
    """Plans of one study over ``pings``, ``registry`` and ``raw_landings``.

    The vessel-day table, the landings and the classified vessels each feed several later
    steps, so with ``materialize=True`` each is written once to the checkpoint folder when
    first used (see ``cut_lineage``); the reports are then scanned once per study, not once
    per consumer. Everything else stays a lazy plan.
    """

    def __init__(
        self,
        pings: DataFrame,
        registry: DataFrame,
        raw_landings: DataFrame,
        config: StudyConfig = TOTAL,
        materialize: bool = True,
    ):
        self.pings = pings
        self.registry = registry
        self.raw_landings = raw_landings
        self.config = config
        self._keep = cut_lineage if materialize else (lambda df: df)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, root: str, config: StudyConfig = TOTAL, materialize: bool = True
    ) -> "Study":
        return cls(*read_inputs(spark, root), config=config, materialize=materialize)

    @cached_property
    def moving(self) -> DataFrame:
        return act.moving_pings(self.pings, self.config)

    @cached_property
    def activity(self) -> DataFrame:
        return self._keep(act.daily_activity(self.pings, self.config))

    @cached_property
    def eligible(self) -> DataFrame:
        return ves.eligible_vessels(self.registry, self.config)

    @cached_property
    def landings(self) -> DataFrame:
        return self._keep(land.clean_landings(self.raw_landings, self.activity, self.config))

    @cached_property
    def resolved(self) -> DataFrame:
        return ves.resolved_permits(self.eligible, self.landings, self.config)

    @cached_property
    def vessels(self) -> DataFrame:
        return self._keep(ves.classify_vessels(self.eligible, self.landings, self.config))

    @cached_property
    def joined(self) -> DataFrame:
        return eff.vessel_day_effort(self.activity, self.vessels)

    def joined_for(self, by: Sequence[str] = ()) -> DataFrame:
        """The vessel-day join, carrying any grouping column of ``by`` it lacks."""
        missing = [c for c in by if c not in self.joined.columns]
        return eff.vessel_day_effort(self.activity, self.vessels, missing) if missing else self.joined

    def daily_effort(self, by: Sequence[str] = (), kwh_mode: str = "reference") -> DataFrame:
        return eff.daily_effort(self.joined_for(by), by, self.config.with_(kwh_mode=kwh_mode))

    def panel(self, by: Sequence[str] = (), config: StudyConfig = TOTAL, kwh_mode: str = "reference") -> DataFrame:
        cfg = config.with_(kwh_mode=kwh_mode)
        return pnl.panel(eff.daily_sums(self.joined_for(by), by, cfg), by, cfg)

    def fits(self, by: Sequence[str] = (), config: StudyConfig = TOTAL, kwh_mode: str = "reference") -> mdl.SplineStudy:
        return mdl.fit_panel(self.panel(by, config, kwh_mode), by, config)


@dataclass
class StudyRun:
    """Where a staged run lives and what it produced."""

    work_dir: str
    recovery_total: DataFrame
    recovery_fleet: DataFrame
    stages_run: list[str]


# Stage order of a full run: (layer, name, partition columns).
STAGES = (
    ("raw", "daily_activity", ("year",)),
    ("raw", "eligible_vessels", ()),
    ("processed", "landings", ()),
    ("processed", "vessels", ()),
    ("processed", "panel_total", ()),
    ("processed", "panel_fleet", ()),
    ("output", "fitted_total", ()),
    ("output", "fitted_fleet", ()),
    ("output", "recovery_total", ()),
    ("output", "recovery_fleet", ()),
)


def run_study(
    spark: SparkSession,
    root: str,
    work_dir: str,
    by: Sequence[str] = ("species_group",),
    stop_after: str | None = None,
) -> StudyRun:
    """Run the whole study from the input folder ``root``, staging every step in ``work_dir``.

    Each stage reads its inputs from the stage tables before it. A run that stopped goes on at its
    first unfinished stage, if the input files are still the same. Otherwise all stages run
    again, and each replaces its version before once it is complete. ``stop_after`` ends the
    run after the named stage.
    """
    pings, registry, raw_landings = read_inputs(spark, root)
    inputs = stages.fingerprint(spark, [f for name in STUDY_TABLES for f in table_files(spark, root, name)])
    began = stages.begin_run(spark, work_dir, inputs)

    def load(layer: str, name: str) -> DataFrame:
        return stages.load_stage(spark, work_dir, layer, name)

    def build(name: str) -> DataFrame:
        if name == "daily_activity":
            return act.daily_activity(pings, TOTAL)
        if name == "eligible_vessels":
            return ves.eligible_vessels(registry, TOTAL)
        if name == "landings":
            return land.clean_landings(raw_landings, load("raw", "daily_activity"), TOTAL)
        if name == "vessels":
            return ves.classify_vessels(load("raw", "eligible_vessels"), load("processed", "landings"), TOTAL)
        if name in ("panel_total", "panel_fleet"):
            group = () if name == "panel_total" else tuple(by)
            cfg = TOTAL if name == "panel_total" else FLEET
            joined = eff.vessel_day_effort(load("raw", "daily_activity"), load("processed", "vessels"))
            return pnl.panel(eff.daily_sums(joined, group, cfg), group, cfg)
        if name in ("fitted_total", "fitted_fleet"):
            group = () if name == "fitted_total" else tuple(by)
            cfg = TOTAL if name == "fitted_total" else FLEET
            panel_name = "panel_total" if name == "fitted_total" else "panel_fleet"
            return mdl.fit_panel(load("processed", panel_name), group, cfg).fitted
        if name == "recovery_total":
            return rec.recovery_from_fit(load("output", "fitted_total"), (), TOTAL)
        if name == "recovery_fleet":
            return rec.recovery_from_fit(load("output", "fitted_fleet"), tuple(by), FLEET)
        raise KeyError(name)

    ran: list[str] = []
    for layer, name, parts in STAGES:
        if not stages.stage_done(spark, work_dir, layer, name, since=began):
            stages.save_stage(build(name), work_dir, layer, name, parts)
            ran.append(name)
        if stop_after == name:
            break
    done = all(stages.stage_done(spark, work_dir, layer, name, since=began) for layer, name, _ in STAGES)
    if done:
        stages.end_run(spark, work_dir, began, inputs)
    return StudyRun(
        work_dir=work_dir,
        recovery_total=load("output", "recovery_total") if done else None,
        recovery_fleet=load("output", "recovery_fleet") if done else None,
        stages_run=ran,
    )
