"""Named jobs of the study, each a function of ``(spark, root)`` returning a DataFrame.

``root`` is a folder holding the input tables ``pings``, ``registry`` and ``raw_landings``
as Parquet. Jobs whose result is a stage of the study (the vessel-day table, eligible
vessels, landings, classified vessels, both panels and both fitted tables) also write it as
a stage table under the session's checkpoint folder, in place of the version before, and
return the written table.

Presets: "total" pools every classified vessel; "fleet" splits by species group, removes
the eight days around the shock before fitting and counts an absent arm as zero; "by state"
and "by vessel" use the fleet presets over many small series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.config import FLEET, SERIES, TOTAL
from rebound.functions.columns import join_on_keys
from rebound.operators import activity as act
from rebound.operators import changes as chg
from rebound.operators import effort as eff
from rebound.operators import feed
from rebound.operators import landings as land
from rebound.operators import models as mdl
from rebound.operators import panel as pnl
from rebound.operators import recovery as rec
from rebound.operators import reports as rep
from rebound.operators import trips as trp
from rebound.operators import vessels as ves
from rebound.operators.breaks import effort_breaks
from rebound.operators.controls import fitted_control
from rebound.operators.influence import vessel_influence
from rebound.operators.patterns import return_patterns as vessel_patterns
from rebound.operators.placebo import placebo_recovery
from rebound.operators.pooling import port_change
from rebound.operators.resampling import recovery_spread
from rebound.operators.same_vessels import same_vessel_effect as weekly_effect
from rebound.plans.feed_versions import publish_versions, version_changes
from rebound.plans.merge import merge_backlog, read_vessel_days
from rebound.plans.study import Study, run_study
from rebound.session import cut_lineage, job_folder
from rebound.plans.vintages import compute_vintages
from rebound.sources import stages
from rebound.sources.tables import catalog_name, conform, read_inputs, read_table, table_path

GROUP = ("species_group",)
STATE = ("state",)
PORT = ("vessel_home_port",)
VESSEL = ("vessel_rnpa",)


def _study(spark: SparkSession, root: str) -> Study:
    return Study.from_folder(spark, root)


def _single_use(spark: SparkSession, root: str) -> Study:
    """A study for jobs that read the vessel-day table once: it stays a plan, not a write."""
    return Study.from_folder(spark, root, materialize=False)


def _staged(spark: SparkSession, root: str, df: DataFrame, layer: str, name: str, parts=()) -> DataFrame:
    """Write ``df`` as the new version of a stage over the inputs at ``root``, and return it."""
    home = job_folder(spark, "stages", root)
    stages.save_stage(df, home, layer, name, parts)
    return stages.load_stage(spark, home, layer, name)


# -- vessel-day activity ------------------------------------------------------------------


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Hours of moving activity per vessel and UTC day, staged partitioned by year."""
    return _staged(spark, root, _single_use(spark, root).activity, "raw", "daily_activity", ("year",))


def moving_pings(spark: SparkSession, root: str) -> DataFrame:
    """Reports of moving vessels in the study years, each with its UTC date."""
    return _study(spark, root).moving


def daily_activity_merge(spark: SparkSession, root: str) -> DataFrame:
    """The lasting vessel-day table, after merging all that has arrived since the last call into it.

    Returns the same rows as ``daily_activity``. The feed at ``root`` must only grow.
    """
    table = f"{job_folder(spark, 'daily_activity_merge', root)}/vessel_days"
    merge_backlog(spark, read_table(spark, root, "pings"), table)
    return read_vessel_days(spark, table)


def tracked_vessels(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct keys of vessels with tracked activity, with their position."""
    return act.tracked_vessels(_single_use(spark, root).activity)


def weekly_vessel_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours and active days per vessel and seven-day block of each year."""
    return act.weekly_vessel_hours(_single_use(spark, root).activity)


def vessel_year_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active days, hours and first and last active date per vessel and year."""
    return act.vessel_year_activity(_single_use(spark, root).activity)


def late_ping_report(spark: SparkSession, root: str) -> DataFrame:
    """Per activity day, reports that arrived only after the following UTC day had ended."""
    return act.late_ping_report(_study(spark, root).moving)


def daily_active_vessels_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active vessels per UTC day."""
    return act.daily_active_vessels_approx(_single_use(spark, root).activity)


def vessel_day_hours_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of vessel-day hours per year."""
    return act.vessel_day_hours_quantiles_approx(_single_use(spark, root).activity)


def ping_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts of the raw reports per stored year."""
    return rep.ping_quality_report(_study(spark, root).pings)


# -- registry, landings and classification ------------------------------------------------


def eligible_vessels(spark: SparkSession, root: str) -> DataFrame:
    """Study-fleet registry records with known power and an eligible owner (staged)."""
    return _staged(spark, root, _study(spark, root).eligible, "raw", "eligible_vessels")


def clean_landings(spark: SparkSession, root: str) -> DataFrame:
    """Annual landings per tracked vessel and species group (staged)."""
    return _staged(spark, root, _single_use(spark, root).landings, "processed", "landings")


def classify_vessels(spark: SparkSession, root: str) -> DataFrame:
    """Species group of every eligible, landing vessel record (staged)."""
    return _staged(spark, root, _study(spark, root).vessels, "processed", "vessels")


def species_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every reported species label with its group and frequency."""
    return land.species_label_audit(_study(spark, root).raw_landings)


def resolved_permits(spark: SparkSession, root: str) -> DataFrame:
    """Resolved permit flags and permit count of eligible, landing vessel records."""
    return _study(spark, root).resolved


def permit_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Eligible vessels per combination of the six permits, with a total row."""
    return ves.permit_combinations(_study(spark, root).eligible)


def permit_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landing, eligible vessels with no, one, several or unknown resolved permits."""
    return ves.permit_class_counts(_study(spark, root).resolved)


def vessel_group_value(spark: SparkSession, root: str) -> DataFrame:
    """Landed value per vessel and species group over the study years."""
    return land.vessel_group_value(_study(spark, root).landings)


def dominant_species_group(spark: SparkSession, root: str) -> DataFrame:
    """Each landing vessel's species group(s) of highest landed value."""
    return land.dominant_species_group(land.vessel_group_value(_study(spark, root).landings))


def annual_landings_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Yearly landings of tracked vessels per species group."""
    return land.annual_landings_by_group(_study(spark, root).landings)


def unmatched_landings(spark: SparkSession, root: str) -> DataFrame:
    """Landing vessels without tracked activity, with value and registry presence."""
    s = _study(spark, root)
    return land.unmatched_landings(s.raw_landings, s.activity, s.registry)


def vessel_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Activity and landings of each vessel and study year side by side."""
    s = _study(spark, root)
    return rep.vessel_year_summary(s.activity, s.landings)


def registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Vessels with several registry records and whether they disagree."""
    return ves.registry_conflicts(_study(spark, root).registry)


def unclassified_vessels(spark: SparkSession, root: str) -> DataFrame:
    """Tracked eligible vessels without a species group, with the reason."""
    s = _study(spark, root)
    return ves.unclassified_vessels(s.eligible, s.activity, s.landings, s.resolved, s.vessels)


def fanout_vessels(spark: SparkSession, root: str) -> DataFrame:
    """Vessels counted several times in the effort join, and the surplus rows."""
    s = _study(spark, root)
    return ves.fanout_vessels(s.vessels, s.activity)


# -- effort -------------------------------------------------------------------------------


def vessel_day_effort(spark: SparkSession, root: str) -> DataFrame:
    """Vessel-days joined to each classified record of their vessel."""
    return _study(spark, root).joined


def joined_vessel_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vessels with both activity and a species group."""
    return eff.joined_vessel_count(_study(spark, root).joined)


def yearly_vessel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct classified vessels with activity per year."""
    return eff.yearly_vessel_counts(_study(spark, root).joined)


def yearly_vessel_count_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct classified vessels with activity per year."""
    return eff.yearly_vessel_count_approx(_study(spark, root).joined)


def daily_effort_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily hours and effort of all classified vessels (day-total hours x day-total kW)."""
    return _study(spark, root).daily_effort()


def daily_effort_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Daily hours and true energy effort of all classified vessels."""
    return _study(spark, root).daily_effort(kwh_mode="weighted")


def daily_effort_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Daily hours and effort per species group."""
    return _study(spark, root).daily_effort(GROUP)


def daily_effort_fleet_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Daily hours and true energy effort per species group."""
    return _study(spark, root).daily_effort(GROUP, "weighted")


def daily_effort_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Daily hours and effort per vessel state."""
    return _study(spark, root).daily_effort(STATE)


def daily_effort_by_home_port(spark: SparkSession, root: str) -> DataFrame:
    """Daily hours and effort per registered home port of the classified vessels."""
    return _study(spark, root).daily_effort(PORT)


def vessel_year_effort_change(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked vessel, shock-year season hours against its control-year mean."""
    return eff.vessel_year_effort_change(_single_use(spark, root).activity, TOTAL)


def monthly_effort_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Monthly hours and effort per species group."""
    return eff.monthly_effort(_study(spark, root).daily_effort(GROUP), GROUP)


# -- panels -------------------------------------------------------------------------------


def panel_total(spark: SparkSession, root: str) -> DataFrame:
    """Treated, control and difference daily effort around the shock, pooled (staged)."""
    return _staged(spark, root, _study(spark, root).panel((), TOTAL), "processed", "panel_total")


def panel_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Three-arm panel per species group (staged)."""
    return _staged(spark, root, _study(spark, root).panel(GROUP, FLEET), "processed", "panel_fleet")


def panel_total_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Pooled three-arm panel of true energy effort."""
    return _study(spark, root).panel((), TOTAL, "weighted")


def panel_fleet_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Three-arm panel of true energy effort per species group."""
    return _study(spark, root).panel(GROUP, FLEET, "weighted")


def panel_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Three-arm panel per state."""
    return _study(spark, root).panel(STATE, SERIES)


def panel_by_vessel(spark: SparkSession, root: str) -> DataFrame:
    """Three-arm panel per vessel."""
    return _study(spark, root).panel(VESSEL, SERIES)


def panel_wide_total(spark: SparkSession, root: str) -> DataFrame:
    """Control and treated daily means side by side per event day, pooled."""
    return pnl.panel_wide(_study(spark, root).panel((), TOTAL))


# -- splines and models -------------------------------------------------------------------


def spline_knots_total(spark: SparkSession, root: str) -> DataFrame:
    """Knots of every candidate spline per side of the pooled panel."""
    return mdl.knots_long(mdl.spline_knots(_study(spark, root).panel((), TOTAL), (), TOTAL))


def spline_knots_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Knots of every candidate spline per species group and side."""
    panel = _study(spark, root).panel(GROUP, FLEET)
    return mdl.knots_long(mdl.spline_knots(panel, GROUP, FLEET), GROUP)


def spline_basis_total(spark: SparkSession, root: str) -> DataFrame:
    """Spline basis of event for every pooled panel row and candidate knot count."""
    panel = _study(spark, root).panel((), TOTAL)
    knots = mdl.spline_knots(panel, (), TOTAL)
    return mdl.spline_basis(panel, knots, (), TOTAL).select("prepost", "knots", "event", "lockdown", "basis")


def model_comparison_total(spark: SparkSession, root: str) -> DataFrame:
    """Fit statistics and AIC comparison of every candidate model, pooled."""
    return _study(spark, root).fits((), TOTAL).comparison_table()


def model_comparison_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Fit statistics and AIC comparison per species group and side."""
    return _study(spark, root).fits(GROUP, FLEET).comparison_table()


def best_models_total(spark: SparkSession, root: str) -> DataFrame:
    """Knot count(s) of lowest AIC per side, pooled."""
    return _study(spark, root).fits((), TOTAL).best_table()


def best_models_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Knot count(s) of lowest AIC per species group and side."""
    return _study(spark, root).fits(GROUP, FLEET).best_table()


def hac_covariance_total(spark: SparkSession, root: str) -> DataFrame:
    """Newey-West covariance of every candidate model, pooled, in long form."""
    return _study(spark, root).fits((), TOTAL.with_(covariance="all")).covariance_table()


def hac_covariance_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Newey-West covariance of every candidate model per species group, in long form."""
    return _study(spark, root).fits(GROUP, FLEET.with_(covariance="all")).covariance_table()


def fit_total(spark: SparkSession, root: str) -> DataFrame:
    """Fitted curve and one-standard-error band of the best pooled models (staged)."""
    fitted = _study(spark, root).fits((), TOTAL).fitted
    return _staged(spark, root, fitted, "output", "fitted_total")


def fit_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Fitted curves and bands of the best models per species group (staged)."""
    fitted = _study(spark, root).fits(GROUP, FLEET).fitted
    return _staged(spark, root, fitted, "output", "fitted_fleet")


def fit_total_weighted(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).fits((), TOTAL, "weighted").fitted


def fit_fleet_weighted(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).fits(GROUP, FLEET, "weighted").fitted


def fit_by_state(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).fits(STATE, SERIES).fitted


def fit_by_vessel(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).fits(VESSEL, SERIES).fitted


# -- recovery -----------------------------------------------------------------------------


def recovery_total(spark: SparkSession, root: str) -> DataFrame:
    """Return day, duration and lost effort of pooled effort after the shock."""
    return rec.recovery_from_fit(_study(spark, root).fits((), TOTAL).fitted, (), TOTAL)


def recovery_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Return day, duration and lost effort per species group (never-returning kept)."""
    return rec.recovery_from_fit(_study(spark, root).fits(GROUP, FLEET).fitted, GROUP, FLEET)


def recovery_total_weighted(spark: SparkSession, root: str) -> DataFrame:
    return rec.recovery_from_fit(_study(spark, root).fits((), TOTAL, "weighted").fitted, (), TOTAL)


def recovery_fleet_weighted(spark: SparkSession, root: str) -> DataFrame:
    return rec.recovery_from_fit(_study(spark, root).fits(GROUP, FLEET, "weighted").fitted, GROUP, FLEET)


def recovery_by_state(spark: SparkSession, root: str) -> DataFrame:
    return rec.recovery_from_fit(_study(spark, root).fits(STATE, SERIES).fitted, STATE, SERIES)


def recovery_by_home_port(spark: SparkSession, root: str) -> DataFrame:
    """Recovery metrics per home port from its own fits. A port with too few days after the shock to fit
    keeps its row, with a status and null metrics."""
    panel = cut_lineage(_study(spark, root).panel(PORT, SERIES))
    found = rec.recovery_from_fit(mdl.fit_panel(panel, PORT, SERIES).fitted, PORT, SERIES)
    found = found.withColumn("status", F.lit("ok"))
    return join_on_keys(panel.select(*PORT).distinct(), found, PORT, "left").select(
        *PORT, F.coalesce("status", F.lit("too few rows")).alias("status"), *rec.RECOVERY_COLUMNS
    )


def recovery_by_vessel(spark: SparkSession, root: str) -> DataFrame:
    return rec.recovery_from_fit(_study(spark, root).fits(VESSEL, SERIES).fitted, VESSEL, SERIES)


def recovery_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Pooled recovery metrics for every candidate knot count, with each candidate's AIC."""
    return rec.recovery_sensitivity(_study(spark, root).fits((), TOTAL), TOTAL)


def recovery_sensitivity_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Per-group recovery metrics for every candidate knot count, with each candidate's AIC."""
    return rec.recovery_sensitivity(_study(spark, root).fits(GROUP, FLEET), FLEET)


def recovery_observed_total(spark: SparkSession, root: str) -> DataFrame:
    """Model-free recovery metrics of pooled effort from observed differences."""
    return rec.recovery_observed(_study(spark, root).panel((), TOTAL), (), TOTAL)


def recovery_observed_fleet(spark: SparkSession, root: str) -> DataFrame:
    return rec.recovery_observed(_study(spark, root).panel(GROUP, FLEET), GROUP, FLEET)


def recovery_observed_by_state(spark: SparkSession, root: str) -> DataFrame:
    return rec.recovery_observed(_study(spark, root).panel(STATE, SERIES), STATE, SERIES)


def recovery_observed_by_vessel(spark: SparkSession, root: str) -> DataFrame:
    return rec.recovery_observed(_study(spark, root).panel(VESSEL, SERIES), VESSEL, SERIES)


def recovery_observed_by_home_port(spark: SparkSession, root: str) -> DataFrame:
    """Model-free recovery metrics per home port (many small series, fleet presets)."""
    return rec.recovery_observed(_study(spark, root).panel(PORT, SERIES), PORT, SERIES)


def placebo_study(spark: SparkSession, root: str) -> DataFrame:
    """Recovery metrics with each study year in turn taken for the shock year, pooled and per species
    group, and the rank of each year's loss."""
    study = _study(spark, root)
    total = placebo_recovery(cut_lineage(eff.daily_sums(study.joined)), (), TOTAL)
    fleet = placebo_recovery(cut_lineage(eff.daily_sums(study.joined, GROUP, FLEET)), GROUP, FLEET)
    columns = ["series", "shock_year", *rec.RECOVERY_COLUMNS, "loss_rank"]
    total = total.withColumn("series", F.lit("total")).select(columns)
    return total.unionByName(fleet.withColumnRenamed("species_group", "series").select(columns))


def effort_breaks_fleet(spark: SparkSession, root: str) -> DataFrame:
    """When each species group's activity moved to another level, found without knowing the shock date."""
    return effort_breaks(_study(spark, root).joined)


def fitted_control_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Lost effort per species group against the mix of control years that matched best before the shock."""
    return fitted_control(_study(spark, root).daily_effort(GROUP))


def port_change_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Change in days at sea after the shock per home port, with estimates that hold for small ports too."""
    study = _study(spark, root)
    return port_change(study.activity, study.vessels)


def return_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Vessels grouped by the course of their activity after the shock: stayed out, came back slowly or never stopped."""
    study = _study(spark, root)
    return vessel_patterns(study.activity, study.vessels)


def same_vessel_effect(spark: SparkSession, root: str) -> DataFrame:
    """How much less the same vessels fished in each week of the shock year, per species group."""
    study = _study(spark, root)
    return weekly_effect(act.weekly_vessel_hours(study.activity), study.vessels)


def hac_lag_choice_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Covariance lag that the residuals of each chosen model call for, beside the usual one, per species group and side.

    Where it is longer, errors stay alike for longer than the usual bands allow for.
    """
    models = _study(spark, root).fits(GROUP, FLEET.with_(hac_lag="data", ties="fewest")).best
    return models.select(*GROUP, "prepost", "knots", "n_times", F.floor(F.pow("n_times", F.lit(0.25))).cast("int").alias("usual_lag"), F.col("lag").alias("data_lag"))


def vessel_influence_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Lost effort and return day of each species group without each of its vessels in turn."""
    return vessel_influence(cut_lineage(_study(spark, root).joined))


def recovery_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Recovery per species group as it looked at the start of each month after the shock, from the
    reports received by then. Catalog table ``recovery_vintages`` keeps them; a new run replaces those that it
    computes, also where a group or a whole vintage has no row any more."""
    home, name = job_folder(spark, "recovery_vintages", root), "recovery_vintages"
    found = compute_vintages(*read_inputs(spark, root), months=range(5, 13))
    if stages.stage_done(spark, home, "vintages", name):
        computed = [dt.date(TOTAL.treated_year, month, 1) for month in range(5, 13)]
        kept = stages.load_stage(spark, home, "vintages", name).where(~F.col("as_of").isin(computed))
        found = kept.unionByName(found)
    return spark.table(stages.publish(spark, stages.save_stage(found.coalesce(1), home, "vintages", name), name))


def loss_uncertainty_fleet(spark: SparkSession, root: str) -> DataFrame:
    """95 % bands of lost effort and return day per species group, for two lags of the covariance."""
    panel = cut_lineage(_study(spark, root).panel(GROUP, FLEET))
    tables = []
    for name, lag in (("default", None), ("60", 60)):
        config = FLEET.with_(ties="fewest", hac_lag=lag, band_width=1.96)
        found = rec.loss_uncertainty(mdl.fit_panel(panel, GROUP, config), config)
        tables.append(found.withColumn("lag_choice", F.lit(name)))
    return tables[0].unionByName(tables[1]).select("species_group", "lag_choice", *tables[0].columns[1:-1])


def recovery_spread_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Return day and lost effort per species group with the ranges that 95 % of resampled series fall in, beside the
    earliest and latest return that the bands of the fitted curve allow."""
    config = FLEET.with_(ties="fewest", band_width=1.96)
    study = mdl.fit_panel(_study(spark, root).panel(GROUP, FLEET), GROUP, config)
    bands = rec.loss_uncertainty(study, config).select(
        *GROUP, F.col("return_earliest").alias("band_earliest"), F.col("return_latest").alias("band_latest")
    )
    return join_on_keys(recovery_spread(study, config), bands, GROUP, "left")


# -- trips, yields and places -------------------------------------------------------------


def trip_effort(spark: SparkSession, root: str) -> DataFrame:
    """Reports, fishing hours and energy of every logged trip."""
    study = _study(spark, root)
    return trp.trip_effort(read_table(spark, root, "trips"), study.moving, study.vessels)


def trip_loss_split(spark: SparkSession, root: str) -> DataFrame:
    """Energy lost after the shock through fewer trips and through less per trip, per species group."""
    return trp.trip_loss_split(trip_effort(spark, root))


def rebuilt_trips(spark: SparkSession, root: str) -> DataFrame:
    """Voyages by the vessels' movement, and how many of their reports the trip log covers."""
    return trp.rebuilt_trips(read_table(spark, root, "trips"), _study(spark, root).moving)


def landings_map(spark: SparkSession, root: str) -> DataFrame:
    """Where each year's landings were caught, by the positions of the vessels that landed them."""
    study = _study(spark, root)
    return chg.landings_map(study.pings, study.landings)


def effort_change_map(spark: SparkSession, root: str) -> DataFrame:
    """Hours after the shock per species group and half-degree cell, against the control years."""
    study = _study(spark, root)
    return chg.effort_change_map(study.pings, study.vessels)


def fleet_return_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of each species group's vessels that have gone out again by each day after the shock date."""
    return chg.fleet_return_curve(_study(spark, root).joined)


def landings_per_effort_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Landed weight and value per hour at sea for each species group and year."""
    study = _study(spark, root)
    return chg.landings_per_effort(rep.vessel_year_summary(study.activity, study.landings), study.vessels)


def study_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every report of the feed by what became of it: used by the study, or dropped at which step."""
    study = _study(spark, root)
    return rep.study_coverage(study.pings, study.registry, study.eligible, study.landings, study.vessels)


def feed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Publish the feed as it was on 19 April of each year, as catalog tables ``pings_v_YYYYMMDD``, and return
    which past vessel-days each version changed. Studies read one with ``<folder>?pings=pings_v_YYYYMMDD``."""
    dates = [dt.date(year, 4, 19) for year in range(TOTAL.years[0] + 1, TOTAL.years[1] + 2)]
    names = publish_versions(spark, read_table(spark, root, "pings"), job_folder(spark, "feed_versions", root), dates)
    return version_changes(spark.table(names[-1]), dates)


def clean_reports(spark: SparkSession, root: str) -> DataFrame:
    """The position feed without repeats and unusable reports, as catalog table ``clean_reports``.

    The feed is read as catalog table ``raw_reports``, which is made over the input files unless
    ``root`` is a catalog schema. ``rejected_reports`` holds what was left out, with the reason.
    """
    raw = catalog_name(root, "pings") or stages.publish(spark, table_path(root, "pings"), "raw_reports")
    pings = conform(spark.table(raw), "pings")
    home = job_folder(spark, "feed", root)
    rejected = stages.save_stage(feed.rejected_reports(pings), home, "feed", "rejected_reports")
    stages.publish(spark, rejected, "rejected_reports")
    accepted = stages.save_stage(feed.accepted_reports(pings), home, "feed", "clean_reports")
    return spark.table(stages.publish(spark, accepted, "clean_reports"))


def deficit_region_total(spark: SparkSession, root: str) -> DataFrame:
    """Difference-curve rows from the shock to the return day, pooled."""
    fitted = _study(spark, root).fits((), TOTAL).fitted
    return rec.deficit_region(fitted, rec.recovery_from_fit(fitted, (), TOTAL), (), TOTAL)


def deficit_region_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Negative difference-curve rows from the shock to the return day, per species group."""
    fitted = _study(spark, root).fits(GROUP, FLEET).fitted
    return rec.deficit_region(fitted, rec.recovery_from_fit(fitted, GROUP, FLEET), GROUP, FLEET)


def figure_series_total(spark: SparkSession, root: str) -> DataFrame:
    """Chart-ready observed and fitted effort with bands and markers, pooled."""
    fitted = _study(spark, root).fits((), TOTAL).fitted
    return mdl.arm_order(rec.figure_series(fitted, rec.recovery_from_fit(fitted, (), TOTAL), (), TOTAL))


def figure_series_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Chart-ready observed and fitted effort with bands and markers per species group."""
    fitted = _study(spark, root).fits(GROUP, FLEET).fitted
    return mdl.arm_order(rec.figure_series(fitted, rec.recovery_from_fit(fitted, GROUP, FLEET), GROUP, FLEET), GROUP)


def recovery_study_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole study from raw inputs to per-group recovery, staged with restart."""
    return run_study(spark, root, job_folder(spark, "recovery_study", root)).recovery_fleet


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "FLEET", "SERIES", "TOTAL", "GROUP", "STATE", "PORT", "VESSEL",
    "Study", "run_study", "join_on_keys", "cut_lineage", "compute_vintages", "catalog_name", "conform", "dt", "effort_breaks", "weekly_effect", "fitted_control", "vessel_influence", "port_change", "vessel_patterns", "publish_versions", "version_changes", "read_inputs", "read_table", "table_path", "chg", "feed", "trp", "placebo_recovery", "job_folder", "merge_backlog", "read_vessel_days", "stages", "act", "eff", "land", "mdl", "pnl", "rec", "rep", "ves",
    "annotations",
}]
