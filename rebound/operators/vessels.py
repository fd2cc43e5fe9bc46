"""Vessel eligibility, permit resolution and classification into species groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL
from rebound.functions.columns import Contains, if_else, row_sum, select_columns
from rebound.operators.landings import dominant_species_group, vessel_group_value

VESSEL_COLUMNS = (
    "vessel_rnpa", "vessel_name", "state", "vessel_length_m", "vessel_gross_tonnage",
    "vessel_home_port", "engine_power_kw", "species_group",
)


def eligible_vessels(registry: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Registry records of the study fleet with known engine power and an eligible owner.

    Comparisons are exact. A null owner is dropped. Records are not deduplicated. Kept
    columns: key, the permit flags, state, every ``*vesse*`` column and the power in kW.
    """
    kept = registry.where(
        F.col("engine_power_hp").isNotNull()
        & (F.col("owner_name") != F.lit(config.excluded_owner))
        & (F.col("fleet") == F.lit(config.study_fleet))
    )
    return select_columns(
        kept, ["vessel_rnpa", *config.permit_flags, "state", Contains("vesse"), "engine_power_kw"]
    )


def resolve_permits(vessels: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Move tuna combinations to ``others`` and count the resolved permits as ``tot``.

    Step one sets ``others = 1`` where tuna comes with sardine or shrimp. Step two reads the
    updated ``others``: wherever it is 1, tuna, sardine and shrimp become 0, so a vessel that
    already held ``others`` loses them too. Tests on null give null and propagate.
    """
    tuna_combo = ((F.col("sardine") == 1) & (F.col("tuna") == 1)) | ((F.col("shrimp") == 1) & (F.col("tuna") == 1))
    step1 = vessels.withColumn("others", if_else(tuna_combo, 1, F.col("others")).cast("int"))
    moved = F.col("others") == 1
    step2 = step1.withColumns({f: if_else(moved, 0, F.col(f)).cast("int") for f in ("tuna", "sardine", "shrimp")})
    return step2.withColumn("tot", row_sum(config.permit_flags).cast("int"))


def landing_vessels(eligible: DataFrame, landings: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Eligible records of vessels that have landings, with resolved permits."""
    keys = landings.select("vessel_rnpa").distinct()
    return resolve_permits(eligible.join(keys, "vessel_rnpa", "left_semi"), config)


def resolved_permits(eligible: DataFrame, landings: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    return landing_vessels(eligible, landings, config).select("vessel_rnpa", *config.permit_flags, "tot")


def permit_class(tot="tot"):
    col = F.col(tot) if isinstance(tot, str) else tot
    return (
        F.when(col.isNull(), "unknown")
        .when(col == 0, "none")
        .when(col == 1, "single")
        .when(col > 1, "multiple")
    )


def permit_class_counts(resolved: DataFrame) -> DataFrame:
    """Distinct vessels per resolved permit class (none, single, multiple, unknown)."""
    return (
        resolved.withColumn("permit_class", permit_class())
        .groupBy("permit_class")
        .agg(F.count_distinct("vessel_rnpa").alias("n_vessels"))
    )


def permit_combinations(eligible: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Vessels per combination of the unresolved permits, sorted by permit count, with totals.

    The table has at most 3^6 rows (each flag 0, 1 or null), so numbering it with a global
    window and adding the total row are bounded by design.
    """
    flags = list(config.permit_flags)
    combos = (
        eligible.select("vessel_rnpa", *flags)
        .distinct()
        .groupBy(*flags)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("tot", row_sum(flags).cast("long"))
    )
    order = [F.desc_nulls_last("tot")] + [F.asc_nulls_last(f) for f in flags]
    ranked = combos.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    body = ranked.select(
        "position",
        F.col(flags[0]).cast("string").alias(flags[0]),
        *[F.col(f).cast("long").alias(f) for f in flags[1:]],
        F.col("n").cast("long"),
        "tot",
    )
    total = ranked.agg(
        (F.coalesce(F.max("position"), F.lit(0)) + 1).cast("int").alias("position"),
        F.lit("Total").alias(flags[0]),
        *[F.sum(f).cast("long").alias(f) for f in flags[1:]],
        F.sum("n").cast("long").alias("n"),
        F.sum("tot").cast("long").alias("tot"),
    )
    return body.unionByName(total)


def classify_vessels(eligible: DataFrame, landings: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Species group of each eligible, landing vessel record.

    One resolved permit gives its own group. Several permits give the group(s) of highest
    landed value over the study years, every tie included (the group need not be a permit).
    No or unknown permits give no row. Records are not deduplicated.
    """
    inter = landing_vessels(eligible, landings, config)
    flags = list(config.permit_flags)
    sole = reduce(lambda acc, f: acc.when(F.col(f) == 1, f), flags[1:], F.when(F.col(flags[0]) == 1, flags[0]))
    singles = inter.where(F.col("tot") == 1).withColumn("species_group", sole).where(F.col("species_group").isNotNull())
    dominant = dominant_species_group(vessel_group_value(landings)).select("vessel_rnpa", "species_group")
    multiples = inter.where(F.col("tot") > 1).join(dominant, "vessel_rnpa", "left")
    out = singles.unionByName(multiples.select(*singles.columns))
    return select_columns(
        out, ["vessel_rnpa", "vessel_name", "state", Contains("vessel"), "engine_power_kw", "species_group"]
    )


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Vessels with several registry records and whether those records disagree.

    Exact duplicates are counted first (one shuffle on all columns), then per vessel; no
    vessel's records are ever gathered in one place.
    """
    per_row = registry.groupBy(*registry.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy("vessel_rnpa")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .select("vessel_rnpa", "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("conflicting"))
    )


def unclassified_vessels(
    eligible: DataFrame,
    activity: DataFrame,
    landings: DataFrame,
    resolved: DataFrame,
    classified: DataFrame,
) -> DataFrame:
    """Tracked eligible vessels without a species group, and why."""
    tracked = activity.where(F.col("vessel_rnpa").isNotNull()).select("vessel_rnpa").distinct()
    candidates = (
        eligible.select("vessel_rnpa").distinct()
        .join(tracked, "vessel_rnpa", "left_semi")
        .join(classified.select("vessel_rnpa"), "vessel_rnpa", "left_anti")
    )
    landed = landings.select("vessel_rnpa").distinct().withColumn("_landed", F.lit(True))
    zero = (
        resolved.groupBy("vessel_rnpa")
        .agg(F.max((F.col("tot") == 0).cast("int")).alias("_zero"))
    )
    return (
        candidates.join(landed, "vessel_rnpa", "left")
        .join(zero, "vessel_rnpa", "left")
        .select(
            "vessel_rnpa",
            F.when(F.col("_landed").isNull(), "no landings")
            .when(F.col("_zero") == 1, "no permit")
            .otherwise("unknown permit")
            .alias("reason"),
        )
    )


def fanout_vessels(classified: DataFrame, activity: DataFrame) -> DataFrame:
    """Vessels with several classified rows, and the surplus vessel-day rows they add."""
    rows = (
        classified.groupBy("vessel_rnpa")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_set("species_group")).alias("species_groups"),
        )
        .where(F.col("n_rows") > 1)
    )
    days = activity.groupBy("vessel_rnpa").agg(F.count(F.lit(1)).alias("activity_days"))
    return rows.join(days, "vessel_rnpa", "left").select(
        "vessel_rnpa",
        "n_rows",
        "species_groups",
        F.coalesce("activity_days", F.lit(0)).cast("long").alias("activity_days"),
        (F.coalesce("activity_days", F.lit(0)) * (F.col("n_rows") - 1)).cast("long").alias("extra_day_rows"),
    )
