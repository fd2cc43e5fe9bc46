"""Annual landings: recoding of species labels and totals per vessel, year and group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.config import DEFAULT_SPECIES_GROUP, StudyConfig, TOTAL
from rebound.functions.columns import recode_species

MEASURES = ("landed_weight", "live_weight", "value")


def species_group(label: str = "main_species_group", config: StudyConfig = TOTAL):
    """Species group of a reported label (exact match; anything else is finfish)."""
    return recode_species(label, config.species_labels, DEFAULT_SPECIES_GROUP)


def tracked_keys(activity: DataFrame) -> DataFrame:
    """Distinct non-null vessel keys of the vessel-day table."""
    return activity.where(F.col("vessel_rnpa").isNotNull()).select("vessel_rnpa").distinct()


def clean_landings(raw_landings: DataFrame, activity: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Landings per (year, vessel, species group) of tracked vessels in the study years.

    Measures are sums of non-null values, 0 when all are null. The landings are summed
    before the semi-join with the tracked keys, so a vessel with very many landing rows is
    reduced by the map-side partial aggregation before any shuffle on its key.
    """
    lo, hi = config.years
    annual = (
        raw_landings.where(F.col("year").between(lo, hi))
        .withColumn("species_group", species_group(config=config))
        .groupBy("year", "vessel_rnpa", "species_group")
        .agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES])
    )
    return annual.join(tracked_keys(activity), "vessel_rnpa", "left_semi").select(
        "year", "vessel_rnpa", "species_group", *MEASURES
    )


def species_label_audit(raw_landings: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """Every reported label (exact text, null included) with its group and frequency."""
    return raw_landings.groupBy("main_species_group").agg(
        F.first(species_group(config=config)).alias("species_group"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("vessel_rnpa").alias("n_vessels"),
    )


def vessel_group_value(landings: DataFrame) -> DataFrame:
    """Landed value per vessel and species group over all study years."""
    return landings.groupBy("vessel_rnpa", "species_group").agg(F.sum("value").alias("value"))


def dominant_species_group(values: DataFrame) -> DataFrame:
    """Each vessel's species group of highest value, every tied group included.

    The window is partitioned by vessel and holds at most one row per species group.
    """
    w = Window.partitionBy("vessel_rnpa").orderBy(F.desc_nulls_last("value"))
    return (
        values.where(F.col("value").isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .select("vessel_rnpa", "species_group", "value")
    )


def annual_landings_by_group(landings: DataFrame) -> DataFrame:
    """Vessels and landed totals per year and species group."""
    return landings.groupBy("year", "species_group").agg(
        F.count_distinct("vessel_rnpa").alias("n_vessels"), *[F.sum(m).alias(m) for m in MEASURES]
    )


def unmatched_landings(
    raw_landings: DataFrame, activity: DataFrame, registry: DataFrame, config: StudyConfig = TOTAL
) -> DataFrame:
    """Landing vessels of the study years with no tracked activity, with value and registry presence."""
    lo, hi = config.years
    per_vessel = (
        raw_landings.where(F.col("year").between(lo, hi))
        .groupBy("vessel_rnpa")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))
    )
    registered = registry.select("vessel_rnpa").distinct().withColumn("in_registry", F.lit(True))
    return (
        per_vessel.join(tracked_keys(activity), "vessel_rnpa", "left_anti")
        .join(registered, "vessel_rnpa", "left")
        .select("vessel_rnpa", "n_rows", "value", F.coalesce("in_registry", F.lit(False)).alias("in_registry"))
    )
