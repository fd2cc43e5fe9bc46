"""The position feed without repeats and unusable reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rejection_reason(pings: DataFrame) -> Column:
    """The first thing that makes a report unusable, or null. NaN counts as null."""
    missing = lambda c: F.col(c).isNull() | F.isnan(c)
    checks = [
        (F.col("vessel_rnpa").isNull(), "no vessel"),
        (missing("speed") | (F.col("speed") < 0), "no valid speed"),
        (missing("hours") | (F.col("hours") < 0), "no valid hours"),
        (missing("latitude") | ~F.col("latitude").between(-90, 90), "no valid latitude"),
        (missing("longitude") | ~F.col("longitude").between(-180, 180), "no valid longitude"),
    ]
    return F.coalesce(*(F.when(wrong, reason) for wrong, reason in checks))


def accepted_reports(pings: DataFrame) -> DataFrame:
    """Usable reports, once each: copies that differ only in ``received_at`` keep the earliest."""
    same = [c for c in pings.columns if c != "received_at"]
    usable = pings.where(rejection_reason(pings).isNull())
    return usable.groupBy(*same).agg(F.min("received_at").alias("received_at")).select(pings.columns)


def rejected_reports(pings: DataFrame) -> DataFrame:
    """Unusable reports, as often as they came, each with its ``reason``."""
    return pings.withColumn("reason", rejection_reason(pings)).where("reason IS NOT NULL")
