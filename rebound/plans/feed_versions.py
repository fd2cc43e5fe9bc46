"""The position feed as dated table versions, and what each version changed about the past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL
from rebound.operators.activity import moving_pings
from rebound.sources import stages
from rebound.sources.tables import PINGS_SCHEMA, conform


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def publish_versions(spark: SparkSession, pings: DataFrame, home: str, dates: list[dt.date], name: str = "pings") -> list[str]:
    """Catalog tables ``<name>_v_YYYYMMDD`` with all reports received before each date; returns their names.

    What came between two dates is written once, under ``home``, and never again. A version shows all such parts up
    to its date, so versions share their data and stay as they are.
    """
    columns, parts, names = ", ".join(PINGS_SCHEMA.names), [], []
    for since, date in zip([None, *dates], dates):
        part = f"received_until_{date:%Y%m%d}"
        if not stages.stage_done(spark, home, "feed", part):
            rows = pings.where(F.col("received_at") < F.lit(_midnight(date)))
            stages.save_stage(rows if since is None else rows.where(F.col("received_at") >= F.lit(_midnight(since))), home, "feed", part)
        parts.append(f"SELECT {columns} FROM parquet.`{stages.latest_version_path(spark, home, 'feed', part)}`")
        names.append(f"{name}_v_{date:%Y%m%d}")
        spark.sql(f"CREATE OR REPLACE VIEW {names[-1]} AS {' UNION ALL '.join(parts)}")
    return names


def version_changes(newest: DataFrame, dates: list[dt.date], config: StudyConfig = TOTAL) -> DataFrame:
    """Vessel-days before the previous version's date to which a version added reports, with hours before and after.

    ``newest`` is the last version. Reports are added up by vessel-day and version once; the rest looks at these
    few sums.
    """
    version = F.lit(None).cast("date")
    for date in reversed(dates):
        version = F.when(F.col("received_at") < F.lit(_midnight(date)), F.lit(date)).otherwise(version)
    sums = moving_pings(conform(newest, "pings"), config).groupBy("date", "vessel_rnpa", version.alias("version"))
    sums = sums.agg(F.count(F.lit(1)).alias("n_added"), F.sum("hours").alias("hours"))
    so_far = Window.partitionBy("date", "vessel_rnpa").orderBy("version")
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    previous = F.create_map(*(F.lit(d) for pair in zip(dates[1:], dates) for d in pair))
    return sums.select(
        "version", "date", "vessel_rnpa", (F.count(F.lit(1)).over(earlier) == 0).alias("is_new"), "n_added",
        F.sum("hours").over(earlier).alias("hours_before"), F.sum("hours").over(so_far).alias("hours_after"),
    ).where(F.col("date") < previous[F.col("version")])
