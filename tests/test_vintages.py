"""Vintages rest only on the reports received by their date."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from rebound.config import FLEET
from rebound.plans import jobs
from rebound.plans.study import Study
from rebound.plans.vintages import compute_vintages
from rebound.operators.models import fit_panel
from rebound.operators.recovery import recovery_from_fit
from rebound.sources.tables import read_inputs
from tests.conftest import assert_same_rows


def test_a_vintage_equals_a_study_of_the_reports_received_by_then(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    pings, registry, landings = read_inputs(spark, root)
    found = compute_vintages(pings, registry, landings, months=(7, 9))
    early = pings.where(F.col("received_at") < F.expr("timestamp '2020-07-01 00:00:00 UTC'"))
    panel = Study(early, registry, landings).panel(("species_group",), FLEET).where("yday < 183")
    wanted = recovery_from_fit(fit_panel(panel, ("species_group",), FLEET).fitted, ("species_group",), FLEET)
    assert_same_rows(found.where("as_of = '2020-07-01'").drop("as_of").collect(), wanted.collect(), rel=1e-6)


def test_vintages_are_replaced_not_doubled(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    first = jobs.recovery_vintages(spark, root).collect()
    assert_same_rows(jobs.recovery_vintages(spark, root).collect(), first)
    assert {r.as_of.month for r in first} <= set(range(5, 13))


def test_vintages_without_rows_go(spark, data_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, table in zip(("pings", "registry", "raw_landings"), read_inputs(spark, os.path.join(data_dir, "sf0.001"))):
        table.write.parquet(f"{root}/{name}.parquet")
    assert jobs.recovery_vintages(spark, root).count() > 0
    spark.read.parquet(os.path.join(data_dir, "sf0.001", "pings.parquet")).where("speed < 0").write.mode("overwrite").parquet(f"{root}/pings.parquet")
    assert jobs.recovery_vintages(spark, root).count() == spark.table("recovery_vintages").count() == 0
