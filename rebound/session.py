"""Session helpers: a configured local session and the shared working folder of a cluster."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "rebound") -> SparkSession:
    """A local session for development and tests: UTC, adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when none is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def _shared_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder "
            "before running jobs that keep state"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Stream checkpoints and sink tables of a run live there, so they survive the loss of any
    executor and are visible to every node.
    """
    return f"{_shared_root(spark)}/rebound/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of ``job`` over the inputs at ``source``: the same in every call, so that
    a later run finds and replaces what an earlier one left."""
    return f"{_shared_root(spark)}/rebound/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write an intermediate table once to the shared checkpoint folder and read it back.

    Used where a table feeds several later steps (the vessel-day table, the classified
    vessels, a panel, a model table): the plan below it runs once, a lost executor does not
    replay it, and later readers still get Parquet column pruning and filter pushdown. With no
    checkpoint folder configured the plan is returned unchanged and simply recomputed.
    """
    root = checkpoint_root(df.sparkSession)
    if not root:
        return df
    path = f"{root.rstrip('/')}/rebound/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
