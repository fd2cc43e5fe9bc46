"""Staged datasets that readers only ever see complete.

A stage is a Parquet dataset under ``<root>/<layer>/<name>``. Every write goes to a new
version folder ``v=<number>``; Spark's job commit writes ``_SUCCESS`` into it only after all
tasks have committed, so a reader that resolves the newest version holding ``_SUCCESS`` never
sees a partly written stage, and a write that stopped half way is simply ignored. Older
versions stay in place for readers that already hold them; removing them is a retention
task for the table owner. The schema lies beside each version, so a stage without rows can be read
like any other.

A run of several stages is a marker under ``<root>/runs``. It holds when the run began and on what
inputs, so that a later call can tell an unfinished run on the same inputs from a new one.

Paths may be on any Hadoop file system (HDFS, object stores, local disk); file listings
go through the Hadoop ``FileSystem`` of the session.
"""

from __future__ import annotations

import hashlib
import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small file (creating a new file is atomic on Hadoop file systems)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, overwrite)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and time of change of the file at ``path``, or of all files under it."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((str(f.getPath().toString()), f.getLen(), f.getModificationTime()))
    return sorted(found)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Changes when a file under ``paths`` is added, removed or written anew."""
    found = [" ".join(map(str, f)) for path in paths for f in list_files(spark, path)]
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def stage_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def new_version() -> str:
    # Zero-padded so that text order is time order.
    return f"v={time.time_ns():020d}"


def committed_versions(spark: SparkSession, root: str, layer: str, name: str) -> list[str]:
    base = stage_path(root, layer, name)
    return [
        v for v in list_names(spark, base)
        if v.startswith("v=") and path_exists(spark, f"{base}/{v}/{SUCCESS}")
    ]


def latest_version_path(spark: SparkSession, root: str, layer: str, name: str) -> str | None:
    versions = committed_versions(spark, root, layer, name)
    return f"{stage_path(root, layer, name)}/{versions[-1]}" if versions else None


def save_stage(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    partition_by: tuple[str, ...] | list[str] = (),
) -> str:
    """Write ``df`` as the new version of a stage and return the version's path.

    The previous version stays readable until this one has fully committed.
    """
    version = new_version()
    path = f"{stage_path(root, layer, name)}/{version}"
    write_text(df.sparkSession, f"{stage_path(root, layer, name)}/_schema-{version}", df.schema.json())
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish(spark: SparkSession, path: str, name: str) -> str:
    """Make catalog table ``name`` show the Parquet files at ``path``, and return the name.

    The table only points there: what it showed before stays where it is. A table that exists is pointed
    to the new place in one step, so that readers always find one, unless its columns have changed.
    """
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == spark.read.parquet(path).schema:
            place = path.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
            spark.catalog.refreshTable(name)
            return name
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return name


def stage_done(spark: SparkSession, root: str, layer: str, name: str, since: str = "") -> bool:
    """Whether a version as new as ``since``, or newer, is complete."""
    return any(v >= since for v in committed_versions(spark, root, layer, name))


def load_stage(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Read the newest complete version of a stage."""
    path = latest_version_path(spark, root, layer, name)
    if path is None:
        raise FileNotFoundError(f"stage {layer}/{name} has no complete version under {root}")
    base, _, version = path.rpartition("/")
    schema = T.StructType.fromJson(json.loads(read_text(spark, f"{base}/_schema-{version}")))
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def begin_run(spark: SparkSession, root: str, inputs: str) -> str:
    """The version from which on stages belong to this run.

    That is where the last run began if it had the same inputs and didn't end, else now.
    """
    runs = list_names(spark, f"{root}/runs")
    started = [r for r in runs if not r.startswith("ended-")]
    if started:
        version, _, before = started[-1].rpartition("-")
        if before == inputs and f"ended-{started[-1]}" not in runs:
            return version
    version = new_version()
    write_text(spark, f"{root}/runs/{version}-{inputs}", "")
    return version


def end_run(spark: SparkSession, root: str, version: str, inputs: str) -> None:
    write_text(spark, f"{root}/runs/ended-{version}-{inputs}", "")
