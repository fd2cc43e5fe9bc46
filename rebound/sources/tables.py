"""Input tables of a study and how they are read.

Each input has a declared schema. ``read_table`` checks the stored schema against it before
any data is read (only Parquet footers are touched), fails on a missing required column
or an incompatible type, and returns the table projected and cast to the declared schema,
so filters and column pruning still reach the Parquet scan.
"""

from __future__ import annotations

import json
import os
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebound.sources.stages import list_files, read_text, write_text

PINGS_SCHEMA = T.StructType(
    [
        T.StructField("vessel_rnpa", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("course", T.DoubleType()),
        T.StructField("hours", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("vessel_rnpa", T.StringType()),
        T.StructField("vessel_name", T.StringType()),
        T.StructField("owner_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("fleet", T.StringType()),
        T.StructField("vessel_length_m", T.DoubleType()),
        T.StructField("vessel_gross_tonnage", T.DoubleType()),
        T.StructField("vessel_home_port", T.StringType()),
        T.StructField("engine_power_hp", T.DoubleType()),
        T.StructField("engine_power_kw", T.DoubleType()),
    ]
    + [T.StructField(f, T.IntegerType()) for f in ("finfish", "sardine", "shark", "shrimp", "tuna", "others")]
)

LANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("vessel_rnpa", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("main_species_group", T.StringType()),
        T.StructField("landed_weight", T.DoubleType()),
        T.StructField("live_weight", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("office", T.StringType()),
    ]
)

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("vessel_rnpa", T.StringType()),
        T.StructField("departed_at", T.TimestampType()),
        T.StructField("returned_at", T.TimestampType()),
    ]
)

SCHEMAS = {"pings": PINGS_SCHEMA, "registry": REGISTRY_SCHEMA, "raw_landings": LANDINGS_SCHEMA, "trips": TRIPS_SCHEMA}
# The tables that every study reads.
STUDY_TABLES = ("pings", "registry", "raw_landings")

# Columns a study cannot run without; the others are carried through when present.
REQUIRED = {
    "pings": ("vessel_rnpa", "datetime", "year", "speed", "hours", "received_at"),
    "registry": (
        "vessel_rnpa", "owner_name", "state", "fleet", "engine_power_hp", "engine_power_kw",
        "finfish", "sardine", "shark", "shrimp", "tuna", "others",
    ),
    "raw_landings": ("vessel_rnpa", "year", "main_species_group", "landed_weight", "live_weight", "value"),
    "trips": ("vessel_rnpa", "departed_at", "returned_at"),
}

# Further columns whose names hold this text are carried through as they are stored.
CARRIED = {"registry": "vesse"}

# A study's inputs are tables of a catalog schema if their place starts with this.
CATALOG = "catalog:"
# They are the files that a snapshot lists if their place starts with this.
SNAPSHOT = "snapshot:"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class SchemaError(ValueError):
    """An input table lacks a required column or stores it with an unusable type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, (T.IntegerType, T.DoubleType)):
        return isinstance(stored, _NUMERIC)
    if isinstance(declared, T.StringType):
        return isinstance(stored, (T.StringType, T.VarcharType, T.CharType) + _NUMERIC)
    return stored == declared


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name`` and cast it to that schema.

    Missing optional columns come back as nulls; extra columns are dropped, unless
    ``CARRIED`` names them.
    """
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in REQUIRED[name] if c not in stored]
    if missing:
        raise SchemaError(f"table {name!r} lacks required columns {missing}")
    wrong = [
        f"{f.name}: {stored[f.name].simpleString()}"
        for f in declared.fields
        if f.name in stored and not _compatible(stored[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaError(f"table {name!r} has columns of unusable types: {wrong}")
    cols = []
    for f in declared.fields:
        if f.name not in stored:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif stored[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    if name in CARRIED:
        cols += [F.col(f"`{c}`") for c in stored if c not in declared.names and CARRIED[name] in c.lower()]
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` under a data folder."""
    return os.path.join(root.partition("?")[0], f"{name}.parquet")


def catalog_name(root: str, name: str) -> str | None:
    """The catalog table that input ``name`` is read from, if it is one; see ``read_table``."""
    place, _, named = root.partition("?")
    own = dict(parse_qsl(named)).get(name)
    if not place.startswith(CATALOG) or (own and "." in own):
        return own
    return f"{place.removeprefix(CATALOG)}.{own or name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` (``pings``, ``registry``, ``raw_landings`` or ``trips``) from ``root``.

    That is a folder of Parquet tables, ``catalog:`` and the name of a catalog schema, or what
    ``take_snapshot`` returned. After a ``?``, single inputs can be taken from catalog tables with other names, such as
    dated versions: ``catalog:fleet?pings=positions_v_20230419&registry=vessels_v_20230803``.
    """
    if table := catalog_name(root, name):
        return conform(spark.table(table), name)
    if root.startswith(SNAPSHOT):
        listed = json.loads(read_text(spark, root.partition("?")[0].removeprefix(SNAPSHOT)))
        if name not in listed:
            raise SchemaError(f"the snapshot has no table {name!r}")
        return conform(spark.read.parquet(*(path for path, *_ in listed[name])), name)
    return conform(spark.read.parquet(table_path(root, name)), name)


def take_snapshot(spark: SparkSession, root: str, place: str, names: tuple[str, ...] = STUDY_TABLES) -> str:
    """List the files that now hold the inputs in a new file at ``place``; return the snapshot's root.

    Jobs on that root read these files and no others, also if more arrive meanwhile, and a study that is
    stopped can go on with them later.
    """
    listed = {}
    for name in names:
        files = [f for path in table_files(spark, root, name) for f in list_files(spark, path)]
        listed[name] = [f for f in files if f[0].rpartition("/")[2][:1] not in "_."]
    write_text(spark, place, json.dumps(listed))
    return f"{SNAPSHOT}{place}"


def table_files(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders or files that hold input table ``name``."""
    if root.startswith(SNAPSHOT) and not catalog_name(root, name):
        return [path for path, *_ in json.loads(read_text(spark, root.partition("?")[0].removeprefix(SNAPSHOT)))[name]]
    if catalog_name(root, name):
        return sorted({os.path.dirname(f) for f in read_table(spark, root, name).inputFiles()})
    return [table_path(root, name)]


def read_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs of a study: pings, registry and raw landings."""
    return (
        read_table(spark, root, "pings"),
        read_table(spark, root, "registry"),
        read_table(spark, root, "raw_landings"),
    )
