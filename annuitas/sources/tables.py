"""Input tables and published catalog tables.

A published table is an external Parquet table in the session catalog. Every replacement writes
a complete new version folder first and only then re-points the catalog entry at it, so a reader
of ``spark.table(name)`` sees either the old rows or the new rows, never a mix, and a failed
write leaves the previous version in place. Earlier version folders are kept.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SOURCE_TABLES = ("policies", "policy_feed", "legacy_policies", "market_returns", "mortality_rates")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; Parquet lets filters and column pruning reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _version_dir(location: str) -> str:
    return f"{location.rstrip('/')}/v{time.strftime('%Y%m%d%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:12]}"


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def write_version(df: DataFrame, location: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new, complete Parquet version folder below ``location`` and return it."""
    path = _version_dir(location)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def recreate_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Drop ``name`` if present and create it with ``schema`` over the finished folder ``path``.

    Dropping an external table removes only the catalog entry; the data folders stay.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")


def repoint_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Atomically switch ``name`` to the finished folder ``path`` (creating it on first use)."""
    if _table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")


def append_to_table(df: DataFrame, name: str) -> None:
    """Append rows to an existing catalog table; existing files are not touched."""
    df.write.insertInto(name, overwrite=False)


def create_database(spark: SparkSession, location: str, prefix: str = "annuitas") -> str:
    """A new catalog database whose managed data lives below ``location``."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location.rstrip('/')}/{name}.db'")
    return name
