"""Publishing delivered policy files as CSV text under a ``data/`` staging folder.

The latest delivery of each file name is kept. A staged file is a folder of CSV parts, so many tasks can write and read
a large one. Its lines carry their line numbers, which gaps in a delivery therefore don't shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annuitas.llm.joins import counted_side
from annuitas.schema import POLICY_COLUMNS
from annuitas.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS, restore_empty
from annuitas.sources.paths import path_exists

STAGED_FIELDS = POLICY_COLUMNS + ["extra_fields"]
#: Lines of one file that are written together.
PART_LINES = 200_000


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each file name.

    There are few files to many lines, so the lines stay where they are.
    """
    last = feed.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return feed.join(counted_side(last), ["file_name", "received_at"], "left_semi")


def stage_files(spark: SparkSession, feed_path: str, target: str, part_lines: int = PART_LINES) -> None:
    """Stage every delivered file under ``<target>/data/``; fails before writing if a location is missing.

    A staged file replaces an earlier staged copy of the same name; other staged files stay.
    """
    if not path_exists(spark, feed_path):
        raise FileNotFoundError(f"feed not found: {feed_path}")
    if not path_exists(spark, target):
        raise FileNotFoundError(f"staging location not found: {target}")
    part = F.floor(F.col("line_number") / part_lines)
    (latest_deliveries(spark.read.parquet(feed_path)).repartition("file_name", part)
     .sortWithinPartitions("file_name", "line_number").select("file_name", "line_number", *STAGED_FIELDS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name")
     .options(**WRITE_OPTIONS).csv(staged_data(target)))


def staged_data(target: str) -> str:
    """The folder of staged files in a staging location."""
    return f"{target.rstrip('/')}/data"


def _read_data_folder(spark: SparkSession, target: str) -> DataFrame:
    columns = [("line_number", T.LongType()), *((c, T.StringType()) for c in (*STAGED_FIELDS, "file_name"))]
    raw = spark.read.schema(T.StructType([T.StructField(*c) for c in columns])).options(**READ_OPTIONS).csv(staged_data(target))
    return raw.select("file_name", "line_number", F.col("_metadata.file_modification_time").alias("received_at"),
                      *restore_empty(STAGED_FIELDS))


def read_staged(spark: SparkSession, target: str) -> DataFrame:
    """The staged files read back: one row per (file_name, line_number) with every field as text."""
    return _read_data_folder(spark, target).select("file_name", "line_number", *STAGED_FIELDS)


def read_staged_as_feed(spark: SparkSession, target: str) -> DataFrame:
    """Staged files in the layout of the feed table, ready for validation and loading.

    ``received_at`` is the staged file's modification time and ``record_id`` a unique id given at
    this read.
    """
    lines = _read_data_folder(spark, target)
    return lines.select(F.monotonically_increasing_id().alias("record_id"), "file_name", "line_number",
                        "received_at", *STAGED_FIELDS)
