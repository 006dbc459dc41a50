"""CSV files with a header line and no index column, read back exactly.

Writing keeps leading and trailing spaces and quotes every value that needs it (doubling inner
quotes). An empty string is written as ``""`` and a null as nothing, and reading tells the two apart,
so text comes back byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annuitas.schema import POLICY_COLUMNS

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A quoted empty field is read as this marker and turned back into '' (an unquoted empty field is null).
_EMPTY_MARKER = "\u0000"
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true", "emptyValue": _EMPTY_MARKER, "mode": "PERMISSIVE"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder: header line, no index column, text kept as is.

    By default the folder must not exist yet; pass ``mode="overwrite"`` to replace a folder's content.
    """
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return raw.select(*restore_empty(columns))


def restore_empty(columns: list[str]) -> list:
    """Turn the empty-field marker back into the empty string."""
    return [F.when(F.col(c) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns]


def read_delivered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read policy files (a header line, then 16 fields a line) as raw feed lines, ready for validation.

    ``path`` is one file or a folder of them. Fields stay text, and an empty field is an empty string. A line
    with more or fewer than 16 fields comes with its whole text in ``extra_fields``, so that validation rejects
    it. ``record_id`` follows the order in which the files are read; line numbers and arrival times aren't known
    and stay null. Values must not hold line breaks, so that Spark can split large files.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in [*POLICY_COLUMNS, "extra_fields"]])
    raw = (spark.read.schema(text).options(**WRITE_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord="extra_fields")
           .csv(path))
    return raw.select(
        F.monotonically_increasing_id().alias("record_id"), F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_number"), F.lit(None).cast("timestamp").alias("received_at"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in POLICY_COLUMNS), "extra_fields")


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder as text, then cast each column to ``schema``."""
    text = read_csv_text(spark, path, schema.fieldNames())
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
