"""Ordered positions over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annuitas.session import ensure_checkpoint_dir

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of every row in ``order``, over all rows, without a single-task sort.

    The rows are range-partitioned and sorted by ``order``; each row gets an id whose high bits are
    its partition index. The ids are frozen with a checkpoint in the shared folder, so the per-partition
    row counts and the rows agree even if a task is retried. The offsets table has one row per
    partition, so it is broadcast; every row's position is its partition offset plus its place in
    the partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _PARTITION_BITS)
    offsets = (tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select("_part", "_offset"))
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _PARTITION_BITS)
    return (tagged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
            .drop("_row_id", "_part", "_offset"))


def first_rows(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their place; plans as a bounded top-n, not a full sort."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
