"""Joins that leave the texts where they are when the other side is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annuitas.session import ensure_checkpoint_dir

#: A side of at most this many rows of ids is sent to every task; at 16 bytes each that is 16 MB.
SMALL_ROWS = 1_000_000


def counted_side(rows: DataFrame) -> DataFrame:
    """The rows, stored and counted, and marked for broadcast if they are few; else Spark shuffles both sides."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= SMALL_ROWS else rows
