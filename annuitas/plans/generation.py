"""Synthetic books for tests and demonstrations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from annuitas.operators import generator as G
from annuitas.sources.tables import read_table

STATUS_AS_OF = dt.date(2025, 1, 1)


def generate_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded synthetic book as large as the current book, typed like the policy table."""
    size = read_table(spark, base_dir, "policies").count()
    return G.to_policy_table(G.generate_policies(spark, size, G.DEFAULT_SEED, STATUS_AS_OF))
