"""Checks and lookups of the assumption tables (annual market returns, mortality by age and gender)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RETURN_YEARS = (2000, 2050)
MORTALITY_AGES = (45, 100)
MORTALITY_GENDERS = ("M", "F")


def _cell_problems(table_name: str, expected: DataFrame, rows: DataFrame, key: list[str],
                   value: str, out_of_range, cell) -> DataFrame:
    per_cell = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"),
                                      F.count_if(F.col(value).isNull()).alias("nulls"),
                                      F.count_if(F.coalesce(out_of_range(F.col(value)), F.lit(False))).alias("bad"))
    joined = expected.withColumn("_expected", F.lit(True)).join(per_cell, key, "full_outer")
    items = F.array(
        F.when(F.col("n").isNull(), F.lit("missing")),
        F.when(F.col("n") >= 2, F.lit("duplicate")),
        F.when(F.col("nulls") > 0, F.lit("null_value")),
        F.when(F.col("bad") > 0, F.lit("out_of_range")),
        F.when(F.col("_expected").isNull(), F.lit("unexpected")),
    )
    return (joined.select(F.lit(table_name).alias("table_name"), cell.alias("cell"),
                          F.explode(F.array_compact(items)).alias("problem")).distinct())


def assumption_problems(spark: SparkSession, market_returns: DataFrame, mortality_rates: DataFrame) -> DataFrame:
    """Missing, duplicate, null, out-of-range and unexpected cells of both assumption tables."""
    years = spark.range(RETURN_YEARS[0], RETURN_YEARS[1] + 1).select(F.col("id").cast("int").alias("year"))
    market = _cell_problems("market_returns", years, market_returns, ["year"], "return_pct",
                            lambda v: v < -100, F.col("year").cast("string"))
    ages = spark.range(MORTALITY_AGES[0], MORTALITY_AGES[1] + 1).select(F.col("id").cast("int").alias("age"))
    cells = ages.select("age", F.explode(F.array(*[F.lit(g) for g in MORTALITY_GENDERS])).alias("gender"))
    mortality = _cell_problems("mortality_rates", cells, mortality_rates, ["age", "gender"], "mortality_rate",
                               lambda v: (v < 0) | (v > 1),
                               F.concat_ws(":", F.col("age").cast("string"), F.col("gender")))
    return market.unionByName(mortality)
