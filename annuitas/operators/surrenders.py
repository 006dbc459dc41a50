"""Surrenders: the experience of past contract-years, and a model of the yearly chance fitted to it."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Calendar years with recorded surrenders.
FIRST_YEAR, LAST_YEAR = 2015, 2024
#: Each contract year up to this has its own level in the model, as surrender charges end at set years; later ones share it.
LAST_LEVEL = 15


def contract_years(contracts: DataFrame, surrenders: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """One row per clean contract and calendar year in which it could be surrendered: year, contract_year, surrendered.

    That is each year after the issue year up to that of the surrender. Repeated surrenders count once, and those of
    contracts that aren't given are ignored.
    """
    ended = surrenders.groupBy("policy_id").agg(F.year(F.min("surrender_date")).alias("ended"))
    start = F.greatest(F.col("issue_year") + 1, F.lit(first))
    end = F.least(F.coalesce("ended", F.lit(last)), F.lit(last))
    return (contracts.join(ended, "policy_id", "left").where(start <= end)
            .select("*", F.explode(F.sequence(start, end)).alias("year"))
            .withColumns({"contract_year": F.col("year") - F.col("issue_year"),
                          "surrendered": F.coalesce(F.col("year") == F.col("ended"), F.lit(False))}))


def surrender_experience(exposed: DataFrame) -> DataFrame:
    """Contracts exposed and surrendered per rider and contract year, with their rate."""
    counts = exposed.groupBy("rider_type", "contract_year").agg(
        F.count(F.lit(1)).alias("exposed_contracts"), F.count_if("surrendered").alias("surrendered_contracts"))
    return counts.withColumn("surrender_rate", F.col("surrendered_contracts") / F.col("exposed_contracts"))


def _features() -> dict[str, Column]:
    """What the model knows of a contract in one of its years."""
    age, value = (F.col("age") - 60) / 10, F.log(F.greatest("premium", F.lit(1.0)) / 100_000)
    level = F.least("contract_year", F.lit(LAST_LEVEL))
    return {"age_decades": age, "age_squared": age * age, "log_value": value, "log_value_age": value * age,
            "fee_percent": F.col("fee") * 100, **{f"is_{rider}": (F.col("rider_type") == rider).cast("double") for rider in ("GMWB", "GMIB")},
            **{f"year_{k}": (level == k).cast("double") for k in range(2, LAST_LEVEL + 1)}}


class SurrenderModel(NamedTuple):
    """A fitted logistic model: the log odds of a surrender are the intercept and the weighted features."""

    intercept: float
    weights: dict[str, float]


def fit_surrender_model(exposed: DataFrame) -> SurrenderModel:
    """Fit the chance that a contract is surrendered within a year to past contract-years."""
    features = _features()
    rows = exposed.select(F.col("surrendered").cast("double").alias("label"), *(c.alias(name) for name, c in features.items()))
    fitted = LogisticRegression(maxIter=60, regParam=1e-6).fit(VectorAssembler(inputCols=[*features], outputCol="features").transform(rows))
    return SurrenderModel(fitted.intercept, dict(zip(features, fitted.coefficients.toArray().tolist())))


def surrender_chances(rows: DataFrame, model: SurrenderModel) -> DataFrame:
    """The rows, which need a ``contract_year``, with their surrender_probability for that year."""
    odds = sum((feature * model.weights[name] for name, feature in _features().items()), F.lit(model.intercept))
    return rows.withColumn("surrender_probability", 1 / (1 + F.exp(-odds)))
