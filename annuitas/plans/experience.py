"""Jobs on surrenders and rider offers: past experience, predictions and fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annuitas.operators import pricing
from annuitas.operators import surrenders as S
from annuitas.operators.actuarial import clean_contracts
from annuitas.sources.tables import read_table


def _contract_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.contract_years(clean_contracts(read_table(spark, base_dir, "policies")), read_table(spark, base_dir, "surrenders"))


def surrender_experience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts exposed and surrendered per rider and contract year, 2015 to 2024."""
    return S.surrender_experience(_contract_years(spark, base_dir))


def surrender_rate_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each contract in force is surrendered in the year after the last recorded one."""
    model = S.fit_surrender_model(_contract_years(spark, base_dir))
    held = clean_contracts(read_table(spark, base_dir, "policies")).where(F.col("issue_year") <= S.LAST_YEAR)
    held = held.join(read_table(spark, base_dir, "surrenders").select("policy_id"), "policy_id", "left_anti")
    held = held.withColumn("contract_year", F.lit(S.LAST_YEAR + 1) - F.col("issue_year"))
    return S.surrender_chances(held, model).select("policy_id", "rider_type", "contract_year", "surrender_probability")


def fee_optimizer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rider fee with the highest expected profit for each rider, gender and age band, from the offers made."""
    return pricing.best_fees(pricing.acceptance_curves(read_table(spark, base_dir, "rider_offers")))


SURRENDER_EXPERIENCE_SQL = """
WITH one AS (SELECT policy_id FROM (SELECT DISTINCT * FROM policies) GROUP BY 1 HAVING count(*) = 1),
clean AS (SELECT DISTINCT p.policy_id, rider_type, year(TRY_STRPTIME(start_date, '%Y-%m-%d')) AS issue_year
          FROM policies p JOIN one USING (policy_id)
          WHERE gender IN ('M', 'F') AND age BETWEEN 45 AND 80 AND deferral_years IN (0, 5, 10, 15, 20)
            AND rider_type IN ('None', 'GMWB', 'GMIB') AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND TRY_STRPTIME(start_date, '%Y-%m-%d') IS NOT NULL),
ended AS (SELECT DISTINCT policy_id, year(surrender_date) AS ended FROM surrenders),
years AS (SELECT rider_type, y - issue_year AS contract_year, coalesce(ended = y, false) AS surrendered
          FROM clean LEFT JOIN ended USING (policy_id), range(2015, 2025) r(y)
          WHERE y > issue_year AND (ended IS NULL OR ended >= y))
SELECT rider_type, contract_year::INTEGER AS contract_year, count(*)::BIGINT AS exposed_contracts,
       count_if(surrendered)::BIGINT AS surrendered_contracts, count_if(surrendered) / count(*)::DOUBLE AS surrender_rate
FROM years GROUP BY 1, 2
"""
