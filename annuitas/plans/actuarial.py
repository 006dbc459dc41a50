"""Actuarial jobs: projections, guaranteed benefits, reserves, stress tests and profitability."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from annuitas.operators import actuarial as AC
from annuitas.sources.tables import read_table

PAYOUT_WINDOW = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def _contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return AC.clean_contracts(read_table(spark, base_dir, "policies"))


def _returns(spark: SparkSession, base_dir: str) -> dict:
    return AC.return_table(read_table(spark, base_dir, "market_returns"))


def _projected(spark: SparkSession, base_dir: str) -> DataFrame:
    mortality = AC.mortality_table(read_table(spark, base_dir, "mortality_rates"))
    return AC.with_projection(_contracts(spark, base_dir), _returns(spark, base_dir), mortality)


def account_value_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account value of each clean contract for every year from issue to 2050."""
    return AC.account_value_projection(_projected(spark, base_dir))


def gmib_benefit_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income benefit base and annuitization date of each clean GMIB contract."""
    return AC.gmib_benefit_base(_contracts(spark, base_dir))


def gmwb_withdrawal_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guaranteed yearly withdrawals of each clean GMWB contract."""
    return AC.gmwb_withdrawal_schedule(_projected(spark, base_dir))


def survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival probability of each clean contract's holder per policy year."""
    return AC.survival_curve(_projected(spark, base_dir))


def expected_gmwb_cashflows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival-weighted GMWB withdrawals of the book per calendar year 2025-2050."""
    return AC.expected_gmwb_cashflows(_projected(spark, base_dir), spark)


def longevity_exposure_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premium, life expectancy and expected withdrawals per age band, gender and rider."""
    return AC.longevity_exposure_by_cohort(_projected(spark, base_dir))


def market_stress_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Book account value per year under the base, crash and low-return scenarios."""
    return AC.market_stress_test(_contracts(spark, base_dir), _returns(spark, base_dir))


def rate_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present value of the expected GMWB payouts at 3%, 4% and 5%."""
    return AC.rate_sensitivity(expected_gmwb_cashflows(spark, base_dir))


def gmwb_reserve_by_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reserve of each clean GMWB contract at a 4% discount rate."""
    return AC.gmwb_reserve_by_policy(_projected(spark, base_dir))


def high_exposure_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 contracts whose guarantee most exceeds their 2024 account value."""
    return AC.high_exposure_policies(_projected(spark, base_dir), 100)


def gmwb_account_rollforward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year the GMWB account runs dry, its 2050 value and the total withdrawn."""
    return AC.gmwb_account_rollforward(_contracts(spark, base_dir), _returns(spark, base_dir))


def fee_income_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fee income and premium for every grouping of age band, gender and rider type."""
    return AC.fee_income_cube(_contracts(spark, base_dir))


def policy_profitability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present value of fees less the guarantee reserve per clean contract, at 4%."""
    return AC.policy_profitability(_projected(spark, base_dir))


def cohort_profitability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected profit per grouping of age band, gender and rider type, with loss counts."""
    return AC.cohort_profitability(_projected(spark, base_dir))


def upcoming_payout_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts whose deferral ends during 2025."""
    return AC.upcoming_payout_starts(_contracts(spark, base_dir), *PAYOUT_WINDOW)


_ISO = ("CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN TRY_STRPTIME(start_date, '%Y-%m-%d')::DATE END")

# Reference SQL building blocks: clean contracts, year-by-year account values and survival.
_BASE = f"""
WITH RECURSIVE
d AS (SELECT DISTINCT * FROM policies),
u AS (SELECT * FROM d WHERE policy_id IN (SELECT policy_id FROM d GROUP BY 1 HAVING count(*) = 1)),
c AS (SELECT *, {_ISO} AS issue_date, year({_ISO})::INTEGER AS issue_year,
             ({_ISO} + deferral_years * 365)::DATE AS deferral_end,
             total_fees::DOUBLE AS fee, initial_value::DOUBLE AS premium,
             CAST(floor((age - 45) / 5) * 5 + 45 AS INTEGER) || '-' || CAST(floor((age - 45) / 5) * 5 + 49 AS INTEGER)
               AS age_band
      FROM u WHERE gender IN ('M', 'F') AND age BETWEEN 45 AND 80 AND deferral_years IN (0, 5, 10, 15, 20)
        AND rider_type IN ('None', 'GMWB', 'GMIB') AND {_ISO} IS NOT NULL),
mr AS (SELECT year, any_value(return_pct) AS return_pct FROM market_returns GROUP BY 1),
av AS (
  SELECT policy_id, issue_year AS calendar_year, premium AS account_value, fee FROM c WHERE issue_year <= 2050
  UNION ALL
  SELECT av.policy_id, av.calendar_year + 1, av.account_value * (1 + m.return_pct / 100) * (1 - av.fee), av.fee
  FROM av LEFT JOIN mr m ON m.year = av.calendar_year + 1 WHERE av.calendar_year < 2050
),
q AS (SELECT DISTINCT age, gender, mortality_rate FROM mortality_rates),
sv AS (
  SELECT policy_id, 0 AS k, age, gender, issue_year, 1.0::DOUBLE AS s FROM c
  UNION ALL
  SELECT sv.policy_id, sv.k + 1, sv.age, sv.gender, sv.issue_year,
         sv.s * (1 - CASE WHEN sv.age + sv.k > 100 THEN 1.0 ELSE q.mortality_rate END)
  FROM sv LEFT JOIN q ON q.age = sv.age + sv.k AND q.gender = sv.gender
  WHERE (sv.s IS NULL OR sv.s <> 0) AND sv.k < 102 - sv.age
),
gw AS (SELECT *, year(deferral_end) AS pay_from, least(2050, issue_year + 100 - age) AS pay_to,
              0.05 * premium AS withdrawal FROM c WHERE rider_type = 'GMWB'),
sched AS (SELECT policy_id, age, issue_year, withdrawal,
                 unnest(generate_series(pay_from, pay_to)) AS calendar_year FROM gw),
sw AS (SELECT sched.*, coalesce(sv.s, 0) AS s FROM sched
       LEFT JOIN sv ON sv.policy_id = sched.policy_id AND sv.issue_year + sv.k = sched.calendar_year)
"""

ACCOUNT_VALUE_PROJECTION_SQL = _BASE + "SELECT policy_id, calendar_year::INTEGER AS calendar_year, account_value FROM av"

GMIB_BENEFIT_BASE_SQL = _BASE + """
SELECT policy_id, deferral_end AS annuitization_date, premium * pow(1.06, deferral_years) AS benefit_base
FROM c WHERE rider_type = 'GMIB'
"""

GMWB_WITHDRAWAL_SCHEDULE_SQL = _BASE + """
SELECT policy_id, calendar_year::INTEGER AS calendar_year, (age + calendar_year - issue_year)::INTEGER AS attained_age,
       withdrawal FROM sched
"""

SURVIVAL_CURVE_SQL = _BASE + """
SELECT policy_id, k::INTEGER AS policy_year, (issue_year + k)::INTEGER AS calendar_year,
       (age + k)::INTEGER AS attained_age, s AS survival_prob FROM sv
"""

_CASHFLOWS = """,
years AS (SELECT range::INTEGER AS calendar_year FROM range(2025, 2051)),
cf AS (SELECT years.calendar_year, count(sw.policy_id)::BIGINT AS paying_contracts,
              coalesce(sum(sw.withdrawal * sw.s), 0) AS expected_payout
       FROM years LEFT JOIN sw ON sw.calendar_year = years.calendar_year GROUP BY 1)
"""

EXPECTED_GMWB_CASHFLOWS_SQL = _BASE + _CASHFLOWS + "SELECT * FROM cf"

RATE_SENSITIVITY_SQL = _BASE + _CASHFLOWS + """
SELECT r::DOUBLE AS discount_rate, sum(expected_payout / pow(1 + r::DOUBLE, calendar_year - 2024)) AS present_value
FROM cf, (VALUES (0.03), (0.04), (0.05)) t(r) GROUP BY r
"""

LONGEVITY_EXPOSURE_BY_COHORT_SQL = _BASE + """,
le AS (SELECT policy_id, coalesce(sum(s) FILTER (WHERE k >= 1), 0) AS life FROM sv GROUP BY 1),
ew AS (SELECT policy_id, sum(withdrawal * s) AS ew FROM sw GROUP BY 1)
SELECT age_band, gender, rider_type, count(*)::BIGINT AS contracts,
       sum(initial_value)::DECIMAL(25,2) AS total_initial_value, avg(le.life) AS avg_life_expectancy,
       coalesce(sum(ew.ew), 0) AS expected_withdrawals
FROM c LEFT JOIN le USING (policy_id) LEFT JOIN ew USING (policy_id) GROUP BY 1, 2, 3
"""

MARKET_STRESS_TEST_SQL = _BASE + """,
sc AS (SELECT 'base' AS scenario, year, return_pct FROM mr
       UNION ALL SELECT 'crash', year, CASE WHEN year = 2025 THEN return_pct - 30 ELSE return_pct END FROM mr
       UNION ALL SELECT 'low_returns', year, CASE WHEN year BETWEEN 2025 AND 2050 THEN return_pct - 2 ELSE return_pct END
       FROM mr),
sav AS (
  SELECT s.scenario, c.policy_id, c.issue_year AS calendar_year, c.premium AS account_value, c.fee
  FROM c, (VALUES ('base'), ('crash'), ('low_returns')) s(scenario) WHERE c.issue_year <= 2050
  UNION ALL
  SELECT sav.scenario, sav.policy_id, sav.calendar_year + 1,
         sav.account_value * (1 + sc.return_pct / 100) * (1 - sav.fee), sav.fee
  FROM sav LEFT JOIN sc ON sc.scenario = sav.scenario AND sc.year = sav.calendar_year + 1
  WHERE sav.calendar_year < 2050
)
SELECT scenario, calendar_year::INTEGER AS calendar_year, sum(account_value) AS total_account_value
FROM sav WHERE calendar_year >= 2025 GROUP BY 1, 2
"""

GMWB_RESERVE_BY_POLICY_SQL = _BASE + """
SELECT gw.policy_id,
       coalesce(sum(sw.withdrawal * sw.s / pow(1.04, sw.calendar_year - 2024)) FILTER (WHERE sw.calendar_year >= 2025), 0)
         AS reserve
FROM gw LEFT JOIN sw USING (policy_id) GROUP BY 1
"""

HIGH_EXPOSURE_POLICIES_SQL = _BASE + """,
x AS (SELECT c.policy_id, c.rider_type,
             CASE WHEN c.rider_type = 'GMWB' THEN c.premium
                  ELSE c.premium * pow(1.06, least(c.deferral_years, 2024 - c.issue_year)) END AS benefit_base,
             av.account_value AS account_value_2024
      FROM c LEFT JOIN av ON av.policy_id = c.policy_id AND av.calendar_year = 2024
      WHERE c.rider_type IN ('GMWB', 'GMIB') AND c.issue_year <= 2024)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY benefit_base - account_value_2024 DESC NULLS LAST, policy_id))::INTEGER AS rank,
         policy_id, rider_type, benefit_base, account_value_2024, benefit_base - account_value_2024 AS exposure
  FROM x) WHERE rank <= 100
"""

_W = "(CASE WHEN rf.y + 1 >= rf.pay_from THEN 0.05 * rf.premium ELSE 0.0 END)"
_G = f"((rf.av - {_W}) * (1 + m.return_pct / 100) * (1 - rf.fee))"
_AV = f"(CASE WHEN {_G} IS NULL THEN NULL ELSE greatest(0.0, {_G}) END)"
GMWB_ACCOUNT_ROLLFORWARD_SQL = _BASE + f""",
rf AS (
  SELECT policy_id, issue_year AS y, premium AS av, NULL::INTEGER AS depleted, 0.0::DOUBLE AS withdrawn,
         premium, fee, year(deferral_end) AS pay_from
  FROM c WHERE rider_type = 'GMWB' AND issue_year <= 2050
  UNION ALL
  SELECT rf.policy_id, rf.y + 1, {_AV}, coalesce(rf.depleted, CASE WHEN {_AV} = 0 THEN rf.y + 1 END),
         rf.withdrawn + {_W}, rf.premium, rf.fee, rf.pay_from
  FROM rf LEFT JOIN mr m ON m.year = rf.y + 1 WHERE rf.y < 2050
)
SELECT policy_id, depleted::INTEGER AS depletion_year, av AS account_value_2050, withdrawn AS total_withdrawn
FROM rf WHERE y = 2050
"""

FEE_INCOME_CUBE_SQL = _BASE + """
SELECT age_band, gender, rider_type, count(*)::BIGINT AS contracts,
       sum(initial_value)::DECIMAL(25,2) AS total_initial_value,
       sum(initial_value * total_fees)::DECIMAL(30,6) AS annual_fee_income,
       sum(total_fees)::DOUBLE / count(*) AS avg_total_fees
FROM c GROUP BY CUBE (age_band, gender, rider_type)
"""

_PROFIT = """,
py AS (SELECT policy_id, issue_year, fee,
              unnest(generate_series(greatest(issue_year + 1, 2025), 2050)) AS y FROM c),
inc AS (SELECT py.policy_id,
               sum(coalesce(av.account_value * py.fee * coalesce(sv.s, 0), 0) / pow(1.04, py.y - 2024)) AS pv
        FROM py LEFT JOIN av ON av.policy_id = py.policy_id AND av.calendar_year = py.y - 1
        LEFT JOIN sv ON sv.policy_id = py.policy_id AND sv.issue_year + sv.k = py.y GROUP BY 1),
res AS (SELECT gw.policy_id,
               coalesce(sum(sw.withdrawal * sw.s / pow(1.04, sw.calendar_year - 2024))
                        FILTER (WHERE sw.calendar_year >= 2025), 0) AS reserve
        FROM gw LEFT JOIN sw USING (policy_id) GROUP BY 1),
pf AS (SELECT c.policy_id, c.age_band, c.gender, c.rider_type, coalesce(inc.pv, 0) AS pv_fees,
              coalesce(res.reserve, 0) AS guarantee_cost,
              coalesce(inc.pv, 0) - coalesce(res.reserve, 0) AS expected_profit
       FROM c LEFT JOIN inc USING (policy_id) LEFT JOIN res USING (policy_id))
"""

POLICY_PROFITABILITY_SQL = _BASE + _PROFIT + "SELECT policy_id, pv_fees, guarantee_cost, expected_profit FROM pf"

COHORT_PROFITABILITY_SQL = _BASE + _PROFIT + """
SELECT age_band, gender, rider_type, count(*)::BIGINT AS contracts, sum(pv_fees) AS total_pv_fees,
       sum(guarantee_cost) AS total_guarantee_cost, sum(expected_profit) AS total_expected_profit,
       count_if(expected_profit < 0)::BIGINT AS loss_contracts
FROM pf GROUP BY CUBE (age_band, gender, rider_type)
"""

UPCOMING_PAYOUT_STARTS_SQL = _BASE + """
SELECT policy_id, deferral_end, rider_type, initial_value,
       CASE WHEN rider_type = 'GMWB' THEN 0.05 * premium END AS annual_withdrawal
FROM c WHERE deferral_end BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""
