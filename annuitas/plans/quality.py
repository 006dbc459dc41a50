"""Data-quality jobs over the book, the legacy block and the assumption tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from annuitas.operators import assumptions as A
from annuitas.operators import legacy as LG
from annuitas.operators import quality as Q
from annuitas.operators import repair as R
from annuitas.session import new_work_dir
from annuitas.sources.tables import create_database, read_table, repoint_table, write_version

STATUS_AS_OF = dt.date(2025, 1, 1)


def _policies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "policies")


def duplicate_policy_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids on more than one book row, with row and distinct-row counts."""
    return Q.duplicate_policy_ids(_policies(spark, base_dir))


def policy_domain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Book rows outside the generator's value domains, one row per broken rule."""
    return Q.domain_violations(_policies(spark, base_dir))


def policy_fee_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Book rows breaking fee-band and death-benefit rules, one row per broken rule."""
    return Q.fee_rule_violations(_policies(spark, base_dir))


def recompute_total_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored total fee against the sum of its four parts, within the rounding gap."""
    return Q.recompute_total_fees(_policies(spark, base_dir))


def status_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status recomputed as of 2025-01-01 against the stored status."""
    return Q.status_drift(_policies(spark, base_dir), STATUS_AS_OF)


def clean_policy_book(spark: SparkSession, base_dir: str, as_of: str = STATUS_AS_OF.isoformat()) -> DataFrame:
    """The repaired book with one row per contract, as a table; unusable rows go to a table beside it with reasons."""
    location = new_work_dir(spark, "clean-book")
    db = create_database(spark, location)
    clean, apart = R.clean_and_set_apart(R.repair_policies(_policies(spark, base_dir), dt.date.fromisoformat(as_of)))
    for name, rows in (("quarantined_policies", apart), ("clean_policies", clean)):
        repoint_table(spark, f"{db}.{name}", rows.schema, write_version(rows, f"{location}/{name}"))
    return spark.table(f"{db}.clean_policies")


def legacy_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy rows that cannot be mapped onto the canonical columns, one row per problem."""
    return LG.legacy_rejects(read_table(spark, base_dir, "legacy_policies"))


def legacy_book_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy contracts whose id is already in the book."""
    return LG.book_overlap(read_table(spark, base_dir, "legacy_policies"), _policies(spark, base_dir))


def harmonize_legacy_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harmonised legacy rows, written as a table beside the rejects and the book overlaps."""
    legacy = read_table(spark, base_dir, "legacy_policies")
    book = _policies(spark, base_dir)
    location = new_work_dir(spark, "legacy")
    db = create_database(spark, location)
    outputs = {
        "legacy_harmonized": LG.harmonize(legacy, book),
        "legacy_rejects": LG.legacy_rejects(legacy),
        "legacy_book_overlap": LG.book_overlap(legacy, book),
    }
    for name, df in outputs.items():
        repoint_table(spark, f"{db}.{name}", df.schema, write_version(df, f"{location}/{name}"))
    return spark.table(f"{db}.legacy_harmonized")


def assumption_table_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, duplicate, null, out-of-range and unexpected assumption cells."""
    return A.assumption_problems(spark, read_table(spark, base_dir, "market_returns"),
                                 read_table(spark, base_dir, "mortality_rates"))


_ISO = ("CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN TRY_STRPTIME(start_date, '%Y-%m-%d')::DATE END")

DUPLICATE_POLICY_IDS_SQL = """
SELECT policy_id, count(*)::BIGINT AS row_count,
       count(DISTINCT (age, gender, start_date, deferral_years, initial_value, rider_type, has_death_benefit,
                       death_benefit_type, has_beneficiary, me_fees, admin_fees, rider_fees,
                       death_benefit_fees, total_fees, status))::BIGINT AS distinct_rows
FROM policies GROUP BY 1 HAVING count(*) >= 2
"""

POLICY_DOMAIN_VIOLATIONS_SQL = f"""
SELECT policy_id, rule, value FROM (
  SELECT policy_id, 'gender_domain' AS rule, gender AS value, gender NOT IN ('M', 'F') AS bad FROM policies
  UNION ALL SELECT policy_id, 'age_range', CAST(age AS VARCHAR), age NOT BETWEEN 45 AND 80 FROM policies
  UNION ALL SELECT policy_id, 'deferral_domain', CAST(deferral_years AS VARCHAR),
                   deferral_years NOT IN (0, 5, 10, 15, 20) FROM policies
  UNION ALL SELECT policy_id, 'value_range', CAST(initial_value AS VARCHAR),
                   initial_value NOT BETWEEN 50000 AND 1000000 OR initial_value % 1000 <> 0 FROM policies
  UNION ALL SELECT policy_id, 'rider_domain', rider_type, rider_type NOT IN ('None', 'GMWB', 'GMIB') FROM policies
  UNION ALL SELECT policy_id, 'benefit_type_domain', death_benefit_type,
                   death_benefit_type NOT IN ('None', 'AccountValue', 'ReturnOfPremium', 'SteppedUp') FROM policies
  UNION ALL SELECT policy_id, 'start_date_invalid', start_date, {_ISO} IS NULL FROM policies
  UNION ALL SELECT policy_id, 'status_domain', status, status NOT IN ('deferred', 'payout') FROM policies
) WHERE coalesce(bad, false)
"""


def _band_sql(fee: str, lo: float, hi: float) -> str:
    return f"({fee} < {lo} OR {fee} > {hi})"


POLICY_FEE_RULE_VIOLATIONS_SQL = f"""
SELECT policy_id, rule FROM (
  SELECT policy_id, 'no_benefit_type' AS rule,
         NOT has_death_benefit AND death_benefit_type <> 'None' AS bad FROM policies
  UNION ALL SELECT policy_id, 'no_benefit_beneficiary', NOT has_death_benefit AND has_beneficiary FROM policies
  UNION ALL SELECT policy_id, 'no_benefit_fee', NOT has_death_benefit AND death_benefit_fees <> 0 FROM policies
  UNION ALL SELECT policy_id, 'plain_benefit',
                   has_death_benefit AND rider_type = 'None' AND death_benefit_type <> 'AccountValue' FROM policies
  UNION ALL SELECT policy_id, 'rider_fee_zero', (rider_fees = 0) <> (rider_type = 'None') FROM policies
  UNION ALL SELECT policy_id, 'me_band', CASE
      WHEN NOT has_death_benefit AND rider_type = 'None' THEN {_band_sql('me_fees', 0.005, 0.009)}
      WHEN NOT has_death_benefit AND rider_type = 'GMWB' THEN {_band_sql('me_fees', 0.008, 0.012)}
      WHEN NOT has_death_benefit AND rider_type = 'GMIB' THEN {_band_sql('me_fees', 0.009, 0.013)}
      WHEN has_death_benefit AND rider_type = 'None' THEN {_band_sql('me_fees', 0.008, 0.012)}
      WHEN has_death_benefit AND rider_type = 'GMWB' THEN {_band_sql('me_fees', 0.012, 0.016)}
      WHEN has_death_benefit AND rider_type = 'GMIB' THEN {_band_sql('me_fees', 0.013, 0.017)} END FROM policies
  UNION ALL SELECT policy_id, 'admin_band', {_band_sql('admin_fees', 0.001, 0.003)} FROM policies
  UNION ALL SELECT policy_id, 'rider_band', CASE
      WHEN rider_type = 'None' THEN rider_fees <> 0
      WHEN rider_type = 'GMWB' THEN {_band_sql('rider_fees', 0.006, 0.012)}
      WHEN rider_type = 'GMIB' THEN {_band_sql('rider_fees', 0.007, 0.013)} END FROM policies
  UNION ALL SELECT policy_id, 'benefit_fee_band', CASE
      WHEN death_benefit_type IN ('None', 'AccountValue') THEN death_benefit_fees <> 0
      WHEN death_benefit_type = 'ReturnOfPremium' THEN {_band_sql('death_benefit_fees', 0.002, 0.004)}
      WHEN death_benefit_type = 'SteppedUp' THEN {_band_sql('death_benefit_fees', 0.003, 0.006)} END FROM policies
  UNION ALL SELECT policy_id, 'total_gap',
                   abs(total_fees - (me_fees + admin_fees + rider_fees + death_benefit_fees)) > 0.0002 FROM policies
) WHERE coalesce(bad, false)
"""

RECOMPUTE_TOTAL_FEES_SQL = """
SELECT policy_id, total_fees,
       (me_fees + admin_fees + rider_fees + death_benefit_fees)::DECIMAL(6,4) AS parts_sum,
       (total_fees - (me_fees + admin_fees + rider_fees + death_benefit_fees))::DECIMAL(7,4) AS gap,
       abs(total_fees - (me_fees + admin_fees + rider_fees + death_benefit_fees)) <= 0.0002 AS within_tolerance
FROM policies
"""

STATUS_DRIFT_SQL = f"""
WITH x AS (SELECT *, CASE WHEN abs(deferral_years) <= 10000
                          THEN ({_ISO} + deferral_years * 365)::DATE END AS deferral_end FROM policies),
y AS (SELECT *, CASE WHEN deferral_end IS NOT NULL THEN
                  CASE WHEN deferral_end <= DATE '2025-01-01' THEN 'payout' ELSE 'deferred' END END AS computed
      FROM x)
SELECT policy_id, start_date, deferral_years, deferral_end, status AS stored_status,
       computed AS computed_status, CASE WHEN computed IS NOT NULL THEN status <> computed END AS changed
FROM y
"""

_BENEFIT_MAP = ("CASE lower(death_benefit_type) WHEN 'none' THEN 'None' WHEN 'av' THEN 'AccountValue' "
                "WHEN 'accountvalue' THEN 'AccountValue' WHEN 'rop' THEN 'ReturnOfPremium' "
                "WHEN 'returnofpremium' THEN 'ReturnOfPremium' WHEN 'stepup' THEN 'SteppedUp' "
                "WHEN 'steppedup' THEN 'SteppedUp' END")
_LEGACY_DATE = ("CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                "THEN TRY_STRPTIME(issue_date, '%Y-%m-%d') "
                "WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
                "THEN TRY_STRPTIME(issue_date, '%m/%d/%Y') "
                "WHEN regexp_full_match(issue_date, '[0-9]{8}') THEN TRY_STRPTIME(issue_date, '%Y%m%d') END")
_REQUIRED = ["issue_age", "issue_date", "premium", "has_gmwb", "has_gmib", "death_benefit_type",
             "has_beneficiary", "me_fees", "admin_fees", "rider_fees", "death_benefit_fee", "total_fees"]

_LEGACY_PROBLEMS = (
    "WITH d AS (SELECT DISTINCT * FROM legacy_policies), p AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT d.*, '{c}' AS column_name, 'missing_value' AS reason FROM d WHERE {c} IS NULL" for c in _REQUIRED)
    + f"\nUNION ALL SELECT d.*, 'issue_date', 'invalid_date' FROM d WHERE issue_date IS NOT NULL AND"
      f" ({_LEGACY_DATE}) IS NULL"
    + "\nUNION ALL SELECT d.*, 'premium', 'invalid_premium' FROM d WHERE premium <= 0"
    + "\nUNION ALL SELECT d.*, NULL, 'rider_conflict' FROM d WHERE has_gmwb AND has_gmib"
    + f"\nUNION ALL SELECT d.*, 'death_benefit_type', 'unknown_benefit_type' FROM d"
      f" WHERE death_benefit_type IS NOT NULL AND ({_BENEFIT_MAP}) IS NULL\n)"
)

LEGACY_REJECTS_SQL = _LEGACY_PROBLEMS + "\nSELECT policy_id, column_name, reason FROM p"


def _legacy_fee(col: str) -> str:
    exact = f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,18))"
    return f"round(CASE WHEN total_fees > 0.1 THEN {exact} / 100 ELSE {exact} END, 4)::DECIMAL(5,4)"


HARMONIZE_LEGACY_POLICIES_SQL = _LEGACY_PROBLEMS + f""",
ok AS (SELECT * FROM d EXCEPT SELECT * EXCLUDE (column_name, reason) FROM p),
m AS (
  SELECT policy_id, issue_age AS age, NULL::VARCHAR AS gender,
         strftime(({_LEGACY_DATE}), '%Y-%m-%d') AS start_date, NULL::INTEGER AS deferral_years,
         premium::DECIMAL(15,2) AS initial_value,
         CASE WHEN has_gmwb THEN 'GMWB' WHEN has_gmib THEN 'GMIB' ELSE 'None' END AS rider_type,
         ({_BENEFIT_MAP}) <> 'None' AS has_death_benefit, ({_BENEFIT_MAP}) AS death_benefit_type,
         has_beneficiary, {_legacy_fee('me_fees')} AS me_fees, {_legacy_fee('admin_fees')} AS admin_fees,
         {_legacy_fee('rider_fees')} AS rider_fees, {_legacy_fee('death_benefit_fee')} AS death_benefit_fees,
         {_legacy_fee('total_fees')} AS total_fees, NULL::VARCHAR AS status
  FROM ok WHERE policy_id NOT IN (SELECT policy_id FROM policies)
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY age DESC NULLS LAST, start_date DESC NULLS LAST,
           initial_value DESC NULLS LAST, rider_type DESC NULLS LAST, has_death_benefit DESC NULLS LAST,
           death_benefit_type DESC NULLS LAST, has_beneficiary DESC NULLS LAST, me_fees DESC NULLS LAST,
           admin_fees DESC NULLS LAST, rider_fees DESC NULLS LAST, death_benefit_fees DESC NULLS LAST,
           total_fees DESC NULLS LAST) AS rn FROM m
) WHERE rn = 1
"""

LEGACY_BOOK_OVERLAP_SQL = """
WITH l AS (SELECT policy_id, count(*)::BIGINT AS legacy_rows FROM (SELECT DISTINCT * FROM legacy_policies) GROUP BY 1),
b AS (SELECT policy_id, count(*)::BIGINT AS book_rows FROM policies GROUP BY 1)
SELECT policy_id, legacy_rows, book_rows FROM l JOIN b USING (policy_id)
"""

ASSUMPTION_TABLE_CHECKS_SQL = """
WITH ey AS (SELECT range::INTEGER AS year FROM range(2000, 2051)),
my AS (SELECT year, count(*) AS n, count_if(return_pct IS NULL) AS nulls, count_if(return_pct < -100) AS bad
       FROM market_returns GROUP BY 1),
jy AS (SELECT coalesce(ey.year, my.year) AS year, ey.year IS NOT NULL AS expected, n, nulls, bad
       FROM ey FULL OUTER JOIN my ON ey.year = my.year),
em AS (SELECT a.range::INTEGER AS age, g.gender FROM range(45, 101) a, (VALUES ('M'), ('F')) g(gender)),
mm AS (SELECT age, gender, count(*) AS n, count_if(mortality_rate IS NULL) AS nulls,
              count_if(mortality_rate < 0 OR mortality_rate > 1) AS bad FROM mortality_rates GROUP BY 1, 2),
jm AS (SELECT coalesce(em.age, mm.age) AS age, coalesce(em.gender, mm.gender) AS gender,
              em.age IS NOT NULL AS expected, n, nulls, bad
       FROM em FULL OUTER JOIN mm ON em.age = mm.age AND em.gender = mm.gender),
c AS (SELECT 'market_returns' AS table_name, CAST(year AS VARCHAR) AS cell, expected, n, nulls, bad FROM jy
      UNION ALL SELECT 'mortality_rates', CAST(age AS VARCHAR) || ':' || gender, expected, n, nulls, bad FROM jm)
SELECT DISTINCT table_name, cell, problem FROM (
  SELECT table_name, cell, 'missing' AS problem FROM c WHERE n IS NULL
  UNION ALL SELECT table_name, cell, 'duplicate' FROM c WHERE n >= 2
  UNION ALL SELECT table_name, cell, 'null_value' FROM c WHERE nulls > 0
  UNION ALL SELECT table_name, cell, 'out_of_range' FROM c WHERE bad > 0
  UNION ALL SELECT table_name, cell, 'unexpected' FROM c WHERE NOT expected
)
"""
