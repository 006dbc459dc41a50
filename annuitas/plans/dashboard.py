"""Portfolio dashboard jobs over the policy table."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from annuitas.operators import portfolio as P
from annuitas.schema import POLICY_SCHEMA
from annuitas.session import new_work_dir
from annuitas.sources.csv_files import read_csv_typed, write_csv
from annuitas.sources.tables import read_table
from pyspark.sql import types as T

# The detail filter unless another is given.
EXAMPLE_STATUSES = ["deferred"]
EXAMPLE_RIDERS = ["GMWB", "GMIB"]
EXAMPLE_AGE_LO, EXAMPLE_AGE_HI = 55, 62


def _policies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "policies")


def portfolio_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of policies, mean issue age, mean initial value and percent still deferred."""
    return P.portfolio_kpis(_policies(spark, base_dir))


def portfolio_kpi_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline figures formatted for display."""
    return P.kpi_labels(P.portfolio_kpis(_policies(spark, base_dir)))


def portfolio_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The generator's summary: count, mean age and value, and the mean of each fee rate."""
    return P.portfolio_summary(_policies(spark, base_dir))


def category_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of policies per value of the rider, benefit, beneficiary and status columns."""
    return P.category_shares(_policies(spark, base_dir))


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies per status with percent, largest first, for the status chart."""
    return P.status_counts(_policies(spark, base_dir))


def rider_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies per rider type, largest first, for the rider chart."""
    return P.rider_counts(_policies(spark, base_dir))


def gender_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies per gender with percent, for the gender chart."""
    return P.gender_counts(_policies(spark, base_dir))


def age_histogram_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies per age bin and gender."""
    return P.age_histogram_by_gender(_policies(spark, base_dir))


def initial_value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies per initial-value bin."""
    return P.initial_value_histogram(_policies(spark, base_dir))


def policies_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies issued per calendar year, ascending."""
    return P.policies_by_year(_policies(spark, base_dir))


def deferral_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies per deferral period, ascending."""
    return P.deferral_counts(_policies(spark, base_dir))


def policy_details(spark: SparkSession, base_dir: str, statuses: Sequence[str] = EXAMPLE_STATUSES,
                   riders: Sequence[str] = EXAMPLE_RIDERS, age_lo: int = EXAMPLE_AGE_LO,
                   age_hi: int = EXAMPLE_AGE_HI) -> DataFrame:
    """Policies of the given statuses, riders and ages, with issue year and month."""
    return P.policy_details(_policies(spark, base_dir), statuses, riders, age_lo, age_hi)


def filtered_count(spark: SparkSession, base_dir: str, statuses: Sequence[str] = EXAMPLE_STATUSES,
                   riders: Sequence[str] = EXAMPLE_RIDERS, age_lo: int = EXAMPLE_AGE_LO,
                   age_hi: int = EXAMPLE_AGE_HI) -> DataFrame:
    """Rows of the given statuses, riders and ages next to all rows."""
    return P.filtered_count(_policies(spark, base_dir), statuses, riders, age_lo, age_hi)


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statuses and rider types offered as filter choices, in order of first appearance."""
    return P.filter_options(_policies(spark, base_dir))


def age_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest and highest issue age, bounding the age filter."""
    return P.age_bounds(_policies(spark, base_dir))


def head_sample(spark: SparkSession, base_dir: str, size: int = 1000) -> DataFrame:
    """The first policies in policy-number order, 1,000 by default; a size of 0 means all."""
    return P.head_sample(_policies(spark, base_dir), size)


def fee_value_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Initial value against total fee rate per policy, for the scatter chart."""
    return P.fee_value_points(_policies(spark, base_dir))


def extract_policies(spark: SparkSession, base_dir: str, limit: int = 0) -> DataFrame:
    """The whole policy table for downstream analytics, or any ``limit`` of its rows."""
    return P.extract(_policies(spark, base_dir), limit)


DETAIL_SCHEMA = T.StructType(POLICY_SCHEMA.fields + [T.StructField("year", T.IntegerType()),
                                                     T.StructField("month", T.IntegerType())])


def export_filtered_policies(details: DataFrame, target_dir: str, stamp: float | None = None) -> str:
    """Write detail rows as CSV into ``annuity_policies_filtered_<yyyyMMdd_HHmmss>`` below ``target_dir``."""
    label = time.strftime("%Y%m%d_%H%M%S", time.gmtime(time.time() if stamp is None else stamp))
    path = f"{target_dir.rstrip('/')}/annuity_policies_filtered_{label}"
    write_csv(details, path)
    return path


def filtered_policy_export(spark: SparkSession, base_dir: str, statuses: Sequence[str] = EXAMPLE_STATUSES,
                           riders: Sequence[str] = EXAMPLE_RIDERS, age_lo: int = EXAMPLE_AGE_LO,
                           age_hi: int = EXAMPLE_AGE_HI,
                           target_dir: str = "") -> DataFrame:
    """Export the rows of ``policy_details`` as a time-stamped CSV folder and read the folder back.

    The folder is made below ``target_dir``, or below the shared work folder if none is given.
    """
    details = policy_details(spark, base_dir, statuses, riders, age_lo, age_hi)
    path = export_filtered_policies(details, target_dir or new_work_dir(spark, "exports"))
    return read_csv_typed(spark, path, DETAIL_SCHEMA)


_ISO = ("CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN TRY_STRPTIME(start_date, '%Y-%m-%d') END")
_NUM = ("CASE WHEN regexp_full_match(policy_id, 'P[0-9]+') "
        "THEN TRY_CAST(substr(policy_id, 2) AS DECIMAL(38,0)) END")

PORTFOLIO_KPIS_SQL = """
SELECT count(*)::BIGINT AS policy_count,
       sum(age)::DOUBLE / count(age) AS avg_age,
       sum(initial_value)::DOUBLE / count(initial_value) AS avg_initial_value,
       count_if(status = 'deferred') * 100.0::DOUBLE / count(*) AS deferred_pct
FROM policies
"""

PORTFOLIO_KPI_LABELS_SQL = f"""
SELECT format('{{:,d}}', policy_count) AS policy_count, format('{{:,.1f}}', avg_age) AS avg_age,
       '$' || format('{{:,.0f}}', avg_initial_value) AS avg_initial_value,
       format('{{:,.1f}}', deferred_pct) || '%' AS deferred_pct
FROM ({PORTFOLIO_KPIS_SQL})
"""

PORTFOLIO_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS policy_count,
       sum(age)::DOUBLE / count(age) AS avg_age,
       sum(initial_value)::DOUBLE / count(initial_value) AS avg_initial_value,
       sum(me_fees)::DOUBLE / count(me_fees) AS avg_me_fees,
       sum(admin_fees)::DOUBLE / count(admin_fees) AS avg_admin_fees,
       sum(rider_fees)::DOUBLE / count(rider_fees) AS avg_rider_fees,
       sum(death_benefit_fees)::DOUBLE / count(death_benefit_fees) AS avg_death_benefit_fees,
       sum(total_fees)::DOUBLE / count(total_fees) AS avg_total_fees
FROM policies
"""

CATEGORY_SHARES_SQL = """
WITH v AS (
  SELECT 'rider_type' AS column_name, rider_type AS value FROM policies
  UNION ALL SELECT 'has_death_benefit', CAST(has_death_benefit AS VARCHAR) FROM policies
  UNION ALL SELECT 'death_benefit_type', death_benefit_type FROM policies
  UNION ALL SELECT 'has_beneficiary', CAST(has_beneficiary AS VARCHAR) FROM policies
  UNION ALL SELECT 'status', status FROM policies
), c AS (
  SELECT column_name, value, count(*) AS n, sum(count(*)) OVER (PARTITION BY column_name) AS total
  FROM v GROUP BY column_name, value
), q AS (
  SELECT column_name, value, (n * 100) // total AS quo, (n * 100) % total AS rem, total FROM c
)
SELECT column_name, value,
       (quo + CASE WHEN rem * 2 > total OR (rem * 2 = total AND quo % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE / 100
         AS share
FROM q WHERE value IS NOT NULL
"""


def _value_counts_sql(column: str, with_pct: bool) -> str:
    pct = "policy_count * 100.0::DOUBLE / sum(policy_count) OVER () AS pct," if with_pct else ""
    return f"""
WITH c AS (SELECT {column}, count(*)::BIGINT AS policy_count FROM policies GROUP BY {column}),
p AS (SELECT {column}, policy_count, {pct.replace(' AS pct,', ' AS pct') if with_pct else 'NULL AS pct'}
      FROM c)
SELECT {column}, policy_count, {'pct, ' if with_pct else ''}
       (row_number() OVER (ORDER BY policy_count DESC, {column}))::INTEGER AS position
FROM p WHERE {column} IS NOT NULL
"""


STATUS_COUNTS_SQL = _value_counts_sql("status", True)
GENDER_COUNTS_SQL = _value_counts_sql("gender", True)
RIDER_COUNTS_SQL = _value_counts_sql("rider_type", False)

AGE_HISTOGRAM_BY_GENDER_SQL = """
WITH b AS (SELECT min(age)::BIGINT AS lo, max(age)::BIGINT AS hi FROM policies),
x AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least((20 * (age - b.lo)) // (b.hi - b.lo) + 1, 20) END AS bin,
         gender, b.lo, b.hi
  FROM policies, b WHERE age IS NOT NULL
)
SELECT bin::INTEGER AS bin, gender,
       lo + (bin - 1) * (hi - lo)::DOUBLE / 20 AS bin_start,
       lo + bin * (hi - lo)::DOUBLE / 20 AS bin_end,
       count(*)::BIGINT AS policy_count
FROM x GROUP BY bin, gender, lo, hi
"""

INITIAL_VALUE_HISTOGRAM_SQL = """
WITH u AS (SELECT (initial_value * 100)::BIGINT AS v FROM policies WHERE initial_value IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM u),
x AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least((30 * (v - b.lo)) // (b.hi - b.lo) + 1, 30) END AS bin,
         b.lo, b.hi FROM u, b
)
SELECT bin::INTEGER AS bin,
       lo / 100.0::DOUBLE + (bin - 1) * ((hi - lo) / 100.0::DOUBLE) / 30 AS bin_start,
       lo / 100.0::DOUBLE + bin * ((hi - lo) / 100.0::DOUBLE) / 30 AS bin_end,
       count(*)::BIGINT AS policy_count
FROM x GROUP BY bin, lo, hi
"""

POLICIES_BY_YEAR_SQL = f"""
SELECT year({_ISO})::INTEGER AS issue_year, count(*)::BIGINT AS policy_count
FROM policies WHERE {_ISO} IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DEFERRAL_COUNTS_SQL = """
SELECT deferral_years, count(*)::BIGINT AS policy_count FROM policies
WHERE deferral_years IS NOT NULL GROUP BY 1 ORDER BY 1
"""

POLICY_DETAILS_SQL = f"""
SELECT *, year({_ISO})::INTEGER AS year, month({_ISO})::INTEGER AS month
FROM policies
WHERE status IN ('deferred') AND rider_type IN ('GMWB', 'GMIB') AND age BETWEEN 55 AND 62
"""

FILTERED_COUNT_SQL = """
SELECT count_if(status IN ('deferred') AND rider_type IN ('GMWB', 'GMIB') AND age BETWEEN 55 AND 62)::BIGINT
         AS matched_count,
       count(*)::BIGINT AS total_count
FROM policies
"""

FILTER_OPTIONS_SQL = f"""
WITH v AS (
  SELECT 'status' AS column_name, status AS value, policy_id, {_NUM} AS num FROM policies
  UNION ALL SELECT 'rider_type', rider_type, policy_id, {_NUM} FROM policies
), f AS (
  SELECT column_name, value, min((num IS NULL, num, CASE WHEN num IS NULL THEN policy_id END)) AS k FROM v
  WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY k, value))::INTEGER AS position
FROM f
"""

AGE_BOUNDS_SQL = "SELECT min(age) AS min_age, max(age) AS max_age FROM policies"

HEAD_SAMPLE_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {_NUM} IS NULL, {_NUM}, policy_id, age, gender, start_date,
           deferral_years, initial_value, rider_type, has_death_benefit, death_benefit_type,
           has_beneficiary, me_fees, admin_fees, rider_fees, death_benefit_fees, total_fees, status
         )::BIGINT AS position, *
  FROM policies
) WHERE position <= 1000
"""

FEE_VALUE_POINTS_SQL = "SELECT policy_id, initial_value, total_fees, rider_type, age, gender FROM policies"

EXTRACT_POLICIES_SQL = "SELECT * FROM policies"
