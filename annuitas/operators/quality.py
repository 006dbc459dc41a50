"""Data-quality reports on the book: duplicate keys, domain and fee-rule violations, status drift.

Each rule is a Column predicate evaluated row by row, and the broken rules of a row are exploded
into one output row each, so the reports are map-only except the duplicate-key count, which
aggregates exact repeats map-side before grouping by id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annuitas.functions.text import iso_date
from annuitas.schema import POLICY_COLUMNS

from annuitas.rules import (ADMIN_BAND, BENEFIT_FEE_BANDS, CANONICAL_BENEFIT_TYPES, CANONICAL_DEFERRALS,
                            CANONICAL_GENDERS, CANONICAL_RIDERS, CANONICAL_STATUSES, DAYS_PER_DEFERRAL_YEAR,
                            ME_BANDS, RIDER_BANDS)

TOTAL_GAP_TOLERANCE = "0.0002"  # the most that rounding each of four stored parts can explain


def _dec(x: float | str) -> Column:
    return F.lit(str(x)).cast("decimal(10,6)")


def _outside(c: Column, band: tuple[float, float]) -> Column:
    return (c < _dec(band[0])) | (c > _dec(band[1]))


def _explode_rules(df: DataFrame, rules: list[tuple[str, Column, Column | None]], keep: list[str]) -> DataFrame:
    items = [F.when(F.coalesce(cond, F.lit(False)),
                    F.struct(F.lit(name).alias("rule"),
                             (value if value is not None else F.lit(None).cast("string")).alias("value")))
             for name, cond, value in rules]
    return (df.select(*keep, F.explode(F.array_compact(F.array(*items))).alias("r"))
            .select(*keep, "r.rule", "r.value"))


def duplicate_policy_ids(policies: DataFrame) -> DataFrame:
    """Ids on two or more rows, with their row count and number of distinct rows; drops nothing."""
    rows = policies.groupBy(*POLICY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (rows.groupBy("policy_id")
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") >= 2))


def _domain_rules() -> list[tuple[str, Column, Column]]:
    c = F.col
    return [
        ("gender_domain", ~c("gender").isin(CANONICAL_GENDERS), c("gender")),
        ("age_range", ~c("age").between(45, 80), c("age").cast("string")),
        ("deferral_domain", ~c("deferral_years").isin(CANONICAL_DEFERRALS), c("deferral_years").cast("string")),
        ("value_range", ~c("initial_value").between(50000, 1000000) | (c("initial_value") % 1000 != 0),
         c("initial_value").cast("string")),
        ("rider_domain", ~c("rider_type").isin(CANONICAL_RIDERS), c("rider_type")),
        ("benefit_type_domain", ~c("death_benefit_type").isin(CANONICAL_BENEFIT_TYPES), c("death_benefit_type")),
        ("start_date_invalid", iso_date("start_date").isNull(), c("start_date")),
        ("status_domain", ~c("status").isin(CANONICAL_STATUSES), c("status")),
    ]


def domain_violations(policies: DataFrame) -> DataFrame:
    """One row per (table row, broken domain rule) with the offending value as text."""
    return _explode_rules(policies, _domain_rules(), ["policy_id"])


def broken_domain_rules() -> Column:
    """Names of the domain rules that a policy row breaks, as an array."""
    return F.array_compact(F.array(*(F.when(broken, name) for name, broken, _ in _domain_rules())))


def _band_by(key: Column, bands: dict, fee: Column) -> Column:
    out = None
    for value, band in bands.items():
        out = (F.when(key == value, _outside(fee, band)) if out is None
               else out.when(key == value, _outside(fee, band)))
    return out


def fee_rule_violations(policies: DataFrame) -> DataFrame:
    """One row per (table row, broken fee-band or death-benefit rule)."""
    c = F.col
    no_db = ~c("has_death_benefit")
    me = None
    for (has_db, rider), band in ME_BANDS.items():
        cond = (c("has_death_benefit") == F.lit(has_db)) & (c("rider_type") == rider)
        me = F.when(cond, _outside(c("me_fees"), band)) if me is None else me.when(cond, _outside(c("me_fees"), band))
    parts = c("me_fees") + c("admin_fees") + c("rider_fees") + c("death_benefit_fees")
    rules = [
        ("no_benefit_type", no_db & (c("death_benefit_type") != "None"), None),
        ("no_benefit_beneficiary", no_db & c("has_beneficiary"), None),
        ("no_benefit_fee", no_db & (c("death_benefit_fees") != 0), None),
        ("plain_benefit", c("has_death_benefit") & (c("rider_type") == "None")
         & (c("death_benefit_type") != "AccountValue"), None),
        ("rider_fee_zero", (c("rider_fees") == 0) != (c("rider_type") == "None"), None),
        ("me_band", me, None),
        ("admin_band", _outside(c("admin_fees"), ADMIN_BAND), None),
        ("rider_band", _band_by(c("rider_type"), RIDER_BANDS, c("rider_fees")), None),
        ("benefit_fee_band", _band_by(c("death_benefit_type"), BENEFIT_FEE_BANDS, c("death_benefit_fees")), None),
        ("total_gap", F.abs(c("total_fees") - parts) > _dec(TOTAL_GAP_TOLERANCE), None),
    ]
    return _explode_rules(policies, rules, ["policy_id"]).select("policy_id", "rule")


def recompute_total_fees(policies: DataFrame) -> DataFrame:
    """Stored total against the exact sum of the four stored parts, within the rounding gap."""
    parts = (F.col("me_fees") + F.col("admin_fees") + F.col("rider_fees") + F.col("death_benefit_fees"))
    parts = parts.cast("decimal(6,4)")
    gap = (F.col("total_fees") - parts).cast("decimal(7,4)")
    return policies.select("policy_id", "total_fees", parts.alias("parts_sum"), gap.alias("gap"),
                           (F.abs(gap) <= _dec(TOTAL_GAP_TOLERANCE)).alias("within_tolerance"))


#: Days from 1970-01-01 to the first and last date that a DATE column is read back as.
FIRST_DAY, LAST_DAY = -719162, 2932896


def deferral_end_day(start_date: Column, deferral_years: Column) -> Column:
    """Start date plus 365 days per deferral year, in days since 1970-01-01; null for an invalid date."""
    return F.unix_date(iso_date(start_date)) + deferral_years.cast("bigint") * DAYS_PER_DEFERRAL_YEAR


def status_as_of(as_of: Column) -> Column:
    """Status of a policy row at a date; null if its start date is invalid."""
    day = deferral_end_day(F.col("start_date"), F.col("deferral_years"))
    return F.when(day.isNotNull(), F.when(day <= F.unix_date(as_of), "payout").otherwise("deferred"))


def status_drift(policies: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recompute deferred/payout as of a date and flag rows whose stored status differs.

    deferral_end is null where the end lies beyond the dates that a DATE can hold; the status is still known.
    """
    as_of_col = F.lit(as_of) if as_of is not None else F.current_date()
    day = deferral_end_day(F.col("start_date"), F.col("deferral_years"))
    end = F.when(day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.cast("int")))
    computed = status_as_of(as_of_col)
    return policies.select("policy_id", "start_date", "deferral_years", end.alias("deferral_end"),
                           F.col("status").alias("stored_status"), computed.alias("computed_status"),
                           F.when(computed.isNotNull(), F.col("status") != computed).alias("changed"))
