"""Seeded synthetic policy books with the source generator's distributions and fee rules.

Every random draw is a hash of (seed, tag, policy number): u = (h + 0.5) / 2^32 where h is the first
8 hex digits of md5('<seed>:<tag>:<n>'). A draw never depends on the partition a row lands in, so the
same seed gives the same book at any parallelism, and each column is a plain expression over
``spark.range`` with no shuffle. The rows differ from the original sequential generator; the
distributions do not.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annuitas.rules import ADMIN_BAND, BENEFIT_FEE_BANDS, DAYS_PER_DEFERRAL_YEAR, ME_BANDS, RIDER_BANDS
from annuitas.schema import FEE_COLUMNS, POLICY_COLUMNS, POLICY_SCHEMA

DEFAULT_SEED = 42

# Categorical weights of the source generator, in its order.
GENDER_WEIGHTS = [("M", 0.45), ("F", 0.55)]
DEFERRAL_WEIGHTS = [(0, 0.25), (5, 0.30), (10, 0.25), (15, 0.15), (20, 0.05)]
RIDER_WEIGHTS = [("None", 0.40), ("GMWB", 0.35), ("GMIB", 0.25)]
RIDER_BENEFIT_WEIGHTS = [("AccountValue", 0.5), ("ReturnOfPremium", 0.4), ("SteppedUp", 0.1)]
HAS_DEATH_BENEFIT_P = 0.80
BENEFICIARY_P = {"GMWB": 0.82, "other": 0.87}
ISSUE_YEARS = (2005, 2024)       # year y has weight (y - 2004) / 210
AGE_MEAN, AGE_SD, AGE_MIN, AGE_MAX = 62.0, 8.0, 45, 80
VALUE_LOG_MEAN, VALUE_LOG_SD, VALUE_MIN, VALUE_MAX, VALUE_STEP = 11.5, 0.5, 50_000.0, 1_000_000.0, 1000


def draw(seed: int, tag: str, n: Column) -> Column:
    """Uniform draw in (0, 1) from the hash of (seed, tag, n)."""
    text = F.concat(F.lit(f"{seed}:{tag}:"), n.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(2 ** 32))


def normal(u1: Column, u2: Column) -> Column:
    """Standard normal by Box-Muller."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def weighted(u: Column, weights: list[tuple]) -> Column:
    """Categorical draw: the first value whose cumulative weight exceeds u."""
    out, total = None, 0.0
    for value, weight in weights[:-1]:
        total += weight
        out = F.when(u < F.lit(total), F.lit(value)) if out is None else out.when(u < F.lit(total), F.lit(value))
    return out.otherwise(F.lit(weights[-1][0]))


def _band(u: Column, band: tuple[float, float]) -> Column:
    lo, hi = band
    return F.lit(lo) + F.lit(hi - lo) * u


def generate_policies(spark: SparkSession, n_policies: int, seed: int = DEFAULT_SEED,
                      as_of: dt.date | None = None, partitions: int | None = None) -> DataFrame:
    """A raw synthetic book: 16 columns, fees as unrounded doubles, start date as yyyy-MM-dd text."""
    keys = spark.range(1, n_policies + 1, numPartitions=partitions).select(F.col("id").alias("n"))

    def u(tag: str) -> Column:
        return draw(seed, tag, F.col("n"))

    years = [(y, (y - ISSUE_YEARS[0] + 1) / 210.0) for y in range(ISSUE_YEARS[0], ISSUE_YEARS[1] + 1)]
    as_of_col = F.lit(as_of) if as_of is not None else F.current_date()
    base = keys.select(
        "n",
        F.format_string("P%05d", F.col("n")).alias("policy_id"),
        F.floor(F.least(F.greatest(F.lit(AGE_MEAN) + F.lit(AGE_SD) * normal(u("age1"), u("age2")),
                                   F.lit(float(AGE_MIN))), F.lit(float(AGE_MAX)))).cast("int").alias("age"),
        weighted(u("gender"), GENDER_WEIGHTS).alias("gender"),
        F.make_date(weighted(u("year"), years), (F.floor(u("month") * 12) + 1).cast("int"),
                    (F.floor(u("day") * 28) + 1).cast("int")).alias("issue_date"),
        weighted(u("deferral"), DEFERRAL_WEIGHTS).cast("int").alias("deferral_years"),
        (F.floor(F.least(F.greatest(F.exp(F.lit(VALUE_LOG_MEAN) + F.lit(VALUE_LOG_SD)
                                          * normal(u("value1"), u("value2"))), F.lit(VALUE_MIN)),
                         F.lit(VALUE_MAX)) / VALUE_STEP) * VALUE_STEP).cast("int").alias("initial_value"),
        weighted(u("rider"), RIDER_WEIGHTS).alias("rider_type"),
        (u("has_db") < F.lit(HAS_DEATH_BENEFIT_P)).alias("has_death_benefit"),
        u("db_type").alias("u_db_type"), u("beneficiary").alias("u_beneficiary"),
        u("me_fee").alias("u_me"), u("admin_fee").alias("u_admin"), u("rider_fee").alias("u_rider"),
        u("db_fee").alias("u_db_fee"),
    )
    rider, has_db = F.col("rider_type"), F.col("has_death_benefit")
    benefit = (F.when(~has_db, F.lit("None")).when(rider == "None", F.lit("AccountValue"))
               .otherwise(weighted(F.col("u_db_type"), RIDER_BENEFIT_WEIGHTS)))
    with_benefit = base.withColumn("death_benefit_type", benefit)
    beneficiary_p = F.when(rider == "GMWB", F.lit(BENEFICIARY_P["GMWB"])).otherwise(F.lit(BENEFICIARY_P["other"]))
    me = None
    for (db, r), band in ME_BANDS.items():
        cond = (has_db == F.lit(db)) & (rider == r)
        me = F.when(cond, _band(F.col("u_me"), band)) if me is None else me.when(cond, _band(F.col("u_me"), band))
    rider_fee = F.lit(0.0)
    for r, band in RIDER_BANDS.items():
        if band != (0.0, 0.0):
            rider_fee = F.when(rider == r, _band(F.col("u_rider"), band)).otherwise(rider_fee)
    db_type = F.col("death_benefit_type")
    db_fee = F.lit(0.0)
    for t, band in BENEFIT_FEE_BANDS.items():
        if band != (0.0, 0.0):
            db_fee = F.when(has_db & (db_type == t), _band(F.col("u_db_fee"), band)).otherwise(db_fee)
    fees = with_benefit.select(
        "*",
        (has_db & (F.col("u_beneficiary") < beneficiary_p)).alias("has_beneficiary"),
        me.alias("me_fees"), _band(F.col("u_admin"), ADMIN_BAND).alias("admin_fees"),
        rider_fee.alias("rider_fees"), db_fee.alias("death_benefit_fees"),
    )
    total = F.col("me_fees") + F.col("admin_fees") + F.col("rider_fees") + F.col("death_benefit_fees")
    deferral_end = F.date_add(F.col("issue_date"), F.col("deferral_years") * DAYS_PER_DEFERRAL_YEAR)
    return fees.select(
        "policy_id", "age", "gender", F.date_format("issue_date", "yyyy-MM-dd").alias("start_date"),
        "deferral_years", "initial_value", "rider_type", "has_death_benefit", "death_benefit_type",
        "has_beneficiary", "me_fees", "admin_fees", "rider_fees", "death_benefit_fees",
        total.alias("total_fees"),
        F.when(deferral_end <= as_of_col, F.lit("payout")).otherwise(F.lit("deferred")).alias("status"),
    )


def to_policy_table(raw: DataFrame) -> DataFrame:
    """Type a raw book as the warehouse stores it: decimals rounded half up, the total kept as summed."""
    typed = []
    for field in POLICY_SCHEMA.fields:
        c = F.col(field.name)
        if field.name in FEE_COLUMNS:
            c = F.round(c.cast("decimal(38,18)"), 4)
        typed.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*typed).select(*POLICY_COLUMNS)
