"""Repair of the dirty book: what can be repaired is, and the rest is set apart with its reasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annuitas.llm.joins import counted_side
from annuitas.operators.quality import TOTAL_GAP_TOLERANCE, broken_domain_rules, status_as_of
from annuitas.rules import CANONICAL_BENEFIT_TYPES, CANONICAL_GENDERS, CANONICAL_RIDERS
from annuitas.schema import POLICY_COLUMNS
from annuitas.session import new_work_dir

#: White space of any script, no-break spaces included, at the ends of a value.
OUTER_SPACE = r"(?U)^\s+|\s+$"
LOOSE_DATE = r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})$"
PARTS = ["me_fees", "admin_fees", "rider_fees", "death_benefit_fees"]


def _spelled(value: Column, spellings: list[str]) -> Column:
    """The value as one of ``spellings`` if only its case differs, else as it is."""
    out = value
    for spelling in spellings:
        out = F.when(F.lower(value) == spelling.lower(), spelling).otherwise(out)
    return out


def _iso(value: Column) -> Column:
    year, month, day = (F.regexp_extract(value, LOOSE_DATE, k) for k in (1, 2, 3))
    return F.when(value.rlike(LOOSE_DATE), F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))).otherwise(value)


def repair_policies(policies: DataFrame, as_of: dt.date) -> DataFrame:
    """Every policy row with its repaired values, its ``original`` values, and the ``reasons`` why it can't be used.

    Repaired are outer white space, the case of gender and types, the layout of dates, totals far from the sum of
    their parts, and the status as of the given date.
    """
    def trimmed(name: str) -> Column:
        return F.regexp_replace(name, OUTER_SPACE, "")

    total = sum((F.col(part) for part in PARTS[1:]), F.col(PARTS[0]))
    near = F.abs(F.col("total_fees") - total) <= F.lit(TOTAL_GAP_TOLERANCE).cast("decimal(10,6)")
    repaired = policies.select(*POLICY_COLUMNS, F.struct(*POLICY_COLUMNS).alias("original")).withColumns({
        "gender": _spelled(trimmed("gender"), CANONICAL_GENDERS),
        "start_date": _iso(trimmed("start_date")),
        "rider_type": _spelled(trimmed("rider_type"), CANONICAL_RIDERS),
        "death_benefit_type": _spelled(trimmed("death_benefit_type"), CANONICAL_BENEFIT_TYPES),
        "status": trimmed("status"),
        "total_fees": F.when(near, F.col("total_fees")).otherwise(total.try_cast("decimal(5,4)")),
    })
    repaired = repaired.withColumn("status", F.coalesce(status_as_of(F.lit(as_of)), F.col("status")))
    too_large = F.when(F.col("total_fees").isNull(), "total_fees_too_large")
    return repaired.withColumn("reasons", F.array_compact(F.concat(broken_domain_rules(), F.array(too_large))))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared folder, so that later steps don't make them again."""
    table = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(table)
    return rows.sparkSession.read.schema(rows.schema).parquet(table)


def clean_and_set_apart(repaired: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usable policies, one row each, and the other rows as they were with their reasons.

    Equal rows count once. If a contract still has different rows, nothing tells which is right, so all of them are
    set apart as ``conflicting_rows``. Only rows whose id occurs again are compared; the others stay where they are read.
    """
    rows = _stored(repaired, "repaired-policies")
    is_good = F.size("reasons") == 0
    counts = rows.where(is_good).groupBy(F.col("policy_id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("n"))
    repeated_ids = counted_side(counts.where("n > 1").select("repeated_id", F.lit(True).alias("repeated")))
    marked = rows.join(repeated_ids, F.col("policy_id").eqNullSafe(F.col("repeated_id")), "left")
    once = marked.where(is_good & F.col("repeated").isNull()).select(*POLICY_COLUMNS)
    others = _stored(marked.where(~is_good | F.col("repeated")).select(rows.columns), "other-policies")

    values = F.struct(*POLICY_COLUMNS[1:])
    repeated = others.where(is_good)
    contracts = repeated.groupBy("policy_id").agg(F.min(values).alias("low"), F.max(values).alias("high"))
    same = F.col("low").eqNullSafe(F.col("high"))
    conflicts = repeated.join(contracts.where(~same).select("policy_id"), "policy_id", "left_semi")
    apart = (others.where(~is_good).select("original.*", "reasons")
             .union(conflicts.select("original.*", F.array(F.lit("conflicting_rows")))))
    return once.union(contracts.where(same).select("policy_id", "low.*")), apart
