"""The acquired legacy block: validation, mapping onto the canonical columns, overlap with the book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annuitas.functions.text import flexible_date

LEGACY_REQUIRED = ["issue_age", "issue_date", "premium", "has_gmwb", "has_gmib", "death_benefit_type",
                   "has_beneficiary", "me_fees", "admin_fees", "rider_fees", "death_benefit_fee", "total_fees"]

# Legacy death-benefit texts (compared in lower case) and their canonical names.
BENEFIT_TYPE_NAMES = {
    "none": "None", "av": "AccountValue", "accountvalue": "AccountValue",
    "rop": "ReturnOfPremium", "returnofpremium": "ReturnOfPremium",
    "stepup": "SteppedUp", "steppedup": "SteppedUp",
}
# Legacy fee column -> canonical fee column.
FEE_MAPPING = {"me_fees": "me_fees", "admin_fees": "admin_fees", "rider_fees": "rider_fees",
               "death_benefit_fee": "death_benefit_fees", "total_fees": "total_fees"}


def canonical_benefit_type(c: Column) -> Column:
    """The canonical death-benefit name of a legacy text (case ignored), null when unknown."""
    lowered = F.lower(c)
    out = None
    for text, name in BENEFIT_TYPE_NAMES.items():
        out = F.when(lowered == text, name) if out is None else out.when(lowered == text, name)
    return out


def distinct_rows(legacy: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return legacy.distinct()


def problems() -> Column:
    """All problems of a legacy row, each with the legacy column it concerns; empty for a valid row."""
    c = F.col
    items = [F.when(c(name).isNull(), F.struct(F.lit(name).alias("column_name"),
                                              F.lit("missing_value").alias("reason")))
             for name in LEGACY_REQUIRED]
    checks = [
        ("issue_date", "invalid_date", c("issue_date").isNotNull() & flexible_date("issue_date").isNull()),
        ("premium", "invalid_premium", c("premium") <= 0),
        (None, "rider_conflict", c("has_gmwb") & c("has_gmib")),
        ("death_benefit_type", "unknown_benefit_type",
         c("death_benefit_type").isNotNull() & canonical_benefit_type(c("death_benefit_type")).isNull()),
    ]
    items += [F.when(F.coalesce(cond, F.lit(False)),
                     F.struct(F.lit(col).cast("string").alias("column_name"), F.lit(reason).alias("reason")))
              for col, reason, cond in checks]
    return F.array_compact(F.array(*items))


#: Total fees above this are in percent units: no contract pays a tenth of its value a year.
PERCENT_FEES_FROM = 0.1


def legacy_rejects(legacy: DataFrame) -> DataFrame:
    """One row per (distinct legacy row, problem): policy_id, column_name, reason."""
    return (distinct_rows(legacy).select("policy_id", F.explode(problems()).alias("p"))
            .select("policy_id", "p.column_name", "p.reason"))


def _fee(name: str, percent: Column) -> Column:
    exact = F.col(name).cast("decimal(38,18)")
    scaled = F.when(percent, exact / 100).otherwise(exact)
    return F.round(scaled, 4).try_cast("decimal(5,4)")


def harmonize(legacy: DataFrame, book: DataFrame) -> DataFrame:
    """Map valid legacy rows not already in the book onto the 16 canonical policy columns.

    A contract with more than one valid distinct legacy row keeps the greatest of them, so the
    output has one row per id.
    """
    valid = legacy.where(F.size(problems()) == 0).join(book.select("policy_id"), "policy_id", "left_anti")
    percent = F.col("total_fees") > PERCENT_FEES_FROM
    benefit = canonical_benefit_type(F.col("death_benefit_type"))
    mapped = valid.select(
        "policy_id",
        F.col("issue_age").cast("int").alias("age"),
        F.lit(None).cast("string").alias("gender"),
        F.date_format(flexible_date("issue_date"), "yyyy-MM-dd").alias("start_date"),
        F.lit(None).cast("int").alias("deferral_years"),
        F.col("premium").cast("decimal(15,2)").alias("initial_value"),
        F.when(F.col("has_gmwb"), "GMWB").when(F.col("has_gmib"), "GMIB").otherwise("None").alias("rider_type"),
        (benefit != "None").alias("has_death_benefit"),
        benefit.alias("death_benefit_type"),
        F.col("has_beneficiary"),
        *[_fee(src, percent).alias(dst) for src, dst in FEE_MAPPING.items() if dst != "total_fees"],
        _fee("total_fees", percent).alias("total_fees"),
        F.lit(None).cast("string").alias("status"),
    )
    cols = mapped.columns
    one = mapped.groupBy("policy_id").agg(F.max(F.struct(*cols[1:])).alias("r"))
    return one.select("policy_id", *[F.col(f"r.{c}").alias(c) for c in cols[1:]])


def book_overlap(legacy: DataFrame, book: DataFrame) -> DataFrame:
    """Legacy contracts whose id is already in the book, with row counts on both sides."""
    legacy_counts = distinct_rows(legacy).groupBy("policy_id").agg(F.count(F.lit(1)).alias("legacy_rows"))
    book_counts = book.groupBy("policy_id").agg(F.count(F.lit(1)).alias("book_rows"))
    return legacy_counts.join(book_counts, "policy_id").select("policy_id", "legacy_rows", "book_rows")
