"""Validation of raw feed lines against the policy table's declared types.

A line is checked in one projection: each field yields at most one failure (missing, too long or
invalid), a line whose field count is wrong yields exactly one ``field_count`` failure, and a line is
accepted when it has none. Text is taken as is: no trimming, case folding or Unicode normalisation.
Accepted lines are typed with exact decimal arithmetic; fees are rounded to 4 places, halves away
from zero. Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annuitas.functions.text import (decimal_text_pattern, file_business_date, int32_text, is_boolean_text,
                                     is_iso_date)
from annuitas.schema import (BOOLEAN_COLUMNS, FEE_COLUMNS, FEED_META_COLUMNS, INT_COLUMNS, POLICY_COLUMNS,
                             POLICY_SCHEMA, TEXT_LIMITS)

FAILURES = "_failures"
VALUE_PATTERN = decimal_text_pattern(13, 2)   # initial_value: DECIMAL(15,2)
FEE_PATTERN = decimal_text_pattern(1, None)   # fees: DECIMAL(5,4), any number of decimals before rounding
FEE_OVERFLOW_PATTERN = r"^-?9\.9999[5-9]"
REJECT_REASONS = ("field_count", "missing_value", "too_long", "invalid_value")


def _fee_value(c: Column) -> Column:
    # the fifth decimal decides the rounding, so later ones are cut off
    return F.regexp_replace(c, r"(\.\d{5})\d+$", "$1").try_cast("decimal(6,5)").try_cast("decimal(5,4)")


def _valid(name: str) -> Column | None:
    c = F.col(name)
    if name in INT_COLUMNS:
        return int32_text(c).isNotNull()
    if name == "start_date":
        return is_iso_date(c)
    if name == "initial_value":
        return c.rlike(VALUE_PATTERN)
    if name in FEE_COLUMNS:
        # Plain notation with one integer digit whose 4-place rounding still fits DECIMAL(5,4),
        # i.e. not 9.99995 or more in absolute value.
        return c.rlike(FEE_PATTERN) & ~c.rlike(FEE_OVERFLOW_PATTERN)
    if name in BOOLEAN_COLUMNS:
        return is_boolean_text(c)
    return None


def _reason(name: str) -> Column:
    c = F.col(name)
    reason = F.when(c == "", F.lit("missing_value"))
    if name in TEXT_LIMITS:
        reason = reason.when(F.length(c) > TEXT_LIMITS[name], F.lit("too_long"))
    valid = _valid(name)
    if valid is not None:
        reason = reason.when(~valid, F.lit("invalid_value"))
    return reason


def failures() -> Column:
    """array<struct<column_name, raw_value, reason>> of a raw line; empty when the line is accepted."""
    short_or_long = F.lit(False)
    for name in POLICY_COLUMNS:
        short_or_long = short_or_long | F.col(name).isNull()
    short_or_long = short_or_long | F.col("extra_fields").isNotNull()
    # Each reason is evaluated once: structs for all fields, then the empty reasons are dropped.
    per_field = F.filter(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value"), _reason(name).alias("reason"))
        for name in POLICY_COLUMNS
    ]), lambda f: f["reason"].isNotNull())
    field_count = F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                                   F.lit(None).cast("string").alias("raw_value"),
                                   F.lit("field_count").alias("reason")))
    return F.when(short_or_long, field_count).otherwise(per_field)


def check_lines(feed: DataFrame) -> DataFrame:
    """The feed with its failures attached (see :func:`failures`)."""
    return feed.withColumn(FAILURES, failures())


def is_accepted() -> Column:
    """True for a checked line without failures."""
    return F.size(F.col(FAILURES)) == 0


def typed_fields() -> list[Column]:
    """The 16 policy columns typed per the canonical schema, from validated text."""
    out = []
    for field in POLICY_SCHEMA.fields:
        c = F.col(field.name)
        if field.name in INT_COLUMNS:
            out.append(c.try_cast("int").alias(field.name))
        elif field.name == "initial_value":
            out.append(c.try_cast("decimal(15,2)").alias(field.name))
        elif field.name in FEE_COLUMNS:
            out.append(_fee_value(c).alias(field.name))
        elif field.name in BOOLEAN_COLUMNS:
            out.append((F.lower(c) == "true").alias(field.name))
        else:
            out.append(c.alias(field.name))
    return out


def rejects(checked: DataFrame) -> DataFrame:
    """One row per failed field of a checked feed (see :func:`check_lines`)."""
    return (checked.where(~is_accepted())
            .select("record_id", "file_name", "line_number", "policy_id",
                    F.explode(FAILURES).alias("f"))
            .select("record_id", "file_name", "line_number", "policy_id",
                    "f.column_name", "f.raw_value", "f.reason"))


def accepted_policies(checked: DataFrame) -> DataFrame:
    """The accepted lines as rows of the canonical 16-column policy table."""
    return checked.where(is_accepted()).select(*typed_fields())


def accepted_records(feed: DataFrame) -> DataFrame:
    """Accepted lines, typed, with their ingestion metadata and business date."""
    checked = check_lines(feed)
    return (checked.where(is_accepted())
            .select(*FEED_META_COLUMNS, file_business_date("file_name").alias("business_date"),
                    *typed_fields()))
