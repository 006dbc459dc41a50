"""Schemas of the policy table, the raw feed and the legacy block."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of the canonical policy table, in table order.
POLICY_COLUMNS = [
    "policy_id", "age", "gender", "start_date", "deferral_years", "initial_value",
    "rider_type", "has_death_benefit", "death_benefit_type", "has_beneficiary",
    "me_fees", "admin_fees", "rider_fees", "death_benefit_fees", "total_fees", "status",
]

FEE_COLUMNS = ["me_fees", "admin_fees", "rider_fees", "death_benefit_fees", "total_fees"]
INT_COLUMNS = ["age", "deferral_years"]
BOOLEAN_COLUMNS = ["has_death_benefit", "has_beneficiary"]

# Declared text lengths of the warehouse table (VARCHAR sizes).
TEXT_LIMITS = {"policy_id": 50, "gender": 1, "rider_type": 20, "death_benefit_type": 20, "status": 20}

POLICY_SCHEMA = T.StructType([
    T.StructField("policy_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("deferral_years", T.IntegerType()),
    T.StructField("initial_value", T.DecimalType(15, 2)),
    T.StructField("rider_type", T.StringType()),
    T.StructField("has_death_benefit", T.BooleanType()),
    T.StructField("death_benefit_type", T.StringType()),
    T.StructField("has_beneficiary", T.BooleanType()),
    T.StructField("me_fees", T.DecimalType(5, 4)),
    T.StructField("admin_fees", T.DecimalType(5, 4)),
    T.StructField("rider_fees", T.DecimalType(5, 4)),
    T.StructField("death_benefit_fees", T.DecimalType(5, 4)),
    T.StructField("total_fees", T.DecimalType(5, 4)),
    T.StructField("status", T.StringType()),
])

POLICY_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POLICY_SCHEMA.fields)

# Columns of the raw feed: ingestion metadata, the 16 fields as text, then any surplus text.
FEED_META_COLUMNS = ["record_id", "file_name", "line_number", "received_at"]
FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in POLICY_COLUMNS]
    + [T.StructField("extra_fields", T.StringType())]
)

# All-text layout of one delivered CSV file (header plus the 16 fields).
CSV_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in POLICY_COLUMNS])

REJECT_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("policy_id", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("reason", T.StringType()),
])
