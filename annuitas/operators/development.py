"""How the book developed: its headline figures at each month end, from the changes of each contract.

A contract adds to the figures of a month what its record changed against the month before, or against its rows in the
starting book. The book at a month end is the sum of all changes up to then, so the feed is read once, however many
months it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annuitas.functions.text import file_business_date
from annuitas.operators import validation as V
from annuitas.operators.feed import RECORD_ORDER

#: What a policy row adds to the sums that the headline figures are made of.
ADDS = {
    "policies": "1", "age": "age", "with_age": "int(age is not null)", "value": "initial_value",
    "with_value": "int(initial_value is not null)", "deferred": "int(status = 'deferred')",
}


def _sums() -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).cast("decimal(25,2)").alias(name) for name in ADDS]


def _months(feed: DataFrame) -> DataFrame:
    """First days of the calendar months from the feed's first to its last business date."""
    date = F.trunc(file_business_date("file_name"), "month")
    span = feed.agg(F.min(date).alias("first"), F.max(date).alias("last")).where("first is not null")
    return span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))


def book_kpis_by_month(book: DataFrame, feed: DataFrame) -> DataFrame:
    """Headline figures of the merged book at each month end of the feed.

    A line counts from the month of its business date on, whenever it arrived. A month without lines repeats the
    figures of the month before; an empty feed gives no rows.
    """
    records = V.accepted_records(feed).where("business_date is not null")
    latest = (records.groupBy("policy_id", F.trunc("business_date", "month").alias("month"))
              .agg(F.max(F.struct(*RECORD_ORDER, "age", "initial_value", "status")).alias("r"))
              .select("policy_id", "month", "r.age", "r.initial_value", "r.status"))
    added = [F.expr(sql).cast("decimal(25,2)").alias(name) for name, sql in ADDS.items()]
    latest = latest.select("policy_id", "month", *added)

    rows = book.select("policy_id", *added)
    before = Window.partitionBy("policy_id").orderBy("month")
    changes = latest.select("*", F.row_number().over(before).alias("nth"),
                            *(F.lag(name).over(before).alias(f"old_{name}") for name in ADDS))
    later = changes.where("nth > 1").select(
        "month", *((F.coalesce(name, F.lit(0)) - F.coalesce(f"old_{name}", F.lit(0))).alias(name) for name in ADDS))
    first = changes.where("nth = 1").select("policy_id", "month", *ADDS)
    replaced = (rows.groupBy("policy_id").agg(*_sums()).join(first.select("policy_id", "month"), "policy_id")
                .select("month", *((-F.col(name)).alias(name) for name in ADDS)))
    start = rows.select(F.lit(None).cast("date").alias("month"), *ADDS)
    monthly = (start.union(first.select("month", *ADDS)).union(later).union(replaced).union(
        _months(feed).select("month", *(F.lit(0) for _ in ADDS))).groupBy("month").agg(*_sums()))

    so_far = Window.orderBy(F.asc_nulls_first("month"))  # over a row per month
    totals = monthly.select("month", *(F.sum(name).over(so_far).alias(name) for name in ADDS)).where("month is not null")

    def ratio(part: str, whole: str, factor: float = 1.0) -> Column:
        return F.try_divide(F.col(part).cast("double") * factor, F.col(whole).cast("double"))

    return totals.select(
        F.last_day("month").alias("month_end"), F.col("policies").cast("long").alias("policy_count"),
        F.col("value").cast("decimal(25,2)").alias("total_initial_value"), ratio("age", "with_age").alias("avg_age"),
        ratio("value", "with_value").alias("avg_initial_value"), ratio("deferred", "policies", 100.0).alias("deferred_pct"))
