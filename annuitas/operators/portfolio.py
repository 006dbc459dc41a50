"""Portfolio dashboard: headline figures, frequency tables, histograms, filters and samples.

Every figure counts all rows of the table it is given; repeated rows count as often as they occur.
Frequency tables are aggregated first; shares and positions are then taken over the aggregated rows,
one per distinct value of a categorical column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annuitas.functions.numeric import half_even_ratio, mean
from annuitas.functions.text import iso_date, policy_number, policy_order
from annuitas.operators.ordering import first_rows, with_position
from annuitas.schema import FEE_COLUMNS, POLICY_COLUMNS

SHARE_COLUMNS = ["rider_type", "has_death_benefit", "death_benefit_type", "has_beneficiary", "status"]


def portfolio_kpis(policies: DataFrame) -> DataFrame:
    """Policy count, mean issue age, mean initial value and percent of rows whose status is 'deferred'."""
    n = F.count(F.lit(1))
    return policies.agg(
        n.alias("policy_count"),
        mean(F.col("age")).alias("avg_age"),
        mean(F.col("initial_value")).alias("avg_initial_value"),
        F.try_divide(F.count_if(F.col("status") == "deferred") * F.lit(100.0), n.cast("double"))
        .alias("deferred_pct"),
    )


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """The headline figures as display text: thousands separators, fixed decimals, '$' and '%'.

    ``format_number`` rounds half to even on the decimal value, as Python's format does.
    """
    return kpis.select(
        F.format_number("policy_count", 0).alias("policy_count"),
        F.format_number("avg_age", 1).alias("avg_age"),
        F.concat(F.lit("$"), F.format_number("avg_initial_value", 0)).alias("avg_initial_value"),
        F.concat(F.format_number("deferred_pct", 1), F.lit("%")).alias("deferred_pct"),
    )


def portfolio_summary(policies: DataFrame) -> DataFrame:
    """Count, mean age and value, and the plain (unweighted, unrounded) mean of each stored fee rate."""
    return policies.agg(
        F.count(F.lit(1)).alias("policy_count"),
        mean(F.col("age")).alias("avg_age"),
        mean(F.col("initial_value")).alias("avg_initial_value"),
        *[mean(F.col(c)).alias(f"avg_{c}") for c in FEE_COLUMNS],
    )


def _as_text(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    return c.cast("string") if not isinstance(dtype, T.StringType) else c


def category_shares(policies: DataFrame, columns: Sequence[str] = SHARE_COLUMNS) -> DataFrame:
    """Share of rows holding each stored value of each column, rounded to 2 places, halves to even.

    The columns are unpivoted into (column_name, value) pairs and counted in one aggregation, so the
    table is scanned once and each task pre-aggregates before the shuffle.
    """
    pairs = policies.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(policies, c).alias("value")) for c in columns
    ])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return (counts.withColumn("total", total)
            .where(F.col("value").isNotNull())
            .select("column_name", "value", half_even_ratio(F.col("n"), F.col("total")).alias("share")))


def value_counts(df: DataFrame, column: str, with_pct: bool = True) -> DataFrame:
    """Rows per stored value of ``column``, most frequent first.

    ``position`` is 1 for the largest count; ties go by value in binary text order. ``pct`` is
    100 x count / all rows. The ranking window runs over the aggregated rows only.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("policy_count"))
    out = counts
    if with_pct:
        out = out.withColumn("pct", F.col("policy_count") * F.lit(100.0)
                             / F.sum("policy_count").over(Window.partitionBy()))
    out = out.where(F.col(column).isNotNull())
    rank = F.row_number().over(Window.orderBy(F.desc("policy_count"), F.asc(column)))
    cols = [column, "policy_count"] + (["pct"] if with_pct else [])
    return out.select(*cols, rank.alias("position")).orderBy("position")


def status_counts(policies: DataFrame) -> DataFrame:
    """Policies per stored status with percent and position."""
    return value_counts(policies, "status")


def gender_counts(policies: DataFrame) -> DataFrame:
    """Policies per stored gender with percent and position."""
    return value_counts(policies, "gender")


def rider_counts(policies: DataFrame) -> DataFrame:
    """Policies per stored rider type with position."""
    return value_counts(policies, "rider_type", with_pct=False)


def _exact_units(df: DataFrame, column: str) -> tuple[Column, int]:
    """The column as an exact long in its smallest unit, and that unit's power of ten."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DecimalType):
        return (F.col(column) * F.lit(10 ** dtype.scale)).cast("long"), dtype.scale
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.col(column).cast("long"), 0
    raise TypeError(f"histograms need an integer or decimal column, got {dtype}")


def equal_width_histogram(df: DataFrame, column: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Counts per equal-width bin over [min, max] of ``column``, bins shared by every ``by`` group.

    bin = min(floor(bins x (x - lo) / (hi - lo)) + 1, bins), or 1 when lo = hi; the last bin
    includes hi. The bin is computed in exact integer arithmetic, so a value on an edge always lands
    in the same bin. Only lo and hi (two numbers) reach the driver; counting is distributed.
    """
    units, scale = _exact_units(df, column)
    bounds = df.agg(F.min(units).alias("lo"), F.max(units).alias("hi")).first()
    schema = ", ".join([f"bin int"] + [f"{b} {df.schema[b].dataType.simpleString()}" for b in by]
                       + ["bin_start double", "bin_end double", "policy_count bigint"])
    if bounds is None or bounds["lo"] is None:
        return df.sparkSession.createDataFrame([], schema)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    span = hi - lo
    if span == 0:
        bin_col = F.lit(1)
    else:
        scaled = (units - F.lit(lo)) * F.lit(bins)
        floor_div = ((scaled - F.pmod(scaled, F.lit(span))) / F.lit(span)).cast("long")
        bin_col = F.least(floor_div + 1, F.lit(bins))
    unit = float(10 ** scale)
    lo_v, span_v = lo / unit, span / unit
    counted = (df.where(F.col(column).isNotNull())
               .groupBy(bin_col.cast("int").alias("bin"), *by)
               .agg(F.count(F.lit(1)).alias("policy_count")))
    return counted.select(
        "bin", *by,
        (F.lit(lo_v) + (F.col("bin") - 1) * F.lit(span_v) / F.lit(float(bins))).alias("bin_start"),
        (F.lit(lo_v) + F.col("bin") * F.lit(span_v) / F.lit(float(bins))).alias("bin_end"),
        "policy_count",
    )


def age_histogram_by_gender(policies: DataFrame, bins: int = 20) -> DataFrame:
    """Counts per age bin (20 equal-width bins shared by both genders) and gender."""
    return equal_width_histogram(policies, "age", bins, by=["gender"])


def initial_value_histogram(policies: DataFrame, bins: int = 30) -> DataFrame:
    """Counts per bin of initial value (30 equal-width bins)."""
    return equal_width_histogram(policies, "initial_value", bins)


def policies_by_year(policies: DataFrame) -> DataFrame:
    """Policies per issue year, ascending; rows without a valid ``yyyy-MM-dd`` start date are left out."""
    year = F.year(iso_date("start_date"))
    return (policies.where(year.isNotNull()).groupBy(year.alias("issue_year"))
            .agg(F.count(F.lit(1)).alias("policy_count")).orderBy("issue_year"))


def deferral_counts(policies: DataFrame) -> DataFrame:
    """Policies per deferral period, ascending; unexpected periods keep their own rows."""
    return (policies.where(F.col("deferral_years").isNotNull()).groupBy("deferral_years")
            .agg(F.count(F.lit(1)).alias("policy_count")).orderBy("deferral_years"))


def detail_filter(statuses: Sequence[str] | None = None, riders: Sequence[str] | None = None,
                  age_lo: int | None = None, age_hi: int | None = None) -> Column:
    """The dashboard's filter: chosen statuses and rider types, inclusive age range.

    A missing list or bound means no filter; an empty list matches nothing. The predicate is kept
    plain (a null result drops the row) so Parquet scans can push it down.
    """
    cond = F.lit(True)
    if statuses is not None:
        cond = cond & (F.col("status").isin(list(statuses)) if statuses else F.lit(False))
    if riders is not None:
        cond = cond & (F.col("rider_type").isin(list(riders)) if riders else F.lit(False))
    if age_lo is not None:
        cond = cond & (F.col("age") >= F.lit(age_lo))
    if age_hi is not None:
        cond = cond & (F.col("age") <= F.lit(age_hi))
    return cond


def with_issue_year_month(policies: DataFrame) -> DataFrame:
    """Append ``year`` and ``month`` of the start date, null when it is not a valid date."""
    d = iso_date("start_date")
    return policies.select(*POLICY_COLUMNS, F.year(d).alias("year"), F.month(d).alias("month"))


def policy_details(policies: DataFrame, statuses=None, riders=None, age_lo=None, age_hi=None) -> DataFrame:
    """Rows matching the dashboard filters with their 16 columns plus issue year and month."""
    return with_issue_year_month(policies.where(detail_filter(statuses, riders, age_lo, age_hi)))


def filtered_count(policies: DataFrame, statuses=None, riders=None, age_lo=None, age_hi=None) -> DataFrame:
    """Rows matching the filters next to all rows, from one scan."""
    return policies.agg(
        F.count_if(detail_filter(statuses, riders, age_lo, age_hi)).cast("long").alias("matched_count"),
        F.count(F.lit(1)).alias("total_count"),
    )


def filter_options(policies: DataFrame, columns: Sequence[str] = ("status", "rider_type")) -> DataFrame:
    """Distinct values of each filter column, in order of first appearance by policy number."""
    number = policy_number("policy_id")
    text = F.when(number.isNull(), F.col("policy_id"))  # ids with the same number tie, however they are written
    key = F.struct(number.isNull().alias("unnumbered"), number.alias("number"), text.alias("id"))
    pairs = policies.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), key.alias("key")) for c in columns
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    first = pairs.groupBy("column_name", "value").agg(F.min("key").alias("key"))
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.asc("key"), F.asc("value")))
    return first.select("column_name", "value", rank.alias("position")).orderBy("column_name", "position")


def age_bounds(policies: DataFrame) -> DataFrame:
    """Lowest and highest issue age; both null for an empty table."""
    return policies.agg(F.min("age").alias("min_age"), F.max("age").alias("max_age"))


def sample_order() -> list[Column]:
    """Policy-number order, then the other 15 columns ascending (false before true)."""
    return policy_order("policy_id") + [F.col(c).asc() for c in POLICY_COLUMNS[1:]]


def head_sample(policies: DataFrame, n: int | None = 1000) -> DataFrame:
    """The first ``n`` policies in policy-number order with their position; 0 or None means all."""
    order = sample_order()
    ranked = first_rows(policies, order, n) if n else with_position(policies, order)
    return ranked.select("position", *POLICY_COLUMNS)


def fee_value_points(policies: DataFrame) -> DataFrame:
    """One scatter point per row: initial value against total fee rate, with rider, age and gender."""
    return policies.select("policy_id", "initial_value", "total_fees", "rider_type", "age", "gender")


def extract(policies: DataFrame, limit: int | None = None) -> DataFrame:
    """The whole table, or any ``limit`` of its rows; 0 or None means no limit."""
    return policies.limit(limit) if limit else policies
