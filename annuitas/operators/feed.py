"""Analytics over the daily policy feed.

Per-contract results are aggregations, not windows over a whole contract: a house test contract can
fill a tenth of all lines, and ``max``/``min`` of a struct is combined map-side before the shuffle,
so one hot contract never lands in a single task with all of its lines. The windows used for version
history run after the lines are reduced to one per contract and business date, so a window group
holds at most one row per business date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annuitas.functions.text import file_business_date
from annuitas.operators import validation as V
from annuitas.schema import POLICY_COLUMNS

VALUE_COLUMNS = POLICY_COLUMNS[1:]  # the 15 typed fields other than policy_id
RAW_FIELDS = POLICY_COLUMNS + ["extra_fields"]

#: What orders the records of a contract, the latest last; the book keeps it as columns led by "_".
RECORD_ORDER = {"business_date": "date", "line_number": "bigint", "received_at": "timestamp", "file_name": "string",
                "record_id": "bigint"}
FEED_KEY = [f"_{c}" for c in RECORD_ORDER]


def _struct(*names: str) -> Column:
    return F.struct(*[F.col(n) for n in names])


def latest_versions(records: DataFrame) -> DataFrame:
    """Latest accepted record per contract by business date, then line number, then arrival.

    A late file never overrides a later business date; redeliveries carry the same text.
    """
    order = ["business_date", "line_number", "received_at", "file_name", "record_id"]
    latest = records.groupBy("policy_id").agg(F.max(_struct(*order, *VALUE_COLUMNS)).alias("r"))
    return latest.select("policy_id", *[F.col(f"r.{c}").alias(c) for c in VALUE_COLUMNS],
                         "r.business_date", "r.file_name", "r.line_number")


def book_with_feed_key(book: DataFrame) -> DataFrame:
    """Book rows with an empty feed key: any accepted feed record replaces them."""
    return book.select(*POLICY_COLUMNS, *[F.lit(None).cast(t).alias(f"_{c}") for c, t in RECORD_ORDER.items()])


def upsert_batch(book: DataFrame, records: DataFrame) -> DataFrame:
    """Merge accepted records into a keyed book: per contract the greatest by ``RECORD_ORDER``.

    Rows of untouched contracts are kept as they are, repeats included; every touched contract ends
    with one row. Merging the same records again gives the same book.
    """
    latest = (records.groupBy("policy_id")
              .agg(F.max(F.struct(*[F.col(c) for c in RECORD_ORDER], *[F.col(c) for c in POLICY_COLUMNS[1:]]))
                   .alias("r"))
              .select("policy_id", *[F.col(f"r.{c}").alias(c) for c in POLICY_COLUMNS[1:]],
                      *[F.col(f"r.{c}").alias(f"_{c}") for c in RECORD_ORDER]))
    touched = latest.select("policy_id")
    untouched = book.join(touched, "policy_id", "left_anti")
    contenders = book.join(touched, "policy_id", "left_semi").unionByName(latest)
    key_then_values = F.struct(*[F.col(c) for c in FEED_KEY], *[F.col(c) for c in POLICY_COLUMNS[1:]])
    winners = (contenders.groupBy("policy_id").agg(F.max(key_then_values).alias("w"))
               .select("policy_id", *[F.col(f"w.{c}").alias(c) for c in POLICY_COLUMNS[1:] + FEED_KEY]))
    return untouched.unionByName(winners)


def last_record_per_day(records: DataFrame) -> DataFrame:
    """Per contract and business date, the last accepted record (by line, then arrival)."""
    order = ["line_number", "received_at", "file_name", "record_id"]
    daily = records.groupBy("policy_id", "business_date").agg(F.max(_struct(*order, *VALUE_COLUMNS)).alias("r"))
    return daily.select("policy_id", "business_date", *[F.col(f"r.{c}").alias(c) for c in VALUE_COLUMNS])


def version_history(records: DataFrame) -> DataFrame:
    """One row per distinct consecutive version of a contract with the business dates it was valid."""
    daily = last_record_per_day(records)
    by_contract = Window.partitionBy("policy_id").orderBy("business_date")
    values = _struct(*VALUE_COLUMNS)
    starts = (daily.withColumn("_prev", F.lag(values).over(by_contract))
              .where(~F.coalesce(F.col("_prev").eqNullSafe(values), F.lit(False))).drop("_prev"))
    versions = starts.withColumn("valid_to", F.lead("business_date").over(by_contract))
    return versions.select("policy_id", F.col("business_date").alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), *VALUE_COLUMNS)


def status_transitions(records: DataFrame) -> DataFrame:
    """First move from status 'deferred' to 'payout' between consecutive business dates."""
    daily = last_record_per_day(records).select("policy_id", "business_date", "status")
    by_contract = Window.partitionBy("policy_id").orderBy("business_date")
    steps = daily.select("policy_id", "business_date", "status",
                         F.lag("status").over(by_contract).alias("prev_status"),
                         F.lag("business_date").over(by_contract).alias("prev_date"))
    moves = steps.where((F.col("prev_status") == "deferred") & (F.col("status") == "payout"))
    first = moves.groupBy("policy_id").agg(F.min(F.struct("business_date", "prev_date")).alias("m"))
    return first.select("policy_id", F.col("m.prev_date").alias("deferred_until"),
                        F.col("m.business_date").alias("payout_from"))


def reconcile(book: DataFrame, latest: DataFrame) -> DataFrame:
    """Compare each contract's book rows with its latest feed record.

    category: book_only, feed_only, book_conflict (two or more distinct book rows), same or changed;
    changed_columns lists the differing columns in table order for changed, is empty for same.
    """
    distinct_rows = book.select(*POLICY_COLUMNS).distinct()
    per_id = distinct_rows.groupBy("policy_id").agg(F.count(F.lit(1)).alias("book_versions"),
                                                    F.max(_struct(*VALUE_COLUMNS)).alias("b"))
    feed = latest.select("policy_id", _struct(*VALUE_COLUMNS).alias("f"))
    both = per_id.join(feed, "policy_id", "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"f.{c}")), F.lit(c)) for c in VALUE_COLUMNS
    ]))
    category = (F.when(F.col("b").isNull(), "feed_only").when(F.col("f").isNull(), "book_only")
                .when(F.col("book_versions") >= 2, "book_conflict")
                .when(F.size(diffs) == 0, "same").otherwise("changed"))
    return both.select("policy_id", category.alias("category"),
                       F.when(category.isin("same", "changed"), diffs).alias("changed_columns"))


def new_business_by_month(book: DataFrame, records: DataFrame) -> DataFrame:
    """Contracts first seen in the feed and absent from the book, by month of their first record."""
    order = ["business_date", "line_number", "received_at", "file_name", "record_id"]
    first = records.groupBy("policy_id").agg(F.min(_struct(*order, "initial_value")).alias("r"))
    new = first.join(book.select("policy_id"), "policy_id", "left_anti")
    return (new.groupBy(F.trunc("r.business_date", "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("new_policies"),
                 F.sum("r.initial_value").cast("decimal(25,2)").alias("new_premium")))


def file_redeliveries(feed: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether every delivery holds the same multiset of lines.

    Exact: a file's deliveries agree when every distinct line content occurs in every delivery the
    same number of times. Only files with two or more deliveries reach the content comparison, and
    only a SHA-256 digest of each line's fields is shuffled for it.
    """
    deliveries = feed.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("lines"))
    per_file = (deliveries.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received_at"),
                     F.max("received_at").alias("last_received_at"), F.max("lines").alias("max_lines"))
                .where(F.col("deliveries") >= 2))
    content = ["line_number", "digest"]
    fields = F.to_json(F.struct(*RAW_FIELDS), {"ignoreNullFields": "false"})  # tells absent fields from empty ones
    repeated = (feed.join(per_file.select("file_name"), "file_name", "left_semi")
                .select("file_name", "received_at", "line_number", F.unhex(F.sha2(fields, 256)).alias("digest")))
    per_delivery = repeated.groupBy("file_name", "received_at", *content).agg(F.count(F.lit(1)).alias("n"))
    per_content = per_delivery.groupBy("file_name", *content).agg(
        F.count(F.lit(1)).alias("in_deliveries"), F.min("n").alias("lo"), F.max("n").alias("hi"))
    agreement = per_content.groupBy("file_name").agg(
        F.min("in_deliveries").alias("min_in"), F.bool_and(F.col("lo") == F.col("hi")).alias("same_counts"))
    return (per_file.join(agreement, "file_name", "left")
            .select("file_name", "deliveries", "first_received_at", "last_received_at", "max_lines",
                    ((F.col("min_in") == F.col("deliveries")) & F.col("same_counts")).alias("same_content")))


def utc_date(ts: Column, spark: SparkSession) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, spark.conf.get("spark.sql.session.timeZone")))


def late_files(feed: DataFrame, min_days_late: int = 1) -> DataFrame:
    """Files whose first delivery came ``min_days_late`` or more days after the morning after their date."""
    deliveries = feed.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("lines"))
    first = deliveries.groupBy("file_name").agg(F.min(F.struct("received_at", "lines")).alias("d"))
    business_date = file_business_date("file_name")
    days_late = F.datediff(utc_date(F.col("d.received_at"), feed.sparkSession), business_date) - 1
    out = first.select("file_name", business_date.alias("business_date"),
                       F.col("d.received_at").alias("first_received_at"),
                       days_late.cast("int").alias("days_late"), F.col("d.lines").alias("lines"))
    return out.where(F.col("days_late") >= min_days_late)


def daily_summary(feed: DataFrame) -> DataFrame:
    """Files, deliveries, lines, accepted and rejected lines, and distinct contracts per business date."""
    checked = V.check_lines(feed).withColumn("_ok", V.is_accepted())
    return (checked.groupBy(file_business_date("file_name").alias("business_date"))
            .agg(F.count_distinct("file_name").alias("files"),
                 F.count_distinct("file_name", "received_at").alias("deliveries"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if("_ok").cast("long").alias("accepted_lines"),
                 F.count_if(~F.col("_ok")).cast("long").alias("rejected_lines"),
                 F.count_distinct(F.when(F.col("_ok"), F.col("policy_id"))).alias("distinct_policies")))


def _field_rejected(name: str):
    def check(failure: Column) -> Column:
        return (failure["column_name"] == name) & failure["reason"].isin("invalid_value", "too_long",
                                                                          "missing_value")
    return check


def field_profile(feed: DataFrame) -> DataFrame:
    """Absent, empty, distinct and rejected values and the longest value of each raw field, in one scan.

    A feed has millions of distinct values, and a task holds those that it meets. So each is kept with its field's place
    and two counts only, and the other figures are made from the counted values.
    """
    checked = V.check_lines(feed)
    fields = []
    for name in RAW_FIELDS:
        rejected = F.exists(V.FAILURES, _field_rejected(name)) if name in POLICY_COLUMNS else F.lit(False)
        fields.append(F.struct(F.col(name).alias("value"), rejected.alias("rejected")))
    counted = (checked.select(F.posexplode(F.array(*fields)).alias("place", "field"))
               .groupBy("place", F.col("field.value").alias("value"))
               .agg(F.count(F.lit(1)).alias("lines"), F.count_if("field.rejected").alias("rejected")))
    value, lines = F.col("value"), F.col("lines")
    return (counted.groupBy("place")
            .agg(F.sum(lines).alias("lines"),
                 F.sum(F.when(value.isNull(), lines).otherwise(0)).alias("null_count"),
                 F.sum(F.when(value == "", lines).otherwise(0)).alias("empty_count"),
                 F.count(value).alias("distinct_values"),
                 F.max(F.length(value)).alias("max_length"),
                 F.sum("rejected").alias("rejected_count"))
            .withColumn("place", F.get(F.array(*map(F.lit, RAW_FIELDS)), "place")).withColumnRenamed("place", "column_name"))
