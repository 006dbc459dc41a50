"""Streaming load, deduplication, upsert and monitoring of the policy feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from annuitas.functions.text import file_business_date
from annuitas.operators import portfolio as P
from annuitas.operators import validation as V
from annuitas.schema import FEED_SCHEMA
from annuitas.sources.paths import path_exists
from annuitas.sources.policy_book import PolicyBook
from annuitas.sources.tables import repoint_table, write_version

def read_feed_stream(spark: SparkSession, folder: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines arriving as Parquet files in ``folder``, read with the explicit all-text schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything present, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Validated load -------------------------------------------------------------------------------

@dataclass
class LoadStreamPaths:
    typed: str
    rejects: str
    checkpoints: str


def start_validated_load(feed: DataFrame, paths: LoadStreamPaths, available_now: bool = True) -> list[StreamingQuery]:
    """Append accepted lines (typed) and quarantined failures, each through an exactly-once file sink."""
    checked = V.check_lines(feed)
    accepted = checked.where(V.is_accepted()).select(*V.typed_fields())
    rejected = V.rejects(checked)
    queries = []
    for name, df, path in (("typed", accepted, paths.typed), ("rejects", rejected, paths.rejects)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{paths.checkpoints}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(path))
    return queries


# First delivery only ---------------------------------------------------------------------------

#: Given on reading, as the output has no file to take it from until a line has been passed on.
FIRST_DELIVERY_SCHEMA = "record_id bigint, file_name string, line_number bigint, received_at timestamp, business_date date"


def start_first_delivery_only(feed: DataFrame, output: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Pass each (file_name, line_number) on once, from its earliest delivery.

    The output table is the set of seen lines. Each batch keeps the earliest copy of every line it
    holds and appends only lines not yet in the output; the output is partitioned by business date,
    so the check reads only the dates the batch touches. A replayed batch appends nothing.
    """
    spark = feed.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = (batch.groupBy("file_name", "line_number")
                 .agg(F.min(F.struct("received_at", "record_id")).alias("d"))
                 .select(F.col("d.record_id").alias("record_id"), "file_name", "line_number",
                         F.col("d.received_at").alias("received_at"),
                         file_business_date("file_name").alias("business_date")))
        if path_exists(spark, output):
            # A batch covers a few business dates; only those partitions of the seen lines are read.
            dates = [r[0] for r in first.select("business_date").distinct().collect()]
            in_batch = F.col("business_date").isin([d for d in dates if d is not None])
            if None in dates:
                in_batch = in_batch | F.col("business_date").isNull()
            seen = (spark.read.schema(FIRST_DELIVERY_SCHEMA).parquet(output).where(in_batch)
                    .select(*[F.col(c).alias(f"seen_{c}") for c in ("business_date", "file_name", "line_number")]))
            same = (F.col("business_date").eqNullSafe(F.col("seen_business_date"))
                    & (F.col("file_name") == F.col("seen_file_name"))
                    & (F.col("line_number") == F.col("seen_line_number")))
            first = first.join(seen, same, "left_anti")
        first.write.mode("append").partitionBy("business_date").parquet(output)

    writer = feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_first_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """The lines passed on by the first-delivery stream."""
    return (spark.read.schema(FIRST_DELIVERY_SCHEMA).parquet(output)
            .select("record_id", "file_name", "line_number", "received_at"))


# Upsert into the book ----------------------------------------------------------------------------

def start_upsert(feed: DataFrame, book: PolicyBook, kpis: str, checkpoint: str, available_now: bool = True,
                 fold_after: int = 50) -> StreamingQuery:
    """Merge arriving lines into the book and add its headline figures to the folder ``kpis``.

    Each micro-batch writes its own lines only. A batch that is replayed after a stop has the same name, so it takes
    the place of its first try. After every ``fold_after`` batches the merged rows become the book's new base.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        book.merge(batch, f"batch {batch_id}", count=False)
        if sum(not merged.folded for merged in book.batches()) >= fold_after:
            book.fold()
        figures = P.portfolio_kpis(book.rows()).withColumn("batch_id", F.lit(batch_id).cast("long"))
        figures.write.mode("append").parquet(kpis)

    writer = feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_kpis(spark: SparkSession, book: PolicyBook, kpis: str) -> DataFrame:
    """The figures written after the latest batch; the starting book's figures before any batch."""
    if not path_exists(spark, kpis):
        return P.portfolio_kpis(book.rows())
    history = spark.read.parquet(kpis)
    latest = history.agg(F.max("batch_id").alias("batch_id"))
    return (history.join(latest, "batch_id", "left_semi")
            .groupBy().agg(*[F.max(c).alias(c) for c in ("policy_count", "avg_age", "avg_initial_value", "deferred_pct")]))


# Arrival monitoring --------------------------------------------------------------------------------

def start_arrivals_per_hour(feed: DataFrame, table: str, location: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Count lines per delivery in one-hour windows of arrival, with checkpointed state.

    The state holds one row per (window, file, delivery), so it grows with deliveries, not lines.
    With no watermark every line counts, however late. In complete mode each batch hands over the
    whole, small result, which is published as a new table version.
    """
    spark = feed.sparkSession
    counts = (feed.groupBy(F.window("received_at", "1 hour").alias("w"), "file_name", "received_at")
              .agg(F.count(F.lit(1)).alias("lines"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "file_name", "received_at", "lines"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        repoint_table(spark, table, batch.schema, write_version(batch, location))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def arrivals_per_hour(spark: SparkSession, table: str) -> DataFrame:
    """Per hour window: lines, distinct files and deliveries, from the per-delivery counts."""
    per_delivery = spark.table(table)
    return (per_delivery.groupBy("window_start", "window_end")
            .agg(F.sum("lines").cast("long").alias("lines"), F.count_distinct("file_name").alias("files"),
                 F.count(F.lit(1)).alias("deliveries")))


def start_daily_counts_with_watermark(feed: DataFrame, output: str, checkpoint: str, lateness_days: int = 7,
                                      available_now: bool = True) -> StreamingQuery:
    """Accepted lines per business date, without those that arrived too late.

    A line is late when it was received more than ``lateness_days`` after its own business date, so the
    result doesn't depend on how lines are dealt into batches. Each batch appends its own counts; no state is
    kept between batches.
    """
    date = file_business_date("file_name")
    in_time = F.col("received_at") <= F.date_add(date, lateness_days).cast("timestamp")
    accepted = V.check_lines(feed.where(date.isNull() | in_time)).where(V.is_accepted())

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("business_date").agg(F.count(F.lit(1)).alias("accepted_lines"))
         .withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(output))

    writer = (accepted.select(date.alias("business_date")).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Accepted lines per business date: the sum over batches, of which a repeated one counts once."""
    counts = spark.read.schema("business_date date, accepted_lines bigint, batch_id bigint").parquet(output)
    return counts.distinct().groupBy("business_date").agg(F.sum("accepted_lines").alias("accepted_lines"))
