"""Streaming jobs run over the delivered feed until they have caught up, then read back.

Each run streams the feed table, a file or a folder of part files, with an available-now trigger and a
fresh checkpoint, so a call processes the whole feed; the same functions in
:mod:`annuitas.streaming.feed_stream` run continuously over a landing folder in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annuitas.plans.feed import MERGE_POLICY_FEED_SQL, start_book
from annuitas.plans.loads import FEED_REJECTS_SQL, LOADED_POLICIES_SQL
from annuitas.streaming import feed_stream as FS
from annuitas.session import new_work_dir
from annuitas.sources.paths import is_folder
from annuitas.sources.policy_book import PolicyBook
from annuitas.sources.tables import create_database, read_table

FEED = "policy_feed.parquet"


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    read_table(spark, base_dir, "policy_feed")  # raises an error if the feed is missing or holds no files
    if is_folder(spark, f"{base_dir.rstrip('/')}/{FEED}"):
        return FS.read_feed_stream(spark, f"{base_dir.rstrip('/')}/{FEED}")
    return FS.read_feed_stream(spark, base_dir, glob=FEED)


def stream_policy_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lines appended by the streaming validated load."""
    work = new_work_dir(spark, "stream-load")
    paths = FS.LoadStreamPaths(f"{work}/typed", f"{work}/rejects", f"{work}/checkpoints")
    for q in FS.start_validated_load(_stream(spark, base_dir), paths):
        FS.run_to_end(q)
    return spark.read.parquet(paths.typed)


def stream_load_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed fields quarantined by the streaming validated load."""
    work = new_work_dir(spark, "stream-load")
    paths = FS.LoadStreamPaths(f"{work}/typed", f"{work}/rejects", f"{work}/checkpoints")
    for q in FS.start_validated_load(_stream(spark, base_dir), paths):
        FS.run_to_end(q)
    return spark.read.parquet(paths.rejects)


def _run_upsert(spark: SparkSession, base_dir: str) -> tuple[PolicyBook, str]:
    book = start_book(spark, base_dir, "stream-upsert")
    kpis = f"{book.location}/kpis"
    FS.run_to_end(FS.start_upsert(_stream(spark, base_dir), book, kpis, f"{book.location}/checkpoint"))
    return book, kpis


def stream_policy_feed_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The book after the upsert stream has caught up with the feed."""
    return _run_upsert(spark, base_dir)[0].rows()


def stream_book_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of the book as refreshed after the last batch of the upsert stream."""
    return FS.current_kpis(spark, *_run_upsert(spark, base_dir))


def stream_arrivals_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, files and deliveries per hour of arrival, from the monitoring stream."""
    work = new_work_dir(spark, "stream-arrivals")
    db = create_database(spark, work)
    table = f"{db}.delivery_counts"
    FS.run_to_end(FS.start_arrivals_per_hour(_stream(spark, base_dir), table, f"{work}/counts",
                                             f"{work}/checkpoint"))
    return FS.arrivals_per_hour(spark, table)


def stream_first_delivery_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file line once, from its earliest delivery, as passed on by the stream."""
    work = new_work_dir(spark, "stream-first-delivery")
    FS.run_to_end(FS.start_first_delivery_only(_stream(spark, base_dir), f"{work}/lines", f"{work}/checkpoint"))
    return FS.read_first_deliveries(spark, f"{work}/lines")


def stream_daily_counts_with_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted lines per business date, dropping lines that arrived more than 7 days after theirs."""
    work = new_work_dir(spark, "stream-daily")
    FS.run_to_end(FS.start_daily_counts_with_watermark(_stream(spark, base_dir), f"{work}/counts",
                                                       f"{work}/checkpoint"))
    return FS.daily_counts(spark, f"{work}/counts")


def _kpis_of(sql: str) -> str:
    return f"""
SELECT count(*)::BIGINT AS policy_count, sum(age)::DOUBLE / count(age) AS avg_age,
       sum(initial_value)::DOUBLE / count(initial_value) AS avg_initial_value,
       count_if(status = 'deferred') * 100.0::DOUBLE / count(*) AS deferred_pct
FROM ({sql})
"""


STREAM_ARRIVALS_PER_HOUR_SQL = """
WITH d AS (SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start, file_name, received_at,
                  count(*) AS lines FROM policy_feed GROUP BY 1, 2, 3)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, sum(lines)::BIGINT AS lines,
       count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS deliveries
FROM d GROUP BY 1
"""

STREAM_FIRST_DELIVERY_ONLY_SQL = """
SELECT record_id, file_name, line_number, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_number ORDER BY received_at, record_id) AS rn
  FROM policy_feed) WHERE rn = 1
"""

STREAM_POLICY_FEED_UPSERT_SQL = MERGE_POLICY_FEED_SQL
STREAM_BOOK_KPIS_SQL = _kpis_of(MERGE_POLICY_FEED_SQL)
STREAM_POLICY_FEED_LOAD_SQL = LOADED_POLICIES_SQL
STREAM_LOAD_REJECTS_SQL = FEED_REJECTS_SQL
