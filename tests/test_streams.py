"""Streams over a landing folder that receives the feed in arrival order, with a stop and restart."""

import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from annuitas.operators import feed as FO
from annuitas.operators import portfolio as P
from annuitas.operators import validation as V
from annuitas.plans import feed as FD
from annuitas.plans import loads as L
from annuitas.plans import streams as ST
from annuitas.sources.policy_book import PolicyBook
from annuitas.sources.tables import create_database, read_table
from annuitas.streaming import feed_stream as FS
from tests.helpers import assert_same_rows, duck_rows


def _slices(spark, base, parts=3):
    feed = read_table(spark, base, "policy_feed")
    times = sorted(r[0] for r in feed.select("received_at").distinct().collect())
    bounds = [times[len(times) * i // parts] for i in range(1, parts)]
    slices, lo = [], None
    for hi in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at") >= lo)
        if hi is not None:
            cond = cond & (F.col("received_at") < hi)
        slices.append(feed.where(cond))
        lo = hi
    return slices


def _deliver(df, landing, tmp, name):
    out = os.path.join(tmp, f"out-{uuid.uuid4().hex}")
    df.coalesce(1).write.parquet(out)
    part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    shutil.move(os.path.join(out, part), os.path.join(landing, f"{name}.parquet"))


@pytest.fixture
def landing_run(spark, tmp_path):
    def run(base, start_and_wait):
        landing = str(tmp_path / "landing")
        slices = _slices(spark, base)
        _deliver(slices[0], landing, str(tmp_path), "a")
        start_and_wait(FS.read_feed_stream(spark, landing, max_files_per_trigger=1))
        for i, s in enumerate(slices[1:]):
            _deliver(s, landing, str(tmp_path), f"b{i}")
        # A restart on the same checkpoint picks up only the new files.
        start_and_wait(FS.read_feed_stream(spark, landing, max_files_per_trigger=1))
        start_and_wait(FS.read_feed_stream(spark, landing, max_files_per_trigger=1))
    return run


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validated_load_stream_matches_batch_load(spark, request, which, tmp_path, landing_run):
    base = request.getfixturevalue(which)
    paths = FS.LoadStreamPaths(str(tmp_path / "typed"), str(tmp_path / "rejects"), str(tmp_path / "ck"))

    def go(stream):
        for q in FS.start_validated_load(stream, paths):
            FS.run_to_end(q)
    landing_run(base, go)
    assert_same_rows(spark.read.parquet(paths.typed), L.LOADED_POLICIES_SQL, base, check_names=False)
    assert_same_rows(spark.read.parquet(paths.rejects), L.FEED_REJECTS_SQL, base, check_names=False)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upsert_stream_equals_batch_merge(spark, request, which, tmp_path, landing_run):
    base = request.getfixturevalue(which)
    book, kpis = PolicyBook(spark, str(tmp_path / "book")), str(tmp_path / "kpis")
    book.create(read_table(spark, base, "policies"))
    landing_run(base, lambda s: FS.run_to_end(FS.start_upsert(s, book, kpis, str(tmp_path / "ck"), fold_after=2)))
    assert_same_rows(book.rows(), FD.MERGE_POLICY_FEED_SQL, base)
    assert_same_rows(book.rejects(), L.FEED_REJECTS_SQL, base)
    merged = FD.merge_policy_feed(spark, base)
    expected = [tuple(r) for r in P.portfolio_kpis(merged).collect()]
    got = [tuple(r) for r in FS.current_kpis(spark, book, kpis).collect()]
    assert got[0][0] == expected[0][0]
    assert all(abs(a - b) < 1e-9 for a, b in zip(got[0][1:], expected[0][1:]))


def test_figures_before_any_batch_are_those_of_the_starting_book(spark, sf001, tmp_path):
    book = read_table(spark, sf001, "policies")
    started = PolicyBook(spark, str(tmp_path / "book"))
    started.create(book)
    assert FS.current_kpis(spark, started, str(tmp_path / "kpis")).collect() == P.portfolio_kpis(book).collect()


def test_upsert_breaks_ties_by_record_id_in_any_batching(spark, sf001):
    one = V.accepted_records(read_table(spark, sf001, "policy_feed")).orderBy("record_id").limit(1)
    one = one.withColumn("record_id", F.lit(1).cast("long"))
    low, high = one.withColumn("age", F.lit(60)), one.withColumn("age", F.lit(50)).withColumn("record_id", F.lit(2).cast("long"))
    start = FO.book_with_feed_key(read_table(spark, sf001, "policies").limit(0))
    for batches in ([low, high], [high, low], [low.union(high)]):
        book = start
        for batch in batches:
            book = FO.upsert_batch(book, batch)
        assert [r["age"] for r in book.collect()] == [50]


def test_upsert_is_idempotent(spark, sf001):
    book = FO.book_with_feed_key(read_table(spark, sf001, "policies"))
    from annuitas.functions.text import file_business_date
    checked = V.check_lines(read_table(spark, sf001, "policy_feed"))
    records = (checked.where(V.is_accepted()).select(*V.FEED_META_COLUMNS, *V.typed_fields())
               .withColumn("business_date", file_business_date("file_name")))
    once = FO.upsert_batch(book, records)
    twice = FO.upsert_batch(once, records)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_first_delivery_stream(spark, request, which, tmp_path, landing_run):
    base = request.getfixturevalue(which)
    out, ck = str(tmp_path / "lines"), str(tmp_path / "ck")
    landing_run(base, lambda s: FS.run_to_end(FS.start_first_delivery_only(s, out, ck)))
    assert_same_rows(FS.read_first_deliveries(spark, out), ST.STREAM_FIRST_DELIVERY_ONLY_SQL, base)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_arrivals_per_hour_stream(spark, request, which, tmp_path, landing_run):
    base = request.getfixturevalue(which)
    db = create_database(spark, str(tmp_path))
    table = f"{db}.delivery_counts"
    landing_run(base, lambda s: FS.run_to_end(
        FS.start_arrivals_per_hour(s, table, str(tmp_path / "counts"), str(tmp_path / "ck"))))
    assert_same_rows(FS.arrivals_per_hour(spark, table), ST.STREAM_ARRIVALS_PER_HOUR_SQL, base)


def test_daily_counts_drop_late_lines_in_any_batching(spark, sf001, tmp_path):
    _, rows = duck_rows(f"""
        SELECT business_date, count(*) FROM ({L.ACCEPTED_FEED_RECORDS_SQL})
        WHERE received_at <= business_date + INTERVAL 7 DAY GROUP BY 1""", sf001)
    want = dict(rows)
    assert {r[0]: r[1] for r in ST.stream_daily_counts_with_watermark(spark, sf001).collect()} == want
    feed, landing = read_table(spark, sf001, "policy_feed"), str(tmp_path / "landing")
    for name, part in (("a", feed.where("record_id % 2 = 1")), ("b", feed.where("record_id % 2 = 0"))):
        _deliver(part, landing, str(tmp_path), name)
        FS.run_to_end(FS.start_daily_counts_with_watermark(FS.read_feed_stream(spark, landing), str(tmp_path / "counts"),
                                                           str(tmp_path / "ck")))
    assert {r[0]: r[1] for r in FS.daily_counts(spark, str(tmp_path / "counts")).collect()} == want


def test_first_delivery_stream_starts_with_an_empty_file(spark, sf001, tmp_path):
    feed, landing = read_table(spark, sf001, "policy_feed").limit(20), str(tmp_path / "landing")
    for name, part in (("a", feed.limit(0)), ("b", feed)):
        _deliver(part, landing, str(tmp_path), name)
        FS.run_to_end(FS.start_first_delivery_only(FS.read_feed_stream(spark, landing), str(tmp_path / "out"),
                                                   str(tmp_path / "ck")))
    assert FS.read_first_deliveries(spark, str(tmp_path / "out")).count() > 0


@pytest.mark.parametrize("job", [ST.stream_policy_feed_load, ST.stream_policy_feed_upsert, ST.stream_first_delivery_only,
                                 ST.stream_arrivals_per_hour, ST.stream_daily_counts_with_watermark])
def test_streams_read_a_feed_of_part_files(spark, sf001, tmp_path, job):
    read_table(spark, sf001, "policy_feed").repartition(3).write.parquet(str(tmp_path / "policy_feed.parquet"))
    read_table(spark, sf001, "policies").write.parquet(str(tmp_path / "policies.parquet"))
    parts, whole = job(spark, str(tmp_path)), job(spark, sf001)
    assert parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty() and not whole.isEmpty()


def test_a_feed_without_files_is_an_error(spark, tmp_path):
    (tmp_path / "policy_feed.parquet").mkdir()
    with pytest.raises(Exception, match="infer schema|INFER_SCHEMA"):
        ST.stream_policy_feed_load(spark, str(tmp_path))
