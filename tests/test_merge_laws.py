"""Laws of the feed merge: order and redelivery do not matter, a rerun changes nothing, and a load can be undone."""

import pytest
from pyspark.sql import functions as F

from annuitas.operators import feed as FD
from annuitas.operators import validation as V
from annuitas.plans import feed as feed_jobs
from annuitas.plans.loads import FEED_REJECTS_SQL
from annuitas.schema import POLICY_COLUMNS
from annuitas.sources.policy_book import PolicyBook
from annuitas.sources.tables import read_table
from tests.helpers import assert_same_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _latest(feed):
    return FD.latest_versions(V.accepted_records(feed))


@pytest.fixture
def started(spark, odd, tmp_path):
    book = PolicyBook(spark, str(tmp_path / "book"), keep=3)
    book.create(read_table(spark, odd, "policies"))
    return book


def _halves(feed):
    early = F.pmod("record_id", F.lit(2)) == 0
    return feed.where(early), feed.where(~early)


def test_latest_versions_ignore_arrival_order_and_redeliveries(spark, odd):
    feed = read_table(spark, odd, "policy_feed")
    shuffled = feed.repartition(7, F.rand(3))
    # Deliver every file once more, a year later, under new record ids.
    again = feed.select(*[F.col(c) for c in feed.columns if c not in ("record_id", "received_at")],
                        (F.col("record_id") + 10_000_000).alias("record_id"),
                        (F.col("received_at") + F.expr("INTERVAL 365 DAYS")).alias("received_at"))
    redelivered = feed.unionByName(again.select(*feed.columns))
    base = _rows(_latest(feed).select(*POLICY_COLUMNS))
    assert _rows(_latest(shuffled).select(*POLICY_COLUMNS)) == base
    assert _rows(_latest(redelivered).select(*POLICY_COLUMNS)) == base


def test_batches_in_any_order_and_reruns_give_the_book_of_one_merge(spark, odd, started):
    first, second = _halves(read_table(spark, odd, "policy_feed"))
    for name, lines in (("second", second), ("first", first), ("second", second)):
        started.merge(lines, name)
        if name == "first":
            started.fold()
    assert_same_rows(started.rows(), feed_jobs.MERGE_POLICY_FEED_SQL, odd)
    assert_same_rows(started.rejects(), FEED_REJECTS_SQL, odd)
    assert [batch.name for batch in started.batches()] == ["first", "second"]
    started.fold()
    assert_same_rows(started.rows(), feed_jobs.MERGE_POLICY_FEED_SQL, odd)
    assert started.versions()[-1].rows == started.rows().count()


def test_a_small_batch_writes_only_its_own_lines(spark, odd, started):
    lines = read_table(spark, odd, "policy_feed").orderBy("record_id").limit(5)
    before = started.folders_in_use()
    started.merge(lines, "small")
    (folder,) = started.folders_in_use() - before
    assert spark.read.parquet(folder).count() == 5


def test_restored_versions_and_their_retention(spark, odd, started):
    first, second = _halves(read_table(spark, odd, "policy_feed"))
    start = _rows(started.rows())
    started.merge(first, "first")
    middle = _rows(started.rows())
    started.merge(second, "second")
    assert started.restore() == 1 and _rows(started.rows()) == middle
    assert started.restore(1) == 1 and _rows(started.rows()) == middle
    assert started.restore(0) == 0 and _rows(started.rows()) == start
    started.merge(first, "first")  # makes version 3, so of three kept ones version 0 goes
    assert [v.number for v in started.versions()] == [1, 2, 3]
    with pytest.raises(ValueError, match="not kept"):
        started.restore(0)
    assert _rows(started.rows()) == middle


def test_a_merge_that_stops_leaves_the_book_as_it_was(spark, odd, started, monkeypatch):
    before = _rows(started.rows())

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(PolicyBook, "_commit", stop)
        with pytest.raises(OSError):
            started.merge(read_table(spark, odd, "policy_feed"), "feed")
    assert _rows(started.rows()) == before and started.batches() == []


def test_monthly_loads_undone_by_one(spark, odd):
    assert_same_rows(feed_jobs.restore_policy_table(spark, odd), feed_jobs.RESTORE_POLICY_TABLE_SQL, odd)


def test_batches_merged_in_one_pass_make_the_versions_of_single_merges(spark, odd, started, tmp_path):
    feed = read_table(spark, odd, "policy_feed")
    first, rest = feed.where("record_id % 4 = 0"), feed.where("record_id % 4 != 0")
    together = PolicyBook(spark, str(tmp_path / "together"), keep=3)
    together.create(read_table(spark, odd, "policies"))
    for book in (started, together):
        book.merge(first, "0")
    for k in (1, 2, 3):
        started.merge(rest.where(F.col("record_id") % 4 == k), str(k))
    together.merge_each(rest, (F.col("record_id") % 4).cast("string"))
    states = [[(v.number, v.rows, [(b.name, b.lines_read, b.lines_accepted, b.lines_rejected) for b in v.batches])
               for v in book.versions()] for book in (started, together)]
    assert states[0] == states[1] and len(states[0]) == 3
    assert _rows(started.rows()) == _rows(together.rows()) and _rows(started.rejects()) == _rows(together.rejects())
    assert together.restore() == 3 and _rows(started.rows(3)) == _rows(together.rows())
    with pytest.raises(ValueError, match="merged already"):
        together.merge_each(rest, F.lit("0"))
