import re

import pytest

from annuitas.operators.feed import field_profile
from annuitas.plans import feed as FD
from annuitas.schema import FEED_SCHEMA
from tests.helpers import assert_same_rows

CASES = [
    (FD.feed_latest_versions, FD.FEED_LATEST_VERSIONS_SQL),
    (FD.merge_policy_feed, FD.MERGE_POLICY_FEED_SQL),
    (FD.feed_file_redeliveries, FD.FEED_FILE_REDELIVERIES_SQL),
    (FD.feed_late_files, FD.FEED_LATE_FILES_SQL),
    (FD.feed_daily_summary, FD.FEED_DAILY_SUMMARY_SQL),
    (FD.policy_version_history, FD.POLICY_VERSION_HISTORY_SQL),
    (FD.status_transitions, FD.STATUS_TRANSITIONS_SQL),
    (FD.book_feed_reconciliation, FD.BOOK_FEED_RECONCILIATION_SQL),
    (FD.new_business_by_month, FD.NEW_BUSINESS_BY_MONTH_SQL),
    (FD.feed_field_profile, FD.FEED_FIELD_PROFILE_SQL),
    (FD.merge_report, FD.MERGE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_feed_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), sql, base, check_names=False)


def test_redeliveries_shuffle_digests_instead_of_fields(spark, sf001):
    plan = FD.feed_file_redeliveries(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("digest" in line for line in shuffles)
    assert not any("admin_fees" in line for line in shuffles)


def test_field_profile_holds_each_value_with_two_counts(spark, sf001):
    plan = FD.feed_field_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    held = re.findall(r"HashAggregate\(keys=\[(?:\S+, \S+)\], functions=\[(.*?)\], output", plan)
    assert [len(re.findall(r"\b(?:partial_)?(?:count|sum|min|max)\(", functions)) for functions in held] == [2, 2]


def test_field_profile_of_odd_lines(spark):
    """Made-up lines: equal ones, one that is too short, and one with an empty and an invalid field."""
    line = {name: "x" for name in FEED_SCHEMA.fieldNames()[4:-1]} | {"age": "61", "status": "payout"}
    lines = [line, line, line | {"age": None}, line | {"age": "", "status": "a status that is much too long"}, line | {"age": "old"}]
    feed = spark.createDataFrame([(None, None, None, None, *x.values(), None) for x in lines], FEED_SCHEMA)
    got = {row["column_name"]: tuple(row)[1:] for row in field_profile(feed).collect()}
    assert len(got) == 17
    assert (got["age"], got["status"], got["extra_fields"]) == ((5, 1, 1, 3, 3, 2), (5, 0, 0, 2, 30, 1), (5, 5, 0, 0, None, 0))
    assert field_profile(feed.limit(0)).collect() == []
