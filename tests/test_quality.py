import datetime as dt

import pytest

from annuitas.operators.quality import status_drift
from annuitas.plans import quality as Q
from tests.helpers import assert_same_rows

CASES = [
    (Q.duplicate_policy_ids, Q.DUPLICATE_POLICY_IDS_SQL),
    (Q.policy_domain_violations, Q.POLICY_DOMAIN_VIOLATIONS_SQL),
    (Q.policy_fee_rule_violations, Q.POLICY_FEE_RULE_VIOLATIONS_SQL),
    (Q.recompute_total_fees, Q.RECOMPUTE_TOTAL_FEES_SQL),
    (Q.status_drift, Q.STATUS_DRIFT_SQL),
    (Q.legacy_rejects, Q.LEGACY_REJECTS_SQL),
    (Q.legacy_book_overlap, Q.LEGACY_BOOK_OVERLAP_SQL),
    (Q.harmonize_legacy_policies, Q.HARMONIZE_LEGACY_POLICIES_SQL),
    (Q.assumption_table_checks, Q.ASSUMPTION_TABLE_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quality_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), sql, base, check_names=False)


def test_status_is_known_for_any_deferral(spark):
    rows = [("A", "2020-01-01", 10_001, "payout"), ("B", "2020-01-01", 5, "deferred"), ("C", "2020-02-30", 5, "deferred")]
    book = spark.createDataFrame(rows, "policy_id string, start_date string, deferral_years int, status string")
    got = {r["policy_id"]: r[3:] for r in status_drift(book, dt.date(2025, 1, 1)).collect()}
    assert got == {"A": (None, "payout", "deferred", True), "B": (dt.date(2024, 12, 30), "deferred", "payout", True),
                   "C": (None, "deferred", None, None)}
