"""Hand-built rows with known answers: eight policies and a set of dirty feed lines.

All rows are made up for these tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from annuitas.operators import portfolio as P
from annuitas.operators import quality as Q
from annuitas.operators import validation as V
from annuitas.schema import FEED_SCHEMA, POLICY_COLUMNS, POLICY_SCHEMA

GOLDEN = [
    ("P00001", 45, "M", "2005-01-01", 20, 50000, "None", False, "None", False, "0.007", "0.002", "0.0", "0.0", "0.009", "payout"),
    ("P00002", 62, "F", "2015-01-04", 10, 98000, "None", True, "AccountValue", True, "0.01", "0.0015", "0.0", "0.0", "0.0115", "payout"),
    ("P00003", 62, "F", "2015-01-05", 10, 120000, "GMWB", True, "ReturnOfPremium", True, "0.014", "0.002", "0.009", "0.003", "0.028", "deferred"),
    ("P00004", 80, "M", "2024-12-28", 0, 1000000, "GMIB", True, "SteppedUp", False, "0.016", "0.0025", "0.012", "0.005", "0.0355", "payout"),
    ("P00005", 55, "F", "2022-06-15", 5, 75000, "GMWB", False, "None", False, "0.01", "0.001", "0.006", "0.0", "0.017", "deferred"),
    ("P00006", 70, "M", "2020-02-28", 15, 250000, "GMIB", False, "None", False, "0.011", "0.002", "0.01", "0.0", "0.023", "deferred"),
    ("P99999", 66, "F", "2018-09-10", 5, 143000, "GMWB", True, "AccountValue", True, "0.01234", "0.00124", "0.00614", "0.0", "0.01972", "payout"),
    ("P100000", 59, "F", "2022-03-01", 0, 64000, "None", True, "AccountValue", False, "0.00825", "0.002", "0.0", "0.0", "0.01025", "payout"),
]


def _feed_rows(lines):
    rows = []
    for i, fields in enumerate(lines):
        fields = list(fields) + [None] * (16 - len(fields))
        extra = None
        if len(fields) > 16:
            fields, extra = fields[:16], ",".join(fields[16:])
        rows.append((i + 1, "annuity_policies_20240101_0000.csv", i + 2, dt.datetime(2024, 1, 2, 6, 0),
                     *fields, extra))
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    text = [tuple(str(v) if not isinstance(v, str) else v for v in r) for r in GOLDEN]
    feed = spark.createDataFrame(_feed_rows(text), FEED_SCHEMA)
    return V.accepted_policies(V.check_lines(feed)).cache()


def test_golden_rows_load_with_four_place_fees(golden):
    rows = {r.policy_id: r for r in golden.collect()}
    assert len(rows) == 8
    assert rows["P100000"].me_fees == Decimal("0.0083")
    p = rows["P99999"]
    assert p.me_fees + p.admin_fees + p.rider_fees + p.death_benefit_fees == Decimal("0.0196")
    assert p.total_fees == Decimal("0.0197")


def test_headline_figures(golden):
    k = P.portfolio_kpis(golden).first()
    assert (k.policy_count, k.avg_age, k.avg_initial_value, k.deferred_pct) == (8, 62.375, 225000.0, 37.5)
    s = P.portfolio_summary(golden).first()
    assert s.avg_me_fees == pytest.approx(0.011075) and s.avg_admin_fees == pytest.approx(0.001775)
    assert s.avg_rider_fees == pytest.approx(0.0053875) and s.avg_death_benefit_fees == pytest.approx(0.001)
    assert s.avg_total_fees == pytest.approx(0.01925)


def test_empty_table_gives_count_zero_and_null_means(spark):
    k = P.portfolio_kpis(spark.createDataFrame([], POLICY_SCHEMA)).first()
    assert (k.policy_count, k.avg_age, k.avg_initial_value, k.deferred_pct) == (0, None, None, None)
    assert tuple(P.age_bounds(spark.createDataFrame([], POLICY_SCHEMA)).first()) == (None, None)


def test_frequency_tables_and_ties(golden):
    assert [tuple(r) for r in P.status_counts(golden).orderBy("position").collect()] == [
        ("payout", 5, 62.5, 1), ("deferred", 3, 37.5, 2)]
    assert [tuple(r) for r in P.rider_counts(golden).orderBy("position").collect()] == [
        ("GMWB", 3, 1), ("None", 3, 2), ("GMIB", 2, 3)]
    assert {r.gender: r.policy_count for r in P.gender_counts(golden).collect()} == {"F": 5, "M": 3}
    assert [tuple(r) for r in P.policies_by_year(golden).collect()] == [
        (2005, 1), (2015, 2), (2018, 1), (2020, 1), (2022, 2), (2024, 1)]
    assert [tuple(r) for r in P.deferral_counts(golden).collect()] == [(0, 2), (5, 2), (10, 2), (15, 1), (20, 1)]


def test_shares_round_exact_halves_to_even(golden):
    shares = {(r.column_name, r.value): r.share for r in P.category_shares(golden).collect()}
    assert shares[("status", "payout")] == 0.62 and shares[("status", "deferred")] == 0.38
    assert shares[("death_benefit_type", "AccountValue")] == 0.38
    assert shares[("death_benefit_type", "ReturnOfPremium")] == 0.12
    assert shares[("has_death_benefit", "true")] == 0.62


def test_histograms_share_bins(golden):
    got = sorted((r.bin, r.gender, r.policy_count) for r in P.age_histogram_by_gender(golden).collect())
    assert got == [(1, "M", 1), (6, "F", 1), (9, "F", 1), (10, "F", 2), (13, "F", 1), (15, "M", 1), (20, "M", 1)]
    got = sorted((r.bin, r.policy_count) for r in P.initial_value_histogram(golden).collect())
    assert got == [(1, 3), (2, 1), (3, 2), (7, 1), (30, 1)]


def test_detail_filter_and_sample_order(golden):
    ids = sorted(r.policy_id for r in P.policy_details(golden, ["deferred"], ["GMWB", "GMIB"], 55, 62).collect())
    assert ids == ["P00003", "P00005"]
    assert P.filtered_count(golden, [], None, None, None).first().matched_count == 0
    assert tuple(P.filtered_count(golden).first()) == (8, 8)
    sample = P.head_sample(golden, 0).orderBy("position").collect()
    assert [r.policy_id for r in sample][6:] == ["P99999", "P100000"]
    assert [r.policy_id for r in P.head_sample(golden, 7).orderBy("position").collect()][-1] == "P99999"


def test_status_rule_uses_365_day_years(golden):
    drift = {r.policy_id: r for r in Q.status_drift(golden, dt.date(2025, 1, 1)).collect()}
    assert drift["P00002"].computed_status == "payout" and drift["P00002"].deferral_end == dt.date(2025, 1, 1)
    assert drift["P00003"].computed_status == "deferred"
    assert not any(r.changed for r in drift.values())


DIRTY = [
    ("P00011", "60", "M", "2020-01-01", "0", "50000", "None", "False", "None", "False", "0.007", "0.002", "0.0", "0.0", "0.009", "payout"),
    ("P00012", "sixty", "M", "2020-01-01", "0", "50000", "None", "False", "None", "False", "0.007", "0.002", "0.0", "0.0", "0.009", "payout"),
    ("P00013", "", "M", "2020-01-01", "0", "50000", "None", "False", "None", "False", "0.007", "0.002", "0.0", "0.0", "0.009", "payout"),
    ("P00014", "60", "Male", "2020-01-01", "0", "50000", "None", "False", "None", "False", "0.007", "0.002", "0.0", "0.0", "0.009", "payout"),
    ("P00015", "60", "M", "2020-02-30", "0", "50000", "None", "False", "None", "False", "0.007", "0.002", "0.0", "0.0", "0.009", "payout"),
    ("P00016", "60", "M", "2020-01-01", "0", "50000", "None", "False", "None", "False", "12.5", "0.002", "0.0", "0.0", "0.009", "payout"),
    ("P00017", "60", "M"),
    ("P00011", "61", "F", "2020-01-01", "0", "50000", "None", "False", "None", "False", "0.007", "0.002", "0.0", "0.0", "0.009", "payout"),
    # Odd spellings seen in delivered files.
    ("P00018", "６２", " F", "2019-13-01", "5", "1,250,000", "GMWB ", "TRUE", "ROP", "n/a", "NaN", "0,0125", "-0.001", "0", "0.0300000000000000001", "surrendered"),
    ("P00019", "62", "F", "2019-01-01", "5", "$98000", "gmwb", "true", "None", "false", "9.99995", "0.002", "0", "0", "0.01", "Deferred"),
    ("P00020", "62", "F", "2019-01-01", "5", "98000.5", "GMWB", "true", "None", "false", "0.01", "0.002", "0", "0", "0.01", "payout", "extra"),
    tuple(POLICY_COLUMNS),
]


@pytest.fixture(scope="module")
def dirty(spark):
    return V.check_lines(spark.createDataFrame(_feed_rows(DIRTY), FEED_SCHEMA)).cache()


def test_dirty_lines_get_one_reject_per_failed_field(dirty):
    got = {(r.policy_id, r.column_name, r.reason) for r in V.rejects(dirty).collect()}
    expected_core = {
        ("P00012", "age", "invalid_value"), ("P00013", "age", "missing_value"),
        ("P00014", "gender", "too_long"), ("P00015", "start_date", "invalid_value"),
        ("P00016", "me_fees", "invalid_value"), ("P00017", None, "field_count"),
        ("P00018", "age", "invalid_value"), ("P00018", "gender", "too_long"),
        ("P00018", "start_date", "invalid_value"), ("P00018", "initial_value", "invalid_value"),
        ("P00018", "has_beneficiary", "invalid_value"), ("P00018", "me_fees", "invalid_value"),
        ("P00018", "admin_fees", "invalid_value"),
        ("P00019", "initial_value", "invalid_value"), ("P00019", "me_fees", "invalid_value"),
        ("P00020", None, "field_count"),
        ("policy_id", "age", "invalid_value"), ("policy_id", "gender", "too_long"),
        ("policy_id", "start_date", "invalid_value"), ("policy_id", "deferral_years", "invalid_value"),
        ("policy_id", "initial_value", "invalid_value"), ("policy_id", "has_death_benefit", "invalid_value"),
        ("policy_id", "has_beneficiary", "invalid_value"), ("policy_id", "me_fees", "invalid_value"),
        ("policy_id", "admin_fees", "invalid_value"), ("policy_id", "rider_fees", "invalid_value"),
        ("policy_id", "death_benefit_fees", "invalid_value"), ("policy_id", "total_fees", "invalid_value"),
    }
    assert got == expected_core


def test_accepted_lines_are_typed_as_stored(dirty):
    rows = V.accepted_policies(dirty).collect()
    assert sorted((r.policy_id, r.age, r.gender) for r in rows) == [("P00011", 60, "M"), ("P00011", 61, "F")]
    assert all(r.me_fees == Decimal("0.0070") and r.has_death_benefit is False for r in rows)
    counts = dirty.agg(F.count(F.lit(1)), F.count_if(V.is_accepted())).first()
    assert tuple(counts) == (12, 2)


def test_duplicate_ids_are_reported_not_dropped(spark, dirty):
    book = V.accepted_policies(dirty)
    dup = [tuple(r) for r in Q.duplicate_policy_ids(book).collect()]
    assert dup == [("P00011", 2, 2)]
    assert book.count() == 2


def test_headline_labels(golden):
    labels = P.kpi_labels(P.portfolio_kpis(golden)).first()
    assert tuple(labels) == ("8", "62.4", "$225,000", "37.5%")
