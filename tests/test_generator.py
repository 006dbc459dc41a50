"""Distribution, invariant and repeatability checks of the synthetic book generator."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from annuitas.operators import generator as G
from annuitas.operators import quality as Q

N = 40_000
AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def book(spark):
    return G.generate_policies(spark, N, 42, AS_OF).cache()


def _within(observed, expected, sd):
    assert abs(observed - expected) <= 5 * sd / math.sqrt(N), (observed, expected)


def _share(book, cond):
    return book.where(cond).count() / N


def test_draws_match_published_check_values(spark):
    rows = spark.range(1, 4).select(G.draw(42, "gender", F.col("id")).alias("u")).collect()
    assert [r.u for r in rows] == pytest.approx([0.35289228486362845, 0.7906333113787696, 0.7319748118752614],
                                                abs=1e-15)


def test_same_rows_at_any_partition_count(spark):
    one = G.generate_policies(spark, 500, 42, AS_OF, partitions=1).collect()
    seven = G.generate_policies(spark, 500, 42, AS_OF, partitions=7).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, seven))


def test_policy_ids_pad_to_five_digits_without_cutting(spark):
    ids = [r[0] for r in G.generate_policies(spark, 3, 42, AS_OF).select("policy_id").collect()]
    assert ids == ["P00001", "P00002", "P00003"]
    wide = spark.range(99999, 100001).select(F.format_string("P%05d", "id")).collect()
    assert [r[0] for r in wide] == ["P99999", "P100000"]


def test_distributions(book):
    stats = book.agg(F.avg("age"), F.avg("deferral_years"), F.avg("me_fees"), F.avg("admin_fees"),
                     F.avg("rider_fees"), F.avg("death_benefit_fees"), F.avg("total_fees"),
                     F.avg("initial_value")).first()
    _within(stats[0], 61.529, 8)
    _within(stats[1], 7.25, 6.2)
    _within(stats[2], 0.01193, 0.003)
    _within(stats[3], 0.002, 0.0006)
    _within(stats[4], 0.00565, 0.005)
    _within(stats[5], 0.000792, 0.0015)
    _within(stats[6], 0.020372, 0.007)
    _within(stats[7], 112232, 60000)
    for cond, p in [(F.col("gender") == "F", 0.55), (F.col("age") == 45, 0.0228), (F.col("age") == 80, 0.0122),
                    (F.col("rider_type") == "None", 0.40), (F.col("rider_type") == "GMWB", 0.35),
                    (F.col("death_benefit_type") == "None", 0.20),
                    (F.col("death_benefit_type") == "AccountValue", 0.56),
                    (F.col("death_benefit_type") == "ReturnOfPremium", 0.192),
                    (F.col("death_benefit_type") == "SteppedUp", 0.048),
                    (F.col("has_beneficiary"), 0.682), (F.col("status") == "deferred", 0.502),
                    (F.col("initial_value") == 50000, 0.0933),
                    (F.col("start_date").startswith("2005"), 1 / 210), (F.col("start_date").startswith("2024"), 20 / 210)]:
        _within(_share(book, cond), p, math.sqrt(p * (1 - p)))


def test_invariants_hold_on_every_row(spark, book):
    assert book.where(~F.col("has_death_benefit") & ((F.col("death_benefit_type") != "None")
                                                     | F.col("has_beneficiary")
                                                     | (F.col("death_benefit_fees") != 0))).count() == 0
    assert book.where(F.col("has_death_benefit") & (F.col("rider_type") == "None")
                      & (F.col("death_benefit_type") != "AccountValue")).count() == 0
    assert book.where((F.col("rider_fees") == 0) != (F.col("rider_type") == "None")).count() == 0
    total = F.col("me_fees") + F.col("admin_fees") + F.col("rider_fees") + F.col("death_benefit_fees")
    assert book.where(F.abs(F.col("total_fees") - total) > 1e-15).count() == 0
    typed = G.to_policy_table(book)
    assert Q.domain_violations(typed).count() == 0
    rules = {r[0] for r in Q.fee_rule_violations(typed).select("rule").distinct().collect()}
    assert rules <= {"total_gap"}
