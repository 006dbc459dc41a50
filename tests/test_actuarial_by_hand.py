"""One made-up GMWB contract with flat assumptions, checked against hand computation."""

import pytest
from pyspark.sql import functions as F

from annuitas.operators import actuarial as AC
from annuitas.schema import POLICY_SCHEMA

FEE = 0.02
PREMIUM = 100000.0
Q = 0.01   # flat annual death probability used for the test


@pytest.fixture(scope="module")
def projected(spark):
    from decimal import Decimal
    row = ("P00042", 60, "F", "2020-01-01", 0, Decimal("100000.00"), "GMWB", False, "None", False,
           Decimal("0.0120"), Decimal("0.0020"), Decimal("0.0060"), Decimal("0.0000"), Decimal("0.0200"), "payout")
    book = spark.createDataFrame([row], POLICY_SCHEMA)
    returns = {y: 5.0 for y in range(2000, 2051)}
    mortality = {(a, g): Q for a in range(45, 101) for g in ("M", "F")}
    contracts = AC.clean_contracts(book)
    return contracts, returns, AC.with_projection(contracts, returns, mortality).cache()


def test_account_values_follow_the_recursion(projected):
    _, _, p = projected
    values = {r.calendar_year: r.account_value for r in AC.account_value_projection(p).collect()}
    av = PREMIUM
    for year in range(2021, 2051):
        av = av * 1.05 * (1 - FEE)
        assert values[year] == pytest.approx(av, rel=1e-12)
    assert values[2020] == PREMIUM and len(values) == 31


def test_survival_reaches_zero_after_age_100(projected):
    _, _, p = projected
    curve = [r.survival_prob for r in AC.survival_curve(p).orderBy("policy_year").collect()]
    assert curve[:3] == pytest.approx([1.0, 0.99, 0.9801])
    assert curve[-1] == 0.0 and len(curve) == 102 - 60 + 1
    assert curve[-2] == pytest.approx(0.99 ** 41)


def test_reserve_and_cash_flows(spark, projected):
    _, _, p = projected
    reserve = AC.gmwb_reserve_by_policy(p).first().reserve
    expected = sum(5000 * 0.99 ** (y - 2020) / 1.04 ** (y - 2024) for y in range(2025, 2051))
    assert reserve == pytest.approx(expected, rel=1e-12)
    flows = {r.calendar_year: r.expected_payout for r in AC.expected_gmwb_cashflows(p, spark).collect()}
    assert flows[2025] == pytest.approx(5000 * 0.99 ** 5)
    assert sorted(flows) == list(range(2025, 2051))


def test_rollforward_pays_after_depletion(projected):
    contracts, returns, _ = projected
    r = AC.gmwb_account_rollforward(contracts, returns).first()
    av, depleted, paid = PREMIUM, None, 0.0
    for year in range(2021, 2051):
        av = max(0.0, (av - 5000) * 1.05 * (1 - FEE))
        paid += 5000
        if depleted is None and av == 0.0:
            depleted = year
    assert r.depletion_year == depleted
    assert r.account_value_2050 == pytest.approx(av, abs=1e-6)
    assert r.total_withdrawn == pytest.approx(paid)


def test_gmib_roll_up_and_payout_window(spark):
    from decimal import Decimal
    row = ("P00043", 55, "M", "2015-06-01", 10, Decimal("200000.00"), "GMIB", False, "None", False,
           Decimal("0.0110"), Decimal("0.0020"), Decimal("0.0080"), Decimal("0.0000"), Decimal("0.0210"), "deferred")
    contracts = AC.clean_contracts(spark.createDataFrame([row], POLICY_SCHEMA))
    base = AC.gmib_benefit_base(contracts).first()
    assert base.benefit_base == pytest.approx(200000 * 1.06 ** 10)
    assert str(base.annuitization_date) == "2025-05-29"
    import datetime as dt
    due = AC.upcoming_payout_starts(contracts, dt.date(2025, 1, 1), dt.date(2025, 12, 31)).collect()
    assert [d.policy_id for d in due] == ["P00043"] and due[0].annual_withdrawal is None
