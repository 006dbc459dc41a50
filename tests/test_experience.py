"""Surrender experience and model, and fees chosen from rider offers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from annuitas.operators import pricing
from annuitas.operators import surrenders as S
from annuitas.plans import experience
from annuitas.sources.tables import read_table
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_surrender_experience(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(experience.surrender_experience(spark, base), experience.SURRENDER_EXPERIENCE_SQL, base)


def test_the_model_beats_plain_rates_on_later_years_and_is_calibrated(spark, sf01):
    rows = experience._contract_years(spark, sf01).cache()
    early, late = rows.where("year <= 2021"), rows.where("year > 2021")
    plain = early.agg(F.avg(F.col("surrendered").cast("int"))).first()[0]
    scored = S.surrender_chances(late, S.fit_surrender_model(early)).cache()

    def loss(chance):
        return F.avg(-F.log(F.when(F.col("surrendered"), chance).otherwise(1 - chance)))

    chance = F.col("surrender_probability")
    modelled, flat = scored.agg(loss(chance), loss(F.lit(plain))).first()
    assert modelled < 0.97 * flat
    middle = scored.approxQuantile("surrender_probability", [0.7], 0.001)[0]
    for part in (chance <= middle, chance > middle):
        expected, seen, n = scored.where(part).agg(F.avg(chance), F.avg(F.col("surrendered").cast("int")), F.count("*")).first()
        assert abs(expected - seen) < 4 * (seen * (1 - seen) / n) ** 0.5 + 0.005
    rows.unpersist()


def _offers(spark, accepted_by_fee, premium=100_000, cost="0.0050"):
    """Made-up offers: for each fee, how many of 100 were accepted."""
    rows = [("GMWB", "f" if k % 7 == 0 else "F", 52, Decimal(premium), Decimal(fee), Decimal(cost), k < accepted)
            for fee, accepted in accepted_by_fee.items() for k in range(100)]
    rows.append(("GMWB", "F", 52, Decimal(premium), Decimal("0.0080"), Decimal(cost), None))
    return spark.createDataFrame(rows, "rider_type string, gender string, age int, initial_value decimal(15,2), "
                                       "rider_fee decimal(5,4), guarantee_cost decimal(5,4), accepted boolean")


def test_best_fee_of_known_offers(spark):
    offers = _offers(spark, {"0.0060": 90, "0.0080": 60, "0.0100": 50, "0.0120": 10})
    (row,) = pricing.best_fees(pricing.acceptance_curves(offers)).collect()
    assert (row["age_band"], row["offers"], row["best_fee"], row["accepted_share"]) == (50, 400, Decimal("0.0100"), 0.5)
    assert row["expected_profit"] == pytest.approx(0.5 * 100_000 * 0.005)
    assert row["tested_profit"] == pytest.approx((90 + 180 + 250 + 70) / 4)


def test_shares_that_rise_with_the_fee_are_pooled(spark):
    offers = _offers(spark, {"0.0060": 80, "0.0080": 40, "0.0100": 60, "0.0120": 10})
    curve = pricing.acceptance_curves(offers).orderBy("rider_fee").collect()
    assert [row["accepted_share"] for row in curve] == [0.8, 0.5, 0.5, 0.1]


def test_chosen_fees_earn_more_on_offers_that_were_held_out(spark, sf01):
    offers = read_table(spark, sf01, "rider_offers").where("accepted is not null")
    held_out = F.pmod(F.xxhash64("offer_id"), F.lit(2)) == 0
    best = pricing.best_fees(pricing.acceptance_curves(offers.where(~held_out)))
    profit = F.col("initial_value") * (F.col("rider_fee") - F.col("guarantee_cost")) * F.col("accepted").cast("int")
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    rest = offers.where(held_out).withColumns({"profit": profit, "age_band": band, "gender": F.upper("gender")})
    chosen = rest.join(best.select(*pricing.PROFILE, F.col("best_fee").alias("rider_fee")), [*pricing.PROFILE, "rider_fee"])
    assert chosen.agg(F.avg("profit")).first()[0] > rest.agg(F.avg("profit")).first()[0]


def test_empty_tables(spark, sf01):
    assert pricing.best_fees(pricing.acceptance_curves(read_table(spark, sf01, "rider_offers").limit(0))).collect() == []
