"""Rider fees: what each risk profile accepts at the tested fees, and the fee that earns the most.

A profile is a rider type, a gender and an age band. Fewer people accept a higher fee, but the shares observed don't
always fall from one tested fee to the next. They are pooled until they do: the accepted share at a fee is the lowest, over
all stretches that begin at or before it, of the highest share of those stretches that end at or after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE = ["rider_type", "gender", "age_band"]
AGE_BAND_YEARS = 10


def acceptance_curves(offers: DataFrame) -> DataFrame:
    """Per profile and tested fee: offers, the pooled accepted_share, and the expected yearly profit of an offer.

    Open offers are left out. Genders count without case. The profit is that of all of the profile's people at this
    fee, as fees were drawn at random: accepted_share x premium x (fee - cost of the guarantee), on average.
    """
    closed = offers.where("accepted is not null").select(
        "rider_type", F.upper("gender").alias("gender"),
        (F.floor(F.col("age") / AGE_BAND_YEARS) * AGE_BAND_YEARS).cast("int").alias("age_band"), "rider_fee",
        F.col("accepted").cast("int").alias("accepted"), "initial_value",
        (F.col("initial_value") * F.col("guarantee_cost")).alias("cost"))
    # a row per profile and tested fee; all that follows works on these
    tested = closed.groupBy(*PROFILE, "rider_fee").agg(
        F.count(F.lit(1)).alias("offers"), F.sum("accepted").alias("accepted"),
        F.sum("initial_value").alias("value"), F.sum("cost").alias("cost"))
    profiles = tested.groupBy(*PROFILE).agg(
        (F.sum("value") / F.sum("offers")).cast("double").alias("mean_value"),
        (F.sum("cost") / F.sum("offers")).cast("double").alias("mean_cost"),
        F.sort_array(F.collect_list(F.struct("rider_fee", "offers", "accepted"))).alias("fees"))

    def total(name: str, first: Column, last: Column) -> Column:
        return F.aggregate(F.slice("fees", first, last - first + 1), F.lit(0).cast("long"), lambda n, x: n + x[name])

    def share(first: Column, last: Column) -> Column:
        return total("accepted", first, last) / total("offers", first, last)

    def pooled(at: Column) -> Column:
        ends = F.sequence(at, F.size("fees"))
        return F.array_min(F.transform(F.sequence(F.lit(1), at), lambda first: F.array_max(F.transform(
            ends, lambda last: share(first, last)))))

    curve = F.transform("fees", lambda x, k: F.struct(
        x["rider_fee"].alias("rider_fee"), x["offers"].alias("offers"), pooled(k + 1).alias("accepted_share")))
    profit = F.col("accepted_share") * (F.col("mean_value") * F.col("rider_fee").cast("double") - F.col("mean_cost"))
    return (profiles.select(*PROFILE, "mean_value", "mean_cost", F.inline(curve))
            .select(*PROFILE, "rider_fee", "offers", "accepted_share", profit.alias("profit_per_offer")))


def best_fees(curves: DataFrame) -> DataFrame:
    """The fee of each profile with the highest expected profit, the lower of equal ones, beside that of the tested fees."""
    best = F.max(F.struct("profit_per_offer", (-F.col("rider_fee")).alias("lower"), "accepted_share", "rider_fee"))
    tested = F.sum(F.col("profit_per_offer") * F.col("offers")) / F.sum("offers")
    return (curves.groupBy(*PROFILE).agg(F.sum("offers").alias("offers"), best.alias("best"), tested.alias("tested_profit"))
            .select(*PROFILE, "offers", F.col("best.rider_fee").alias("best_fee"), "best.accepted_share",
                    F.col("best.profit_per_offer").alias("expected_profit"), "tested_profit"))
