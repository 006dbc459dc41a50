"""Actuarial projections of the book: account values, survival, guaranteed benefits, reserves, profit.

Design: the assumption tables (one return per year, one mortality rate per age and gender) are tiny
and bounded by the calendar and the age range, not by the book; their size is checked before use.
Survival depends only on issue age and gender, and market growth only on the issue year, so those
curves are computed once per cell (at most a few thousand numbers) and broadcast-joined to the
contracts. Each contract then carries its projection as arrays built with O(years) arithmetic.
Per-contract results need no shuffle; portfolio figures explode the arrays and aggregate with
map-side partial sums.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annuitas.functions.text import iso_date
from annuitas.rules import CANONICAL_DEFERRALS, CANONICAL_GENDERS, CANONICAL_RIDERS, DAYS_PER_DEFERRAL_YEAR
from annuitas.schema import POLICY_COLUMNS

HORIZON_END = 2050          # last projected calendar year
VALUATION_YEAR = 2024       # values as of 2025-01-01; each payment at the end of its year
FIRST_FORECAST_YEAR = VALUATION_YEAR + 1
MAX_AGE = 100               # mortality is certain above this age
GMWB_RATE = 0.05            # guaranteed withdrawal: 5% of the premium a year
GMIB_ROLLUP = 1.06          # income benefit base: premium rolled up at 6% a year
DEFAULT_DISCOUNT = 0.04
MAX_ASSUMPTION_ROWS = 100_000
CLEAN_AGES = (45, 80)       # issue ages of contracts fit for projection


def clean_contracts(policies: DataFrame) -> DataFrame:
    """Contracts fit for projection, with their issue date, issue year and deferral end.

    A contract is kept when exact repeats aside it has one distinct row, and that row has gender M or
    F, age 45-80, a 0/5/10/15/20-year deferral, rider None, GMWB or GMIB and a valid yyyy-MM-dd start
    date. The single-row test is min(row) = max(row) per id, which aggregates map-side.
    """
    values = F.struct(*[F.col(c) for c in POLICY_COLUMNS[1:]])
    per_id = policies.groupBy("policy_id").agg(F.min(values).alias("lo"), F.max(values).alias("hi"))
    single = per_id.where(F.col("lo").eqNullSafe(F.col("hi"))).select("policy_id", "lo.*")
    start = iso_date("start_date")
    ok = (F.col("gender").isin(CANONICAL_GENDERS) & F.col("age").between(*CLEAN_AGES)
          & F.col("deferral_years").isin(CANONICAL_DEFERRALS) & F.col("rider_type").isin(CANONICAL_RIDERS)
          & start.isNotNull())
    return (single.where(ok)
            .withColumn("issue_date", start)
            .withColumn("issue_year", F.year(start))
            .withColumn("deferral_end", F.date_add(start, F.col("deferral_years") * DAYS_PER_DEFERRAL_YEAR))
            .withColumn("fee", F.col("total_fees").cast("double"))
            .withColumn("premium", F.col("initial_value").cast("double")))


def _checked_rows(table: DataFrame, what: str) -> list:
    rows = table.limit(MAX_ASSUMPTION_ROWS + 1).collect()
    if len(rows) > MAX_ASSUMPTION_ROWS:
        raise ValueError(f"{what} has more than {MAX_ASSUMPTION_ROWS} rows; it is not an assumption table")
    return rows


def map_literal(mapping: dict) -> Column:
    """A literal map column from a small Python dict (keys sorted, values as doubles)."""
    if not mapping:
        return F.create_map().cast("map<int,double>")
    parts = []
    for k, v in sorted(mapping.items()):
        parts += [F.lit(k), F.lit(v).cast("double")]
    return F.create_map(*parts)


def return_table(market_returns: DataFrame) -> dict[int, float | None]:
    """The annual returns (percent) by year, from a table checked to be small."""
    out: dict[int, float | None] = {}
    for r in _checked_rows(market_returns.select("year", "return_pct"), "market_returns"):
        if r["year"] is not None:
            out.setdefault(int(r["year"]), r["return_pct"])
    return out


def mortality_table(mortality_rates: DataFrame) -> dict[tuple[int, str], float | None]:
    """Annual death probability by (age, gender), from a table checked to be small."""
    out: dict[tuple[int, str], float | None] = {}
    for r in _checked_rows(mortality_rates.select("age", "gender", "mortality_rate"), "mortality_rates"):
        if r["age"] is not None and r["gender"] is not None:
            out.setdefault((int(r["age"]), r["gender"]), r["mortality_rate"])
    return out


def growth_curves(spark: SparkSession, returns: dict[int, float | None], scenario: str = "base") -> DataFrame:
    """Per issue year, the market growth factor from the issue year to each later year up to 2050.

    growth[0] = 1 and growth[k] = growth[k-1] x (1 + return(issue + k) / 100), null once a return is
    missing. One row per issue year from 1900 (or earlier returns) to 2050: about 150 rows.
    """
    first = min([y for y in returns if y <= HORIZON_END], default=HORIZON_END) - 1
    rows = []
    for issue in range(min(first, 1900), HORIZON_END + 1):
        curve, g = [1.0], 1.0
        for y in range(issue + 1, HORIZON_END + 1):
            r = returns.get(y)
            g = None if g is None or r is None else g * (1.0 + r / 100.0)
            curve.append(g)
        rows.append((scenario, issue, curve))
    return spark.createDataFrame(rows, "scenario string, issue_year int, growth array<double>")


def survival_curves(spark: SparkSession, mortality: dict[tuple[int, str], float | None]) -> DataFrame:
    """Per (issue age, gender), survival for policy years 0, 1, ... up to and including the first zero.

    S(0) = 1; S(k) = S(k-1) x (1 - q(age + k - 1, gender)), with q = 1 above age 100. At most
    2 x 36 curves of at most 58 values.
    """
    rows = []
    for gender in ("M", "F"):
        for age in range(CLEAN_AGES[0], CLEAN_AGES[1] + 1):
            curve, s = [1.0], 1.0
            for k in range(1, MAX_AGE + 2 - age + 1):
                attained = age + k - 1
                q = 1.0 if attained > MAX_AGE else mortality.get((attained, gender))
                s = None if s is None or q is None else s * (1.0 - q)
                curve.append(s)
                if s == 0.0:
                    break
            rows.append((age, gender, curve))
    return spark.createDataFrame(rows, "age int, gender string, surv array<double>")


def account_values() -> Column:
    """Account value for each calendar year from issue year to 2050 (index 0 = issue year).

    AV(issue) = premium; AV(y) = AV(y-1) x (1 + return(y) / 100) x (1 - total fee), evaluated as
    premium x growth x (1 - fee)^k. A missing return makes the value null from that year on.
    """
    ks = F.when(F.col("issue_year") <= HORIZON_END, F.sequence(F.lit(0), F.lit(HORIZON_END) - F.col("issue_year")))
    return F.transform(ks, lambda k: F.when(k == 0, F.col("premium")).otherwise(
        F.col("premium") * F.element_at(F.col("growth"), k + 1) * F.pow(F.lit(1.0) - F.col("fee"), k)))


def survival_at(curve: Column, calendar_year: Column) -> Column:
    """Survival in a calendar year, 0 once the curve has ended."""
    k = calendar_year - F.col("issue_year")
    return F.when(k < F.size(curve), F.element_at(curve, (k + 1).cast("int"))).otherwise(F.lit(0.0))


def value_at(values: Column, calendar_year: Column) -> Column:
    """Projected account value in a calendar year (null outside the projection)."""
    k = calendar_year - F.col("issue_year")
    return F.when((k >= 0) & (k < F.size(values)), F.element_at(values, (k + 1).cast("int")))


def with_projection(contracts: DataFrame, returns: dict[int, float | None],
                    mortality: dict[tuple[int, str], float | None]) -> DataFrame:
    """Attach the account-value path, the survival curve and the GMWB schedule bounds.

    Both curve tables are bounded by the assumption tables, so they are broadcast.
    """
    spark = contracts.sparkSession
    growth = growth_curves(spark, returns).drop("scenario")
    curves = survival_curves(spark, mortality)
    return (contracts
            .join(F.broadcast(growth), "issue_year", "left")
            .join(F.broadcast(curves), ["age", "gender"], "left")
            .withColumn("av", account_values())
            .withColumn("pay_from", F.year("deferral_end"))
            .withColumn("pay_to", F.least(F.lit(HORIZON_END), F.col("issue_year") + MAX_AGE - F.col("age")))
            .withColumn("withdrawal", F.lit(GMWB_RATE) * F.col("premium")))


def _years(lo: Column, hi: Column) -> Column:
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def account_value_projection(projected: DataFrame) -> DataFrame:
    """One row per contract and calendar year from issue to 2050 with the projected account value."""
    return (projected.select("policy_id", "issue_year", F.posexplode("av").alias("k", "account_value"))
            .select("policy_id", (F.col("issue_year") + F.col("k")).cast("int").alias("calendar_year"),
                    "account_value"))


def survival_curve(projected: DataFrame) -> DataFrame:
    """One row per contract and policy year with the probability that the holder is alive."""
    return (projected.select("policy_id", "issue_year", "age", F.posexplode("surv").alias("k", "survival_prob"))
            .select("policy_id", F.col("k").cast("int").alias("policy_year"),
                    (F.col("issue_year") + F.col("k")).cast("int").alias("calendar_year"),
                    (F.col("age") + F.col("k")).cast("int").alias("attained_age"), "survival_prob"))


def gmib_benefit_base(contracts: DataFrame) -> DataFrame:
    """Income benefit base of each GMIB contract: premium x 1.06 ^ deferral years, at deferral end."""
    gmib = contracts.where(F.col("rider_type") == "GMIB")
    return gmib.select("policy_id", F.col("deferral_end").alias("annuitization_date"),
                       (F.col("premium") * F.pow(F.lit(GMIB_ROLLUP), F.col("deferral_years"))).alias("benefit_base"))


def gmwb_withdrawal_schedule(projected: DataFrame) -> DataFrame:
    """Guaranteed 5% withdrawals of each GMWB contract from deferral end while the holder is at most 100."""
    gmwb = projected.where(F.col("rider_type") == "GMWB")
    rows = gmwb.select("policy_id", "age", "issue_year", "withdrawal",
                       F.explode(_years(F.col("pay_from"), F.col("pay_to"))).alias("calendar_year"))
    return rows.select("policy_id", F.col("calendar_year").cast("int"),
                       (F.col("age") + F.col("calendar_year") - F.col("issue_year")).cast("int").alias("attained_age"),
                       "withdrawal")


def expected_gmwb_cashflows(projected: DataFrame, spark: SparkSession) -> DataFrame:
    """Survival-weighted guaranteed GMWB withdrawals per calendar year 2025-2050."""
    gmwb = projected.where(F.col("rider_type") == "GMWB")
    years = _years(F.greatest(F.col("pay_from"), F.lit(FIRST_FORECAST_YEAR)), F.col("pay_to"))
    flows = gmwb.select("withdrawal", "surv", "issue_year", F.explode(years).alias("calendar_year"))
    per_year = (flows.groupBy("calendar_year")
                .agg(F.count(F.lit(1)).alias("paying_contracts"),
                     F.sum(F.col("withdrawal") * survival_at(F.col("surv"), F.col("calendar_year")))
                     .alias("expected_payout")))
    calendar = spark.range(FIRST_FORECAST_YEAR, HORIZON_END + 1).select(F.col("id").cast("int").alias("calendar_year"))
    return (calendar.join(F.broadcast(per_year), "calendar_year", "left")
            .select("calendar_year", F.coalesce("paying_contracts", F.lit(0)).cast("long").alias("paying_contracts"),
                    F.coalesce("expected_payout", F.lit(0.0)).alias("expected_payout")))


def age_band(age: Column) -> Column:
    """Five-year band of issue age starting at 45: '45-49', '50-54', ..."""
    lo = F.floor((age - 45) / 5) * 5 + 45
    return F.concat(lo.cast("int").cast("string"), F.lit("-"), (lo + 4).cast("int").cast("string"))


def _expected_withdrawals(first_year: Column, discount: float | None) -> Column:
    years = _years(first_year, F.col("pay_to"))

    def step(acc: Column, y: Column) -> Column:
        flow = F.col("withdrawal") * survival_at(F.col("surv"), y)
        if discount is not None:
            flow = flow / F.pow(F.lit(1.0 + discount), y - VALUATION_YEAR)
        return acc + flow
    return F.when(F.col("rider_type") == "GMWB", F.aggregate(years, F.lit(0.0), step)).otherwise(F.lit(0.0))


def longevity_exposure_by_cohort(projected: DataFrame) -> DataFrame:
    """Premium, life expectancy and survival-weighted guaranteed withdrawals per age band, gender, rider."""
    life = F.aggregate(F.slice(F.col("surv"), 2, F.greatest(F.size("surv") - 1, F.lit(0))), F.lit(0.0),
                       lambda acc, s: acc + s)
    per = projected.select(age_band(F.col("age")).alias("age_band"), "gender", "rider_type", "initial_value",
                           life.alias("life"), _expected_withdrawals(F.col("pay_from"), None).alias("ew"))
    return (per.groupBy("age_band", "gender", "rider_type")
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.sum("initial_value").cast("decimal(25,2)").alias("total_initial_value"),
                 (F.sum("life") / F.count(F.lit(1))).alias("avg_life_expectancy"),
                 F.sum("ew").alias("expected_withdrawals")))


STRESS_SCENARIOS = ("base", "crash", "low_returns")


def stressed_returns(returns: dict[int, float | None]) -> dict[str, dict[int, float | None]]:
    """Base returns; a crash taking 30 points off 2025; 2 points off every year 2025-2050."""
    crash = dict(returns)
    if crash.get(FIRST_FORECAST_YEAR) is not None:
        crash[FIRST_FORECAST_YEAR] = crash[FIRST_FORECAST_YEAR] - 30.0
    low = {y: (r - 2.0 if r is not None and FIRST_FORECAST_YEAR <= y <= HORIZON_END else r)
           for y, r in returns.items()}
    return {"base": returns, "crash": crash, "low_returns": low}


def market_stress_test(contracts: DataFrame, returns: dict[int, float | None]) -> DataFrame:
    """Total projected account value of the book per scenario and year 2025-2050."""
    spark = contracts.sparkSession
    growth = None
    for name, r in stressed_returns(returns).items():
        g = growth_curves(spark, r, name)
        growth = g if growth is None else growth.unionByName(g)
    per_scenario = (contracts.select("issue_year", "premium", "fee",
                                     F.explode(F.array(*[F.lit(n) for n in STRESS_SCENARIOS])).alias("scenario"))
                    .join(F.broadcast(growth), ["scenario", "issue_year"], "left")
                    .withColumn("av", account_values()))
    years = _years(F.greatest(F.col("issue_year"), F.lit(FIRST_FORECAST_YEAR)), F.lit(HORIZON_END))
    rows = per_scenario.select("scenario", "issue_year", "av", F.explode(years).alias("calendar_year"))
    return (rows.groupBy("scenario", "calendar_year")
            .agg(F.sum(value_at(F.col("av"), F.col("calendar_year"))).alias("total_account_value"))
            .select("scenario", F.col("calendar_year").cast("int"), "total_account_value"))


def rate_sensitivity(cashflows: DataFrame, rates: Sequence[float] = (0.03, 0.04, 0.05)) -> DataFrame:
    """Present value of the expected GMWB payouts at each discount rate, from the 26 yearly flows."""
    pv = [F.sum(F.col("expected_payout") / F.pow(F.lit(1.0 + r), F.col("calendar_year") - VALUATION_YEAR))
          .alias(f"pv{i}") for i, r in enumerate(rates)]
    wide = cashflows.agg(*pv)
    pairs = F.array(*[F.struct(F.lit(float(r)).alias("discount_rate"),
                               F.coalesce(F.col(f"pv{i}"), F.lit(0.0)).alias("present_value"))
                      for i, r in enumerate(rates)])
    return wide.select(F.explode(pairs).alias("p")).select("p.*")


def gmwb_reserve_by_policy(projected: DataFrame, rate: float = DEFAULT_DISCOUNT) -> DataFrame:
    """Present value at 2025-01-01 of each GMWB contract's survival-weighted withdrawals from 2025 on."""
    gmwb = projected.where(F.col("rider_type") == "GMWB")
    first = F.greatest(F.col("pay_from"), F.lit(FIRST_FORECAST_YEAR))
    return gmwb.select("policy_id", _expected_withdrawals(first, rate).alias("reserve"))


def high_exposure_policies(projected: DataFrame, k: int = 100) -> DataFrame:
    """The k contracts whose guaranteed benefit most exceeds their account value at the end of 2024."""
    riders = projected.where(F.col("rider_type").isin("GMWB", "GMIB") & (F.col("issue_year") <= VALUATION_YEAR))
    rolled = F.col("premium") * F.pow(F.lit(GMIB_ROLLUP),
                                      F.least(F.col("deferral_years"), F.lit(VALUATION_YEAR) - F.col("issue_year")))
    scored = riders.select(
        "policy_id", "rider_type",
        F.when(F.col("rider_type") == "GMWB", F.col("premium")).otherwise(rolled).alias("benefit_base"),
        value_at(F.col("av"), F.lit(VALUATION_YEAR)).alias("account_value_2024"))
    scored = scored.withColumn("exposure", F.col("benefit_base") - F.col("account_value_2024"))
    order = [F.desc_nulls_last("exposure"), F.asc("policy_id")]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "policy_id",
                      "rider_type", "benefit_base", "account_value_2024", "exposure")


def gmwb_account_rollforward(contracts: DataFrame, returns: dict[int, float | None]) -> DataFrame:
    """Roll each GMWB account forward with withdrawals, returns and fees until 2050."""
    gmwb = contracts.where(F.col("rider_type") == "GMWB")
    rmap = map_literal(returns)
    later = _years(F.col("issue_year") + 1, F.lit(HORIZON_END))
    start = F.struct(F.col("premium").alias("av"), F.lit(None).cast("int").alias("depleted"),
                     F.lit(0.0).alias("withdrawn"))

    def step(acc: Column, y: Column) -> Column:
        w = F.when(y >= F.year("deferral_end"), F.lit(GMWB_RATE) * F.col("premium")).otherwise(F.lit(0.0))
        grown = (acc["av"] - w) * (F.lit(1.0) + F.try_element_at(rmap, y) / F.lit(100.0)) * (F.lit(1.0) - F.col("fee"))
        av = F.when(grown.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(0.0), grown))
        depleted = F.coalesce(acc["depleted"], F.when(av == 0.0, y))
        return F.struct(av.alias("av"), depleted.alias("depleted"), (acc["withdrawn"] + w).alias("withdrawn"))
    rolled = F.aggregate(later, start, step)
    return (gmwb.where(F.col("issue_year") <= HORIZON_END)
            .select("policy_id", rolled.alias("r"))
            .select("policy_id", F.col("r.depleted").alias("depletion_year"),
                    F.col("r.av").alias("account_value_2050"), F.col("r.withdrawn").alias("total_withdrawn")))


def fee_income_cube(contracts: DataFrame) -> DataFrame:
    """Fee income and premium for every grouping of (age band, gender, rider type), totals included."""
    banded = contracts.withColumn("age_band", age_band(F.col("age")))
    return (banded.cube("age_band", "gender", "rider_type")
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.sum("initial_value").cast("decimal(25,2)").alias("total_initial_value"),
                 F.sum(F.col("initial_value") * F.col("total_fees")).cast("decimal(30,6)").alias("annual_fee_income"),
                 (F.sum(F.col("total_fees")).cast("double") / F.count(F.lit(1))).alias("avg_total_fees")))


def _profit_columns(rate: float) -> list[Column]:
    """pv_fees, guarantee_cost and expected_profit of a projected contract."""
    years = _years(F.greatest(F.col("issue_year") + 1, F.lit(FIRST_FORECAST_YEAR)), F.lit(HORIZON_END))

    def step(acc: Column, y: Column) -> Column:
        income = value_at(F.col("av"), y - 1) * F.col("fee") * survival_at(F.col("surv"), y)
        return acc + F.coalesce(income, F.lit(0.0)) / F.pow(F.lit(1.0 + rate), y - VALUATION_YEAR)
    pv_fees = F.aggregate(years, F.lit(0.0), step)
    cost = _expected_withdrawals(F.greatest(F.col("pay_from"), F.lit(FIRST_FORECAST_YEAR)), rate)
    return [pv_fees.alias("pv_fees"), cost.alias("guarantee_cost"), (pv_fees - cost).alias("expected_profit")]


def policy_profitability(projected: DataFrame, rate: float = DEFAULT_DISCOUNT) -> DataFrame:
    """Present value of survival-weighted fee income less the GMWB reserve, per contract."""
    return projected.select("policy_id", *_profit_columns(rate))


def cohort_profitability(projected: DataFrame, rate: float = DEFAULT_DISCOUNT) -> DataFrame:
    """Expected profit summed over every grouping of (age band, gender, rider type)."""
    scored = projected.select(age_band(F.col("age")).alias("age_band"), "gender", "rider_type",
                              *_profit_columns(rate))
    return (scored.cube("age_band", "gender", "rider_type")
            .agg(F.count(F.lit(1)).alias("contracts"), F.sum("pv_fees").alias("total_pv_fees"),
                 F.sum("guarantee_cost").alias("total_guarantee_cost"),
                 F.sum("expected_profit").alias("total_expected_profit"),
                 F.count_if(F.col("expected_profit") < 0).cast("long").alias("loss_contracts")))


def upcoming_payout_starts(contracts: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Contracts whose deferral ends within [from_date, to_date]."""
    due = contracts.where(F.col("deferral_end").between(F.lit(from_date), F.lit(to_date)))
    return due.select("policy_id", "deferral_end", "rider_type", "initial_value",
                      F.when(F.col("rider_type") == "GMWB", F.lit(GMWB_RATE) * F.col("premium"))
                      .alias("annual_withdrawal"))
