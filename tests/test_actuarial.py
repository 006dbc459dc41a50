import pytest

from annuitas.plans import actuarial as AC
from tests.helpers import assert_same_rows

CASES = [
    (AC.account_value_projection, AC.ACCOUNT_VALUE_PROJECTION_SQL),
    (AC.gmib_benefit_base, AC.GMIB_BENEFIT_BASE_SQL),
    (AC.gmwb_withdrawal_schedule, AC.GMWB_WITHDRAWAL_SCHEDULE_SQL),
    (AC.survival_curve, AC.SURVIVAL_CURVE_SQL),
    (AC.expected_gmwb_cashflows, AC.EXPECTED_GMWB_CASHFLOWS_SQL),
    (AC.longevity_exposure_by_cohort, AC.LONGEVITY_EXPOSURE_BY_COHORT_SQL),
    (AC.market_stress_test, AC.MARKET_STRESS_TEST_SQL),
    (AC.rate_sensitivity, AC.RATE_SENSITIVITY_SQL),
    (AC.gmwb_reserve_by_policy, AC.GMWB_RESERVE_BY_POLICY_SQL),
    (AC.high_exposure_policies, AC.HIGH_EXPOSURE_POLICIES_SQL),
    (AC.gmwb_account_rollforward, AC.GMWB_ACCOUNT_ROLLFORWARD_SQL),
    (AC.fee_income_cube, AC.FEE_INCOME_CUBE_SQL),
    (AC.policy_profitability, AC.POLICY_PROFITABILITY_SQL),
    (AC.cohort_profitability, AC.COHORT_PROFITABILITY_SQL),
    (AC.upcoming_payout_starts, AC.UPCOMING_PAYOUT_STARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_actuarial_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), sql, base, tol=1e-7, check_names=False)
