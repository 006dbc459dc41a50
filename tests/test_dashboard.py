import pytest

from annuitas.plans import dashboard as D
from tests.helpers import assert_same_rows

CASES = [
    (D.portfolio_kpis, D.PORTFOLIO_KPIS_SQL),
    (D.portfolio_summary, D.PORTFOLIO_SUMMARY_SQL),
    (D.category_shares, D.CATEGORY_SHARES_SQL),
    (D.status_counts, D.STATUS_COUNTS_SQL),
    (D.rider_counts, D.RIDER_COUNTS_SQL),
    (D.gender_counts, D.GENDER_COUNTS_SQL),
    (D.age_histogram_by_gender, D.AGE_HISTOGRAM_BY_GENDER_SQL),
    (D.initial_value_histogram, D.INITIAL_VALUE_HISTOGRAM_SQL),
    (D.policies_by_year, D.POLICIES_BY_YEAR_SQL),
    (D.deferral_counts, D.DEFERRAL_COUNTS_SQL),
    (D.policy_details, D.POLICY_DETAILS_SQL),
    (D.filtered_count, D.FILTERED_COUNT_SQL),
    (D.filter_options, D.FILTER_OPTIONS_SQL),
    (D.age_bounds, D.AGE_BOUNDS_SQL),
    (D.head_sample, D.HEAD_SAMPLE_SQL),
    (D.fee_value_points, D.FEE_VALUE_POINTS_SQL),
    (D.extract_policies, D.EXTRACT_POLICIES_SQL),
    (D.filtered_policy_export, D.POLICY_DETAILS_SQL),
    (D.portfolio_kpi_labels, D.PORTFOLIO_KPI_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_dashboard_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), sql, base)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_ordered_sample_of_every_row(spark, request, which):
    from annuitas.operators import portfolio as P
    from annuitas.sources.tables import read_table
    base = request.getfixturevalue(which)
    every = P.head_sample(read_table(spark, base, "policies"), 0)
    assert_same_rows(every, D.HEAD_SAMPLE_SQL.replace("WHERE position <= 1000", ""), base)
