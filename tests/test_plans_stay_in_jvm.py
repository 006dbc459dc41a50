"""The lazily planned jobs run entirely in Spark's JVM operators: no Python UDF in any plan."""

import pytest

from annuitas.jobs import available_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
LAZY_MODULES = ("annuitas.plans.dashboard", "annuitas.plans.quality", "annuitas.plans.actuarial",
                "annuitas.plans.monitoring", "annuitas.plans.generation")
LAZY_FEED_JOBS = ("feed_latest_versions", "feed_file_redeliveries", "feed_late_files", "feed_daily_summary",
                  "status_transitions", "book_feed_reconciliation", "new_business_by_month", "feed_field_profile")
JOBS = {name: fn for name, fn in available_jobs().items()
        if fn.__module__ in LAZY_MODULES and name not in ("filtered_policy_export", "harmonize_legacy_policies")
        or name in LAZY_FEED_JOBS}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plan(spark, sf001, name):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name
