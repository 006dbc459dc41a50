import subprocess
import sys

import pytest

from annuitas.jobs import available_jobs, job_parameters


def test_every_plan_job_is_listed():
    jobs = available_jobs()
    for name in ("portfolio_kpis", "merge_policy_feed", "account_value_projection", "stream_policy_feed_upsert",
                 "generate_policies", "load_rejects"):
        assert name in jobs


def test_run_writes_the_result(sf001, tmp_path):
    out = tmp_path / "kpis"
    done = subprocess.run([sys.executable, "-m", "annuitas", "run", "portfolio_kpis", "--tables", sf001,
                           "--output", str(out), "--master", "local[2]", "--conf", "spark.ui.enabled=false"],
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(p.suffix == ".parquet" for p in out.iterdir())


def test_parameters_are_typed_like_their_defaults():
    details = available_jobs()["policy_details"]
    assert job_parameters(details, {"statuses": "deferred,payout", "age_lo": "60"}) == {
        "statuses": ["deferred", "payout"], "age_lo": 60}
    assert job_parameters(details, {"riders": ""}) == {"riders": []}
    with pytest.raises(ValueError, match="no parameter"):
        job_parameters(details, {"gender": "F"})


def test_a_job_follows_its_parameters(spark, sf001):
    jobs = available_jobs()
    given = {"statuses": ["payout"], "riders": ["None"], "age_lo": 50, "age_hi": 70}
    rows = jobs["policy_details"](spark, sf001, **given).collect()
    assert rows and all(r.status == "payout" and r.rider_type == "None" and 50 <= r.age <= 70 for r in rows)
    assert jobs["filtered_count"](spark, sf001, **given).first().matched_count == len(rows)
    assert [r.position for r in jobs["head_sample"](spark, sf001, size=3).collect()] == [1, 2, 3]
