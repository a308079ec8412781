"""Rule, profile and limit jobs against DuckDB statements, plus hand cases."""

import pytest
from tremorwatch.plans import jobs, jobs_sql
from tests.compare import assert_same_rows, duck

CASES = [
    ("latest_reading", ["site_id"]),
    ("check_rules", ["seq"]),
    ("rule_violations", ["seq"]),
    ("rule_backtest", ["site_id"]),
    ("warning_lead_times", ["event_id"]),
    ("pre_event_profile", ["event_id"]),
    ("event_thresholds", ["site_id", "param"]),
    ("daily_thresholds", ["site_id", "param"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, keys):
    base = request.getfixturevalue(folder)
    sql = getattr(jobs_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, base), duck(base), sql, keys)


def test_approx_thresholds_within_band(spark, sf001):
    exact = {(r.site_id, r.param): r for r in jobs.event_thresholds(spark, sf001).collect()}
    approx = {(r.site_id, r.param): r for r in jobs.approx_event_thresholds(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, r in approx.items():
        assert abs(r.yellow - exact[k].yellow) < 1e-9 and abs(r.red - exact[k].red) < 1e-9
