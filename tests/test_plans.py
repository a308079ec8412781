"""Plan shape of the heavy jobs: no cartesian or nested-loop joins and no Python UDFs."""

import pytest

from tremorwatch.plans import jobs

HEAVY = [
    "fill_gaps", "exclude_shutdowns", "order_readings", "reading_changes", "rolling_reading_stats",
    "reading_features", "site_day_labels", "label_readings", "pre_event_readings", "pre_event_profile",
    "check_rules", "rule_backtest", "telemetry_gaps", "event_clusters", "score_percentile", "precursor_contrast",
]
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEAVY)
def test_plan_shape(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for op in BANNED:
        assert op not in plan, op
