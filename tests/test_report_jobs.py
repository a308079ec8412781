"""Report jobs against DuckDB statements of the same results."""

import pytest

from tremorwatch.operators import reports
from tremorwatch.plans import jobs, jobs_sql
from tests.compare import assert_same_rows, duck

CASES = [
    ("monthly_activity", ["site_id", "month"]),
    ("monthly_fluid_balance", ["site_id", "month"]),
    ("low_flow_months", ["site_id", "month"]),
    ("inactive_months", ["site_id", "month"]),
    ("inactive_span", ["site_id"]),
    ("shutdown_report", ["site_id"]),
    ("yearly_event_counts", ["year"]),
    ("exclusion_audit", ["source"]),
    ("dataset_profile", ["site_id"]),
    ("reading_quality_report", ["site_id"]),
    ("telemetry_gaps", ["site_id", "gap_start"]),
    ("idle_spells", ["site_id", "start_date"]),
    ("metric_series", ["seq", "metric"]),
    ("site_event_rates", ["site_id"]),
    ("event_clusters", ["event_id"]),
    ("precursor_contrast", ["site_id"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, keys):
    base = request.getfixturevalue(folder)
    sql = getattr(jobs_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, base), duck(base), sql, keys)


def test_fluid_balance_hand_case(spark):
    import datetime as dt

    # Usual step 100 s; the 1,000 s step is an outage for flows but not for the counter, which is reset once.
    rows = [(i, 1, dt.datetime(2020, 1, 31, 23, 50) + dt.timedelta(seconds=s), 10.0, v, i + 1) for i, (s, v) in enumerate([(0, 5.0), (100, 8.0), (200, 2.0), (1200, 3.0)])]
    filled = spark.createDataFrame(rows, "seq long, site_id long, recorded_at timestamp_ntz, inj_flow double, cum_volume double, row_index long").selectExpr("*", "inj_flow / 2 prod_flow")
    january, february = sorted(tuple(r) for r in reports.monthly_fluid_balance(reports.volume_steps(filled)).collect())
    assert january == (1, dt.date(2020, 1, 1), 2.0, 1.0, 1.0, 5.0, 1)
    assert february == (1, dt.date(2020, 2, 1), 0.0, 0.0, 1.0, 1.0, 0)
