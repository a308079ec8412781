"""Reading-series and daily jobs against direct DuckDB statements of the same results."""

import pytest

from tremorwatch.operators import series
from tremorwatch.plans import jobs, jobs_sql
from tests.compare import assert_same_rows, duck

CASES = [
    ("ingest_telemetry", ["seq"]),
    ("fill_gaps", ["seq"]),
    ("exclude_shutdowns", ["seq"]),
    ("order_readings", ["seq"]),
    ("regular_readings", ["site_id", "slot_start"]),
    ("reading_metrics", ["seq"]),
    ("reading_changes", ["seq"]),
    ("counter_rates", ["seq"]),
    ("rolling_reading_stats", ["seq"]),
    ("daily_rollup", ["site_id", "date"]),
    ("rolling_daily_stats", ["site_id", "date"]),
    ("daily_changes", ["site_id", "date"]),
    ("site_day_labels", ["site_id", "date"]),
    ("label_days", ["site_id", "date"]),
    ("significant_events", ["event_id"]),
    ("ingest_seismic_catalogue", ["event_id"]),
    ("label_readings", ["seq"]),
    ("pre_event_readings", ["event_id", "seq"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, keys):
    base = request.getfixturevalue(folder)
    sql = getattr(jobs_sql, name.upper() + "_SQL")
    n = assert_same_rows(getattr(jobs, name)(spark, base), duck(base), sql, keys)
    assert n > 0


def test_filling_gaps_moves_readings_once(spark):
    """The values that a bucket hands on are summed up from rows already brought together for the filling."""
    rows = spark.range(400).selectExpr("id as seq", "id % 3 as site_id", "timestamp_ntz'2021-01-01' + make_dt_interval(0, 0, id) as recorded_at",
                                       "if(id % 5 = 0, id, null) as value", "id % 7 > 0 as kept")
    filled = series.series_pass(rows, ["value"], keep_col="kept")
    got = {r.seq: (r.value, r.row_index) for r in filled.collect()}
    for seq in range(400):
        earlier = range(seq % 3, seq + 1, 3)
        values = [i for i in earlier if i % 5 == 0] or [i for i in range(seq % 3, 400, 3) if i % 5 == 0][:1]
        assert got[seq] == (values[-1], sum(i % 7 > 0 for i in earlier))
    assert "ReusedExchange" in filled._jdf.queryExecution().executedPlan().toString()
