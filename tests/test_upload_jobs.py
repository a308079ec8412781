"""Upload parsing and window jobs against DuckDB statements, plus hand cases."""

import datetime as dt

import pytest
from tremorwatch.plans import jobs, jobs_sql
from tests.compare import assert_same_rows, duck

CASES = [
    ("parse_mixed_timestamps", ["upload_id", "line_no"]),
    ("ingest_uploads", ["upload_id", "line_no"]),
    ("upload_quality_report", ["upload_id"]),
    ("predictable_dates", ["upload_id", "date"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, keys):
    base = request.getfixturevalue(folder)
    sql = getattr(jobs_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, base), duck(base), sql, keys)


def test_window_at_dates_errors_and_shape(spark, sf001):
    rows = jobs.window_at_dates(spark, sf001).collect()
    n_requests = spark.read.parquet(f"{sf001}/warning_requests.parquet").count()
    assert len(rows) == n_requests
    allowed = {None, "unparseable date", "fewer than 3 days", "date not found", "too early"}
    for r in rows:
        assert r.error in allowed
        if r.error is None:
            assert r.features is not None and len(r.features) == 84 and r.date is not None
        else:
            assert r.features is None
    assert any(r.error is None for r in rows)
