"""Hand cases of limits, warnings, class counts and advice, on rows made up for these tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tremorwatch.config import MEASUREMENTS
from tremorwatch.operators import evaluation, labels, readings
from tremorwatch.plans import jobs, models

NOON = dt.datetime(2021, 3, 5, 12, 0)


def test_markers_count_up_to_the_exact_horizon(spark):
    hours = [0, 48, 49, 200]
    points = spark.createDataFrame([(1, h, NOON + dt.timedelta(hours=h)) for h in hours], "site_id long, h int, t timestamp_ntz")
    judged = spark.createDataFrame([(1, NOON, "RED"), (1, NOON - dt.timedelta(minutes=20), "YELLOW"), (1, NOON, "GREEN")], "site_id long, recorded_at timestamp_ntz, level string")
    warned = labels.first_warnings(judged, points.withColumnsRenamed({"h": "event_id", "t": "occurred_at"}))
    got = {r.event_id: (r.n_readings, r.n_alerts, r.first_alert_at, r.first_red_at) for r in warned.collect()}
    assert got == {0: (3, 2, NOON - dt.timedelta(minutes=20), NOON), 48: (2, 1, NOON, NOON), 49: (0, 0, None, None), 200: (0, 0, None, None)}
    events = spark.createDataFrame([(1, NOON + dt.timedelta(hours=248)), (1, NOON + dt.timedelta(hours=248, minutes=5))], "site_id long, m timestamp_ntz")
    got = {r.h: r.near for r in labels.flag_followed(points, "t", events, "m", "near", 48 * 3600).collect()}
    assert got == {0: False, 48: False, 49: False, 200: True}


def test_class_balance_keeps_sets_without_samples(spark):
    samples = spark.createDataFrame([("window", 1), ("window", 0), ("window", 0)], "sample_set string, has_event int")
    sets = spark.createDataFrame([("window",), ("daily",)], "sample_set string")
    got = {r.sample_set: r for r in evaluation.class_balance(samples, sets).collect()}
    assert (got["window"].total, got["window"].positives, got["window"].neg_per_pos) == (3, 1, 2.0)
    assert (got["daily"].total, got["daily"].pct_positive, got["daily"].neg_per_pos) == (0, None, None)


def test_warnings_need_a_stored_model(spark, odd):
    with pytest.raises(FileNotFoundError):
        models.predict_warnings(spark, odd)


def test_held_reading_table_survives_another_ingestion(spark, sf0001):
    held = jobs.ingest_telemetry(spark, sf0001)
    assert jobs.ingest_telemetry(spark, sf0001).count() == held.count() > 0


def test_drift_of_two_small_samples(spark):
    scores = lambda values: spark.createDataFrame([(1, v) for v in values], "run_id long, probability double")
    groups = spark.createDataFrame([(1,), (2,)], "run_id long")
    got = {r.run_id: r for r in evaluation.score_drift(scores([0.3, 0.4, None]), scores([0.1, 0.2, 0.3, 0.4, float("nan")]), groups).collect()}
    assert (got[1].n_recent, got[1].n_train, round(got[1].ks, 12), got[1].drifted) == (2, 4, 0.5, False)
    assert (got[2].n_recent, got[2].ks, got[2].drifted) == (0, None, None)
    far = evaluation.score_drift(scores([0.9] * 20), scores([0.1] * 20), groups.limit(1)).first()
    assert (far.ks, far.drifted) == (1.0, True)


def test_recent_readings_reach_back_far_enough(spark):
    rows = [(site, n, NOON - dt.timedelta(hours=step * n)) for site, step in ((1, 1), (2, 30)) for n in range(60)]
    made = spark.createDataFrame(rows, "site_id long, seq long, recorded_at timestamp_ntz")
    kept = {(r.site_id, r.seq) for r in readings.recent_readings(made, 10).collect()}
    assert {(s, n) for s in (1, 2) for n in range(10)} <= kept and len(kept) < 60


def test_latest_reading_moves_only_the_last_readings_of_a_busy_site(spark):
    rows = [(1, n, NOON + dt.timedelta(minutes=n // 2), *[float(n * n)] * 4) for n in range(400)]
    made = spark.createDataFrame([*rows, rows[-1]], "site_id long, seq long, recorded_at timestamp_ntz, inj_whp double, inj_flow double, prod_whp double, prod_flow double")
    latest = readings.latest_reading(made)
    assert [(r.seq, r.inj_whp, r.inj_whp_change) for r in latest.collect()] == [(399, 399.0 ** 2, 399.0 ** 2 - 398.0 ** 2)]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "SortMergeJoin" not in plan


def test_empty_slots_are_made_after_the_last_shuffle(spark):
    made = spark.createDataFrame([(1, n, NOON + dt.timedelta(minutes=m), v) for n, m, v in ((1, 0, None), (2, 16, 3.0), (3, 31, None))],
                                 "site_id long, seq long, recorded_at timestamp_ntz, v double")
    regular = readings.regular_readings(made.select("*", *[F.col("v").alias(c) for c in MEASUREMENTS]))
    got = sorted((r.slot_start, r.n_readings, r.inj_whp, r.cum_volume) for r in regular.collect())
    assert got == [(NOON + dt.timedelta(minutes=5 * k), int(k in (0, 3, 6)), 3.0, 3.0) for k in range(7)]
    plan = regular._jdf.queryExecution().executedPlan().toString()
    assert plan.index("explode(sequence(") < plan.index("Exchange")
