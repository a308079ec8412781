"""Calibrated scores and the regular reading grid: hand cases and direct versions of the same results."""

import datetime as dt

import numpy as np

from tremorwatch.operators import calibration, readings
from tremorwatch.plans import jobs

STORED = "run_id long, probability double, label int"


def _direct_fit(points):
    """Isotonic fit by its min-max formula: the largest over starts of the smallest mean over ends."""
    values = sorted({p for p, _ in points})
    n, positives = ([0, *np.cumsum([sum(w(y) for p, y in points if p == v) for v in values])] for w in (lambda y: 1, lambda y: y))
    mean = lambda a, b: (positives[b] - positives[a]) / (n[b] - n[a])
    return values, [max(min(mean(a, b) for b in range(at + 1, len(values) + 1)) for a in range(at + 1)) for at in range(len(values))]


def test_calibration_hand_case(spark):
    stored = spark.createDataFrame([(1, 0.1, 0), (1, 0.2, 1), (1, 0.3, 0), (1, 0.4, 1), (1, float("nan"), 1), (1, None, 1)], STORED)
    live = spark.createDataFrame([(1, p) for p in (0.0, 0.1, 0.25, 0.35, 0.4, 0.9)] + [(2, 0.5)], "run_id long, probability double")
    got = calibration.calibrate(live, calibration.fit_calibration(stored, ["run_id"]), ["run_id"]).collect()
    assert {(r.run_id, r.probability): r.calibrated for r in got} == {(1, 0.0): 0.0, (1, 0.1): 0.0, (1, 0.25): 0.5, (1, 0.35): 0.5, (1, 0.4): 1.0, (1, 0.9): 1.0, (2, 0.5): None}


def test_calibration_equals_min_max_formula(spark):
    rng = np.random.default_rng(3)
    points = {run: [(round(float(p), digits), int(rng.random() < p)) for p in rng.random(150) * width] for run, digits, width in ((1, 2, 1), (2, 9, 1), (3, 9, 1e-4))}
    stored = spark.createDataFrame([(run, *p) for run, rows in points.items() for p in rows], STORED).repartition(7)
    fit = calibration.fit_calibration(stored, ["run_id"])
    asked = stored.select("run_id", "probability")
    got = calibration.calibrate(asked, fit, ["run_id"]).collect()
    assert len(got) == 450
    for run, rows in points.items():
        want = dict(zip(*_direct_fit(rows)))
        own = [r for r in got if r.run_id == run]
        assert all(abs(r.calibrated - want[r.probability]) < 1e-12 for r in own)
        assert abs(sum(r.calibrated for r in own) - sum(y for _, y in rows)) < 1e-9


def test_live_scores_are_calibrated_once_per_day(spark, odd):
    rows = jobs.calibrated_live_scores(spark, odd).collect()
    assert rows and len({(r.run_id, r.site_id, r.sample_date) for r in rows}) == len(rows)
    for run in {r.run_id for r in rows}:
        own = sorted((r.probability, r.calibrated) for r in rows if r.run_id == run and r.calibrated is not None)
        assert all(0 <= a[1] <= b[1] <= 1 for a, b in zip(own, own[1:]))


def test_regular_readings_hand_case(spark):
    at = lambda minute, second=0: dt.datetime(2020, 2, 29, 23, minute, second)
    rows = [(1, 7, at(44, 59), 2.0, None), (2, 7, at(41), 4.0, None), (3, 7, at(55), None, 8.0), (4, 7, at(55), None, 5.0), (5, 7, dt.datetime(2020, 3, 1, 0, 0), 6.0, None), (6, 8, at(1), None, None)]
    made = spark.createDataFrame(rows, "seq long, site_id long, recorded_at timestamp_ntz, inj_flow double, cum_volume double")
    made = made.selectExpr("*", *[f"cast(null as double) {c}" for c in readings.MEASUREMENTS if c not in made.columns])
    got = sorted((r.site_id, r.slot_start, r.n_readings, r.inj_flow, r.cum_volume, r.prod_whp) for r in readings.regular_readings(made).collect())
    assert got == [(7, at(40), 2, 3.0, 5.0, None), (7, at(45), 0, 3.0, 5.0, None), (7, at(50), 0, 3.0, 5.0, None), (7, at(55), 2, 3.0, 5.0, None),
                   (7, dt.datetime(2020, 3, 1), 1, 6.0, 5.0, None), (8, at(0), 1, None, None, None)]
