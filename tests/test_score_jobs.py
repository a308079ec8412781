"""Jobs over stored model scores against DuckDB statements, plus the hand cases."""

import pytest
from pyspark.sql import functions as F

from tremorwatch.operators import evaluation
from tremorwatch.plans import jobs, jobs_sql
from tests.compare import assert_same_rows, duck

CASES = [
    ("confusion_matrix", ["run_id"]),
    ("classification_metrics", ["run_id"]),
    ("fold_metrics", ["run_id", "fold"]),
    ("fold_metrics_long", ["run_id", "fold", "metric"]),
    ("threshold_sweep", ["run_id", "threshold"]),
    ("best_threshold", ["run_id"]),
    ("positive_score_summary", ["run_id"]),
    ("score_percentile", ["score_id"]),
    ("warning_flag", ["score_id"]),
    ("site_model_drift", ["run_id", "site_id"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, keys):
    base = request.getfixturevalue(folder)
    sql = getattr(jobs_sql, name.upper() + "_SQL")
    assert assert_same_rows(getattr(jobs, name)(spark, base), duck(base), sql, keys) > 0


def test_pooled_metrics_from_fold_counts(spark):
    # Confusion counts of five folds whose pooled metrics are known: 38 / 27 / 14.
    folds = [(1, 8, 8, 3), (2, 6, 6, 5), (3, 6, 7, 4), (4, 8, 3, 2), (5, 10, 3, 0)]
    rows = []
    for fold, tp, fp, fn in folds:
        rows += [(fold, 1, 0.9)] * tp + [(fold, 0, 0.9)] * fp + [(fold, 1, 0.1)] * fn + [(fold, 0, 0.1)] * 20
    df = spark.createDataFrame(rows, "fold int, label int, probability double").withColumn("run_id", F.lit(1))
    pooled = evaluation.classification_metrics(df, ["run_id"]).first()
    assert (round(pooled.precision, 3), round(pooled.recall, 3), round(pooled.f1, 3)) == (0.585, 0.731, 0.65)
    per = {r.fold: r for r in evaluation.fold_metrics(df, ["run_id"]).collect()}
    assert round(per[1].precision, 3) == 0.5 and round(per[1].recall, 3) == 0.727 and round(per[1].f1, 3) == 0.593
    assert round(per[5].f1, 3) == 0.87


def test_percentile_bands(spark):
    stored = [(i, i / 100.0) for i in range(1, 101)]
    df = spark.createDataFrame(stored, "score_id long, probability double").withColumn("run_id", F.lit(1))
    out = {r.probability: r for r in evaluation.score_percentile(df, ["run_id"]).collect()}
    assert [out[p].percentile for p in (0.99, 0.98, 0.90)] == [1.0, 2.0, 10.0]
    assert [out[p].ml_level for p in (0.99, 0.98, 0.90)] == ["RED", "YELLOW", "GREEN"]
    assert out[1.0].percentile == 0.0


def test_approx_percentile_within_one_point(spark, sf001):
    exact = {r.score_id: r.percentile for r in jobs.score_percentile(spark, sf001).collect()}
    approx = jobs.approx_score_percentile(spark, sf001).collect()
    assert len(approx) == len(exact)
    assert max(abs(r.percentile - exact[r.score_id]) for r in approx) <= 1.0
    by_run = {}
    for r in approx:
        by_run.setdefault(r.run_id, []).append((r.probability, r.percentile))
    for pairs in by_run.values():
        pairs.sort()
        assert all(b[1] <= a[1] for a, b in zip(pairs, pairs[1:]))


def test_warning_flag_bands(spark):
    df = spark.createDataFrame([(0.299,), (0.3,), (0.599,), (0.6,)], "p double")
    flags = [r[0] for r in df.select(evaluation.warning_flag(F.col("p"))).collect()]
    assert flags == [0, 1, 1, 2]


def test_best_threshold_ties_and_zero(spark):
    sweep = spark.createDataFrame(
        [(1, 0.1, 0.5), (1, 0.2, 0.5), (1, 0.3, 0.4), (2, 0.05, 0.0), (2, 0.3, 0.0)],
        "run_id int, threshold double, f1 double",
    )
    got = {r.run_id: (r.threshold, r.f1) for r in evaluation.best_threshold(sweep, ["run_id"]).collect()}
    assert got == {1: (0.1, 0.5), 2: (0.1, 0.0)}
