"""Risk-model jobs: laws of the fold reports, scores and bundles."""

import bisect

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tremorwatch.config import ForestPreset
from tremorwatch.operators import forest, sampling
from tremorwatch.plans import jobs, models


@pytest.fixture(scope="module")
def window_report(spark, sf001):
    return models.train_window_model(spark, sf001).collect()


def test_window_report_laws(window_report, spark, sf001):
    rows = {r.fold: r for r in window_report}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5]
    for r in rows.values():
        assert r.tp + r.fn == r.positives and r.tp + r.fp + r.fn + r.tn == r.n
    for c in ("n", "positives", "tp", "fp", "fn", "tn"):
        assert getattr(rows[0], c) == sum(getattr(rows[f], c) for f in range(1, 6))
    samples = jobs.window_training_set(spark, sf001)
    assert rows[0].n == samples.count()
    assert rows[0].positives == samples.filter("has_event = 1").count()


def test_cross_validated_scores(window_report, spark, sf001):
    cv = models.cross_validate_scores(spark, sf001)
    assert cv.count() == cv.select("site_id", "date").distinct().count()
    assert cv.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    per_fold = {r.fold: r for r in cv.groupBy("fold").agg(F.count_if((F.col("has_event") == 1) & (F.col("probability") >= 0.3)).alias("tp")).collect()}
    report = {r.fold: r for r in window_report}
    assert all(per_fold[f].tp == report[f].tp for f in range(1, 6))


def test_risk_log_and_its_layers(window_report, spark, sf001):
    log = {(r.site_id, r.date): r for r in models.risk_log(spark, sf001).collect()}
    scores = {(r.site_id, r.date): r.probability for r in models.cross_validate_scores(spark, sf001).collect()}
    followed = {(r.site_id, r.date): r.has_event for r in jobs.label_days(spark, sf001).collect()}
    severity, worst = ["GREEN", "YELLOW", "RED"], {}
    for r in jobs.check_rules(spark, sf001).collect():
        key = (r.site_id, r.recorded_at.date())
        worst[key] = max(worst.get(key, 0), severity.index(r.level))
    assert set(log) == set(scores)
    ranked = sorted(scores.values())
    for key, r in log.items():
        percentile = 100 * (len(ranked) - bisect.bisect_right(ranked, scores[key])) / len(ranked)
        by_model = 2 if percentile < 2 else 1 if percentile < 10 else 0
        assert abs(r.percentile - percentile) < 1e-9 and (r.probability, r.has_event) == (scores[key], followed[key])
        assert [r.rule_level, r.ml_level, r.level] == [severity[i] for i in (worst[key], by_model, max(worst[key], by_model))]
    compared = {(r.layer, r.min_level): r for r in models.alert_layer_comparison(spark, sf001).collect()}
    assert len(compared) == 6
    for (layer, least), r in compared.items():
        level = {"rules": "rule_level", "model": "ml_level", "hybrid": "level"}[layer]
        alerts = [row.has_event for row in log.values() if severity.index(row[level]) >= severity.index(least)]
        positives = sum(row.has_event for row in log.values())
        assert (r.tp, r.fp, r.fn, r.tn) == (sum(alerts), len(alerts) - sum(alerts), positives - sum(alerts), len(log) - positives - len(alerts) + sum(alerts))
        assert abs(r.f1 - (2 * r.tp / (2 * r.tp + r.fp + r.fn) if r.tp else 0)) < 1e-12


def test_bundle_scores_round_trip(window_report, spark, sf001):
    a = {(r.site_id, r.date): r.probability for r in models.score_window_samples(spark, sf001).collect()}
    b = {(r.site_id, r.date): r.probability for r in models.score_window_samples(spark, sf001).collect()}
    assert a == b and all(0.0 <= p <= 1.0 for p in a.values())


def test_importances(window_report, spark, sf001):
    imp = models.feature_importance(spark, sf001).collect()
    assert len(imp) == 84 and abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert sorted(r.position for r in imp) == list(range(84))
    lag = models.lag_aggregated_importance(spark, sf001).collect()
    assert len(lag) == 28 and abs(sum(r.importance for r in lag) - 1.0) < 1e-9
    top = models.top_features(spark, sf001).collect()
    assert [r.rank for r in top] == list(range(1, 21))
    assert all(a.importance >= b.importance for a, b in zip(top, top[1:]))


def test_model_summary(window_report, spark, sf001):
    s = models.model_summary(spark, sf001).first()
    assert (s.variant, s.n_trees, s.max_depth, s.min_leaf, s.n_features, s.cutoff, s.magnitude) == (
        "window", 300, 12, 2, 84, 0.3, 0.17)


def test_predict_warnings(window_report, spark, sf001):
    w = models.predict_warnings(spark, sf001).collect()
    windows = {r.request_id: r for r in jobs.window_at_dates(spark, sf001).collect()}
    assert len(w) == len(windows)
    for r in w:
        assert r.error == windows[r.request_id].error
        if r.error is None:
            assert 0.0 <= r.event_probability <= 1.0
            assert r.warning_flag == (2 if r.event_probability >= 0.6 else 1 if r.event_probability >= 0.3 else 0)
        else:
            assert r.event_probability is None and r.warning_flag is None


def test_walk_forward_knows_only_earlier_labels(spark, sf001):
    rows = {r.year: r for r in models.walk_forward_validation(spark, sf001).collect()}
    samples = [(r.date, r.has_event) for r in jobs.window_training_set(spark, sf001).select("date", "has_event").collect()]
    assert set(rows) - {0} == {date.year for date, _ in samples}
    for year, r in rows.items():
        if year:
            known = [label for date, label in samples if str(date) <= f"{year - 1}-12-29"]
            held = [label for date, label in samples if date.year == year]
            assert (r.n_train, r.train_positives, r.n, r.positives) == (len(known), sum(known), len(held), sum(held))
            assert (r.tp is None) == (sum(known) in (0, len(known)))
        if r.tp is not None:
            assert r.tp + r.fn == r.positives and r.tp + r.fp + r.fn + r.tn == r.n
    scored = [r for year, r in rows.items() if year and r.tp is not None]
    assert (0 in rows) == bool(scored) and all(rows[0][c] == sum(r[c] for r in scored) for c in ("tp", "fp", "n", "positives") if scored)


def test_stratified_folds_balance(spark):
    rows = [(i, i % 7 == 0) for i in range(203)]
    df = spark.createDataFrame(rows, "id long, pos boolean").withColumn("has_event", F.col("pos").cast("int"))
    folded = sampling.stratified_folds(df, ["id"], "has_event").collect()
    for label in (0, 1):
        counts = [sum(1 for r in folded if r.has_event == label and r.fold == f) for f in range(1, 6)]
        assert max(counts) - min(counts) <= 1
    again = sampling.stratified_folds(df, ["id"], "has_event").collect()
    assert {r.id: r.fold for r in folded} == {r.id: r.fold for r in again}


def test_chronological_split_eleven_rows(spark):
    import datetime as dt

    rows = [(i, dt.datetime(2021, 1, 1) + dt.timedelta(minutes=5 * i)) for i in range(11)]
    df = spark.createDataFrame(rows, "seq long, recorded_at timestamp_ntz")
    split = {r.seq: r.split for r in sampling.chronological_split(df).collect()}
    assert [split[i] for i in range(11)] == ["train"] * 8 + ["test"] * 3


def test_standardize_hand_case(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    means, stds = sampling.feature_stats(df, 2)
    z = [r.z for r in sampling.standardize(df, means, stds).collect()]
    assert [round(v[0], 8) for v in z] == [-1.22474487, 0.0, 1.22474487]
    assert all(v[1] == 0.0 for v in z)


def test_forest_keeps_node_ids_between_passes(spark):
    """Otherwise every pass walks each sample down all trees again. The trees are the same either way."""
    rows = [([float(i % 13), float(i % 7), float(i * 31 % 17)], int(i % 13 > 8 or i % 7 == 3)) for i in range(300)]
    samples = spark.createDataFrame(rows, "features array<double>, has_event int").coalesce(1)
    preset = ForestPreset("window", 5, 4, 2, "balanced", 0.3, 0.5)
    model, means, stds, (neg, pos) = forest.fit(samples, preset, 3, "has_event")
    assert model.getCacheNodeIds()
    data = forest._vectors(samples, means, stds, "features").withColumn("_w", forest.weight_column("has_event", "balanced", neg, pos))
    plain = RandomForestClassifier(featuresCol="_vec", labelCol="has_event", weightCol="_w", numTrees=5, maxDepth=4, minInstancesPerNode=2,
                                   featureSubsetStrategy="sqrt", seed=preset.seed).fit(data)
    trees = lambda m: m.toDebugString.split("\n", 1)[1]
    assert trees(model) == trees(plain)
