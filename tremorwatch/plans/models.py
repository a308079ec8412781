"""Training and scoring jobs of the three risk models: ``job(spark, base_dir) -> DataFrame``.

Trained bundles are stored below the session's shared folder, one per variant and
content of the input tables; jobs that report on a bundle train it first when the
tables have changed or none exists, while ``predict_warnings`` fails then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorwatch.config import (
    DAILY_FEATURES,
    DAILY_PRESET,
    LABEL_DAYS_BEFORE,
    READING_FEATURES,
    READING_PRESET,
    THRESHOLD_GRID,
    TRAIN_FRACTION,
    WINDOW_BASE_FEATURES,
    WINDOW_DAYS,
    WINDOW_PRESET,
    WINDOW_SLOT_SUFFIXES,
    ForestPreset,
)
from tremorwatch.functions.columns import level_rank, rank_level
from tremorwatch.operators import alerts, daily, evaluation, forest, labels, readings, rules, sampling, uploads
from tremorwatch.plans import jobs
from tremorwatch.plans.workspace import Workspace
from tremorwatch.sources import bundle as bundles

WINDOW_FEATURE_NAMES = tuple(f"{b}{s}" for s in WINDOW_SLOT_SUFFIXES for b in WINDOW_BASE_FEATURES)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _fold_report(pooled: DataFrame, label: str) -> DataFrame:
    """One row per fold and fold 0 for all held-out predictions pooled."""
    per_fold = evaluation.with_metrics(evaluation.confusion_counts(pooled, ["fold"], label))
    overall = evaluation.with_metrics(
        evaluation.confusion_counts(pooled.withColumn("fold", F.lit(0)), ["fold"], label)
    )
    cols = ["fold", "n", "positives", "tp", "fp", "fn", "tn", "precision", "recall", "f1"]
    out = per_fold.select(*cols).unionByName(overall.select(*cols))
    return out.withColumn("fold", F.col("fold").cast("int"))


def _train_cv(spark: SparkSession, samples: DataFrame, preset: ForestPreset, names, path: str,
              n_base: int, window_days: int, extra_tables: dict | None = None) -> DataFrame:
    """Cross-validate, refit on all samples and save the bundle; return the fold report."""
    n_features = len(names)
    forest.class_counts(samples, "has_event")
    pooled = forest.cross_validate(samples, preset, n_features, ["site_id", "date"], "has_event")
    pooled = jobs.materialise(pooled, f"{path}_holdout")
    spread = samples.repartition(spark.sparkContext.defaultParallelism, "site_id", "date")  # few rows, but hundreds of trees
    model, means, stds, _ = forest.fit(spread, preset, n_features, "has_event")
    meta = {
        "variant": preset.variant, "trained_at": _now(), "n_trees": preset.n_trees, "max_depth": preset.max_depth,
        "min_leaf": preset.min_leaf, "n_base_features": n_base, "window_days": window_days,
        "n_features": n_features, "cutoff": preset.cutoff, "magnitude": preset.magnitude,
        "n_samples": samples.count(), "feature_names": list(names), "means": means, "stds": stds,
    }
    tables = {"holdout_scores": pooled, "importances": forest.importances(model, names, spark)}
    tables.update(extra_tables or {})
    bundles.save(spark, bundles.Bundle(model, meta, tables), path)
    return _fold_report(pooled, "has_event")


def window_bundle_path(spark: SparkSession, base_dir: str) -> str:
    return Workspace(spark, base_dir).bundle_path("window")


def train_window_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validate and fit the three-day window forest; save the bundle; report per-fold and pooled metrics."""
    samples = jobs.window_training_set(spark, base_dir)
    report = _train_cv(spark, samples, WINDOW_PRESET, WINDOW_FEATURE_NAMES, window_bundle_path(spark, base_dir),
                       len(WINDOW_BASE_FEATURES), WINDOW_DAYS)
    return jobs.materialise(report, Workspace(spark, base_dir).output_path("reports", "window_cv"))


def train_daily_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validate and fit the one-day forest with its daily limits; save the bundle."""
    ws = Workspace(spark, base_dir)
    samples = jobs.materialise(jobs.daily_training_set(spark, base_dir), ws.output_path("tables", "daily_samples"))
    limits = jobs.daily_thresholds(spark, base_dir)
    report = _train_cv(spark, samples, DAILY_PRESET, DAILY_FEATURES, ws.bundle_path("daily"),
                       len(DAILY_FEATURES), 1, {"thresholds": limits})
    return jobs.materialise(report, ws.output_path("reports", "daily_cv"))


def walk_forward_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The window model as it would have run live: each year's samples are scored by a forest that knows only
    labels complete before the year began. Year 0 pools the scored years."""
    samples = jobs.window_training_set(spark, base_dir)
    days = {r.date: (r.n, r.positives) for r in samples.groupBy("date").agg(F.count("*").alias("n"), F.sum("has_event").alias("positives")).collect()}  # bounded by the calendar
    total = lambda chosen: tuple(map(sum, zip((0, 0), *chosen)))
    years, splits = [], []
    for year in sorted({date.year for date in days}):
        cut = dt.date(year, 1, 1) - dt.timedelta(days=LABEL_DAYS_BEFORE)
        known, held = total(n for date, n in days.items() if date < cut), total(n for date, n in days.items() if date.year == year)
        years.append((year, *known, *held))
        if 0 < known[1] < known[0]:
            splits.append((F.col("date") < F.lit(cut), F.year("date") == year))
    counts = ["tp", "fp", "fn", "tn"]
    scored = forest.score_splits(samples.checkpoint(), splits, WINDOW_PRESET, len(WINDOW_FEATURE_NAMES), ["date"], "has_event")
    by_year = evaluation.confusion_counts(scored.withColumn("year", F.year("date")), ["year"], "has_event", threshold=WINDOW_PRESET.cutoff).checkpoint()
    pooled = by_year.groupBy(F.lit(0).alias("year")).agg(*[F.sum(c).alias(c) for c in counts])
    metrics = evaluation.with_metrics(by_year.unionByName(pooled)).select("year", F.col("n").alias("_n"), F.col("positives").alias("_positives"), *counts, "precision", "recall", "f1")
    sizes = spark.createDataFrame(years, "year int, n_train long, train_positives long, n long, positives long")
    return sizes.join(metrics, "year", "full").select("year", "n_train", "train_positives", F.coalesce("n", "_n").alias("n"), F.coalesce("positives", "_positives").alias("positives"),
                                                      *counts, "precision", "recall", "f1")


def ensure_window_bundle(spark: SparkSession, base_dir: str) -> str:
    path = window_bundle_path(spark, base_dir)
    if not bundles.exists(spark, path):
        train_window_model(spark, base_dir)
    return path


def cross_validate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out probability of every window sample, as stored by the window model's training."""
    b = bundles.load(spark, ensure_window_bundle(spark, base_dir), ("holdout_scores",))
    return b.tables["holdout_scores"].select("site_id", "date", "has_event", "fold", "probability")


def risk_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's alert level of every past day by rules, by the window model and by both, beside whether a significant
    event followed; written as the risk log. Every day is scored by the fold model that did not see it."""
    ws = Workspace(spark, base_dir)
    scores = cross_validate_scores(spark, base_dir).select("site_id", "date", "probability")
    ranked = evaluation.score_percentile(scores, [])
    by_rules = jobs.check_rules(spark, base_dir).groupBy("site_id", F.to_date("recorded_at").alias("date")) \
        .agg(rank_level(F.max(level_rank(F.col("level")))).alias("rule_level"))
    days = labels.label_days(ranked.join(by_rules, ["site_id", "date"], "left"), ws.training_events())
    level = rules.combine_levels(F.col("rule_level"), F.col("ml_level")).alias("level")
    table = days.select("site_id", "date", "rule_level", "probability", "percentile", "ml_level", level, "has_event")
    return jobs.materialise(table, ws.output_path("tables", "risk_log"))


def alert_layer_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well rules, model and their combination warned, judged by the events that followed."""
    return evaluation.compare_layers(risk_log(spark, base_dir), {"rules": "rule_level", "model": "ml_level", "hybrid": "level"})


def score_samples(b: bundles.Bundle, samples: DataFrame) -> DataFrame:
    return forest.score(b.model, samples, b.meta["means"], b.meta["stds"])


def score_window_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every window sample with the loaded window bundle."""
    b = bundles.load(spark, ensure_window_bundle(spark, base_dir))
    samples = jobs.window_training_set(spark, base_dir)
    return score_samples(b, samples).select("site_id", "date", "has_event", "probability")


def evaluate_stored_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resubstitution metrics of the saved window model at its cut-off (optimistic by design)."""
    b = bundles.load(spark, ensure_window_bundle(spark, base_dir))
    ws = Workspace(spark, base_dir)
    samples = daily.stack_windows(ws.site_days(b.meta["magnitude"]), WINDOW_BASE_FEATURES)
    scored = score_samples(b, samples).withColumn("_all", F.lit(1))
    out = evaluation.with_metrics(evaluation.confusion_counts(scored, ["_all"], "has_event", threshold=b.meta["cutoff"]))
    return out.select("n", "positives", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "base_rate",
                      "enrichment")


def model_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settings and provenance of the saved window model, read from its bundle."""
    path = ensure_window_bundle(spark, base_dir)
    meta = spark.read.parquet(f"{path}/meta")
    return meta.select("variant", "trained_at", "n_trees", "max_depth", "min_leaf", "n_base_features", "window_days",
                       "n_features", "cutoff", "magnitude", "n_samples")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    b = bundles.load(spark, ensure_window_bundle(spark, base_dir), ("importances",))
    return b.tables["importances"].select("feature", "position", "importance")


def top_features(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most important features, ties by name."""
    imp = feature_importance(spark, base_dir)
    top = imp.orderBy(F.col("importance").desc(), F.col("feature")).limit(k)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def lag_aggregated_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each daily feature summed over its three day slots, ranked."""
    imp = feature_importance(spark, base_dir)
    n_base = len(WINDOW_BASE_FEATURES)
    names = F.array(*[F.lit(n) for n in WINDOW_BASE_FEATURES])
    base = imp.withColumn("base_feature", names[F.pmod(F.col("position"), F.lit(n_base))])
    summed = base.groupBy("base_feature").agg(F.sum("importance").alias("importance"))
    w = Window.orderBy(F.col("importance").desc(), F.col("base_feature"))
    return summed.withColumn("rank", F.row_number().over(w).cast("int"))


def predict_warnings_with(spark: SparkSession, parsed: DataFrame, requests: DataFrame, bundle_path: str) -> DataFrame:
    """Answer warning requests from parsed upload lines with the window bundle at ``bundle_path``.

    A missing bundle raises. Requests whose window cannot be built keep their
    error and get NULL probability and flag.
    """
    b = bundles.load(spark, bundle_path)
    windows = uploads.windows_at(parsed, requests)
    ok = windows.filter(F.col("error").isNull())
    scored = score_samples(b, ok).select("request_id", F.col("probability").alias("event_probability"))
    out = windows.join(scored, "request_id", "left")
    flag = F.when(F.col("error").isNull(), evaluation.warning_flag(F.col("event_probability")))
    return out.select("request_id", "date", F.col("event_probability"), flag.cast("int").alias("warning_flag"), "error")


def predict_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warning for every request: event probability and flag from the saved window bundle; written as a table.

    ``train_window_model`` saves the bundle; without one the job fails.
    """
    ws = Workspace(spark, base_dir)
    good, _ = uploads.split_lines(ws.table("upload_lines"))
    out = predict_warnings_with(spark, good, ws.table("warning_requests"), window_bundle_path(spark, base_dir))
    return jobs.materialise(out, ws.output_path("tables", "warnings"))


# ----------------------------------------------------------- reading model

def reading_bundle_path(spark: SparkSession, base_dir: str) -> str:
    return Workspace(spark, base_dir).bundle_path("reading")


def train_reading_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the per-reading forest on the earliest 80 percent of readings, tune the cut-off on the rest,
    store per-site event limits and the training scores, and report test metrics."""
    ws = Workspace(spark, base_dir)
    samples = jobs.materialise(jobs.reading_training_set(spark, base_dir), ws.output_path("tables", "reading_samples"))
    split = sampling.chronological_split(samples, TRAIN_FRACTION)
    split = jobs.materialise(split, ws.output_path("tables", "reading_split"))
    train = split.filter(F.col("split") == "train").withColumn("label", F.col("near_event").cast("int"))
    test = split.filter(F.col("split") == "test").withColumn("label", F.col("near_event").cast("int"))
    model, means, stds, _ = forest.fit(train, READING_PRESET, len(READING_FEATURES), "label")
    test_scores = forest.score(model, test, means, stds).select("seq", "site_id", "label", "probability", F.lit(1).alias("_all"))
    test_scores = jobs.materialise(test_scores, ws.output_path("tables", "reading_test_scores"))
    sweep = evaluation.threshold_sweep(test_scores, ["_all"], "label", grid=THRESHOLD_GRID)
    best = evaluation.best_threshold(sweep, ["_all"]).first()
    cutoff = float(best["threshold"])
    train_scores = forest.score(model, train, means, stds).select("seq", "site_id", "probability")
    path = reading_bundle_path(spark, base_dir)
    meta = {
        "variant": "reading", "trained_at": _now(), "n_trees": READING_PRESET.n_trees,
        "max_depth": READING_PRESET.max_depth, "min_leaf": READING_PRESET.min_leaf,
        "n_base_features": len(READING_FEATURES), "window_days": 0, "n_features": len(READING_FEATURES),
        "cutoff": cutoff, "magnitude": READING_PRESET.magnitude, "n_samples": train.count(),
        "feature_names": list(READING_FEATURES), "means": means, "stds": stds,
    }
    tables = {
        "training_scores": train_scores,
        "thresholds": jobs.event_thresholds(spark, base_dir),
        "importances": forest.importances(model, READING_FEATURES, spark),
    }
    bundles.save(spark, bundles.Bundle(model, meta, tables), path)
    metrics = evaluation.with_metrics(evaluation.confusion_counts(test_scores, ["_all"], "label", threshold=cutoff))
    n_train = split.filter(F.col("split") == "train").count()
    return metrics.select(
        F.lit(cutoff).alias("threshold"), F.lit(n_train).cast("long").alias("n_train"),
        F.col("n").alias("n_test"), "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1",
    )


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    samples = jobs.reading_training_set(spark, base_dir).select("seq", "site_id", "recorded_at")
    samples = jobs.materialise(samples, Workspace(spark, base_dir).output_path("tables", "split_readings"))
    return sampling.chronological_split(samples, TRAIN_FRACTION).select("seq", "site_id", "recorded_at", "split")


def ensure_reading_bundle(spark: SparkSession, base_dir: str) -> str:
    path = reading_bundle_path(spark, base_dir)
    if not bundles.exists(spark, path):
        train_reading_model(spark, base_dir)
    return path


def hybrid_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live traffic light per site from its latest reading: the site's learned limits
    from the reading bundle combined with the reading model's score ranked against
    the bundle's stored training scores; written as the alert table."""
    ws = Workspace(spark, base_dir)
    b = bundles.load(spark, ensure_reading_bundle(spark, base_dir), ("training_scores", "thresholds"))
    stored = b.tables["training_scores"]
    if stored.agg(F.max("probability") == F.min("probability")).first()[0] is not False:
        raise ValueError("stored training scores are constant; model percentiles would be meaningless")
    latest = readings.latest_reading(ws.readings)
    feats = readings.latest_features(ws.readings)
    scored = forest.score(b.model, feats, b.meta["means"], b.meta["stds"]).select("site_id", "probability")
    scored = jobs.materialise(scored, ws.output_path("tables", "live_scores"))  # ranks are joined on these very numbers
    limits = b.tables["thresholds"].select("site_id", "param", "yellow", "red")
    judged = rules.judge(rules.attach_limits(latest, limits, fallback=limits.limit(0)))
    judged = judged.withColumnRenamed("level", "rule_level")
    # Stored scores weigh 1 and the new scores 0, so counting weight strictly
    # above each value gives the number of stored scores above a new score.
    values = stored.select(F.lit(1).alias("_all"), "probability", F.lit(1).alias("_wt")).unionByName(
        scored.select(F.lit(1).alias("_all"), "probability", F.lit(0).alias("_wt"))
    )
    ranks = evaluation.count_greater(values, ["_all"], "probability", weight="_wt")
    out = judged.join(scored, "site_id", "left").join(ranks.drop("_all"), "probability", "left")
    unranked = F.raise_error(F.format_string("site %s has no model score rank", "site_id")).cast("double")
    out = out.withColumn("percentile", F.coalesce(F.lit(100.0) * F.col("n_greater") / F.col("n_group"), unranked))
    out = out.withColumn("ml_level", evaluation.ml_level(F.col("percentile")))
    out = out.withColumn("anomaly", F.col("probability") >= F.lit(float(b.meta["cutoff"])))
    out = out.withColumn("level", rules.combine_levels(F.col("rule_level"), F.col("ml_level")))
    result = out.select(
        "site_id", "seq", "recorded_at", "rule_level", "violations", "probability", "percentile", "ml_level",
        "anomaly", "level",
    )
    return jobs.materialise(result, ws.output_path("tables", "live_alerts"))


def alert_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operator advice (symbol, action, detail lines) for every site's live alert."""
    live = hybrid_alerts(spark, base_dir)
    return alerts.alert_advice(live).select(
        "site_id", "seq", "recorded_at", "level", "symbol", "action", "details"
    )
