"""One function per job: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is the folder holding the input tables (one Parquet file per
table). Jobs that persist a table write it below the session's shared folder
(``spark.checkpoint.dir``) and return the table as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch.config import (
    DAILY_FEATURES,
    EVENT_HORIZON_HOURS,
    MEASUREMENTS,
    READING_FEATURES,
    ROLLUP_COLUMNS,
    WINDOW_BASE_FEATURES,
    WINDOW_MAGNITUDE,
)
from tremorwatch.functions.columns import ratio_or_null
from tremorwatch.operators import calibration, daily, evaluation, labels, profiles, readings, reports, rules, sampling, uploads
from tremorwatch.plans.workspace import Workspace
from tremorwatch.sources import catalogue, csv_files, telemetry
from tremorwatch.sources.tables import table_path

PREPARED_OUT = ("seq", "site_id", "recorded_at") + MEASUREMENTS


def materialise(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new table below ``path`` and return the stored table, with the types of ``df``.

    Earlier results stay readable, as callers may still hold them.
    """
    path = f"{path}/{_run_tag()}"
    writer = df.write
    if partition_by:
        writer = df.hint("rebalance", *map(F.col, partition_by)).write.partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)


# ---------------------------------------------------------------- ingestion

def ingest_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw telemetry into a new reading table (one row per seq, dated,
    NaN as NULL), quarantine undated rows, store the counts of both as a report,
    and return the stored table. Later jobs read it until the telemetry changes."""
    ws, run = Workspace(spark, base_dir), _run_tag()
    path = f"{ws.readings_path()}/{run}"
    counts = telemetry.ingest_telemetry(ws.table("telemetry"), path, f"{ws.output_path('quarantine', 'undated_readings')}/{run}")
    spark.createDataFrame([counts], "readings long, undated long").write.parquet(f"{ws.output_path('reports', 'ingested_readings')}/{run}")
    return telemetry.read_readings(spark, path)


def ingest_seismic_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge catalogue revisions into the current event table (one row per live event)."""
    ws = Workspace(spark, base_dir)
    path = ws.output_path("tables", "events")
    return catalogue.upsert_catalogue(ws.table("seismic_events"), path)


def import_telemetry_csv(spark: SparkSession, csv_path: str, base_dir: str) -> DataFrame:
    """Add telemetry from CSV files to the input folder ``base_dir`` and return its new reading table.

    Files may order their columns as they like. An absent column or a time in another form than
    ``yyyy-MM-dd HH:mm:ss.ffffff`` fails the job before anything is added. Files imported twice count once.
    """
    csv_files.read_telemetry_csv(spark, csv_path).write.mode("append").parquet(table_path(base_dir, "telemetry"))
    return ingest_telemetry(spark, base_dir)


def import_catalogue_csv(spark: SparkSession, csv_path: str, base_dir: str) -> DataFrame:
    """Add catalogue revisions from CSV files to the input folder ``base_dir`` and return the current event table."""
    csv_files.read_catalogue_csv(spark, csv_path).write.mode("append").parquet(table_path(base_dir, "seismic_events"))
    return ingest_seismic_catalogue(spark, base_dir)


def _run_tag() -> str:
    import uuid

    return uuid.uuid4().hex[:8]


# --------------------------------------------------------- reading series

def fill_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    return readings.fill_gaps(ws.readings).select(*PREPARED_OUT)


def exclude_shutdowns(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    return readings.prepare_readings(ws.readings, ws.periods, with_index=False).select(*PREPARED_OUT)


def order_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    return readings.order_readings(ws.readings)


def reading_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    return readings.reading_metrics(readings.prepare_readings(ws.readings, ws.periods, with_index=False))


def reading_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.reading_changes(Workspace(spark, base_dir).prepared)


def counter_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.counter_rates(Workspace(spark, base_dir).prepared)


def rolling_reading_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.rolling_reading_stats(Workspace(spark, base_dir).prepared)


def reading_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.reading_features(Workspace(spark, base_dir).prepared)


def regular_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site's readings in five-minute slots without holes, written as the regular reading table."""
    ws = Workspace(spark, base_dir)
    table = readings.regular_readings(ws.readings).select("site_id", "slot_start", "n_readings", *MEASUREMENTS)
    return materialise(table, ws.output_path("tables", "regular_readings"))


# ------------------------------------------------------------ daily tables

def daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workspace(spark, base_dir).daily.select("site_id", "date", *ROLLUP_COLUMNS)


def rolling_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.rolling_daily_stats(Workspace(spark, base_dir).daily)


def daily_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.daily_changes(Workspace(spark, base_dir).daily)


def site_day_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and day: the 28 daily features and whether a significant event
    (magnitude above 0.5) follows on that day or the next two; written as the
    site-day table."""
    ws = Workspace(spark, base_dir)
    table = ws.site_days().select("site_id", "date", *WINDOW_BASE_FEATURES, "has_event")
    return materialise(table, ws.output_path("tables", "site_day_labels"))


def label_days(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    days = ws.daily.select("site_id", "date")
    return labels.label_days(days, ws.training_events()).select("site_id", "date", "has_event")


# ------------------------------------------------------------------ events

def significant_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workspace(spark, base_dir).training_events()


def label_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    prepared = readings.prepare_readings(ws.readings, ws.periods, with_index=False)
    out = labels.label_readings(prepared.select("seq", "site_id", "recorded_at"), ws.training_events())
    return out.select("seq", "site_id", "recorded_at", "near_event")


def pre_event_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    prepared = readings.prepare_readings(ws.readings, ws.periods, with_index=False)
    pairs = labels.pre_event_pairs(prepared.select("seq", "site_id", "recorded_at"), ws.training_events())
    return pairs.select("event_id", "seq", "site_id", "occurred_at", "recorded_at")


# --------------------------------------------------------- training sets

def window_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-day samples (84 features, oldest day first) labelled at magnitude 0.17; written as the sample table."""
    ws = Workspace(spark, base_dir)
    samples = daily.stack_windows(ws.site_days(WINDOW_MAGNITUDE), WINDOW_BASE_FEATURES)
    return materialise(samples, ws.output_path("tables", "window_samples"))


def daily_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    days = ws.one_days()
    return days.select(
        "site_id", "date", F.array(*[F.col(c) for c in DAILY_FEATURES]).alias("features"), "has_event"
    )


def reading_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    feats = readings.reading_features(ws.prepared)
    labelled = labels.label_readings(feats, ws.training_events())
    return labelled.select(
        "seq", "site_id", "recorded_at", F.array(*[F.col(c) for c in READING_FEATURES]).alias("features"),
        "near_event",
    )


# ------------------------------------------------------- stored scores

def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workspace(spark, base_dir).table("holdout_scores")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.confusion_counts(_scores(spark, base_dir), ["run_id"])


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.classification_metrics(_scores(spark, base_dir), ["run_id"])


def fold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.fold_metrics(_scores(spark, base_dir), ["run_id"])


def fold_metrics_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.fold_metrics_long(fold_metrics(spark, base_dir), ["run_id"])


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.threshold_sweep(_scores(spark, base_dir), ["run_id"])


def best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.best_threshold(threshold_sweep(spark, base_dir), ["run_id"])


def positive_score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.positive_score_summary(_scores(spark, base_dir), ["run_id"])


def score_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = _scores(spark, base_dir).select("score_id", "run_id", "probability")
    return evaluation.score_percentile(scores, ["run_id"]).select(
        "score_id", "run_id", "probability", "percentile", "ml_level"
    )


def approx_score_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = _scores(spark, base_dir).select("score_id", "run_id", "probability")
    return evaluation.approx_score_percentile(scores, ["run_id"]).select(
        "score_id", "run_id", "probability", "percentile", "ml_level"
    )


def warning_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = _scores(spark, base_dir)
    flag = evaluation.warning_flag(F.col("probability"))
    return scores.select("score_id", "probability", flag.alias("warning_flag")).withColumn(
        "risk", evaluation.warning_risk(F.col("warning_flag"))
    )


def site_model_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites where a deployed model's scores no longer follow the distribution of its training scores."""
    ws, keys = Workspace(spark, base_dir), ["run_id", "site_id"]
    live = ws.table("live_scores")
    recent = evaluation.latest_scores(live, [*keys, "sample_date"])
    return evaluation.score_drift(recent, ws.table("holdout_scores"), live.select(*keys).distinct())


def calibrated_live_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live score as the frequency of events that stored scores like it had."""
    ws = Workspace(spark, base_dir)
    recent = evaluation.latest_scores(ws.table("live_scores"), ["run_id", "site_id", "sample_date"])
    return calibration.calibrate(recent, calibration.fit_calibration(ws.table("holdout_scores"), ["run_id"]), ["run_id"])


# ------------------------------------------------------------- reports

def monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_activity(Workspace(spark, base_dir).readings)


def monthly_fluid_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Injected and produced volumes of every site by month, checked against the injection counter."""
    ws = Workspace(spark, base_dir)
    steps = reports.volume_steps(readings.prepare_readings(ws.readings, None))
    return reports.monthly_fluid_balance(materialise(steps, ws.output_path("tables", "volume_steps")))


def low_flow_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.low_flow_months(monthly_activity(spark, base_dir))


def inactive_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.inactive_months(Workspace(spark, base_dir).readings)


def inactive_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.inactive_span(inactive_months(spark, base_dir))


def shutdown_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.shutdown_report(Workspace(spark, base_dir).readings)


def yearly_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    return reports.yearly_event_counts(ws.current_events, ws.periods)


def exclusion_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    return reports.exclusion_audit(ws.readings, ws.current_events, ws.periods)


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    return reports.dataset_profile(ws.table("telemetry"), ws.current_events, ws.training_events())


def reading_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-site data-quality counts of the raw telemetry, written as the report table."""
    ws = Workspace(spark, base_dir)
    report = reports.reading_quality_report(ws.table("telemetry"))
    return materialise(report, ws.output_path("reports", "reading_quality"))


def telemetry_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.telemetry_gaps(Workspace(spark, base_dir).readings)


def idle_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    return reports.idle_spells(ws.readings, ws.periods)


def metric_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.metric_series(Workspace(spark, base_dir).readings)


def site_event_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    prepared = readings.prepare_readings(ws.readings, ws.periods, with_index=False)
    return reports.site_event_rates(prepared, ws.training_events())


def event_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.event_clusters(Workspace(spark, base_dir).training_events())


def precursor_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    prepared = readings.prepare_readings(ws.readings, ws.periods, with_index=False)
    flagged = labels.flag_followed(
        prepared.select("site_id", "recorded_at", "inj_whp", "inj_flow"), "recorded_at",
        ws.training_events(), "occurred_at", "_pre", EVENT_HORIZON_HOURS * 3600, strict_start=True,
    )
    return reports.precursor_contrast(flagged)


# -------------------------------------------------------- rules and alerts

def latest_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.latest_reading(Workspace(spark, base_dir).readings)


def _judged(ws: Workspace) -> DataFrame:
    stepped = readings.with_steps(ws.prepared, readings.STEP_PAIRS[:2])
    limited = rules.attach_limits(stepped, rules.current_rules(ws.table("alert_rules")))
    return rules.judge(limited)


def check_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _judged(Workspace(spark, base_dir)).select("seq", "site_id", "recorded_at", "level")


def rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    judged = _judged(Workspace(spark, base_dir))
    return judged.filter(F.col("level") != "GREEN").select("seq", "site_id", "level", "violations")


def rule_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: alerting readings followed by a significant event, and events preceded by an alert."""
    ws = Workspace(spark, base_dir)
    events = ws.training_events()
    judged = _judged(ws).select("site_id", "recorded_at", "level")
    labelled = labels.label_readings(judged, events)
    alerting = F.col("level").isin("RED", "YELLOW")
    per_site = labelled.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(alerting).alias("alerts"),
        F.count_if(F.col("level") == "RED").alias("red_alerts"),
        F.count_if(alerting & F.col("near_event")).alias("alerts_hit"),
    )
    ev_counts = labels.first_warnings(judged, events).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("n_alerts") > 0).alias("events_warned")
    )
    out = per_site.join(ev_counts, "site_id", "left").select(
        "site_id", "n_readings", "alerts", "red_alerts", "alerts_hit",
        F.coalesce("events", F.lit(0)).alias("events"), F.coalesce("events_warned", F.lit(0)).alias("events_warned"),
    )
    return out.withColumns(
        {
            "precision": ratio_or_null(F.col("alerts_hit"), F.col("alerts")),
            "recall": ratio_or_null(F.col("events_warned"), F.col("events")),
        }
    )


def warning_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many hours before each significant event the alert rules first warned, at any level and at RED."""
    ws = Workspace(spark, base_dir)
    found = labels.first_warnings(_judged(ws).select("site_id", "recorded_at", "level"), ws.training_events())
    ahead = {f"{name}lead_hours": F.timestamp_diff("MICROSECOND", F.col(f"first_{at}_at"), F.col("occurred_at")) / F.lit(3.6e9)
             for name, at in (("", "alert"), ("red_", "red"))}
    return found.withColumns(ahead)


# ------------------------------------------------------ profiles and limits

def _profile(ws: Workspace) -> DataFrame:
    stepped = readings.with_steps(ws.prepared, readings.STEP_PAIRS[:2], keep_prev_time=True)
    return profiles.pre_event_profile(stepped, ws.training_events())


def pre_event_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return _profile(Workspace(spark, base_dir)).select(
        "event_id", "site_id", "occurred_at", "magnitude", "n_readings", "inj_whp_max", "inj_whp_mean",
        "inj_flow_max", "inj_flow_mean", "pressure_diff", "flow_imbalance", "inj_whp_change", "inj_flow_change",
    )


def event_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.event_thresholds(_profile(Workspace(spark, base_dir)))


def approx_event_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.event_thresholds(_profile(Workspace(spark, base_dir)), approximate=True)


def daily_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    return profiles.daily_thresholds(ws.one_days().filter(F.col("has_event") == 1))


# ---------------------------------------------------------------- uploads

def parse_mixed_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.parse_lines(Workspace(spark, base_dir).table("upload_lines"))


def ingest_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse uploaded lines into typed readings per upload; unreadable times go to a quarantine."""
    ws = Workspace(spark, base_dir)
    good, bad = uploads.split_lines(ws.table("upload_lines"))
    bad.write.mode("overwrite").parquet(ws.output_path("quarantine", "upload_lines"))
    return materialise(good, ws.output_path("tables", "upload_readings"), partition_by=("upload_id",))


def upload_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.quality_report(Workspace(spark, base_dir).table("upload_lines"))


def predictable_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    good, _ = uploads.split_lines(Workspace(spark, base_dir).table("upload_lines"))
    return uploads.predictable_dates(good)


def window_at_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    ws = Workspace(spark, base_dir)
    good, _ = uploads.split_lines(ws.table("upload_lines"))
    return uploads.windows_at(good, ws.table("warning_requests"))


# ---------------------------------------------------------- sample tables

def _sample_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    window = window_training_set(spark, base_dir).select(F.lit("window").alias("sample_set"), "has_event")
    one_day = daily_training_set(spark, base_dir).select(F.lit("daily").alias("sample_set"), "has_event")
    return window.unionByName(one_day)


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    sets = spark.createDataFrame([("window",), ("daily",)], "sample_set string")
    out = evaluation.class_balance(_sample_sets(spark, base_dir), sets)
    return out.select("sample_set", "total", "positives", "negatives", "pct_positive", "pct_negative", "neg_per_pos")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.class_weights(_sample_sets(spark, base_dir), ["sample_set"])


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    samples = window_training_set(spark, base_dir).select("site_id", "date", "has_event")
    return sampling.stratified_folds(samples, ["site_id", "date"], "has_event").select(
        "site_id", "date", "has_event", "fold"
    )


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 28 site-day features standardised with their mean and population std over all site-days."""
    ws = Workspace(spark, base_dir)
    days = sampling.features_array(ws.site_days(), WINDOW_BASE_FEATURES)
    days = materialise(days.select("site_id", "date", "features"), ws.output_path("tables", "site_day_features"))
    means, stds = sampling.feature_stats(days, len(WINDOW_BASE_FEATURES))
    return sampling.standardize(days, means, stds).select("site_id", "date", "z")
