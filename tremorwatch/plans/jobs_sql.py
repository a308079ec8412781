"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a plain SQL statement over the input tables registered as
views under their own names. They are written the direct way (full-partition
windows, range joins), which is fine for checking results on small tables.
Tests run them next to the Spark jobs and compare the rows.
"""

from __future__ import annotations

_MEAS = ("inj_flow", "inj_whp", "inj_temp", "prod_flow", "prod_whp", "prod_temp",
         "is_producing", "cum_volume", "cum_inj_energy")

_CLEAN = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _MEAS)
_FILL = ", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY recorded_at, seq "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({c} IGNORE NULLS) OVER "
    f"(PARTITION BY site_id ORDER BY recorded_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}"
    for c in _MEAS
)

# Readings: one row per seq among dated telemetry rows, NaN as NULL.
READINGS_CTE = f"""
readings AS (
  SELECT DISTINCT ON (seq) seq, site_id, recorded_at, ingested_at, {_CLEAN}
  FROM telemetry WHERE recorded_at IS NOT NULL
)"""

# Gap-filled readings and prepared readings (filled, then shutdowns removed).
PREPARED_CTE = READINGS_CTE + f""",
filled AS (SELECT seq, site_id, recorded_at, {_FILL} FROM readings),
prepared AS (
  SELECT * FROM filled f WHERE NOT EXISTS (
    SELECT 1 FROM shutdowns s WHERE (s.site_id IS NULL OR s.site_id = f.site_id)
      AND f.recorded_at BETWEEN s.start_ts AND s.end_ts)
)"""

# Current events: latest revision of each event unless it is rejected.
CURRENT_EVENTS_CTE = """
latest AS (
  SELECT DISTINCT ON (event_id) * FROM seismic_events ORDER BY event_id, revision DESC
),
current_events AS (
  SELECT event_id, revision, site_id, occurred_at, magnitude, upper(trim(mag_type)) AS mag_type,
         depth_km, east_km, north_km, status, published_at
  FROM latest WHERE coalesce(lower(trim(status)) <> 'rejected', true)
)"""


def training_events_cte(cut: float = 0.5, name: str = "training_events") -> str:
    return f"""
{name} AS (
  SELECT event_id, site_id, occurred_at, magnitude FROM current_events e
  WHERE site_id IS NOT NULL AND magnitude > {cut} AND NOT EXISTS (
    SELECT 1 FROM shutdowns s WHERE (s.site_id IS NULL OR s.site_id = e.site_id)
      AND e.occurred_at BETWEEN s.start_ts AND s.end_ts)
)"""


def _std(c: str) -> str:
    return f"CASE WHEN count({c}) = 1 THEN 0.0 ELSE stddev_samp({c}) END"


# Daily rollup of prepared readings.
DAILY_CTE = """,
daily AS (
  SELECT site_id, CAST(recorded_at AS DATE) AS date,
    avg(inj_flow) AS inj_flow_mean, max(inj_flow) AS inj_flow_max, {s_if} AS inj_flow_std,
    avg(inj_whp) AS inj_whp_mean, max(inj_whp) AS inj_whp_max, {s_iw} AS inj_whp_std,
    avg(prod_flow) AS prod_flow_mean, max(prod_flow) AS prod_flow_max, {s_pf} AS prod_flow_std,
    avg(prod_whp) AS prod_whp_mean, max(prod_whp) AS prod_whp_max, {s_pw} AS prod_whp_std,
    avg(inj_temp) AS inj_temp_mean, max(inj_temp) AS inj_temp_max,
    avg(prod_temp) AS prod_temp_mean, max(prod_temp) AS prod_temp_max,
    avg(is_producing) AS is_producing_mean
  FROM prepared GROUP BY ALL
)""".format(s_if=_std("inj_flow"), s_iw=_std("inj_whp"), s_pf=_std("prod_flow"), s_pw=_std("prod_whp"))

_ROLLUP = ("inj_flow_mean, inj_flow_max, inj_flow_std, inj_whp_mean, inj_whp_max, inj_whp_std, "
           "prod_flow_mean, prod_flow_max, prod_flow_std, prod_whp_mean, prod_whp_max, prod_whp_std, "
           "inj_temp_mean, inj_temp_max, prod_temp_mean, prod_temp_max, is_producing_mean")

_W7 = "OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
_WL = "OVER (PARTITION BY site_id ORDER BY date)"

# The 28 window-model features per site-day, before the zero fill.
DAY_FEATURES_CTE = f""",
daym AS (
  SELECT *, inj_whp_mean - prod_whp_mean AS pressure_diff, inj_flow_mean - prod_flow_mean AS flow_imbalance,
         prod_temp_mean - inj_temp_mean AS temp_diff FROM daily
),
dayf AS (
  SELECT site_id, date, {_ROLLUP}, pressure_diff, flow_imbalance, temp_diff,
    max(inj_whp_max) {_W7} AS inj_whp_max_7d_max, avg(inj_whp_max) {_W7} AS inj_whp_max_7d_mean,
    max(flow_imbalance) {_W7} AS flow_imbalance_7d_max, avg(flow_imbalance) {_W7} AS flow_imbalance_7d_mean,
    max(pressure_diff) {_W7} AS pressure_diff_7d_max, avg(pressure_diff) {_W7} AS pressure_diff_7d_mean,
    inj_whp_mean - lag(inj_whp_mean) {_WL} AS inj_whp_change,
    inj_flow_mean - lag(inj_flow_mean) {_WL} AS inj_flow_change
  FROM daym
)"""

_WINDOW_FEATURES = (_ROLLUP + ", pressure_diff, flow_imbalance, temp_diff, inj_whp_max_7d_max, "
                    "inj_whp_max_7d_mean, flow_imbalance_7d_max, flow_imbalance_7d_mean, pressure_diff_7d_max, "
                    "pressure_diff_7d_mean, inj_whp_change, inj_flow_change").split(", ")
_ZERO = ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in _WINDOW_FEATURES)


def labelled_days_cte(cut: float = 0.5) -> str:
    return f""",{training_events_cte(cut, 'tev')},
hit_days AS (
  SELECT DISTINCT site_id, CAST(CAST(occurred_at AS DATE) - CAST(k AS INTEGER) AS DATE) AS date FROM tev, range(0, 3) t(k)
),
labelled AS (
  SELECT d.site_id, d.date, {_ZERO}, CASE WHEN h.site_id IS NULL THEN 0 ELSE 1 END AS has_event
  FROM dayf d LEFT JOIN hit_days h ON h.site_id = d.site_id AND h.date = d.date
)"""


def _with(*parts: str) -> str:
    return "WITH " + "".join(parts)


FILL_GAPS_SQL = _with(PREPARED_CTE) + " SELECT * FROM filled"
EXCLUDE_SHUTDOWNS_SQL = _with(PREPARED_CTE) + " SELECT * FROM prepared"
ORDER_READINGS_SQL = _with(READINGS_CTE) + """
SELECT seq, site_id, recorded_at,
  row_number() OVER (PARTITION BY site_id ORDER BY recorded_at, seq) AS row_index FROM readings"""
READING_METRICS_SQL = _with(PREPARED_CTE) + """
SELECT seq, site_id, recorded_at, inj_whp - prod_whp AS pressure_diff, inj_flow - prod_flow AS flow_imbalance,
  prod_temp - inj_temp AS temp_diff, inj_flow * inj_whp AS hydraulic_power FROM prepared"""
_RL = "OVER (PARTITION BY site_id ORDER BY recorded_at, seq)"
READING_CHANGES_SQL = _with(PREPARED_CTE) + f"""
SELECT seq, site_id, recorded_at, inj_whp - lag(inj_whp) {_RL} AS inj_whp_change,
  inj_flow - lag(inj_flow) {_RL} AS inj_flow_change FROM prepared"""
COUNTER_RATES_SQL = _with(PREPARED_CTE) + f"""
SELECT seq, site_id, recorded_at, cum_volume - lag(cum_volume) {_RL} AS volume_rate,
  cum_inj_energy - lag(cum_inj_energy) {_RL} AS energy_rate FROM prepared"""


def _roll(n: int) -> str:
    return f"OVER (PARTITION BY site_id ORDER BY recorded_at, seq ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


_ROLL_COLS = ", ".join(
    f"avg(inj_whp) {_roll(n)} AS inj_whp_mean_{h}, stddev_samp(inj_whp) {_roll(n)} AS inj_whp_std_{h}, "
    f"max(inj_whp) {_roll(n)} AS inj_whp_max_{h}, avg(inj_flow) {_roll(n)} AS inj_flow_mean_{h}, "
    f"stddev_samp(inj_flow) {_roll(n)} AS inj_flow_std_{h}"
    for n, h in ((12, "1h"), (72, "6h"), (288, "24h"), (576, "48h"))
)
ROLLING_READING_STATS_SQL = _with(PREPARED_CTE) + f" SELECT seq, site_id, {_ROLL_COLS} FROM prepared"

DAILY_ROLLUP_SQL = _with(PREPARED_CTE, DAILY_CTE) + " SELECT * FROM daily"
ROLLING_DAILY_STATS_SQL = _with(PREPARED_CTE, DAILY_CTE, DAY_FEATURES_CTE) + """
SELECT site_id, date, inj_whp_max_7d_max, inj_whp_max_7d_mean, flow_imbalance_7d_max, flow_imbalance_7d_mean,
  pressure_diff_7d_max, pressure_diff_7d_mean FROM dayf"""
DAILY_CHANGES_SQL = _with(PREPARED_CTE, DAILY_CTE, DAY_FEATURES_CTE) + (
    " SELECT site_id, date, inj_whp_change, inj_flow_change FROM dayf")
SITE_DAY_LABELS_SQL = _with(PREPARED_CTE, ",", CURRENT_EVENTS_CTE, DAILY_CTE, DAY_FEATURES_CTE,
                            labelled_days_cte(0.5)) + " SELECT * FROM labelled"
STREAMED_SITE_DAY_LABELS_SQL = f"SELECT site_id, date, inj_whp_max, pressure_diff, flow_imbalance, has_event FROM ({SITE_DAY_LABELS_SQL})"
LABEL_DAYS_SQL = _with(PREPARED_CTE, ",", CURRENT_EVENTS_CTE, DAILY_CTE, DAY_FEATURES_CTE,
                       labelled_days_cte(0.5)) + " SELECT site_id, date, has_event FROM labelled"
SIGNIFICANT_EVENTS_SQL = _with(CURRENT_EVENTS_CTE, ",", training_events_cte(0.5)) + " SELECT * FROM training_events"
INGEST_TELEMETRY_SQL = _with(READINGS_CTE) + " SELECT * FROM readings"
INGEST_SEISMIC_CATALOGUE_SQL = _with(CURRENT_EVENTS_CTE) + " SELECT * FROM current_events"
LABEL_READINGS_SQL = _with(PREPARED_CTE, ",", CURRENT_EVENTS_CTE, ",", training_events_cte(0.5)) + """
SELECT p.seq, p.site_id, p.recorded_at, EXISTS (
  SELECT 1 FROM training_events e WHERE e.site_id = p.site_id
    AND e.occurred_at BETWEEN p.recorded_at AND p.recorded_at + INTERVAL 48 HOUR) AS near_event
FROM prepared p"""
PRE_EVENT_READINGS_SQL = _with(PREPARED_CTE, ",", CURRENT_EVENTS_CTE, ",", training_events_cte(0.5)) + """
SELECT e.event_id, p.seq, p.site_id, e.occurred_at, p.recorded_at
FROM training_events e JOIN prepared p ON p.site_id = e.site_id
  AND p.recorded_at >= e.occurred_at - INTERVAL 48 HOUR AND p.recorded_at < e.occurred_at"""

# ------------------------------------------------------- stored scores

_COUNTS = """count(*) FILTER (WHERE label = 1 AND probability >= {t}) AS tp,
  count(*) FILTER (WHERE label = 0 AND probability >= {t}) AS fp,
  count(*) FILTER (WHERE label = 1 AND probability < {t}) AS fn,
  count(*) FILTER (WHERE label = 0 AND probability < {t}) AS tn"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a}) / ({b}) END"


CONFUSION_MATRIX_SQL = f"SELECT run_id, {_COUNTS.format(t=0.3)} FROM holdout_scores GROUP BY run_id"
CLASSIFICATION_METRICS_SQL = f"""
WITH c AS (SELECT run_id, {_COUNTS.format(t=0.3)} FROM holdout_scores GROUP BY run_id),
m AS (SELECT run_id, tp + fp + fn + tn AS n, tp + fn AS positives, tp, fp, fn, tn,
        {_div('tp + tn', 'tp + fp + fn + tn')} AS accuracy, {_div('tp', 'tp + fp')} AS precision,
        {_div('tp', 'tp + fn')} AS recall, {_div('tp + fn', 'tp + fp + fn + tn')} AS base_rate FROM c)
SELECT run_id, n, positives, accuracy, precision, recall,
  {_div('2 * precision * recall', 'precision + recall')} AS f1, base_rate,
  {_div('precision', 'base_rate')} AS enrichment FROM m"""
FOLD_METRICS_SQL = f"""
WITH c AS (SELECT run_id, fold, {_COUNTS.format(t=0.3)} FROM holdout_scores WHERE fold IS NOT NULL GROUP BY ALL),
m AS (SELECT *, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall FROM c)
SELECT run_id, fold, tp, fp, fn, precision, recall, {_div('2 * precision * recall', 'precision + recall')} AS f1 FROM m"""
FOLD_METRICS_LONG_SQL = f"""
WITH f AS ({FOLD_METRICS_SQL})
SELECT run_id, fold, 'precision' AS metric, precision AS score FROM f
UNION ALL SELECT run_id, fold, 'recall', recall FROM f
UNION ALL SELECT run_id, fold, 'f1', f1 FROM f"""
THRESHOLD_SWEEP_SQL = f"""
WITH g AS (SELECT unnest([0.05, 0.1, 0.15, 0.2, 0.25, 0.3]::DOUBLE[]) AS threshold),
c AS (SELECT run_id, threshold,
  count(*) FILTER (WHERE label = 1 AND probability >= threshold) AS tp,
  count(*) FILTER (WHERE label = 0 AND probability >= threshold) AS fp,
  count(*) FILTER (WHERE label = 1 AND probability < threshold) AS fn,
  count(*) FILTER (WHERE label = 0 AND probability < threshold) AS tn
  FROM holdout_scores, g GROUP BY ALL),
m AS (SELECT *, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall FROM c)
SELECT run_id, threshold, tp, fp, fn, tn, precision, recall,
  {_div('2 * precision * recall', 'precision + recall')} AS f1 FROM m"""
BEST_THRESHOLD_SQL = f"""
WITH s AS ({THRESHOLD_SWEEP_SQL}),
b AS (SELECT run_id, arg_max(threshold, (f1, -threshold)) AS threshold, max(f1) AS f1 FROM s GROUP BY run_id)
SELECT run_id, CASE WHEN f1 > 0 THEN threshold ELSE 0.1 END AS threshold, CASE WHEN f1 > 0 THEN f1 ELSE 0.0 END AS f1
FROM b"""
POSITIVE_SCORE_SUMMARY_SQL = """
SELECT run_id, count(*) AS n_positive, min(probability) AS min_probability, max(probability) AS max_probability,
  avg(probability) AS mean_probability FROM holdout_scores WHERE label = 1 GROUP BY run_id"""
SCORE_PERCENTILE_SQL = """
WITH p AS (
  SELECT score_id, run_id, probability,
    100.0 * (count(*) OVER (PARTITION BY run_id) - count(*) OVER (PARTITION BY run_id ORDER BY probability
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / count(*) OVER (PARTITION BY run_id) AS percentile
  FROM holdout_scores)
SELECT *, CASE WHEN percentile < 2 THEN 'RED' WHEN percentile < 10 THEN 'YELLOW' ELSE 'GREEN' END AS ml_level FROM p"""
WARNING_FLAG_SQL = """
SELECT score_id, probability, CASE WHEN probability >= 0.6 THEN 2 WHEN probability >= 0.3 THEN 1 ELSE 0 END AS warning_flag,
  CASE WHEN probability >= 0.6 THEN 'severe' WHEN probability >= 0.3 THEN 'warning' ELSE 'low risk' END AS risk
FROM holdout_scores"""

# ------------------------------------------------------------- reports

_R2 = "round_even(avg({c}) * 100, 0) / 100"
_ACTIVE = "(coalesce(inj_flow > 0, false) OR coalesce(prod_flow > 0, false))"
MONTHLY_ACTIVITY_SQL = _with(READINGS_CTE) + f"""
SELECT site_id, CAST(date_trunc('month', recorded_at) AS DATE) AS month,
  {_R2.format(c='inj_flow')} AS inj_flow_mean, {_R2.format(c='inj_whp')} AS inj_whp_mean,
  {_R2.format(c='prod_flow')} AS prod_flow_mean, {_R2.format(c='is_producing')} AS is_producing_mean
FROM readings GROUP BY ALL"""
LOW_FLOW_MONTHS_SQL = f"SELECT * FROM ({MONTHLY_ACTIVITY_SQL}) WHERE inj_flow_mean < 1"
INACTIVE_MONTHS_SQL = _with(READINGS_CTE) + f"""
SELECT * FROM (SELECT site_id, CAST(date_trunc('month', recorded_at) AS DATE) AS month, count(*) AS n_readings,
  avg(CASE WHEN {_ACTIVE} THEN 1.0 ELSE 0.0 END) AS active_share FROM readings GROUP BY ALL) WHERE active_share < 0.1"""
INACTIVE_SPAN_SQL = f"""
SELECT site_id, count(*) AS n_months, min(month) AS first_month, max(month) AS last_month
FROM ({INACTIVE_MONTHS_SQL}) GROUP BY site_id"""
SHUTDOWN_REPORT_SQL = _with(READINGS_CTE) + f""",
m AS (SELECT site_id, CAST(date_trunc('month', recorded_at) AS DATE) AS month, count(*) AS n,
  min(recorded_at) AS first_at, max(recorded_at) AS last_at, {_R2.format(c='inj_flow')} AS flow,
  avg(CASE WHEN {_ACTIVE} THEN 1.0 ELSE 0.0 END) AS share FROM readings GROUP BY ALL)
SELECT site_id, sum(n)::BIGINT AS n_readings, min(first_at) AS first_at, max(last_at) AS last_at, count(*) AS n_months,
  count(*) FILTER (WHERE flow < 1) AS low_flow_months, count(*) FILTER (WHERE share < 0.1) AS inactive_months,
  min(month) FILTER (WHERE share < 0.1) AS first_inactive, max(month) FILTER (WHERE share < 0.1) AS last_inactive
FROM m GROUP BY site_id"""
_EVENTS_KEPT = """
kept AS (SELECT * FROM current_events e WHERE NOT EXISTS (
  SELECT 1 FROM shutdowns s WHERE (s.site_id IS NULL OR s.site_id = e.site_id)
    AND e.occurred_at BETWEEN s.start_ts AND s.end_ts))"""
YEARLY_EVENT_COUNTS_SQL = _with(CURRENT_EVENTS_CTE, ",", _EVENTS_KEPT) + """
SELECT CAST(year(occurred_at) AS INTEGER) AS year, count(*) AS n_events,
  count(*) FILTER (WHERE site_id IS NOT NULL AND magnitude > 0.5) AS n_significant FROM kept GROUP BY 1"""
EXCLUSION_AUDIT_SQL = _with(PREPARED_CTE, ",", CURRENT_EVENTS_CTE, ",", _EVENTS_KEPT) + """
SELECT 'telemetry' AS source, (SELECT count(*) FROM readings) AS rows_before,
  (SELECT count(*) FROM readings) - (SELECT count(*) FROM prepared) AS rows_removed,
  (SELECT count(*) FROM prepared) AS rows_left, CAST(NULL AS BIGINT) AS significant_left
UNION ALL
SELECT 'seismic_events', (SELECT count(*) FROM current_events),
  (SELECT count(*) FROM current_events) - (SELECT count(*) FROM kept), (SELECT count(*) FROM kept),
  (SELECT count(*) FROM kept WHERE site_id IS NOT NULL AND magnitude > 0.5)"""
DATASET_PROFILE_SQL = _with(CURRENT_EVENTS_CTE, ",", training_events_cte(0.5)) + """,
t AS (SELECT site_id, count(*) AS n_rows, count(DISTINCT seq) FILTER (WHERE recorded_at IS NOT NULL) AS n_readings,
  count(DISTINCT seq) FILTER (WHERE recorded_at IS NULL) AS n_undated, min(recorded_at) AS first_at,
  max(recorded_at) AS last_at FROM telemetry GROUP BY site_id)
SELECT t.*, (SELECT count(*) FROM current_events c WHERE c.site_id = t.site_id) AS n_events,
  (SELECT count(*) FROM training_events e WHERE e.site_id = t.site_id) AS n_significant FROM t"""
READING_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM telemetry),
shared AS (SELECT site_id, recorded_at, count(*) AS k FROM d WHERE recorded_at IS NOT NULL GROUP BY ALL)
SELECT site_id, (SELECT count(*) FROM telemetry t WHERE t.site_id = d.site_id) AS n_rows,
  (SELECT count(*) FROM telemetry t WHERE t.site_id = d.site_id) - count(*) AS n_repeats,
  count(*) FILTER (WHERE recorded_at IS NULL) AS n_undated,
  coalesce((SELECT sum(k) FROM shared s WHERE s.site_id = d.site_id AND k >= 2), 0)::BIGINT AS n_same_time,
  count(*) FILTER (WHERE ingested_at > recorded_at + INTERVAL 1 HOUR) AS n_late,
  count(*) FILTER (WHERE isnan(inj_flow) OR isnan(inj_whp) OR isnan(inj_temp) OR isnan(prod_flow) OR isnan(prod_whp)
    OR isnan(prod_temp) OR isnan(is_producing) OR isnan(cum_volume) OR isnan(cum_inj_energy)) AS n_nan,
  count(*) FILTER (WHERE inj_flow IS NULL OR isnan(inj_flow)) AS null_inj_flow,
  count(*) FILTER (WHERE inj_whp IS NULL OR isnan(inj_whp)) AS null_inj_whp,
  count(*) FILTER (WHERE prod_flow IS NULL OR isnan(prod_flow)) AS null_prod_flow,
  count(*) FILTER (WHERE prod_whp IS NULL OR isnan(prod_whp)) AS null_prod_whp
FROM d GROUP BY site_id"""
_GAPS_CTE = """,
tm AS (SELECT DISTINCT site_id, recorded_at FROM readings),
st AS (SELECT site_id, lag(recorded_at) OVER (PARTITION BY site_id ORDER BY recorded_at) AS gap_start,
  recorded_at AS gap_end FROM tm),
g AS (SELECT site_id, gap_start, gap_end, epoch_us(gap_end) / 1e6 - epoch_us(gap_start) / 1e6 AS gap_seconds
  FROM st WHERE gap_start IS NOT NULL),
c AS (SELECT site_id, arg_max(gap_seconds, (n, -gap_seconds)) AS cadence_seconds
  FROM (SELECT site_id, gap_seconds, count(*) AS n FROM g GROUP BY ALL) GROUP BY site_id),
gaps AS (SELECT g.site_id, gap_start, gap_end, gap_seconds, cadence_seconds FROM g JOIN c USING (site_id)
WHERE gap_seconds > 3 * cadence_seconds)"""
TELEMETRY_GAPS_SQL = _with(READINGS_CTE, _GAPS_CTE) + " SELECT * FROM gaps"
MONTHLY_FLUID_BALANCE_SQL = _with(PREPARED_CTE, _GAPS_CTE) + """,
f AS (SELECT *, lag(recorded_at) OVER w AS before, lag(cum_volume) OVER w AS metered FROM filled WINDOW w AS (PARTITION BY site_id ORDER BY recorded_at, seq)),
v AS (SELECT f.*, CASE WHEN before IS NULL OR gap_end IS NOT NULL THEN 0 ELSE (epoch_us(recorded_at) - epoch_us(before)) / 1e9 END AS ks
  FROM f LEFT JOIN gaps ON gaps.site_id = f.site_id AND gap_end = recorded_at AND gap_start = before),
m AS (SELECT site_id, CAST(date_trunc('month', recorded_at) AS DATE) AS month, sum(inj_flow * ks) AS injected_m3, sum(prod_flow * ks) AS produced_m3,
  sum(CASE WHEN cum_volume < metered THEN cum_volume ELSE cum_volume - coalesce(metered, cum_volume) END) AS metered_m3,
  count(*) FILTER (WHERE cum_volume < metered) AS n_resets FROM v GROUP BY ALL)
SELECT site_id, month, injected_m3, produced_m3, sum(injected_m3 - produced_m3) OVER (PARTITION BY site_id ORDER BY month) AS net_total_m3,
  metered_m3, n_resets FROM m"""
IDLE_SPELLS_SQL = _with(READINGS_CTE) + f""",
days AS (SELECT site_id, CAST(recorded_at AS DATE) AS date, avg(CASE WHEN {_ACTIVE} THEN 1.0 ELSE 0.0 END) AS share
  FROM readings GROUP BY ALL),
idle AS (SELECT site_id, date, date - CAST(row_number() OVER (PARTITION BY site_id ORDER BY date) AS INTEGER) AS grp
  FROM days WHERE share < 0.1),
sp AS (SELECT site_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days
  FROM idle GROUP BY site_id, grp)
SELECT sp.*, EXISTS (SELECT 1 FROM shutdowns s WHERE (s.site_id IS NULL OR s.site_id = sp.site_id)
  AND CAST(s.start_ts AS DATE) <= sp.end_date AND CAST(s.end_ts AS DATE) >= sp.start_date) AS listed
FROM sp WHERE n_days >= 3"""
_COUNTERS = ("cum_volume", "cum_inj_energy")
_SLOT_VALUES = ", ".join(f"arg_max({c}, (recorded_at, seq)) FILTER (WHERE {c} IS NOT NULL) AS {c}" if c in _COUNTERS else f"avg({c}) AS {c}" for c in _MEAS)
REGULAR_READINGS_SQL = _with(READINGS_CTE) + f""",
s AS (SELECT site_id, time_bucket(INTERVAL 5 MINUTE, recorded_at) AS recorded_at, count(*) AS n, {_SLOT_VALUES} FROM readings GROUP BY 1, 2),
grid AS (SELECT site_id, unnest(generate_series(min(recorded_at), max(recorded_at), INTERVAL 5 MINUTE)) AS recorded_at FROM s GROUP BY site_id),
slots AS (SELECT *, 0 AS seq FROM grid LEFT JOIN s USING (site_id, recorded_at))
SELECT site_id, recorded_at AS slot_start, coalesce(n, 0) AS n_readings, {_FILL} FROM slots"""
METRIC_SERIES_SQL = _with(READINGS_CTE) + """
SELECT seq, site_id, recorded_at, metric, value FROM readings
UNPIVOT INCLUDE NULLS (value FOR metric IN (inj_flow, inj_whp, inj_temp, prod_flow, prod_whp, prod_temp,
  is_producing, cum_volume, cum_inj_energy))"""
SITE_EVENT_RATES_SQL = _with(PREPARED_CTE, ",", CURRENT_EVENTS_CTE, ",", training_events_cte(0.5)) + """,
r AS (SELECT site_id, count(DISTINCT CAST(recorded_at AS DATE)) AS n_days,
  (SELECT count(*) FROM training_events e WHERE e.site_id = p.site_id) AS n_events FROM prepared p GROUP BY site_id)
SELECT site_id, n_days, n_events, n_events / n_days AS rate,
  CAST(row_number() OVER (ORDER BY n_events / n_days DESC, site_id) AS INTEGER) AS rank
FROM r ORDER BY rate DESC, site_id LIMIT 10"""
EVENT_CLUSTERS_SQL = _with(CURRENT_EVENTS_CTE, ",", training_events_cte(0.5)) + """,
o AS (SELECT *, CASE WHEN lag(occurred_at) OVER w IS NULL OR occurred_at > lag(occurred_at) OVER w + INTERVAL 48 HOUR
  THEN 1 ELSE 0 END AS s FROM training_events WINDOW w AS (PARTITION BY site_id ORDER BY occurred_at, event_id)),
g AS (SELECT *, sum(s) OVER (PARTITION BY site_id ORDER BY occurred_at, event_id) AS grp FROM o)
SELECT event_id, site_id, min(event_id) OVER c AS cluster_id, count(*) OVER c AS cluster_size,
  min(occurred_at) OVER c AS cluster_start, max(occurred_at) OVER c AS cluster_end
FROM g WINDOW c AS (PARTITION BY site_id, grp)"""
PRECURSOR_CONTRAST_SQL = _with(PREPARED_CTE, ",", CURRENT_EVENTS_CTE, ",", training_events_cte(0.5)) + """,
f AS (SELECT p.*, EXISTS (SELECT 1 FROM training_events e WHERE e.site_id = p.site_id
  AND p.recorded_at >= e.occurred_at - INTERVAL 48 HOUR AND p.recorded_at < e.occurred_at) AS pre FROM prepared p),
a AS (SELECT site_id, count(*) FILTER (WHERE pre) AS n_pre, count(*) FILTER (WHERE NOT pre) AS n_base,
  avg(inj_whp) FILTER (WHERE pre) AS pre_inj_whp_mean, avg(inj_whp) FILTER (WHERE NOT pre) AS base_inj_whp_mean,
  avg(inj_flow) FILTER (WHERE pre) AS pre_inj_flow_mean, avg(inj_flow) FILTER (WHERE NOT pre) AS base_inj_flow_mean
  FROM f GROUP BY site_id)
SELECT *, CASE WHEN base_inj_whp_mean = 0 THEN NULL ELSE pre_inj_whp_mean / base_inj_whp_mean END AS whp_lift,
  CASE WHEN base_inj_flow_mean = 0 THEN NULL ELSE pre_inj_flow_mean / base_inj_flow_mean END AS flow_lift
FROM a WHERE n_pre > 0"""

# -------------------------------------------------------- rules and alerts

LATEST_READING_SQL = _with(READINGS_CTE) + """,
o AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY recorded_at DESC, seq DESC) AS k FROM readings)
SELECT a.site_id, a.seq, a.recorded_at, a.inj_whp, a.inj_flow, a.prod_whp, a.prod_flow,
  a.inj_whp - b.inj_whp AS inj_whp_change, a.inj_flow - b.inj_flow AS inj_flow_change
FROM o a LEFT JOIN o b ON b.site_id = a.site_id AND b.k = 2 WHERE a.k = 1"""

_RULES_CTE = """,
ch AS (SELECT *, inj_whp - lag(inj_whp) OVER w AS inj_whp_change, inj_flow - lag(inj_flow) OVER w AS inj_flow_change
  FROM prepared WINDOW w AS (PARTITION BY site_id ORDER BY recorded_at, seq)),
rr AS (SELECT *, lower(trim(param)) AS p, row_number() OVER (PARTITION BY site_id, lower(trim(param))
  ORDER BY updated_at DESC, rule_id DESC) AS k FROM alert_rules),
rules AS (SELECT site_id, p AS param, yellow, red FROM rr WHERE k = 1),
params AS (SELECT * FROM (VALUES ('inj_whp', 1), ('inj_flow', 2), ('pressure_diff', 3), ('flow_imbalance', 4),
  ('inj_whp_change_rate', 5), ('inj_flow_change_rate', 6)) t(param, ord)),
lng AS (SELECT c.seq, c.site_id, c.recorded_at, p.param, p.ord, CASE p.param WHEN 'inj_whp' THEN inj_whp
  WHEN 'inj_flow' THEN inj_flow WHEN 'pressure_diff' THEN inj_whp - prod_whp WHEN 'flow_imbalance' THEN inj_flow - prod_flow
  WHEN 'inj_whp_change_rate' THEN abs(inj_whp_change) ELSE abs(inj_flow_change) END AS v FROM ch c, params p),
j AS (SELECT l.*, CASE WHEN o.param IS NOT NULL THEN o.yellow ELSE d.yellow END AS y,
  CASE WHEN o.param IS NOT NULL THEN o.red ELSE d.red END AS r
  FROM lng l LEFT JOIN rules o ON o.site_id = l.site_id AND o.param = l.param
  LEFT JOIN rules d ON d.site_id IS NULL AND d.param = l.param),
lv AS (SELECT seq, site_id, recorded_at, CASE WHEN bool_or(coalesce(v > r, false)) THEN 'RED'
  WHEN bool_or(coalesce(v > y, false)) THEN 'YELLOW' ELSE 'GREEN' END AS level FROM j GROUP BY ALL)"""

CHECK_RULES_SQL = _with(PREPARED_CTE, _RULES_CTE) + " SELECT * FROM lv"


def _msg(lim: str) -> str:
    return (f"printf('%s: %.2f > %.2f', j.param, round_even(v * 100, 0) / 100, round_even({lim} * 100, 0) / 100)")


RULE_VIOLATIONS_SQL = _with(PREPARED_CTE, _RULES_CTE) + f"""
SELECT lv.seq, lv.site_id, lv.level,
  CASE WHEN lv.level = 'RED' THEN list({_msg('r')} ORDER BY ord) FILTER (WHERE v > r)
       ELSE list({_msg('y')} ORDER BY ord) FILTER (WHERE v > y) END AS violations
FROM lv JOIN j USING (seq) WHERE lv.level <> 'GREEN' GROUP BY lv.seq, lv.site_id, lv.level"""

RULE_BACKTEST_SQL = _with(PREPARED_CTE, ",", CURRENT_EVENTS_CTE, ",", training_events_cte(0.5), _RULES_CTE) + """,
lab AS (SELECT lv.*, EXISTS (SELECT 1 FROM training_events e WHERE e.site_id = lv.site_id
  AND e.occurred_at BETWEEN lv.recorded_at AND lv.recorded_at + INTERVAL 48 HOUR) AS near FROM lv),
s AS (SELECT site_id, count(*) AS n_readings, count(*) FILTER (WHERE level IN ('RED', 'YELLOW')) AS alerts,
  count(*) FILTER (WHERE level = 'RED') AS red_alerts,
  count(*) FILTER (WHERE level IN ('RED', 'YELLOW') AND near) AS alerts_hit FROM lab GROUP BY site_id),
ev AS (SELECT site_id, count(*) AS events, count(*) FILTER (WHERE EXISTS (SELECT 1 FROM lv WHERE lv.site_id = e.site_id
  AND lv.level IN ('RED', 'YELLOW') AND lv.recorded_at BETWEEN e.occurred_at - INTERVAL 48 HOUR AND e.occurred_at))
  AS events_warned FROM training_events e GROUP BY site_id)
SELECT s.*, coalesce(ev.events, 0) AS events, coalesce(ev.events_warned, 0) AS events_warned,
  CASE WHEN alerts = 0 THEN NULL ELSE alerts_hit / alerts END AS precision,
  CASE WHEN coalesce(ev.events, 0) = 0 THEN NULL ELSE ev.events_warned / ev.events END AS recall
FROM s LEFT JOIN ev USING (site_id)"""

WARNING_LEAD_TIMES_SQL = _with(PREPARED_CTE, ",", CURRENT_EVENTS_CTE, ",", training_events_cte(0.5), _RULES_CTE) + """,
m AS (SELECT e.event_id, e.site_id, e.occurred_at, count(lv.seq) AS n_readings, count(*) FILTER (WHERE level IN ('RED', 'YELLOW')) AS n_alerts,
  min(lv.recorded_at) FILTER (WHERE level IN ('RED', 'YELLOW')) AS first_alert_at, min(lv.recorded_at) FILTER (WHERE level = 'RED') AS first_red_at
  FROM training_events e LEFT JOIN lv ON lv.site_id = e.site_id AND lv.recorded_at BETWEEN e.occurred_at - INTERVAL 48 HOUR AND e.occurred_at
  GROUP BY e.event_id, e.site_id, e.occurred_at)
SELECT *, (epoch_us(occurred_at) - epoch_us(first_alert_at)) / 3.6e9 AS lead_hours, (epoch_us(occurred_at) - epoch_us(first_red_at)) / 3.6e9 AS red_lead_hours FROM m"""

SITE_MODEL_DRIFT_SQL = """
WITH recent AS (SELECT run_id, site_id, arg_max(probability, (scored_at, live_id)) AS p FROM live_scores
  WHERE probability IS NOT NULL AND NOT isnan(probability) GROUP BY run_id, site_id, sample_date),
train AS (SELECT run_id, site_id, probability AS p FROM holdout_scores WHERE probability IS NOT NULL AND NOT isnan(probability)),
g AS (SELECT DISTINCT run_id, site_id FROM live_scores),
r AS (SELECT run_id, site_id, count(*) AS n_recent, avg(p) AS mean_recent FROM recent GROUP BY ALL),
t AS (SELECT run_id, site_id, count(*) AS n_train, avg(p) AS mean_train FROM train GROUP BY ALL),
x AS (SELECT * FROM recent UNION SELECT * FROM train),
d AS (SELECT x.run_id, x.site_id, max(abs((SELECT count(*) FROM recent a WHERE a.run_id = x.run_id AND a.site_id = x.site_id AND a.p <= x.p) / n_recent
  - (SELECT count(*) FROM train b WHERE b.run_id = x.run_id AND b.site_id = x.site_id AND b.p <= x.p) / n_train)) AS ks
  FROM x JOIN r USING (run_id, site_id) JOIN t USING (run_id, site_id) GROUP BY ALL)
SELECT run_id, site_id, coalesce(n_recent, 0) AS n_recent, coalesce(n_train, 0) AS n_train, mean_recent, mean_train, ks,
  ks > 1.358 * sqrt((n_recent + n_train) / (n_recent * n_train)) AS drifted
FROM g LEFT JOIN r USING (run_id, site_id) LEFT JOIN t USING (run_id, site_id) LEFT JOIN d USING (run_id, site_id)"""

_PROFILE_CTE = """,
st AS (SELECT *, lag(recorded_at) OVER w AS prev_t, abs(inj_whp - lag(inj_whp) OVER w) AS dw,
  abs(inj_flow - lag(inj_flow) OVER w) AS df FROM prepared WINDOW w AS (PARTITION BY site_id ORDER BY recorded_at, seq)),
profile AS (
  SELECT e.event_id, e.site_id, e.occurred_at, e.magnitude, count(*) AS n_readings, max(inj_whp) AS inj_whp_max,
    avg(inj_whp) AS inj_whp_mean, max(inj_flow) AS inj_flow_max, avg(inj_flow) AS inj_flow_mean,
    max(inj_whp - prod_whp) AS pressure_diff, max(inj_flow - prod_flow) AS flow_imbalance,
    max(dw) FILTER (WHERE prev_t >= e.occurred_at - INTERVAL 48 HOUR) AS inj_whp_change,
    max(df) FILTER (WHERE prev_t >= e.occurred_at - INTERVAL 48 HOUR) AS inj_flow_change
  FROM training_events e JOIN st p ON p.site_id = e.site_id
    AND p.recorded_at >= e.occurred_at - INTERVAL 48 HOUR AND p.recorded_at < e.occurred_at
  GROUP BY e.event_id, e.site_id, e.occurred_at, e.magnitude)"""

PRE_EVENT_PROFILE_SQL = _with(PREPARED_CTE, ",", CURRENT_EVENTS_CTE, ",", training_events_cte(0.5),
                              _PROFILE_CTE) + " SELECT * FROM profile"
EVENT_THRESHOLDS_SQL = _with(PREPARED_CTE, ",", CURRENT_EVENTS_CTE, ",", training_events_cte(0.5), _PROFILE_CTE) + """,
lng AS (
  SELECT site_id, 'inj_whp' AS param, 1 AS rule_order, inj_whp_max AS v, 'MPa' AS unit FROM profile
  UNION ALL SELECT site_id, 'inj_flow', 2, inj_flow_max, 'L/s' FROM profile
  UNION ALL SELECT site_id, 'pressure_diff', 3, pressure_diff, 'MPa' FROM profile
  UNION ALL SELECT site_id, 'flow_imbalance', 4, flow_imbalance, 'L/s' FROM profile
  UNION ALL SELECT site_id, 'inj_whp_change_rate', 5, inj_whp_change, 'MPa/5min' FROM profile
  UNION ALL SELECT site_id, 'inj_flow_change_rate', 6, inj_flow_change, 'L/s/5min' FROM profile)
SELECT site_id, param, CAST(rule_order AS INTEGER) AS rule_order, quantile_cont(v, 0.5) AS yellow,
  quantile_cont(v, 0.75) AS red, unit FROM lng WHERE v IS NOT NULL GROUP BY site_id, param, rule_order, unit"""

_W7B = "OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
_ONE_DAY_FEATURES = (_ROLLUP + ", pressure_diff_mean, pressure_diff_max, flow_imbalance_mean, temp_diff_mean, "
                     "inj_whp_max_7d_max, inj_whp_max_7d_mean, inj_flow_max_7d_max, inj_flow_max_7d_mean, "
                     "pressure_diff_max_7d_max, pressure_diff_max_7d_mean, inj_whp_change, inj_flow_change").split(", ")
ONE_DAY_CTE = f""",
od0 AS (SELECT *, inj_whp_mean - prod_whp_mean AS pressure_diff_mean, inj_whp_max - prod_whp_max AS pressure_diff_max,
  inj_flow_mean - prod_flow_mean AS flow_imbalance_mean, prod_temp_mean - inj_temp_mean AS temp_diff_mean FROM daily),
od1 AS (SELECT *, max(inj_whp_max) {_W7B} AS inj_whp_max_7d_max, avg(inj_whp_max) {_W7B} AS inj_whp_max_7d_mean,
  max(inj_flow_max) {_W7B} AS inj_flow_max_7d_max, avg(inj_flow_max) {_W7B} AS inj_flow_max_7d_mean,
  max(pressure_diff_max) {_W7B} AS pressure_diff_max_7d_max, avg(pressure_diff_max) {_W7B} AS pressure_diff_max_7d_mean,
  inj_whp_mean - lag(inj_whp_mean) {_WL} AS inj_whp_change, inj_flow_mean - lag(inj_flow_mean) {_WL} AS inj_flow_change
  FROM od0),
oday AS (SELECT site_id, date, {", ".join(f"coalesce({c}, 0.0) AS {c}" for c in _ONE_DAY_FEATURES)} FROM od1)"""

DAILY_THRESHOLDS_SQL = _with(PREPARED_CTE, ",", CURRENT_EVENTS_CTE, ",", training_events_cte(0.5, "tev"),
                             DAILY_CTE, ONE_DAY_CTE) + """,
hit AS (SELECT DISTINCT site_id, CAST(CAST(occurred_at AS DATE) - CAST(k AS INTEGER) AS DATE) AS date
  FROM tev, range(0, 3) t(k)),
pos AS (SELECT o.* FROM oday o JOIN hit h USING (site_id, date)),
lng AS (SELECT site_id, 'inj_whp_max' AS param, inj_whp_max AS v, 'MPa' AS unit FROM pos
  UNION ALL SELECT site_id, 'inj_flow_max', inj_flow_max, 'L/s' FROM pos
  UNION ALL SELECT site_id, 'pressure_diff_max', pressure_diff_max, 'MPa' FROM pos)
SELECT site_id, param, quantile_cont(v, 0.5) AS yellow, quantile_cont(v, 0.75) AS red, unit
FROM lng GROUP BY site_id, param, unit"""

# ---------------------------------------------------------------- uploads

_FORMATS = ("%d/%m/%Y %H:%M:%S", "%d/%m/%Y %H:%M", "%d/%m/%Y", "%m/%d/%Y %H:%M:%S", "%m/%d/%Y %H:%M", "%m/%d/%Y",
            "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M", "%Y-%m-%d")


def parse_time_sql(col: str) -> str:
    """DuckDB expression parsing operator-typed text the way the jobs do."""
    tries = ", ".join(f"try_strptime(trim({col}), '{f}')" for f in _FORMATS)
    return f"CAST(coalesce({tries}) AS TIMESTAMP)"


PARSE_MIXED_TIMESTAMPS_SQL = f"""
SELECT upload_id, line_no, recorded_at AS raw, {parse_time_sql('recorded_at')} AS parsed,
  {parse_time_sql('recorded_at')} IS NOT NULL AS ok FROM upload_lines"""
INGEST_UPLOADS_SQL = f"""
SELECT upload_id, line_no, site_id, {parse_time_sql('recorded_at')} AS recorded_at, inj_flow, inj_whp, prod_flow,
  prod_whp, inj_temp, prod_temp, is_producing, operator_note FROM upload_lines
WHERE {parse_time_sql('recorded_at')} IS NOT NULL"""
UPLOAD_QUALITY_REPORT_SQL = f"""
WITH p AS (SELECT upload_id, line_no, {parse_time_sql('recorded_at')} AS t FROM upload_lines),
q AS (SELECT *, lag(t) OVER (PARTITION BY upload_id ORDER BY line_no) AS prev,
  count(*) OVER (PARTITION BY upload_id, t) AS k FROM p WHERE t IS NOT NULL),
a AS (SELECT upload_id, count(*) AS n_lines, count(t) AS n_parsed, count(*) - count(t) AS n_unparsed FROM p GROUP BY 1),
b AS (SELECT upload_id, count(DISTINCT CAST(t AS DATE)) AS n_dates, min(t) AS first_at, max(t) AS last_at,
  count(*) FILTER (WHERE k > 1) AS n_shared_times, count(*) FILTER (WHERE t < prev) AS n_out_of_order FROM q GROUP BY 1)
SELECT a.upload_id, n_lines, n_parsed, n_unparsed, coalesce(n_dates, 0) AS n_dates, first_at, last_at,
  coalesce(n_shared_times, 0) AS n_shared_times, coalesce(n_out_of_order, 0) AS n_out_of_order
FROM a LEFT JOIN b USING (upload_id)"""
PREDICTABLE_DATES_SQL = f"""
WITH d AS (SELECT DISTINCT upload_id, CAST({parse_time_sql('recorded_at')} AS DATE) AS date FROM upload_lines
  WHERE {parse_time_sql('recorded_at')} IS NOT NULL)
SELECT upload_id, date FROM (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY date) AS k FROM d) WHERE k > 2"""
