"""Data-quality and activity reports over readings and events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.config import MEASUREMENTS, SIGNIFICANT_MAGNITUDE
from tremorwatch.functions.columns import ratio_or_null, round_half_even
from tremorwatch.operators import series
from tremorwatch.sources.telemetry import more_tasks, one_per_seq

MONTHLY_MEANS = ("inj_flow", "inj_whp", "prod_flow", "is_producing")


def _month(time_col: str = "recorded_at") -> Column:
    return F.trunc(F.to_date(time_col), "MM")


def active(flow_in: str = "inj_flow", flow_out: str = "prod_flow") -> Column:
    """A reading is active when either flow is above 0; a missing flow counts as not above 0."""
    return F.coalesce(F.col(flow_in) > 0, F.lit(False)) | F.coalesce(F.col(flow_out) > 0, F.lit(False))


def monthly_activity(readings: DataFrame) -> DataFrame:
    """Monthly means of injection flow and pressure, production flow and producing share, to two decimals."""
    return readings.groupBy("site_id", _month().alias("month")).agg(
        *[round_half_even(F.avg(c)).alias(f"{c}_mean") for c in MONTHLY_MEANS]
    )


def low_flow_months(monthly: DataFrame, below: float = 1.0) -> DataFrame:
    return monthly.filter(F.col("inj_flow_mean") < F.lit(below))


def monthly_activity_share(readings: DataFrame) -> DataFrame:
    return readings.groupBy("site_id", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(active().cast("double")).alias("active_share"),
    )


def inactive_months(readings: DataFrame, below: float = 0.1) -> DataFrame:
    return monthly_activity_share(readings).filter(F.col("active_share") < F.lit(below))


def inactive_span(inactive: DataFrame) -> DataFrame:
    return inactive.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_months"), F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )


def shutdown_report(readings: DataFrame, low_flow_below: float = 1.0, inactive_below: float = 0.1) -> DataFrame:
    """Per site: coverage, months of low injection and months with almost no activity, from one monthly aggregate."""
    monthly = readings.groupBy("site_id", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
        round_half_even(F.avg("inj_flow")).alias("flow"),
        F.avg(active().cast("double")).alias("share"),
    )
    low = F.col("flow") < F.lit(low_flow_below)
    idle = F.col("share") < F.lit(inactive_below)
    return monthly.groupBy("site_id").agg(
        F.sum("n").alias("n_readings"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.count(F.lit(1)).alias("n_months"),
        F.count_if(low).alias("low_flow_months"),
        F.count_if(idle).alias("inactive_months"),
        F.min(F.when(idle, F.col("month"))).alias("first_inactive"),
        F.max(F.when(idle, F.col("month"))).alias("last_inactive"),
    )


def yearly_event_counts(current: DataFrame, periods: DataFrame, magnitude: float = SIGNIFICANT_MAGNITUDE) -> DataFrame:
    kept = series.exclude_periods(current, "occurred_at", periods)
    significant = F.col("site_id").isNotNull() & (F.col("magnitude") > F.lit(magnitude))
    return kept.groupBy(F.year("occurred_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(significant).alias("n_significant")
    )


def exclusion_audit(readings: DataFrame, current: DataFrame, periods: DataFrame,
                    magnitude: float = SIGNIFICANT_MAGNITUDE) -> DataFrame:
    """Rows before and after shutdown removal for readings and current events."""
    rd = series.flag_in_periods(readings.select("site_id", "recorded_at"), "recorded_at", periods, "_in")
    tel = rd.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("_in")).alias("rows_removed")).select(
        F.lit("telemetry").alias("source"), "rows_before", "rows_removed",
        (F.col("rows_before") - F.col("rows_removed")).alias("rows_left"),
        F.lit(None).cast("long").alias("significant_left"),
    )
    ev = series.flag_in_periods(current.select("site_id", "occurred_at", "magnitude"), "occurred_at", periods, "_in")
    sig = ~F.col("_in") & F.col("site_id").isNotNull() & (F.col("magnitude") > F.lit(magnitude))
    evs = ev.agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("_in")).alias("rows_removed"),
        F.count_if(sig).alias("significant_left"),
    ).select(
        F.lit("seismic_events").alias("source"), "rows_before", "rows_removed",
        (F.col("rows_before") - F.col("rows_removed")).alias("rows_left"), "significant_left",
    )
    return tel.unionByName(evs)


def dataset_profile(raw: DataFrame, current: DataFrame, training: DataFrame) -> DataFrame:
    """Per site of the raw telemetry: raw, clean and undated counts, time range, event counts."""
    per_seq = raw.groupBy("site_id", "seq").agg(
        F.count(F.lit(1)).alias("_c"), F.max(F.col("recorded_at").isNotNull()).alias("_dated"),
        F.min("recorded_at").alias("_t"),
    )
    sites = per_seq.groupBy("site_id").agg(
        F.sum("_c").alias("n_rows"),
        F.count_if(F.col("_dated")).alias("n_readings"),
        F.count_if(~F.col("_dated")).alias("n_undated"),
        F.min("_t").alias("first_at"),
        F.max("_t").alias("last_at"),
    )
    n_events = current.filter(F.col("site_id").isNotNull()).groupBy("site_id").agg(F.count(F.lit(1)).alias("n_events"))
    n_sig = training.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_significant"))
    out = sites.join(n_events, "site_id", "left").join(n_sig, "site_id", "left")
    return out.select(
        "site_id", "n_rows", "n_readings", "n_undated", "first_at", "last_at",
        F.coalesce("n_events", F.lit(0)).alias("n_events"), F.coalesce("n_significant", F.lit(0)).alias("n_significant"),
    )


def reading_quality_report(raw: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Per site: repeated rows, undated rows, shared timestamps, late arrivals, NaN and missing values."""
    raw_counts = raw.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_rows"))
    tasks = more_tasks(raw)
    distinct = one_per_seq(raw, tasks)
    shared = (
        distinct.filter(F.col("recorded_at").isNotNull())
        .repartition(*tasks, "site_id", "recorded_at")
        .groupBy("site_id", "recorded_at")
        .agg(F.count(F.lit(1)).alias("_k"))
        .groupBy("site_id")
        .agg(F.sum(F.when(F.col("_k") >= 2, F.col("_k")).otherwise(F.lit(0))).alias("n_same_time"))
    )
    late = F.col("ingested_at") > F.col("recorded_at") + F.make_dt_interval(hours=F.lit(late_after_hours))
    any_nan = F.lit(False)
    for c in MEASUREMENTS:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))

    def missing(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(c)

    per_site = distinct.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("recorded_at").isNull()).alias("n_undated"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
        F.count_if(any_nan).alias("n_nan"),
        *[F.count_if(missing(c)).alias(f"null_{c}") for c in ("inj_flow", "inj_whp", "prod_flow", "prod_whp")],
    )
    out = raw_counts.join(per_site, "site_id").join(shared, "site_id", "left")
    return out.select(
        "site_id", "n_rows", (F.col("n_rows") - F.col("_distinct")).alias("n_repeats"), "n_undated",
        F.coalesce("n_same_time", F.lit(0)).alias("n_same_time"), "n_late", "n_nan",
        "null_inj_flow", "null_inj_whp", "null_prod_flow", "null_prod_whp",
    )


def telemetry_gaps(readings: DataFrame, factor: float = 3.0) -> DataFrame:
    """Steps between a site's consecutive distinct reading times longer than ``factor`` x its usual cadence.

    The cadence is the most frequent step (the smaller on ties). Consecutive
    times come from the bucketed row index and one-row block look-back, so a
    busy site is spread over many tasks.
    """
    times = readings.select("site_id", "recorded_at").distinct()
    indexed = series.series_pass(times, tie_col="recorded_at", index_col="row_index")
    blocks = series.with_lookback(indexed, "row_index", lookback=1)
    w = series.block_window(["site_id"], "row_index")
    steps = (
        blocks.withColumn("gap_start", F.lag("recorded_at", 1).over(w))
        .filter(~F.col("_ctx") & F.col("gap_start").isNotNull())
        .select(
            "site_id", "gap_start", F.col("recorded_at").alias("gap_end"),
            (F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("recorded_at")) / F.lit(1e6)).alias("gap_seconds"),
        )
    )
    cadence = (
        steps.groupBy("site_id", "gap_seconds").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("site_id")
        .agg(F.max_by("gap_seconds", F.struct(F.col("_n"), -F.col("gap_seconds"))).alias("cadence_seconds"))
    )
    return (
        steps.join(cadence, "site_id")
        .filter(F.col("gap_seconds") > F.lit(factor) * F.col("cadence_seconds"))
        .select("site_id", "gap_start", "gap_end", "gap_seconds", "cadence_seconds")
    )


def volume_steps(filled: DataFrame) -> DataFrame:
    """Per site, month and seconds since the previous reading: summed flows, metered volume and counter resets.

    ``filled`` are gap-filled readings with ``row_index``. A falling counter was reset, and its new value is the increase.
    """
    w = series.block_window(["site_id"], "row_index")
    before = F.lag("cum_volume").over(w)
    seconds = F.timestamp_diff("MICROSECOND", F.lag("recorded_at").over(w), F.col("recorded_at")) / F.lit(1e6)
    steps = series.with_lookback(filled, "row_index", lookback=1).withColumns({
        "step_seconds": seconds,
        "reset": F.coalesce(F.col("cum_volume") < before, F.lit(False)),
        "metered": F.when(F.col("cum_volume") < before, F.col("cum_volume")).otherwise(F.col("cum_volume") - F.coalesce(before, "cum_volume")),
    }).where(~F.col("_ctx"))
    return steps.groupBy("site_id", _month().alias("month"), "step_seconds").agg(
        F.count("*").alias("n"), F.sum("inj_flow").alias("inj_flow"), F.sum("prod_flow").alias("prod_flow"),
        F.sum("metered").alias("metered"), F.count_if("reset").alias("resets"),
    )


def monthly_fluid_balance(steps: DataFrame, factor: float = 3.0) -> DataFrame:
    """Volumes (m3) that each site injected and produced by month, their difference so far, and what the counter says.

    ``steps`` come from ``volume_steps``. Flows (L/s) count for the time since the previous reading, but not over logger
    outages: steps longer than ``factor`` times the site's usual one.
    """
    cadence = steps.where(F.col("step_seconds") > 0).groupBy("site_id", "step_seconds").agg(F.sum("n").alias("n")) \
        .groupBy("site_id").agg(F.max_by("step_seconds", F.struct(F.col("n"), -F.col("step_seconds"))).alias("cadence"))
    counted = F.when(F.col("step_seconds") <= F.lit(factor) * F.col("cadence"), F.col("step_seconds")).otherwise(0.0)
    months = steps.join(cadence, "site_id", "left").groupBy("site_id", "month").agg(
        F.sum(F.col("inj_flow") * counted / 1000).alias("injected_m3"), F.sum(F.col("prod_flow") * counted / 1000).alias("produced_m3"),
        F.sum("metered").alias("metered_m3"), F.sum("resets").alias("n_resets"),
    )
    net = F.sum(F.col("injected_m3") - F.col("produced_m3")).over(Window.partitionBy("site_id").orderBy("month"))
    return months.select("site_id", "month", "injected_m3", "produced_m3", net.alias("net_total_m3"), "metered_m3", "n_resets")


def idle_spells(readings: DataFrame, periods: DataFrame, below: float = 0.1, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive idle days per site, and whether a listed shutdown overlaps them."""
    days = readings.groupBy("site_id", F.to_date("recorded_at").alias("date")).agg(
        F.avg(active().cast("double")).alias("_share")
    )
    idle = days.filter(F.col("_share") < F.lit(below)).select("site_id", "date")
    w = Window.partitionBy("site_id").orderBy("date")
    idle = idle.withColumn("_grp", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    p = periods.filter(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    field = series.period_days(p.filter(F.col("site_id").isNull()), None).select(
        F.col("_pdate").alias("date"), F.lit(True).alias("_fw")
    )
    own = series.period_days(
        p.filter(F.col("site_id").isNotNull()).withColumnRenamed("site_id", "_psite"), "_psite"
    ).select(F.col("_psite").alias("site_id"), F.col("_pdate").alias("date"), F.lit(True).alias("_ow"))
    flagged = (
        idle.join(field, "date", "left")
        .join(own, ["site_id", "date"], "left")
        .withColumn("_cov", F.coalesce(F.col("_fw"), F.col("_ow"), F.lit(False)))
    )
    spells = flagged.groupBy("site_id", "_grp").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"), F.max("_cov").alias("listed"),
    )
    return spells.filter(F.col("n_days") >= min_days).select("site_id", "start_date", "end_date", "n_days", "listed")


def metric_series(readings: DataFrame) -> DataFrame:
    """Long form: one row per reading and measurement, NULL values kept."""
    return readings.select("seq", "site_id", "recorded_at", *MEASUREMENTS).unpivot(
        ["seq", "site_id", "recorded_at"], list(MEASUREMENTS), "metric", "value"
    )


def site_event_rates(prepared: DataFrame, training: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` sites by significant events per operating day (ties by site id)."""
    days = prepared.groupBy("site_id").agg(F.countDistinct(F.to_date("recorded_at")).alias("n_days"))
    events = training.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_events"))
    rates = days.join(events, "site_id", "left").select(
        "site_id", "n_days", F.coalesce("n_events", F.lit(0)).alias("n_events"),
    ).withColumn("rate", F.col("n_events") / F.col("n_days"))
    best = rates.orderBy(F.col("rate").desc(), F.col("site_id")).limit(top)
    w = Window.orderBy(F.col("rate").desc(), F.col("site_id"))
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def event_clusters(training: DataFrame, hours: int = 48) -> DataFrame:
    """Clusters of a site's events chained by gaps of at most ``hours``.

    In time order a new cluster starts wherever the gap to the previous event
    exceeds the link distance. Start markers are carried forward with the
    bucketed fill, so a site with many events is still spread over tasks.
    """
    ev = training.select("event_id", "site_id", "occurred_at")
    indexed = series.series_pass(ev, time_col="occurred_at", tie_col="event_id", index_col="row_index")
    blocks = series.with_lookback(indexed, "row_index", lookback=1)
    w = series.block_window(["site_id"], "row_index")
    prev = F.lag("occurred_at", 1).over(w)
    link = F.make_dt_interval(hours=F.lit(hours))
    starts = blocks.withColumn(
        "_start", F.when(prev.isNull() | (F.col("occurred_at") > prev + link), F.struct("occurred_at", "event_id"))
    ).filter(~F.col("_ctx")).select("event_id", "site_id", "occurred_at", "_start")
    chained = series.series_pass(starts, fill_cols=["_start"], time_col="occurred_at", tie_col="event_id",
                                 index_col=None)
    clusters = chained.groupBy("site_id", "_start").agg(
        F.min("event_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"),
        F.min("occurred_at").alias("cluster_start"), F.max("occurred_at").alias("cluster_end"),
    )
    return chained.join(clusters, ["site_id", "_start"]).select(
        "event_id", "site_id", "cluster_id", "cluster_size", "cluster_start", "cluster_end"
    )


def precursor_contrast(flagged: DataFrame, flag: str = "_pre") -> DataFrame:
    """Per site with pre-event readings: counts and mean injection pressure and flow inside and outside the slices."""
    pre = F.col(flag)
    out = flagged.groupBy("site_id").agg(
        F.count_if(pre).alias("n_pre"),
        F.count_if(~pre).alias("n_base"),
        F.avg(F.when(pre, F.col("inj_whp"))).alias("pre_inj_whp_mean"),
        F.avg(F.when(~pre, F.col("inj_whp"))).alias("base_inj_whp_mean"),
        F.avg(F.when(pre, F.col("inj_flow"))).alias("pre_inj_flow_mean"),
        F.avg(F.when(~pre, F.col("inj_flow"))).alias("base_inj_flow_mean"),
    )
    return out.filter(F.col("n_pre") > 0).withColumns(
        {
            "whp_lift": ratio_or_null(F.col("pre_inj_whp_mean"), F.col("base_inj_whp_mean")),
            "flow_lift": ratio_or_null(F.col("pre_inj_flow_mean"), F.col("base_inj_flow_mean")),
        }
    )
