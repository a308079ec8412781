"""Reading-level preparation and features.

*Readings* are the clean telemetry rows. *Prepared readings* are readings
after gap filling and after removing readings taken inside shutdown periods;
every reading feature is computed over prepared readings in each site's
``(recorded_at, seq)`` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.config import MEASUREMENTS, READING_FEATURES, READING_HORIZONS
from tremorwatch.functions.columns import finite_or_zero
from tremorwatch.operators import series

PREPARED_COLUMNS = ("seq", "site_id", "recorded_at") + MEASUREMENTS
LONGEST_HORIZON = max(n for n, _ in READING_HORIZONS)


def fill_gaps(readings: DataFrame, cols=MEASUREMENTS) -> DataFrame:
    """Carry each site's last non-NULL value forward, and its first one back over leading gaps."""
    return series.series_pass(
        readings.select(*PREPARED_COLUMNS), fill_cols=cols, index_col=None
    )


def prepare_readings(readings: DataFrame, periods: DataFrame | None, with_index: bool = True) -> DataFrame:
    """Prepared readings: gap-filled over all readings, then shutdown readings removed.

    Filling, shutdown flagging and the dense ``row_index`` over the surviving
    readings happen in one pass, so the result is ready for row windows.
    """
    base = readings.select(*PREPARED_COLUMNS)
    if periods is not None:
        base = series.flag_in_periods(base, "recorded_at", periods, "_shut")
        keep = "_keep"
        base = base.withColumn(keep, ~F.col("_shut")).drop("_shut")
    else:
        keep = None
    out = series.series_pass(
        base, fill_cols=MEASUREMENTS, keep_col=keep, index_col="row_index" if with_index else None
    )
    if keep:
        out = out.filter(F.col(keep)).drop(keep)
    return out


def order_readings(readings: DataFrame) -> DataFrame:
    """Dense 1-based position of every reading in its site's ``(recorded_at, seq)`` order."""
    return series.series_pass(readings.select("seq", "site_id", "recorded_at"), index_col="row_index")


def reading_metrics(prepared: DataFrame) -> DataFrame:
    """Row-wise pressure difference, flow imbalance, temperature difference and hydraulic power."""
    return prepared.select(
        "seq", "site_id", "recorded_at",
        (F.col("inj_whp") - F.col("prod_whp")).alias("pressure_diff"),
        (F.col("inj_flow") - F.col("prod_flow")).alias("flow_imbalance"),
        (F.col("prod_temp") - F.col("inj_temp")).alias("temp_diff"),
        (F.col("inj_flow") * F.col("inj_whp")).alias("hydraulic_power"),
    )


STEP_PAIRS = (
    ("inj_whp", "inj_whp_change"),
    ("inj_flow", "inj_flow_change"),
    ("cum_volume", "volume_rate"),
    ("cum_inj_energy", "energy_rate"),
)


def with_steps(prepared: DataFrame, pairs=STEP_PAIRS, keep_prev_time: bool = False) -> DataFrame:
    """Add ``value - previous value`` for each pair, the previous prepared reading of the site.

    Needs ``row_index``. Blocks carry one context row, so the shuffle is by
    ``(site, block)`` and a busy site is spread over many tasks.
    """
    blocks = series.with_lookback(prepared, "row_index", lookback=1)
    w = series.block_window(["site_id"], "row_index")
    out = series.add_steps(blocks, w, pairs)
    if keep_prev_time:
        out = out.withColumn("prev_recorded_at", F.lag("recorded_at", 1).over(w))
    return out.filter(~F.col("_ctx")).drop("_blk", "_ctx")


def reading_changes(prepared: DataFrame) -> DataFrame:
    out = with_steps(prepared, STEP_PAIRS[:2])
    return out.select("seq", "site_id", "recorded_at", "inj_whp_change", "inj_flow_change")


def counter_rates(prepared: DataFrame) -> DataFrame:
    out = with_steps(prepared, STEP_PAIRS[2:])
    return out.select("seq", "site_id", "recorded_at", "volume_rate", "energy_rate")


COUNTERS = ("cum_volume", "cum_inj_energy")


def regular_readings(readings: DataFrame, minutes: int = 5) -> DataFrame:
    """Every site's readings on one grid of slots, from its first reading's slot to its last one's, without holes.

    A slot has the mean of its values and the last value of each counter; a slot without a value takes the latest earlier one,
    and leading slots the first. Row windows over the result span fixed times, whatever the sensors' own cadence.
    """
    def last(c: str) -> Column:
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("recorded_at", "seq")))

    values = [(last(c) if c in COUNTERS else F.avg(c)).alias(c) for c in MEASUREMENTS]
    slot = F.window("recorded_at", f"{minutes} minutes")["start"].alias("slot_start")
    together = readings.select("site_id", "seq", "recorded_at", *MEASUREMENTS, slot).repartition("site_id", "slot_start")  # sums take more room than the rows
    slots = together.groupBy("site_id", "slot_start") \
        .agg(F.count("*").alias("n_readings"), *values)
    # No slot comes twice, so there are no ties; naming the count there lets both steps of the filling share one shuffle.
    filled = series.series_pass(slots, MEASUREMENTS, time_col="slot_start", tie_col="n_readings")
    # Slots without readings far outnumber the others, so they are made last, each from the slot before it, and never shuffled.
    before = F.lag(F.struct("slot_start", *MEASUREMENTS)).over(series.block_window(["site_id"], "row_index"))
    known = series.with_lookback(filled, "row_index", lookback=1).withColumn("_before", before).where(~F.col("_ctx"))
    step = F.make_dt_interval(mins=F.lit(minutes))
    since = F.coalesce(F.col("_before.slot_start") + step, F.col("slot_start"))
    whole = known.withColumn("_slot", F.explode(F.sequence(since, F.col("slot_start"), step)))
    own = F.col("_slot") == F.col("slot_start")
    return whole.select("site_id", F.col("_slot").alias("slot_start"), F.when(own, F.col("n_readings")).otherwise(0).alias("n_readings"),
                        *[F.when(own, F.col(c)).otherwise(F.col(f"_before.{c}")).alias(c) for c in MEASUREMENTS])


def _rolling(prepared: DataFrame, with_steps_too: bool) -> DataFrame:
    blocks = series.with_lookback(prepared, "row_index", lookback=LONGEST_HORIZON - 1)
    w = series.block_window(["site_id"], "row_index")
    out = series.add_nested_rolling(blocks, w, "inj_whp", READING_HORIZONS, ("mean", "std", "max"))
    out = series.add_nested_rolling(out, w, "inj_flow", READING_HORIZONS, ("mean", "std"))
    if with_steps_too:
        out = series.add_steps(out, w, STEP_PAIRS)
    return out.filter(~F.col("_ctx")).drop("_blk", "_ctx")


def rolling_reading_stats(prepared: DataFrame) -> DataFrame:
    """Trailing mean, sample std and max of ``inj_whp`` and mean and std of ``inj_flow``
    over the last 12, 72, 288 and 576 prepared readings of each site."""
    out = _rolling(prepared, with_steps_too=False)
    cols = []
    for _, h in READING_HORIZONS:
        cols += [f"inj_whp_mean_{h}", f"inj_whp_std_{h}", f"inj_whp_max_{h}", f"inj_flow_mean_{h}", f"inj_flow_std_{h}"]
    return out.select("seq", "site_id", *cols)


def reading_features(prepared: DataFrame, zero_fill: bool = True) -> DataFrame:
    """The 32 reading-model features in model order, with NULL, NaN and infinities as 0."""
    out = _rolling(prepared, with_steps_too=True)
    out = out.withColumns(
        {
            "pressure_diff": F.col("inj_whp") - F.col("prod_whp"),
            "flow_imbalance": F.col("inj_flow") - F.col("prod_flow"),
            "temp_diff": F.col("prod_temp") - F.col("inj_temp"),
            "hydraulic_power": F.col("inj_flow") * F.col("inj_whp"),
        }
    )
    feats = [finite_or_zero(c).alias(c) if zero_fill else F.col(c) for c in READING_FEATURES]
    return out.select("seq", "site_id", "recorded_at", *feats)


def recent_readings(rows: DataFrame, count: int) -> DataFrame:
    """The newest days of each site that hold its last ``count`` readings.

    Readings per site and day are counted first, from two columns. The other columns are then read from the
    first day that any site needs, and a stored reading table skips the files before it.
    """
    days = rows.groupBy("site_id", F.to_date("recorded_at").alias("date")).agg(F.count("*").alias("n"))
    later = Window.partitionBy("site_id").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    needed = days.withColumn("_later", F.coalesce(F.sum("n").over(later), F.lit(0))).where(F.col("_later") < count)
    starts = needed.groupBy("site_id").agg(F.min("date").cast("timestamp_ntz").alias("_from"))
    first = starts.agg(F.min("_from").cast("string")).first()[0]
    if first is None:
        return rows.limit(0)
    return rows.where(F.col("recorded_at") >= F.lit(first).cast("timestamp_ntz")).join(F.broadcast(starts), "site_id").where("recorded_at >= _from").drop("_from")


LATEST_COLUMNS = ("inj_whp", "inj_flow", "prod_whp", "prod_flow")


def newest_readings(rows: DataFrame, count: int) -> DataFrame:
    """Each site's last ``count`` readings in ``(recorded_at, seq)`` order, with their place from the end as ``_place``.

    Copies of a reading share its place, and all stay. Spark applies the limit before it shuffles, so a task passes on
    only that many readings of a site, however busy the site is.
    """
    place = F.dense_rank().over(Window.partitionBy("site_id").orderBy(F.desc("recorded_at"), F.desc("seq")))
    return rows.withColumn("_place", place).where(F.col("_place") <= count)


def latest_reading(rows: DataFrame) -> DataFrame:
    """Each site's last reading in ``(recorded_at, seq)`` order with its pressure and flow steps from the one before it."""
    row = F.struct("recorded_at", "seq", *LATEST_COLUMNS)
    at = lambda place: F.max(F.when(F.col("_place") == place, row))
    out = newest_readings(recent_readings(rows, 2), 2).groupBy("site_id").agg(at(1).alias("_l"), at(2).alias("_p"))
    return out.select(
        "site_id",
        F.col("_l.seq").alias("seq"),
        F.col("_l.recorded_at").alias("recorded_at"),
        *[F.col(f"_l.{c}").alias(c) for c in LATEST_COLUMNS],
        (F.col("_l.inj_whp") - F.col("_p.inj_whp")).alias("inj_whp_change"),
        (F.col("_l.inj_flow") - F.col("_p.inj_flow")).alias("inj_flow_change"),
    )


def latest_features(rows: DataFrame) -> DataFrame:
    """Reading features (zero-filled) of each site's last reading, computed over
    readings as they are: no gap filling and no shutdown removal.

    Only the last ``LONGEST_HORIZON`` rows of a site can reach its last
    reading's windows, so older days are dropped before rows are numbered, and
    older rows before the row windows.
    """
    indexed = series.series_pass(recent_readings(rows.select(*PREPARED_COLUMNS), LONGEST_HORIZON), index_col="row_index")
    last = indexed.groupBy("site_id").agg(F.max("row_index").alias("_last"))
    tail = indexed.join(last, "site_id").filter(
        F.col("row_index") > F.col("_last") - LONGEST_HORIZON
    )
    feats = _rolling(tail, with_steps_too=True).filter(F.col("row_index") == F.col("_last"))
    feats = feats.withColumns(
        {
            "pressure_diff": F.col("inj_whp") - F.col("prod_whp"),
            "flow_imbalance": F.col("inj_flow") - F.col("prod_flow"),
            "temp_diff": F.col("prod_temp") - F.col("inj_temp"),
            "hydraulic_power": F.col("inj_flow") * F.col("inj_whp"),
        }
    )
    feats = feats.select("seq", "site_id", "recorded_at", *[finite_or_zero(c).alias(c) for c in READING_FEATURES])
    return feats.withColumn("features", F.array(*[F.col(c) for c in READING_FEATURES]))
