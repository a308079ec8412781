"""Daily features: the per-site, per-day rollup and the trailing statistics on it.

A site's daily table has at most one row per calendar day, so windows
partitioned by site over it stay small however many readings a site logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.config import DAILY_FEATURES, ROLLUP_COLUMNS, ROLLUP_STATS, WINDOW_BASE_FEATURES
from tremorwatch.functions.columns import finite_or_zero


def _stat(col: str, stat: str) -> Column:
    c = F.col(col)
    if stat == "mean":
        return F.avg(c)
    if stat == "max":
        return F.max(c)
    # Sample std; a single value has spread 0, no values give NULL.
    return F.when(F.count(c) == 1, F.lit(0.0)).otherwise(F.stddev_samp(c))


def daily_rollup(prepared: DataFrame, keys: Sequence[str] = ("site_id",), time_col: str = "recorded_at") -> DataFrame:
    """One row per site and calendar day with readings: mean, max and sample std of
    flows and pressures, mean and max of temperatures, mean producing share.

    The grouped aggregate is computed partially on the map side, so a busy
    site-day never reaches a reducer as raw rows.
    """
    aggs = [_stat(c, s).alias(f"{c}_{s}") for c, stats in ROLLUP_STATS for s in stats]
    return prepared.groupBy(*keys, F.to_date(time_col).alias("date")).agg(*aggs)


def _site_days(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def add_trailing_days(daily: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("site_id",), days: int = 7) -> DataFrame:
    """``<c>_7d_max`` and ``<c>_7d_mean`` over this day and up to six earlier days with data."""
    frame = _site_days(keys).rowsBetween(-(days - 1), 0)
    return daily.withColumns(
        {
            **{f"{c}_{days}d_max": F.max(c).over(frame) for c in cols},
            **{f"{c}_{days}d_mean": F.avg(c).over(frame) for c in cols},
        }
    )


def add_daily_changes(daily: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Day mean minus the previous day-with-data's mean, for injection pressure and flow."""
    w = _site_days(keys)
    return daily.withColumns(
        {
            "inj_whp_change": F.col("inj_whp_mean") - F.lag("inj_whp_mean", 1).over(w),
            "inj_flow_change": F.col("inj_flow_mean") - F.lag("inj_flow_mean", 1).over(w),
        }
    )


def with_window_metrics(daily: DataFrame) -> DataFrame:
    return daily.withColumns(
        {
            "pressure_diff": F.col("inj_whp_mean") - F.col("prod_whp_mean"),
            "flow_imbalance": F.col("inj_flow_mean") - F.col("prod_flow_mean"),
            "temp_diff": F.col("prod_temp_mean") - F.col("inj_temp_mean"),
        }
    )


def rolling_daily_stats(daily: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Trailing seven-day max and mean of peak pressure, flow imbalance and pressure difference."""
    out = add_trailing_days(with_window_metrics(daily), ("inj_whp_max", "flow_imbalance", "pressure_diff"), keys)
    cols = [f"{c}_7d_{s}" for c in ("inj_whp_max", "flow_imbalance", "pressure_diff") for s in ("max", "mean")]
    return out.select(*keys, "date", *cols)


def daily_changes(daily: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    return add_daily_changes(daily, keys).select(*keys, "date", "inj_whp_change", "inj_flow_change")


def window_day_features(daily: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """The 28 daily features of the window model, NULLs as 0, in model order."""
    out = with_window_metrics(daily)
    out = add_trailing_days(out, ("inj_whp_max", "flow_imbalance", "pressure_diff"), keys)
    out = add_daily_changes(out, keys)
    return out.select(*keys, "date", *[finite_or_zero(c).alias(c) for c in WINDOW_BASE_FEATURES])


def one_day_features(daily: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """The 29 features of the one-day model (peak pressure difference is a difference of maxima)."""
    out = daily.withColumns(
        {
            "pressure_diff_mean": F.col("inj_whp_mean") - F.col("prod_whp_mean"),
            "pressure_diff_max": F.col("inj_whp_max") - F.col("prod_whp_max"),
            "flow_imbalance_mean": F.col("inj_flow_mean") - F.col("prod_flow_mean"),
            "temp_diff_mean": F.col("prod_temp_mean") - F.col("inj_temp_mean"),
        }
    )
    out = add_trailing_days(out, ("inj_whp_max", "inj_flow_max", "pressure_diff_max"), keys)
    out = add_daily_changes(out, keys)
    return out.select(*keys, "date", *[finite_or_zero(c).alias(c) for c in DAILY_FEATURES])


def stack_windows(day_features: DataFrame, feature_cols: Sequence[str], label_col: str | None = "has_event",
                  keys: Sequence[str] = ("site_id",), n_days: int = 3) -> DataFrame:
    """Samples of ``n_days`` consecutive days-with-data per site: features of the
    oldest day first, then the next, ending with the day itself; the label is
    the last day's. A site's first ``n_days - 1`` days give no sample."""
    w = _site_days(keys)
    arr = F.array(*[F.col(c).cast("double") for c in feature_cols])
    out = day_features.withColumn("_f", arr)
    lagged = [F.lag("_f", k).over(w) for k in range(n_days - 1, 0, -1)]
    out = out.withColumn("_lags", F.array(*lagged))
    out = out.filter(~F.exists("_lags", lambda a: a.isNull()))
    feats = F.concat(*[F.col("_lags")[i] for i in range(n_days - 1)], F.col("_f"))
    cols = [*keys, "date", feats.alias("features")]
    if label_col:
        cols.append(label_col)
    return out.select(*cols)


__all__ = [
    "daily_rollup", "rolling_daily_stats", "daily_changes", "window_day_features",
    "one_day_features", "stack_windows", "ROLLUP_COLUMNS",
]
