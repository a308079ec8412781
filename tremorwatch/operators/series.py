"""Long per-site time series on Spark without single-task windows.

A window partitioned by site alone sends a whole site to one task, and one
busy site may hold a large share of all readings. The operators here cut each
site's series into pieces that Spark can spread:

* ``series_pass`` fills gaps and numbers rows through fixed-width *time
  buckets*: a small per-bucket table carries each bucket's last values and row
  counts forward, and a window over ``(site, bucket)`` finishes the job.
* ``with_lookback`` cuts the numbered series into *row blocks* and copies the
  last rows of each block into the next, so lags and trailing row windows can
  be computed per ``(site, block)`` and read only whole-window rows.
* ``flag_in_periods`` marks times inside closed periods through an equi-join on
  the calendar date instead of a nested-loop range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.functions.columns import time_bucket

# Width of the time buckets that split a site's series (seconds).
BUCKET_SECONDS = 3600
# Rows per block for lag and trailing-window work; must exceed the look-back.
BLOCK_ROWS = 16384


def period_days(periods: DataFrame, site_col: str | None) -> DataFrame:
    """One row per (site, date) or (date) a period touches, with its spans as an array."""
    keys = [site_col] if site_col else []
    day = F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"), F.expr("interval 1 day")))
    spans = periods.select(*keys, "start_ts", "end_ts", day.alias("_pdate"))
    return spans.groupBy(*keys, "_pdate").agg(
        F.collect_set(F.struct(F.col("start_ts").alias("s"), F.col("end_ts").alias("e"))).alias(
            "_spans_site" if site_col else "_spans_field"
        )
    )


def flag_in_periods(df: DataFrame, time_col: str, periods: DataFrame, out: str,
                    site_col: str = "site_id") -> DataFrame:
    """Add boolean ``out``: some period with NULL site (field-wide) or the row's
    site has ``start_ts <= time <= end_ts``. Rows are never repeated."""
    p = periods.filter(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    field = period_days(p.filter(F.col("site_id").isNull()), None)
    own = period_days(
        p.filter(F.col("site_id").isNotNull()).withColumnRenamed("site_id", "_psite"), "_psite"
    ).withColumnRenamed("_pdate", "_pdate_s")
    t = F.col(time_col)

    def inside(arr: str) -> Column:
        return F.coalesce(F.exists(F.col(arr), lambda s: (s["s"] <= t) & (t <= s["e"])), F.lit(False))

    out_df = (
        df.withColumn("_pdate", F.to_date(t))
        .join(field, "_pdate", "left")
        .join(own, (F.col(site_col) == F.col("_psite")) & (F.col("_pdate") == F.col("_pdate_s")), "left")
        .withColumn(out, inside("_spans_field") | inside("_spans_site"))
    )
    return out_df.drop("_pdate", "_pdate_s", "_psite", "_spans_field", "_spans_site")


def exclude_periods(df: DataFrame, time_col: str, periods: DataFrame, site_col: str = "site_id") -> DataFrame:
    """Rows of ``df`` whose time lies in no period of their site or of the whole field."""
    return (
        flag_in_periods(df, time_col, periods, "_in_period", site_col)
        .filter(~F.col("_in_period"))
        .drop("_in_period")
    )


def series_pass(
    df: DataFrame,
    fill_cols: Sequence[str] = (),
    keys: Sequence[str] = ("site_id",),
    time_col: str = "recorded_at",
    tie_col: str = "seq",
    keep_col: str | None = None,
    index_col: str | None = "row_index",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Gap filling and dense row numbering of every series in one shuffle.

    Each column of ``fill_cols`` takes the latest earlier non-NULL value of its
    series in ``(time, tie)`` order, and leading NULLs take the series' first
    non-NULL value; a column NULL throughout stays NULL. ``index_col`` numbers
    the rows where ``keep_col`` is true (all rows without it) 1, 2, 3, ...
    with no gaps; other rows get the index of the latest kept row before them.
    """
    order = F.struct(F.col(time_col), F.col(tie_col))
    kept = F.col(keep_col) if keep_col else F.lit(True)
    base = df.withColumn("_b", time_bucket(time_col, bucket_seconds))
    if fill_cols:  # a bucket's values take more room than its rows, so rows are brought together first, once for both uses
        base = base.where(" and ".join(f"{key} is not null" for key in [*keys, "_b"])).repartition(*keys, "_b")

    aggs = [F.count_if(kept).alias("_nk")]
    for c in fill_cols:
        present = F.when(F.col(c).isNotNull(), order)
        aggs.append(F.max_by(F.col(c), present).alias(f"_last_{c}"))
        aggs.append(F.min_by(F.col(c), present).alias(f"_first_{c}"))
    per_bucket = base.groupBy(*keys, "_b").agg(*aggs)

    wb = Window.partitionBy(*keys).orderBy("_b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    whole = wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = per_bucket.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_nk").over(before), F.lit(0)).alias("_off"),
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in fill_cols],
        *[F.first(f"_first_{c}", ignorenulls=True).over(whole).alias(f"_head_{c}") for c in fill_cols],
    )

    wr = Window.partitionBy(*keys, "_b").orderBy(F.col(time_col), F.col(tie_col))
    running = wr.rowsBetween(Window.unboundedPreceding, 0)
    joined = base.join(carried, [*keys, "_b"], "inner")
    cols = []
    for name in df.columns:
        if name in fill_cols:
            cols.append(
                F.coalesce(
                    F.col(name),
                    F.last(name, ignorenulls=True).over(running),
                    F.col(f"_carry_{name}"),
                    F.col(f"_head_{name}"),
                ).alias(name)
            )
        else:
            cols.append(F.col(name))
    if index_col:
        cols.append((F.col("_off") + F.sum(kept.cast("long")).over(running)).alias(index_col))
    return joined.select(*cols)


def with_lookback(df: DataFrame, index_col: str, lookback: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign rows to blocks of ``block_rows`` consecutive positions and copy the
    last ``lookback`` rows of every block into the next one as context.

    Adds ``_blk`` and ``_ctx`` (true for a copy). A window partitioned by
    ``(keys, _blk)`` and ordered by ``index_col`` then sees, for every
    non-context row, at least ``lookback`` earlier rows of its series.
    """
    if lookback >= block_rows:
        raise ValueError("look-back must be shorter than a block")
    pos = F.col(index_col) - 1
    blk = F.floor(pos / F.lit(block_rows)).cast("long")
    own = F.struct(blk.alias("_blk"), F.lit(False).alias("_ctx"))
    copy = F.struct((blk + 1).alias("_blk"), F.lit(True).alias("_ctx"))
    tail = F.pmod(pos, F.lit(block_rows)) >= F.lit(block_rows - lookback)
    slots = F.when(tail, F.array(own, copy)).otherwise(F.array(own))
    return df.withColumn("_slot", F.explode(slots)).select("*", "_slot._blk", "_slot._ctx").drop("_slot")


def block_window(keys: Sequence[str], index_col: str) -> Window:
    return Window.partitionBy(*keys, "_blk").orderBy(index_col)


def add_steps(df: DataFrame, w: Window, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``out = col - lag(col)`` for each ``(col, out)`` over window ``w``."""
    return df.withColumns({out: F.col(c) - F.lag(c, 1).over(w) for c, out in pairs})


def add_nested_rolling(
    df: DataFrame,
    w: Window,
    col: str,
    horizons: Sequence[tuple[int, str]],
    stats: Sequence[str] = ("mean", "std", "max"),
) -> DataFrame:
    """Trailing mean, sample std and max of ``col`` over the last n rows for
    nested horizons (each a multiple of the previous one).

    Only the smallest horizon is aggregated by a sliding frame; every larger
    one merges ``lag``ged copies of the one below (pooled count, mean and sum
    of squared deviations), so the cost per row does not grow with n.
    Columns are ``<col>_<stat>_<suffix>``; windows are partial at the start of
    a series, a mean of no values is NULL and a std of under two is NULL.
    """
    sizes = [n for n, _ in horizons]
    for small, big in zip(sizes, sizes[1:]):
        if big % small:
            raise ValueError("horizons must nest")
    first = sizes[0]
    frame = w.rowsBetween(-(first - 1), 0)
    n0 = f"_{col}_n0"
    m0 = f"_{col}_mean0"
    s0 = f"_{col}_m20"
    x0 = f"_{col}_max0"
    out = df.withColumns(
        {
            n0: F.count(col).over(frame),
            m0: F.avg(col).over(frame),
            s0: F.var_pop(col).over(frame) * F.count(col).over(frame),
            x0: F.max(col).over(frame),
        }
    )
    levels = [(n0, m0, s0, x0)]
    for level, size in enumerate(sizes[1:], start=1):
        pn, pm, ps, px = levels[-1]
        step = sizes[level - 1]
        parts = size // step
        lagged = [
            tuple(F.lag(c, j * step).over(w) if j else F.col(c) for c in (pn, pm, ps, px))
            for j in range(parts)
        ]
        names = tuple(f"_{col}_{k}{level}" for k in ("n", "mean", "m2", "max"))
        tmp = {}
        for j, (ln, lm, ls, lx) in enumerate(lagged):
            tmp[f"_{col}_p{level}_{j}_n"] = F.coalesce(ln, F.lit(0))
            tmp[f"_{col}_p{level}_{j}_m"] = lm
            tmp[f"_{col}_p{level}_{j}_s"] = ls
            tmp[f"_{col}_p{level}_{j}_x"] = lx
        out = out.withColumns(tmp)
        pn_cols = [F.col(f"_{col}_p{level}_{j}_n") for j in range(parts)]
        total = sum(pn_cols[1:], pn_cols[0])
        weighted = [
            F.coalesce(F.col(f"_{col}_p{level}_{j}_n") * F.col(f"_{col}_p{level}_{j}_m"), F.lit(0.0))
            for j in range(parts)
        ]
        out = out.withColumn(names[0], total)
        out = out.withColumn(
            names[1], F.when(F.col(names[0]) > 0, sum(weighted[1:], weighted[0]) / F.col(names[0]))
        )
        spread = [
            F.coalesce(
                F.col(f"_{col}_p{level}_{j}_s")
                + F.col(f"_{col}_p{level}_{j}_n")
                * F.pow(F.col(f"_{col}_p{level}_{j}_m") - F.col(names[1]), 2),
                F.lit(0.0),
            )
            for j in range(parts)
        ]
        out = out.withColumn(names[2], F.when(F.col(names[0]) > 0, sum(spread[1:], spread[0])))
        out = out.withColumn(names[3], F.greatest(*[F.col(f"_{col}_p{level}_{j}_x") for j in range(parts)]))
        out = out.drop(*tmp.keys())
        levels.append(names)

    result = {}
    for (n, m, s, x), (_, suffix) in zip(levels, horizons):
        if "mean" in stats:
            result[f"{col}_mean_{suffix}"] = F.when(F.col(n) > 0, F.col(m))
        if "std" in stats:
            result[f"{col}_std_{suffix}"] = F.when(
                F.col(n) >= 2, F.sqrt(F.greatest(F.col(s), F.lit(0.0)) / (F.col(n) - 1))
            )
        if "max" in stats:
            result[f"{col}_max_{suffix}"] = F.col(x)
    out = out.withColumns(result)
    return out.drop(*[c for lvl in levels for c in lvl])
