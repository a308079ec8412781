"""Sample splits and scaling: stratified folds, the chronological split and standardisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.functions.columns import time_bucket

# Order-preserving buckets of the shuffle hash (top bits of a 64-bit hash).
HASH_BUCKET_BITS = 10


def _global_rank(df: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[Column]) -> DataFrame:
    """Dense 1-based rank of every row within ``group`` in ``order``, where ``bucket``
    is non-decreasing in that order. Counts per bucket give each bucket its
    offset, so only ``(group, bucket)`` is ever ranked in one task."""
    b = df.withColumn("_rb", bucket)
    counts = b.groupBy(*group, "_rb").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy("_rb")
    offsets = counts.select(
        *group, "_rb", F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    local = Window.partitionBy(*group, "_rb").orderBy(*order)
    ranked = b.join(offsets, [*group, "_rb"]).withColumn("_rank", F.col("_off") + F.row_number().over(local))
    return ranked.drop("_rb", "_off")


def stratified_folds(samples: DataFrame, keys: Sequence[str], label: str = "has_event", k: int = 5,
                     seed: int = 42) -> DataFrame:
    """Add ``fold`` in 1..k: samples of each class are shuffled by a seeded hash of
    their keys and dealt round-robin, so per class the fold sizes differ by at most one."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys])
    shuffled = samples.withColumn("_h", h)
    ranked = _global_rank(
        shuffled, [label], F.shiftright(F.col("_h"), 64 - HASH_BUCKET_BITS), [F.col("_h"), *[F.col(c) for c in keys]]
    )
    return ranked.withColumn("fold", (F.pmod(F.col("_rank") - 1, F.lit(k)) + 1).cast("int")).drop("_h", "_rank")


def chronological_split(samples: DataFrame, train_fraction: float = 0.8, time_col: str = "recorded_at",
                        tie_col: str = "seq") -> DataFrame:
    """Add ``split``: the first floor(fraction x n) rows in global ``(time, tie)`` order are 'train', the rest 'test'.

    Counts per day, then per minute of one day, lead to the last training row, and every row is
    compared with it. Only the rows of that minute are ever sorted.
    """
    rank = int(train_fraction * samples.count())
    if not rank:
        return samples.withColumn("split", F.lit("test"))
    rows = samples.select(F.col(time_col).alias("t"), F.col(tie_col).alias("tie"))
    for seconds in (86_400, 60):
        bucket = time_bucket("t", seconds)
        for value, count in rows.groupBy(bucket.alias("b")).count().orderBy("b").collect():  # bounded by the calendar
            if rank <= count:
                break
            rank -= count
        rows = rows.where(bucket == F.lit(value))
    last = rows.orderBy("t", "tie").limit(rank).agg(F.max(F.struct("t", "tie")).alias("last")) \
        .select(F.col("last.t").cast("string"), "last.tie").first()
    time = F.lit(last[0]).cast(samples.schema[time_col].dataType)
    train = (F.col(time_col) < time) | ((F.col(time_col) == time) & (F.col(tie_col) <= F.lit(last[1])))
    return samples.withColumn("split", F.when(train, "train").otherwise("test"))


def feature_stats(samples: DataFrame, n_features: int, features: str = "features") -> tuple[list[float], list[float]]:
    """Mean and population std of every feature position; a zero std becomes 1.

    One aggregate over the samples; only 2 x n_features numbers reach the driver.
    """
    aggs = []
    for i in range(n_features):
        x = F.col(features)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = samples.agg(*aggs).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(n_features)]
    stds = [float(row[f"s{i}"] or 0.0) for i in range(n_features)]
    return means, [s if s > 0 else 1.0 for s in stds]


def standardize(samples: DataFrame, means: Sequence[float], stds: Sequence[float], features: str = "features",
                out: str = "z") -> DataFrame:
    """``(x - mean) / std`` per feature position."""
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in stds])
    return samples.withColumn(out, F.transform(F.col(features), lambda x, i: (x - m[i]) / s[i]))


def features_array(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))
