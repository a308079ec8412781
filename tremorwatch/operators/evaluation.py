"""Model evaluation over tables of labels and scores.

Every function takes any DataFrame with a label column (1/0 or true/false)
and a probability column, grouped by arbitrary keys (a training run, a fold).
Counts come from one grouped aggregate; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.config import (
    DEFAULT_CUTOFF,
    FALLBACK_THRESHOLD,
    ML_RED_PERCENTILE,
    ML_YELLOW_PERCENTILE,
    THRESHOLD_GRID,
    WARNING_SEVERE,
    WARNING_WARN,
)
from tremorwatch.functions.columns import level_rank, ratio_or_null, ratio_or_zero


def _positive(label: str) -> Column:
    return F.col(label).cast("int") == 1


def confusion_counts(scored: DataFrame, keys: Sequence[str], label: str = "label",
                     prob: str = "probability", threshold: float = DEFAULT_CUTOFF) -> DataFrame:
    """tp, fp, fn, tn per group; predicted positive means ``prob >= threshold``."""
    pred = F.col(prob) >= F.lit(threshold)
    pos = _positive(label)
    return scored.groupBy(*keys).agg(
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(~pos & ~pred).alias("tn"),
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add n, positives, accuracy, precision, recall, f1, base_rate and enrichment; zero denominators give 0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    out = counts.withColumns({"n": tp + fp + fn + tn, "positives": tp + fn})
    out = out.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, F.col("n")),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "base_rate": ratio_or_zero(F.col("positives"), F.col("n")),
        }
    )
    p, r = F.col("precision"), F.col("recall")
    out = out.withColumn("f1", ratio_or_zero(2 * p * r, p + r))
    return out.withColumn("enrichment", ratio_or_zero(F.col("precision"), F.col("base_rate")))


def classification_metrics(scored: DataFrame, keys: Sequence[str], label: str = "label",
                           prob: str = "probability", threshold: float = DEFAULT_CUTOFF) -> DataFrame:
    out = with_metrics(confusion_counts(scored, keys, label, prob, threshold))
    return out.select(*keys, "n", "positives", "accuracy", "precision", "recall", "f1", "base_rate", "enrichment")


def fold_metrics(scored: DataFrame, keys: Sequence[str], fold: str = "fold", label: str = "label",
                 prob: str = "probability", threshold: float = DEFAULT_CUTOFF) -> DataFrame:
    """Per-fold counts and metrics; rows without a fold are left out."""
    out = with_metrics(confusion_counts(scored.filter(F.col(fold).isNotNull()), [*keys, fold], label, prob, threshold))
    return out.select(*keys, fold, "tp", "fp", "fn", "precision", "recall", "f1")


def fold_metrics_long(per_fold: DataFrame, keys: Sequence[str], fold: str = "fold") -> DataFrame:
    """One row per fold and metric ('precision', 'recall', 'f1') for charting."""
    return per_fold.unpivot([*keys, fold], ["precision", "recall", "f1"], "metric", "score")


def threshold_sweep(scored: DataFrame, keys: Sequence[str], label: str = "label", prob: str = "probability",
                    grid: Sequence[float] = THRESHOLD_GRID) -> DataFrame:
    """Counts and metrics at every cut-off of ``grid`` from a single scan of the scores."""
    pos = _positive(label)
    aggs = []
    for i, t in enumerate(grid):
        pred = F.col(prob) >= F.lit(float(t))
        aggs += [
            F.count_if(pos & pred).alias(f"tp_{i}"),
            F.count_if(~pos & pred).alias(f"fp_{i}"),
            F.count_if(pos & ~pred).alias(f"fn_{i}"),
            F.count_if(~pos & ~pred).alias(f"tn_{i}"),
        ]
    wide = scored.groupBy(*keys).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"tp_{i}").alias("tp"),
                F.col(f"fp_{i}").alias("fp"),
                F.col(f"fn_{i}").alias("fn"),
                F.col(f"tn_{i}").alias("tn"),
            )
            for i, t in enumerate(grid)
        ]
    )
    long = wide.select(*keys, F.inline(rows))
    out = with_metrics(long)
    return out.select(*keys, "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def best_threshold(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Highest F1 per group, lowest threshold on ties; threshold 0.1 when every F1 is 0."""
    best = sweep.groupBy(*keys).agg(
        F.max_by(F.struct("threshold", "f1"), F.struct(F.col("f1"), -F.col("threshold"))).alias("_b")
    )
    return best.select(
        *keys,
        F.when(F.col("_b.f1") > 0, F.col("_b.threshold")).otherwise(F.lit(FALLBACK_THRESHOLD)).alias("threshold"),
        F.when(F.col("_b.f1") > 0, F.col("_b.f1")).otherwise(F.lit(0.0)).alias("f1"),
    )


def positive_score_summary(scored: DataFrame, keys: Sequence[str], label: str = "label",
                           prob: str = "probability") -> DataFrame:
    return (
        scored.filter(_positive(label))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_positive"),
            F.min(prob).alias("min_probability"),
            F.max(prob).alias("max_probability"),
            F.avg(prob).alias("mean_probability"),
        )
    )


def ml_level(percentile: Column) -> Column:
    """RED below the 2nd percentile from the top, YELLOW below the 10th, else GREEN."""
    return (
        F.when(percentile < F.lit(ML_RED_PERCENTILE), "RED")
        .when(percentile < F.lit(ML_YELLOW_PERCENTILE), "YELLOW")
        .otherwise("GREEN")
    )


def warning_flag(prob: Column) -> Column:
    return F.when(prob >= F.lit(WARNING_SEVERE), 2).when(prob >= F.lit(WARNING_WARN), 1).otherwise(0)


def warning_risk(flag: Column) -> Column:
    return F.when(flag == 2, "severe").when(flag == 1, "warning").otherwise("low risk")


# Value buckets that spread the ranking of one large score group over tasks.
RANK_BUCKETS = 4096


def value_bucket(value: str, buckets: int) -> Column:
    """Which of ``buckets`` equal ranges of [0, 1] holds a value; values outside go to the first or last."""
    return F.least(F.greatest(F.floor(F.col(value) * buckets), F.lit(0)), F.lit(buckets)).cast("int")


def count_greater(values: DataFrame, keys: Sequence[str], value: str, buckets: int = RANK_BUCKETS,
                  weight: str | None = None) -> DataFrame:
    """For every distinct ``(keys, value)``: how many rows of the group have a
    strictly greater value (``n_greater``) and the group size (``n_group``);
    with ``weight``, rows count by that column instead of 1.

    Values in [0, 1] are cut into ``buckets`` ranges: per-bucket totals give
    each bucket the count above it, and a window over ``(keys, bucket)`` ranks
    the distinct values inside it, so no group is ranked in a single task.
    """
    w8 = F.col(weight) if weight else F.lit(1)
    distinct = values.groupBy(*keys, value).agg(F.sum(w8).cast("long").alias("_c")).withColumn("_vb", value_bucket(value, buckets))
    per_bucket = distinct.groupBy(*keys, "_vb").agg(F.sum("_c").alias("_bc"))
    wk = Window.partitionBy(*keys).orderBy(F.col("_vb").desc())
    above = per_bucket.select(
        *keys, "_vb",
        F.coalesce(F.sum("_bc").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_above"),
        F.sum("_bc").over(Window.partitionBy(*keys)).alias("n_group"),
    )
    wv = Window.partitionBy(*keys, "_vb").orderBy(F.col(value).desc())
    ranked = distinct.join(above, [*keys, "_vb"]).withColumn(
        "n_greater",
        F.col("_above") + F.coalesce(F.sum("_c").over(wv.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return ranked.select(*keys, value, "n_greater", "n_group")


def score_percentile(scores: DataFrame, keys: Sequence[str], prob: str = "probability") -> DataFrame:
    """Add ``percentile`` = 100 x (rows of the group with a strictly greater score) / (rows of the group)
    and the ``ml_level`` it implies."""
    ranks = count_greater(scores.select(*keys, prob), keys, prob)
    out = scores.join(ranks, [*keys, prob], "left")
    out = out.withColumn("percentile", F.lit(100.0) * F.col("n_greater") / F.col("n_group"))
    return out.withColumn("ml_level", ml_level(F.col("percentile"))).drop("n_greater", "n_group")


# Critical value of the two-sample distance at the 5 percent level.
DRIFT_LEVEL = 1.358


def latest_scores(live: DataFrame, keys: Sequence[str], prob: str = "probability") -> DataFrame:
    """The score that counts for each of ``keys``: the last one given, of those that are numbers."""
    scored = live.where(F.col(prob).isNotNull() & ~F.isnan(prob))
    return scored.groupBy(*keys).agg(F.max_by(prob, F.struct("scored_at", "live_id")).alias(prob))


def score_drift(recent: DataFrame, training: DataFrame, groups: DataFrame, prob: str = "probability") -> DataFrame:
    """How far the distributions of recent and training scores lie apart, for every row of ``groups`` (its columns are the keys).

    ``ks`` is the largest difference between the shares of scores up to any value, ``drifted`` whether that is more than
    chance explains. Both are NULL where a side has no scores. Ranks come from counts per range of values, so no
    group is sorted in one task.
    """
    keys = groups.columns
    sides = {"recent": recent, "train": training}
    usable = {side: df.where(F.col(prob).isNotNull() & ~F.isnan(prob)).select(*keys, prob) for side, df in sides.items()}
    both = reduce(DataFrame.unionByName, [df.withColumns({s: F.lit(int(s == side)) for s in sides}) for side, df in usable.items()])
    shares = []
    for side in sides:
        ranks = count_greater(both, keys, prob, weight=side)
        shares.append(ranks.select(*keys, prob, F.try_divide("n_greater", "n_group").alias(f"above_{side}")))
    distance = shares[0].join(shares[1], [*keys, prob]).groupBy(*keys).agg(F.max(F.abs(F.col("above_recent") - F.col("above_train"))).alias("ks"))
    counted = both.groupBy(*keys).agg(*[F.sum(s).alias(f"n_{s}") for s in sides], *[F.avg(F.when(F.col(s) == 1, F.col(prob))).alias(f"mean_{s}") for s in sides])
    out = groups.join(counted, keys, "left").join(distance, keys, "left").fillna(0, ["n_recent", "n_train"])
    limit = DRIFT_LEVEL * F.sqrt((F.col("n_recent") + F.col("n_train")) / (F.col("n_recent") * F.col("n_train")))
    return out.select(*keys, "n_recent", "n_train", "mean_recent", "mean_train", "ks", F.when(F.col("ks").isNotNull(), F.col("ks") > limit).alias("drifted"))


def compare_layers(days: DataFrame, layers: dict[str, str], label: str = "has_event") -> DataFrame:
    """How well each layer's alerts meet the label: one row per layer and least level that counts as an alert.

    ``layers`` names each layer's level column.
    """
    tests = [F.struct(F.lit(layer).alias("layer"), F.lit(least).alias("min_level"), (level_rank(F.col(column)) >= rank).cast("int").alias("alert"))
             for layer, column in layers.items() for rank, least in ((1, "YELLOW"), (2, "RED"))]
    judged = days.select(label, F.explode(F.array(*tests)).alias("test")).select(label, "test.*")
    metrics = with_metrics(confusion_counts(judged, ["layer", "min_level"], label, prob="alert", threshold=1))
    return metrics.select("layer", "min_level", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "enrichment")


# Grid of the quantile sketch behind the approximate percentile.
SKETCH_STEP = 0.005
SKETCH_ACCURACY = 10000


def approx_score_percentile(scores: DataFrame, keys: Sequence[str], prob: str = "probability",
                            step: float = SKETCH_STEP, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Percentile from a mergeable quantile sketch per group.

    ``percentile_approx`` is aggregated partially on every task, so the state
    per group is a few kilobytes however many scores it holds. A score's
    percentile is 100 x (1 - q), q the largest grid quantile whose value does
    not exceed the score; the error stays below one point for a 0.005 grid
    (rank error of the sketch 1 / accuracy). Higher scores never get higher
    percentiles.
    """
    n = int(round(1 / step))
    grid = F.array(*[F.lit(i / n) for i in range(n + 1)])
    sketch = scores.groupBy(*keys).agg(F.percentile_approx(prob, grid, accuracy).alias("_q"))
    out = scores.join(sketch, list(keys), "left")
    at_or_below = F.size(F.filter("_q", lambda x: x <= F.col(prob)))
    q = F.greatest(at_or_below - 1, F.lit(0)) / F.lit(float(n))
    out = out.withColumn("percentile", F.lit(100.0) * (F.lit(1.0) - q))
    return out.withColumn("ml_level", ml_level(F.col("percentile"))).drop("_q")


def class_balance(samples: DataFrame, groups: DataFrame, label: str = "has_event") -> DataFrame:
    """One row of counts and shares for every row of ``groups`` (its columns are the keys), also for those without samples."""
    counted = samples.groupBy(*groups.columns).agg(F.count(F.lit(1)).alias("total"), F.count_if(_positive(label)).alias("positives"))
    out = groups.join(counted, groups.columns, "left").fillna(0, ["total", "positives"])
    out = out.withColumn("negatives", F.col("total") - F.col("positives"))
    return out.withColumns(
        {
            "pct_positive": ratio_or_null(100 * F.col("positives"), F.col("total")),
            "pct_negative": ratio_or_null(100 * F.col("negatives"), F.col("total")),
            "neg_per_pos": ratio_or_null(F.col("negatives"), F.col("positives")),
        }
    )


def class_weights(samples: DataFrame, keys: Sequence[str], label: str = "has_event") -> DataFrame:
    """Per class: ``ratio_weight`` (negatives / positives for the positive class, 1 otherwise)
    and ``balanced_weight`` = total / (2 x class count)."""
    per = samples.groupBy(*keys, F.col(label).cast("int").alias(label)).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys)
    total = F.sum("n").over(w)
    positives = F.sum(F.when(F.col(label) == 1, F.col("n"))).over(w)
    negatives = F.sum(F.when(F.col(label) == 0, F.col("n"))).over(w)
    return per.select(
        *keys, label, "n",
        F.when(F.col(label) == 1, F.coalesce(negatives, F.lit(0)) / positives).otherwise(F.lit(1.0)).alias("ratio_weight"),
        (total / (2.0 * F.col("n"))).alias("balanced_weight"),
    )
