"""Random-forest risk models on MLlib: class weights, fitting, scoring and
cross-validated held-out predictions."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tremorwatch.config import ForestPreset
from tremorwatch.operators import sampling


def class_counts(samples: DataFrame, label: str) -> tuple[int, int]:
    """(negatives, positives); fails clearly when a class is missing."""
    row = samples.agg(
        F.count_if(F.col(label).cast("int") == 0).alias("neg"), F.count_if(F.col(label).cast("int") == 1).alias("pos")
    ).first()
    neg, pos = int(row["neg"]), int(row["pos"])
    if neg == 0 or pos == 0:
        raise ValueError(f"training needs both classes; got {neg} negatives and {pos} positives")
    return neg, pos


def weight_column(label: str, weighting: str, neg: int, pos: int):
    """Sample weight: 'balanced' gives n / (2 n_class); 'ratio' gives positives negatives / positives."""
    is_pos = F.col(label).cast("int") == 1
    if weighting == "balanced":
        n = neg + pos
        return F.when(is_pos, F.lit(n / (2.0 * pos))).otherwise(F.lit(n / (2.0 * neg)))
    return F.when(is_pos, F.lit(neg / pos)).otherwise(F.lit(1.0))


def _vectors(samples: DataFrame, means, stds, features: str) -> DataFrame:
    z = sampling.standardize(samples, means, stds, features, "_z")
    return z.withColumn("_vec", array_to_vector("_z")).drop("_z")


def fit(samples: DataFrame, preset: ForestPreset, n_features: int, label: str, features: str = "features"):
    """Standardise with the samples' own statistics and fit a weighted forest.

    Returns (model, means, stds, (negatives, positives)).
    """
    neg, pos = class_counts(samples, label)
    means, stds = sampling.feature_stats(samples, n_features, features)
    data = _vectors(samples, means, stds, features).withColumns(
        {"_w": weight_column(label, preset.weighting, neg, pos), "_y": F.col(label).cast("double")}
    )
    rf = RandomForestClassifier(
        featuresCol="_vec", labelCol="_y", weightCol="_w", numTrees=preset.n_trees, maxDepth=preset.max_depth,
        minInstancesPerNode=preset.min_leaf, featureSubsetStrategy="sqrt", seed=preset.seed,
        cacheNodeIds=True,  # else every pass walks each sample down hundreds of trees again
    )
    return rf.fit(data.select("_vec", "_y", "_w")), means, stds, (neg, pos)


def score(model: RandomForestClassificationModel, samples: DataFrame, means, stds, features: str = "features",
          out: str = "probability") -> DataFrame:
    """Event-class probability of every sample after the stored standardisation."""
    data = _vectors(samples, means, stds, features)
    scored = model.setFeaturesCol("_vec").setProbabilityCol("_prob").setPredictionCol("_pred") \
        .setRawPredictionCol("_raw").transform(data)
    return scored.withColumn(out, vector_to_array("_prob")[1]).drop("_vec", "_prob", "_pred", "_raw")


def cross_validate(samples: DataFrame, preset: ForestPreset, n_features: int, keys: Sequence[str], label: str,
                   features: str = "features") -> DataFrame:
    """Held-out probability of every sample from the fold model that did not see it.

    Folds are stratified; each fold model is standardised and weighted on its
    own training folds only. The folds are fitted side by side.
    """
    folded = sampling.stratified_folds(samples, keys, label, preset.folds, preset.seed).checkpoint()
    splits = [(F.col("fold") != fold, F.col("fold") == fold) for fold in range(1, preset.folds + 1)]
    return score_splits(folded, splits, preset, n_features, [*keys, "fold"], label, features)


def score_splits(samples: DataFrame, splits: Sequence[tuple[Column, Column]], preset: ForestPreset, n_features: int, keys: Sequence[str],
                 label: str, features: str = "features") -> DataFrame:
    """``keys, label, probability`` of the samples that each split holds out, from a forest fitted on those that it trains on.

    A split is two conditions: what to train on and what to score. The forests are fitted side by side.
    """

    @inheritable_thread_target(samples.sparkSession)
    def held_out(split: tuple[Column, Column]) -> DataFrame:
        model, means, stds, _ = fit(samples.filter(split[0]), preset, n_features, label, features)
        return score(model, samples.filter(split[1]), means, stds, features).select(*keys, label, "probability")

    with ThreadPoolExecutor(preset.folds) as pool:
        empty = samples.select(*keys, label, F.lit(0.0).alias("probability")).limit(0)
        return reduce(DataFrame.unionByName, pool.map(held_out, splits), empty)


def importances(model: RandomForestClassificationModel, names: Sequence[str], spark) -> DataFrame:
    """Impurity importance per feature (normalised to sum 1) with its position."""
    vals = model.featureImportances.toArray().tolist()
    total = sum(vals) or 1.0
    rows = [(n, i, float(v) / total) for i, (n, v) in enumerate(zip(names, vals))]
    return spark.createDataFrame(rows, "feature string, position int, importance double")
