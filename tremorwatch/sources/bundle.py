"""Model bundles: a folder holding everything needed to score with a trained forest.

Layout under the bundle path:

* ``forest/`` the MLlib random-forest model;
* ``meta/`` one row: variant, training time, forest settings, feature names,
  standardisation means and stds, cut-off and magnitude cut, sample count;
* optional side tables (Parquet): ``importances``, ``holdout_scores``,
  ``training_scores``, ``thresholds``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

META_SCHEMA = (
    "variant string, trained_at timestamp_ntz, n_trees int, max_depth int, min_leaf int, n_base_features int, "
    "window_days int, n_features int, cutoff double, magnitude double, n_samples long, "
    "feature_names array<string>, means array<double>, stds array<double>"
)


@dataclass
class Bundle:
    model: RandomForestClassificationModel
    meta: dict
    tables: dict[str, DataFrame] = field(default_factory=dict)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/meta/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def save(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Write the forest, side tables and finally ``meta`` (its presence marks a complete bundle)."""
    bundle.model.write().overwrite().save(f"{path}/forest")
    for name, df in bundle.tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")
    meta = spark.createDataFrame([bundle.meta], META_SCHEMA)
    meta.coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")


def load(spark: SparkSession, path: str, tables: tuple[str, ...] = ()) -> Bundle:
    """Restore a bundle; a missing or unfinished bundle raises ``FileNotFoundError``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no model bundle at {path}")
    meta = spark.read.parquet(f"{path}/meta").first().asDict()
    model = RandomForestClassificationModel.load(f"{path}/forest")
    side = {name: spark.read.parquet(f"{path}/{name}") for name in tables}
    return Bundle(model, meta, side)
