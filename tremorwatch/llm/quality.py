"""Quality classifier: a sparse ensemble of rules over text statistics, compiled to Spark columns."""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = ("n_words", "letters", "capitals", "digits", "symbols", "marks", "stops", "distinct_words", "distinct_lines", "line_words")

# Character classes, as byte values. Continuation bytes of UTF-8 are no characters.
LETTERS = [*range(65, 91), *range(97, 123), *range(192, 256)]
CAPITALS = list(range(65, 91))
DIGITS = list(range(48, 58))
MARKS = list(b".,;:'-")
STOPS = list(b".!?")
SYMBOLS = [c for c in range(33, 127) if not chr(c).isalnum() and c not in MARKS]


class Rule(NamedTuple):
    """A conjunction of conditions (feature, whether above, threshold) and its log-odds weight."""

    conditions: tuple[tuple[int, bool, float], ...]
    weight: float = 0.0


class RuleModel(NamedTuple):
    """Weighted rules; a text's log-odds of being good are ``intercept`` plus the weights of the rules it meets."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self, statistics: str) -> Column:
        """Probability of good quality, from a struct column of ``FEATURES``."""
        odds = reduce(lambda total, rule: total + F.when(_holds(rule, statistics), F.lit(rule.weight)).otherwise(0.0), self.rules, F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def _holds(rule: Rule, statistics: str) -> Column:
    tests = [F.col(f"{statistics}.{FEATURES[f]}") > t if above else F.col(f"{statistics}.{FEATURES[f]}") <= t for f, above, t in rule.conditions]
    return reduce(lambda a, b: a & b, tests)


def statistics_of(text: bytes | None) -> tuple[float, ...]:
    """``FEATURES`` of one UTF-8 text; a null or empty text has zeros. Bytes outside ASCII count as letters."""
    text = text or b""
    counts, words, lines = np.bincount(np.frombuffer(text, np.uint8), minlength=256), text.split(), text.split(b"\n")
    n_words = max(1, len(words))
    shares = [int(counts[chars].sum()) / n_words for chars in (LETTERS, CAPITALS, DIGITS, SYMBOLS, MARKS, STOPS)]
    return (float(len(words)), *shares, len(set(words)) / n_words, len(set(lines)) / len(lines) if text else 0.0, len(words) / len(lines))


def with_statistics(docs: DataFrame, name: str = "_statistics") -> DataFrame:
    """``docs`` plus the statistics struct of its whole ``text``."""

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics_of(t) for t in texts], columns=FEATURES)

    kind = T.StructType([T.StructField(feature, T.DoubleType()) for feature in FEATURES])
    return docs.withColumn(name, F.pandas_udf(run, kind)(F.col("text").cast("binary")))


def _paths(node, conditions: tuple = ()) -> list[tuple]:
    """The conditions of every node below the root of a fitted tree."""
    found = [conditions] if conditions else []
    if node.getClass().getSimpleName() == "InternalNode":
        feature, threshold = node.split().featureIndex(), node.split().threshold()
        found += _paths(node.leftChild(), (*conditions, (feature, False, threshold)))
        found += _paths(node.rightChild(), (*conditions, (feature, True, threshold)))
    return found


def train_rules(docs: DataFrame, labels: DataFrame, sample: int = 20_000, trees: int = 8, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Learn ``quality`` (0 or 1) from the labelled documents.

    Shallow trees of a random forest propose rules, and a lasso logistic regression keeps
    and weighs the useful ones. At most ``sample`` labelled rows, the first in the order of a hash of their id, are used; other label
    values and unlabelled documents are ignored. Without two classes the model has no rules and
    gives the (smoothed) share of good rows.
    """
    chosen = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("label")) \
        .orderBy(F.xxhash64("_id"), "label").limit(sample)
    rows = with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))) \
        .select("label", "_statistics").checkpoint()
    good, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if good in (0, total):
        return RuleModel(math.log((good + 1) / (total - good + 1)), ())
    flat = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.select("label", "_statistics.*"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(flat)
    paths = sorted({path for tree in forest.trees for path in _paths(tree._call_java("rootNode"))})
    rules = [Rule(path) for path in paths]
    met = rows.select("label", F.array(*[_holds(r, "_statistics").cast("double") for r in rules]).alias("met"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40).fit(met.select("label", array_to_vector("met").alias("features")))
    weighted = [Rule(r.conditions, float(w)) for r, w in zip(rules, fitted.coefficients) if w]
    return RuleModel(float(fitted.intercept), tuple(weighted))


def score_quality(docs: DataFrame, model: RuleModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` of every row of ``docs`` (``doc_id, text``), empty and null texts too."""
    scored = with_statistics(docs.select("doc_id", "text")).select("doc_id", model.score("_statistics").alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: RuleModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more."""
    return with_statistics(docs).where(model.score("_statistics") >= threshold).select(*docs.columns)
