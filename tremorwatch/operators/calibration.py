"""Calibration of model scores: the event frequency that each score stood for in the past.

Class weights and balanced samples inflate a forest's probabilities. An isotonic fit to stored scores and their labels maps
them back to frequencies without changing the order of scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.operators.evaluation import RANK_BUCKETS, value_bucket


def merge_falling(points: Iterable[tuple]) -> Iterator[tuple]:
    """Merge neighbours until the share of positives rises from block to block within each group.

    ``points`` are ``(*keys, value, n, positives)`` in order of keys and value; blocks keep their lowest value.
    """
    blocks: list[tuple] = []
    for *keys, value, n, positives in points:
        if blocks and blocks[-1][0] != keys:
            yield from ((*k, *rest) for k, *rest in blocks)
            blocks = []
        while blocks and blocks[-1][3] * n >= positives * blocks[-1][2]:
            _, value, more, more_positives = blocks.pop()
            n, positives = n + more, positives + more_positives
        blocks.append((keys, value, n, positives))
    yield from ((*k, *rest) for k, *rest in blocks)


def fit_calibration(stored: DataFrame, keys: Sequence[str], label: str = "label", prob: str = "probability") -> DataFrame:
    """Non-decreasing least-squares fit of the label to the score: ``keys``, ``prob`` and the frequency from that score up.

    Ranges of scores are fitted side by side and only their blocks meet per group. Blocks have rising shares of whole
    counts, so n scores leave at most about n^(2/3) of them, however the scores are spread.
    """
    points = stored.where(F.col(prob).isNotNull() & ~F.isnan(prob)).groupBy(*keys, prob) \
        .agg(F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("positives"))
    columns = points.columns

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = merge_falling(row for batch in batches for row in batch.itertuples(index=False, name=None))
        yield pd.DataFrame(rows, columns=columns)

    ranges = points.repartitionByRange(*keys, prob).sortWithinPartitions(*keys, prob).mapInPandas(merge, points.schema)
    whole = ranges.repartition(*keys).sortWithinPartitions(*keys, prob).mapInPandas(merge, points.schema)
    return whole.select(*keys, prob, (F.col("positives") / F.col("n")).alias("calibrated"))


def calibrate(scores: DataFrame, fit: DataFrame, keys: Sequence[str], prob: str = "probability") -> DataFrame:
    """Add ``calibrated``: the frequency of the fit's highest step at or below each score, or of its lowest step; NULL without a fit.

    The fit never falls, so the step that counts is the largest so far. Ranges of scores carry it forward, so that no group
    is sorted in one task.
    """
    rows = scores.withColumn("_asks", F.lit(True)).unionByName(fit.withColumn("_asks", F.lit(False)), allowMissingColumns=True) \
        .withColumn("_vb", value_bucket(prob, RANK_BUCKETS))
    by_bucket = Window.partitionBy(*keys).orderBy("_vb").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, "_vb").agg(F.max("calibrated").alias("_top"), F.min("calibrated").alias("_low")) \
        .select(*keys, "_vb", F.max("_top").over(by_bucket).alias("_before"), F.min("_low").over(Window.partitionBy(*keys)).alias("_lowest"))
    reached = F.max("calibrated").over(Window.partitionBy(*keys, "_vb").orderBy(prob))  # equal scores included
    found = rows.join(carried, [*keys, "_vb"]).withColumn("_reached", reached).where("_asks")
    return found.select(*scores.columns, F.coalesce("_reached", "_before", "_lowest").alias("calibrated"))
