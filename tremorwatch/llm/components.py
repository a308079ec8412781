"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node except the roots; ``root`` is the smallest node it reaches.

    ``links`` has two long columns ``a, b``. Each turn hangs every node's neighbours on its smallest
    one, first those above the node, then those below, until nothing moves; long chains
    shorten by a constant factor a turn. Minima are aggregated before they meet the links, so a node with many links
    never gathers in one task, and each turn is written to the checkpoint folder.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct().checkpoint()
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        upper = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        lowest = upper.groupBy("node").agg(F.min("root").alias("low"))
        lower = upper.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = lower.unionByName(lowest.withColumnRenamed("low", "root")).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            return edges


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
