"""Mix document sources to target weights: random order per source, prefix sums, exact budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.llm.rows import WORD, row_key

# A source's key range is summed in 4,096 equal slices, so that no task ever sorts a whole source.
SLICE_SHIFT = 52


def source_targets(sources: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Word budget of each source, from one row (``source``, ``source_size``) per source.

    Sources in code-point order (null last) take the weights in turn, repeating them, and share
    the total size by weight. No budget exceeds ``max_epochs`` times its source's size; the excess
    goes to the others by weight. With the sources sorted by size per weight, the level ``budget /
    weight`` of the uncapped sources is the largest level that any split point gives.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))) \
        .withColumn("cap", F.lit(float(max_epochs)) * F.col("source_size"))
    everything = Window.partitionBy(F.lit(0))
    by_ratio = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onward))
    return levels.select("source", "source_size", F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"))


def _cuts(sized: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Per source and slice: the source's budget, its full passes, and where in key order the last pass ends."""
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, max_epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("passes", passes.cast("long")) \
        .withColumn("rest", F.floor(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")) \
        .withColumnRenamed("source", "s")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    summed = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))) \
        .join(budgets, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    last = summed.where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("slice_size"))) \
        .select(F.col("source").alias("s"), F.col("slice").alias("l"), "before", "rest")
    in_slice = sized.join(last, F.col("s").eqNullSafe(F.col("source")) & (F.col("slice") == F.col("l"))) \
        .groupBy("s", "l", "key", "before", "rest").agg(F.sum("size").alias("tied_size"), F.count("*").alias("ties"))
    earlier = Window.partitionBy("s", "l").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    ends = in_slice.withColumn("start", F.col("before") + F.coalesce(F.sum("tied_size").over(earlier), F.lit(0))) \
        .where((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("tied_size"))) \
        .select("s", "l", F.col("key").alias("cut_key"), F.floor((F.col("rest") - F.col("start")) / F.col("ties")).alias("cut_words"))
    in_full = F.col("before") + F.col("slice_size") <= F.col("rest")
    return summed.join(ends, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("l")), "left") \
        .select(F.col("source").alias("s"), F.col("slice").alias("l"), "source_size", "target", "passes",
                in_full.alias("in_full"), "cut_key", "cut_words")


def mix(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes: ``doc_id, source, key, size, source_size, target, taken``.

    ``docs`` has ``doc_id, text, source``. Documents of a source stand in the order of a random
    hash ``key``; the mix passes over them as often as the budget holds the whole source, then
    takes them in that order until the budget is spent, cutting the last document. Null texts have
    size 0. Rows equal in ``doc_id`` and ``text`` share a key and are taken alike. The sums need
    one row per source slice, never a source in one task, and reruns give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", F.xxhash64(F.lit(seed), row_key()).alias("key"), size.alias("size")) \
        .withColumn("slice", F.shiftright("key", SLICE_SHIFT)).checkpoint()
    cuts = _cuts(sized, weights, max_epochs)
    last = F.when(F.col("in_full") | (F.col("key") < F.col("cut_key")), F.col("size")) \
        .when(F.col("key") == F.col("cut_key"), F.least("cut_words", "size")).otherwise(0)
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("l")), "left") \
        .select("doc_id", "source", "key", "size", "source_size", "target", (F.col("passes") * F.col("size") + last).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: a document taken twice is two rows.

    The document at a source's budget is cut after its last taken word, and its ``n_chars`` (if
    there) follows. Documents without words are not taken.
    """
    taken = mix(docs, weights, max_epochs, seed).where("taken > 0").groupBy("key").agg(F.first("taken").alias("taken"), F.first("size").alias("size"))
    plan = taken.select(F.col("key").alias("_key"), F.struct(F.floor(F.col("taken") / F.col("size")).alias("whole"), (F.col("taken") % F.col("size")).alias("words")).alias("_taken"))
    parts = F.concat(F.array_repeat(F.lit(-1).cast("long"), F.col("_taken.whole").cast("int")),
                     F.when(F.col("_taken.words") > 0, F.array("_taken.words")).otherwise(F.array().cast("array<bigint>")))
    copies = docs.join(plan, F.xxhash64(F.lit(seed), row_key()) == F.col("_key")).withColumn("_part", F.explode(parts))
    word_ends = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("_part") < 0, F.col("text")).otherwise(F.array_join(F.slice(word_ends, F.lit(1), F.greatest(F.col("_part"), F.lit(0)).cast("int")), ""))
    columns = [F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return copies.withColumn("text", text).select(*columns)
