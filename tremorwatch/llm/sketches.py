"""Document fingerprints: threshold-scaled sketches that estimate how much two texts share."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.llm.rows import row_key

SHINGLE = 12  # code points
FRACTION_BITS = 3  # hashes below 1/8 of the range are kept
CHUNK = 1 << 20


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread the window hashes evenly over 64 bits (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def sketch(text: str) -> np.ndarray:
    """Sorted 32-bit hashes of the 12-character shingles whose 64-bit hash is in the lowest eighth.

    A text of fewer characters is one shingle, and a text with no hash that low keeps its lowest, so only the empty text has
    an empty sketch. Sketches with hashes that low merge by union. A short text that has none is not found within a longer
    one; that holds for 30, 9 and 2 percent of texts of 20, 30 and 50 characters.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    if not len(points):
        return np.array([], np.uint32)
    if len(points) < SHINGLE:
        points = np.pad(points, (0, SHINGLE - len(points)))
    base = 0x9E3779B97F4A7C15
    power = [np.uint64(pow(base, k, 1 << 64)) for k in range(9)]
    kept, lowest = [], None
    for at in range(0, len(points) - SHINGLE + 1, CHUNK):
        part = points[at : at + CHUNK + SHINGLE - 1]
        two = part[:-1] * power[1] + part[1:]
        four = two[:-2] * power[2] + two[2:]
        eight = four[:-4] * power[4] + four[4:]
        hashes = _mix(eight[: len(part) - SHINGLE + 1] * power[4] + four[8:])
        low = hashes[hashes >> np.uint64(64 - FRACTION_BITS) == 0]
        if len(low):
            kept.append(low >> np.uint64(32 - FRACTION_BITS))
        else:
            lowest = min(int(hashes.min()), lowest or 1 << 64)
    if kept:
        return np.unique(np.concatenate(kept)).astype(np.uint32)
    return np.array([lowest >> 32], np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller sketch that the larger one holds; equal sketches give 1, one empty sketch 0."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def encode(marks: np.ndarray) -> str:
    return base64.b64encode(marks.astype("<u4").tobytes()).decode()


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each document beside the next one by descending ``doc_id``, the last beside the first.

    Rows are cut into as many id ranges as the session has shuffle partitions. Each range also gets
    a copy of the document that begins the next one, so texts are shuffled once and no range waits for another.
    Null ids come last, and rows of one id stand in the order of their text's hash.
    """
    spark = docs.sparkSession
    ranked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), row_key().alias("key"),
                         F.coalesce(F.bitwise_not("doc_id"), F.lit((1 << 63) - 1)).alias("rank"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = ranked.select(F.col("rank").cast("double").alias("rank")).approxQuantile("rank", [i / parts for i in range(1, parts)], 0.25 / parts)
    splits = [-float("inf"), *sorted(set(points)), float("inf")]
    if len(splits) > 2:
        ranged = Bucketizer(splits=splits, inputCol="point", outputCol="part").transform(ranked.withColumn("point", F.col("rank").cast("double"))).drop("point")
    else:
        ranged = ranked.withColumn("part", F.lit(0.0))
    firsts = ranged.groupBy("part").agg(F.min(F.struct("rank", "key")).alias("first"))  # one row per range
    before = F.lag("part").over(Window.partitionBy(F.lit(0)).orderBy("part"))
    last = F.max("part").over(Window.partitionBy(F.lit(0)))
    firsts = firsts.select(F.coalesce(before, last).alias("for"), F.col("first.rank").alias("r"), F.col("first.key").alias("k"))
    guests = ranged.join(F.broadcast(firsts), (F.col("rank") == F.col("r")) & (F.col("key") == F.col("k"))).dropDuplicates(["for"]) \
        .select("doc_id", "text", "key", "rank", F.col("for").alias("part"), F.lit(1).alias("guest"))
    order = Window.partitionBy("part").orderBy("guest", "rank", "key")
    return ranged.withColumn("guest", F.lit(0)).unionByName(guests) \
        .withColumn("next_text", F.lead("text").over(order)).where("guest = 0").select("doc_id", "text", "next_text")


def compare_edited(pairs: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    ``pairs`` has ``doc_id, text, next_text``. The edited text has the last half of its characters
    replaced by as many of the start of the next text (or all of it).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ("", sketch(""))  # rows come in order, so the next text is mostly the following row's own
        for batch in batches:
            rows = []
            for text, following in zip(batch.column(1), batch.column(2)):
                text, following = text.as_py(), following.as_py()
                own = known[1] if known[0] == text else sketch(text)
                known = (following, sketch(following))
                half = len(text) // 2
                edited = text[: len(text) - half] + following[:half]
                marks = sketch(edited)
                rows.append((len(text), hashlib.sha256(edited.encode()).hexdigest(), encode(own), encode(marks), likeness(own, marks), likeness(own, known[1])))
            names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(names), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    kind = pairs.schema["doc_id"].dataType.simpleString()
    return pairs.select("doc_id", "text", "next_text").mapInArrow(
        run, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
