"""SimHash near-duplicates: 64-bit fingerprints linked through an inverted index of their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tremorwatch.llm.components import components
from tremorwatch.llm.rows import row_key

SEED = 42
BYTES = 8
CHUNK = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """Bit i is set if it is set in over half of the text's shingle hashes; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), CHUNK):
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles[at : at + CHUNK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id, key, fingerprint`` (a signed long) of every row of ``docs`` (``doc_id, text``); a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py() or b"", width) for t in batch.column(2)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(marks)], ["doc_id", "key", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_key().alias("key"), F.col("text").cast("binary")) \
        .mapInArrow(run, f"doc_id {kind}, key long, fingerprint long")


def _postings(marks: DataFrame, max_bits: int) -> DataFrame:
    """Fingerprints that share the bytes at some ``8 - max_bits`` positions, one row per posting of two or more.

    Two fingerprints within ``max_bits`` bits share at least ``8 - max_bits`` positional bytes. A
    posting of single bytes would hold a 256th of all rows; one posting per combination of that
    many positions holds just the pairs whose tally reaches the minimum. Its members differ
    in ``max_bits`` bytes only, so with the usual two it never has more than 65,536.
    """
    masks = [sum(0xFF << 8 * p for p in kept) for kept in combinations(range(BYTES), BYTES - max_bits)]
    keys = [F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("bytes")) for i, m in enumerate(masks)]
    return marks.select("fingerprint", F.explode(F.array(*keys)).alias("at")).groupBy("at") \
        .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members")


def links(marks: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: all pairs of distinct fingerprints that differ in 1 to ``max_bits`` bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for posting in batch.column(0):
                members = np.sort(posting.values.to_numpy())
                step = max(1, (1 << 20) // len(members))
                for at in range(0, len(members), step):
                    bits = np.bitwise_count((members[at : at + step, None] ^ members[None, :]).view(np.uint64))
                    left, right = np.nonzero(bits <= max_bits)
                    pairs = left + at < right
                    yield pa.RecordBatch.from_arrays([pa.array(members[left[pairs] + at]), pa.array(members[right[pairs]])], ["a", "b"])

    spread = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few rows, but each makes a posting per combination
    return _postings(marks.select("fingerprint").distinct().repartition(spread), max_bits).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, key, fingerprint, component_id, component``.

    ``docs`` has ``doc_id, text``. Fingerprints of ``width``-word shingles link at ``max_bits``
    or fewer differing bits, and ``component_id`` is the smallest ``doc_id`` that links reach (null
    if all are null). Copies meet once, as one fingerprint, before anything is compared. Texts
    without words share fingerprint 0.
    """
    marked = fingerprints(docs, width).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(marked, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = classes.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("root", "fingerprint")).drop("root")
    first = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.select("fingerprint", "component").join(first, "component"), "fingerprint") \
        .select("doc_id", "key", "fingerprint", "component_id", "component")


def hex_digits(mark: str) -> Column:
    """16 lower-case hexadecimal digits of a signed long."""
    return F.lower(F.lpad(F.hex(mark), 16, "0"))


def keep_one(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest ``doc_id``, null last."""
    found = near_duplicates(docs, width, max_bits)
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "key")
    kept = found.groupBy("component").agg(F.min(rank).alias("kept")).select(F.col("kept.key").alias("_key"))
    return docs.withColumn("_row", row_key()).join(kept, F.col("_row") == F.col("_key")).dropDuplicates(["_row"]).select(*docs.columns)
