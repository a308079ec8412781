"""Best-fit packing: token pieces of documents placed into as few fixed-length sequences as possible."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.llm.rows import row_key

# The vocabulary's word split, as its publishers state it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
GROUP_BITS = 10
STEP = 0.5  # share of the scarcest length that a round covers


def load_encoding(folder: str):
    """The byte-level vocabulary of ``byte_bpe_50k`` in ``folder``; its special token's name in a text is that token."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken")) as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(str.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


class Encoder:
    """Token ids of whole texts. Its fast form gives up on some very long runs of white space; those texts take the slower one."""

    def __init__(self, folder: str):
        self.folder, self.fast, self.slow = folder, load_encoding(folder), None

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if self.slow is None:
                from tokenizers import Tokenizer

                self.slow = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer_dir: str, length: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Pieces of each document's token ids: ``doc_id, key, piece, start, length, ids_crc32`` (and ``ids``).

    A document is its text's ids, then ``end_id``; a null or empty text is the end alone. Only
    documents over ``length`` tokens are cut, into full pieces after a first one that may be shorter.
    ``ids`` are little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_dir)
        for batch in batches:
            rows, owner = [], []
            for at, text in enumerate(batch.column(2)):
                ids = np.append(encoder.ids(text.as_py() or ""), end_id).astype("<u4")
                first = (len(ids) - 1) % length + 1
                bounds = [0, *range(first, len(ids) + 1, length)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    data = ids[start:end].tobytes()
                    rows.append((piece, start, end - start, zlib.crc32(data), data if with_ids else None))
                    owner.append(at)
            made = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            owner = pa.array(owner, pa.int64())
            columns = [batch.column(0).take(owner), batch.column(1).take(owner), *made][: None if with_ids else -1]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "key", "piece", "start", "length", "ids_crc32", "ids"][: None if with_ids else -1]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, key long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", row_key().alias("key"), "text").mapInArrow(run, schema)


def _dearest(prices: np.ndarray) -> np.ndarray:
    """Counts per length of the sequence with the highest total price: a knapsack by dynamic programming.

    ``prices[k]`` is the price of length k. A length without a price is free room and is not counted.
    """
    capacity = len(prices) - 1
    worth, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        totals = worth[room - 1 :: -1] + prices[1 : room + 1]
        last[room] = totals.argmax() + 1
        worth[room] = totals[last[room] - 1]
    pattern, room = np.zeros(capacity + 1, np.int64), capacity
    while room:
        pattern[last[room]] += prices[last[room]] > 0
        room -= last[room]
    return pattern


def _weighted_patterns(counts: np.ndarray, rounds: int) -> np.ndarray:
    """Sequence patterns, free room allowed, that together hold ``counts`` in few sequences.

    Multiplicative weights on the covering program: each round takes the pattern worth most at the current
    prices, for a share ``STEP`` of its scarcest length, and lowers the price of a length exponentially with the
    share of it that was covered. Prices start in proportion to length.
    """
    lengths = np.flatnonzero(counts)
    prices, found = np.zeros(len(counts)), []
    prices[lengths] = lengths / len(counts)
    for _ in range(rounds):
        pattern = _dearest(prices)
        held = pattern > 0
        prices[held] *= np.exp(-STEP * (counts[held] / pattern[held]).min() * pattern[held] / counts[held])
        found.append(pattern)
    return np.unique(found, axis=0)


def _first_patterns(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One pattern per length, and its fractional times: best-fit, each pattern used until it uses up a length."""
    capacity, left = len(counts) - 1, counts.astype(float)
    still, patterns, times = counts > 0, [], []
    while still.any():
        pattern, room = np.zeros(capacity + 1, np.int64), capacity
        while len(fitting := np.flatnonzero(still[: room + 1])):
            pattern[fitting[-1]] = room // fitting[-1]
            room %= fitting[-1]
        held = np.flatnonzero(pattern)
        shares = left[held] / pattern[held]
        patterns.append(pattern)
        times.append(shares.min())
        left = np.maximum(left - times[-1] * pattern, 0)
        still[held[shares.argmin()]] = False
    return np.array(patterns).reshape(-1, capacity + 1), np.array(times)


def _solve_program(counts: np.ndarray, rounds: int) -> list[tuple[float, np.ndarray]]:
    """Fractional times of sequence patterns that hold ``counts`` in the fewest sequences.

    Multiplicative weights find the patterns. How often to use each is then settled exactly among them and one best-fit
    pattern per length, by exchanging patterns as long as that saves sequences, at most twice ``rounds`` times.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    offered = _weighted_patterns(counts, rounds)
    patterns, times = _first_patterns(counts)
    inverse = np.linalg.inv(patterns[:, lengths].T)
    for _ in range(rounds * 2):
        prices = inverse.sum(0)
        worth = offered[:, lengths] @ prices
        best = worth.argmax()
        if worth[best] <= 1 + 1e-9:
            break
        change = inverse @ offered[best, lengths]
        ratios = np.divide(times, change, out=np.full(len(times), np.inf), where=change > 1e-9)
        out = ratios.argmin()
        amount = ratios[out]
        times = np.maximum(times - amount * change, 0)
        times[out], patterns[out] = amount, offered[best]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return list(zip(times, patterns))


def _best_fit(left: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Sequences for all pieces of the histogram ``left``: the longest piece first, then the longest that fits."""
    capacity, left, plan = len(left) - 1, left.copy(), []
    lengths = np.arange(capacity + 1)
    while left.any():
        pattern, room = np.zeros(capacity + 1, np.int64), capacity
        while room and len(fitting := np.flatnonzero(left[: room + 1] > pattern[: room + 1])):
            longest = fitting[-1]
            pattern[longest] += min(room // longest, left[longest] - pattern[longest])
            room = capacity - int((pattern * lengths).sum())
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return plan


def plan_sequences(histogram: np.ndarray, rounds: int = 400) -> list[tuple[int, np.ndarray]]:
    """How to fill sequences: (times, count of each piece length) whose sum is ``histogram``.

    ``histogram[k]`` counts pieces of length k, and its last index is the capacity. The linear program over
    patterns is solved and rounded down, and the pieces that leaves are placed best-fit. Should best-fit alone take fewer
    sequences, its plan is used. The work depends on the capacity, not on the number of pieces.
    """
    capacity, left = len(histogram) - 1, histogram.astype(np.int64)
    full = [(int(left[capacity]), np.eye(1, capacity + 1, capacity, dtype=np.int64)[0])] if left[capacity] else []
    left[capacity] = 0
    simple, plan = _best_fit(left), []
    for amount, pattern in _solve_program(left, rounds):
        held = pattern > 0
        if times := min(int(amount + 1e-6), int((left[held] // pattern[held]).min())):
            plan.append((times, pattern))
            left -= times * pattern
    return full + min(plan + _best_fit(left), simple, key=lambda p: sum(times for times, _ in p))


def _slots(plan: list[tuple[int, np.ndarray]]) -> list[tuple[int, int, int, int, int, int]]:
    """Per pattern and length: which ranks of that length it takes, from which sequence on, and where they lie."""
    taken, sequence, rows = {}, 0, []
    for times, pattern in plan:
        offset = 0
        for length in np.flatnonzero(pattern)[::-1]:
            each = int(pattern[length])
            first = taken.get(length, 0)
            taken[length] = first + times * each
            rows.append((int(length), first, taken[length], each, sequence, offset))
            offset += each * int(length)
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` (with ``key, piece, length``) plus ``sequence_id, offset``: their place in sequences without gaps.

    Only the histogram of lengths, ``capacity`` numbers, goes to Spark's driver. Pieces of a length are
    numbered within random groups, whose counts give the offsets, so a frequent length is many tasks.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    slots = spark.createDataFrame(_slots(plan_sequences(counts)), "l long, first long, last long, each long, sequence long, at long")
    grouped = pieces.withColumn("part", F.shiftright(F.xxhash64("key", "piece"), 64 - GROUP_BITS))
    sizes = grouped.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("key", "piece")) - 1
    ranked = grouped.withColumn("within", within).join(offsets, ["length", "part"]).withColumn("rank", F.col("before") + F.col("within"))
    place = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(slots), (F.col("length") == F.col("l")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))) \
        .withColumn("sequence_id", F.col("sequence") + F.floor(place / F.col("each"))) \
        .withColumn("offset", F.col("at") + (place % F.col("each")) * F.col("length")) \
        .select(*pieces.columns, "sequence_id", "offset")
