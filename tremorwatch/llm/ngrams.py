"""Language-model scoring: an interpolated modified Kneser-Ney n-gram model of the corpus."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from tremorwatch.session import shared_dir

# White space is never part of a word, so these two tokens are free.
BEGIN, END = xxh64_intdigest(b"\t"), xxh64_intdigest(b"\n")
CHUNK_TOKENS = 3_000_000
HIGH = np.uint64(0xFFFFFFFF00000000)
# Multiplying by an odd number keeps all keys apart and lets each bit reach the highest ones, which choose a hash range.
SPREAD = 0x9E3779B97F4A7C15
BACK = np.uint64(pow(SPREAD, -1, 1 << 64))
SPREAD = np.uint64(SPREAD)
PART = "kind string, part int, keys binary, counts binary"
PART_SCHEMA = pa.schema([("kind", pa.string()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


class NgramModel(NamedTuple):
    """A counted model: the folder of its sorted arrays, the number of hash ranges, its order, and its global sums.

    ``sums`` maps each table to (distinct keys, total count, keys with count 1, 2, 3, 4).
    """

    folder: str
    bits: int
    order: int
    sums: dict[str, tuple[int, ...]]


def tokens(text: bytes) -> list[int]:
    """64-bit hashes of the words, A to Z lower-cased, and of the end of the text."""
    return [*map(xxh64_intdigest, text.lower().split()), END]


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Rows (``doc_id, text``) in groups of about ``size`` tokens: ids, token counts, token hashes."""
    ids, found, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            found.append(np.array(tokens(text.as_py() or b""), np.uint64))
            held += len(found[-1])
            if held >= size:
                yield ids, np.array([len(f) for f in found]), np.concatenate(found)
                ids, found, held = [], [], 0
    if ids:
        yield ids, np.array([len(f) for f in found]), np.concatenate(found)


def _contexts(sizes: np.ndarray, words: np.ndarray, order: int) -> np.ndarray:
    """One row for each length of context, from 1 to ``order - 1``: a hash of the tokens before each token.

    Texts begin after as many ``BEGIN`` tokens as a context needs.
    """
    first = np.cumsum(sizes) - sizes
    found = np.full((order - 1, len(words)), BEGIN, np.uint64)
    for length, context in enumerate(found):
        context[1:] = words[:-1] if length == 0 else (found[length - 1][:-1] * SPREAD) ^ words[:-1]
        context[first] = BEGIN
    return found


def _grams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One key for each context and the word after it, from 32 bits of either, spread over all hash ranges."""
    return ((contexts & HIGH) | (words >> np.uint64(32))) * SPREAD


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``keys`` (which differ in their first column) in order, and the sums of their ``counts`` rows."""
    order = np.argsort(keys[:, 0], kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:, 0] != keys[:-1, 0]]) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[first], np.diff(np.r_[first, len(keys)])[:, None]
    return keys[first], np.add.reduceat(counts[order], first, axis=0) if len(keys) else counts


def _split(kind: str, keys: np.ndarray, counts: np.ndarray, bits: int) -> list[tuple]:
    """Sorted keys with counts as one row per hash range (the top ``bits`` of the first key)."""
    edges = np.searchsorted(keys[:, 0], np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    parts = enumerate(zip(np.split(keys, edges), np.split(counts, edges)))
    return [(kind, part, k.tobytes(), c.astype(_count_type(kind)).tobytes()) for part, (k, c) in parts if len(k)]


def _count_type(kind: str) -> str:
    return "<u8" if kind.startswith("context") else "<u4"  # sums over the corpus, or counts within one task's texts


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, PART_SCHEMA.types)], schema=PART_SCHEMA)


def _merged(group: pa.Table) -> tuple[str, int, np.ndarray, np.ndarray]:
    """One hash range of one kind: its name, number, distinct keys and summed counts.

    A row of keys is that of the n-gram, followed by those of its endings of two words and more, longest first.
    """
    kind, part = group["kind"][0].as_py(), group["part"][0].as_py()
    level, wide = int(kind.split()[-1]), kind.startswith("context")
    keys = np.concatenate([np.frombuffer(k.as_py(), "<u8") for k in group["keys"]]).reshape(-1, 1 if wide else max(1, level - 1))
    counts = np.concatenate([np.frombuffer(c.as_py(), _count_type(kind)) for c in group["counts"]]).astype(np.int64).reshape(-1, 4 if wide else 1)
    return kind, part, *_counted(keys, counts)


def _store(folder: str, kind: str, part: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Write one hash range as two arrays. A task that runs again replaces them whole, by the same content."""
    for name, array in (("keys", keys), ("values", values)):
        path = f"{folder}/{kind}-{part}-{name}.npy"
        with open(draft := f"{path}.{uuid.uuid4().hex}", "wb") as out:
            np.save(out, array)
        os.replace(draft, path)


def _report(kind: str, counts: np.ndarray) -> tuple:
    sums = [len(counts), int(counts.sum()), *(int((counts == k).sum()) for k in range(1, 5))]
    return f"{kind} sums", 0, np.array(sums, "<i8").tobytes(), b""


def mounted(folder: str) -> str:
    """The path under which every machine sees the shared folder."""
    if "://" in folder and not folder.startswith("file://"):
        raise ValueError(f"the shared folder must be mounted on every machine to map its files to memory: {folder}")
    return folder.removeprefix("file://").removeprefix("file:")


def train(docs: DataFrame, order: int = 2) -> NgramModel:
    """Count the words and the n-grams of up to ``order`` words of all rows of ``docs`` (``text``), which must be 2 at least.

    Tasks pre-count their texts, Spark brings each hash range together, and the range is stored as sorted arrays in
    the session's shared folder. From the longest n-grams follow the next shorter ones, counted by the different words
    before them, and so on down. What follows a common word is spread over all ranges; only its sums are brought together.
    Six sums per range go to Spark's driver. Of contexts and words 32 bits of a hash tell n-grams apart, so that of 10 million
    different ones about 0.2 % share their counts with another.
    """
    spark = docs.sparkSession
    bits = max(1, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    folder = f"{mounted(shared_dir(spark))}/ngrams-{uuid.uuid4().hex}"
    os.makedirs(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sizes, words in _chunks(batches, CHUNK_TOKENS):
            yield _batch(_split("word 1", *_counted(words[:, None]), bits))
            grams = np.stack([_grams(c, words) for c in _contexts(sizes, words, order)[::-1]], 1)
            yield _batch(_split(f"gram {order}", *_counted(grams), bits))

    def settle(group: pa.Table) -> pa.Table:
        """Store one range; hand on its sums, those of its contexts, and the shorter n-grams."""
        if group["kind"][0].as_py().endswith("sums"):
            return group
        kind, part, keys, counts = _merged(group)
        level = int(kind.split()[-1])
        _store(folder, kind, part, keys[:, 0], counts)
        if kind.startswith("context"):
            return pa.Table.from_batches([_batch([])])
        rows = [_report(kind, counts[:, 0])]
        if kind.startswith("gram") and level > 1:
            pairs = keys[:, :1] * BACK
            times = counts[:, 0]
            rows += _split(f"context {level}", *_counted(pairs & HIGH, np.stack([times == 1, times == 2, times > 2, times], 1).astype(np.int64)), bits)
            rows += _split(f"gram {level - 1}", *_counted(keys[:, 1:] if level > 2 else pairs << np.uint64(32)), bits)
        return pa.Table.from_batches([_batch(rows)])

    reports = docs.select(F.lit(None).cast("long").alias("doc_id"), F.col("text").cast("binary")).mapInArrow(count, PART)
    for _ in range(order):
        reports = reports.groupBy("kind", "part").applyInArrow(settle, PART)
    sums = {kind: np.zeros(6, np.int64) for kind in ("word 1", *(f"gram {level}" for level in range(1, order + 1)))}
    for kind, numbers in reports.select("kind", "keys").collect():
        sums[kind.removesuffix(" sums")] += np.frombuffer(bytes(numbers), "<i8")
    return NgramModel(folder, bits, order, {kind: tuple(map(int, s)) for kind, s in sums.items()})


class _Table:
    """Memory-mapped sorted arrays of one table; only the pages that a lookup touches are read."""

    def __init__(self, model: NgramModel, kind: str, width: int = 1):
        self.model, self.kind, self.width, self.parts = model, kind, width, {}

    def _part(self, part: int) -> tuple[np.ndarray, np.ndarray] | None:
        if part not in self.parts:
            paths = [f"{self.model.folder}/{self.kind}-{part}-{name}.npy" for name in ("keys", "values")]
            self.parts[part] = tuple(np.load(p, mmap_mode="r") for p in paths) if os.path.exists(paths[1]) else None
        return self.parts[part]

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; 0 where the table lacks it."""
        wanted, back = np.unique(keys, return_inverse=True)
        found = np.zeros((len(wanted), self.width), np.int64)
        ranges = wanted >> np.uint64(64 - self.model.bits)
        first = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]])
        for start, end in zip(first, [*first[1:], len(wanted)]):
            if part := self._part(int(ranges[start])):
                at = np.minimum(np.searchsorted(part[0], wanted[start:end]), len(part[0]) - 1)
                hit = part[0][at] == wanted[start:end]
                found[start:end][hit] = part[1][at[hit]].reshape(-1, self.width)
        return found[back] if self.width > 1 else found[back, 0]


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney takes off counts 0, 1, 2 and 3 or more, from the numbers of keys with counts 1 to 4.

    Where those are too few for the estimate, a half is taken off.
    """
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(d if 0 < d < k else 0.5 for k, d in enumerate(raw, 1))])


class Scorer:
    """Probabilities of tokens under a counted model."""

    def __init__(self, model: NgramModel):
        levels = range(1, model.order + 1)
        self.words, self.grams = _Table(model, "word 1"), {k: _Table(model, f"gram {k}") for k in levels}
        self.contexts = {k: _Table(model, f"context {k}", 4) for k in levels[1:]}
        self.vocabulary, self.total = model.sums["word 1"][:2]
        self.off = {k: discounts(*model.sums[f"gram {k}"][2:]) for k in levels}
        kinds, self.endings, once, twice, *_ = model.sums["gram 1"]
        self.spare = self.off[1] @ [0, once, twice, kinds - once - twice]

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """P(word | tokens before), which sums to 1 over the vocabulary and one unknown word.

        ``contexts`` has the hashes of 1, 2, ... tokens before each word, one row for each length.
        """
        if not self.vocabulary:
            return np.ones(len(words))
        times = self.grams[1].look_up(words & HIGH)
        found = (times - self.off[1][np.minimum(times, 3)] + self.spare / (self.vocabulary + 1)) / self.endings
        for level, context in enumerate(np.atleast_2d(contexts), 2):
            times = self.grams[level].look_up(_grams(context, words))
            followers = self.contexts[level].look_up(context & HIGH)
            total, spare = np.maximum(followers[:, 3], 1), followers[:, :3] @ self.off[level][1:]
            found = np.where(followers[:, 3] > 0, (times - self.off[level][np.minimum(times, 3)] + spare * found) / total, found)
        return found

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of words by their training counts alone, half a count added to each."""
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.vocabulary + 1)))


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs`` (``doc_id, text``).

    Scores are log10 probabilities of the whole text and its end; the perplexity is ``10 ** (-score / n_tokens)``.
    A null text is empty, which is one token. An untrained model gives every text the score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for ids, sizes, words in _chunks(batches, CHUNK_TOKENS // 3):
            counts = scorer.words.look_up(words)
            logs = np.log10(scorer.probabilities(_contexts(sizes, words, model.order), words))
            first = np.cumsum(sizes) - sizes
            columns = [sizes, np.add.reduceat((counts > 0).astype(np.int64), first), np.full(len(sizes), scorer.total),
                       np.add.reduceat(scorer.base(counts), first), np.add.reduceat(logs, first)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, columns)], names)

    field = docs.schema["doc_id"].dataType
    kind = to_arrow_type(field)
    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {field.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
