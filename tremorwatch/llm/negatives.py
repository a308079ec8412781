"""Hard-negative mining: for anchors and their positives, close vectors of another label, by exact integer products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
TABLE_NUMBERS = 1 << 23  # subset sums that a task holds
CHUNK_NUMBERS = 1 << 20  # scores at a time
CODES = "vec_id long, label int, dims int, code binary"
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """Whether every component is there and finite, and whole numbers can hold it."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**40)) & (F.size(vector) > 0), F.lit(False))


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Whole numbers (rows by dimensions) as bits: rows, planes from the lowest, one byte for eight dimensions."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def whole_numbers(codes: np.ndarray, dims: int) -> np.ndarray:
    """The numbers that ``bit_planes`` packed; the highest plane holds the sign."""
    bits = np.unpackbits(codes, axis=2, count=dims, bitorder="little").astype(np.int64)
    values = (bits << np.arange(codes.shape[1])[None, :, None]).sum(1)
    return values - (bits[:, -1] << codes.shape[1])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions and each byte, the sum of the anchors' components where the byte has a 1."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    picks = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
    return np.stack([picks @ padded[:, at : at + 8].T for at in range(0, padded.shape[1], 8)])


def scores(codes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products (candidates by anchors): one table look-up for each byte, planes added at their weight."""
    total = np.zeros((len(codes), tables.shape[2]), np.int64)
    for plane in range(codes.shape[1]):
        part = tables[0][codes[:, plane, 0]]
        for group in range(1, len(tables)):
            part += tables[group][codes[:, plane, group]]
        total += (part << plane) * (-1 if plane == codes.shape[1] - 1 else 1)
    return total


def packed_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id, label, dims, code`` of each usable row (``vec_id, embedding, label``), and the number of bit planes.

    Components are multiplied by ``SCALE`` and rounded down. Of several rows with one id the first by label and code stays.
    """
    vector = F.col("embedding").cast("array<double>")
    clean = vectors.where("vec_id is not null and label is not null").select(F.col("vec_id").cast("long"), F.col("label").cast("int"), vector.alias("vector")).where(usable(F.col("vector")))
    largest = clean.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0.0
    planes = int(largest * SCALE + 1).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [bit_planes(np.floor(np.array(v.as_py()) * SCALE).astype(np.int64)[None], planes).tobytes() for v in batch.column(2)]
            sizes = pa.array([len(v) for v in batch.column(2)], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes, pa.array(codes, pa.binary())], ["vec_id", "label", "dims", "code"])

    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, but much work for each row
    packed = clean.mapInArrow(pack, CODES).repartition(spread, "vec_id")
    return packed.groupBy("vec_id").agg(F.min(F.struct("label", "dims", "code")).alias("row")).select("vec_id", "row.*").checkpoint(), planes


def _unpack(table: pa.Table | pa.RecordBatch, planes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows by number of dimensions: that number, ids, labels, codes."""
    ids, labels, sizes = (table.column(at).to_numpy() for at in range(3))
    for dims in np.unique(sizes):
        rows = np.flatnonzero(sizes == dims)
        codes = np.frombuffer(b"".join(table.column(3).take(pa.array(rows)).to_pylist()), np.uint8)
        yield int(dims), ids[rows], labels[rows], codes.reshape(len(rows), planes, -1)


class _Best:
    """The highest-scoring rows seen so far, ties to the smaller id."""

    def __init__(self, count: int):
        self.count, self.ids, self.scores = count, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(self.scores) == self.count:
            near = scores >= self.scores[-1]
            ids, scores = ids[near], scores[near]
        if len(ids):
            ids, scores = np.r_[self.ids, ids], np.r_[self.scores, scores]
            top = np.lexsort((ids, -scores))[: self.count]
            self.ids, self.scores = ids[top], scores[top]


def _search(packed: DataFrame, planes: int, anchors: pa.Table, count: int, positives: dict[int, list[tuple[int, int]]] | None, low: int) -> DataFrame:
    """At least the ``count`` best rows for each anchor: of its label, or for each of its ``positives`` of other labels in reach."""
    shared = packed.sparkSession.sparkContext.broadcast((anchors, positives))  # bounded by TABLE_NUMBERS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, positives = shared.value
        asked = {dims: (ids, labels, subset_sums(whole_numbers(codes, dims))) for dims, ids, labels, codes in _unpack(anchors, planes)}
        best: dict[tuple, _Best] = {}
        for batch in batches:
            for dims, ids, labels, codes in _unpack(batch, planes):
                if dims not in asked:
                    continue
                anchor_ids, anchor_labels, tables = asked[dims]
                step = max(1, CHUNK_NUMBERS // len(ids))
                for start in range(0, len(anchor_ids), step):
                    products = np.ascontiguousarray(scores(codes, np.ascontiguousarray(tables[:, :, start : start + step])).T)
                    for own, label, found in zip(anchor_ids[start : start + step].tolist(), anchor_labels[start : start + step], products):
                        if positives is None:
                            rows = np.flatnonzero((labels == label) & (ids != own))
                            best.setdefault((own, None, None), _Best(count)).add(ids[rows], found[rows])
                            continue
                        rows = np.flatnonzero(labels != label)
                        for positive, score in positives.get(own, ()):
                            near = rows[(found[rows] <= score) & (100 * found[rows] >= low * score)]
                            best.setdefault((own, positive, score), _Best(count)).add(ids[near], found[near])
        rows = [(*key, vec_id, score) for key, held in best.items() for vec_id, score in zip(held.ids.tolist(), held.scores.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return packed.select("vec_id", "label", "dims", "code").mapInArrow(run, FOUND).withColumn("rank", rank).where(F.col("rank") <= count)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows where ``is_anchor`` holds.

    ``vectors`` has ``vec_id, embedding, label``. Scores are inner products of the components times 256, rounded down.
    An anchor's positives are its ``positives`` best other rows of its label. For each, the ``negatives`` best rows of
    other labels are returned whose score lies between ``low`` percent of the positive's and all of it; a positive with
    none has no rows. Ties go to the smaller id.

    Rows without id, label or a vector of finite components (below 2**40) take no part, and vectors of different
    lengths never meet. Of several rows with one id the first by label and code counts.

    Every candidate is packed once, in bits. Anchors come in batches of bounded size, each of which passes twice over
    the packed rows: once for positives, once for negatives.
    """
    packed, planes = packed_vectors(vectors)
    asked = packed.where(is_anchor)
    anchors, dims = asked.agg(F.count("*"), F.coalesce(F.max("dims"), F.lit(1))).first()
    batches = anchors * (dims + 7) // 8 * 256 // TABLE_NUMBERS + 1
    found = []
    for number in range(batches):
        batch = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == number).select("vec_id", "label", "dims", "code").toArrow()
        near: dict[int, list[tuple[int, int]]] = {}
        for row in _search(packed, planes, batch, positives, None, low).collect():  # a few rows an anchor
            near.setdefault(row.anchor_id, []).append((row.vec_id, row.score))
        found.append(_search(packed, planes, batch, negatives, near, low).checkpoint())
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
