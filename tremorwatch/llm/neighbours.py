"""Nearest neighbours by inner product, over randomly rotated one-bit codes with error bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_NUMBERS = 1 << 21  # components of the queries that a task holds
CHUNK_NUMBERS = 1 << 20  # estimates at a time
PLANES = 4  # bits of a query's rotated components
BOUND = 1.9  # standard deviations that an estimate may be off
ROUNDING = 1e-5  # share of the vectors' lengths that single precision may be off
SEED = 29
CODES = "vec_id long, asks boolean, dims int, code binary, length double, cosine double, vector binary"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dims: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words, filled up with zeros."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One bit for each rotated component, and two correction scalars: a vector's length and its cosine to its code."""
    turned = vectors @ turn
    lengths = np.linalg.norm(vectors, axis=1)
    return packed(turned > 0), lengths, np.abs(turned).sum(1) / lengths / np.sqrt(vectors.shape[1])


class Queries:
    """Queries of one length, their rotated components rounded to whole steps and held as bit planes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.dims = ids, vectors, vectors.shape[1]
        turned = vectors @ rotation(self.dims)
        self.low = turned.min(1)
        self.step = np.maximum((turned.max(1) - self.low) / (2**PLANES - 1), 1e-300)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = [packed(levels >> plane & 1) for plane in range(PLANES)]
        rounded = self.low[:, None] + self.step[:, None] * levels
        self.sums, self.lengths = rounded.sum(1), np.linalg.norm(vectors, axis=1)
        self.slack = BOUND * np.linalg.norm(turned - rounded, axis=1) / np.sqrt(self.dims) + ROUNDING * self.lengths

    def estimate(self, part: slice, codes: np.ndarray, lengths: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products (queries by vectors), from the bits that codes and planes share, and how far each may be off."""
        shared = np.zeros((len(self.ids[part]), len(codes)), np.uint16 if self.dims < 4096 else np.uint32)
        for plane, words in enumerate(self.planes):
            for word in range(codes.shape[1]):
                shared += np.bitwise_count(words[part, word, None] & codes[:, word]).astype(shared.dtype) << plane
        column = lambda values: values[part, None].astype(np.float32)
        root, scale = np.sqrt(self.dims), (lengths / cosines).astype(np.float32)
        ones = np.bitwise_count(codes).sum(1).astype(np.float32)
        with_code = column(2 * self.step / root) * shared + column(2 * self.low / root) * ones - column(self.sums / root)
        spread = (BOUND * np.sqrt(np.maximum(0, 1 - cosines**2) / max(1, self.dims - 1))).astype(np.float32)
        return with_code * scale, (column(self.lengths) * spread + column(self.slack)) * scale


class Nearest:
    """The best vectors of a task for each query, over any number of batches."""

    def __init__(self, queries: Queries, count: int):
        self.queries, self.count = queries, count
        self.found = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries.ids)
        self.least = np.full(len(queries.ids), -np.inf)  # score that a vector must reach

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, lengths: np.ndarray, cosines: np.ndarray) -> None:
        """Score the vectors of the best estimates exactly, then those whose estimates may still reach a query's best so far."""
        step = max(1, CHUNK_NUMBERS // len(ids))
        for start in range(0, len(self.found), step):
            part = slice(start, start + step)
            products, error = self.queries.estimate(part, codes, lengths, cosines)
            first = np.argpartition(-products, min(self.count, len(ids) - 1), axis=1)[:, : self.count + 1]  # one more, as the query may be among them
            for at, near in enumerate(first, start):
                self._rank(at, ids, vectors, near)
            reaches = ~(products + error < self.least[part, None])  # overflown estimates too
            np.put_along_axis(reaches, first, False, axis=1)
            for at, near in enumerate(reaches, start):
                self._rank(at, ids, vectors, np.flatnonzero(near))

    def _rank(self, at: int, ids: np.ndarray, vectors: np.ndarray, near: np.ndarray) -> None:
        near = near[ids[near] != self.queries.ids[at]]
        if len(near):
            # Summed row by row: unlike a matrix product's, these sums don't depend on how many rows there are, so equal vectors tie.
            exact = np.einsum("ij,j->i", vectors[near], self.queries.vectors[at])
            good = ~(exact < self.least[at])
            ids, scores = np.r_[self.found[at][0], ids[near[good]]], np.r_[self.found[at][1], exact[good]]
            best = np.lexsort((ids, -scores))[: self.count]
            self.found[at] = ids[best], scores[best]
            if len(best) == self.count:
                self.least[at] = scores[best[-1]]


def by_length(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, pa.Table | pa.RecordBatch, np.ndarray]]:
    """Rows by their vectors' number of components: that number, the rows, their vectors."""
    sizes = table.column("dims").to_numpy()
    for dims in np.unique(sizes):
        rows = table.take(pa.array(np.flatnonzero(sizes == dims)))
        yield int(dims), rows, np.frombuffer(b"".join(rows.column("vector").to_pylist())).reshape(len(rows), dims)


def coded_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    """Each usable vector once with its code and scalars, dealt over all tasks and stored."""
    vector = F.col("embedding").cast("array<double>")
    clean = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"), is_query.alias("asks")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, but much work for each row
    single = clean.repartition(spread, "vec_id").groupBy("vec_id").agg(F.min(F.struct("vector", "asks")).alias("row")).select("vec_id", "row.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes, flat = np.diff(batch.column(1).offsets.to_numpy()), batch.column(1).flatten().to_numpy()
            ends = np.cumsum(sizes)
            for dims in map(int, np.unique(sizes)):
                rows = np.flatnonzero(sizes == dims)
                held = flat[(ends[rows] - dims)[:, None] + np.arange(dims)]
                if dims not in turns:
                    turns[dims] = rotation(dims)
                with np.errstate(all="ignore"):
                    codes, lengths, cosines = encode(held, turns[dims])
                ids, asks = (batch.column(at).take(pa.array(rows)) for at in (0, 2))
                binary = lambda matrix: pa.array([row.tobytes() for row in matrix], pa.binary())
                columns = [ids, asks, pa.array([dims] * len(rows), pa.int32()), binary(codes), pa.array(lengths), pa.array(cosines), binary(held)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "asks", "dims", "code", "length", "cosine", "vector"])

    return single.mapInArrow(run, CODES).checkpoint()


def nearest(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id, embedding``; rows without an id or a usable vector take no part, nor do vectors of
    another length than the query's. Ties go to the smaller id. Of several rows with one id the smallest by vector counts.

    Vectors are coded once and stay where they are. Queries come in batches of bounded size, each of which visits all
    tasks; a task estimates products from the packed bits and reads only those vectors whose bound reaches far enough.
    """
    coded = coded_vectors(vectors, is_query)
    queries, dims = coded.where("asks").agg(F.count("*"), F.coalesce(F.max("dims"), F.lit(1))).first()
    batches = queries * dims // QUERY_NUMBERS + 1
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    result = None
    for number in range(batches):
        asked = coded.where(F.col("asks") & (F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == number)).select("vec_id", "dims", "vector").toArrow()
        best = _search(coded, asked, count).withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score").checkpoint()
        result = best if result is None else result.unionByName(best)
    return result


def _search(coded: DataFrame, asked: pa.Table, count: int) -> DataFrame:
    """Each task's best vectors for each of the queries ``asked``."""
    shared = coded.sparkSession.sparkContext.broadcast(asked)  # bounded by QUERY_NUMBERS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(all="ignore"):
            best = {dims: Nearest(Queries(rows.column("vec_id").to_numpy(), held), count) for dims, rows, held in by_length(shared.value)}
            for batch in batches:
                for dims, rows, held in by_length(batch):
                    if dims in best:
                        codes = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint64).reshape(len(rows), -1)
                        best[dims].add(rows.column("vec_id").to_numpy(), held, codes, rows.column("length").to_numpy(), rows.column("cosine").to_numpy())
        for held in best.values():
            own = np.repeat(held.queries.ids, [len(ids) for ids, _ in held.found])
            ids, scores = (np.concatenate(part) for part in zip(*held.found))
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    return coded.mapInArrow(run, "query_id long, vec_id long, score double")
