"""Ranked lexical search: the documents that score highest on the terms of each query item."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# Digits, letters in lower case and all bytes of characters outside ASCII belong to terms; the rest parts them.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
ITEM_CHARS = 1 << 21  # query text that one pass over the documents answers
BITMAP_BITS = 1 << 27  # terms by documents of one block
FIRST_SCORED = 64
NO_ID = np.iinfo(np.int64).max


class Item(NamedTuple):
    """A query: its distinct terms, and the weight of each times its occurrences in the query."""

    item_id: object
    terms: np.ndarray
    weights: np.ndarray


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(TERM_BYTES).split()


class Block:
    """Documents with one bitmap per query term, and what each occurrence adds to a score per unit of weight."""

    def __init__(self, texts: list[list[bytes]], vocabulary: dict[bytes, int], n_docs: int, n_terms: int):
        self.size = len(texts)
        found = []
        for at, words in enumerate(texts):
            ids = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
            found.append(ids[ids >= 0] * self.size + at)
        self.keys, times = np.unique(np.concatenate(found), return_counts=True)
        spread = np.array([75 + 25 * len(words) * n_docs // n_terms for words in texts], np.int64)  # longer documents score less
        self.impacts = 1_000_000_000 * times // (1000 * times + 12 * spread[self.keys % self.size])
        self.terms, first = np.unique(self.keys // self.size, return_index=True)
        self.peaks = np.maximum.reduceat(self.impacts, first) if len(first) else first
        held = np.zeros((len(self.terms), self.size), bool)
        held[np.searchsorted(self.terms, self.keys // self.size), self.keys % self.size] = True
        self.bitmaps = np.packbits(held, axis=1)

    def masks(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents ordered by which of the terms they hold, where each such group begins, and its terms as 0 and 1."""
        held = np.packbits(np.unpackbits(self.bitmaps[rows], axis=1, count=self.size), axis=0)
        wide = np.zeros((self.size, -(-len(held) // 8) * 8), np.uint8)
        wide[:, : len(held)] = held.T
        masks = wide.view(np.uint64)
        order = np.lexsort(masks.T)
        masks = masks[order]
        first = np.flatnonzero(np.r_[True, (masks[1:] != masks[:-1]).any(1)])
        return order, first, np.unpackbits(wide[order[first]], axis=1, count=len(rows))

    def scores(self, item: Item, documents: np.ndarray) -> np.ndarray:
        wanted = item.terms[:, None] * self.size + documents
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return (item.weights[:, None] * np.where(self.keys[at] == wanted, self.impacts[at], 0)).sum(0)

    def best(self, item: Item, ids: np.ndarray, count: int, held: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``held`` (scores, ids) improved by this block's documents.

        Groups are scored by descending maximum score, that of a document with each of the group's terms
        at its peak. The search ends when no further group can reach the last place held.
        """
        known = np.isin(item.terms, self.terms)
        if not known.any():
            return held
        item = Item(item.item_id, item.terms[known], item.weights[known])
        rows = np.searchsorted(self.terms, item.terms)
        order, first, masks = self.masks(rows)
        most = masks @ (item.weights * self.peaks[rows])
        sizes = np.diff(np.r_[first, self.size])
        turn = np.argsort(-most, kind="stable")
        reached, done, step = np.cumsum(sizes[turn]), 0, FIRST_SCORED
        while done < len(turn):
            least = held[0][-1] if len(held[0]) == count else 1
            if most[turn[done]] < least:
                break
            end = int(np.searchsorted(reached, (reached[done - 1] if done else 0) + step)) + 1
            end = min(end, int(np.searchsorted(-most[turn], -least, "right")))
            groups = turn[done:end]
            documents = order[np.repeat(first[groups] - np.r_[0, np.cumsum(sizes[groups])[:-1]], sizes[groups]) + np.arange(sizes[groups].sum())]
            scores = self.scores(item, documents)
            scores, found = np.r_[held[0], scores[scores > 0]], np.r_[held[1], ids[documents[scores > 0]]]
            top = np.lexsort((found, -scores))[:count]
            held, done, step = (scores[top], found[top]), end, step * 4
        return held


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of ``vocabulary``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, holding, sums = vocabulary.keys(), Counter(), [0, 0]
        for batch in batches:
            for text in batch.column(0):
                words = terms_of(text.as_py())
                sums[0] += bool(words)
                sums[1] += len(words)
                holding.update(known & set(words))
        numbers = [-2, -1, *map(vocabulary.get, holding)]
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array([*sums, *holding.values()], pa.int64())], ["term", "n"])

    held = np.zeros(len(vocabulary) + 2, np.int64)
    for term, n in docs.select(F.col("text").cast("binary")).mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        held[term + 2] = n
    return int(held[0]), int(held[1]), held[2:]


def _search_batch(docs: DataFrame, asked: list[tuple], count: int, kind: str) -> DataFrame:
    """``item, item_id, doc_id, score``: at least the ``count`` best documents of each asked ``(item_id, text)``."""
    counted = [Counter(terms_of(text)) for _, text in asked]
    vocabulary = {term: at for at, term in enumerate(dict.fromkeys(term for terms in counted for term in terms))}
    n_docs, n_terms, holding = _term_counts(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    items = []
    for (item_id, _), terms in zip(asked, counted):
        ids = np.array([vocabulary[t] for t in terms], np.int64)
        items.append(Item(item_id, ids, weights[ids] * np.array([*terms.values()], np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, items))  # bounded by ITEM_CHARS
    most = max(8, BITMAP_BITS // max(1, len(vocabulary)))
    item_type = to_arrow_type(docs.sparkSession.createDataFrame([], f"item_id {kind}").schema[0].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, items = shared.value
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            for start in range(0, len(batch), most):
                part = batch.slice(start, most)
                texts = [terms_of(text.as_py()) for text in part.column(1)]
                block = Block(texts, vocabulary, n_docs, max(1, n_terms))
                ids = part.column(0).fill_null(NO_ID).to_numpy()
                held = [block.best(item, ids, count, best) for item, best in zip(items, held)]
        for at, (item, (scores, ids)) in enumerate(zip(items, held)):
            if len(ids):
                columns = [pa.array([at] * len(ids), pa.int64()), pa.array([item.item_id] * len(ids), item_type), pa.array(ids, mask=ids == NO_ID), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, f"item long, item_id {kind}, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``count`` documents of ``docs`` that score highest for each row of ``items``.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``. Only documents with a score above 0 are returned, so
    null and empty texts never are, and an item without terms has no rows. Equal scores go to the smaller
    ``doc_id``, a null one last. A repeated row of ``docs`` is a document of its own; a repeated row of ``items`` counts once.

    Each task groups its documents by which of an item's terms they hold, scores those groups that can still
    reach the item's best ones, and hands on ``count`` rows an item. Items are read in batches of bounded size, each
    answered by two passes over the documents: one counts terms, one scores.
    """
    asked = items.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).distinct()
    kind = items.schema["item_id"].dataType.simpleString()
    chars = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = chars // ITEM_CHARS + 1
    found = None
    for number in range(batches):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)) == number).collect()
        best = _search_batch(docs, [(item_id, bytes(text)) for item_id, text in part], count, kind).withColumn("batch", F.lit(number))
        found = best if found is None else found.unionByName(best)
    rank = F.row_number().over(Window.partitionBy("batch", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
