"""Language identification: known words first, then ever shorter character n-grams of unseen words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.llm.rows import row_key

# A letter, then letters and the marks that some scripts write with them.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
LONGEST = 4
UNKNOWN = "und"
# Unseen words are scored once per task; past this many, a task starts its list anew.
REMEMBERED = 300_000


class LanguageModel(NamedTuple):
    """Log-probability of each language given a word or n-gram, one row of ``logs`` per entry of ``words`` and ``grams``."""

    languages: tuple[str, ...]
    words: dict[str, int]
    grams: dict[str, int]
    logs: np.ndarray


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return LETTERS.findall((text or "").lower())


def grams_of(word: str) -> Iterator[str]:
    """All n-grams of 1 to ``LONGEST`` characters, with the word's bounds marked."""
    marked = f"<{word}>"
    for length in range(1, LONGEST + 1):
        for at in range(len(marked) - length + 1):
            yield marked[at : at + length]


def train(docs: DataFrame, sample: int = 1_000, least: int = 2) -> LanguageModel:
    """Learn word and n-gram frequencies per language from ``docs`` (``doc_id, text, lang``).

    At most ``sample`` rows of each language are used, the first by a hash of their id and text; a repeated row
    counts once. Words seen under ``least`` times are left to their n-grams. Frequencies are smoothed by half a count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for lang, text in zip(batch.column(0), batch.column(1)):
                for word, times in Counter(words_of(text.as_py())).items():
                    found[lang.as_py(), True, word] += times
                    for gram in grams_of(word):
                        found[lang.as_py(), False, gram] += times
            columns = list(zip(*[(*key, times) for key, times in found.items()])) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.bool_(), pa.string(), pa.int64()))], ["lang", "whole", "part", "times"])

    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = docs.where(F.col("lang").isNotNull()).select("lang", "text", row_key().alias("turn"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("turn"))  # by hashes alone: no task gathers texts
    turns = known.select("lang", "turn").distinct().withColumn("place", place).where(F.col("place") <= sample).drop("place")
    chosen = known.join(F.broadcast(turns), ["lang", "turn"]).repartition(spread, "turn").dropDuplicates(["lang", "turn"])
    counted = chosen.select("lang", "text") \
        .mapInArrow(count, "lang string, whole boolean, part string, times long") \
        .groupBy("whole", "part", "lang").agg(F.sum("times").alias("times")) \
        .groupBy("whole", "part").agg(F.map_from_entries(F.collect_list(F.struct("lang", "times"))).alias("by_lang"), F.sum("times").alias("times")) \
        .where(F.col("times") >= least).toArrow()
    languages = tuple(sorted({lang for row in counted["by_lang"] for lang, _ in row.as_py()}))
    place = {lang: i for i, lang in enumerate(languages)}
    counts, tables = np.full((len(counted), len(languages)), 0.5), ({}, {})
    whole = np.array(counted["whole"].to_pylist(), bool)
    for at, (is_word, part, by_lang) in enumerate(zip(whole, counted["part"], counted["by_lang"])):
        tables[int(is_word)][part.as_py()] = at
        for lang, times in by_lang.as_py():
            counts[at, place[lang]] += times
    for kind in (whole, ~whole):
        counts[kind] /= counts[kind].sum(0)
    logs = np.log(counts / counts.sum(1, keepdims=True)) if len(languages) else counts
    return LanguageModel(languages, tables[1], tables[0], logs.astype(np.float32))


class _Scores(dict):
    """Row of each word in ``logs``; an unseen word gets one from the longest known n-grams at its characters."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.grams, self.logs, self.used = model.grams, np.zeros((len(model.logs) + REMEMBERED, len(model.languages)), np.float32), len(model.logs)
        self.logs[: self.used] = model.logs

    def __missing__(self, word: str) -> int:
        marked, rows = f"<{word}>", []
        for at in range(len(marked)):
            for end in range(min(len(marked), at + LONGEST), at, -1):
                if (row := self.grams.get(marked[at:end])) is not None:
                    rows.append(row)
                    break
        if rows:
            self.logs[self.used] = self.logs[rows].mean(0)
        self[word] = self.used
        self.used += 1
        return self.used - 1


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``docs`` (``doc_id, text``).

    The score is the language's share of the probability. A null text, one without letters, or a model
    without languages gives ``und`` and 0. Of equally likely languages the first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, scores = shared.value, None
        for batch in batches:
            found = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                if not words or not model.languages:
                    found.append((UNKNOWN, 0.0))
                    continue
                unseen = len(words)
                if scores is None or scores.used + unseen > len(scores.logs):
                    scores = _Scores(model)
                total = np.zeros(len(model.languages))
                for at in range(0, unseen, REMEMBERED):
                    if scores.used + REMEMBERED > len(scores.logs) and unseen > REMEMBERED:
                        scores = _Scores(model)
                    total += scores.logs[[scores[w] for w in words[at : at + REMEMBERED]]].sum(0, dtype=float)
                best = int(total.argmax())
                found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            langs, shares = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(shares, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
