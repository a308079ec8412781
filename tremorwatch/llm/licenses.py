"""License scans: an exact set-similarity join of text blocks with license templates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch.llm.rows import row_key

# Words after ASCII lower-casing: digits, a to z, and everything outside ASCII.
TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_WORDS = 128


class Template(NamedTuple):
    """Words that mark a license. A ``phrase`` must stand word for word; a notice may differ a little.

    A passage is no such notice if it lacks one of the words ``must``, or holds one of ``never``, which tell related licenses apart.
    """

    label: str
    text: str
    phrase: bool = False
    must: str = ""
    never: str = ""


# Short grants, found word for word.
PHRASES = (
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
)

# Opening sentences of the common public license notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction"),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
             "that the following conditions are met"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
             "public license as published by the free software foundation", must="gnu general", never="lesser affero"),
    Template("gpl", "licensed under the gnu general public license version", must="gnu general", never="lesser affero"),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
             "public license as published by the free software foundation", must="gnu lesser"),
    Template("lgpl", "licensed under the gnu lesser general public license version", must="gnu lesser"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license", must="mozilla"),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial license", must="creative commons noncommercial"),
    Template("cc-by", "licensed under a creative commons attribution license", must="creative commons attribution",
             never="noncommercial commercial sharealike noderivatives noderivs"),
)
# A notice's words lie within this many times its own length.
SPREAD = 1.5
# Words around them that may still name another license.
MARGIN = 4


def _words(text: str) -> Column:
    """Lower-cased words. The Kelvin sign is the one character outside ASCII whose lower case is a letter a to z."""
    plain = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("κ"))
    return F.regexp_extract_all(F.lower(plain), F.lit(TOKEN), F.lit(0))


def _strings(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _need(template: Template, threshold: float) -> int:
    """How many of its distinct words a block must hold to match ``template``."""
    size = len(set(template.text.split()))
    return size if template.phrase else math.ceil(threshold * size - 1e-9)


def _prefix_index(spark: SparkSession, templates: Sequence[Template], order: Sequence[str], threshold: float) -> DataFrame:
    """One row per template and prefix word; a few hundred rows, set by the templates alone.

    With its words sorted rarest first, a block that holds ``need`` of a template's words holds one
    of the first ``size - need + 1``.
    """
    rows = []
    for t in templates:
        words = sorted(set(t.text.split()), key=order.index)
        need = _need(t, threshold)
        for at, word in enumerate(words[: len(words) - need + 1]):
            rows.append((word, at, t.label, words, need, t.text.split() if t.phrase else None, t.must.split(), t.never.split(), math.ceil(SPREAD * len(t.text.split()))))
    return spark.createDataFrame(rows, "word string, word_at int, label string, words array<string>, need int, phrase array<string>, "
                                       "must array<string>, never array<string>, span int")


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, threshold: float = 0.8) -> DataFrame:
    """License labels of every document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``docs`` has ``doc_id, text``; a null or empty text has no words and no labels. The text is
    cut into overlapping blocks, so that any passage as long as a template lies whole in one. A
    block matches a template if at least ``threshold`` of its distinct words lie close together (all, in a row,
    for a phrase). ``n_base`` counts the places of phrases, ``first_word`` and ``last_word`` are
    the smallest and largest start, ``labels`` also has those of notices, and ``score`` is the
    highest share of a template's words found in a matching block. Copies of a row get equal results.

    Every text is cut into words once. What is stored of it is its template words, and those blocks that hold
    enough words of some template. Template words are ranked by the number of documents that hold them. Prefix, length and
    position filters on that ranking leave few pairs of block and template to compare, and none is missed.
    """
    spark = docs.sparkSession
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    overlap = max(math.ceil(SPREAD * len(t.text.split())) for t in templates) + MARGIN
    wanted = F.array(*[F.struct(_strings(sorted(set(t.text.split()))).alias("words"), F.lit(_need(t, threshold)).alias("need")) for t in templates])
    enough = lambda words: F.exists(wanted, lambda t: F.size(F.array_intersect(t["words"], words)) >= t["need"])

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK_WORDS))
    blocks = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, BLOCK_WORDS + overlap).alias("words")))
    worded = docs.select("doc_id", row_key().alias("key"), _words("text").alias("words")) \
        .select("*", F.array_intersect(_strings(vocabulary), "words").alias("known")) \
        .select("doc_id", "key", F.size("words").cast("long").alias("n_words"), "known",
                F.when(enough(F.col("known")), F.filter(blocks, lambda b: enough(b["words"]))).alias("blocks")).checkpoint()

    found = worded.select(F.explode("known").alias("word"))
    frequency = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}  # at most one row per template word
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    index = _prefix_index(spark, templates, order, threshold)

    block = worded.select("key", F.explode("blocks").alias("block")) \
        .select("key", "block", F.array_intersect(_strings(order), F.col("block.words")).alias("held"))
    tokens = block.select("key", "block", "held", F.posexplode("held").alias("held_at", "held_word"))
    pairs = tokens.join(F.broadcast(index), F.col("held_word") == F.col("word")) \
        .where(F.size("held") >= F.col("need")) \
        .where(1 + F.least(F.size("words") - F.col("word_at") - 1, F.size("held") - F.col("held_at") - 1) >= F.col("need"))
    starts = F.sequence(F.lit(0), F.least(F.lit(BLOCK_WORDS), F.size("block.words")) - 1)
    near = lambda p: F.slice("block.words", p + 1, F.col("span"))
    around = lambda p: F.slice("block.words", F.greatest(p - MARGIN, F.lit(0)) + 1, F.col("span") + 2 * MARGIN)
    tells = lambda p: (F.size(F.array_intersect(near(p), "must")) == F.size("must")) & ~F.arrays_overlap(around(p), "never")
    close = F.array_max(F.transform(starts, lambda p: F.when(tells(p), F.size(F.array_intersect(near(p), "words"))).otherwise(0)))
    share = F.when(F.size(F.array_intersect("words", "held")) < F.col("need"), 0).when(F.col("phrase").isNotNull(), F.size("words")).otherwise(close)
    here = F.filter(starts, lambda p: F.slice("block.words", p + 1, F.size("phrase")) == F.col("phrase"))
    one = pairs.where(~F.arrays_overlap(F.slice("words", 1, F.col("word_at")), "held"))  # a pair may share several prefix words: its first counts
    matches = one.withColumn("share", share).where(F.col("share") >= F.col("need")) \
        .select("key", "label", "phrase", (F.col("share") / F.size("words")).alias("share"), F.col("block.start").alias("start"),
                F.when(F.col("phrase").isNotNull(), here).alias("places")) \
        .where(F.col("phrase").isNull() | (F.size("places") > 0)).distinct()
    base = F.col("phrase").isNotNull()
    labelled = matches.groupBy("key").agg(
        F.sum(F.when(base, F.size("places"))).alias("n_base"),
        F.min(F.when(base, F.col("start") + F.array_min("places"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start") + F.array_max("places"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"))
    return worded.join(labelled, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
