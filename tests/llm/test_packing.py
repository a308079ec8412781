"""Token pieces against the tokenizer itself, and the sequences that plans make of skewed lengths."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tremorwatch.llm import packing
from tremorwatch.session import shared_dir


def test_pieces_equal_plain_python(spark):
    shared_dir(spark)
    texts = [None, "", "One two  three\n\n", "é𝔸 <|endoftext|> 12", " " * 1_000_000 + "end", "\n " * 400_000, "word " * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int").repartition(2)
    got = packing.pack(packing.token_pieces(docs, os.environ["TOKENIZER_DIR"]).checkpoint()).toPandas().sort_values(["doc_id", "piece"])
    tokenizer, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 1024 + 1
        bounds = [0, *range(first, len(ids) + 1, 1024)]
        want += [(i, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for n, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    assert [tuple(r) for r in got[["doc_id", "piece", "start", "length", "ids_crc32"]].to_numpy().tolist()] == want
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all() and sequence.length.sum() <= 1024


def test_the_program_beats_best_fit_where_that_wastes_room():
    """Thirds and longer pieces: best-fit pairs the long ones and leaves the short ones alone."""
    histogram = np.zeros(1025, np.int64)
    histogram[[512, 341, 171]] = 3000, 3000, 3000
    lone = sum(times for times, _ in packing._best_fit(histogram))
    plan = packing.plan_sequences(histogram)
    assert (sum(times * pattern for times, pattern in plan) == histogram).all()
    assert sum(times for times, _ in plan) == 3000 < lone
