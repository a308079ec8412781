"""Language-model scores against a plain-Python modified Kneser-Ney model, on texts made up for these tests."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tremorwatch.llm import ngrams
from tremorwatch.session import shared_dir

TEXTS = ["a b a b c", "b a", None, "A c c", "a b c a b d", "the cat sat on the mat", "The cat  ate the rat", "", "a b a b c", "é é b"] * 2 + ["x y z " * 200]


def _tokens(text):
    return [*(text or "").lower().split(), "\n"]


def _off(counts):
    """Discounts from the numbers of n-grams seen once to four times."""
    n = [sum(c == k for c in counts.values()) for k in range(1, 5)]
    return lambda c: ngrams.discounts(*n)[min(c, 3)]


def _brute_model(texts, order):
    """P(word | context) by dictionaries, longest n-grams first counted raw, shorter ones by the words before them."""
    counts = {order: Counter()}
    for text in texts:
        padded = ["\t"] * (order - 1) + _tokens(text)
        counts[order].update(tuple(padded[i : i + order]) for i in range(len(padded) - order + 1))
    for level in range(order - 1, 0, -1):
        counts[level] = Counter(gram[1:] for gram in counts[level + 1])
    after = {level: defaultdict(list) for level in counts}
    for level, grams in counts.items():
        for gram, n in grams.items():
            after[level][gram[:-1]].append(n)
    off, vocabulary = {level: _off(grams) for level, grams in counts.items()}, len(counts[1])

    def probability(context, word):
        level = len(context) + 1
        lower = probability(context[1:], word) if context else 1 / (vocabulary + 1)
        seen = after[level].get(context)
        if not seen:
            return lower
        n = counts[level][(*context, word)]
        return (n - off[level](n) + sum(map(off[level], seen)) * lower) / sum(seen)

    return probability


@pytest.mark.parametrize("order", (2, 3, 4))
def test_scores_equal_plain_python(spark, order):
    shared_dir(spark)
    asked = [*TEXTS[:10], "a b unseen c", "mat the on"]
    train = spark.createDataFrame([(t,) for t in TEXTS], "text string").repartition(3)
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(asked)], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in ngrams.score(docs, ngrams.train(train, order)).collect()}
    model, words = _brute_model(TEXTS, order), Counter(w for t in TEXTS for w in _tokens(t))
    for i, text in enumerate(asked):
        padded = ["\t"] * (order - 1) + _tokens(text)
        want = sum(math.log10(model(tuple(padded[at : at + order - 1]), padded[at + order - 1])) for at in range(len(padded) - order + 1))
        base = sum(math.log10((words[w] + 0.5) / (words.total() + 0.5 * (len(words) + 1))) for w in _tokens(text))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(_tokens(text)), sum(w in words for w in _tokens(text)), words.total())
        assert got[i].score == pytest.approx(want) and got[i].base_score == pytest.approx(base)


def test_longer_contexts_predict_better(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.permutation(["a b c d", "c b a e", "b b d a"]).tolist() * 3) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [ngrams.score(docs.where("doc_id >= 150"), ngrams.train(docs.where("doc_id < 150"), order)).agg({"score": "sum"}).first()[0] for order in (2, 3)]
    assert scores[0] < scores[1] < 0
