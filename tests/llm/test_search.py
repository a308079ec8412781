"""Lexical search, URL filters and hard negatives against brute-force versions, on rows made up for these tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tremorwatch.llm import negatives, search, urls
from tremorwatch.session import shared_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score int, item string"


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_search(docs, items, count):
    """Every document scored for every item."""
    texts = [(doc_id, _terms(text)) for doc_id, text, *_ in docs]
    n_docs, n_terms = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    holding = Counter(term for _, t in texts for term in set(t))
    found = set()
    for item_id, text in set(items):
        ranked = []
        for doc_id, t in texts:
            times, m = Counter(t), 75 + 25 * len(t) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * times[w] // (1000 * times[w] + 12 * m)) for w in _terms(text))
            ranked.append((-score, doc_id is None, doc_id or 0, doc_id))
        found |= {(item_id, at, r[3], -r[0]) for at, r in enumerate(sorted(ranked)[:count], 1) if r[0] < 0}
    return found


def test_search_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x_y", "İ"])
    weights = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=weights / weights.sum()))
    docs = [(i, text(int(rng.integers(1, 80))), 1, "") for i in range(300)]
    docs += [(400 + i, docs[7][1], 1, "") for i in range(40)] + [docs[3], (None, docs[5][1], 1, ""), (500, None, 1, ""), (501, " -- ", 1, ""), (502, text(50_000), 1, "")]
    items = [(i, text(12)) for i in range(12)] + [(20, " ".join(words) + " W1 w1 w1"), (21, None), (22, "nowhere"), (23, "w3"), (23, "w3"), (None, "w9 w9")]
    made, asked = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, "item_id int, text string")
    want = _brute_search(docs, items, 20)
    assert {tuple(r) for r in search.search(made, asked).collect()} == want
    monkeypatch.setattr(search, "ITEM_CHARS", 100)  # several batches of items, several blocks a task
    monkeypatch.setattr(search, "BITMAP_BITS", 1 << 10)
    assert {tuple(r) for r in search.search(made, asked).collect()} == want


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a b", 1, "")], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0


def test_globs_equal_regular_expressions():
    rng = np.random.default_rng(5)
    text = lambda chars, least: "".join(rng.choice(list(chars), int(rng.integers(least, 9))))
    globs = ["**", "*", "", "a**", "**/b"] + [text("ab/*é", 1) for _ in range(120)]
    texts = ["", "a" * 300, "ab/" * 90] + [text("ab/é", 0) for _ in range(300)]
    found = urls.Automaton(globs).match([t.encode() for t in texts])
    for at, glob in enumerate(globs):
        pattern = re.compile("".join(".*" if t == "**" else "[^/]*" if t == "*" else re.escape(t) for t in re.findall(r"\*\*|.", glob)), re.DOTALL)
        assert [bool(pattern.fullmatch(t)) for t in texts] == found[:, at].tolist(), glob


def test_longest_site_rule_decides(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    cases = {
        "https://a.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"), "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"), "http://a.net": ("a.net", "", None, "allow"), "http://a.net?/": ("a.net", "", None, "allow"),
        "http://a.com/x.net/y": ("a.com", "/x.net/y", None, "allow"), "http://b.org/fr/login": ("b.org", "/fr/login", "org/fr/", "allow"),
        "http://b.org/de/login#a": ("b.org", "/de/login", None, "block"), "a.net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://y://net/": ("y:", "//net/", None, "allow"), "http://É.net/\n" + "z" * 5000: ("É.net", "/\n" + "z" * 5000, "net/", "block"),
    }
    pages = spark.createDataFrame([(None if u is None else i, u, "rule") for i, u in enumerate(cases)] * 2, "page_id int, url string, rule string")
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases) and urls.judge_urls(pages.limit(0), rules).count() == 0
    for row in got:
        assert (row.host, row.path, row.rule, row.verdict) == (cases[None] if row.page_id is None else [*cases.values()][row.page_id])


def _brute_negatives(rows, positives=5, negatives_=5):
    clean = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor, (label, vector) in clean.items():
        if anchor % 10 == 0:
            ranked = sorted((-int(v @ vector), i, other) for i, (other, v) in clean.items() if i != anchor and len(v) == len(vector))
            for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
                near = [(i, -s) for s, i, other in ranked if other != label and -80 * score <= -100 * s <= -100 * score]
                found |= {(anchor, positive, at, i, -score, s) for at, (i, s) in enumerate(near[:negatives_], 1)}
    return found


def test_negatives_equal_brute_force(spark, monkeypatch):
    shared_dir(spark)
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((3, 13))
    rows = [(i, (centres[i % 3] + rng.standard_normal(13) * 0.4).tolist(), int(rng.integers(0, 3))) for i in range(200)]
    rows += [(200 + i, rows[40][1], i % 2) for i in range(30)] + [(300, None, 1), (301, [float("nan")] * 13, 1), (302, [None] * 13, 1), (303, rows[1][1], None), (310, [1.0, 2.0], 0), (311, [1.0, 2.0], 0), (312, [1.0, 2.0], 1), (320, [0.0] * 13, 1)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows] + [(*rows[0], 0)], "vec_id long, embedding array<double>, label int, score int").repartition(4)
    want = _brute_negatives(rows)
    assert want and {tuple(r) for r in negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect()} == want
    monkeypatch.setattr(negatives, "TABLE_NUMBERS", 1 << 12)
    assert {tuple(r) for r in negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect()} == want
    assert negatives.mine_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("dims", (1, 8, 20))
def test_look_ups_give_inner_products(dims):
    rng = np.random.default_rng(dims)
    left, right = rng.integers(-300, 300, (50, dims)), rng.integers(-300, 300, (7, dims))
    codes = negatives.bit_planes(left, 10)
    assert (negatives.whole_numbers(codes, dims) == left).all()
    assert (negatives.scores(codes, negatives.subset_sums(right)) == left @ right.T).all()
