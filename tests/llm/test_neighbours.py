"""Nearest vectors against brute force, on vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tremorwatch.llm import neighbours
from tremorwatch.session import shared_dir


def _brute_force(rows, count):
    clean = {i: np.array(v, float) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all() and any(v)}
    found = set()
    for own, query in clean.items():
        if own % 5 == 0:
            ranked = sorted((-float((v * query).sum()), i) for i, v in clean.items() if i != own and len(v) == len(query))
            found |= {(own, at, i, round(-score, 9)) for at, (score, i) in enumerate(ranked[:count], 1)}
    return found


def test_nearest_equal_brute_force(spark, monkeypatch):
    shared_dir(spark)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((4, 70)) + 0.5
    rows = [(i, (centres[i % 4] + rng.standard_normal(70) * 0.6).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[15][1]) for i in range(60)]  # more ties than places
    rows += [(2000, None), (2005, [0.0] * 70), (2010, [float("nan")] * 70), (2015, [None] * 70), (2020, []), (None, rows[0][1])]
    rows += [(3000, [2.0]), (3001, [-1.0]), (3002, [1.0]), (3005, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + rows[:20]], "vec_id long, embedding array<double>, rank int").repartition(5)
    want = _brute_force(rows, 20)
    for numbers in (neighbours.QUERY_NUMBERS, 70 * 40):
        monkeypatch.setattr(neighbours, "QUERY_NUMBERS", numbers)
        got = {(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in neighbours.nearest(vectors, F.col("vec_id") % 5 == 0, 20).collect()}
        assert len(got) == len(want) and len(got & want) >= 0.995 * len(want)
        assert {r for r in got if r[0] in (15, 1000, 3000)} == {r for r in want if r[0] in (15, 1000, 3000)}


@pytest.mark.parametrize("dims", (1, 64, 100))
def test_bounds_hold_the_products(dims):
    rng = np.random.default_rng(dims)
    vectors, asked = rng.standard_normal((2000, dims)) * 3, rng.standard_normal((50, dims))
    products, error = neighbours.Queries(np.arange(50), asked).estimate(slice(0, 50), *neighbours.encode(vectors, neighbours.rotation(dims)))
    assert (np.abs(products - asked @ vectors.T) <= error).mean() > 0.93  # the bound is 1.9 standard deviations
