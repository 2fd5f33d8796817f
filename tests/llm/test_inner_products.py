"""Largest inner products, against computing all of them."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cabflow.llm import inner_products

SCHEMA = "label string, vec_id long, embedding array<double>, size int"


def expected(rows, queries, k):
    usable = {i: [math.floor(256 * x) for x in v] for _, i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in usable:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=True)), i) for i, v in usable.items()
                            if i != q and len(v) == len(usable[q]))
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def made_up(lengths, seed=0):
    """Vectors around a few directions, with copies, zeros and unusable ones among them."""
    draw = np.random.default_rng(seed)
    around = draw.normal(size=(6, 8))
    vectors = around[draw.integers(6, size=400)] + 0.1 * draw.normal(size=(400, 8))
    vectors *= (lengths(draw, 400) / np.linalg.norm(vectors, axis=1))[:, None]
    vectors[50:180] = vectors[50]
    vectors[180:185] = 0
    rows = [("x", i, list(map(float, v)), 1) for i, v in enumerate(vectors)]
    odd = [None, [None] * 8, [math.nan] + [0.0] * 7, [math.inf] * 8, [], [1.0, 2.0], [3.0, -1.0], [1e6] * 8, [-1e7] * 8]
    return rows + [(None, 1000 + i, v, None) for i, v in enumerate(odd)]


@pytest.mark.parametrize("lengths,held,asked", [
    (lambda draw, n: np.ones(n), 1 << 15, 1 << 14), (lambda draw, n: np.ones(n), 50, 7),
    (lambda draw, n: draw.lognormal(0, 2, n), 60, 9)])
def test_matches_all_products(spark, lengths, held, asked):
    rows = made_up(lengths)
    table = spark.createDataFrame(rows, SCHEMA)
    for k in (1, 5):
        found = inner_products.largest_products(table, table.where("vec_id % 5 = 0"), k, held, asked)
        assert sorted(map(tuple, found.collect())) == expected(rows, [i for _, i, _, _ in rows if i % 5 == 0], k)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([("a", 1, [0.5], 1), ("b", 2, [-0.5], 1)], SCHEMA)
    assert sorted(map(tuple, inner_products.largest_products(table, table).collect())) == [(1, 1, 2, -128 * 128), (2, 1, 1, -128 * 128)]
    assert inner_products.largest_products(table.limit(0), table.limit(0)).collect() == []


def test_both_ways_of_pruning_leave_vectors_out():
    draw = np.random.default_rng(1)
    vectors = np.eye(8)[draw.integers(8, size=800)] * 100 + draw.normal(size=(800, 8))
    for held, bar in ((vectors, 9500.0), (vectors * draw.lognormal(0, 1, 800)[:, None], 30000.0)):
        queries = held[:40]
        met = 0
        for rows, chosen in inner_products.pruned(queries, np.full(40, bar), held):
            met += len(rows) * len(chosen)
            gone = np.setdiff1d(np.arange(800), chosen)
            assert (queries[rows] @ held[gone].T < bar).all()
        assert met < 0.7 * 40 * 800
