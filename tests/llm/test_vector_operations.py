import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm import codebooks, products
from playlake.llm.vectors import finite_vectors

SCHEMA = "id long, v array<double>, tag string"


def whole_vectors(seed, count, size):
    """Made-up vectors of very different lengths, with copies, near copies and zeros."""
    rnd = np.random.default_rng(seed)
    base = np.floor(rnd.normal(size=(count, size)) * 10 ** rnd.uniform(0, 3, (count, 1)))
    base[count // 2:count // 2 + 30] = base[0]
    base[-20:] = base[1] + rnd.integers(0, 2, (20, size))
    base[5] = 0
    return base


@pytest.mark.parametrize("how", [{}, {"bucket_rows": 40, "block_queries": 7, "coordinate_cosine": 0.3},
                                 {"bucket_rows": 64, "coordinate_cosine": 2.0}])
def test_products_against_all_rows(spark, how):
    v = whole_vectors(3, 300, 12)
    rows = [(i, x.tolist(), "x") for i, x in enumerate(v)] + [(900, [7.0, -3.0], "short"), (901, [], "empty")]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in products.largest_products(frame, frame.filter("id % 10 = 0"), **how).collect()]
    full = {i: np.pad(x, (0, 12 - len(x))) for i, x, _ in rows}
    want = []
    for q in [i for i in full if i % 10 == 0]:
        best = sorted((-float(full[q] @ x), i) for i, x in full.items() if i != q)[:5]
        want += [(q, n, i, -p) for n, (p, i) in enumerate(best, 1)]
    assert sorted(got) == sorted(want)


def test_products_of_few_or_no_rows(spark):
    frame = spark.createDataFrame([(1, [1.0], None), (2, [-2.0], None), (2, [-2.0], None)], SCHEMA)
    got = sorted(tuple(r) for r in products.largest_products(frame, frame).collect())
    assert got == [(1, 1, 2, -2.0), (1, 2, 2, -2.0), (2, 1, 1, -2.0)]
    assert products.largest_products(frame.limit(0), frame.limit(0)).count() == 0


def test_only_finite_vectors_take_part(spark):
    rows = [(1, [1.0, 2.0], "a"), (2, None, "b"), (3, [1.0, None], "c"), (4, [float("nan"), 1.0], "d"),
            (5, [float("-inf"), 1.0], "e"), (None, [1.0, 1.0], "f"), (6, [0.0, 0.0], None)]
    got = finite_vectors(spark.createDataFrame(rows, SCHEMA), "id", "v", "tag").collect()
    assert [(r.id, r.tag) for r in got] == [(1, "a"), (6, None)]


def plain_codes(v, parts, entries, rounds):
    width = -(-v.shape[1] // parts)
    points = np.pad(v, ((0, 0), (0, parts * width - v.shape[1]))).reshape(-1, parts, width)
    books = points[:entries].copy()
    def nearest():
        return np.array([[int(np.square(books[:, p] - x[p]).sum(axis=1).argmin()) for p in range(parts)] for x in points])
    for _ in range(rounds):
        code = nearest()
        for p in range(parts):
            for e in set(code[:, p]):
                books[e, p] = np.floor(points[code[:, p] == e, p].sum(axis=0) / (code[:, p] == e).sum())
    code = nearest()
    error = [sum(np.square(books[c[p], p] - x[p]).sum() for p in range(parts)) for c, x in zip(code, points)]
    return code.tolist(), error, books.swapaxes(0, 1)


@pytest.mark.parametrize("size, leaf_rows, block_rows", [(12, 2, 1000), (11, 8, 70)])
def test_codes_against_plain_assignment(spark, size, leaf_rows, block_rows):
    v = whole_vectors(4, 260, size)
    v[1:4] = v[0]  # equal entries: the first one owns their points
    rows = [(i, x.tolist(), None if i % 3 else "t") for i, x in enumerate(v)] + [(999, [1.0], "short")]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("code", F.lit("old"))
    coded, books = codebooks.compress(frame, parts=4, entries=20, rounds=2, block_rows=block_rows, leaf_rows=leaf_rows)
    code, error, want = plain_codes(v, 4, 20, 2)
    assert np.array_equal(books, want)
    assert sorted((r.id, r.tag or "", r.code, r.error) for r in coded.collect()) == \
        [(i, "" if i % 3 else "t", code[i], error[i]) for i in range(len(v))]


def test_codes_of_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(2, [3.0, 4.0], None), (7, [3.0, 4.0], None)], SCHEMA)
    coded, books = codebooks.compress(frame, parts=2)
    assert books.shape == (2, 2, 1) and [(r.code, r.error) for r in coded.collect()] == [([0, 0], 0)] * 2
    assert codebooks.compress(frame.limit(0))[0].count() == 0


def test_trees_hold_every_point_once():
    points = whole_vectors(6, 500, 3)
    tree = codebooks.metric_tree(points, 16)
    assert sorted(tree["rows"]) == list(range(500)) and tree["stop"][0] == 500 and tree["next"][0] == len(tree["start"])
    sums = tree["sums"].reshape(-1, 3)
    for a, b, total, radius in zip(tree["start"], tree["stop"], sums, tree["radius"]):
        inside = points[tree["rows"][a:b]]
        assert np.array_equal(inside.sum(axis=0), total)
        assert np.sqrt(np.square(inside - total / (b - a)).sum(axis=1)).max() <= radius * (1 + 1e-9)
