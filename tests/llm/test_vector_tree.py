"""Neighbours against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from atmpulse.llm.vector_tree import nearest_neighbours


def brute_force(rows, queries, count):
    return {q: [i for _, i in sorted((math.dist(vq, v), i) for i, v in rows if i != q)[:count]] for q, vq in rows if q in queries}


def run(spark, rows, every, count=10, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, "vec_id", "embedding", F.col("id") % every == 0, count, **options).orderBy("query_id", "rank").collect()
    out = {}
    for r in found:
        out.setdefault(r.query_id, []).append(r.id)
        assert r.rank == len(out[r.query_id])
    return out


def test_recall(spark):
    """A fitted sample smaller than the table, clusters, and one vector repeated in a third of all rows."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 6000)] + rng.normal(size=(6000, 16)) * 0.4
    vectors[::3] = vectors[0]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    found, expected = run(spark, rows, 100, sample_rows=2000), brute_force(rows, set(range(0, 6000, 100)), 10)
    assert found.keys() == expected.keys()
    assert sum(len(set(found[q]) & set(expected[q])) for q in expected) >= 0.9 * 10 * len(expected)
    assert found[0] == expected[0] == list(range(3, 33, 3))


def test_odd_vectors(spark):
    """Null, zero, broken and short vectors take no part; few candidates are all returned."""
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, [1.0, None]),
            (7, [1.0]), (None, [1.0, 1.0]), (8, [1.0, -1.0]), (0, [1.0, 0.0]), (9, [])]
    assert run(spark, rows, 8) == {0: [1, 8], 8: [0, 0, 1]}
    assert run(spark, rows[2:4], 1) == run(spark, rows[:0], 1) == {}
    assert run(spark, rows[:1], 1) == {}
