"""Hard negatives, against scoring every pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kiln.llm import hard_negatives as h

SCHEMA = "vec_id long, embedding array<float>, label int, id string, v int, score string"


def every_pair(rows, anchors, positives=5, negatives=5):
    kept = [(i, np.floor(256 * np.array(v, "float32").astype(float)), label) for i, v, label in rows
            if i is not None and label is not None and v is not None
            and all(x is not None and np.isfinite(np.float32(x)) for x in v)]
    out = []
    for a, av, al in kept:
        if not anchors(a):
            continue
        scored = sorted((-int(np.dot(av[:len(v)], v[:len(av)])), i, label) for i, v, label in kept if i != a)
        for ps, p, _ in [s for s in scored if s[2] == al][:positives]:
            hard = [(s, n) for s, n, label in scored if label != al and 80 * -ps <= 100 * -s <= 100 * -ps]
            out += [(a, p, rank, n, -ps, -s) for rank, (s, n) in enumerate(hard[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, anchors, **options):
    vectors = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(5)
    return sorted(tuple(r) for r in h.hard_negatives(vectors, anchors, **options).collect())


def made_up_vectors(n, size=16, labels=4):
    rng = np.random.default_rng(2)
    middles = rng.normal(0, 0.15, (labels, size))
    label = rng.integers(0, labels, n)
    vectors = middles[label] * 0.5 + rng.normal(0, 0.2, (n, size)) + 0.1
    return [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(vectors, label))]


def test_same_as_every_pair(spark, monkeypatch):
    rows = made_up_vectors(600)
    copies = [(1000 + i, rows[3][1], i % 2) for i in range(200)]  # a third of the rows are equal
    odd = [(5000, None, 1), (5010, [0.1, None], 1), (5020, [float("nan")] * 16, 1), (5030, [float("inf")] * 16, 2),
           (5040, [0.5] * 16, None), (5050, [], 1), (5060, [0.4] * 3, 2), (5070, [0.4] * 20, 3), (5080, [-0.5] * 16, 0)]
    rows += copies + odd
    expected = every_pair(rows, lambda i: i % 10 == 0)
    assert len(expected) > 500
    assert mined(spark, rows, F.col("id") % 10 == 0) == expected
    monkeypatch.setattr(h, "_BLOCK_BYTES", 1000)  # several blocks of anchors
    assert mined(spark, rows[:300], F.col("id") % 10 == 0) == every_pair(rows[:300], lambda i: i % 10 == 0)


def test_few_rows(spark):
    anchors = F.col("id") >= 0
    assert mined(spark, [], anchors) == []
    assert mined(spark, [(1, [], 1)], anchors) == []
    assert mined(spark, [(1, [1.0], 1), (2, [1.0], 1), (3, [0.9], 2), (4, [0.5], 2)], anchors) == [
        (1, 2, 1, 3, 65536, 58880), (2, 1, 1, 3, 65536, 58880)]
