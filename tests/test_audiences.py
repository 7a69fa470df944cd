"""Set similarity and the join that splits keys, against plain computations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from kiln.operators.skew import join_split


def most_similar(uses, k):
    users = defaultdict(set)
    for item, member in uses:
        if item is not None and member is not None:
            users[item].add(member)
    out = []
    for item in users:
        scored = sorted((-len(users[item] & users[o]) / len(users[item] | users[o]), o) for o in users if o != item)
        out += [(item, rank, o, -s) for rank, (s, o) in enumerate([x for x in scored if x[0] < 0][:k], 1)]
    return sorted(out)


def shuffled_bytes(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).length() for i in range(files.size()))


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("most", [1, 7, 10**6])
def test_split_join_equals_plain_join(spark, how, most):
    rows = [(i, "hot" if i % 3 else f"k{i % 11}") for i in range(200)] + [(200, None), (201, None), (5, "hot")]
    left = spark.createDataFrame(rows, "n int, key string")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("k3", 3), (None, 4), ("unused", 5)], "key string, v int")
    expected = left.join(right, "key", how)
    assert sorted(map(str, join_split(left, right, "key", how, most).select(*expected.columns).collect())) == sorted(
        map(str, expected.collect()))
