"""Clustering against a plain version over made-up vectors."""

from __future__ import annotations

import hashlib
import random

import pytest

from jobpulse.llm import clusters


def plain_k_means(rows, k, rounds):
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in rows]
        for i in range(len(centroids)):
            members = [v for (_, v), c in zip(rows, own) if c == i]
            if members:
                centroids[i] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, *reversed(nearest(v))) for i, v in rows), centroids


@pytest.mark.parametrize("count", [60, 3])
def test_k_means_equals_a_plain_version(spark, count):
    draw = random.Random(count)
    rows = [(i, [draw.randint(-9, 9) * draw.choice([1, 2**18]) for _ in range(5)]) for i in range(count)]
    rows += [(100 + i, [3, 3, 3, 3, 3]) for i in range(4)] + [(1, rows[1][1])]  # copies, and one id twice
    odd = [(900, None), (901, []), (902, [1, 2]), (903, [1, None, 1, 1, 1])]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, v array<long>, cluster string")
    members, centroids = clusters.k_means(table.repartition(3), width=5, clusters=6, rounds=4)
    expected, ends = plain_k_means(rows, 6, 4)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in members.collect()) == expected
    assert [r["centroid"] for r in centroids.orderBy("cluster").collect()] == ends


def test_no_vectors_and_too_large_ones(spark):
    table = spark.createDataFrame([(1, [2**25])], "vec_id long, v array<long>")
    members, centroids = clusters.k_means(table.limit(0), width=1)
    assert members.count() == centroids.count() == 0
    with pytest.raises(Exception, match="2\\^24"):
        clusters.k_means(table, width=1)
