"""Hard negatives and centroid clusters against plain Python on small vectors made up for the test."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from mapwatch.llm.clusters import cluster_vectors
from mapwatch.llm.common import Steps
from mapwatch.llm import negatives as mining

VECTORS = "vec_id long, vector array<float>, label int, source string, cluster string"


def made_up_vectors(count: int, width: int, seed: int) -> list[tuple]:
    """Vectors with ties and copies, and rows that must take no part."""
    draw = random.Random(seed)
    rows = [(n, [draw.randint(-3, 6) / 8 for _ in range(width)], draw.randint(0, 2), "made up", "x") for n in range(count)]
    rows += [(count + n, rows[n % 4][1], n % 3, None, None) for n in range(12)]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] * width, [1e30] * width, []]
    return rows + [(count + 100 + n, v, 1, None, None) for n, v in enumerate(odd)]


def usable(rows: list[tuple], scale: int) -> list[tuple]:
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in r[1])]
    return [(r[0], [math.floor(scale * x) for x in r[1]], r[2]) for r in kept]


def expected_negatives(rows: list[tuple], asked, low: int = 80) -> set[tuple]:
    rows, found = [r for r in usable(rows, 256) if r[2] is not None], set()
    for anchor in filter(lambda r: asked(r[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(anchor[1], r[1])), r[0], r[2]) for r in rows if r[0] != anchor[0] and len(r[1]) == len(anchor[1]))
        for minus, positive, _ in [s for s in scored if s[2] == anchor[2]][:5]:
            fitting = [s for s in scored if s[2] != anchor[2] and low * -minus <= 100 * -s[0] <= 100 * -minus]
            found |= {(anchor[0], positive, n, s[1], -minus, -s[0]) for n, s in enumerate(fitting[:5], 1)}
    return found


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    rows = made_up_vectors(300, 8, 5) + [(900, [0.5] * 8, None, None, None), (901, [0.5] * 7, 1, None, None), (1000, [0.5] * 7, 1, None, None)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    for shard_rows in (1 << 16, 40):
        monkeypatch.setattr(mining, "SHARD_ROWS", shard_rows)
        mined = mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0, Steps(spark, "test"))
        found = [tuple(r) for r in mined.collect()]
        assert len(found) == len(set(found)) > 100
        assert set(found) == expected_negatives(rows, lambda n: n % 10 == 0)


def test_hard_negatives_of_repeated_rows_and_empty_tables(spark):
    one = (1, [1.0, 0.0], 0, None, None)
    rows = [one, one, (2, [1.0, 0.0], 1, None, None), (None, [1.0, 0.0], 1, None, None)]
    mined = mining.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 1, Steps(spark, "test")).collect()
    assert sorted((r.anchor_id, r.positive_id, r.rank, r.negative_id is None) for r in mined) == [(1, 1, 1, False)] * 2 + [(1, 1, 2, True)] * 2
    assert mining.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True), Steps(spark, "test")).count() == 0


def expected_clusters(rows: list[tuple], k: int, rounds: int) -> tuple[dict, list]:
    centroids = [v for _, v, _ in sorted(rows)[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[v for _, v, _ in rows if nearest(v)[1] == n] for n in range(k)]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return {name: nearest(v)[::-1] for name, v, _ in rows}, centroids


def test_clusters_equal_plain_rounds(spark):
    rows = made_up_vectors(400, 6, 9)
    assigned, centroids = cluster_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id"), Steps(spark, "test"), k=5, width=6, rounds=4)
    expected, means = expected_clusters(usable(rows, 1024), 5, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    found = sorted(centroids.collect())
    assert [r.centroid for r in found] == means
    assert [r.cluster_inertia for r in found] == [sum(d for c, d in expected.values() if c == n) for n in range(5)]
    assert {r.inertia for r in found} == {sum(d for _, d in expected.values())}


def test_clusters_of_few_or_no_vectors(spark):
    rows = [(1, [0.0, 1.0], 0, None, None), (1, [0.0, 1.0], 0, None, None), (None, [2.0, 1.0], 0, None, None)]
    assigned, centroids = cluster_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id"), Steps(spark, "test"), width=2)
    assert sorted((r.vec_id or 0, r.distance) for r in assigned.collect()) == [(0, 0), (1, 0), (1, 0)] and centroids.count() == 3
    assigned, centroids = cluster_vectors(spark.createDataFrame([], VECTORS), F.col("vec_id"), Steps(spark, "test"))
    assert assigned.count() == centroids.count() == 0
