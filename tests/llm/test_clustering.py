"""Clusters of vectors made up for the test, against the same steps in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from caseflow.llm import clustering


def plain_clusters(vectors, k, rounds, dim):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == dim and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, group in groups.items():
            centroids[i] = [sum(column) // len(group) for column in zip(*group)]
    return sorted((i, *reversed(nearest(v))) for i, v in kept), centroids


@pytest.mark.parametrize("rows", [0, 3, 200])
def test_clusters_match_plain_steps(spark, rows):
    draw = random.Random(rows)
    vectors = [(i, [draw.choice([-1.5, 0.0, 0.25, draw.gauss(0, 1)]) for _ in range(4)]) for i in range(rows)]
    vectors += vectors[:20]
    odd = [None, [], [1.0], [1.0] * 5, [1.0, None, 1.0, 1.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0]]
    vectors += [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").selectExpr("*", "1 AS v", "2 AS cluster")
    found, centroids = clustering.clusters(table, k=7, rounds=3, dim=4)
    assert (sorted(map(tuple, found.collect())), centroids) == plain_clusters(vectors, 7, 3, 4)


def test_huge_components_do_not_overflow(spark):
    table = spark.createDataFrame([(1, [1e300] * 64), (2, [-1e300] * 64), (3, [0.0] * 64)], "vec_id long, embedding array<double>")
    assert clustering.clusters(table, k=2)[0].count() == 3


def test_registered_columns(spark, tmp_path):
    vectors = [(i, [float(i % 3)] * 64) for i in range(90)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = clustering.embedding_clusters(spark, str(tmp_path)).collect()
    assert len(got) == 90 and {r.inertia for r in got} == {0} == {r.cluster_inertia for r in got}
    digests = {hashlib.sha256(",".join([str(256 * x)] * 64).encode()).hexdigest() for x in range(3)}
    assert {r.centroid_sha256 for r in got} == digests
