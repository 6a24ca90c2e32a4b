"""Clusters of small vectors against plain Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from freqboard.llm.centroids import centroid_clusters

SCHEMA = "vec_id bigint, embedding array<float>, x string, dots int, cluster int"


def _plain(rows, k, rounds, scale):
    """The same clustering with one loop over vectors per round."""
    whole = [(i, [math.floor(scale * float(v)) for v in x]) for i, x in rows]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"0:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [x for _, x in order[:k]]
    distance = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    nearest = lambda x: min((distance(x, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, x in whole:
            members[nearest(x)[1]].append(x)
        centroids = [[sum(v) // len(m) for v in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *nearest(x)[::-1]) for i, x in whole]
    of = lambda j: sum(d for _, c, d in found if c == j)
    digest = lambda j: hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()
    return sorted((i, j, d, of(j), sum(r[2] for r in found), digest(j)) for i, j, d in found)


def _clusters(spark, rows, k, rounds):
    table = spark.createDataFrame([(i, x, "extra", 1, 2) for i, x in rows], SCHEMA)
    return sorted(map(tuple, centroid_clusters(table, k, rounds, dimensions=4).collect()))


@pytest.mark.parametrize("k, rounds", [(1, 2), (7, 0), (7, 4), (200, 2)])
def test_equals_plain_clustering(spark, k, rounds):
    random = np.random.default_rng(k)
    rows = [(i, random.normal(i % 5, 0.3, 4).astype(np.float32).tolist()) for i in range(120)]
    rows += rows[:10] + [(500, [0.0] * 4), (501, [1000.5] * 4), (502, [-1000.5] * 4)]
    assert _clusters(spark, rows, k, rounds) == _plain(rows, k, rounds, 256)


def test_odd_vectors_are_left_out(spark):
    odd = [(1, None), (2, []), (3, [1.0, 2.0]), (4, [1.0, None, 2.0, 3.0]), (5, [float("nan")] * 4), (6, [float("inf")] * 4)]
    assert _clusters(spark, odd, 3, 2) == []
    assert [r[:3] for r in _clusters(spark, odd + [(None, [1.0] * 4)], 3, 2)] == [(None, 0, 0)]


def test_components_whose_distances_may_not_fit_are_an_error(spark):
    with pytest.raises(Exception, match="beyond"):
        _clusters(spark, [(1, [1e30] * 4)], 1, 1)
