"""Clusters and codes of vectors against plain numpy loops, with odd vectors among them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablepipes.llm import clustering, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label string, cluster string, code string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Made-up vectors around a few centres: repeated ones, a repeated id, one id missing, and unusable ones."""
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(5)]
    found = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)], str(i % 3)) for i in range(400)]
    same = [(1000 + i, [0.25] * 8, None) for i in range(150)]
    odd = [(2000, None, "0"), (2001, [None] * 8, "0"), (2002, [1.0] * 7 + [NAN], "0"), (2003, [1.0] * 7 + [-INF], "0"),
           (2004, [], "0"), (2005, [1.0] * 9, "0")]
    return found + same + odd + [(3, [0.5] * 8, "1"), (None, [-0.5] * 8, None)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(*row, "x", "y") for row in vectors], SCHEMA).repartition(5)


def usable(vectors, scale):
    rows = [(i, v, label) for i, v, label in vectors if v and len(v) == 8 and None not in v and np.isfinite(v).all()]
    return rows, np.floor(np.array([v for _, v, _ in rows], np.float32).astype(float) * scale).astype(int)


def nearest(points, centroids):
    far = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    return far.argmin(axis=1), far.min(axis=1)


def means(points, centroids, of):
    return np.array([points[of == k].sum(axis=0) // (of == k).sum() if (of == k).any() else centroids[k]
                     for k in range(len(centroids))])


@pytest.mark.parametrize("count", [1, 2, 20])
def test_clusters_equal_plain_k_means(spark, table, vectors, count, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK", 8 * 50)  # several blocks
    rows, points = usable(vectors, 1024)
    first = table.where(F.col("vec_id") < count).orderBy("vec_id", F.col("label")).limit(count)
    start = first.collect()
    found, centroids = clustering.cluster_vectors(table, first, rounds=6, scale=1024, dims=8)
    expected = np.floor(np.array([r.embedding for r in start]) * 1024).astype(int)
    for _ in range(6):
        expected = means(points, expected, nearest(points, expected)[0])
    cluster, far = nearest(points, expected)
    assert np.array_equal(centroids, expected)
    key = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted(map(tuple, found.collect()), key=key) == \
        sorted(((i, int(c), int(d)) for (i, _, _), c, d in zip(rows, cluster, far)), key=key)


def test_of_equal_centroids_the_first_counts(table):
    same = table.where("vec_id = 1000 OR vec_id = 1001")
    found, _ = clustering.cluster_vectors(table.where("vec_id >= 1000"), same, rounds=2, scale=1024, dims=8)
    assert {r.cluster for r in found.collect()} == {0}


def test_codes_equal_plain_search(table, vectors):
    rows, points = usable(vectors, 256)
    parts = points.reshape(len(points), 4, 2)
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0] or 0, rows[k][1]))[:16]
    books = [parts[order, p] for p in range(4)]
    for _ in range(2):
        books = [means(parts[:, p], book, nearest(parts[:, p], book)[0]) for p, book in enumerate(books)]
    best = [nearest(parts[:, p], book) for p, book in enumerate(books)]
    expected = [(i, label, bytes(int(b[0][k]) for b in best).hex(), int(sum(b[1][k] for b in best)))
                for k, (i, _, label) in enumerate(rows)]
    coded, found = vector_codes.encode_vectors(table, parts=4, entries=16, rounds=2, dims=8)
    assert np.array_equal(found, np.stack(books))
    assert sorted(map(str, map(tuple, coded.collect()))) == sorted(map(str, expected))


def test_forgetting_cells_changes_nothing(monkeypatch):
    rng = np.random.default_rng(1)
    numbers = rng.integers(-300, 300, (500, 8))
    books = numbers[:32].reshape(32, 4, 2).transpose(1, 0, 2).copy()
    expected = vector_codes.Codebooks(books).nearest(numbers)
    monkeypatch.setattr(vector_codes, "CELLS", 1)
    forgetful = vector_codes.Codebooks(books)
    for at in range(0, 500, 100):
        best, far = forgetful.nearest(numbers[at:at + 100])
        assert np.array_equal(best, expected[0][at:at + 100]) and np.array_equal(far, expected[1][at:at + 100])


def test_no_vectors(table):
    none = table.where("false")
    assert clustering.cluster_vectors(none, none, rounds=2, scale=1024, dims=8)[0].count() == 0
    assert vector_codes.encode_vectors(none, parts=4, dims=8)[0].count() == 0


def test_components_too_large_for_exact_distances_are_an_error(spark):
    huge = spark.createDataFrame([(1, [1e30] * 8, "a", "x", "y")], SCHEMA)
    with pytest.raises(ValueError, match="too large"):
        vector_codes.encode_vectors(huge, parts=4, dims=8)
