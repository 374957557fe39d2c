"""Projected search against distances to all vectors."""

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm import neighbours
from cohortlens.llm.neighbours import KdTree, chi_square_share, nearest_neighbours, search_cell, stopping_ratio

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_distances(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 600)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((4000, 24)) + 4 * rng.standard_normal((8, 24))[rng.integers(0, 8, 4000)]).astype(np.float32)
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    got = nearest_neighbours(docs, F.col("vec_id") % 100 == 0).toPandas().sort_values(["query_id", "rank"])
    wide, found = vectors.astype(float), 0
    for query, rows in got.groupby("query_id"):
        distance = np.sqrt(((wide - wide[query]) ** 2).sum(axis=1))
        assert rows["rank"].tolist() == list(range(1, 11)) and query not in set(rows.vec_id)
        assert np.allclose(rows.score, distance[rows.vec_id], rtol=1e-12) and rows.score.is_monotonic_increasing
        distance[query] = np.inf
        found += len(set(np.argsort(distance)[:10]) & set(rows.vec_id))
    assert got.query_id.nunique() == 40 and found >= 0.9 * 400


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40, 0, -1)] + [(0, [1.0, 0.0]), (50, [4.0, 4.0]), (51, [1.0]), (52, [2.0])]
    rows += [(100, None), (101, []), (102, [0.0, 0.0]), (103, [1.0, None]), (104, [float("nan"), 1.0]), (105, [float("inf"), 1.0]),
             (None, [1.0, 0.0])]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA + ", size int, rank int")
    got = nearest_neighbours(docs, F.col("vec_id").isin(0, 50, 51, 100, 102)).toPandas().sort_values(["query_id", "rank"])
    found = {q: list(zip(r.vec_id, r.score)) for q, r in got.groupby("query_id")}
    assert found == {0: [(i, 0.0) for i in range(1, 11)], 50: [(i, 5.0) for i in range(10)], 51: [(52, 1.0)]}
    assert nearest_neighbours(docs.limit(0), F.col("vec_id") == 0).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 30)] * 3 + [(0, [0.5, 1.0])] * 4
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(i, i, i - 0.5) for i in range(1, 11)]


def test_few_vectors_are_verified():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((6000, 32)) + 5 * rng.standard_normal((40, 32))[rng.integers(0, 40, 6000)]
    found, verified = search_cell(vectors, vectors[:100], np.full(100, np.inf), 10)
    distance = np.sqrt(((vectors[:100, None] - vectors[None]) ** 2).sum(axis=2))
    right = sum(len(set(np.argsort(d)[:10]) & set(rows)) for d, (rows, _) in zip(distance, found))
    assert right >= 900 and verified < 0.2 * distance.size
    # What is known from elsewhere spares even more, and nothing nearer is lost.
    known = np.sort(distance, axis=1)[:, 4]
    again, fewer = search_cell(vectors, vectors[:100], known, 10)
    assert fewer < verified and sum(len(rows) for rows, _ in again) >= 450


def test_points_fall_into_their_own_leaf():
    points = np.random.default_rng(4).standard_normal((1000, 4))
    tree = KdTree(points, 50)
    leaf = tree.place(points)
    assert all(set(tree.order[a:b]) == set(np.flatnonzero(leaf == n)) for n, (a, b) in enumerate(tree.ranges) if tree.children[n] is None)


def test_chi_square_share():
    assert abs(stopping_ratio(0.95, 8) - 15.507) < 1e-2
    assert abs(chi_square_share(15.507, 8) - 0.95) < 1e-4 and abs(chi_square_share(2.733, 8) - 0.05) < 1e-4
