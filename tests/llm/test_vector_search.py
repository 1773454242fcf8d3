"""Vector searches against all pairs in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventflow.llm.hard_negatives import Residues, choose_primes, hard_negatives
from eventflow.llm.nearest_vectors import Tree, nearest_vectors
from eventflow.llm.vector_search import Best, Shard

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, id string, rank int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters, equal ones, ones that take no part, a short, an empty and a huge one."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    found = [((i * 7) % 900, [float(np.float32(x)) for x in centres[i % 6] + rng.normal(size=12) * 0.3], int(rng.integers(0, 4))) for i in range(900)]
    found += [(900 + i, found[5][1], i % 3) for i in range(60)]
    found += [(1000, None, 1), (1001, [None] * 12, 1), (1002, [math.nan] + [0.0] * 11, 1), (1003, [math.inf] * 12, 2), (1004, found[3][1], None)]
    found += [(1005, [0.5, -0.25], 1), (1006, [], 0), (1007, [9000.0] * 12, 2), (1008, [0.0] * 12, 1), (None, found[0][1], 1)]
    return found


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", 0) for row in rows + rows[:3]], SCHEMA).repartition(5)


def whole(rows, scale):
    kept = {}
    for key, vector, label in rows:
        if key is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept[key] = ([math.floor(scale * x) for x in vector], label)
    return kept


def score(a, b):
    return sum(x * y for x, y in zip(a, b))


def test_nearest_vectors_equal_all_pairs(vectors, rows):
    kept = whole(rows, 1024)
    want = set()
    for q in (k for k in kept if k % 20 == 0):
        best = sorted((-score(kept[q][0], kept[v][0]), v) for v in kept if v != q)[:10]
        want |= {(q, place, v, -s) for place, (s, v) in enumerate(best, 1)}
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect()
    assert {tuple(row) for row in found} == want and len(found) == len(want)


def test_hard_negatives_equal_all_pairs(vectors, rows):
    kept = {k: v for k, v in whole(rows, 256).items() if v[1] is not None}
    want = set()
    for a in (k for k in kept if k % 20 == 0):
        ranked = sorted((-score(kept[a][0], kept[v][0]), v) for v in kept if v != a)
        for s, p in [x for x in ranked if kept[x[1]][1] == kept[a][1]][:5]:
            inside = [x for x in ranked if kept[x[1]][1] != kept[a][1] and 30 * -s <= 100 * -x[0] <= 90 * -s]
            want |= {(a, p, place, n, -s, -t) for place, (t, n) in enumerate(inside[:10], 1)}
    found = hard_negatives(vectors, vectors.where("vec_id % 20 = 0")).collect()
    assert {tuple(row) for row in found} == want and len(found) == len(want)


def test_empty_tables_and_few_vectors(vectors):
    none, two = vectors.limit(0), vectors.where("vec_id in (7, 14)")
    assert nearest_vectors(none, none).count() == hard_negatives(none, none).count() == 0
    assert nearest_vectors(vectors, none).count() == nearest_vectors(none, two).count() == 0
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest_vectors(two, two).orderBy("query_id").collect()] == [(7, 1, 14), (14, 1, 7)]


def test_a_tree_skips_boxes_that_cannot_hold_better_vectors():
    rng = np.random.default_rng(2)
    points = np.floor(rng.normal(size=(4000, 2)) * 1000)
    tree = Tree(Shard(np.arange(4000), points, np.zeros(4000)), leaf_rows=50)
    visited = []

    class Counting(Best):
        def offer(self, queries, scores, ids, allowed=None):
            visited.append(len(queries) * len(ids))
            super().offer(queries, scores, ids, allowed)

    best = Counting(np.arange(40), 10)
    tree.search(points[:40], best)
    exact = points[:40] @ points.T
    exact[np.arange(40), np.arange(40)] = -np.inf
    assert (best.scores == np.sort(exact, 1)[:, :-11:-1]).all()
    assert sum(visited) < 0.2 * 40 * 4000


@pytest.mark.parametrize("size", [1, 600, 100_000, 2**24])
def test_remainders_give_exact_signed_products(size):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-size, size + 1, (20, 64)) for _ in range(2))
    primes = choose_primes(64, float(np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max()))
    found = Residues(a.astype(float), primes).scores(Residues(b.astype(float), primes), slice(None), slice(None))
    assert (found == a @ b.T).all()
