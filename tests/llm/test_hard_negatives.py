"""Hard negatives against brute force on random vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import hard_negatives

VECTORS = "vec_id long, label string, embedding array<double>, rank string, score string"

def brute_force(rows, n_positives=5, n_negatives=10):
    rows = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows]
    out = set()
    for anchor, label, query in rows:
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:n_positives]:
            fits = [(i, -s) for s, i, other in scores if other != label and 30 * -p <= 100 * -s <= 90 * -p]
            out |= {(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fits[:n_negatives], 1)}
    return out


def mine(spark, rows):
    frame = spark.createDataFrame([(*r, "taken", "taken") for r in rows], VECTORS)
    got = [tuple(r) for r in hard_negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.fixture(scope="module")
def clustered():
    """Made-up vectors: loose ones, clusters, copies and different lengths."""
    rng = np.random.default_rng(5)
    loose = rng.normal(size=(500, 6))
    close = np.repeat(rng.normal(size=(10, 6)), 40, axis=0) + rng.normal(size=(400, 6)) * 0.05
    rows = np.concatenate([loose, close, np.repeat(loose[:3], 50, axis=0)])
    return [(i, str(rng.integers(4)), v.tolist()[:6 - i % 2]) for i, v in enumerate(rows)]


def test_equals_brute_force_in_one_and_in_many_blocks(spark, clustered, monkeypatch):
    want = brute_force(clustered)
    assert len(want) > 1000
    assert mine(spark, clustered) == want
    monkeypatch.setattr(hard_negatives, "BLOCK", 300)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "LEAF", 5)
    assert mine(spark, clustered) == want


def test_odd_rows(spark):
    good = [(0, "a", [1.0, 0.0]), (1, "a", [1.0, 0.1]), (2, "b", [0.5, 0.0]), (3, "b", [0.5, 0.0]), (4, "b", [-1.0, 0.0])]
    bad = [(5, None, [0.5, 0.0]), (6, "b", None), (7, "b", [None, 0.5]), (8, "b", [float("nan"), 0.5]),
           (9, "b", [float("inf"), 0.5]), (None, "b", [0.5, 0.0]), (10, "c", []), (20, "z", [1.0, 1.0])]
    want = {(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 3, 65536, 32768)}
    assert mine(spark, good + bad + good) == want
    assert mine(spark, []) == set()
    # Scores beyond a long count as its ends, exact ones between are kept.
    large = [(0, "a", [1e10, 0.0]), (1, "a", [3e3, 1e9]), (2, "b", [2e3, 0.0])]
    assert mine(spark, large) == brute_force(large)


def test_search_skips_most_of_a_clustered_tree():
    rng = np.random.default_rng(1)
    points = np.floor(np.repeat(rng.normal(size=(50, 8)) * 256, 200, axis=0) + rng.normal(size=(10_000, 8)))
    tree, best = hard_negatives.CoverTree(points), hard_negatives.Best(5)
    read = 0
    for members in tree.leaves(points[0], best.wants):
        read += len(members)
        best.add(tree.scores(members, points[0]), members)
    assert best.scores.tolist() == sorted((points @ points[0]).astype(int).tolist())[:-6:-1]
    assert read < 3000
