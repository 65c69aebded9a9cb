"""Hard negatives and nearest neighbours, against brute force over made-up vectors."""

import math

import numpy as np
import pytest

from postlens.llm import hard_negatives, neighbour_tree

NAN, INF = float("nan"), float("inf")


def _rows(n=600, size=12, seed=5):
    """Clustered vectors with ties, copies, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    x = (centres[rng.integers(0, 6, n)] + rng.normal(size=(n, size)) * 0.6).astype(np.float32)
    x[n // 2:n // 2 + n // 6] = x[0]  # many copies of one vector
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(x)]
    odd = [(n, 1, None), (n + 1, 1, []), (n + 2, 1, [None] + [0.1] * (size - 1)), (n + 3, 1, [NAN] * size),
           (n + 4, 1, [INF] * size), (n + 5, None, [0.5] * size), (n + 6, 2, [1.0, 2.0]), (None, 1, [0.3] * size),
           (n + 7, 2, [0.0] * size)]
    return rows, odd


@pytest.fixture(scope="module")
def table(spark):
    rows, odd = _rows()
    return spark.createDataFrame(rows + odd, "id long, label int, vector array<float>").selectExpr(
        "*", "1 AS block", "2 AS leaf", "3 AS score", "'x' AS positives")


def _hard_negatives(rows):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = set()
    for a, (label, v) in whole.items():
        if a % 10:
            continue
        near = sorted((-sum(p * q for p, q in zip(v, w)), i, other) for i, (other, w) in whole.items()
                      if i != a and len(w) == len(v))
        for p, positive, _ in [x for x in near if x[2] == label][:5]:
            fits = [(n, i) for n, i, other in near if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("rows_held, anchors_held", [(8192, 4096), (50, 7)])
def test_hard_negatives_equal_brute_force(table, monkeypatch, rows_held, anchors_held):
    monkeypatch.setattr(hard_negatives, "ROWS", rows_held)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors_held)
    rows, odd = _rows()
    got = [tuple(r) for r in hard_negatives.mine(table, "id % 10 = 0").collect()]
    expected = _hard_negatives(rows + odd[6:7] + odd[8:9])
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_scores_beyond_small_number_types_stay_exact(spark):
    rows = [(i, i % 2, [3e6 + i, 1.0]) for i in range(12)]
    table = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    assert {tuple(r) for r in hard_negatives.mine(table, "id % 10 = 0").collect()} == _hard_negatives(rows)


def _nearest(rows, k):
    x = {i: np.array(v, np.float64) for i, _, v in rows}
    return {q: sorted((-(x[q] * v).sum(), i) for i, v in x.items() if i != q)[:k] for q in x if q % 5 == 0}


@pytest.mark.parametrize("held", [8192, 40])
def test_neighbours_reach_the_calibrated_recall(table, monkeypatch, held):
    monkeypatch.setattr(neighbour_tree, "LEAF_ROWS", 20)
    monkeypatch.setattr(neighbour_tree, "ROWS", held)
    monkeypatch.setattr(neighbour_tree, "QUERIES", held)
    rows, odd = _rows()
    expected = _nearest(rows + odd[5:6], 20)
    got = {}
    for r in neighbour_tree.search(table, "id % 5 = 0", 20).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["id"]))
        assert r["rank"] == len(got[r["query_id"]])
    assert got.keys() == expected.keys()
    assert all(found == sorted(found) and len(found) == 20 for found in got.values())
    hits = sum(len({i for _, i in got[q]} & {i for _, i in expected[q]}) for q in expected)
    assert hits >= 0.9 * 20 * len(expected)


def test_all_leaves_give_exact_neighbours(table, monkeypatch):
    monkeypatch.setattr(neighbour_tree, "_calibrated", lambda tree, *_: tree.leaves)
    rows, odd = _rows()
    expected = _nearest(rows + odd[5:6], 20)
    got = {(r["query_id"], r["rank"], r["id"]) for r in neighbour_tree.search(table, "id % 5 = 0", 20).collect()}
    assert got == {(q, n, i) for q, near in expected.items() for n, (_, i) in enumerate(near, 1)}


def test_no_rows_give_no_rows(table):
    assert hard_negatives.mine(table.limit(0)).count() == 0
    assert neighbour_tree.search(table.limit(0)).count() == 0
    assert neighbour_tree.search(table.filter("id = 0")).count() == 0
