"""Connected components on shapes that are hard for label propagation."""

import random
from collections import Counter

from postlens.operators import graph


def _components(spark, pairs, kind="string"):
    df = spark.createDataFrame(pairs, f"src {kind}, dst {kind}")
    return {r["node"]: r["component"] for r in graph.connected_components(df).collect()}


def test_long_chain_is_one_component(spark):
    # Names rise from both ends to the middle, so no end sees the smallest name early.
    names = [f"n{min(i, 399 - i) * 2 + (i >= 200):04d}" for i in range(400)]
    got = _components(spark, list(zip(names, names[1:])))
    assert len(got) == 400 and set(got.values()) == {min(names)}


def test_hub_and_separate_pairs(spark):
    hub = [("hub", f"x{i:05d}") for i in range(5000)]
    got = _components(spark, hub + [("a", "b"), ("b", "a"), ("c", "c")])
    assert got["a"] == got["b"] == "a" and "c" not in got
    assert {got[f"x{i:05d}"] for i in range(5000)} == {"hub"}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    root = list(range(400))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert _components(spark, pairs, "long") == {x: find(x) for x in linked}


def test_no_edges(spark):
    assert _components(spark, []) == {}


def _spread(pairs, seeds):
    near = {}
    for a, b in pairs:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {n: (label, 0) for n, label in seeds.items() if n in near}
    for number in range(1, len(near) + 1):
        votes = {n: Counter(found[m][0] for m in near[n] if m in found) for n in near if n not in found}
        found |= {n: (min(v, key=lambda k: (-v[k], k)), number) for n, v in votes.items() if v}
    return found


def test_labels_spread_by_majority_in_any_number_of_rounds(spark):
    rng = random.Random(8)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(15)]
    pairs = [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(190)] + chain + [("lone", "lone")]
    seeds = {f"n{i}": rng.choice("XYZ") for i in range(0, 150, 9)} | {"c0": "X", "lone": "Y", "absent": "Z"}
    edges = spark.createDataFrame(pairs + pairs[:9], "src string, dst string")
    got = graph.spread_labels(edges, spark.createDataFrame(list(seeds.items()), "node string, label string")).collect()
    assert {r["node"]: (r["label"], r["round"]) for r in got} == _spread(pairs, seeds)
    assert len(got) == len({r["node"] for r in got}) and max(r["round"] for r in got) == 15
    assert graph.spread_labels(edges.limit(0), edges.selectExpr("src AS node", "dst AS label")).count() == 0
