"""Hierarchy walks against brute-force traversals."""

import random

from cormorant.operators import hierarchy


def walk_endless(succ, start, n):
    seen = 0
    node = start
    while node in succ and succ[node] is not None and succ[node] in succ:
        node = succ[node]
        seen += 1
        if seen > n:
            return True
    return False


def test_detect_cycles_brute_force(spark):
    rng = random.Random(11)
    nodes = list(range(60))
    succ = {i: (rng.choice(nodes + [None, 99]) if rng.random() < 0.9 else None) for i in nodes}
    succ.update({100: 101, 101: 102, 102: 100, 103: 100})
    df = spark.createDataFrame(list(succ.items()), "node_id bigint, next_id bigint")
    got = {r["node_id"]: r["endless"] for r in hierarchy.detect_cycles(df).collect()}
    assert got == {k: walk_endless(succ, k, len(succ)) for k in succ}


def test_levels_and_depth(spark):
    # two trees plus a node whose parent is missing (a root)
    edges = [(0, None), (1, 0), (2, 0), (3, 1), (4, 2), (5, 2), (6, 5), (10, None), (11, 10), (20, 99)]
    df = spark.createDataFrame(edges, "node_id bigint, parent_id bigint")
    lv = hierarchy.hierarchy_levels(df)
    got = {r["node_id"]: (r["root_id"], r["level"], r["pos"]) for r in lv.collect()}
    assert got == {0: (0, 0, 0), 1: (0, 1, 0), 2: (0, 1, 1), 3: (0, 2, 0), 4: (0, 2, 1), 5: (0, 2, 2),
                   6: (0, 3, 0), 10: (10, 0, 0), 11: (10, 1, 0), 20: (20, 0, 0)}
    depth = {r["root_id"]: r["depth"] for r in hierarchy.hierarchy_depth(lv).collect()}
    assert depth == {0: 4, 10: 2, 20: 1}
