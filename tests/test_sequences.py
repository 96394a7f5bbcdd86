"""Sequence operators against stated examples and brute-force versions."""

import itertools
import random

from pyspark.sql import functions as F

from cormorant.operators import sequences


def seqs(spark, lists, col="v", vtype="bigint"):
    rows = [(k, i, v) for k, vals in lists.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, f"k string, pos bigint, {col} {vtype}")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def random_lists(seed, values=6, count=60):
    rng = random.Random(seed)
    return {str(k): [rng.randrange(values) for _ in range(rng.randrange(1, 12))] for k in range(count)}


def test_first_unique(spark):
    lists = random_lists(11)
    out = as_dict(sequences.first_unique(seqs(spark, lists), ["k"], ["pos"], "v", "u"), "k", "u")
    assert out == {k: next((v for v in vals if vals.count(v) == 1), None) for k, vals in lists.items()}
    assert None in out.values()


def test_count_pairs(spark):
    lists = random_lists(12)
    out = as_dict(sequences.count_pairs(seqs(spark, lists), ["k"], "v"), "k", "pairs")
    assert out == {k: sum(vals.count(v) // 2 for v in set(vals)) for k, vals in lists.items()}


def brackets(spark, texts):
    kinds = {"(": (0, True), ")": (0, False), "[": (1, True), "]": (1, False), "{": (2, True), "}": (2, False)}
    rows = [(k, i, kinds[c][0], kinds[c][1]) for k, t in texts.items() for i, c in enumerate(t)]
    return spark.createDataFrame(rows, "k string, pos bigint, kind int, is_open boolean")


def balanced_by_stack(text):
    pairs, stack = {")": "(", "]": "[", "}": "{"}, []
    for c in text:
        if c in "([{":
            stack.append(c)
        elif not stack or stack.pop() != pairs[c]:
            return False
    return not stack


def test_validate_nesting_examples(spark):
    texts = {"a": "[({})]", "b": "][", "c": "([)]", "d": "([[])", "e": ""}
    df = brackets(spark, texts)
    keys = spark.createDataFrame([(k,) for k in texts], "k string")
    out = as_dict(sequences.validate_nesting(df, ["k"], ["pos"], "kind", "is_open", keys=keys), "k", "balanced")
    assert out == {"a": True, "b": False, "c": False, "d": False, "e": True}


def test_validate_nesting_brute_force(spark):
    rng = random.Random(3)
    texts = {f"s{i}": "".join(rng.choice("()[]{}") for _ in range(rng.randint(1, 8))) for i in range(150)}
    texts.update({"ok1": "([]{()})", "ok2": "(){}[]", "deep": "(((([[]]))))"})
    out = as_dict(sequences.validate_nesting(brackets(spark, texts), ["k"], ["pos"], "kind", "is_open"), "k",
                  "balanced")
    assert out == {k: balanced_by_stack(t) for k, t in texts.items()}


def test_rank_lookup(spark):
    refs = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 4.0), ("g", 5.0)], "k string, v double")
    probes = spark.createDataFrame([(1, "g", 4.0), (2, "g", 3.0), (3, "g", 6.0), (4, "g", 0.0), (5, "h", 5.0)],
                                   "id int, k string, p double")
    out = sequences.rank_lookup(refs, probes, ["k"], "v", "p", "rank")
    assert as_dict(out, "id", "rank") == {1: 2, 2: 2, 3: 4, 4: 0, 5: 0}


def test_rank_lookup_with_many_small_partitions(spark):
    rows = [(i, i % 3, float(i * 7 % 101)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, k int, v double").repartition(16)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    try:
        got = as_dict(sequences.rank_lookup(df, df, ["k"], "v", "v", "rank"), "id", "rank")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    assert got == {i: sum(1 for _, g, w in rows if g == k and w < v) for i, k, v in rows}


def first_pair_brute(vals, target):
    for j in range(len(vals)):
        for i in range(j - 1, -1, -1):
            if vals[i] + vals[j] == target:
                return (i, j)
    return None


def test_match_pair_sum(spark):
    rng = random.Random(5)
    lists = {"golden": [1, 2, 3, 4, 5, 6]}
    lists.update({f"r{i}": [rng.randint(-5, 8) for _ in range(rng.randint(1, 12))] for i in range(60)})
    out = sequences.match_pair_sum(seqs(spark, lists), ["k"], "pos", "v", 6).collect()
    got = {r["k"]: (r["first_pos"], r["second_pos"]) for r in out}
    want = {k: first_pair_brute(v, 6) for k, v in lists.items()}
    assert got == {k: v for k, v in want.items() if v is not None}
    assert got["golden"] == (1, 3)


def triples_brute(vals):
    found = set()
    for a, b, c in itertools.combinations(vals, 3):
        if a + b + c == 0:
            found.add(tuple(sorted((a, b, c))))
    return found


def test_match_zero_triples(spark):
    rng = random.Random(7)
    lists = {"golden": [-1, 0, 1, 2, -1, 10], "zeros": [0, 0, 0, 0], "two_zeros": [0, 0, 1]}
    lists.update({f"r{i}": [rng.randint(-6, 6) for _ in range(rng.randint(0, 9))] for i in range(40)})
    out = sequences.match_zero_triples(seqs(spark, lists), ["k"], "v").collect()
    got = {}
    for r in out:
        got.setdefault(r["k"], set()).add((r["a"], r["b"], r["c"]))
    want = {k: triples_brute(v) for k, v in lists.items() if triples_brute(v)}
    assert got == want
    assert got["golden"] == {(-1, -1, 2), (-1, 0, 1)}


def test_best_gain(spark):
    df = seqs(spark, {"a": [7.0, 1.0, 5.0, 3.0, 6.0], "b": [9.0, 7.0, 5.0], "c": [4.0]}, "p", "double")
    assert as_dict(sequences.best_gain(df, ["k"], ["pos"], "p"), "k", "best_gain") == {"a": 5.0, "b": 0.0, "c": 0.0}


def test_circular_shift(spark):
    df = seqs(spark, {"a": [3, 8, 9, 7, 6]})
    got = sorted((r["pos"], r["v"]) for r in sequences.circular_shift(df, ["k"], "pos", 3).collect())
    assert [v for _, v in got] == [9, 7, 6, 3, 8]
    full = sorted((r["pos"], r["v"]) for r in sequences.circular_shift(df, ["k"], "pos", 5).collect())
    assert [v for _, v in full] == [3, 8, 9, 7, 6]
    left = sorted((r["pos"], r["v"]) for r in sequences.circular_shift(df, ["k"], "pos", -1).collect())
    assert [v for _, v in left] == [8, 9, 7, 6, 3]


def test_peak_interval_load(spark):
    df = spark.createDataFrame([("g", 1, 5, 3), ("g", 4, 8, 7), ("g", 6, 9, 1), ("h", 5, 2, 4)],
                               "k string, lo int, hi int, w int")
    out = sequences.peak_interval_load(df, ["k"], "lo", "hi", F.col("w"), 1, "peak", "at").collect()
    assert {(r["k"], r["peak"], r["at"]) for r in out} == {("g", 10, 4)}


def overtakes_brute(ranks, limit=2):
    if any(r - (i + 1) > limit for i, r in enumerate(ranks)):
        return None
    return sum(1 for i in range(len(ranks)) for j in range(i + 1, len(ranks)) if ranks[i] > ranks[j])


def queue(spark, lists):
    # position a (1-based) holds the element scheduled at p.
    rows = [(k, a + 1, p) for k, ps in lists.items() for a, p in enumerate(ps)]
    return spark.createDataFrame(rows, "k string, a int, p int")


def test_count_overtakes_examples_and_brute_force(spark):
    lists = {"x": [2, 1, 5, 3, 4], "y": [2, 5, 1, 3, 4]}
    perms = list(itertools.permutations(range(1, 6)))
    lists.update({f"p{i}": list(p) for i, p in enumerate(perms)})
    out = sequences.count_overtakes(queue(spark, lists), ["k"], "a", "p", 2).collect()
    got = {r["k"]: (r["overtakes"], r["too_chaotic"], r["flights"]) for r in out}
    assert got["x"] == (3, False, 5) and got["y"] == (None, True, 5)
    for k, ps in lists.items():
        want = overtakes_brute([p for p in ps])
        assert got[k][0] == want, (k, ps)


def test_count_overtakes_for_any_limit(spark):
    lists = {str(p): list(p) for n in range(1, 6) for p in itertools.permutations(range(1, n + 1))}
    for limit in (0, 1, 3, 4):
        out = as_dict(sequences.count_overtakes(queue(spark, lists), ["k"], "a", "p", limit), "k", "overtakes")
        assert out == {k: overtakes_brute(ps, limit) for k, ps in lists.items()}


def test_count_overtakes_finds_no_pairs_under_a_null_key(spark):
    rows = [("x", None, 1, 2), ("x", None, 2, 1), (None, 7, 1, 4), (None, 7, 2, 1), (None, 7, 3, 2), (None, 7, 4, 3), ("x", 7, 1, 2), ("x", 7, 2, 1)]
    df = spark.createDataFrame(rows, "k string, day int, a int, p int")
    out = sequences.count_overtakes(df, ["k", "day"], "a", "p", 2).collect()
    assert {tuple(r) for r in out} == {("x", None, 2, 0, False), (None, 7, 4, None, True), ("x", 7, 2, 1, False)}
    assert sequences.count_overtakes(df.limit(0), ["k", "day"], "a", "p", 2).collect() == []


def test_count_overtakes_shuffles_rows_once(spark):
    plan = sequences.count_overtakes(queue(spark, {"x": [2, 1]}), ["k"], "a", "p")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_drop_nth_latest(spark):
    df = spark.createDataFrame([("u", 1), ("u", 2), ("u", 3), ("w", 1)], "k string, t int")
    out = sequences.drop_nth_latest(df, ["k"], [F.col("t").desc()], 1).collect()
    assert sorted((r["k"], r["t"]) for r in out) == [("u", 1), ("u", 2)]
    out2 = sequences.drop_nth_latest(df, ["k"], [F.col("t").desc()], 2).collect()
    assert sorted((r["k"], r["t"]) for r in out2) == [("u", 1), ("u", 3), ("w", 1)]


def test_stencil_max(spark):
    grid = [[1, 1, 1, 0, 0, 0], [0, 1, 0, 0, 0, 0], [1, 1, 1, 0, 0, 0],
            [0, 0, 2, 4, 4, 0], [0, 0, 0, 2, 0, 0], [0, 0, 1, 2, 4, 0]]
    rows = [(1, r, c, v) for r, line in enumerate(grid) for c, v in enumerate(line)]
    rows += [(2, 0, 0, 5)]
    df = spark.createDataFrame(rows, "g int, r int, c int, v int")
    assert as_dict(sequences.stencil_max(df, ["g"], "r", "c", "v"), "g", "best_sum") == {1: 19}


def test_itemset_counts(spark):
    items = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "a"), (3, "c")], "id int, item string")
    keys = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id int")
    out = {tuple(r["items"]): (r["size"], r["support"])
           for r in sequences.itemset_counts(items, ["id"], "item", 2, all_keys=keys).collect()}
    assert out == {(): (0, 4), ("a",): (1, 2), ("b",): (1, 1), ("c",): (1, 1), ("a", "b"): (2, 1)}
