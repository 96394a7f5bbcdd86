"""Global ordering helpers, metrics and rank error against brute-force versions."""

import random

from pyspark.sql import functions as F

from cormorant.operators import ordering


def test_global_row_number_independent_of_partitioning(spark):
    rows = [(i % 7, random.Random(i).random()) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, x double")
    for parts in (1, 7):
        out = ordering.global_row_number(df.repartition(parts), [F.col("x").asc()], "n").collect()
        got = [r["x"] for r in sorted(out, key=lambda r: r["n"])]
        assert got == sorted(x for _, x in rows)
        assert sorted(r["n"] for r in out) == list(range(1, 501))


def test_row_number_within_hot_group(spark):
    # one group holds most rows, as a skewed key would
    rows = [("hot", i) for i in range(400)] + [("cold", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, t int").repartition(5)
    out = ordering.row_number_within(df, ["g"], [F.col("t").desc()], "n", buckets=6).collect()
    for r in out:
        size = 400 if r["g"] == "hot" else 5
        assert r["n"] == size - r["t"]


def test_dense_ids(spark):
    df = spark.createDataFrame([(5,), (3,), (5,), (None,), (9,)], "k int")
    assert {r["k"]: r["idx"] for r in ordering.dense_ids(df, "k").collect()} == {3: 0, 5: 1, 9: 2}


def auc_brute(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def rank_error_brute(rows):
    by_user = {}
    for u, w, s in rows:
        by_user.setdefault(u, []).append((w, s))
    num = den = 0.0
    for items in by_user.values():
        m = len(items)
        for w, s in items:
            r = 1 + sum(1 for _, t in items if t > s)
            num += w * ((r - 1) / (m - 1) if m > 1 else 0.0)
            den += w
    return num / den
