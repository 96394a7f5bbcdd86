"""Every pair of a user and an item, without a shuffle of all pairs."""

from cormorant.operators import joins


def test_complete_pairs_shuffle_no_pairs(spark, monkeypatch):
    monkeypatch.setattr(joins, "PART_ITEMS", 3)
    df = spark.createDataFrame([(1, 10, 5), (1, 11, None), (2, 12, 7), (2, 12, 8), (None, 13, 1), (3, None, 2)] +
                               [(4, i, i) for i in range(20, 40)], "u int, i int, n int")
    got = joins.complete_pairs(df, "u", "i", "n", 0, "m")
    known = {(r.u, r.i): [] for r in df.collect() if r.u and r.i}
    for r in df.collect():
        if r.u and r.i:
            known[r.u, r.i].append(r.n or 0)
    items = [10, 11, 12, 13, *range(20, 40)]
    assert sorted(map(tuple, got.collect())) == sorted((u, i, m) for u in (1, 2, 3, 4) for i in items for m in known.get((u, i), [0]))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "(i#" in line]
