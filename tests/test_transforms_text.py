"""Column transforms, reshaping and text features."""

import math
import struct

from pyspark.sql import functions as F

from cormorant.operators import clean, embeddings, profile, reshape, text, transforms
from cormorant.operators.splits import assign_split, bootstrap_sample, k_folds, sample_rows


def test_split_and_join_names(spark):
    df = spark.createDataFrame([("Ann  B. Cole",), (" Lee",), ("Solo",)], "n string")
    df = transforms.join_name_parts(transforms.split_names(df, "n"), "n")
    got = {r["n"]: (r["first_name"], r["last_name"], r["first_and_middle_name"]) for r in df.collect()}
    assert got == {"Ann  B. Cole": ("Ann", "Cole", "Ann B."), " Lee": ("", "Lee", ""), "Solo": ("Solo", "Solo", "")}


def test_clean_text_and_tokens(spark):
    df = spark.createDataFrame([("Hi!! 2 U\tNOW..",), ("",), (None,), ("a  b   ",)], "t string")
    out = df.select(text.clean_text_expr(F.col("t")).alias("c")).select("c", text.tokens_expr(F.col("c")).alias("w"))
    got = [(r["c"], r["w"]) for r in out.collect()]
    assert got[0] == ("Hi U\tNOW ", ["hi", "u", "now"])
    assert got[1] == ("", [])
    assert got[2] == (None, None)
    assert got[3] == ("a b ", ["a", "b"])


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = struct.unpack_from("<I", data, i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        h ^= (k * c2) & 0xFFFFFFFF
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        h ^= (k * c2) & 0xFFFFFFFF
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_counts_use_murmur3_buckets(spark):
    words = ["free", "prize", "call", "now", "free", "é", "txt"]
    df = spark.createDataFrame([(1, words)], "id long, terms array<string>")
    entries = text.sparse_entries(text.hashed_term_counts(df, "terms", 1024), "tf", ["id"]).collect()
    got = {r["bucket"]: r["count"] for r in entries}
    want = {}
    for w in words:
        b = murmur3_32(w.encode("utf-8")) % 1024
        want[b] = want.get(b, 0) + 1.0
    assert got == want


def test_tf_idf_entries(spark):
    counts = spark.createDataFrame([(1, 5, 2.0), (2, 5, 1.0), (2, 7, 1.0)], "d int, b int, c double")
    out = {(r["d"], r["b"]): r["weight"] for r in text.tf_idf_entries(counts, "d", "b", "c", 3).collect()}
    assert abs(out[(1, 5)] - 2 * math.log(4 / 3)) < 1e-12 and abs(out[(2, 7)] - math.log(4 / 2)) < 1e-12


def test_scaling_and_imputation(spark):
    df = spark.createDataFrame([(1, 10.0, 1990), (2, None, 2000), (3, 30.0, 2020)], "id int, x double, y int")
    out = transforms.reflect_log(transforms.impute_mean(transforms.min_max_scale(df, ["x"]), ["x"], "_f"), "y",
                                 "ry", "ly")
    got = {r["id"]: r for r in out.collect()}
    assert got[1]["scaled_x"] == 0.0 and got[3]["scaled_x"] == 1.0 and got[2]["scaled_x"] is None
    assert got[2]["x_f"] == 20.0
    assert got[3]["ry"] == 1 and got[3]["ly"] is None and abs(got[1]["ly"] - 1 / math.log(31)) < 1e-12


def test_filter_outliers_and_exclude_values(spark):
    vals = [0.0] * 50 + [100.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    assert clean.filter_outliers(df, "x", 3).count() == 50
    df2 = spark.createDataFrame([("a",), ("b",), (None,)], "s string")
    assert sorted(map(str, [r["s"] for r in clean.exclude_values(df2, "s", ["a"]).collect()])) == ["None", "b"]


def test_sparse_columns_and_missing_profile(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, None, None), (3, 1, "y")], "a int, b int, c string")
    prof, table = clean.drop_sparse_columns(df, 0.6)
    assert table.columns == ["a", "c"]
    assert {r["column_name"]: r["dropped"] for r in prof.collect()} == {"a": False, "b": True, "c": False}
    empty = df.limit(0)
    _, kept = clean.drop_sparse_columns(empty, 0.6)
    assert kept.columns == ["a", "b", "c"]


def test_column_stats_skewness(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,)], "x double")
    r = profile.column_stats(df, ["x"]).first()
    xs = [1.0, 2.0, 10.0]
    mu = sum(xs) / 3
    m2 = sum((x - mu) ** 2 for x in xs) / 3
    m3 = sum((x - mu) ** 3 for x in xs) / 3
    assert abs(r["skewness"] - m3 / m2 ** 1.5) < 1e-12 and r["n"] == 3


def test_parse_boxes_and_coverage(spark):
    # made-up annotation rows, including a malformed entry
    df = spark.createDataFrame([("a.jpg", 10, 10, ["pug,0,0,8,9", "pug,1,1,2,2"]), ("b.jpg", 10, 10, ["x,1,y"]),
                                ("c.jpg", 10, 10, []), ("d.jpg", 10, 10, None)],
                               "f string, w int, h int, l array<string>")
    p = reshape.box_coverage(reshape.parse_boxes(df, "l"), "dogs", "w", "h")
    got = {r["f"]: (r["dog_count"], r["dog_pixels"]) for r in p.collect()}
    assert got == {"a.jpg": (2, 73), "b.jpg": (1, None), "c.jpg": (0, 0), "d.jpg": (None, None)}


def test_wide_to_long_and_sparsity(spark):
    wide = spark.createDataFrame([("u1", 4, None, 3, 1), ("u2", 5, 2, None, 4), ("u3", 2, 3, 5, None),
                                  ("u4", 1, 4, 4, 5)], "u string, m1 int, m2 int, m3 int, m4 int")
    long = reshape.wide_to_long(wide, ["u"], ["m1", "m2", "m3", "m4"], "item", "rating")
    assert long.count() == 13
    s = profile.matrix_sparsity(long, "u", "item").first()
    assert abs(s["sparsity_pct"] - 18.75) < 1e-12


def test_keyed_draws_do_not_depend_on_partitioning(spark):
    df = spark.range(2000).withColumn("v", F.col("id") % 13)
    a = {r["id"] for r in sample_rows(df.repartition(1), 0.1, 4).collect()}
    b = {r["id"] for r in sample_rows(df.repartition(9), 0.1, 4).collect()}
    assert a == b and 120 < len(a) < 280
    f1 = {r["id"]: r["fold"] for r in k_folds(df.repartition(3), 5, 1).collect()}
    assert set(f1.values()) == {0, 1, 2, 3, 4}
    s = assign_split(df, {"train": 0.8, "test": 0.2}, 2)
    assert s.count() == 2000


def test_bootstrap_sample_exact_size(spark):
    df = spark.createDataFrame([(i % 17, i % 5) for i in range(403)], "a int, b int")
    out = bootstrap_sample(df.repartition(4), 0.75, 3)
    assert out.count() == 302
    assert out.exceptAll(df).count() == 0 or out.subtract(df).count() == 0
    again = bootstrap_sample(df.repartition(1), 0.75, 3)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_embedding_maths(spark):
    df = spark.createDataFrame([(1, 0, [3.0, 4.0]), (2, 0, [3.0, 4.0, 5.0]), (3, 1, [0.0, 0.0]), (4, 1, []),
                                (5, 1, [-0.0, 0.0])], "id int, g int, v array<double>")
    prof = {r["g"]: r for r in embeddings.embedding_profile(df, "v", ["g"]).collect()}
    assert prof[0]["min_norm"] == 5.0 and abs(prof[0]["max_norm"] - 7.0710678118654755) < 1e-15
    assert prof[1]["zero_vectors"] == 3
    dd = embeddings.dedupe_embeddings(df, "id", "v").collect()
    assert sorted((r["min_vec_id"], r["copies"]) for r in dd) == [(1, 1), (2, 1), (3, 2), (4, 1)]
    pts = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [-1.0, -1.0]), (4, [float(i) for i in range(10)])],
                                "id int, v array<double>")
    f = {r["id"]: r for r in embeddings.embedding_features(pts, "id", "v").collect()}
    assert abs(f[1]["polar_theta"] - math.pi / 2) < 1e-12 and abs(f[2]["polar_theta"] - math.pi / 4) < 1e-12
    assert abs(f[3]["polar_r"] - 1.4142135) < 1e-6 and abs(f[3]["angles"][0] - 3.926990817) < 1e-6
    assert f[4]["first_three"] == [1.0, 2.0, 3.0]


def test_term_bucket_counts_equal_hashing_tf(spark):
    docs = spark.createDataFrame([(1, ["free", "prize", "free", ""]), (2, ["call", "now", "é"]), (3, [])],
                                 "id long, terms array<string>")
    a = {(r["id"], r["bucket"]): r["count"] for r in text.term_bucket_counts(docs, "id", "terms", 64).collect()}
    tf = text.hashed_term_counts(docs, "terms", 64)
    b = {(r["id"], r["bucket"]): r["count"] for r in text.sparse_entries(tf, "tf", ["id"]).collect()}
    assert a == b
