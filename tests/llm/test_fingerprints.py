import random

from pyspark.sql import functions as F

from cormorant.llm.fingerprints import as_text, fingerprint_documents, hashes, likeness, winnow
from tests.llm.texts import SCHEMA, odd_documents


def test_minimum_of_every_window(spark):
    """Single words as runs show every hash, from which the windows' minima follow."""
    rows = odd_documents(1)
    docs = spark.createDataFrame(rows, SCHEMA)
    for gram, window in ((5, 8), (3, 1), (2, 6)):
        both = docs.select("text", winnow(F.col("text"), gram, 1).alias("every"), winnow(F.col("text"), gram, window).alias("kept"))
        for r in both.collect():
            hashes = [x["hash"] for x in sorted(r.every, key=lambda x: x.word)]
            words = (r.text or "").split()
            assert len(hashes) == (max(len(words) - gram + 1, 1) if words else 0)
            want = set()
            for a in range(max(len(hashes) - window + 1, 1) if hashes else 0):
                part = hashes[a:a + window]
                want.add((min(part), a + max(i for i, h in enumerate(part) if h == min(part))))
            assert [tuple(x) for x in r.kept] == sorted(want, key=lambda x: x[1])


def test_common_passages_share_a_hash(spark):
    rng = random.Random(2)
    rows = []
    for i in range(60):
        passage = [f"p{i}-{n}" for n in range(8)]
        around = lambda: [f"w{rng.randrange(10**9)}" for _ in range(rng.randrange(30))]
        rows.append((" ".join(around() + passage + around()), "\n".join(around() + passage + around()).upper()))
    known = lambda text: hashes(winnow(text))
    rows = spark.createDataFrame(rows, "a string, b string").select(
        likeness(known(F.col("a")), known(F.col("b"))).alias("near"), likeness(known(F.col("a")), known(F.reverse("a"))).alias("far"))
    assert rows.where("near = 0 OR far > 0 OR near >= 1").count() == 0


def test_odd_rows(spark):
    rows = odd_documents(3)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("fingerprint", F.lit("replaced"))
    got = fingerprint_documents(docs)
    assert got.count() == len(rows) and fingerprint_documents(docs.limit(0)).count() == 0
    assert got.where("size(fingerprint) = 0 AND text RLIKE '\\\\S' OR fingerprint IS NULL").count() == 0
    one = spark.createDataFrame([("今日は天気がいいので散歩に行きました", None, "x " * 400_000)], "a string, b string, c string")
    row = one.select(F.size(winnow(F.col("a"))), as_text(winnow(F.col("b"))), as_text(winnow(F.col("c"))),
                     likeness(hashes(winnow(F.col("b"))), hashes(winnow(F.lit(" ")))), likeness(hashes(winnow(F.col("a"))), hashes(winnow(F.col("b"))))).first()
    assert row[0] > 1 and row[1] == "" and row[2].count("@") == 399_993 and tuple(row[3:]) == (1.0, 0.0)
