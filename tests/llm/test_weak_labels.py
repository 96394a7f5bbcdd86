import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cormorant.llm import weak_labels
from cormorant.llm.weak_labels import CLASSES, LABELLERS, NO_VOTE, estimate_posteriors, keep_clean, score_documents
from tests.llm.texts import SCHEMA, odd_documents


def test_posteriors_recover_planted_classes():
    rng = np.random.default_rng(0)
    truth = rng.choice(3, 20_000, p=[0.8, 0.12, 0.08])
    votes = np.stack([[rng.choice(len(t), p=np.array(t)[:, c] / np.array(t)[:, c].sum()) for c in truth]
                      for t in LABELLERS.values()], axis=1)
    votes[rng.random(len(votes)) < 0.5, 0] = NO_VOTE
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior = estimate_posteriors(patterns, counts)[place.ravel()]
    judged = votes[:, 0] != NO_VOTE
    assert (posterior.argmax(axis=1) == truth)[judged].mean() > 0.98
    assert abs(posterior.mean(axis=0) - [0.8, 0.12, 0.08]).max() < 0.03


def test_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = labels.where("pmod(xxhash64(doc_id), 4) = 0").select("doc_id", "quality", F.col("toxic").alias("rude"))
    got = score_documents(docs, labels.join(held, "doc_id", "left_anti")).join(held, "doc_id")
    share = {(r.quality, r.rude): r.kept for r in got.groupBy("quality", "rude").agg(
        F.avg(F.col("accepted").cast("int")).alias("kept")).collect()}
    assert share[1, 0] > 0.97 and share[0, 0] < 0.25 and share[1, 1] < 0.25


def test_every_labelled_document_is_learned_from(spark, monkeypatch):
    def count(posterior, shift):
        return lambda shard: pa.table({"kind": ["bias"], "slot": pa.array([0], pa.int32()), "clean": [float(len(shard))],
                                       "junk": [0.0], "toxic": [0.0]})

    monkeypatch.setattr(weak_labels, "_learn_halves", count)
    docs = spark.range(5_000).selectExpr("id AS doc_id", "concat('plain words of document ', id) AS text")
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    assert weak_labels.fit_scorer(docs, labels).bias[0] == 5_000


def test_each_half_is_judged_by_the_other():
    rng = np.random.default_rng(1)
    features = [np.unique(rng.integers(0, 50, 8)) for _ in range(60)]
    packed = weak_labels._pack(np.concatenate(features), np.cumsum([0, *map(len, features)]))
    shard = pa.table({"row_key": range(60), "pattern": [0] * 60, "features": packed})
    found = weak_labels._learn_halves(np.array([[0.98, 0.01, 0.01]]), np.zeros(3))(shard).to_pandas()
    assert (found.kind == "bias").sum() == 2 and found.clean[found.kind == "held out"].sum() == 60


def test_packed_features_come_back():
    rows = [[], [0, 5, 65_535, 65_536], [131_072], [7, 200_000, 262_143]]
    packed = weak_labels._pack(np.concatenate(rows).astype(int), np.cumsum([0, *map(len, rows)]))
    assert [weak_labels._unpack(x).tolist() for x in packed.to_pylist()] == rows


def test_features_are_dealt_once_and_texts_never(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "concat('plain words of document ', id) AS text")
    chosen = docs.select(weak_labels.row_key().alias("row_key"), F.lit(0).alias("pattern")).checkpoint()
    rows = weak_labels._training_features(docs, chosen, 3)
    plan = rows.groupBy("shard").count()._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == 100 and plan.count("Exchange") == 1
    assert all("text#" not in line for line in plan.splitlines() if "Exchange" in line)


@pytest.mark.parametrize("labelled", [0, 30])
def test_odd_rows(spark, labelled):
    rng = random.Random(2)
    rows = odd_documents(13) + [(5000 + i, "LOUD!!! " * 40, "en", "s", 0) for i in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS clean", "2 AS votes")
    labels = spark.createDataFrame([(i, int(i < 5000), 0) for i in rng.sample([r[0] for r in rows if r[0]], labelled)],
                                   "doc_id bigint, quality int, toxic int")
    got = score_documents(docs, labels).collect()
    assert len(got) == len(rows)
    assert all(abs(sum(r[c] for c in CLASSES) - 1) < 1e-6 for r in got)
    kept = keep_clean(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.accepted for r in got)
    assert score_documents(docs.limit(0), labels).count() == 0
