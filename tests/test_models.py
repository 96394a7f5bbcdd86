"""Model stages and tuning on planted signal."""

import os
import random

import numpy as np
from cormorant.plans import flights, homes, messages
from cormorant.streaming.messages import messages_spam_stream


def planted(spark, n=600, seed=4):
    rng = random.Random(seed)
    cats = ["a", "b", "c"]
    rows = []
    for _ in range(n):
        c = rng.choice(cats)
        x = rng.uniform(0, 10)
        noise = rng.uniform(-10, 10)
        y = 3.0 + 2.0 * x + {"a": 5.0, "b": -4.0, "c": 0.0}[c] + rng.gauss(0, 0.1)
        rows.append((c, x, noise, y, int(x > 5)))
    return spark.createDataFrame(rows, "cat string, x double, noise double, y double, label int")


def test_ground_time_is_plain_least_squares(spark, small_dir):
    got = {(r.org, r.depart_bucket): (r.flights, r.ground_minutes, r.minutes_per_km)
           for r in flights.flights_ground_time_report(spark, small_dir).collect()}
    rows = flights.flights_delay_features(spark, small_dir).where("depart BETWEEN 0 AND 24").toPandas()
    rows["bucket"] = np.minimum(rows.depart // 3, 7).astype(int)
    orgs, buckets = sorted(set(rows.org)), sorted(set(rows.bucket))
    x = np.zeros((len(rows), 1 + len(orgs) + len(buckets)))  # all levels at once: the least-squares solution has the same fit
    x[:, 0] = rows.km
    x[range(len(rows)), 1 + rows.org.map(orgs.index)] = 1
    x[range(len(rows)), 1 + len(orgs) + rows.bucket.map(buckets.index)] = 1
    beta = np.linalg.lstsq(x, rows.duration, rcond=None)[0]
    assert set(got) == set(zip(rows.org, rows.bucket)) and sum(n for n, *_ in got.values()) == len(rows)
    for (org, bucket), (_, ground, per_km) in got.items():
        assert abs(per_km - beta[0]) < 1e-6
        assert abs(ground - beta[1 + orgs.index(org)] - beta[1 + len(orgs) + buckets.index(bucket)]) < 1e-4
    errors = rows.duration - [got[k][1] + got[k][2] * km for *k, km in zip(rows.org, rows.bucket, rows.km) for k in [tuple(k)]]
    assert errors.groupby(rows.org).sum().abs().max() < 1e-3 and errors.groupby(rows.bucket).sum().abs().max() < 1e-3


def ground_time_rows(spark):
    """Flights of two origins, some of them repeated, and a distance that only one split has."""
    rows = [(org, bucket, float(km), 30 + km // 10 + 5 * bucket + noise, split) for org in "AB" for bucket in (0, 7) for km in (100, 250, 900)
            for noise, split in ((-3, "train"), (4, "train"), (4, "train"), (1, "test"), (1, "test"))]
    rows += [("A", 7, 1200.0, 180, "test"), ("B", 0, 1300.0, 170, "train")]
    return spark.createDataFrame(rows, "org string, depart_bucket int, km double, duration int, split string")


def test_ground_time_cells_stand_for_all_flights(spark):
    rows = ground_time_rows(spark)
    cells = flights._cells(rows)
    for kept, names in ((rows, ("flights", "minutes")), (rows.where("split = 'train'"), ("train_flights", "train_minutes"))):
        want = kept.groupBy("org", "depart_bucket", "km").agg({"duration": "avg", "*": "count"})
        got = flights._weighted(cells, *names).select("org", "depart_bucket", "km", "duration", "flights")
        assert {tuple(r) for r in got.collect()} == {
            (r.org, r.depart_bucket, r.km, r["avg(duration)"], r["count(1)"]) for r in want.collect()}


def test_ground_time_error_is_that_of_single_test_flights(spark):
    rows = ground_time_rows(spark)
    modelled = flights._cells(rows).selectExpr("*", "31.5 + 4 * depart_bucket AS ground_minutes", "0.11 AS minutes_per_km")
    errors = [r.duration - 31.5 - 4 * r.depart_bucket - 0.11 * r.km for r in rows.where("split = 'test'").collect()]
    assert abs(flights._held_out_error(modelled) - np.sqrt(np.mean(np.square(errors)))) < 1e-9
    assert flights._held_out_error(modelled.where("flights = train_flights")) is None


def test_ground_time_sums_single_flights_once(spark, small_dir, monkeypatch):
    read, summed = [], flights._cells
    monkeypatch.setattr(flights, "_cells", lambda rows: read.append(rows) or summed(rows))
    flights.flights_ground_time_report(spark, small_dir)
    assert len(read) == 1


def test_spam_stream_scores_every_message_once(spark, small_dir, out_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "messages.parquet"))
    src, target = os.path.join(out_dir, "src"), os.path.join(out_dir, "scores")
    model = messages.fit_spam_model(rows.where("label IS NOT NULL"))
    model.save(f"{target}/model")
    variant = rows.where("sms_id % 2 = 0").selectExpr("-1 - sms_id AS sms_id", "translate(upper(text), '0123456789', '9012345678') AS text", "label")
    for part in (rows.where("sms_id % 3 = 0"), rows.where("sms_id % 3 > 0"), variant.where("text = upper(text)")):
        part.coalesce(1).write.mode("append").parquet(f"{src}/messages.parquet")
        got = messages_spam_stream(spark, src, target, max_files_per_trigger=1)
    scores = {r.sms_id: r.spam_probability for r in got.collect()}
    assert got.count() == len(scores) == rows.count() + variant.count()
    ascii_only = rows.where("sms_id % 2 = 0 AND text = decode(encode(text, 'US-ASCII'), 'US-ASCII')")
    assert all(scores[r.sms_id] == scores[-1 - r.sms_id] for r in ascii_only.collect())
    assert got.where("is_spam <> (spam_probability > 0.5)").count() == 0
    by_label = {r.label: r.p for r in got.join(rows, "sms_id").groupBy("label").agg({"spam_probability": "avg"}).toDF("label", "p").collect()}
    assert by_label[1] > by_label[0]


def test_penalty_applies_to_scaled_features(spark):
    """Without scaling, a penalty of 0.2 hardly touches a feature with large values."""
    assert messages.spam_text_stages()[2].getStandardization()


def test_jobs_keep_what_they_made(spark, small_dir, out_dir):
    report = {r.column_name: r.dropped for r in homes.homes_sparse_columns(spark, small_dir, out_dir=f"{out_dir}/dense").collect()}
    rows, kept = homes.homes(spark, small_dir), spark.read.parquet(f"{out_dir}/dense")
    assert kept.columns == [c for c in rows.columns if not report[c]] and any(report.values())
    assert kept.exceptAll(rows.select(kept.columns)).count() == 0 and kept.count() == rows.count()
