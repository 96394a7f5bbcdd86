"""Streams and tables kept batch by batch: restarts, replays and batch order do not change results."""

import os

import pytest
from pyspark.sql import functions as F

from cormorant.plans.homes import CURRENT_SQL
from cormorant.streaming import flights as SF
from cormorant.streaming import upserts
from tests.oracle import assert_matches


def write_part(df, folder, name, i):
    # each append adds new files to the table folder, as new input landing for a stream
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_ingest_resumes_without_loss_or_doubling(spark, small_dir, out_dir):
    fl = spark.read.parquet(os.path.join(small_dir, "flights.parquet"))
    first, second = fl.randomSplit([0.5, 0.5], 1)
    src = os.path.join(out_dir, "src")
    write_part(first, src, "flights", 0)
    target = os.path.join(out_dir, "ingest")
    SF.flights_ingest_stream(spark, src, target, max_files_per_trigger=1)
    # the second file repeats part of the first one
    write_part(second.unionByName(first.limit(50)), src, "flights", 1)
    out = SF.flights_ingest_stream(spark, src, target, max_files_per_trigger=1)
    again = SF.flights_ingest_stream(spark, src, target, max_files_per_trigger=1)
    want = fl.distinct().count()
    assert out.count() == want and again.count() == want
    assert out.drop("event_ts").distinct().count() == want


def test_play_totals_in_any_batches_and_restarts(spark, out_dir):
    rows = [(1, 1, 5), (1, 1, None), (2, 3, 4), (2, 3, 1), (3, 3, None), (1, 1, 5)]
    plays = [spark.createDataFrame(part, upserts.PLAYS_SCHEMA) for part in (rows[:2], rows[2:4], rows[4:])]
    for name, order in (("x", (0, 1, 2)), ("y", (2, 0, 1))):
        src, target = os.path.join(out_dir, name), os.path.join(out_dir, name + "-out")
        for i in order:
            write_part(plays[i], src, "song_plays", i)
            upserts.song_plays_totals_upsert(spark, src, target)
        got = upserts.song_plays_totals_upsert(spark, src, target).collect()
        assert {(r.user_id, r.song_id): r.total_plays for r in got} == {(1, 1): 10, (2, 3): 5, (3, 3): None}


def test_latest_rating_never_replaced_by_older(spark, out_dir):
    ratings = spark.createDataFrame([(1, 1, 5.0, 10), (1, 1, 2.0, 5), (2, 1, None, 7), (2, 1, 3.0, 1)],
                                    "user_id int, movie_id int, rating double, day int").selectExpr(
        "user_id", "movie_id", "rating", "timestamp_ntz'2019-01-01' + make_dt_interval(day) AS rated_at")
    for i, part in enumerate(("day(rated_at) > 6", "day(rated_at) <= 6")):
        write_part(ratings.where(part), out_dir, "movie_ratings", i)
        got = upserts.movie_ratings_latest_stream(spark, out_dir, os.path.join(out_dir, "table"))
    assert sorted((r.user_id, r.rating) for r in got.collect()) == [(1, 5.0), (2, None)]


@pytest.mark.parametrize("batches", [1, 4])
def test_hourly_stream_in_any_batches(spark, small_dir, out_dir, batches):
    fl = spark.read.parquet(os.path.join(small_dir, "flights.parquet"))
    src, target = os.path.join(out_dir, "src"), os.path.join(out_dir, "h")
    parts = fl.randomSplit([1.0] * batches, 2)
    for i, part in enumerate(parts):
        write_part(part.unionByName(parts[0].limit(20)), src, "flights", i)
        if i == batches // 2:  # stop and resume in the middle
            SF.flights_hourly_delay_stream(spark, src, target, max_files_per_trigger=1)
    got = SF.flights_hourly_delay_stream(spark, src, target, max_files_per_trigger=1)
    d = fl.distinct().withColumn("event_ts", SF.flight_event_ts()).withColumn(
        "hour_start", F.date_trunc("hour", "event_ts").cast("timestamp_ntz"))
    d = d.where(F.col("reported_at") <= F.col("hour_start") + F.expr("INTERVAL 25 HOURS"))
    want = d.groupBy("org", "hour_start").agg(F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("avg_delay"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_closed_hours_are_written_once(spark, small_dir, out_dir):
    feed = spark.read.parquet(os.path.join(small_dir, "flight_feed.parquet"))
    whole = SF.flights_hourly_closed_hours(spark, small_dir)
    times = sorted(r[0] for r in feed.select("reported_at").collect())
    cut = F.lit(times[len(times) // 2])
    src, target = os.path.join(out_dir, "src"), os.path.join(out_dir, "c")
    write_part(feed.where(F.col("reported_at") <= cut), src, "flight_feed", 0)
    first = SF.flights_hourly_closed_hours(spark, src, target).collect()
    write_part(feed.where(F.col("reported_at") > cut), src, "flight_feed", 1)
    got = SF.flights_hourly_closed_hours(spark, src, target)
    assert sorted(got.collect(), key=str) == sorted(whole.collect(), key=str) and set(first) < set(got.collect())


def test_listings_in_any_batches(spark, small_dir, out_dir):
    homes = spark.read.parquet(os.path.join(small_dir, "homes.parquet"))
    schema = ", ".join(f"{name} {kind}" for name, kind in homes.dtypes)
    older, middle, newer = homes.randomSplit([0.3, 0.4, 0.3], 3)
    batches = {"3": newer, "1": older, "2": middle.unionByName(older.limit(9))}
    for again in range(2):
        for batch_id, rows in batches.items():
            upserts.add_listings(rows, f"{out_dir}/current", batch_id)
            upserts.add_versions(rows, f"{out_dir}/history", batch_id)
    assert_matches(upserts.current_listings(spark, f"{out_dir}/current", schema), CURRENT_SQL, small_dir)
    history = upserts.listing_history(spark, f"{out_dir}/history")
    assert_matches(history, upserts.LISTING_HISTORY_SQL, small_dir)
    assert history.where("valid_to IS NULL").count() == homes.select("listing_id").distinct().count()
