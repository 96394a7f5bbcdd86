"""Large tables are dealt into partitions of bounded size, with the same rows."""

import os

import pytest
from pyspark.sql import functions as F

from cormorant.operators import partitions, splits
from cormorant.plans import flights
from cormorant.streaming import flights as flight_streams


def largest_partition(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_rows_per_partition_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(partitions, "SMALL_ROWS", 1_000)
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 500)
    one = spark.range(0, 20_000, 1, 1).selectExpr("id", "if(id % 3 = 0, null, id % 7) AS v")
    spread = partitions.distinct_rows(one.unionAll(one))
    assert largest_partition(spread) < 1_000 and spread.exceptAll(one).count() == 0 and spread.count() == 20_000
    assert largest_partition(splits.sample_rows(one, 0.9, 1)) < 1_000


def test_classifiers_learn_from_bounded_partitions(spark, small_dir, monkeypatch):
    monkeypatch.setattr(partitions, "SMALL_ROWS", 100)
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 100)
    frames = flights._classifier_frames(spark, small_dir)
    assert all(largest_partition(rows) < 250 for rows in frames)
    for rows in frames:
        rows.unpersist()


def test_records_that_differ_by_microseconds_are_both_ingested(spark, out_dir):
    row = "1 AS mon, 2 AS dom, 3 AS dow, 'AA' AS carrier, 4 AS flight, null AS tailnum, 'PDX' AS org, 'SEA' AS dest, " \
          "100 AS mile, 9.5D AS depart, 30 AS duration, 5 AS delay"
    rows = spark.range(4).selectExpr(*row.split(", "), "timestamp_ntz'2024-01-02 12:00:00' + make_dt_interval(0, 0, 0, id % 2 / 1000000) "
                                     "AS reported_at").withColumn("tailnum", F.lit(None).cast("string"))
    for batch_id in (0, 1):
        flight_streams.ingest_batch(rows, batch_id, os.path.join(out_dir, "table"))
    assert flight_streams.stored_flights(spark, os.path.join(out_dir, "table")).count() == 2
