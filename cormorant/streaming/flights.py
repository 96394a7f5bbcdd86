"""Streaming jobs over flight records arriving in report order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.functions import flight_event_ts
from cormorant.operators.partitions import distinct_rows
from cormorant.plans.flights import FLIGHT_COLUMNS, FLIGHTS_SCHEMA
from cormorant.session import job_dir
from cormorant.sources import table_stream
from cormorant.streaming.batches import path_exists, read_batches, run_stream, write_batch

log = logging.getLogger(__name__)



def stored_flights(spark: SparkSession, table_path: str) -> DataFrame:
    """The distinct records ingested so far, with their report date and batch."""
    schema = f"{FLIGHTS_SCHEMA}, event_ts timestamp_ntz, reported_date date, batch bigint"
    return spark.read.schema(schema).parquet(table_path)


def ingest_batch(batch: DataFrame, batch_id: int, table_path: str) -> DataFrame:
    """Append one batch's new distinct rows to the ingest table and return them.

    Repeats inside the batch collapse, and rows already stored by an earlier
    batch are subtracted.  Repeats share their report time, so only the report dates of the
    batch are looked up for that, which lets Parquet skip the files of batches
    from other dates.  A replay after a failure rewrites the batch's folder
    instead of appending twice.
    """
    spark = batch.sparkSession
    fresh = distinct_rows(batch.select(*FLIGHT_COLUMNS))
    if path_exists(spark, table_path):
        dates = batch.agg(F.to_date(F.min("reported_at")), F.to_date(F.max("reported_at"))).first()
        seen = stored_flights(spark, table_path).where(
            (F.col("batch") < batch_id) & F.col("reported_date").between(F.lit(dates[0]), F.lit(dates[1])))
        fresh = fresh.subtract(seen.select(*FLIGHT_COLUMNS))
    write_batch(fresh.withColumns({"event_ts": flight_event_ts(), "reported_date": F.to_date("reported_at")}), table_path, batch_id)
    return stored_flights(spark, table_path).where(F.col("batch") == batch_id)


def flights_ingest_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest flight records as a stream into a table, dropping exact repeats, resumable after a stop.

    Pass the same ``out_dir`` again to resume: the checkpoint skips input
    already read and the stored keys keep later repeats out.
    """
    out_dir = out_dir or job_dir(spark, "flights_ingest")
    stream = table_stream(spark, base_dir, "flights", FLIGHTS_SCHEMA, max_files_per_trigger)
    run_stream(stream, lambda batch, n: ingest_batch(batch, n, f"{out_dir}/table"), f"{out_dir}/checkpoint")
    return stored_flights(spark, f"{out_dir}/table").select(*FLIGHT_COLUMNS, "event_ts")


SUM_COLUMNS = "org string, hour_start timestamp_ntz, flights bigint, delays bigint, delay_sum bigint"
HOUR_COLUMNS = "org string, hour_start timestamp_ntz, flights bigint, avg_delay double"


def _closes() -> F.Column:
    """The report time after which an hour's records come too late."""
    return F.col("hour_start") + F.expr("INTERVAL 25 HOURS")


def _hourly(spark: SparkSession, path: str, up_to: int = 2**62) -> DataFrame:
    """Flights and mean delay per origin and hour, added up over the batches stored under ``path``."""
    batches = read_batches(spark, path, SUM_COLUMNS).where(F.col("batch").cast("bigint") <= up_to)
    sums = batches.groupBy("org", "hour_start").agg(
        *[F.sum(c).alias(c) for c in ("flights", "delays", "delay_sum")])
    mean = F.when(F.col("delays") > 0, F.col("delay_sum") / F.col("delays"))
    return sums.select("org", "hour_start", "flights", mean.alias("avg_delay"))


def follow_hours(spark: SparkSession, base_dir: str, table: str, out_dir: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Keep hourly flight counts and delays of the record stream ``table`` under ``out_dir``.

    Each batch's new distinct records are counted in one row per (origin, hour) and batch.
    Records reported more than 24 hours after their hour's end are left out and
    logged.  Once any record is reported later than that, the hour can't change
    any more; it is then appended, once, to the table in ``<out_dir>/closed``.
    A batch that is repeated after a failure overwrites its own work.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        fresh = ingest_batch(batch, batch_id, f"{out_dir}/records")
        fresh = fresh.withColumn("hour_start", F.date_trunc("hour", "event_ts").cast("timestamp_ntz"))
        seen = fresh.agg(F.max("reported_at").alias("newest"), F.count_if(F.col("reported_at") > _closes()).alias("late"))
        write_batch(seen, f"{out_dir}/progress", batch_id)
        progress = spark.read.parquet(f"{out_dir}/progress")
        before = progress.where(F.col("batch") < batch_id).agg(F.max("newest")).first()[0]
        newest = progress.where(F.col("batch") <= batch_id).agg(F.max("newest")).first()[0]
        log.info("batch %d: %d records came too late", batch_id,
                 progress.where(F.col("batch") == batch_id).first()["late"])
        counted = fresh.where(F.col("reported_at") <= _closes()).groupBy("org", "hour_start").agg(
            F.count(F.lit(1)).alias("flights"), F.count("delay").alias("delays"), F.sum("delay").alias("delay_sum"))
        write_batch(counted, f"{out_dir}/sums", batch_id)
        if newest is not None:
            closed = _hourly(spark, f"{out_dir}/sums", batch_id).where(_closes() < F.lit(newest))
            if before is not None:
                closed = closed.where(_closes() >= F.lit(before))
            write_batch(closed, f"{out_dir}/closed", batch_id)

    run_stream(table_stream(spark, base_dir, table, FLIGHTS_SCHEMA, max_files_per_trigger), add, f"{out_dir}/checkpoint")


def flights_hourly_delay_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming flights and mean delay per origin and event hour, dropping records reported too late."""
    out_dir = out_dir or job_dir(spark, "flights_hourly_delay")
    follow_hours(spark, base_dir, "flights", out_dir, max_files_per_trigger)
    return _hourly(spark, f"{out_dir}/sums")


def flights_hourly_closed_hours(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly delay figures of a live feed, each written once, when its hour can no longer change.

    The feed's files must arrive in the order of ``reported_at``.
    """
    out_dir = out_dir or job_dir(spark, "flights_closed_hours")
    follow_hours(spark, base_dir, "flight_feed", out_dir, max_files_per_trigger)
    return read_batches(spark, f"{out_dir}/closed", HOUR_COLUMNS).drop("batch")


_EVENT_TS_SQL = ("make_timestamp(2024, mon, dom, CAST(floor(depart) AS INTEGER), "
                 "CAST(round((depart - floor(depart)) * 60) AS INTEGER), 0)")

INGEST_SQL = f"SELECT DISTINCT *, {_EVENT_TS_SQL} AS event_ts FROM flights"

HOURLY_DELAY_SQL = f"""
WITH d AS (SELECT DISTINCT *, {_EVENT_TS_SQL} AS event_ts FROM flights),
h AS (SELECT *, date_trunc('hour', event_ts) AS hour_start FROM d)
SELECT org, hour_start, count(*) AS flights, avg(delay) AS avg_delay FROM h
WHERE reported_at <= hour_start + INTERVAL 25 HOUR GROUP BY 1, 2
"""

CLOSED_HOURS_SQL = f"""
WITH h AS (SELECT DISTINCT *, date_trunc('hour', {_EVENT_TS_SQL}) AS hour_start FROM flight_feed)
SELECT org, hour_start, count(*) AS flights, avg(delay) AS avg_delay FROM h
WHERE reported_at <= hour_start + INTERVAL 25 HOUR
  AND hour_start + INTERVAL 25 HOUR < (SELECT max(reported_at) FROM flight_feed) GROUP BY 1, 2
"""
