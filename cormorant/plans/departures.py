"""Departure-export jobs: text loading and cleaning, airport lookups, reconciliation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.functions import trim_upper, us_date
from cormorant.operators import joins, ordering, profile, splits
from cormorant.session import job_dir
from cormorant.sources import load_table, sql_over_tables, write_json, write_parquet

log = logging.getLogger(__name__)

TEXT_COLUMNS = ["carrier_code", "dep_date", "flight_number", "destination_airport", "actual_elapsed_minutes"]
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw export with every column read as text."""
    raw = load_table(spark, base_dir, "departures")
    return raw.select(*[F.col(c).cast("string").alias(c) for c in TEXT_COLUMNS])


def kept_departures(raw: DataFrame) -> DataFrame:
    """Rows whose elapsed time is a whole number other than 0, with it as ``elapsed_minutes``."""
    t = F.trim(F.col("actual_elapsed_minutes"))
    mins = F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))
    return raw.withColumn("elapsed_minutes", mins).where(F.col("elapsed_minutes").isNotNull()
                                                         & (F.col("elapsed_minutes") != 0))


def clean_departures(raw: DataFrame) -> DataFrame:
    """Kept rows with a parsed date, a trimmed lower-case airport code and a row id."""
    k = kept_departures(raw)
    out = k.select("carrier_code", us_date("dep_date").alias("dep_date"), "flight_number",
                   F.lower(F.trim("destination_airport")).alias("airport"), "elapsed_minutes")
    return ordering.add_row_id(out, "row_id").select("row_id", "carrier_code", "dep_date", "flight_number",
                                                     "airport", "elapsed_minutes")


def departures_load_clean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the export as text, clean it, and write it as JSON lines and as Parquet.

    Returns the written Parquet copy, so the row ids read back are the ones
    stored.
    """
    out_dir = out_dir or job_dir(spark, "departures_clean")
    cleaned = clean_departures(departures(spark, base_dir))
    write_parquet(cleaned, f"{out_dir}/parquet")
    stored = spark.read.parquet(f"{out_dir}/parquet")
    write_json(stored, f"{out_dir}/json")
    return stored


LOAD_CLEAN_SQL = """
SELECT carrier_code,
  CASE WHEN regexp_full_match(dep_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(try_strptime(dep_date, '%m/%d/%Y')
    AS DATE) END AS dep_date, flight_number, lower(trim(destination_airport)) AS airport,
  CAST(trim(actual_elapsed_minutes) AS INTEGER) AS elapsed_minutes
FROM departures
WHERE regexp_full_match(trim(actual_elapsed_minutes), '[+-]?[0-9]+') AND CAST(trim(actual_elapsed_minutes) AS INTEGER) <> 0
"""


def _airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.bounded_broadcast(load_table(spark, base_dir, "airports"), 100_000)


def departures_airport_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept departures with the name and position of their destination airport (matched rows only)."""
    k = kept_departures(departures(spark, base_dir)).withColumn("faa", trim_upper("destination_airport"))
    a = _airports(spark, base_dir).select("faa", "name", "lat", "lon")
    return k.join(a, "faa", "inner").select(us_date("dep_date").alias("dep_date"), "flight_number", "faa", "name",
                                            "lat", "lon", "elapsed_minutes")


AIRPORT_DETAILS_SQL = f"""
WITH k AS ({LOAD_CLEAN_SQL})
SELECT k.dep_date, k.flight_number, a.faa, a.name, a.lat, a.lon, k.elapsed_minutes
FROM k JOIN airports a ON a.faa = upper(k.airport)
"""


def departures_unmatched_airports(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Kept departures whose code matches no airport, per code; the rows go to quarantine."""
    k = kept_departures(departures(spark, base_dir)).withColumn("code", trim_upper("destination_airport"))
    airports = load_table(spark, base_dir, "airports")
    rejected, per_code = joins.reject_unmatched(k, airports, "code", "faa", "code", "rejected_rows")
    rejected.write.mode("overwrite").parquet(quarantine or job_dir(spark, "departures_unmatched"))
    summary = per_code.agg(F.sum("rejected_rows").alias("rejected")).first()
    total = k.count()
    log.info("departures reconciled: total=%d matched=%d rejected=%d", total, total - (summary[0] or 0),
             summary[0] or 0)
    return per_code


UNMATCHED_AIRPORTS_SQL = f"""
WITH k AS ({LOAD_CLEAN_SQL})
SELECT upper(airport) AS code, count(*) AS rejected_rows FROM k
WHERE upper(airport) NOT IN (SELECT faa FROM airports) GROUP BY 1
"""


def departures_average_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of kept departures and their mean elapsed minutes, as SQL over a named table."""
    k = kept_departures(departures(spark, base_dir))
    return sql_over_tables(spark, "SELECT count(*) AS flights, avg(elapsed_minutes) AS avg_elapsed_minutes "
                                  "FROM {departures}", departures=k)


AVERAGE_DURATION_SQL = f"""
SELECT count(*) AS flights, avg(elapsed_minutes) AS avg_elapsed_minutes FROM ({LOAD_CLEAN_SQL})
"""


def departures_distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct export rows with the number of copies of each."""
    return profile.distinct_rows(departures(spark, base_dir), TEXT_COLUMNS, "copies")


DISTINCT_ROWS_SQL = """
SELECT carrier_code, dep_date, flight_number, destination_airport, actual_elapsed_minutes, count(*) AS copies
FROM departures GROUP BY ALL
"""


def airport_arrivals_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arrivals and mean flight time per airport, from flight records and the carrier's export together.

    Both sources are stacked in one table under ``out_dir``, which replaces that of an
    earlier run; the report reads from it.
    """
    out_dir = out_dir or job_dir(spark, "arrivals")
    records = load_table(spark, base_dir, "flights").select(
        trim_upper("dest").alias("airport"), F.col("duration").alias("minutes"), F.lit(False).alias("exported"))
    export = kept_departures(departures(spark, base_dir)).select(
        trim_upper("destination_airport"), "elapsed_minutes", F.lit(True))
    write_parquet(splits.union_all(records, export), out_dir)
    per_airport = spark.read.parquet(out_dir).groupBy("airport").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if("exported").alias("from_export"), F.avg("minutes").alias("avg_minutes"))
    names = load_table(spark, base_dir, "airports").select(F.col("faa").alias("airport"), "name")
    return per_airport.join(names, "airport", "left").select("airport", "name", "arrivals", "from_export", "avg_minutes")


ARRIVALS_SQL = f"""
WITH both_sources AS (
  SELECT upper(trim(dest)) AS airport, duration AS minutes, 0 AS exported FROM flights
  UNION ALL SELECT upper(airport), elapsed_minutes, 1 FROM ({LOAD_CLEAN_SQL}))
SELECT b.airport, any_value(a.name) AS name, count(*) AS arrivals, CAST(sum(exported) AS BIGINT) AS from_export,
  avg(minutes) AS avg_minutes
FROM both_sources b LEFT JOIN airports a ON a.faa = b.airport GROUP BY b.airport
"""
