"""Tables maintained from batches or streams: listings and their history, latest ratings, play totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cormorant.session import job_dir
from cormorant.sources import load_table, table_stream
from cormorant.streaming.batches import latest_rows, read_batches, run_stream, write_batch

RATINGS_SCHEMA = "user_id int, movie_id int, rating double, rated_at timestamp_ntz"
PLAYS_SCHEMA = "user_id bigint, song_id bigint, num_plays int"
TOTALS_SCHEMA = "user_id bigint, song_id bigint, total_plays bigint"
VERSIONS_SCHEMA = "listing_id bigint, modified_at timestamp_ntz, list_price double"


def add_listings(listings: DataFrame, path: str, batch_id: str) -> None:
    """Add a batch of listing versions to the table under ``path``; a repeated batch replaces itself."""
    write_batch(latest_rows(listings, ["listing_id"], "modified_at"), path, batch_id)


def current_listings(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The most recently modified version of each listing added so far."""
    return latest_rows(read_batches(spark, path, schema).drop("batch"), ["listing_id"], "modified_at")


def homes_listing_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         batch_id: str = "homes") -> DataFrame:
    """Merge the listing export into the current-listing table (one row per listing)."""
    out_dir = out_dir or job_dir(spark, "homes_listings")
    homes = load_table(spark, base_dir, "homes")
    add_listings(homes, out_dir, batch_id)
    return current_listings(spark, out_dir, ", ".join(f"{name} {kind}" for name, kind in homes.dtypes))


def add_versions(listings: DataFrame, path: str, batch_id: str) -> None:
    """Add a batch to the listing history under ``path``; copies of a version count once."""
    versions = listings.select("listing_id", "modified_at", "list_price")
    write_batch(versions.dropDuplicates(["listing_id", "modified_at"]), path, batch_id)


def listing_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of each listing, when it held, and by how much it changed the list price.

    Periods follow from all versions known, so one that arrives late splits the
    period that it falls into.
    """
    versions = read_batches(spark, path, VERSIONS_SCHEMA).dropDuplicates(["listing_id", "modified_at"])
    by_time = Window.partitionBy("listing_id").orderBy("modified_at")
    return versions.select(
        "listing_id", "modified_at", F.row_number().over(by_time).alias("version"),
        F.lead("modified_at").over(by_time).alias("valid_to"), "list_price",
        (F.col("list_price") - F.lag("list_price").over(by_time)).alias("price_change"))


def homes_listing_history(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          batch_id: str = "homes") -> DataFrame:
    """Take the listing export into the history of all listing versions, and return that history."""
    out_dir = out_dir or job_dir(spark, "homes_listing_history")
    add_versions(load_table(spark, base_dir, "homes"), out_dir, batch_id)
    return listing_history(spark, out_dir)


LISTING_HISTORY_SQL = """
SELECT listing_id, modified_at, CAST(row_number() OVER w AS INTEGER) AS version, lead(modified_at) OVER w AS valid_to,
  list_price, list_price - lag(list_price) OVER w AS price_change
FROM (SELECT DISTINCT listing_id, modified_at, list_price FROM homes)
WINDOW w AS (PARTITION BY listing_id ORDER BY modified_at)
"""


def movie_ratings_latest_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest rating of each user for each movie, upserted from the rating stream."""
    out_dir = out_dir or job_dir(spark, "movie_ratings_latest")
    latest = lambda ratings: latest_rows(ratings, ["user_id", "movie_id"], "rated_at")
    run_stream(table_stream(spark, base_dir, "movie_ratings", RATINGS_SCHEMA, max_files_per_trigger),
               lambda batch, n: write_batch(latest(batch), f"{out_dir}/table", n), f"{out_dir}/checkpoint")
    return latest(read_batches(spark, f"{out_dir}/table", RATINGS_SCHEMA).drop("batch"))


def song_plays_totals_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Play totals per (user, song), merged batch by batch from the play stream."""
    out_dir = out_dir or job_dir(spark, "song_play_totals")
    totals = lambda plays, count: plays.groupBy("user_id", "song_id").agg(
        F.sum(F.col(count).cast("bigint")).alias("total_plays"))
    run_stream(table_stream(spark, base_dir, "song_plays", PLAYS_SCHEMA, max_files_per_trigger),
               lambda batch, n: write_batch(totals(batch, "num_plays"), f"{out_dir}/table", n), f"{out_dir}/checkpoint")
    return totals(read_batches(spark, f"{out_dir}/table", TOTALS_SCHEMA), "total_plays")
