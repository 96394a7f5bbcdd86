"""Whole-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cormorant.operators import profile
from cormorant.sources import load_table

RAW_TABLES = ["airports", "planes", "flights", "departures", "homes", "walk_scores", "home_values", "song_plays",
              "movie_ratings", "messages", "voters", "dog_annotations"]


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every raw table (repeats and rows with nulls included)."""
    return profile.count_rows({t: load_table(spark, base_dir, t) for t in RAW_TABLES})


ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)
