"""Dog-annotation jobs: parse nested box lists, coverage and per-breed report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.operators import reshape
from cormorant.sources import load_table


def dog_annotations(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "dog_annotations")


def dog_annotations_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each image's box strings as typed dog records, with the dog count."""
    d = reshape.parse_boxes(dog_annotations(spark, base_dir), "dog_list", "dogs", "dog_count")
    return d.select("image_file", "folder", "width", "height", "dogs", "dog_count")


def dog_coverage(spark: SparkSession, base_dir: str, min_pct: float = 60.0) -> DataFrame:
    """Images whose summed box area exceeds ``min_pct`` percent of the picture (overlaps count twice)."""
    d = reshape.parse_boxes(dog_annotations(spark, base_dir), "dog_list", "dogs", "dog_count")
    d = reshape.box_coverage(d, "dogs", "width", "height")
    return d.where(F.col("dog_percent") > F.lit(min_pct)).select("image_file", "dog_pixels", "dog_percent")


def dog_breed_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per breed: images, dogs and mean box share of the picture."""
    d = reshape.parse_boxes(dog_annotations(spark, base_dir), "dog_list", "dogs", "dog_count")
    dogs = d.select("image_file", "width", "height", F.explode("dogs").alias("dog")).where(
        F.col("dog.breed").isNotNull())
    area = reshape.box_area(F.col("dog"))
    share = F.try_divide(F.lit(100.0) * area, (F.col("width").cast("bigint") * F.col("height").cast("bigint"))
                         .cast("double"))
    return dogs.groupBy(F.col("dog.breed").alias("breed")).agg(
        F.count_distinct("image_file").alias("images"), F.count(F.lit(1)).alias("dogs"),
        F.avg(share).alias("avg_area_pct"))


COVERAGE_SQL = """
WITH e AS (SELECT image_file, width, height, dog_list, unnest(dog_list) AS entry FROM dog_annotations),
f AS (SELECT image_file, width, height, string_split(entry, ',') AS f FROM e),
b AS (SELECT image_file, width, height,
  (TRY_CAST(trim(f[4]) AS INTEGER)::BIGINT - TRY_CAST(trim(f[2]) AS INTEGER)::BIGINT)
  * (TRY_CAST(trim(f[5]) AS INTEGER)::BIGINT - TRY_CAST(trim(f[3]) AS INTEGER)::BIGINT) AS area FROM f),
s AS (SELECT image_file, any_value(width) AS width, any_value(height) AS height,
  CASE WHEN count(*) = count(area) THEN sum(area) END AS dog_pixels FROM b GROUP BY image_file)
SELECT image_file, CAST(dog_pixels AS BIGINT) AS dog_pixels, 100.0 * dog_pixels / (width::BIGINT * height::BIGINT)
  AS dog_percent FROM s WHERE 100.0 * dog_pixels / (width::BIGINT * height::BIGINT) > 60
"""

BREED_REPORT_SQL = """
WITH e AS (SELECT image_file, width, height, unnest(dog_list) AS entry FROM dog_annotations),
f AS (SELECT image_file, width, height, string_split(entry, ',') AS f FROM e),
b AS (SELECT image_file, width, height, f[1] AS breed,
  (TRY_CAST(trim(f[4]) AS INTEGER)::BIGINT - TRY_CAST(trim(f[2]) AS INTEGER)::BIGINT)
  * (TRY_CAST(trim(f[5]) AS INTEGER)::BIGINT - TRY_CAST(trim(f[3]) AS INTEGER)::BIGINT) AS area FROM f)
SELECT breed, count(DISTINCT image_file) AS images, count(*) AS dogs,
  avg(100.0 * area / (width::BIGINT * height::BIGINT)) AS avg_area_pct FROM b WHERE breed IS NOT NULL GROUP BY breed
"""
