"""Recommendations from planted tastes: users and movies of one group belong together."""

import random

import pytest
from pyspark.sql import functions as F
from cormorant.plans import movies


@pytest.fixture(scope="module")
def watched(spark):
    """Users 0 to 59 watch movies of their own third; user 0 nearly all of them, users 1 to 3 just one."""
    rng = random.Random(5)
    rows = set()
    for user in range(60):
        own = [m for m in range(90) if m % 3 == user % 3]
        rows |= {(user, m) for m in (own[:-2] if user == 0 else rng.sample(own, 1 if user < 4 else 14))}
    return spark.createDataFrame([(u, m, 1.0) for u, m in sorted(rows)], "user_id int, movie_id int, watched double").persist()


def test_predictions_stand_beside_their_ratings(spark, data_root):
    latest = movies.latest_ratings(movies.movie_ratings(spark, f"{data_root}/sf0.01")).where("rating IS NOT NULL").drop("rated_at")
    got = movies.rating_predictions(latest)
    assert got.where("prediction IS NULL OR isnan(prediction)").count() == 0 < got.count()
    assert got.select("user_id", "movie_id").distinct().count() == got.count() == got.drop("prediction").join(
        latest.withColumnRenamed("rating", "given"), ["user_id", "movie_id"]).where(F.col("rating") == F.col("given")).count()
    assert got.select((F.avg((F.col("rating") - F.col("prediction")) ** 2) < F.var_samp("rating"))).first()[0]
