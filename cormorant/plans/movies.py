"""Movie-rating jobs: profiles, ids, folds, samples and explicit factorization."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.operators import evaluate, ordering, profile, recommend, sequences, splits, tuning
from cormorant.session import job_dir, small_result
from cormorant.sources import load_table, load_text_records

log = logging.getLogger(__name__)

SPLIT_SEED = 42


def movie_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "movie_ratings")


def latest_ratings(df: DataFrame) -> DataFrame:
    """One row per (user, movie): the rating with the greatest ``rated_at`` (even a null rating)."""
    best = df.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("__b"))
    return best.select("user_id", "movie_id", F.col("__b.rating").alias("rating"),
                       F.col("__b.rated_at").alias("rated_at"))


LATEST_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
  ORDER BY rated_at DESC) AS rn FROM movie_ratings) WHERE rn = 1
"""


def movie_ratings_sparsity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How empty the user x movie matrix is, counting every rated row."""
    r = movie_ratings(spark, base_dir).where(F.col("rating").isNotNull())
    return profile.matrix_sparsity(r, "user_id", "movie_id", "ratings", "users", "movies")


SPARSITY_SQL = """
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
  100 * (1 - count(*) / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT movie_id))) AS sparsity_pct
FROM movie_ratings WHERE rating IS NOT NULL
"""


def movie_ratings_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fewest and mean ratings per user and per movie."""
    r = movie_ratings(spark, base_dir).where(F.col("rating").isNotNull())
    return profile.activity_summary(r, {"per_user": "user_id", "per_movie": "movie_id"})


ACTIVITY_SQL = """
WITH r AS (SELECT * FROM movie_ratings WHERE rating IS NOT NULL),
u AS (SELECT count(*) AS n FROM r GROUP BY user_id), m AS (SELECT count(*) AS n FROM r GROUP BY movie_id)
SELECT (SELECT min(n) FROM u) AS min_per_user, (SELECT avg(n) FROM u) AS avg_per_user,
  (SELECT min(n) FROM m) AS min_per_movie, (SELECT avg(n) FROM m) AS avg_per_movie
"""


def movie_ratings_dense_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and movie ids mapped to consecutive integers from 0 in id order."""
    r = movie_ratings(spark, base_dir)
    users = ordering.dense_ids(r, "user_id", "idx").select(F.lit("user").alias("entity"),
                                                           F.col("user_id").alias("id"), "idx")
    movies = ordering.dense_ids(r, "movie_id", "idx").select(F.lit("movie").alias("entity"),
                                                             F.col("movie_id").alias("id"), "idx")
    return users.unionByName(movies)


DENSE_IDS_SQL = """
SELECT 'user' AS entity, user_id AS id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id FROM movie_ratings WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'movie', movie_id, CAST(row_number() OVER (ORDER BY movie_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT movie_id FROM movie_ratings WHERE movie_id IS NOT NULL)
"""


def movie_ratings_k_folds(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 3) -> DataFrame:
    """Every rating with a reproducible fold 0..k-1."""
    return splits.k_folds(movie_ratings(spark, base_dir), k, seed)


def movie_ratings_bootstrap(spark: SparkSession, base_dir: str, fraction: float = 0.75, seed: int = 9) -> DataFrame:
    """floor(0.75 N) ratings drawn uniformly with replacement."""
    return splits.bootstrap_sample(movie_ratings(spark, base_dir), fraction, seed)


def movie_ratings_holdout_latest(spark: SparkSession, base_dir: str, n: int = 1) -> DataFrame:
    """Every rating except each user's n-th most recent one."""
    order = [F.col("rated_at").desc(), F.col("movie_id").desc(), F.col("rating").desc_nulls_last()]
    return sequences.drop_nth_latest(movie_ratings(spark, base_dir), ["user_id"], order, n)


HOLDOUT_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (SELECT *, row_number() OVER (PARTITION BY user_id
  ORDER BY rated_at DESC, movie_id DESC, rating DESC NULLS LAST) AS rn FROM movie_ratings) WHERE rn <> 1
"""


def als_frames(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Latest non-null ratings, split 80/20 by a keyed draw."""
    latest = latest_ratings(movie_ratings(spark, base_dir)).where(F.col("rating").isNotNull())
    tagged = splits.assign_split(latest, {"train": 0.8, "test": 0.2}, SPLIT_SEED, key=["user_id", "movie_id"])
    cols = ["user_id", "movie_id", "rating", "rated_at"]
    return (tagged.where("split = 'train'").select(*cols).persist(StorageLevel.MEMORY_AND_DISK),
            tagged.where("split = 'test'").select(*cols).persist(StorageLevel.MEMORY_AND_DISK))


def explicit_model(train: DataFrame):
    return recommend.fit_als_explicit(train, "user_id", "movie_id", "rating", rank=10, iters=15, reg=0.1)


def movie_ratings_als_explicit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explicit ALS (rank 10, 15 iterations, reg 0.1, non-negative): train, test and mean-baseline RMSE."""
    train, test = als_frames(spark, base_dir)
    model = explicit_model(train)
    tr = evaluate.regression_metrics(model.transform(train), "rating", "prediction")
    te_scored = model.transform(test)
    te = evaluate.regression_metrics(te_scored, "rating", "prediction")
    mean = train.select(F.avg("rating")).scalar()
    base = te_scored.select(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).scalar()
    te_row = te.select(F.struct("rmse", "rows")).scalar()
    out = spark.range(1).select(tr.select("rmse").scalar().alias("train_rmse"), te_row["rmse"].alias("test_rmse"),
                                base.alias("baseline_rmse"), te_row["rows"].alias("scored_rows"))
    return small_result(out, (train, test))


def movie_ratings_top_recommendations(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n best-scored movies for every user known to the explicit model."""
    train, _ = als_frames(spark, base_dir)
    model = explicit_model(train)
    return recommend.recommend_top_n(model, n, user_col="user_id", item_col="movie_id")


def movie_ratings_review_recommendations(spark: SparkSession, base_dir: str, users: list[int] | None = None,
                                         n: int = 10) -> DataFrame:
    """Chosen users' latest ratings (best first) beside their recommendations.

    Without ``users``, all users are chosen.
    """
    latest = latest_ratings(movie_ratings(spark, base_dir)).where(F.col("rating").isNotNull())
    if users is None:
        chosen = latest.select("user_id").distinct()
    else:
        chosen = spark.createDataFrame([(int(u),) for u in users], "user_id int")
    recs = movie_ratings_top_recommendations(spark, base_dir, n)
    order = [F.col("rating").desc(), F.col("rated_at").desc(), F.col("movie_id").asc()]
    return recommend.review_recommendations(latest, recs, chosen, "user_id", "movie_id", "rating", order)


def movie_ratings_als_tuning(spark: SparkSession, base_dir: str, ranks=(10, 50, 100, 150),
                             iterations=(5, 50, 100, 200), regs=(0.01, 0.05, 0.1, 0.15), k: int = 5,
                             parallelism: int | None = None) -> DataFrame:
    """Explicit ALS rank x iterations x reg grid by k-fold RMSE, with the best point's test RMSE."""
    train, test = als_frames(spark, base_dir)
    est = recommend.als("user_id", "movie_id", "rating")
    ev = RegressionEvaluator(labelCol="rating", metricName="rmse")
    table, _ = tuning.grid_search(
        spark, train, test, est, ev,
        {"rank": (est.rank, list(ranks)), "iterations": (est.maxIter, list(iterations)),
         "reg": (est.regParam, list(regs))},
        {"rank": "int", "iterations": "int", "reg": "double"}, "mean_rmse", "test_rmse", k=k,
        parallelism=parallelism, fold_key=["user_id", "movie_id"])
    return small_result(table, (train, test))


def movie_ratings_als_halving(spark: SparkSession, base_dir: str, ranks=(4, 8, 16), regs=(0.03, 0.1, 0.3)) -> DataFrame:
    """Choose rank and regularization of explicit ALS by successive halving, one row per fit.

    Every setting gets two iterations, the best third six, and the best of those eighteen; ``rmse`` is the error on a
    fifth of the training ratings.  The setting found is fitted on all of them, and ``test_rmse`` is its error on the test ratings.
    """
    train, test = als_frames(spark, base_dir)
    tagged = splits.assign_split(train, {"fit": 0.8, "check": 0.2}, SPLIT_SEED + 1, key=["user_id", "movie_id"])
    fit, check = tagged.where("split = 'fit'").persist(), tagged.where("split = 'check'").persist()
    est = recommend.als("user_id", "movie_id", "rating")
    ev = RegressionEvaluator(labelCol="rating", metricName="rmse")
    grid = tuning.param_grid({est.rank: ranks, est.regParam: regs})
    fits = tuning.successive_halving(fit, check, est, ev, grid, est.maxIter)
    best, iterations = fits[-1][1:3]
    test_rmse = float(ev.evaluate(est.fit(train, {**grid[best], est.maxIter: iterations}).transform(test)))
    for frame in (fit, check, train, test):
        frame.unpersist()
    return spark.createDataFrame(
        [(turn, grid[i][est.rank], grid[i][est.regParam], spent, rmse, test_rmse if (i, spent) == (best, iterations) else None)
         for turn, i, spent, rmse in fits],
        "round int, rank int, reg double, iterations int, rmse double, test_rmse double")


def load_rating_lines(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load lines of user, movie and rating; those that lack one are kept under ``<out_dir>/incomplete=true``."""
    fields = [("user_id", "int"), ("movie_id", "int"), ("rating", "double")]
    return load_text_records(spark, path, ",", fields, out_dir or job_dir(spark, "rating_lines"))


def rating_predictions(ratings: DataFrame, rank: int = 10, iters: int = 10, reg: float = 0.01) -> DataFrame:
    """Factorize four fifths of the ratings, and set each of the others beside its prediction.

    ``ratings`` has one row per user and movie.  What is factorized is how far a rating lies from the mean, so that
    a user or movie with few ratings is predicted near the mean.  Ratings of users or movies that training never
    saw are left out.  The log has the mean squared error.
    """
    tagged = splits.assign_split(ratings, {"train": 0.8, "test": 0.2}, SPLIT_SEED, key=["user_id", "movie_id"])
    train = tagged.where("split = 'train'").persist(StorageLevel.MEMORY_AND_DISK)
    mean = train.agg(F.avg("rating")).first()[0] or 0.0
    above = train.withColumn("above", F.col("rating") - mean)
    model = recommend.fit_als_explicit(above, "user_id", "movie_id", "above", rank, iters, reg, nonnegative=False)
    scored = small_result(model.transform(tagged.where("split = 'test'")).select(
        "user_id", "movie_id", "rating", (F.col("prediction") + mean).alias("prediction")), (train,))
    log.info("mean squared error of the predictions: %s", evaluate.regression_metrics(scored, "rating").first()["mse"])
    return scored


def watched_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users and the movies they watched, by a rating above 0, each pair once."""
    latest = latest_ratings(movie_ratings(spark, base_dir)).where("rating > 0")
    return latest.select("user_id", "movie_id", F.lit(1.0).alias("watched"))


def watched_rank_error(pairs: DataFrame, fit, seed: int = SPLIT_SEED, others: int = 10) -> DataFrame:
    """Expected rank error of held-out watched movies among unwatched ones drawn at random, ``others`` for each.

    ``fit`` makes a model of the remaining pairs.
    """
    tagged = splits.assign_split(pairs, {"train": 0.8, "test": 0.2}, seed, key=["user_id", "movie_id"]).persist()
    model, held = fit(tagged.where("split = 'train'")), tagged.where("split = 'test'")
    movies = ordering.dense_ids(pairs, "movie_id", "at").persist()
    draws = held.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(others))).alias("draw"), "movie_id").select(
        "user_id", F.pmod(F.xxhash64("user_id", "movie_id", "draw"), F.lit(max(movies.count(), 1))).cast("int").alias("at"))
    unwatched = draws.join(movies, "at").select("user_id", "movie_id").distinct().join(
        pairs, ["user_id", "movie_id"], "left_anti").withColumn("watched", F.lit(0.0))
    scored = model.transform(held.select("user_id", "movie_id", "watched").unionByName(unwatched))
    return small_result(recommend.expected_rank_error(scored, "user_id", "watched", "prediction"), (tagged, movies))


def movie_ratings_unseen_recommendations(spark: SparkSession, base_dir: str, n: int = 10, rank: int = 10, iters: int = 10,
                                         reg: float = 0.05, alpha: float = 20.0) -> DataFrame:
    """The n best movies for every user among those they haven't watched, learned from who watched what.

    Pairs that nobody watched count as 0 in implicit factorization without being listed.  The log has the
    expected rank error of the same settings on held-out pairs.
    """
    pairs = watched_pairs(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    fit = lambda train: recommend.fit_als_implicit(train, "user_id", "movie_id", "watched", rank, iters, reg, alpha)
    log.info("expected rank error on held-out pairs: %s", watched_rank_error(pairs, fit).first()["rank_error"])
    out = recommend.recommend_unseen(fit(pairs), pairs.drop("watched"), n, "user_id", "movie_id")
    return small_result(out, (pairs,))


def movie_ratings_monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of rating: rated rows, distinct users and movies, and the mean rating."""
    r = movie_ratings(spark, base_dir).where(F.col("rating").isNotNull())
    month = F.trunc(F.to_date("rated_at"), "month")
    return r.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"), F.avg("rating").alias("avg_rating"))


MONTHLY_ACTIVITY_SQL = """
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS ratings, count(DISTINCT user_id) AS users,
  count(DISTINCT movie_id) AS movies, avg(rating) AS avg_rating FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1
"""
