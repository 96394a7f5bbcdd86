"""Flight-record jobs: cleaning, reports, reconciliation and delay models.

``flights`` holds one row per flight record as received (no key column,
exact repeats possible, records arriving out of event order).
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cormorant.functions import flight_event_ts
from cormorant.operators import clean, encode, evaluate, joins, models, ordering, profile, splits, tuning
from cormorant.operators.evaluate import ExactAUCEvaluator, class1_score
from cormorant.operators.partitions import bounded_partitions, distinct_rows
from cormorant.session import job_dir, small_result
from cormorant.sources import load_csv, load_table

log = logging.getLogger(__name__)

FLIGHTS_SCHEMA = ("mon int, dom int, dow int, carrier string, flight int, tailnum string, org string, dest string, "
                  "mile int, depart double, duration int, delay int, reported_at timestamp_ntz")
FLIGHT_COLUMNS = ["mon", "dom", "dow", "carrier", "flight", "tailnum", "org", "dest", "mile", "depart",
                  "duration", "delay", "reported_at"]
SPLIT_SEED = 42


def flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "flights")


def load_flight_export(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load headed CSV files of flight records, in which NA stands for null.

    Returns the typed records.  Damaged ones are kept under ``<out_dir>/damaged=true``.
    """
    return load_csv(spark, csv_dir, FLIGHTS_SCHEMA, out_dir or job_dir(spark, "flight_records"), null_value="NA")


# ---------------------------------------------------------------- features

def delay_features(fl: DataFrame) -> DataFrame:
    """Flight records ready for delay models.

    Drops ``flight``, rows with a null delay and then rows with any other
    null; converts miles to whole kilometres (half up) and labels delays of
    15 minutes or more.  Repeated rows stay repeated.
    """
    rest = [c for c in FLIGHT_COLUMNS if c != "flight"]
    df = clean.drop_missing(fl.select(*rest).where(F.col("delay").isNotNull()))
    return (df.withColumn("km", F.round(F.col("mile") * F.lit(1.60934)).cast("double"))
              .withColumn("label", (F.col("delay") >= 15).cast("int"))
              .drop("mile"))


def flights_delay_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay-model input: complete records, distance in km and a 0/1 late label."""
    return delay_features(flights(spark, base_dir))


DELAY_FEATURES_SQL = """
SELECT mon, dom, dow, carrier, tailnum, org, dest, depart, duration, delay, reported_at,
  CAST(round(mile * 1.60934) AS DOUBLE) AS km, CAST(delay >= 15 AS INTEGER) AS label
FROM flights
WHERE delay IS NOT NULL AND mon IS NOT NULL AND dom IS NOT NULL AND dow IS NOT NULL AND carrier IS NOT NULL
  AND tailnum IS NOT NULL AND org IS NOT NULL AND dest IS NOT NULL AND mile IS NOT NULL
  AND depart IS NOT NULL AND duration IS NOT NULL AND reported_at IS NOT NULL
"""


def split_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The seeded 80/20 train/test split of the delay features."""
    tagged = splits.assign_split(delay_features(flights(spark, base_dir)), {"train": 0.8, "test": 0.2},
                                 SPLIT_SEED)
    return tagged.where("split = 'train'").drop("split"), tagged.where("split = 'test'").drop("split")


def flights_category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency index of carrier and origin codes, as the delay models encode them."""
    return encode.frequency_index(delay_features(flights(spark, base_dir)), ["carrier", "org"])


CATEGORY_INDEX_SQL = f"""
WITH f AS ({DELAY_FEATURES_SQL}),
s AS (SELECT 'carrier' AS column_name, carrier AS value FROM f UNION ALL SELECT 'org', org FROM f),
c AS (SELECT column_name, value, count(*) AS rows FROM s GROUP BY column_name, value)
SELECT column_name, value,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx, rows
FROM c
"""


# ----------------------------------------------------------------- reports

def flights_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights per origin and their share of all flight rows."""
    return profile.value_counts(flights(spark, base_dir), ["org"], "flights", "share")


BY_ORIGIN_SQL = """
SELECT org, count(*) AS flights, count(*) / (SELECT count(*) FROM flights) AS share
FROM flights GROUP BY org
"""


def flights_delay_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose delay lies strictly within mean +/- 3 sample SDs."""
    kept = clean.filter_outliers(flights(spark, base_dir), "delay", 3.0)
    return kept.select("mon", "dom", "carrier", "flight", "tailnum", "org", "dest", "depart", "delay",
                       "reported_at")


DELAY_OUTLIERS_SQL = """
WITH s AS (SELECT avg(delay) AS m, stddev_samp(delay) AS sd FROM flights WHERE delay IS NOT NULL)
SELECT mon, dom, carrier, flight, tailnum, org, dest, depart, delay, reported_at
FROM flights, s WHERE delay > m - 3 * sd AND delay < m + 3 * sd
"""


def flights_delay_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delay per carrier.

    ``percentile_approx`` keeps a mergeable sketch per carrier (partial
    aggregation), so a dominant carrier does not land in one task; the
    accuracy 10,000 bounds the rank error by n / 10,000.
    """
    fl = flights(spark, base_dir).where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9], 10000)
    return (fl.groupBy("carrier").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
              .select("carrier", "n", F.col("__q")[0].cast("int").alias("p50"),
                      F.col("__q")[1].cast("int").alias("p90")))


def flights_depart_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights and mean delay per three-hour departure bucket (0-3, ..., 21-24)."""
    feats = delay_features(flights(spark, base_dir))
    return profile.bucket_counts(feats, "depart", [float(3 * b) for b in range(9)], "depart_bucket", "flights",
                                 {"avg_delay": F.avg("delay")})


DEPART_BUCKETS_SQL = f"""
WITH f AS ({DELAY_FEATURES_SQL})
SELECT CAST(CASE WHEN depart >= 0 AND depart < 24 THEN floor(depart / 3) WHEN depart = 24 THEN 7 ELSE -1 END
  AS INTEGER) AS depart_bucket, count(*) AS flights, avg(delay) AS avg_delay
FROM f GROUP BY 1
"""


def flights_monthly_carrier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly per-carrier flights, missing delays, mean delay, late share, duration and miles."""
    fl = distinct_rows(flights(spark, base_dir))
    d = F.col("delay")
    return fl.groupBy("carrier", "mon").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(d.isNull()).alias("missing_delay"),
        F.avg(d).alias("avg_delay"),
        F.try_divide(F.count_if(d >= 15).cast("double"), F.count(d)).alias("late_share"),
        F.avg("duration").alias("avg_duration"),
        F.sum(F.col("mile").cast("bigint")).alias("total_miles"))


MONTHLY_CARRIER_SQL = """
WITH d AS (SELECT DISTINCT * FROM flights)
SELECT carrier, mon, count(*) AS flights, count(*) FILTER (WHERE delay IS NULL) AS missing_delay,
  avg(delay) AS avg_delay,
  CASE WHEN count(delay) > 0 THEN (count(*) FILTER (WHERE delay >= 15)) / count(delay) END AS late_share,
  avg(duration) AS avg_duration, CAST(sum(mile) AS BIGINT) AS total_miles
FROM d GROUP BY carrier, mon
"""


def flights_route_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route: flights, mean delay, distance and rank by mean delay within the origin."""
    fl = distinct_rows(flights(spark, base_dir).where(F.col("delay").isNotNull()))
    routes = fl.groupBy("org", "dest").agg(F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("avg_delay"),
                                           F.max("mile").alias("mile"))
    w = Window.partitionBy("org").orderBy(F.col("avg_delay").desc())
    return routes.withColumn("delay_rank", F.rank().over(w).cast("int"))


ROUTE_DELAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM flights WHERE delay IS NOT NULL),
r AS (SELECT org, dest, count(*) AS flights, avg(delay) AS avg_delay, max(mile) AS mile FROM d GROUP BY org, dest)
SELECT *, CAST(rank() OVER (PARTITION BY org ORDER BY avg_delay DESC) AS INTEGER) AS delay_rank FROM r
"""


def flights_top_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most delayed flight records, ranked 1 to 10 (a top-k, not a full sort)."""
    fl = flights(spark, base_dir).where(F.col("delay").isNotNull()).withColumn("event_ts", flight_event_ts())
    order = [F.col("delay").desc(), F.col("event_ts").asc(), F.col("carrier").asc(), F.col("flight").asc(),
             F.col("org").asc(), F.col("dest").asc(), F.col("reported_at").asc()]
    top = ordering.top_k(fl, order, 10, "rank")
    return top.select("rank", "carrier", "flight", "org", "dest", "event_ts", "delay")


EVENT_TS_SQL = ("make_timestamp(2024, mon, dom, CAST(floor(depart) AS INTEGER), "
                "CAST(round((depart - floor(depart)) * 60) AS INTEGER), 0)")

TOP_DELAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY delay DESC, event_ts, carrier, flight, org, dest, reported_at) AS INTEGER)
  AS rank, carrier, flight, org, dest, event_ts, delay
FROM (SELECT *, {EVENT_TS_SQL} AS event_ts FROM flights WHERE delay IS NOT NULL)
ORDER BY rank LIMIT 10
"""


def flights_plane_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest flight record of each plane.

    One aggregate: the minimum of a struct ordered by (-event time,
    -report time, org, dest, carrier, flight) picks the latest row with
    the stated tie-breaks; partial aggregation keeps a busy plane cheap.
    """
    fl = flights(spark, base_dir).where(F.col("tailnum").isNotNull()).withColumn("event_ts", flight_event_ts())
    key = F.struct((-F.unix_micros(F.col("event_ts").cast("timestamp"))).alias("e"),
                   (-F.unix_micros(F.col("reported_at").cast("timestamp"))).alias("r"),
                   "org", "dest", "carrier", "flight", "event_ts")
    best = fl.groupBy("tailnum").agg(F.min(key).alias("__b"))
    return best.select("tailnum", F.col("__b.event_ts").alias("last_event_ts"), F.col("__b.org").alias("org"),
                       F.col("__b.dest").alias("dest"), F.col("__b.carrier").alias("carrier"),
                       F.col("__b.flight").alias("flight"))


PLANE_LATEST_SQL = f"""
WITH f AS (SELECT *, {EVENT_TS_SQL} AS event_ts FROM flights WHERE tailnum IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY tailnum ORDER BY event_ts DESC, reported_at DESC, org, dest,
  carrier, flight) AS rn FROM f)
SELECT tailnum, event_ts AS last_event_ts, org, dest, carrier, flight FROM r WHERE rn = 1
"""


def flights_first_unique_dest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per plane, the earliest destination it flew to exactly once (null if none)."""
    fl = (distinct_rows(flights(spark, base_dir).where(F.col("tailnum").isNotNull()))
          .withColumn("event_ts", flight_event_ts()))
    return sequences_first_unique(fl, "tailnum", [F.col("event_ts"), F.col("reported_at")], "dest",
                                  "first_unique_dest")


def sequences_first_unique(df: DataFrame, by: str, order, col: str, out: str) -> DataFrame:
    from cormorant.operators.sequences import first_unique
    return first_unique(df, [by], order, col, out)


FIRST_UNIQUE_DEST_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM flights WHERE tailnum IS NOT NULL),
e AS (SELECT *, {EVENT_TS_SQL} AS event_ts FROM f),
c AS (SELECT *, count(*) OVER (PARTITION BY tailnum, dest) AS n FROM e),
u AS (SELECT tailnum, dest, row_number() OVER (PARTITION BY tailnum ORDER BY event_ts, reported_at, dest) AS rn
      FROM c WHERE n = 1)
SELECT t.tailnum, u.dest AS first_unique_dest
FROM (SELECT DISTINCT tailnum FROM f) t LEFT JOIN u ON t.tailnum = u.tailnum AND u.rn = 1
"""


def flights_plane_count_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct planes per origin (HyperLogLog++, 1% relative SD)."""
    fl = flights(spark, base_dir).where(F.col("tailnum").isNotNull())
    return fl.groupBy("org").agg(F.greatest(F.approx_count_distinct("tailnum", 0.01), F.lit(1)).alias("planes"))


def flights_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight records with plane details and origin and destination airport details.

    The airport table is fixed-size and is broadcast behind a row-count
    check; the plane register grows with the fleet and is broadcast only
    while it stays under the bound.
    """
    fl = flights(spark, base_dir).select("carrier", "flight", "tailnum", "org", "dest", "mon", "dom", "depart",
                                          "delay")
    planes = load_table(spark, base_dir, "planes").select(
        "tailnum", F.col("year").alias("plane_year"), "seats")
    airports = load_table(spark, base_dir, "airports")
    org_air = joins.bounded_broadcast(airports.select("faa", F.col("name").alias("org_name"),
                                                      F.col("tz").alias("org_tz")), 100_000)
    dest_air = joins.bounded_broadcast(airports.select("faa", F.col("name").alias("dest_name"),
                                                       F.col("tz").alias("dest_tz")), 100_000)
    out = joins.join_lookups(fl, [(joins.bounded_broadcast(planes, 1_000_000), [("tailnum", "tailnum")]),
                                  (org_air, [("org", "faa")]), (dest_air, [("dest", "faa")])])
    return out.select("carrier", "flight", "tailnum", "org", "dest", "mon", "dom", "depart", "delay",
                      "plane_year", "seats", "org_name", "dest_name", "org_tz", "dest_tz")


ENRICHED_SQL = """
SELECT f.carrier, f.flight, f.tailnum, f.org, f.dest, f.mon, f.dom, f.depart, f.delay,
  p.year AS plane_year, p.seats, o.name AS org_name, d.name AS dest_name, o.tz AS org_tz, d.tz AS dest_tz
FROM flights f LEFT JOIN planes p ON f.tailnum = p.tailnum
  LEFT JOIN airports o ON f.org = o.faa LEFT JOIN airports d ON f.dest = d.faa
"""


def flights_unknown_planes(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Flight rows whose tail number is not in the plane register, per tail number.

    The rejected rows themselves are written to a quarantine folder
    (``quarantine``, or a fresh folder under the shared checkpoint folder).
    """
    fl = flights(spark, base_dir)
    planes = load_table(spark, base_dir, "planes")
    rejected, per_code = joins.reject_unmatched(fl, planes, "tailnum", "tailnum", "tailnum", "rejected_rows")
    rejected.write.mode("overwrite").parquet(quarantine or job_dir(spark, "flights_unknown_planes"))
    return per_code


UNKNOWN_PLANES_SQL = """
SELECT tailnum, count(*) AS rejected_rows FROM flights
WHERE tailnum IS NOT NULL AND tailnum NOT IN (SELECT tailnum FROM planes WHERE tailnum IS NOT NULL)
GROUP BY tailnum
"""


def flights_sample(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 11) -> DataFrame:
    """Seeded sample of flight records without replacement (partitioning-independent)."""
    return splits.sample_rows(flights(spark, base_dir), fraction, seed)


def flights_train_test_split(spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Every flight record labelled 'train' (80%) or 'test' (20%) by a keyed draw."""
    return splits.assign_split(flights(spark, base_dir), {"train": 0.8, "test": 0.2}, seed)


def flights_departure_overtakes(spark: SparkSession, base_dir: str, limit: int = 2) -> DataFrame:
    """Per origin and day: flights that left out of scheduled order.

    Counts pairs where a later-scheduled flight left first; a day where
    some flight jumped more than ``limit`` places is flagged and gets no
    count.
    """
    from cormorant.operators.sequences import count_overtakes
    fl = (distinct_rows(flights(spark, base_dir).where(F.col("delay").isNotNull()))
          .withColumn("flight_date", F.make_date(F.lit(2024), F.col("mon"), F.col("dom"))))
    by = ["org", "flight_date"]
    sched = Window.partitionBy(*by).orderBy("depart", "carrier", "flight", "dest", "reported_at")
    fl = fl.withColumn("p", F.row_number().over(sched))
    actual_min = F.floor(F.col("depart")) * 60 + F.round((F.col("depart") - F.floor(F.col("depart"))) * 60) \
        + F.col("delay")
    act = Window.partitionBy(*by).orderBy(actual_min, F.col("p"))
    fl = fl.withColumn("a", F.row_number().over(act))
    return count_overtakes(fl, by, "a", "p", limit)


# ------------------------------------------------------------ delay models

def _classifier_frames(spark: SparkSession, base_dir: str):
    train, test = split_features(spark, base_dir)
    indexer = encode.index_strings(["carrier", "org"], ["carrier_idx", "org_idx"], "keep").fit(train)
    feats = ["mon", "dom", "dow", "carrier_idx", "org_idx", "km", "depart", "duration"]
    used = ["mon", "dom", "dow", "carrier", "org", "km", "depart", "duration"]
    assembler = encode.assemble_features(feats)

    def prep(df):
        # Indices enter the trees as ordered numbers (their nominal metadata is dropped).
        x = indexer.transform(bounded_partitions(df.select("label", *used)))
        x = x.withColumns({c: F.col(c) + F.lit(0.0) for c in ("carrier_idx", "org_idx")})
        return assembler.transform(x).select("label", "features")

    return (prep(train).persist(StorageLevel.MEMORY_AND_DISK),
            prep(test).persist(StorageLevel.MEMORY_AND_DISK))


def _scored(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select("label", "prediction", class1_score().alias("score"))


def flights_delay_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision tree and logistic regression for 15-minute delays, with test metrics."""
    train, test = _classifier_frames(spark, base_dir)
    tree = models.fit_decision_tree(train)
    logit = LogisticRegression().fit(train)
    scored = {name: _scored(model, test).persist(StorageLevel.MEMORY_AND_DISK) for name, model in (("tree", tree), ("logistic", logit))}
    out = evaluate.compare_models(scored, lambda s: evaluate.binary_metrics(s, "label", "prediction", "score"))
    return small_result(out, (train, test, *scored.values()))


def flights_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision tree against boosted trees by test ROC area, with tree counts."""
    train, test = _classifier_frames(spark, base_dir)
    tree = models.fit_decision_tree(train)
    gbt = models.fit_gbt_classifier(train)

    def auc(m):
        return evaluate.roc_auc(_scored(m, test), "label", "score")

    out = (auc(tree).select(F.lit("tree").alias("model"), "auc", F.lit(1).alias("trees"))
           .unionByName(auc(gbt).select(F.lit("gbt").alias("model"), "auc",
                                        F.lit(int(gbt.getNumTrees)).alias("trees"))))
    return small_result(out, (train, test))


def flights_forest_tuning(spark: SparkSession, base_dir: str, k: int = 5, parallelism: int | None = None) -> DataFrame:
    """Random-forest feature-subset and depth grid, by k-fold exact ROC area."""
    train, test = _classifier_frames(spark, base_dir)
    rf = RandomForestClassifier(seed=SPLIT_SEED)
    table, _ = tuning.grid_search(
        spark, train, test, rf, ExactAUCEvaluator(),
        {"feature_subset": (rf.featureSubsetStrategy, ["all", "onethird", "sqrt", "log2"]),
         "max_depth": (rf.maxDepth, [2, 5, 10])},
        {"feature_subset": "string", "max_depth": "int"}, "mean_auc", "test_auc", k=k, parallelism=parallelism,
        fold_key=["label", "features"])
    return small_result(table, (train, test))


# --------------------------------------------------------- duration models

def _duration_stages(with_dow: bool):
    stages = [encode.index_strings(["org"] + (["dow"] if with_dow else []),
                                   ["org_idx"] + (["dow_idx"] if with_dow else []), "keep"),
              encode.DummyEncoder(inputCol="org_idx", outputCol="org_dummies")]
    cols = ["km", "org_dummies"]
    if with_dow:
        stages.append(encode.DummyEncoder(inputCol="dow_idx", outputCol="dow_dummies"))
        cols.append("dow_dummies")
    stages.append(encode.assemble_features(cols))
    return stages


def _duration_split(spark: SparkSession, base_dir: str):
    train, test = split_features(spark, base_dir)
    keep = ["org", "dow", "km", "duration"]
    return (train.select(*keep).persist(StorageLevel.MEMORY_AND_DISK),
            test.select(*keep).persist(StorageLevel.MEMORY_AND_DISK))


def _duration_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of :func:`_duration_split`, those with equal values as one row with their number; the fit is the same."""
    tagged = splits.assign_split(delay_features(flights(spark, base_dir)), {"train": 0.8, "test": 0.2}, SPLIT_SEED)
    return tagged.groupBy("split", "org", "dow", "km", "duration").agg(
        F.count(F.lit(1)).cast("double").alias("flights")).persist(StorageLevel.MEMORY_AND_DISK)


def _dummy_names(fitted_stages, with_dow: bool) -> list[str]:
    indexer = fitted_stages[0]
    labels = indexer.labelsArray
    names = ["km"] + [f"org={v}" for v in labels[0][:-1]]
    if with_dow:
        names += [f"dow={v}" for v in labels[1][:-1]]
    return names


def flights_duration_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares of duration on km, origin and weekday dummies, as named terms."""
    train, _ = _duration_split(spark, base_dir)
    stages = _duration_stages(True) + [LinearRegression(labelCol="duration", regParam=0.0)]
    fitted = Pipeline(stages=stages).fit(train)
    lm = fitted.stages[-1]
    names = _dummy_names(fitted.stages, True)
    coef = models.named_coefficients(spark, lm, names)
    km = float(lm.coefficients[0])
    speed = spark.createDataFrame([("speed_kmh", 60.0 / km if km != 0 else None)], "term string, coefficient double")
    return small_result(coef.unionByName(speed), (train,))


def flights_lasso(spark: SparkSession, base_dir: str) -> DataFrame:
    """L1-penalized duration model (penalty 1): test RMSE and exactly-zero coefficients."""
    cells = _duration_cells(spark, base_dir)
    train, test = cells.where("split = 'train'"), cells.where("split = 'test'")
    stages = [*encode.weighted_index(train, ["org", "dow"], ["org_idx", "dow_idx"], "flights"), *_duration_stages(True)[1:],
              LinearRegression(labelCol="duration", weightCol="flights", regParam=1.0, elasticNetParam=1.0)]
    fitted = Pipeline(stages=stages).fit(train)
    coef = fitted.stages[-1].coefficients.toArray()
    error = F.col("duration") - F.col("prediction")
    mse = F.try_divide(F.sum(F.col("flights") * error * error), F.sum("flights"))
    out = fitted.transform(test).agg(F.sqrt(mse).alias("test_rmse")).select(
        "test_rmse", F.lit(len(coef)).alias("coefficients"), F.lit(int((coef == 0).sum())).alias("zero_coefficients"))
    return small_result(out, (cells,))


def flights_duration_cv(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """k-fold cross-validated RMSE of least squares on km and origin dummies."""
    train, _ = _duration_split(spark, base_dir)
    pipe = Pipeline(stages=_duration_stages(False) + [LinearRegression(labelCol="duration")])
    ev = RegressionEvaluator(labelCol="duration", metricName="rmse")
    model = tuning.cross_validate(train, pipe, ev, None, k)
    train.unpersist()
    return spark.createDataFrame([(k, float(model.avgMetrics[0]))], "folds int, mean_rmse double")


def flights_duration_grid(spark: SparkSession, base_dir: str, k: int = 5, parallelism: int | None = None) -> DataFrame:
    """Penalty-strength by L1-mix grid of the duration model, with the best point's test RMSE."""
    train, test = _duration_split(spark, base_dir)
    lr = LinearRegression(labelCol="duration")
    pipe = Pipeline(stages=_duration_stages(False) + [lr])
    ev = RegressionEvaluator(labelCol="duration", metricName="rmse")
    table, _ = tuning.grid_search(
        spark, train, test, pipe, ev,
        {"reg_param": (lr.regParam, [0.01, 0.1, 1.0, 10.0]), "l1_ratio": (lr.elasticNetParam, [0.0, 0.5, 1.0])},
        {"reg_param": "double", "l1_ratio": "double"}, "mean_rmse", "test_rmse", k=k, parallelism=parallelism)
    return small_result(table, (train, test))


def flights_duration_staged_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index, dummy, assemble and least-squares stages fitted as one pipeline, scoring test flights."""
    train, test = _duration_split(spark, base_dir)
    pipe = Pipeline(stages=_duration_stages(True) + [LinearRegression(labelCol="duration")])
    fitted = pipe.fit(train)
    return fitted.transform(test).select("org", "dow", "km", "duration", "prediction")


def flights_late_logistic_tuned(spark: SparkSession, base_dir: str, k: int = 3, parallelism: int | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """Tuned logistic regression for late departures from month, air time, carrier, destination and plane age.

    The best model, with its feature stages, is saved under ``<out_dir>/model`` for scoring.
    """
    fl = flights(spark, base_dir)
    planes = load_table(spark, base_dir, "planes").select("tailnum", "year")
    df = (fl.join(joins.bounded_broadcast(planes, 1_000_000), "tailnum", "inner")
            .where(F.col("delay").isNotNull() & F.col("duration").isNotNull() & F.col("year").isNotNull())
            .select("mon", "duration", "carrier", "dest", (F.lit(2024) - F.col("year")).alias("plane_age"),
                    (F.col("delay") > 0).cast("int").alias("label"), "delay", "reported_at", "org", "flight",
                    "dom"))
    tagged = splits.assign_split(df, {"train": 0.6, "test": 0.4}, SPLIT_SEED)
    cols = ["mon", "duration", "carrier", "dest", "plane_age", "label"]
    one = F.lit(1.0).alias("flights")
    train = tagged.where("split = 'train'").select(*cols, one).persist(StorageLevel.MEMORY_AND_DISK)
    test = tagged.where("split = 'test'").select(*cols, one).persist(StorageLevel.MEMORY_AND_DISK)
    lr = LogisticRegression(weightCol="flights")
    stages = [encode.index_strings(["carrier", "dest"], ["carrier_idx", "dest_idx"], "keep"),
              encode.DummyEncoder(inputCol="carrier_idx", outputCol="carrier_dummies"),
              encode.DummyEncoder(inputCol="dest_idx", outputCol="dest_dummies"),
              encode.assemble_features(["mon", "duration", "carrier_dummies", "dest_dummies", "plane_age"]), lr]
    table, tuned = tuning.grid_search(
        spark, train, test, Pipeline(stages=stages), ExactAUCEvaluator(weight="flights"),
        {"reg_param": (lr.regParam, [i / 100 for i in range(10)]), "l1_ratio": (lr.elasticNetParam, [0.0, 1.0])},
        {"reg_param": "double", "l1_ratio": "double"}, "mean_auc", "test_auc", k=k, parallelism=parallelism, fold_key=cols)
    tuned.bestModel.write().overwrite().save(f"{out_dir or job_dir(spark, 'late_flights')}/model")
    return small_result(table, (train, test))


def ground_time_model(flights_by_cell: DataFrame) -> tuple[DataFrame, DataFrame, float, float]:
    """Least squares of duration on distance, with an effect of the origin and one of the departure bucket.

    ``flights_by_cell`` has mean ``duration`` and number of ``flights`` per org, depart_bucket and km.
    Returns the effects of all origins and of all buckets, minutes per km, and the intercept.
    """
    columns = ["org", "depart_bucket"]
    stages = [encode.index_strings(columns, ["org_idx", "bucket_idx"], "error"),
              encode.one_hot(["org_idx", "bucket_idx"], ["org_vec", "bucket_vec"]),
              encode.assemble_features(["km", "org_vec", "bucket_vec"]),
              LinearRegression(labelCol="duration", weightCol="flights", solver="normal")]
    fitted = Pipeline(stages=stages).fit(flights_by_cell)
    per_km, *effects = fitted.stages[-1].coefficients.toArray().tolist()
    tables = []
    for name, levels in zip(columns, fitted.stages[0].labelsArray):
        own, effects = [*effects[:len(levels) - 1], 0.0], effects[len(levels) - 1:]
        tables.append(flights_by_cell.sparkSession.createDataFrame(
            list(zip(levels, own)), f"{name} string, {name}_effect double"))
    return tables[0], tables[1].withColumn("depart_bucket", F.col("depart_bucket").cast("int")), per_km, fitted.stages[-1].intercept


def _cells(rows: DataFrame) -> DataFrame:
    """Flights of one origin, bucket and distance as one row: their number and minutes, in all and for either split."""
    minutes, train = F.col("duration").cast("double"), F.col("split") == "train"
    return rows.groupBy("org", "depart_bucket", "km").agg(
        F.count(F.lit(1)).alias("flights"), F.sum(minutes).alias("minutes"),
        F.count_if(train).alias("train_flights"), F.sum(F.when(train, minutes)).alias("train_minutes"),
        F.sum(F.when(~train, minutes * minutes)).alias("test_squares"))


def _weighted(cells: DataFrame, flights: str, minutes: str) -> DataFrame:
    """Cells with their mean duration, and their number of flights as weight; the fit is that of the single flights."""
    return cells.where(F.col(flights) > 0).select(
        "org", "depart_bucket", "km", (F.col(minutes) / F.col(flights)).alias("duration"), F.col(flights).cast("double").alias("flights"))


def _held_out_error(modelled: DataFrame) -> float | None:
    """Root mean squared error of the modelled cells over their test flights."""
    flights = F.col("flights") - F.col("train_flights")
    minutes = F.col("minutes") - F.coalesce("train_minutes", F.lit(0.0))
    guess = F.col("ground_minutes") + F.col("minutes_per_km") * F.col("km")
    squares = F.coalesce("test_squares", F.lit(0.0)) - 2 * guess * minutes + guess * guess * flights
    return modelled.select(F.sqrt(F.try_divide(F.greatest(F.sum(squares), F.lit(0.0)), F.sum(flights)))).first()[0]


def _modelled(rows: DataFrame, model: tuple[DataFrame, DataFrame, float, float]) -> DataFrame:
    """Rows with their modelled ground time; the effects are broadcast, since the solver takes 4096 of them at most."""
    orgs, buckets, per_km, intercept = model
    ground = F.lit(intercept) + F.col("org_effect") + F.col("depart_bucket_effect")
    return rows.join(F.broadcast(orgs), "org").join(F.broadcast(buckets), "depart_bucket").withColumns(
        {"ground_minutes": ground, "minutes_per_km": F.lit(per_km)})


def flights_ground_time_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes on the ground per origin and three-hour departure bucket: the modelled duration at no distance.

    The log has the error of the same model on a fifth of the flights, fitted on the others.
    """
    feats = delay_features(flights(spark, base_dir)).where("depart BETWEEN 0 AND 24")
    bucket = F.least(F.floor(F.col("depart") / 3), F.lit(7)).cast("int")
    tagged = splits.assign_split(feats.withColumn("depart_bucket", bucket), {"train": 0.8, "test": 0.2}, SPLIT_SEED)
    cells = _cells(tagged).persist(StorageLevel.MEMORY_AND_DISK)
    error = _held_out_error(_modelled(cells, ground_time_model(_weighted(cells, "train_flights", "train_minutes"))))
    log.info("ground time: error of %s minutes on held-out flights", error)
    counts = cells.groupBy("org", "depart_bucket").agg(F.sum("flights").alias("flights"))
    out = _modelled(counts, ground_time_model(_weighted(cells, "flights", "minutes"))).select(
        "org", "depart_bucket", "flights", "ground_minutes", "minutes_per_km")
    return small_result(out, (cells,))


def flights_plane_age_delay_report(spark: SparkSession, base_dir: str, band_years: int = 5) -> DataFrame:
    """Delays by plane age band: flights, planes, mean delay and late share per 5-year band.

    Flight rows (repeats included) joined to the plane register; plane age
    is 2024 minus the build year, banded down to a multiple of
    ``band_years``.  Rows with an unknown plane or build year are left out.
    """
    planes = load_table(spark, base_dir, "planes").select("tailnum", "year").where(F.col("year").isNotNull())
    fl = flights(spark, base_dir).select("tailnum", "delay").join(joins.bounded_broadcast(planes, 1_000_000),
                                                                  "tailnum")
    band = (F.floor((F.lit(2024) - F.col("year")) / band_years) * band_years).cast("int")
    d = F.col("delay")
    return fl.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_distinct("tailnum").alias("planes"),
        F.avg(d).alias("avg_delay"),
        F.try_divide(F.count_if(d >= 15).cast("double"), F.count(d)).alias("late_share"))


PLANE_AGE_DELAY_SQL = """
SELECT CAST(floor((2024 - p.year) / 5) * 5 AS INTEGER) AS age_band, count(*) AS flights,
  count(DISTINCT f.tailnum) AS planes, avg(f.delay) AS avg_delay,
  CASE WHEN count(f.delay) > 0 THEN (count(*) FILTER (WHERE f.delay >= 15)) / count(f.delay) END AS late_share
FROM flights f JOIN planes p ON f.tailnum = p.tailnum WHERE p.year IS NOT NULL GROUP BY 1
"""
