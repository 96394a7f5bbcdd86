"""Home-listing jobs: versions, cleaning, profiles, features, joins and price models.

``homes`` is a listing export in which a listing can appear in several
versions (later ``modified_at``); "current" jobs first keep the latest
version of each listing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.functions import iso_date, trim_upper
from cormorant.operators import (clean, encode, evaluate, joins, ordering, profile, reshape, sequences, splits,
                                 transforms)
from cormorant.session import job_dir, small_result
from cormorant.sources import load_table, write_parquet

NUMERIC_COLUMNS = ["days_on_market", "pdom", "year_built", "bedrooms", "baths_total", "sqft_total", "list_price",
                   "sales_close_price", "assoc_fee"]


def homes(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "homes")


def latest_versions(df: DataFrame, key: str = "listing_id", version: str = "modified_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    A single aggregate (max of a struct led by the version), so exact
    repeats collapse and a listing with many versions is reduced map-side.
    """
    rest = [c for c in df.columns if c not in (key, version)]
    best = df.groupBy(key).agg(F.max(F.struct(version, *rest)).alias("__b"))
    return best.select(key, *[F.col(f"__b.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)


def current_listings(spark: SparkSession, base_dir: str, cols: list[str] | None = None) -> DataFrame:
    """The latest version of every listing, optionally only some of its columns.

    Naming the columns keeps the scan to them: the latest-version aggregate
    packs every carried column into one struct, which Catalyst cannot prune.
    """
    h = homes(spark, base_dir)
    if cols is not None:
        h = h.select("listing_id", "modified_at", *[c for c in cols if c not in ("listing_id", "modified_at")])
    return latest_versions(h)


CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY modified_at DESC) AS rn FROM homes) WHERE rn = 1
"""


def _norm_city(df: DataFrame) -> DataFrame:
    return df.withColumn("city", trim_upper("city"))


# ------------------------------------------------------------- profiles

def homes_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count and share of every listing column."""
    return profile.missing_profile(homes(spark, base_dir))


def homes_sparse_columns(spark: SparkSession, base_dir: str, threshold: float = 0.6,
                         out_dir: str | None = None) -> DataFrame:
    """Null share per column with a flag for columns dropped at ``threshold``.

    The listing table without those columns is written to ``out_dir``, replacing an earlier one.
    """
    prof, kept = clean.drop_sparse_columns(homes(spark, base_dir), threshold)
    write_parquet(kept, out_dir or job_dir(spark, "homes_dense_columns"))
    return prof


def homes_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, mean, sample SD, min, max and skewness of the numeric listing columns."""
    return profile.column_stats(homes(spark, base_dir), NUMERIC_COLUMNS)


def homes_bedroom_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings per bedroom bucket with edges 0, 1, 2, 3, 4, 5 and infinity."""
    edges = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, float("inf")]
    return profile.bucket_counts(homes(spark, base_dir), "bedrooms", edges, "bedrooms_bucket", "listings",
                                 include_last_edge=False)


BEDROOM_BUCKETS_SQL = """
SELECT CAST(CASE WHEN bedrooms IS NULL THEN NULL WHEN bedrooms < 0 THEN -1 WHEN bedrooms >= 5 THEN 5
  ELSE floor(bedrooms) END AS INTEGER) AS bedrooms_bucket, count(*) AS listings
FROM homes GROUP BY 1
"""


def homes_price_histogram(spark: SparkSession, base_dir: str, width: float = 100000.0, bins: int = 20) -> DataFrame:
    """Sale prices in ``bins`` equal bins from 0, with underflow bin 0 and overflow bin ``bins + 1``."""
    p = F.col("sales_close_price")
    top = width * bins
    b = (F.when(p < 0, F.lit(0)).when(p >= top, F.lit(bins + 1))
          .otherwise(F.floor(p / F.lit(width)).cast("int") + 1))
    counted = (homes(spark, base_dir).where(p.isNotNull())
               .groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("homes")))
    inner = (F.col("bin") >= 1) & (F.col("bin") <= bins)
    return counted.select("bin", F.when(inner, (F.col("bin") - 1) * F.lit(width)).cast("double").alias("lo"),
                          F.when(inner, F.col("bin") * F.lit(width)).cast("double").alias("hi"), "homes")


PRICE_HISTOGRAM_SQL = """
WITH b AS (SELECT CASE WHEN sales_close_price < 0 THEN 0 WHEN sales_close_price >= 2000000 THEN 21
  ELSE CAST(floor(sales_close_price / 100000) AS INTEGER) + 1 END AS bin
  FROM homes WHERE sales_close_price IS NOT NULL)
SELECT CAST(bin AS INTEGER) AS bin, CASE WHEN bin BETWEEN 1 AND 20 THEN (bin - 1) * 100000.0 END AS lo,
  CASE WHEN bin BETWEEN 1 AND 20 THEN bin * 100000.0 END AS hi, count(*) AS homes FROM b GROUP BY bin
"""


def homes_listing_weekdays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings per weekday of listing (Sunday = 1) with a weekend flag."""
    h = homes(spark, base_dir).withColumn("__d", iso_date("list_date")).where(F.col("__d").isNotNull())
    h = transforms.date_features(h, "__d", "list")
    return (h.groupBy(F.col("list_day_of_week").cast("int").alias("list_day_of_week"))
              .agg(F.count(F.lit(1)).alias("listings"))
              .select("list_day_of_week", F.col("list_day_of_week").isin(1, 7).alias("listed_on_weekend"),
                      "listings"))


ISO = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"

LISTING_WEEKDAYS_SQL = f"""
WITH d AS (SELECT {ISO.format(c='list_date')} AS d FROM homes)
SELECT CAST(dayofweek(d) + 1 AS INTEGER) AS list_day_of_week, dayofweek(d) + 1 IN (1, 7) AS listed_on_weekend,
  count(*) AS listings FROM d WHERE d IS NOT NULL GROUP BY 1, 2
"""


def homes_list_date_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct gaps in days between consecutive distinct listing dates per city.

    The window is per city over its distinct dates, which are bounded by
    the calendar, so a large city stays cheap.
    """
    h = _norm_city(homes(spark, base_dir)).select("city", iso_date("list_date").alias("d")).where(
        F.col("d").isNotNull()).distinct()
    g = ordering.date_gaps(h, "d", ["city"], "gap_days").where(F.col("gap_days").isNotNull())
    return g.groupBy("city", F.col("gap_days").cast("int").alias("gap_days")).agg(
        F.count(F.lit(1)).alias("occurrences"))


LIST_DATE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT upper(trim(city)) AS city, {ISO.format(c='list_date')} AS d FROM homes),
g AS (SELECT city, d - lag(d) OVER (PARTITION BY city ORDER BY d) AS gap FROM d WHERE d IS NOT NULL)
SELECT city, CAST(gap AS INTEGER) AS gap_days, count(*) AS occurrences FROM g WHERE gap IS NOT NULL GROUP BY 1, 2
"""


# -------------------------------------------------------------- filters

def homes_exclude_assumable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings whose mortgage is not assumable, keeping unknown ones."""
    kept = clean.exclude_values(homes(spark, base_dir), "assumable_mortgage",
                                ["Yes w/ Qualifying", "Yes w/No Qualifying"])
    return kept.select("listing_id", "modified_at", "assumable_mortgage", "sales_close_price")


EXCLUDE_ASSUMABLE_SQL = """
SELECT listing_id, modified_at, assumable_mortgage, sales_close_price FROM homes
WHERE assumable_mortgage IS NULL OR assumable_mortgage NOT IN ('Yes w/ Qualifying', 'Yes w/No Qualifying')
"""


def homes_outlier_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold listings whose log sale price lies strictly within mean +/- 3 sample SDs."""
    p = F.col("sales_close_price")
    sold = homes(spark, base_dir).where(p.isNotNull() & (p > 0)).withColumn("log_close_price", F.ln(p))
    return clean.filter_outliers(sold, "log_close_price", 3.0).select(
        "listing_id", "modified_at", "sales_close_price", "log_close_price")


OUTLIER_FILTER_SQL = """
WITH s AS (SELECT *, ln(sales_close_price) AS log_close_price FROM homes
           WHERE sales_close_price IS NOT NULL AND sales_close_price > 0),
m AS (SELECT avg(log_close_price) AS mu, stddev_samp(log_close_price) AS sd FROM s)
SELECT listing_id, modified_at, sales_close_price, log_close_price FROM s, m
WHERE log_close_price > mu - 3 * sd AND log_close_price < mu + 3 * sd
"""


# ---------------------------------------------------------- transforms

def homes_scaled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min-max scaled numbers, days on market as a whole percentage and a reflected log of build year."""
    h = homes(spark, base_dir)
    h = transforms.min_max_scale(h, ["days_on_market", "sqft_total", "list_price"])
    h = h.withColumn("percent_scaled_days", F.round(F.lit(100.0) * F.col("scaled_days_on_market")).cast("int"))
    h = transforms.reflect_log(h, "year_built", "reflect_year_built", "adj_year_built")
    return h.select("listing_id", "modified_at", "scaled_days_on_market", "scaled_sqft_total", "scaled_list_price",
                    "percent_scaled_days", F.col("reflect_year_built").cast("int").alias("reflect_year_built"),
                    "adj_year_built")


SCALED_FEATURES_SQL = """
WITH s AS (SELECT min(days_on_market) AS dlo, max(days_on_market) AS dhi, min(sqft_total) AS slo,
  max(sqft_total) AS shi, min(list_price) AS plo, max(list_price) AS phi, max(year_built) AS ymax FROM homes),
x AS (SELECT listing_id, modified_at,
  CASE WHEN dhi > dlo THEN (days_on_market - dlo) / (dhi - dlo) END AS scaled_days_on_market,
  CASE WHEN shi > slo THEN (sqft_total - slo) / (shi - slo) END AS scaled_sqft_total,
  CASE WHEN phi > plo THEN (list_price - plo) / (phi - plo) END AS scaled_list_price,
  CAST(ymax + 1 - year_built AS INTEGER) AS reflect_year_built FROM homes, s)
SELECT listing_id, modified_at, scaled_days_on_market, scaled_sqft_total, scaled_list_price,
  CAST(round(100 * scaled_days_on_market) AS INTEGER) AS percent_scaled_days, reflect_year_built,
  CASE WHEN reflect_year_built <> 1 THEN 1 / ln(reflect_year_built) END AS adj_year_built FROM x
"""


def homes_impute_pdom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous days on market with nulls replaced by the column mean."""
    h = transforms.impute_mean(homes(spark, base_dir), ["pdom"], "_filled")
    return h.select("listing_id", "modified_at", "pdom_filled")


IMPUTE_PDOM_SQL = """
SELECT listing_id, modified_at, coalesce(CAST(pdom AS DOUBLE), (SELECT avg(pdom) FROM homes)) AS pdom_filled
FROM homes
"""


def homes_garage_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 for an attached garage, 0 for a detached one, else null."""
    h = transforms.pattern_flag(homes(spark, base_dir), "garage_description", "%Attached Garage%",
                                "%Detached Garage%", "has_attached_garage")
    return h.select("listing_id", "modified_at", "has_attached_garage")


GARAGE_FLAG_SQL = """
SELECT listing_id, modified_at, CAST(CASE WHEN contains(garage_description, 'Attached Garage') THEN 1
  WHEN contains(garage_description, 'Detached Garage') THEN 0 END AS INTEGER) AS has_attached_garage FROM homes
"""


def homes_garage_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per garage feature of each listing row."""
    return reshape.explode_list(homes(spark, base_dir), "garage_description", ", ", "item").select(
        "listing_id", "modified_at", "item")


GARAGE_ITEMS_SQL = """
SELECT listing_id, modified_at, unnest(string_split(garage_description, ', ')) AS item FROM homes
WHERE garage_description IS NOT NULL
"""


def homes_garage_multi_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 0/1 column per distinct garage feature for every listing row."""
    h = homes(spark, base_dir).select("listing_id", "modified_at", "garage_description")
    return reshape.multi_hot(h, "garage_description", ", ").drop("garage_description")


def homes_garage_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support of every set of up to two garage features over current listings."""
    cur = current_listings(spark, base_dir, ["garage_description"]).select("listing_id", "garage_description")
    items = reshape.explode_list(cur, "garage_description", ", ", "item")
    return sequences.itemset_counts(items, ["listing_id"], "item", 2, all_keys=cur)


def homes_wide_to_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listing row, numeric field and non-null value."""
    return reshape.wide_to_long(homes(spark, base_dir), ["listing_id", "modified_at"], NUMERIC_COLUMNS)


WIDE_TO_LONG_SQL = """
SELECT listing_id, modified_at, field, value FROM (UNPIVOT (SELECT listing_id, modified_at,
  CAST(days_on_market AS DOUBLE) AS days_on_market, CAST(pdom AS DOUBLE) AS pdom,
  CAST(year_built AS DOUBLE) AS year_built, bedrooms, CAST(baths_total AS DOUBLE) AS baths_total, sqft_total,
  list_price, sales_close_price, assoc_fee FROM homes)
  ON days_on_market, pdom, year_built, bedrooms, baths_total, sqft_total, list_price, sales_close_price, assoc_fee
  INTO NAME field VALUE value)
"""


# ---------------------------------------------------------------- joins

def with_list_year(df: DataFrame) -> DataFrame:
    return df.withColumn("list_year", F.year(iso_date("list_date")).cast("int"))


def _home_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.bounded_broadcast(load_table(spark, base_dir, "home_values"), 100_000)


def homes_prior_year_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing with its city's median home value for the year before listing."""
    h = with_list_year(_norm_city(homes(spark, base_dir)))
    out = joins.join_prior_period(h, _home_values(spark, base_dir), [("city", "city")], "list_year", "year", 1)
    return out.select("listing_id", "modified_at", "city", "list_year", "median_home_value")


PRIOR_YEAR_SQL = f"""
WITH h AS (SELECT listing_id, modified_at, upper(trim(city)) AS city,
  CAST(year({ISO.format(c='list_date')}) AS INTEGER) AS list_year FROM homes)
SELECT h.listing_id, h.modified_at, h.city, h.list_year, v.median_home_value
FROM h LEFT JOIN home_values v ON v.city = h.city AND v.year = h.list_year - 1
"""


def _walk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    w = load_table(spark, base_dir, "walk_scores")
    return w.select(F.trim("latitude").try_cast("double").alias("w_lat"),
                    F.trim("longitude").try_cast("double").alias("w_lon"), "walk_score", "bike_score")


def homes_walkscore_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings with walk and bike scores matched on coordinates rounded to 5 places; -1 when unknown."""
    h = homes(spark, base_dir).select("listing_id", "modified_at", "latitude", "longitude")
    h = h.withColumns({"__lat": F.round("latitude", 5), "__lon": F.round("longitude", 5)})
    w = _walk_scores(spark, base_dir)
    j = h.join(w, (h["__lat"] == w["w_lat"]) & (h["__lon"] == w["w_lon"]), "left")
    return j.select("listing_id", "modified_at", "latitude", "longitude",
                    F.coalesce("walk_score", F.lit(-1.0)).alias("walk_score"),
                    F.coalesce("bike_score", F.lit(-1.0)).alias("bike_score"))


WALKSCORE_JOIN_SQL = """
WITH h AS (SELECT listing_id, modified_at, latitude, longitude,
  CAST(round(CAST(latitude AS DECIMAL(18, 6)), 5) AS DOUBLE) AS rlat,
  CAST(round(CAST(longitude AS DECIMAL(18, 6)), 5) AS DOUBLE) AS rlon FROM homes),
w AS (SELECT TRY_CAST(trim(latitude) AS DOUBLE) AS wlat, TRY_CAST(trim(longitude) AS DOUBLE) AS wlon,
  walk_score, bike_score FROM walk_scores)
SELECT listing_id, modified_at, latitude, longitude, coalesce(walk_score, -1.0) AS walk_score,
  coalesce(bike_score, -1.0) AS bike_score
FROM h LEFT JOIN w ON h.rlat = w.wlat AND h.rlon = w.wlon
"""


def walkscore_join_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmatched listings and joined rows for three coordinate key choices."""
    h = homes(spark, base_dir).select("latitude", "longitude")
    w = _walk_scores(spark, base_dir)
    rl, ro = F.round("latitude", 5), F.round("longitude", 5)
    return joins.join_quality(h, w, {
        "rounded": ([rl, ro], [F.col("w_lat"), F.col("w_lon")]),
        "unrounded": ([F.col("latitude"), F.col("longitude")], [F.col("w_lat"), F.col("w_lon")]),
        "longitude_only": ([ro], [F.col("w_lon")]),
    })


# --------------------------------------------------------- time split

def homes_time_split(spark: SparkSession, base_dir: str, test_days: int = 45) -> DataFrame:
    """Train/test by a cutoff 45 days before the last off-market date, censoring test durations."""
    h = homes(spark, base_dir).withColumns({"__start": iso_date("list_date"), "__end": iso_date("off_mkt_date")})
    s = splits.time_split(h, "__start", "__end", test_days).where(F.col("__start").isNotNull())
    s = splits.censor_duration(s, "__start", "days_on_market", "cutoff")
    return s.select("listing_id", "modified_at", "split", "cutoff", F.col("days_on_market").cast("int"),
                    F.col("days_on_market_original").cast("int"))


TIME_SPLIT_SQL = f"""
WITH h AS (SELECT *, {ISO.format(c='list_date')} AS s, {ISO.format(c='off_mkt_date')} AS e FROM homes),
c AS (SELECT CAST(max(e) - INTERVAL 45 DAY AS DATE) AS cutoff FROM h),
t AS (SELECT h.*, cutoff, CASE WHEN e < cutoff THEN 'train' WHEN e >= cutoff AND s <= cutoff THEN 'test' END AS split
      FROM h, c WHERE s IS NOT NULL)
SELECT listing_id, modified_at, split, cutoff,
  CAST(CASE WHEN split = 'test' THEN cutoff - s ELSE days_on_market END AS INTEGER) AS days_on_market,
  days_on_market AS days_on_market_original FROM t WHERE split IS NOT NULL
"""


# -------------------------------------------------- current-listing jobs

def homes_sorted_by_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current listings numbered 1..n by sale price (highest first, nulls last), then listing id."""
    cur = current_listings(spark, base_dir, ["sales_close_price"]).select("listing_id", "sales_close_price")
    order = [F.col("sales_close_price").desc_nulls_last(), F.col("listing_id").asc()]
    return ordering.global_row_number(cur, order, "position").select("position", "listing_id", "sales_close_price")


SORTED_BY_PRICE_SQL = f"""
SELECT row_number() OVER (ORDER BY sales_close_price DESC NULLS LAST, listing_id) AS position, listing_id,
  sales_close_price FROM ({CURRENT_SQL})
"""


def homes_price_rank_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each current listing, the number of same-city sales that closed below its list price."""
    cur = _norm_city(current_listings(spark, base_dir, ["city", "sales_close_price", "list_price"]))
    refs = cur.select("city", "sales_close_price")
    probes = cur.select("listing_id", "city", "list_price").where(F.col("list_price").isNotNull())
    return sequences.rank_lookup(refs, probes, ["city"], "sales_close_price", "list_price", "cheaper_sales")


PRICE_RANK_LOOKUP_SQL = f"""
WITH c AS (SELECT * REPLACE (upper(trim(city)) AS city) FROM ({CURRENT_SQL}))
SELECT p.listing_id, p.city, p.list_price,
  (SELECT count(*) FROM c r WHERE r.city = p.city AND r.sales_close_price < p.list_price) AS cheaper_sales
FROM c p WHERE p.list_price IS NOT NULL
"""


def homes_active_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, the most listings on the market on one day and the first day reaching it."""
    cur = _norm_city(current_listings(spark, base_dir, ["city", "list_date", "off_mkt_date"])).select(
        "city", iso_date("list_date").alias("lo"), iso_date("off_mkt_date").alias("hi"))
    return sequences.peak_interval_load(cur, ["city"], "lo", "hi", None, 1, "peak_active", "peak_day")


ACTIVE_PEAK_SQL = f"""
WITH c AS (SELECT upper(trim(city)) AS city, {ISO.format(c='list_date')} AS lo, {ISO.format(c='off_mkt_date')} AS hi
           FROM ({CURRENT_SQL})),
v AS (SELECT * FROM c WHERE lo IS NOT NULL AND hi IS NOT NULL AND hi >= lo),
e AS (SELECT city, lo AS pt, 1 AS d FROM v UNION ALL SELECT city, CAST(hi + INTERVAL 1 DAY AS DATE), -1 FROM v),
p AS (SELECT city, pt, sum(d) AS d FROM e GROUP BY 1, 2),
r AS (SELECT city, pt, sum(d) OVER (PARTITION BY city ORDER BY pt) AS load FROM p)
SELECT city, CAST(max(load) AS BIGINT) AS peak_active, arg_min(pt, -load * 100000000 + epoch(pt)) AS peak_day
FROM r GROUP BY city
"""


def homes_city_market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and listing year: listings, sales, lower-median sale price, mean days and prior-year value.

    The median is the sale at position ceil(sales / 2) of the sorted
    prices, found with a skew-safe numbering instead of collecting each
    group's prices.
    """
    cur = with_list_year(_norm_city(current_listings(
        spark, base_dir, ["city", "list_date", "sales_close_price", "days_on_market"]))).where(
        F.col("list_year").isNotNull())
    by = ["city", "list_year"]
    base = cur.groupBy(*by).agg(F.count(F.lit(1)).alias("listings"),
                                F.count("sales_close_price").alias("sales"),
                                F.avg("days_on_market").alias("avg_days"))
    sold = cur.select(*by, "sales_close_price").where(F.col("sales_close_price").isNotNull())
    numbered = ordering.row_number_within(sold, by, [F.col("sales_close_price").asc()], "__rn")
    counts = sold.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    med = (numbered.join(counts, by).where(F.col("__rn") == F.ceil(F.col("__n") / 2))
           .select(*by, F.col("sales_close_price").alias("median_price")))
    rep = base.join(med, by, "left")
    rep = joins.join_prior_period(rep, _home_values(spark, base_dir), [("city", "city")], "list_year", "year", 1)
    return rep.select("city", "list_year", "listings", "sales", "median_price", "avg_days",
                      F.col("median_home_value").alias("prior_value"))


CITY_MARKET_SQL = f"""
WITH c AS (SELECT * REPLACE (upper(trim(city)) AS city),
  CAST(year({ISO.format(c='list_date')}) AS INTEGER) AS list_year FROM ({CURRENT_SQL})),
g AS (SELECT city, list_year, count(*) AS listings, count(sales_close_price) AS sales,
  quantile_disc(sales_close_price, 0.5) AS median_price, avg(days_on_market) AS avg_days
  FROM c WHERE list_year IS NOT NULL GROUP BY 1, 2)
SELECT g.*, v.median_home_value AS prior_value FROM g LEFT JOIN home_values v
  ON v.city = g.city AND v.year = g.list_year - 1
"""


# --------------------------------------------------------- price models

MODEL_NUMERIC = ["days_on_market", "pdom", "year_built", "bedrooms", "baths_total", "sqft_total", "assoc_fee",
                 "latitude", "longitude"]
MODEL_FEATURES = MODEL_NUMERIC + ["walk_score", "bike_score", "prior_value", "city_idx", "school_district_idx"]


def price_model_frames(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and test rows for the price models (current sold listings, time split).

    Walk and bike scores are averaged over matching score rows (so a
    duplicated coordinate cannot multiply a listing), -1 when unknown;
    missing numbers become -1 as well.
    """
    cur = with_list_year(_norm_city(current_listings(spark, base_dir)))
    cur = cur.withColumns({"__start": iso_date("list_date"), "__end": iso_date("off_mkt_date")})
    cur = splits.time_split(cur, "__start", "__end", 45).where("__start IS NOT NULL AND sales_close_price IS NOT NULL")
    cur = splits.censor_duration(cur, "__start", "days_on_market", "cutoff")
    w = _walk_scores(spark, base_dir).groupBy("w_lat", "w_lon").agg(
        F.avg("walk_score").alias("walk_score"), F.avg("bike_score").alias("bike_score"))
    cur = cur.withColumns({"__lat": F.round("latitude", 5), "__lon": F.round("longitude", 5)})
    cur = cur.join(w, (cur["__lat"] == w["w_lat"]) & (cur["__lon"] == w["w_lon"]), "left")
    cur = joins.join_prior_period(cur, _home_values(spark, base_dir), [("city", "city")], "list_year", "year", 1)
    cur = cur.withColumnRenamed("median_home_value", "prior_value")
    cols = ["listing_id", "modified_at", "split", "city", "school_district_number", "sales_close_price"]
    cur = cur.select(*cols, *[F.col(c).cast("double").alias(c) for c in MODEL_NUMERIC + ["walk_score", "bike_score",
                                                                                           "prior_value"]])
    cur = transforms.fill_constant(cur, -1.0, MODEL_NUMERIC + ["walk_score", "bike_score", "prior_value"])
    train = cur.where("split = 'train'").drop("split").persist(StorageLevel.MEMORY_AND_DISK)
    test = cur.where("split = 'test'").drop("split").persist(StorageLevel.MEMORY_AND_DISK)
    return train, test


def price_feature_stages():
    """Indexers (fitted on training rows; unseen values get an extra index) and the assembler."""
    return [encode.index_strings(["city", "school_district_number"], ["city_idx", "school_district_idx"], "keep"),
            encode.assemble_features(MODEL_FEATURES)]


def _bins(train: DataFrame) -> int:
    """Bins enough for every city and school district, and one for unseen ones."""
    return max(64, 1 + max(train.agg(F.count_distinct("city"), F.count_distinct("school_district_number")).first()))


def _gbt(train: DataFrame):
    return GBTRegressor(labelCol="sales_close_price", seed=42, maxBins=_bins(train))


def homes_price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees and a random forest for sale price, compared on time-split test rows."""
    train, test = price_model_frames(spark, base_dir)
    scored = {}
    for name, est in (("gbt", _gbt(train)), ("forest", RandomForestRegressor(labelCol="sales_close_price", seed=42,
                                                                          maxBins=_bins(train)))):
        model = Pipeline(stages=price_feature_stages() + [est]).fit(train)
        scored[name] = model.transform(test)
    out = evaluate.compare_models(
        scored, lambda s: evaluate.regression_metrics(s, "sales_close_price", "prediction").select("rmse", "r2"))
    return small_result(out, (train, test))


def homes_feature_importances(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten largest importances of the boosted-tree price model, by input column name."""
    from cormorant.operators.models import feature_importances
    train, _ = price_model_frames(spark, base_dir)
    model = Pipeline(stages=price_feature_stages() + [_gbt(train)]).fit(train)
    names = [{"city_idx": "city", "school_district_idx": "school_district_number"}.get(f, f) for f in MODEL_FEATURES]
    train.unpersist()
    return feature_importances(spark, model.stages[-1], names, k)


def homes_model_save_score(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Save the fitted price pipeline, load it back and score the test rows with the loaded copy."""
    train, test = price_model_frames(spark, base_dir)
    model = Pipeline(stages=price_feature_stages() + [_gbt(train)]).fit(train)
    path = folder or job_dir(spark, "homes_price_pipeline")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return loaded.transform(test).select("listing_id", "modified_at", "prediction")


# ------------------------------------------------------ yearly values

def city_value_best_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest rise of each city's median home value from an earlier to a later year."""
    hv = load_table(spark, base_dir, "home_values")
    return sequences.best_gain(hv, ["city"], ["year"], "median_home_value")


BEST_GAIN_SQL = """
WITH r AS (SELECT city, median_home_value - min(median_home_value) OVER (PARTITION BY city ORDER BY year
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM home_values WHERE median_home_value IS NOT NULL)
SELECT city, CAST(greatest(max(g), 0) AS DOUBLE) AS best_gain FROM r GROUP BY city
"""


def city_value_history(spark: SparkSession, base_dir: str, cities: list[str] | None = None,
                       start: int | None = None, end: int | None = None, period: int | None = None) -> DataFrame:
    """Chosen cities' median values for a year range or a trailing period.

    Without arguments, all cities and all years.
    """
    hv = load_table(spark, base_dir, "home_values")
    if end is None and period is not None:
        end = hv.agg(F.max("year")).first()[0]
    out = sequences.price_history(hv, "city", cities, "year", start, end, period if start is None else None)
    return out.select("city", "year", "median_home_value")
