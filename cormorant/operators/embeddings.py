"""Vector maths over embedding tables, in native array expressions.

Vectors are ``array<double>`` columns; norms, equality, sums and angles
run inside the JVM with higher-order functions, never in Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def norm(v: Column) -> Column:
    """Euclidean norm: square root of the sum of squares (0 for an empty vector)."""
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def is_zero(v: Column) -> Column:
    """True when every component is 0 (an empty vector included)."""
    return F.forall(v, lambda x: x == 0)


def embedding_profile(df: DataFrame, vec: str, by: Sequence[str]) -> DataFrame:
    """Per group: vectors, min and max dimension, mean/min/max norm and zero vectors."""
    v = F.col(vec)
    n = df.select(*by, F.size(v).alias("__d"), norm(v).alias("__norm"), is_zero(v).alias("__zero"))
    return n.groupBy(*by).agg(
        F.count(F.lit(1)).alias("vectors"), F.min("__d").cast("int").alias("min_dim"),
        F.max("__d").cast("int").alias("max_dim"), F.avg("__norm").alias("mean_norm"),
        F.min("__norm").alias("min_norm"), F.max("__norm").alias("max_norm"),
        F.count_if("__zero").alias("zero_vectors"))


def dedupe_embeddings(df: DataFrame, id_col: str, vec: str) -> DataFrame:
    """Collapse rows with equal vectors (equal length and components; 0.0 equals -0.0)."""
    key = F.transform(F.col(vec), lambda x: x + F.lit(0.0))
    return df.groupBy(key.alias("__v")).agg(F.min(id_col).alias("min_vec_id"),
                                            F.count(F.lit(1)).alias("copies")).drop("__v")


def sum_embeddings(df: DataFrame, vec: str, by: Sequence[str], weight: str | Column = "mean",
                   out: str = "vector") -> DataFrame:
    """Weighted vector sum per group; ``weight='mean'`` uses 1 / group size (centroids).

    Components are summed position by position (partial aggregation per
    (group, position)), so the work is spread even when one group is huge;
    the output vector has the group's largest length.
    """
    n = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    comps = df.select(*by, F.posexplode(F.col(vec)).alias("__k", "__x"))
    if isinstance(weight, str) and weight != "mean":
        comps = df.select(*by, F.col(weight).alias("__w"), F.posexplode(F.col(vec)).alias("__k", "__x")).withColumn(
            "__x", F.col("__x") * F.col("__w"))
    elif isinstance(weight, Column):
        comps = df.select(*by, weight.alias("__w"), F.posexplode(F.col(vec)).alias("__k", "__x")).withColumn(
            "__x", F.col("__x") * F.col("__w"))
    sums = comps.groupBy(*by, "__k").agg(F.sum("__x").alias("__s"))
    vecs = sums.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("__k", "__s"))).alias("__c"))
    vecs = vecs.select(*[F.col(b).alias(f"__by_{b}") for b in by], "__c")
    same = F.lit(True)
    for b in by:  # null is a group of its own
        same = same & F.col(b).eqNullSafe(F.col(f"__by_{b}"))
    res = n.join(vecs, same, "left")
    scale = (F.lit(1.0) / F.col("n")) if (isinstance(weight, str) and weight == "mean") else F.lit(1.0)
    return res.select(*by, "n", F.coalesce(F.transform("__c", lambda e: e["__s"] * scale),
                                           F.array().cast("array<double>")).alias(out))


def embedding_features(df: DataFrame, id_col: str, vec: str) -> DataFrame:
    """Selected components, polar coordinates, norm and hyperspherical angles of each vector.

    first_three = v[1..3]; polar_r, polar_theta of (v[0], v[1]) with
    missing components as 0; angles[k-1] = atan2(norm(v[k:]), v[k-1]) for
    k = 1..n-1, the last one taken as 2*pi minus itself when v[n-1] < 0.
    """
    v = F.col(vec)
    x0 = F.coalesce(F.try_element_at(v, F.lit(1)), F.lit(0.0))
    x1 = F.coalesce(F.try_element_at(v, F.lit(2)), F.lit(0.0))
    # squares summed from the end: tails[k] = sum of v[j]^2 for j >= k (0-based), one fold over the
    # reversed squares that appends each running sum.  Kept as a column, so the angle lambda below
    # reads it instead of recomputing it for every component.
    rev_sq = F.reverse(F.transform(v, lambda x: x * x))
    start = F.struct(F.lit(0.0).alias("s"), F.array().cast("array<double>").alias("a"))
    folded = F.aggregate(rev_sq, start, lambda acc, x: F.struct((acc["s"] + x).alias("s"),
                                                                F.array_append(acc["a"], acc["s"] + x).alias("a")))
    staged = df.select(id_col, vec, F.reverse(folded["a"]).alias("__tails"), F.size(v).alias("__n"),
                       (F.try_element_at(v, F.lit(-1)) < 0).alias("__last_neg"))
    n, tails, last_neg = F.col("__n"), F.col("__tails"), F.col("__last_neg")
    ks = F.sequence(F.lit(1), n - 1)
    angles = F.when(n > 1, F.transform(ks, lambda k: F.atan2(F.sqrt(F.element_at(tails, k + 1)),
                                                             F.element_at(v, k)))).otherwise(
        F.array().cast("array<double>"))
    staged = staged.withColumn("__angles", angles)
    fixed = F.transform(F.col("__angles"), lambda a, i: F.when((i == n - 2) & last_neg, F.lit(2 * math.pi) - a)
                        .otherwise(a))
    return staged.select(id_col, F.slice(v, 2, 3).alias("first_three"),
                         F.sqrt(x0 * x0 + x1 * x1).alias("polar_r"), F.atan2(x1, x0).alias("polar_theta"),
                         F.sqrt(F.coalesce(F.try_element_at(tails, F.lit(1)), F.lit(0.0))).alias("norm"), fixed.alias("angles"))
