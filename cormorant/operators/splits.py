"""Set operations, sampling and splits.

Random choices use keyed draws (a hash of the row's content and a seed),
so a split or sample is the same on any partitioning, after a retried
task, and on a re-run; Spark's ``rand`` guarantees none of these.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cormorant.functions import keyed_uniform
from cormorant.operators.ordering import global_row_number
from cormorant.operators.partitions import bounded_partitions


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional bag union; duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def label_and_union(label_to_df: Mapping[int, DataFrame], label_col: str = "label") -> DataFrame:
    """Give each source its class label and stack them by column name."""
    parts = [df.withColumn(label_col, F.lit(label).cast("int")) for label, df in label_to_df.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_cols(df: DataFrame, key: Iterable[str] | None) -> list[str]:
    return list(key) if key is not None else df.columns


def draw_column(df: DataFrame, seed: int, key: Iterable[str] | None = None,
                name: str = "__u") -> DataFrame:
    """Attach a keyed uniform draw in [0, 1) computed from ``key`` columns."""
    return df.withColumn(name, keyed_uniform(seed, *_key_cols(df, key)))


def number_repeats(df: DataFrame, name: str = "__repeat") -> DataFrame:
    """Number equal rows from 1, so that a keyed draw can tell them apart."""
    distinct = bounded_partitions(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return distinct.withColumn(name, F.explode(F.sequence(F.lit(1), F.col("__n")))).drop("__n")


def sample_rows(df: DataFrame, fraction: float, seed: int,
                key: Iterable[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, without replacement.

    Rows equal in ``key`` share their draw.  Without a key every row has its
    own, repeated rows too.
    """
    if key is None:
        df = number_repeats(df)
        return draw_column(df, seed).where(F.col("__u") < F.lit(fraction)).drop("__u", "__repeat")
    return draw_column(df, seed, key).where(F.col("__u") < F.lit(fraction)).drop("__u")


def assign_split(df: DataFrame, weights: Mapping[str, float], seed: int,
                 key: Iterable[str] | None = None, split_col: str = "split") -> DataFrame:
    """Label every row with one split name, drawn with the given weights."""
    total = float(sum(weights.values()))
    drawn = draw_column(df, seed, key)
    expr = None
    acc = 0.0
    names = list(weights)
    for i, name in enumerate(names):
        acc += weights[name] / total
        cond = F.col("__u") < F.lit(acc) if i < len(names) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return drawn.withColumn(split_col, expr).drop("__u")


def random_split(df: DataFrame, weights: Sequence[float], seed: int,
                 key: Iterable[str] | None = None) -> list[DataFrame]:
    """Disjoint splits with the given weights (like ``randomSplit``, but keyed)."""
    names = [str(i) for i in range(len(weights))]
    tagged = assign_split(df, dict(zip(names, weights)), seed, key, "__split")
    return [tagged.where(F.col("__split") == n).drop("__split") for n in names]


def k_folds(df: DataFrame, k: int, seed: int, key: Iterable[str] | None = None,
            fold_col: str = "fold") -> DataFrame:
    """Give each row a fold 0..k-1, each with probability 1/k.

    Training set i is every row whose fold is not i.
    """
    drawn = draw_column(df, seed, key)
    return drawn.withColumn(fold_col, F.least(F.floor(F.col("__u") * k), F.lit(k - 1)).cast("int")).drop("__u")


def time_split(df: DataFrame, start: str, end: str, test_days: int = 45,
               split_col: str = "split", cutoff_col: str = "cutoff") -> DataFrame:
    """Split by a cutoff ``test_days`` before the latest ``end`` date.

    Train: end < cutoff.  Test: end >= cutoff and start <= cutoff.  Other
    rows (including null dates) are removed.  The cutoff is one global
    aggregate, inlined as a scalar subquery.
    """
    cut = df.select(F.date_sub(F.max(end), test_days)).scalar()
    s, e, c = F.col(start), F.col(end), F.col(cutoff_col)
    label = F.when(e < c, F.lit("train")).when((e >= c) & (s <= c), F.lit("test"))
    return (df.withColumn(cutoff_col, cut)
              .withColumn(split_col, label)
              .where(F.col(split_col).isNotNull()))


def censor_duration(df: DataFrame, start: str, duration: str, cutoff: str,
                    split_col: str = "split", original_col: str | None = None) -> DataFrame:
    """For test rows, recompute elapsed days as known at the cutoff.

    The original value is kept in ``original_col`` (``<duration>_original``).
    """
    original_col = original_col or f"{duration}_original"
    return (df.withColumn(original_col, F.col(duration))
              .withColumn(duration, F.when(F.col(split_col) == "test",
                                           F.datediff(F.col(cutoff), F.col(start)))
                                     .otherwise(F.col(duration))))


def bootstrap_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Draw exactly floor(fraction * N) rows uniformly with replacement.

    Rows get dense positions 0..N-1 in the order of all their columns (so
    the result does not depend on partitioning; equal rows are
    interchangeable).  Draw i picks position floor(u_i * N) from a keyed
    draw on i, and the draws are joined to the positions.
    """
    cols = df.columns
    n = df.count()
    m = int(fraction * n)
    spark = df.sparkSession
    if m == 0:
        return df.limit(0)
    numbered = global_row_number(df, [F.col(c).asc_nulls_first() for c in cols], "__pos", start=0)
    draws = spark.range(m).select(
        F.least(F.floor(keyed_uniform(seed, "id") * F.lit(n)), F.lit(n - 1)).cast("bigint").alias("__pos"))
    return draws.join(numbered, "__pos").select(*cols)
