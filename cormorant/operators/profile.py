"""Aggregations and table profiles.

Each profile is one aggregate over the input (partial aggregation on the
map side, a small final merge), however many columns it covers.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(tables: Mapping[str, DataFrame], name_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """Row counts of several tables, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col))
               .select(F.lit(name).alias(name_col), count_col)
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_rows(df: DataFrame, cols: Iterable[str] | None = None,
                  copies_col: str | None = None) -> DataFrame:
    """Distinct rows of chosen columns (all by default).

    With ``copies_col``, each distinct row carries the number of input
    rows equal to it (null equals null for grouping).
    """
    sel = df.select(*cols) if cols is not None else df
    if copies_col is None:
        return sel.distinct()
    return sel.groupBy(*sel.columns).agg(F.count(F.lit(1)).alias(copies_col))


def count_distinct_values(df: DataFrame, cols: Mapping[str, Iterable[str] | str],
                          null_as_value: bool = True) -> DataFrame:
    """Exact distinct counts, one output column per entry of ``cols``.

    ``cols`` maps an output name to a column or a list of columns.  With
    ``null_as_value`` a null counts as one value (the count is taken over a
    struct, which is never null itself).
    """
    aggs = []
    for out, c in cols.items():
        names = [c] if isinstance(c, str) else list(c)
        if null_as_value:
            expr = F.count_distinct(F.struct(*[F.col(n) for n in names]))
        else:
            expr = F.count_distinct(*[F.col(n) for n in names])
        aggs.append(expr.alias(out))
    return df.agg(*aggs)


def column_stats(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """n, mean, sample SD, min, max and population skewness per column.

    Skewness is m3 / m2^1.5 with central moments divided by n; it and the
    SD are null where undefined.  One aggregate, then a stack to rows.
    """
    cols = list(cols)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max"), F.skewness(x).alias(f"{c}__skew")]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__max`, `{c}__skew`"
        for c in cols)
    return wide.selectExpr(
        f"stack({len(cols)}, {rows}) as (column_name, n, mean, stddev, min, max, skewness)")


def missing_profile(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Null count and null share per column (share null on an empty table)."""
    cols = list(cols) if cols is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in cols]
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{c}', `{c}__nulls`" for c in cols)
    return (wide.selectExpr("__total", f"stack({len(cols)}, {rows}) as (column_name, null_count)")
                .select("column_name", "null_count",
                        F.try_divide(F.col("null_count").cast("double"),
                                     F.col("__total")).alias("null_share")))


def value_counts(df: DataFrame, keys: Iterable[str], count_col: str = "count",
                 share_col: str | None = None) -> DataFrame:
    """Rows per key; optionally each key's share of all rows."""
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    if share_col is None:
        return counts
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.withColumn(share_col, F.col(count_col) / total)


def activity_summary(df: DataFrame, keys: Mapping[str, str],
                     where=None) -> DataFrame:
    """Fewest and mean rows per key, for several keys in one result row.

    ``keys`` maps an output suffix to a key column, e.g.
    ``{"per_user": "user_id"}`` gives ``min_per_user`` and ``avg_per_user``.
    """
    if where is not None:
        df = df.where(where)
    cols = []
    for suffix, key in keys.items():
        per = (df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
                 .select(F.struct(F.min("__n").alias("lo"), F.avg("__n").alias("mean"))).scalar())
        cols += [per["lo"].alias(f"min_{suffix}"), per["mean"].alias(f"avg_{suffix}")]
    return df.sparkSession.range(1).select(*cols)


def matrix_sparsity(df: DataFrame, user: str, item: str, rows_col: str = "ratings",
                    users_col: str = "users", items_col: str = "items") -> DataFrame:
    """Percent of empty cells: 100 * (1 - rows / (users * items)), in doubles."""
    agg = df.agg(F.count(F.lit(1)).alias(rows_col),
                 F.count_distinct(user).alias(users_col),
                 F.count_distinct(item).alias(items_col))
    denom = F.col(users_col).cast("double") * F.col(items_col).cast("double")
    return agg.withColumn(
        "sparsity_pct",
        F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col(rows_col).cast("double"), denom)))


def bucket_counts(df: DataFrame, col: str, edges: list[float], bucket_col: str,
                  count_col: str, extra_aggs: Mapping | None = None,
                  include_last_edge: bool = True) -> DataFrame:
    """Rows per [edge b, edge b+1) bucket, numbered from 0.

    The last bucket also holds its upper edge when ``include_last_edge``.
    Values outside the edges count under bucket -1; nulls form a null
    bucket.  Written as a CASE over the edges, so it needs no fitted model
    and never raises on out-of-range input.
    """
    x = F.col(col)
    expr = None
    for b in range(len(edges) - 1):
        lo, hi = edges[b], edges[b + 1]
        cond = (x >= F.lit(lo)) & ((x < F.lit(hi)) if not (include_last_edge and b == len(edges) - 2)
                                   else (x <= F.lit(hi)))
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
    expr = F.when(x.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(F.lit(-1)))
    aggs = [F.count(F.lit(1)).alias(count_col)]
    if extra_aggs:
        aggs += [a.alias(n) for n, a in extra_aggs.items()]
    return df.groupBy(expr.cast("int").alias(bucket_col)).agg(*aggs)


def histogram(df: DataFrame, col: str, lo: float, hi: float, bins: int, bin_col: str = "bin",
              count_col: str = "count") -> DataFrame:
    """Rows per equal-width bin of [lo, hi); bin 0 is below lo and bin ``bins + 1`` at or above hi."""
    x = F.col(col)
    b = F.when(x < lo, F.lit(0)).when(x >= hi, F.lit(bins + 1)).otherwise(
        F.least(F.floor((x - F.lit(lo)) / F.lit((hi - lo) / bins)).cast("int") + 1, F.lit(bins)))
    width = (hi - lo) / bins
    inner = (F.col(bin_col) >= 1) & (F.col(bin_col) <= bins)
    counted = df.where(x.isNotNull()).groupBy(b.alias(bin_col)).agg(F.count(F.lit(1)).alias(count_col))
    return counted.select(bin_col, F.when(inner, F.lit(lo) + (F.col(bin_col) - 1) * F.lit(width)).alias("lo"),
                          F.when(inner, F.lit(lo) + F.col(bin_col) * F.lit(width)).alias("hi"), count_col)
