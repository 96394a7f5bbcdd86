"""Window functions, row identifiers, sorts and top-k.

Positions over a *global* order are computed without a single-partition
window: rows are range-partitioned on the order, numbered inside each
range, and shifted by the row counts of the ranges before them (a table
with one row per range, small enough to broadcast).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cormorant.session import shared_dir


def _range_buckets(df: DataFrame, order: Sequence[Column], buckets: int | None) -> DataFrame:
    """Range-partition on ``order`` and tag rows with their range.

    The per-range counts and the numbering inside each range must see the
    same range for every row, but two separately planned reads of one
    exchange can number its partitions differently.  So the tagged rows are
    checkpointed once to the shared checkpoint folder and both passes read
    that copy; it also survives lost executors.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    shared_dir(df.sparkSession)
    tagged = df.repartitionByRange(n, *order).withColumn("__bucket", F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def _bucket_offsets(ranged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    per = ranged.groupBy("__bucket").agg(*[s.alias(k) for k, s in sums.items()])
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per.select("__bucket", *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"__off_{k}")
                                    for k in sums])


def global_row_number(df: DataFrame, order: Sequence[Column], name: str,
                      buckets: int | None = None, start: int = 1) -> DataFrame:
    """Number rows 1..n (or from ``start``) in a total order, at scale.

    ``order`` must be a total order (add a unique tie-breaker), otherwise
    tied rows get an arbitrary but consecutive numbering.
    """
    ranged = _range_buckets(df, order, buckets)
    offsets = _bucket_offsets(ranged, {"n": F.count(F.lit(1))})
    w = Window.partitionBy("__bucket").orderBy(*order)
    return (ranged.withColumn("__local_rn", F.row_number().over(w))
                  .join(F.broadcast(offsets), "__bucket")
                  .withColumn(name, (F.col("__off_n") + F.col("__local_rn") + F.lit(start - 1)).cast("bigint"))
                  .drop("__bucket", "__local_rn", "__off_n"))


def global_running_sums(df: DataFrame, order: Sequence[Column], values: dict[str, Column],
                        buckets: int | None = None, inclusive: bool = False) -> DataFrame:
    """Running sums of ``values`` over a total order, at scale.

    Adds ``<name>`` columns holding the sum over all earlier rows (and the
    row itself when ``inclusive``).
    """
    ranged = _range_buckets(df.withColumns(values), order, buckets)
    offsets = _bucket_offsets(ranged, {k: F.sum(k) for k in values})
    frame = (Window.partitionBy("__bucket").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = ranged.withColumns({f"__loc_{k}": F.coalesce(F.sum(k).over(frame), F.lit(0))
                                for k in values})
    out = local.join(F.broadcast(offsets), "__bucket")
    out = out.withColumns({k: F.col(f"__off_{k}") + F.col(f"__loc_{k}") for k in values})
    return out.drop("__bucket", *[f"__loc_{k}" for k in values], *[f"__off_{k}" for k in values])


def dense_ids(df: DataFrame, key: str, name: str = "idx", buckets: int | None = None) -> DataFrame:
    """Map the distinct values of ``key`` to 0, 1, 2, ... in ascending key order.

    Returns one row per distinct non-null key: ``key``, ``name`` (int).
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    out = global_row_number(keys, [F.col(key).asc()], "__pos", buckets=buckets, start=0)
    return out.select(key, F.col("__pos").cast("int").alias(name))


def date_gaps(df: DataFrame, date_col: str, by: Iterable[str] = (),
              out: str = "gap_days") -> DataFrame:
    """Days since the previous row of the same ``by`` group (null for the first)."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy(date_col) if by else Window.orderBy(date_col)
    return df.withColumn(out, F.datediff(F.col(date_col), F.lag(date_col, 1).over(w)))


def add_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Unique, increasing 64-bit ids with gaps; values depend on partitioning."""
    return df.withColumn(name, F.monotonically_increasing_id())


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Total order; pass a unique tie-breaker last for a stable result."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows under ``order`` (planned as a top-k, no full sort).

    With ``rank_col``, the rows are numbered 1..k in that order.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_sums_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], values: dict[str, Column],
                        inclusive: bool = True, buckets: int | None = None) -> DataFrame:
    """Running sums of ``values`` inside each ``by`` group, skew-safe.

    Equivalent to ``sum(v).over(partitionBy(by).orderBy(order))`` but a
    group holding a large share of the rows is spread over many range
    buckets: the sums run over the global order (by, order), and each
    group's offset (the total of all groups before it) is subtracted.
    """
    by_cols = [F.col(b).asc() for b in by]
    run = global_running_sums(df, by_cols + list(order), values, buckets, inclusive)
    if not by:
        return run
    totals = df.groupBy(*by).agg(*[F.sum(v).alias(k) for k, v in values.items()])
    offsets = global_running_sums(totals, by_cols, {f"__g_{k}": F.col(k) for k in values}, buckets, False)
    offsets = offsets.select(*[F.col(b).alias(f"__by_{b}") for b in by], *[F.col(f"__g_{k}") for k in values])
    same = F.lit(True)
    for b in by:
        same = same & F.col(b).eqNullSafe(F.col(f"__by_{b}"))
    out = run.join(offsets, same, "left").drop(*[f"__by_{b}" for b in by])
    return out.withColumns({k: F.col(k) - F.coalesce(F.col(f"__g_{k}"), F.lit(0)) for k in values}).drop(
        *[f"__g_{k}" for k in values])


def row_number_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str,
                      buckets: int | None = None) -> DataFrame:
    """``row_number`` inside each ``by`` group (from 1), skew-safe like :func:`running_sums_within`."""
    out = running_sums_within(df, by, order, {name: F.lit(1)}, True, buckets)
    return out.withColumn(name, F.col(name).cast("bigint"))


def last_value_within(df: DataFrame, by: str, order: Sequence[Column], value: str, name: str,
                      buckets: int | None = None) -> DataFrame:
    """The last non-null ``value`` among the earlier rows of the same ``by`` group, skew-safe.

    The window runs over ranges of the global order (by, order), so a group that
    holds a large share of the rows is spread over many of them, and each range
    takes over the last value of those before it.
    """
    order = [F.col(by), *order]
    seen = F.when(F.col(value).isNotNull(), F.struct(F.col(by).alias("by"), F.col(value).alias("value")))
    ranged = _range_buckets(df.withColumn("__seen", seen), order, buckets)
    ends = ranged.groupBy("__bucket").agg(
        F.max(F.when(F.col("__seen").isNotNull(), F.struct(*order, F.col("__seen"))))["__seen"].alias("__end"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("__bucket", F.last("__end", ignorenulls=True).over(before).alias("__carried"))
    within = Window.partitionBy("__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.last("__seen", ignorenulls=True).over(within))
    last = F.coalesce("__local", "__carried")
    return (local.join(F.broadcast(ends), "__bucket").withColumn(name, F.when(last["by"] == F.col(by), last["value"]))
            .drop("__bucket", "__seen", "__local", "__carried"))
