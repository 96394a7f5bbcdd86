"""Projections, filters and predicates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, keep: Iterable[str] | None = None,
                    drop: Iterable[str] | None = None,
                    copy: Mapping[str, str] | None = None) -> DataFrame:
    """Keep, copy (``{new: source}``) or drop columns in one projection."""
    if copy:
        df = df.withColumns({new: F.col(src) for new, src in copy.items()})
    if keep is not None:
        df = df.select(*keep, *(list(copy) if copy else []))
    if drop:
        df = df.drop(*drop)
    return df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert columns; text that does not parse becomes null.

    Integers are read through double so that '1.0' becomes 1 while
    '1.5' still becomes null.
    """
    out = {}
    for name, t in types.items():
        c = F.col(name)
        if t in ("int", "integer", "bigint", "long", "smallint"):
            d = c.try_cast("double")
            out[name] = F.when(d == F.floor(d), d.try_cast(t))
        else:
            out[name] = c.try_cast(t)
    return df.withColumns(out)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where the predicate is true; null drops the row."""
    return df.where(predicate)


def filter_by_length(df: DataFrame, col: str, lo: int = 0, hi: int = 20) -> DataFrame:
    """Keep strings whose length is strictly between ``lo`` and ``hi``."""
    n = F.length(F.col(col))
    return df.where((n > lo) & (n < hi))


def exclude_substring(df: DataFrame, col: str, text: str) -> DataFrame:
    """Remove rows containing ``text``; null rows are removed too."""
    return df.where(~F.col(col).contains(text))


def exclude_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Remove listed values but keep nulls."""
    c = F.col(col)
    return df.where(c.isNull() | ~c.isin(list(values)))


def drop_missing(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Remove rows with a null in the chosen columns (all columns by default)."""
    cols = list(subset) if subset is not None else df.columns
    if not cols:
        return df
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def scalar_stats(df: DataFrame, **aggs: Column) -> Column:
    """Global aggregates of ``df`` as one struct-valued scalar subquery.

    The subquery runs once and its value is inlined into the outer plan,
    so attaching global statistics needs no join at all.
    """
    return df.select(F.struct(*[a.alias(k) for k, a in aggs.items()])).scalar()


def filter_outliers(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """Keep rows whose value is strictly inside mean +/- k sample SDs.

    The statistics are one global aggregate, inlined as a scalar subquery,
    so the filter itself is a plain predicate on the scan.
    """
    c = F.col(col)
    st = scalar_stats(df, m=F.avg(c), s=F.stddev_samp(c))
    lo = st["m"] - F.lit(k) * st["s"]
    hi = st["m"] + F.lit(k) * st["s"]
    return df.where(c.isNotNull() & (c > lo) & (c < hi))


def drop_sparse_columns(df: DataFrame, threshold: float = 0.6) -> tuple[DataFrame, DataFrame]:
    """Drop columns whose null share is strictly above ``threshold``.

    Returns ``(profile, table)``: the per-column null shares with a
    ``dropped`` flag, and the table without the dropped columns.  One
    aggregate computes every share; only that bounded row reaches the
    driver, to fix the output schema.  An empty input drops nothing.
    """
    from cormorant.operators.profile import missing_profile
    prof = missing_profile(df).select(
        "column_name", "null_share",
        F.coalesce(F.col("null_share") > F.lit(threshold), F.lit(False)).alias("dropped"))
    dropped = {r["column_name"] for r in prof.where("dropped").select("column_name").collect()}
    kept = [c for c in df.columns if c not in dropped]
    return prof, df.select(*kept)
