"""String, date, numeric and conditional column transforms.

Statistics a transform needs (min, max, mean) are computed in one global
aggregate and inlined as a scalar subquery; an optional ``stats`` struct
column lets training statistics be applied to other rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cormorant.operators.clean import scalar_stats


def lowercase_column(df: DataFrame, col: str, out: str) -> DataFrame:
    """Replace a column with a renamed lower-case copy."""
    return df.withColumn(out, F.lower(F.col(col))).drop(col) if out != col else df.withColumn(col, F.lower(F.col(col)))


def name_tokens(c: Column) -> Column:
    """Split on runs of white space without trimming (edge blanks give empty tokens)."""
    return F.split(c, r"\s+", -1)


def split_names(df: DataFrame, col: str, first: str = "first_name", last: str = "last_name") -> DataFrame:
    """First and last white-space token of a name."""
    toks = name_tokens(F.col(col))
    return df.withColumns({first: F.get(toks, 0), last: F.try_element_at(toks, F.lit(-1))})


def join_name_parts(df: DataFrame, col: str, out: str = "first_and_middle_name", drop_last: bool = True) -> DataFrame:
    """Join name tokens with single spaces, without the last token by default."""
    toks = name_tokens(F.col(col))
    if drop_last:
        toks = F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0)))
    return df.withColumn(out, F.array_join(toks, " "))


def pattern_flag(df: DataFrame, col: str, yes: str, no: str, out: str) -> DataFrame:
    """1 when ``col`` matches the LIKE pattern ``yes``, else 0 when it matches ``no``, else null."""
    c = F.col(col)
    return df.withColumn(out, F.when(c.like(yes), F.lit(1)).when(c.like(no), F.lit(0)).cast("int"))


def assign_by_rules(df: DataFrame, out: str, rules: Sequence[tuple[Column, Column]],
                    default: Column | None = None) -> DataFrame:
    """Ordered CASE rules: the first true condition gives the value; null without a default."""
    expr = None
    for cond, value in rules:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is not None:
        expr = expr.otherwise(default)
    return df.withColumn(out, expr)


def date_features(df: DataFrame, col: str, prefix: str | None = None) -> DataFrame:
    """Year and weekday (Sunday = 1 ... Saturday = 7) of a date column."""
    p = prefix or col
    d = F.col(col)
    return df.withColumns({f"{p}_year": F.year(d), f"{p}_day_of_week": F.dayofweek(d)})


def convert_units(df: DataFrame, col: str, out: str, factor: float, scale: int = 0, drop_source: bool = True) -> DataFrame:
    """Multiply by ``factor`` and round half up to ``scale`` places, as a double."""
    res = df.withColumn(out, F.round(F.col(col) * F.lit(factor), scale).cast("double"))
    return res.drop(col) if drop_source and out != col else res


def threshold_label(df: DataFrame, col: str, threshold: float, out: str = "label") -> DataFrame:
    """1 when the value is at least ``threshold``, else 0; null stays null."""
    return df.withColumn(out, (F.col(col) >= F.lit(threshold)).cast("int"))


def min_max_scale(df: DataFrame, cols: Iterable[str], prefix: str = "scaled_") -> DataFrame:
    """Add ``scaled_<c>`` = (x - min) / (max - min); null when x is null or max equals min."""
    cols = list(cols)
    aggs = {}
    for c in cols:
        aggs[f"{c}__lo"] = F.min(F.col(c).cast("double"))
        aggs[f"{c}__hi"] = F.max(F.col(c).cast("double"))
    st = scalar_stats(df, **aggs)
    return df.withColumns({
        f"{prefix}{c}": F.try_divide(F.col(c).cast("double") - st[f"{c}__lo"], st[f"{c}__hi"] - st[f"{c}__lo"])
        for c in cols})


def percent_scale(df: DataFrame, col: str, out: str) -> DataFrame:
    """Min-max scale to a whole percentage (multiply by 100, then round half up)."""
    scaled = min_max_scale(df, [col], prefix="__pct_")
    return scaled.withColumn(out, F.round(F.lit(100.0) * F.col(f"__pct_{col}")).cast("int")).drop(f"__pct_{col}")


def reflect_log(df: DataFrame, col: str, reflected: str, out: str, reflect: bool = True) -> DataFrame:
    """Correct left skew: reflect as max + 1 - x, then take 1 / ln of it.

    The maximum reflects to 1, whose 1 / ln is null.  ``reflect=False``
    takes 1 / ln(x) of the original value instead.
    """
    mx = scalar_stats(df, mx=F.max(F.col(col)))["mx"]
    res = df.withColumn(reflected, (mx + F.lit(1) - F.col(col)))
    base = F.col(reflected) if reflect else F.col(col)
    return res.withColumn(out, F.try_divide(F.lit(1.0), F.ln(base.cast("double"))))


def impute_mean(df: DataFrame, cols: Iterable[str], suffix: str = "") -> DataFrame:
    """Replace nulls with the column mean (as a double, never truncated)."""
    cols = list(cols)
    st = scalar_stats(df, **{f"{c}__mean": F.avg(F.col(c).cast("double")) for c in cols})
    return df.withColumns({f"{c}{suffix}": F.coalesce(F.col(c).cast("double"), st[f"{c}__mean"]) for c in cols})


def fill_constant(df: DataFrame, value, cols: Iterable[str]) -> DataFrame:
    """Replace nulls in the chosen columns with a sentinel value."""
    return df.fillna(value, subset=list(cols))
