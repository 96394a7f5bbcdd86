"""Joins.

Joins are stated logically; Spark picks hash, sort-merge or broadcast
execution and adaptive execution re-plans at runtime.  A broadcast is
forced only through :func:`bounded_broadcast`, which first proves the side
is small with a bounded count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items that are listed in one row, about, and pairs that one task makes, about.
PART_ITEMS, TASK_PAIRS = 1_000, 5_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only when the table has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the
    table is returned unhinted, and the join falls back to a shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_inner(left: DataFrame, right: DataFrame, key_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Inner equi-join on differently named keys."""
    cond = None
    for lk, rk in key_pairs:
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return left.join(right, cond, "inner")


def join_lookups(fact: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[tuple[str, str]]]]) -> DataFrame:
    """Chain left joins of lookup tables onto a fact table.

    Each lookup is ``(dim, [(fact_col, dim_col), ...])``; the dimension key
    columns are dropped after the join, so the fact's copy is kept.  A
    lookup whose key is unique never multiplies fact rows.
    """
    out = fact
    for i, (dim, keys) in enumerate(lookups):
        renamed = dim.select(*[F.col(c).alias(f"__k{i}_{c}") if c in dict((d, f) for f, d in keys)
                               else F.col(c) for c in dim.columns])
        cond = None
        for fcol, dcol in keys:
            c = out[fcol] == renamed[f"__k{i}_{dcol}"]
            cond = c if cond is None else cond & c
        out = out.join(renamed, cond, "left").drop(*[f"__k{i}_{d}" for _, d in keys])
    return out


def reject_unmatched(df: DataFrame, valid: DataFrame, key: Column | str, valid_key: str,
                     code_col: str = "code", count_col: str = "rejected_rows") -> tuple[DataFrame, DataFrame]:
    """Rows with no match in a table of valid keys, and a summary per key.

    Returns ``(rejected_rows, per_code)``.  Null keys are neither matched
    nor rejected.  The anti join keeps the big side in place; the valid
    side is de-duplicated first so it is as small as it can be.
    """
    k = F.col(key) if isinstance(key, str) else key
    probe = df.withColumn("__code", k).where(F.col("__code").isNotNull())
    keys = valid.select(F.col(valid_key).alias("__code")).distinct()
    rejected = probe.join(keys, "__code", "left_anti")
    per_code = rejected.groupBy(F.col("__code").alias(code_col)).agg(F.count(F.lit(1)).alias(count_col))
    return rejected.drop("__code"), per_code


def join_prior_period(df: DataFrame, ref: DataFrame, keys: Sequence[tuple[str, str]],
                      period_col: str, ref_period_col: str, offset: int = 1) -> DataFrame:
    """Left join each row to the reference row of exactly ``offset`` periods earlier."""
    r = ref.select(*[F.col(c).alias(f"__r_{c}") for c in ref.columns])
    cond = r[f"__r_{ref_period_col}"] == df[period_col] - F.lit(offset)
    for lk, rk in keys:
        cond = cond & (df[lk] == r[f"__r_{rk}"])
    out = df.join(r, cond, "left")
    drop = [f"__r_{rk}" for _, rk in keys] + [f"__r_{ref_period_col}"]
    out = out.drop(*drop)
    return out.toDF(*[c[4:] if c.startswith("__r_") else c for c in out.columns])


def match_counts(left: DataFrame, right: DataFrame, left_keys: Sequence[Column],
                 right_keys: Sequence[Column]) -> DataFrame:
    """Per left row, the number of matching right rows, without the fan-out.

    The right side is reduced to one row per key with its count, so the
    join output never exceeds the left row count.  Returns the left rows
    with ``__m`` (0 when unmatched).
    """
    names = [f"__jk{i}" for i in range(len(left_keys))]
    counts = (right.select(*[k.alias(n) for k, n in zip(right_keys, names)])
                   .groupBy(*names).agg(F.count(F.lit(1)).alias("__m")))
    probe = left.select("*", *[k.alias(n) for k, n in zip(left_keys, names)])
    return (probe.join(counts, names, "left")
                 .withColumn("__m", F.coalesce(F.col("__m"), F.lit(0)))
                 .drop(*names))


def join_quality(left: DataFrame, right: DataFrame,
                 key_sets: dict[str, tuple[Sequence[Column], Sequence[Column]]]) -> DataFrame:
    """Compare candidate join keys by unmatched left rows and joined row count.

    For each named key set, ``unmatched_rows`` counts left rows with no
    match and ``joined_rows`` is the row count of the left join
    (sum of max(m, 1)).  Wrong precision shows as unmatched rows, too few
    keys as a fan-out.
    """
    parts = []
    for name, (lk, rk) in key_sets.items():
        m = match_counts(left, right, lk, rk)
        parts.append(m.agg(F.count_if(F.col("__m") == 0).alias("unmatched_rows"),
                           F.sum(F.greatest(F.col("__m"), F.lit(1))).cast("bigint").alias("joined_rows"))
                      .select(F.lit(name).alias("key_set"), "unmatched_rows", "joined_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def complete_pairs(df: DataFrame, user: str, item: str, measure: str, fill=0,
                   out_col: str | None = None) -> DataFrame:
    """Expand to every user x item pair, filling missing measures with ``fill``.

    The output is users * items rows by definition, but only rows of ``df`` and
    one row per user and part of the item list are shuffled.  Each of
    these looks up which items of its part the user has, and makes
    the pairs with all others.
    """
    df = df.select(user, item, F.col(measure).alias("__v"))
    users = df.select(user).where(F.col(user).isNotNull()).distinct()
    items = df.select(item).where(F.col(item).isNotNull()).distinct()
    n_items = items.count()
    parts = -(-n_items // PART_ITEMS)
    part = F.pmod(F.xxhash64(item), F.lit(max(parts, 1))).alias("__part")
    listed = bounded_broadcast(items.groupBy(part).agg(F.collect_list(item).alias("__items")), 5_000_000 // PART_ITEMS)
    own = (df.where(F.col(user).isNotNull() & F.col(item).isNotNull())
             .groupBy(user, part).agg(F.collect_set(item).alias("__own")))
    tasks = max(-(-users.count() * n_items // TASK_PAIRS), 1)
    grid = users.crossJoin(df.sparkSession.range(parts).select(F.col("id").alias("__part"))).repartition(tasks, user, "__part")
    pairs = grid.join(own, [user, "__part"], "left").join(listed, "__part").select(user, "__own", F.explode("__items").alias(item))
    missing = pairs.where(F.col("__own").isNull() | ~F.array_contains("__own", F.col(item))).select(
        user, item, F.lit(None).cast(df.schema["__v"].dataType).alias("__v"))
    return (df.where(F.col(user).isNotNull() & F.col(item).isNotNull()).unionAll(missing)
              .select(user, item, F.coalesce(F.col("__v"), F.lit(fill)).alias(out_col or measure)))


def align_predictions(actual: DataFrame, predicted: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Pair actual and predicted rows by composite key (inner join)."""
    return actual.join(predicted, list(keys), "inner")


def join_rounded_keys(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]], scale: int = 5,
                      how: str = "left") -> DataFrame:
    """Join on coordinates: left values rounded to ``scale`` places (half up), right text trimmed and read as doubles."""
    cond = None
    for lk, rk in keys:
        c = F.round(left[lk], scale) == F.trim(right[rk]).try_cast("double")
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)
