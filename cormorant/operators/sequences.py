"""Operators over many ordered sequences stored as rows.

A sequence is the set of rows sharing the ``by`` columns; order is always
an explicit column.  Every operator is an aggregate, a join or a window
over all sequences at once.  None emits all pairs of rows of a sequence:
pairwise questions are answered with running aggregates or with joins on
distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cormorant.operators.ordering import global_row_number, row_number_within, running_sums_within


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def first_unique(df: DataFrame, by: Sequence[str], order: Sequence, col: str, out: str) -> DataFrame:
    """Earliest value that occurs exactly once in each sequence; null if none.

    Two aggregates: per (sequence, value) the count and earliest position,
    then per sequence the earliest position among the values seen once.
    """
    order = _cols(order)
    key = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], F.col(col).alias("__v"))
    per = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("__n"), F.min(key).alias("__first"))
    best = per.groupBy(*by).agg(F.min(F.when(F.col("__n") == 1, F.col("__first"))).alias("__b"))
    return best.select(*by, F.col("__b.__v").alias(out))


def count_pairs(df: DataFrame, by: Sequence[str], col: str, out: str = "pairs") -> DataFrame:
    """Complete pairs of equal values per sequence: sum of floor(count / 2)."""
    per = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("__n"))
    return per.groupBy(*by).agg(F.sum(F.floor(F.col("__n") / 2)).cast("bigint").alias(out))


def validate_nesting(df: DataFrame, by: Sequence[str], order: Sequence, kind: str, is_open: str,
                     keys: DataFrame | None = None, out: str = "balanced") -> DataFrame:
    """Whether each sequence of open/close tokens nests properly.

    ``kind`` names the bracket kind of a token and ``is_open`` whether it
    opens.  Depth is a running +/-1 sum, which must never go negative and
    must end at 0.  A closer at depth d must match the opener immediately
    before it among the tokens at depth d (its level); those level
    neighbours are found by numbering rows in the order (sequence, level,
    position) and joining each closer to the row numbered one less.
    ``keys`` (optional) lists sequences to report even when they have no
    rows (an empty sequence is balanced).
    """
    order = _cols(order)
    delta = F.when(F.col(is_open), F.lit(1)).otherwise(F.lit(-1))
    d = running_sums_within(df, by, order, {"__depth": delta}, inclusive=True)
    d = d.withColumn("__level", F.when(F.col(is_open), F.col("__depth")).otherwise(F.col("__depth") + 1))
    numbered = global_row_number(d, [*[F.col(b).asc() for b in by], F.col("__level").asc(), *order], "__rn")
    prev = numbered.select(*[F.col(b).alias(f"__p_{b}") for b in by], F.col("__level").alias("__p_level"),
                           F.col(kind).alias("__p_kind"), F.col(is_open).alias("__p_open"),
                           (F.col("__rn") + 1).alias("__rn"))
    closers = numbered.where(~F.col(is_open)).join(prev, "__rn", "left")
    same = F.lit(True)
    for b in by:
        same = same & (F.col(f"__p_{b}") == F.col(b))
    ok = (same & (F.col("__p_level") == F.col("__level")) & F.col("__p_open")
          & (F.col("__p_kind") == F.col(kind)))
    bad_close = closers.groupBy(*by).agg(F.count_if(~F.coalesce(ok, F.lit(False))).alias("__bad"))
    final = d.groupBy(*by).agg(F.min("__depth").alias("__min"),
                               F.max_by("__depth", F.struct(*order)).alias("__last"))
    res = final.join(bad_close, list(by), "left").select(
        *by, ((F.col("__min") >= 0) & (F.col("__last") == 0) & (F.coalesce(F.col("__bad"), F.lit(0)) == 0))
        .alias(out))
    if keys is not None:
        res = keys.select(*by).distinct().join(res, list(by), "left").select(
            *by, F.coalesce(F.col(out), F.lit(True)).alias(out))
    return res


def rank_lookup(values: DataFrame, probes: DataFrame, by: Sequence[str], value_col: str, probe_col: str,
                out: str = "rank") -> DataFrame:
    """For each probe, the number of reference values in its group strictly below it.

    That is the probe's 0-based insertion position among the sorted
    references.  References and probes are stacked and a running count of
    references is taken in value order, probes first on ties; no theta
    join.  Probes keep all their columns.
    """
    refs = values.select(*by, F.col(value_col).alias("__v"), F.lit(1).alias("__ref"))
    asked = probes.select(*by, F.col(probe_col).alias("__v"), F.lit(0).alias("__ref"),
                          F.struct(*probes.columns).alias("__row"))
    both = refs.unionByName(asked, allowMissingColumns=True).where(F.col("__v").isNotNull())
    run = running_sums_within(both, by, [F.col("__v").asc(), F.col("__ref").asc()], {out: F.col("__ref")},
                              inclusive=False)
    return run.where(F.col("__ref") == 0).select("__row.*", F.col(out).cast("bigint").alias(out))


def match_pair_sum(df: DataFrame, by: Sequence[str], pos: str, col: str, target: int | float,
                   first: str = "first_pos", second: str = "second_pos") -> DataFrame:
    """First pair of rows whose values add up to ``target``: smallest second, then latest first.

    Each row both offers its value and looks for ``target - value``; within
    one (sequence, value) partition the latest offer before a search is a
    running max.  Linear in rows: no pair is materialized.
    """
    offers = df.select(*by, F.col(col).alias("__key"), F.col(pos).alias("__pos"), F.lit(1).alias("__kind"))
    wants = df.select(*by, (F.lit(target) - F.col(col)).alias("__key"), F.col(pos).alias("__pos"),
                      F.lit(0).alias("__kind"))
    both = offers.unionByName(wants).where(F.col("__key").isNotNull())
    w = (Window.partitionBy(*by, "__key").orderBy("__pos", "__kind")
         .rowsBetween(Window.unboundedPreceding, -1))
    found = both.withColumn("__i", F.max(F.when(F.col("__kind") == 1, F.col("__pos"))).over(w))
    hits = found.where((F.col("__kind") == 0) & F.col("__i").isNotNull())
    best = hits.groupBy(*by).agg(F.min(F.struct(F.col("__pos").alias("j"), (-F.col("__i")).alias("ni"))).alias("__b"))
    return best.select(*by, (-F.col("__b.ni")).cast("bigint").alias(first), F.col("__b.j").cast("bigint").alias(second))


def match_zero_triples(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Distinct value triples a <= b <= c with a + b + c = 0 from three different rows.

    Works on distinct values with their multiplicities (the join is over
    value pairs of a sequence, not row pairs), then checks that a value
    used twice or three times occurs that often.
    """
    vc = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("__n"))
    a = vc.select(*by, F.col(col).alias("a"), F.col("__n").alias("na"))
    b = vc.select(*by, F.col(col).alias("b"), F.col("__n").alias("nb"))
    c = vc.select(*by, F.col(col).alias("c"), F.col("__n").alias("nc"))
    ab = a.join(b, list(by)).where(F.col("a") <= F.col("b")).withColumn("c", -(F.col("a") + F.col("b")))
    abc = ab.join(c, [*by, "c"]).where(F.col("b") <= F.col("c"))
    need_ok = (F.when((F.col("a") == F.col("b")) & (F.col("b") == F.col("c")), F.col("na") >= 3)
                .when(F.col("a") == F.col("b"), F.col("na") >= 2)
                .when(F.col("b") == F.col("c"), F.col("nb") >= 2)
                .otherwise(F.lit(True)))
    return abc.where(need_ok).select(*by, "a", "b", "c")


def itemset_counts(baskets: DataFrame, by: Sequence[str], item: str, max_size: int = 2,
                   all_keys: DataFrame | None = None) -> DataFrame:
    """Support of every itemset of size 0..``max_size`` (1 or 2) found in some basket.

    A basket is the set of distinct items of a ``by`` group.  The empty
    set's support is the number of baskets (``all_keys`` supplies baskets
    that have no items).  Pairs are formed inside each basket only.
    """
    items = baskets.select(*by, item).where(F.col(item).isNotNull()).distinct()
    n_baskets = (all_keys if all_keys is not None else baskets).select(*by).distinct().select(F.count(F.lit(1)))
    parts = [n_baskets.select(F.array().cast("array<string>").alias("items"), F.lit(0).alias("size"),
                              F.col("count(1)").cast("bigint").alias("support"))]
    if max_size >= 1:
        parts.append(items.groupBy(item).agg(F.count(F.lit(1)).alias("support"))
                     .select(F.array(F.col(item)).alias("items"), F.lit(1).alias("size"), "support"))
    if max_size >= 2:
        x = items.select(*by, F.col(item).alias("__x"))
        y = items.select(*by, F.col(item).alias("__y"))
        pairs = x.join(y, list(by)).where(F.col("__x") < F.col("__y"))
        parts.append(pairs.groupBy("__x", "__y").agg(F.count(F.lit(1)).alias("support"))
                     .select(F.array("__x", "__y").alias("items"), F.lit(2).alias("size"), "support"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("size", F.col("size").cast("int"))


def best_gain(df: DataFrame, by: Sequence[str], order: Sequence, price: str, out: str = "best_gain") -> DataFrame:
    """Largest rise from an earlier to a later value per sequence; 0 if it never rises."""
    order = _cols(order)
    d = df.where(F.col(price).isNotNull())
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (d.withColumn("__low", F.min(price).over(w))
             .groupBy(*by).agg(F.greatest(F.max(F.col(price) - F.col("__low")), F.lit(0)).cast("double").alias(out)))


def peak_interval_load(df: DataFrame, by: Sequence[str], lo: str, hi: str, weight: Column | None = None,
                       point_step=1, peak_col: str = "peak", at_col: str = "peak_at") -> DataFrame:
    """Highest total weight of overlapping inclusive intervals per group, and the first point reaching it.

    Emits +w at ``lo`` and -w just after ``hi``, sums per point and takes a
    running sum (skew-safe) in point order.  Intervals with hi < lo count
    nowhere.  The peak is floored at 0.
    """
    w = weight if weight is not None else F.lit(1)
    valid = df.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(hi) >= F.col(lo)))
    after = (F.date_add(F.col(hi), point_step) if dict(df.dtypes)[hi] == "date" else F.col(hi) + point_step)
    ev = (valid.select(*by, F.col(lo).alias("__pt"), w.alias("__d"))
          .unionByName(valid.select(*by, after.alias("__pt"), (-w).alias("__d"))))
    per = ev.groupBy(*by, "__pt").agg(F.sum("__d").alias("__d"))
    run = running_sums_within(per, by, [F.col("__pt").asc()], {"__load": F.col("__d")}, inclusive=True)
    best = run.groupBy(*by).agg(F.min(F.struct((-F.col("__load")).alias("nl"), F.col("__pt").alias("pt"))).alias("__b"))
    return best.select(*by, F.greatest(-F.col("__b.nl"), F.lit(0)).cast("bigint").alias(peak_col),
                       F.col("__b.pt").alias(at_col))


def count_overtakes(df: DataFrame, by: Sequence[str], actual: str, sched: str, limit: int = 2,
                    count_col: str = "overtakes", flag_col: str = "too_chaotic", rows_col: str = "flights") -> DataFrame:
    """Pairs that left in a different order than scheduled, per group.

    ``sched`` and ``actual`` are 1-based positions.  A group where some
    row moved up more than ``limit`` places is flagged and its count is
    null.  In any other group a row passes ``limit`` earlier-scheduled rows
    at most, so it is enough to know the ``limit`` latest to leave of those.
    They are kept as running maxima in scheduled order: each one hands the
    smaller value on to the next.  All of it takes one pass over the groups.
    A group with a null key has no pairs.
    """
    earlier = Window.partitionBy(*by).orderBy(sched).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.select(*by, sched, actual, F.col(actual).alias("__left"), F.lit(0).alias("__passed"))
    for _ in range(limit):
        rows = rows.withColumn("__latest", F.max("__left").over(earlier)).withColumns({
            "__passed": F.col("__passed") + F.when(F.col("__latest") > F.col(actual), 1).otherwise(0),
            "__left": F.when(F.col("__left") < F.col("__latest"), F.col("__left")).otherwise(F.col("__latest"))})
    keyed = reduce(and_, [F.col(b).isNotNull() for b in by])
    stats = rows.groupBy(*by).agg(F.count(F.lit(1)).alias(rows_col), F.sum("__passed").alias("__pairs"),
                                  (F.max(F.col(sched) - F.col(actual)) > limit).alias(flag_col))
    return stats.select(*by, rows_col, F.when(~F.col(flag_col), F.when(keyed, F.col("__pairs")).otherwise(0)).alias(count_col),
                        flag_col)


def circular_shift(df: DataFrame, by: Sequence[str], pos: str, k: int) -> DataFrame:
    """Move each row k places right (negative: left) within its group, wrapping round."""
    n = df.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    return (df.join(n, list(by))
              .withColumn(pos, F.pmod(F.col(pos) + F.lit(k), F.col("__n")).cast("bigint"))
              .drop("__n"))


def drop_nth_latest(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int = 1) -> DataFrame:
    """Remove the n-th row of each group in ``order`` (latest first); shorter groups stay whole."""
    numbered = row_number_within(df, by, order, "__rn")
    return numbered.where(F.col("__rn") != n).drop("__rn")


HOURGLASS = [(-1, -1), (-1, 0), (-1, 1), (0, 0), (1, -1), (1, 0), (1, 1)]


def stencil_max(cells: DataFrame, by: Sequence[str], r: str, c: str, value: str,
                offsets: Sequence[tuple[int, int]] = HOURGLASS, out: str = "best_sum") -> DataFrame:
    """Largest stencil sum over complete neighbourhoods of each grid.

    Every cell is sent to each centre whose stencil contains it (one row
    per offset); a centre counts only when all stencil cells exist with
    non-null values.
    """
    offs = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr, dc in offsets])
    sent = (cells.where(F.col(value).isNotNull())
                 .select(*by, r, c, value, F.explode(offs).alias("__o"))
                 .select(*by, (F.col(r) - F.col("__o.dr")).alias("__cr"), (F.col(c) - F.col("__o.dc")).alias("__cc"),
                         F.col(value).alias("__v")))
    centres = sent.groupBy(*by, "__cr", "__cc").agg(F.count(F.lit(1)).alias("__n"), F.sum("__v").alias("__s"))
    return (centres.where(F.col("__n") == len(offsets))
                   .groupBy(*by).agg(F.max("__s").cast("bigint").alias(out)))


def price_history(bars: DataFrame, symbol_col: str, symbols: Sequence | None, period_col: str,
                  start=None, end=None, period: int | None = None) -> DataFrame:
    """A chosen set of symbols' rows (None: all) for an inclusive range, or a trailing ``period`` ending at ``end``."""
    if period is not None:
        if end is None:
            raise ValueError("a trailing period needs an explicit end")
        start = end - period + 1
    cond = F.lit(True) if symbols is None else F.col(symbol_col).isin(list(symbols))
    if start is not None:
        cond = cond & (F.col(period_col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(period_col) <= F.lit(end))
    return bars.where(cond)


def latest_row(df: DataFrame, by: Sequence[str], order: Sequence, cols: Mapping[str, str] | None = None) -> DataFrame:
    """The last row of each group under ``order`` (largest wins), as one aggregate."""
    order = _cols(order)
    keep = [c for c in df.columns if c not in by]
    best = df.groupBy(*by).agg(F.max_by(F.struct(*keep), F.struct(*order)).alias("__b"))
    return best.select(*by, *[F.col(f"__b.{c}").alias((cols or {}).get(c, c)) for c in keep])


def group_by_signature(df: DataFrame, col: str, out: str = "names") -> DataFrame:
    """Group distinct strings written with the same characters (case-sensitive, nothing trimmed).

    The signature is the string's characters sorted by code point; each
    group lists its members in ascending order.
    """
    vals = df.select(col).where(F.col(col).isNotNull()).distinct()
    sig = F.array_join(F.array_sort(F.split(F.col(col), "")), "")
    return (vals.withColumn("signature", sig).groupBy("signature")
                .agg(F.array_sort(F.collect_list(col)).alias(out))
                .withColumn("n", F.size(out).cast("int")))


def latest_bar(bars: DataFrame, by: Sequence[str], ts: str, tie: str | None = None) -> DataFrame:
    """The last row of each symbol by time (ties broken by ``tie``, largest wins)."""
    return latest_row(bars, by, [ts] + ([tie] if tie else []))
