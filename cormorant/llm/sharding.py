"""Shards of near equal size, in which groups of documents stay together.

Groups are packed by best-fit decreasing: largest first, each into the fullest
shard that still has room for it.
"""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.operators.ordering import global_row_number
from cormorant.session import shared_dir

# A balanced search tree (treap) as nested tuples: (key, priority, left, right).


def _split(tree, key):
    """The parts of a tree with keys below ``key`` and with the others."""
    if tree is None:
        return None, None
    at, priority, left, right = tree
    if at < key:
        low, high = _split(right, key)
        return (at, priority, left, low), high
    low, high = _split(left, key)
    return low, (at, priority, high, right)


def _merge(low, high):
    if low is None or high is None:
        return low or high
    if low[1] > high[1]:
        return (*low[:3], _merge(low[3], high))
    return (*high[:2], _merge(low, high[2]), high[3])


def _smallest(tree):
    while tree[2] is not None:
        tree = tree[2]
    return tree[0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, opening a bin only if no open one has room.

    Open bins stand in a balanced tree by the room they have left, so each
    placement takes logarithmic time.
    """
    priorities = random.Random(len(sizes))
    tree, bins, out = None, 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if sizes[i] > capacity:
            raise ValueError(f"a group of {sizes[i]} does not fit into {capacity}")
        fuller, roomy = _split(tree, (sizes[i], -1))
        if roomy is None:
            room, at, bins = capacity, bins, bins + 1
        else:
            room, at = _smallest(roomy)
            _, roomy = _split(roomy, (room, at + 1))
        left = ((room - sizes[i], at), priorities.random(), None, None)
        below, above = _split(_merge(fuller, roomy), left[0])
        tree, out[i] = _merge(_merge(below, left), above), at
    return out


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """Bins of the least capacity with which ``shards`` of them are enough."""
    low, high = max([1, -(-sum(sizes) // shards), *sizes]), max(1, sum(sizes))
    best = [0] * len(sizes)
    while low <= high:
        capacity = (low + high) // 2
        found = best_fit_decreasing(sizes, capacity)
        if max(found, default=0) < shards:
            best, high = found, capacity - 1
        else:
            low = capacity + 1
    return best


def _pack_sections(items: DataFrame, capacity: int) -> DataFrame:
    """The shard of each item (section, item, bytes), each section packed in a task of its own."""

    def pack(part):
        part = part.sort_values("item")
        return part[["section", "item"]].assign(shard=best_fit_decreasing(part["bytes"].tolist(), capacity))

    packed = items.groupBy("section").applyInPandas(pack, "section bigint, item string, shard int").checkpoint()
    used = packed.groupBy("section").agg((F.max("shard") + 1).alias("n")).orderBy("section").collect()
    first = items.sparkSession.createDataFrame(
        [(r.section, n) for r, n in zip(used, accumulate((r.n for r in used), initial=0))], "section bigint, first int")
    return packed.join(F.broadcast(first), "section").select("item", (F.col("shard") + F.col("first")).alias("shard"))


#: With a fixed capacity, parcels per shard, and the shards that are packed in one task.
_PER_SHARD, _SECTION = 64, 256


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None,
                    parcels: int = 4096) -> DataFrame:
    """Assign every document to a shard; equal texts share one.

    Give either ``capacity``, the most bytes a shard may hold (as few shards as
    the packing finds), or ``shards``, their number (sizes as equal as it finds).

    Returns one row per row of ``docs`` (``doc_id`` and ``text``; other columns
    are ignored): doc_id, size (UTF-8 bytes plus 1), text_crc32, shard, and slot,
    the row's place in its shard, gapless from 0.  A null text counts as an empty
    one.  Null and repeated ids are rows like any others.  A group of copies that
    is larger than an equal share makes its shard larger; one over ``capacity``
    is an error.  An empty table gives an empty result.

    Only groups above a ``parcels``-th of all bytes are packed one by one.  The
    rest are first gathered by hash into ``parcels`` parcels, so the packing
    handles at most twice that many items however large the table is.  With a
    ``capacity`` there are at least 64 parcels per shard, so that each stays a
    small part of one, and tables of more than 256 shards are dealt by hash into
    sections of about that size, which are packed in parallel.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give shards or capacity")
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("copy_key"))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    groups = rows.groupBy("copy_key").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    needed = 1 if capacity is None else max(1, -(-total // capacity))
    sections = -(-needed // _SECTION)
    if capacity is not None:
        parcels = max(parcels, _PER_SHARD * -(-needed // sections))
    section = F.pmod(F.xxhash64("copy_key", F.lit("section")), F.lit(sections))
    parcel = F.concat(F.lit("parcel "), section, F.lit(" "), F.pmod(F.xxhash64("copy_key"), F.lit(parcels)))
    large = F.col("bytes") * parcels * sections > total
    items = (groups.groupBy(section.alias("section"), F.when(large, F.col("copy_key")).otherwise(parcel).alias("item"))
             .agg(F.sum("bytes").alias("bytes")))
    spark = docs.sparkSession
    if sections == 1:
        items = items.orderBy("item").collect()
        sizes = [r.bytes for r in items]
        placed = pack_into(sizes, shards) if capacity is None else best_fit_decreasing(sizes, capacity)
        plan = F.broadcast(spark.createDataFrame([(r.item, s) for r, s in zip(items, placed)], "item string, shard int"))
    else:
        plan = _pack_sections(items, capacity)
    alone = plan.where("item NOT LIKE 'parcel %'").select(F.col("item").alias("copy_key"), F.lit(True).alias("alone"))
    placed_rows = (rows.join(alone, "copy_key", "left")
                   .withColumn("item", F.when(F.col("alone"), F.col("copy_key")).otherwise(parcel))
                   .join(plan, "item")
                   .select("doc_id", "size", "text_crc32", "shard", "row"))
    numbered = global_row_number(placed_rows, [F.col("shard"), F.col("row")], "place", start=0)
    counts = placed_rows.groupBy("shard").count().orderBy("shard").collect()
    before = accumulate((r["count"] for r in counts), initial=0)
    offsets = spark.createDataFrame([(r.shard, n) for r, n in zip(counts, before)], "shard int, before bigint")
    return numbered.join(F.broadcast(offsets), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("before")).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` in eight shards of near equal bytes, with copies side by side."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return shard_documents(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
