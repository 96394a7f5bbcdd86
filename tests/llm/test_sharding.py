import random
import zlib
from collections import defaultdict

import pytest

from cormorant.llm.sharding import best_fit_decreasing, document_shards, pack_into, shard_documents
from tests.llm.texts import SCHEMA, odd_documents


def plain_best_fit(sizes, capacity):
    rooms, out = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(room, b) for b, room in enumerate(rooms) if room >= sizes[i]]
        at = min(fits)[1] if fits else len(rooms)
        if not fits:
            rooms.append(capacity)
        rooms[at] -= sizes[i]
        out[i] = at
    return out


def test_tree_packs_like_a_plain_search():
    rng = random.Random(4)
    for _ in range(40):
        sizes = [rng.randrange(1, 50) for _ in range(rng.randrange(80))]
        assert best_fit_decreasing(sizes, 60) == plain_best_fit(sizes, 60)
    with pytest.raises(ValueError):
        best_fit_decreasing([5], 4)
    assert pack_into([], 3) == []
    assert sorted(pack_into([9, 1, 1, 1], 2)) == [0, 1, 1, 1]


def check(rows, got, shards):
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    places, homes, sizes = defaultdict(list), defaultdict(set), [0] * shards
    for r in got:
        places[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
        sizes[r.shard] += r.size
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert all(len(h) == 1 for h in homes.values())
    return sizes


def test_odd_rows(spark):
    rows = odd_documents(3)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS shard", "2 AS row", "3 AS size")
    check(rows, shard_documents(docs, shards=3, parcels=16).collect(), 3)
    capped = shard_documents(docs, capacity=12_000, parcels=64).collect()
    assert max(check(rows, capped, len(rows))) <= 12_000
    assert shard_documents(docs.limit(0), shards=3).count() == 0


def test_many_shards_of_small_groups(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat(id, repeat('x', 94 - length(id))) AS text")
    for parcels in (4096, 64):  # 95 bytes a row, 70 rows a shard: 429 shards at least
        sizes = [r.bytes for r in shard_documents(docs, capacity=6650, parcels=parcels).groupBy("shard").agg(
            {"size": "sum"}).toDF("shard", "bytes").collect()]
        assert sum(sizes) == 30_000 * 95 and max(sizes) <= 6650 and len(sizes) <= 1.03 * 429


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = document_shards(spark, folder).collect()
    sizes = check(rows, got, 8)
    assert max(sizes) < 1.01 * min(sizes)
    assert {(r.law, r.grown_shard) for r in got} == {("bytes", None)}
