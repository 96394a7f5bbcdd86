import random
from collections import Counter

import numpy as np

from cormorant.llm.string_tiling import benchmark_matches, document_benchmark_tiles, drop_benchmark_matches, greedy_tiles
from tests.llm.texts import SCHEMA, WORDS, odd_documents


def plain_tiles(text, item, run):
    """Repeatedly search all pairs of places for the longest free match."""
    text_free, item_free, covered = [True] * len(text), [True] * len(item), []
    while True:
        best = (run - 1, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while (a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n]
                       and text_free[a + n] and item_free[b + n]):
                    n += 1
                if n > best[0]:
                    best = (n, a, b)
        n, a, b = best
        if n < run:
            return sorted(covered)
        covered.append((a, b, n))
        text_free[a:a + n] = item_free[b:b + n] = [False] * n


def test_tiles_match_a_plain_search():
    rng = random.Random(1)
    for _ in range(150):
        item = [rng.randrange(4) for _ in range(rng.randrange(20))]
        text = [rng.randrange(4) for _ in range(rng.randrange(30))]
        got = greedy_tiles(np.array(text, dtype=np.uint64), np.array(item, dtype=np.uint64), 3)
        assert sorted(got) == plain_tiles(text, item, 3)


def test_reordered_passages_are_found(spark):
    rng = random.Random(2)
    items = [[rng.choice(WORDS) + str(rng.randrange(999)) for _ in range(40)] for _ in range(5)]
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)] + [(7, None), (8, ""), (9, "two words"), (None, "a b c d e f")],
        "item_id bigint, text string").selectExpr("*", "1 AS doc_id")
    moved = items[0][20:] + ["x"] + items[0][:20]
    rows = odd_documents(12)[:40] + [
        (1001, "Before. " + ", ".join(moved).upper(), "en", "s", 0),
        (1002, " ".join(items[1][:31]), "en", "s", 0), (1003, " ".join(items[1][:32]), "en", "s", 0),
        (1004, " ".join(items[2] + items[3]), "en", "s", 0), (1004, " ".join(items[2] + items[3]), "en", "s", 0),
        (1005, " ".join(w for pair in zip(items[4][::4], items[4][1::4]) for w in pair), "en", "s", 0),
        (None, "so a b c d e f", "en", "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS item_id")
    got = benchmark_matches(docs, benchmark).collect()
    assert Counter((r.doc_id, r.item_id, r.covered_words, r.tiles) for r in got) == Counter({
        (1001, 0, 40, 2): 1, (1003, 1, 32, 1): 1, (1004, 2, 40, 1): 2, (1004, 3, 40, 1): 2, (None, None, 6, 1): 1})
    kept = drop_benchmark_matches(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) - 5
    assert benchmark_matches(docs, benchmark.limit(0)).count() == benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_whole_table(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    items = {r.item_id: r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()}
    got = {(r.doc_id, r.item_id) for r in document_benchmark_tiles(spark, small_dir).collect()}
    assert got and {(d, i) for d, t in docs.items() for i, x in items.items() if x in t} <= got
