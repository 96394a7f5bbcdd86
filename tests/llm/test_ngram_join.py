import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cormorant.llm.components import connected_components
from cormorant.llm.ngram_join import document_groups, keep_one_per_group, ngram_sets, signatures, similar_documents
from tests.llm.texts import SCHEMA, WORDS, odd_documents


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def expected(rows, width, percent):
    sets = [shingles(t, width) for _, t, *_ in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 10 * min(len(a), len(b)) >= 7 * max(len(a), len(b)) and (
                    100 * len(a & b) >= percent * len(a | b)):
                group[root(i)] = root(j)
    ids = {}
    for i, (doc_id, *_) in enumerate(rows):
        if doc_id is not None:
            ids[root(i)] = min(doc_id, ids.get(root(i), doc_id))
    return Counter((r[0], len(sets[i]), ids.get(root(i))) for i, r in enumerate(rows))


def test_components(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(400 + i, 401 + i) for i in range(60)]
    label = {v: v for e in edges for v in e}
    for _ in label:
        for u, v in edges:
            label[u] = label[v] = min(label[u], label[v])
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {v: c for v, c in label.items() if any(v in e and e[0] != e[1] for e in edges)}


@pytest.mark.parametrize("frequent", [0, 0.5, 1])
@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key(frequent, percent):
    rng = np.random.default_rng(3)

    def level(hashes, common):
        often = np.where(hashes % np.uint64(97) < 97 * frequent, 130, 5)
        return np.where(np.isin(hashes, common), often, 0).astype(np.uint8)

    checked = 0
    for _ in range(1500):
        a = np.unique(rng.integers(0, 2**64, rng.integers(4, 200), dtype=np.uint64))
        out = rng.integers(0, 1 + len(a) // 5)
        more = rng.integers(0, 2**64, rng.integers(0, 1 + len(a) // 5), dtype=np.uint64)
        b = np.unique(np.concatenate([rng.permutation(a)[out:], more]))
        common = np.intersect1d(a, b)
        shared = len(common)
        if 100 * shared >= percent * (len(a) + len(b) - shared) and not np.array_equal(a, b):
            checked += 1
            assert len(np.intersect1d(signatures(a, level(a, common), percent),
                                      signatures(b, level(b, common), percent)))
    assert checked > 100


def test_sets(spark):
    texts = [t for _, t, *_ in odd_documents(4)] + ["A b C", "a B"]
    assert [len(s) for s in ngram_sets(pa.array(texts), 3)] == [len(shingles(t, 3)) for t in texts]


def chains(seed):
    """Texts in which each differs a little from the one before, so far ends of a group are not similar."""
    rng = random.Random(seed)
    rows = []
    for start in range(6):
        words = [rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(rng.randrange(30, 120))]
        for _ in range(12):
            words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
            rows.append((rng.randrange(10**6), " ".join(words), "en", "s", None))
    return rows


def test_odd_rows_match_brute_force(spark):
    rows = odd_documents(11, 50) + chains(5)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS node", "2 AS row_key", "3 AS component")
    for width, percent in ((3, 90), (5, 80)):
        got = Counter(tuple(r) for r in similar_documents(docs, width, percent).collect())
        assert got == expected(rows, width, percent)
    assert similar_documents(docs.limit(0)).count() == 0


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(chains(6) + [(7, "", "en", "s", 0), (8, None, "en", "s", 0)], SCHEMA)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in similar_documents(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_whole_table(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert Counter(tuple(r) for r in document_groups(spark, small_dir).collect()) == expected(rows, 3, 90)
