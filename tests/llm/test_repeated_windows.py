import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa

from cormorant.llm.repeated_windows import document_repeats, remove_repeated_windows
from cormorant.llm.words import split_words
from tests.llm.texts import SCHEMA, odd_documents


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(rows, window):
    first = defaultdict(lambda: float("inf"))
    docs = [(float("inf") if i is None else i, i, words_of(t)) for i, t, *_ in rows]
    for order, _, words in docs:
        for a in range(len(words) - window + 1):
            key = tuple(words[a:a + window])
            first[key] = min(first[key], order)
    out = []
    for order, doc_id, words in docs:
        gone = set()
        for a in range(len(words) - window + 1):
            if first[tuple(words[a:a + window])] < order:
                gone.update(range(a, a + window))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return Counter(out)


def test_words_match_a_pattern():
    texts = [t for _, t, *_ in odd_documents(8)]
    words = split_words(pa.array(texts))
    for i, text in enumerate(texts):
        here = slice(words.first[i], words.first[i + 1])
        got = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts[here], words.ends[here])]
        assert got == words_of(text)
    by_word = {bytes(words.data[a:b]): h for a, b, h in zip(words.starts, words.ends, words.hashes)}
    assert len(set(by_word.values())) == len(by_word)


def test_odd_rows_match_brute_force(spark):
    rows = odd_documents(9, 80)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS chunk", "2 AS bucket", "3 AS hashes")
    for window in (5, 13, 30):
        got = Counter(tuple(r) for r in remove_repeated_windows(docs, window).collect())
        assert got == expected(rows, window)
    assert remove_repeated_windows(docs.limit(0)).count() == 0


def test_whole_table(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = Counter(tuple(r) for r in document_repeats(spark, small_dir).collect())
    assert got == Counter((*x[:3], hashlib.sha256(x[3].encode()).hexdigest()) for x in expected(rows, 13))
