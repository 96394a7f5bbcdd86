import hashlib
import random
import re
from collections import Counter
from fractions import Fraction

from cormorant.llm.periodic_runs import collapse_runs, run_report
from tests.llm.texts import SCHEMA, odd_documents


def runs_of(words, min_length, min_periods):
    """Try every period; a stretch counts for its smallest one only."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(min_length, min_periods * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_documents(seed):
    """Made-up texts with nested, adjacent and overlapping repetitions, besides the usual odd rows."""
    rng = random.Random(seed)
    rows = odd_documents(seed)
    for i in range(80):
        words = []
        while len(words) < rng.randrange(1, 200):
            part = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
            part = (part * rng.randrange(1, 5) + part[:rng.randrange(len(part))]) * rng.randrange(1, 5)
            words += part
        rows.append((1000 + i, rng.choice([" ", "\n", " \t"]).join(words), "en", "s", None))
    return rows


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_matches_brute_force(spark):
    for seed, limits in ((1, (24, 3)), (2, (6, 3)), (3, (3, 3)), (4, (5, 4))):
        rows = looping_documents(seed)
        docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS runs", "2 AS start")
        got = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.text) for r in collapse_runs(docs, *limits).collect())
        want = Counter()
        for doc_id, text, *_ in rows:
            runs = runs_of(words_of(text), *limits)
            want[doc_id, tuple(runs), collapsed(words_of(text), runs)] += 1
        assert got == want
        assert sum(len(runs) for _, runs, _ in want) > 50
    assert collapse_runs(docs.limit(0)).count() == 0


def test_long_texts(spark):
    words = ["start"] + ["x"] * 300_000 + list(map(str, range(70_000))) * 3
    row = collapse_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id bigint, text string")).first()
    assert list(map(tuple, row.runs)) == [(1, 300_000, 1), (300_001, 210_000, 70_000)]
    assert row.text.split() == ["start", "x", *map(str, range(70_000))]


def test_report(spark):
    rows = looping_documents(4)
    got = {}
    for r in run_report(spark.createDataFrame(rows, SCHEMA)).collect():
        got.setdefault(r.doc_id, []).append(tuple(r)[1:])
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc_id, text, *_ in rows:
        runs = runs_of(words_of(text), 24, 3)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        found = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        listed = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        assert (len(runs), *found, sha(listed), sha(collapsed(words_of(text), runs))) in got[doc_id]
