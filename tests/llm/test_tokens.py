import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from cormorant.llm.length_histogram import length_histogram, length_quantile, tokens_at_limit
from cormorant.llm.packing import document_sequences, pack_documents, packed_sequences, shortest_pack_first
from tests.llm.texts import SCHEMA, odd_documents


def encoded(rows):
    """Ids by another library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [e.ids for e in tokenizer.encode_batch([t or "" for _, t, *_ in rows], add_special_tokens=False)]


def test_histogram_matches_brute_force(spark):
    rows = [*odd_documents(5), (900, "one<|endoftext|> two", "en", "s", None)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS length", "2 AS documents")
    lengths = sorted(map(len, encoded(rows)))
    histogram = length_histogram(docs).persist()
    for r in histogram.collect():
        assert r.documents == lengths.count(r.length)
        assert r.documents_from == sum(n >= r.length for n in lengths)
        assert r.tokens_from == sum(n for n in lengths if n >= r.length)
        assert abs(r.fitting_share - sum(n <= r.length for n in lengths) / len(lengths)) < 1e-9
        assert r.tokens_cut == sum(min(n, r.length) for n in lengths)
    assert histogram.count() == len(set(lengths))
    assert tokens_at_limit(histogram, 33) == sum(min(n, 33) for n in lengths)
    assert length_quantile(histogram, 0.5) == lengths[(len(lengths) + 1) // 2 - 1]
    assert length_histogram(docs.limit(0)).count() == 0


def test_patterns_use_every_piece_once():
    rng = np.random.default_rng(0)
    histogram = {int(n): int(rng.integers(1, 30)) for n in rng.integers(1, 101, 60)}
    packs = shortest_pack_first(histogram, 100)
    used = defaultdict(int)
    for pattern, count in packs.items():
        assert sum(pattern) <= 100 and count > 0
        for length in pattern:
            used[length] += count
    assert used == histogram


def check(rows, got, size):
    ids = defaultdict(list)
    for (doc_id, *_), tokens in zip(rows, encoded(rows)):
        ids[doc_id].append([*tokens, 1])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert any(len(x) == r.doc_tokens and r.start + r.length <= len(x) and r.ids_crc32 == zlib.crc32(
            np.array(x[r.start:r.start + r.length], dtype="<u4")) for x in ids[r.doc_id])
        pieces[r.doc_id].append(r.length)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: sum(map(len, x)) for i, x in ids.items()} == {i: sum(x) for i, x in pieces.items()}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    assert sorted(sequences) == list(range(len(sequences)))
    return sum(map(sum, pieces.values())) / (size * len(sequences))


def test_packing_odd_rows(spark):
    rows = [*odd_documents(6), (900, "one<|endoftext|> two", "en", "s", None)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS length", "2 AS rank", "3 AS ids")
    assert check(rows, pack_documents(docs, 64).collect(), 64) > 0.9
    assert pack_documents(docs.limit(0), 64).count() == 0


def test_sequences_hold_all_ids(spark):
    rows = odd_documents(7)
    docs, ids = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS ids", "2 AS pieces"), Counter()
    for r in packed_sequences(docs, 64).collect():
        at = 0
        for doc_id, start, length in r.pieces:
            ids[doc_id, start, tuple(r.ids[at:at + length])] += 1
            at += length
        assert at == len(r.ids) <= 64
    assert ids == Counter((doc_id, start, tuple([*x, 1][start:start + 64])) for (doc_id, *_), x in zip(rows, encoded(rows))
                          for start in range(0, len(x) + 1, 64))
    assert packed_sequences(docs.limit(0), 64).count() == 0


def test_long_white_space(spark):
    rows = [(1, "a" + " " * 2_000_000 + "b"), (2, "\n" * 1_200_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert check(rows, pack_documents(docs).collect(), 2048) > 0.99
    assert sorted(r.length for r in length_histogram(docs).collect()) == sorted(map(len, encoded(rows)))


def test_packing_whole_table(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert check(rows, document_sequences(spark, small_dir).collect(), 2048) > 0.95
