import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def test_sequences_hold_the_kept_documents(spark, small_dir):
    """The last stage's result reads back as the documents that it was given, and each stage only drops rows."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir).persist()
        assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0 < kept.count()
        docs = kept
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = defaultdict(dict)
    for r in corpus_pipeline.run(spark, small_dir).collect():
        at = 0
        for doc_id, start, length in r.pieces:
            ids[doc_id][start] = r.ids[at:at + length]
            at += length
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = {i: [x for _, part in sorted(parts.items()) for x in part] for i, parts in ids.items()}
    assert all(x[-1] == 1 for x in whole.values())
    assert {i: tokenizer.decode(x[:-1], skip_special_tokens=False) for i, x in whole.items()} == texts


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)), ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows(spark, data_root, small_dir, stage):
    """Made-up rows: repeated ids and rows, nulls in every column, no text, one very long word."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    first = docs.orderBy("doc_id").limit(30)
    nothing = spark.createDataFrame([(None,) * len(docs.columns)] * 2, docs.schema)
    long_word = first.limit(1).selectExpr("-1L AS doc_id", "repeat('x', 300000) AS text", *docs.columns[2:])
    odd = first.unionByName(first.limit(3)).unionByName(nothing).unionByName(long_word)
    run = corpus_pipeline.STAGES[stage][1]
    got = run(spark, odd.persist(), small_dir)
    if got.columns == docs.columns:
        assert Counter(map(tuple, got.collect())) <= Counter(map(tuple, odd.collect()))
    else:
        assert got.selectExpr("sum(size(filter(pieces, x -> x.start = 0)))").first()[0] == odd.count()
    assert run(spark, odd.limit(0), small_dir).count() == 0
