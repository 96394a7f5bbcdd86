import hashlib
import re
from collections import defaultdict

from cormorant.llm.digest_index import deduplicate, document_copies, keep_first_copies, new_index
from tests.llm.texts import SCHEMA, odd_documents


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[digest(text)].append(doc_id)
    return {d: (min((i for i in ids if i is not None), default=None), len(ids)) for d, ids in groups.items()}


def test_copies_match_brute_force(spark):
    rows = odd_documents()
    got = deduplicate(spark.createDataFrame(rows, SCHEMA), new_index(spark, 3), "a", hot_share=20).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    assert all((r.keep_id, r.group_size) == want[r.text_sha256] for r in got)
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted(want)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_later_batches_lose_what_is_stored(spark):
    index = new_index(spark, 3)
    first = spark.createDataFrame([(5, "a  b"), (7, "c")], "doc_id bigint, text string")
    second = spark.createDataFrame([(1, "a b"), (2, "d"), (3, "d")], "doc_id bigint, text string")
    assert deduplicate(first, index, "one").where("kept").count() == 2
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in deduplicate(second, index, "two").collect()}
    assert got == {1: (5, 1, False), 2: (2, 2, True), 3: (2, 2, False)}
    assert sorted(r.keep_id for r in index.rows().collect()) == [2, 5, 7]


def test_kept_rows_have_all_columns_and_empty_tables_pass(spark):
    rows = odd_documents(2)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS digest", "2 AS row", "3 AS group_size")
    kept = keep_first_copies(docs, new_index(spark, 2), "a")
    assert kept.columns == docs.columns
    assert sorted(digest(r.text) for r in kept.collect()) == sorted(expected(rows))
    assert keep_first_copies(docs.limit(0), new_index(spark, 2), "a").count() == 0


def test_whole_table(spark, small_dir):
    got = document_copies(spark, small_dir)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    want = expected(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got.collect()} == {
        i: (*want[digest(t)], i == want[digest(t)][0]) for i, t in rows}
