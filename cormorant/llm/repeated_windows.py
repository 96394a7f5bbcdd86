"""Removal of passages that an earlier document already has, word by word.

A window is a fixed number of consecutive words of one document.  Windows that
repeat are found level by level: short windows first, and only where both halves
of a window repeat is the window of twice the length looked at.  Most text drops
out at the first level, which needs just four bytes per window.

Texts are cut into chunks and window hashes into buckets, both of bounded size.
A chunk sends each bucket its hashes once, and the bucket answers with those that
repeat, so a window that very many documents share is counted once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.hash_exchange import LOW_BITS, chunked, found_in, messages_to, short_keys
from cormorant.llm.words import Words, join_words, slices, split_words

_NO_ID = np.iinfo(np.int64).max


def _levels(window: int) -> list[int]:
    """Window lengths from a short one up to ``window``, each at most twice the one before."""
    sizes = [window]
    while sizes[0] > 8:
        sizes.insert(0, -(-sizes[0] // 2))
    return sizes


def _answers(table: pa.Table, short: bool) -> np.ndarray:
    """All hashes that the buckets sent back to a chunk, sorted; short ones with their bucket."""
    parts = [np.frombuffer(h, dtype="<u4" if short else "<u8").astype(np.uint64)
             | np.uint64(bucket << 32 if short else 0)
             for bucket, h in zip(table.column("bucket").to_pylist(), table.column("hashes").to_pylist())]
    return np.sort(np.concatenate(parts)) if parts else np.empty(0, dtype=np.uint64)


def _candidates(words: Words, size: int, shorter: int | None, repeated: np.ndarray | None,
                buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, document and hash of the windows whose shorter windows all repeat."""
    at, documents, hashes = words.windows(size)
    if shorter is None:
        return at, documents, hashes
    alive = np.zeros(len(words.starts) + 1, dtype=bool)
    begin, _, short = words.windows(shorter)
    alive[begin] = found_in(short_keys(short, buckets), repeated)
    keep = alive[at] & alive[at + size - shorter]
    return at[keep], documents[keep], hashes[keep]


def _doc_ids(part: pa.RecordBatch) -> np.ndarray:
    return part.column(part.schema.get_field_index("doc_id")).fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _first_ids(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the smallest id of each, and the place of each input hash among them."""
    distinct, place = np.unique(hashes, return_inverse=True)
    first = np.full(len(distinct), _NO_ID)
    np.minimum.at(first, place, ids)
    return distinct, first, place


def _chunk_windows(texts: pa.Table, answers: pa.Table | None, size: int, shorter: int | None,
                   buckets: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words, document ids, and candidate windows (first word, document, hash) per slice of a chunk."""
    repeated = None if answers is None else _answers(answers, short=True)
    for part, column in slices(texts):
        words = split_words(column)
        yield words, _doc_ids(part), *_candidates(words, size, shorter, repeated, buckets)


def _ask_short(texts: pa.Table, answers: pa.Table | None, size: int, shorter: int | None, buckets: int) -> pa.Table:
    """Short hashes of a chunk's candidate windows; those in two of its documents are sent twice."""
    keys, ids, rows = [], [], 0
    for words, _, _, documents, hashes in _chunk_windows(texts, answers, size, shorter, buckets):
        keys.append(short_keys(hashes, buckets))
        ids.append(documents + rows)
        rows += len(words.first) - 1
    keys, ids = np.concatenate(keys), np.concatenate(ids)
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    start = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    last = np.append(start[1:], len(keys))[:len(start)] - 1
    keys = np.repeat(keys[start], 1 + (ids[start] != ids[last]))
    return messages_to(texts.column("chunk")[0].as_py(), keys >> np.uint64(32),
                       hashes=(keys & LOW_BITS).astype("<u4"))


def _answer_short(messages: pa.Table) -> pa.Table:
    """Per chunk, the hashes of one bucket that occur twice or more."""
    sent = [np.frombuffer(h, dtype="<u4") for h in messages.column("hashes").to_pylist()]
    every = np.sort(np.concatenate(sent))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    back = [np.unique(h[found_in(h, twice)]).tobytes() for h in sent]
    return messages.set_column(2, "hashes", pa.array(back, pa.binary())).select(["chunk", "bucket", "hashes"])


def _full_windows(texts: pa.Table, answers: pa.Table | None, size: int, shorter: int | None, buckets: int):
    """Slices of a chunk with their full-length candidates, and (distinct hashes, first ids, places) of them all."""
    parts = list(_chunk_windows(texts, answers, size, shorter, buckets))
    hashes = np.concatenate([p[4] for p in parts])
    return parts, _first_ids(hashes, np.concatenate([p[1][p[3]] for p in parts]))


def _ask_full(texts: pa.Table, answers: pa.Table | None, size: int, shorter: int | None, buckets: int) -> pa.Table:
    """64-bit hashes of the remaining windows, each with the smallest document id in this chunk.

    The bucket comes from a second hash, which adds to the bits that two different windows must share.
    """
    parts, (hashes, first, place) = _full_windows(texts, answers, size, shorter, buckets)
    second = [p[0].windows(size, seed=1) for p in parts]
    bucket = np.empty(len(hashes), dtype=np.int64)
    bucket[place] = np.concatenate([h[np.searchsorted(at, p[2])] for (at, _, h), p in zip(second, parts)]
                                   ) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return messages_to(texts.column("chunk")[0].as_py(), bucket[order], hashes=hashes[order],
                       ids=first[order])


def _answer_full(messages: pa.Table) -> pa.Table:
    """Per chunk, the hashes of one bucket that another chunk has under a smaller document id."""
    sent = [np.frombuffer(h, dtype="<u8") for h in messages.column("hashes").to_pylist()]
    ids = np.concatenate([np.frombuffer(i, dtype="<i8") for i in messages.column("ids").to_pylist()])
    _, first, place = _first_ids(np.concatenate(sent), ids)
    later = np.split(first[place] < ids, np.cumsum([len(h) for h in sent])[:-1])
    back = [h[x].tobytes() for h, x in zip(sent, later)]
    return messages.set_column(2, "hashes", pa.array(back, pa.binary())).select(["chunk", "bucket", "hashes"])


def _remove(texts: pa.Table, short: pa.Table | None, full: pa.Table, size: int, shorter: int | None,
            buckets: int) -> pa.Table:
    """The texts of a chunk without the words of windows that an earlier document has."""
    parts, (hashes, first, place) = _full_windows(texts, short, size, shorter, buckets)
    elsewhere = found_in(hashes, _answers(full, short=False))[place]
    first, done, out = first[place], 0, []
    for words, ids, at, documents, found in parts:
        here = slice(done, done := done + len(found))
        at = at[elsewhere[here] | (first[here] < ids[documents])]
        covered = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(covered, at, 1)
        np.subtract.at(covered, at + size, 1)
        text, kept = join_words(words, np.cumsum(covered)[:-1] == 0)
        n_words = np.diff(words.first)
        out.append(pa.table({"doc_id": pa.array(ids, mask=ids == _NO_ID), "n_words": pa.array(n_words),
                             "n_removed": pa.array(n_words - kept), "text": text}))
    return pa.concat_tables(out)


def remove_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove each word that lies in a window which also starts in a document with a smaller id.

    Windows are judged on the texts as given.  ``docs`` needs ``doc_id`` (bigint)
    and ``text``; other columns are ignored.  Returns one row per row of
    ``docs``: doc_id, n_words, n_removed, and text, the words left with one space
    between them.  A null text has no words and becomes an empty one.  Rows with
    equal ids don't affect each other; a null id counts as larger than all
    others.  An empty table gives an empty result.
    """
    texts, buckets, _ = chunked(docs)
    by_chunk = texts.groupBy("chunk")
    sent = "chunk int, bucket int, hashes binary"
    *short, size = _levels(window)
    answers, shorter = None, None

    def with_answers(work, schema):
        """Run ``work`` on every chunk and what the buckets answered to it at the last level."""
        level = (shorter, buckets)
        if answers is None:
            return by_chunk.applyInArrow(lambda left: work(left, None, *level), schema)
        return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
            lambda left, right: work(left, right, *level), schema)

    for length in short:
        asked = with_answers(lambda t, a, s, b, n=length: _ask_short(t, a, n, s, b), sent)
        answers, shorter = asked.groupBy("bucket").applyInArrow(_answer_short, sent), length
    asked = with_answers(lambda t, a, s, b: _ask_full(t, a, size, s, b), sent + ", ids binary")
    full = asked.groupBy("bucket").applyInArrow(_answer_full, sent)
    last = full.withColumn("full", F.lit(True))
    if answers is not None:
        last = last.unionByName(answers.withColumn("full", F.lit(False)))

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        is_full = right.column("full")
        before = right.filter(pa.compute.invert(is_full)) if shorter else None
        return _remove(left, before, right.filter(is_full), size, shorter, buckets)

    return by_chunk.cogroup(last.groupBy("chunk")).applyInArrow(
        finish, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` without the 13-word windows that earlier documents have."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_windows(docs).select("doc_id", "n_words", "n_removed",
                                                F.sha2("text", 256).alias("kept_sha256"))
