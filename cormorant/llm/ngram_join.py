"""Groups of documents whose sets of word n-grams are nearly equal.

An exact set similarity join.  Each document's n-grams are put in one global
order, rare ones first, and only a prefix of them is indexed: so many that two
similar documents must share part of both prefixes.  Rare n-grams are indexed one
by one.  Frequent ones are poor keys, so they are indexed in pairs, and the
prefix is extended until two similar documents must share a pair.  Documents that
share a key are candidates, and each candidate pair is verified on the texts.

N-grams that no other document has come first in the order.  They can't be
shared, so a document whose prefix is full of them is similar to none.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.components import components_by_key
from cormorant.llm.hash_exchange import LOW_BITS, chunked, found_in, messages_to, row_key, short_keys
from cormorant.llm.words import mix, slices, split_words
from cormorant.session import StoredTable, shared_dir

#: A frequent n-gram is one in more than this share of the documents.
FREQUENT_SHARE = 0.005
SKETCH_BITS = 512
#: Texts that one verifying task gets at most, about.
GROUP_ROWS = 2000


def ngram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; fewer than ``width`` words count as one n-gram."""
    words = split_words(texts, lower=True)
    count = np.diff(words.first)
    runs = {n: words.windows(n)[2] for n in [width, *np.unique(count[(count > 0) & (count < width)]).tolist()]}
    ends = {n: np.cumsum(np.maximum(count - n + 1, 0)) for n in runs}
    for i, n_words in enumerate(count.tolist()):
        size = min(n_words, width)
        if not size:
            yield np.empty(0, dtype=np.uint64)
            continue
        end = int(ends[size][i])
        hashes = np.sort(runs[size][end - (n_words - size + 1):end])
        yield hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]


def _ask_counts(texts: pa.Table, width: int, buckets: int) -> pa.Table:
    """Short hashes of all n-grams of a chunk, with the number of its documents that have them."""
    sets = [h for _, column in slices(texts) for h in ngram_sets(column, width)]
    keys, counts = np.unique(short_keys(np.concatenate(sets), buckets), return_counts=True)
    return messages_to(texts.column("chunk")[0].as_py(), keys >> np.uint64(32),
                       hashes=(keys & LOW_BITS).astype("<u4"), counts=counts.astype("<u4"))


def _answer_counts(messages: pa.Table, frequent: float) -> pa.Table:
    """Per chunk, the hashes of one bucket that two documents or more have, with frequency levels."""
    sent = [np.frombuffer(h, dtype="<u4") for h in messages.column("hashes").to_pylist()]
    counts = np.concatenate([np.frombuffer(c, dtype="<u4") for c in messages.column("counts").to_pylist()])
    _, place = np.unique(np.concatenate(sent), return_inverse=True)
    total = np.bincount(place, weights=counts)
    level = np.minimum(4 * np.log2(total), 127).astype(np.uint8) + np.uint8(128) * (total > frequent)
    levels = np.split(level[place], np.cumsum([len(h) for h in sent])[:-1])
    back = {"hashes": [h[x > 0].tobytes() for h, x in zip(sent, levels)], "counts": [x[x > 0].tobytes() for x in levels]}
    return pa.table({"chunk": messages.column("chunk"), "bucket": messages.column("bucket"),
                     **{name: pa.array(values, pa.binary()) for name, values in back.items()}})


def _pairs_within(values: np.ndarray, classes: np.ndarray, seed: int) -> np.ndarray:
    """Hash of every pair of values of one class."""
    order = np.argsort(classes, kind="stable")
    values, classes, out, step = values[order], classes[order], [], 1
    while step < len(values) and (same := classes[step:] == classes[:-step]).any():
        first, second = values[:-step][same], values[step:][same]
        out.append(mix(first * np.uint64(0x9E3779B97F4A7C15) + second + np.uint64(seed)))
        step += 1
    return np.concatenate(out) if out else values[:0]


def signatures(hashes: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one n-gram set, so that any two different but similar sets share one at least.

    ``levels`` gives each n-gram's frequency level: 0 if no other document has
    it, 128 and more for frequent ones.  A set may lack ``spare`` of its n-grams
    in a similar one.  Its prefix therefore ends where any ``spare`` of them can
    go and there still is either a rare n-gram left, or two frequent ones of one
    class.  The number of classes follows the size of the set; it is fixed within
    a band of sizes, and each set is indexed for its own band and the next, so
    similar sets agree on one.
    """
    n, own = len(hashes), int(np.count_nonzero(levels == 0))
    spare = n + -percent * n // 100
    if 100 * n < percent * (n + 1) or own > spare:
        return hashes[:0]
    keys = np.sort(levels.astype(np.uint64) << np.uint64(56) | hashes >> np.uint64(8))
    rare = int(np.searchsorted(keys, np.uint64(1 << 63)))
    out = [keys[own:min(rare, spare + 1)]]
    if rare <= spare:
        frequent, step = keys[rare:], 101 / percent
        size_band = math.floor(math.log(n) / math.log(step))
        for band in (size_band, size_band + 1):
            classes = mix(frequent) % np.uint64(max(1, int(step ** band) // 4))
            seen = np.ones(len(frequent), dtype=bool)
            seen[np.unique(classes, return_index=True)[1]] = False
            end = int(np.searchsorted(np.cumsum(seen), spare + 1 - rare)) + 1
            out.append(_pairs_within(frequent[:end], classes[:end], band))
    return np.unique(np.concatenate(out))


def _sketch(hashes: np.ndarray) -> np.ndarray:
    """For each of the sketch's bits, whether an odd number of hashes fall on it."""
    odd = np.bincount((hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _index_chunk(texts: pa.Table, answers: pa.Table, width: int, percent: int, buckets: int) -> pa.Table:
    """Size, own n-grams, set key and index keys of each document; its text too, if it has keys."""
    known = [np.frombuffer(h, dtype="<u4").astype(np.uint64) | np.uint64(b << 32)
             for b, h in zip(answers.column("bucket").to_pylist(), answers.column("hashes").to_pylist())]
    known = np.concatenate([*known, np.empty(0, dtype=np.uint64)])
    order = np.argsort(known)
    known, level = known[order], np.frombuffer(b"".join(answers.column("counts").to_pylist()), dtype=np.uint8)[order]
    out = []
    for part, column in slices(texts):
        rows = part.select(["doc_id", "row_key", "text"]).to_pylist()
        for row, hashes in zip(rows, ngram_sets(column, width)):
            short = short_keys(hashes, buckets)
            shared = found_in(short, known)
            levels = np.zeros(len(hashes), dtype=np.uint8)
            levels[shared] = level[np.searchsorted(known, short[shared])]
            keys = signatures(hashes, levels, percent)
            content = hashes.tobytes() or row["row_key"].to_bytes(8, "little", signed=True)
            out.append((row["doc_id"], row["row_key"], len(hashes), int(np.count_nonzero(~shared)),
                        hashlib.blake2b(content, digest_size=16).digest(), keys.view(np.int64),
                        _sketch(hashes), row["text"] if len(keys) else None))
    longs = pa.list_(pa.int64())
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), longs, longs, pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)],
                    names=["doc_id", "row_key", "n_shingles", "n_own", "set_key", "keys", "sketch", "text"])


def _index(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: doc_id, row_key, n_shingles, n_own (those that no other has), set_key, keys, sketch and text."""
    texts, buckets, documents = chunked(docs)
    frequent = FREQUENT_SHARE * documents
    by_chunk, sent = texts.groupBy("chunk"), "chunk int, bucket int, hashes binary, counts binary"
    asked = by_chunk.applyInArrow(lambda t: _ask_counts(t, width, buckets), sent)
    answers = asked.groupBy("bucket").applyInArrow(lambda m: _answer_counts(m, frequent), sent)
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda t, a: _index_chunk(t, a, width, percent, buckets),
        "doc_id bigint, row_key bigint, n_shingles bigint, n_own bigint, set_key binary, keys array<bigint>, "
        "sketch array<bigint>, text string")


def _verify(sets: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (u, v) of sets that are similar, compared on the texts.

    Texts travel to groups of one ``u`` and a share of its partners, so that a
    set with very many partners is spread over many groups.
    """
    groups = max(1, sets.count() // GROUP_ROWS)
    spread = pairs.select("u", "v", F.pmod(F.xxhash64("v"), F.lit(groups)).alias("part"))
    roles = spread.select("u", "part", F.col("v").alias("node")).unionByName(
        spread.select("u", "part", F.col("u").alias("node")).distinct()).checkpoint()

    def compare(table: pa.Table) -> pa.Table:
        u, found = table.column("u")[0].as_py(), {}
        for part, column in slices(table.select(["node", "text"])):
            found.update(zip(part.column(0).to_pylist(), ngram_sets(column, width)))
        mine, linked = found.pop(u), []
        for v, other in found.items():
            shared = len(np.intersect1d(mine, other, assume_unique=True))
            if 100 * shared >= percent * (len(mine) + len(other) - shared):
                linked.append(v)
        return pa.table({"u": pa.array([u] * len(linked), pa.int64()), "v": pa.array(linked, pa.int64())})

    return (sets.select("node", "text").join(roles, "node").select("u", "part", "node", "text")
            .groupBy("u", "part").applyInArrow(compare, "u bigint, v bigint"))


def _may_link(percent: int) -> Column:
    """Whether a pair's sizes and parity sketches leave it a chance.

    A bit of a sketch tells whether an odd number of the set's n-grams fall on
    it.  Each bit in which two sketches differ therefore stands for at least one
    n-gram that only one of the sets has.
    """
    bits = " + ".join(f"bit_count(sketch_u[{i}] ^ sketch_v[{i}])" for i in range(SKETCH_BITS // 64))
    return F.expr(f"greatest(abs(n_shingles_u - n_shingles_v), {bits}) * {100 + percent}"
                  f" <= {100 - percent} * (n_shingles_u + n_shingles_v)")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: doc_id, row_key, n_shingles, set_key, and head, the first document of its component."""
    rows = StoredTable(_index(docs, width, percent), "ngram-index").rows
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    sets = (rows.groupBy("set_key").agg(first, *[F.first(c).alias(c) for c in ("n_shingles", "n_own", "keys", "sketch", "text")])
            .withColumn("node", F.monotonically_increasing_id()))
    sets = StoredTable(sets, "ngram-sets").rows
    indexed = sets.where("size(keys) > 0")
    components = components_by_key(indexed.withColumnRenamed("n_own", "rank"), ["n_shingles", "sketch"],
                                   _may_link(percent), lambda pairs: _verify(indexed, pairs, width, percent))
    placed = sets.join(components, sets.node == components.vertex, "left").select(
        "set_key", "first", F.coalesce("component", "node").alias("component")).checkpoint()
    heads = placed.groupBy("component").agg(F.min("first").alias("head")).checkpoint()
    by_set = placed.join(heads, "component").select("set_key", "head").checkpoint()
    return rows.select("doc_id", "row_key", "n_shingles", "set_key").join(by_set, "set_key")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by similar sets of word n-grams.

    Words are runs of non-space characters with A to Z lower-cased, a document's
    set holds its distinct runs of ``width`` words, and two documents link when
    they share at least ``percent`` hundredths of the union of their sets.  With
    fewer words, all of them together are the only element.  ``docs`` needs
    ``doc_id`` (bigint) and ``text``; other columns are ignored.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of the set) and
    component_id, the smallest id that links lead to.  Documents without words
    link with nothing.  Ids may be null or repeat; rows are told apart by id and
    text, and a component without any id gets a null.  An empty table gives an
    empty result.
    """
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("head.doc_id"))
    return _grouped(docs, width, percent).select("doc_id", "n_shingles", own.alias("component_id"))


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of every component of :func:`similar_documents`, with all columns.

    Of equal rows one stays.  Documents without words all stay.
    """
    kept = _grouped(docs, width, percent).where("row_key = head.row_key").select(
        F.col("row_key").alias("__row_key")).distinct()
    return (docs.withColumn("__row_key", row_key()).join(kept, "__row_key", "left_semi")
            .dropDuplicates(["__row_key"]).drop("__row_key"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies in ``documents``: at least 90 % of their three-word runs in common."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=90)
