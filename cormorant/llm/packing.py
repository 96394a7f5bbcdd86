"""Packing of token sequences from a histogram of lengths, shortest pack first."""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.tokens import default_vocabulary, load_encoder
from cormorant.llm.words import slices
from cormorant.operators.ordering import global_row_number
from cormorant.session import shared_dir

END_ID = 1
_PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def encode_pieces(docs: DataFrame, size: int, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """Encode each text, end it with ``END_ID`` and cut it after every ``size`` ids.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens, and ``ids`` on request.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary)
        for batch in batches:
            for part, texts in slices(batch):
                out = []
                for doc_id, text in zip(part.column(0).to_pylist(), texts.to_pylist()):
                    ids = np.array([*encode(text or ""), END_ID], dtype="<u4")
                    for start in range(0, len(ids), size):
                        piece = ids[start:start + size]
                        out.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), piece))
                columns = list(zip(*out))
                arrays = [pa.array(c, pa.int64()) for c in columns[:5]]
                if with_ids:
                    arrays.append(pa.array([p.astype(np.int32) for p in columns[5]], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, names)

    names = [c.split()[0] for c in _PIECES.split(", ")] + ["ids"] * with_ids
    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return chosen.mapInArrow(cut, _PIECES + ", ids array<int>" * with_ids)


def shortest_pack_first(histogram: dict[int, int], size: int) -> Counter[tuple[int, ...]]:
    """How often each packing pattern (lengths in one pack) is used.

    Lengths are placed longest first.  All pieces of one length go together into
    the open packs with the least in them, as many as those packs can take; if
    the emptiest pack has no room, new packs are opened.
    """
    packs: Counter[tuple[int, ...]] = Counter()
    emptiest: list[tuple[int, tuple[int, ...]]] = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if emptiest and emptiest[0][0] + length <= size:
                used, pattern = heapq.heappop(emptiest)
                room = packs.pop(pattern)
                take = min(left, room)
                if room > take:
                    packs[pattern] = room - take
                    heapq.heappush(emptiest, (used, pattern))
            else:
                used, pattern, take = 0, (), left
            grown = (*pattern, length)
            if grown not in packs:
                heapq.heappush(emptiest, (used + length, grown))
            packs[grown] += take
            left -= take
    return packs


def _slots(histogram: dict[int, int], packs: Counter[tuple[int, ...]]) -> np.ndarray:
    """Rows (first rank, first pack, offset): runs of pieces, ranked by length, at one place of one pattern."""
    ranks, rank = {}, 0
    for length in sorted(histogram):
        ranks[length], rank = rank, rank + histogram[length]
    slots, first = [], 0
    for pattern, count in sorted(packs.items()):
        offset = 0
        for length in pattern:
            slots.append((ranks[length], first, offset))
            ranks[length] += count
            offset += length
        first += count
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, 3)


def pack_documents(docs: DataFrame, size: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Place all tokens of all documents into sequences of at most ``size`` tokens.

    A document is cut after every ``size`` tokens; what is left shares a sequence
    with other documents' rests.  Returns one row per piece: doc_id, start,
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens
    (with the ending id), sequence_id, offset.  ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored.  A null text counts as empty, which
    leaves its ending id.  Null and repeated ids are documents like any others.
    An empty table gives an empty result.

    Only the counts per length reach the driver, at most ``size`` of them.
    Pieces find their places by rank among those of equal length.
    """
    shared_dir(docs.sparkSession)
    pieces = encode_pieces(docs, size, vocabulary or default_vocabulary()).checkpoint()
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(histogram, shortest_pack_first(histogram, size))
    order = [F.col(c) for c in ("length", "doc_id", "start", "ids_crc32")]
    ranked = global_row_number(pieces, order, "rank", start=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(5).to_numpy(zero_copy_only=False)
            slot = slots[np.searchsorted(slots[:, 0], rank, side="right") - 1]
            columns = [*batch.columns[:5], pa.array(slot[:, 1] + rank - slot[:, 0]), pa.array(slot[:, 2])]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [c.split()[0] for c in _PIECES.split(", ")] + ["sequence_id", "offset"]
    return ranked.select(*names[:5], "rank").mapInArrow(place, _PIECES + ", sequence_id bigint, offset bigint")


def packed_sequences(docs: DataFrame, size: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """The training sequences themselves: sequence_id, ids, and pieces (doc_id, start and length) in their order.

    Places and odd rows are those of :func:`pack_documents`.  Texts are encoded a second time, which costs less than
    to carry their ids along while places are found.
    """
    same_piece = ["piece", "start", "ids_crc32"]
    keyed = lambda pieces: pieces.withColumn("piece", F.xxhash64("doc_id", "length"))  # repeated rows share their pieces
    ids = keyed(encode_pieces(docs, size, vocabulary or default_vocabulary(), with_ids=True))
    placed = keyed(pack_documents(docs, size, vocabulary)).join(
        ids.select(*same_piece, "ids").dropDuplicates(same_piece), same_piece)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    pieces = F.transform(parts, lambda x: F.struct(x["doc_id"], x["start"], x["length"]))
    return placed.groupBy("sequence_id").agg(
        F.flatten(parts["ids"]).alias("ids"), pieces.cast("array<struct<doc_id: bigint, start: bigint, length: bigint>>").alias("pieces"))


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` packed into training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
