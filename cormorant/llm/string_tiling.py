"""Benchmark passages in documents, found by greedy string tiling.

A tile is a run of words that a document and a benchmark item share.  Tiles are
marked longest first and never overlap, in either text.  The share of an item
that they cover does not depend on their order, so passages with sentences moved
around are found too.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.hash_exchange import found_in
from cormorant.llm.words import slices, split_words, window_hashes

#: Benchmark text that is sent to all tasks at once.
BLOCK_BYTES = 16 << 20


def greedy_tiles(text: np.ndarray, item: np.ndarray, run: int) -> list[tuple[int, int, int]]:
    """Tiles (start in text, start in item, words) of at least ``run`` words, as word hashes.

    Rolling hashes of ``run`` words give all common runs; those that continue
    each other join into longest matches.  The longest match is marked first.
    One that overlaps a mark is cut down to its free parts, which wait their turn.
    """
    ours, theirs = window_hashes(text, run), window_hashes(item, run)
    order = np.argsort(theirs, kind="stable")
    low, high = (np.searchsorted(theirs[order], ours, side=s) for s in ("left", "right"))
    count = high - low
    i = np.repeat(np.arange(len(ours)), count)
    j = order[np.arange(len(i)) + np.repeat(low - (np.cumsum(count) - count), count)]
    by_diagonal = np.lexsort((i, i - j))
    i, j = i[by_diagonal], j[by_diagonal]
    first = np.flatnonzero((np.diff(i, prepend=-2) != 1) | (np.diff(j, prepend=-2) != 1))
    length = np.diff(np.append(first, len(i))) + run - 1
    waiting = list(zip((-length).tolist(), i[first].tolist(), j[first].tolist()))
    heapq.heapify(waiting)
    text_free, item_free = np.ones(len(text), dtype=bool), np.ones(len(item), dtype=bool)
    tiles = []
    while waiting:
        size, a, b = heapq.heappop(waiting)
        free = text_free[a:a - size] & item_free[b:b - size]
        if free.all():
            tiles.append((a, b, -size))
            text_free[a:a - size] = item_free[b:b - size] = False
            continue
        edges = np.flatnonzero(np.diff(free.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        for start, end in edges[edges[:, 1] - edges[:, 0] >= run].tolist():
            heapq.heappush(waiting, (start - end, a + start, b + start))
    return tiles


class _Items:
    """Word hashes of benchmark items, and where their runs of words are."""

    def __init__(self, rows: list, run: int, percent: int) -> None:
        words = split_words(pa.array([r.text for r in rows], pa.string()), lower=True, signs=False)
        self.run, self.percent = run, percent
        self.ids = [r.item_id for r in rows]
        self.words = [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        at, item, hashes = words.windows(run)
        order = np.argsort(hashes, kind="stable")
        self.seeds, self.item, self.at = hashes[order], item[order], (at - words.first[item])[order]

    def _may_cover(self, found: np.ndarray) -> list[int]:
        """Items of which the given runs cover enough, if none of them overlapped in the text."""
        places = defaultdict(set)
        low, high = (np.searchsorted(self.seeds, np.unique(found), side=s) for s in ("left", "right"))
        for a, b in zip(low.tolist(), high.tolist()):
            for k in range(a, b):
                places[int(self.item[k])].update(range(self.at[k], self.at[k] + self.run))
        return [k for k, covered in places.items() if 100 * len(covered) >= self.percent * len(self.words[k])]

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int | None, int, int, int]]:
        """(row, item id, covered words, words of the item, tiles) of each item that a text contains."""
        words = split_words(texts, lower=True, signs=False)
        _, documents, hashes = words.windows(self.run)
        hit = found_in(hashes, self.seeds)
        documents, hashes = documents[hit], hashes[hit]
        for row in np.unique(documents).tolist():
            text = words.hashes[words.first[row]:words.first[row + 1]]
            a, b = np.searchsorted(documents, [row, row + 1])
            for k in self._may_cover(hashes[a:b]):
                tiles = greedy_tiles(text, self.words[k], self.run)
                covered = sum(t[2] for t in tiles)
                if 100 * covered >= self.percent * len(self.words[k]):
                    yield row, self.ids[k], covered, len(self.words[k]), len(tiles)


def _blocks(benchmark: DataFrame, run: int, percent: int) -> Iterator[_Items]:
    """The benchmark in blocks of bounded size, so that each can be sent to all tasks."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield _Items(part.select("item_id", "text").collect(), run, percent)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, run: int = 5, percent: int = 80) -> DataFrame:
    """Documents that contain at least ``percent`` hundredths of the words of a benchmark item.

    Words are compared in lower case and without punctuation; a shared passage
    counts from ``run`` words on.  ``docs`` needs ``doc_id`` (bigint) and
    ``text``, ``benchmark`` needs ``item_id`` (bigint) and ``text``; other columns
    are ignored.  Returns one row per match: doc_id, item_id, covered_words,
    item_words, tiles.  Items with fewer than ``run`` words match nothing, and so
    do null and empty texts.  Repeated rows and null ids are matched like others.
    If either table is empty, so is the result.
    """
    names = ["doc_id", "item_id", "covered_words", "item_words", "tiles"]
    schema = ", ".join(f"{n} bigint" for n in names)

    def finder(items: _Items):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in slices(batch):
                    ids = part.column(0).to_pylist()
                    found = [(ids[row], *rest) for row, *rest in items.matches(texts)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)
        return find

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    out = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, run, percent):
        out = out.unionByName(chosen.mapInArrow(finder(items), schema))
    return out


def drop_benchmark_matches(docs: DataFrame, benchmark: DataFrame, run: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that :func:`benchmark_matches` would return, with all columns."""

    def keeper(items: _Items):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in slices(batch):
                    clean = np.ones(len(texts), dtype=bool)
                    clean[[row for row, *_ in items.matches(texts)]] = False
                    yield part.filter(pa.array(clean))
        return keep

    for items in _blocks(benchmark, run, percent):
        docs = docs.mapInArrow(keeper(items), docs.schema)
    return docs


def document_benchmark_tiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain items of ``benchmark``."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                             spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
