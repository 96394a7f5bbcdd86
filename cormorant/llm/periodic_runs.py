"""Passages that repeat themselves: runs of words with a period, found and collapsed.

The dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words of a
document; equal stretches have equal names.  Inside a run whose period is ``q``, a
stretch of at least ``q`` words occurs next exactly ``q`` words later.  So at the
first length that reaches ``q``, the starts of a run are neighbours whose successors
all lie ``q`` further on: arithmetic progressions with one difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cormorant.llm.words import Words, join_words, mix, slices, split_words

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _successors(names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranks of the names, the distance to the next place with the same name (0: none), and whether a name repeats."""
    order = np.argsort(names, kind="stable")
    new = np.diff(names[order], prepend=names[order[:1]] + 1) != 0
    ranks, distance, repeats = np.empty(len(at), np.int64), np.zeros(len(at), np.int64), np.zeros(len(at), bool)
    ranks[order] = np.cumsum(new)
    next_same = np.flatnonzero(~new[1:])
    distance[order[next_same]] = at[order[next_same + 1]] - at[order[next_same]]
    repeats[order[next_same]] = repeats[order[next_same + 1]] = True
    return ranks, distance, repeats


def periodic_runs(words: Words, min_length: int, min_periods: int) -> np.ndarray:
    """Rows of document, first word (numbered over all documents), length and period, in this order."""
    document = words.document_of()
    names, at, size, found = mix(words.hashes + mix(document.astype(np.uint64))), np.arange(len(document)), 1, []
    while len(at):
        ranks, distance, repeats = _successors(names, at)
        near = np.flatnonzero((distance > size // 2) & (distance <= size))
        start, period = at[near], distance[near]
        first = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        last = np.append(first[1:], len(start))[:len(first)] - 1
        length = start[last] - start[first] + period[first] + size
        found.append(np.stack([document[start[first]], start[first], length, period[first]], axis=1))
        # a stretch of twice the length can only repeat where both of its halves do
        name_at = np.zeros(len(document) + size, dtype=np.int64)
        name_at[at[repeats]] = ranks[repeats]
        at = at[repeats]
        second = name_at[at + size]
        whole = (second > 0) & (document[at] == document[np.minimum(at + size, len(document) - 1)])
        at, names, size = at[whole], name_at[at[whole]] * (len(document) + 1) + second[whole], 2 * size
    runs = np.concatenate(found) if found else np.empty((0, 4), dtype=np.int64)
    runs = runs[runs[:, 2] >= np.maximum(min_length, min_periods * runs[:, 3])]
    return runs[np.lexsort((runs[:, 3], runs[:, 1]))]


def collapse_runs(docs: DataFrame, min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """Find each document's periodic runs, and keep only the first period of each.

    A run is a stretch of consecutive words that repeats every ``period`` words, the
    smallest such number, for at least ``min_periods`` periods (3 or more) and
    ``min_length`` words, and that can't be extended to either side.  ``docs`` needs ``doc_id``
    (bigint) and ``text``; other columns are ignored.  Returns one row per row of
    ``docs``: doc_id, runs (start, length and period, counted in words from 0, by
    start, then period), and text, the words left with one space between them.

    A word goes if any run has it after its first period.  A null text has no words and becomes an empty one.
    Rows with equal or null ids stay apart.  An empty table gives an empty result.
    Texts are worked on whole; one takes memory of about thirty times its size.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods can't be told from their names")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words = split_words(texts)
                runs = periodic_runs(words, min_length, min_periods)
                covered = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(covered, runs[:, 1] + runs[:, 3], 1)
                np.subtract.at(covered, runs[:, 1] + runs[:, 2], 1)
                text, _ = join_words(words, np.cumsum(covered)[:-1] == 0)
                fields = [pa.array(runs[:, 1] - words.first[runs[:, 0]]), pa.array(runs[:, 2]), pa.array(runs[:, 3])]
                ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(_RUNS.value_type)))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "runs": listed, "text": text})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        collapse, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")


#: SQL that puts the run with the most periods first; of equal ones the earliest, then that with the smallest period.
_STRONGEST = """array_sort(runs, (a, b) -> CASE
    WHEN a.length * b.period <> b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
    WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1)
    ELSE CAST(sign(a.period - b.period) AS INT) END)[0]"""


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the run with the most periods, and digests of all runs and of the text left."""
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    found = collapse_runs(docs).withColumn("best", F.expr(f"IF(size(runs) > 0, {_STRONGEST}, NULL)"))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
