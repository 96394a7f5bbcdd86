"""Hashes sent from chunks of documents to buckets, and answers sent back.

To learn which words or word runs other documents have, a table's texts are cut
into chunks and the hashes into buckets, both of bounded size.  Each chunk sends
each bucket one row with its share of the hashes, packed as bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
LOW_BITS = np.uint64(0xFFFFFFFF)


def row_key() -> Column:
    """Tells rows apart by id and text."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text")


def chunked(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Documents as (doc_id, text, row_key, chunk), the number of chunks, and the number of rows.

    There are as many chunks as shuffle partitions, or more, so that each holds
    about 8 MB of text at most.
    """
    size = docs.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = max(-(-(size[0] or 0) // CHUNK_BYTES), partitions)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").withColumn("row_key", row_key())
    return rows.withColumn("chunk", F.pmod("row_key", F.lit(chunks)).cast("int")), chunks, size[1]


def short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32-bit hash in one number."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (hashes & LOW_BITS)


def found_in(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(among):
        return np.zeros(len(values), dtype=bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def messages_to(chunk: int, buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per bucket with its share of each column as bytes; ``buckets`` is sorted."""
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1))
    ends = [*cuts[1:].tolist(), len(buckets)]
    packed = {name: pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())
              for name, values in columns.items()}
    return pa.table({"chunk": pa.array([chunk] * len(cuts), pa.int32()),
                     "bucket": pa.array(buckets[cuts].astype(np.int32)), **packed})
