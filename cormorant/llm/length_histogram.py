"""Exact token-length histogram, from which any context limit can be answered."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.tokens import default_vocabulary, load_encoder
from cormorant.llm.words import slices
from cormorant.operators.ordering import global_running_sums


def token_lengths(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encoded length of each text, one row per document: ``length``."""
    vocabulary = vocabulary or default_vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary)
        for batch in batches:
            for _, texts in slices(batch):
                yield pa.RecordBatch.from_arrays([pa.array([len(encode(t or "")) for t in texts.to_pylist()],
                                                           pa.int64())], ["length"])

    return docs.select("text").mapInArrow(count, "length bigint")


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per encoded length that occurs, with sums over this and all greater lengths.

    Columns: length, documents; documents_from and tokens_from (documents of at
    least this length and their tokens); fitting_share (share of documents no
    longer than this); tokens_cut (all tokens left if every document is cut to
    this length).  Null texts have no tokens.  An empty table gives no rows.
    """
    histogram = token_lengths(docs, vocabulary).groupBy("length").agg(F.count(F.lit(1)).alias("documents"))
    sums = {"documents_from": F.col("documents"), "tokens_from": F.col("documents") * F.col("length")}
    out = global_running_sums(histogram, [F.col("length").desc()], sums, inclusive=True).checkpoint()
    total = out.agg(F.max("documents_from").alias("d"), F.max("tokens_from").alias("t")).first()
    longer = F.col("documents_from") - F.col("documents")
    return out.select(
        "length", "documents", "documents_from", "tokens_from",
        (F.lit(1.0) - longer / F.lit(total.d)).alias("fitting_share"),
        (F.lit(total.t) - F.col("tokens_from") + F.col("length") * F.col("documents_from")).alias("tokens_cut"))


def tokens_at_limit(histogram: DataFrame, limit: int) -> int:
    """All tokens left if every document is cut to ``limit``, for any limit, from a histogram."""
    short = F.sum(F.least(F.col("length"), F.lit(limit)) * F.col("documents"))
    return histogram.agg(short).first()[0] or 0


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents do not exceed (null if there are none)."""
    return histogram.where(F.col("fitting_share") >= share).agg(F.min("length")).first()[0]


def document_token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The length histogram of ``documents``."""
    return length_histogram(spark.read.parquet(f"{sf_dir}/documents.parquet"))
