"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it has kept.  Nulls in any
column, repeated rows, empty and very long texts are treated as the stage's operator
says; rows that it doesn't drop stay as they are.  An empty table passes through.  Between stages
they are written to the shared folder and read again, so a lost executor costs
no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cormorant.llm.digest_index import keep_first_copies, new_index
from cormorant.llm.ngram_join import keep_one_per_group
from cormorant.llm.packing import packed_sequences
from cormorant.llm.string_tiling import drop_benchmark_matches
from cormorant.llm.weak_labels import keep_clean
from cormorant.session import StoredTable


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents."""
    return keep_clean(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of equal texts."""
    return keep_first_copies(docs, new_index(spark), "pipeline")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 token ids, with the documents that they come from."""
    return packed_sequences(docs)


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        stored = StoredTable(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
        if before:
            before.remove()
        docs, before = stored.rows, stored
    return docs
