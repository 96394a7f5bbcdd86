"""Exact duplicate removal against a stored index of text digests.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest.
A new batch is reduced to its distinct digests, which a sort-merge anti join
checks against the index (read bucket by bucket, without a shuffle), and those
that are new are appended.  Texts are compared after each run of white space is
replaced by one space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.session import job_dir, shared_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column | str) -> Column:
    """Lowercase hex SHA-256 of a text with runs of white space as one space (null: empty text)."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.sha2(F.regexp_replace(text, WHITE_SPACE, " "), 256)


@dataclass
class DigestIndex:
    """A stored table (digest, keep_id, batch) with one row per distinct text seen so far.

    ``name`` is its name in the session's catalog and ``path`` the shared folder
    that holds it; opening the same path in a later session finds the same rows.
    The number of buckets is fixed when the index is created: about the final
    index size over 256 MB.
    """

    spark: SparkSession
    name: str
    path: str
    buckets: int = 16

    def __post_init__(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest STRING, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(self.buckets)} BUCKETS LOCATION '{self.path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, groups: DataFrame, batch: str) -> None:
        """Append the digests of ``groups`` (digest, keep_id) that the index lacks."""
        known = self.rows().select("digest").hint("merge")
        fresh = groups.select("digest", "keep_id").join(known, "digest", "left_anti")
        (fresh.withColumn("batch", F.lit(batch)).repartition(self.buckets, "digest")
         .write.format("parquet").mode("append").bucketBy(self.buckets, "digest").sortBy("digest")
         .option("path", self.path).saveAsTable(self.name))


def new_index(spark: SparkSession, buckets: int | None = None) -> DigestIndex:
    """An empty index in a fresh folder of the shared directory."""
    path = job_dir(spark, "digest-index")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex(spark, "digest_index_" + path.rsplit("/", 1)[1], path, buckets)


def _groups(rows: DataFrame) -> DataFrame:
    """Per digest: its row with the smallest document id (nulls last, then row number), and its size."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    return (rows.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
            .select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"),
                    "group_size"))


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str, hot_share: int = 1000) -> DataFrame:
    """Which documents of a batch stay, when the index and the batch itself are taken together.

    Returns one row per row of ``docs`` (``doc_id`` bigint and ``text``; other
    columns are ignored): doc_id, keep_id, group_size, kept, text_sha256.  Of
    equal texts in the batch the row with the smallest ``doc_id`` stays (null
    ids come last; of repeated ids one row stays), unless an earlier batch
    already stored the text; then none stays and ``keep_id`` is the stored one.
    Null texts count as empty, and empty texts equal each other.  An empty table
    gives an empty result and leaves the index as it is.

    Groups with more than one ``hot_share``-th of all rows, of which there are
    fewer than ``hot_share``, are looked up by a broadcast join, so no task gets
    all copies of one text.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_digest("text").alias("digest"))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    groups = _groups(rows).checkpoint()
    index.add(groups, batch)
    stored = index.rows().select("digest", F.col("keep_id").alias("stored_id"), "batch")
    groups = groups.join(stored, "digest").select(
        "digest", F.col("stored_id").alias("keep_id"), "group_size",
        F.when(F.col("batch") == batch, F.col("keep_row")).alias("keep_row")).checkpoint()
    hot = groups.where(F.col("group_size") * hot_share > rows.count())
    hot = hot.select("digest", *[F.col(c).alias(f"hot_{c}") for c in ("keep_id", "group_size", "keep_row")])
    tagged = rows.join(F.broadcast(hot), "digest", "left")
    is_hot = F.col("hot_group_size").isNotNull()
    lookup = F.when(is_hot, F.col("row").cast("string")).otherwise(F.col("digest"))
    cold = groups.withColumnRenamed("digest", "lookup")
    found = tagged.withColumn("lookup", lookup).join(cold, "lookup", "left")
    pick = {c: F.when(is_hot, F.col(f"hot_{c}")).otherwise(F.col(c)) for c in ("keep_id", "group_size", "keep_row")}
    return found.select("doc_id", pick["keep_id"].alias("keep_id"), pick["group_size"].alias("group_size"),
                        F.coalesce(pick["keep_row"] == F.col("row"), F.lit(False)).alias("kept"),
                        F.col("digest").alias("text_sha256"))


def keep_first_copies(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """The documents that :func:`deduplicate` keeps, with all their columns."""
    kept = deduplicate(docs, index, batch).where("kept").select(_row_key("doc_id", "text_sha256").alias("__row_key"))
    keyed = docs.withColumn("__row_key", _row_key("doc_id", text_digest("text")))
    return keyed.join(kept, "__row_key", "left_semi").dropDuplicates(["__row_key"]).drop("__row_key")


def _row_key(doc_id: str, digest: Column | str) -> Column:
    return F.concat_ws(":", digest, F.col(doc_id).cast("bigint").cast("string"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies in ``documents``, found by filling a new digest index with the whole table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return deduplicate(docs, new_index(spark), "documents")
