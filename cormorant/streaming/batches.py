"""Tables that grow batch by batch.

Each batch's rows stand in a folder of their own, ``batch=<id>``, which is written
in overwrite mode: a batch that is repeated after a failure replaces itself, and none
counts twice.  What a reader wants per key, such as the latest row or a total, is
formed while reading, so the order of the batches doesn't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, path: str, batch_id: int | str) -> None:
    """Store one batch, in place of an earlier attempt at it."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark can reach."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches with their ``batch``; none if no batch was stored yet."""
    schema = f"{schema}, batch string"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def latest_rows(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per key the row with the greatest ``version``; rows equal in both must be copies."""
    rest = [c for c in df.columns if c not in keys and c != version]
    best = df.groupBy(*keys).agg(F.max(F.struct(version, *rest)).alias("__best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in df.columns])


def run_stream(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str):
    """Hand every batch of a stream to ``write``, until the input is consumed.

    The checkpoint keeps what was read; with the same one, a later run goes on from there.
    """
    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
