"""Session construction and shared-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cormorant", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library assumes.

    On a cluster, pass the real master and a shuffle-partition count sized
    for the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and job-owned tables live there, so every executor can
    reach them.  The setting is read from the session; only a local-mode
    session without it gets a private temporary folder (as in tests).
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="cormorant-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder for one run of a job, inside the shared folder (Spark creates it on writing)."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def side_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Another session with the settings of ``spark``, but for those given.

    PySpark points ``RDD.toDF`` to each new session; here it stays with the one it had.
    """
    to_df = RDD.toDF
    side = spark.newSession()
    RDD.toDF = to_df
    for key, value in (spark.conf.getAll | settings).items():
        if side.conf.isModifiable(key):
            side.conf.set(key, value)
    return side


class StoredTable:
    """Rows written once to a fresh folder of the shared directory, for loops that reuse them.

    Unlike ``checkpoint()``, reading them back starts from a clean plan: the
    constraints that Spark derives don't pile up from round to round.
    """

    def __init__(self, df: DataFrame, name: str) -> None:
        self._spark = df.sparkSession
        self._path = job_dir(self._spark, name)
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def remove(self) -> None:
        """Delete the folder that this object has written."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def small_result(df: DataFrame, release=()) -> DataFrame:
    """Compute a job's result now, in the shared folder, and release the cached inputs it needed."""
    shared_dir(df.sparkSession)
    out = df.checkpoint()
    for r in release:
        r.unpersist()
    return out
