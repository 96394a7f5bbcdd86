"""File sources and sinks.

Every reader returns a lazy DataFrame, so filters and projections applied
later are pushed into the scan by Catalyst (Parquet reports them as
``PushedFilters`` and a pruned ``ReadSchema``).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cormorant.session import side_session

#: Delimited text that keeps every value: quotes are doubled inside quoted text, which may run over several lines; blanks
#: stay, and only an empty field without quotes is null (the reader needs a text for null that no field has).
EXACT_CSV = {"nullValue": "\u0000", "escape": '"', "multiLine": "true", "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan Parquet; the schema comes from the files."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a headed CSV (optionally gzipped); every column is a string.

    A gzipped file is not splittable and becomes one task, so large exports
    should be stored as many files.
    """
    return spark.read.csv(path, header=True, sep=sep, inferSchema=False)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",",
                      null_value: str = "NA") -> DataFrame:
    """Read a headed CSV with inferred types; ``null_value`` reads as null.

    Inference costs one extra pass over the data.
    """
    return spark.read.csv(path, header=True, sep=sep, inferSchema=True,
                          nullValue=null_value)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = ",", header: bool = False) -> DataFrame:
    """Read delimited text against a declared schema, with every text as it was written.

    A quoted text may hold separators, doubled quotes and line breaks; an empty field is null, a quoted
    empty one an empty text.  CSV readers do not enforce ``nullable=False``; rows violating it are
    removed here so the declared schema holds.
    """
    df = spark.read.schema(schema).options(**EXACT_CSV).csv(path, sep=sep, header=header, mode="PERMISSIVE")
    if isinstance(schema, StructType):
        required = [f.name for f in schema.fields if not f.nullable]
        for name in required:
            df = df.where(F.col(name).isNotNull())
    return df


def load_csv(spark: SparkSession, path: str, schema: str, out_dir: str, sep: str = ",", header: bool = True,
             null_value: str = EXACT_CSV["nullValue"]) -> DataFrame:
    """Load delimited text into a typed table, and set damaged records aside.

    An empty field is null, as is one with ``null_value``.  A record is damaged if it has too few or too many fields, or one that doesn't fit its type.  One pass over the
    files writes the loaded rows to ``<out_dir>/damaged=false`` and the damaged records, as text in the
    column ``record``, to ``<out_dir>/damaged=true``.  Raises an error if the two don't add up to the
    records read.  Returns the loaded rows.  Records may run over several lines, so that a file
    is read by one task: large exports should come as many files.
    """
    read = _load_session(spark).read.schema(f"{schema}, record string").options(**EXACT_CSV).csv(
        path, sep=sep, header=header, nullValue=null_value, columnNameOfCorruptRecord="record")
    return _stored(spark, read.withColumn("damaged", F.col("record").isNotNull()), "damaged", out_dir).drop("record")


def _load_session(spark: SparkSession) -> SparkSession:
    """A session for one load, which writes good and bad records side by side, so that tasks needn't sort them.

    Spark can't send some fitted models to its executors once their session has counted rows with an
    observation.  So loads count theirs in a session of their own.
    """
    return side_session(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"})


def _stored(spark: SparkSession, read: DataFrame, flag: str, out_dir: str) -> DataFrame:
    """Write records to a folder for each value of ``flag``; the good ones, once both add up to the records read."""
    seen = Observation()
    read.observe(seen, F.count(F.lit(1)).alias("records")).write.mode("overwrite").partitionBy(flag).parquet(out_dir)
    records, stored = seen.get["records"], spark.read.schema(read.schema).parquet(out_dir)
    if stored.count() != records:
        raise RuntimeError(f"{records} records read, but {stored.count()} stored under {out_dir}")
    return stored.where(~F.col(flag)).drop(flag)


def read_text_records(spark: SparkSession, path: str, sep: str,
                      fields: list[tuple[str, str]]) -> DataFrame:
    """Split text lines on ``sep`` into named, typed fields.

    ``fields`` is a list of ``(name, spark_type)``; a field that is missing
    or does not parse becomes null.
    """
    parts = F.split(F.col("value"), sep if len(sep) > 1 else _quote(sep))
    cols = [F.get(parts, i).try_cast(t).alias(name) for i, (name, t) in enumerate(fields)]
    return spark.read.text(path).select(*cols)


def load_text_records(spark: SparkSession, path: str, sep: str, fields: list[tuple[str, str]], out_dir: str) -> DataFrame:
    """Load text lines of fixed fields, and set aside those that lack one.

    Complete records go to ``<out_dir>/incomplete=false``, the others to ``<out_dir>/incomplete=true``,
    with the fields that could be read.  Raises an error if they don't add up to the lines read.
    """
    incomplete = ~reduce(and_, [F.col(name).isNotNull() for name, _ in fields])
    read = read_text_records(_load_session(spark), path, sep, fields).withColumn("incomplete", incomplete)
    return _stored(spark, read, "incomplete", out_dir)


def _quote(sep: str) -> str:
    return "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Parquet, replacing earlier output by default."""
    df.write.mode(mode).parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON lines, replacing earlier output by default.

    Null fields are omitted from the files, so read them back with a schema.
    """
    df.write.mode(mode).json(path)


def sql_over_tables(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL in which ``{name}`` placeholders refer to the given DataFrames."""
    return spark.sql(text, **tables)


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: StructType | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the table ``name`` as a file stream with a declared schema.

    New files landing as ``<base_dir>/<name>.parquet`` (a file, or a folder
    of part files) are picked up batch by batch; the checkpoint of the
    consuming query records which files were read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The last character as a one-letter class makes the path a glob, which
    # the file stream source accepts for a single file as well as a folder.
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")
