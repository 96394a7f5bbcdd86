"""Readers and writers round-trip small files the test writes itself."""

import csv
import gzip
import os

import pytest

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cormorant.operators import clean
from cormorant.sources import (load_csv, load_text_records, read_csv, read_csv_inferred, read_csv_typed, read_parquet,
                               read_text_records, sql_over_tables, write_json, write_parquet)


def test_csv_readers(spark, out_dir):
    path = os.path.join(out_dir, "a.csv.gz")
    with gzip.open(path, "wt") as f:
        f.write("place,wait time (min),n\nLAX,120,NA\nsfo ,,3\n")
    raw = read_csv(spark, path)
    assert [t for _, t in raw.dtypes] == ["string", "string", "string"] and raw.count() == 2
    inferred = read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["n"] == "int" and inferred.where(F.col("n").isNull()).count() == 1
    typed_path = os.path.join(out_dir, "m.txt")
    with open(typed_path, "w") as f:
        f.write("1;free prize;1\n2;hello;0\n;missing id;1\n")
    schema = StructType([StructField("id", IntegerType(), False), StructField("text", StringType()),
                         StructField("label", IntegerType())])
    typed = read_csv_typed(spark, typed_path, schema, sep=";")
    assert sorted(r["id"] for r in typed.collect()) == [1, 2]


def test_text_records_and_casts(spark, out_dir):
    path = os.path.join(out_dir, "r.txt")
    with open(path, "w") as f:
        f.write("1,10,4.5\n2,x,3\n3,12\n")
    df = read_text_records(spark, path, ",", [("user", "int"), ("item", "int"), ("rating", "double")])
    got = sorted(map(tuple, df.collect()), key=str)
    assert got == [(1, 10, 4.5), (2, None, 3.0), (3, 12, None)]
    casted = clean.cast_columns(spark.createDataFrame([("1.0",), ("1.5",), ("x",)], "v string"), {"v": "int"})
    assert [r["v"] for r in casted.collect()] == [1, None, None]


def test_parquet_and_json_round_trip(spark, small_dir, out_dir):
    orders = read_parquet(spark, os.path.join(small_dir, "orders.parquet"))
    p = os.path.join(out_dir, "o")
    write_parquet(orders, p)
    write_parquet(orders, p)
    assert read_parquet(spark, p).exceptAll(orders).count() == 0 and read_parquet(spark, p).count() == orders.count()
    j = os.path.join(out_dir, "j")
    with_null = orders.limit(5).withColumn("note", F.lit(None).cast("string"))
    write_json(with_null, j)
    back = spark.read.schema(with_null.schema).json(j)
    assert back.exceptAll(with_null).count() == 0


def test_sql_over_tables(spark):
    df = spark.createDataFrame([(10,), (20,)], "m int")
    out = sql_over_tables(spark, "SELECT avg(m) AS a FROM {t}", t=df).first()["a"]
    assert out == 15.0


#: Texts made up to break a reader that guesses at quotes, blanks, line ends or nulls.
AWKWARD = ["", " ", "  two  ", "a;b,c", 'say "hi"', '"', '""', "\\", "end\\", "\\n", "line\nbreak", "cr\rlf\r\n", "\ttab\t", "é ü 😀", "#x",
           "null", "NULL", "'", "\n", '";"', "0", "-"]


@pytest.mark.parametrize("sep", [";", ","])
def test_typed_csv_keeps_every_text(spark, out_dir, sep):
    with open(os.path.join(out_dir, "m.csv"), "w", newline="") as f:
        writer = csv.writer(f, delimiter=sep, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\n")
        writer.writerows((i, text) for i, text in enumerate(AWKWARD))
        f.write(f"99{sep}\n")
    got = {r.id: r.text for r in read_csv_typed(spark, out_dir, "id int, text string", sep=sep).collect()}
    assert got == {**dict(enumerate(AWKWARD)), 99: None}


def test_damaged_records_are_set_aside(spark, out_dir):
    src, target = os.path.join(out_dir, "src"), os.path.join(out_dir, "loaded")
    os.mkdir(src)
    for name, lines in (("a", ["1,x,2024-01-02 03:04:05.000006", "2", "3,NA,NA", "4,y,NA,more"]), ("b", ['5,"p\nq",NA', "z,w,NA"])):
        with open(os.path.join(src, name), "w") as f:
            f.write("\n".join(["id,text,at", *lines]) + "\n")
    for _ in range(2):
        rows = load_csv(spark, src, "id int, text string, at timestamp_ntz", target, null_value="NA")
    assert sorted((r.id, r.text, str(r.at)) for r in rows.collect()) == [
        (1, "x", "2024-01-02 03:04:05.000006"), (3, None, "None"), (5, "p\nq", "None")]
    damaged = spark.read.parquet(f"{target}/damaged=true")
    assert sorted(r.record.strip() for r in damaged.collect()) == ["2", "4,y,NA,more", "z,w,NA"]


def test_incomplete_lines_are_set_aside(spark, out_dir):
    path = os.path.join(out_dir, "r.txt")
    with open(path, "w") as f:
        f.write("1,10,4.5\n2,x,3\n3,12\n4,13,\n5,14,2\n")
    fields = [("user", "int"), ("item", "int"), ("rating", "double")]
    rows = load_text_records(spark, path, ",", fields, f"{out_dir}/loaded")
    assert sorted(map(tuple, rows.collect())) == [(1, 10, 4.5), (5, 14, 2.0)]
    assert spark.read.parquet(f"{out_dir}/loaded/incomplete=true").count() == 3


def bytes_read(spark):
    return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())


def test_loads_read_their_files_once(spark, out_dir):
    path = os.path.join(out_dir, "rows.csv")
    with open(path, "w") as f:
        f.write("id,text\n" + f"1,{'x' * 90}\n" * 40_000)
    for name, load in (("csv", lambda to: load_csv(spark, path, "id int, text string", to)),
                       ("text", lambda to: load_text_records(spark, path, ",", [("id", "int"), ("text", "string")], to))):
        before = bytes_read(spark)
        rows = load(os.path.join(out_dir, name))
        assert os.path.getsize(path) <= bytes_read(spark) - before < 1.5 * os.path.getsize(path)
        assert rows.count() == 40_000


def test_loads_of_no_records(spark, out_dir):
    path = os.path.join(out_dir, "empty.csv")
    for text in ("", "id,text\n"):
        with open(path, "w") as f:
            f.write(text)
        assert load_csv(spark, path, "id int, text string", f"{out_dir}/csv").collect() == []
    with open(path, "w"):
        assert load_text_records(spark, path, ",", [("id", "int")], f"{out_dir}/text").collect() == []


def test_models_run_after_a_load(spark, out_dir):
    with open(os.path.join(out_dir, "rows.csv"), "w") as f:
        f.write("x,label\n" + "".join(f"{i},{i % 3 // 2}\n" for i in range(60)))
    loaded = load_csv(spark, f"{out_dir}/rows.csv", "x double, label double", f"{out_dir}/loaded")
    for rows in (loaded, spark.sparkContext.parallelize([(1.0, 0.0), (2.0, 1.0), (3.0, 0.0)]).toDF("x double, label double")):
        features = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)
        scored = LogisticRegression(maxIter=2).fit(features).transform(features)
        assert scored.select("prediction").localCheckpoint().count() == rows.count()
