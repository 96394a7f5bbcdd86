"""Arrays, nested data and reshaping, all in native expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOX_FIELDS = ["start_x", "start_y", "end_x", "end_y"]


def split_list(c: Column, sep: str = ", ") -> Column:
    """Split a delimited string on an exact separator, keeping empty pieces."""
    import re
    return F.split(c, re.escape(sep), -1)


def explode_list(df: DataFrame, col: str, sep: str = ", ", out: str = "item") -> DataFrame:
    """One row per item of a delimited string; a null string gives no row."""
    return df.withColumn(out, F.explode(split_list(F.col(col), sep)))


def multi_hot(df: DataFrame, col: str, sep: str = ", ", values: Sequence[str] | None = None,
              prefix: str = "") -> DataFrame:
    """One 0/1 indicator column per distinct item of a delimited string.

    Only the distinct items reach the driver, as they are the columns.  Each
    indicator is an ``array_contains`` on the row itself, so no pivot
    shuffle or join back is needed.
    """
    items = split_list(F.col(col), sep)
    if values is None:
        found = (df.select(F.explode(items).alias("__i")).where("__i IS NOT NULL").distinct().orderBy("__i").collect())
        values = [r["__i"] for r in found]
    return df.withColumns({f"{prefix}{v}": F.coalesce(F.array_contains(items, F.lit(v)), F.lit(False)).cast("int")
                           for v in values})


def wide_to_long(df: DataFrame, by: Iterable[str], cols: Iterable[str], name: str = "field",
                 value: str = "value", value_type: str = "double") -> DataFrame:
    """One row per key and non-null value of the listed columns."""
    cols = list(cols)
    long = df.select(*by, *[F.col(c).cast(value_type).alias(c) for c in cols]).unpivot(
        list(by), cols, name, value)
    return long.where(F.col(value).isNotNull())


def parse_box(entry: Column) -> Column:
    """'label,x1,y1,x2,y2' as a struct; bad numeric fields become null."""
    parts = F.split(entry, ",", -1)
    fields = [F.get(parts, 0).alias("breed")]
    for i, name in enumerate(BOX_FIELDS, start=1):
        fields.append(F.trim(F.get(parts, i)).try_cast("int").alias(name))
    return F.struct(*fields)


def parse_boxes(df: DataFrame, col: str, out: str = "dogs", count_col: str = "dog_count") -> DataFrame:
    """Turn an array of box strings into an array of typed structs, with its length."""
    arr = F.transform(F.col(col), parse_box)
    return df.withColumn(out, arr).withColumn(count_col, F.size(F.col(out)).cast("int")).withColumn(
        count_col, F.when(F.col(out).isNull(), F.lit(None)).otherwise(F.col(count_col)).cast("int"))


def box_area(b: Column) -> Column:
    """(end_x - start_x) * (end_y - start_y) in 64-bit integers."""
    return ((b["end_x"].cast("bigint") - b["start_x"].cast("bigint"))
            * (b["end_y"].cast("bigint") - b["start_y"].cast("bigint")))


def box_coverage(df: DataFrame, boxes: str, width: str, height: str, pixels_col: str = "dog_pixels",
                 pct_col: str = "dog_percent") -> DataFrame:
    """Summed box area per row (overlaps count twice) and its percent of width x height.

    Null when the list is null or any box has a null coordinate; 0 for an
    empty list.
    """
    total = F.aggregate(F.col(boxes), F.lit(0).cast("bigint"), lambda acc, b: acc + box_area(b))
    area = F.col(width).cast("bigint") * F.col(height).cast("bigint")
    return df.withColumn(pixels_col, total).withColumn(
        pct_col, F.try_divide(F.lit(100.0) * F.col(pixels_col), area.cast("double")))
