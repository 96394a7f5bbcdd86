"""Equal rows may stand as one row with their number as weight; models and scores stay the same."""
from pyspark.sql import functions as F
from cormorant.plans import flights


def test_duration_cells_stand_for_all_flights(spark, small_dir):
    cells, parts = flights._duration_cells(spark, small_dir), flights._duration_split(spark, small_dir)
    for name, rows in zip(("train", "test"), parts):
        own = cells.where(F.col("split") == name)
        assert own.agg(F.sum("flights")).first()[0] == rows.count() and own.count() == rows.distinct().count()
    for rows in (cells, *parts):
        rows.unpersist()
