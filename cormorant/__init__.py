"""cormorant: a PySpark library for cleaning, profiling, feature engineering,
model training, recommendation and sequence analytics over tables.

Operators are plain ``DataFrame -> DataFrame`` functions (or standard
``pyspark.ml`` stages) that compose with ``DataFrame.transform``.  Jobs in
``cormorant.plans`` bind them to concrete tables; each job takes a
``SparkSession`` and a folder of Parquet tables and returns a DataFrame.
"""

__version__ = "0.1.0"
