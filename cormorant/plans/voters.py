"""Council voting-record jobs: name cleaning, signatures, rule values and attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.functions import keyed_uniform, squash_spaces
from cormorant.operators import clean, sequences, splits, transforms
from cormorant.sources import load_table


def voters(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "voters")


def voter_names_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct names of 1-19 characters without underscores, split into name parts."""
    names = voters(spark, base_dir).select("voter_name").where(F.col("voter_name").isNotNull()).distinct()
    names = clean.filter_by_length(names, "voter_name", 0, 20)
    names = names.where(~F.col("voter_name").contains("_"))
    names = transforms.split_names(names, "voter_name")
    return transforms.join_name_parts(names, "voter_name")


NAMES_CLEAN_SQL = r"""
WITH n AS (SELECT DISTINCT voter_name FROM voters WHERE voter_name IS NOT NULL),
k AS (SELECT voter_name, regexp_split_to_array(voter_name, '[ \t\n\r\f\x0B]+') AS t FROM n
      WHERE length(voter_name) > 0 AND length(voter_name) < 20 AND NOT contains(voter_name, '_'))
SELECT voter_name, t[1] AS first_name, t[len(t)] AS last_name, array_to_string(t[1:len(t) - 1], ' ')
  AS first_and_middle_name FROM k
"""


def voter_title_values(spark: SparkSession, base_dir: str, seed: int = 5) -> DataFrame:
    """A value per voting record by title: a keyed uniform draw for councilmembers, 2 for the mayor, else 0."""
    v = voters(spark, base_dir)
    t = F.col("title")
    v = splits.number_repeats(v)
    draw = keyed_uniform(seed, "vote_date", "agenda_item_id", "title", "voter_name", "vote", "__repeat")
    v = transforms.assign_by_rules(v, "random_val", [(t == "Councilmember", draw), (t == "Mayor", F.lit(2.0))],
                                   F.lit(0.0))
    return v.select("vote_date", "agenda_item_id", "title", "voter_name", "random_val")


def voter_attendance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned name and title: agenda items voted on and counts of each vote."""
    v = voters(spark, base_dir).dropDuplicates().where(F.col("voter_name").isNotNull())
    v = v.withColumn("voter_name", squash_spaces("voter_name"))
    vote = F.col("vote")
    return v.groupBy("voter_name", "title").agg(
        F.count_distinct("agenda_item_id").alias("items"),
        F.count_if(vote == "YES").alias("yes"), F.count_if(vote == "NO").alias("no"),
        F.count_if(vote == "ABSTAIN").alias("abstain"), F.count_if(vote == "ABSENT").alias("absent"))


ATTENDANCE_SQL = r"""
WITH v AS (SELECT DISTINCT * FROM voters WHERE voter_name IS NOT NULL)
SELECT regexp_replace(regexp_replace(voter_name, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'),
  '[ \t\n\r\f\x0B]+', ' ', 'g') AS voter_name, title,
  count(DISTINCT agenda_item_id) AS items, count(*) FILTER (WHERE vote = 'YES') AS yes,
  count(*) FILTER (WHERE vote = 'NO') AS no, count(*) FILTER (WHERE vote = 'ABSTAIN') AS abstain,
  count(*) FILTER (WHERE vote = 'ABSENT') AS absent
FROM v GROUP BY 1, 2
"""


def voter_name_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names grouped by their sorted characters, such as swapped-letter typos."""
    return sequences.group_by_signature(voters(spark, base_dir), "voter_name", "names")


SIGNATURES_SQL = """
WITH n AS (SELECT DISTINCT voter_name FROM voters WHERE voter_name IS NOT NULL)
SELECT array_to_string(list_sort(string_split(voter_name, '')), '') AS signature, list_sort(list(voter_name)) AS names,
  CAST(count(*) AS INTEGER) AS n FROM n GROUP BY 1
"""
