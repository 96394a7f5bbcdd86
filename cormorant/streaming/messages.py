"""Scoring of text messages as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.operators.evaluate import class1_score
from cormorant.plans.messages import MESSAGE_SCHEMA, fit_spam_model, spam_frames
from cormorant.session import job_dir
from cormorant.sources import table_stream
from cormorant.streaming.batches import path_exists, read_batches, run_stream, write_batch

SCORE_SCHEMA = "sms_id bigint, spam_probability double, is_spam boolean"


def spam_scores(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """The model's probability of spam for each message; a message without text has an empty one."""
    scored = model.transform(messages.select("sms_id", F.coalesce("text", F.lit("")).alias("text")))
    return scored.select("sms_id", class1_score().alias("spam_probability")).withColumn(
        "is_spam", F.col("spam_probability") > 0.5)


def messages_spam_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Score arriving messages with a saved spam model, and keep every message's score.

    The model in ``<out_dir>/model`` is used; if there is none, it is trained on the labelled messages and saved
    there.  With the same ``out_dir`` a later run goes on where the last one stopped.
    """
    out_dir = out_dir or job_dir(spark, "spam_scores")
    if not path_exists(spark, f"{out_dir}/model"):
        train, test = spam_frames(spark, base_dir)
        fit_spam_model(train).save(f"{out_dir}/model")
        train.unpersist()
        test.unpersist()
    model = PipelineModel.load(f"{out_dir}/model")
    run_stream(table_stream(spark, base_dir, "messages", MESSAGE_SCHEMA, max_files_per_trigger),
               lambda batch, n: write_batch(spam_scores(model, batch), f"{out_dir}/scores", n), f"{out_dir}/checkpoint")
    return read_batches(spark, f"{out_dir}/scores", SCORE_SCHEMA).drop("batch")
