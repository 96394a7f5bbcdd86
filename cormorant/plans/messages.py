"""Message jobs: text cleaning, tokens, terms, hashed counts, TF-IDF and spam models."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.operators import evaluate, splits, text, tuning
from cormorant.operators.evaluate import ExactAUCEvaluator
from cormorant.session import small_result
from cormorant.sources import read_csv_typed

MESSAGE_SCHEMA = "sms_id bigint, text string, label int"
SPLIT_SEED = 42


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages read with their declared schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{base_dir.rstrip('/')}/messages.parquet")


def load_message_export(spark: SparkSession, path: str) -> DataFrame:
    """Load labelled messages from semicolon-separated files without a header, with every text as it was sent."""
    return read_csv_typed(spark, path, MESSAGE_SCHEMA, sep=";")


def messages_clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message text with punctuation and digits replaced by spaces and space runs collapsed."""
    return messages(spark, base_dir).select("sms_id", text.clean_text_expr(F.col("text")).alias("clean_text"))


CLEAN_TEXT_SQL = r"""
SELECT sms_id, regexp_replace(regexp_replace(text, '[_():;,.!?\-0-9]', ' ', 'g'), ' {2,}', ' ', 'g') AS clean_text
FROM messages
"""


def messages_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased cleaned text split at every white-space character."""
    return messages_clean_text(spark, base_dir).select("sms_id", text.tokens_expr(F.col("clean_text")).alias("words"))


def messages_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message words without English stop words."""
    return text.remove_stop_words(messages_tokens(spark, base_dir), "words", "terms").select("sms_id", "terms")


def messages_hashed_term_counts(spark: SparkSession, base_dir: str, buckets: int = 1024) -> DataFrame:
    """Per message and hash bucket, the number of its terms in that bucket (MurmurHash3, as HashingTF)."""
    terms = messages_terms(spark, base_dir).where(F.col("terms").isNotNull())
    return text.term_bucket_counts(terms, "sms_id", "terms", buckets, "bucket", "count")


def messages_tf_idf(spark: SparkSession, base_dir: str, buckets: int = 1024) -> DataFrame:
    """Hashed term counts weighted by ln((m + 1) / (df + 1)) over all messages.

    Document frequencies are one aggregate over the (message, bucket)
    entries; the per-bucket table is at most ``buckets`` rows.
    """
    counts = messages_hashed_term_counts(spark, base_dir, buckets)
    m = messages(spark, base_dir).select(F.count(F.lit(1))).scalar()
    return text.tf_idf_entries(counts, "sms_id", "bucket", "count", m, "weight")


def messages_duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts occurring more than once, with copies, first id and label counts."""
    m = messages(spark, base_dir).where(F.col("text").isNotNull())
    g = m.groupBy("text").agg(F.count(F.lit(1)).alias("copies"), F.min("sms_id").alias("min_sms_id"),
                              F.count_if(F.col("label") == 1).alias("spam_rows"),
                              F.count_if(F.col("label") == 0).alias("ham_rows"))
    return g.where(F.col("copies") >= 2)


DUPLICATE_TEXTS_SQL = """
SELECT text, count(*) AS copies, min(sms_id) AS min_sms_id, count(*) FILTER (WHERE label = 1) AS spam_rows,
  count(*) FILTER (WHERE label = 0) AS ham_rows FROM messages WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2
"""


def spam_text_stages(buckets: int = 1024, binary: bool = False, reg: float = 0.2):
    """Clean, tokenize, remove stop words, hash, weight by IDF and classify; every stage fits on training rows.

    The penalty applies to features scaled to unit standard deviation.
    """
    clean = SQLTransformer(statement="SELECT *, regexp_replace(regexp_replace(text, '[_():;,.!?\\\\-0-9]', ' '), "
                                     "' {2,}', ' ') AS clean_text FROM __THIS__")
    hashing = text.hashing_stage("terms", "tf", buckets, binary)
    lr = LogisticRegression(featuresCol="tfidf", labelCol="label", regParam=reg)
    stages = [clean, Tokenizer(inputCol="clean_text", outputCol="words"), text.stop_word_remover("words", "terms"),
              hashing, text.idf_stage("tf", "tfidf"), lr]
    return stages, hashing, lr


def spam_frames(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labelled messages split 80/20 by a keyed draw on the message id."""
    m = messages(spark, base_dir).where(F.col("label").isNotNull() & F.col("text").isNotNull())
    tagged = splits.assign_split(m, {"train": 0.8, "test": 0.2}, SPLIT_SEED, key=["sms_id"])
    cols = ["sms_id", "text", "label"]
    return (tagged.where("split = 'train'").select(*cols).persist(StorageLevel.MEMORY_AND_DISK),
            tagged.where("split = 'test'").select(*cols).persist(StorageLevel.MEMORY_AND_DISK))


def fit_spam_model(train: DataFrame):
    """The spam model together with its text stages, so that it scores messages as they arrive."""
    return Pipeline(stages=spam_text_stages()[0]).fit(train)


def spam_text_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spam classifier on cleaned, tokenized, hashed and IDF-weighted text: its test confusion matrix."""
    train, test = spam_frames(spark, base_dir)
    model = fit_spam_model(train)
    return small_result(evaluate.confusion_matrix(model.transform(test), "label", "prediction", "rows"), (train, test))


def spam_text_tuning(spark: SparkSession, base_dir: str, k: int = 3, parallelism: int | None = None) -> DataFrame:
    """Buckets x binary x reg x L1-mix grid of the spam pipeline by k-fold exact ROC area.

    Cleaning, tokens and stop-word removal learn nothing from the data, so
    they run once on the training rows; hashing, IDF and the classifier are
    fitted inside every fold.
    """
    train, _ = spam_frames(spark, base_dir)
    stages, hashing, lr = spam_text_stages()
    terms = Pipeline(stages=stages[:3]).fit(train).transform(train).select("sms_id", "terms", "label")
    terms = terms.persist(StorageLevel.MEMORY_AND_DISK)
    table, _ = tuning.grid_search(
        spark, terms, None, Pipeline(stages=stages[3:]), ExactAUCEvaluator(),
        {"buckets": (hashing.numFeatures, [1024, 4096, 16384]), "binary": (hashing.binary, [True, False]),
         "reg_param": (lr.regParam, [0.01, 0.1, 1.0, 10.0]), "l1_ratio": (lr.elasticNetParam, [0.0, 0.5, 1.0])},
        {"buckets": "int", "binary": "boolean", "reg_param": "double", "l1_ratio": "double"}, "mean_auc",
        k=k, parallelism=parallelism, fold_key=["sms_id"])
    return small_result(table, (terms, train))
