"""Text features: cleaning, tokens, stop words, hashed counts and IDF.

Cleaning and token splitting are native string expressions; stop words,
hashing and IDF are the standard ``pyspark.ml`` stages, so the same steps
can be fitted inside a pipeline on training rows only.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters replaced by a space before tokenizing: _ ( ) : ; , . ! ? - and digits.
PUNCTUATION_PATTERN = r"[_():;,.!?\-0-9]"


def clean_text_expr(c: Column) -> Column:
    """Replace punctuation and digits by spaces, then collapse space runs (no trim)."""
    return F.regexp_replace(F.regexp_replace(c, PUNCTUATION_PATTERN, " "), " {2,}", " ")


def clean_text(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Add (or replace) a cleaned copy of a text column."""
    return df.withColumn(out or col, clean_text_expr(F.col(col)))


def tokens_expr(c: Column) -> Column:
    """Lower-case, then split at every single white-space character.

    Leading and inner empty tokens stay; trailing empty tokens are dropped
    (the behaviour of a Java ``split``).  Null text gives a null array.
    """
    parts = F.split(F.lower(c), r"[ \t\n\r\f\u000B]", -1)
    keep = F.array_compact(F.transform(parts, lambda t, i: F.when(
        (t != F.lit("")) | (i < F.lit(0)), i)))
    last = F.array_max(keep)
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.when(last.isNull(), F.array().cast("array<string>"))
         .otherwise(F.slice(parts, 1, last + 1)))


def tokenize(df: DataFrame, col: str, out: str = "words") -> DataFrame:
    """Add the token array of a text column."""
    return df.withColumn(out, tokens_expr(F.col(col)))


def english_stop_words() -> list[str]:
    """The stock English stop-word list of Spark's ``StopWordsRemover``."""
    return StopWordsRemover.loadDefaultStopWords("english")


def stop_word_remover(col: str = "words", out: str = "terms", words: list[str] | None = None) -> StopWordsRemover:
    """Case-insensitive stop-word removal stage (the English list by default)."""
    return StopWordsRemover(inputCol=col, outputCol=out, stopWords=words or english_stop_words(),
                            caseSensitive=False, locale="en_US")


def remove_stop_words(df: DataFrame, col: str = "words", out: str = "terms",
                      words: list[str] | None = None) -> DataFrame:
    """Remove stop words from a token array, keeping the order of the rest."""
    return stop_word_remover(col, out, words).transform(df)


def hashing_stage(col: str = "terms", out: str = "tf", buckets: int = 1024, binary: bool = False) -> HashingTF:
    """Term counts (or presence) in ``buckets`` MurmurHash3 buckets (seed 42)."""
    return HashingTF(inputCol=col, outputCol=out, numFeatures=buckets, binary=binary)


def hashed_term_counts(df: DataFrame, col: str = "terms", buckets: int = 1024,
                       binary: bool = False, out: str = "tf") -> DataFrame:
    """Add the hashed term-count vector of a token array."""
    return hashing_stage(col, out, buckets, binary).transform(df)


def term_buckets(terms: DataFrame, term: str = "term", buckets: int = 1024) -> DataFrame:
    """The hash bucket of each distinct term, exactly as :class:`HashingTF` assigns it.

    Each distinct term is hashed once (as a one-term document), so the
    per-document work is an equi-join on the term instead of expanding a
    ``buckets``-wide vector per document.
    """
    vocab = terms.select(term).where(F.col(term).isNotNull()).distinct()
    one = vocab.select(term, F.array(F.col(term)).alias("__one"))
    hashed = HashingTF(inputCol="__one", outputCol="__v", numFeatures=buckets).transform(one)
    return hashed.select(term, (F.array_position(vector_to_array(F.col("__v")), 1.0) - 1).cast("int").alias("bucket"))


def term_bucket_counts(docs: DataFrame, doc: str, terms: str, buckets: int = 1024, index_col: str = "bucket",
                       count_col: str = "count") -> DataFrame:
    """Per document and hash bucket, the number of its terms in the bucket (as a double)."""
    tokens = docs.select(doc, F.explode(F.col(terms)).alias("__term"))
    vocab = term_buckets(tokens, "__term", buckets)
    return (tokens.join(vocab, "__term")
                  .groupBy(doc, F.col("bucket").alias(index_col))
                  .agg(F.count(F.lit(1)).cast("double").alias(count_col)))


def idf_stage(col: str = "tf", out: str = "tfidf") -> IDF:
    """Inverse document frequency ln((m + 1) / (df + 1)) weighting stage."""
    return IDF(inputCol=col, outputCol=out)


def sparse_entries(df: DataFrame, vec: str, keys: list[str], index_col: str = "bucket",
                   value_col: str = "count") -> DataFrame:
    """One row per non-zero entry of a vector column: keys, index, value."""
    arr = vector_to_array(F.col(vec))
    nz = F.filter(F.transform(arr, lambda x, i: F.struct(i.alias("i"), x.alias("x"))),
                  lambda e: e["x"] != 0)
    return (df.select(*keys, F.explode(nz).alias("__e"))
              .select(*keys, F.col("__e.i").cast("int").alias(index_col), F.col("__e.x").alias(value_col)))


__all__ = ["PUNCTUATION_PATTERN", "term_bucket_counts", "term_buckets", "tf_idf_entries", "clean_text", "clean_text_expr", "english_stop_words", "hashed_term_counts",
           "hashing_stage", "idf_stage", "remove_stop_words", "sparse_entries", "stop_word_remover",
           "tokenize", "tokens_expr", "vector_to_array"]


def tf_idf_entries(counts: DataFrame, doc: str, term: str, count: str, n_docs, out: str = "weight") -> DataFrame:
    """Weight (doc, term, count) entries by ln((n_docs + 1) / (df + 1)).

    ``df`` is the number of documents with a positive count of the term;
    ``n_docs`` may be a number or a scalar column.
    """
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    dfreq = counts.where(F.col(count) > 0).groupBy(term).agg(F.count_distinct(doc).alias("__df"))
    return (counts.join(dfreq, term, "left")
                  .withColumn(out, F.col(count) * F.ln((n + F.lit(1)).cast("double")
                                                       / (F.coalesce(F.col("__df"), F.lit(0)) + F.lit(1))))
                  .select(doc, term, out))
