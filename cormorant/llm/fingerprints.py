r"""Document fingerprints by winnowing, in built-in expressions only.

Every run of ``gram`` consecutive words is hashed, and of every ``window``
neighbouring hashes the smallest is kept, the rightmost of equal ones, with the
number of its first word.  Neighbouring windows mostly share their smallest hash, so a
fingerprint has about ``2 / (window + 1)`` hashes a word; still, two texts that have
``gram + window - 1`` consecutive words in common always share one.

Words are runs of characters other than white space, in lower case.  In scripts
that put no spaces between words each character is one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
#: A hash and a place in one number, hash first; later places are smaller, so that of equal hashes the last wins.
_HASH_BITS, _PLACE_BITS = 0x7FFFFFFF80000000, 0x7FFFFFFF


def _named(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _gram_hashes(words: Column, gram: int) -> Column:
    """One number for every run of ``gram`` words; a shorter text is one run."""
    hashed = lambda w: F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - (gram - 1), F.lit(1))), lambda x, i: (
        F.xxhash64(x, *[F.get(w, i + n) for n in range(1, gram)]).bitwiseAND(F.lit(_HASH_BITS))
        .bitwiseOR(F.lit(_PLACE_BITS) - i)))
    return _named(F.transform(words, lambda x: F.xxhash64(x)), hashed)


def _window_minima(hashes: Column, window: int) -> Column:
    """The smallest number of every ``window`` neighbours, from windows of doubling sizes; fewer make one window."""
    def least_of_two(shift: int):
        return lambda a: F.transform(a, lambda x, i: F.least(x, F.get(a, i + shift)))

    def minima(all_hashes: Column) -> Column:
        lowest, size = all_hashes, 1
        while size < window:
            shift = min(size, window - size)
            lowest = _named(lowest, least_of_two(shift))
            size += shift
        return F.slice(lowest, F.lit(1), F.greatest(F.size(all_hashes) - (window - 1), F.lit(1)))

    return _named(hashes, minima)


def winnow(text: Column, gram: int = 5, window: int = 4) -> Column:
    """The fingerprint of a text: an array of ``hash`` (bigint) and ``word`` (int), by place in the text.

    Texts of the same words have equal fingerprints.  A text without words, null
    included, has an empty one; a text of fewer than ``gram`` words is hashed as a whole.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(text.rlike(f"[{_UNSPACED}]"), F.regexp_replace(text, f"([{_UNSPACED}])", " $1 ")).otherwise(text)
    words = F.filter(F.split(spaced, r"\s+"), lambda x: x != "")
    kept = F.array_distinct(_window_minima(_gram_hashes(words, gram), window))
    listed = F.transform(kept, lambda x: F.struct(
        F.shiftright(x, 31).alias("hash"), (F.lit(_PLACE_BITS) - x.bitwiseAND(F.lit(_PLACE_BITS))).cast("int").alias("word")))
    return F.when(text.rlike(r"\S"), listed).otherwise(F.array().cast("array<struct<hash: bigint, word: int>>"))


def hashes(fingerprint: Column) -> Column:
    """The different hashes of a fingerprint, without their places."""
    return F.array_distinct(F.transform(fingerprint, lambda x: x["hash"]))


def likeness(one: Column, other: Column) -> Column:
    """Share of the :func:`hashes` of two fingerprints that both have, from 0 to 1; two empty ones are alike."""
    share = lambda pair: F.size(F.array_intersect(pair["a"], pair["b"])) / F.size(F.array_union(pair["a"], pair["b"]))
    return F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).otherwise(
        _named(F.struct(one.alias("a"), other.alias("b")), share))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one text: hash in hexadecimal digits, ``@`` and word number, with spaces between."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(F.hex(x["hash"]), F.lit("@"), x["word"].cast("string"))), " ")


def fingerprint_documents(docs: DataFrame, gram: int = 5, window: int = 4) -> DataFrame:
    """Add ``fingerprint``, see :func:`winnow`, to documents with a ``text``.

    All columns and rows stay, repeated ones too; a column of that name is replaced.
    An empty table gives an empty result.
    """
    return docs.withColumn("fingerprint", winnow(F.col("text"), gram, window))
