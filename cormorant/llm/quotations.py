"""Conversations rebuilt from messages that quote each other.

A reply quotes earlier messages in lines that begin with ``>``, one sign per
level.  Quoted paragraphs and whole quoted texts are hashed and looked up among
the messages' own, which gives each reply its original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cormorant.operators.ordering import last_value_within
from cormorant.session import StoredTable, shared_dir

#: A line that introduces a quotation, such as "On Monday, Ann wrote:".
ATTRIBUTION = r"(?i)^on .{1,200} wrote:\s*$"
#: The signs that a quoted line begins with.
SIGNS = r"^[\s>]*>"


def _passage(level: str) -> str:
    """SQL for the text of all lines of one quote level, as normalised words."""
    return (f"trim(lower(regexp_replace(array_join(transform(filter(lines, x -> x.level = {level}), x -> x.words),"
            r" ' '), '\\s+', ' ')))")


#: SQL for all lines in one text, where a line that starts a paragraph comes after a mark and its level.  A
#: paragraph ends at an empty line and where the level changes.
_MARKED = r"""array_join(transform(lines, (x, i) -> concat(
    if(get(lines, i - 1).level = x.level AND trim(get(lines, i - 1).words) <> '' AND trim(x.words) <> '',
       ' ', concat('\u0001', x.level, '\u0002')), translate(x.words, '\u0001\u0002', ''))), '')"""
_PARAGRAPHS = rf"""filter(transform(split({_MARKED}, '\u0001'), x -> struct(
    try_cast(substring_index(x, '\u0002', 1) AS INT) AS level,
    trim(lower(regexp_replace(substring(x, instr(x, '\u0002') + 1), '\\s+', ' '))) AS text)), x -> x.text <> '')"""


def parse_quotes(messages: DataFrame, attribution: str = ATTRIBUTION) -> DataFrame:
    """Add ``own_text``, the message without quotations, and hashes: ``passages``, ``paragraphs``.

    ``passages`` has one of the whole text of each quote level, ``paragraphs`` the level and hash of each paragraph.

    Level 0 is the message's own text.  Line breaks, case and white space don't matter to the hashes.
    Lines that introduce a quotation, by the pattern ``attribution``, are left out, quoted ones too.  Levels count
    in the order of the numbers of signs that occur, so a line with very many signs is one level deeper than the others.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), "\r\n?", "\n")
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.regexp_replace(x, SIGNS + r"\s*", "").rlike(attribution))
    signs = lambda x: F.length(F.regexp_replace(F.regexp_extract(x, SIGNS, 0), r"\s", ""))
    counted = F.transform(kept, lambda x: F.struct(signs(x).alias("level"), F.regexp_replace(x, SIGNS + " ?", "").alias("words")))
    lines = F.expr("""transform(counted, x -> struct(
        CAST(array_position(array_sort(array_union(array(0), counted.level)), x.level) - 1 AS INT) AS level, x.words AS words))""")
    own = F.expr("array_join(transform(filter(lines, x -> x.level = 0), x -> x.words), '\\n')")
    levels = "sequence(0, array_max(transform(lines, x -> x.level)))"
    hashes = F.expr(f"transform({levels}, n -> sha2({_passage('n')}, 256))")
    own = F.regexp_replace(own, r"^\s+|\s+$", "")
    paragraphs = F.expr(f"transform({_PARAGRAPHS}, x -> struct(x.level AS level, sha2(x.text, 256) AS text))")
    return messages.withColumn("counted", counted).withColumn("lines", lines).withColumns(
        {"own_text": own, "passages": hashes, "paragraphs": paragraphs}).drop("counted", "lines")


#: SQL for the keys under which a message is found: its own text, alone and with one, two and more of the
#: levels it quotes, and each paragraph of its own.
_KNOWN = """array_union(transform(sequence(1, size(levels)), n -> xxhash64(slice(levels, 1, n))),
    transform(filter(paragraphs, x -> x.level = 0), x -> xxhash64(array(x.text))))"""
#: SQL for the quote levels and keys under which a reply looks: the same for the first level, and for deeper
#: ones the text alone, with all levels below it, and each paragraph.
_ASKED = """array_distinct(concat(
    transform(sequence(1, size(levels) - 1), n -> struct(1 AS level, xxhash64(slice(levels, 2, n)) AS key)),
    transform(sequence(1, size(levels) - 1), n -> struct(n AS level, xxhash64(slice(levels, n + 1, 1)) AS key)),
    transform(sequence(1, size(levels) - 1), n -> struct(n AS level, xxhash64(slice(levels, n + 1, size(levels))) AS key)),
    transform(filter(paragraphs, x -> x.level > 0), x -> struct(x.level AS level, xxhash64(array(x.text)) AS key))))"""
#: SQL for all hashes of a message with their levels.
_MARKS = "array_union(transform(levels, (x, i) -> struct(i AS level, x AS text)), paragraphs)"


def _originals(parsed: DataFrame) -> DataFrame:
    """The original of each message that has one: message_id, reply_to.

    Per key, the latest earlier message is a candidate.  The one that shares the
    most texts and paragraphs with the reply's quotations, level by level, is the
    original; one that has half of what a nearer level quotes goes before those of
    deeper levels.  An empty text after the last level tells a whole conversation from
    the end of a longer one.
    """
    levels = parsed.where("message_id IS NOT NULL").withColumn("levels", F.expr("concat(passages, array(''))"))
    own, quoted = levels.where("own_text <> ''"), levels.where("size(passages) > 1")
    asked = quoted.select("message_id", F.explode(F.expr(_ASKED)).alias("asked")).select("message_id", "asked.*")
    known = own.select("message_id", F.lit(0).alias("level"), F.explode(F.expr(_KNOWN)).alias("key"))
    both = asked.withColumn("original", F.lit(None).cast("bigint")).unionByName(
        known.withColumn("original", F.col("message_id")))
    found = last_value_within(both, "key", [F.col("message_id"), F.col("level") == 0], "original", "reply_to")
    pairs = found.where("level > 0 AND reply_to IS NOT NULL").select("message_id", "reply_to", "level").distinct()
    marks = lambda t, name: t.select(F.col("message_id").alias(name), F.expr(_MARKS).alias(f"{name}_marks"))
    shared = F.expr("""array_intersect(reply_to_marks, transform(filter(message_id_marks, x -> x.level >= pairs.level),
                                       x -> struct(x.level - pairs.level AS level, x.text AS text)))""")
    scored = (pairs.alias("pairs").join(marks(quoted, "message_id"), "message_id").join(marks(own, "reply_to"), "reply_to")
              .select("message_id", "reply_to", "level", shared.alias("shared"), F.expr(
                  "size(filter(message_id_marks, x -> x.level = pairs.level))").alias("quoted")))
    order = F.struct(F.expr("IF(2 * size(filter(shared, x -> x.level = 0)) >= quoted, -level, -1000000)"),
                     F.expr("size(filter(shared, x -> x.text <> ''))"), F.size("shared"), -F.col("level"), "reply_to")
    return scored.groupBy("message_id").agg(F.max_by("reply_to", order).alias("reply_to"))


def link_quotations(messages: DataFrame, attribution: str = ATTRIBUTION) -> DataFrame:
    """Conversations in reply order, without quotations.

    ``messages`` needs ``message_id`` (bigint, later messages have larger ones)
    and ``text``; other columns are ignored.  Returns one row per message:
    conversation_id (the message that started it), depth (replies since then),
    message_id, reply_to, text.

    A reply's original is the earlier message that has the most of the paragraphs
    and whole texts it quotes, level by level; of several the latest.  Quotations
    may be cut or have answers between them.  If the table lacks the message quoted at
    the first level, one quoted deeper takes its place.  A message that quotes nothing known
    starts a conversation.  Messages without any own text (null and empty ones
    too) are never taken for an original.  Rows with a null id stand alone, and
    repeated rows stay.  An empty table gives an empty result.

    ``attribution`` is a pattern for the lines by which mail programs introduce a quotation.
    """
    shared_dir(messages.sparkSession)
    parsed = parse_quotes(messages.select(F.col("message_id").cast("bigint").alias("message_id"), "text"), attribution)
    parsed = StoredTable(parsed.drop("text"), "quotations").rows
    links = _originals(parsed)
    up = StoredTable(links.select("message_id", "reply_to", F.col("reply_to").alias("top"), F.lit(1).alias("depth"),
                                  F.lit(True).alias("moved")), "reply-links")
    while True:  # each round doubles the distance to the message that ``top`` points at, until that is the first one
        above = up.rows.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        joined = up.rows.where("moved").join(above, "top", "left").select(
            "message_id", "reply_to", F.coalesce("next", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved"))
        further = StoredTable(joined.unionByName(up.rows.where("NOT moved")), "reply-links")
        done = further.rows.where("moved").isEmpty()
        up.remove()
        up = further
        if done:
            break
    out = parsed.select("message_id", "own_text").join(up.rows, "message_id", "left")
    return out.select(F.coalesce("top", "message_id").alias("conversation_id"),
                      F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "reply_to",
                      F.col("own_text").alias("text"))


def reply_order() -> list[Column]:
    """Sort order in which each conversation reads from its first message on."""
    return [F.col("conversation_id"), F.col("depth"), F.col("message_id")]
