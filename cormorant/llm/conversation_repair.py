"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty, or it has turns of user and assistant by turns,
begun by the user and ended by the assistant, with at most one system turn before
them.  Rows are kept, given the other role or deleted, and empty turns are put in,
at the lowest total cost.

The costs of all ways to finish are worked out from the end of a conversation.
They are stored only at every sqrt(n)-th of its n rows; walking forward from the
start, each block's costs are worked out again from the next stored ones.  What
the walk needs to know of a row is one letter, so a long conversation is spread over
many tasks by ranges of its rows, and only these letters come together in one.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cormorant.session import StoredTable

#: The characters that count as white space.
BLANKS = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Rows of a conversation whose letters make one part.
PART_BITS = 13

# What a conversation has so far: nothing, a system turn, a user turn last, an assistant turn last.
_NEXT_ROLE = ("u", "u", "a", "u")
_AFTER = {"s": 1, "u": 2, "a": 3}
#: Cost to finish when no rows are left, and the turns to put in for it: capitals stand for new turns.
_END, _CLOSING = (0, 2 * INSERT, INSERT, 0), ("", "UA", "A", "")

# A row's letter: a to d for the role (system, user, assistant, other), e to h if its text is truncated, i to l if it
# must go; a capital means one more copy of the row before.
_ROLES = "sua?"


@functools.lru_cache(maxsize=1 << 16)
def _step(after: tuple[int, ...], letter: str) -> tuple[tuple[int, ...], int, tuple[tuple[str, int], ...]]:
    """One row backwards: costs before it (less their minimum), that minimum, and for each state the edits and next state.

    Of equally cheap edits the first by their initials counts: Delete, Insert, Keep, Rerole.
    """
    fault, role = divmod(ord(letter.lower()) - ord("a"), 4)
    role = _ROLES[role]
    ways = []
    for state, turn in enumerate(_NEXT_ROLE):
        options = [(DELETE + after[state], "D", "D", state)]
        if fault < 2:
            if role == turn or role == "s" and state == 0:
                options.append((fault * TRUNCATED + after[_AFTER[role]], "K", "K", _AFTER[role]))
            options.append((REROLE + fault * TRUNCATED + after[_AFTER[turn]], "R", turn, _AFTER[turn]))
        ways.append(min(options))
    for _ in range(2):  # two new turns at most lead to every state that they can lead to
        for state, turn in enumerate(_NEXT_ROLE):
            cost, initials, edits, end = ways[_AFTER[turn]]
            ways[state] = min(ways[state], (INSERT + cost, "I" + initials, turn.upper() + edits, end))
    least = min(way[0] for way in ways)
    return tuple(way[0] - least for way in ways), least, tuple((way[2], way[3]) for way in ways)


def cheapest_edits(letters: str) -> tuple[int, list[str]]:
    """The total cost, and for each row its edits, with the turns put in before it (and after the last)."""
    block = math.isqrt(len(letters)) + 1
    stored, costs, total = [], _END, 0
    for i in range(len(letters) - 1, -1, -1):
        if i == len(letters) - 1 or (i + 1) % block == 0:
            stored.append(costs)
        costs, more, _ = _step(costs, letters[i])
        total += more
    total, state, edits = total + costs[0], 0, []
    for start in range(0, len(letters), block):
        part = letters[start:start + block]
        after = [stored.pop()]
        for letter in reversed(part[1:]):
            after.append(_step(after[-1], letter)[0])
        for letter, costs in zip(part, reversed(after)):
            edit, state = _step(costs, letter)[2][state]
            edits.append(edit)
    if edits:
        edits[-1] += _CLOSING[state]
    return total, edits


def _illegal(letters: str) -> int:
    """Neighbouring rows that can't follow each other in a sound conversation."""
    roles = "".join(_ROLES[(ord(x) - ord("a")) % 4] for x in letters.lower())
    return max(len(roles) - 1, 0) - sum(roles.count(pair) for pair in ("su", "ua", "au"))


@F.pandas_udf(T.StructType().add("cost", "long").add("illegal", "long").add("edits", T.ArrayType(T.StringType())))
def _plan(parts: pd.Series) -> pd.DataFrame:
    """Edits of one conversation per row, for each part in one text: those of different rows have a space between them."""
    out = []
    for letters in parts:
        cost, edits = cheapest_edits("".join(letters))
        done, texts = 0, []
        for part in letters:
            here = edits[done:done + len(part)]
            texts.append("".join(e if x.isupper() else " " + e for x, e in zip(part, here))[1:])
            done += len(part)
        out.append((cost, _illegal("".join(letters)), texts))
    return pd.DataFrame(out, columns=["cost", "illegal", "edits"])


def _ordered(turns: DataFrame) -> DataFrame:
    """Different rows with their number of copies and ``at``, which numbers them in the order of conversations and turns."""
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *[
        F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    order = ["conv_id", "turn", "role", "text"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id())


def _with_faults(rows: DataFrame) -> DataFrame:
    """Each row's first fault: blank, duplicate, truncated or none, with its letter."""
    said = F.rtrim("text", F.lit(BLANKS))
    narrow = rows.select("conv_id", "turn", "role", "copies", "at", F.sha2("text", 256).alias("digest"),
                         (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    first = narrow.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    role = F.position(F.substring("role", 1, 1), F.lit("sua"))  # unknown initials: 0, an empty role: 1
    role = F.when((role == 0) | (F.col("role") == ""), 3).otherwise(role - 1)
    level = F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)
    letter = F.char(F.lit(97) + level + role)
    copies = F.expr("repeat(char(int(73 + role_at)), int(copies - 1))")
    return (narrow.join(first, "at", "left").withColumn("fault", fault).withColumn("role_at", role)
            .select("conv_id", "turn", "at", "fault", "copies", F.concat(letter, copies).alias("letters")))


def _summary(faults: DataFrame) -> DataFrame:
    """Gaps in the turn numbers and the number of rows with each fault, per conversation."""
    copies = F.coalesce(F.sum("copies"), F.lit(0))
    per_turn = faults.groupBy("conv_id", "turn").agg(
        *[F.sum(F.when(F.col("fault") == f, 1).otherwise(0)).alias(f) for f in ("blank", "duplicate", "truncated")],
        copies.alias("rows"), F.count(F.lit(1)).alias("different"),
        F.sum(F.when(F.col("fault") == "blank", F.col("copies") - 1).otherwise(0)).alias("blank_copies"))
    more = F.col("rows") - F.col("different")
    return per_turn.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.col("blank") + F.col("blank_copies")).alias("blank"),
        F.sum(F.col("duplicate") + more - F.col("blank_copies")).alias("duplicate"),
        F.sum("truncated").alias("truncated"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find what is wrong with each conversation, and mend it with the cheapest edits.

    ``turns`` needs ``conv_id``, ``turn`` (bigint), ``role`` and ``text``; other columns
    are ignored.  Rows are taken by turn, null turns first; those of one turn by role
    and text.  A null role or text counts as one space, and rows with a null conv_id make one
    conversation.

    A row is blank if it has no text, a duplicate if role and text came before in its
    conversation, and truncated if its text doesn't end in ``.``, ``!`` or ``?``; the first
    that holds counts.  Keeping a row costs nothing, changing its role 1, deleting it 2, putting in an
    empty turn 5, and leaving a truncated one 5.  Blank rows and duplicates must be deleted.

    Returns two tables.  The first has one row per conversation: conv_id, gaps (missing
    turn numbers), blank, duplicate, truncated, illegal (neighbouring rows whose roles
    don't fit), cost, and audit, the initials of the edits in order (Keep, Rerole, Delete, Insert); of
    equally cheap edits, those with the least audit.  The second has the repaired
    turns: conv_id, at and step (their order), role and text.  Empty tables give empty ones.
    """
    rows = StoredTable(_ordered(turns), "ordered-turns").rows
    faults = StoredTable(_with_faults(rows), "turn-faults").rows
    joined = lambda kept: F.expr(f"array_join(transform(array_sort(collect_list(struct(at, {kept}))), x -> x.{kept}), '')")
    parts = faults.groupBy("conv_id", F.shiftright("at", PART_BITS).alias("part")).agg(
        F.min("at").alias("at"), joined("letters").alias("letters"))
    plans = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "letters"))).alias("parts"))
    plans = StoredTable(plans.select("conv_id", "parts.at", _plan("parts.letters").alias("plan")), "turn-edits").rows
    audit = F.translate(F.array_join("plan.edits", ""), "UAua ", "IIRR")
    audits = _summary(faults).withColumnRenamed("conv_id", "id").join(
        plans.select("conv_id", "plan.illegal", "plan.cost", audit.alias("audit")), F.col("id").eqNullSafe(F.col("conv_id"))
    ).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = plans.select(F.explode(F.arrays_zip("at", "plan.edits")).alias("part")).select(
        "part.at", F.posexplode(F.split("part.edits", " ")).alias("row", "edits"))
    edits = edits.select((F.col("at") + F.col("row")).alias("at"), F.regexp_replace("edits", "D", "").alias("edits"))
    repaired = rows.join(edits.where("edits <> ''"), "at").select(
        "conv_id", "at", "role", "text", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    new_role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    return audits, repaired.select("conv_id", "at", "step", new_role.alias("role"), F.when(
        F.col("edit").isin("U", "A"), "").otherwise(F.col("text")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as lines of ``role:text``: conv_id, repaired_sha256.

    The lines of one conversation pass through one task, but never lie in memory together.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, line in zip(*(column.to_pylist() for column in batch.columns)):
                if running is None or conv_id != current:
                    if running is not None:
                        ids.append(current)
                        digests.append(running.hexdigest())
                    current, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(line.encode())
            yield pa.record_batch({"conv_id": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(digests, pa.string())})
        if running is not None:
            yield pa.record_batch({"conv_id": pa.array([current], pa.int64()), "repaired_sha256": [running.hexdigest()]})

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.mapInArrow(digest, "conv_id bigint, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` in ``conversations``, also for those without any turns, with a digest of the repaired text."""
    audits, repaired = repair_conversations(turns)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    ids = conversations.select("conv_id").distinct()
    found = audits.join(conversation_digests(repaired), "conv_id", "left")
    return ids.join(found, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
