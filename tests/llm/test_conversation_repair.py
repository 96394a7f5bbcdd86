import hashlib
import heapq
import random
import re
from itertools import pairwise

from cormorant.llm.conversation_repair import (
    _CLOSING,
    _END,
    _step,
    cheapest_edits,
    repair_conversations,
    repair_report,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string, at string"


def made_up_turns(seed, conversations=150):
    """Invented chat turns with missing, repeated, empty and cut ones, odd roles and null values."""
    rng = random.Random(seed)
    rows = []
    for conv_id in [None, *range(conversations)]:
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "cut off", "Why? \n", "", " \t", None, f"Text {turn}.", "é ", "end.\u0085"])
            rows += [(conv_id, rng.choice([turn, turn, turn, 3, None]), role, text, "x", "y")] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def ordered(rows):
    rows = [(t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, *_ in rows]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))


def best_repair(rows):
    """Search all edits by cost, then initials: the first complete one wins."""
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        faults.append(fault)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        state = (i, len(roles) > 0, roles[-1:])
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, audit, "\n".join(lines)
        if state in done:
            continue
        done.add(state)
        steps = [(5, "I", i, r[0], f"{r}:") for r in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            steps.append((2, "D", i + 1, "", None))
            if faults[i] in ("", "truncated"):
                more = 5 * (faults[i] == "truncated")
                steps.append((more, "K", i + 1, role[:1] or "-", f"{role}:{text}"))
                steps += [(1 + more, "R", i + 1, r[0], f"{r}:{text}") for r in ("user", "assistant")]
        for more, edit, after, initial, line in steps:
            if re.fullmatch("(s|s?(ua)*u?)", roles + initial):
                heapq.heappush(heap, (cost + more, audit + edit, after, roles + initial, lines + (line,) * (line is not None)))


def expected(rows):
    rows = ordered(rows)
    faults, cost, audit, text = best_repair(rows)
    turns = {t for t, *_ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            illegal, cost, audit), text


def test_matches_a_search_of_all_edits(spark):
    rows = made_up_turns(1)
    audits, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    lines = {}
    for r in repaired.orderBy("conv_id", "at", "step").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv_id in {r[0] for r in rows}:
        want, text = expected([r for r in rows if r[0] == conv_id])
        assert got.pop(conv_id) == want
        assert "\n".join(lines.pop(conv_id, [])) == text
    assert not got and not lines


def test_report_has_every_conversation(spark):
    rows = [r for r in made_up_turns(2, 40) if r[0] is not None]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns.where("conv_id > 4"), turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id in range(40):
        want, text = expected([r for r in rows if r[0] == conv_id])
        assert got[conv_id] == ((*want, sha(text)) if conv_id > 4 else (0, 0, 0, 0, 0, 0, "", sha("")))
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0


def test_one_conversation_over_many_parts(spark):
    turns = spark.range(60_000).selectExpr(
        "1 AS conv_id", "id AS turn", "IF(id % 2 = 0 OR id = 30001, 'user', 'assistant') AS role",
        "IF(id = 40000, '', IF(id = 50000, 'Text 2.', 'Text ' || id || '.')) AS text")
    row = repair_report(turns, turns).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (0, 1, 1, 0, 2)
    assert row.cost == 1 + 2 * 4 and len(row.audit) == 60_000
    assert row.audit.count("D") == 4 and row.audit[30_001] == "R" and row.audit[40_000] == row.audit[50_000] == "D"


def test_costs_of_blocks_give_the_edits_of_all_costs():
    rng = random.Random(3)
    for n in range(80):
        letters = "".join(rng.choice("abcdefghijkl") for _ in range(n))
        after, total = [_END], 0
        for letter in reversed(letters):
            costs, more, _ = _step(after[-1], letter)
            after.append(costs)
            total += more
        state, edits = 0, ""
        for letter, costs in zip(letters, reversed(after[:-1])):
            edit, state = _step(costs, letter)[2][state]
            edits += edit
        got_cost, got_edits = cheapest_edits(letters)
        assert (got_cost, "".join(got_edits)) == (total + after[-1][0], edits + _CLOSING[state] * (n > 0))
