import hashlib
import heapq
import random
import re

import pytest

from stratum.llm import turn_repair
from stratum.llm.turn_repair import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(turns):
    """The report of one conversation by trying all edits, cheapest and then first in the alphabet first."""
    turns = sorted(((t, r or " " if r != "" else "", " " if x is None else x) for t, r, x in turns),
                   key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = []
    for i, (_, role, text) in enumerate(turns):
        shown = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in [t[1:] for t in turns[:i]]
                      else "truncated" if shown[-1] not in ".!?" else None)
    frontier, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(frontier)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        state = (at, roles[-1:])
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(frontier, (cost + 3, audit + "I", at, roles + role[0], (*lines, role + ":")))
        if at < len(turns):
            (_, given, text), fault = turns[at], faults[at]
            heapq.heappush(frontier, (cost + 4, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(frontier, (cost + more, audit + "K", at + 1, roles + (given[:1] or "?"), (*lines, f"{given}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(frontier, (cost + more + 3, audit + "R", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
    known = [t for t, *_ in turns if t is not None]
    initials = [r[:1] for _, r, _ in turns]
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("partitions", [2, 40])
def test_equals_a_search_of_all_repairs(spark, partitions):
    """Made-up turns, many of them faulty; with many partitions, conversations are cut."""
    draw = random.Random(partitions)
    rows = [(c, draw.choice([None, *range(8)]), draw.choice(["user", "assistant", "system", "user", "assistant", None, "", "tool", "admin"]),
             draw.choice(["a.", "b!", "c?", "d", "e. ", " \n", "", None, "f", "g.", "h.", "i.", "é"])) for c in range(60) for _ in range(draw.randrange(12))]
    rows += [(99, t, ("assistant", "user")[t * t % 7 % 2], f"Line {t % 41}" + "." * (t % 3)) for t in range(400)]
    rows += [(98, 5, "user", "again.")] * 500
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame(rows, SCHEMA)
        got = {r[0]: tuple(r)[1:] for r in repair_report(turns, spark.range(100).withColumnRenamed("id", "conv_id")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for c in range(100):
        assert got[c] == plain_repair([r[1:] for r in rows if r[0] == c]), c


def test_edits_are_rows_with_texts(spark):
    """A made-up conversation with a missing answer and a repeated question."""
    rows = [(1, 0, "user", "Why?"), (1, 1, "user", "Why?"), (1, 2, "user", "How?"), (1, 3, "assistant", "So.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", edit string")
    edits = repaired_turns(turns).orderBy("place").select("edit", "turn", "role", "text", "fault").collect()
    assert [tuple(e) for e in edits] == [("K", 0, "user", "Why?", None), ("D", 1, "user", "Why?", "duplicate"), (
        "I", None, "assistant", "", None), ("K", 2, "user", "How?", None), ("K", 3, "assistant", "So.", None)]


def test_no_turns_and_no_conversation_number(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repaired_turns(none).count() == 0 and repair_report(none, none).count() == 0
    lost = spark.createDataFrame([(None, 1, "user", "Hi."), (None, 2, "assistant", "Yes. " * 50_000)], SCHEMA)
    assert [(r["conv_id"], r["audit"]) for r in repair_report(lost, lost).collect()] == [(None, "KK")]


def test_linear_space_search_agrees_with_longer_halves():
    draw = random.Random(5)
    for _ in range(200):
        kinds = bytes(draw.randrange(8) for _ in range(draw.randrange(1, 30)))
        costs, _ = turn_repair.forward(kinds, 0)
        least = min(c + e for c, e in zip(costs, turn_repair.ENDING))
        assert turn_repair.backward(kinds, turn_repair.ENDING)[0] == least
