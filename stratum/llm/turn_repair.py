"""Repair of the turn structure of conversations, at the least cost.

A conversation should be an optional system turn and then user and assistant turns
in alternation, ending with the assistant. Blank and repeated turns are deleted;
others may be kept, given another role or deleted, and empty turns inserted. What
a prefix of a conversation has cost matters only through the last role it left,
one of four states. So the cheapest repair is found by divide and conquer in linear
space: cost vectors from the front and from the back meet in the middle of the
conversation, the best crossing is fixed, and each half is solved in the same way.
Of equally cheap repairs, the one whose edits come first in the alphabet is taken.

Turns are sorted over the whole table, so that a partition holds whole
conversations but for its first and last, which may go on in the next partition.
These are solved piece by piece: each piece tells its costs between all states, and
from these the states at the cuts follow. So no task holds more than a partition,
however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stratum.functions.groups import join_group_values
from stratum.llm.expressions import WHITE_SPACE, has_word
from stratum.sources.storage import saved

START, SYSTEM, USER, ASSISTANT = STATES = range(4)  # what the last turn left standing is
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}  # keep, give another role, delete, insert
TRUNCATED = 3  # for leaving a truncated turn
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the role an inserted or changed turn takes
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"
GONE = 8  # kind of a turn of which nothing can stay
NEVER = 1 << 60
SLOTS = 8  # places kept for the edits around one turn
EDITS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("times", pa.int64()), ("turn", pa.int64()),
                   ("given_role", pa.string()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])


def _kept(initial: int, state: int) -> int | None:
    """The state after a turn that keeps its role, if it may stand there."""
    if initial == 0:
        return SYSTEM if state == START else None
    return initial + 1 if initial < 3 and FOLLOWS[state] == initial + 1 else None


def _steps(kind: int) -> list[list[tuple[int, str]]]:
    """Cheapest edits of one turn from each state to each, with their cost."""
    initial, extra = kind % 4, TRUNCATED * (kind // 4)
    table = [[(NEVER, "")] * 4 for _ in STATES]
    for state in STATES:
        ways = [(COSTS["D"], "D", state)]
        for edits, at in (("", state), ("I", FOLLOWS[state])):
            cost = extra + COSTS["I"] * len(edits)
            ways += [(cost, edits + "K", _kept(initial, at)), (cost + COSTS["R"], edits + "R", FOLLOWS[at])]
        for cost, edits, to in ways:
            if to is not None:
                table[state][to] = min(table[state][to], (cost, edits)) if table[state][to][1] else (cost, edits)
    return table


STEPS = [_steps(kind) for kind in range(GONE)]
ENDING = (0, 2 * COSTS["I"], COSTS["I"], 0)  # to reach an assistant turn, or nothing, from each state


def forward(kinds: bytes, start: int) -> tuple[list[int], list[int]]:
    """Least cost of ``kinds`` from ``start`` to each state, and the order of these
    four ways by the alphabet. No way is the beginning of another, since each ends
    with the edit of the last turn."""
    costs, ranks = [0 if s == start else NEVER for s in STATES], [0] * 4
    for kind in kinds:
        table = STEPS[kind]
        best = [min((costs[s] + table[s][to][0], ranks[s], table[s][to][1]) for s in STATES) for to in STATES]
        costs = [min(b[0], NEVER) for b in best]
        order = sorted(b[1:] for b in best)
        ranks = [order.index(b[1:]) for b in best]
    return costs, ranks


def backward(kinds: bytes, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state through ``kinds`` to the end, given the costs ``after`` them."""
    for kind in reversed(kinds):
        after = tuple(min(NEVER, *(way[0] + rest for way, rest in zip(row, after))) for row in STEPS[kind])
    return after


@lru_cache(100_000)
def cheapest(kinds: bytes, start: int, after: tuple[int, ...]) -> tuple[str, ...]:
    """The edits of each turn on the cheapest way from ``start``, first in the alphabet among equals."""
    if not kinds:
        return ()
    half = len(kinds) // 2
    if not half:
        return (min((cost + rest, edits) for (cost, edits), rest in zip(STEPS[kinds[0]][start], after))[1],)
    costs, ranks = forward(kinds[:half], start)
    rests = backward(kinds[half:], after)
    middle = min(STATES, key=lambda s: (costs[s] + rests[s], ranks[s]))
    return (cheapest(kinds[:half], start, tuple(0 if s == middle else NEVER for s in STATES))
            + cheapest(kinds[half:], middle, after))


def _edited(rows: pa.Table, pieces: list[tuple[int, int, int, tuple[int, ...], bool]]) -> pa.RecordBatch:
    """The edits of ``pieces`` of ``rows``. A piece has its first row and its end, the
    state before it, the costs after it, and whether its conversation ends there."""
    kinds, times, given, faults, places = (rows[c].to_pylist() for c in ("kind", "times", "given_role", "fault", "place"))
    source: list[int | None] = []  # no row for an inserted turn
    owner, out = [], []

    def add(edit: str, row: int, slot: int, role: str, fault: str | None = None, n: int = 1) -> None:
        source.append(None if edit == "I" else row)
        owner.append(row)
        out.append((places[row] + slot, edit, n, role, fault))

    for first, end, state, after, ends in pieces:
        edits = iter(cheapest(bytes(k for k in kinds[first:end] if k != GONE), state, after))
        for row in range(first, end):
            copies = times[row]
            if kinds[row] != GONE:
                copies -= 1
                for slot, edit in enumerate(next(edits)):
                    role = given[row]
                    if edit in "IR":
                        state = FOLLOWS[state]
                        role = ROLES[state]
                    elif edit == "K":
                        state = _kept(kinds[row] % 4, state)
                    add(edit, row, slot, role, None if edit == "I" else faults[row])
            if copies:
                add("D", row, 2, given[row], "blank" if faults[row] == "blank" else "duplicate", copies)
        for slot in range(ENDING[state] // COSTS["I"] if ends else 0):
            state = FOLLOWS[state]
            add("I", end - 1, 3 + slot, ROLES[state])
    at, whose = pa.array(source, pa.int64()), pa.array(owner, pa.int64())
    place, edit, n, role, fault = zip(*out) if out else ((),) * 5
    taken = {c: rows[c].combine_chunks().take(at) for c in ("turn", "given_role", "text")}
    return pa.RecordBatch.from_arrays([
        rows["conv_id"].combine_chunks().take(whose), pa.array(place, pa.int64()), pa.array(edit, pa.string()), pa.array(n, pa.int64()),
        taken["turn"], taken["given_role"], pa.array(role, pa.string()), taken["text"].fill_null(""), pa.array(fault, pa.string())],
        schema=EDITS)


PIECES = pa.schema([*EDITS, ("part", pa.int32()), ("kind", pa.int32()), ("ways", pa.list_(pa.int64()))])


def _as_pieces(columns: dict, rows: int) -> Iterator[pa.RecordBatch]:
    yield from pa.table([columns.get(f.name, pa.nulls(rows, f.type)) for f in PIECES], schema=PIECES).to_batches()


def _open_piece(rows: pa.Table, part: int) -> Iterator[pa.RecordBatch]:
    """The rows as they are, with their costs and ranks from each state to each."""
    kinds = bytes(k for k in rows["kind"].to_pylist() if k != GONE)
    ways = [x for start in STATES for numbers in forward(kinds, start) for x in numbers]
    more = {"part": pa.array([part] * len(rows), pa.int32()), "ways": pa.array([ways] + [None] * (len(rows) - 1), pa.list_(pa.int64()))}
    return _as_pieces(dict(zip(rows.column_names, rows.columns)) | more, len(rows))


def _by_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of the conversations that surely lie within this partition, and the first
    and the last one as open pieces."""
    part, seen, first = TaskContext.get().partitionId(), 0, True
    held: list[pa.RecordBatch] = []  # the conversation that is not over yet

    def solved(closed: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(closed)
        ids = rows["conv_id"].to_pylist()
        cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
        if first:
            yield from _open_piece(rows.slice(0, cuts[1]), part)
            del cuts[0]
        if len(cuts) > 1:
            edits = _edited(rows, [(a, b, START, ENDING, True) for a, b in zip(cuts, cuts[1:])])
            yield from _as_pieces(dict(zip(edits.schema.names, edits.columns)), len(edits))

    for batch in batches:
        if not len(batch):
            continue
        places = np.arange(seen, seen + len(batch)) * SLOTS + (part << 40)
        batch = batch.append_column("place", pa.array(places))
        seen += len(batch)
        ids = batch["conv_id"].to_pylist()
        last = next((i for i in range(len(ids) - 1, 0, -1) if ids[i - 1] != ids[-1]), 0)  # where its last conversation begins
        if last or held and held[0]["conv_id"][0].as_py() != ids[0]:
            if closed := held + [batch.slice(0, last)] * bool(last):
                yield from solved(closed)
                held, first = [], False
        held.append(batch.slice(last))
    if held:
        yield from _open_piece(pa.Table.from_batches(held), part)


def _crossings(pieces: list[tuple[int | None, int, list[int]]]) -> dict[tuple[int | None, int], tuple[int, tuple[int, ...], bool]]:
    """For each piece (conversation, partition, ways): the state before it, the costs
    after it and whether it is the last of its conversation."""
    chains, plan = defaultdict(list), {}
    for conversation, part, ways in sorted(pieces, key=lambda p: p[1]):
        chains[conversation].append((part, [(ways[k : k + 4], ways[k + 4 : k + 8]) for k in range(0, 32, 8)]))
    for conversation, chain in chains.items():
        after = [ENDING]
        for _, ways in reversed(chain[1:]):
            after.append(tuple(min(c + rest for c, rest in zip(costs, after[-1])) for costs, _ in ways))
        state = START
        for part, ways in chain:
            rests = after.pop()
            plan[conversation, part] = (state, rests, not after)
            costs, ranks = ways[state]
            state = min(STATES, key=lambda s: (costs[s] + rests[s], ranks[s]))
    return plan


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text;
    further columns are ignored), in the order of ``place``.

    edit is K (keep), R (another role), D (delete) or I (insert an empty turn), times
    how often it applies, given_role the role before and role the one after it. fault
    is blank, duplicate (role and text occurred before), truncated (no end of sentence)
    or null. Turns are taken by number, null first, then by role and text; equal ones
    are counted together. Null roles and texts are read as one space. A role is told by
    its first letter; others than s, u and a cannot stay. Rows without a conv_id are one
    conversation. An empty table gives no edits."""
    filled = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[
        F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = saved(filled.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("times")).withColumns({
        "said": F.md5("text"), "at": F.struct(F.col("turn").isNotNull().alias("known"), "turn")}), "distinct-turns")
    repeated = rows.groupBy("conv_id", "role", "said").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1")
    known = join_group_values(rows, repeated.drop("n"), ["conv_id", "role", "said"], F.col("turn"))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(~has_word(F.col("text")), "blank").when(F.col("first") < F.col("at"), "duplicate").when(
        ~end.isin(".", "!", "?"), "truncated")
    initial = F.array_position(F.array(*map(F.lit, INITIALS)), F.left("given_role", F.lit(1))) - 1  # -1 for none of these
    kind = F.when(F.col("fault").isin("blank", "duplicate"), GONE).otherwise(
        F.when(initial < 0, 3).otherwise(initial) + F.when(F.col("fault") == "truncated", 4).otherwise(0))
    order = ["conv_id", "turn", "given_role", F.left("text", F.lit(64)), "text"]
    judged = known.select("conv_id", "turn", F.col("role").alias("given_role"), "text", "times", fault.alias("fault")).withColumn(
        "kind", kind.cast("int"))
    done = saved(judged.repartitionByRange(*order[:-1]).sortWithinPartitions(*order).mapInArrow(
        _by_partition, from_arrow_schema(PIECES)), "turn-edits")

    pieces = done.filter("ways IS NOT NULL").select("conv_id", "part", "ways").collect()  # at most two for each partition
    plan = _crossings([tuple(p) for p in pieces])

    def finished(piece: pa.Table) -> pa.Table:
        state, after, ends = plan[piece["conv_id"][0].as_py(), piece["part"][0].as_py()]
        rows = piece.sort_by("place")
        return pa.Table.from_batches([_edited(rows, [(0, len(rows), state, after, ends)])])

    rest = done.filter("edit IS NULL").groupBy("conv_id", "part").applyInArrow(finished, from_arrow_schema(EDITS))
    return done.filter("edit IS NOT NULL").select(*EDITS.names).union(rest)


REPORT = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])


class _Summary:
    """Running figures of one conversation, whose text passes by but is not held."""

    def __init__(self):
        self.faults, self.illegal, self.cost, self.audit = Counter(), 0, 0, []
        self.lowest = self.highest = self.before = None
        self.turns = self.lines = 0
        self.digest = hashlib.sha256()

    def add(self, edit: str, times: int, turn: int | None, given: str | None, role: str, text: str | None, fault: str | None) -> None:
        self.audit.append(edit * times)
        self.cost += COSTS[edit] * times + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            self.faults[fault] += times
            self.illegal += times - 1 + (self.before is not None and self.before + given[:1] not in ("su", "ua", "au"))
            self.before = given[:1]
            if turn is not None and turn != self.highest:
                self.turns, self.highest = self.turns + 1, turn
                self.lowest = turn if self.lowest is None else self.lowest
        if edit != "D":
            self.digest.update(("\n" * bool(self.lines) + f"{role}:{text}").encode())
            self.lines += 1

    def row(self) -> list:
        gaps = self.highest - self.lowest + 1 - self.turns if self.turns else 0
        return [gaps, *(self.faults[f] for f in ("blank", "duplicate", "truncated")), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest()]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, summary = None, None
    for batch in batches:
        rows = []
        for conversation, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if summary is None or conversation != now:
                if summary:
                    rows.append([now, *summary.row()])
                now, summary = conversation, _Summary()
            summary.add(*edit)
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(REPORT.names, r)) for r in rows], REPORT)
    if summary:
        yield pa.RecordBatch.from_pylist([dict(zip(REPORT.names, [now, *summary.row()]))], REPORT)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of ``conversations`` (conv_id) and how it is repaired:
    missing turn numbers, faulty turns, roles out of turn, cost, edits, and the SHA-256 of
    the repaired text. Those without any of ``turns`` have nothing wrong.

    A digest is made in order, so the edits of one conversation pass through one task,
    which holds no more of them than a batch."""
    edits = repaired_turns(turns).select("conv_id", "place", "edit", "times", "turn", "given_role", "role", F.when(
        F.col("edit") != "D", F.col("text")).alias("text"), "fault")
    found = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(
        _summaries, from_arrow_schema(REPORT))
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    nothing = {c: 0 for c in REPORT.names[1:7]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed(
        "id", "conv_id").fillna(nothing).select(*REPORT.names)
