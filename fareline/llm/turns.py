"""Repair of chat conversations whose turns are out of order, repeated, empty or cut off."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.storage import cut_lineage

#: What a repaired conversation holds last: nothing yet, or a turn of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
DELETE_COST, RENAME_COST, INSERT_COST, CUT_OFF_COST = 2, 1, 5, 5
_FOLLOWS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: Whose turn is next, where a turn is inserted or gets another role.
_NEXT = (USER, USER, ASSISTANT, USER)
_NAMES = (None, None, "user", "assistant")
#: Turns that complete a conversation, by what it holds last.
_ENDINGS = (0, 2, 1, 0)
#: Turns of one conversation that one task repairs: 2 ** 17.
_BLOCK_BITS = 17
_SPACE = " \t\n\x0b\x0c\r"

Entry = tuple  # cost, then what orders equal costs
Table = tuple[tuple[Entry | None, ...], ...]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation an optional system turn and pairs of user and assistant.

    Turns are taken in order of turn (null first), then of role and text.  Their fault is the
    first that holds: blank (no word), duplicate (role and text seen earlier in the
    conversation) or truncated (doesn't end in a full stop, question or exclamation mark).
    A turn can be kept (K, free), given the role whose turn it is (R, 1) or deleted (D, 2);
    blank and duplicate ones must be deleted, truncated ones cost 5 more if they stay.  An
    empty turn can be inserted anywhere (I, 5).  Of equally cheap repairs the one whose
    letters come first in ASCII order is taken.

    Long conversations are cut into blocks.  A block is described by the least cost between
    each two states; where the cheapest repair crosses from one block to the next, and within
    a block from turn to turn, is found by divide and conquer with cost vectors from both ends.

    Takes conv_id, turn, role and text; other columns are ignored, a null role or text counts
    as one space.  Returns one row per edit: conv_id, place and step (their order), turn,
    role, text, fault, edit, and new_role: the role after the edit, null if deleted.  turn,
    role and fault are null for inserted turns.  A conversation that gets no turn has no rows.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    keys = ["conv_id", "turn", "role", "text_hash"]
    rows = cut_lineage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()))

    seen_first = rows.groupBy("conv_id", "role", "text_hash").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    judged = rows.select("conv_id", "place", F.rpad(F.left("role", F.lit(1)), 1, " ").alias("initial"), last.alias("last")).join(seen_first, "place", "left")
    fault = F.when(F.col("last") == "", "b").when(F.col("new").isNull(), "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-")
    judged = judged.select("conv_id", "place", "initial", fault.alias("fault"))
    # A conversation's turns in a block have consecutive places.
    listed = F.array_sort(F.collect_list(F.struct("place", "initial", "fault")))
    blocks = judged.groupBy("conv_id", F.shiftright("place", _BLOCK_BITS).alias("block")).agg(listed.alias("turns"))
    blocks = cut_lineage(
        blocks.select("conv_id", "block", F.col("turns")[0]["place"].alias("first"), *(F.array_join(f"turns.{c}", "").alias(c) for c in ("initial", "fault")))
    )
    edits = _bounded(blocks).mapInArrow(_edits, "place long, step long, edit string, new_role string, fault string")
    own = F.col("edit") != "I"
    return rows.join(edits, "place").select(
        "conv_id", "place", "step", *(F.when(own, F.col(c)).alias(c) for c in ("turn", "role")),
        F.when(own, F.col("text")).otherwise("").alias("text"), "fault", "edit",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("new_role"),
    )


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of repair_conversations: its faults, the edits and a digest of the result.

    gaps counts missing turn numbers, illegal neighbouring turns whose roles can't follow each
    other, both before the repair.  audit has the letters of the edits, repaired_sha256 the
    digest of the repaired turns, each as role:text, joined by line feeds.  Each conversation
    is read in order by one task, which holds one batch of it at a time.
    """
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return ordered.mapInArrow(_reports, schema)


# Cost tables: for each state before and after a turn (or a block of turns) the least cost, and
# what puts the cheapest edits for one state before in ASCII order.


@cache
def turn_table(initial: str, fault: str) -> Table:
    """The costs of one turn and its edits: inserted turns before it, then its own letter."""
    table = []
    for before in range(4):
        best: list[Entry | None] = [None] * 4
        state, cost, inserted = before, 0, ""
        for _ in range(3):
            found = [(state, DELETE_COST, "D")]
            if fault not in "bd":
                more = CUT_OFF_COST * (fault == "t")
                found.append((_NEXT[state], RENAME_COST + more, "R"))
                if (initial, state) in _FOLLOWS:
                    found.append((_FOLLOWS[initial, state], more, "K"))
            for after, price, letter in found:
                entry = (cost + price, inserted + letter)
                best[after] = min(best[after] or entry, entry)
            state, cost, inserted = _NEXT[state], cost + INSERT_COST, inserted + "I"
        table.append(tuple(best))
    return tuple(table)


def _forward(tables: Sequence[Table], state: int) -> list[Entry | None]:
    """The least cost from a state to each state, and the rank of its edits in ASCII order."""
    at: list[Entry | None] = [None] * 4
    at[state] = (0, 0)
    for table in tables:
        best: list[tuple | None] = [None] * 4
        for (here, moves) in zip(at, table, strict=True):
            if here:
                for after, move in enumerate(moves):
                    if move:
                        entry = (here[0] + move[0], here[1], move[1])
                        best[after] = min(best[after] or entry, entry)
        ranks = {key: i for i, key in enumerate(sorted({b[1:] for b in best if b}))}
        at = [b and (b[0], ranks[b[1:]]) for b in best]
    return at


def _backward(tables: Sequence[Table], ends: Sequence[float]) -> Sequence[float]:
    """The least cost from each state to the end."""
    for table in reversed(tables):
        ends = [min((move[0] + end for move, end in zip(moves, ends, strict=True) if move), default=float("inf")) for moves in table]
    return ends


def states_after(tables: Sequence[Table], state: int, ends: Sequence[float]) -> list[int]:
    """The state after each turn (or block) on the cheapest way from a state to the end."""
    half = (len(tables) + 1) // 2
    ahead, behind = _forward(tables[:half], state), _backward(tables[half:], ends)
    _, _, crossing = min((here[0] + rest, here[1], s) for s, (here, rest) in enumerate(zip(ahead, behind, strict=True)) if here)
    if len(tables) == 1:
        return [crossing]
    only = [0 if s == crossing else float("inf") for s in range(4)]
    return states_after(tables[:half], state, only) + states_after(tables[half:], crossing, ends)


_FINAL = tuple(INSERT_COST * n for n in _ENDINGS)


def _summary(initials: str, faults: str) -> Table:
    tables = [turn_table(i, f) for i, f in zip(initials, faults, strict=True)]
    return tuple(tuple(_forward(tables, state)) for state in range(4))


def _bounded(blocks: DataFrame) -> DataFrame:
    """Add the states before and after each block (after is null for a conversation's last block)."""
    divided = blocks.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("conv_id").alias("id"))
    parts = blocks.join(divided, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            flat = [[x for moves in _summary(r["initial"], r["fault"]) for move in moves for x in move or (-1, -1)] for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"), pa.array(flat, pa.list_(pa.int64()))], ["conv_id", "block", "costs"])

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in (r["blocks"] for batch in batches for r in batch.to_pylist()):
            moves = [[None if c < 0 else (c, k) for c, k in zip(b["costs"][::2], b["costs"][1::2], strict=True)] for b in blocks]
            states = states_after([tuple(tuple(m[i : i + 4]) for i in range(0, 16, 4)) for m in moves], START, _FINAL)
            columns = {"at": [b["block"] for b in blocks], "owner": [b["conv_id"] for b in blocks], "before": [START, *states[:-1]], "after": [*states[:-1], None]}
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], list(columns))

    costs = parts.mapInArrow(summarise, "conv_id long, block long, costs array<long>")
    together = costs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "conv_id", "costs"))).alias("blocks"))
    crossings = together.select("blocks").mapInArrow(cross, "at long, owner long, before long, after long")
    joined = blocks.join(crossings, (F.col("block") == F.col("at")) & F.col("conv_id").eqNullSafe(F.col("owner")), "left")
    return joined.select("first", "initial", "fault", F.coalesce("before", F.lit(START)).alias("before"), "after")


@lru_cache(100_000)
def _short_edits(initials: str, faults: str, before: int, after: int | None) -> list[tuple[int, str, str | None]]:
    return _block_edits(initials, faults, before, after)


def _block_edits(initials: str, faults: str, before: int, after: int | None) -> list[tuple[int, str, str | None]]:
    """The edits of a block: index of the turn, letter, and new role of renamed and inserted turns."""
    tables = [turn_table(i, f) for i, f in zip(initials, faults, strict=True)]
    ends = _FINAL if after is None else [0 if s == after else float("inf") for s in range(4)]
    edits, state = [], before
    for i, (table, to) in enumerate(zip(tables, states_after(tables, before, ends), strict=True)):
        for letter in table[state][to][1]:
            state = _NEXT[state] if letter in "IR" else state
            edits.append((i, letter, _NAMES[state] if letter in "IR" else None))
        state = to
    for _ in range(_ENDINGS[state] if after is None else 0):
        state = _NEXT[state]
        edits.append((len(tables) - 1, "I", _NAMES[state]))
    return edits


_FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated", "-": None}
_SHORT = 12


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1_000):
            places, letters, roles, faults = [], [], [], []
            for first, initials, fault, before, after in zip(*(c.to_pylist() for c in batch.slice(start, 1_000).columns), strict=True):
                repaired = (_short_edits if len(initials) <= _SHORT else _block_edits)(initials, fault, before, after)
                places += [first + i for i, _, _ in repaired]
                letters += [letter for _, letter, _ in repaired]
                roles += [role for _, _, role in repaired]
                faults += [None if letter == "I" else _FAULTS[fault[i]] for i, letter, _ in repaired]
            yield pa.RecordBatch.from_arrays(
                [pa.array(places, pa.int64()), pa.array(range(len(places)), pa.int64()), *(pa.array(c, pa.string()) for c in (letters, roles, faults))],
                ["place", "step", "edit", "new_role", "fault"],
            )


_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
_COSTS = {"K": 0, "R": RENAME_COST, "D": DELETE_COST, "I": INSERT_COST}


class _Report:
    """Running counts and digest of one conversation, whose edits come in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.lowest, self.turn = conv_id, 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.kept = 0
        self.initial: str | None = None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += _COSTS[edit]
        if edit != "I":
            if turn is not None and turn != self.turn:
                self.lowest, self.turn, self.turns = turn if self.lowest is None else self.lowest, turn, self.turns + 1
            self.illegal += self.initial is not None and (self.initial, role[:1]) not in _LEGAL
            self.initial = role[:1]
            if fault:
                self.faults[fault] += 1
                self.cost += CUT_OFF_COST * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.digest.update(f"{chr(10) if self.kept else ''}{new_role}:{text}".encode())
            self.kept += 1

    def row(self) -> tuple:
        gaps = 0 if self.turn is None else self.turn - self.lowest + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
    report, done = None, []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "edit", "new_role")]
        for conv_id, *edit in zip(*columns, strict=True):
            if report is None or report.conv_id != conv_id:
                done += [report.row()] if report else []
                report = _Report(conv_id)
            report.add(*edit)
        if done:
            yield pack(done)
            done = []
    if report:
        yield pack([report.row()])
