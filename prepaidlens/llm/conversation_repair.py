"""Repairing the structure of chat conversations at the lowest cost.

A conversation is well formed when it is empty, or an optional system turn
followed by pairs of a user and an assistant turn. Turns can be kept, given
another role, deleted or inserted. Rows are partitioned by conversation and
sorted by turn; one pass then carries, for each possible last role, the
cheapest edits so far across Arrow batches.

The edits are known only at a conversation's end, so its rows and one small
number per row wait for it. Beyond a bound they wait in temporary files of
the task, which vanish with it; a task that is run again writes its own.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaidlens.llm.corpus import WHITE_SPACE
from prepaidlens.llm.workers import ship_package

RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
ROLE_NAMES = {"u": "user", "a": "assistant"}
# What may follow each last role of the repaired conversation ("" is its start), and where it may end.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
HELD_CHARS = 1 << 24
OUTPUT_ROWS = 5_000


class Move(NamedTuple):
    """From the last role ``before``, insert some turns, then treat one row by ``edit``."""

    before: str
    inserted: str
    edit: str
    after: str


class Paths(NamedTuple):
    """The cheapest edits up to a row, by last role: extra cost over the cheapest, and alphabetical rank."""

    costs: tuple[tuple[str, int, int], ...]


def insertions(last: str, most: int = 2) -> Iterator[str]:
    """Roles that up to ``most`` inserted turns can have after ``last``."""
    inserted = ""
    yield inserted
    for _ in range(most):
        last = "u" if "u" in FOLLOWERS[last] else "a"
        inserted += last
        yield inserted


def treatments(last: str, role: str, fault: str) -> Iterator[tuple[int, str, str]]:
    """Cost, edit and new last role for a row that follows ``last``."""
    yield DELETE_COST, "D", last
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for new in FOLLOWERS[last]:
        if new == role:
            yield extra, "K", new
        elif new in ROLE_NAMES:
            yield RELABEL_COST + extra, "R", new


class Planner:
    """Cheapest edits, the alphabetically first ones among equals.

    Edit lists up to the same row that differ do so before either ends, as
    each ends with that row's edit. Their order therefore never changes later,
    and a rank per last role is all that has to be remembered. Few
    combinations of costs and ranks exist, so each step is worked out once.
    """

    start = Paths((("", 0, 0),))

    def __init__(self) -> None:
        self.known: dict[tuple[Paths, str, str], int] = {}
        self.steps: list[tuple[int, Paths, dict[str, Move]]] = []

    def step(self, paths: Paths, role: str, fault: str) -> int:
        """Number of the step that takes ``paths`` over a row."""
        number = self.known.get((paths, role, fault))
        if number is None:
            number = self.known[paths, role, fault] = len(self.steps)
            self.steps.append(self._work_out(paths, role, fault))
        return number

    def _work_out(self, paths: Paths, role: str, fault: str) -> tuple[int, Paths, dict[str, Move]]:
        best: dict[str, tuple] = {}
        for before, so_far, rank in paths.costs:
            for inserted in insertions(before):
                for cost, edit, after in treatments((before + inserted)[-1:], role, fault):
                    total = so_far + cost + INSERT_COST * len(inserted)
                    found = (total, rank, "I" * len(inserted) + edit, Move(before, inserted, edit, after))
                    best[after] = min(best.get(after, found), found)
        cheapest = min(total for total, *_ in best.values())
        order = sorted({(rank, edits) for _, rank, edits, _ in best.values()})
        costs = tuple((after, total - cheapest, order.index((rank, edits)))
                      for after, (total, rank, edits, _) in sorted(best.items()))
        return cheapest, Paths(costs), {after: found[-1] for after, found in best.items()}

    @staticmethod
    def end(paths: Paths) -> tuple[int, str, str]:
        """Extra cost, last role and turns to insert after the last row."""
        found = [(cost + INSERT_COST * len(inserted), rank, "I" * len(inserted), last, inserted)
                 for last, cost, rank in paths.costs for inserted in insertions(last)
                 if (last + inserted)[-1:] in COMPLETE]
        cost, _, _, last, inserted = min(found)
        return cost, last, inserted


class HeldRows:
    """The rows of one conversation with a number each, in memory up to a bound and in files beyond."""

    def __init__(self, held_chars: int):
        self.held_chars = held_chars
        self.rows: list[tuple] = []
        self.numbers = array("I")
        self.chars = 0
        self.blocks: list[int] = []
        self.files = None

    def add(self, row: tuple, number: int) -> None:
        self.rows.append(row)
        self.numbers.append(number)
        self.chars += 64 + len(row[-1])
        if self.chars > self.held_chars:
            if self.files is None:
                self.files = tempfile.TemporaryFile(), tempfile.TemporaryFile()
            pickle.dump(self.rows, self.files[0], pickle.HIGHEST_PROTOCOL)
            self.numbers.tofile(self.files[1])
            self.blocks.append(len(self.rows))
            self.rows, self.numbers, self.chars = [], array("I"), 0

    def _stored(self, at: int, count: int) -> array:
        numbers = array("I")
        self.files[1].seek(at * numbers.itemsize)
        numbers.fromfile(self.files[1], count)
        return numbers

    def replace_backwards(self, change) -> None:
        """Replace every number by ``change(number)``, from the last row to the first."""
        def renew(numbers: array) -> array:
            return array("I", [change(x) for x in reversed(numbers)][::-1])

        self.numbers = renew(self.numbers)
        at = sum(self.blocks)
        for count in reversed(self.blocks):
            at -= count
            changed = renew(self._stored(at, count))
            self.files[1].seek(at * changed.itemsize)
            changed.tofile(self.files[1])

    def __iter__(self) -> Iterator[tuple[tuple, int]]:
        at = 0
        if self.files:
            self.files[0].seek(0)
        for count in self.blocks:
            yield from zip(pickle.load(self.files[0]), self._stored(at, count))
            at += count
        yield from zip(self.rows, self.numbers)

    def close(self) -> None:
        for file in self.files or ():
            file.close()


@dataclass
class Conversation:
    """One conversation while its rows pass, and what was counted on the way."""

    key: str | None
    held: HeldRows
    paths: Paths = Planner.start
    cost: int = 0
    faults: dict = field(default_factory=lambda: {"blank": 0, "duplicate": 0, "truncated": 0})
    illegal: int = 0
    last_role: str | None = None
    turns: tuple[int, int, int] | None = None  # first, last, number of different ones

    def add(self, planner: Planner, turn: int | None, role: str, text: str, fault: str) -> None:
        initial = role[:1]
        if self.last_role is not None and self.last_role + initial not in LEGAL_NEIGHBOURS:
            self.illegal += 1
        self.last_role = initial
        if fault:
            self.faults[fault] += 1
        if turn is not None:
            first, last, different = self.turns or (turn, None, 0)
            self.turns = first, turn, different + (turn != last)
        number = planner.step(self.paths, initial, fault)
        delta, self.paths, _ = planner.steps[number]
        self.cost += delta
        self.held.add((turn, role, text), number)

    @property
    def gaps(self) -> int:
        if self.turns is None:
            return 0
        first, last, different = self.turns
        return last - first + 1 - different

    def repaired(self, planner: Planner) -> Iterator[tuple[str, int | None, str | None, str | None]]:
        """Edit, turn, role and text for every edit in order; a deleted row has no role and text."""
        cost, state, ending = planner.end(self.paths)
        self.cost += cost
        moves: dict[Move, int] = {}

        def choose(number: int) -> int:
            nonlocal state
            move = planner.steps[number][2][state]
            state = move.before
            return moves.setdefault(move, len(moves))

        self.held.replace_backwards(choose)
        chosen = list(moves)
        for (turn, role, text), number in self.held:
            move = chosen[number]
            for new in move.inserted:
                yield "I", None, ROLE_NAMES[new], ""
            if move.edit == "D":
                yield "D", turn, None, None
            else:
                yield move.edit, turn, role if move.edit == "K" else ROLE_NAMES[move.after], text
        for new in ending:
            yield "I", None, ROLE_NAMES[new], ""
        self.held.close()


def conversations_of(frames: Iterator[pd.DataFrame], planner: Planner, held_chars: int) -> Iterator[Conversation]:
    """Conversations as their last rows pass; one may span any number of frames."""
    current = None
    for frame in frames:
        turns = [t if known else None for t, known in zip(frame["turn"].tolist(), frame["has_turn"].tolist())]
        for key, turn, role, text, fault in zip(frame["key"].tolist(), turns, frame["role"].tolist(),
                                                frame["text"].tolist(), frame["fault"].tolist()):
            if current is None or key != current.key:
                if current is not None:
                    yield current
                current = Conversation(key, HeldRows(held_chars))
            current.add(planner, turn, role, text, fault)
    if current is not None:
        yield current


def sorted_turns(conversations: DataFrame) -> DataFrame:
    """Rows with their first fault, each conversation in one partition and in order.

    Partitioning by conversation also gathers equal turns, so the search for
    duplicates only sorts and shuffles nothing again.
    """
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (F.when(last_char == "", "blank").when(F.row_number().over(earlier) > 1, "duplicate")
             .when(~last_char.isin(".", "!", "?"), "truncated").otherwise(""))
    return (rows.repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
            .select(F.col("conv_id").cast("string").alias("key"), F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
                    F.col("turn").isNotNull().alias("has_turn"), "role", "text", "fault"))


def _stream(conversations: DataFrame, rows_of, schema: str, held_chars: int) -> DataFrame:
    """One pass over the sorted turns; ``rows_of`` gives the output rows of a conversation."""
    columns = ["key", *(part.split()[0] for part in schema.split(", "))]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planner, out, chars = Planner(), [], 0
        for conversation in conversations_of(frames, planner, held_chars):
            for row in rows_of(conversation, planner):
                out.append((conversation.key, *row))
                chars += len(row[-1] or "")
                if len(out) >= OUTPUT_ROWS or chars > held_chars:
                    yield pd.DataFrame(out, columns=columns, dtype=object)
                    out, chars = [], 0
        if out:
            yield pd.DataFrame(out, columns=columns, dtype=object)

    ship_package(conversations.sparkSession)
    found = sorted_turns(conversations).mapInPandas(run, f"key string, {schema}")
    id_type = conversations.schema["conv_id"].dataType
    return found.select(F.col("key").cast(id_type).alias("conv_id"), *columns[1:])


def repair_conversations(conversations: DataFrame, held_chars: int = HELD_CHARS) -> DataFrame:
    """The repaired turns of ``conversations`` (columns conv_id, turn, role, text).

    Returns conv_id, position (from 0), edit (K kept, R given another role, I
    inserted), turn (as received; null if inserted), role and text. Roles are
    told apart by their initial. Blank turns and turns seen earlier in the
    conversation are always deleted; keeping a turn whose text does not end a
    sentence costs a little.

    A null text counts as blank, a null role as an unknown one. Rows without a
    turn come first; rows of equal turn are ordered by role and text. Rows
    without conv_id form one conversation. Conversations left without turns
    give no rows, and so does an empty table. Other columns are left out.
    """
    def turns(conversation: Conversation, planner: Planner) -> Iterator[tuple]:
        kept = (row for row in conversation.repaired(planner) if row[0] != "D")
        return ((position, *row) for position, row in enumerate(kept))

    return _stream(conversations, turns, "position bigint, edit string, turn bigint, role string, text string",
                   held_chars)


def repair_report(conversations: DataFrame, held_chars: int = HELD_CHARS) -> DataFrame:
    """One row per conversation: its faults, the repair and a digest of the repaired turns.

    Returns conv_id, gaps (numbers missing between the first and the last
    turn), blank, duplicate and truncated (rows by their first fault), illegal
    (neighbours whose roles may not follow each other), cost, repaired_sha256
    (of ``role:text`` lines in UTF-8) and audit (the initials of all edits,
    including D for deleted). Rows are treated as in ``repair_conversations``.
    """
    def summary(conversation: Conversation, planner: Planner) -> Iterator[tuple]:
        digest, audit, first = hashlib.sha256(), bytearray(), True
        for edit, _, role, text in conversation.repaired(planner):
            audit += edit.encode()
            if edit != "D":
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        yield (conversation.gaps, *conversation.faults.values(), conversation.illegal, conversation.cost,
               digest.hexdigest(), audit.decode())

    return _stream(conversations, summary, "gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                   "illegal bigint, cost bigint, repaired_sha256 string, audit string", held_chars)
