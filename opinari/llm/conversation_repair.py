"""Repair conversations so that user and assistant take turns, at the least cost.

Every row is kept, gets another role or is deleted, and empty turns can be inserted, so that
the result is an optional system turn and then pairs of a user's and an assistant's turn.
The cheapest edits are a shortest path through the states that the turns so far can be in.
Each path has one whole number as its weight: the cost in the high digits, and below it one
digit per row, whose order is the alphabetical order of the edits' initials. So the smaller
number is the better path, ties included, and finding it needs nothing but ``min``.

Long conversations are weighed in blocks of rows. At a block's end the four states' paths
differ already, and one digit for their order stands for all digits so far. So numbers stay
short, and a few bytes per row are all that a task keeps of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinari.llm.textbytes import small_batches

RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: What the turns so far end with. An assistant's turn and the start can end a conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
#: A row's edits in alphabetical order; a word's digit is its place. (Two inserted turns
#: side by side could both be left out, so no row needs more than one.)
WORDS = ["", "D", "ID", "IK", "IR", "K", "R"]
FAULTS = [None, "blank", "duplicate", "truncated"]

#: Rows of a block, bits of a digit, and where the cost and the earlier rows' digit are.
BLOCK, BITS = 128, 3
EARLIER, COST = BITS * BLOCK, BITS * (BLOCK + 1)
NO_PATH = 1 << (COST + 64)


def _after(state: int) -> int:
    """The state after the turn that has to follow, a user's or an assistant's."""
    return ASSISTANT if state == USER else USER


@cache
def _edges(place: int, initial: str, fault: str | None) -> list[list[tuple[int, int]]]:
    """For each state, the states it can be reached from by a block's row, with the weights."""
    best: dict[tuple[int, int], int] = {}
    for start in range(4):
        for inserted in ("", "I"):
            state = _after(start) if inserted else start
            edits = [("D", state, DELETE)]
            if fault not in ("blank", "duplicate"):
                more = CUT_OFF if fault == "truncated" else 0
                edits.append(("R", _after(state), RENAME + more))
                if initial == "s" and state == START:
                    edits.append(("K", SYSTEM, more))
                if initial == ("a" if state == USER else "u"):
                    edits.append(("K", _after(state), more))
            for letter, end, cost in edits:
                weight = ((cost + INSERT * len(inserted)) << COST) + (
                    WORDS.index(inserted + letter) << BITS * (BLOCK - 1 - place))
                best[start, end] = min(weight, best.get((start, end), NO_PATH))
    return [[(a, w) for (a, b), w in best.items() if b == end] for end in range(4)]


class Repair:
    """The cheapest edits of one conversation, whose rows are added in order."""

    def __init__(self) -> None:
        self.weights = [0, NO_PATH, NO_PATH, NO_PATH]
        self.place = 0
        self.order = [START]  # the states at the block's start, by their paths' edits
        self.blocks: list[tuple[list[int], list[int], int]] = []

    def add(self, initial: str, fault: str | None) -> None:
        if self.place == BLOCK:
            self._end_block()
        before = self.weights
        self.weights = [min([before[a] + w for a, w in edges])
                        for edges in _edges(self.place, initial, fault)]
        self.place += 1

    def _end_block(self) -> None:
        digits = [w & ((1 << COST) - 1) for w in self.weights]
        self.blocks.append((digits, self.order, self.place))
        self.order = sorted((s for s in range(4) if self.weights[s] < NO_PATH), key=digits.__getitem__)
        for rank, state in enumerate(self.order):
            self.weights[state] = (self.weights[state] >> COST << COST) + (rank << EARLIER)
        self.place = 0

    def finish(self) -> tuple[int, bytes, bool]:
        """The cost, each row's digit, and whether a last turn is inserted."""
        if self.place == BLOCK:
            self._end_block()
        end = (INSERT << COST) + (1 << BITS * (BLOCK - 1 - self.place))
        weight, state = min((self.weights[START], START), (self.weights[ASSISTANT], ASSISTANT),
                            (self.weights[USER] + end, USER))
        last = state == USER
        self._end_block()
        words = []
        for digits, order, n in reversed(self.blocks):
            words.append(bytes(digits[state] >> BITS * (BLOCK - 1 - i) & 7 for i in range(n)))
            state = order[digits[state] >> EARLIER]
        return weight >> COST, b"".join(reversed(words)), last


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """All rows of all conversations with their ``edit``, and the inserted turns.

    Rows are taken by turn (null first); those of one turn by role and by the text's first
    32 characters, then by a hash of it. A row's first ``fault`` counts: ``blank`` (nothing
    but ASCII white space; so is a null text), ``duplicate`` (an earlier row has its role
    and text) or ``truncated`` (the last character is none of ``.!?``). Roles count by their
    initial: s, u or a; a row with another one, or with none, can't keep it.

    Keeping a row costs 0, another role 1, deletion 2, which blank and duplicate rows need, an
    inserted turn 5, and a truncated row that stays 5 more. Of equally cheap repairs the
    one whose edits' initials come first in the alphabet is taken.

    Columns: ``id_col``, ``edit`` (Keep, Rerole, Delete or Insert), ``fault``, ``turn``,
    ``old_role``, ``role`` (null if deleted) and ``text``. The rows of a conversation follow
    one another in their order. A null id is a conversation like any other; repeated rows are
    duplicates; other columns are dropped; an empty table gives no rows.
    """
    small_batches(rows.sparkSession)
    text = F.col("text")
    rows = rows.select(rows[id_col].alias("id"), rows[turn_col].cast("long").alias("turn"),
                       rows[role_col].alias("role"), rows[text_col].alias("text")).withColumns({
        "head": F.left("text", F.lit(32)), "digest": F.unhex(F.md5(text.cast("binary")))})
    # Finding the edits takes no texts. So each conversation's rows come twice: without
    # texts, for that, and then with them, to be edited.
    copy = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn"))
    alone = F.when(~F.coalesce(text.rlike(r"[^\t-\r ]"), F.lit(False)), 1).when(
        ~text.rlike(r"[.!?][\t-\r ]*\z"), 3).otherwise(0)
    outline = rows.withColumn("alone", alone).drop("text").withColumn("copy", copy).withColumn(
        "fault", F.when((F.col("alone") != 1) & (F.col("copy") > 1), 2).otherwise(F.col("alone")))
    both = outline.drop("alone").unionByName(rows, allowMissingColumns=True)
    kind = rows.schema["id"].dataType.simpleString()
    return (both.repartition("id")
            .sortWithinPartitions("id", F.col("fault").isNull(), "turn", "role", "head", "digest", "copy")
            .select("id", "fault", "turn", "role", "text")
            .mapInArrow(_edit, f"id {kind}, edit string, fault string, turn long, old_role string, "
                               "role string, text string")
            .withColumnRenamed("id", id_col))


EDITS = {"D": "Delete", "I": "Insert", "K": "Keep", "R": "Rerole"}


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    repair, faults, words, last, at, state = Repair(), bytearray(), None, False, 0, START
    for batch in batches:
        out: list[tuple] = []
        for name, fault, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            initial = (role or "")[:1]
            if fault is not None:
                repair.add(initial, FAULTS[fault])
                faults.append(fault)
                continue
            if words is None:
                _, words, last = repair.finish()
            for letter in WORDS[words[at]] + ("I" if last and at + 1 == len(words) else ""):
                new = None
                if letter != "D":
                    state = SYSTEM if letter == "K" and initial == "s" else _after(state)
                    new = role if letter == "K" else "assistant" if state == ASSISTANT else "user"
                out.append((name, "Insert", None, None, None, new, "") if letter == "I" else
                           (name, EDITS[letter], FAULTS[faults[at]], turn, role, new, text))
            at += 1
            if at == len(words):
                repair, faults, words, at, state = Repair(), bytearray(), None, 0, START
        if out:
            kinds = [batch.schema.field("id").type, pa.string(), pa.string(), pa.int64(),
                     pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                ["id", "edit", "fault", "turn", "old_role", "role", "text"])


class _Report:
    """What one conversation needed, from its rows' edits in order."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(FAULTS, 0)
        self.turns, self.first, self.last = 0, 0, None
        self.illegal, self.cost, self.before = 0, 0, None
        self.audit, self.digest, self.begun = bytearray(), hashlib.sha256(), False

    def add(self, edit: str, fault: str | None, turn: int | None, old_role: str | None,
            role: str | None, text: str | None) -> None:
        self.audit += edit[:1].encode()
        self.cost += {"Keep": 0, "Rerole": RENAME, "Delete": DELETE, "Insert": INSERT}[edit]
        if role is not None:
            self.cost += CUT_OFF * (fault == "truncated")
            self.digest.update(("\n" * self.begun + f"{role}:{text}").encode())
            self.begun = True
        if edit == "Insert":
            return
        self.faults[fault] += 1
        initial = (old_role or "")[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.last is None else self.first
            self.turns, self.last = self.turns + 1, turn

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *(self.faults[f] for f in FAULTS[1:]), self.illegal, self.cost,
                self.audit.decode(), self.digest.hexdigest())


def repair_report(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose result must be passed as it
    is, because its order counts.

    Columns: ``id_col``, ``gaps`` (numbers missing between the first and the last turn), ``blank``,
    ``duplicate`` and ``truncated`` (rows with that fault), ``illegal`` (neighbours whose roles
    can't follow one another), ``cost``, ``audit`` (the edits' initials) and
    ``repaired_sha256``, of the repaired conversation's lines ``role:text``.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, report = None, None
        for batch in batches:
            kinds = [batch.schema.field(id_col).type, *[pa.int64()] * 6, pa.string(), pa.string()]
            done = []
            for new, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or new != name:
                    if report is not None:
                        done.append((name, *report.row()))
                    name, report = new, _Report()
                report.add(*row)
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*done), kinds)], names)
        if report is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([c], t) for c, t in zip((name, *report.row()), kinds)], names)

    names = [id_col, *counts, "audit", "repaired_sha256"]
    kind = edits.schema[id_col].dataType.simpleString()
    return edits.select(id_col, "edit", "fault", "turn", "old_role", "role", "text").mapInArrow(
        fold, f"`{id_col}` {kind}, " + ", ".join(f"{c} long" for c in counts)
              + ", audit string, repaired_sha256 string")
