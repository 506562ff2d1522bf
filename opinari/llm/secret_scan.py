"""Secret scan: all rules in one automaton, one pass over the bytes.

The rules' regular expressions are compiled into one deterministic automaton (subset
construction, then minimisation) whose transitions are an array. Texts are cut into
stretches at bytes that no match can contain, and numpy moves the automaton through
many stretches at a time. Only stretches in which a rule matched are read again, by the
regular expressions, for the exact places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from opinari.llm.textbytes import flat, slices, text_rows

#: kind: (regular expression, least length of its group "run"; %s stands for the repeat)
RULES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""(?P<run>[A-Za-z0-9+/_.=-]%s)""", 12),
    "access": (r"AKIA(?P<run>[A-Z0-9]%s)", 14),
    "hex": (r"(?P<run>[0-9a-f]%s)", 16),
    "github": (r"gh[opsu]_(?P<run>[A-Za-z0-9]%s)", 36),
    "private_key": (r"-----BEGIN (?P<run>[A-Z ]%s)-----", 11),
}

#: The automaton counts a run's characters up to this many, which keeps it small; the
#: regular expressions count the rest.
COUNTED = 8

#: Lanes start about this many bytes apart. One that is still undecided after the second
#: number of bytes is left to the regular expressions.
LANE, LONGEST = 256, 8192


def _sets(items, flags: int) -> frozenset[int]:
    """Byte values that a parsed character or character class takes."""
    out: set[int] = set()
    negate = False
    for kind, value in items:
        if kind is op.NEGATE:
            negate = True
        elif kind is op.LITERAL:
            out.add(value)
        elif kind is op.RANGE:
            out.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"not supported in a rule: {kind}")
    if flags & re.IGNORECASE:
        out |= {ord(f(chr(b))) for b in out if b < 128 for f in (str.lower, str.upper)}
    return frozenset(set(range(256)) - out if negate else out)


class _Graph:
    """A nondeterministic automaton: per state the free moves and (byte set, target) moves."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, parsed, at: int, flags: int = 0) -> int:
        """Append a parsed expression after state ``at``; returns its last state."""
        for kind, value in parsed:
            if kind in (op.LITERAL, op.IN):
                to = self.state()
                self.moves[at].append(
                    (_sets([(kind, value)] if kind is op.LITERAL else value, flags), to))
                at = to
            elif kind is op.SUBPATTERN:
                at = self.add(value[3], at, flags | value[1])
            elif kind is op.BRANCH:
                to = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, at, flags)].append(to)
                at = to
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    at = self.add(inner, at, flags)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self.add(inner, loop, flags)].append(loop)
                    at = loop
                else:
                    to = self.state()
                    for _ in range(most - least):
                        self.free[at].append(to)
                        at = self.add(inner, at, flags)
                    self.free[at].append(to)
                    at = to
            else:
                raise ValueError(f"not supported in a rule: {kind}")
        return at


def automaton(patterns: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """(moves, classes): next state by state and byte class, and the class of each byte.

    State 0 is the start, the last state means that some pattern has matched and is kept.
    """
    graph = _Graph()
    start, final = graph.state(), set()
    for p in patterns:
        final.add(graph.add(_parser.parse(p), start))

    @cache
    def closure(state: int) -> frozenset[int]:
        seen, todo = {state}, [state]
        while todo:
            new = set(graph.free[todo.pop()]) - seen
            seen |= new
            todo += new
        return frozenset(seen)

    used = list({s for moves in graph.moves for s, _ in moves})
    member = np.array([[b in s for b in range(256)] for s in used])
    _, first, classes = np.unique(member, axis=1, return_index=True, return_inverse=True)
    classes = classes.reshape(-1)
    step = [[frozenset().union(*(closure(to) for s, to in moves if b in s)) for b in first]
            for moves in graph.moves]

    hit = frozenset({-1})
    names, order, rows = {closure(start): 0}, [closure(start)], []
    for subset in order:
        row = []
        for c in range(len(first)):
            to = hit if subset is hit else closure(start).union(*(step[s][c] for s in subset))
            to = hit if to & final else to
            if to not in names:
                names[to] = len(order)
                order.append(to)
            row.append(names[to])
        rows.append(row)
    moves = np.array(rows)

    block = np.array([s == hit for s in order]).astype(np.int64)
    while True:  # split blocks until states of one block move to the same blocks
        _, new = np.unique(np.c_[block, block[moves]], axis=0, return_inverse=True)
        new = new.reshape(-1)
        if new.max() == block.max():
            break
        block = new
    # Number the blocks: the start first, the match last.
    rank = np.full(block.max() + 1, 1)
    rank[block[0]], rank[block[names[hit]]] = 0, 2
    number = np.argsort(np.argsort(rank, kind="stable"), kind="stable")
    out = np.zeros((len(rank), len(first)), np.int32)
    out[number[block]] = number[block][moves]
    return out, classes


def rule_automaton() -> tuple[np.ndarray, np.ndarray]:
    """The automaton of all RULES."""
    return automaton(tuple(p % f"{{{min(n, COUNTED)},}}" for p, n in RULES.values()))


def stretches(moves: np.ndarray, classes: np.ndarray, data: np.ndarray, offsets: np.ndarray
              ) -> Iterator[tuple[int, int]]:
    """Parts of the texts, as (start, end), in which some rule may match."""
    hit, width = len(moves) - 1, moves.shape[1]
    # After these bytes the automaton is back at its start from wherever it was.
    resets = (moves[:hit] == 0).all(axis=0)[classes]
    table = (moves * width).ravel()
    text = classes.astype(np.uint8)[data]
    cuts = np.flatnonzero(resets[data]) + 1
    cuts = cuts[np.diff(cuts // LANE, prepend=-1) > 0]
    edges = np.unique(np.r_[offsets, cuts])
    lengths = np.diff(edges)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = edges[:-1][order], lengths[order]
    state = np.zeros(len(starts), np.int32)
    steps = min(int(lengths[0]), LONGEST) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    for i, k in enumerate(active):
        state[:k] = table[state[:k] + text[starts[:k] + i]]
    found = np.sort(order[(state == hit * width) | (lengths > LONGEST)])
    return zip(edges[found].tolist(), edges[found + 1].tolist())


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id and ``secrets``: (kind, start, end) of every match, in code points,
    by start and then in the order of RULES.

    Matches of one rule don't overlap; those of different rules may. A null or empty text
    has none. Repeated rows and null ids are rows like any other; other columns are dropped.
    """
    rules = [(k, re.compile(p.encode() % b"+"), n) for k, (p, n) in RULES.items()]

    moves, classes = rule_automaton()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = flat(batch.column("text"))
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for a, b in stretches(moves, classes, data, offsets):
                doc = int(np.searchsorted(offsets, a, side="right")) - 1
                stretch, before = data[a:b].tobytes(), None
                for kind, rule, least in rules:
                    for m in rule.finditer(stretch):
                        if m.end("run") - m.start("run") >= least:
                            if before is None:  # code points of the text before the stretch
                                before = _characters(data[offsets[doc]:a])
                            start = before + _characters(data[a:a + m.start()])
                            found[doc].append({"kind": kind, "start": start,
                                               "end": start + m.end() - m.start()})
            for spans in found:
                spans.sort(key=lambda s: s["start"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found, _SPANS)], ["id", "secrets"])

    rows = text_rows(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        scan, f"id {kind}, secrets array<struct<kind:string,start:long,end:long>>"
    ).withColumnRenamed("id", id_col)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _characters(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes: all bytes but those that continue one."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))
