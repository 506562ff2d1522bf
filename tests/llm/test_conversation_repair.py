"""Repair of conversations, against a search over whole edit strings. All chats are made up."""

import random
import re

import pytest

from opinari.llm.conversation_repair import (BLOCK, WORDS, Repair, repair_conversations,
                                             repair_report)


def cheapest(rows):
    """(cost, edits' initials), of all edits of (initial, fault) rows, by whole strings."""
    def expects(s):
        return "a" if s == "u" else "u"

    best = {"": (0, "")}  # by the last role that stays
    for initial, fault in rows:
        more = 5 * (fault == "truncated")
        new = {}
        for last, (cost, audit) in best.items():
            for inserted in ("", "I"):
                s = expects(last) if inserted else last
                ways = [(s, 2, "D")]
                if fault not in ("blank", "duplicate"):
                    ways.append((expects(s), 1 + more, "R"))
                    if initial == expects(s) or (initial == "s" and s == ""):
                        ways.append((initial, more, "K"))
                for end, c, letter in ways:
                    way = (cost + c + 5 * len(inserted), audit + inserted + letter)
                    new[end] = min(new.get(end, way), way)
        best = new
    ends = [best[s] for s in ("", "a") if s in best]
    if "u" in best:
        ends.append((best["u"][0] + 5, best["u"][1] + "I"))
    return min(ends)


@pytest.mark.parametrize("length", [0, 1, 2, 7, BLOCK, BLOCK + 1, 3 * BLOCK + 50])
def test_edits_are_the_cheapest_and_first_in_the_alphabet(length):
    r = random.Random(length)
    for _ in range(200 if length < 10 else 12):
        faults = [None] * r.choice([1, 9]) + ["blank", "duplicate", "truncated"]
        roles = r.choice(["ua", "usa ", "x", "aaau"])
        rows = [(r.choice(roles), r.choice(faults)) for _ in range(length)]
        repair = Repair()
        for row in rows:
            repair.add(*row)
        cost, words, last = repair.finish()
        assert (cost, "".join(WORDS[w] for w in words) + "I" * last) == cheapest(rows)


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (1, 2, "assistant", "Hi."), (1, 5, "user", "And now"), (1, 6, "assistant", "Bye!\n"),
    (2, None, None, "Who am I?"), (2, 1, "assistant", "You."),
    (None, 1, "user", None), (None, 2, "user", ""), (3, 1, "user", "Anyone?"),
    (4, 1, "user", "long. " * 50_000), (4, 2, "tool", "x."),
]


def test_odd_conversations(spark):
    rows = spark.createDataFrame([(*r, "extra") for r in ROWS],
                                 "conv_id long, turn long, role string, text string, edit string")
    edits = repair_conversations(rows)
    found = {r.conv_id: r for r in repair_report(edits).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 1)
    assert (found[2].audit, found[2].cost) == ("RK", 1)
    assert (found[None].audit, found[None].blank, found[None].cost) == ("DD", 2, 4)
    assert found[3].audit == "D" and found[4].audit == "KR"
    kept = {}
    for r in edits.collect():
        if r.role is not None:
            kept.setdefault(r.conv_id, []).append(r.role[0])
    assert all(re.fullmatch("s?(ua)+", "".join(roles)) for roles in kept.values())
    assert repair_report(repair_conversations(rows.where("false"))).collect() == []
