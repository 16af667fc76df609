"""Repairs compared with a search through all edits of each conversation.  All chat turns are made up for the test."""

import hashlib
import heapq
import random
from itertools import groupby

import numpy as np

from censolake.llm.conversations import conversation_digests, repair_conversations
from censolake.llm.edit_paths import least_audits

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, audit and repaired turns of the cheapest repair, the first in order of audits."""
    faults, done, open_ = faults_of(rows), set(), [(0, "", 0, "", ())]
    while True:
        cost, audit, i, last, kept = heapq.heappop(open_)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, kept
        role = "assistant" if last == "u" else "user"
        heapq.heappush(open_, (cost + 2, audit + "I", i, role[0], (*kept, (role, ""))))
        if i == len(rows):
            continue
        _, own, text = rows[i]
        heapq.heappush(open_, (cost + 3, audit + "D", i + 1, last, kept))
        if faults[i] in ("", "truncated"):
            cost += faults[i] != ""
            heapq.heappush(open_, (cost + 2, audit + "R", i + 1, role[0], (*kept, (role, text))))
            if own[:1] == role[0] or own[:1] == "s" and not last:
                heapq.heappush(open_, (cost, audit + "K", i + 1, own[:1], (*kept, (own, text))))


def expected(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, _ in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, turns = faults_of(rows), {row[0] for row in rows} - {None}
    cost, audit, kept = cheapest(rows)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit), kept


def compare(spark, rows):
    report, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r[0]: tuple(r[1:]) for r in report.collect()}
    repaired = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.number)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = dict(conversation_digests(turns).collect())
    whole = {name: list(part) for name, part in groupby(sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]), lambda r: r[0])}
    assert set(got) == set(whole)
    for name, part in whole.items():
        counts, kept = expected(part)
        assert got[name] == counts
        assert tuple(repaired.get(name, ())) == kept
        if kept:
            assert digests[name] == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest()


def test_random_conversations(spark):
    pick = random.Random(3)
    rows = [(name, pick.choice([None, *range(8)]), pick.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
             pick.choice(["Yes.", "No!", "Why?", "so then", "", " \n", None, "é.", "Well. \n"]), "x")
            for name in range(300) for _ in range(pick.randrange(1, 10))]
    compare(spark, rows + rows[:40])


def test_odd_conversations(spark):
    long = [(1, i, ["user", "assistant"][i % 7 % 2], f"turn {i}" + "." * (i % 5 > 0), "x") for i in range(700)]
    copies = [(2, 0, "user", "Again.", "x")] * 500
    blank = [(3, None, "assistant", None, "x"), (3, None, None, "", "x")]
    nameless = [(None, 1, "user", "Hello.", "x")]
    text = [(4, 0, "user", "long text " * 200_000 + ".", "x"), (4, 1, "assistant", "Fine.", "x")]
    compare(spark, long + copies + blank + nameless + text)
    report, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == conversation_digests(turns).count() == 0


def test_equal_costs_go_to_the_least_audit():
    # One user turn: adding an answer costs 2, deleting it 3; a truncated one costs 3 either way, and D sorts before K.
    cost, edit, ends = least_audits(np.array([2, 2]), np.array([0, 1]), np.array([0, 1, 2, 2]))
    assert cost.tolist() == [2, 3, 0] and edit.tolist() == [3, 2, 1] and ends.tolist() == [0, 2, 3, 3]
