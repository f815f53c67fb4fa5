"""Conversation repair against a search over whole conversations, on small made-up rows."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from clipmetrics.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, stretch string"
GOAL = re.compile(r"(s?(ua)+)?")


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        ink = text.strip("\t\n\x0b\x0c\r ")
        found.append("blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows, bad):
    """Least (cost, edits) by search through all edits; the repaired turns come along."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, k, roles, turns = heapq.heappop(heap)
        if k == len(rows) and GOAL.fullmatch(roles):
            return cost, edits, turns
        state = (k, roles[-2:], len(roles) > 0)
        if state in done:
            continue
        done.add(state)
        moves = [(3, "I", 0, r, "") for r in ("user", "assistant")]
        if k < len(rows):
            _, role, text = rows[k]
            moves.append((4, "D", 1, None, None))
            if bad[k] not in ("blank", "duplicate"):
                cut = 3 if bad[k] else 0
                moves += [(cut, "K", 1, role, text)] + [(3 + cut, "R", 1, r, text) for r in ("user", "assistant")]
        for more, edit, step, role, text in moves:
            new = roles + (role[:1] or " " if role is not None else "")
            if re.fullmatch(r"s?(ua)*u?", new):
                heapq.heappush(heap, (cost + more, edits + edit, k + step, new, turns if role is None else (*turns, (role, text))))


@pytest.mark.parametrize("longest", [None, 1, 2])
def test_repair_equals_a_search(spark, longest):
    draw = random.Random(longest)
    rows = []
    for conv in [None, *range(60)]:
        for k in range(draw.choice([1, 2, 3, 5, 8, 12])):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows.append((conv, draw.choice([None, k, k]), role, draw.choice([None, " \n", "ok.", f"t{k}.", f"t{k}!", f"t{k}", "é? "]), "own"))
    rows += [(7, 3, "user", "ok.", "own")] * 3
    every = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        every[conv].append((turn, role or "", text or ""))
    repaired = repair.repair(spark.createDataFrame(rows, SCHEMA).repartition(3), longest=longest).cache()
    got = {r.conv_id: r for r in repair.report(repaired).collect()}
    gaps = {r.conv_id: r.gaps for r in repair.turn_gaps(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == every.keys() == gaps.keys()
    for conv, own in every.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        bad = faults(own)
        cost, edits, turns = cheapest(own, bad)
        r, numbers = got[conv], {t for t, *_ in own if t is not None}
        assert (r.blank, r.duplicate, r.truncated) == tuple(bad.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert (r.cost, r.audit) == (cost, edits), (own, r)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in turns).encode()).hexdigest()
        assert gaps[conv] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    if longest:
        assert repaired.count() > 2 * len(every)


def test_no_rows(spark):
    assert repair.report(repair.repair(spark.createDataFrame([], SCHEMA))).count() == 0
