"""Cheapest edits that give conversations a sound structure: an optional system turn, then user and assistant in turns.

What it costs to finish a conversation depends only on the rest of its rows and on one of four states. A row turns the
costs after it into the costs before it, and a stretch of rows does the same with a 4 x 4 table. So conversations are
cut into stretches of at most the square root of all rows. The costs are kept only where stretches meet. Each stretch
then works out its own costs again and walks forward through them, from each state that it may be entered in; going
through the stretches in order picks the right walk. No task holds a conversation, and only texts are ever large.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from clipmetrics.session import new_work_dir

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn; what may follow each.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Cost to end a conversation in each state.
END = (0, 2 * INSERT, INSERT, 0)
#: Faults of a row; blank and duplicate rows must go.
SOUND, CUT, BLANK, DUPLICATE = range(4)
SPACES = "\t\n\x0b\x0c\r "
STRETCH_BYTES = 8 << 20
BATCH = 256


def _keep(row: int, state: int) -> int | None:
    """State after keeping a row (its initial's state times 4, and its fault) as it is; None if it can't follow ``state``."""
    initial = row >> 2
    return initial if initial == NEXT[state] or (state == START and initial == SYSTEM) else None


def _before(row: int, after: tuple) -> tuple:
    """Costs in each state before a row, from those after it."""
    costs, fault = [], row & 3
    for state in range(4):
        best = DELETE + after[state]
        if fault < BLANK:
            kept, extra = _keep(row, state), TRUNCATED if fault == CUT else 0
            best = min(best, extra + REROLE + after[NEXT[state]], math.inf if kept is None else extra + after[kept])
        costs.append(best)
    user, assistant = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant


@lru_cache(1 << 12)
def _table(rows: bytes) -> tuple:
    """Cost to pass a stretch into each state (first index), from each state."""
    table = []
    for state in range(4):
        costs = tuple(0 if s == state else math.inf for s in range(4))
        for row in reversed(rows):
            costs = _before(row, costs)
        table.append(costs)
    return tuple(table)


@lru_cache(1 << 12)
def _walks(rows: bytes, after: tuple, final: bool) -> tuple:
    """For each state before a stretch: the least of its cheapest edits, one initial each, and the state after it."""
    costs = [after]
    for row in reversed(rows):
        costs.append(_before(row, costs[-1]))
    costs.reverse()
    found = []
    for state in range(4):
        edits, k = [], 0
        while k < len(rows) and costs[0][state] < math.inf:
            left, then = costs[k][state], costs[k + 1]
            if DELETE + then[state] == left:
                edits.append("D")
            elif INSERT + costs[k][NEXT[state]] == left:
                edits.append("I")
                state = NEXT[state]
                continue
            else:
                kept, extra = _keep(rows[k], state), TRUNCATED if rows[k] & 3 == CUT else 0
                keeps = kept is not None and extra + then[kept] == left
                edits.append("K" if keeps else "R")
                state = kept if keeps else NEXT[state]
            k += 1
        while final and END[state]:
            edits.append("I")
            state = NEXT[state]
        found.append(("".join(edits), state))
    return tuple(found)


def _mapped(rows: DataFrame, run: Callable[[Iterator[tuple]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """``run`` over the rows of each partition, in order."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(schema)
        found = run(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        while out := list(islice(found, BATCH)):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), kinds)], names=schema.names)

    return rows.mapInArrow(mapped, schema)


def _schema(conv: T.StructField, rest: str) -> T.StructType:
    return T.StructType([conv, *T.StructType.fromDDL(rest).fields])


def _rows(turns: DataFrame) -> DataFrame:
    """Distinct rows (conv, turn, role, text) with their number and their first fault."""
    rows = turns.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("n"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    firsts = rows.groupBy(F.col("conv").alias("c"), F.col("role").alias("r"), F.col("text").alias("t")).agg(F.min(place).alias("first"))
    same = F.col("conv").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("text") == F.col("t"))
    ink = F.rtrim("text", F.lit(SPACES))
    fault = F.when(ink == "", BLANK).when(~place.eqNullSafe(F.col("first")), DUPLICATE).when(~F.right(ink, F.lit(1)).isin(".", "!", "?"), CUT).otherwise(SOUND)
    return rows.join(firsts, same).select("conv", "turn", "role", "text", "n", fault.alias("fault"))


def _stretches(rows: DataFrame, longest: int | None) -> DataFrame:
    """Consecutive rows of a conversation in one row each, written: conv, stretch (rising), rows, n, roles, texts."""
    spark, longest = rows.sparkSession, longest or math.isqrt(rows.count()) + 1
    schema = _schema(rows.schema["conv"], "stretch bigint, rows binary, n array<bigint>, roles array<string>, texts array<string>")

    def run(found: Iterator[tuple]) -> Iterator[tuple]:
        number = TaskContext.get().partitionId() << 32
        for conv, own in groupby(found, itemgetter(0)):
            while held := _take(own, longest):
                _, roles, texts, n, faults = zip(*held)
                codes = bytes(INITIALS.get(r[:1], 0) << 2 | f for r, f in zip(roles, faults))
                yield conv, number, codes, n, roles, texts
                number += 1

    # Ranges are drawn from a sample of the keys, so these hold only the starts of texts, which sort as the texts do.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, "conv", "turn", F.left("role", F.lit(16)), F.left("text", F.lit(16)))
    ordered = ranged.sortWithinPartitions("conv", "turn", "role", "text").select("conv", "role", "text", "n", "fault")
    path = new_work_dir(spark, "stretches")
    _mapped(ordered, run, schema).write.parquet(path)
    return spark.read.parquet(path)


def _take(rows: Iterator[tuple], longest: int) -> list[tuple]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[2])
        if len(held) == longest or size > STRETCH_BYTES:
            break
    return held


def _by_conversation(rows: DataFrame, *order: Column) -> DataFrame:
    return rows.repartition("conv").sortWithinPartitions("conv", *order)


def _edits(stretches: DataFrame) -> DataFrame:
    """The edits of each stretch, and the state in which it is entered."""
    conv = stretches.schema["conv"]

    def backward(found: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in groupby(found, itemgetter(0)):
            costs, final = END, True
            for _, stretch, rows in own:
                yield conv, stretch, rows, costs, final
                table = _table(rows)
                costs, final = tuple(min(table[t][s] + costs[t] for t in range(4)) for s in range(4)), False

    def walk(found: Iterator[tuple]) -> Iterator[tuple]:
        for conv, stretch, rows, costs, final in found:
            edits, states = zip(*_walks(rows, tuple(costs), final))
            yield conv, stretch, edits, states

    def forward(found: Iterator[tuple]) -> Iterator[tuple]:
        for _, own in groupby(found, itemgetter(0)):
            state = START
            for _, stretch, edits, states in own:
                yield stretch, edits[state], state
                state = states[state]

    ends = _mapped(_by_conversation(stretches.select("conv", "stretch", "rows"), F.desc("stretch")), backward, _schema(conv, "stretch bigint, rows binary, costs array<bigint>, final boolean"))
    walks = _mapped(ends.repartition("stretch"), walk, _schema(conv, "stretch bigint, edits array<string>, states array<int>"))
    return _mapped(_by_conversation(walks, F.col("stretch")), forward, T.StructType.fromDDL("stretch bigint, edits string, state int"))


def repair(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", longest: int | None = None) -> DataFrame:
    """Stretches of repaired conversations, in order of ``stretch``: conv_id, stretch, edits, cost, turns, faults, pairs.

    ``edits`` has one initial for each edit: Keep (free), Rerole to user or assistant (3), Delete (4) and Insert of an
    empty user or assistant turn (3). A kept row that is cut off in mid-sentence costs 3 more; blank rows and those whose
    role and text stood before in the conversation are deleted. Of equally cheap edits the least in ASCII order count.
    ``turns`` are the repaired ones. ``faults`` counts blank, duplicate and truncated rows, by the first that holds.
    ``pairs`` has the initials of the first and the last row, and how many neighbours can't follow each other.

    A stretch has up to ``longest`` rows, by default the square root of all. The result doesn't depend on it.
    Rows count in the order of ``turn``, nulls first, ties by role and text; repeated rows are duplicates. Null roles and
    texts are empty; rows without a conversation form one. Other columns may have any names. No rows give no rows.
    """
    text_of = {name: F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for name, column in (("role", role), ("text", text))}
    stretches = _stretches(_rows(turns.select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), *text_of.values())), longest)
    schema = _schema(T.StructField("conv_id", turns.schema[conv_id].dataType), """stretch bigint, edits string, cost bigint, turns array<struct<role: string, text: string>>,
        faults struct<blank: bigint, duplicate: bigint, truncated: bigint>, pairs struct<first: int, last: int, illegal: bigint>""")

    def apply(found: Iterator[tuple]) -> Iterator[tuple]:
        for conv, stretch, rows, n, roles, texts, edits, state in found:
            done, turns, cost, k = [], [], 0, 0
            for edit in edits:
                done.append(edit)
                if edit != "D":
                    kept = edit == "K"
                    state = rows[k] >> 2 if kept else NEXT[state]
                    turns.append({"role": roles[k] if kept else ROLES[state], "text": "" if edit == "I" else texts[k]})
                cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
                if edit != "I":
                    cost += (TRUNCATED if edit != "D" and rows[k] & 3 == CUT else 0) + DELETE * (n[k] - 1)
                    done.append("D" * (n[k] - 1))  # the row's copies
                    k += 1
            copies = sum(n) - len(n)
            blank = sum(c for r, c in zip(rows, n) if r & 3 == BLANK)
            cut = sum(r & 3 == CUT for r in rows)
            sound = sum(r & 3 == SOUND for r in rows)
            illegal = copies + sum((a >> 2, b >> 2) not in SOUND_PAIRS for a, b in zip(rows, rows[1:]))
            yield (conv, stretch, "".join(done), cost, turns, {"blank": blank, "duplicate": sum(n) - blank - cut - sound, "truncated": cut},
                   {"first": rows[0] >> 2, "last": rows[-1] >> 2, "illegal": illegal})

    return _mapped(stretches.join(_edits(stretches), "stretch").select("conv", "stretch", "rows", "n", "roles", "texts", "edits", "state"), apply, schema)


def report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair`` returned: conv_id, blank, duplicate, truncated, illegal, cost, audit
    (all edits) and repaired_sha256 (of ``role:text`` of the repaired turns, joined by line feeds). Stretches are read one by one."""
    schema = _schema(repaired.schema["conv_id"], "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string")

    def run(found: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in groupby(found, itemgetter(0)):
            counts, audit, digest, last, between = [0] * 5, [], hashlib.sha256(), None, ""
            for _, _, edits, cost, turns, faults, pairs in own:
                broken = last is not None and (last, pairs["first"]) not in SOUND_PAIRS
                counts = [a + b for a, b in zip(counts, (*faults.values(), pairs["illegal"] + broken, cost))]
                audit.append(edits)
                for t in turns:
                    digest.update(f"{between}{t['role']}:{t['text']}".encode())
                    between = "\n"
                last = pairs["last"]
            yield conv, *counts, "".join(audit), digest.hexdigest()

    return _mapped(_by_conversation(repaired.withColumnRenamed("conv_id", "conv"), F.col("stretch")), run, schema)


def turn_gaps(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn") -> DataFrame:
    """How many turn numbers are missing between the first and the last of each conversation; 0 without any number."""
    numbers = turns.select(conv_id, F.col(turn).alias("_number")).distinct()
    return numbers.groupBy(conv_id).agg(F.coalesce(F.max("_number") - F.min("_number") + 1 - F.count("_number"), F.lit(0)).cast("long").alias("gaps"))
