"""Format conversations as training windows within a token budget.

A running sum of the turns' tokens chooses where a window ends, always between two turns. The next window repeats
the system turn and as much of the latest history as its own budget allows. Loss falls on assistant texts only, and
on each of them once: where a window repeats one as history, it is masked.

A turn is written ``<|role|>text<|end|>``. Inside texts and roles a backslash hides control strings, so the
formatted text can be read back exactly.

Rows are sorted by conversation within partitions and then streamed, so the memory of a task depends on the budget
and the longest turn, not on the length of a conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipmetrics.llm.packing import ChunkTokenizer

BUDGET = 2048
HISTORY = 512
TARGET = "assistant"
SYSTEM = "system"

TURN = re.compile(r"<\|((?:[^\\|]++|\\.)*+)\|>((?:[^<\\]++|\\.|<(?!\|))*+)<\|end\|>", re.DOTALL)
_HIDDEN = re.compile(r"\\(.)", re.DOTALL)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def hide(text: str) -> str:
    """``text`` without any control string; ``show`` gives it back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def show(text: str) -> str:
    return _HIDDEN.sub(r"\1", text)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text begins and ends in it."""
    head = "<|" + role.replace("\\", "\\\\").replace("|", "\\|") + "|>"
    body = hide(text)
    return f"{head}{body}<|end|>", len(head), len(head) + len(body)


class Windows:
    """The windows of one conversation, from its turns one after the other."""

    def __init__(self, count: Callable[[str], int], budget: int, history: int):
        self.count, self.budget, self.history = count, budget, history
        self.system: tuple | None = None
        self.turns: list[tuple] = []
        self.repeated, self.used, self.number, self.seen = 0, 0, 0, 0

    def add(self, role: str, text: str) -> Iterator[dict]:
        turn = (role, text, self.count(text))
        if self.seen == 0 and role == SYSTEM:
            self.system = turn
        self.seen += 1
        if len(self.turns) > self.repeated and self.used + turn[2] > self.budget:
            yield self.window()
            head = [self.system] if self.system else []
            room = min(self.history, self.budget - turn[2] - sum(t[2] for t in head))
            tail: list[tuple] = []
            for old in reversed(self.turns):
                if old is self.system or old[2] > room:
                    break
                tail.insert(0, old)
                room -= old[2]
            self.turns, self.number = head + tail, self.number + 1
            self.repeated, self.used = len(self.turns), sum(t[2] for t in self.turns)
        self.turns.append(turn)
        self.used += turn[2]

    def window(self) -> dict:
        text, loss, at = [], [], 0
        for k, (role, own, _) in enumerate(self.turns):
            written, start, end = write_turn(role, own)
            if role == TARGET and k >= self.repeated:
                loss.append({"start": at + start, "end": at + end})
            text.append(written)
            at += len(written)
        return {"window": self.number, "text": "".join(text), "loss": loss, "repeated": self.repeated, "n_tokens": self.used}


def format_windows(turns: DataFrame, tokenizer: str, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                   budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """The windows of every conversation: conv_id, window, text, loss, repeated, n_tokens.

    ``loss`` lists the code points (start, end) that are training targets; ``repeated`` is how many turns at the
    start of the window stood in earlier ones. ``budget`` counts the texts' tokens; a turn that alone exceeds it
    keeps a window of its own, whole. Only a first turn of the role system is retained in every window.

    Turns are taken in the order of ``turn``, ties by role and text; repeated rows are repeated turns. Null roles
    and texts are empty; rows with a null conversation form one conversation. No rows give no windows.
    """
    kind = turns.schema[conv_id].dataType.simpleString()
    names = ["conv_id", "window", "text", "loss", "repeated", "n_tokens"]
    schema = f"conv_id {kind}, window int, text string, loss array<struct<start:bigint,end:bigint>>, repeated int, n_tokens bigint"
    types = [pa.int32(), pa.string(), _SPANS, pa.int32(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ChunkTokenizer(tokenizer)
        now, key, started, id_type = None, None, False, None
        out: list[dict] = []

        def batch() -> pa.RecordBatch:
            arrays = [pa.array([x["conv_id"] for x in out], id_type)]
            arrays += [pa.array([x[n] for x in out], t) for n, t in zip(names[1:], types)]
            out.clear()
            return pa.record_batch(arrays, names=names)

        for rows in batches:
            id_type = rows.column(0).type
            for conv, who, said in zip(*(c.to_pylist() for c in rows.columns)):
                if not started or conv != key:
                    if started:
                        out.append(now.window() | {"conv_id": key})
                    now, key, started = Windows(lambda s: len(own.ids(s)) // 4, budget, history), conv, True
                out.extend(w | {"conv_id": key} for w in now.add(who, said))
            if out:
                yield batch()
        if started:
            out.append(now.window() | {"conv_id": key})
            yield batch()

    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, schema)


def read_turns(text: str, repeated: int = 0) -> Iterator[tuple[str, str, int, int]]:
    """Role, text, and start and end of the written text, of each turn of a window that earlier ones don't have."""
    for k, m in enumerate(TURN.finditer(text)):
        if k >= repeated:
            yield show(m[1]), show(m[2]), m.start(2), m.end(2)


def digests(windows: DataFrame) -> DataFrame:
    """Read the windows back and sum up each conversation, to compare it with its source.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn), loss_chars and
    loss_sha256 (what the loss falls on, unescaped), formatted_chars, n_windows. No windows give no rows.
    """
    schema = T.StructType([windows.schema["conv_id"]]).add("n_turns", "long").add("turns_sha256", "string").add("loss_chars", "long").add(
        "loss_sha256", "string").add("formatted_chars", "long").add("n_windows", "long")
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, now, id_type = None, None, None
        out: list[list] = []

        def close() -> None:
            out.append([key, now[0], now[1].hexdigest(), now[2], now[3].hexdigest(), now[4], now[5]])

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out))
            out.clear()
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [id_type, *types])], names=schema.names)

        for rows in batches:
            id_type = rows.column(0).type
            for conv, text, loss, repeated in zip(*(c.to_pylist() for c in rows.columns)):
                if now is None or conv != key:
                    if now is not None:
                        close()
                    key, now = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for role, said, _, _ in read_turns(text, repeated):
                    now[0] += 1
                    now[1].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    target = show(text[span["start"] : span["end"]])
                    now[2] += len(target)
                    now[3].update(target.encode())
                now[4] += len(text)
                now[5] += 1
            if out:
                yield batch()
        if now is not None:
            close()
            yield batch()

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.select("conv_id", "text", "loss", "repeated").mapInArrow(run, schema)
