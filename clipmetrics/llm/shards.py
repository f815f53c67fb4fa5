"""Texts in shards, and what shards have in common.

A shard is a few megabytes of whole texts in one compressed row. It is written once, so it stays the same when an
executor is lost, and rows may have repeated or null ids. To learn how often its keys (hashes of words or strings)
occur in the whole corpus, a shard sends them sorted, each once with its count. They go to parts by key range, where
a part holds about as many keys as a few shards; binary search finds a key in the merged run of its part. So a key that
a third of all texts hold is one key from each shard, not one row from each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipmetrics.llm import textarrays as ta
from clipmetrics.session import new_work_dir

KEYS = "shard long, part int, keys binary, counts binary"
TOTALS = "shard long, part int, totals binary, first binary, n_keys long, n_counted long"
#: How many shards' worth of keys a part holds.
SHARDS_A_PART = 8


@dataclass
class Shard:
    """One shard in a task: its number, texts as bytes with the places where they begin, and their rows' columns."""

    number: int
    data: np.ndarray
    offsets: np.ndarray
    rows: pa.StructArray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, k: int = 0) -> Shard:
        size = table["size"][k].as_py()
        data = pa.decompress(table["data"][k].as_buffer(), size, "zstd") if size else b""
        rows = table["rows"][k].values
        ends = rows.field("_end").to_numpy()
        return cls(table["shard"][k].as_py(), np.frombuffer(data, np.uint8), np.concatenate([[0], ends]), rows)


def write_shards(docs: DataFrame, text: str, keep: list[str], purpose: str, shard_bytes: int = ta.SLICE_BYTES) -> DataFrame:
    """``docs`` as a table of shards, in a folder of its own. ``keep``: the other columns that their rows hold."""
    inner = T.StructType([docs.schema[c] for c in keep] + [T.StructField("_end", T.LongType())])
    schema = T.StructType().add("shard", "long").add("size", "long").add("data", "binary").add("rows", T.ArrayType(inner))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []

        def shard() -> pa.RecordBatch:
            nonlocal number
            data = np.concatenate([d for _, d, _ in held])
            ends = np.cumsum(np.concatenate([np.diff(o) for _, _, o in held]))
            columns = [pa.chunked_array([b.column(i) for b, _, _ in held]).combine_chunks() for i in range(1, 1 + len(keep))]
            rows = pa.StructArray.from_arrays([*columns, pa.array(ends)], [*keep, "_end"])
            number += 1
            held.clear()
            return pa.record_batch([
                pa.array([number - 1]), pa.array([len(data)]), pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)], pa.binary()),
                pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
            ], names=schema.names)

        size = 0
        for batch in batches:
            data, offsets = ta.text_bytes(batch.column(0))
            for a, b in ta.slices(offsets, shard_bytes):
                n = int(offsets[b] - offsets[a])
                if held and size + n > shard_bytes:
                    yield shard()
                    size = 0
                held.append((batch.slice(a, b - a), data[offsets[a] : offsets[b]], offsets[a : b + 1]))
                size += n
        if held:
            yield shard()

    path = new_work_dir(docs.sparkSession, purpose)
    packed = docs.select(F.col(text).cast("string").alias("_text"), *[F.col(c) for c in keep]).mapInArrow(pack, schema)
    packed.write.option("compression", "none").parquet(path)
    return docs.sparkSession.read.parquet(path)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in little room if they are small: the highest byte of each, then the next ones, compressed."""
    planes = numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(">u8").ravel().astype("<u8")


def key_rows(number: int, keys: np.ndarray, counts: np.ndarray, parts: int, first_part: int = 0) -> pa.RecordBatch:
    """What a shard sends: sorted distinct ``keys`` with their ``counts``, a row for each part that gets any.

    Keys of another kind can have parts of their own, from ``first_part``. Keys are packed as their steps, which are
    smaller than themselves.
    """
    part = (keys >> np.uint64(40)).astype(np.int64) * parts >> 24
    _, first = ta.grouped(part)
    cut = [*first.tolist(), len(keys)]
    return pa.record_batch([
        pa.array([number] * len(first), pa.int64()), pa.array((first_part + part[first]).astype(np.int32)),
        pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(cut, cut[1:])], pa.binary()),
        pa.array([packed(counts[a:b]) for a, b in zip(cut, cut[1:])], pa.binary()),
    ], names=["shard", "part", "keys", "counts"])


def _merge(table: pa.Table) -> pa.Table:
    keys = [np.cumsum(unpacked(x.as_py()), dtype=np.uint64) for x in table["keys"]]
    every, counts = np.concatenate(keys), np.concatenate([unpacked(x.as_py()) for x in table["counts"]])
    order = np.argsort(every, kind="stable")
    distinct, first = ta.grouped(every[order])
    totals = np.add.reduceat(counts[order], first)
    leads = np.zeros(len(every), bool)
    leads[order[first]] = True
    return pa.table({
        "shard": table["shard"], "part": table["part"],
        "totals": pa.array([packed(totals[np.searchsorted(distinct, own)]) for own in keys], pa.binary()),
        "first": pa.array([packed(x) for x in np.split(leads, np.cumsum([len(own) for own in keys])[:-1])], pa.binary()),
        "n_keys": pa.array([np.count_nonzero(totals)] * len(keys), pa.int64()), "n_counted": pa.array([int(totals.sum())] * len(keys), pa.int64()),
    })


def totals(keys: DataFrame) -> DataFrame:
    """For each row of ``keys`` (see ``KEYS``) the total counts of its keys over all shards, in the same order.

    ``first`` tells which keys no shard before has, so that each key is one shard's.
    ``n_keys`` and ``n_counted`` are the part's distinct keys with any count, and the sum of its counts.
    """
    return keys.groupBy("part").applyInArrow(_merge, TOTALS)


def parts_for(shards: DataFrame, shards_a_part: int = SHARDS_A_PART) -> int:
    return shards.count() // shards_a_part + 1


def with_totals(shards: DataFrame, counted: DataFrame, run: Callable[[Shard, np.ndarray, np.ndarray], pa.Table], schema: str | T.StructType) -> DataFrame:
    """``run`` each shard with the totals of all keys it sent, in key order, and which of them it is the first to have."""

    def together(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("part")
        got, first = (np.concatenate([np.zeros(0, "<u8"), *(unpacked(x.as_py()) for x in right[name])]) for name in ("totals", "first"))
        return run(Shard.read(left.combine_chunks()), got, first.astype(bool))

    return shards.groupBy("shard").cogroup(counted.groupBy("shard")).applyInArrow(together, schema)
