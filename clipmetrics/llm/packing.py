"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut. Pieces above a third of the capacity go first: at most two of
them fit together, so each is matched with the largest partner that still fits. Smaller pieces then fill the
tightest gaps, longest first.

The plan needs nothing but how many pieces there are of each length, at most ``capacity`` numbers whatever the
corpus. It is made on the driver for groups of equal sequences at once. A piece then finds its sequence by its rank
among the pieces of its length, so the pieces themselves stay distributed.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipmetrics.session import new_work_dir

CAPACITY = 4096
END = 1
#: Chunks of text whose ids a Python worker remembers.
REMEMBERED = 1_200_000
#: Lower-case letters that Unicode normalisation leaves as they are, one character each.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN = re.compile("[a-zA-ZÀ-ÖØ-öø-ÿ]+")


class ChunkTokenizer:
    """Ids of whole texts, from the remembered ids of the chunks between blanks.

    The tokenizer must drop white space and never join across it. Texts are the same few words over and over, and
    looking up a chunk is far cheaper than tokenising it again.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        #: Letters as the vocabulary spells them. Words of these alone skip the tokenizer's slow clean-up.
        self.letters = {ord(c): "".join(x for x, _ in spell(c)) for c in LETTERS}
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, chunks: list[str]) -> None:
        known, rest = self.known, []
        for chunk in chunks:  # a word and the mark behind it are separate for the tokenizer; words repeat more often alone
            stem, mark = (chunk[:-1], chunk[-1]) if chunk[-1] in ".,!?:;" and chunk[:-1].isalpha() else (chunk, "")
            if PLAIN.fullmatch(stem):
                low = stem.lower()
                if low not in known:
                    known[low] = array("I", [t.id for t in self.tokenizer.model.tokenize(low.translate(self.letters))]).tobytes()
                if mark and mark not in known:
                    known[mark] = self._encode([mark])[0]
                known[chunk] = known[low] + known[mark]
            else:
                rest.append(chunk)
        known.update(zip(rest, self._encode(rest)))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian 32-bit numbers."""
        chunks = (text or "").replace("\n", " ").split(" ")
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        get = self.known.get
        found = [get(c) for c in chunks]
        if None in found:
            new = [k for k, ids in enumerate(found) if ids is None]
            self._learn(list({chunks[k] for k in new}))
            for k in new:
                found[k] = get(chunks[k])
        return b"".join(found)


_TOKENIZERS: dict[str, ChunkTokenizer] = {}


def pieces(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Every document's ids and ``end``, cut into pieces of at most ``capacity``.

    Columns: doc_id, piece, start, length, ids_crc32, and the task and rank among its pieces of that length.
    """
    kind = docs.schema[doc_id].dataType
    schema = T.StructType([
        T.StructField("doc_id", kind), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
        T.StructField("task", T.IntegerType()), T.StructField("place", T.LongType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _TOKENIZERS:
            _TOKENIZERS[tokenizer] = ChunkTokenizer(tokenizer)
        own, task, seen = _TOKENIZERS[tokenizer], TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for k, value in enumerate(batch.column(1)):
                ids = own.ids(value.as_py()) + last
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    n = len(part) // 4
                    rows.append((k, piece, at // 4, n, zlib.crc32(part), seen[n]))
                    seen[n] += 1
            at = np.array(rows, np.int64).reshape(-1, 6)
            yield pa.record_batch([
                batch.column(0).take(pa.array(at[:, 0])), pa.array(at[:, 1].astype(np.int32)), pa.array(at[:, 2]), pa.array(at[:, 3]),
                pa.array(at[:, 4]), pa.array(np.full(len(at), task, np.int32)), pa.array(at[:, 5]),
            ], names=schema.names)

    return docs.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(cut, schema)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, ranks, first sequence, offset).

    Equal sequences are one group with a number of copies. Each step splits at most one group in two, so the plan
    has some thousand entries however many pieces there are.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    used: dict[int, int] = {}
    slots: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def put(length: int, first: int, n: int, offset: int) -> None:
        slots.append((length, used.get(length, 0), n, first, offset))
        used[length] = used.get(length, 0) + n
        left[length] -= n

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((p for p in large if p <= capacity - length and left[p] > (p == length)), None)
            if partner is None:
                n = left[length]
            elif partner == length:
                n = left[length] // 2
            else:
                n = min(left[length], left[partner])
            put(length, sequences, n, 0)
            gap = capacity - length
            if partner is not None:
                put(partner, sequences, n, length)
                gap -= partner
            gaps.setdefault(gap, []).append((sequences, n))
            sequences += n
    open_gaps = np.zeros(capacity + 1, bool)
    open_gaps[[g for g in gaps]] = True
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            fit = np.flatnonzero(open_gaps[length:])
            if len(fit):
                gap = int(fit[0]) + length
                first, n = gaps[gap].pop()
                open_gaps[gap] = bool(gaps[gap])
            else:
                gap, first, n = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += n
            take = min(n, left[length])
            put(length, first, take, capacity - gap)
            for rest, at, copies in ((gap - length, first, take), (gap, first + take, n - take)):
                if copies:
                    gaps.setdefault(rest, []).append((at, copies))
                    open_gaps[rest] = True
    return slots


def pack(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Each piece of each document with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. A null or empty text is a document
    of the ``end`` id alone. Repeated rows are packed once for each row. No documents give no pieces. Sequences are
    numbered from 0 and filled from offset 0 without gaps; other columns of ``docs`` are not returned.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "packing")  # ranks must stay what they are if an executor is lost
    pieces(docs, tokenizer, text, doc_id, capacity, end).write.parquet(path)
    cut = spark.read.parquet(path)
    by_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    slots = spark.createDataFrame(plan(counts, capacity), "length long, first_rank long, ranks long, first_sequence long, offset long")
    ranked = cut.join(bases, ["length", "task"]).withColumn("rank", F.col("base") + F.col("place"))
    here = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("ranks"))
    return ranked.join(F.broadcast(slots.withColumnRenamed("length", "slot_length")), (F.col("length") == F.col("slot_length")) & here).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
    )
