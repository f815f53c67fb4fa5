"""Remove every string of LENGTH bytes that occurs more than once in the corpus.

Suffix arrays decide, but of the few places that need one:

1. Some of a text's 16-byte strings are anchors, chosen by hash. A string can only repeat if all anchors in it do. And
   if a piece from one anchor to another far enough behind it repeats as a whole, so does every string within.
   Shards of texts send their sorted anchors and pieces, and binary search in the merged runs counts them.
2. What is left are strings around the ends of passages. They go, with their text, to the shard of the smallest
   anchor within them, so equal strings meet; of the passages themselves, one copy goes there too. Each such shard
   builds its suffix array by Larsson-Sadakane refinement and the common prefixes of neighbours by Kasai's rule.
   Neighbours that share LENGTH bytes repeat.
3. An anchor that very many texts have would fill a shard. Strings around it stay where they are; only their sorted
   fingerprints are merged across shards by binary search.

Fingerprints have 64 bits. Two different strings whose anchors all repeat share one with a chance of 1 in 2**64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipmetrics.llm import shards as sh
from clipmetrics.llm import textarrays as ta

LENGTH = 200
ANCHOR = 16
#: One place in so many is an anchor.
SPARSE = 64
#: Strings around an anchor with more occurrences don't go to one shard.
COMMON = 10_000
#: A suffix array takes about 65 times the memory of its text, so groups of strings are small.
GROUPS_A_PART = 4
#: Places hashed at once.
BLOCK = 1 << 17

_REACH = LENGTH - ANCHOR
_LIMIT = np.uint64(2**64 // SPARSE)
FOUND = "shard long, kind int, part int, places binary, text binary"
SURE, SENT, OFFERED, MERGED = 0, 1, 2, 3


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes at each place (zeros beyond the end)."""
    view = ta.eights(np.concatenate([data, np.zeros(8, np.uint8)]))
    return ta.combine(view[: len(data)], view[8:][: len(data)])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places with a small hash, and those hashes; worked out block by block, which bounds the memory."""
    at, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, len(data), BLOCK):
        hashes = anchor_hashes(data[start : start + BLOCK + ANCHOR])[:BLOCK]
        low = np.flatnonzero(hashes < _LIMIT)
        at.append(start + low)
        found.append(hashes[low])
    return np.concatenate(at), np.concatenate(found)


def fingerprints(data: np.ndarray) -> np.ndarray:
    """A hash of the LENGTH bytes at each place where so many are left."""
    found, size = ta.eights(data), 8
    while 2 * size <= LENGTH:
        found, size = ta.combine(found[:-size], found[size:]) if len(found) > size else found[:0], 2 * size
    rest = LENGTH - size
    return ta.combine(found[:-rest], found[rest:])[: max(0, len(data) - LENGTH + 1)] if len(found) > rest else found[:0]


class Anchors:
    """The anchors of a shard's texts, and the pieces between them.

    Each text's first and last place count as ends of pieces too: a piece proves a repeat wherever it is cut.
    """

    def __init__(self, shard: sh.Shard):
        data, offsets = shard.data, shard.offsets
        at, hashes = anchors(data)
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + ANCHOR <= offsets[text + 1]
        self.at, self.hashes = at[inside], hashes[inside]
        self.keys = ta.mix(self.hashes)
        edges = np.unique(np.concatenate([self.at, offsets]))
        edge_text = np.searchsorted(offsets, edges, "right") - 1
        # The piece from an edge must hold all strings that begin before the next edge, and end at an edge of the text.
        self.edges, ends = edges[:-1], np.searchsorted(edges, edges[1:] - 1 + LENGTH)
        ends = np.minimum(ends, len(edges) - 1)
        self.stops = edges[1:]
        last = np.searchsorted(edges, offsets[edge_text[:-1] + 1])
        ends = np.minimum(ends, last)
        chunks = ta.word_hashes(data, edges[:-1], edges[1:])
        self.pieces, left = np.full(len(chunks), 1, np.uint64), ends - np.arange(len(chunks))
        live = np.arange(len(chunks))
        for k in range(int(left.max(initial=0))):
            live = live[left[live] > k]
            self.pieces[live] = ta.combine(self.pieces[live], chunks[live + k])


def _send(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            shard = sh.Shard.read(batch, k)
            own = Anchors(shard)
            keys = np.sort(np.concatenate([own.keys, own.pieces]))
            distinct, first = ta.grouped(keys)
            yield sh.key_rows(shard.number, distinct, np.diff(np.append(first, len(keys))), parts)


def _smallest(at: np.ndarray, hashes: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of the anchors (``at``) within the LENGTH bytes at each of ``places``, and which anchor it is.

    Without an anchor, the largest number and -1.
    """
    before = np.zeros(n + LENGTH + 1, np.int32)
    before[at + 1] = 1
    np.cumsum(before, out=before)
    anchor, last = before[places], before[places + _REACH + 1]
    low, which = np.full(len(places), 2**64 - 1, np.uint64), np.full(len(places), -1, np.int32)
    live = np.flatnonzero(anchor < last)
    while len(live):
        own = anchor[live]
        less = hashes[own] < low[live]
        low[live[less]], which[live[less]] = hashes[own[less]], own[less]
        anchor[live] += 1
        live = live[anchor[live] < last[live]]
    return low, which


def _runs(places: np.ndarray) -> bytes:
    """Ascending places as runs: pairs of first place and number."""
    if not len(places):
        return b""
    cut = np.flatnonzero(np.diff(places) != 1) + 1
    first = np.concatenate([[0], cut])
    return np.stack([places[first], np.diff(np.append(first, len(places)))], 1).astype("<i4").tobytes()


def _unrun(blob: bytes) -> np.ndarray:
    runs = np.frombuffer(blob, "<i4").reshape(-1, 2).astype(np.int64)
    who, number = ta.ragged(runs[:, 1])
    return runs[who, 0] + number


def _sift(shard: sh.Shard, totals: np.ndarray, first: np.ndarray, groups: int) -> pa.Table:
    """Which strings surely repeat, and those to be compared: a row for each group of anchors, or for each part."""
    own, n = Anchors(shard), len(shard.data)
    keys = ta.grouped(np.sort(np.concatenate([own.keys, own.pieces])))[0]
    total = totals[np.searchsorted(keys, own.keys)]
    # Strings can begin where LENGTH bytes of the text are left, and must not hold an anchor that is nowhere else.
    begin = np.zeros(n + 1, np.int32)
    starts, ends = shard.offsets[:-1], shard.offsets[1:] - LENGTH + 1
    fits = ends > starts
    np.add.at(begin, starts[fits], 1)
    np.add.at(begin, ends[fits], -1)
    single = own.at[total < 2]
    possible = np.cumsum(begin, dtype=np.int32)[:n] > 0
    barred = np.zeros(n + 1, np.int32)
    np.add.at(barred, np.maximum(single - _REACH, 0), 1)
    np.add.at(barred, single + 1, -1)
    possible &= np.cumsum(barred, dtype=np.int32)[:n] == 0
    key = np.searchsorted(keys, own.pieces)
    again = totals[key] > 1
    leading = np.zeros(len(key), bool)
    leading[np.unique(key, return_index=True)[1]] = True

    def begins_in(chosen: np.ndarray) -> np.ndarray:
        inside = np.zeros(n + 1, np.int32)
        np.add.at(inside, own.edges[chosen], 1)
        np.add.at(inside, own.stops[chosen], -1)
        return (np.cumsum(inside, dtype=np.int32)[:n] > 0) & (np.cumsum(begin, dtype=np.int32)[:n] > 0)

    sure = begins_in(again)
    rows = [(shard.number, SURE, 0, _runs(np.flatnonzero(sure)), None)]
    common = []
    for kind, places in ((SENT, np.flatnonzero(possible & ~sure)), (OFFERED, np.flatnonzero(begins_in(again & leading & first[key])))):
        smallest, anchor = _smallest(own.at, own.hashes, places, n)
        rare = (anchor >= 0) & (total[anchor] <= COMMON) if len(total) else anchor >= 0
        rows += _with_text(shard, kind, places[rare], ta.mix(smallest[rare]), groups)
        common.append(places[~rare])
    rows += _with_fingerprints(shard, np.concatenate(common), groups)
    columns = list(zip(*rows))
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["shard", "kind", "part", "places", "text"])


def _with_text(shard: sh.Shard, kind: int, places: np.ndarray, anchor: np.ndarray, groups: int) -> list[tuple]:
    group = ((anchor >> np.uint64(40)).astype(np.int64) * groups) >> 24
    order = np.argsort(group, kind="stable")
    _, first = ta.grouped(group[order])
    rows = []
    for own in np.split(places[order], first[1:]):
        if len(own):
            runs = _runs(own)
            text = b"".join(shard.data[a : a + n + LENGTH - 1].tobytes() for a, n in np.frombuffer(runs, "<i4").reshape(-1, 2).tolist())
            rows.append((shard.number, kind, int(group[order[first[len(rows)]]]), runs, pa.compress(text, "zstd", asbytes=True)))
    return rows


def _with_fingerprints(shard: sh.Shard, places: np.ndarray, groups: int) -> list[tuple]:
    """Sorted fingerprints of strings around common anchors, with their places."""
    if not len(places):
        return []
    marks = fingerprints(shard.data)[places]
    order = np.argsort(marks, kind="stable")
    marks, places = marks[order], places[order]
    part = (marks >> np.uint64(40)).astype(np.int64) * groups >> 24
    parts, first = ta.grouped(part)
    return [
        (shard.number, MERGED, int(k), at.astype("<i4").tobytes(), own.tobytes())
        for k, at, own in zip(parts, np.split(places, first[1:]), np.split(marks, first[1:]))
    ]


def _merge(table: pa.Table) -> pa.Table:
    """Which of the fingerprints of one range are at two places or more, by binary search in the merged run."""
    runs = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["text"]]
    every = np.sort(np.concatenate(runs))
    again = [np.searchsorted(every, own, "right") - np.searchsorted(every, own, "left") > 1 for own in runs]
    places = [_runs(np.sort(np.frombuffer(x, "<i4")[own].astype(np.int64))) for x, own in zip(table["places"].to_pylist(), again)]
    return table.set_column(3, "places", pa.array(places, pa.binary())).select(["shard", "places"])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The places of ``data`` in the order of the bytes from there to the end.

    Larsson-Sadakane refinement: places are grouped by their first 8 bytes; then each round orders those that still
    share a group by the group of what follows, which doubles the bytes compared.
    """
    n = len(data)
    words = ta.eights(data).byteswap()
    order = np.argsort(words, kind="stable").astype(np.int32)
    _, first = ta.grouped(words[order])
    del words
    rank = np.empty(n + 1, np.int32)
    size = np.diff(np.append(first, n))
    rank[order] = np.repeat(first.astype(np.int32), size)
    rank[n], known = -1, 8
    slots = np.flatnonzero(np.repeat(size, size) > 1)
    while len(slots):
        own = order[slots].astype(np.int64)
        key = (rank[own].astype(np.int64) << 32) + rank[np.minimum(own + known, n)] + 1
        by = np.argsort(key, kind="stable")
        order[slots], key = own[by], key[by]
        _, first = ta.grouped(key)
        size = np.diff(np.append(first, len(key)))
        rank[order[slots]] = np.repeat(slots[first], size)
        slots, known = slots[np.repeat(size, size) > 1], 2 * known
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each entry of the suffix array the bytes it has in common with the one before.

    Kasai's rule: the common prefix at a place is at least that of the place before, less one, and exactly that if the
    bytes in front are equal. So only places where they differ are compared, eight bytes at a time.
    """
    n = len(data)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    front = np.concatenate([[0], data[:-1]])
    differs = (before <= 0) | (front != front[np.maximum(before, 0)])
    differs[:1] = True
    fresh = np.flatnonzero(differs)
    common, words = np.zeros(n, np.int32), ta.eights(data)
    live, at = fresh[before[fresh] >= 0], 0
    while len(live):
        a, b = live + at, before[live] + at
        inside = np.maximum(a, b) < n
        live, a, b = live[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        same = np.where(differ == 0, 8, np.log2((differ & (~differ + np.uint64(1))).astype(np.float64).clip(1)).astype(np.int64) // 8)
        common[live] += np.minimum(same, n - np.maximum(a, b))
        live, at = live[same == 8], at + 8
    del words, before, differs
    source = np.repeat(fresh.astype(np.int32), np.diff(np.append(fresh, n)))
    return np.maximum(common[source] - (np.arange(n, dtype=np.int32) - source), 0)[order]


def _compare(table: pa.Table) -> pa.Table:
    """Which of the strings sent to one group of anchors occur at two places or more."""
    source, places, starts, texts, at = [], [], [], [], 0
    for k, (blob, text) in enumerate(zip(table["places"].to_pylist(), table["text"])):
        runs = np.frombuffer(blob, "<i4").reshape(-1, 2).astype(np.int64)
        who, number = ta.ragged(runs[:, 1])
        source.append(np.full(len(who), k, np.int32))
        places.append((runs[who, 0] + number).astype(np.int32))
        starts.append((at + np.cumsum(runs[:, 1] + LENGTH - 1) - runs[:, 1] - LENGTH + 1)[who] + number)
        texts.append(np.frombuffer(pa.decompress(text.as_buffer(), int((runs[:, 1] + LENGTH - 1).sum()), "zstd"), np.uint8))
        at += len(texts[-1])
    data = np.concatenate(texts)
    source, place, start = (np.concatenate(x) for x in (source, places, starts))
    del texts, places, starts
    asked = (table["kind"].to_numpy() == SENT)[source]
    # Copies on offer matter only where a string with the same smallest anchor is in question.
    at, hashes = anchors(data)
    low, _ = _smallest(at, hashes, start, len(data))
    keep = asked | np.isin(low, np.unique(low[asked]))
    source, place, start, asked = source[keep], place[keep], start[keep], asked[keep]
    del hashes, at, low, keep
    if not asked.any():
        return table.select(["shard", "places"]).slice(0, 0)

    runs = np.frombuffer(_runs(start), "<i4").reshape(-1, 2).astype(np.int64)
    data = np.concatenate([data[a : a + n + LENGTH - 1] for a, n in runs.tolist()])
    who, number = ta.ragged(runs[:, 1])
    start = (np.cumsum(runs[:, 1] + LENGTH - 1) - runs[:, 1] - LENGTH + 1)[who] + number

    order = suffix_array(data)
    common = common_prefixes(data, order)
    string = np.zeros(len(data), bool)
    string[start] = True
    kept = np.flatnonzero(string[order])
    shared = np.minimum.reduceat(common[: kept[-1] + 1], np.append(0, kept[:-1] + 1)) >= LENGTH  # of each string and the one before
    shared[0] = False
    repeated = np.zeros(len(data), bool)
    repeated[order[kept[shared | np.append(shared[1:], False)]]] = True
    told = asked & repeated[start]
    rows = np.unique(source[told])
    cut = np.split(place[told], np.searchsorted(source[told], rows)[1:]) if len(rows) else []
    return pa.table([table["shard"].take(pa.array(rows)), pa.array([_runs(x) for x in cut], pa.binary())], names=["shard", "places"])


def _resolve(table: pa.Table) -> pa.Table:
    """The places of repeated strings among the rows of one kind and part."""
    kind = table["kind"][0].as_py()
    return table.select(["shard", "places"]) if kind == SURE else _merge(table) if kind == MERGED else _compare(table)


def remove_repeats(docs: DataFrame, text: str = "text", keep: list[str] = ["doc_id"], with_text: bool = True) -> DataFrame:
    """Each text without the bytes that are in a string of LENGTH bytes which also begins anywhere else.

    "Anywhere else" includes the same text, overlaps count, and strings are judged on the texts as they come. All
    copies lose the string. Returns the columns ``keep``, then n_bytes, n_removed, spans (first byte and number of bytes
    of each removed run), kept_sha256 (of the bytes left) and, if ``with_text``, kept: the text left, without characters
    that a cut went through.

    A null text counts as empty. A text shorter than LENGTH bytes loses nothing. Every row is returned once, and a
    repeated row is a copy. Columns of ``keep`` must not have the name of a result.
    """
    spark = docs.sparkSession
    shards = sh.write_shards(docs, text, keep, "repeats", ta.SLICE_BYTES // 2)
    parts = sh.parts_for(shards)
    groups = GROUPS_A_PART * parts
    counted = sh.totals(shards.mapInArrow(lambda batches: _send(batches, parts), sh.KEYS))
    sifted = sh.with_totals(shards, counted, lambda shard, totals, first: _sift(shard, totals, first, groups), FOUND)
    # Strings sent and offered meet in one group; what is sure already stays with its shard.
    meeting = F.when(F.col("kind") == SURE, F.col("shard")).otherwise(F.when(F.col("kind") == MERGED, -1 - F.col("part")).otherwise(-1 - groups - F.col("part")))
    repeated = sifted.withColumn("meeting", meeting).groupBy("meeting").applyInArrow(lambda table: _resolve(table), "shard long, places binary")

    inner = shards.schema["rows"].dataType.elementType
    schema = T.StructType([inner[c] for c in keep]).add("n_bytes", "long").add("n_removed", "long").add(
        "spans", T.ArrayType(T.StructType().add("first", "long").add("n", "long"))).add("kept_sha256", "string")
    if with_text:
        schema = schema.add("kept", "string")

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        shard = sh.Shard.read(left.combine_chunks())
        cover = np.zeros(len(shard.data) + LENGTH + 1, np.int32)
        for blob in right["places"].to_pylist():
            places = _unrun(blob)
            np.add.at(cover, places, 1)
            np.add.at(cover, places + LENGTH, -1)
        gone = np.cumsum(cover)[: len(shard.data)] > 0
        out = {name: [] for name in schema.names[len(keep) :]}
        for a, b in zip(shard.offsets[:-1].tolist(), shard.offsets[1:].tolist()):
            own = gone[a:b]
            turns = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]]))).reshape(-1, 2) if own.any() else np.zeros((0, 2), np.int64)
            left_over = shard.data[a:b][~own].tobytes() if len(turns) else shard.data[a:b].tobytes()
            out["n_bytes"].append(b - a)
            out["n_removed"].append(b - a - len(left_over))
            out["spans"].append([{"first": x, "n": y - x} for x, y in turns.tolist()])
            out["kept_sha256"].append(hashlib.sha256(left_over).hexdigest())
            if with_text:
                out["kept"].append(left_over.decode(errors="ignore"))
        spans = pa.list_(pa.struct([("first", pa.int64()), ("n", pa.int64())]))
        kinds = {"spans": spans, "kept_sha256": pa.string(), "kept": pa.string()}
        return pa.table([*(shard.rows.field(c) for c in keep), *(pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items())], names=schema.names)

    return shards.groupBy("shard").cogroup(repeated.groupBy("shard")).applyInArrow(finish, schema)
