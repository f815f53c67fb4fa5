"""Find passages of benchmark items in training texts with a distributed positional inverted index.

The index is split by document: each slice of training texts has its own postings, the places of every word in
order. Item windows are the query set. In each slice a window's words are looked up, and their posting lists,
shifted by the words' offsets, are intersected from the rarest word on. What is left are exact phrase matches.
A window whose words all stand close together, but not in that order, is a proximity match.

Nothing is shuffled, so a source or a group of copies that holds much of the corpus costs no more than other
rows. Items reach the executors in blocks of a bounded number of words; more items mean more passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipmetrics.llm import textarrays as ta
from clipmetrics.session import new_work_dir

WINDOW = 10
#: Words that a proximity match may have between those of the window.
SLACK = 5
#: Item words sent to the executors at once (8 bytes each, and as much again for their windows).
BLOCK_WORDS = 1_000_000

RESULT = "struct<n_words:bigint,n_hit:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>,near_items:array<string>>"


class Postings:
    """Positional inverted index of one slice: for each word hash the ascending places where it stands."""

    def __init__(self, terms: np.ndarray):
        self.places = np.argsort(terms, kind="stable")
        self.terms = terms[self.places]

    def ranges(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.terms, terms, "left"), np.searchsorted(self.terms, terms, "right")


def item_windows(items: list[tuple[str, str | None]], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Distinct words of the items; windows as rows of word numbers (-1 beyond a short item); each window's item."""
    data, offsets = ta.text_bytes(pa.array([text for _, text in items], pa.string()))
    data = ta.LOWER[data]
    begins, ends = ta.words(data, offsets, ta.ALNUM)
    terms, codes = np.unique(ta.word_hashes(data, begins, ends), return_inverse=True)
    rows, owners = [], []
    for k, (first, last) in enumerate(np.searchsorted(begins, np.stack([offsets[:-1], offsets[1:]], 1))):
        if last - first >= window:
            rows.append(np.lib.stride_tricks.sliding_window_view(codes[first:last], window))
        elif last > first:
            rows.append(np.pad(codes[first:last], (0, window - (last - first)), constant_values=-1)[None])
        else:
            continue
        owners.append(np.full(len(rows[-1]), k))
    grid = np.concatenate(rows) if rows else np.zeros((0, window), np.int64)
    return terms, grid, np.concatenate(owners) if owners else np.zeros(0, np.int64), [name for name, _ in items]


def find(terms: np.ndarray, texts: np.ndarray, query: tuple, slack: int) -> tuple[list, list]:
    """Phrase matches (first word, words, item) and proximity matches (text, item) in one slice of texts.

    ``terms`` are the slice's word hashes in order, ``texts`` the text of each.
    """
    wanted, grid, owners, _ = query
    index = Postings(terms)
    low, high = index.ranges(wanted)
    often = np.append(high - low, np.iinfo(np.int64).max)
    phrases, near = [], []
    for w in np.flatnonzero((often[grid] > 0).all(1)):
        codes = grid[w]
        order = np.argsort(often[codes], kind="stable")[: np.count_nonzero(codes >= 0)]
        rare = order[0]
        pivots = index.places[low[codes[rare]] : high[codes[rare]]]
        starts, close = pivots - rare, pivots
        for offset in order[1:]:
            listed = index.places[low[codes[offset]] : high[codes[offset]]]
            if len(starts):
                at = np.searchsorted(listed, starts + offset)
                starts = starts[listed[np.minimum(at, len(listed) - 1)] == starts + offset]
            if len(close):
                reach = len(order) - 1 + slack
                at = np.searchsorted(listed, np.maximum(close - reach, np.searchsorted(texts, texts[close])))
                there = listed[np.minimum(at, len(listed) - 1)]
                close = close[(np.abs(there - close) <= reach) & (texts[there] == texts[close])]
            if not len(starts) and not len(close):
                break
        starts = starts[(starts >= 0) & (starts + len(order) <= len(texts))]
        starts = starts[texts[starts] == texts[starts + len(order) - 1]]
        phrases += [(s, len(order), owners[w]) for s in starts.tolist()]
        near += [(t, owners[w]) for t in np.unique(texts[close]).tolist()]
    return phrases, near


def search(batch: pa.Array, query: tuple, slack: int) -> list[dict]:
    """The matches of one batch of texts, one result for each text."""
    data, offsets = ta.text_bytes(batch)
    names, out = query[3], []
    for a, b in ta.slices(offsets):
        part, at = ta.LOWER[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a]
        begins, ends = ta.words(part, at, ta.ALNUM)
        edge = np.searchsorted(begins, at)
        texts = np.repeat(np.arange(b - a), np.diff(edge))
        phrases, near = find(ta.word_hashes(part, begins, ends), texts, query, slack)
        cover = np.zeros(len(begins) + 1, np.int64)
        found: list[tuple[set, set]] = [(set(), set()) for _ in range(b - a)]
        for s, n, k in phrases:
            cover[s] += 1
            cover[s + n] -= 1
            found[texts[s]][0].add(names[k])
        for t, k in near:
            found[t][1].add(names[k])
        hit = np.cumsum(cover)[:-1] > 0
        for t in range(b - a):
            own = hit[edge[t] : edge[t + 1]]
            turns = np.flatnonzero(np.diff(np.concatenate([[0], own.astype(np.int8), [0]]))) if own.any() else np.zeros(0, np.int64)
            items, close = found[t]
            out.append({
                "n_words": len(own), "n_hit": int(own.sum()), "items": sorted(items), "near_items": sorted(close - items),
                "spans": [{"first": int(x), "last": int(y) - 1} for x, y in turns.reshape(-1, 2)],
            })
    return out


def matches(text: Column, items: list[tuple[str, str | None]], window: int = WINDOW, slack: int = SLACK) -> Column:
    """Column of the matches of ``items`` (name, text), all held by every task, in ``text``."""
    query = item_windows(items, window)
    kind = pa.struct([
        ("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string())),
    ])

    @F.arrow_udf(RESULT)
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(search(batch, query, slack), kind)

    return found(text)


def _merged(a: Column, b: Column) -> Column:
    """Two results for one text as one: spans that touch are joined, words in them counted once."""
    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    joined = F.aggregate(
        spans, F.slice(spans, 1, 0),
        lambda done, x: F.when((F.size(done) > 0) & (F.element_at(done, -1)["last"] >= x["first"] - 1), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
            F.array(F.struct(F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["last"], x["last"]).alias("last"))),
        )).otherwise(F.concat(done, F.array(x))),
    )
    items = F.array_sort(F.array_union(a["items"], b["items"]))
    return F.struct(
        a["n_words"].alias("n_words"),
        F.aggregate(joined, F.lit(0).cast("bigint"), lambda n, x: n + x["last"] - x["first"] + 1).alias("n_hit"),
        joined.alias("spans"), items.alias("items"),
        F.array_sort(F.array_except(F.array_union(a["near_items"], b["near_items"]), items)).alias("near_items"),
    )


def blocks(items: DataFrame, key: str, text: str, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    """The items in blocks of at most ``limit`` words, or one item if that is longer."""
    block, size = [], 0
    for name, own in items.select(F.col(key).cast("string"), F.col(text).cast("string")).toLocalIterator():
        n = len(own or "") // 2 + 1
        if block and size + n > limit:
            yield block
            block, size = [], 0
        block.append((name if name is not None else "", own))
        size += n
    if block:
        yield block


def contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW, slack: int = SLACK, block_words: int = BLOCK_WORDS, result: str = "contamination") -> DataFrame:
    """``docs`` with a column ``result`` of what each text has in common with the items.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. A window is ``window``
    consecutive words of an item; an item of fewer words is one window. The result holds ``n_words``, ``n_hit``
    (words inside any occurrence), ``spans`` (first and last word of each maximal run of them), ``items`` (names of
    items with phrase matches, sorted) and ``near_items`` (those with proximity matches only).

    A null text, and one without words, has 0 words and no match. Null items and items without words match
    nothing; repeated items count once, a null name as the empty string. With no items, no text has a match.
    Rows are neither added nor dropped; a column of the name ``result`` is replaced.
    """
    every = list(dict.fromkeys(docs.columns))
    out, k = None, -1
    for k, block in enumerate(blocks(items, item_id, item_text, block_words)):
        own = matches(F.col(text), block, window, slack)
        if out is None:
            out = docs.withColumn(result, own)
            continue
        path = new_work_dir(docs.sparkSession, "contamination")  # one block at a time in the tasks' memory
        out.write.parquet(path)
        out = docs.sparkSession.read.parquet(path).withColumn("_more", own)
        out = out.withColumn(result, _merged(F.col(result), F.col("_more"))).drop("_more")
    if out is None:
        out = docs.withColumn(result, matches(F.col(text), [], window, slack))
    return out.select(*[F.col(f"`{c}`") for c in every if c.lower() != result.lower()], result)
