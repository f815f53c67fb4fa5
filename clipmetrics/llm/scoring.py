"""Score texts with a smoothed model of word n-grams, run as a weighted backoff automaton.

Each one or two words that follow each other in training are a state. An arc for each word seen next carries the
log-probability of that word; where a state lacks an arc, its failure arc leads to the state without the first word, at the price
of its backoff weight. The less often a state was met, the more it leaves to the shorter one. All n-grams of the corpus are
kept, however rare: their counts are a table in parts by key range, and each shard of texts gets those that its walk needs.

The last failure arc leads to how words are spelled, so that unknown words share what is left for them, and the
probabilities of all words after any others add up to 1. There, a text is written as its words in lower case, each followed by a
space, then an end mark. The states are contexts of up to two bytes, few enough to fit in one table whatever the corpus.
Arcs reached over failure arcs are worked out when that table is built, so a byte costs one look-up.

Beside it stands each text's score by word frequencies alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipmetrics.llm import shards as sh
from clipmetrics.llm import textarrays as ta
from clipmetrics.session import new_work_dir

#: Words of the longest n-grams, and bytes of the longest strings by which spelling is judged.
WORDS, ORDER = 3, 3
DISCOUNT = 0.5
#: A state met n times leaves CAUTION / (CAUTION + sqrt(n)) of the probability to its failure arc.
CAUTION = 5.0
#: How many shards' worth of n-grams a part of their counts holds.
SHARDS_A_PART = 1
#: The bits of an n-gram's hash that are kept. Of 10 billion n-grams, 1 in 28,000 shares them with another.
GRAM_BITS = np.uint64(0xFFFFFFFFFFFF0000)
END = 10
#: Texts are walked in lanes of this many bytes side by side.
LANE = 512


def spelled(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text as ORDER-1 end marks, its words with a space behind each, and an end mark.

    Also where texts begin (one more than texts), and where tokens do: each text's words and its end.
    """
    begins, ends = ta.words(data, offsets, ta.INK)
    n_texts, ink = len(offsets) - 1, ta.INK[data]
    first_word = np.searchsorted(begins, offsets)
    inked = np.concatenate([[0], np.cumsum(ink)])
    starts = inked[offsets] + first_word + ORDER * np.arange(n_texts + 1)
    out = np.full(int(starts[-1]), 32, np.uint8)
    text_of = np.repeat(np.arange(n_texts), np.diff(first_word))
    shift = np.arange(len(begins)) + ORDER * text_of + ORDER - 1
    out[np.arange(int(inked[-1])) + np.repeat(shift, ends - begins)] = ta.LOWER[data[ink]]
    for k in range(ORDER - 1):
        out[starts[:-1] + k] = END
    out[starts[1:] - 1] = END
    tokens = np.empty(len(begins) + n_texts, np.int64)
    tokens[np.arange(len(begins)) + text_of] = inked[begins] + shift
    tokens[first_word[1:] + np.arange(n_texts)] = starts[1:] - 1
    return out, starts, tokens


def gram_codes(out: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The last ORDER bytes at each byte of each text, as numbers; the marks that texts begin with have none."""
    code = out[ORDER - 1 :].astype(np.uint32)
    for k in range(1, ORDER):
        code |= out[ORDER - 1 - k : len(out) - k].astype(np.uint32) << np.uint32(8 * k)
    real = np.ones(len(out), bool)
    for k in range(ORDER - 1):
        real[starts[:-1] + k] = False
    return code[real[ORDER - 1 :]]


@dataclass
class Automaton:
    """``following`` and ``weight`` (log10) for each state and symbol; ``symbol`` for each byte."""

    symbol: np.ndarray
    following: np.ndarray
    weight: np.ndarray

    @classmethod
    def build(cls, grams: list[tuple[np.ndarray, np.ndarray]], contexts: list[tuple[np.ndarray, np.ndarray]], discount: float = DISCOUNT) -> Automaton:
        """From the byte strings of each length from 1, and the contexts of each length from 0.

        Both are sorted codes with their counts; a context's count is that of all bytes that follow it. ``discount`` of each
        string is the weight of its context's failure arc.
        """
        seen = grams[0][0]
        symbol = np.full(256, len(seen), np.int32)  # the last symbol stands for every byte not seen
        symbol[seen] = np.arange(len(seen))
        first = np.cumsum([0, *(len(codes) for codes, _ in contexts)])
        chance, following = np.full((1, len(seen) + 1), 1 / 256), np.zeros((1, len(seen) + 1), np.int32)
        chances, nexts = [], []
        for depth, (codes, sizes) in enumerate(contexts):
            # The failure arc of a context leads to what it ends with, one byte shorter; that was seen too.
            fail = np.searchsorted(contexts[depth - 1][0], codes & (1 << 8 * (depth - 1)) - 1) if depth > 1 else np.zeros(len(codes), np.int64)
            arcs, n = grams[depth]
            row = np.searchsorted(codes, arcs >> 8)
            share = (n - discount) / sizes[row]
            chance = chance[fail] * (1 - np.bincount(row, share, len(codes)))[:, None]
            chance[row, symbol[arcs & 255]] += share
            following = following[fail]
            if depth + 1 < len(contexts):
                longer = contexts[depth + 1][0]
                following[np.searchsorted(codes, longer >> 8), symbol[longer & 255]] = first[depth + 1] + np.arange(len(longer))
            chances.append(chance)
            nexts.append(following)
        return cls(symbol, np.concatenate(nexts), np.log10(np.concatenate(chances)).astype(np.float32))

    def scores(self, out: np.ndarray, starts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """The log10-probability of each token's spelling: all lanes take a step at a time, each from its own state."""
        lengths, warm = np.diff(starts), ORDER - 1
        text, number = ta.ragged(-(-(lengths - warm) // LANE))
        at = starts[text] + number * LANE
        left = np.minimum(lengths[text] - warm - number * LANE, LANE) + warm
        order = np.argsort(-left, kind="stable")
        at, left = at[order], left[order]
        state, paid = np.zeros(len(at), np.int64), np.zeros(len(out), np.float32)
        wide, symbols = self.following.shape[1], self.symbol[out]
        following, weight = self.following.ravel(), self.weight.ravel()
        live = np.searchsorted(-left, -np.arange(LANE + warm), "left")  # lanes longer than each step, as they are sorted
        for step in range(LANE + warm):
            n = int(live[step])
            if not n:
                break
            cell = state[:n] * wide + symbols[at[:n] + step]
            if step >= warm:
                paid[at[:n] + step] = weight[cell]
            state[:n] = following[cell]
        return np.add.reduceat(paid, tokens, dtype=np.float64) if len(tokens) else np.zeros(0)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the byte strings of a task's training texts."""
    codes, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in batches:
        for k in range(len(batch)):
            own = _training(sh.Shard.read(batch, k))
            found = np.sort(gram_codes(*spelled(own.data, own.offsets)[:2]))
            distinct, first = ta.grouped(found)
            codes = np.concatenate([codes, distinct])
            counts = np.concatenate([counts, np.diff(np.append(first, len(found)))])
            order = np.argsort(codes, kind="stable")
            codes, first = ta.grouped(codes[order])
            counts = np.add.reduceat(counts[order], first) if len(first) else counts
    yield pa.record_batch({"code": pa.array(codes.astype(np.int64)), "n": pa.array(counts)})


def _training(shard: sh.Shard) -> sh.Shard:
    """The shard without its held-out texts."""
    keep = ~shard.rows.field("_held_out").to_numpy(zero_copy_only=False)
    lengths = np.diff(shard.offsets)
    return sh.Shard(shard.number, shard.data[np.repeat(keep, lengths)], np.concatenate([[0], np.cumsum(lengths[keep])]), shard.rows.filter(pa.array(keep)))


def _tokens(shard: sh.Shard) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where the tokens of each text begin (one more than texts)."""
    lower = ta.LOWER[shard.data]
    begins, ends = ta.words(lower, shard.offsets, ta.INK)
    first_word = np.searchsorted(begins, shard.offsets)
    return np.insert(ta.word_hashes(lower, begins, ends), first_word[1:], np.uint64(END)), first_word + np.arange(len(first_word))


def _after(values: np.ndarray, first: np.ndarray, opening: int) -> np.ndarray:
    """For each token the value of the one before it; ``opening`` where a text begins."""
    before = np.roll(values, 1)
    before[first[:-1]] = opening
    return before


def _gram_keys(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of the n-grams of 2 to WORDS tokens that end at each token, one length after the other."""
    grams = [tokens]
    for length in range(2, WORDS + 1):
        grams.append(ta.combine(_after(grams[-1], first, length), tokens))
    return np.concatenate(grams[1:]) & GRAM_BITS


def _distinct(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes, and which of them each one is."""
    order = np.argsort(found)
    keys, first = ta.grouped(found[order])
    code = np.empty(len(found), np.int64)
    code[order] = np.repeat(np.arange(len(keys)), np.diff(np.append(first, len(found))))
    return keys, code


def step(count: np.ndarray, met: np.ndarray, backoff: np.ndarray | float, shorter: np.ndarray) -> np.ndarray:
    """The log10-probability of a token from each state: over its arc if it has one, else over the failure arc.

    The state was ``met`` so many times, with the token next ``count`` times; ``shorter`` is what the shorter state gives.
    """
    failure = np.log10(backoff) + shorter
    arc = np.log10(np.where(count > 0, (1 - backoff) * count / np.maximum(met, 1) + 10**failure, 1))
    return np.where(count > 0, arc, failure)


def train(shards: DataFrame) -> Automaton:
    """Count the byte strings of all training texts, and build the automaton of their spelling."""
    grams = shards.mapInArrow(_grams, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    found = grams.toPandas()
    codes, n = found["code"].to_numpy(np.int64), found["n"].to_numpy(np.float64)

    def level(own: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        distinct, at = np.unique(own & (1 << 8 * length) - 1, return_inverse=True)
        return distinct, np.bincount(at, n, len(distinct))

    contexts = [level(codes >> 8, length) for length in range(ORDER)]
    if not len(codes):
        contexts[0] = np.zeros(1, np.int64), np.ones(1)
    return Automaton.build([level(codes, length) for length in range(1, ORDER + 1)], contexts)


def score_texts(docs: DataFrame, held_out: str, text: str = "text", keep: list[str] = ["doc_id"]) -> DataFrame:
    """Each text's score by the model and by word frequencies, both learned from the rows not ``held_out``.

    Returns the columns ``keep`` and ``held_out``, then n_tokens (words separated by white space, and one end), n_known
    (those seen in training), train_tokens, base_score (sum of log10((c+1)/(N+V+1)), where c is a token's count, N all
    and V the distinct tokens in training) and score (log10 of the text's probability).

    A null or empty text is the end token alone. A null ``held_out`` counts as false. Repeated rows are scored, and
    learned from, each. With no training rows all bytes are equally likely. A column of ``keep`` must not begin with
    an underscore.
    """
    spark = docs.sparkSession
    marked = docs.withColumn("_held_out", F.coalesce(F.col(held_out), F.lit(False)))
    shards = sh.write_shards(marked, text, [*keep, "_held_out"], "scoring", 2 * ta.SLICE_BYTES)
    word_parts, gram_parts = sh.parts_for(shards), sh.parts_for(shards, SHARDS_A_PART)

    model = train(shards)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                own = sh.Shard.read(batch, k)
                tokens, first = _tokens(own)
                trained = np.repeat(~own.rows.field("_held_out").to_numpy(zero_copy_only=False), np.diff(first))
                keys, code = _distinct(tokens)
                yield sh.key_rows(own.number, keys, np.bincount(code[trained], minlength=len(keys)), word_parts)
                keys, code = _distinct(_gram_keys(tokens, first))
                yield sh.key_rows(own.number, keys, np.bincount(code[np.tile(trained, WORDS - 1)], minlength=len(keys)), gram_parts, word_parts)

    path = new_work_dir(spark, "scoring")
    sh.totals(shards.mapInArrow(send, sh.KEYS)).write.parquet(path)
    counted = spark.read.parquet(path)
    sums = counted.filter(F.col("part") < word_parts).groupBy("part").agg(F.first("n_keys").alias("k"), F.first("n_counted").alias("n")).agg(
        F.sum("k"), F.sum("n")).first()
    every, distinct = sums[1] or 0, sums[0] or 0
    inner = shards.schema["rows"].dataType.elementType
    schema = T.StructType([inner[c] for c in keep]).add("held_out", "boolean").add("n_tokens", "long").add("n_known", "long").add(
        "train_tokens", "long").add("base_score", "double").add("score", "double")

    def run(shard: sh.Shard, totals: np.ndarray, _: np.ndarray) -> pa.Table:
        tokens, first = _tokens(shard)
        keys, code = _distinct(tokens)
        counts = [totals[code].astype(np.float64)]
        counts += np.split(totals[len(keys) + _distinct(_gram_keys(tokens, first))[1]].astype(np.float64), WORDS - 1)
        texts = counts[0][first[-1] - 1]  # as many as there are ends
        spelling = np.concatenate([
            model.scores(*spelled(shard.data[shard.offsets[a] : shard.offsets[b]], shard.offsets[a : b + 1] - shard.offsets[a]))
            for a, b in ta.slices(shard.offsets)])
        paid = step(counts[0], np.float64(every), (distinct + 1) / (every + distinct + 1), spelling)
        for shorter, count in zip(counts, counts[1:]):
            met = _after(shorter, first, texts)
            paid = step(count, met, CAUTION / (CAUTION + np.sqrt(met)), paid)
        base = np.log10((counts[0] + 1) / (every + distinct + 1))
        known, base, score = (np.add.reduceat(x, first[:-1]) for x in ((counts[0] > 0).astype(np.int64), base, paid))
        columns = [shard.rows.field(name) for name in [*keep, "_held_out"]]
        columns += [pa.array(x) for x in (np.diff(first), known, np.full(len(known), every), base, score)]
        return pa.table(columns, names=schema.names)

    return sh.with_totals(shards, counted, run, schema)
