"""Language identification by error-correcting output codes.

Each language has a codeword of bits. For each bit a binary classifier over hashed byte n-grams tells the
languages with a 1 from those with a 0. A text gets the language whose codeword loses least against the
classifiers' margins, where a bit counts by how well its classifier did on the labelled texts. A text whose best
two codewords lose about equally is flagged as ambiguous.

The classifiers are log-ratios of n-gram frequencies. They need only the n-gram counts of each language, which
are summed over all labelled texts; what reaches the driver has a fixed size for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipmetrics.llm import textarrays as ta

BUCKETS = 1 << 13
ORDERS = (1, 2, 3)
NONE = "und"
#: Bits of a codeword for more languages than have all possible ones (2**(n-1)-1).
MOST_BITS = 63
#: A text is ambiguous if its language's share is less than this many times the next one's.
CLEAR = 2.0

_SPACE = np.where(ta.ALNUM, ta.LOWER, 32).astype(np.uint8)
_SPACE[48:58] = 32


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed byte n-grams of letters and the gaps between words: a row for each text."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    data, offsets = ta.text_bytes(texts)
    out = np.zeros((len(texts), BUCKETS * len(ORDERS)), np.float32)
    for a, b in ta.slices(offsets, 1 << 20):
        part, at = _SPACE[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a]
        keep = np.ones(len(part), bool)
        keep[1:] = (part[1:] != 32) | (part[:-1] != 32)
        who = np.repeat(np.arange(b - a), np.diff(at))[keep]
        part = part[keep].astype(np.uint32)
        code = np.zeros(len(part), np.uint32)
        for k, n in enumerate(ORDERS):
            code = (code[: len(part) - n + 1] << np.uint32(8)) | part[n - 1 :]
            if not len(code):
                break
            spot = (code * np.uint32(2654435761)) >> np.uint32(32 - 13)
            same = who[: len(code)] == who[n - 1 :]
            cell = who[: len(code)][same] * BUCKETS + spot[same]
            out[a:b, k * BUCKETS : (k + 1) * BUCKETS] = np.bincount(cell, minlength=(b - a) * BUCKETS).reshape(b - a, BUCKETS)
    return out


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages: all ways to split them in two, or as many as MOST_BITS."""
    if n < 2:
        return np.ones((n, 1))
    if 2 ** (n - 1) - 1 <= MOST_BITS:
        splits = np.arange(1, 2 ** (n - 1))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    draw = np.random.default_rng(seed)
    best, apart = None, -1
    for _ in range(200):
        code = np.where(draw.random((n, MOST_BITS)) < 0.5, 1.0, -1.0)
        code[:, np.abs(code.sum(0)) == n] = np.where(np.arange(n)[:, None] % 2, 1.0, -1.0)
        least = int(((code[:, None] != code[None]).sum(2) + MOST_BITS * np.eye(n, dtype=int)).min())
        if least > apart:
            best, apart = code, least
    return best


@dataclass
class Codebook:
    """Languages, their codewords, the n-gram weights of each bit's classifier, and each bit's weight."""

    langs: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        counts = ngram_counts(texts)
        return (counts @ self.weights) / np.sqrt(np.maximum(counts.sum(1, keepdims=True), 1.0))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Each language's share for each text, from the weighted logistic loss of its codeword."""
        if len(self.langs) < 2:
            return np.ones((len(texts), len(self.langs)))
        loss = np.logaddexp(0.0, -np.clip(self.margins(texts), -50, 50)[:, None, :] * self.code[None]) @ self.trust
        share = np.exp(loss.min(1, keepdims=True) - loss)
        return share / share.sum(1, keepdims=True)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of n-gram counts for each language that a task has seen."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        lang, text = batch.column(0), batch.column(1)
        for a in range(0, len(lang), 256):
            names = np.array(lang.slice(a, 256).to_pylist(), object)
            counts = ngram_counts(text.slice(a, 256))
            for name in set(names):
                total[name] = total.get(name, 0.0) + counts[names == name].sum(0, dtype=np.float64)
    for name, counts in total.items():
        spots = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.array([name] * len(spots)), "spot": pa.array(spots.astype(np.int32)), "n": pa.array(counts[spots])})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Codebook:
    """Fit the classifiers on all labelled texts. Rows with a null text or language are ignored.

    Each bit's trust is how far apart the n-grams of its two sides are (their Jensen-Shannon divergence), so a
    split that puts alike languages on different sides counts for less. Without any labelled text the codebook has
    no language, and every text is undetermined.
    """
    rows = labelled.select(F.col(lang).cast("string"), F.col(text).cast("string")).dropna()
    sums = rows.mapInArrow(_sums, "lang string, spot int, n double").groupBy("lang", "spot").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(sums["lang"].to_pylist(), object)
    langs = sorted(set(names))
    freq = np.zeros((len(langs), BUCKETS * len(ORDERS)))
    freq[np.searchsorted(langs, names) if len(names) else [], sums["spot"].to_numpy()] = sums["n"].to_numpy()
    freq = freq.reshape(len(langs), len(ORDERS), BUCKETS)
    freq = (freq + 0.5) / (freq + 0.5).sum(2, keepdims=True)
    code = codewords(len(langs))
    weights, trust = np.zeros((BUCKETS * len(ORDERS), code.shape[1])), np.ones(code.shape[1])
    for b in range(code.shape[1] if len(langs) > 1 else 0):
        ones, zeros = freq[code[:, b] > 0].mean(0), freq[code[:, b] < 0].mean(0)
        both = (ones + zeros) / 2
        weights[:, b] = (np.log(ones) - np.log(zeros)).ravel()
        trust[b] = ((ones * np.log(ones / both) + zeros * np.log(zeros / both)).sum(1) / 2).mean()
    return Codebook(langs, code, weights.astype(np.float32), trust / max(trust.mean(), 1e-9))


def language(text: Column, book: Codebook) -> Column:
    """Column of ``lang``, ``score`` (its share, 0 to 1), and ``ambiguous`` for each whole text.

    A text that is null or has no letter is ``und`` with score 0 and not ambiguous. Equal texts get equal results.
    """

    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def told(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [_tell(batch.slice(a, 256), book) for a in range(0, len(batch), 256)]
            yield pa.concat_arrays(parts) if parts else _tell(batch, book)

    return told(text)


def _tell(texts: pa.Array, book: Codebook) -> pa.Array:
    lettered = pc.match_substring_regex(texts.cast(pa.large_string()).fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
    if book.langs and len(texts):
        share = book.shares(texts)
        best, order = share.argmax(1), np.sort(share, 1)
        score, second = order[:, -1], order[:, -2] if share.shape[1] > 1 else np.zeros(len(share))
        names = np.array(book.langs, object)[best]
    else:
        lettered, score, second, names = np.zeros(len(texts), bool), np.zeros(len(texts)), np.zeros(len(texts)), np.full(len(texts), NONE, object)
    return pa.StructArray.from_arrays([
        pa.array(np.where(lettered, names, NONE).tolist(), pa.string()), pa.array(np.where(lettered, score, 0.0)),
        pa.array(lettered & (score < CLEAR * second)),
    ], ["lang", "score", "ambiguous"])
