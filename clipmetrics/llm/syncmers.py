"""Document fingerprints from closed syncmers, in SQL expressions only.

An anchor is a run of SIZE words whose smallest word, by hash, is its first or its last. Whether a run is an anchor
depends on its own words alone, so a passage has the same anchors in every text that holds it, and their places line
up two copies of it. At least two of five runs are anchors, and never more than a few words lie between two.

A fingerprint is the SKETCH smallest distinct anchor hashes. The share of anchors that two texts have in common is
estimated from the smallest of both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 5
SKETCH = 64
#: Scripts that don't separate words: each of their characters is a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once."""
    return F.transform(F.array(value), then)[0]


def anchors(text: Column) -> Column:
    """The anchors of each whole text: an array of their places (first word, from 0) and hashes.

    A text of fewer than SIZE words, or without any such run, is one anchor as a whole. Null counts as empty, which is one anchor too.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    spaced = F.when(F.regexp_like(text, F.lit(UNSPACED)), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)

    def chosen(h: Column) -> Column:
        def run(i: Column) -> Column:
            own = [h[i + k] for k in range(SIZE)]
            return F.when(F.least(own[0], own[-1]) <= F.least(*own[1:-1]), F.struct(i.alias("place"), F.xxhash64(*own).alias("hash")))

        whole = F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(h).alias("hash")))
        runs = F.filter(F.transform(F.sequence(F.lit(0), F.size(h) - SIZE), run), lambda x: x.isNotNull())
        return F.when(F.size(h) >= SIZE, _let(runs, lambda r: F.when(F.size(r) > 0, r).otherwise(whole))).otherwise(whole)

    return _let(F.transform(F.split(spaced, r"\s+"), lambda w: F.xxhash64(w)), chosen)


def sketch(text: Column) -> Column:
    """The smallest distinct anchor hashes of each whole text, in order."""
    return F.slice(F.sort_array(F.array_distinct(F.transform(anchors(text), lambda a: a["hash"]))), 1, SKETCH)


def fingerprint(smallest: Column) -> Column:
    """A sketch as a string of hexadecimal numbers. Equal texts have equal fingerprints."""
    return F.array_join(F.transform(smallest, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """How much two sketches' texts have in common, 0 to 1; 1 for equal texts."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return _let(union, lambda u: F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u))
