"""Groups of equal texts against a brute-force version, on small made-up rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clipmetrics.llm import copies

SCHEMA = "doc_id long, text string, rest string, `group` int, piece string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_equal_texts_equal_brute_force(spark):
    start = "x" * 64
    texts = [
        start, start, start + "y", start + "Y", start + "z", start[:63], None, "", " ", "Été", "été", "ÉTÉ", "a\x00", "a", "A",
        start * 16, start * 17, start * 17 + "a", start * 17 + "b", start * 300 + "tail", (start * 300 + "tail").upper(), start * 300 + "other",
    ]
    rows = [(None if k in (6, 12) else k, t, "own", 7, None) for k, t in enumerate(texts)]
    rows += [(90, "twice", None, None, None)] * 2 + [(None, "nameless", "own", 1, "")] * 2
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[lower(t)].append(i)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = copies.equal_texts(docs, keep=["text", "rest", "group", "piece"]).select("*", "copies.*").collect()
    assert len(got) == len(rows)
    kept = defaultdict(list)
    for r in got:
        own = groups[lower(r.text)]
        assert (r.keep_id, r.group_size) == (max((i for i in own if i is not None), default=None), len(own)), r
        if r.kept:
            kept[lower(r.text)].append(r.doc_id)
    assert {t: [max((i for i in own if i is not None), default=None)] for t, own in groups.items()} == kept


def test_no_rows_and_clashing_names(spark):
    assert copies.equal_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        copies.equal_texts(spark.createDataFrame([], SCHEMA).withColumn("copies", F.lit(1)), keep=["copies"])
