"""Histograms with even and with given edges against exact arithmetic."""

import os
from fractions import Fraction

import pytest

from clipmetrics.operators import profile as P
from clipmetrics.plans import posts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_histograms(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = posts._enriched(spark, root).select("hook_length_chars", "caption_length_chars", "length", "hashtag_count").toPandas()
    got = {(r.series, r.bin): r for r in posts.text_histograms(spark, root).collect()}
    size = 0
    for series in rows.columns:
        x = [Fraction(repr(float(v))) for v in rows[series].dropna()]
        lo, hi = (Fraction(0), Fraction(min(19, int(max(x))))) if series == "hashtag_count" else (min(x), max(x))
        bins = int(hi) if series == "hashtag_count" else 50
        counts = [0] * bins
        for v in x:
            if lo <= v <= hi and bins:
                counts[min(int((v - lo) * bins / (hi - lo)), bins - 1) if hi > lo else 0] += 1
        size += bins
        for k, n in enumerate(counts, 1):
            r = got[series, k]
            assert r["count"] == n, (series, k)
            assert abs(r.lower - float(lo + (hi - lo) * (k - 1) / bins)) < 1e-9 and abs(r.upper - float(lo + (hi - lo) * k / bins)) < 1e-9
            assert abs(r.mean - float(sum(x) / len(x))) < 1e-6
    assert len(got) == size


def test_given_edges_and_few_values(spark):
    df = spark.createDataFrame([(v,) for v in (0.1, 0.2, 0.3, 0.3, 9.0, None)], "x double")
    assert [(r.bin, r["count"], round(r.mean, 3)) for r in P.edge_histogram(df, "x", "x", [0.1, 0.2, 0.25, 0.3]).orderBy("bin").collect()] == [(1, 1, 1.98), (2, 1, 1.98), (3, 2, 1.98)]
    assert [r["count"] for r in P.even_histogram(df.where("x = 0.3"), "x", "x", 3).orderBy("bin").collect()] == [2, 0, 0]
    assert P.even_histogram(df.where("x is null"), "x", "x").count() == 0
