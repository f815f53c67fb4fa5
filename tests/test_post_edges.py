import csv
import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clipmetrics.functions import engagement as E
from clipmetrics.functions import payload as J
from clipmetrics.functions.quantiles import percentiles, percentile_values
from clipmetrics.operators import profile as P
from clipmetrics.sources import tables


def test_moments_example(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 10, 50]], "x double")
    r = P.describe_numeric(df, ["x"]).first()
    assert r.skewness == pytest.approx(2.085556, abs=1e-6)
    assert r.kurtosis == pytest.approx(4.397534, abs=1e-6)
    assert percentile_values(df, "x", [0.2]) == [pytest.approx(1.8)]


def test_constant_column_moments(spark):
    df = spark.createDataFrame([(3.0,)] * 5, "x double")
    r = P.describe_numeric(df, ["x"]).first()
    assert (r.skewness, r.kurtosis, r.std) == (0.0, 0.0, 0.0)


@pytest.mark.parametrize("accuracy", [20, 100_000])
def test_percentiles_agree_with_pandas(spark, accuracy):
    import random
    rnd = random.Random(7)
    rows = [("a" if i % 3 else "b", float(rnd.randint(0, 50))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, x double")
    ps = [0.0, 0.05, 0.2, 0.5, 0.95, 1.0]
    got = {(r.g, r.p): r.value for r in percentiles(df, "x", ps, ["g"], accuracy=accuracy).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x"])
    for g, part in pdf.groupby("g"):
        for p in ps:
            assert got[(g, p)] == pytest.approx(part.x.quantile(p))
    flat = percentile_values(df, "x", ps, accuracy=accuracy)
    assert flat == [pytest.approx(pdf.x.quantile(p)) for p in ps]


def test_text_features(spark):
    rows = [(1, "", "##x"), (2, "a b", "@me and @you #t"), (3, None, None), (4, "price ٣?", "a\x1cb")]
    df = spark.createDataFrame(rows, "post_id long, text_hook string, caption string")
    got = {r.post_id: r for r in df.select("post_id", *E.text_feature_columns()).collect()}
    assert got[1].hook_length_words == 0 and got[1].hashtag_count == 2
    assert got[2].hook_length_words == 2 and got[2].mention_count == 2 and got[2].hashtag_count == 1
    assert got[3].hook_length_chars == 0 and got[3].caption_length_words == 0
    assert got[4].hook_has_digit == 1 and got[4].hook_has_question == 1 and got[4].caption_length_words == 2


def test_length_buckets(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 10.0, 10.5, 60.0, 61.0, None, -1.0]], "length double")
    got = [r[0] for r in df.select(E.length_bucket()).collect()]
    assert got == [None, "0-10s", "10-20s", "30-60s", "60s+", None, None]


def test_sample_scores(spark):
    df = spark.createDataFrame([(3608, 30, 0, 4), (52400, 277, 5, 138), (0, 1, 1, 1)],
                               "views long, likes long, comments long, shares long")
    got = E.with_virality(df).collect()
    assert got[0].engagement_rate == pytest.approx(0.009424, abs=1e-6)
    assert got[0].weighted_engagement == 42
    assert got[0].virality_score == pytest.approx(0.077190, abs=1e-6)
    assert got[0].virality_score_log == pytest.approx(0.074355, abs=1e-6)
    assert got[1].virality_score == pytest.approx(0.087099, abs=1e-6)
    assert got[2].virality_score is None
    one = E.with_virality(df, view_offset=1).collect()
    assert one[0].virality_score == pytest.approx(0.077168, abs=1e-6)
    assert one[2].virality_score == 0.0


def test_calendar_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 26),)], "uploaded_at timestamp")
    r = df.select(*E.calendar_columns()).first()
    assert (r.upload_dayofweek, r.upload_month, r.is_weekend) == (6, 1, 1)


def test_mode_smallest_on_ties(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "a", "b", "a", "c", None]], "c string")
    out, fills = P.impute(df, [], ["c"])
    assert fills["c"] == "a"
    assert [r.c for r in out.collect()][-1] == "a"


def test_target_encoding_example(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 8.0)], "subcategory string, virality_score double")
    enc, _ = P.target_encoding(df)
    got = {r.subcategory: r.encoded for r in enc.collect()}
    assert got["a"] == pytest.approx(3.960784, abs=1e-6)
    assert got["b"] == pytest.approx(4.039604, abs=1e-6)
    assert sum(got.values()) / 2 == pytest.approx(4.000194, abs=1e-6)


def test_standardize_example(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (8.0,), (None,)], "x double")
    r = P.standardize_stats(df, ["x"]).first()
    assert (r.mean, r.scale) == (pytest.approx(4.0), pytest.approx(2.943920, abs=1e-6))


def test_time_split_sizes_and_order(spark):
    # 90 rows, many sharing one timestamp, ties broken by key
    base = dt.datetime(2025, 1, 1)
    rows = [(i, base + dt.timedelta(days=(i % 4))) for i in range(90)]
    df = spark.createDataFrame(rows, "post_id long, uploaded_at timestamp").repartition(5)
    split, sizes = P.time_split(df)
    assert sizes == {"train": 62, "val": 13, "test": 15}
    got = sorted((r.order_index, r.post_id, r.split) for r in split.collect())
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [g[1] for g in got] == [e[0] for e in expected]
    assert [g[0] for g in got] == list(range(90))


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r.x, r.y): r.r for r in P.correlation_pairs(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] == pytest.approx(1.0)


def test_percentiles_of_few_values_and_null_groups(spark):
    ten = spark.range(1, 11)
    assert percentile_values(ten, "id", [0.25, 0.75]) == [3.25, 7.75]
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0), ("b", None)], "g string, x double")
    assert {(r.g, r.value) for r in percentiles(df, "x", [0.5], ["g"]).collect()} == {(None, 2.0), ("a", 5.0)}


def test_json_lines_keep_every_post(spark, tmp_path):
    rows = [{"post_id": i, "views": 10 * i} for i in range(5)]
    (tmp_path / "posts.json").write_text("\n".join(json.dumps(r) for r in rows))
    (tmp_path / "array.json").write_text(json.dumps(rows, indent=1))
    for name, fmt in (("posts.json", "json"), ("array.json", "json_array")):
        got = tables.read_posts(spark, str(tmp_path / name), fmt, required=["post_id"])
        assert sorted(r.post_id for r in got.collect()) == [0, 1, 2, 3, 4]


def test_upload_time_must_be_an_integer(spark):
    bodies = ["1712000000", '"1712000000"', "1712000000.5", '"1712000000.5"', "0", "null", "-5"]
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [r[0] for r in df.select(J.epoch_seconds(J.parse("b"))).collect()]
    assert got == [1712000000, 1712000000, None, None, None, None, -5]


def test_chronological_parts_grow_in_number_not_in_size(spark):
    """20,000 made-up rows of 8 KB each: parts stay below 32 MB, however few shuffle partitions the session has."""
    rows = spark.range(20_000).select(F.col("id").alias("post_id"), F.expr("timestamp_seconds(id % 500)").alias("at"),
                                      F.expr("repeat(cast(id % 10 as string), 8192)").alias("text"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        indexed = P.chronological_index(rows, "at", "post_id")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    sizes = [r["count"] for r in indexed.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 8_000
    assert indexed.agg(F.countDistinct("order_index"), F.max("order_index")).first()[:] == (20_000, 19_999)
