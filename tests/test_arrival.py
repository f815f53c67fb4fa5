"""The greatest event time received before each row, against plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clipmetrics.operators import arrival as A

UTC = dt.timezone.utc


def _brute(rows, carry=None):
    out = {}
    for rid, rec, ev in rows:
        before = [e for _, r, e in rows if r < rec and e is not None]
        if carry is not None:
            before.append(carry)
        out[rid] = max(before) if before else None
    return out


def _rows(n, seed):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(n):
        rec = base + dt.timedelta(minutes=rng.randint(0, 40))      # many ties in arrival time
        ev = None if rng.random() < 0.1 else base + dt.timedelta(hours=rng.randint(-100, 100))
        rows.append((f"r{i}", rec, ev))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_greatest_before_matches_brute_force(spark, partitions):
    rows = _rows(120, partitions)
    df = spark.createDataFrame(rows, "id string, received_at timestamp, fetched_at timestamp")
    got = {r["id"]: r["greatest_before"] for r in
           A.greatest_before(df, partitions=partitions).collect()}
    want = _brute(rows)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k].replace(tzinfo=UTC) if got[k] else None) == v, k


def test_carry_from_earlier_input(spark):
    rows = _rows(40, 99)
    carry = dt.datetime(2024, 1, 3, tzinfo=UTC)
    df = spark.createDataFrame(rows, "id string, received_at timestamp, fetched_at timestamp")
    got = {r["id"]: r["greatest_before"].replace(tzinfo=UTC) for r in
           A.greatest_before(df, carry=carry.replace(tzinfo=None), partitions=2).collect()}
    assert got == _brute(rows, carry)


def test_on_time_keeps_the_boundary(spark):
    t0 = dt.datetime(2024, 1, 10)
    rows = [("a", t0, t0),
            ("b", t0 + dt.timedelta(seconds=1), t0 - dt.timedelta(hours=48)),             # exactly 48 h behind: kept
            ("c", t0 + dt.timedelta(seconds=2), t0 - dt.timedelta(hours=48, seconds=1)),  # just over: late
            ("d", t0, t0 - dt.timedelta(hours=200))]                                       # same arrival as the max: kept
    df = spark.createDataFrame(rows, "id string, received_at timestamp, fetched_at timestamp")
    got = {r["id"]: r["on_time"] for r in A.on_time(df, 48).collect()}
    assert got == {"a": True, "b": True, "c": False, "d": True}


def test_long_payloads_are_scanned_in_more_parts(spark):
    rows = spark.range(130).select("id", F.expr("timestamp_seconds(id)").alias("received_at"), F.expr("timestamp_seconds(id)").alias("fetched_at"))
    assert A._scan_partitions(rows) == 1
    assert A._scan_partitions(rows.withColumn("payload", F.expr("repeat('x', 1048576)"))) == 3
    assert A._scan_partitions(rows.limit(0)) == 1


def test_scan_parts_are_not_crowded_into_few_tasks(spark):
    rows = spark.range(64_000).select("id", F.expr("timestamp_seconds(id)").alias("received_at"), F.expr("timestamp_seconds(id)").alias("fetched_at"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        found = A.greatest_before(rows, partitions=64)
        sizes = [r["n"] for r in found.groupBy(F.spark_partition_id()).agg(F.count("greatest_before").alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(sizes) == 63_999 and max(sizes) < 10_000
