"""The snapshot store replaces whole timepoints, and the series over stored and collected snapshots is built from it."""

import os

import pytest
from pyspark.sql import functions as F
from clipmetrics.sources import snapshot_store as store


def test_timepoints_are_replaced_as_a_whole(spark, tmp_path):
    path = str(tmp_path)
    units = lambda *u: spark.createDataFrame(u, "cohort_id string, timepoint string").withColumn("collected_at", F.lit("2025-04-01").cast("timestamp"))
    first = store.stack_timepoints({
        "hour_0": spark.createDataFrame([("007", "a", 1)], "cohort_id string, video_id string, views long"),
        "hour_1": spark.createDataFrame([("007", "a", 2, 9), ("12", "b", 3, None)], "cohort_id string, video_id string, views long, comments_sampled long")})
    store.write_snapshots(first, units(("007", "hour_0"), ("007", "hour_1"), ("12", "hour_1")), path)
    again = first.where(F.col("timepoint") == "hour_0").withColumn("views", F.lit(5).cast("long")).drop("comments_sampled")
    store.write_snapshots(again, units(("007", "hour_0"), ("12", "hour_1")), path)
    read = lambda **which: sorted((r.cohort_id, r.timepoint, r.video_id, r.views, r.comments_sampled) for r in store.read_snapshots(spark, path, **which).collect())
    assert read() == [("007", "hour_0", "a", 5, None), ("007", "hour_1", "a", 2, 9)]
    assert read(cohorts=["007"], timepoints=["hour_1"]) == [("007", "hour_1", "a", 2, 9)]
    assert {(r.cohort_id, r.timepoint): r["count"] for r in store.read_collections(spark, path).collect()} == {
        ("007", "hour_0"): 1, ("007", "hour_1"): 1, ("12", "hour_1"): 0}
    plan = store.read_snapshots(spark, path, cohorts=["007"])._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(cohort_id" in plan


def test_a_first_collection_without_rows(spark, tmp_path):
    nothing = spark.createDataFrame([], "cohort_id string, timepoint string, video_id string, views long")
    unit = spark.createDataFrame([("1", "hour_0")], "cohort_id string, timepoint string").withColumn("collected_at", F.current_timestamp())
    assert [r["count"] for r in store.write_snapshots(nothing, unit, str(tmp_path)).collect()] == [0]
    assert store.read_snapshots(spark, str(tmp_path)).collect() == []
