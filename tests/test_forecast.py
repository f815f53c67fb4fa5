"""Forecasts of views: what held-out cohorts turned out to be has no influence, and the error beats the views at hour_1."""

import os

from pyspark.sql import functions as F

from clipmetrics.operators.cohorts import horizon_pairs
from clipmetrics.plans import tracking
from clipmetrics.sources import tables


def test_forecast_of_unseen_cohorts(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.1")
    got = {(r.cohort_id, r.video_id): r for r in tracking.forecast_views(spark, root).collect()}
    snapshots = tables.snapshots(spark, root)
    cohorts = sorted({r.cohort_id for r in horizon_pairs(snapshots).select("cohort_id").distinct().collect()})
    test = cohorts[-max(1, len(cohorts) // 5):]
    stored = {(r.cohort_id, r.video_id, r.timepoint) for r in snapshots.select("cohort_id", "video_id", "timepoint").collect()}
    assert got.keys() == {(c, v) for c, v, t in stored if t == "hour_1" and (c in test or (c, v, "hour_24") not in stored)}
    known = [r for r in got.values() if r.actual_views is not None]
    assert {r.cohort_id for r in known} == set(test) and all(r.predicted_views >= 0 for r in got.values())
    assert sum(abs(r.predicted_views - r.actual_views) for r in known) < sum(abs(r.views_1 - r.actual_views) for r in known)

    changed = F.when((F.col("timepoint") == "hour_24") & F.col("cohort_id").isin(test), F.lit(7).cast("long")).otherwise(F.col("views"))
    snapshots.withColumn("views", changed).write.parquet(str(tmp_path / "snapshots.parquet"))
    again = tracking.forecast_views(spark, str(tmp_path)).collect()
    assert {(r.cohort_id, r.video_id): round(r.predicted_views, 6) for r in again} == {k: round(r.predicted_views, 6) for k, r in got.items()}


def test_nothing_to_learn_from(spark, data_dir, tmp_path):
    first = tables.snapshots(spark, os.path.join(data_dir, "sf0.001")).where(F.col("timepoint") == "hour_1")
    first.write.parquet(str(tmp_path / "snapshots.parquet"))
    rows = tracking.forecast_views(spark, str(tmp_path)).collect()
    assert rows and all(r.predicted_views is None and r.actual_views is None for r in rows)
