"""Datasets of training runs: every run is kept, and counts only once it is complete.

A run's rows lie in a folder of its own, by split. Its record is written last, so readers never see a run that is
still being written or that failed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmetrics.session import path_exists


def write_dataset(rows: DataFrame, store: str, run_id: str) -> DataFrame:
    """Store ``rows`` (with a column ``split``) as a run, and return its record: run_id, split, rows."""
    spark, path = rows.sparkSession, os.path.join(store, "rows", run_id)
    rows.write.partitionBy("split").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    record = stored.groupBy("split").agg(F.count("*").alias("rows")).select(F.lit(run_id).alias("run_id"), "split", "rows")
    record.write.parquet(os.path.join(store, "runs", run_id))
    return record


def dataset_runs(spark: SparkSession, store: str) -> DataFrame:
    """The complete runs of a store with their rows in each split."""
    if not path_exists(spark, os.path.join(store, "runs")):
        return spark.createDataFrame([], "run_id string, split string, rows long")
    return spark.read.schema("run_id string, split string, rows long").parquet(os.path.join(store, "runs", "*"))


def read_dataset(spark: SparkSession, store: str, run_id: str | None = None) -> DataFrame:
    """The rows of a run, by default of the latest (greatest id). Filters on ``split`` choose its folders."""
    runs = dataset_runs(spark, store)
    if run_id is not None:
        runs = runs.where(F.col("run_id") == run_id)
    found = runs.agg(F.max("run_id")).first()[0]
    if found is None:
        raise FileNotFoundError(f"no complete run {run_id or ''} in {store}")
    return spark.read.parquet(os.path.join(store, "rows", found))
