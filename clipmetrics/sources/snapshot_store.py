"""A store of collected snapshots in which one cohort's timepoint is replaced as a whole.

Every collection writes its rows into a folder of its own and then a record of the timepoints that it replaces, with
how many rows each has. Readers take a timepoint's rows from the last collection that has it on record. So a timepoint
that lost all its rows is gone for readers too, a collection counts only once it is complete, and earlier ones stay
readable. Nothing that is stored is ever deleted or overwritten.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIT = ["cohort_id", "timepoint"]


def new_run_id() -> str:
    """An id that sorts after all earlier ones."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def stack_timepoints(frames: dict[str, DataFrame]) -> DataFrame:
    """Separate snapshots as one table with a ``timepoint`` column; columns that some lack, as hour_0 lacks those of
    comments, are null there."""
    named = [df.withColumn("timepoint", F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def write_snapshots(rows: DataFrame, units: DataFrame, store: str) -> DataFrame:
    """Replace the timepoints ``units`` (cohort_id, timepoint, collected_at) by ``rows``, and return their record.

    Rows of other timepoints are an error of the caller's and are never read.
    """
    spark, run = rows.sparkSession, f"run={new_run_id()}"
    rows_path, units_path = os.path.join(store, "rows", run), os.path.join(store, "units", run)
    rows.repartition(*UNIT).write.partitionBy(*UNIT).parquet(rows_path)
    # A file without rows keeps the columns of a collection that found nothing; no timepoint on record points to it.
    nothing = spark.createDataFrame([], T.StructType([f for f in rows.schema if f.name not in UNIT]))
    nothing.write.parquet(os.path.join(rows_path, "cohort_id=none", "timepoint=none"))
    counts = _read(spark, rows_path).groupBy(*UNIT).agg(F.count("*").alias("count"))
    record = units.select(*UNIT, "collected_at").join(counts, UNIT, "left")
    record.select(*UNIT, "collected_at", F.coalesce("count", F.lit(0).cast("long")).alias("count")).write.parquet(units_path)
    return spark.read.parquet(units_path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Rows with every column that any collection has. Folder names are text, even if they look like numbers."""
    found = spark.read.option("mergeSchema", True).parquet(path).schema
    return spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) if f.name in [*UNIT, "run"] else f for f in found])).parquet(path)


def read_snapshots(spark: SparkSession, store: str, cohorts: list[str] | None = None, timepoints: list[str] | None = None) -> DataFrame:
    """The current rows of all cohorts and timepoints, or of those named; only their folders are read."""
    units, rows = _read(spark, os.path.join(store, "units")), _read(spark, os.path.join(store, "rows"))
    for column, wanted in zip(UNIT, (cohorts, timepoints)):
        if wanted is not None:
            units, rows = units.where(F.col(column).isin(*wanted)), rows.where(F.col(column).isin(*wanted))
    current = units.groupBy(*UNIT).agg(F.max("run").alias("run"))
    return rows.join(current, [*UNIT, "run"]).drop("run")


def read_collections(spark: SparkSession, store: str) -> DataFrame:
    """When each timepoint was last collected, and how many rows it has; 0 if none."""
    units = _read(spark, os.path.join(store, "units"))
    last = units.groupBy(*UNIT).agg(F.max(F.struct("run", "collected_at", "count")).alias("last"))
    return last.select(*UNIT, "last.collected_at", "last.count")
