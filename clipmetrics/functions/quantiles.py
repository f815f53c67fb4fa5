"""Exact, linearly interpolated percentiles that scale.

The value at fraction p is interpolated between the sorted values at 0-based
ranks floor((n-1)p) and the next one, as pandas and DuckDB's quantile_cont do.

Every size takes the same path, and no task needs a whole group:

1. equal values of a group are counted, so ties are one row;
2. approximate quantiles just below and above each wanted fraction cut a
   group's values into cells, and exact counts tell which cell holds a rank;
3. only the values of those cells are put in order.

The cells need not be accurate for the result to be exact, only for the last
step to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 100_000


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` that also matches nulls."""
    renamed = right.withColumnsRenamed({k: f"_right_{i}" for i, k in enumerate(keys)})
    same = [left[k].eqNullSafe(renamed[f"_right_{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, same).drop(*[f"_right_{i}" for i in range(len(keys))])


def percentiles(df: DataFrame, value: str, ps: list[float], groups: list[str] | None = None,
                accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Long table (groups..., p, value) of exact interpolated percentiles of
    the non-null values of ``value``, for each fraction p in ``ps``. A null
    group is a group; groups with no non-null value give no rows."""
    if not groups:
        return percentiles(df.withColumn("_every", F.lit(0)), value, ps, ["_every"], accuracy).drop("_every")
    data = df.select(*groups, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    counted = data.groupBy(*groups, "_x").agg(F.count(F.lit(1)).alias("_n"))
    margin = 3.0 / accuracy
    cuts = sorted({min(max(p + d, 0.0), 1.0) for p in ps for d in (-margin, margin)})
    bounds = data.groupBy(*groups).agg(F.percentile_approx("_x", cuts, accuracy).alias("_cuts"),
                                       F.count(F.lit(1)).alias("_all"))
    celled = _join(counted, bounds.select(*groups, "_cuts"), groups).select(
        *groups, "_x", "_n", F.size(F.filter("_cuts", lambda c: c < F.col("_x"))).alias("_cell"))
    below = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = celled.groupBy(*groups, "_cell").agg(F.sum("_n").alias("_size")).withColumn(
        "_below", F.coalesce(F.sum("_size").over(below), F.lit(0)))
    rank = (F.col("_all") - 1) * F.col("p")
    wanted = bounds.select(*groups, "_all", F.explode(F.array(*[F.lit(float(p)) for p in ps])).alias("p")).select(
        *groups, "p", (rank - F.floor(rank)).alias("_part"),
        F.explode(F.array(F.floor(rank), F.least(F.floor(rank) + 1, F.col("_all") - 1))).alias("_rank")).distinct()
    placed = _join(cells, wanted, groups).where(
        (F.col("_rank") >= F.col("_below")) & (F.col("_rank") < F.col("_below") + F.col("_size")))
    ranks = placed.groupBy(*groups, "_cell", "_below").agg(F.collect_list(F.struct("p", "_part", "_rank")).alias("_ranks"))
    up_to = Window.partitionBy(*groups, "_cell").orderBy("_x")
    ordered = _join(celled, ranks, groups + ["_cell"]).withColumn("_end", F.col("_below") + F.sum("_n").over(up_to))
    hits = ordered.select(*groups, "_x", F.explode(F.filter(
        "_ranks", lambda r: (r["_rank"] < F.col("_end")) & (r["_rank"] >= F.col("_end") - F.col("_n")))).alias("_r"))
    low, high = F.min("_x"), F.max("_x")
    return hits.groupBy(*groups, F.col("_r.p").alias("p"), F.col("_r._part").alias("_part")).agg(
        (low + (high - low) * F.first("_r._part")).alias("value")).select(*groups, "p", "value")


def percentile_values(df: DataFrame, value: str, ps: list[float], **kw) -> list[float | None]:
    """Ungrouped percentiles as plain numbers, in the order of ``ps``."""
    rows = {r["p"]: r["value"] for r in percentiles(df, value, ps, **kw).collect()}
    return [rows.get(float(p)) for p in ps]
