"""Arrival order: the greatest event time received before each row.

Rows of a feed arrive in ``received_at`` order, and a row is late when its
``fetched_at`` lags the greatest ``fetched_at`` received before it by more
than an allowed delay. That running maximum is a prefix scan over the
arrival order, computed here without moving all rows into one task:

1. range-partition the rows by arrival time (equal times share a partition);
2. inside each partition, a window takes the running maximum over rows
   received strictly earlier;
3. each partition's overall maximum is carried into every later partition
   through a table with one row per partition, which is broadcast.

The same function serves batch jobs (over a whole table) and each
micro-batch of a stream (with the maximum of earlier batches as ``carry``),
so stream and batch apply one rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows may hold long payloads, so the parts of a scan are sized by bytes: of their texts, and so many for each row besides.
SCAN_PARTITION_BYTES = 64 << 20
ROW_BYTES = 64


def table_bytes(df: DataFrame) -> int:
    """About how many bytes the rows take."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    return df.agg(F.sum(sum(texts, F.lit(ROW_BYTES)).cast("long"))).first()[0] or 0


def _scan_partitions(df: DataFrame) -> int:
    return max(1, -(-table_bytes(df) // SCAN_PARTITION_BYTES))


def greatest_before(df: DataFrame, arrival: str = "received_at", event: str = "fetched_at",
                    carry: dt.datetime | None = None, partitions: int | None = None,
                    out: str = "greatest_before") -> DataFrame:
    """Add ``out``: the greatest ``event`` among rows whose ``arrival`` is
    strictly earlier, and ``carry`` (the greatest event of earlier input);
    null when there is neither."""
    if partitions is None:
        partitions = _scan_partitions(df)
    us = F.unix_micros(F.col(arrival))
    ranged = df.repartitionByRange(partitions, F.col(arrival)).select(
        "*", F.spark_partition_id().alias("_scan_part"), us.alias("_arrival_us"))
    # Within a partition: rows received strictly earlier. The window gathers each partition's rows again; with the number
    # given, they are not crowded into the session's shuffle partitions.
    w = Window.partitionBy("_scan_part").orderBy("_arrival_us").rangeBetween(Window.unboundedPreceding, -1)
    local = ranged.repartition(partitions, "_scan_part").select("*", F.max(event).over(w).alias("_local_max"))
    # Across partitions: the greatest event of every earlier partition.
    per_part = ranged.groupBy("_scan_part").agg(F.max(event).alias("_part_max"))
    earlier = Window.orderBy("_scan_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_part.select("_scan_part", F.max("_part_max").over(earlier).alias("_prefix_max"))
    joined = local.join(F.broadcast(prefix), "_scan_part", "left")
    parts = [F.col("_local_max"), F.col("_prefix_max")]
    if carry is not None:
        parts.append(F.lit(carry).cast("timestamp"))
    return joined.select(*df.columns, F.greatest(*parts).alias(out))


def on_time(df: DataFrame, lateness_hours: float = 48.0, arrival: str = "received_at",
            event: str = "fetched_at", carry: dt.datetime | None = None) -> DataFrame:
    """Add ``on_time``: true unless ``event`` is more than ``lateness_hours``
    behind the greatest event received before the row."""
    g = greatest_before(df, arrival, event, carry)
    limit = F.col("greatest_before") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                          F.lit(float(lateness_hours) * 3600))
    ok = F.col("greatest_before").isNull() | (F.col(event) >= limit)
    return g.select(*df.columns, ok.alias("on_time"))
