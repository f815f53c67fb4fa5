"""Which fields raw payloads have: a walk through nested JSON of any depth, one level after the other.

Each payload keeps the values of its current level and the (path, type) pairs seen so far in its own row, so no level
shuffles anything. Only the pairs are exploded at the end and counted, which Spark adds up before its one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipmetrics.functions import payload as J

_LEVEL = "array<struct<path string, value variant>>"


def json_type(v: Column) -> Column:
    """object, array, string, number, boolean or null."""
    kind = J.kind(v)
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number"))


def _inside(node: Column) -> Column:
    """The members of an object or the elements of an array, with their paths."""
    path, value = node["path"], node["value"]
    members = F.transform(F.map_entries(J.get(value, "$", "map<string,variant>")), lambda m: F.struct(
        F.when(path == "", m["key"]).otherwise(F.concat(path, F.lit("."), m["key"])).alias("path"), m["value"].alias("value")))
    elements = F.transform(J.elements(value, "$"), lambda e: F.struct(F.concat(path, F.lit("[]")).alias("path"), e.alias("value")))
    return F.coalesce(members, elements, F.array().cast(_LEVEL))


def payload_coverage(rows: DataFrame, payload: str = "payload", seen_at: str = "fetched_at") -> DataFrame:
    """One row per (path, type) found in any payload that is a JSON object: payloads, share, first_seen, last_seen.

    A member adds its name to the path and an array element adds ``[]``. A pair counts once per payload."""
    top = F.struct(F.lit("").alias("path"), J.parse(F.col(payload)).alias("value")).alias("top")
    state = rows.select(F.col(seen_at).alias("at"), top).where(J.is_object(F.col("top.value"))).select(
        "at", F.array().cast("array<struct<path string, type string>>").alias("pairs"), _inside(F.col("top")).alias("level")).persist()
    usable = state.count()
    while True:
        deeper = F.flatten(F.transform("level", _inside))
        found = F.transform(F.col("level"), lambda n: F.struct(n["path"].alias("path"), json_type(n["value"]).alias("type")))
        below = state.select("at", F.array_union("pairs", found).alias("pairs"), deeper.alias("level")).persist()
        most = below.agg(F.max(F.size("level"))).first()[0]
        state.unpersist()
        state = below
        if not most:
            break
    pairs = state.select("at", F.explode("pairs").alias("pair"))
    return pairs.groupBy("pair.path", "pair.type").agg(
        F.count("*").alias("payloads"), (F.count("*") / F.lit(usable)).alias("share"), F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))
