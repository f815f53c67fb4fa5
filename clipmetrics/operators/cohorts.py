"""Cohorts of tracked videos: selection, collection, progress and series checks.

A cohort is started from one trending pass (the newest videos among its
first items), then re-collected at hour_1, hour_6, hour_24 and hour_48 from
raw observations. Manifests, snapshots and the collection log are tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipmetrics.functions import payload as J
from clipmetrics.functions.quantiles import percentiles
from clipmetrics.operators import ingest as I
from clipmetrics.operators.series import (SCHEDULE, SERIES_KEYS, one_per_timepoint, timepoint_ordinal,
                                          velocity_series)

COLLECTION_WINDOW_HOURS = 1


def trending_candidates(elements: DataFrame, count: int = 100, pool_factor: int = 2) -> DataFrame:
    """Per trending pass (fetched_at): the ``count`` newest videos among its
    first ``pool_factor * count`` items. Items without a usable createTime and
    later repeats of an id are dropped; ties go to the earlier position."""
    o = F.col("item")
    items = (elements.where((F.col("kind") == "trending") & (F.col("array") == "itemList")
                            & (F.col("position") < pool_factor * count))
             .select("fetched_at", "position", J.as_text(J.get(o, "$.id")).alias("video_id"),
                     J.epoch_seconds(J.get(o, "$.createTime")).alias("upload_timestamp"), "item")
             .where(F.col("video_id").isNotNull() & F.col("upload_timestamp").isNotNull()))
    first = (items.groupBy("fetched_at", "video_id")
             .agg(F.min_by(F.struct("position", "upload_timestamp", "item"), "position").alias("s"))
             .select("fetched_at", "video_id", F.col("s.position").alias("feed_position"),
                     F.col("s.upload_timestamp").alias("upload_timestamp"), F.col("s.item").alias("item")))
    w = Window.partitionBy("fetched_at").orderBy(F.col("upload_timestamp").desc(), F.col("feed_position"))
    ranked = first.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= count)


def cohort_id_of(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd_HHmmss")


def members(cohorts: DataFrame) -> DataFrame:
    """One row per (cohort, distinct video): first position and occurrences."""
    exploded = cohorts.select("cohort_id", F.size("collections").alias("collections_logged"),
                              F.posexplode("video_ids").alias("pos", "video_id")).where(F.col("video_id").isNotNull())
    return exploded.groupBy("cohort_id", "video_id").agg(
        F.min("pos").cast("int").alias("position"), F.count(F.lit(1)).cast("int").alias("occurrences"),
        F.first("collections_logged").cast("int").alias("collections_logged"))


def collection_log(cohorts: DataFrame) -> DataFrame:
    return cohorts.select("cohort_id", F.explode("collections").alias("c")).select(
        "cohort_id", "c.timepoint", "c.collected_at", "c.count")


def _holds(tp: str) -> Column:
    return F.exists("collections", lambda c: c["timepoint"] == F.lit(tp))


def status(cohorts: DataFrame) -> DataFrame:
    """Members, timepoints held, number done and the next step per cohort."""
    held = [_holds(tp) for tp in SCHEDULE]
    done = sum(F.when(h, 1).otherwise(0) for h in held)
    nxt = F.coalesce(*[F.when(~h, F.lit(tp)) for tp, h in zip(SCHEDULE, held)], F.lit("export"))
    return cohorts.select(
        "cohort_id", F.size(F.array_distinct(F.filter("video_ids", lambda x: x.isNotNull()))).cast("bigint").alias("videos"),
        *[h.alias(f"has_{tp}") for tp, h in zip(SCHEDULE, held)],
        done.cast("int").alias("done"), nxt.alias("next_step"))


def pending(cohorts: DataFrame) -> DataFrame:
    """Timepoints still to collect after hour_0, the next one, and the active
    cohort: the greatest id without hour_48 (none if all have it)."""
    later = F.array(*[F.lit(t) for t in SCHEDULE[1:]])
    todo = F.filter(later, lambda t: ~F.exists("collections", lambda c: c["timepoint"] == t))
    active = cohorts.where(~_holds("hour_48")).agg(F.max("cohort_id")).first()[0]
    return cohorts.select("cohort_id", todo.alias("pending"), F.try_element_at(todo, F.lit(1)).alias("next_timepoint"),
                          F.coalesce(F.col("cohort_id") == F.lit(active), F.lit(False)).alias("is_active"))


def collect(cohorts: DataFrame, observations: DataFrame,
            window_hours: int = COLLECTION_WINDOW_HOURS) -> DataFrame:
    """Each cohort's snapshot at every logged collection, from the latest
    usable observation of each member fetched in [collected_at, +1 hour).

    Observations and collection slots are matched on (video_id, hour
    bucket): each slot is expanded to the buckets its window touches, so a
    video observed many times meets only the slots near each fetch.
    Returns (cohort_id, timepoint, video_id, fetched_at, obs_id, payload).
    """
    m = members(cohorts).select("cohort_id", "video_id")
    slots = collection_log(cohorts).select("cohort_id", "timepoint", "collected_at")
    span = window_hours * 3600

    def bucket(ts: Column) -> Column:
        return F.floor(F.unix_seconds(ts) / 3600)
    targets = (m.join(slots, "cohort_id")
               .select("*", F.explode(F.sequence(bucket(F.col("collected_at")),
                                                bucket(F.col("collected_at") + F.expr(f"INTERVAL {span} SECONDS")))).alias("hb")))
    o = J.parse(F.col("payload"))
    usable = (observations.select("obs_id", "video_id", "fetched_at", "payload", o.alias("o"))
              .where(J.is_object(F.col("o")) & (J.as_text(J.get(F.col("o"), "$.id")) == F.col("video_id")))
              .select("obs_id", "video_id", "fetched_at", "payload", bucket(F.col("fetched_at")).alias("hb")))
    end = F.col("collected_at") + F.expr(f"INTERVAL {span} SECONDS")
    matched = targets.join(usable, ["video_id", "hb"]).where(
        (F.col("fetched_at") >= F.col("collected_at")) & (F.col("fetched_at") < end))
    best = matched.groupBy("cohort_id", "timepoint", "video_id").agg(
        F.max_by(F.struct("fetched_at", "obs_id", "payload"), F.struct("fetched_at", "obs_id")).alias("s"))
    return best.select("cohort_id", "timepoint", "video_id", "s.fetched_at", "s.obs_id", "s.payload")


def flatten_collected(chosen: DataFrame) -> DataFrame:
    """The 41 snapshot fields of each chosen observation, keyed by cohort and timepoint."""
    o = J.parse(F.col("payload"))
    flat = chosen.select("cohort_id", "timepoint", "fetched_at", o.alias("o")).select(
        "cohort_id", "timepoint", *I.flatten_video(F.col("o"), F.col("fetched_at")))
    return flat


def missing_members(cohorts: DataFrame, chosen: DataFrame) -> DataFrame:
    """(cohort, timepoint, video) slots with no usable observation."""
    slots = members(cohorts).select("cohort_id", "video_id").join(
        collection_log(cohorts).select("cohort_id", "timepoint"), "cohort_id")
    return slots.join(chosen.select("cohort_id", "timepoint", "video_id"),
                      ["cohort_id", "timepoint", "video_id"], "left_anti")


def attach_comment_stats(snapshots: DataFrame, stats: DataFrame, always: bool = False) -> DataFrame:
    """Comment statistics on hour_48 rows (every row after hour_0 when
    ``always``); neutral values on other later rows; nulls at hour_0."""
    s = stats.select("video_id", "top_comment_text", "top_comment_likes", "avg_comment_likes",
                     "comments_sampled")
    j = snapshots.join(s, "video_id", "left")
    tp = F.col("timepoint")
    gets = (tp != "hour_0") if always else (tp == "hour_48")
    has = F.col("comments_sampled").isNotNull()

    def pick(c, neutral):
        return (F.when(tp == "hour_0", F.lit(None)).when(gets & has, F.col(c))
                .otherwise(F.lit(neutral)))
    return j.select(*[c for c in snapshots.columns],
                    pick("top_comment_text", None).cast("string").alias("top_comment_text"),
                    pick("top_comment_likes", 0).cast("bigint").alias("top_comment_likes"),
                    pick("avg_comment_likes", 0.0).cast("double").alias("avg_comment_likes"),
                    pick("comments_sampled", 0).cast("bigint").alias("comments_sampled"))


# ---------------------------------------------------------------------------
# Stored series.

def series_summary(snapshots: DataFrame) -> DataFrame:
    per_video = snapshots.groupBy("cohort_id", "video_id").agg(
        F.count_distinct(F.when(F.col("timepoint").isin(*SCHEDULE), F.col("timepoint"))).alias("tps"),
        F.count(F.lit(1)).alias("rows"))
    return per_video.groupBy("cohort_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_if(F.col("tps") == len(SCHEDULE)).alias("complete_videos"),
        F.sum("rows").alias("rows"))


def combine(snapshots: DataFrame) -> DataFrame:
    per_video = snapshots.groupBy("video_id").agg(F.count_distinct("cohort_id").alias("c"),
                                                  F.count(F.lit(1)).alias("rows"))
    videos = per_video.agg(F.count(F.lit(1)).alias("videos"), F.sum("rows").alias("rows"),
                           F.count_if(F.col("c") >= 2).alias("multi_cohort_videos"))
    cohorts = snapshots.agg(F.count_distinct("cohort_id").alias("cohorts"))
    c = cohorts.first()[0]
    return videos.select(F.lit(c).cast("bigint").alias("cohorts"), "videos",
                         F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "multi_cohort_videos")


HORIZON_FEATURES = ["views", "likes", "engagement_rate", "views_velocity", "creator_follower_count",
                    "creator_verified", "video_duration"]


def horizon_pairs(snapshots: DataFrame, early: str = "hour_1", late: str = "hour_24") -> DataFrame:
    """Early-timepoint features of each video joined by key to its late views."""
    s = velocity_series(snapshots)
    e = s.where(F.col("timepoint") == early).select(*SERIES_KEYS, *HORIZON_FEATURES)
    lt = s.where(F.col("timepoint") == late).select(*SERIES_KEYS, F.col("views").alias("views_24"))
    return e.join(lt, SERIES_KEYS)


def series_quality(snapshots: DataFrame) -> DataFrame:
    """Per video: falling views, timepoints its cohort has but it lacks,
    unknown upload time, and ages that disagree with the timestamps."""
    from clipmetrics.operators.series import one_per_timepoint
    s = one_per_timepoint(snapshots)
    w = Window.partitionBy(*SERIES_KEYS).orderBy(timepoint_ordinal().asc_nulls_last(), "timepoint")
    s = s.withColumn("_prev", F.lag("views").over(w))
    age = (F.unix_micros("collection_timestamp") / 1e6 - F.col("upload_timestamp")) / 3600.0
    known = (F.col("upload_timestamp") != 0) & F.col("upload_timestamp").isNotNull() & F.col("hours_since_upload").isNotNull()
    per_video = s.groupBy(*SERIES_KEYS).agg(
        F.coalesce(F.bool_or(F.col("views") < F.col("_prev")), F.lit(False)).alias("falling_views"),
        F.collect_set("timepoint").alias("_tps"),
        F.coalesce(F.bool_or((F.col("upload_timestamp") == 0) | F.col("hours_since_upload").isNull()),
                   F.lit(False)).alias("missing_upload"),
        F.coalesce(F.bool_or(known & (F.abs(F.col("hours_since_upload") - age) > 0.01)),
                   F.lit(False)).alias("age_mismatch"))
    # The timepoints a cohort holds: at most a handful of labels per cohort.
    cohort_tps = s.groupBy("cohort_id").agg(F.collect_set("timepoint").alias("_all"))
    return per_video.join(cohort_tps, "cohort_id").select(
        *SERIES_KEYS, "falling_views",
        F.size(F.array_except("_all", "_tps")).cast("int").alias("missing_timepoints"),
        "missing_upload", "age_mismatch")


def series_growth(snapshots: DataFrame) -> DataFrame:
    s = velocity_series(snapshots)
    order = F.struct(F.col("hours_since_upload").isNull(), F.col("hours_since_upload"),
                     F.coalesce(timepoint_ordinal(), F.lit(99)))
    g = s.groupBy(*SERIES_KEYS).agg(
        F.min_by("views", order).alias("first_views"), F.max_by("views", order).alias("last_views"),
        F.count_distinct("timepoint").cast("int").alias("snapshots"),
        F.max("views_velocity").alias("max_views_velocity"),
        F.avg("engagement_rate").alias("mean_engagement_rate"))
    return g.select(*SERIES_KEYS, "first_views", "last_views",
                    (F.col("last_views") - F.col("first_views")).alias("views_gained"),
                    "snapshots", "max_views_velocity", "mean_engagement_rate")


# Cohort reports.

def _wide(long: DataFrame, keys: list[str], names: dict[float, str]) -> DataFrame:
    """Long (keys..., p, value) percentiles to one column per fraction."""
    return long.groupBy(*keys).agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in names.items()])


def timepoint_curve(snapshots: DataFrame) -> DataFrame:
    """Per cohort and scheduled timepoint: members seen, quartiles of views,
    mean and median engagement rate, from one row per (video, timepoint).

    Quartiles are exact and interpolated; a cohort holding a third of all
    rows is handled by the bracketed percentile path, never by one buffer.
    """
    keys = ["cohort_id", "timepoint"]
    # Read by three aggregates and two size checks: kept once, spilling to disk.
    s = one_per_timepoint(snapshots).where(F.col("timepoint").isin(*SCHEDULE)).select(
        *keys, "views", "engagement_rate").persist(StorageLevel.MEMORY_AND_DISK)
    base = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("videos"),
                                F.avg("engagement_rate").alias("mean_engagement_rate"))
    views = _wide(percentiles(s, "views", [0.25, 0.5, 0.75], keys), keys,
                  {0.25: "views_p25", 0.5: "views_median", 0.75: "views_p75"})
    rate = _wide(percentiles(s, "engagement_rate", [0.5], keys), keys, {0.5: "median_engagement_rate"})
    return base.join(views, keys, "left").join(rate, keys, "left").select(
        *keys, timepoint_ordinal().alias("timepoint_order"), "videos", "views_p25", "views_median",
        "views_p75", "mean_engagement_rate", "median_engagement_rate")


def creator_growth(snapshots: DataFrame, early: str = "hour_1", late: str = "hour_24") -> DataFrame:
    """Per creator: tracked series and videos, and how views grew between two
    timepoints over the series that have both.

    A series is one video in one cohort; its creator is the last non-empty
    username along the schedule (null when never known, kept as its own
    group). The gain is late minus early views; a series stalls when the
    gain is not positive. Median gain is exact and interpolated.
    """
    s = one_per_timepoint(snapshots)
    name = F.nullif(F.col("creator_username"), F.lit(""))
    per_series = s.groupBy(*SERIES_KEYS).agg(
        F.max(F.struct(name.isNotNull().alias("k"), timepoint_ordinal().alias("o"),
                       name.alias("n")))["n"].alias("creator_username"),
        F.max(F.when(F.col("timepoint") == early, F.col("views"))).alias("_e"),
        F.max(F.when(F.col("timepoint") == late, F.col("views"))).alias("_l"))
    gain = F.when(F.col("_e").isNotNull() & F.col("_l").isNotNull(), F.col("_l") - F.col("_e"))
    per_series = per_series.select("creator_username", "video_id", gain.alias("view_gain")).persist(
        StorageLevel.MEMORY_AND_DISK)
    base = per_series.groupBy("creator_username").agg(
        F.count(F.lit(1)).alias("tracked_series"),
        F.count_distinct("video_id").alias("videos"),
        F.count("view_gain").alias("paired_series"),
        F.avg("view_gain").alias("mean_view_gain"),
        F.try_divide(F.count_if(F.col("view_gain") <= 0), F.count("view_gain")).alias("stalled_share"))
    med = _wide(percentiles(per_series, "view_gain", [0.5], ["creator_username"]),
                ["creator_username"], {0.5: "median_view_gain"})
    # The null creator is a group of its own, so the join must match nulls.
    joined = base.join(med, base["creator_username"].eqNullSafe(med["creator_username"]), "left")
    return joined.select(base["creator_username"], "tracked_series", "videos", "paired_series",
                         "median_view_gain", "mean_view_gain", "stalled_share")
