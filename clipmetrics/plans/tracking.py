"""Jobs over tracked cohorts: stored snapshots, manifests and raw observations.

Each job takes the session and the folder that holds the input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmetrics.operators import cohorts as C
from clipmetrics.operators import ingest as I
from clipmetrics.operators import relations as R
from clipmetrics.operators import series as S
from clipmetrics.session import new_work_dir, use_utc
from clipmetrics.sources import snapshot_store, tables


def cohort_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every cohort's snapshots as one long series with growth velocities.

    Writes the 46-column CSV export (comment statistics left out) and returns
    the key and velocity columns of every row.
    """
    use_utc(spark)
    series = S.velocity_series(tables.snapshots(spark, root)).persist()
    S.export_timeseries(series, out or os.path.join(new_work_dir(spark, "export"), "timeseries"))
    return series.select("cohort_id", "video_id", "timepoint", "hours_since_upload", "views",
                         "views_velocity", "likes_velocity", "views_growth_pct")


def fastest_growing_videos(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Which tracked videos are gaining views fastest: top snapshot rows by
    view velocity."""
    use_utc(spark)
    return S.top_by_velocity(S.velocity_series(tables.snapshots(spark, root)), k)


def _trending_elements(spark: SparkSession, root: str) -> DataFrame:
    parsed = I.parse_bodies(tables.responses(spark, root).where(F.col("kind") == "trending"))
    return I.feed_elements(parsed)


def cohort_candidates(spark: SparkSession, root: str, count: int = 100) -> DataFrame:
    """For every recorded trending pass, the cohort it would start."""
    use_utc(spark)
    c = C.trending_candidates(_trending_elements(spark, root), count)
    return c.select("fetched_at", "video_id", "rank", "feed_position", "upload_timestamp")


def cohort_init(spark: SparkSession, root: str, as_of=None, count: int = 100,
                out: str | None = None) -> DataFrame:
    """Start a cohort from the latest trending pass at or before ``as_of``
    (default: the latest pass); no rows, and nothing written, if that pass
    has no video to track. Writes the manifest, the hour_0 snapshot and
    the collection log under ``out``; returns the selected videos."""
    use_utc(spark)
    elements = _trending_elements(spark, root).persist()
    passes = tables.responses(spark, root).where(F.col("kind") == "trending").select("fetched_at")
    if as_of is not None:
        passes = passes.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp"))
    latest = passes.agg(F.max("fetched_at")).first()[0]
    as_of = as_of if as_of is not None else latest
    cohort_id = F.date_format(F.lit(as_of).cast("timestamp"), "yyyyMMdd_HHmmss")
    if latest is None:
        return spark.createDataFrame([], "cohort_id string, video_id string, feed_position int, "
                                         "upload_timestamp bigint, rank int")
    chosen = C.trending_candidates(elements.where(F.col("fetched_at") == F.lit(latest)), count).persist()
    if chosen.isEmpty():
        return chosen.select(cohort_id.alias("cohort_id"), "video_id", "feed_position", "upload_timestamp", "rank")
    out = out or new_work_dir(spark, "cohorts")
    snap = chosen.select(cohort_id.alias("cohort_id"), F.lit("hour_0").alias("timepoint"),
                         *I.flatten_video(F.col("item"), F.col("fetched_at")))
    unit = spark.range(1).select(cohort_id.alias("cohort_id"), F.lit("hour_0").alias("timepoint"),
                                 F.lit(latest).cast("timestamp").alias("collected_at"))
    snapshot_store.write_snapshots(snap, unit, os.path.join(out, "snapshots"))
    n = chosen.count()
    manifest = chosen.groupBy().agg(F.sort_array(F.collect_list(F.struct("rank", "video_id"))).alias("m")).select(
        cohort_id.alias("cohort_id"), F.lit(as_of).cast("timestamp").alias("created_at"),
        F.transform("m", lambda x: x["video_id"]).alias("video_ids"),
        F.array(F.struct(F.lit("hour_0").alias("timepoint"), F.lit(latest).cast("timestamp").alias("collected_at"),
                         F.lit(n).cast("bigint").alias("count"))).alias("collections"))
    manifest.write.mode("append").parquet(os.path.join(out, "cohorts"))
    return chosen.select(cohort_id.alias("cohort_id"), "video_id", "feed_position", "upload_timestamp", "rank")


def cohort_collect(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build every cohort's snapshots at each logged collection from raw
    observations. Writes them to the snapshot store under ``out``, which
    replaces each collected timepoint, also by no rows, and logs its row
    count; the members found missing are written beside it."""
    use_utc(spark)
    cohorts = tables.cohorts(spark, root)
    chosen = C.collect(cohorts, tables.observations(spark, root)).persist()
    out = out or new_work_dir(spark, "collect")
    flat = C.flatten_collected(chosen)
    snapshot_store.write_snapshots(flat, C.collection_log(cohorts), os.path.join(out, "snapshots"))
    C.missing_members(cohorts, chosen).write.mode("overwrite").parquet(os.path.join(out, "missing"))
    return flat.select("cohort_id", "timepoint", "video_id", "collection_timestamp", "views", "likes",
                       "comments_count", "shares", "saves")


def track_cohorts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One time series over every cohort: collect all logged timepoints from
    raw observations into the snapshot store, read it back, and put the
    snapshots already stored before them. The series with velocities is
    written as CSV in the export column order."""
    out = out or new_work_dir(spark, "track")
    cohort_collect(spark, root, out)
    collected = snapshot_store.read_snapshots(spark, os.path.join(out, "snapshots"))
    series = S.with_velocity(S.merge_sources({"stored": tables.snapshots(spark, root), "collected": collected})).persist()
    S.export_timeseries(series, os.path.join(out, "timeseries"))
    return series.select("cohort_id", "video_id", "timepoint", "source", "hours_since_upload", "views", "likes",
                         "views_velocity", "likes_velocity")


def cohort_status(spark: SparkSession, root: str) -> DataFrame:
    """Progress of every cohort."""
    return C.status(tables.cohorts(spark, root))


def pending_timepoints(spark: SparkSession, root: str) -> DataFrame:
    """Timepoints each cohort still has to collect and the active cohort."""
    return C.pending(tables.cohorts(spark, root))


def cohort_members(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Manifests as a membership table; the collection log is written."""
    use_utc(spark)
    cohorts = tables.cohorts(spark, root)
    C.collection_log(cohorts).write.mode("overwrite").parquet(
        out or os.path.join(new_work_dir(spark, "members"), "collections"))
    return C.members(cohorts)


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: tracked videos, complete videos and stored rows."""
    return C.series_summary(tables.snapshots(spark, root))


def combine_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cohorts, videos and rows over all series."""
    return C.combine(tables.snapshots(spark, root))


def horizon_pairs(spark: SparkSession, root: str) -> DataFrame:
    """hour_1 signals of each video joined by key to its hour_24 views."""
    use_utc(spark)
    return C.horizon_pairs(tables.snapshots(spark, root))


def series_quality(spark: SparkSession, root: str) -> DataFrame:
    """Flags for falling views, missing timepoints, unknown upload and age mismatch."""
    use_utc(spark)
    return C.series_quality(tables.snapshots(spark, root))


def video_series_growth(spark: SparkSession, root: str) -> DataFrame:
    """First and last views, gain, snapshots, peak velocity and mean engagement per video."""
    use_utc(spark)
    return C.series_growth(tables.snapshots(spark, root))


def cohort_timepoint_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort and timepoint: videos, view quartiles and engagement rate."""
    use_utc(spark)
    return C.timepoint_curve(tables.snapshots(spark, root))


def creator_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per creator: tracked series, hour_1 to hour_24 view gain and stalled share."""
    use_utc(spark)
    return C.creator_growth(tables.snapshots(spark, root))


def attach_comment_stats(spark: SparkSession, root: str, always: bool = False) -> DataFrame:
    """Collected snapshots with the comment statistics of each video."""
    use_utc(spark)
    cohorts = tables.cohorts(spark, root)
    chosen = C.collect(cohorts, tables.observations(spark, root))
    stored = tables.responses(spark, root).where(F.col("kind") == "comments")
    stats = R.comment_stats(I.feed_elements(I.parse_bodies(stored)), stored.select(*I.PASS_KEYS))
    return C.attach_comment_stats(chosen.select("cohort_id", "timepoint", "video_id"), stats, always)


# Reference SQL (DuckDB) for the deduplicated series with velocities.
VELOCITY_SERIES_SQL = """
WITH s AS (
  SELECT *, list_position(['hour_0','hour_1','hour_6','hour_24','hour_48'], timepoint) - 1 AS ord,
         row_number() OVER (PARTITION BY cohort_id, video_id, timepoint
                            ORDER BY collection_timestamp NULLS LAST, views NULLS LAST, likes NULLS LAST) AS pick
  FROM snapshots
), d AS (SELECT * FROM s WHERE pick = 1),
v AS (
  SELECT *, hours_since_upload - lag(hours_since_upload) OVER w AS dh,
         lag(views) OVER w AS pv, lag(likes) OVER w AS pl
  FROM d
  WINDOW w AS (PARTITION BY cohort_id, video_id ORDER BY hours_since_upload NULLS LAST, ord NULLS LAST)
)
SELECT *,
  CASE WHEN dh > 0 THEN round_even((views - pv) / dh, 2) ELSE 0.0 END AS views_velocity,
  CASE WHEN dh > 0 THEN round_even((likes - pl) / dh, 2) ELSE 0.0 END AS likes_velocity,
  CASE WHEN dh > 0 AND pv > 0 THEN round_even((views - pv) / pv * 100, 2) ELSE 0.0 END AS views_growth_pct
FROM v
"""

# Reference SQL (DuckDB) of cohort_export's returned rows.
COHORT_EXPORT_SQL = f"""
SELECT cohort_id, video_id, timepoint, hours_since_upload, views,
       views_velocity, likes_velocity, views_growth_pct
FROM ({VELOCITY_SERIES_SQL})
"""

# Reference SQL (DuckDB) of fastest_growing_videos.
FASTEST_GROWING_VIDEOS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY views_velocity DESC NULLS LAST, cohort_id, video_id, ord) AS INTEGER) AS rank,
       cohort_id, video_id, timepoint, views_velocity, views, engagement_rate
FROM ({VELOCITY_SERIES_SQL})
ORDER BY views_velocity DESC NULLS LAST, cohort_id, video_id, ord
LIMIT 20
"""

# Reference SQL (DuckDB) of cohort_status.
COHORT_STATUS_SQL = """
WITH c AS (SELECT *, list_transform(collections, lambda x: x.timepoint) AS tps FROM cohorts)
SELECT cohort_id, len(list_distinct(list_filter(video_ids, lambda x: x IS NOT NULL)))::BIGINT AS videos,
       list_contains(tps, 'hour_0') AS has_hour_0, list_contains(tps, 'hour_1') AS has_hour_1,
       list_contains(tps, 'hour_6') AS has_hour_6, list_contains(tps, 'hour_24') AS has_hour_24,
       list_contains(tps, 'hour_48') AS has_hour_48,
       (list_contains(tps, 'hour_0')::INT + list_contains(tps, 'hour_1')::INT + list_contains(tps, 'hour_6')::INT
        + list_contains(tps, 'hour_24')::INT + list_contains(tps, 'hour_48')::INT)::INT AS done,
       CASE WHEN NOT list_contains(tps, 'hour_0') THEN 'hour_0' WHEN NOT list_contains(tps, 'hour_1') THEN 'hour_1'
            WHEN NOT list_contains(tps, 'hour_6') THEN 'hour_6' WHEN NOT list_contains(tps, 'hour_24') THEN 'hour_24'
            WHEN NOT list_contains(tps, 'hour_48') THEN 'hour_48' ELSE 'export' END AS next_step
FROM c
"""

# Reference SQL (DuckDB) of pending_timepoints.
PENDING_TIMEPOINTS_SQL = """
WITH c AS (SELECT cohort_id, list_transform(collections, lambda x: x.timepoint) AS tps FROM cohorts),
p AS (SELECT cohort_id, tps, list_filter(['hour_1', 'hour_6', 'hour_24', 'hour_48'], lambda t: NOT list_contains(tps, t)) AS pending FROM c),
a AS (SELECT max(cohort_id) AS active FROM c WHERE NOT list_contains(tps, 'hour_48'))
SELECT cohort_id, pending, pending[1] AS next_timepoint, coalesce(cohort_id = active, false) AS is_active FROM p, a
"""

# Reference SQL (DuckDB) of cohort_members.
COHORT_MEMBERS_SQL = """
WITH e AS (SELECT cohort_id, len(collections) AS nc, unnest(video_ids) AS video_id,
                  generate_subscripts(video_ids, 1) - 1 AS pos FROM cohorts)
SELECT cohort_id, video_id, min(pos)::INT AS position, count(*)::INT AS occurrences,
       any_value(nc)::INT AS collections_logged
FROM e WHERE video_id IS NOT NULL GROUP BY cohort_id, video_id
"""

# Reference SQL (DuckDB) of series_summary.
SERIES_SUMMARY_SQL = """
WITH v AS (SELECT cohort_id, video_id,
                  count(DISTINCT timepoint) FILTER (WHERE timepoint IN ('hour_0','hour_1','hour_6','hour_24','hour_48')) AS tps,
                  count(*) AS n FROM snapshots GROUP BY cohort_id, video_id)
SELECT cohort_id, count(*) AS videos, count(*) FILTER (WHERE tps = 5) AS complete_videos, sum(n)::BIGINT AS rows
FROM v GROUP BY cohort_id
"""

# Reference SQL (DuckDB) of combine_cohorts.
COMBINE_COHORTS_SQL = """
WITH v AS (SELECT video_id, count(DISTINCT cohort_id) AS c FROM snapshots GROUP BY video_id)
SELECT (SELECT count(DISTINCT cohort_id) FROM snapshots) AS cohorts, (SELECT count(*) FROM v) AS videos,
       (SELECT count(*) FROM snapshots) AS rows, (SELECT count(*) FROM v WHERE c >= 2) AS multi_cohort_videos
"""

# Reference SQL (DuckDB) of horizon_pairs.
HORIZON_PAIRS_SQL = f"""
WITH s AS ({VELOCITY_SERIES_SQL})
SELECT e.cohort_id, e.video_id, e.views, e.likes, e.engagement_rate, e.views_velocity,
       e.creator_follower_count, e.creator_verified, e.video_duration, l.views AS views_24
FROM s e JOIN s l ON e.cohort_id = l.cohort_id AND e.video_id = l.video_id
WHERE e.timepoint = 'hour_1' AND l.timepoint = 'hour_24'
"""

# Reference SQL (DuckDB) of video_series_growth.
VIDEO_SERIES_GROWTH_SQL = f"""
WITH s AS ({VELOCITY_SERIES_SQL})
SELECT cohort_id, video_id,
       arg_min(views, (hours_since_upload IS NULL, hours_since_upload, coalesce(ord, 99))) AS first_views,
       arg_max(views, (hours_since_upload IS NULL, hours_since_upload, coalesce(ord, 99))) AS last_views,
       arg_max(views, (hours_since_upload IS NULL, hours_since_upload, coalesce(ord, 99)))
         - arg_min(views, (hours_since_upload IS NULL, hours_since_upload, coalesce(ord, 99))) AS views_gained,
       count(DISTINCT timepoint)::INT AS snapshots, max(views_velocity) AS max_views_velocity,
       avg(engagement_rate) AS mean_engagement_rate
FROM s GROUP BY cohort_id, video_id
"""

# One row per (cohort, video, timepoint), the earliest collection, with the
# 0-based schedule position.
_ONE_PER_TIMEPOINT_SQL = """
SELECT *, list_position(['hour_0','hour_1','hour_6','hour_24','hour_48'], timepoint) - 1 AS ord
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY cohort_id, video_id, timepoint
                           ORDER BY collection_timestamp NULLS LAST, views NULLS LAST, likes NULLS LAST) = 1
"""

# Reference SQL (DuckDB) of cohort_timepoint_curve.
COHORT_TIMEPOINT_CURVE_SQL = f"""
WITH s AS ({_ONE_PER_TIMEPOINT_SQL})
SELECT cohort_id, timepoint, ord::INT AS timepoint_order, count(*) AS videos,
       quantile_cont(views, 0.25) AS views_p25, quantile_cont(views, 0.5) AS views_median,
       quantile_cont(views, 0.75) AS views_p75, avg(engagement_rate) AS mean_engagement_rate,
       quantile_cont(engagement_rate, 0.5) AS median_engagement_rate
FROM s WHERE ord IS NOT NULL GROUP BY cohort_id, timepoint, ord
"""

# Reference SQL (DuckDB) of creator_growth.
CREATOR_GROWTH_SQL = f"""
WITH s AS ({_ONE_PER_TIMEPOINT_SQL}),
per AS (
  SELECT cohort_id, video_id,
         arg_max(nullif(creator_username, ''),
                 (nullif(creator_username, '') IS NOT NULL, coalesce(ord, -1), nullif(creator_username, '')))
           AS creator_username,
         max(views) FILTER (WHERE timepoint = 'hour_24') - max(views) FILTER (WHERE timepoint = 'hour_1') AS view_gain
  FROM s GROUP BY cohort_id, video_id
)
SELECT creator_username, count(*) AS tracked_series, count(DISTINCT video_id) AS videos,
       count(view_gain) AS paired_series, quantile_cont(view_gain, 0.5) AS median_view_gain,
       avg(view_gain) AS mean_view_gain,
       CASE WHEN count(view_gain) > 0 THEN count_if(view_gain <= 0) / count(view_gain) END AS stalled_share
FROM per GROUP BY creator_username
"""


# Reference SQL (DuckDB) of series_quality.
SERIES_QUALITY_SQL = """
WITH s AS (
  SELECT *, list_position(['hour_0','hour_1','hour_6','hour_24','hour_48'], timepoint) AS ord
  FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY cohort_id, video_id, timepoint
                             ORDER BY collection_timestamp NULLS LAST, views NULLS LAST, likes NULLS LAST) = 1
), l AS (
  SELECT *, lag(views) OVER (PARTITION BY cohort_id, video_id ORDER BY ord NULLS LAST, timepoint) AS pv FROM s
), c AS (SELECT cohort_id, list(DISTINCT timepoint) AS alltp FROM s GROUP BY cohort_id)
SELECT l.cohort_id, video_id,
       coalesce(bool_or(views < pv), false) AS falling_views,
       len(list_filter(any_value(alltp), lambda t: NOT list_contains(list(timepoint), t)))::INT AS missing_timepoints,
       coalesce(bool_or(upload_timestamp = 0 OR hours_since_upload IS NULL), false) AS missing_upload,
       coalesce(bool_or(upload_timestamp <> 0 AND hours_since_upload IS NOT NULL
                        AND abs(hours_since_upload - (epoch_us(collection_timestamp) / 1e6 - upload_timestamp) / 3600.0) > 0.01), false) AS age_mismatch
FROM l JOIN c USING (cohort_id) GROUP BY l.cohort_id, video_id
"""


def _first_test_cohort(pairs: DataFrame, test_share: float) -> str | None:
    """The first of the last ``test_share`` of distinct cohort ids in text order (rounded down, at least one)."""
    ids = pairs.select("cohort_id").distinct()
    n_test = max(1, int(ids.count() * test_share))
    # Top-k of the ids, merged from per-partition top-k: no full id list on the driver.
    return ids.orderBy(F.col("cohort_id").desc()).limit(n_test).agg(F.min("cohort_id")).first()[0]


def _growth_rows(rows: DataFrame) -> DataFrame:
    """The hour_1 state as a feature vector, and the view gain to hour_24."""
    from pyspark.ml.feature import VectorAssembler

    numbers = rows.withColumn("_verified", F.col("creator_verified").cast("int"))
    feats = ["_verified" if c == "creator_verified" else c for c in C.HORIZON_FEATURES]
    return VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep").transform(
        numbers.withColumn("gain", (F.col("views_24") - F.col("views")).cast("double")))


def _fit_growth(pairs: DataFrame, path: str) -> bool:
    """Fit the growth model on ``pairs`` and save it; False if there are none to learn from.

    Boosted trees with absolute loss fit the median view gain, which keeps the
    few series that stall or reset from dragging every prediction."""
    from pyspark.ml.regression import GBTRegressor

    data = _growth_rows(pairs).where(F.col("gain").isNotNull()).persist()
    if data.isEmpty():
        return False
    GBTRegressor(featuresCol="features", labelCol="gain", lossType="absolute", maxIter=60, maxDepth=2,
                 seed=42).fit(data).write().overwrite().save(path)
    return True


def _growth_forecast(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with ``predicted`` hour_24 views by the saved model: hour_1 views plus the predicted gain, at least 0."""
    from pyspark.ml.regression import GBTRegressionModel

    told = GBTRegressionModel.load(path).transform(_growth_rows(rows))
    return told.withColumn("predicted", F.greatest(F.lit(0.0), F.col("views") + F.col("prediction")))


def train_growth_model(spark: SparkSession, root: str, test_share: float = 0.2,
                       out: str | None = None) -> DataFrame:
    """Learn hour_24 views from the hour_1 state of tracked videos.

    Cohorts among the last ``test_share`` of distinct cohort ids are held out.
    Saves the fitted model and returns row count, MAE and R-squared of
    predicted hour_24 views per split.
    """
    from clipmetrics.operators import models as Mo
    use_utc(spark)
    pairs = C.horizon_pairs(tables.snapshots(spark, root)).persist()
    first_test = _first_test_cohort(pairs, test_share)
    split = F.when(F.col("cohort_id") >= F.lit(first_test), "test").otherwise("train").alias("split")
    path = os.path.join(out or new_work_dir(spark, "growth"), "model")
    if not _fit_growth(pairs.where(F.col("cohort_id") < F.lit(first_test)), path):
        return spark.createDataFrame([], "split string, rows bigint, mae double, r2 double")
    pred = _growth_forecast(pairs.select("*", split), path).select(
        "split", F.col("views_24").cast("double").alias("t"), F.col("predicted").alias("p"))
    m = Mo.regression_metrics(pred, "t", "p", ["split"])
    return m.select("split", "rows", "mae", "r2")


def forecast_views(spark: SparkSession, root: str, test_share: float = 0.2, out: str | None = None) -> DataFrame:
    """Forecast hour_24 views from the hour_1 state, for running cohorts and for held-out ones with known outcome.

    The model (see ``_fit_growth``) learns from whole cohorts only: the last ``test_share`` of those with known outcome
    are held out. It is saved under ``out``, and the saved one makes the forecasts."""
    use_utc(spark)
    series = S.velocity_series(tables.snapshots(spark, root)).persist()
    early = series.where(F.col("timepoint") == "hour_1").select(*S.SERIES_KEYS, *C.HORIZON_FEATURES)
    late = series.where(F.col("timepoint") == "hour_24").select(*S.SERIES_KEYS, F.col("views").alias("views_24"))
    rows = early.join(late.withColumn("_known", F.lit(True)), S.SERIES_KEYS, "left").persist()
    pairs = rows.where("_known")
    first_test = _first_test_cohort(pairs, test_share)
    wanted = rows.where(F.col("_known").isNull() | (F.col("cohort_id") >= F.lit(first_test)))
    path = os.path.join(out or new_work_dir(spark, "forecast"), "model")
    learned = _fit_growth(pairs.where(F.col("cohort_id") < F.lit(first_test)), path)
    predicted = _growth_forecast(wanted, path) if learned else wanted.withColumn("predicted", F.lit(None).cast("double"))
    return predicted.select("cohort_id", "video_id", F.col("views").alias("views_1"), F.col("predicted").alias("predicted_views"),
                            F.col("views_24").alias("actual_views"))
