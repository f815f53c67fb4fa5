"""Jobs over stored API responses and video pages: triage, normalise, traverse.

Each job takes the session and the folder holding the input tables. The
parsed responses are shared within a job through ``persist`` so each body is
parsed once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmetrics.operators import coverage, history
from clipmetrics.operators import ingest as I
from clipmetrics.operators import relations as R
from clipmetrics.session import new_work_dir, use_utc
from clipmetrics.sources import tables


COMMENT_KINDS = ["comments", "replies"]
PLAYLIST_KINDS = ["creator_playlists", "playlist_detail"]
FEED_KINDS = ["trending", "related", "user_search", "video_search"]


class Catalog:
    """Normalised views of one folder of stored responses, built lazily.

    With ``kinds`` only responses of those kinds are read and parsed."""

    def __init__(self, spark: SparkSession, root: str, kinds: list[str] | None = None):
        use_utc(spark)
        self.spark = spark
        stored = tables.responses(spark, root)
        if kinds is not None:
            stored = stored.where(F.col("kind").isin(*kinds))
        self.passes = stored.select(*I.PASS_KEYS)
        self.parsed = I.parse_bodies(stored)
        self.elements = I.feed_elements(self.parsed).persist()
        self._cache = {}

    def _get(self, name, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    @property
    def items(self) -> DataFrame:
        return self._get("items", lambda: I.feed_items(self.elements))

    @property
    def videos(self) -> DataFrame:
        return self._get("videos", lambda: I.build_videos(self.elements))

    @property
    def creators(self) -> DataFrame:
        return self._get("creators", lambda: I.build_creators(self.elements))

    @property
    def sounds(self) -> DataFrame:
        return self._get("sounds", lambda: I.build_sounds(self.elements))

    @property
    def hashtags_and_bridge(self) -> tuple[DataFrame, DataFrame]:
        return self._get("hashtags", lambda: I.build_hashtags(self.elements))

    @property
    def comments(self) -> DataFrame:
        return self._get("comments", lambda: I.build_comments(self.elements))

    @property
    def playlists(self) -> DataFrame:
        return self._get("playlists", lambda: I.build_playlists(self.elements))


def ingest_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Triage every stored response; write the feed items, entity tables and
    the quarantine of unusable bodies; return the triage table."""
    cat = Catalog(spark, root)
    out = out or new_work_dir(spark, "ingest")
    triage = I.triage(cat.parsed).persist()
    hashtags, bridge = cat.hashtags_and_bridge
    for name, df in [("feed_items", cat.items), ("videos", cat.videos), ("creators", cat.creators),
                     ("sounds", cat.sounds), ("hashtags", hashtags), ("video_hashtags", bridge),
                     ("comments", cat.comments), ("playlists", cat.playlists)]:
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    (cat.parsed.join(triage.where(F.col("status").isin("missing", "empty", "invalid_json"))
                     .select("response_id", F.col("status").alias("reason")), "response_id")
     .select("response_id", "kind", "parent_id", "page_no", "fetched_at", "body", "reason")
     .write.mode("overwrite").parquet(os.path.join(out, "quarantine")))
    return triage


def feed_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per served item with its parent and position in the pass."""
    return Catalog(spark, root).items


def build_videos(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every video seen in any stored response."""
    return Catalog(spark, root).videos


def build_creators(spark: SparkSession, root: str) -> DataFrame:
    """One creator per user id from every shape that carries a user."""
    return Catalog(spark, root).creators


def build_sounds(spark: SparkSession, root: str) -> DataFrame:
    """Sound table from video music objects and sound details."""
    return Catalog(spark, root).sounds


def build_hashtags(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hashtag table; the video-to-hashtag bridge is written beside it."""
    hashtags, bridge = Catalog(spark, root).hashtags_and_bridge
    bridge.write.mode("overwrite").parquet(out or os.path.join(new_work_dir(spark, "hashtags"), "video_hashtags"))
    return hashtags


def build_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comment table with authors, likes and their video or parent comment."""
    return Catalog(spark, root, COMMENT_KINDS).comments


def build_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlist table from creator playlist pages and playlist details."""
    return Catalog(spark, root, PLAYLIST_KINDS).playlists


def embedded_videos(spark: SparkSession, root: str) -> DataFrame:
    """The video object embedded in each stored page, or why there is none."""
    return I.embedded_videos(tables.video_pages(spark, root))


def flatten_videos(spark: SparkSession, root: str) -> DataFrame:
    """Raw observed video objects as flat snapshot rows with rates and age."""
    use_utc(spark)
    flat = I.flatten_observations(tables.observations(spark, root))
    return flat.select("obs_id", "video_id", "video_url", "hours_since_upload", "hashtags", "views",
                       "likes", "comments_count", "shares", "saves", "engagement_rate", "comment_rate",
                       "share_rate", "creator_username", "creator_follower_count", "music_id",
                       "duet_enabled")


def creator_videos(spark: SparkSession, root: str, count: int = 30, cursor: int = 0) -> DataFrame:
    """The newest videos of every creator, paged."""
    v = Catalog(spark, root).videos.where(F.col("author_id").isNotNull())
    page = R.take_per_parent(v, "author_id", R.newest_first("author_id"), count, cursor)
    return page.select(F.col("author_id").alias("creator_id"), "video_id", "rank", "create_time")


def hashtag_videos(spark: SparkSession, root: str, count: int = 30, cursor: int = 0,
                   names: list[str] | None = None) -> DataFrame:
    """Videos per hashtag through the bridge, newest first, paged. With
    ``names`` only hashtags whose stored name matches exactly are kept."""
    cat = Catalog(spark, root)
    hashtags, bridge = cat.hashtags_and_bridge
    keys = bridge.select("hashtag_id", "video_id").distinct()
    if names is not None:
        wanted = hashtags.where(F.col("name").isin(*names)).select("hashtag_id")
        keys = keys.join(wanted, "hashtag_id", "left_semi")
    v = keys.join(cat.videos.select("video_id", "create_time"), "video_id")
    page = R.take_per_parent(v, "hashtag_id", R.newest_first("hashtag_id"), count, cursor)
    return page.select("hashtag_id", "video_id", "rank")


def sound_videos(spark: SparkSession, root: str, count: int = 30, cursor: int = 0) -> DataFrame:
    """Videos using each sound, newest first, paged, with the sound's total."""
    v = Catalog(spark, root).videos.where(F.col("sound_id").isNotNull())
    totals = v.groupBy("sound_id").agg(F.count(F.lit(1)).alias("total_videos"))
    page = R.take_per_parent(v, "sound_id", R.newest_first("sound_id"), count, cursor)
    return page.join(totals, "sound_id").select("sound_id", "video_id", "rank", "total_videos")


def creator_playlists(spark: SparkSession, root: str, count: int = 20, cursor: int = 0) -> DataFrame:
    """Playlists of every creator, by playlist id, paged."""
    p = Catalog(spark, root, PLAYLIST_KINDS).playlists.where(F.col("creator_id").isNotNull())
    page = R.take_per_parent(p, "creator_id", [F.col("playlist_id")], count, cursor)
    return page.select("creator_id", "playlist_id", "name", "rank")


def _served(spark: SparkSession, root: str, kinds: list[str], count: int, cursor: int) -> DataFrame:
    cat = Catalog(spark, root, kinds)
    return R.served_order(cat.items, cat.passes, kinds, count, cursor)


def playlist_videos(spark: SparkSession, root: str, count: int = 30, cursor: int = 0) -> DataFrame:
    """A playlist's videos in served order from its latest recorded pass."""
    page = _served(spark, root, ["playlist_videos"], count, cursor)
    return page.select(F.col("parent_id").alias("playlist_id"), F.col("item_id").alias("video_id"), "rank")


def liked_videos(spark: SparkSession, root: str, count: int = 30, cursor: int = 0) -> DataFrame:
    """Videos each user has publicly liked, in served order of the latest pass."""
    page = _served(spark, root, ["liked_videos"], count, cursor)
    return page.select(F.col("parent_id").alias("user_id"), F.col("item_id").alias("video_id"), "rank")


def video_comments(spark: SparkSession, root: str, count: int = 20, cursor: int = 0) -> DataFrame:
    """Top-level comments of each video with their authors, in served order."""
    cat = Catalog(spark, root)
    page = R.comment_page(cat.comments, cat.items, cat.passes, "comments", "video_id", count, cursor)
    names = cat.creators.select(F.col("user_id").alias("author_id"), F.col("username").alias("author_username"))
    return page.join(names, "author_id", "left").select(
        "video_id", "comment_id", "rank", "author_username", "likes", "text")


def comment_replies(spark: SparkSession, root: str, count: int = 20, cursor: int = 0) -> DataFrame:
    """Replies of each comment in served order, paged."""
    cat = Catalog(spark, root, COMMENT_KINDS)
    page = R.comment_page(cat.comments, cat.items, cat.passes, "replies", "parent_comment_id", count, cursor)
    return page.select("parent_comment_id", "comment_id", "rank", "likes")


def feed_results(spark: SparkSession, root: str, count: int = 30, cursor: int = 0) -> DataFrame:
    """Recorded results of trending, related and search feeds in served order."""
    page = _served(spark, root, FEED_KINDS, count, cursor)
    return page.select("kind", "parent_id", "item_id", "rank", "fetched_at")


def entity_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Bulk lookup of every requested detail key with a found flag."""
    cat = Catalog(spark, root)
    keys = (cat.parsed.where(F.col("kind").endswith("_detail"))
            .select("kind", F.col("parent_id").alias("key_value")).distinct())
    hashtags, _ = cat.hashtags_and_bridge
    return R.lookup(keys, cat.creators, hashtags, cat.sounds, cat.playlists, cat.videos)


def comment_stats(spark: SparkSession, root: str, sample: int = 20) -> DataFrame:
    """Top comment and like statistics over the first served comments of each video."""
    cat = Catalog(spark, root, ["comments"])
    return R.comment_stats(cat.elements, cat.passes, sample)


def trending_sounds(spark: SparkSession, root: str, min_videos: int = 5) -> DataFrame:
    """Sounds used by at least ``min_videos`` distinct videos."""
    cat = Catalog(spark, root)
    counts = (cat.videos.where(F.col("sound_id").isNotNull()).groupBy("sound_id")
              .agg(F.count(F.lit(1)).alias("videos")).where(F.col("videos") >= min_videos))
    return counts.join(cat.sounds.select("sound_id", "title"), "sound_id", "left").select(
        "sound_id", "title", "videos")


def hashtag_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag: bridged videos, their total, mean and median views and mean
    engagement rate in their latest state."""
    cat = Catalog(spark, root)
    hashtags, bridge = cat.hashtags_and_bridge
    return R.hashtag_performance(cat.videos, bridge, hashtags)


def sound_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per sound: videos using it, their total, mean and median views and mean
    engagement rate in their latest state, with the sound's title."""
    cat = Catalog(spark, root)
    return R.sound_performance(cat.videos, cat.sounds)


def hashtag_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Which hashtags are used together more often than chance."""
    _, bridge = Catalog(spark, root).hashtags_and_bridge
    return R.hashtag_pairs(bridge)


def sound_adoption(spark: SparkSession, root: str) -> DataFrame:
    """How often each sound is used in new videos, week by week."""
    return R.sound_adoption(Catalog(spark, root).videos)


def video_history(spark: SparkSession, root: str) -> DataFrame:
    """Views of every video over time from feeds, pages, observations and snapshots."""
    elements = I.unplaced_elements(I.parse_bodies(tables.responses(spark, root)))
    use_utc(spark)
    return history.video_history(elements, tables.video_pages(spark, root), tables.observations(spark, root), tables.snapshots(spark, root))


def payload_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which fields the raw video payloads have, how often, of which types and since when."""
    use_utc(spark)
    return coverage.payload_coverage(tables.observations(spark, root))


def requested_videos(spark: SparkSession, root: str, keys: DataFrame | None = None, count: int = 30, cursor: int = 0) -> DataFrame:
    """The first videos of requested users, hashtags, sounds and playlists: ``keys`` with kind and key_value, by
    default every one that stored responses were fetched for."""
    cat = Catalog(spark, root)
    if keys is None:
        kind = F.regexp_extract("kind", "^(user|hashtag|sound|playlist)_(?:detail|videos)$", 1)
        kind = F.when(F.col("kind") == "creator_videos", "user").otherwise(kind)
        keys = tables.responses(spark, root).select(kind.alias("kind"), F.col("parent_id").alias("key_value"))
    hashtags, bridge = cat.hashtags_and_bridge
    served = R.first_positions(cat.items, cat.passes, "playlist_videos")
    return R.requested_videos(keys, cat.creators, hashtags, cat.sounds, cat.playlists, cat.videos, bridge, served, count, cursor)
