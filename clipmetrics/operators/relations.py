"""Entity traversals over the normalised tables: paging, served order, lookup.

Paging keeps ranks cursor+1 .. cursor+count per parent with ``row_number``
filtered by rank. Spark plans that as a per-partition top-k
(``WindowGroupLimit``) before the shuffle, so a hot hashtag or creator sends
at most ``cursor+count`` rows per map task, not its whole feed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipmetrics.functions.engagement import engagement_rate
from clipmetrics.functions.quantiles import percentiles
from clipmetrics.operators.ingest import PASS_KEYS


def take_per_parent(df: DataFrame, parent: str, order: list, count: int, cursor: int = 0,
                    rank: str = "rank") -> DataFrame:
    """Offset and limit per parent: ranks cursor+1 .. cursor+count in ``order``."""
    w = Window.partitionBy(parent).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.where((F.col(rank) > cursor) & (F.col(rank) <= cursor + count))


def newest_first(parent: str) -> list:
    return [F.col("create_time").desc_nulls_last(), F.col("video_id")]


def latest_pass(items: DataFrame, passes: DataFrame, kinds: list[str]) -> DataFrame:
    """Items of the latest pass (greatest fetched_at) of each (kind, parent).

    ``passes`` holds the kind, parent_id and fetched_at of every stored
    response, so a latest pass that served nothing leaves its parent without
    items instead of bringing back an older pass. A null parent is one group
    of its own."""
    chosen = items.where(F.col("kind").isin(*kinds))
    latest = passes.where(F.col("kind").isin(*kinds)).groupBy("kind", "parent_id").agg(
        F.max("fetched_at").alias("fetched_at"))
    return chosen.join(latest, [chosen.kind == latest.kind,
                                chosen.parent_id.eqNullSafe(latest.parent_id),
                                chosen.fetched_at == latest.fetched_at], "left_semi")


def served_order(items: DataFrame, passes: DataFrame, kinds: list[str], count: int, cursor: int = 0) -> DataFrame:
    """Distinct item ids of each parent's latest pass at their first position,
    ranked by that position; ranks cursor+1 .. cursor+count kept."""
    first = (latest_pass(items, passes, kinds).groupBy("kind", "parent_id", "item_id")
             .agg(F.min("position").alias("position"), F.max("fetched_at").alias("fetched_at")))
    w = Window.partitionBy("kind", "parent_id").orderBy("position", "item_id")
    ranked = first.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where((F.col("rank") > cursor) & (F.col("rank") <= cursor + count))


def first_positions(items: DataFrame, passes: DataFrame, kind: str) -> DataFrame:
    """First position of each item in the latest pass of its parent."""
    return (latest_pass(items, passes, [kind]).groupBy("parent_id", "item_id")
            .agg(F.min("position").alias("position")))


def comment_page(comments: DataFrame, items: DataFrame, passes: DataFrame, kind: str, parent_col: str,
                 count: int, cursor: int = 0) -> DataFrame:
    """Comments of each parent in served order (first position in the latest
    pass; others after, by id), paged."""
    pos = first_positions(items, passes, kind).select(
        F.col("parent_id").alias(parent_col), F.col("item_id").alias("comment_id"), "position")
    c = comments.where(F.col(parent_col).isNotNull()).join(pos, [parent_col, "comment_id"], "left")
    return take_per_parent(c, parent_col, [F.col("position").asc_nulls_last(), F.col("comment_id")],
                           count, cursor)


def lookup(keys: DataFrame, creators: DataFrame, hashtags: DataFrame, sounds: DataFrame,
           playlists: DataFrame, videos: DataFrame) -> DataFrame:
    """Bulk detail lookup of (kind, key_value) keys with a found flag.

    A user matches by id, else by username; a hashtag by id, else by name;
    sounds, playlists and videos by id. Matching is exact.
    """
    def by(kind, table, id_col, key_col):
        k = keys.where(F.col("kind") == kind)
        t = table.select(F.col(id_col).alias("_id"), F.col(key_col).alias("key_value")).where(
            F.col("key_value").isNotNull())
        if key_col != id_col:
            t = t.groupBy("key_value").agg(F.min("_id").alias("_id"))
        return k.join(t, "key_value", "left").select("kind", "key_value", F.col("_id").alias(f"_{key_col}"))

    def two_way(kind, table, id_col, name_col):
        a = by(kind, table, id_col, id_col)
        b = by(kind, table, id_col, name_col)
        return a.join(b, ["kind", "key_value"]).select(
            "kind", "key_value", F.coalesce(f"_{id_col}", f"_{name_col}").alias("entity_id"))

    def one_way(kind, table, id_col):
        return by(kind, table, id_col, id_col).withColumnRenamed(f"_{id_col}", "entity_id")

    parts = [two_way("user_detail", creators, "user_id", "username"),
             two_way("hashtag_detail", hashtags, "hashtag_id", "name"),
             one_way("sound_detail", sounds, "sound_id"),
             one_way("playlist_detail", playlists, "playlist_id"),
             one_way("video_detail", videos, "video_id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "key_value", "entity_id", F.col("entity_id").isNotNull().alias("found"))


def comment_stats(elements: DataFrame, passes: DataFrame, sample: int = 20) -> DataFrame:
    """Over each video's first ``sample`` served comments (latest pass, a
    repeated cid once at its first place): the most liked text (first 100
    code points, earliest wins ties), its likes, mean likes (2 dp), count."""
    from clipmetrics.functions import payload as J
    e = F.col("item")
    c = elements.where((F.col("kind") == "comments") & (F.col("array") == "comments")).select(
        *PASS_KEYS, "position", J.as_text(J.get(e, "$.cid")).alias("cid"),
        J.as_text(J.get(e, "$.text")).alias("text"),
        F.coalesce(J.as_int(J.get(e, "$.digg_count")), F.lit(0).cast("bigint")).alias("likes"),
    ).where(F.col("cid").isNotNull()).withColumn("item_id", F.col("cid"))
    first = (latest_pass(c, passes, ["comments"]).groupBy("parent_id", "cid")
             .agg(F.min_by(F.struct("position", "text", "likes"), "position").alias("s"))
             .select("parent_id", "cid", "s.*"))
    sampled = take_per_parent(first, "parent_id", [F.col("position"), F.col("cid")], sample, 0, "_rank")
    top = F.max_by(F.struct("text", "likes"), F.struct(F.col("likes"), -F.col("_rank")))
    return sampled.groupBy(F.col("parent_id").alias("video_id")).agg(
        top.alias("top"), F.bround(F.avg("likes"), 2).alias("avg_comment_likes"),
        F.count(F.lit(1)).alias("comments_sampled")).select(
        "video_id", F.substr(F.col("top.text"), F.lit(1), F.lit(100)).alias("top_comment_text"),
        F.col("top.likes").alias("top_comment_likes"), "avg_comment_likes", "comments_sampled")


def _group_performance(rows: DataFrame, key: str, names: DataFrame) -> DataFrame:
    """Per ``key`` of (key, video_id, views, engagement_rate) rows: videos,
    videos with views, total, mean and exact median views, mean engagement
    rate, beside the name from ``names`` (key, name)."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    base = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("videos"), F.count("views").alias("videos_with_views"),
        F.sum("views").alias("total_views"), F.avg("views").alias("mean_views"),
        F.avg("engagement_rate").alias("mean_engagement_rate"))
    med = percentiles(rows, "views", [0.5], [key]).select(
        key, F.col("value").alias("median_views"))
    return base.join(med, key, "left").join(names, key, "left").select(
        key, "name", "videos", "videos_with_views", "total_views", "mean_views", "median_views",
        "mean_engagement_rate")


def _video_state(videos: DataFrame) -> DataFrame:
    return videos.select("video_id", "views", engagement_rate().alias("engagement_rate"))


def hashtag_performance(videos: DataFrame, bridge: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Per hashtag: bridged videos and how their latest state performs.

    Each (video, hashtag) pair counts once. Views and engagement rate
    ((likes + comments + shares) / views, null without views) are taken from
    the latest state of each video; means skip nulls and the median of views
    is exact and interpolated. A hashtag holding a third of all pairs is a
    partial aggregate per map task, and its median takes the bracketed
    percentile path rather than one buffer.
    """
    pairs = bridge.select("hashtag_id", "video_id").distinct()
    rows = pairs.join(_video_state(videos), "video_id", "left")
    return _group_performance(rows, "hashtag_id", hashtags.select("hashtag_id", "name"))


def sound_performance(videos: DataFrame, sounds: DataFrame) -> DataFrame:
    """Per sound: the videos whose latest state uses it and how they perform,
    with the same figures as ``hashtag_performance``; the name is the sound's
    title. Videos are one row each, so no pair needs deduplicating, and no
    join is needed before the aggregate."""
    rows = videos.where(F.col("sound_id").isNotNull()).select(
        "sound_id", "video_id", "views", engagement_rate().alias("engagement_rate"))
    names = sounds.select("sound_id", F.col("title").alias("name"))
    return _group_performance(rows, "sound_id", names)


def hashtag_pairs(bridge: DataFrame) -> DataFrame:
    """Hashtags that share a video, with their lift over chance.

    Pairs are built per video, from its few hashtags, and counted before they
    are shuffled; so a hashtag on very many videos fills no task."""
    tags = bridge.select("video_id", "hashtag_id").distinct()
    per_video = tags.groupBy("video_id").agg(F.array_sort(F.collect_set("hashtag_id")).alias("tags"))
    n = per_video.count()
    pairs = per_video.select(F.posexplode("tags").alias("at", "hashtag_a"), "tags").select(
        "hashtag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("hashtag_b"))
    both = pairs.groupBy("hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("videos_both"))
    videos = tags.groupBy("hashtag_id").agg(F.count(F.lit(1)).alias("videos"))
    for side in ("a", "b"):
        both = both.join(videos.select(F.col("hashtag_id").alias(f"hashtag_{side}"), F.col("videos").alias(f"videos_{side}")), f"hashtag_{side}")
    lift = F.col("videos_both") * F.lit(float(n)) / (F.col("videos_a").cast("double") * F.col("videos_b"))
    return both.select("hashtag_a", "hashtag_b", "videos_a", "videos_b", "videos_both", lift.alias("lift"))


def sound_adoption(videos: DataFrame) -> DataFrame:
    """New videos of each sound per week (from Monday, UTC), beside the week before, all so far, and the week's share."""
    dated = videos.where(F.col("sound_id").isNotNull() & F.col("create_time").isNotNull())
    weekly = dated.groupBy("sound_id", F.to_date(F.date_trunc("week", "create_time")).alias("week_start")).agg(F.count(F.lit(1)).alias("new_videos"))
    by_sound = Window.partitionBy("sound_id").orderBy("week_start")
    follows = F.lag("week_start").over(by_sound) == F.date_sub("week_start", 7)
    totals = weekly.groupBy("week_start").agg(F.sum("new_videos").alias("_all"))
    grown = weekly.select("*", F.when(follows, F.lag("new_videos").over(by_sound)).otherwise(F.lit(0)).cast("bigint").alias("previous_week"),
                          F.sum("new_videos").over(by_sound).alias("total_videos"))
    return grown.join(totals, "week_start").select("sound_id", "week_start", "new_videos", "previous_week", "total_videos",
                                                   (F.col("new_videos") / F.col("_all")).alias("share"))


#: Kinds of keys whose videos can be requested, and the detail responses that look such a key up.
REQUESTED = {"user": "user_detail", "hashtag": "hashtag_detail", "sound": "sound_detail", "playlist": "playlist_detail"}


def requested_videos(keys: DataFrame, creators: DataFrame, hashtags: DataFrame, sounds: DataFrame, playlists: DataFrame,
                     videos: DataFrame, bridge: DataFrame, served: DataFrame, count: int = 30, cursor: int = 0) -> DataFrame:
    """The first videos of every requested (kind, key_value), an id or a name.

    Keys are resolved first, and only the videos of their entities are ranked:
    the newest first, those of playlists as ``served`` (see ``first_positions``).
    A key without a match or without videos gives one row without a video."""
    details = F.create_map(*[F.lit(x) for pair in REQUESTED.items() for x in pair])
    names = keys.where(F.col("kind").isin(*REQUESTED) & F.col("key_value").isNotNull()).select("kind", "key_value").distinct()
    found = lookup(names.withColumn("kind", details[F.col("kind")]), creators, hashtags, sounds, playlists, videos)
    found = found.select(F.regexp_replace("kind", "_detail$", "").alias("kind"), "key_value", "entity_id").persist()
    wanted = found.where(F.col("entity_id").isNotNull()).select("kind", "entity_id").distinct()

    def feed(kind: str, rows: DataFrame, entity: str, place) -> DataFrame:
        own = wanted.where(F.col("kind") == kind).select("entity_id")
        return rows.select(F.col(entity).alias("entity_id"), "video_id", place.alias("place")).join(own, "entity_id", "left_semi").select(
            F.struct(F.lit(kind).alias("kind"), "entity_id").alias("entity"), "video_id", "place")

    newest = -F.unix_micros("create_time")
    tagged = bridge.select("hashtag_id", "video_id").distinct().join(videos.select("video_id", "create_time"), "video_id")
    feeds = (feed("user", videos, "author_id", newest).union(feed("hashtag", tagged, "hashtag_id", newest))
             .union(feed("sound", videos, "sound_id", newest))
             .union(feed("playlist", served.withColumnRenamed("item_id", "video_id"), "parent_id", F.col("position").cast("bigint")))).persist()
    totals = feeds.groupBy("entity").agg(F.count(F.lit(1)).alias("total"))
    page = take_per_parent(feeds, "entity", [F.col("place").asc_nulls_last(), F.col("video_id")], count, cursor)
    told = found.withColumn("entity", F.struct("kind", "entity_id")).join(totals, "entity", "left").join(page, "entity", "left")
    return told.where(F.col("video_id").isNotNull() | F.col("total").isNull()).select(
        "kind", "key_value", "entity_id", "video_id", "rank", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))
