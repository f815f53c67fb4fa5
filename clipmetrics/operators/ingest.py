"""Stored platform payloads to tables.

Each stored body is parsed once to Variant. Feed pages are exploded to one row
per served element with its position in the pass (all pages sharing kind,
parent and fetch time, in page order). Entity tables keep each entity's latest
state with ``max_by`` over (fetched_at, response_id, position): an aggregate
that Spark combines partially on the map side, so a hot video,
sound or hashtag never gathers its raw occurrences in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipmetrics.functions import payload as J

# Arrays that carry a page's items, with the path of each element's id.
ITEM_ARRAYS = ["itemList", "item_list", "comments", "playList", "user_list"]
VIDEO_ARRAYS = ["itemList", "item_list"]
PASS_KEYS = ["kind", "parent_id", "fetched_at"]

SIGI_TAG = '<script id="SIGI_STATE" type="application/json">'
REHYDRATION_TAG = '<script id="__UNIVERSAL_DATA_FOR_REHYDRATION__" type="application/json">'
SCRIPT_END = "</script>"


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``v`` (the body as Variant) and ``usable`` (it is a JSON object)."""
    v = J.parse(F.col("body"))
    return responses.select("*", v.alias("v")).withColumn("usable", J.is_object(F.col("v")))


def _is_zero(v: Column) -> Column:
    numeric = J.kind(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | \
        J.kind(v).startswith("DECIMAL(")
    return F.coalesce(numeric & (J.get(v, "$", "double") == 0), F.lit(False))


def is_detail(kind: Column) -> Column:
    return kind.endswith("_detail")


def detail_item(v: Column, kind: Column) -> Column:
    """The single object of a detail response, by kind."""
    return (F.when(kind == "video_detail", J.get(v, "$.itemInfo.itemStruct"))
            .when(kind == "user_detail", J.get(v, "$.userInfo.user"))
            .when(kind == "hashtag_detail", J.get(v, "$.challengeInfo.challenge"))
            .when(kind == "sound_detail", F.coalesce(
                F.when(J.is_object(J.get(v, "$.music")), J.get(v, "$.music")),
                J.get(v, "$.musicInfo.music")))
            .when(kind == "playlist_detail", J.get(v, "$.mixInfo")))


def detail_id(item: Column, kind: Column) -> Column:
    return F.when(kind == "playlist_detail",
                  F.coalesce(J.nonempty_text(J.get(item, "$.id")), J.as_text(J.get(item, "$.mixId")))
                  ).otherwise(J.as_text(J.get(item, "$.id")))


def page_array(v: Column) -> tuple[Column, Column]:
    """(elements, array name) of the first item array present."""
    arrays = [(J.elements(v, f"$.{a}"), a) for a in ITEM_ARRAYS]
    elems = F.coalesce(*[a for a, _ in arrays])
    name = F.coalesce(*[F.when(a.isNotNull(), F.lit(n)) for a, n in arrays])
    return elems, name


def element_id(e: Column, array: Column) -> Column:
    return (F.when(array.isin(*VIDEO_ARRAYS), J.as_text(J.get(e, "$.id")))
            .when(array == "comments", J.as_text(J.get(e, "$.cid")))
            .when(array == "playList", F.coalesce(J.nonempty_text(J.get(e, "$.id")),
                                                  J.as_text(J.get(e, "$.mixId"))))
            .when(array == "user_list", J.as_text(J.get(e, "$.user_info.user_id"))))


def triage(parsed: DataFrame) -> DataFrame:
    """Status and item count of every stored response.

    missing (null body), empty (blank), invalid_json (not a JSON object),
    unexpected_status (no statusCode/status_code, or not 0; still usable), ok.
    """
    v = F.col("v")
    code = F.coalesce(J.get(v, "$.statusCode"), J.get(v, "$.status_code"))
    status = (F.when(F.col("body").isNull(), "missing")
              .when(F.trim(F.col("body"), F.lit(" \t\n\r\f\u000b")) == "", "empty")
              .when(~F.col("usable"), "invalid_json")
              .when(code.isNull() | ~_is_zero(code), "unexpected_status")
              .otherwise("ok"))
    elems, _ = page_array(v)
    kind = F.col("kind")
    items = F.when(~F.col("usable"), 0).when(
        is_detail(kind), F.when(J.is_object(detail_item(v, kind)), 1).otherwise(0)
    ).otherwise(F.coalesce(F.size(elems), F.lit(0)))
    return parsed.select("response_id", "kind", status.alias("status"), items.cast("bigint").alias("items"))


def page_items(parsed: DataFrame) -> DataFrame:
    """Per usable page: its elements and the name of the array that held them."""
    v = F.col("v")
    elems, name = page_array(v)
    return parsed.where("usable").select(
        "response_id", *PASS_KEYS, "page_no",
        F.when(is_detail(F.col("kind")), F.array(detail_item(v, F.col("kind")))).otherwise(elems).alias("elems"),
        F.when(is_detail(F.col("kind")), F.lit("detail")).otherwise(name).alias("array"))


def page_offsets(parsed: DataFrame) -> DataFrame:
    """Per usable page: its elements, array name and the number of elements
    served before it in its pass (pages ordered by page_no, response_id).

    The running sum runs over a narrow page table (no bodies), partitioned by
    pass; then it is joined back to the pages on response_id.
    """
    pages = page_items(parsed)
    sizes = pages.select("response_id", *PASS_KEYS, "page_no", F.coalesce(F.size("elems"), F.lit(0)).alias("n"))
    w = (Window.partitionBy(*PASS_KEYS).orderBy("page_no", "response_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("response_id", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"))
    return pages.join(offsets, "response_id")


def feed_elements(parsed: DataFrame) -> DataFrame:
    """One row per served element (ids or not): pass keys, response_id,
    page_no, idx (index in its page), position (in the pass), array, item."""
    pages = page_offsets(parsed)
    return pages.select(
        "response_id", *PASS_KEYS, "page_no", "array", "offset",
        F.posexplode("elems").alias("idx", "item")).select(
        "response_id", *PASS_KEYS, "page_no", "array", "idx",
        (F.col("offset") + F.col("idx")).cast("int").alias("position"), "item")


def feed_items(elements: DataFrame) -> DataFrame:
    """Served items with an id: kind, parent_id, fetched_at, position, item_id, response_id."""
    item_id = F.when(F.col("array") == "detail", detail_id(F.col("item"), F.col("kind"))).otherwise(
        element_id(F.col("item"), F.col("array")))
    return (elements.select(*PASS_KEYS, "position", item_id.alias("item_id"), "response_id")
            .where(F.col("item_id").isNotNull()))


def unplaced_elements(parsed: DataFrame) -> DataFrame:
    """One row per element as in ``feed_elements``, without its place in the pass: entity tables don't need the
    other pages of a pass."""
    return page_items(parsed).select("response_id", *PASS_KEYS, "page_no", "array", F.posexplode("elems").alias("idx", "item"))


def video_objects(elements: DataFrame) -> DataFrame:
    """Video objects of item lists and video details, with their occurrence keys."""
    is_video = F.col("array").isin(*VIDEO_ARRAYS) | (
        (F.col("array") == "detail") & (F.col("kind") == "video_detail"))
    return elements.where(is_video).drop("array", "page_no").withColumnRenamed("item", "o")


def _latest(order_cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


LATEST = ["fetched_at", "response_id", "idx"]


def author_fields(o: Column) -> tuple[Column, Column]:
    """(author id, author username): author is an object or a bare username."""
    a = J.get(o, "$.author")
    is_obj = J.is_object(a)
    author_id = F.when(is_obj, J.as_text(J.get(a, "$.id")))
    username = F.when(is_obj, J.as_text(J.get(a, "$.uniqueId"))).when(
        J.kind(a) == "STRING", J.get(a, "$", "string"))
    return author_id, username


def client_stats(o: Column) -> Column:
    """statsV2 when it is a non-empty object, else stats."""
    v2 = J.get(o, "$.statsV2")
    return F.when(J.is_nonempty_object(v2), v2).otherwise(J.get(o, "$.stats"))


def video_records(elements: DataFrame) -> DataFrame:
    """Every occurrence of a video: its key, its place in time and its state ``s``."""
    o = F.col("o")
    author_id, username = author_fields(o)
    st = client_stats(o)
    created = J.epoch_seconds(J.get(o, "$.createTime"))
    return video_objects(elements).select(
        J.as_text(J.get(o, "$.id")).alias("video_id"), *LATEST,
        F.struct(
            author_id.alias("author_id"), username.alias("author_username"),
            J.as_text(J.get(o, "$.music.id")).alias("sound_id"),
            F.timestamp_seconds(created).alias("create_time"),
            J.as_int(J.get(st, "$.playCount")).alias("views"),
            J.as_int(J.get(st, "$.diggCount")).alias("likes"),
            J.as_int(J.get(st, "$.commentCount")).alias("comments"),
            J.as_int(J.get(st, "$.shareCount")).alias("shares"),
            F.coalesce(F.size(J.elements(o, "$.challenges")), F.lit(0)).alias("hashtag_count"),
            F.col("fetched_at")).alias("s")).where(F.col("video_id").isNotNull())


def build_videos(elements: DataFrame) -> DataFrame:
    """Latest state of every video: author, sound, upload time, counters."""
    rows = video_records(elements)
    return rows.groupBy("video_id").agg(F.max_by("s", _latest(LATEST)).alias("s")).select("video_id", "s.*")


def _user_record(src: Column, id_path: str, sec_path: str, name_path: str) -> Column:
    return F.struct(J.as_text(J.get(src, id_path)).alias("user_id"),
                    J.as_text(J.get(src, sec_path)).alias("sec_uid"),
                    J.as_text(J.get(src, name_path)).alias("username"))


def creator_records(elements: DataFrame) -> DataFrame:
    """Every user in detail users, video authors, playlist creators, comment authors and search results."""
    e, k, arr = F.col("item"), F.col("kind"), F.col("array")
    author = J.get(e, "$.author")
    records = (
        F.when((arr == "detail") & (k == "user_detail"), _user_record(e, "$.id", "$.secUid", "$.uniqueId"))
        .when((arr.isin(*VIDEO_ARRAYS) | ((arr == "detail") & (k == "video_detail"))) & J.is_object(author),
              _user_record(author, "$.id", "$.secUid", "$.uniqueId"))
        .when(arr == "playList", _user_record(J.get(e, "$.creator"), "$.id", "$.secUid", "$.uniqueId"))
        .when((arr == "detail") & (k == "playlist_detail"),
              _user_record(J.get(e, "$.creator"), "$.id", "$.secUid", "$.uniqueId"))
        .when(arr == "comments", _user_record(J.get(e, "$.user"), "$.uid", "$.sec_uid", "$.unique_id"))
        .when(arr == "user_list", _user_record(J.get(e, "$.user_info"), "$.user_id", "$.sec_uid", "$.unique_id")))
    return (elements.select(records.alias("r"), *LATEST).select("r.*", *LATEST)
            .where(F.col("user_id").isNotNull()))


def build_creators(elements: DataFrame) -> DataFrame:
    """One creator per user id. The latest record wins; its null fields are
    filled from the next latest record that has them."""
    rows = creator_records(elements)
    order = _latest(LATEST)

    def latest_non_null(c):
        return F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c)
    return rows.groupBy("user_id").agg(latest_non_null("sec_uid"), latest_non_null("username"),
                                       F.max("fetched_at").alias("last_seen"))


def sound_records(elements: DataFrame) -> DataFrame:
    """Every sound in video music objects and sound details."""
    e = F.col("item")
    is_video = F.col("array").isin(*VIDEO_ARRAYS) | ((F.col("array") == "detail") & (F.col("kind") == "video_detail"))
    m = F.when(is_video, J.get(e, "$.music")).when(
        (F.col("array") == "detail") & (F.col("kind") == "sound_detail"), e)
    return elements.select(
        J.as_text(J.get(m, "$.id")).alias("sound_id"), *LATEST,
        F.struct(J.as_text(J.get(m, "$.title")).alias("title"),
                 J.as_text(J.get(m, "$.authorName")).alias("author_name"),
                 J.as_bool(J.get(m, "$.original")).alias("original"),
                 J.as_int(J.get(m, "$.duration")).alias("duration"),
                 J.as_text(J.get(m, "$.playUrl")).alias("play_url")).alias("s")
    ).where(F.col("sound_id").isNotNull())


def build_sounds(elements: DataFrame) -> DataFrame:
    """Latest record of every sound."""
    rows = sound_records(elements)
    return rows.groupBy("sound_id").agg(F.max_by("s", _latest(LATEST)).alias("s"),
                                        F.max("fetched_at").alias("last_seen")).select(
        "sound_id", "s.*", "last_seen")


def hashtag_bridge(elements: DataFrame) -> DataFrame:
    """(video_id, hashtag_id, position): position is the entry's index in the
    latest occurrence of the video that lists it."""
    o = F.col("o")
    tags = video_objects(elements).select(
        J.as_text(J.get(o, "$.id")).alias("video_id"), *LATEST,
        F.posexplode(J.elements(o, "$.challenges")).alias("tag_pos", "tag"))
    tags = tags.select("video_id", *LATEST, "tag_pos", J.as_text(J.get(F.col("tag"), "$.id")).alias("hashtag_id"),
                       J.as_text(J.get(F.col("tag"), "$.title")).alias("title"))
    return tags.where(F.col("video_id").isNotNull() & F.col("hashtag_id").isNotNull())


def hashtag_details(elements: DataFrame) -> DataFrame:
    """Every stored detail of a hashtag, with its title."""
    e = F.col("item")
    return (elements.where((F.col("array") == "detail") & (F.col("kind") == "hashtag_detail"))
            .select(J.as_text(J.get(e, "$.id")).alias("hashtag_id"),
                    J.as_text(J.get(e, "$.title")).alias("title"), *LATEST)
            .where(F.col("hashtag_id").isNotNull()))


def build_hashtags(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hashtags, bridge). Name from the latest hashtag detail, else the latest
    challenge title; video_count = distinct bridged videos."""
    tags = hashtag_bridge(elements)
    order = _latest(LATEST)
    bridge = tags.groupBy("video_id", "hashtag_id").agg(
        F.max_by("tag_pos", order).cast("int").alias("position"))
    from_tags = tags.groupBy("hashtag_id").agg(
        F.max_by("title", F.when(F.col("title").isNotNull(), order)).alias("tag_title"),
        F.count_distinct("video_id").alias("video_count"))
    details = (hashtag_details(elements).groupBy("hashtag_id").agg(
                   F.max_by("title", F.when(F.col("title").isNotNull(), order)).alias("detail_title")))
    hashtags = from_tags.join(details, "hashtag_id", "full").select(
        "hashtag_id", F.coalesce("detail_title", "tag_title").alias("name"),
        F.coalesce("video_count", F.lit(0).cast("bigint")).alias("video_count"))
    return hashtags, bridge


def comment_records(elements: DataFrame) -> DataFrame:
    """Every served comment with its video or parent comment."""
    e, k = F.col("item"), F.col("kind")
    return elements.where((F.col("array") == "comments") & k.isin("comments", "replies")).select(
        J.as_text(J.get(e, "$.cid")).alias("comment_id"), *LATEST,
        F.struct(F.when(k == "comments", F.col("parent_id")).alias("video_id"),
                 F.when(k == "replies", F.col("parent_id")).alias("parent_comment_id"),
                 J.as_text(J.get(e, "$.user.uid")).alias("author_id"),
                 J.as_text(J.get(e, "$.text")).alias("text"),
                 J.as_int(J.get(e, "$.digg_count")).alias("likes")).alias("s")
    ).where(F.col("comment_id").isNotNull())


def build_comments(elements: DataFrame) -> DataFrame:
    """Latest record of every comment with its video or parent comment."""
    rows = comment_records(elements)
    return rows.groupBy("comment_id").agg(F.max_by("s", _latest(LATEST)).alias("s"),
                                          F.max("fetched_at").alias("last_seen")).select(
        "comment_id", "s.video_id", "s.parent_comment_id", "s.author_id", "s.text", "s.likes", "last_seen")


def playlist_records(elements: DataFrame) -> DataFrame:
    """Every playlist in creator playlist pages and details."""
    e, k = F.col("item"), F.col("kind")
    keep = ((F.col("array") == "playList") & (k == "creator_playlists")) | (
        (F.col("array") == "detail") & (k == "playlist_detail"))
    return elements.where(keep).select(
        F.coalesce(J.nonempty_text(J.get(e, "$.id")), J.as_text(J.get(e, "$.mixId"))).alias("playlist_id"),
        *LATEST,
        F.struct(F.coalesce(J.nonempty_text(J.get(e, "$.name")), J.as_text(J.get(e, "$.mixName"))).alias("name"),
                 J.as_int(J.get(e, "$.videoCount")).alias("video_count"),
                 J.as_text(J.get(e, "$.creator.id")).alias("creator_id"),
                 J.as_text(J.get(e, "$.cover")).alias("cover")).alias("s")
    ).where(F.col("playlist_id").isNotNull())


def build_playlists(elements: DataFrame) -> DataFrame:
    """Latest record of every playlist from creator playlist pages and details."""
    rows = playlist_records(elements)
    return rows.groupBy("playlist_id").agg(F.max_by("s", _latest(LATEST)).alias("s"),
                                           F.max("fetched_at").alias("last_seen")).select(
        "playlist_id", "s.*", "last_seen")


# ---------------------------------------------------------------------------
# Flat snapshot of a raw video object (41 fields).

def flatten_video(o: Column, collected_at: Column) -> list[Column]:
    """The 41 snapshot fields of a raw video object.

    Stats come from statsV2 whenever that key holds an object (even empty),
    else stats; counters are integers (numbers truncated, integer text
    parsed), anything else 0. Creator counts come from the stats object, then
    authorStats. Missing text is empty.
    """
    author = J.get(o, "$.author")
    a_obj = J.is_object(author)
    _, username = author_fields(o)
    v2 = J.get(o, "$.statsV2")
    st = F.when(J.is_object(v2), v2).otherwise(J.get(o, "$.stats"))
    ast = J.get(o, "$.authorStats")
    music, video = J.get(o, "$.music"), J.get(o, "$.video")
    vid = J.as_text(J.get(o, "$.id"))
    created = J.epoch_seconds(J.get(o, "$.createTime"))
    age = F.bround((F.unix_micros(collected_at) / F.lit(1_000_000) - created) / F.lit(3600.0), 2)

    def text(v, path):
        return F.coalesce(J.as_text(J.get(v, path)), F.lit(""))

    def count(v, path):
        return J.as_count(J.get(v, path))

    def flag(v, path, default=False):
        return F.coalesce(J.as_bool(J.get(v, path)), F.lit(default))

    def creator(name):
        return F.coalesce(J.as_int(J.get(st, f"$.{name}")), J.as_int(J.get(ast, f"$.{name}")), F.lit(0).cast("bigint"))

    def setting(name):
        s = J.get(author, f"$.{name}")
        return F.when(~a_obj | s.isNull(), True).otherwise(_is_zero(s))

    views, likes = count(st, "$.playCount"), count(st, "$.diggCount")
    comments, shares = count(st, "$.commentCount"), count(st, "$.shareCount")
    titles = F.transform(F.coalesce(J.elements(o, "$.challenges"), F.array().cast("array<variant>")),
                         lambda c: F.coalesce(J.as_text(J.get(c, "$.title")), F.lit("")))

    def rate(num, mult):
        return F.when(views > 0, F.bround(num / views * mult, 4)).otherwise(F.lit(0.0))
    return [
        vid.alias("video_id"),
        F.concat(F.lit("https://clips.example/@"), F.coalesce(username, F.lit("unknown")),
                 F.lit("/video/"), vid).alias("video_url"),
        F.coalesce(created, F.lit(0).cast("bigint")).alias("upload_timestamp"),
        F.timestamp_seconds(created).alias("upload_datetime"),
        collected_at.alias("collection_timestamp"),
        age.alias("hours_since_upload"),
        text(o, "$.desc").alias("caption"),
        F.array_join(titles, ", ").alias("hashtags"),
        count(video, "$.duration").alias("video_duration"),
        count(video, "$.width").alias("video_width"),
        count(video, "$.height").alias("video_height"),
        text(video, "$.ratio").alias("video_ratio"),
        text(video, "$.cover").alias("thumbnail_url"),
        text(video, "$.dynamicCover").alias("thumbnail_dynamic"),
        text(music, "$.id").alias("music_id"),
        text(music, "$.title").alias("sound_title"),
        text(music, "$.authorName").alias("sound_author"),
        flag(music, "$.original").alias("sound_original"),
        count(music, "$.duration").alias("sound_duration"),
        views.alias("views"), likes.alias("likes"), comments.alias("comments_count"),
        shares.alias("shares"), count(st, "$.collectCount").alias("saves"),
        rate(likes, 100).alias("engagement_rate"),
        rate(comments, 1000).alias("comment_rate"),
        rate(shares, 1000).alias("share_rate"),
        F.coalesce(username, F.lit("")).alias("creator_username"),
        F.when(a_obj, text(author, "$.nickname")).otherwise(F.lit("")).alias("creator_display_name"),
        F.when(a_obj, flag(author, "$.verified")).otherwise(F.lit(False)).alias("creator_verified"),
        F.when(a_obj, text(author, "$.signature")).otherwise(F.lit("")).alias("creator_bio"),
        creator("followerCount").alias("creator_follower_count"),
        creator("followingCount").alias("creator_following_count"),
        creator("heartCount").alias("creator_total_likes"),
        creator("videoCount").alias("creator_total_videos"),
        flag(o, "$.isAd").alias("is_ad"),
        setting("duetSetting").alias("duet_enabled"),
        setting("stitchSetting").alias("stitch_enabled"),
        F.when(a_obj, flag(author, "$.privateAccount")).otherwise(F.lit(False)).alias("private_account"),
        text(o, "$.diversificationId").alias("diversification_id"),
        count(o, "$.CategoryType").alias("category_type"),
    ]


def flatten_observations(observations: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten raw payloads whose JSON is an object with a non-empty id."""
    v = J.parse(F.col("payload"))
    keep = keep if keep is not None else ["obs_id"]
    parsed = observations.select(*keep, "fetched_at", v.alias("o")).where(J.is_object(F.col("o")))
    flat = parsed.select(*keep, *flatten_video(F.col("o"), F.col("fetched_at")))
    return flat.where(F.col("video_id").isNotNull() & (F.col("video_id") != ""))


# ---------------------------------------------------------------------------
# Video pages (stored HTML).

def _script_json(html: Column, tag: str) -> tuple[Column, Column, Column]:
    """(tag present, tag closed, JSON text between the tag and the next </script>)."""
    start = F.instr(html, tag)
    rest = F.substr(html, start + F.lit(len(tag)))
    end = F.instr(rest, SCRIPT_END)
    return start > 0, end > 0, F.substr(rest, F.lit(1), end - 1)


def page_videos(pages: DataFrame) -> DataFrame:
    """The embedded video object ``item`` of each stored page, or a reject
    reason: no_tag, unclosed_tag, invalid_json, bad_status, no_item."""
    html = F.col("html")
    vid = F.split_part(F.substr(F.col("url"), F.instr(F.col("url"), "/video/") + F.lit(7)), F.lit("?"), F.lit(1))
    vid = F.when(F.col("url").contains("/video/"), vid)
    s_has, s_closed, s_json = _script_json(html, SIGI_TAG)
    r_has, r_closed, r_json = _script_json(html, REHYDRATION_TAG)
    doc = F.try_parse_json(F.when(s_has, s_json).otherwise(r_json))
    path = F.concat(F.lit('$.ItemModule["'), vid, F.lit('"]'))
    sigi_item = F.try_variant_get(doc, path, "variant")
    detail = J.get(doc, '$.__DEFAULT_SCOPE__["webapp.video-detail"]')
    status = J.get(detail, "$.statusCode")
    r_item = J.get(detail, "$.itemInfo.itemStruct")
    item = F.when(s_has, sigi_item).otherwise(r_item)
    reason = (F.when(~s_has & ~r_has, "no_tag")
              .when(s_has & ~s_closed, "unclosed_tag")
              .when(~s_has & ~r_closed, "unclosed_tag")
              .when(doc.isNull(), "invalid_json")
              .when(~s_has & status.isNotNull() & ~_is_zero(status), "bad_status")
              .when(~J.present(item), "no_item"))
    return pages.select("page_id", "fetched_at", item.alias("item"), reason.alias("reject_reason"))


def embedded_videos(pages: DataFrame) -> DataFrame:
    """Id and views of the video embedded in each stored page, or why there is none."""
    st = client_stats(F.col("item"))
    return page_videos(pages).select(
        "page_id",
        F.when(F.col("reject_reason").isNull(), J.as_text(J.get(F.col("item"), "$.id"))).alias("item_id"),
        F.when(F.col("reject_reason").isNull(), J.as_int(J.get(st, "$.playCount"))).alias("views"),
        "reject_reason")
