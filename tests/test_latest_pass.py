"""Feeds and comment statistics follow the latest pass, also when it served nothing."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from clipmetrics.plans import catalog

# Responses made up for the test: each parent has an early and a late pass.
EARLY, LATE = dt.datetime(2024, 5, 1, 8), dt.datetime(2024, 5, 2, 8)
SCHEMA = "response_id string, kind string, parent_id string, page_no int, fetched_at timestamp, body string"


def videos(*ids):
    return json.dumps({"statusCode": 0, "itemList": [{"id": i} for i in ids]})


def comments(*likes):
    return json.dumps({"status_code": 0, "comments": [
        {"cid": f"c{i}", "text": f"text {i}", "digg_count": n} for i, n in enumerate(likes)]})


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("responses"))
    rows = [
        ("r1", "liked_videos", "u1", 0, EARLY, videos("v1", "v2")),
        ("r2", "liked_videos", "u1", 0, LATE, videos()),
        ("r3", "liked_videos", "u2", 0, EARLY, videos("v1")),
        ("r4", "liked_videos", "u2", 0, LATE, videos("v3", "v1", "v3")),
        ("r5", "trending", None, 0, EARLY, videos("v1")),
        ("r6", "trending", None, 0, LATE, videos("v2")),
        ("r7", "comments", "v1", 0, EARLY, comments(5, 9)),
        ("r8", "comments", "v1", 0, LATE, comments()),
        ("r9", "comments", "v2", 0, EARLY, comments(1)),
        ("r10", "comments", "v2", 0, LATE, comments(4, 7, 7)),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/responses.parquet")
    return folder


def test_emptied_feed_has_no_rows(spark, root):
    rows = {tuple(r) for r in catalog.liked_videos(spark, root).collect()}
    assert rows == {("u2", "v3", 1), ("u2", "v1", 2)}


def test_null_parent_is_one_feed(spark, root):
    rows = [(r.kind, r.parent_id, r.item_id, r.rank) for r in catalog.feed_results(spark, root).collect()]
    assert rows == [("trending", None, "v2", 1)]


def test_comment_statistics_of_the_latest_pass_only(spark, root):
    rows = [tuple(r) for r in catalog.comment_stats(spark, root).collect()]
    assert rows == [("v2", "text 1", 7, 6.0, 3)]


def test_comments_outside_the_latest_pass_come_after(spark, root):
    """A comment id belongs to the video of its latest record, here v1's emptied pass keeps none."""
    rows = sorted((r.video_id, r.comment_id, r.rank) for r in catalog.video_comments(spark, root).collect())
    assert rows == [("v2", "c0", 1), ("v2", "c1", 2), ("v2", "c2", 3)]
