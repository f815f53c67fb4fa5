"""Hashtag and sound performance against a plain-Python version of the same rules."""

import math
import os
import statistics

import pytest

from clipmetrics.operators import relations as R
from clipmetrics.plans import catalog


def _median(xs):
    return statistics.median(xs) if xs else None


def _expected(videos, bridge, hashtags, key="hashtag_id"):
    state = {v["video_id"]: v for v in videos}
    names = {h[key]: h["name"] for h in hashtags}
    pairs = {(b[key], b["video_id"]) for b in bridge}
    out = {}
    for tag in {t for t, _ in pairs}:
        vids = [v for t, v in pairs if t == tag]
        views = [state[v]["views"] for v in vids if v in state and state[v]["views"] is not None]
        rates = []
        for v in vids:
            s = state.get(v)
            if s is None or None in (s["views"], s["likes"], s["comments"], s["shares"]) or s["views"] == 0:
                continue
            rates.append((s["likes"] + s["comments"] + s["shares"]) / s["views"])
        out[tag] = dict(name=names.get(tag), videos=len(vids), videos_with_views=len(views),
                        total_views=sum(views) if views else None,
                        mean_views=sum(views) / len(views) if views else None,
                        median_views=_median(views),
                        mean_engagement_rate=sum(rates) / len(rates) if rates else None)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _check(got_rows, expected, key="hashtag_id"):
    got = {r[key]: r.asDict() for r in got_rows}
    assert set(got) == set(expected)
    for tag, want in expected.items():
        for col, value in want.items():
            assert _close(got[tag][col], value), (tag, col, got[tag][col], value)


def test_hand_built_rows(spark):
    videos = [
        dict(video_id="v1", views=100, likes=10, comments=5, shares=5),
        dict(video_id="v2", views=0, likes=0, comments=0, shares=0),     # no views: no rate
        dict(video_id="v3", views=None, likes=3, comments=None, shares=1),
        dict(video_id="v4", views=400, likes=40, comments=None, shares=0),
        dict(video_id="v5", views=1000, likes=100, comments=50, shares=50),
    ]
    bridge = [
        dict(video_id="v1", hashtag_id="h1"), dict(video_id="v1", hashtag_id="h1"),  # repeated pair
        dict(video_id="v2", hashtag_id="h1"), dict(video_id="v3", hashtag_id="h1"),
        dict(video_id="v4", hashtag_id="h1"), dict(video_id="v5", hashtag_id="h1"),
        dict(video_id="v5", hashtag_id="h2"), dict(video_id="gone", hashtag_id="h3"),
    ]
    hashtags = [dict(hashtag_id="h1", name="one"), dict(hashtag_id="h2", name=None)]
    vdf = spark.createDataFrame(videos, "video_id string, views long, likes long, comments long, shares long")
    bdf = spark.createDataFrame(bridge, "video_id string, hashtag_id string")
    hdf = spark.createDataFrame(hashtags, "hashtag_id string, name string")
    got = R.hashtag_performance(vdf, bdf, hdf).collect()
    expected = _expected(videos, bridge, hashtags)
    assert expected["h1"]["videos"] == 5 and expected["h1"]["median_views"] == 250
    assert expected["h3"]["median_views"] is None
    _check(got, expected)


def test_median_of_a_large_group_takes_the_bracket_path(spark):
    videos = [dict(video_id=f"v{i}", views=(i * 7919) % 1000, likes=1, comments=1, shares=1) for i in range(3000)]
    bridge = [dict(video_id=f"v{i}", hashtag_id="hot" if i % 3 else f"t{i % 5}") for i in range(3000)]
    vdf = spark.createDataFrame(videos, "video_id string, views long, likes long, comments long, shares long")
    bdf = spark.createDataFrame(bridge, "video_id string, hashtag_id string")
    hdf = spark.createDataFrame([], "hashtag_id string, name string")
    got = R.hashtag_performance(vdf, bdf, hdf).collect()
    _check(got, _expected(videos, bridge, []))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    cat = catalog.Catalog(spark, root)
    hashtags, bridge = cat.hashtags_and_bridge
    videos = [r.asDict() for r in cat.videos.select("video_id", "views", "likes", "comments", "shares").collect()]
    expected = _expected(videos, [r.asDict() for r in bridge.collect()],
                         [r.asDict() for r in hashtags.select("hashtag_id", "name").collect()])
    assert expected
    _check(catalog.hashtag_performance(spark, root).collect(), expected)


def test_sound_hand_built_rows(spark):
    videos = [
        dict(video_id="v1", sound_id="s1", views=100, likes=10, comments=5, shares=5),
        dict(video_id="v2", sound_id="s1", views=None, likes=1, comments=1, shares=1),
        dict(video_id="v3", sound_id="s1", views=50, likes=0, comments=0, shares=0),
        dict(video_id="v4", sound_id=None, views=10, likes=1, comments=1, shares=1),   # no sound: not counted
        dict(video_id="v5", sound_id="s2", views=0, likes=0, comments=0, shares=0),
    ]
    sounds = [dict(sound_id="s1", title="original sound"), dict(sound_id="s9", title="unused")]
    vdf = spark.createDataFrame(
        videos, "video_id string, sound_id string, views long, likes long, comments long, shares long")
    sdf = spark.createDataFrame(sounds, "sound_id string, title string")
    got = R.sound_performance(vdf, sdf).collect()
    uses = [dict(sound_id=v["sound_id"], video_id=v["video_id"]) for v in videos if v["sound_id"]]
    expected = _expected(videos, uses, [dict(sound_id=s["sound_id"], name=s["title"]) for s in sounds], "sound_id")
    assert set(expected) == {"s1", "s2"} and expected["s1"]["median_views"] == 75
    _check(got, expected, "sound_id")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sound_whole_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    cat = catalog.Catalog(spark, root)
    videos = [r.asDict() for r in cat.videos.select("video_id", "sound_id", "views", "likes", "comments",
                                                     "shares").collect()]
    uses = [dict(sound_id=v["sound_id"], video_id=v["video_id"]) for v in videos if v["sound_id"] is not None]
    names = [dict(sound_id=r["sound_id"], name=r["title"]) for r in cat.sounds.select("sound_id", "title").collect()]
    expected = _expected(videos, uses, names, "sound_id")
    assert expected
    _check(catalog.sound_performance(spark, root).collect(), expected, "sound_id")
