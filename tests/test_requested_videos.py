"""Videos of requested keys against the full listings of every entity."""

import os
from collections import defaultdict

import pytest

from clipmetrics.plans import catalog

MANY = 10**6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requested_videos_follow_the_listings(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    lists = defaultdict(list)
    for kind, job, entity in (("user", catalog.creator_videos, "creator_id"), ("hashtag", catalog.hashtag_videos, "hashtag_id"),
                              ("sound", catalog.sound_videos, "sound_id"), ("playlist", catalog.playlist_videos, "playlist_id")):
        for r in sorted(job(spark, root, MANY).collect(), key=lambda r: r["rank"]):
            lists[kind, r[entity]].append(r.video_id)
    entities = defaultdict(set)
    hashtags = catalog.build_hashtags(spark, root).collect()
    for kind, rows, key, name in (("user", catalog.build_creators(spark, root).collect(), "user_id", "username"), ("hashtag", hashtags, "hashtag_id", "name"),
                                  ("sound", catalog.build_sounds(spark, root).collect(), "sound_id", None), ("playlist", catalog.build_playlists(spark, root).collect(), "playlist_id", None)):
        for r in rows:
            entities[kind, r[key]].add((0, r[key]))
            if name and r[name] is not None:
                entities[kind, r[name]].add((1, r[key]))
    got = defaultdict(list)
    for r in catalog.requested_videos(spark, root, count=5, cursor=1).collect():
        got[r.kind, r.key_value].append(r)
    assert {k for k, _ in got} == {"user", "hashtag", "sound", "playlist"}
    for (kind, key), rows in got.items():
        entity = min(entities.get((kind, key), {(0, None)}))[1]
        videos = lists.get((kind, entity), [])
        assert {(r.entity_id, r.total) for r in rows} == {(entity, len(videos))}
        want = list(enumerate(videos[1:6], 2)) if videos else [(None, None)]
        assert sorted((r["rank"], r.video_id) for r in rows) == want

    names = [(kind, key) for kind, key in got if any(r.total > 1 for r in got[kind, key])][:3] + [("user", "nobody"), ("planet", "x"), ("sound", None)]
    asked = spark.createDataFrame(names * 2, "kind string, key_value string")
    alone = defaultdict(list)
    for r in catalog.requested_videos(spark, root, asked, count=5, cursor=1).collect():
        alone[r.kind, r.key_value].append(r)
    assert alone.keys() == set(names[:4]) and [tuple(r) for r in alone["user", "nobody"]] == [("user", "nobody", None, None, None, 0)]
    assert all(sorted(alone[k]) == sorted(got[k]) for k in names[:3])
