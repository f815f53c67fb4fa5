"""Coverage of payloads, pairs of hashtags, phrases, sounds by week and histories against plain Python."""

import datetime as dt
import itertools
import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from clipmetrics.operators import coverage
from clipmetrics.plans import catalog, posts
from tests.test_ingest_bruteforce import _distinct, _elements, _int, _load, _obj, _text

FOLDERS = ["sf0.01", "odd"]


def naive(t):
    return t and t.replace(tzinfo=None)


def close(a, b):
    return a is None and b is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def below(value, path):
    inner = value.items() if isinstance(value, dict) else ((None, v) for v in value) if isinstance(value, list) else ()
    for name, v in inner:
        own = f"{path}[]" if name is None else f"{path}.{name}" if path else name
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(v), "number")
        yield own, kind
        yield from below(v, own)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_coverage(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = [(naive(r["fetched_at"]), _obj(r["payload"])) for r in _distinct(_load(root, "observations"), "obs_id") if r["payload"] is not None]
    rows = [(at, o) for at, o in rows if o is not None]
    want = defaultdict(list)
    for at, o in rows:
        for pair in set(below(o, "")):
            want[pair].append(at)
    got = {(r.path, r.type): (r.payloads, r.first_seen, r.last_seen) for r in catalog.payload_coverage(spark, root).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def test_coverage_counts_a_path_once_at_any_depth(spark):
    rows = spark.createDataFrame([('{"a.b": 1, "a": {"b": 2, "c": [[{"d": null}, []]]}}',), ('{"a": 5}',), ("[1]",), ("{",), (None,)], "payload string")
    got = coverage.payload_coverage(rows.selectExpr("payload", "current_timestamp() as fetched_at")).collect()
    assert {(r.path, r.type): (r.payloads, r.share) for r in got} == {
        ("a.b", "number"): (1, 0.5), ("a", "object"): (1, 0.5), ("a", "number"): (1, 0.5), ("a.c", "array"): (1, 0.5), ("a.c[]", "array"): (1, 0.5),
        ("a.c[][]", "object"): (1, 0.5), ("a.c[][]", "array"): (1, 0.5), ("a.c[][].d", "null"): (1, 0.5)}
    assert coverage.payload_coverage(rows.limit(0).selectExpr("payload", "current_timestamp() as fetched_at")).count() == 0


def occurrences(root):
    """(place in time, item) of every video object in stored responses."""
    for r in _distinct(_load(root, "responses"), "response_id"):
        body = _obj(r["body"]) if r["body"] is not None else None
        array, items = _elements(r["kind"], body) if body is not None else (None, [])
        if array in ("itemList", "item_list") or r["kind"] == "video_detail":
            for k, item in enumerate(items):
                if isinstance(item, dict) and _text(item.get("id")) is not None:
                    yield (r["fetched_at"], r["response_id"], k), item


def counts_of(item):
    stats = item["statsV2"] if isinstance(item.get("statsV2"), dict) and item["statsV2"] else item.get("stats")
    stats = stats if isinstance(stats, dict) else {}
    return _int(stats.get("playCount")), _int(stats.get("diggCount"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_hashtag_pairs(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    tags = defaultdict(set)
    for _, item in occurrences(root):
        for tag in item.get("challenges") or []:
            if isinstance(tag, dict) and _text(tag.get("id")) is not None:
                tags[_text(item["id"])].add(_text(tag["id"]))
    single = Counter(t for own in tags.values() for t in own)
    both = Counter(p for own in tags.values() for p in itertools.combinations(sorted(own), 2))
    got = {(r.hashtag_a, r.hashtag_b): r for r in catalog.hashtag_pairs(spark, root).collect()}
    assert got.keys() == both.keys()
    for (a, b), n in both.items():
        r = got[a, b]
        assert (r.videos_a, r.videos_b, r.videos_both) == (single[a], single[b], n)
        assert close(r.lift, n * len(tags) / (single[a] * single[b]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_sound_adoption(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    weeks, everything = defaultdict(Counter), Counter()
    for r in catalog.build_videos(spark, root).collect():
        if r.sound_id is not None and r.create_time is not None:
            day = r.create_time.date()
            weeks[r.sound_id][day - dt.timedelta(days=day.weekday())] += 1
            everything[day - dt.timedelta(days=day.weekday())] += 1
    got = {(r.sound_id, r.week_start): (r.new_videos, r.previous_week, r.total_videos, round(r.share, 9)) for r in catalog.sound_adoption(spark, root).collect()}
    assert got == {(s, w): (n, own[w - dt.timedelta(days=7)], sum(m for v, m in own.items() if v <= w), round(n / everything[w], 9))
                   for s, own in weeks.items() for w, n in list(own.items())}


def words(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text.lower())
    return kept.split()


@pytest.mark.parametrize("folder", FOLDERS)
def test_hook_phrases(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    tiers = {r.post_id: r for r in posts.tier_labels(spark, root).collect()}
    hooks = {r["post_id"]: r["text_hook"] for r in _load(root, "posts")}
    found = defaultdict(list)
    for k, t in tiers.items():
        own = words(hooks[k] or "")
        for phrase in {*own, *map(" ".join, zip(own, own[1:]))}:
            found[phrase].append(t)
    overall = sum(t.viral_tier == "mega_viral" for t in tiers.values()) / len(tiers)
    got = {r.phrase: r for r in posts.hook_phrases(spark, root).collect()}
    assert got.keys() == found.keys()
    for phrase, own in found.items():
        r, share = got[phrase], sum(t.viral_tier == "mega_viral" for t in own) / len(own)
        assert (r.words, r.posts) == (1 + (" " in phrase), len(own))
        assert close(r.mean_score, sum(t.virality_score for t in own) / len(own)) and close(r.mega_share, share) and close(r.lift, share / overall)


@pytest.mark.parametrize("folder", FOLDERS)
def test_video_history(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    seen = defaultdict(list)
    for (at, *_), item in occurrences(root):
        seen[_text(item["id"]), naive(at)].append(("response", *counts_of(item)))
    for r in _distinct(_load(root, "observations"), "obs_id"):
        item = _obj(r["payload"]) if r["payload"] is not None else None
        if item is not None and _text(item.get("id")) == r["video_id"]:
            seen[r["video_id"], naive(r["fetched_at"])].append(("observation", *counts_of(item)))
    for r in _load(root, "snapshots"):
        seen[r["video_id"], naive(r["collection_timestamp"])].append(("snapshot", r["views"], r["likes"]))
    at = {r["page_id"]: naive(r["fetched_at"]) for r in _load(root, "video_pages")}
    pages = {(r.item_id, at[r.page_id]) for r in catalog.embedded_videos(spark, root).collect() if r.item_id is not None and r.views is not None}
    got = defaultdict(dict)
    for r in catalog.video_history(spark, root).collect():
        assert r.seen_at not in got[r.video_id]
        got[r.video_id][r.seen_at] = r
    known = {k: [s for s in own if s[1] is not None] for k, own in seen.items() if None not in k}
    assert {(v, t) for v, own in got.items() for t in own} == {k for k, own in known.items() if own} | pages
    for (v, t), own in known.items():
        if own and (v, t) not in pages:
            r = got[v][t]
            assert (r.views, r.likes) == (max(s[1] for s in own), max((s[2] for s in own if s[2] is not None), default=None))
            assert r.sources == sorted({s[0] for s in own})
    assert all("page" in got[v][t].sources for v, t in pages)
    for own in got.values():
        rows = [own[t] for t in sorted(own)]
        assert rows[0].views_gained is None and sum(r.views_gained for r in rows[1:]) == rows[-1].views - rows[0].views
