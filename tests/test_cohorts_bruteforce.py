"""Cohort selection, collection and comment statistics against plain Python."""

import datetime as dt
import os
from decimal import Decimal, ROUND_HALF_EVEN

import pytest

from clipmetrics.plans import catalog, tracking
from tests.test_ingest_bruteforce import _distinct, _elements, _int, _load, _obj, _text

FOLDERS = ["sf0.01", "odd"]


def _naive(ts):
    return ts.replace(tzinfo=None)


def expected_collect(root):
    obs = _distinct(_load(root, "observations"), "obs_id")
    by_video = {}
    for o in obs:
        body = _obj(o["payload"]) if o["payload"] is not None else None
        if body is None or _text(body.get("id")) != o["video_id"]:
            continue
        by_video.setdefault(o["video_id"], []).append((o, body))
    out = {}
    for c in _load(root, "cohorts"):
        for col in c["collections"]:
            start = col["collected_at"]
            end = start + dt.timedelta(hours=1)
            for vid in set(v for v in c["video_ids"] if v is not None):
                cands = [(o["fetched_at"], o["obs_id"], body) for o, body in by_video.get(vid, [])
                         if start <= o["fetched_at"] < end]
                if not cands:
                    continue
                f, _, body = max(cands, key=lambda x: (x[0], x[1]))
                v2 = body.get("statsV2")
                st = v2 if isinstance(v2, dict) else (body.get("stats") if isinstance(body.get("stats"), dict) else {})
                out[(c["cohort_id"], col["timepoint"], vid)] = (
                    _naive(f), _int(st.get("playCount")) or 0, _int(st.get("diggCount")) or 0,
                    _int(st.get("collectCount")) or 0)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_cohort_collect(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    got = {(r.cohort_id, r.timepoint, r.video_id): (r.collection_timestamp, r.views, r.likes, r.saves)
           for r in tracking.cohort_collect(spark, root, out=str(tmp_path / "c")).collect()}
    assert got == expected_collect(root)


def expected_candidates(root, count=100):
    rows = [r for r in _distinct(_load(root, "responses"), "response_id") if r["kind"] == "trending"]
    passes = {}
    for r in rows:
        body = _obj(r["body"]) if r["body"] is not None else None
        if body is not None:
            passes.setdefault(r["fetched_at"], []).append((r, body))
    out = set()
    for f, pages in passes.items():
        items = []
        for r, body in sorted(pages, key=lambda p: (p[0]["page_no"], p[0]["response_id"])):
            _, elems = _elements(r["kind"], body)
            items.extend(elems)
        seen, keep = set(), []
        for pos, it in enumerate(items[:2 * count]):
            if not isinstance(it, dict):
                continue
            vid, ct = _text(it.get("id")), _int(it.get("createTime"))
            if vid is None or not ct or ct <= 0 or vid in seen:
                continue
            seen.add(vid)
            keep.append((vid, pos, ct))
        keep.sort(key=lambda k: (-k[2], k[1]))
        for rank, (vid, pos, ct) in enumerate(keep[:count], start=1):
            out.add((_naive(f), vid, rank, pos, ct))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_cohort_candidates(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {tuple(r) for r in tracking.cohort_candidates(spark, root).collect()}
    assert got == expected_candidates(root)


def expected_comment_stats(root):
    rows = [r for r in _distinct(_load(root, "responses"), "response_id") if r["kind"] == "comments"]
    latest = {}
    for r in rows:
        if _obj(r["body"]) if r["body"] is not None else None:
            latest[r["parent_id"]] = max(latest.get(r["parent_id"], r["fetched_at"]), r["fetched_at"])
    out = {}
    for vid, f in latest.items():
        pages = sorted([r for r in rows if r["parent_id"] == vid and r["fetched_at"] == f
                        and (_obj(r["body"]) if r["body"] is not None else None)],
                       key=lambda r: (r["page_no"], r["response_id"]))
        seen, sample = set(), []
        for r in pages:
            _, elems = _elements("comments", _obj(r["body"]))
            for e in elems:
                cid = _text(e.get("cid")) if isinstance(e, dict) else None
                if cid is None or cid in seen:
                    continue
                seen.add(cid)
                sample.append((_text(e.get("text")), _int(e.get("digg_count")) or 0))
        sample = sample[:20]
        if not sample:
            continue
        best = max(range(len(sample)), key=lambda i: (sample[i][1], -i))
        avg = float(Decimal(repr(sum(s[1] for s in sample) / len(sample))).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        text = sample[best][0]
        out[vid] = (text[:100] if text is not None else None, sample[best][1], avg, len(sample))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_comment_stats(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.video_id: (r.top_comment_text, r.top_comment_likes, r.avg_comment_likes, r.comments_sampled)
           for r in catalog.comment_stats(spark, root).collect()}
    assert got == expected_comment_stats(root)
