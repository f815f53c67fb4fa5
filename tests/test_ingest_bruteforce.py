"""Payload jobs against plain-Python versions of the same rules, row by row."""

import json
import math
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from clipmetrics.plans import catalog

FOLDERS = ["sf0.01", "odd"]


def _load(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _obj(text):
    try:
        o = json.loads(text, parse_float=Decimal)
    except Exception:
        return None
    return o if isinstance(o, dict) else None


def _int(v):
    """Counter rule: numbers truncated, integer text parsed, else None."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, Decimal):
        return int(v)
    if isinstance(v, str):
        try:
            return int(v.strip())
        except ValueError:
            return None
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


ARRAYS = {"itemList": "id", "item_list": "id", "comments": "cid", "playList": None, "user_list": None}


def _elements(kind, body):
    if kind.endswith("_detail"):
        if kind == "video_detail":
            it = (body.get("itemInfo") or {}).get("itemStruct") if isinstance(body.get("itemInfo"), dict) else None
        elif kind == "user_detail":
            it = (body.get("userInfo") or {}).get("user") if isinstance(body.get("userInfo"), dict) else None
        elif kind == "hashtag_detail":
            it = (body.get("challengeInfo") or {}).get("challenge") if isinstance(body.get("challengeInfo"), dict) else None
        elif kind == "sound_detail":
            it = body.get("music") if isinstance(body.get("music"), dict) else (
                (body.get("musicInfo") or {}).get("music") if isinstance(body.get("musicInfo"), dict) else None)
        else:
            it = body.get("mixInfo")
        return "detail", [it]
    for name in ARRAYS:
        if isinstance(body.get(name), list):
            return name, body[name]
    return None, []


def _item_id(kind, array, e):
    if not isinstance(e, dict):
        return None
    if array == "detail":
        if kind == "playlist_detail":
            i = _text(e.get("id"))
            return i if i else _text(e.get("mixId"))
        return _text(e.get("id"))
    if array in ("itemList", "item_list"):
        return _text(e.get("id"))
    if array == "comments":
        return _text(e.get("cid"))
    if array == "playList":
        i = _text(e.get("id"))
        return i if i else _text(e.get("mixId"))
    if array == "user_list":
        ui = e.get("user_info")
        return _text(ui.get("user_id")) if isinstance(ui, dict) else None


def _distinct(rows, key):
    seen = {}
    for r in rows:
        seen.setdefault(r[key], r)
    return list(seen.values())


def expected_feed_items(root):
    rows = _distinct(_load(root, "responses"), "response_id")
    passes = {}
    for r in rows:
        body = _obj(r["body"]) if r["body"] is not None else None
        if body is None:
            continue
        passes.setdefault((r["kind"], r["parent_id"], r["fetched_at"]), []).append((r, body))
    out = set()
    for key, pages in passes.items():
        pos = 0
        for r, body in sorted(pages, key=lambda p: (p[0]["page_no"], p[0]["response_id"])):
            array, elems = _elements(r["kind"], body)
            for e in elems:
                i = _item_id(r["kind"], array, e)
                if i is not None:
                    out.add((key[0], key[1], key[2].replace(tzinfo=None), pos, i, r["response_id"]))
                pos += 1
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_items(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {tuple(r) for r in catalog.feed_items(spark, root).collect()}
    assert got == expected_feed_items(root)


def expected_triage(root):
    out = {}
    for r in _distinct(_load(root, "responses"), "response_id"):
        b = r["body"]
        if b is None:
            out[r["response_id"]] = ("missing", 0)
            continue
        if b.strip() == "":
            out[r["response_id"]] = ("empty", 0)
            continue
        body = _obj(b)
        if body is None:
            out[r["response_id"]] = ("invalid_json", 0)
            continue
        code = body.get("statusCode", body.get("status_code"))
        ok = code is not None and not isinstance(code, bool) and isinstance(code, (int, Decimal)) and code == 0
        array, elems = _elements(r["kind"], body)
        items = (1 if isinstance(elems[0], dict) else 0) if array == "detail" else len(elems)
        out[r["response_id"]] = ("ok" if ok else "unexpected_status", items)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_triage(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.response_id: (r.status, r.items) for r in catalog.ingest_responses(spark, root).collect()}
    assert got == expected_triage(root)


def _stats(o):
    v2 = o.get("statsV2")
    return v2 if isinstance(v2, dict) and v2 else (o.get("stats") if isinstance(o.get("stats"), dict) else {})


def expected_videos(root):
    best = {}
    for r in _distinct(_load(root, "responses"), "response_id"):
        body = _obj(r["body"]) if r["body"] is not None else None
        if body is None:
            continue
        array, elems = _elements(r["kind"], body)
        if not (array in ("itemList", "item_list") or (array == "detail" and r["kind"] == "video_detail")):
            continue
        for idx, o in enumerate(elems):
            if not isinstance(o, dict) or _text(o.get("id")) is None:
                continue
            k = (r["fetched_at"], r["response_id"], idx)
            vid = _text(o.get("id"))
            if vid not in best or k > best[vid][0]:
                best[vid] = (k, o)
    out = {}
    for vid, (k, o) in best.items():
        a = o.get("author")
        st = _stats(o)
        ct = _int(o.get("createTime"))
        out[vid] = (
            _text(a.get("id")) if isinstance(a, dict) else None,
            _text(a.get("uniqueId")) if isinstance(a, dict) else (a if isinstance(a, str) else None),
            _text(o["music"].get("id")) if isinstance(o.get("music"), dict) else None,
            ct if ct and ct > 0 else None,
            _int(st.get("playCount")), _int(st.get("diggCount")),
            len(o["challenges"]) if isinstance(o.get("challenges"), list) else 0)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_build_videos(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {}
    for r in catalog.build_videos(spark, root).collect():
        ct = int(r.create_time.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()) if r.create_time else None
        got[r.video_id] = (r.author_id, r.author_username, r.sound_id, ct, r.views, r.likes, r.hashtag_count)
    assert got == expected_videos(root)


SIGI = '<script id="SIGI_STATE" type="application/json">'
UNI = '<script id="__UNIVERSAL_DATA_FOR_REHYDRATION__" type="application/json">'


def expected_pages(root):
    out = {}
    for p in _load(root, "video_pages"):
        html, url = p["html"], p["url"]
        vid = url.split("/video/", 1)[1].split("?", 1)[0] if "/video/" in url else None
        tag = SIGI if SIGI in html else (UNI if UNI in html else None)
        if tag is None:
            out[p["page_id"]] = (None, None, "no_tag")
            continue
        rest = html[html.find(tag) + len(tag):]
        if "</script>" not in rest:
            out[p["page_id"]] = (None, None, "unclosed_tag")
            continue
        try:
            data = json.loads(rest[:rest.find("</script>")], parse_float=Decimal)
        except Exception:
            out[p["page_id"]] = (None, None, "invalid_json")
            continue
        if tag == SIGI:
            item = (data.get("ItemModule") or {}).get(vid) if isinstance(data, dict) else None
        else:
            detail = (data.get("__DEFAULT_SCOPE__") or {}).get("webapp.video-detail") or {}
            sc = detail.get("statusCode", 0)
            if "statusCode" in detail and not (isinstance(sc, (int, Decimal)) and not isinstance(sc, bool) and sc == 0):
                out[p["page_id"]] = (None, None, "bad_status")
                continue
            item = (detail.get("itemInfo") or {}).get("itemStruct")
        if item is None:
            out[p["page_id"]] = (None, None, "no_item")
            continue
        out[p["page_id"]] = (_text(item.get("id")), _int(_stats(item).get("playCount")), None)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_embedded_videos(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.page_id: (r.item_id, r.views, r.reject_reason) for r in catalog.embedded_videos(spark, root).collect()}
    assert got == expected_pages(root)


def expected_flat(root):
    out = {}
    for r in _distinct(_load(root, "observations"), "obs_id"):
        o = _obj(r["payload"]) if r["payload"] is not None else None
        if o is None or not _text(o.get("id")):
            continue
        v2 = o.get("statsV2")
        st = v2 if isinstance(v2, dict) else (o.get("stats") if isinstance(o.get("stats"), dict) else {})
        a = o.get("author")
        user = _text(a.get("uniqueId")) if isinstance(a, dict) else (a if isinstance(a, str) else None)
        views = _int(st.get("playCount")) or 0
        likes = _int(st.get("diggCount")) or 0
        ct = _int(o.get("createTime"))
        age = None
        if ct and ct > 0:
            age = float(round(Decimal(str((r["fetched_at"].timestamp() - ct) / 3600)), 2))
        tags = ", ".join(_text(c.get("title")) or "" for c in o.get("challenges") or [] if isinstance(c, dict))
        ds = a.get("duetSetting") if isinstance(a, dict) else None
        duet = (not isinstance(a, dict)) or ("duetSetting" not in a) or (
            isinstance(ds, (int, Decimal)) and not isinstance(ds, bool) and ds == 0)
        er = float(round(Decimal(repr(likes / views * 100)), 4)) if views > 0 else 0.0
        out[r["obs_id"]] = (_text(o["id"]), f"https://clips.example/@{user if user is not None else 'unknown'}/video/{_text(o['id'])}",
                            age, tags, views, likes, er, duet)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_videos(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.obs_id: (r.video_id, r.video_url, r.hours_since_upload, r.hashtags, r.views, r.likes,
                      r.engagement_rate, r.duet_enabled)
           for r in catalog.flatten_videos(spark, root).collect()}
    exp = expected_flat(root)
    assert set(got) == set(exp)
    for k in exp:
        g, e = got[k], exp[k]
        assert g[:2] == e[:2] and g[3:6] == e[3:6] and g[7] == e[7], (k, g, e)
        assert (g[2] is None and e[2] is None) or math.isclose(g[2], e[2], abs_tol=0.011), (k, g, e)
        assert math.isclose(g[6], e[6], abs_tol=1e-4), (k, g, e)
