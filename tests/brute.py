"""Plain-Python restatements of the page rules, row by row, for testing."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

DECIMAL = re.compile(r"[0-9]+\Z")


def load_pages(root: str, table: str = "api_pages") -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{table}.parquet")


def parse(body: str):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def winners(pages: pd.DataFrame) -> list[dict]:
    """Usable pages, one per (load, resource, key, page): latest fetch, then largest id."""
    best: dict = {}
    for r in pages.to_dict("records"):
        obj = parse(r["body"])
        if obj is None or "error" in obj:
            continue
        k = (r["load_id"], r["resource"], r["request_key"], r["page_no"])
        rank = (r["fetched_at"], r["page_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, dict(r, obj=obj))
    return [v[1] for v in best.values()]


def exact(text):
    if text is None:
        return None
    text = str(text)
    if not DECIMAL.match(text) or int(text) >= 2**63:
        raise ValueError(text)
    return int(text)


def instant(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def land(pages: pd.DataFrame) -> list[tuple]:
    out = []
    for p in winners(pages):
        items = p["obj"].get("items")
        token = p["obj"].get("nextPageToken") or None
        out.append((p["page_id"], p["load_id"], p["resource"], p["request_key"], p["page_no"],
                    len(items) if isinstance(items, list) else 0, token, p["fetched_at"].to_pydatetime()))
    return out


def _items(pages, resource):
    for p in winners(pages):
        if p["resource"] != resource:
            continue
        items = p["obj"].get("items")
        for pos, item in enumerate(items if isinstance(items, list) else []):
            if isinstance(item, dict):
                yield p, pos, item


def channels(pages) -> list[tuple]:
    best = {}
    for p, pos, it in _items(pages, "channels"):
        sn, st = it.get("snippet") or {}, it.get("statistics") or {}
        up = ((it.get("contentDetails") or {}).get("relatedPlaylists") or {}).get("uploads")
        need = [it.get("id"), sn.get("title"), sn.get("description"), sn.get("publishedAt"), st.get("viewCount"),
                st.get("videoCount"), up]
        if any(v is None for v in need):
            continue
        try:
            row = (it["id"], p["load_id"], sn["title"], sn["description"], exact(st.get("subscriberCount")),
                   exact(st["viewCount"]), exact(st["videoCount"]), instant(sn["publishedAt"]), up,
                   p["fetched_at"].to_pydatetime())
        except ValueError:
            continue
        k = (it["id"], p["load_id"])
        rank = (p["fetched_at"], p["page_id"], pos)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, row)
    return [v[1] for v in best.values()]


def videos(pages) -> list[tuple]:
    best = {}
    for p, pos, it in _items(pages, "videos"):
        if it.get("id") is None:
            continue
        sn, st = it.get("snippet") or {}, it.get("statistics") or {}
        try:
            row = (it["id"], p["load_id"], sn.get("channelId"), sn.get("title"), sn.get("description"),
                   instant(sn.get("publishedAt")), exact(st.get("viewCount")), exact(st.get("likeCount")),
                   exact(st.get("commentCount")), p["fetched_at"].to_pydatetime())
        except ValueError:
            continue
        k = (it["id"], p["load_id"])
        rank = (p["fetched_at"], p["page_id"], pos)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, row)
    return [v[1] for v in best.values()]


def playlists(pages) -> list[tuple]:
    out = []
    for p, pos, it in _items(pages, "playlists"):
        if p["page_no"] != 0:
            continue
        sn, cd = it.get("snippet") or {}, it.get("contentDetails") or {}
        if any(v is None for v in (sn.get("title"), sn.get("description"), sn.get("publishedAt"), cd.get("itemCount"))):
            continue
        try:
            n = exact(cd["itemCount"])
        except ValueError:
            continue
        out.append((p["request_key"], p["load_id"], pos, sn["title"], sn["description"], sn["publishedAt"], n))
    return out


def listing(pages) -> list[tuple]:
    chains: dict = {}
    for p in winners(pages):
        if p["resource"] == "playlistItems":
            chains.setdefault((p["request_key"], p["load_id"]), []).append(p)
    out = []
    for (key, load), ps in chains.items():
        n = 0
        for p in sorted(ps, key=lambda q: q["page_no"]):
            for pos, it in enumerate(p["obj"].get("items") or []):
                cd = it.get("contentDetails") or {}
                if cd.get("videoId") is None:
                    continue
                out.append((key, load, p["page_no"], pos, n, cd["videoId"], cd.get("videoPublishedAt")))
                n += 1
    return out


def _snippet(c: dict) -> tuple:
    a = c.get("authorChannelId")
    author = None if not isinstance(a, dict) or a.get("value") is None else '{"value": ' + json.dumps(a["value"]) + "}"
    return (c.get("textDisplay"), c.get("textOriginal"), c.get("authorDisplayName"), c.get("authorProfileImageUrl"),
            c.get("authorChannelUrl"), author, c.get("canRate"), c.get("viewerRating"), c.get("likeCount"), c.get("publishedAt"), c.get("updatedAt"))


def top_level(it: dict) -> dict:
    return ((it.get("snippet") or {}).get("topLevelComment") or {}).get("snippet") or {}


def comments(pages) -> list[tuple]:
    return [(it.get("id"), p["load_id"], p["request_key"], p["page_no"], pos, top_level(it).get("videoId"), *_snippet(top_level(it)))
            for p, pos, it in _items(pages, "commentThreads")]


def replies(pages) -> list[tuple]:
    return [(it["id"], p["load_id"], p["request_key"], p["page_no"], pos, *_snippet(it.get("snippet") or {}))
            for p, pos, it in _items(pages, "comments") if it.get("id") is not None]


def records(pages) -> list[tuple]:
    """Every cell of the table that holds all keys of the comment records."""
    rows = [(p["load_id"], p["request_key"], p["page_no"], pos, top_level(it)) for p, pos, it in _items(pages, "commentThreads") if top_level(it)]
    out = []
    for key in {k for r in rows for k in r[4]}:
        values = [r[4][key] for r in rows if r[4].get(key) is not None]
        kind = "STRING"
        if values and all(isinstance(v, bool) for v in values):
            kind = "BOOLEAN"
        elif values and not any(isinstance(v, bool) for v in values):
            kind = "BIGINT" if all(isinstance(v, int) and -2**63 <= v < 2**63 for v in values) else \
                "DOUBLE" if all(isinstance(v, (int, float)) for v in values) else "STRING"
        for *place, record in rows:
            v = record.get(key)
            text = v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
            out.append((*place, key, kind, text))
    return out


def snippet_keys(pages) -> list[tuple]:
    counts: dict = {}
    names = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array",
             type(None): "null"}
    for _, _, it in _items(pages, "commentThreads"):
        c = ((it.get("snippet") or {}).get("topLevelComment") or {}).get("snippet") or {}
        for k, v in c.items():
            key = (k, names[type(v)])
            counts[key] = counts.get(key, 0) + 1
    return [(k, t, n) for (k, t), n in counts.items()]


def reply_coverage(pages) -> list[tuple]:
    acc: dict = {}
    for p, _, it in _items(pages, "commentThreads"):
        n = (it.get("snippet") or {}).get("totalReplyCount")
        a = acc.setdefault((p["request_key"], p["load_id"]), [0, 0, 0])
        a[0] += 1
        a[1] += n or 0
        a[2] += 1 if (n or 0) > 0 else 0
    return [(k[0], k[1], *v) for k, v in acc.items()]
