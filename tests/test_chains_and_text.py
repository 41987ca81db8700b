"""Token chains, the from-pages report and comment text, against plain-Python versions."""

from __future__ import annotations

import html
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex

from tests import brute
from tests.compare import normalise
from tubelake import jobs
from tubelake.plans import comments

SCALES = ["sf0.01", "odd"]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _chains(pages, resources):
    chains = defaultdict(dict)
    for p in brute.winners(pages):
        if p["resource"] in resources:
            chains[(p["load_id"], p["resource"], p["request_key"])][p["page_no"]] = p["obj"].get("nextPageToken") or None
    return chains


@pytest.mark.parametrize("scale", SCALES)
def test_order_listing_pages_by_token(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    want = []
    for (load, _, key), pages in _chains(brute.load_pages(root), {"playlistItems"}).items():
        reach, n = {}, 0
        if 0 in pages:
            while True:
                reach[n] = n
                if pages[n] is None or n + 1 not in pages:
                    break
                n += 1
        complete = 0 in pages and pages[n] is None
        for no in pages:
            want.append((load, key, no, reach.get(no), bool(complete)))
    assert normalise(_rows(jobs.order_listing_pages_by_token(spark, root))) == normalise(want)


@pytest.mark.parametrize("scale", SCALES)
def test_resume_stopped_harvest(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    loads = pd.read_parquet(f"{root}/harvest_loads.parquet")
    stopped = set(loads[loads.status == "stopped"].load_id)
    pages = brute.load_pages(root)
    pages = pages[pages.load_id.isin(stopped)]
    chains = _chains(pages, {"playlistItems", "commentThreads"})
    wanted = set(k for k in chains if k[1] == "commentThreads")
    for p in brute.winners(pages):
        if p["resource"] == "channels":
            for it in p["obj"].get("items") or []:
                up = ((it.get("contentDetails") or {}).get("relatedPlaylists") or {}).get("uploads")
                if up is not None:
                    wanted.add((p["load_id"], "playlistItems", up))
    want = []
    for k in wanted:
        got = chains.get(k, {})
        n = -1
        while n + 1 in got:
            n += 1
        if n >= 0 and got[n] is None:
            continue
        want.append((k[0], k[1], k[2], n + 1, got[n] if n >= 0 else None))
    assert normalise(_rows(jobs.resume_stopped_harvest(spark, root))) == normalise(want)


@pytest.mark.parametrize("scale", SCALES)
def test_new_videos_since_warehouse(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    known = set(pd.read_parquet(f"{root}/videos.parquet").video_id)
    best = {}
    for p in brute.winners(brute.load_pages(root)):
        if p["resource"] != "playlistItems":
            continue
        for pos, it in enumerate(p["obj"].get("items") or []):
            cd = it.get("contentDetails") or {}
            v = cd.get("videoId")
            if v is None or v in known:
                continue
            rank = (p["load_id"], p["page_no"], p["request_key"], pos)
            if v not in best or rank < best[v][0]:
                best[v] = (rank, (v, p["request_key"], p["load_id"], cd.get("videoPublishedAt")))
    assert normalise(_rows(jobs.new_videos_since_warehouse(spark, root))) == normalise([b[1] for b in best.values()])


@pytest.mark.parametrize("scale", SCALES)
def test_top_liked_videos_from_pages(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    pages = brute.load_pages(root)
    pages = pages[pages.load_id == 17]
    names = defaultdict(set)
    for c in brute.channels(pages):
        names[c[0]].add(c[2])
    triples = {(v[3], n, v[7]) for v in brute.videos(pages) if v[2] is not None for n in names.get(v[2], ())}

    def key(t):
        return (t[2] is None, -(t[2] or 0), t[0] is not None, t[0] or "", t[1] is not None, t[1] or "")

    want = [(i + 1,) + t for i, t in enumerate(sorted(triples, key=key)[:10])]
    assert _rows(jobs.top_liked_videos_from_pages(spark, root)) == want


def _plain(display: str) -> str:
    t = re.sub(r"(?i)<br>", "\n", display)
    t = re.sub(r"<[^>]*>", "", t)
    return html.unescape(t)


@pytest.mark.parametrize("scale", SCALES)
def test_comment_display_to_plain(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    c = pd.read_parquet(f"{root}/video_comments.parquet").drop_duplicates(["comment_id", "load_id"])
    want = [(r.comment_id, r.load_id, _plain(r.textDisplay), _plain(r.textDisplay) == r.textOriginal)
            for r in c.itertuples()]
    assert normalise(_rows(jobs.comment_display_to_plain(spark, root))) == normalise(want)


def test_plain_text_cases(spark):
    # Made-up display texts for the test.
    cases = ["a<br>b", "x &amp; y &lt;3", "<a href=\"u\">link</a> &#39;q&#39; &#x1F600;", "1 < 2", "&hellip;&nbsp;"]
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    from tubelake.functions.text import html_to_plain

    got = [r[0] for r in df.select(html_to_plain(df["t"])).collect()]
    assert got == ["a\nb", "x & y <3", "link 'q' \U0001F600", "1 < 2", "… "]


_WORD = regex.compile(r"[\p{L}\p{N}]+")


def _current(root):
    c = pd.read_parquet(f"{root}/video_comments.parquet")
    return c.sort_values("load_id").groupby("comment_id").tail(1)


@pytest.mark.parametrize("scale", SCALES)
def test_top_comment_terms(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    counts, docs = Counter(), defaultdict(set)
    for r in _current(root).itertuples():
        for w in _WORD.findall(unicodedata.normalize("NFC", r.textOriginal)):
            w = w.casefold()
            counts[(r.videoId, w)] += 1
            docs[(r.videoId, w)].add(r.comment_id)
    per = defaultdict(list)
    for (v, w), n in counts.items():
        per[v].append((-n, w))
    want = [(v, i + 1, w, -n, len(docs[(v, w)])) for v, ws in per.items() for i, (n, w) in enumerate(sorted(ws)[:10])]
    assert normalise(_rows(jobs.top_comment_terms(spark, root))) == normalise(want)


def test_terms_of_odd_comments_are_counted_within_the_comment(spark):
    rows = [("a", 1, "v", "old words"), ("a", 2, "v", "Tea tea, TEA and cake"), ("a", 2, "v", "Tea tea, TEA and cake"), ("b", 1, "v", "cake"),
            ("c", 1, "v", None), ("d", 1, "w", " ?! "), ("e", 1, None, "tea tea"), ("f", 1, None, "tea")]
    terms = comments.top_comment_terms(spark.createDataFrame(rows, "comment_id string, load_id long, videoId string, textOriginal string"))
    assert sorted(_rows(terms), key=str) == [("v", 1, "tea", 3, 1), ("v", 2, "cake", 2, 2), ("v", 3, "and", 1, 1), (None, 1, "tea", 3, 2)]
    # Words by comment are many more than words by video, and would fill the memory of a task.
    assert not re.search(r"keys=\[[^\]]*word[^\]]*comment_id", terms._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("scale", SCALES)
def test_comment_hashtags(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    tag = regex.compile(r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)")
    cs, vs = defaultdict(set), defaultdict(set)
    for r in _current(root).itertuples():
        for t in tag.findall(unicodedata.normalize("NFC", r.textOriginal)):
            t = unicodedata.normalize("NFC", t.lower())
            cs[t].add(r.comment_id)
            vs[t].add(r.videoId)
    want = [(t, len(cs[t]), len(vs[t])) for t in cs]
    assert normalise(_rows(jobs.comment_hashtags(spark, root))) == normalise(want)
