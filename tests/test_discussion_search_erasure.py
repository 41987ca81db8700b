"""Influence, search and erasure against plain-Python versions over the same tables."""

from __future__ import annotations

import json
import math
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex

from tests import brute
from tests.compare import normalise
from tubelake import jobs
from tubelake.operators.numbering import running_total
from tubelake.plans import discussion, search

SCALES = ["sf0.001", "odd"]


def _author(text):
    return None if text is None else json.loads(text)["value"]


def _influence(links: Counter) -> dict[str, float]:
    """The stationary distribution as the solution of a dense linear system."""
    names = sorted({a for link in links for a in link})
    at, n = {a: i for i, a in enumerate(names)}, len(names)
    out = Counter()
    for (b, _), k in links.items():
        out[b] += k
    follow = np.zeros((n, n))
    for (b, a), k in links.items():
        follow[at[a], at[b]] = k / out[b]
    for b in names:
        if not out[b]:
            follow[:, at[b]] = 1 / n
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n)))) if n else {}


@pytest.mark.parametrize("scale", SCALES)
def test_influence_solves_its_equations(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"

    def current(rows, thread):
        best = {}
        for r in rows:
            rank = (-r[1], r[thread], r[3], r[4])
            if r[0] is not None and (r[0] not in best or rank < best[r[0]][0]):
                best[r[0]] = (rank, r)
        return {k: r for k, (_, r) in best.items()}

    comments = {k: _author(r[11]) for k, r in current(brute.comments(brute.load_pages(root)), 2).items()}
    replies = current(brute.replies(brute.load_pages(root, "reply_pages")), 2).values()
    links = Counter((_author(r[10]), comments.get(r[2])) for r in replies)
    links = Counter({(b, a): n for (b, a), n in links.items() if a and b and a != b})
    want = _influence(links)
    got = {r["author_channel_id"]: r for r in jobs.discussion_leaders(spark, root).collect()}
    assert set(got) == set(want) and len(want) > 0
    for a, x in want.items():
        assert got[a]["influence"] == pytest.approx(x, rel=1e-7)
        assert got[a]["replies"] == sum(n for (_, t), n in links.items() if t == a)
        assert got[a]["repliers"] == sum(t == a for _, t in links)


def test_influence_on_circles_and_without_links(spark):
    links = [("a", "b", 2), ("b", "a", 1), ("b", "c", 3), ("d", "b", 1), ("c", "b", 1)]
    schema = "source string, target string, replies long"
    got = {r["author_channel_id"]: r["influence"] for r in discussion.discussion_leaders(spark.createDataFrame(links, schema)).collect()}
    assert got == pytest.approx(_influence(Counter({(b, a): n for b, a, n in links})), rel=1e-8)
    assert sum(got.values()) == pytest.approx(1)
    assert discussion.discussion_leaders(spark.createDataFrame([], schema)).count() == 0


def _words(text):
    return [w.casefold() for w in regex.findall(r"[\p{L}\p{N}]+", unicodedata.normalize("NFC", text))]


def _ranked(texts: dict, query: str, k: int) -> list[tuple]:
    counts = {key: Counter(_words(t)) for key, t in texts.items()}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    scores = Counter()
    for w in set(_words(query)):
        n = sum(w in c for c in counts.values())
        for key, c in counts.items():
            if c[w]:
                scores[key] += math.log(1 + (len(counts) - n + 0.5) / (n + 0.5)) * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * c.total() / mean)
    best = sorted((-round(s, 6), key) for key, s in scores.items())[:k]
    return [(query, i + 1, *key, -s) for i, (s, key) in enumerate(best)]


@pytest.mark.parametrize("scale", SCALES)
def test_search_ranks_like_a_scan_of_all_texts(spark, data_dir, scale, tmp_path):
    root, texts = f"{data_dir}/{scale}", {}
    for table, kind, key, parts in [("videos", "video", "video_id", ["title", "description"]), ("video_comments", "comment", "comment_id", ["textOriginal"]),
                                    ("channel_details", "channel", "Channel_id", ["Channel_name", "Channel_description"])]:
        rows = pd.read_parquet(f"{root}/{table}.parquet", columns=[key, "load_id", *parts]).sort_values("load_id", kind="stable")
        texts |= {(kind, r[key]): " ".join(r[p] or "" for p in parts) for r in rows.to_dict("records")}
    queries = ["live stream", "behind the scenes", "Scenes the BEHIND", "nosuchword", "..."]
    got = jobs.search_catalogue(spark, root, str(tmp_path), queries).collect()
    assert normalise(got) == normalise([r for q in queries for r in _ranked(texts, q, 10)])


def test_later_searches_need_only_the_index(spark, tmp_path):
    index = search.WordIndex(spark, str(tmp_path / "words"))
    assert not index.exists()
    index.build(spark.createDataFrame([("video", "a", "red red fox"), ("video", "b", None), ("comment", "c", "Fox")], "kind string, doc_id string, text string"))
    again = search.WordIndex(spark, str(tmp_path / "words"))
    assert again.exists()
    assert [(r["rank"], r["doc_id"]) for r in again.search(["fox"], 5).orderBy("rank").collect()] == [(1, "c"), (2, "a")]
    again.build(spark.createDataFrame([("video", "z", "fox")], "kind string, doc_id string, text string"))
    assert [r["doc_id"] for r in again.search(["fox", "red"], 5).collect()] == ["z"]


@pytest.mark.parametrize("scale", SCALES)
def test_erasure_removes_what_the_authors_wrote_and_nothing_else(spark, data_dir, scale, tmp_path):
    root, first, second = f"{data_dir}/{scale}", str(tmp_path / "first"), str(tmp_path / "second")
    comments = pd.read_parquet(f"{root}/video_comments.parquet")
    authors = sorted({_author(a) for a in comments["authorChannelId"].dropna() if brute.parse(a) and "value" in brute.parse(a)})[:40]
    report = jobs.erase_authors(spark, root, authors, first).collect()

    def theirs(resource, item):
        snippet = brute.top_level(item) if resource == "commentThreads" else item.get("snippet") or {}
        return (snippet.get("authorChannelId") or {}).get("value") in authors

    want, bodies = [], {}
    for table in ("api_pages", "reply_pages"):
        for p in brute.load_pages(root, table).to_dict("records"):
            page, counts = brute.parse(p["body"]), (None, None)
            if p["resource"] in ("commentThreads", "comments"):
                if page is None:
                    continue
                items = page.get("items") or []
                left = [i for i in items if not theirs(p["resource"], i)]
                counts = (len(items) - len(left), len(left))
                if "items" in page:
                    page["items"] = left
            want.append((table, p["load_id"], str(p["page_id"]), *counts))
            bodies[p["page_id"]] = page if page is not None else p["body"]
    kept = [r for r in comments.to_dict("records") if (brute.parse(r["authorChannelId"] or "") or {}).get("value") not in authors]
    want += [("video_comments", r["load_id"], r["comment_id"], None, None) for r in kept]
    assert normalise(report) == normalise(want)
    assert sum(r["items_removed"] or 0 for r in report) > 0
    for table in ("api_pages", "reply_pages"):
        for r in spark.read.parquet(f"{first}/{table}.parquet").select("page_id", "body").collect():
            page = brute.parse(r["body"])
            assert (page if page is not None else r["body"]) == bodies[r["page_id"]]

    again = jobs.erase_authors(spark, first, authors, second).collect()
    assert len(again) == len(report) and not any(r["items_removed"] for r in again)


def test_running_total_over_uneven_values(spark):
    rows = [(i, (i * 37) % 11) for i in range(500)]
    got = {r["k"]: r["before"] for r in running_total(spark.createDataFrame(rows, "k long, v long"), [discussion.F.col("k").asc()], "v", "before").collect()}
    assert got == {k: sum(v for _, v in rows[:k]) for k, _ in rows}
