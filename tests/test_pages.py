"""Landing and extraction agree with a row-by-row restatement of the page rules."""

from __future__ import annotations

import pytest

from tests import brute
from tests.compare import normalise
from tubelake import jobs
from tubelake.sources import extract

SCALES = ["sf0.01", "odd", "sf0.001"]

CASES = [
    ("land_api_pages", brute.land),
    ("extract_channels", brute.channels),
    ("extract_videos", brute.videos),
    ("extract_playlists", brute.playlists),
    ("extract_playlist_video_ids", brute.listing),
    ("extract_comments", brute.comments),
    ("records_to_table", brute.records),
    ("comment_snippet_keys", brute.snippet_keys),
    ("comment_reply_coverage", brute.reply_coverage),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,rule", CASES, ids=[c[0] for c in CASES])
def test_matches_row_by_row_rules(spark, data_dir, scale, name, rule):
    root = f"{data_dir}/{scale}"
    got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    want = rule(brute.load_pages(root))
    assert normalise(got) == normalise(want)


@pytest.mark.parametrize("scale", SCALES)
def test_replies_match_row_by_row_rules(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = [tuple(r) for r in jobs.extract_comment_replies(spark, root).collect()]
    assert normalise(got) == normalise(brute.replies(brute.load_pages(root, "reply_pages")))


def test_quarantine_reasons(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/odd/api_pages.parquet")
    from tubelake.sources.pages import land_pages

    reasons = {r["reason"] for r in land_pages(pages).quarantine.collect()}
    assert {"malformed", "error"} <= reasons


def test_bad_counters_are_quarantined(spark):
    # Made-up pages for the test: one good video, one with a non-decimal counter, one without id.
    body = ('{"items": [{"id": "v1", "statistics": {"viewCount": "12"}},'
            ' {"id": "v2", "statistics": {"viewCount": "1.5e3"}}, {"snippet": {"title": "x"}}]}')
    pages = spark.createDataFrame(
        [(1, 5, "videos", "v1,v2", 0, body, None)],
        "page_id bigint, load_id bigint, resource string, request_key string, page_no int, body string, fetched_at timestamp")
    pages = pages.selectExpr("page_id", "load_id", "resource", "request_key", "page_no", "body",
                             "timestamp'2025-01-01 00:00:00' as fetched_at")
    e = extract.extract_videos(pages)
    assert [r["video_id"] for r in e.rows.collect()] == ["v1"]
    assert sorted(r["reason"] for r in e.quarantine.collect()) == ["bad counter", "missing id"]


def test_migrate_counts_match_extractions(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r["table_name"]: (r["rows_written"], r["rows_quarantined"])
           for r in jobs.migrate_lake_to_warehouse(spark, root, 17).collect()}
    pages = brute.load_pages(root)
    pages = pages[pages.load_id == 17]
    assert got["channel_details"][0] == len(brute.channels(pages))
    assert got["videos"][0] == len(brute.videos(pages))
    assert got["playlist_details"][0] == len(brute.playlists(pages))
    assert got["video_comments"][0] == len(brute.comments(pages))
