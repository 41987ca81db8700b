"""Properties: paging round trips, batch laws, and invariance to layout and repeats."""

from __future__ import annotations

import json
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import normalise
from tubelake.plans import harvest, listings, reports
from tubelake.sources import extract

PAGE_SCHEMA = ("page_id bigint, load_id bigint, resource string, request_key string, page_no int, body string,"
               " fetched_at timestamp")
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

video_ids = st.text(alphabet=string.ascii_letters + string.digits + "-_", min_size=11, max_size=11)


def listing_pages(playlist: str, ids: list[str], load: int, retry_every: int = 0):
    """Render a listing as response pages of fifty, with next-page tokens.

    Made-up pages for the test; with retry_every, every n-th page is first
    stored as an error body and fetched again later.
    """
    rows, pid = [], 0
    chunks = [ids[i:i + 50] for i in range(0, len(ids), 50)] or [[]]
    for n, chunk in enumerate(chunks):
        body = {"items": [{"contentDetails": {"videoId": v}} for v in chunk]}
        if n + 1 < len(chunks):
            body["nextPageToken"] = f"T{n + 1}"
        if retry_every and n % retry_every == 0:
            rows.append((pid, load, "playlistItems", playlist, n, json.dumps({"error": {"code": 503}}), n))
            pid += 1
        rows.append((pid, load, "playlistItems", playlist, n, json.dumps(body), n + 100))
        pid += 1
    return rows


def _frame(spark, rows):
    df = spark.createDataFrame([r[:6] for r in rows], PAGE_SCHEMA.replace(", fetched_at timestamp", ""))
    times = spark.createDataFrame([(r[0], r[6]) for r in rows], "page_id bigint, t bigint")
    return df.join(times, "page_id").select(*df.columns, F.timestamp_seconds("t").alias("fetched_at"))


@SETTINGS
@given(ids=st.lists(video_ids, max_size=180), retry=st.integers(0, 3))
def test_paging_then_extracting_returns_the_listing(spark, ids, retry):
    pages = _frame(spark, listing_pages("UUx", ids, 7, retry))
    rows = extract.extract_playlist_video_ids(pages).rows.orderBy("ordinal").collect()
    assert [r["video_id"] for r in rows] == ids
    assert [r["ordinal"] for r in rows] == list(range(len(ids)))
    assert all(r["position"] == r["ordinal"] % 50 and r["page_no"] == r["ordinal"] // 50 for r in rows)


@SETTINGS
@given(ids=st.lists(video_ids, max_size=180), batch=st.integers(1, 60))
def test_batches_concatenate_to_the_listing(spark, ids, batch):
    items = spark.createDataFrame([("UUx", 3, i // 50, i % 50, v) for i, v in enumerate(ids)],
                                  "playlist_id string, load_id bigint, page_no int, position int, video_id string")
    out = listings.batch_video_requests(items, batch).orderBy("batch_no").collect()
    joined = [v for r in out for v in r["request_key"].split(",")]
    assert joined == ids
    assert [r["id_count"] for r in out] == [len(ids[i:i + batch]) for i in range(0, len(ids), batch)]


@SETTINGS
@given(raw=st.lists(st.tuples(st.sampled_from(["UC" + "a" * 22, "UC" + "b" * 22, " UC" + "c" * 22 + " ",
                                                "https://x.invalid/channel/UC" + "d" * 22, "uc" + "e" * 22, "UCshort"]),
                              st.booleans()), max_size=40))
def test_channel_requests_list_each_valid_id_once(spark, raw):
    rows = [(i, ch, "2020-01-01 00:00:00", None if keep else "2021-01-01 00:00:00") for i, (ch, keep) in enumerate(raw)]
    tracked = spark.createDataFrame(rows, "entry_id bigint, channel_id string, added_at string, removed_at string") \
        .select("entry_id", "channel_id", F.to_timestamp("added_at").alias("added_at"),
                F.to_timestamp("removed_at").alias("removed_at"))
    out = harvest.plan_channel_requests(tracked, "2022-01-01T00:00:00Z", batch=2).orderBy("batch_no").collect()
    ids = [v for r in out for v in r["request_key"].split(",")]
    want = []
    for ch, keep in raw:
        c = ch.strip().split("/channel/")[-1]
        if keep and c.startswith("UC") and len(c) == 24 and c not in want:
            want.append(c)
    assert ids == want


def test_layout_and_repeated_loads_change_no_report(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    v = spark.read.parquet(f"{root}/videos.parquet")
    c = spark.read.parquet(f"{root}/channel_details.parquet")
    v2 = v.unionByName(v.where("load_id = 5")).repartition(13)
    c2 = c.unionByName(c.where("load_id = 5")).repartition(5)
    for report in (lambda a, b: reports.channel_with_most_videos(b), lambda a, b: reports.top_viewed_videos(a),
                   reports.top_liked_videos, reports.channels_published_in_year, reports.top_commented_videos):
        assert report(v, c).collect() == report(v2, c2).collect() or \
            normalise(report(v, c).collect()) == normalise(report(v2, c2).collect())
