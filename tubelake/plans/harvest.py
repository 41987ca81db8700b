"""Harvest planning: which ids to request, in what batches, and where to resume.

The remote API is reached only through a caller-supplied `fetch`, which
turns a frame of requests into a frame of response pages. `http_fetch`
calls the API from executors with `mapInPandas`; `replay_fetch` answers from
pages landed earlier, as a join, which is how a harvest is re-run or tested
without the network.
"""

from __future__ import annotations

import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubelake.functions.parse import clean_channel_id, is_channel_id, utc_instant
from tubelake.operators.numbering import number_rows, running_total
from tubelake.operators.skew import salted_lookup
from tubelake.operators.snapshots import latest_snapshot
from tubelake.plans.listings import BATCH_VIDEO_REQUESTS_SQL, batch_video_requests, chain_links
from tubelake.runtime import shared_dir
from tubelake.sources.extract import CHANNEL_ITEM, page_items
from tubelake.sources.pages import land_pages

REQUEST_BATCH = 50
PAGE_SIZE = {"channels": 50, "playlists": 25, "playlistItems": 50, "videos": 50, "commentThreads": 100}


def validate_tracked_channels(tracked: DataFrame) -> DataFrame:
    """Verdict per tracked entry: valid, repaired, repeated or invalid."""
    cleaned = tracked.select("entry_id", "channel_id", clean_channel_id(F.col("channel_id")).alias("_clean"))
    ok = is_channel_id(F.col("_clean"))
    first = Window.partitionBy("_clean").orderBy("entry_id")
    # Entries of one id are few (an id typed twice), so this window stays small.
    ranked = cleaned.withColumn("_nth", F.when(ok, F.row_number().over(first)))
    verdict = (F.when(~ok, "invalid").when(F.col("_nth") > 1, "repeated")
               .when(F.col("_clean") != F.col("channel_id"), "repaired").otherwise("valid"))
    return ranked.select("entry_id", F.when(ok, F.col("_clean")).alias("clean_id"), verdict.alias("verdict"))


def plan_channel_requests(tracked: DataFrame, as_of: str = "2026-03-30T00:00:00Z",
                          batch: int = REQUEST_BATCH) -> DataFrame:
    """Channel request keys of at most `batch` ids, for entries active at `as_of`."""
    t = utc_instant(as_of)
    active = tracked.where((F.col("added_at") <= t) & (F.col("removed_at").isNull() | (F.col("removed_at") > t)))
    ids = active.select("entry_id", clean_channel_id(F.col("channel_id")).alias("channel_id")) \
        .where(is_channel_id(F.col("channel_id"))).groupBy("channel_id").agg(F.min("entry_id").alias("entry_id"))
    numbered = number_rows(ids, [F.col("entry_id").asc()], name="_n")
    grouped = numbered.groupBy(F.floor(F.col("_n") / batch).cast("bigint").alias("batch_no")).agg(
        F.array_sort(F.collect_list(F.struct("_n", "channel_id"))).alias("_ids"))
    return grouped.select("batch_no", F.array_join(F.transform("_ids", lambda e: e["channel_id"]), ",")
                          .alias("request_key"), F.size("_ids").cast("int").alias("id_count"))


def plan_full_harvest(tracked: DataFrame, channels: DataFrame, items: DataFrame, videos: DataFrame,
                      as_of: str = "2026-03-30T00:00:00Z", per_day: int = 10_000) -> DataFrame:
    """Every request of the next full harvest, numbered in sending order and spread over days of `per_day` requests.

    Sizes come from what earlier loads saw: a playlist takes a request per page of its last
    listing, a video's comments one per page of its last comment count. Each needs at least one.
    """
    batches = plan_channel_requests(tracked, as_of)
    ids = batches.select(F.explode(F.split("request_key", ",")).alias("Channel_id"))
    uploads = latest_snapshot(channels.select("Channel_id", "load_id", "playlists_id"), "Channel_id").join(ids, "Channel_id", "left_semi") \
        .where("playlists_id is not null").select(F.col("playlists_id").alias("playlist_id")).distinct()
    newest = items.groupBy("playlist_id").agg(F.max("load_id").alias("_newest")).join(uploads, "playlist_id", "left_semi")
    # The longest listing may hold a large share of all entries.
    listed = salted_lookup(items, newest, "playlist_id", F.col("video_id")).where("load_id = _newest").drop("_newest")
    counts = videos.groupBy("video_id").agg(F.max_by("commentCount", "load_id").alias("_size")).where("_size is not null")

    def requests(place: int, resource: str, keys: DataFrame, key: str, size: str | None = None) -> DataFrame:
        pages = F.greatest(F.ceil(F.coalesce(F.col(size), F.lit(0)) / PAGE_SIZE[resource]), F.lit(1)) if size else F.lit(1)
        return keys.select(F.lit(place).alias("_place"), F.lit(resource).alias("resource"), F.col(key).alias("request_key"), pages.cast("bigint").alias("requests"))

    entries = listed.groupBy("playlist_id").agg(F.count("*").alias("_size"))
    parts = [requests(0, "channels", batches, "request_key"),
             requests(1, "playlists", ids, "Channel_id"),
             requests(2, "playlistItems", uploads.join(entries, "playlist_id", "left"), "playlist_id", "_size"),
             requests(3, "videos", batch_video_requests(listed).select("request_key").distinct(), "request_key"),
             requests(4, "commentThreads", listed.select("video_id").distinct().join(counts, "video_id"), "video_id", "_size")]
    planned = running_total(reduce(DataFrame.unionByName, parts), [F.col("_place").asc(), F.col("request_key").asc()], "requests", "first_request")
    day = lambda number: F.floor(number / per_day).cast("bigint")
    return planned.select("resource", "request_key", "requests", "first_request", day(F.col("first_request")).alias("first_day"),
                          day(F.col("first_request") + F.col("requests") - 1).alias("last_day"))


def resume_stopped_harvest(pages: DataFrame, loads: DataFrame) -> DataFrame:
    """Next page to fetch for every listing or comment chain a stopped load left open."""
    stopped = loads.where(F.col("status") == "stopped").select("load_id")
    # At most one row per load (bounded by harvest runs); broadcast so the pages
    # are not shuffled on load_id.
    mine = pages.join(F.broadcast(stopped), "load_id", "left_semi")
    landed = land_pages(mine).pages
    uploads = page_items(mine, "channels", CHANNEL_ITEM).select(
        "load_id", F.lit("playlistItems").alias("resource"),
        F.col("item.contentDetails.relatedPlaylists.uploads").alias("request_key")) \
        .where(F.col("request_key").isNotNull())
    comment_chains = landed.where(F.col("resource") == "commentThreads").select("load_id", "resource", "request_key")
    chains = uploads.unionByName(comment_chains).distinct()
    chain_pages = landed.where(F.col("resource").isin("playlistItems", "commentThreads"))
    w = Window.partitionBy("load_id", "resource", "request_key").orderBy("page_no")
    # Pages 0..k are consecutive exactly when page_no equals its rank in the chain.
    run = chain_pages.withColumn("_rank", F.row_number().over(w) - 1).where(F.col("page_no") == F.col("_rank"))
    heads = run.groupBy("load_id", "resource", "request_key").agg(
        F.max_by(F.struct("page_no", "next_page_token"), "page_no").alias("_last"))
    joined = chains.join(heads, ["load_id", "resource", "request_key"], "left")
    open_ = joined.where(F.col("_last").isNull() | F.col("_last.next_page_token").isNotNull())
    return open_.select("load_id", "resource", "request_key",
                        F.coalesce(F.col("_last.page_no") + 1, F.lit(0)).cast("int").alias("page_no"),
                        F.col("_last.next_page_token").alias("page_token"))


# --- fetching -------------------------------------------------------------
#
# A fetch takes requests (resource, request_key) and returns every page of
# each requested chain: resource, request_key, page_no, body, fetched_at.
# Tokens make a chain serial, so chains are the unit of parallelism.

Fetch = Callable[[DataFrame, "int | None"], DataFrame]
PAGE_ROW = "resource string, request_key string, page_no int, body string, fetched_at timestamp"


def replay_fetch(landed_pages: DataFrame) -> Fetch:
    """Answer requests from landed pages: the pages reachable from page 0 by tokens,
    from the newest load that landed page 0 of the chain."""
    landed = land_pages(landed_pages).pages
    newest = landed.where(F.col("page_no") == 0).groupBy("resource", "request_key") \
        .agg(F.max("load_id").alias("load_id"))
    linked = chain_links(landed.join(newest, ["resource", "request_key", "load_id"], "left_semi"),
                         chain=("load_id", "resource", "request_key"))
    reachable = linked.where(F.col("_has_first") & (F.col("page_no") <= F.col("_end"))) \
        .select("resource", "request_key", "page_no", "page_id")
    bodies = landed_pages.select("page_id", "body", "fetched_at")

    def fetch(requests: DataFrame, max_pages: int | None = None) -> DataFrame:
        hit = requests.select("resource", "request_key").distinct().join(reachable, ["resource", "request_key"])
        if max_pages is not None:
            hit = hit.where(F.col("page_no") < max_pages)
        return hit.join(bodies, "page_id").select("resource", "request_key", "page_no", "body", "fetched_at")

    return fetch


def http_fetch(api_key: str, base_url: str, partitions: int | None = None, timeout: float = 30.0,
               attempts: int = 4) -> Fetch:
    """Call the API from executors. Each task walks its chains token by token and
    yields every page as it arrives, so memory stays at one page per chain.
    A request that fails is repeated up to `attempts` times, ever later. Chains
    are spread over `partitions`, three per core if not given."""
    parts = {"channels": "snippet,contentDetails,statistics", "playlists": "snippet,contentDetails",
             "playlistItems": "contentDetails", "videos": "snippet,contentDetails,statistics",
             "commentThreads": "snippet"}
    id_param = {"channels": "id", "playlists": "channelId", "playlistItems": "playlistId", "videos": "id",
                "commentThreads": "videoId"}

    def get(resource: str, key: str, token: str | None) -> str:
        q = {"part": parts[resource], id_param[resource]: key, "maxResults": PAGE_SIZE[resource], "key": api_key}
        if token:
            q["pageToken"] = token
        url = f"{base_url.rstrip('/')}/{resource}?{urllib.parse.urlencode(q)}"
        for attempt in range(attempts):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    return resp.read().decode("utf-8")
            except Exception as exc:  # the last error body is landed and quarantined, never dropped
                failure = json.dumps({"error": {"message": str(exc)}})
                if attempt + 1 < attempts:
                    time.sleep(2 ** attempt)
        return failure

    def walk(max_pages: int | None):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                for r in b.itertuples(index=False):
                    token, page_no, seen = None, 0, set()
                    while True:
                        body = get(r.resource, r.request_key, token)
                        yield pd.DataFrame({"resource": [r.resource], "request_key": [r.request_key],
                                            "page_no": [page_no], "body": [body],
                                            "fetched_at": [pd.Timestamp.now(tz="UTC")]})
                        page_no += 1
                        try:
                            token = json.loads(body).get("nextPageToken") or None
                        except (ValueError, AttributeError):
                            token = None
                        if token is None or (max_pages is not None and page_no >= max_pages):
                            break
                        if token in seen:
                            raise RuntimeError(f"page token repeats in {r.resource} {r.request_key}")
                        seen.add(token)
        return run

    def fetch(requests: DataFrame, max_pages: int | None = None) -> DataFrame:
        chains = requests.select("resource", "request_key").distinct() \
            .repartition(partitions or 3 * requests.sparkSession.sparkContext.defaultParallelism)
        return chains.mapInPandas(walk(max_pages), PAGE_ROW)

    return fetch


def _stamped(pages: DataFrame) -> DataFrame:
    """Fetched pages in landed-page shape, so the extractors can read them."""
    return pages.withColumn("load_id", F.lit(0).cast("bigint")).withColumn("page_id", F.monotonically_increasing_id())


def _requests(df: DataFrame, resource: str, key: str) -> DataFrame:
    return df.select(F.lit(resource).alias("resource"), F.col(key).alias("request_key")) \
        .where(F.col("request_key").isNotNull()).distinct()


def harvest(channel_requests: DataFrame, fetch: Fetch, video_batch: int = REQUEST_BATCH) -> DataFrame:
    """A full harvest: channels, then playlists and uploads listings, then videos and comments.

    One fetch per hop; each hop's keys come from the pages of the hop before.
    The pages of every hop are checkpointed, so neither a later read nor a
    re-run task calls the API again.
    """
    from tubelake.plans.listings import batch_video_requests
    from tubelake.sources.extract import extract_channels, extract_playlist_video_ids

    shared_dir(channel_requests.sparkSession)
    channels = fetch(_requests(channel_requests, "channels", "request_key"), None).checkpoint(eager=True)
    chans = extract_channels(_stamped(channels)).rows
    playlists = fetch(_requests(chans, "playlists", "Channel_id"), 1).checkpoint(eager=True)
    listings = fetch(_requests(chans, "playlistItems", "playlists_id"), None).checkpoint(eager=True)
    items = extract_playlist_video_ids(_stamped(listings)).rows
    batches = batch_video_requests(items, video_batch)
    videos = fetch(_requests(batches, "videos", "request_key"), None).checkpoint(eager=True)
    comments = fetch(_requests(items, "commentThreads", "video_id"), None).checkpoint(eager=True)
    return channels.unionByName(playlists).unionByName(listings).unionByName(videos).unionByName(comments)


# Reference SQL (DuckDB dialect) over the tables registered under their names.

_CLEAN_IDS = """cleaned AS (
  SELECT entry_id, channel_id, added_at, removed_at,
         CASE WHEN contains(t, '/channel/') THEN string_split(t, '/channel/')[-1] ELSE t END AS clean
  FROM (SELECT *, regexp_replace(channel_id, '^\\s+|\\s+$', '', 'g') AS t FROM tracked_channels))"""

VALIDATE_TRACKED_CHANNELS_SQL = f"""
WITH {_CLEAN_IDS},
v AS (SELECT *, regexp_full_match(clean, 'UC[A-Za-z0-9_-]{{22}}') AS ok FROM cleaned)
SELECT entry_id, CASE WHEN ok THEN clean END AS clean_id,
       CASE WHEN NOT ok THEN 'invalid'
            WHEN EXISTS (SELECT 1 FROM v w WHERE w.ok AND w.clean = v.clean AND w.entry_id < v.entry_id) THEN 'repeated'
            WHEN clean <> channel_id THEN 'repaired' ELSE 'valid' END AS verdict
FROM v
"""

PLAN_CHANNEL_REQUESTS_SQL = f"""
WITH {_CLEAN_IDS},
ids AS (SELECT clean, min(entry_id) AS e FROM cleaned
        WHERE added_at <= TIMESTAMPTZ '2026-03-30 00:00:00+00'
          AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-03-30 00:00:00+00')
          AND regexp_full_match(clean, 'UC[A-Za-z0-9_-]{{22}}')
        GROUP BY clean),
n AS (SELECT clean, row_number() OVER (ORDER BY e) - 1 AS i FROM ids)
SELECT i // 50 AS batch_no, string_agg(clean, ',' ORDER BY i) AS request_key, CAST(count(*) AS INTEGER) AS id_count
FROM n GROUP BY i // 50
"""

PLAN_FULL_HARVEST_SQL = f"""
WITH ch AS ({PLAN_CHANNEL_REQUESTS_SQL}),
ids AS (SELECT unnest(string_split(request_key, ',')) AS id FROM ch),
up AS (SELECT DISTINCT p AS playlist_id FROM (SELECT Channel_id, arg_max(playlists_id, load_id) AS p FROM channel_details GROUP BY 1)
       WHERE Channel_id IN (SELECT id FROM ids) AND p IS NOT NULL),
newest AS (SELECT playlist_id, max(load_id) AS load_id FROM playlist_items WHERE playlist_id IN (SELECT playlist_id FROM up) GROUP BY 1),
li AS (SELECT i.* FROM playlist_items i JOIN newest USING (playlist_id, load_id)),
vb AS (SELECT DISTINCT request_key FROM ({BATCH_VIDEO_REQUESTS_SQL}) JOIN newest USING (playlist_id, load_id)),
cc AS (SELECT video_id, arg_max(struct_pack(c := commentCount), load_id).c AS n FROM videos GROUP BY 1),
r AS (SELECT 0 AS place, 'channels' AS resource, request_key, 1 AS requests FROM ch
      UNION ALL SELECT 1, 'playlists', id, 1 FROM ids
      UNION ALL SELECT 2, 'playlistItems', playlist_id, greatest(1, (count(load_id) + 49) // 50) FROM up LEFT JOIN li USING (playlist_id) GROUP BY playlist_id
      UNION ALL SELECT 3, 'videos', request_key, 1 FROM vb
      UNION ALL SELECT 4, 'commentThreads', video_id, greatest(1, (n + 99) // 100) FROM cc WHERE n IS NOT NULL AND video_id IN (SELECT video_id FROM li)),
s AS (SELECT *, CAST(sum(requests) OVER (ORDER BY place, request_key) - requests AS BIGINT) AS first_request FROM r)
SELECT resource, request_key, requests, first_request, first_request // 10000 AS first_day, (first_request + requests - 1) // 10000 AS last_day FROM s
"""
