"""Playlist listings: request batches, positions, coverage and page chains.

A listing is a (playlist_id, load_id) sequence of pages of at most fifty
entries. Positions across pages come from per-page counts (one row per
page), so no window ever spans a whole listing, however long the hot
channel's uploads playlist grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubelake.functions.parse import strict_instant
from tubelake.operators.snapshots import earliest, one_per_key
from tubelake.sources.extract import LISTING_ITEM, page_items
from tubelake.sources.pages import land_pages, pages_of

LISTING = ["playlist_id", "load_id"]
REQUEST_BATCH = 50


def listing_positions(items: DataFrame) -> DataFrame:
    """Add `ordinal`: 0-based entry number within the listing, by page then position."""
    in_page = items.withColumn(
        "_k", F.row_number().over(Window.partitionBy(*LISTING, "page_no").orderBy("position")) - 1)
    counts = items.groupBy(*LISTING, "page_no").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*LISTING).orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*LISTING, "page_no", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return in_page.join(offsets, [*LISTING, "page_no"]) \
        .withColumn("ordinal", (F.col("_offset") + F.col("_k")).cast("bigint")).drop("_k", "_offset")


def batch_video_requests(items: DataFrame, batch: int = REQUEST_BATCH) -> DataFrame:
    """Each listing's ids cut into request batches of `batch`, comma-joined in order."""
    placed = listing_positions(items.select(*LISTING, "page_no", "position", "video_id"))
    grouped = placed.groupBy(*LISTING, F.floor(F.col("ordinal") / batch).cast("bigint").alias("batch_no")).agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "video_id"))).alias("_ids"))
    return grouped.select(*LISTING, "batch_no",
                          F.array_join(F.transform("_ids", lambda e: e["video_id"]), ",").alias("request_key"),
                          F.size("_ids").cast("int").alias("id_count"))


def pick_nth_video(items: DataFrame, n: int = 5) -> DataFrame:
    """The video at 0-based entry `n` of each listing long enough to have one."""
    placed = listing_positions(items.select(*LISTING, "page_no", "position", "video_id"))
    return placed.where(F.col("ordinal") == n).select(*LISTING, "video_id")


def listed_but_unknown_videos(items: DataFrame, videos: DataFrame) -> DataFrame:
    """Listed video ids that no load of the video table holds."""
    known = videos.select("video_id").distinct()
    unknown = items.join(known, "video_id", "left_anti")
    return unknown.groupBy("playlist_id", "video_id").agg(
        F.count("*").alias("entries"),
        F.min(F.col("page_no").cast("bigint") * 50 + F.col("position")).alias("first_ordinal"))


def duplicate_listing_entries(items: DataFrame) -> DataFrame:
    """Video ids listed more than once in one listing, with their positions."""
    per = items.groupBy(*LISTING, "video_id").agg(
        F.count("*").alias("entries"),
        F.array_sort(F.collect_list(F.col("page_no").cast("bigint") * 50 + F.col("position"))).alias("ordinals"))
    return per.where(F.col("entries") >= 2)


def listing_coverage(items: DataFrame, videos: DataFrame) -> DataFrame:
    """Share of each listing's distinct videos with a snapshot in the same load."""
    listed = items.select(*LISTING, "video_id").distinct()
    held = videos.select("video_id", "load_id").distinct().withColumn("_held", F.lit(1))
    joined = listed.join(held, ["video_id", "load_id"], "left")
    per = joined.groupBy(*LISTING).agg(F.count("*").alias("listed"), F.count("_held").alias("with_snapshot"))
    return per.select(*LISTING, "listed", "with_snapshot", (F.col("with_snapshot") / F.col("listed")).alias("coverage"))


def parse_playlist_published(playlists: DataFrame) -> DataFrame:
    """Playlist publication text as a UTC instant, with a validity flag."""
    rows = one_per_key(playlists.select("request_key", "load_id", "ordinal", "playlist_published"),
                       ["request_key", "load_id", "ordinal"])
    ts = strict_instant(F.col("playlist_published"))
    return rows.select("request_key", "load_id", "ordinal", ts.alias("published_at"), ts.isNotNull().alias("valid"))


def playlist_summary_per_channel(playlists: DataFrame) -> DataFrame:
    """Per channel and load: playlists fetched, their items, and the largest one's title."""
    rows = one_per_key(playlists.select("request_key", "load_id", "ordinal", "playlist_title", "playlist_views"),
                       ["request_key", "load_id", "ordinal"])
    largest = F.struct(F.col("playlist_views").isNull(), -F.col("playlist_views"), F.col("ordinal"))
    return rows.groupBy("request_key", "load_id").agg(
        F.count("*").alias("playlists"), F.sum("playlist_views").cast("bigint").alias("total_items"),
        F.min_by("playlist_title", largest).alias("largest_title"))


def chain_links(landed: DataFrame, chain: tuple[str, ...] = ("load_id", "request_key")) -> DataFrame:
    """Per landed page of a chain: whether page 0 exists and where links break.

    A page links to page_no + 1 when it has a next-page token and that page
    was landed. Reachable pages are 0..m, m being the first page whose link
    does not hold; the chain is complete when that page simply has no token.
    """
    chain = list(chain)
    w = Window.partitionBy(*chain).orderBy("page_no")
    pages = landed.withColumn("_next_no", F.lead("page_no").over(w))
    holds = F.col("next_page_token").isNotNull() & (F.col("_next_no") == F.col("page_no") + 1)
    pages = pages.withColumn("_holds", F.coalesce(holds, F.lit(False)))
    per = pages.groupBy(*chain).agg(
        F.max(F.col("page_no") == 0).alias("_has_first"),
        F.min(F.when(~F.col("_holds"), F.col("page_no"))).alias("_end"),
        F.min_by(F.col("next_page_token").isNull(), F.when(~F.col("_holds"), F.col("page_no"))).alias("_end_final"))
    return pages.join(per, chain)


def order_listing_pages_by_token(pages: DataFrame) -> DataFrame:
    """Chain position of each landed listing page by following next-page tokens."""
    landed = land_pages(pages_of(pages, "playlistItems")).pages
    linked = chain_links(landed)
    reachable = F.col("_has_first") & (F.col("page_no") <= F.col("_end"))
    return linked.select(
        "load_id", "request_key", "page_no",
        F.when(reachable, F.col("page_no")).cast("int").alias("chain_pos"),
        F.coalesce(F.col("_has_first") & F.col("_end_final"), F.lit(False)).alias("complete"))


def new_videos_since_warehouse(pages: DataFrame, videos: DataFrame) -> DataFrame:
    """Videos listed in landed pages that no warehouse load holds yet."""
    items = page_items(pages, "playlistItems", LISTING_ITEM).select(
        F.col("item.contentDetails.videoId").alias("video_id"), "request_key", "load_id", "page_no", "position",
        F.col("item.contentDetails.videoPublishedAt").alias("published_text")).where(F.col("video_id").isNotNull())
    unknown = items.join(videos.select("video_id").distinct(), "video_id", "left_anti")
    first = earliest(unknown, ["video_id"], ["load_id", "page_no", "request_key", "position"])
    return first.select("video_id", F.col("request_key").alias("playlist_id"), F.col("load_id").alias("first_load_id"),
                        "published_text")


def listing_churn(latest: DataFrame, earlier: DataFrame) -> DataFrame:
    """Videos added to or removed from each playlist between one listing and the next."""
    keys = ["playlist_id", "load_id", "video_id"]
    listed = latest.select(*keys).unionByName(earlier.select(*keys)).distinct()
    # A playlist has one listing per load at most, so its window is short.
    by_load = Window.partitionBy("playlist_id").orderBy("load_id")
    loads = listed.select("playlist_id", "load_id").distinct() \
        .withColumn("_prev", F.lag("load_id").over(by_load)).withColumn("_next", F.lead("load_id").over(by_load))
    by_video = Window.partitionBy("playlist_id", "video_id").orderBy("load_id")
    rows = listed.withColumn("_before", F.lag("load_id").over(by_video)).withColumn("_after", F.lead("load_id").over(by_video)) \
        .join(loads, ["playlist_id", "load_id"])
    added = rows.where(F.col("_prev").isNotNull() & ~F.col("_before").eqNullSafe(F.col("_prev"))) \
        .select(*keys, F.col("_prev").alias("prev_load_id"), F.lit("added").alias("change"), F.col("_before").isNotNull().alias("returned"))
    removed = rows.where(F.col("_next").isNotNull() & ~F.col("_after").eqNullSafe(F.col("_next"))) \
        .select("playlist_id", F.col("_next").alias("load_id"), "video_id", F.col("load_id").alias("prev_load_id"),
                F.lit("removed").alias("change"), F.lit(False).alias("returned"))
    return added.unionByName(removed)


# Reference SQL (DuckDB dialect) over the tables registered under their names.

_ORDINALS = """placed AS (SELECT *, row_number() OVER (PARTITION BY playlist_id, load_id ORDER BY page_no, position) - 1 AS n
                    FROM playlist_items)"""

BATCH_VIDEO_REQUESTS_SQL = f"""
WITH {_ORDINALS}
SELECT playlist_id, load_id, n // 50 AS batch_no, string_agg(video_id, ',' ORDER BY n) AS request_key,
       CAST(count(*) AS INTEGER) AS id_count
FROM placed GROUP BY playlist_id, load_id, n // 50
"""

PICK_NTH_VIDEO_SQL = f"""
WITH {_ORDINALS}
SELECT playlist_id, load_id, video_id FROM placed WHERE n = 5
"""

LISTED_BUT_UNKNOWN_VIDEOS_SQL = """
SELECT playlist_id, video_id, count(*) AS entries, min(50 * page_no + position) AS first_ordinal
FROM playlist_items i WHERE NOT EXISTS (SELECT 1 FROM videos v WHERE v.video_id = i.video_id)
GROUP BY playlist_id, video_id
"""

DUPLICATE_LISTING_ENTRIES_SQL = """
SELECT playlist_id, load_id, video_id, count(*) AS entries,
       list_sort(list(CAST(50 * page_no + position AS BIGINT))) AS ordinals
FROM playlist_items GROUP BY playlist_id, load_id, video_id HAVING count(*) >= 2
"""

LISTING_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT playlist_id, load_id, video_id FROM playlist_items),
h AS (SELECT DISTINCT video_id, load_id FROM videos)
SELECT l.playlist_id, l.load_id, count(*) AS listed, count(h.video_id) AS with_snapshot,
       count(h.video_id) / count(*) AS coverage
FROM l LEFT JOIN h ON h.video_id = l.video_id AND h.load_id = l.load_id
GROUP BY l.playlist_id, l.load_id
"""

PARSE_PLAYLIST_PUBLISHED_SQL = """
SELECT request_key, load_id, ordinal,
       CASE WHEN regexp_full_match(playlist_published,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN TRY_CAST(playlist_published AS TIMESTAMPTZ) END AS published_at,
       published_at IS NOT NULL AS valid
FROM (SELECT DISTINCT request_key, load_id, ordinal, playlist_published FROM playlist_details)
"""

PLAYLIST_SUMMARY_PER_CHANNEL_SQL = """
SELECT request_key, load_id, count(*) AS playlists, CAST(sum(playlist_views) AS BIGINT) AS total_items,
       arg_min_null(playlist_title, (-playlist_views, ordinal)) AS largest_title
FROM (SELECT DISTINCT request_key, load_id, ordinal, playlist_title, playlist_views FROM playlist_details)
GROUP BY request_key, load_id
"""

LISTING_CHURN_SQL = """
WITH listed AS (SELECT DISTINCT playlist_id, load_id, video_id FROM
                (SELECT playlist_id, load_id, video_id FROM playlist_items
                 UNION ALL SELECT playlist_id, load_id, video_id FROM playlist_items_history)),
loads AS (SELECT playlist_id, load_id, lag(load_id) OVER (PARTITION BY playlist_id ORDER BY load_id) AS prev_load_id
          FROM (SELECT DISTINCT playlist_id, load_id FROM listed)),
pairs AS (SELECT * FROM loads WHERE prev_load_id IS NOT NULL)
SELECT p.playlist_id, p.load_id, l.video_id, p.prev_load_id, 'added' AS change,
       EXISTS (SELECT 1 FROM listed o WHERE o.playlist_id = p.playlist_id AND o.video_id = l.video_id
               AND o.load_id < p.prev_load_id) AS returned
FROM pairs p JOIN listed l ON l.playlist_id = p.playlist_id AND l.load_id = p.load_id
WHERE NOT EXISTS (SELECT 1 FROM listed o WHERE o.playlist_id = p.playlist_id AND o.video_id = l.video_id AND o.load_id = p.prev_load_id)
UNION ALL
SELECT p.playlist_id, p.load_id, l.video_id, p.prev_load_id, 'removed', false
FROM pairs p JOIN listed l ON l.playlist_id = p.playlist_id AND l.load_id = p.prev_load_id
WHERE NOT EXISTS (SELECT 1 FROM listed o WHERE o.playlist_id = p.playlist_id AND o.video_id = l.video_id AND o.load_id = p.load_id)
"""
