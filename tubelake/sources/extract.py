"""Flatten landed API pages into typed warehouse rows.

Each extractor reads only the pages of its resource (the filter reaches the
Parquet scan) and parses the bodies with a schema that names just the fields it
keeps. The winning copy of a page is found on a narrow projection; it holds one
row per page, so the join back is broadcast when it is small and a sort-merge join
on page_id beyond that. Items that break a rule go to a quarantine frame with a
reason instead of failing the load. Extractors take stored parsed pages as well
(`parse_pages`), so that a job with several outputs reads the bodies once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubelake.functions.parse import author_text, bad_counter, exact_long, instant
from tubelake.operators.snapshots import latest
from tubelake.sources.pages import land_facts, page_facts, pages_of

CHANNEL_ITEM = (
    "struct<id: string, snippet: struct<title: string, description: string, publishedAt: string>,"
    " statistics: struct<subscriberCount: string, viewCount: string, videoCount: string>,"
    " contentDetails: struct<relatedPlaylists: struct<uploads: string>>>"
)
PLAYLIST_ITEM = (
    "struct<snippet: struct<title: string, description: string, publishedAt: string>,"
    " contentDetails: struct<itemCount: string>>"
)
LISTING_ITEM = "struct<contentDetails: struct<videoId: string, videoPublishedAt: string>>"
VIDEO_ITEM = (
    "struct<id: string, snippet: struct<channelId: string, title: string, description: string, publishedAt: string>,"
    " statistics: struct<viewCount: string, likeCount: string, commentCount: string>>"
)
COMMENT_FIELDS = (
    "videoId: string, textDisplay: string, textOriginal: string, authorDisplayName: string,"
    " authorProfileImageUrl: string, authorChannelUrl: string, canRate: boolean, viewerRating: string,"
    " likeCount: bigint, publishedAt: string, updatedAt: string, authorChannelId: struct<value: string>"
)
REPLY_ITEM = f"struct<id: string, snippet: struct<{COMMENT_FIELDS}>>"
COMMENT_ITEM = f"struct<id: string, snippet: struct<topLevelComment: struct<snippet: struct<{COMMENT_FIELDS}>>>>"

CHANNEL_COLUMNS = ["Channel_id", "load_id", "Channel_name", "Channel_description", "Channel_subscribers",
                   "Channel_views", "Channel_videos", "Channel_published", "playlists_id", "fetched_at"]
PLAYLIST_COLUMNS = ["request_key", "load_id", "ordinal", "playlist_title", "playlist_description",
                    "playlist_published", "playlist_views"]
LISTING_COLUMNS = ["playlist_id", "load_id", "page_no", "position", "ordinal", "video_id", "videoPublishedAt"]
VIDEO_COLUMNS = ["video_id", "load_id", "channelId", "title", "description", "publishedAt", "viewCount",
                 "likeCount", "commentCount", "fetched_at"]
COMMENT_COLUMNS = ["comment_id", "load_id", "request_key", "page_no", "position", "videoId", "textDisplay",
                   "textOriginal", "authorDisplayName", "authorProfileImageUrl", "authorChannelUrl",
                   "authorChannelId", "canRate", "viewerRating", "likeCount", "publishedAt", "updatedAt"]
REPLY_COLUMNS = ["reply_id", "load_id", "comment_id", "page_no", "position", "textDisplay", "textOriginal",
                 "authorDisplayName", "authorProfileImageUrl", "authorChannelUrl", "authorChannelId", "canRate",
                 "viewerRating", "likeCount", "publishedAt", "updatedAt"]
QUARANTINE_COLUMNS = ["resource", "page_id", "load_id", "request_key", "page_no", "position", "reason"]


@dataclass(frozen=True)
class Extraction:
    """Typed rows of one entity and the items rejected on the way."""

    rows: DataFrame
    quarantine: DataFrame


# The pages each extractor reads: resource, item schema, and whether only page 0 counts.
ITEM_SOURCES = {
    "channels": ("channels", CHANNEL_ITEM, False),
    "playlists": ("playlists", PLAYLIST_ITEM, True),
    "listings": ("playlistItems", LISTING_ITEM, False),
    "videos": ("videos", VIDEO_ITEM, False),
    "comments": ("commentThreads", COMMENT_ITEM, False),
    "replies": ("comments", REPLY_ITEM, False),
}


def parse_pages(pages: DataFrame, entity: str, load_id: int | None = None) -> DataFrame:
    """The pages of an entity with their typed items, usable or not (see `page_facts`).

    Rows, rejected items and rejected pages all derive from these. A job that needs
    more than one of them stores the parsed pages first, so that bodies are read once.
    """
    resource, schema, first_page_only = ITEM_SOURCES[entity]
    base = pages_of(pages, resource, load_id)
    return page_facts(base.where(F.col("page_no") == 0) if first_page_only else base, schema)


def winning_pages(parsed: DataFrame) -> DataFrame:
    """The winning usable copies among parsed pages; only their narrow columns are shuffled to find them."""
    return parsed.where(F.col("reason").isNull()).join(land_facts(parsed).pages.select("page_id"), "page_id", "left_semi")


def winning_items(parsed: DataFrame) -> DataFrame:
    """One row per item of the winning pages: page_id, load_id, request_key, page_no, fetched_at, position, item."""
    return winning_pages(parsed).select("page_id", "load_id", "request_key", "page_no", "fetched_at",
                                        F.posexplode("items").alias("position", "item"))


def page_items(pages: DataFrame, resource: str, item_schema: str) -> DataFrame:
    """`winning_items` of raw pages of a resource, for an item schema of the caller."""
    return winning_items(page_facts(pages_of(pages, resource), item_schema))


def _split(items: DataFrame, reason: Column, resource: str) -> tuple[DataFrame, DataFrame]:
    tagged = items.withColumn("reason", reason)
    bad = tagged.where(F.col("reason").isNotNull()).select(F.lit(resource).alias("resource"), *QUARANTINE_COLUMNS[1:])
    return tagged.where(F.col("reason").isNull()).drop("reason"), bad


def _first_missing(checks: list[tuple[Column, str]]) -> Column:
    out = None
    for missing, why in checks:
        out = F.when(missing, F.lit(why)) if out is None else out.when(missing, F.lit(why))
    return out


def extract_channels(pages: DataFrame, load_id: int | None = None, parsed: DataFrame | None = None) -> Extraction:
    """Channel snapshot rows, one per (Channel_id, load_id).

    All fields but the subscriber count are required; counters must be exact
    decimal text. Of an id repeated within a load the later page wins.
    """
    items = winning_items(parse_pages(pages, "channels", load_id) if parsed is None else parsed)
    i = F.col("item")
    reason = _first_missing([
        (i.id.isNull(), "missing id"),
        (i.snippet.title.isNull(), "missing title"),
        (i.snippet.description.isNull(), "missing description"),
        (i.snippet.publishedAt.isNull(), "missing publishedAt"),
        (i.statistics.viewCount.isNull(), "missing viewCount"),
        (i.statistics.videoCount.isNull(), "missing videoCount"),
        (i.contentDetails.relatedPlaylists.uploads.isNull(), "missing uploads"),
        (bad_counter(i.statistics.subscriberCount) | bad_counter(i.statistics.viewCount)
         | bad_counter(i.statistics.videoCount), "bad counter"),
        (instant(i.snippet.publishedAt).isNull(), "bad publishedAt"),
    ])
    good, bad = _split(items, reason, "channels")
    rows = good.select(
        i.id.alias("Channel_id"), "load_id",
        i.snippet.title.alias("Channel_name"), i.snippet.description.alias("Channel_description"),
        exact_long(i.statistics.subscriberCount).alias("Channel_subscribers"),
        exact_long(i.statistics.viewCount).alias("Channel_views"),
        exact_long(i.statistics.videoCount).alias("Channel_videos"),
        instant(i.snippet.publishedAt).alias("Channel_published"),
        i.contentDetails.relatedPlaylists.uploads.alias("playlists_id"),
        "fetched_at", "page_id", "position",
    )
    rows = latest(rows, ["Channel_id", "load_id"], ["fetched_at", "page_id", "position"])
    return Extraction(rows.select(*CHANNEL_COLUMNS), bad)


def extract_playlists(pages: DataFrame, load_id: int | None = None, parsed: DataFrame | None = None) -> Extraction:
    """The first page of each channel's playlists; playlist_views is the item count."""
    items = winning_items(parse_pages(pages, "playlists", load_id) if parsed is None else parsed)
    i = F.col("item")
    reason = _first_missing([
        (i.snippet.title.isNull(), "missing title"),
        (i.snippet.description.isNull(), "missing description"),
        (i.snippet.publishedAt.isNull(), "missing publishedAt"),
        (i.contentDetails.itemCount.isNull(), "missing itemCount"),
        (bad_counter(i.contentDetails.itemCount), "bad itemCount"),
    ])
    good, bad = _split(items, reason, "playlists")
    rows = good.select(
        "request_key", "load_id", F.col("position").cast("int").alias("ordinal"),
        i.snippet.title.alias("playlist_title"), i.snippet.description.alias("playlist_description"),
        i.snippet.publishedAt.alias("playlist_published"),
        exact_long(i.contentDetails.itemCount).alias("playlist_views"),
    )
    return Extraction(rows, bad)


def extract_playlist_video_ids(pages: DataFrame, load_id: int | None = None, parsed: DataFrame | None = None) -> Extraction:
    """Every listed video id of each playlist in page order, repeats kept.

    `ordinal` counts valid items across the playlist's pages of a load. It is
    built from per-page counts (one row per page), so no window ever spans a
    whole playlist, however long the hot channel's listing grows.
    """
    won = winning_pages(parse_pages(pages, "listings", load_id) if parsed is None else parsed)
    indexed = won.select("page_id", "load_id", "request_key", "page_no",
                         F.transform("items", lambda x, j: F.struct(j.alias("position"), x.alias("item"))).alias("_all"))
    paged = indexed.withColumn("_valid", F.filter("_all", lambda e: e["item"]["contentDetails"]["videoId"].isNotNull()))

    counts = paged.select("page_id", "load_id", "request_key", "page_no",
                          F.coalesce(F.size("_valid"), F.lit(0)).alias("_n"))
    chain = Window.partitionBy("load_id", "request_key").orderBy("page_no") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("page_id", F.coalesce(F.sum("_n").over(chain), F.lit(0)).alias("_offset"))

    listed = paged.select("page_id", "load_id", "request_key", "page_no",
                          F.posexplode("_valid").alias("_k", "_e")).join(offsets, "page_id")
    rows = listed.select(
        F.col("request_key").alias("playlist_id"), "load_id", "page_no",
        F.col("_e.position").cast("int").alias("position"),
        (F.col("_offset") + F.col("_k")).cast("bigint").alias("ordinal"),
        F.col("_e.item.contentDetails.videoId").alias("video_id"),
        F.col("_e.item.contentDetails.videoPublishedAt").alias("videoPublishedAt"),
    )
    rejected = paged.select("page_id", "load_id", "request_key", "page_no",
                            F.explode(F.filter("_all", lambda e: e["item"]["contentDetails"]["videoId"].isNull()))
                            .alias("_e"))
    bad = rejected.select(F.lit("playlistItems").alias("resource"), "page_id", "load_id", "request_key", "page_no",
                          F.col("_e.position").alias("position"), F.lit("missing videoId").alias("reason"))
    return Extraction(rows, bad)


def extract_videos(pages: DataFrame, load_id: int | None = None, parsed: DataFrame | None = None) -> Extraction:
    """Video snapshot rows, one per (video_id, load_id); absent statistics are null."""
    items = winning_items(parse_pages(pages, "videos", load_id) if parsed is None else parsed)
    i = F.col("item")
    s = i.statistics
    reason = _first_missing([
        (i.id.isNull(), "missing id"),
        (bad_counter(s.viewCount) | bad_counter(s.likeCount) | bad_counter(s.commentCount), "bad counter"),
    ])
    good, bad = _split(items, reason, "videos")
    rows = good.select(
        i.id.alias("video_id"), "load_id",
        i.snippet.channelId.alias("channelId"), i.snippet.title.alias("title"),
        i.snippet.description.alias("description"), instant(i.snippet.publishedAt).alias("publishedAt"),
        exact_long(s.viewCount).alias("viewCount"), exact_long(s.likeCount).alias("likeCount"),
        exact_long(s.commentCount).alias("commentCount"),
        "fetched_at", "page_id", "position",
    )
    rows = latest(rows, ["video_id", "load_id"], ["fetched_at", "page_id", "position"])
    return Extraction(rows.select(*VIDEO_COLUMNS), bad)


def _snippet_columns(c: Column) -> list[Column]:
    """The text, author and counter fields that comments and replies share."""
    return [c.textDisplay.alias("textDisplay"), c.textOriginal.alias("textOriginal"), c.authorDisplayName.alias("authorDisplayName"),
            c.authorProfileImageUrl.alias("authorProfileImageUrl"), c.authorChannelUrl.alias("authorChannelUrl"),
            author_text(c.authorChannelId.value).alias("authorChannelId"), c.canRate.alias("canRate"), c.viewerRating.alias("viewerRating"),
            c.likeCount.alias("likeCount"), c.publishedAt.alias("publishedAt"), c.updatedAt.alias("updatedAt")]


def extract_comments(pages: DataFrame, load_id: int | None = None, parsed: DataFrame | None = None) -> Extraction:
    """Every top-level comment of every comment page; replies are ignored. Only items that aren't objects are rejected."""
    items = winning_items(parse_pages(pages, "comments", load_id) if parsed is None else parsed)
    good, bad = _split(items, F.when(F.col("item").isNull(), "not an object"), "commentThreads")
    c = F.col("item.snippet.topLevelComment.snippet")
    rows = good.select(F.col("item.id").alias("comment_id"), "load_id", "request_key", "page_no", F.col("position").cast("int").alias("position"),
                       c.videoId.alias("videoId"), *_snippet_columns(c))
    return Extraction(rows, bad)


def extract_replies(pages: DataFrame, load_id: int | None = None, parsed: DataFrame | None = None) -> Extraction:
    """Every reply in the landed reply pages of comment threads; a page's request key is its thread's comment id."""
    items = winning_items(parse_pages(pages, "replies", load_id) if parsed is None else parsed)
    good, bad = _split(items, F.when(F.col("item.id").isNull(), "missing id"), "comments")
    rows = good.select(F.col("item.id").alias("reply_id"), "load_id", F.col("request_key").alias("comment_id"), "page_no",
                       F.col("position").cast("int").alias("position"), *_snippet_columns(F.col("item.snippet")))
    return Extraction(rows, bad)


def comment_snippet_keys(pages: DataFrame) -> DataFrame:
    """Keys of every top-level comment snippet, by JSON type, with item counts."""
    items = page_items(pages, "commentThreads",
                       "struct<snippet: struct<topLevelComment: struct<snippet: map<string, variant>>>>")
    entries = items.select(F.explode("item.snippet.topLevelComment.snippet").alias("key", "value"))
    kind = F.upper(F.schema_of_variant("value"))
    json_type = (F.when(F.col("value").isNull() | (kind == "VOID"), "null")
                 .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
                 .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").otherwise("number"))
    return entries.groupBy("key", json_type.alias("json_type")).agg(F.count("*").alias("items"))


def comment_reply_coverage(pages: DataFrame) -> DataFrame:
    """Per video and load: comment threads landed and replies they report.

    Replies are not part of thread pages; `replies_reported` (the sum of
    snippet.totalReplyCount) is what a reply harvest would have to fetch.
    """
    items = page_items(pages, "commentThreads", "struct<id: string, snippet: struct<totalReplyCount: bigint>>")
    replies = F.col("item.snippet.totalReplyCount")
    return items.groupBy(F.col("request_key").alias("video_id"), "load_id").agg(
        F.count("*").alias("threads"),
        F.coalesce(F.sum(replies), F.lit(0)).cast("bigint").alias("replies_reported"),
        F.count(F.when(replies > 0, 1)).alias("threads_with_replies"))
