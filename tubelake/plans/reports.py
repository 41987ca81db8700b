"""The eight standing warehouse reports.

They run over all loads of `videos` and `channel_details` as stored: both
tables are bags, so repeated loads repeat rows and name-based groupings merge
namesakes. Ties are broken on the remaining output columns so results are
deterministic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubelake.functions.parse import utc_instant
from tubelake.operators.numbering import number_rows
from tubelake.operators.ranking import top_k


def _paired(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Video rows with every channel row of the same id (inner equi-join)."""
    return videos.join(channels, videos["channelId"] == channels["Channel_id"], "inner")


def videos_with_channels(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Each video row's title beside the name of each matching channel row."""
    v = videos.select("channelId", "title").where(F.col("channelId").isNotNull())
    c = channels.select("Channel_id", "Channel_name")
    return _paired(v, c).select("title", "Channel_name")


def channel_with_most_videos(channels: DataFrame) -> DataFrame:
    """The channel with the largest reported video count (smallest name on ties)."""
    order = F.struct(F.col("Channel_videos").isNull(), -F.col("Channel_videos"), F.col("Channel_name"))
    return channels.agg(
        F.min_by("Channel_name", order).alias("ChannelName"),
        F.max("Channel_videos").cast("bigint").alias("MaxVideos"),
    )


def top_viewed_videos(videos: DataFrame, k: int = 10) -> DataFrame:
    """The k distinct (title, viewCount) pairs with the most views."""
    pairs = videos.select("title", "viewCount").distinct()
    return top_k(pairs, [F.col("viewCount").desc_nulls_last(), F.col("title").asc_nulls_first()], k)


def video_comment_counts(videos: DataFrame) -> DataFrame:
    """Each video row's title with its reported comment count."""
    return videos.select("title", "commentCount")


def top_liked_videos(videos: DataFrame, channels: DataFrame, k: int = 10) -> DataFrame:
    """The k distinct (title, channel name, likes) triples with the most likes."""
    # Distinct before the join: a channel has one row per load, so joining raw
    # rows would multiply every video row by its channel's snapshot count.
    v = videos.select("channelId", "title", "likeCount").where(F.col("channelId").isNotNull()).distinct()
    c = channels.select("Channel_id", "Channel_name").distinct()
    triples = _paired(v, c).select(
        F.col("title").alias("Video_Title"), F.col("Channel_name").alias("Channel_Name"),
        F.col("likeCount").alias("Likes_Count")).distinct()
    order = [F.col("Likes_Count").desc_nulls_last(), F.col("Video_Title").asc_nulls_first(),
             F.col("Channel_Name").asc_nulls_first()]
    return top_k(triples, order, k)


def channel_total_views(channels: DataFrame) -> DataFrame:
    """Sum of reported channel views per channel name, largest first."""
    totals = channels.groupBy("Channel_name").agg(F.sum("Channel_views").cast("bigint").alias("Total_Views"))
    return totals.orderBy(F.col("Total_Views").desc_nulls_last(), F.col("Channel_name").asc_nulls_first())


def channels_published_in_year(videos: DataFrame, channels: DataFrame, year: int = 2022) -> DataFrame:
    """Distinct names of channels with a video published in the given UTC year.

    The year is a half-open instant range, so the predicate reaches the
    Parquet scan as a pushed filter; the semi-join then only needs the
    distinct channel ids of qualifying videos.
    """
    start, end = utc_instant(f"{year:04d}-01-01T00:00:00Z"), utc_instant(f"{year + 1:04d}-01-01T00:00:00Z")
    ids = (videos.where((F.col("publishedAt") >= start) & (F.col("publishedAt") < end))
           .select(F.col("channelId").alias("Channel_id")).where(F.col("Channel_id").isNotNull()).distinct())
    return channels.join(ids, "Channel_id", "left_semi").select("Channel_name").distinct()


def top_commented_videos(videos: DataFrame, channels: DataFrame, k: int = 10) -> DataFrame:
    """The k (title, channel name) groups with the largest reported comment count."""
    # Maximum per (channel id, title) first; max is unchanged by the repeats
    # the join would otherwise create.
    v = (videos.where(F.col("channelId").isNotNull()).groupBy("channelId", "title")
         .agg(F.max("commentCount").alias("commentCount")))
    c = channels.select("Channel_id", "Channel_name").distinct()
    groups = _paired(v, c).groupBy(F.col("title").alias("Video_Title"), F.col("Channel_name").alias("Channel_Name")) \
        .agg(F.max("commentCount").alias("Max_Comment_Count"))
    order = [F.col("Max_Comment_Count").desc_nulls_last(), F.col("Video_Title").asc_nulls_first(),
             F.col("Channel_Name").asc_nulls_first()]
    return top_k(groups, order, k)


def ranked_reports(videos: DataFrame, channels: DataFrame, year: int = 2022) -> DataFrame:
    """The six ranked reports in one table: report, rank, video_title, channel_name and value.

    Columns that a report lacks are null. The two reports without a limit are numbered
    by range partitions, since they grow with the number of channels.
    """
    def part(df: DataFrame, report: str, title: str | None, channel: str | None, value: str | None) -> DataFrame:
        def col(name: str | None, kind: str) -> Column:
            return (F.col(name) if name else F.lit(None)).cast(kind)
        return df.select(F.lit(report).alias("report"), F.col("rank").cast("bigint").alias("rank"), col(title, "string").alias("video_title"),
                         col(channel, "string").alias("channel_name"), col(value, "bigint").alias("value"))

    def numbered(df: DataFrame, order: list[Column]) -> DataFrame:
        return number_rows(df, order, name="_place").withColumn("rank", F.col("_place") + 1)

    by_name = F.col("Channel_name").asc_nulls_first()
    parts = [
        part(top_viewed_videos(videos), "top_viewed_videos", "title", None, "viewCount"),
        part(top_liked_videos(videos, channels), "top_liked_videos", "Video_Title", "Channel_Name", "Likes_Count"),
        part(top_commented_videos(videos, channels), "top_commented_videos", "Video_Title", "Channel_Name", "Max_Comment_Count"),
        part(numbered(channel_total_views(channels), [F.col("Total_Views").desc_nulls_last(), by_name]), "channel_total_views", None, "Channel_name", "Total_Views"),
        part(channel_with_most_videos(channels).withColumn("rank", F.lit(1)), "channel_with_most_videos", None, "ChannelName", "MaxVideos"),
        part(numbered(channels_published_in_year(videos, channels, year), [by_name]), "channels_published_in_year", None, "Channel_name", None)]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) stating what each report returns, over the
# tables registered as views under their names.

VIDEOS_WITH_CHANNELS_SQL = """
SELECT v.title, c.Channel_name
FROM videos v JOIN channel_details c ON v.channelId = c.Channel_id
"""

CHANNEL_WITH_MOST_VIDEOS_SQL = """
SELECT (SELECT min(Channel_name) FROM channel_details
        WHERE Channel_videos = (SELECT max(Channel_videos) FROM channel_details)) AS ChannelName,
       (SELECT max(Channel_videos) FROM channel_details) AS MaxVideos
"""

TOP_VIEWED_VIDEOS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY viewCount DESC NULLS LAST, title ASC NULLS FIRST) AS INTEGER) AS rank,
       title, viewCount
FROM (SELECT DISTINCT title, viewCount FROM videos)
QUALIFY rank <= 10
"""

VIDEO_COMMENT_COUNTS_SQL = """
SELECT title, commentCount FROM videos
"""

TOP_LIKED_VIDEOS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Likes_Count DESC NULLS LAST, Video_Title ASC NULLS FIRST,
                                      Channel_Name ASC NULLS FIRST) AS INTEGER) AS rank,
       Video_Title, Channel_Name, Likes_Count
FROM (SELECT DISTINCT v.title AS Video_Title, c.Channel_name AS Channel_Name, v.likeCount AS Likes_Count
      FROM videos v JOIN channel_details c ON v.channelId = c.Channel_id)
QUALIFY rank <= 10
"""

CHANNEL_TOTAL_VIEWS_SQL = """
SELECT Channel_name, CAST(sum(Channel_views) AS BIGINT) AS Total_Views
FROM channel_details GROUP BY Channel_name
"""

CHANNELS_PUBLISHED_IN_YEAR_SQL = """
SELECT DISTINCT c.Channel_name FROM channel_details c
WHERE EXISTS (SELECT 1 FROM videos v WHERE v.channelId = c.Channel_id
              AND v.publishedAt >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
              AND v.publishedAt < TIMESTAMPTZ '2023-01-01 00:00:00+00')
"""

TOP_COMMENTED_VIDEOS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Max_Comment_Count DESC NULLS LAST, Video_Title ASC NULLS FIRST,
                                      Channel_Name ASC NULLS FIRST) AS INTEGER) AS rank,
       Video_Title, Channel_Name, Max_Comment_Count
FROM (SELECT v.title AS Video_Title, c.Channel_name AS Channel_Name, max(v.commentCount) AS Max_Comment_Count
      FROM videos v JOIN channel_details c ON v.channelId = c.Channel_id
      GROUP BY v.title, c.Channel_name)
QUALIFY rank <= 10
"""
