"""The document lake: four collections of JSON documents, one per appended row.

A collection is a folder of JSON Lines by load. Appending the same rows twice doubles
them, as in any append-only store. Each append carries a token, though, and a write that is
repeated under its token takes the place of the first attempt.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The collection that holds each warehouse table's documents, and the table's columns.
COLLECTIONS = {"channel_details": "ChannelDetails", "playlist_details": "playlistDetails", "videos": "videos_details",
               "video_comments": "comments_details"}
SCHEMAS = {
    "channel_details": "Channel_id string, load_id bigint, Channel_name string, Channel_description string, Channel_subscribers bigint,"
                       " Channel_views bigint, Channel_videos bigint, Channel_published timestamp, playlists_id string, fetched_at timestamp",
    "playlist_details": "request_key string, load_id bigint, ordinal int, playlist_title string, playlist_description string,"
                        " playlist_published string, playlist_views bigint",
    "videos": "video_id string, load_id bigint, channelId string, title string, description string, publishedAt timestamp, viewCount bigint,"
              " likeCount bigint, commentCount bigint, fetched_at timestamp",
    "video_comments": "comment_id string, load_id bigint, request_key string, page_no int, position int, videoId string, textDisplay string,"
                      " textOriginal string, authorDisplayName string, authorProfileImageUrl string, authorChannelUrl string,"
                      " authorChannelId string, canRate boolean, viewerRating string, likeCount bigint, publishedAt string, updatedAt string",
}

# Documents keep null fields and microsecond UTC timestamps.
DOCUMENT_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def document(columns: list[str]) -> Column:
    """One JSON object per row, keyed by column name, nulls kept."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), DOCUMENT_OPTIONS)


def append_rows(rows: DataFrame, lake: str, table: str, token: str | None = None) -> str:
    """Appends one document per row to the table's collection and returns the token of this append.

    Writing again under the token of an append that failed or whose outcome is unknown adds nothing twice.
    """
    token = token or uuid4().hex
    (rows.select("load_id", F.lit(token).alias("append"), document(rows.columns).alias("value")).hint("rebalance", "load_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id", "append").text(f"{lake}/{COLLECTIONS[table]}"))
    return token


def read_documents(spark: SparkSession, lake: str, table: str, load_id: int | None = None) -> DataFrame:
    """A collection's documents: load_id and doc. Without documents the result is empty."""
    schema = "value string, load_id bigint, append string"
    try:
        docs = spark.read.schema(schema).text(f"{lake}/{COLLECTIONS[table]}")
    except AnalysisException:  # nothing was appended yet
        docs = spark.createDataFrame([], schema)
    if load_id is not None:
        docs = docs.where(F.col("load_id") == load_id)
    return docs.select("load_id", F.col("value").alias("doc"))


def read_rows(spark: SparkSession, lake: str, table: str, load_id: int | None = None) -> DataFrame:
    """The rows that a collection's documents were made from, with the table's columns and types."""
    schema = StructType.fromDDL(SCHEMAS[table])
    docs = read_documents(spark, lake, table, load_id)
    return docs.select(F.from_json("doc", schema, DOCUMENT_OPTIONS).alias("row")).select("row.*")
