"""Word search over videos, channels and comments, from an index that lasts.

The index holds one row per document and word, in hash buckets of the word, sorted by
word. A search opens only the buckets of its words and never reads the texts. Matches are
ranked by BM25: rare words count more, repeats count less and less, and long texts need
more of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelake.functions.text import word_counts, words
from tubelake.operators.ranking import top_k_per_group
from tubelake.operators.snapshots import latest_snapshot
from tubelake.sinks.versions import VersionedTable

# A bucket of its own holds one row with the number of documents and of all their words.
TOTALS = -1
REPEATS, LENGTH = 1.2, 0.75


def catalogue_texts(videos: DataFrame, channels: DataFrame, comments: DataFrame) -> DataFrame:
    """The searchable text of the newest row of every video, channel and comment: kind, doc_id, text."""
    def texts(rows: DataFrame, kind: str, key: str, *parts: str) -> DataFrame:
        text = F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts])
        return latest_snapshot(rows.select(key, "load_id", text.alias("text")), key).select(F.lit(kind).alias("kind"), F.col(key).alias("doc_id"), "text")
    return texts(videos, "video", "video_id", "title", "description") \
        .unionByName(texts(channels, "channel", "Channel_id", "Channel_name", "Channel_description")) \
        .unionByName(texts(comments, "comment", "comment_id", "textOriginal"))


class WordIndex:
    """A lasting word index in `folder`, split into `buckets`, a number that stays the same for all uses of a folder."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, VersionedTable(spark, folder, "bucket"), buckets

    def _bucket(self, word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        return self.table.state()["runs"].get(str(TOTALS)) is not None

    def build(self, texts: DataFrame) -> None:
        """Indexes documents (kind, doc_id, text) in place of all that the index held."""
        counted = texts.select("kind", "doc_id", word_counts(F.col("text")).alias("_words"))
        length = F.aggregate(F.map_values("_words"), F.lit(0).cast("bigint"), lambda total, n: total + n)
        rows = counted.select("kind", "doc_id", length.alias("length"), F.explode("_words").alias("word", "n")) \
            .select(self._bucket(F.col("word")).alias("bucket"), "word", "kind", "doc_id", "n", "length")
        self.table.replace(rows, range(TOTALS, self.buckets), sort=["word"])
        documents, n = texts.count(), self.table.read().agg(F.sum("n")).first()[0] or 0
        self.table.replace(self.spark.createDataFrame([(TOTALS, "", "", "", documents, n)], rows.schema))

    def search(self, queries: Sequence[str], k: int = 10) -> DataFrame:
        """The k best documents for each query: query, rank, kind, doc_id, score."""
        asked = self.spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string") \
            .select("query", F.explode(F.array_distinct(words(F.col("query")))).alias("word"))
        # As many rows as the queries have words.
        wanted = asked.withColumn("bucket", self._bucket(F.col("word"))).collect()
        totals = self.table.read([TOTALS]).first()
        mean = max(totals["length"], 1) / max(totals["n"], 1)
        hits = self.table.read({r["bucket"] for r in wanted}).where(F.col("word").isin(*{r["word"] for r in wanted}))
        rarity = hits.groupBy("word").agg(F.count("*").alias("_with")) \
            .select("word", F.log(1 + (F.lit(totals["n"]) - F.col("_with") + 0.5) / (F.col("_with") + 0.5)).alias("_rarity"))
        terms = self.spark.createDataFrame([(r["query"], r["word"]) for r in wanted], "query string, word string").join(rarity, "word")
        weight = F.col("n") * (REPEATS + 1) / (F.col("n") + REPEATS * (1 - LENGTH + LENGTH * F.col("length") / mean))
        scored = hits.join(F.broadcast(terms), "word").groupBy("query", "kind", "doc_id").agg(F.round(F.sum(F.col("_rarity") * weight), 6).alias("score"))
        return top_k_per_group(scored, ["query"], [F.col("score").desc(), F.col("kind").asc(), F.col("doc_id").asc()], k) \
            .select("query", "rank", "kind", "doc_id", "score")
