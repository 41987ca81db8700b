"""Who leads the discussion: commenters ranked by the replies they draw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.functions.parse import author_id
from tubelake.operators.snapshots import earliest
from tubelake.runtime import shared_dir

FOLLOW = 0.85
TOLERANCE = 1e-10
STEPS = 12  # between checkpoints


def _current(rows: DataFrame, key: str, thread: str) -> DataFrame:
    """Each comment's or reply's newest row; of several, the first in page order."""
    order = [-F.col("load_id"), thread, "page_no", "position"]
    return earliest(rows.where(F.col(key).isNotNull()).select(*dict.fromkeys([key, thread, "load_id", "page_no", "position"]), author_id(F.col("authorChannelId")).alias("author")),
                    [key], order)


def reply_links(comments: DataFrame, replies: DataFrame) -> DataFrame:
    """Replies counted by who wrote them (`source`) and whose comment they answer (`target`); answers to oneself are left out."""
    asked = _current(comments, "comment_id", "request_key").select("comment_id", F.col("author").alias("target"))
    answers = _current(replies, "reply_id", "comment_id").select("comment_id", F.col("author").alias("source"))
    return answers.join(asked, "comment_id").where("source <> target").groupBy("source", "target").agg(F.count("*").alias("replies"))


def discussion_leaders(links: DataFrame, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """Influence of every author with a link, summing to 1: replies weigh more when they come from influential authors.

    A reader starts at any author, follows a random reply to the author it answers with
    probability `follow`, and else starts anew; authors who answered nobody always lead to a
    new start. Influence is the share of visits. All starts are alike, so it is enough to pass
    one unit from every author along the links, and to scale the sums at the end. What is
    still on its way shrinks by `follow` at least with each step; steps end when it is less than
    `tolerance` of the whole. State is checkpointed every few steps, so a lost executor costs
    no more than those. Without links the result is empty.
    """
    shared_dir(links.sparkSession)
    links = links.checkpoint()
    sent = links.groupBy("source").agg(F.sum("replies").alias("sent"))
    authors = links.select(F.explode(F.array("source", "target")).alias("author")).distinct().checkpoint()
    # Besides the links, one row without a share per author carries its sum from step to step.
    edges = links.join(sent, "source").select("source", "target", (F.col("replies") * follow / F.col("sent")).alias("share")) \
        .unionByName(authors.select(F.col("author").alias("source"), F.col("author").alias("target"), F.lit(None).cast("double").alias("share")))
    # Stored by source, so that steps shuffle only what they pass on.
    edges = edges.repartition(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source").checkpoint()
    arrived = F.sum(F.coalesce(F.col("share") * F.col("moving"), F.lit(0.0)))
    state = authors.select("author", F.lit(1.0).alias("moving"), F.lit(1.0).alias("visits"))
    moving, total = 1.0, 0.0
    while moving > tolerance * total:
        for _ in range(STEPS):
            state = edges.join(state, F.col("source") == F.col("author")).groupBy(F.col("target").alias("author")).agg(
                arrived.alias("moving"), (F.sum(F.when(F.col("share").isNull(), F.col("visits")).otherwise(0.0)) + arrived).alias("visits"))
        state = state.checkpoint()
        moving, total = (x or 0.0 for x in state.agg(F.sum("moving") / (1 - follow), F.sum("visits")).first())
    drawn = links.groupBy(F.col("target").alias("author")).agg(F.sum("replies").alias("replies"), F.count("*").alias("repliers"))
    return state.join(drawn, "author", "left").select(
        F.col("author").alias("author_channel_id"), F.coalesce("replies", F.lit(0)).alias("replies"),
        F.coalesce("repliers", F.lit(0)).alias("repliers"), (F.col("visits") / F.lit(total)).alias("influence"))
