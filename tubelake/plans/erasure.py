"""Remove what given people wrote, when they ask for deletion.

Authors are judged by Spark on the parsed page; only pages that lose an item go through
Python, which takes the items out of the body. Rows are judged one by one: nothing is
shuffled, and every stored copy of a page is treated alike.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tubelake.functions.parse import author_id
from tubelake.sources.pages import page_facts

# Comment threads keep their author one level deeper than replies.
AUTHORED_ITEM = ("struct<snippet: struct<authorChannelId: struct<value: string>,"
                 " topLevelComment: struct<snippet: struct<authorChannelId: struct<value: string>>>>>")
AUTHOR_OF = {"commentThreads": lambda item: item["snippet"]["topLevelComment"]["snippet"]["authorChannelId"]["value"],
             "comments": lambda item: item["snippet"]["authorChannelId"]["value"]}


@pandas_udf(StringType())
def _without_items(body: pd.Series, gone: pd.Series) -> pd.Series:
    def cut(text, positions):
        if text is None:
            return None
        page, positions = json.loads(text, strict=False), set(positions)
        page["items"] = [item for i, item in enumerate(page["items"]) if i not in positions]
        return json.dumps(page)
    return pd.Series([cut(b, g) for b, g in zip(body, gone)], dtype=object)


def erase_from_comments(comments: DataFrame, authors: Sequence[str]) -> DataFrame:
    """The comment rows that none of `authors` wrote; those without a readable author stay."""
    theirs = author_id(F.col("authorChannelId")).isin(*authors)
    return comments.where(~F.coalesce(theirs, F.lit(False)))


def erase_from_pages(pages: DataFrame, authors: Sequence[str]) -> DataFrame:
    """Raw pages without the comments and replies of `authors`, with `items_removed` and `items_left`.

    Comment and reply pages that can't be read as one JSON object go whole, as they may hold
    such text. Pages of other resources stay as they are, and both counts are null there.
    """
    pages = pages.drop("items_removed", "items_left")  # of an earlier erasure
    authored = F.col("resource").isin(*AUTHOR_OF)
    facts = page_facts(pages.where(authored), AUTHORED_ITEM, keep=["body"]).where("reason is null or reason <> 'malformed'")
    gone = F.lit(None).cast("array<int>")
    for resource, author in AUTHOR_OF.items():
        theirs = F.transform("items", lambda item, i: F.when(author(item).isin(*authors), i))
        gone = F.when(F.col("resource") == resource, F.array_compact(theirs)).otherwise(gone)
    marked = facts.withColumn("_gone", F.coalesce(gone, F.array().cast("array<int>"))).drop("items")
    some = F.size("_gone") > 0
    edited = marked.withColumn("body", F.coalesce(_without_items(F.when(some, F.col("body")), F.when(some, F.col("_gone"))), F.col("body")))
    removed = F.size("_gone").cast("bigint")
    none = F.lit(None).cast("bigint")
    return edited.select(*pages.columns, removed.alias("items_removed"), (F.col("item_count") - removed).alias("items_left")).unionByName(
        pages.where(~authored).select("*", none.alias("items_removed"), none.alias("items_left")))
