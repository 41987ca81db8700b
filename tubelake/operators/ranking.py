"""Top-k and arg-max operators with deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows by `order`, numbered 1..k in column `rank`.

    `orderBy().limit()` plans as TakeOrderedAndProject: each partition keeps
    its own k best rows and only those reach the final task, so the row
    numbering runs over at most k rows per partition.
    """
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank, *df.columns)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first k rows of each group, numbered 1..k.

    A rank filter over a partitioned window plans as WindowGroupLimit, which
    trims every group to k rows before the shuffle, so a hot group sends at
    most k rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def nulls_last_desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def nulls_first_asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()
