"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def salted_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread: Column, per_task: int = 1_000_000,
                  how: str = "inner") -> DataFrame:
    """Join `rows` to `lookup`, which holds one row per `key`, splitting hot keys over several tasks.

    A key with more than `per_task` rows gets ceil(rows / per_task) salts. Each
    of its rows takes salt pmod(xxhash64(spread), salts), and its lookup row is
    copied once per salt, so each row still meets its lookup row exactly once.
    The table of hot keys is broadcast; it has at most rows / per_task entries.
    Rows without a key match nothing and are spread at will. `how` is "inner" or
    "left"; either way each row meets at most one lookup row.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    hot = counts.where(F.col("_rows") > per_task) \
        .select(key, F.ceil(F.col("_rows") / F.lit(per_task)).cast("int").alias("_salts"))
    hot = F.broadcast(hot)
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    places = F.when(F.col(key).isNull(), F.lit(1 << 20)).otherwise(salts)
    left = rows.join(hot, key, "left").withColumn("_salt", F.pmod(F.xxhash64(spread), places).cast("int")) \
        .drop("_salts")
    right = lookup.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))) \
        .drop("_salts")
    return left.join(right, [key, "_salt"], how).drop("_salt")
