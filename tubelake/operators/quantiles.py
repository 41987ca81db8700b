"""Exact quantiles of groups of any size, without gathering or sorting a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bits that each histogram leaves out of a value: coarse, finer, exact.
SHIFTS = (34, 17, 0)


def exact_quantiles(rows: DataFrame, group: Sequence[str], value: str, shares: dict[str, float]) -> DataFrame:
    """One row per group with, for each name in `shares`, the smallest value that at least that share doesn't exceed.

    Values are whole numbers. A coarse histogram of each group tells the bin that holds the
    wanted rank; only that bin is divided further, until a bin is a single value. A bin has at
    most 2^17 parts, so no task holds a group's values, and equal ones are counted before they are
    shuffled. The coarse histogram has a bin for each 2^34, that is 5 hours in microseconds. Null
    values don't count, groups without others give no row, and null is a group like any other.
    """
    key = F.struct(*group).alias("_group")  # structs with nulls in them are equal
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, F.col(value).cast("bigint").alias("_value")).agg(F.count("*").alias("_n"))
    sizes = counts.groupBy("_group").agg(F.sum("_n").alias("_size"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.greatest(F.ceil(F.lit(share) * F.col("_size")), F.lit(1)).alias("rank"))
                       for name, share in shares.items()])
    # _rank counts within the bin found so far.
    found = sizes.select("_group", F.explode(wanted).alias("_w")).select("_group", F.col("_w.name").alias("_name"), F.col("_w.rank").alias("_rank"))
    above = None
    for shift in SHIFTS:
        bins = counts.groupBy("_group", F.shiftright("_value", shift).alias("_bin")).agg(F.sum("_n").alias("_n"))
        if above is None:
            joined = bins.join(found, "_group")
        else:
            joined = bins.withColumn("_above", F.shiftright("_bin", above - shift)).join(found.withColumnRenamed("_bin", "_above"), ["_group", "_above"])
        running = F.sum("_n").over(Window.partitionBy("_group", "_name").orderBy("_bin"))
        found = joined.withColumn("_sum", running).where((F.col("_sum") >= F.col("_rank")) & (F.col("_sum") - F.col("_n") < F.col("_rank"))) \
            .select("_group", "_name", (F.col("_rank") - F.col("_sum") + F.col("_n")).alias("_rank"), "_bin")
        above = shift
    return found.groupBy("_group").agg(*[F.max(F.when(F.col("_name") == name, F.col("_bin"))).alias(name) for name in shares]) \
        .select(*[F.col(f"_group.{g}").alias(g) for g in group], *shares)
