"""Dense row numbers over a total order, without a single-task window.

An unpartitioned `row_number()` pulls every row into one task. Instead the
rows are range-partitioned on the order, each partition numbers its own rows
(`monotonically_increasing_id` is consecutive within a partition once the
partition is sorted), and a small table of per-partition counts turns the
local numbers into global ones. The numbered rows are checkpointed to the
shared folder first, so that both uses of them see the same partitioning
even if an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubelake.runtime import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (), name: str = "row_index",
                partitions: int | None = None) -> DataFrame:
    """Add `name`: 0-based position of each row within its group by `order`.

    Rows equal in every order column take consecutive positions. `order`
    must start with the group columns' natural order when `group` is given,
    so that a group's rows are contiguous across partitions.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    marked = ranged.withColumn("_mid", F.monotonically_increasing_id())
    marked = marked.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)) \
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    marked = marked.checkpoint(eager=True)

    counts = marked.groupBy("_pid", *group).agg(F.count("*").alias("_count"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) \
        if group else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, "_first", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"))
    # One row per (partition, group) present in it; the planner broadcasts it while small.
    joined = marked.join(offsets, ["_pid", *group])
    out = joined.withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("bigint"))
    return out.drop("_mid", "_pid", "_local", "_count", "_first", "_offset")



def running_total(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over all rows that come before a row by `order`, which must tell all rows apart.

    Works like `number_rows`: sums within range partitions, and a table of one sum per partition.
    """
    shared_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    earlier = (Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_pid").agg(F.sum(value).alias("_sum")) \
        .select("_pid", F.coalesce(F.sum("_sum").over(Window.orderBy("_pid").rowsBetween(*earlier)), F.lit(0)).alias("_offset"))
    within = F.coalesce(F.sum(value).over(Window.partitionBy("_pid").orderBy(*order).rowsBetween(*earlier)), F.lit(0))
    return ranged.withColumn(name, within).join(offsets, "_pid") \
        .withColumn(name, (F.col(name) + F.col("_offset")).cast("bigint")).drop("_pid", "_offset")
