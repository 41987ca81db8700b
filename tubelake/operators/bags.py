"""Compare tables as bags of rows, without sorting or joining them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bag_checksum(df: DataFrame) -> DataFrame:
    """One row: the number of rows and two sums of row hashes.

    Two tables with equal columns hold the same rows equally often, in whatever order, if
    their checksums agree; otherwise agreement has a chance of about one in 2^128. Nulls,
    and in which column they stand, count as well.
    """
    cells = [F.col(f"`{c}`") for c in df.columns] + [F.col(f"`{c}`").isNull() for c in df.columns]
    first = F.xxhash64(*cells)
    return df.select(first.alias("a"), F.xxhash64(F.lit("second"), *cells).alias("b")).agg(
        F.count("*").alias("rows"), *[F.coalesce(F.sum(F.col(c).cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)").alias(f"sum_{c}") for c in "ab"])


def same_bag(a: DataFrame, b: DataFrame) -> bool:
    """True when both tables hold the same rows, repeats included, whatever their order."""
    return sorted(a.columns) == sorted(b.columns) and bag_checksum(a).first() == bag_checksum(b.select(*a.columns)).first()
