"""Keys that tell documents apart when their ids don't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.runtime import shared_dir


def with_row_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "row") -> DataFrame:
    """Adds the column `name`, which with the id names a document: rows share it only if both id and text are equal.

    Each row without an id is a document of its own. Its key is a number, stored
    so that it stays the same whenever the table is read.
    """
    shared_dir(docs.sparkSession)
    named = docs.where(F.col(id_col).isNotNull()).withColumn(name, F.xxhash64(text_col))
    unnamed = docs.where(F.col(id_col).isNull()).withColumn(name, F.monotonically_increasing_id()).checkpoint()
    return named if unnamed.isEmpty() else named.unionByName(unnamed)
