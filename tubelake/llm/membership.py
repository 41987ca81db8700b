"""A fixed-size bitmap that tells which rows can't be in a set, so that only the others are shuffled to a join."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


class Membership:
    """Holds the 64-bit hashes that `hashed` gives for a table's rows, as 2 ** BITS bits (8 MB) however many there are.

    Members always pass; others pass by chance, more of them as the set grows. A
    join behind it therefore stays exact.
    """

    def __init__(self, rows: DataFrame, hashed: Column):
        place = F.shiftrightunsigned(hashed, 64 - BITS).alias("place")
        found = rows.select(place).groupBy(F.shiftright("place", 6).alias("word")) \
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas()
        words = np.zeros(1 << (BITS - 6), np.uint64)
        words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
        self._words = rows.sparkSession.sparkContext.broadcast(words)

    def test(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes may be members; for use within tasks."""
        place = hashes.view(np.uint64) >> np.uint64(64 - BITS)
        return self._words.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0

    def may_hold(self, hashed: Column) -> Column:
        def test(hashes: pd.Series) -> pd.Series:
            return pd.Series(self.test(hashes.to_numpy(np.int64)))

        test.__annotations__ = {"hashes": pd.Series, "return": pd.Series}
        return F.pandas_udf(test, "boolean")(hashed)
