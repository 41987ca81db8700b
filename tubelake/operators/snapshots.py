"""Pick snapshots out of append-only tables.

Warehouse tables are bags: every load appends a snapshot of each entity and
a load may have appended some rows twice. These operators reduce them with
hash aggregation (partial aggregation before the shuffle), so a hot key
costs one combined value per partition rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row that is largest by `order` (compared in sequence)."""
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order_cols)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


def earliest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row that is smallest by `order`."""
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    best = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order_cols)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key where rows sharing the key are identical copies.

    With identical copies this is a plain distinct, which runs as a hash
    aggregation on the whole row; `keys` documents which columns identify it.
    """
    del keys
    return df.distinct()


def latest_snapshot(df: DataFrame, key: str, load: str = "load_id") -> DataFrame:
    """Each entity's row of its largest load (copies within a load are identical)."""
    return latest(df, [key], [load])


def with_previous(df: DataFrame, key: str, columns: Sequence[str], load: str = "load_id") -> DataFrame:
    """Add prev_load_id and prev_<column> from the entity's next smaller load.

    Expects one row per (key, load). The window is partitioned by entity, and
    an entity holds at most one row per load, so no window partition grows
    with the data.
    """
    w = Window.partitionBy(key).orderBy(load)
    out = df.withColumn("prev_load_id", F.lag(load).over(w))
    for c in columns:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out
