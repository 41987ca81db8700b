"""Channels over time: versions of their descriptive data, and their views on calendar months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubelake.functions.parse import MICROS_PER_DAY, utc_date
from tubelake.operators.snapshots import latest, one_per_key

DESCRIPTION = ["Channel_name", "Channel_description", "playlists_id"]


def channel_version_history(channels: DataFrame) -> DataFrame:
    """One row per run of consecutive snapshots of a channel that agree in name, description and uploads playlist.

    A version is valid from its first snapshot's load until the next version's, which is
    null for the current one. A window holds one row per load of a channel at most.
    """
    snaps = one_per_key(channels.select("Channel_id", "load_id", *DESCRIPTION), ["Channel_id", "load_id"])
    w = Window.partitionBy("Channel_id").orderBy("load_id")
    same = F.col("_now").eqNullSafe(F.lag("_now").over(w)) & (F.row_number().over(w) > 1)
    starts = snaps.withColumn("_now", F.struct(*DESCRIPTION)).withColumn("_same", same).where(~F.col("_same"))
    until = F.lead("load_id").over(w)
    return starts.select("Channel_id", F.row_number().over(w).cast("bigint").alias("version"), *DESCRIPTION,
                         F.col("load_id").alias("from_load_id"), until.alias("until_load_id"), until.isNull().alias("is_current"))


def with_channel_version(facts: DataFrame, versions: DataFrame, key: str = "Channel_id") -> DataFrame:
    """Joins rows that have a channel in `key` and a load_id to the channel's version valid at that load; others drop out."""
    v = versions.withColumnRenamed("Channel_id", key)
    valid = (F.col("from_load_id") <= F.col("load_id")) & (F.col("until_load_id").isNull() | (F.col("load_id") < F.col("until_load_id")))
    return facts.join(v, key).where(valid)


def channel_views_by_month(channels: DataFrame) -> DataFrame:
    """Views of each channel at the start and end of every whole UTC month between its first and last snapshot.

    Between neighbouring snapshots views run along a straight line. Each month's start is
    worked out once, from the stretch that it lies in, and also ends the month before.
    """
    points = latest(channels.select("Channel_id", "fetched_at", "load_id", "Channel_views"), ["Channel_id", "fetched_at"], ["load_id"]) \
        .select("Channel_id", F.unix_micros("fetched_at").alias("_t"), "Channel_views")
    w = Window.partitionBy("Channel_id").orderBy("_t")
    # A stretch excludes its start and includes its end; the first point ends one that holds nothing else.
    stretches = points.select("Channel_id", F.coalesce(F.lag("_t").over(w), F.col("_t") - 1).alias("_t0"), F.col("_t").alias("_t1"),
                              F.coalesce(F.lag("Channel_views").over(w), "Channel_views").alias("_v0"), F.col("Channel_views").alias("_v1"))
    first = F.add_months(F.trunc(utc_date(F.timestamp_micros("_t0")), "month"), 1)
    last = F.trunc(utc_date(F.timestamp_micros("_t1")), "month")
    months = stretches.withColumn("_first", first).withColumn("_last", last).where(F.col("_first") <= F.col("_last")) \
        .withColumn("month", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))))
    share = (F.unix_date("month").cast("bigint") * F.lit(MICROS_PER_DAY) - F.col("_t0")) / (F.col("_t1") - F.col("_t0"))
    starts = months.select("Channel_id", "month", (F.col("_v0") + (F.col("_v1") - F.col("_v0")) * share).alias("views_at_start"))
    return starts.withColumn("views_at_end", F.lead("views_at_start").over(Window.partitionBy("Channel_id").orderBy("month"))) \
        .where(F.col("views_at_end").isNotNull())


# Reference SQL (DuckDB dialect) over the tables registered under their names.

CHANNEL_VERSION_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT Channel_id, load_id, Channel_name, Channel_description, playlists_id FROM channel_details),
runs AS (SELECT *, row_number() OVER (PARTITION BY Channel_id ORDER BY load_id)
                 - row_number() OVER (PARTITION BY Channel_id, Channel_name, Channel_description, playlists_id ORDER BY load_id) AS run FROM s),
v AS (SELECT Channel_id, Channel_name, Channel_description, playlists_id, min(load_id) AS from_load_id FROM runs
      GROUP BY Channel_id, Channel_name, Channel_description, playlists_id, run)
SELECT Channel_id, row_number() OVER w AS version, Channel_name, Channel_description, playlists_id, from_load_id,
       lead(from_load_id) OVER w AS until_load_id, lead(from_load_id) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY Channel_id ORDER BY from_load_id)
"""

CHANNEL_VIEWS_BY_MONTH_SQL = """
WITH p AS (SELECT Channel_id, fetched_at AT TIME ZONE 'UTC' AS t, arg_max(Channel_views, load_id) AS v FROM channel_details GROUP BY ALL),
months AS (SELECT unnest(generate_series(date_trunc('month', min(t)), max(t) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m FROM p),
ends AS (SELECT Channel_id, min(t) AS first, max(t) AS last FROM p GROUP BY Channel_id),
sides AS (SELECT e.Channel_id, m,
              (SELECT arg_max(struct_pack(t := epoch_us(t), v := v), t) FROM p WHERE p.Channel_id = e.Channel_id AND t <= m) AS a,
              (SELECT arg_min(struct_pack(t := epoch_us(t), v := v), t) FROM p WHERE p.Channel_id = e.Channel_id AND t >= m) AS b
       FROM ends e JOIN months ON m BETWEEN first AND last),
x AS (SELECT Channel_id, m, CASE WHEN b.t = a.t THEN a.v ELSE a.v + (b.v - a.v) * ((epoch_us(m) - a.t) / (b.t - a.t)) END AS v FROM sides)
SELECT s.Channel_id, CAST(s.m AS DATE) AS month, CAST(s.v AS DOUBLE) AS views_at_start, CAST(e.v AS DOUBLE) AS views_at_end
FROM x s JOIN x e ON s.Channel_id = e.Channel_id AND e.m = s.m + INTERVAL 1 MONTH
"""
