"""Snapshot history: changes between loads, duplicates, gaps and audits.

Inputs are the append-only warehouse tables. Per-entity windows are
partitioned by the entity id, which holds at most one row per load once
copies are removed, so no window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubelake.functions.parse import hours_between, utc_instant
from tubelake.operators.numbering import number_rows
from tubelake.operators.snapshots import earliest, latest, one_per_key, with_previous
from tubelake.operators.skew import salted_lookup


def dedupe_double_appends(videos: DataFrame) -> DataFrame:
    """One copy of each (video_id, load_id) snapshot."""
    return one_per_key(videos, ["video_id", "load_id"]).select(*videos.columns)


def dedupe_comment_pages(comments: DataFrame) -> DataFrame:
    """One copy of each (comment_id, load_id) row."""
    return one_per_key(comments, ["comment_id", "load_id"]).select(*comments.columns)


def scan_load(table: DataFrame, load_id: int = 12) -> DataFrame:
    """Every row of one load as appended, copies kept."""
    return table.where(F.col("load_id") == F.lit(load_id))


def video_view_growth(videos: DataFrame) -> DataFrame:
    """Counter gains of each video since its previous snapshot."""
    snaps = one_per_key(videos.select("video_id", "load_id", "viewCount", "likeCount", "commentCount"),
                        ["video_id", "load_id"])
    h = with_previous(snaps, "video_id", ["viewCount", "likeCount", "commentCount"])
    return h.where(F.col("prev_load_id").isNotNull()).select(
        "video_id", "load_id", "prev_load_id",
        (F.col("viewCount") - F.col("prev_viewCount")).alias("views_gained"),
        (F.col("likeCount") - F.col("prev_likeCount")).alias("likes_gained"),
        (F.col("commentCount") - F.col("prev_commentCount")).alias("comments_gained"),
    )


def channel_subscriber_growth(channels: DataFrame) -> DataFrame:
    """Subscriber and view change of each channel since its previous snapshot."""
    snaps = one_per_key(channels.select("Channel_id", "load_id", "Channel_subscribers", "Channel_views"),
                        ["Channel_id", "load_id"])
    h = with_previous(snaps, "Channel_id", ["Channel_subscribers", "Channel_views"])
    return h.where(F.col("prev_load_id").isNotNull()).select(
        "Channel_id", "load_id", "prev_load_id",
        (F.col("Channel_subscribers") - F.col("prev_Channel_subscribers")).alias("subscribers_gained"),
        (F.col("Channel_views") - F.col("prev_Channel_views")).alias("views_gained"),
    )


def counter_regressions(videos: DataFrame) -> DataFrame:
    """Snapshots where a public counter fell below the previous snapshot's."""
    counters = ["viewCount", "likeCount", "commentCount"]
    snaps = one_per_key(videos.select("video_id", "load_id", *counters), ["video_id", "load_id"])
    h = with_previous(snaps, "video_id", counters)
    fell = [F.coalesce(F.col(c) < F.col(f"prev_{c}"), F.lit(False)) for c in counters]
    drops = [F.when(f, F.col(f"prev_{c}") - F.col(c)).otherwise(F.lit(0)).cast("bigint") for c, f in zip(counters, fell)]
    return h.where(fell[0] | fell[1] | fell[2]).select(
        "video_id", "load_id", "prev_load_id",
        drops[0].alias("views_drop"), drops[1].alias("likes_drop"), drops[2].alias("comments_drop"),
    )


def renamed_channels(channels: DataFrame) -> DataFrame:
    """Channels carrying two or more distinct names over their snapshots."""
    names = channels.groupBy("Channel_id", "Channel_name").agg(
        F.min("load_id").alias("first_load"), F.max("load_id").alias("last_load"))
    per = names.groupBy("Channel_id").agg(
        F.count("*").alias("names"),
        F.min_by("Channel_name", "first_load").alias("first_name"),
        F.max_by("Channel_name", "last_load").alias("last_name"),
        F.max_by("first_load", "last_load").alias("first_load_of_last_name"),
    )
    return per.where(F.col("names") >= 2).select(
        "Channel_id", "first_name", "last_name", F.col("names").cast("bigint"), "first_load_of_last_name")


def namesake_channels(channels: DataFrame) -> DataFrame:
    """Channel names shared by two or more channel ids."""
    pairs = channels.select("Channel_name", "Channel_id").distinct()
    per = pairs.groupBy("Channel_name").agg(
        F.array_sort(F.collect_list("Channel_id")).alias("channel_ids"), F.count("*").alias("id_count"))
    return per.where(F.col("id_count") >= 2)


def channel_load_history(channels: DataFrame) -> DataFrame:
    """First and last load of each channel, loads present, missed and doubled."""
    per_load = channels.groupBy("Channel_id", "load_id").agg(F.count("*").alias("_rows"))
    per = per_load.groupBy("Channel_id").agg(
        F.min("load_id").alias("first_load_id"), F.max("load_id").alias("last_load_id"),
        F.count("*").alias("loads"), F.count(F.when(F.col("_rows") >= 2, 1)).alias("appended_twice"))
    return per.select("Channel_id", "first_load_id", "last_load_id", "loads",
                      (F.col("last_load_id") - F.col("first_load_id") + 1 - F.col("loads")).alias("missed"),
                      F.col("appended_twice").cast("bigint"))


def late_rows_report(videos: DataFrame, channels: DataFrame, loads: DataFrame) -> DataFrame:
    """Rows fetched at or after the next load started, per table and load."""
    # One row per load: its size is bounded by the number of harvest runs, not
    # by data volume. It is broadcast, because a shuffle join on load_id, a key
    # with a handful of values, would put each load's rows in one task.
    starts = F.broadcast(loads.select(
        F.col("load_id"), F.col("started_at").alias("_own_start"),
        F.col("load_id").alias("_l")).join(
        loads.select((F.col("load_id") - 1).alias("_l"), F.col("started_at").alias("_next_start")), "_l", "left"))

    def late(table: DataFrame, name: str) -> DataFrame:
        rows = table.select("load_id", "fetched_at").join(starts, "load_id")
        return rows.where(F.col("fetched_at") >= F.col("_next_start")).groupBy("load_id").agg(
            F.count("*").alias("late_rows"), F.max("fetched_at").alias("_last"), F.first("_own_start").alias("_own")) \
            .select(F.lit(name).alias("table_name"), "load_id", "late_rows",
                    hours_between(F.col("_last"), F.col("_own")).alias("max_delay_hours"))

    return late(videos, "videos").unionByName(late(channels, "channel_details"))


def load_audit(loads: DataFrame, channels: DataFrame, videos: DataFrame, playlists: DataFrame,
               comments: DataFrame) -> DataFrame:
    """Per load: row counts, distinct entities and duplicate rows, beside its status."""
    def counts(table: DataFrame, key: list[str], rows: str) -> DataFrame:
        return table.groupBy("load_id").agg(F.count("*").alias(rows),
                                            F.count_distinct(*[F.col(k) for k in key]).alias(f"_{rows}_keys"))

    c = counts(channels, ["Channel_id"], "channel_rows")
    v = counts(videos, ["video_id"], "video_rows")
    p = counts(playlists, ["request_key", "ordinal"], "playlist_rows")
    m = counts(comments, ["comment_id"], "comment_rows")
    out = loads.select("load_id", "status", hours_between(F.col("finished_at"), F.col("started_at")).alias("hours"))
    for part in (c, v, p, m):
        out = out.join(part, "load_id", "left")
    zero = F.lit(0).cast("bigint")
    rows = ["channel_rows", "video_rows", "playlist_rows", "comment_rows"]
    dup = sum((F.coalesce(F.col(r), zero) - F.coalesce(F.col(f"_{r}_keys"), zero) for r in rows), zero)
    return out.select(
        "load_id", "status", "hours", *[F.coalesce(F.col(r), zero).alias(r) for r in rows],
        F.coalesce(F.col("_channel_rows_keys"), zero).alias("distinct_channels"),
        F.coalesce(F.col("_video_rows_keys"), zero).alias("distinct_videos"),
        dup.alias("duplicate_rows"))


def stopped_load_gaps(loads: DataFrame, channels: DataFrame) -> DataFrame:
    """Channels a stopped warehouse load missed between two loads that had them."""
    present = channels.select("Channel_id", "load_id").distinct()
    nxt = present.withColumn("next_load_id", F.lead("load_id").over(Window.partitionBy("Channel_id").orderBy("load_id")))
    gaps = nxt.where(F.col("next_load_id") - F.col("load_id") > 1).select(
        "Channel_id", F.col("load_id").alias("prev_load_id"), "next_load_id",
        F.explode(F.sequence(F.col("load_id") + 1, F.col("next_load_id") - 1)).alias("load_id"))
    stopped = loads.where((F.col("status") == "stopped") & (F.col("target") == "warehouse")).select("load_id")
    # At most one row per load (bounded by harvest runs); broadcast so the gaps
    # are not shuffled on a key with a handful of values.
    return gaps.join(F.broadcast(stopped), "load_id").select("load_id", "Channel_id", "prev_load_id", "next_load_id")


def channel_state_as_of(channels: DataFrame, as_of: str = "2025-09-01T00:00:00Z") -> DataFrame:
    """Each channel's snapshot fetched last at or before the instant `as_of`."""
    cols = ["Channel_id", "load_id", "Channel_name", "Channel_subscribers", "Channel_views", "Channel_videos", "fetched_at"]
    seen = channels.select(*cols).where(F.col("fetched_at") <= utc_instant(as_of))
    return latest(seen, ["Channel_id"], ["fetched_at", "load_id"])


def videos_missing_statistics(videos: DataFrame) -> DataFrame:
    """Per load, snapshots lacking each counter or key field."""
    snaps = one_per_key(videos.select("video_id", "load_id", "viewCount", "likeCount", "commentCount",
                                      "channelId", "title"), ["video_id", "load_id"])

    def nulls(c: str):
        return F.count(F.when(F.col(c).isNull(), 1))

    return snaps.groupBy("load_id").agg(
        F.count("*").alias("snapshots"), nulls("viewCount").alias("no_views"), nulls("likeCount").alias("no_likes"),
        nulls("commentCount").alias("no_comments"), nulls("channelId").alias("no_channel"),
        nulls("title").alias("no_title"),
        F.count(F.when(F.col("title").rlike(r"^\s*$"), 1)).alias("blank_title"))


def new_videos_per_load(videos: DataFrame) -> DataFrame:
    """Videos first captured by each load, per channel."""
    first = earliest(videos.select("video_id", "load_id", "channelId", "publishedAt"), ["video_id"], ["load_id"])
    # One row per load present (bounded by harvest runs, not data volume): it is
    # numbered in one window and broadcast, since the planner cannot see that an
    # aggregate of the whole table is this small, and a shuffle join on load_id
    # would put each load's videos in one task.
    starts = videos.groupBy("load_id").agg(F.min("fetched_at").alias("_start"))
    prev = starts.select("load_id", F.lag("_start").over(Window.orderBy("load_id")).alias("_prev_start"))
    joined = first.join(F.broadcast(prev), "load_id")
    return joined.groupBy("load_id", "channelId").agg(
        F.count("*").alias("new_videos"),
        F.count(F.when(F.col("publishedAt") < F.col("_prev_start"), 1)).alias("published_before_prev_load"))


def orphan_videos(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Videos with a row whose channel id matches no channel row.

    Snapshots are first reduced to one row per (video, channel id), and these
    meet the channel list in a salted lookup, so the hot channel's videos are
    spread over several tasks.
    """
    known = channels.select(F.col("Channel_id").alias("channelId"), F.lit(True).alias("_known")).distinct()
    pairs = videos.groupBy("video_id", "channelId").agg(F.count("*").alias("_n"), F.max("load_id").alias("_last"))
    rows = salted_lookup(pairs, known, "channelId", F.col("video_id"), how="left")
    orphan = F.col("_known").isNull()
    per = rows.groupBy("video_id").agg(
        F.sum("_n").alias("snapshots"), F.max(orphan).alias("_any"),
        F.max_by("channelId", F.struct(orphan, F.col("_last"))).alias("channelId"))
    return per.where("_any").select("video_id", "channelId", "snapshots")


def channel_video_count_check(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Reported video count of each channel snapshot against distinct videos held so far."""
    snaps = one_per_key(channels.select("Channel_id", "load_id", F.col("Channel_videos").alias("reported")),
                        ["Channel_id", "load_id"])
    first = videos.where(F.col("channelId").isNotNull()).groupBy("channelId", "video_id") \
        .agg(F.min("load_id").alias("_first"))
    new = first.groupBy(F.col("channelId").alias("Channel_id"), "_first").agg(F.count("*").alias("_new"))
    # Both sides hold at most one row per (channel, load), so the range condition
    # inside an equi-join on the channel stays small per key.
    pairs = snaps.join(new, (snaps["Channel_id"] == new["Channel_id"]) & (new["_first"] <= snaps["load_id"]), "left") \
        .select(snaps["Channel_id"], snaps["load_id"], "reported", "_new")
    seen = pairs.groupBy("Channel_id", "load_id", "reported").agg(F.coalesce(F.sum("_new"), F.lit(0)).alias("seen"))
    return seen.select("Channel_id", "load_id", "reported", F.col("seen").cast("bigint"),
                       (F.col("reported") - F.col("seen")).alias("gap"))


def shared_video_titles(videos: DataFrame) -> DataFrame:
    """Titles held by two or more distinct videos."""
    rows = videos.where(F.col("title").isNotNull()).select("title", "video_id", "channelId").distinct()
    per = rows.groupBy("title").agg(F.count_distinct("video_id").alias("videos"),
                                    F.count_distinct("channelId").alias("channels"))
    return per.where(F.col("videos") >= 2)


def warehouse_row_index(videos: DataFrame) -> DataFrame:
    """0-based position of each video row within its load, in harvest order."""
    narrow = videos.select("load_id", "fetched_at", "channelId", "video_id")
    order = [F.col("fetched_at").asc(), F.col("channelId").asc_nulls_first(), F.col("video_id").asc()]
    numbered = number_rows(narrow, order, group=["load_id"])
    return numbered.select("load_id", "video_id", "row_index")



def video_engagement_trend(videos: DataFrame) -> DataFrame:
    """Likes and comments per thousand views at every snapshot, and their change since the previous one.

    Falling engagement while views still grow marks videos whose audience
    has moved on; rates are null where views are null or zero.
    """
    snaps = one_per_key(videos.select("video_id", "load_id", "viewCount", "likeCount", "commentCount"),
                        ["video_id", "load_id"])

    def per_k(c: str):
        return F.when(F.col("viewCount") > 0, F.col(c) * 1000.0 / F.col("viewCount"))

    rated = snaps.select("video_id", "load_id", "viewCount", per_k("likeCount").alias("likes_per_k"),
                         per_k("commentCount").alias("comments_per_k"))
    h = with_previous(rated, "video_id", ["likes_per_k", "comments_per_k"])
    return h.select("video_id", "load_id", "viewCount", "likes_per_k", "comments_per_k", "prev_load_id",
                    (F.col("likes_per_k") - F.col("prev_likes_per_k")).alias("likes_per_k_change"),
                    (F.col("comments_per_k") - F.col("prev_comments_per_k")).alias("comments_per_k_change"))


# Reference SQL (DuckDB dialect) over the tables registered under their names.

DEDUPE_DOUBLE_APPENDS_SQL = "SELECT DISTINCT * FROM videos"

DEDUPE_COMMENT_PAGES_SQL = "SELECT DISTINCT * FROM video_comments"

SCAN_LOAD_SQL = "SELECT * FROM channel_details WHERE load_id = 12"

VIDEO_VIEW_GROWTH_SQL = """
WITH s AS (SELECT DISTINCT video_id, load_id, viewCount, likeCount, commentCount FROM videos),
h AS (SELECT *, lag(load_id) OVER w AS prev_load_id, lag(viewCount) OVER w AS pv,
             lag(likeCount) OVER w AS pl, lag(commentCount) OVER w AS pc
      FROM s WINDOW w AS (PARTITION BY video_id ORDER BY load_id))
SELECT video_id, load_id, prev_load_id, viewCount - pv AS views_gained, likeCount - pl AS likes_gained,
       commentCount - pc AS comments_gained
FROM h WHERE prev_load_id IS NOT NULL
"""

CHANNEL_SUBSCRIBER_GROWTH_SQL = """
WITH s AS (SELECT DISTINCT Channel_id, load_id, Channel_subscribers, Channel_views FROM channel_details),
h AS (SELECT *, lag(load_id) OVER w AS prev_load_id, lag(Channel_subscribers) OVER w AS ps,
             lag(Channel_views) OVER w AS pv
      FROM s WINDOW w AS (PARTITION BY Channel_id ORDER BY load_id))
SELECT Channel_id, load_id, prev_load_id, Channel_subscribers - ps AS subscribers_gained,
       Channel_views - pv AS views_gained
FROM h WHERE prev_load_id IS NOT NULL
"""

COUNTER_REGRESSIONS_SQL = """
WITH s AS (SELECT DISTINCT video_id, load_id, viewCount, likeCount, commentCount FROM videos),
h AS (SELECT *, lag(load_id) OVER w AS prev_load_id, lag(viewCount) OVER w AS pv,
             lag(likeCount) OVER w AS pl, lag(commentCount) OVER w AS pc
      FROM s WINDOW w AS (PARTITION BY video_id ORDER BY load_id))
SELECT video_id, load_id, prev_load_id,
       CASE WHEN viewCount < pv THEN pv - viewCount ELSE 0 END AS views_drop,
       CASE WHEN likeCount < pl THEN pl - likeCount ELSE 0 END AS likes_drop,
       CASE WHEN commentCount < pc THEN pc - commentCount ELSE 0 END AS comments_drop
FROM h WHERE prev_load_id IS NOT NULL
  AND (coalesce(viewCount < pv, false) OR coalesce(likeCount < pl, false) OR coalesce(commentCount < pc, false))
"""

RENAMED_CHANNELS_SQL = """
WITH n AS (SELECT Channel_id, Channel_name, min(load_id) AS fl, max(load_id) AS ll
           FROM channel_details GROUP BY Channel_id, Channel_name)
SELECT Channel_id, arg_min_null(Channel_name, fl) AS first_name, arg_max_null(Channel_name, ll) AS last_name,
       count(*) AS names, arg_max_null(fl, ll) AS first_load_of_last_name
FROM n GROUP BY Channel_id HAVING count(*) >= 2
"""

NAMESAKE_CHANNELS_SQL = """
SELECT Channel_name, list_sort(list(DISTINCT Channel_id)) AS channel_ids, count(DISTINCT Channel_id) AS id_count
FROM channel_details GROUP BY Channel_name HAVING count(DISTINCT Channel_id) >= 2
"""

CHANNEL_LOAD_HISTORY_SQL = """
WITH p AS (SELECT Channel_id, load_id, count(*) AS n FROM channel_details GROUP BY Channel_id, load_id)
SELECT Channel_id, min(load_id) AS first_load_id, max(load_id) AS last_load_id, count(*) AS loads,
       max(load_id) - min(load_id) + 1 - count(*) AS missed, count(*) FILTER (WHERE n >= 2) AS appended_twice
FROM p GROUP BY Channel_id
"""

LATE_ROWS_REPORT_SQL = """
WITH r AS (SELECT 'videos' AS table_name, load_id, fetched_at FROM videos
           UNION ALL SELECT 'channel_details', load_id, fetched_at FROM channel_details)
SELECT r.table_name, r.load_id, count(*) AS late_rows,
       max(epoch_us(r.fetched_at) - epoch_us(own.started_at)) / 3600000000.0 AS max_delay_hours
FROM r JOIN harvest_loads own ON own.load_id = r.load_id
       JOIN harvest_loads nxt ON nxt.load_id = r.load_id + 1
WHERE r.fetched_at >= nxt.started_at
GROUP BY r.table_name, r.load_id
"""

LOAD_AUDIT_SQL = """
WITH c AS (SELECT load_id, count(*) AS n, count(DISTINCT Channel_id) AS k FROM channel_details GROUP BY load_id),
v AS (SELECT load_id, count(*) AS n, count(DISTINCT video_id) AS k FROM videos GROUP BY load_id),
vd AS (SELECT load_id, count(*) AS k FROM (SELECT DISTINCT * FROM videos) GROUP BY load_id),
p AS (SELECT load_id, count(*) AS n FROM playlist_details GROUP BY load_id),
pd AS (SELECT load_id, count(*) AS k FROM (SELECT DISTINCT * FROM playlist_details) GROUP BY load_id),
m AS (SELECT load_id, count(*) AS n FROM video_comments GROUP BY load_id),
md AS (SELECT load_id, count(*) AS k FROM (SELECT DISTINCT * FROM video_comments) GROUP BY load_id),
cd AS (SELECT load_id, count(*) AS k FROM (SELECT DISTINCT * FROM channel_details) GROUP BY load_id)
SELECT l.load_id, l.status,
       (epoch_us(l.finished_at) - epoch_us(l.started_at)) / 3600000000.0 AS hours,
       coalesce(c.n, 0) AS channel_rows, coalesce(v.n, 0) AS video_rows, coalesce(p.n, 0) AS playlist_rows,
       coalesce(m.n, 0) AS comment_rows, coalesce(c.k, 0) AS distinct_channels, coalesce(v.k, 0) AS distinct_videos,
       coalesce(c.n, 0) - coalesce(cd.k, 0) + coalesce(v.n, 0) - coalesce(vd.k, 0)
       + coalesce(p.n, 0) - coalesce(pd.k, 0) + coalesce(m.n, 0) - coalesce(md.k, 0) AS duplicate_rows
FROM harvest_loads l
LEFT JOIN c USING (load_id) LEFT JOIN cd USING (load_id) LEFT JOIN v USING (load_id) LEFT JOIN vd USING (load_id)
LEFT JOIN p USING (load_id) LEFT JOIN pd USING (load_id) LEFT JOIN m USING (load_id) LEFT JOIN md USING (load_id)
"""

STOPPED_LOAD_GAPS_SQL = """
WITH s AS (SELECT load_id FROM harvest_loads WHERE status = 'stopped' AND target = 'warehouse'),
p AS (SELECT DISTINCT Channel_id, load_id FROM channel_details)
SELECT s.load_id, c.Channel_id,
       (SELECT max(load_id) FROM p WHERE p.Channel_id = c.Channel_id AND p.load_id < s.load_id) AS prev_load_id,
       (SELECT min(load_id) FROM p WHERE p.Channel_id = c.Channel_id AND p.load_id > s.load_id) AS next_load_id
FROM s, (SELECT DISTINCT Channel_id FROM p) c
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.Channel_id = c.Channel_id AND p.load_id = s.load_id)
  AND EXISTS (SELECT 1 FROM p WHERE p.Channel_id = c.Channel_id AND p.load_id < s.load_id)
  AND EXISTS (SELECT 1 FROM p WHERE p.Channel_id = c.Channel_id AND p.load_id > s.load_id)
"""

CHANNEL_STATE_AS_OF_SQL = """
SELECT Channel_id, load_id, Channel_name, Channel_subscribers, Channel_views, Channel_videos, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY Channel_id ORDER BY fetched_at DESC, load_id DESC) AS r
      FROM channel_details WHERE fetched_at <= TIMESTAMPTZ '2025-09-01 00:00:00+00')
WHERE r = 1
"""

VIDEOS_MISSING_STATISTICS_SQL = """
SELECT load_id, count(*) AS snapshots, count(*) FILTER (WHERE viewCount IS NULL) AS no_views,
       count(*) FILTER (WHERE likeCount IS NULL) AS no_likes, count(*) FILTER (WHERE commentCount IS NULL) AS no_comments,
       count(*) FILTER (WHERE channelId IS NULL) AS no_channel, count(*) FILTER (WHERE title IS NULL) AS no_title,
       count(*) FILTER (WHERE title IS NOT NULL AND regexp_matches(title, '^\\s*$')) AS blank_title
FROM (SELECT DISTINCT video_id, load_id, viewCount, likeCount, commentCount, channelId, title FROM videos)
GROUP BY load_id
"""

NEW_VIDEOS_PER_LOAD_SQL = """
WITH f AS (SELECT video_id, load_id, channelId, publishedAt
           FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY load_id) AS r FROM videos) WHERE r = 1),
s AS (SELECT load_id, lag(m) OVER (ORDER BY load_id) AS prev_start
      FROM (SELECT load_id, min(fetched_at) AS m FROM videos GROUP BY load_id))
SELECT f.load_id, f.channelId, count(*) AS new_videos,
       count(*) FILTER (WHERE f.publishedAt < s.prev_start) AS published_before_prev_load
FROM f JOIN s USING (load_id) GROUP BY f.load_id, f.channelId
"""

ORPHAN_VIDEOS_SQL = """
WITH o AS (SELECT video_id, load_id, channelId FROM videos v
           WHERE channelId IS NULL OR NOT EXISTS (SELECT 1 FROM channel_details c WHERE c.Channel_id = v.channelId))
SELECT o.video_id, arg_max_null(o.channelId, o.load_id) AS channelId,
       (SELECT count(*) FROM videos a WHERE a.video_id = o.video_id) AS snapshots
FROM o GROUP BY o.video_id
"""

CHANNEL_VIDEO_COUNT_CHECK_SQL = """
WITH s AS (SELECT DISTINCT Channel_id, load_id, Channel_videos AS reported FROM channel_details)
SELECT s.Channel_id, s.load_id, s.reported,
       (SELECT count(DISTINCT v.video_id) FROM videos v WHERE v.channelId = s.Channel_id AND v.load_id <= s.load_id) AS seen,
       s.reported - (SELECT count(DISTINCT v.video_id) FROM videos v
                     WHERE v.channelId = s.Channel_id AND v.load_id <= s.load_id) AS gap
FROM s
"""

SHARED_VIDEO_TITLES_SQL = """
SELECT title, count(DISTINCT video_id) AS videos, count(DISTINCT channelId) AS channels
FROM videos WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT video_id) >= 2
"""

WAREHOUSE_ROW_INDEX_SQL = """
SELECT load_id, video_id,
       row_number() OVER (PARTITION BY load_id ORDER BY fetched_at, channelId NULLS FIRST, video_id) - 1 AS row_index
FROM videos
"""

VIDEO_ENGAGEMENT_TREND_SQL = """
WITH s AS (SELECT DISTINCT video_id, load_id, viewCount, likeCount, commentCount FROM videos),
r AS (SELECT video_id, load_id, viewCount,
             CASE WHEN viewCount > 0 THEN likeCount * 1000.0 / viewCount END AS likes_per_k,
             CASE WHEN viewCount > 0 THEN commentCount * 1000.0 / viewCount END AS comments_per_k FROM s)
SELECT video_id, load_id, viewCount, likes_per_k, comments_per_k,
       lag(load_id) OVER w AS prev_load_id,
       likes_per_k - lag(likes_per_k) OVER w AS likes_per_k_change,
       comments_per_k - lag(comments_per_k) OVER w AS comments_per_k_change
FROM r WINDOW w AS (PARTITION BY video_id ORDER BY load_id)
"""
