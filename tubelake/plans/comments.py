"""Comment analytics over the comment warehouse table.

A comment is fetched again by later loads (more likes, sometimes edited),
and a page can be stored twice within a load. Most reports first reduce the
table to one current version per comment id, by hash aggregation. Per-video
results are built from per-(video, key) partial aggregates, so the hot video
is spread over the shuffle by its second key instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubelake.functions.parse import MICROS_PER_HOUR, author_id, hours_between, instant, strict_instant, utc_date
from tubelake.functions.text import folded, hashtags, html_to_plain, word_counts
from tubelake.operators.quantiles import exact_quantiles
from tubelake.operators.ranking import top_k, top_k_per_group
from tubelake.operators.skew import salted_lookup
from tubelake.operators.snapshots import latest, latest_snapshot, one_per_key


def current_comments(comments: DataFrame, columns: list[str]) -> DataFrame:
    """Each comment's row from its largest load, restricted to `columns`."""
    keep = ["comment_id", "load_id"] + [c for c in columns if c not in ("comment_id", "load_id")]
    return latest_snapshot(comments.select(*keep), "comment_id")


VERSION_COLUMNS = ["comment_id", "videoId", "load_id", "textOriginal", "authorDisplayName", "likeCount", "publishedAt", "updatedAt"]


def fetched_versions(comments: DataFrame) -> DataFrame:
    """What one fetch tells of a comment, with the load that made it in `loads`."""
    return comments.select(*VERSION_COLUMNS, F.array("load_id").alias("loads"))


def merge_versions(versions: DataFrame) -> DataFrame:
    """One row per comment: its version of the largest load, and all loads that fetched it."""
    rest = [c for c in VERSION_COLUMNS if c != "comment_id"]
    per = versions.select("comment_id", F.struct(*rest).alias("_v"), F.explode("loads").alias("_load")).groupBy("comment_id").agg(
        F.max_by("_v", F.col("_v.load_id")).alias("_v"), F.sort_array(F.collect_set("_load")).alias("loads"))
    return per.select("comment_id", *[F.col(f"_v.{c}").alias(c) for c in rest], "loads")


def edited_comments(comments: DataFrame) -> DataFrame:
    """Comments whose text or update time differs between first and last fetch."""
    fetches = one_per_key(comments.select("comment_id", "load_id", "videoId", "textOriginal", "updatedAt", "likeCount"),
                          ["comment_id", "load_id"])
    state = F.struct("videoId", "textOriginal", "updatedAt", "likeCount")
    per = fetches.groupBy("comment_id").agg(
        F.min_by(state, "load_id").alias("_first"), F.max_by(state, "load_id").alias("_last"),
        F.min("load_id").alias("first_load_id"), F.max("load_id").alias("last_load_id"))
    changed_text = ~F.col("_first.textOriginal").eqNullSafe(F.col("_last.textOriginal"))
    changed_time = ~F.col("_first.updatedAt").eqNullSafe(F.col("_last.updatedAt"))
    return per.where((F.col("first_load_id") < F.col("last_load_id")) & (changed_text | changed_time)).select(
        "comment_id", F.col("_last.videoId").alias("videoId"), "first_load_id", "last_load_id",
        changed_text.alias("text_changed"), instant(F.col("_last.updatedAt")).alias("updated_at"),
        (F.col("_last.likeCount") - F.col("_first.likeCount")).alias("likes_gained"))


def copied_comments(comments: DataFrame) -> DataFrame:
    """Texts posted by two authors or more, apart from case and white space, with their spread over videos."""
    rows = current_comments(comments, ["textOriginal", "authorChannelId", "videoId", "publishedAt"]) \
        .select(folded(F.col("textOriginal")).alias("text"), "authorChannelId", "videoId", strict_instant(F.col("publishedAt")).alias("at"))
    return rows.groupBy("text").agg(
        F.count("*").alias("comments"), F.count_distinct("authorChannelId").alias("authors"),
        F.count_distinct("videoId").alias("videos"), F.min("at").alias("first_published")).where("authors > 1")


def comment_counts_observed_vs_reported(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Distinct comments fetched per video and load beside the count the video reported."""
    fetched = comments.select("videoId", "load_id", "comment_id").distinct() \
        .groupBy(F.col("videoId").alias("video_id"), "load_id").agg(F.count("*").alias("fetched"))
    reported = one_per_key(videos.select("video_id", "load_id", F.col("commentCount").alias("reported")),
                           ["video_id", "load_id"])
    out = fetched.join(reported, ["video_id", "load_id"], "left")
    return out.select("video_id", "load_id", "fetched", "reported",
                      F.when(F.col("reported") > 0, F.col("fetched") / F.col("reported")).alias("ratio"))


def top_commenters(comments: DataFrame, k: int = 20) -> DataFrame:
    """Authors with the most distinct comments, by author channel id."""
    rows = comments.select(author_id(F.col("authorChannelId")).alias("author_channel_id"),
                           "comment_id", "videoId", "load_id", "authorDisplayName") \
        .where(F.col("author_channel_id").isNotNull())
    per = rows.groupBy("author_channel_id").agg(
        F.count_distinct("comment_id").alias("comments"), F.count_distinct("videoId").alias("videos"),
        F.max_by("authorDisplayName", F.struct("load_id", "comment_id")).alias("display_name"))
    return top_k(per, [F.col("comments").desc(), F.col("author_channel_id").asc()], k)


def comment_display_to_plain(comments: DataFrame) -> DataFrame:
    """Plain text of each comment's HTML display text, checked against the original."""
    rows = one_per_key(comments.select("comment_id", "load_id", "textDisplay", "textOriginal"),
                       ["comment_id", "load_id"])
    plain = rows.withColumn("plain", html_to_plain(F.col("textDisplay")))
    return plain.select("comment_id", "load_id", "plain",
                        F.coalesce(F.col("plain") == F.col("textOriginal"), F.lit(False)).alias("matches_original"))


def top_comment_terms(comments: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent case-folded words of each video's current comments."""
    current = current_comments(comments, ["videoId", "textOriginal"])
    # Words are counted within their comment first, so that no task holds words by comment.
    per_comment = current.select("videoId", F.explode(word_counts(F.col("textOriginal"))).alias("word", "_n"))
    per_word = per_comment.groupBy("videoId", "word").agg(
        F.sum("_n").alias("term_count"), F.count("*").alias("comments"))
    ranked = top_k_per_group(per_word, ["videoId"], [F.col("term_count").desc(), F.col("word").asc()], k)
    return ranked.select("videoId", "rank", "word", F.col("term_count").cast("bigint"),
                         F.col("comments").cast("bigint"))


def comment_hashtags(comments: DataFrame) -> DataFrame:
    """Hashtags with the number of current comments and videos using each."""
    current = current_comments(comments, ["videoId", "textOriginal"])
    tags = current.select("videoId", "comment_id", F.explode(hashtags(F.col("textOriginal"))).alias("tag")).distinct()
    return tags.groupBy("tag").agg(F.count_distinct("comment_id").alias("comments"),
                                   F.count_distinct("videoId").alias("videos"))


def comments_per_day(comments: DataFrame) -> DataFrame:
    """New comments and distinct authors per video and UTC publication day."""
    current = current_comments(comments, ["videoId", "publishedAt", "authorChannelId"])
    dated = current.withColumn("day", utc_date(strict_instant(F.col("publishedAt")))).where(F.col("day").isNotNull())
    return dated.groupBy("videoId", "day").agg(F.count("*").alias("comments"),
                                              F.count_distinct("authorChannelId").alias("authors"))


def comment_author_ids(comments: DataFrame) -> DataFrame:
    """Plain author channel id of each comment row, with ok / missing / malformed status."""
    rows = one_per_key(comments.select("comment_id", "load_id", "authorChannelId"), ["comment_id", "load_id"])
    parsed = author_id(F.col("authorChannelId"))
    status = F.when(F.col("authorChannelId").isNull(), "missing").when(parsed.isNotNull(), "ok").otherwise("malformed")
    return rows.select("comment_id", "load_id", parsed.alias("author_channel_id"), status.alias("status"))


def comment_page_gaps(comments: DataFrame) -> DataFrame:
    """Pages missing below the largest fetched page of each video's comment chain."""
    pages = comments.select("request_key", "load_id", "page_no").distinct()
    chains = pages.groupBy("request_key", "load_id").agg(F.max("page_no").alias("max_page"))
    # One row per page number below each chain's maximum; pages are bounded by
    # the comments a video has, a hundred to a page.
    expected = chains.where(F.col("max_page") > 0).select(
        "request_key", "load_id", "max_page", F.explode(F.sequence(F.lit(0), F.col("max_page") - 1)).alias("page_no"))
    return expected.join(pages, ["request_key", "load_id", "page_no"], "left_anti") \
        .select("request_key", "load_id", F.col("page_no").cast("int"), F.col("max_page").cast("int"))


def channel_comment_totals(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Comment volume and likes per channel through each comment's video."""
    current = current_comments(comments, ["videoId", "likeCount"])
    per_video = current.groupBy("videoId").agg(F.count("*").alias("_comments"), F.sum("likeCount").alias("_likes"))
    owner = latest_snapshot(videos.select("video_id", "load_id", "channelId"), "video_id") \
        .select(F.col("video_id").alias("videoId"), "channelId")
    joined = per_video.join(owner, "videoId", "left")
    return joined.groupBy("channelId").agg(
        F.count("*").alias("videos_commented"), F.sum("_comments").cast("bigint").alias("comments"),
        F.sum("_likes").cast("bigint").alias("likes"))



def channel_audience_overlap(comments: DataFrame, videos: DataFrame, block: int = 256) -> DataFrame:
    """Channel pairs sharing commenters: shared authors and Jaccard index of audiences.

    Pairs come from a self-join of (author, channel) on the author. An author
    active on many channels would turn that into one huge join key, so each
    author's channels are hashed into blocks of about `block` and the join
    key is (author, block i, block j): every key pairs at most two blocks,
    and a prolific author is spread over many tasks. Every pair is still
    counted exactly once.
    """
    owner = latest_snapshot(videos.select("video_id", "load_id", "channelId"), "video_id") \
        .where(F.col("channelId").isNotNull()).select(F.col("video_id").alias("videoId"), "channelId")
    # Authors per video first, so the hot video is reduced before it meets the
    # videos; its remaining authors are still many, so the lookup is salted.
    by_video = comments.where(F.col("authorChannelId").isNotNull()) \
        .select("videoId", F.col("authorChannelId").alias("author")).distinct()
    audience = salted_lookup(by_video, owner, "videoId", F.col("author")).select("channelId", "author").distinct()
    sizes = audience.groupBy("channelId").agg(F.count("*").alias("_size"))
    degree = audience.groupBy("author").agg(F.count("*").alias("_deg"))
    blocks = F.greatest(F.ceil(F.col("_deg") / block), F.lit(1)).cast("int")
    tagged = audience.join(degree, "author").select(
        "author", "channelId", blocks.alias("_nb"),
        F.pmod(F.xxhash64("channelId"), blocks).cast("int").alias("_b"))
    left = tagged.select("author", F.col("channelId").alias("_x"), F.col("_b").alias("_i"),
                         F.explode(F.sequence(F.col("_b"), F.col("_nb") - 1)).alias("_j"))
    right = tagged.select("author", F.col("channelId").alias("_y"), F.col("_b").alias("_j"),
                          F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_i"))
    pairs = left.join(right, ["author", "_i", "_j"]).where((F.col("_i") < F.col("_j")) | (F.col("_x") < F.col("_y")))
    shared = pairs.groupBy(F.least("_x", "_y").alias("channel_a"), F.greatest("_x", "_y").alias("channel_b")) \
        .agg(F.count("*").alias("shared"))
    a = sizes.select(F.col("channelId").alias("channel_a"), F.col("_size").alias("_sa"))
    b = sizes.select(F.col("channelId").alias("channel_b"), F.col("_size").alias("_sb"))
    out = shared.join(a, "channel_a").join(b, "channel_b")
    return out.select("channel_a", "channel_b", "shared",
                      (F.col("shared") / (F.col("_sa") + F.col("_sb") - F.col("shared"))).alias("jaccard"))


def comment_author_retention(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per channel and load: authors of new comments, and how many of them comment again later.

    A comment belongs to the load that first fetched it, so a comment fetched
    again is not a return. An author of load L returns when a later load first
    fetches another comment of theirs on the same channel. Authors are
    identified by their stored channel id text, as in the audience overlap;
    comments without one, or on videos of no known channel, are left out.
    Rows are reduced to distinct (video, author, load) and meet the videos in
    a salted lookup, and each (channel, author) then holds one row per load,
    so neither the hot video nor the hot channel lands in one task.
    """
    owner = latest_snapshot(videos.select("video_id", "load_id", "channelId"), "video_id") \
        .where(F.col("channelId").isNotNull()).select(F.col("video_id").alias("videoId"), "channelId")
    first = comments.groupBy("comment_id").agg(
        F.min_by(F.struct("videoId", "authorChannelId"), "load_id").alias("_f"), F.min("load_id").alias("load_id"))
    new = first.select(F.col("_f.videoId").alias("videoId"), F.col("_f.authorChannelId").alias("author"), "load_id") \
        .where(F.col("author").isNotNull()).distinct()
    visits = salted_lookup(new, owner, "videoId", F.col("author")).select("channelId", "author", "load_id").distinct()
    last = F.max("load_id").over(Window.partitionBy("channelId", "author"))
    marked = visits.withColumn("_last", last)
    per = marked.groupBy("channelId", "load_id").agg(
        F.count("*").alias("commenters"),
        F.count(F.when(F.col("_last") > F.col("load_id"), 1)).alias("returning_commenters"))
    return per.select("channelId", "load_id", "commenters", "returning_commenters",
                      (F.col("returning_commenters") / F.col("commenters")).alias("retention"))


def channel_comment_response_time(comments: DataFrame, videos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per channel: hours from a video's publication to its first comment, median and 90th percentile.

    The first comment is the earliest well-formed comment time of any fetch,
    reduced per video map-side, so the hot video costs one partial minimum
    per partition. Publication time and owner come from the video's latest
    snapshot. A first comment dated before its video's publication is
    counted in `before_publication` and kept out of the percentiles, which
    are `percentile_approx` values with rank error at most videos / `accuracy`.
    """
    first = comments.groupBy("videoId").agg(F.min(strict_instant(F.col("publishedAt"))).alias("_first"))
    owner = latest_snapshot(videos.select("video_id", "load_id", "channelId", "publishedAt"), "video_id") \
        .where(F.col("channelId").isNotNull() & F.col("publishedAt").isNotNull()) \
        .select(F.col("video_id").alias("videoId"), "channelId", "publishedAt")
    timed = first.where(F.col("_first").isNotNull()).join(owner, "videoId") \
        .select("channelId", hours_between(F.col("_first"), F.col("publishedAt")).alias("_hours"))
    ok = F.when(F.col("_hours") >= 0, F.col("_hours"))
    q = F.percentile_approx(ok, [0.5, 0.9], accuracy)
    per = timed.groupBy("channelId").agg(F.count("*").alias("videos_commented"), q.alias("_q"),
                                         F.count(F.when(F.col("_hours") < 0, 1)).alias("before_publication"))
    return per.select("channelId", "videos_commented", F.col("_q")[0].alias("median_hours"),
                      F.col("_q")[1].alias("p90_hours"), "before_publication")


def comment_edit_latency(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per channel, how many comments were edited, and the hours to the last edit (exact median and 90th percentile)."""
    published, updated = strict_instant(F.col("publishedAt")), strict_instant(F.col("updatedAt"))
    times = current_comments(comments, ["videoId", "publishedAt", "updatedAt"]).where(published.isNotNull() & updated.isNotNull()) \
        .select("comment_id", F.col("videoId").alias("video_id"), (F.unix_micros(updated) - F.unix_micros(published)).alias("_wait"))
    owners = latest_snapshot(videos.select("video_id", "load_id", "channelId"), "video_id").drop("load_id")
    rows = salted_lookup(times, owners, "video_id", F.col("comment_id"), how="left") \
        .select("channelId", F.when(F.col("_wait") > 0, F.col("_wait")).alias("_wait"))
    per = rows.groupBy("channelId").agg(F.count("*").alias("comments"), F.count("_wait").alias("edited"))
    waits = exact_quantiles(rows, ["channelId"], "_wait", {"p50": 0.5, "p90": 0.9}).withColumnRenamed("channelId", "_channel")
    return per.join(waits, per.channelId.eqNullSafe(waits._channel), "left").select(
        "channelId", "comments", "edited", (F.col("edited") / F.col("comments")).alias("edited_share"),
        (F.col("p50") / MICROS_PER_HOUR).alias("p50_hours"), (F.col("p90") / MICROS_PER_HOUR).alias("p90_hours"))


def creator_reply_rate(threads: DataFrame, videos: DataFrame, replies: DataFrame) -> DataFrame:
    """Per load and channel, how many comment threads the channel answers itself, and the median hours to its first answer.

    Takes extracted comments, videos and replies. Replies are reduced to the earliest of each
    author in a thread before they meet the threads, so a long discussion costs no more than its authors.
    """
    place = F.struct("request_key", "page_no", "position")
    one = threads.groupBy("load_id", "comment_id").agg(F.min_by(F.struct("videoId", "publishedAt"), place).alias("_t")) \
        .select("load_id", "comment_id", F.struct("load_id", F.col("_t.videoId").alias("video_id")).alias("_video"),
                strict_instant(F.col("_t.publishedAt")).alias("_asked"))
    owners = videos.where("channelId is not null").select(F.struct("load_id", "video_id").alias("_video"), "channelId")
    owned = salted_lookup(one, owners, "_video", F.col("comment_id")).select("load_id", "comment_id", "channelId", "_asked")
    first = replies.select("load_id", "comment_id", author_id(F.col("authorChannelId")).alias("channelId"),
                           strict_instant(F.col("publishedAt")).alias("_at")) \
        .where("channelId is not null").groupBy("load_id", "comment_id", "channelId").agg(F.min("_at").alias("_answered"), F.lit(1).alias("_reply"))
    rows = owned.join(first, ["load_id", "comment_id", "channelId"], "left") \
        .withColumn("_wait", F.unix_micros("_answered") - F.unix_micros("_asked"))
    key = ["load_id", "channelId"]
    per = rows.groupBy(*key).agg(F.count("*").alias("threads"), F.count("_reply").alias("answered"))
    return per.join(exact_quantiles(rows, key, "_wait", {"p50": 0.5}), key, "left").select(
        *key, "threads", "answered", (F.col("answered") / F.col("threads")).alias("answered_share"), (F.col("p50") / MICROS_PER_HOUR).alias("p50_hours"))


# Reference SQL (DuckDB dialect) over the tables registered under their names.

_CURRENT = """cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY load_id DESC) AS _r
                    FROM video_comments) WHERE _r = 1)"""

_AUTHOR = """CASE WHEN json_valid(authorChannelId) AND json_type(authorChannelId) = 'OBJECT'
                   AND json_type(authorChannelId, '$.value') = 'VARCHAR'
              THEN json_extract_string(authorChannelId, '$.value') END"""

COMMENT_LATEST_VERSION_SQL = f"""
WITH {_CURRENT},
f AS (SELECT comment_id, count(DISTINCT load_id) AS fetches FROM video_comments GROUP BY comment_id)
SELECT comment_id, videoId, load_id, textOriginal, authorDisplayName, likeCount, publishedAt, updatedAt, fetches
FROM cur JOIN f USING (comment_id)
"""

EDITED_COMMENTS_SQL = """
WITH d AS (SELECT DISTINCT comment_id, load_id, videoId, textOriginal, updatedAt, likeCount FROM video_comments),
g AS (SELECT comment_id, min(load_id) AS first_load_id, max(load_id) AS last_load_id FROM d GROUP BY comment_id)
SELECT g.comment_id, l.videoId, g.first_load_id, g.last_load_id, f.textOriginal IS DISTINCT FROM l.textOriginal AS text_changed,
       TRY_CAST(l.updatedAt AS TIMESTAMPTZ) AS updated_at, l.likeCount - f.likeCount AS likes_gained
FROM g JOIN d f ON f.comment_id = g.comment_id AND f.load_id = g.first_load_id
       JOIN d l ON l.comment_id = g.comment_id AND l.load_id = g.last_load_id
WHERE g.first_load_id < g.last_load_id
  AND (f.textOriginal IS DISTINCT FROM l.textOriginal OR f.updatedAt IS DISTINCT FROM l.updatedAt)
"""

COMMENT_COUNTS_OBSERVED_VS_REPORTED_SQL = """
WITH f AS (SELECT videoId AS video_id, load_id, count(DISTINCT comment_id) AS fetched FROM video_comments GROUP BY ALL),
r AS (SELECT DISTINCT video_id, load_id, commentCount AS reported FROM videos)
SELECT f.video_id, f.load_id, f.fetched, r.reported, CASE WHEN r.reported > 0 THEN f.fetched / r.reported END AS ratio
FROM f LEFT JOIN r USING (video_id, load_id)
"""

TOP_COMMENTERS_SQL = f"""
WITH a AS (SELECT {_AUTHOR} AS author_channel_id, comment_id, videoId, load_id, authorDisplayName FROM video_comments),
g AS (SELECT author_channel_id, count(DISTINCT comment_id) AS comments, count(DISTINCT videoId) AS videos,
             arg_max_null(authorDisplayName, (load_id, comment_id)) AS display_name
      FROM a WHERE author_channel_id IS NOT NULL GROUP BY author_channel_id)
SELECT CAST(row_number() OVER (ORDER BY comments DESC, author_channel_id) AS INTEGER) AS rank,
       author_channel_id, comments, videos, display_name
FROM g QUALIFY rank <= 20
"""

COMMENT_AUTHOR_IDS_SQL = f"""
SELECT comment_id, load_id, {_AUTHOR} AS author_channel_id,
       CASE WHEN authorChannelId IS NULL THEN 'missing' WHEN author_channel_id IS NOT NULL THEN 'ok'
            ELSE 'malformed' END AS status
FROM (SELECT DISTINCT comment_id, load_id, authorChannelId FROM video_comments)
"""

COMMENTS_PER_DAY_SQL = f"""
WITH {_CURRENT},
d AS (SELECT videoId, comment_id, authorChannelId,
             CASE WHEN regexp_full_match(publishedAt,
                       '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
                  THEN CAST(TRY_CAST(publishedAt AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) END AS day
      FROM cur)
SELECT videoId, day, count(*) AS comments, count(DISTINCT authorChannelId) AS authors
FROM d WHERE day IS NOT NULL GROUP BY videoId, day
"""

COMMENT_PAGE_GAPS_SQL = """
WITH p AS (SELECT DISTINCT request_key, load_id, page_no FROM video_comments),
m AS (SELECT request_key, load_id, max(page_no) AS max_page FROM p GROUP BY ALL),
e AS (SELECT request_key, load_id, max_page, unnest(range(0, max_page)) AS page_no FROM m)
SELECT request_key, load_id, CAST(page_no AS INTEGER) AS page_no, CAST(max_page AS INTEGER) AS max_page FROM e
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.request_key = e.request_key AND p.load_id = e.load_id AND p.page_no = e.page_no)
"""

CHANNEL_COMMENT_TOTALS_SQL = f"""
WITH {_CURRENT},
owner AS (SELECT video_id, arg_max_null(channelId, load_id) AS channelId FROM videos GROUP BY video_id)
SELECT o.channelId, count(DISTINCT c.videoId) AS videos_commented, count(*) AS comments,
       CAST(sum(c.likeCount) AS BIGINT) AS likes
FROM cur c LEFT JOIN owner o ON o.video_id = c.videoId
GROUP BY o.channelId
"""

CHANNEL_AUDIENCE_OVERLAP_SQL = """
WITH owner AS (SELECT video_id, arg_max_null(channelId, load_id) AS channelId FROM videos GROUP BY video_id),
aud AS (SELECT DISTINCT o.channelId, c.authorChannelId AS author FROM video_comments c
        JOIN owner o ON o.video_id = c.videoId
        WHERE o.channelId IS NOT NULL AND c.authorChannelId IS NOT NULL),
size AS (SELECT channelId, count(*) AS n FROM aud GROUP BY channelId),
sh AS (SELECT x.channelId AS channel_a, y.channelId AS channel_b, count(*) AS shared
       FROM aud x JOIN aud y ON x.author = y.author AND x.channelId < y.channelId GROUP BY ALL)
SELECT sh.channel_a, sh.channel_b, sh.shared, sh.shared / (sa.n + sb.n - sh.shared) AS jaccard
FROM sh JOIN size sa ON sa.channelId = sh.channel_a JOIN size sb ON sb.channelId = sh.channel_b
"""

COMMENT_AUTHOR_RETENTION_SQL = """
WITH f AS (SELECT comment_id, min(load_id) AS load_id FROM video_comments GROUP BY comment_id),
n AS (SELECT DISTINCT c.videoId, c.authorChannelId AS author, c.load_id FROM video_comments c
      JOIN f ON f.comment_id = c.comment_id AND f.load_id = c.load_id WHERE c.authorChannelId IS NOT NULL),
owner AS (SELECT video_id, arg_max_null(channelId, load_id) AS channelId FROM videos GROUP BY video_id),
v AS (SELECT DISTINCT o.channelId, n.author, n.load_id FROM n JOIN owner o ON o.video_id = n.videoId
      WHERE o.channelId IS NOT NULL),
m AS (SELECT channelId, author, max(load_id) AS last_load FROM v GROUP BY channelId, author)
SELECT v.channelId, v.load_id, count(*) AS commenters,
       count(*) FILTER (WHERE m.last_load > v.load_id) AS returning_commenters,
       count(*) FILTER (WHERE m.last_load > v.load_id) / count(*) AS retention
FROM v JOIN m ON m.channelId = v.channelId AND m.author = v.author
GROUP BY v.channelId, v.load_id
"""

COMMENT_EDIT_LATENCY_SQL = """
WITH c AS (SELECT comment_id, any_value(videoId) AS videoId, any_value(publishedAt) AS p, any_value(updatedAt) AS u FROM video_comments
           JOIN (SELECT comment_id, max(load_id) AS load_id FROM video_comments GROUP BY 1) USING (comment_id, load_id) GROUP BY comment_id),
t AS (SELECT videoId, epoch_us(TRY_CAST(u AS TIMESTAMPTZ)) - epoch_us(TRY_CAST(p AS TIMESTAMPTZ)) AS wait FROM c),
v AS (SELECT video_id, arg_max(struct_pack(c := channelId), load_id).c AS channelId FROM videos GROUP BY 1),
r AS (SELECT channelId, wait, CASE WHEN wait > 0 THEN wait END AS edit FROM t LEFT JOIN v ON videoId = video_id WHERE wait IS NOT NULL)
SELECT channelId, count(*) AS comments, count(edit) AS edited, count(edit) / count(*) AS edited_share,
       quantile_disc(edit, 0.5) / 3600000000 AS p50_hours, quantile_disc(edit, 0.9) / 3600000000 AS p90_hours
FROM r GROUP BY channelId
"""
