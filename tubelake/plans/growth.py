"""How videos gather views: against their channel's earlier ones, and until the next harvest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubelake.functions.parse import MICROS_PER_DAY, days_between, utc_instant
from tubelake.operators.numbering import number_rows

# Days in which a video gathers the first 63 % of its views; 0 stands for views that don't grow.
SPANS = (0, 4, 6, 8, 11, 16, 23, 32, 45, 64, 91, 128, 256)
LEAST_AGE_DAYS = 0.25


def _curve(points: Column, published: Column) -> Column:
    """Array of (age, views) from (0, 0) through the counts taken after publication; ages are microseconds."""
    later = F.array_sort(F.filter(points, lambda p: p["t"] > published))
    # Of counts taken at the same instant, the one of the largest load comes last.
    last = F.filter(later, lambda p, i: ~F.get(later, i + 1)["t"].eqNullSafe(p["t"]))
    zero = F.lit(0).cast("bigint")
    return F.concat(F.array(F.struct(zero.alias("age"), zero.alias("views"))),
                    F.transform(last, lambda p: F.struct((p["t"] - published).alias("age"), p["views"].alias("views"))))


def _views_at(curve: Column, age: Column) -> Column:
    """Whole views on the straight line between the points around `age`, halves up; null after the last point."""
    a = F.element_at(F.filter(curve, lambda p: p["age"] < age), -1)
    b = F.get(F.filter(curve, lambda p: p["age"] >= age), F.lit(0))
    exact = lambda c: c.cast("decimal(18,0)")
    whole = exact(b["age"] - a["age"])
    weighted = exact(a["views"]) * exact(b["age"] - age) + exact(b["views"]) * exact(age - a["age"])
    return F.when(b.isNotNull(), F.call_function("div", weighted * 2 + whole, whole * 2))


def video_vs_channel_norm(videos: DataFrame, rivals: int = 10, block: int = 10_000) -> DataFrame:
    """Each video's latest count beside what the `rivals` videos before it on its channel had at the same age.

    Videos are numbered within their channel by publication and cut into blocks of `block`;
    the last few of a block are copied to the next one. So a window sees every
    video's rivals, yet never a whole channel. A video's curve has a point per load at most.
    Videos without channel, publication or count give no row, but the last ones do count as rivals.
    """
    point = F.struct(F.unix_micros("fetched_at").alias("t"), "load_id", F.col("viewCount").alias("views"))
    known = videos.groupBy("video_id").agg(F.max_by(F.struct("channelId", "publishedAt"), "load_id").alias("_last"),
                                           F.collect_set(F.when(F.col("viewCount").isNotNull(), point)).alias("_points"))
    dated = known.select("video_id", "_last.*", "_points").where(F.col("channelId").isNotNull() & F.col("publishedAt").isNotNull()) \
        .select("video_id", "channelId", "publishedAt", _curve(F.col("_points"), F.unix_micros("publishedAt")).alias("_curve"))
    placed = number_rows(dated, [F.col("publishedAt").asc(), F.col("video_id").asc()], group=["channelId"], name="_k")
    home = F.floor(F.col("_k") / block)
    blocks = F.when(F.col("_k") % block >= block - rivals, F.array(home, home + 1)).otherwise(F.array(home))
    before = Window.partitionBy("channelId", "_block").orderBy("_k").rowsBetween(-rivals, -1)
    beside = placed.withColumn("_block", F.explode(blocks)).withColumn("_rivals", F.collect_list("_curve").over(before)) \
        .where((F.col("_block") == home) & (F.size("_curve") > 1)) \
        .select("video_id", "channelId", "_rivals", F.element_at("_curve", -1).alias("_now"))
    at_age = F.transform("_rivals", lambda curve: _views_at(curve, F.col("_now.age")))
    judged = beside.withColumn("_known", F.array_sort(F.filter(at_age, lambda v: v.isNotNull())))
    n = F.size("_known")
    middle = (F.get("_known", F.floor((n - 1) / 2).cast("int")) + F.get("_known", F.floor(n / 2).cast("int"))) / 2
    return judged.select("video_id", "channelId", (F.col("_now.age") / F.lit(float(MICROS_PER_DAY))).alias("age_days"),
                         F.col("_now.views").alias("views"), n.cast("bigint").alias("compared"),
                         F.size(F.filter("_known", lambda v: v < F.col("_now.views"))).cast("bigint").alias("beaten"),
                         F.when(n > 0, middle).alias("typical_views"))


def _growth(span: Column) -> Column:
    """By what factor views grow between the ages `_from` and `_to` if they level off after about `span` days."""
    reached = lambda age: 1 - F.exp(-F.greatest(F.col(age), F.lit(LEAST_AGE_DAYS)) / span)
    return F.when(span == 0, 1.0).otherwise(reached("_to") / reached("_from"))


def forecast_video_views(videos: DataFrame, at: str = "2026-03-30T00:00:00Z") -> DataFrame:
    """Predicted views of every video at the next harvest, and what such predictions were for past harvests.

    New videos grow fast and level off with age. Every past harvest tells how far each of `SPANS`
    would have been off, and a load is predicted with the span that did best over all loads
    before it. Of the predicted row itself only the time of its fetch is used. Until a growth has been
    seen, views are taken to stay. The next harvest takes place at `at` and has a null `actual_views`.
    """
    rows = videos.where(F.col("viewCount").isNotNull() & F.col("publishedAt").isNotNull()) \
        .select("video_id", "load_id", "publishedAt", "fetched_at", "viewCount").distinct()
    w = Window.partitionBy("video_id").orderBy("load_id")
    following = F.lead(F.struct("load_id", "fetched_at", "viewCount")).over(w)
    upcoming = F.struct(videos.select(F.max("load_id") + 1).scalar().alias("load_id"), utc_instant(at).alias("fetched_at"),
                        F.lit(None).cast("bigint").alias("viewCount"))
    steps = rows.withColumn("_next", F.coalesce(following, upcoming)).select(
        "video_id", "_next.load_id", F.col("viewCount").alias("last_views"), F.col("_next.viewCount").alias("actual_views"),
        days_between(F.col("fetched_at"), F.col("publishedAt")).alias("_from"),
        days_between(F.col("_next.fetched_at"), F.col("publishedAt")).alias("_to"))

    # Errors are summed as whole millionths, so that the order of adding can't change which span is best.
    error = lambda span: F.abs(F.log((1 + F.col("last_views")) * _growth(F.lit(span)) / (1 + F.col("actual_views"))))
    per_load = steps.groupBy("load_id").agg(F.array(*[
        F.struct(F.lit(s).alias("span"), F.coalesce(F.sum(F.round(error(s) * 1_000_000).cast("bigint")), F.lit(0)).alias("off")) for s in SPANS])
        .alias("_spans")).select("load_id", F.inline("_spans"))
    earlier = Window.partitionBy("span").orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    best = per_load.withColumn("_sum", F.coalesce(F.sum("off").over(earlier), F.lit(0))) \
        .groupBy("load_id").agg(F.min_by("span", F.struct("_sum", "span")).alias("_span"))
    predicted = (1 + F.col("last_views")) * _growth(F.col("_span")) - 1
    # One row per load, so as many as there were harvests.
    return steps.join(F.broadcast(best), "load_id").select(
        "video_id", "load_id", "last_views", "actual_views", F.greatest(predicted, F.lit(0.0)).alias("predicted_views"))


# Reference SQL (DuckDB dialect) over the tables registered under their names.

VIDEO_VS_CHANNEL_NORM_SQL = """
WITH l AS (SELECT video_id, arg_max(struct_pack(c := channelId, p := publishedAt), load_id) AS x FROM videos GROUP BY video_id),
o AS (SELECT video_id, x.c AS channelId, epoch_us(x.p) AS p, row_number() OVER (PARTITION BY x.c ORDER BY x.p, video_id) AS k
      FROM l WHERE x.c IS NOT NULL AND x.p IS NOT NULL),
points AS (SELECT video_id, epoch_us(fetched_at) - p AS t, arg_max(viewCount, load_id) AS v FROM videos JOIN o USING (video_id)
           WHERE viewCount IS NOT NULL AND epoch_us(fetched_at) > p GROUP BY ALL
           UNION ALL SELECT video_id, 0, 0 FROM o),
lines AS (SELECT video_id, t AS t1, v AS v1, lag(t) OVER w AS t0, lag(v) OVER w AS v0 FROM points
          WINDOW w AS (PARTITION BY video_id ORDER BY t)),
me AS (SELECT video_id, max(t) AS t, arg_max(v, t) AS v FROM points GROUP BY video_id HAVING max(t) > 0),
r AS (SELECT me.video_id, (2 * (v0::HUGEINT * (t1 - me.t) + v1::HUGEINT * (me.t - t0)) + t1 - t0) // (2 * (t1 - t0)) AS rival
      FROM me JOIN o USING (video_id) JOIN o q ON q.channelId = o.channelId AND q.k BETWEEN o.k - 10 AND o.k - 1
      JOIN lines ON lines.video_id = q.video_id AND t0 < me.t AND me.t <= t1)
SELECT me.video_id, o.channelId, me.t / 86400000000.0 AS age_days, me.v AS views, count(rival) AS compared,
       count(*) FILTER (WHERE rival < me.v) AS beaten, CAST(median(rival) AS DOUBLE) AS typical_views
FROM me JOIN o USING (video_id) LEFT JOIN r USING (video_id) GROUP BY ALL
"""
