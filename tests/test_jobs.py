"""Behaviour of jobs whose result is stated by a law or a bound rather than SQL."""

from __future__ import annotations

import json
import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import normalise
from tubelake import jobs
from tubelake.operators.numbering import number_rows
from tubelake.plans import harvest


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("videos", "video_comments", "channel_details"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streams_equal_batch(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert normalise(_rows(jobs.stream_land_pages(spark, root))) == normalise(_rows(jobs.land_api_pages(spark, root)))
    assert normalise(_rows(jobs.stream_extract_videos(spark, root))) == normalise(_rows(jobs.extract_videos(spark, root)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_comment_counts(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    pages = brute.load_pages(root)
    want: dict = {}
    for r in pages.to_dict("records"):
        obj = brute.parse(r["body"])
        if r["resource"] != "commentThreads" or obj is None or "error" in obj:
            continue
        s = want.setdefault(r["request_key"], [set(), set(), r["fetched_at"]])
        s[2] = max(s[2], r["fetched_at"])
        for it in obj.get("items") or []:
            s[0].add(it.get("id"))
            a = (((it.get("snippet") or {}).get("topLevelComment") or {}).get("snippet") or {}).get("authorChannelId")
            if isinstance(a, dict) and a.get("value") is not None:
                s[1].add(a["value"])
    expect = [(k, len(v[0]), len(v[1]), v[2].to_pydatetime()) for k, v in want.items()]
    assert normalise(_rows(jobs.stream_comment_counts(spark, root))) == normalise(expect)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_commenters_within_bound(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    exact = dict(_duck(root, "SELECT videoId, count(DISTINCT authorChannelId) FROM video_comments GROUP BY 1"))
    got = dict(_rows(jobs.approx_distinct_commenters(spark, root)))
    assert set(got) == set(exact)
    for v, n in exact.items():
        assert (got[v] == 0) if n == 0 else abs(got[v] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_view_quantiles_within_rank_bound(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    vals = _duck(root, """
        SELECT channelId, list(viewCount ORDER BY viewCount) FROM (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY load_id DESC) r FROM videos) WHERE r = 1)
        WHERE channelId IS NOT NULL AND viewCount IS NOT NULL GROUP BY 1""")
    got = {r[0]: r[1:] for r in _rows(jobs.approx_view_quantiles(spark, root))}
    assert set(got) == {c for c, _ in vals}
    for c, xs in vals:
        n, p50, p90 = got[c]
        assert n == len(xs)
        for q, est in ((0.5, p50), (0.9, p90)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == est]
            assert ranks and min(abs(r - rank) for r in ranks) <= max(0.01 * n, 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bound(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    counts = dict(_duck(root, "SELECT videoId, count(*) FROM video_comments GROUP BY 1"))
    n = sum(counts.values())
    got = dict(_rows(jobs.approx_top_commented_videos(spark, root)))
    assert len(got) <= 10
    for v, c in counts.items():
        if c > n / 10:
            assert v in got
    for v, est in got.items():
        assert counts[v] - 0.001 * n <= est <= counts[v]


def test_lake_documents_round_trip(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = jobs.lake_append_documents(spark, root, 12).collect()
    rows = spark.read.parquet(f"{root}/videos.parquet").where("load_id = 12").collect()
    assert len(docs) == len(rows)
    keys = set(rows[0].asDict()) if rows else set()
    parsed = [json.loads(d["doc"]) for d in docs]
    assert all(set(p) == keys for p in parsed)
    got = Counter((p["video_id"], p["viewCount"], p["title"], p["fetched_at"][:26]) for p in parsed)
    want = Counter((r["video_id"], r["viewCount"], r["title"], r["fetched_at"].isoformat(timespec="microseconds"))
                   for r in rows)
    assert got == want


def test_reload_is_idempotent_and_keeps_other_loads(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    once = jobs.reload_load_replace(spark, root, 18)
    other = normalise(_rows(spark.read.parquet(f"{root}/videos.parquet").where("load_id <> 18")))
    assert normalise(_rows(once.where("load_id <> 18"))) == other
    fresh = normalise(_rows(jobs.extract_videos(spark, root).where("load_id = 18")))
    assert normalise(_rows(once.where("load_id = 18"))) == fresh
    again = jobs.warehouse_append_videos(spark, root, 18)
    assert normalise(_rows(again)) == normalise(_rows(once))


def test_dedupe_and_upserts_are_stable(spark, data_dir):
    root = f"{data_dir}/odd"
    deduped = jobs.dedupe_double_appends(spark, root)
    distinct = spark.read.parquet(f"{root}/videos.parquet").distinct()
    assert normalise(_rows(deduped)) == normalise(_rows(distinct))
    up = jobs.upsert_video_latest(spark, root)
    ids = [r["video_id"] for r in up.collect()]
    assert len(ids) == len(set(ids))


def test_number_rows_is_dense_per_group(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") % 13).alias("k"))
    out = number_rows(df, [F.col("k")], group=["g"], partitions=5).groupBy("g") \
        .agg(F.count("*").alias("n"), F.min("row_index").alias("lo"), F.max("row_index").alias("hi"),
             F.count_distinct("row_index").alias("d")).collect()
    for r in out:
        assert (r["lo"], r["hi"], r["d"]) == (0, r["n"] - 1, r["n"])


def test_harvest_replay_returns_landed_pages(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pages = spark.read.parquet(f"{root}/api_pages.parquet")
    requests = pages.where("resource = 'channels'").select("request_key").distinct()
    got = harvest.harvest(requests, harvest.replay_fetch(pages))
    missing = got.select("resource", "request_key", "page_no", "body") \
        .join(pages.select("resource", "request_key", "page_no", "body"),
              ["resource", "request_key", "page_no", "body"], "left_anti")
    assert missing.count() == 0
    assert {r["resource"] for r in got.select("resource").distinct().collect()} >= {"channels", "playlistItems", "videos"}


@pytest.mark.parametrize("block", [1, 2, 3])
def test_audience_overlap_blocks_count_each_pair_once(spark, data_dir, block):
    from tubelake.plans.comments import channel_audience_overlap

    root = f"{data_dir}/odd"
    c = spark.read.parquet(f"{root}/video_comments.parquet")
    v = spark.read.parquet(f"{root}/videos.parquet")
    small = normalise(_rows(channel_audience_overlap(c, v, block=block)))
    assert small == normalise(_rows(channel_audience_overlap(c, v)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_calendar_counts_and_median_bound(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    slots = _duck(root, """
        WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY load_id) r FROM videos)
                   WHERE r = 1 AND channelId IS NOT NULL AND publishedAt IS NOT NULL)
        SELECT channelId, isodow(publishedAt AT TIME ZONE 'UTC'), hour(publishedAt AT TIME ZONE 'UTC'), count(*),
               list(viewCount ORDER BY viewCount) FILTER (WHERE viewCount IS NOT NULL)
        FROM f GROUP BY 1, 2, 3""")
    got = {r[:3]: r[3:] for r in _rows(jobs.channel_publish_calendar(spark, root))}
    assert set(got) == {s[:3] for s in slots}
    for channel, weekday, hour, uploads, views in slots:
        n_up, median = got[(channel, weekday, hour)]
        assert n_up == uploads
        xs = views or []
        if not xs:
            assert median is None
            continue
        rank = math.ceil(0.5 * len(xs))
        ranks = [i + 1 for i, x in enumerate(xs) if x == median]
        assert ranks and min(abs(r - rank) for r in ranks) <= len(xs) / 10_000


def test_author_retention_ignores_refetched_comments(spark):
    from tubelake.plans.comments import comment_author_retention

    comments = spark.createDataFrame(
        [("k1", 1, "v1", '{"value": "a"}'), ("k1", 2, "v1", '{"value": "a"}'),
         ("k2", 1, "v1", '{"value": "b"}'), ("k3", 3, "v2", '{"value": "b"}'),
         ("k4", 1, "v1", None), ("k5", 1, "v9", '{"value": "c"}'),
         ("k2", 1, "v1", '{"value": "b"}')],
        "comment_id string, load_id long, videoId string, authorChannelId string")
    videos = spark.createDataFrame([("v1", 1, "c1"), ("v2", 1, None), ("v2", 2, "c1")],
                                   "video_id string, load_id long, channelId string")
    got = sorted(_rows(comment_author_retention(comments, videos)))
    # a's only comment was fetched again in load 2, which is not a return; b comments anew in load 3.
    assert got == [("c1", 1, 2, 1, 0.5), ("c1", 3, 1, 0, 0.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,key,extract,job", [
    ("channel_details", "Channel_id", "extract_channels", "upsert_channel_latest"),
    ("videos", "video_id", "extract_videos", "upsert_video_latest"),
])
def test_upsert_keeps_latest_candidate_and_is_idempotent(spark, data_dir, tmp_path, scale, table, key, extract, job):
    from tubelake.sources import extract as ex

    root = f"{data_dir}/{scale}"
    history_rows = spark.read.parquet(f"{root}/{table}.parquet")
    extracted = getattr(ex, extract)(spark.read.parquet(f"{root}/api_pages.parquet")).rows.select(*history_rows.columns)
    got = getattr(jobs, job)(spark, root, str(tmp_path))
    best = {}
    for r in history_rows.collect() + extracted.collect():
        rank = (r["load_id"], r["fetched_at"] is not None, r["fetched_at"])
        k = r[key]
        if k not in best or rank > best[k][0]:
            best[k] = (rank, tuple(r))
    want = [row for _, row in best.values()]
    assert normalise(_rows(got)) == normalise(want)
    files = sorted(got.inputFiles())
    again = getattr(jobs, job)(spark, root, str(tmp_path))
    assert sorted(again.inputFiles()) == files and normalise(_rows(again)) == normalise(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql", [
    None,
    "SELECT c.Channel_name, count(*) AS videos FROM videos v JOIN channel_details c ON v.channelId = c.Channel_id "
    "WHERE v.load_id = c.load_id GROUP BY c.Channel_name",
    "SELECT load_id, count(DISTINCT playlist_id) AS playlists FROM playlist_items GROUP BY load_id",
    "SELECT status, count(*) AS loads FROM harvest_loads GROUP BY status",
])
def test_warehouse_sql_runs_user_text_over_every_table(spark, data_dir, scale, sql):
    from tests.compare import duckdb_rows, spark_rows

    root = f"{data_dir}/{scale}"
    got_cols, got = spark_rows(jobs.warehouse_sql(spark, root, sql))
    want_cols, want = duckdb_rows(root, sql or (
        "SELECT Channel_name, SUM(Channel_views) AS Total_Views FROM channel_details GROUP BY Channel_name"))
    assert got_cols == want_cols
    assert normalise(got) == normalise(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_comment_response_time_within_rank_bound(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    per = _duck(root, r"""
        WITH c AS (SELECT videoId, min(CASE WHEN regexp_full_match(publishedAt,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                     THEN TRY_CAST(publishedAt AS TIMESTAMPTZ) END) AS first_at FROM video_comments GROUP BY videoId),
        o AS (SELECT video_id, arg_max_null(channelId, load_id) AS channelId, arg_max_null(publishedAt, load_id) AS pub
              FROM videos GROUP BY video_id),
        h AS (SELECT o.channelId, (epoch_us(c.first_at) - epoch_us(o.pub)) / 3600000000.0 AS hours
              FROM c JOIN o ON o.video_id = c.videoId
              WHERE c.first_at IS NOT NULL AND o.channelId IS NOT NULL AND o.pub IS NOT NULL)
        SELECT channelId, count(*), list(hours ORDER BY hours) FILTER (WHERE hours >= 0), count(*) FILTER (WHERE hours < 0)
        FROM h GROUP BY channelId""")
    got = {r[0]: r[1:] for r in _rows(jobs.channel_comment_response_time(spark, root))}
    assert set(got) == {p[0] for p in per}
    for channel, n, xs, before in per:
        videos, p50, p90, got_before = got[channel]
        assert (videos, got_before) == (n, before)
        xs = xs or []
        if not xs:
            assert p50 is None and p90 is None
            continue
        for q, est in ((0.5, p50), (0.9, p90)):
            rank = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - est) < 1e-9]
            assert ranks and min(abs(r - rank) for r in ranks) <= len(xs) / 10_000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,extract", [
    ("extract_channels", "extract_channels"), ("extract_playlists", "extract_playlists"),
    ("extract_playlist_video_ids", "extract_playlist_video_ids"), ("extract_videos", "extract_videos"),
    ("extract_comments", "extract_comments"),
])
def test_stored_extraction_equals_direct_extraction(spark, data_dir, scale, job, extract):
    from tubelake.sources import extract as ex

    root = f"{data_dir}/{scale}"
    direct = getattr(ex, extract)(spark.read.parquet(f"{root}/api_pages.parquet")).rows
    stored = getattr(jobs, job)(spark, root)
    assert stored.columns == direct.columns
    assert normalise(_rows(stored)) == normalise(_rows(direct))


def test_number_rows_splits_a_hot_group_and_stays_dense(spark):
    # One group holds a third of the rows; range partitioning must spread it over several tasks.
    df = spark.range(0, 9000).select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50 + 1).alias("g"),
                                     F.col("id").alias("k"))
    out = number_rows(df, [F.col("k")], group=["g"], partitions=6)
    hot = out.where("g = 0").select("k", "row_index").orderBy("k").collect()
    assert [r["row_index"] for r in hot] == list(range(3000))
    tasks = df.repartitionByRange(6, F.col("g").asc_nulls_first(), F.col("k")).where("g = 0") \
        .select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1


def test_salted_lookup_splits_a_hot_key_and_matches_the_plain_join(spark):
    from tubelake.operators.skew import salted_lookup

    # A third of the rows share key 0; keys 7 and 8 have no lookup row.
    rows = spark.range(0, 6000).select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 9).alias("k"),
                                       F.col("id").alias("v"))
    lookup = spark.range(0, 7).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    plain = rows.join(lookup, "k")
    keys = ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold",
            "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        spark.conf.set(keys[0], "false")
        spark.conf.set(keys[1], "-1")
        spark.conf.set(keys[2], "-1")
        salted = salted_lookup(rows, lookup, "k", F.col("v"), per_task=500)
        assert normalise(_rows(salted.select("k", "v", "w"))) == normalise(_rows(plain.select("k", "v", "w")))
        tasks = salted.where("k = 0").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert tasks > 1


def test_salted_left_lookup_keeps_unmatched_rows(spark):
    from tubelake.operators.skew import salted_lookup

    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") % 100 == 1, F.lit(None)).otherwise(F.col("id") % 9)
        .alias("k"), F.col("id").alias("v"))
    lookup = spark.range(0, 7).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    salted = salted_lookup(rows, lookup, "k", F.col("v"), per_task=200, how="left")
    plain = rows.join(lookup, "k", "left")
    assert normalise(_rows(salted.select("k", "v", "w"))) == normalise(_rows(plain.select("k", "v", "w")))
