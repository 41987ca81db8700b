"""Edge cases of parsing, page validity, empty loads and writes, on small rows made for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tubelake import jobs
from tubelake.functions.parse import exact_long, instant, strict_instant
from tubelake.operators.skew import salted_lookup
from tubelake.plans.comments import copied_comments
from tubelake.sinks.versions import VersionedTable
from tubelake.sources.extract import extract_videos
from tubelake.sources.pages import page_facts

PAGE = "page_id long, load_id long, resource string, request_key string, page_no int, body string, fetched_at timestamp"


def _pages(spark, bodies):
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, 1, "videos", f"k{i}", 0, b, at) for i, b in enumerate(bodies)], PAGE)


def test_text_with_a_final_line_feed_is_no_value(spark):
    df = spark.createDataFrame([("12\n", "2025-01-01T00:00:00Z\n"), ("12", "2025-01-01T00:00:00Z")], "n string, t string")
    rows = df.select(exact_long(F.col("n")), strict_instant(F.col("t")).isNotNull()).collect()
    assert [tuple(r) for r in rows] == [(None, False), (12, True)]


def test_lenient_instants_need_a_date_and_ignore_the_session_zone(spark):
    texts = ["12:30:00", "2025-01-01T12:30:00", "2025-01-01", "2025-01-01T12:30:00+02:00", "x", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [r[0] for r in df.orderBy("i").select(F.unix_seconds(instant(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    noon = 1735734600
    assert got == [None, noon, noon - 45000, noon - 7200, None, None]


def test_an_error_key_counts_wherever_it_stands(spark):
    bodies = ['{"items":[],"error":null}', '{"items":[]}', '{"items":[{"error":1}]}', '{"error":{"code":5}}', '{"items":[']
    got = [r["reason"] for r in page_facts(_pages(spark, bodies)).orderBy("page_id").collect()]
    assert got == ["error", None, None, "error", "malformed"]


def test_a_page_is_exactly_one_object_whose_items_stand_alone(spark):
    bodies = ['{"items":[]} x', '{"items":[]}{"a":1}', '{"items":[]}] x', '[{"items":[]}]', '{"items":{}}', '{"items":[7, {"id":"v1"}, null]}', " {} "]
    pages = _pages(spark, bodies)
    assert [r["reason"] for r in page_facts(pages).orderBy("page_id").collect()] == ["malformed"] * 4 + [None] * 3
    found = extract_videos(pages.withColumn("resource", F.lit("videos")).withColumn("request_key", F.col("page_id").cast("string")))
    assert [r["video_id"] for r in found.rows.collect()] == ["v1"]
    assert [r["position"] for r in found.quarantine.orderBy("position").collect()] == [0, 2]


def test_jobs_give_no_rows_for_an_absent_resource(spark, tmp_path):
    _pages(spark, ['{"items":[]}']).write.parquet(f"{tmp_path}/api_pages.parquet")
    assert jobs.extract_channels(spark, str(tmp_path)).count() == 0
    counts = jobs.migrate_lake_to_warehouse(spark, str(tmp_path), 99).collect()
    assert [(r["rows_written"], r["rows_quarantined"]) for r in counts] == [(0, 0)] * 4


def test_replacing_a_load_without_new_rows_leaves_it_empty(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "load_id long, v string")
    table.replace(rows)
    table.replace(rows.where("false"), [1])
    assert [tuple(r) for r in table.read().collect()] == [(2, "b")]


def test_rows_without_a_key_are_spread_and_kept(spark):
    rows = spark.range(2000).select(F.col("id").alias("v"), F.lit(None).cast("string").alias("k"))
    lookup = spark.createDataFrame([("a", 1)], "k string, n int")
    joined = salted_lookup(rows, lookup, "k", F.col("v"), per_task=100, how="left")
    assert joined.count() == 2000 and joined.where("n is not null").count() == 0


def test_copied_comments_ignore_case_and_white_space(spark):
    # Made-up comments.
    rows = [("c1", 1, "v1", "Nice  VIDEO", "a", "2025-01-02T00:00:00Z"), ("c2", 1, "v2", " nice\u00a0video\n", "b", "2025-01-01T00:00:00Z"),
            ("c2", 2, "v2", " nice\u00a0video\n", "b", "2025-01-01T00:00:00Z"), ("c3", 1, "v1", "nice video", None, "soon"),
            ("c4", 1, "v1", "alone", "a", "soon"), ("c5", 1, "v1", "alone", "a", "soon")]
    df = spark.createDataFrame(rows, "comment_id string, load_id long, videoId string, textOriginal string, authorChannelId string, publishedAt string")
    got = [tuple(r) for r in copied_comments(df).withColumn("first_published", F.unix_seconds("first_published")).collect()]
    assert got == [("nice video", 3, 2, 2, 1735689600)]
