"""Forecasts of views, and videos against their channel's earlier ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from tubelake import jobs
from tubelake.plans import growth
from tubelake.runtime import read_table

SCHEMA = "video_id string, load_id bigint, channelId string, publishedAt timestamp, viewCount bigint, fetched_at timestamp"


def _day(n: float) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def test_forecasts_beat_the_last_count(spark, data_dir):
    rows = jobs.forecast_video_views(spark, f"{data_dir}/sf0.01").where("actual_views is not null").collect()
    off = lambda guess: sum(abs(math.log1p(guess(r)) - math.log1p(r["actual_views"])) for r in rows)
    assert len(rows) >= 1000
    assert off(lambda r: r["predicted_views"]) <= 0.8 * off(lambda r: r["last_views"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecasts_cover_every_step_between_harvests(spark, data_dir, scale):
    videos = read_table(spark, f"{data_dir}/{scale}", "videos")
    got = growth.forecast_video_views(videos).collect()
    seen, last_load = {}, 0
    for r in videos.select("video_id", "load_id", "viewCount", "publishedAt").collect():
        last_load = max(last_load, r["load_id"])
        if r["viewCount"] is not None and r["publishedAt"] is not None:
            seen.setdefault(r["video_id"], {})[r["load_id"]] = r["viewCount"]
    want = []
    for video, counts in seen.items():
        steps = [*sorted(counts.items()), (last_load + 1, None)]
        want += [(video, load, before, now) for (_, before), (load, now) in zip(steps, steps[1:])]
    assert normalise(r[:4] for r in got) == normalise(want)
    assert all(r["predicted_views"] is not None and r["predicted_views"] >= 0 for r in got)


def test_counts_of_a_load_do_not_reach_its_own_forecasts(spark, data_dir):
    videos = read_table(spark, f"{data_dir}/sf0.01", "videos")
    changed = videos.withColumn("viewCount", F.when(F.col("load_id") == 9, F.col("viewCount") * 7 + 1000).otherwise(F.col("viewCount")))
    until = lambda df: normalise(growth.forecast_video_views(df).where("load_id <= 9").select("video_id", "load_id", "predicted_views").collect())
    assert until(videos) == until(changed)


def test_forecasts_of_no_videos_and_of_a_first_harvest(spark):
    assert growth.forecast_video_views(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([("a", 1, "c", _day(0), 50, _day(3))] * 2, SCHEMA)
    assert [tuple(r) for r in growth.forecast_video_views(one).collect()] == [("a", 2, 50, None, 50.0)]


def test_norm_is_the_same_for_any_block_size(spark, data_dir):
    videos = read_table(spark, f"{data_dir}/sf0.01", "videos")
    whole, cut = growth.video_vs_channel_norm(videos), growth.video_vs_channel_norm(videos, block=10)
    assert normalise(whole.collect()) == normalise(cut.collect())


def test_norm_compares_at_the_same_age(spark):
    rows = [("a", 1, "c", _day(0), 100, _day(10)), ("a", 2, "c", _day(0), 300, _day(20)),
            ("b", 1, "c", _day(1), 7, _day(2)),                                           # known for a day only
            ("d", 2, "c", _day(5), 201, _day(20)), ("e", 2, "c", _day(6), None, _day(20)),  # 15 days old; never counted
            ("f", 2, None, _day(6), 9, _day(20))]
    got = {r["video_id"]: tuple(r)[2:] for r in growth.video_vs_channel_norm(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"a": (20.0, 300, 0, 0, None), "b": (1.0, 7, 1, 0, 10.0), "d": (15.0, 201, 1, 1, 200.0)}
