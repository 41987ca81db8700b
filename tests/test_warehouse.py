"""Tables that last: whole versions only, keyed merges, the document lake, and reports over them."""

from __future__ import annotations

import datetime as dt
import json
import math
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import normalise
from tubelake import jobs
from tubelake.operators.bags import bag_checksum, same_bag
from tubelake.operators.quantiles import exact_quantiles
from tubelake.plans import reports
from tubelake.plans.timeline import with_channel_version
from tubelake.sinks import lake
from tubelake.sinks.versions import KeyedTable, VersionedTable


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _table(spark, rows):
    return spark.createDataFrame(rows, "load_id long, v string")


def test_a_stopped_write_changes_nothing(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, f"{tmp_path}/t")
    table.replace(_table(spark, [(1, "a"), (1, "a"), (2, "b")]))
    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "_commit", lambda *a: (_ for _ in ()).throw(OSError("the machine went away")))
        with pytest.raises(OSError):
            table.replace(_table(spark, [(1, "new"), (3, "new")]))
    assert sorted(_rows(table.read())) == [(1, "a"), (1, "a"), (2, "b")]
    table.replace(_table(spark, [(1, "new")]), [1, 2])
    assert _rows(table.read()) == [(1, "new")]


def _stages_by_job(spark, work):
    """How many stages each Spark job had that `work` started."""
    group = uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        work()
    finally:
        spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    return [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group)]


def test_a_write_finds_its_splits_without_reading_rows(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    table.replace(_table(spark, []))
    assert table.state()["runs"] == {} and _rows(table.read()) == []
    table.replace(_table(spark, [(1, "a"), (1, "a"), (20, None), (None, "b")]), [1, 2])
    runs = table.state()["runs"]
    assert runs["2"] is None and len(runs) == 4
    assert sorted(_rows(table.read()), key=str) == [(1, "a"), (1, "a"), (20, None), (None, "b")] and _rows(table.read([20])) == [(20, None)]
    found = []
    assert _stages_by_job(spark, lambda: found.extend(table._written(runs["1"]))) == []
    assert sorted(found) == sorted(s for s in runs if runs[s])


def test_a_base_table_is_only_read(spark, tmp_path):
    _table(spark, [(1, "a"), (1, "a"), (2, "b")]).write.parquet(f"{tmp_path}/old")
    table = VersionedTable(spark, f"{tmp_path}/t", base=f"{tmp_path}/old")
    assert table.read().count() == 3
    files = sorted(spark.read.parquet(f"{tmp_path}/old").inputFiles())
    table.replace(_table(spark, [(2, "c")]), [2, 9])
    again = VersionedTable(spark, f"{tmp_path}/t")
    assert sorted(_rows(again.read())) == [(1, "a"), (1, "a"), (2, "c")] and _rows(again.read([2])) == [(2, "c")]
    assert sorted(spark.read.parquet(f"{tmp_path}/old").inputFiles()) == files


def test_a_merge_rewrites_only_buckets_that_change(spark, tmp_path):
    def newest(rows):
        return rows.groupBy("k").agg(F.max("n").alias("n"))
    table = KeyedTable(spark, f"{tmp_path}/t", "k", newest, "n.n > s.n", buckets=16)
    table.merge(spark.range(200).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("n")))
    before = table.table.state()["runs"]
    changes = spark.createDataFrame([("7", 5), ("8", 0), ("new", 1)], "k string, n int")
    touched = table.merge(changes)
    after = table.table.state()["runs"]
    assert 1 <= len(touched) <= 2 and {int(b) for b in after if after[b] != before.get(b)} == set(touched)
    got = dict(_rows(table.read()))
    assert len(got) == 201 and (got["7"], got["8"], got["new"]) == (5, 1, 1)
    assert table.merge(changes) == []


def test_appends_double_but_repeated_writes_do_not(spark, data_dir, tmp_path):
    for name in lake.COLLECTIONS:
        rows = spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
        token = lake.append_rows(rows, str(tmp_path), name)
        assert lake.read_documents(spark, str(tmp_path), name).count() == rows.count()
        lake.append_rows(rows, str(tmp_path), name, token)
        assert lake.read_documents(spark, str(tmp_path), name).count() == rows.count()
        lake.append_rows(rows, str(tmp_path), name)
        assert lake.read_documents(spark, str(tmp_path), name).count() == 2 * rows.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_warehouse_survives_the_lake(spark, data_dir, tmp_path, scale):
    root = f"{data_dir}/{scale}"
    for name in lake.COLLECTIONS:
        lake.append_rows(spark.read.parquet(f"{root}/{name}.parquet"), f"{tmp_path}/lake", name)
    for name, table in jobs.restore_warehouse(spark, f"{tmp_path}/lake", f"{tmp_path}/restored").items():
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        assert table.read().columns == rows.columns and same_bag(table.read(), rows)
    one = jobs.restore_warehouse(spark, f"{tmp_path}/lake", f"{tmp_path}/one", 12)
    assert same_bag(one["videos"].read(), spark.read.parquet(f"{root}/videos.parquet").where("load_id = 12"))


def test_documents_are_restored_without_a_shuffle(spark, tmp_path):
    # Loads of uneven size, appended in parts, and one row that stands there twice.
    rows = spark.range(600).select(F.concat(F.lit("k"), F.col("id") % 599).alias("request_key"), F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id") % 10).alias("load_id"),
                                   F.lit(0).alias("ordinal"), F.lit(None).cast("string").alias("playlist_title"), F.lit("").alias("playlist_description"),
                                   F.lit("text").alias("playlist_published"), F.lit(None).cast("long").alias("playlist_views"))
    for part in (rows.where("request_key < 'k3'"), rows.where("request_key >= 'k3'")):
        lake.append_rows(part, f"{tmp_path}/lake", "playlist_details")
    restored = {}
    stages = _stages_by_job(spark, lambda: restored.update(jobs.restore_warehouse(spark, f"{tmp_path}/lake", f"{tmp_path}/restored")))
    assert set(stages) == {1}
    assert same_bag(restored["playlist_details"].read(), rows) and restored["videos"].read().count() == 0


def test_documents_keep_every_value(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = jobs.lake_append_all_collections(spark, root).where("collection = 'videos_details'").collect()
    rows = spark.read.parquet(f"{root}/videos.parquet").collect()

    def text(v):
        return v.isoformat(timespec="microseconds") + "Z" if isinstance(v, dt.datetime) else v
    want = [json.dumps({k: text(v) for k, v in r.asDict().items()}, sort_keys=True) for r in rows]
    assert sorted(json.dumps(json.loads(d["doc"]), sort_keys=True) for d in docs) == sorted(want)


def test_bag_checksums_see_repeats_and_places_of_nulls(spark):
    a = spark.createDataFrame([(None, "x"), ("y", None), ("y", None)], "a string, b string")
    assert same_bag(a, a.orderBy(F.rand(3)).repartition(3))
    assert not same_bag(a, a.distinct()) and not same_bag(a, a.select(F.col("b").alias("a"), F.col("a").alias("b")))
    assert tuple(bag_checksum(a.where("false")).first()) == (0, 0, 0)


def test_refreshing_twice_gives_the_same_reports(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    first = normalise(_rows(jobs.refresh_ranked_reports(spark, root, str(tmp_path))))
    assert normalise(_rows(jobs.refresh_ranked_reports(spark, root, str(tmp_path)))) == first
    loads = [r[0] for r in spark.read.parquet(f"{root}/api_pages.parquet").select("load_id").distinct().collect()]

    def whole(table, extracted):
        return spark.read.parquet(f"{root}/{table}.parquet").where(~F.col("load_id").isin(loads)).unionByName(extracted)
    videos, channels = whole("videos", jobs.extract_videos(spark, root)), whole("channel_details", jobs.extract_channels(spark, root))
    liked = [("top_liked_videos", *r) for r in _rows(reports.top_liked_videos(videos, channels))]
    totals = [("channel_total_views", i, None, *r) for i, r in enumerate(_rows(reports.channel_total_views(channels)), 1)]
    years = sorted(_rows(reports.channels_published_in_year(videos, channels)), key=lambda r: (r[0] is not None, r[0] or ""))
    names = [("channels_published_in_year", i, None, *r, None) for i, r in enumerate(years, 1)]
    for part in (liked, totals, names):
        assert normalise(part) == normalise([r for r in first.elements() if r[0] == part[0][0]])


def test_quantiles_equal_a_plain_sort(spark):
    # One group holds most rows, with widely spread values; one has a single value, one none.
    value = F.when(F.col("g") == 1, F.pmod(F.xxhash64("id"), F.lit(1 << 50)) - (1 << 48)).when(F.col("g") == 2, 7)
    df = spark.range(60_000).withColumn("g", F.when(F.col("id") % 50 < 48, 1).when(F.col("id") % 50 == 48, 2)).withColumn("v", value)
    df = df.unionByName(spark.createDataFrame([(1, None, 5), (2, None, 3), (3, None, 4)], "id long, g int, v long"))
    got = {r["g"]: (r["lo"], r["hi"]) for r in exact_quantiles(df, ["g"], "v", {"lo": 0.5, "hi": 0.9}).collect()}
    groups = {}
    for r in df.where("v is not null").collect():
        groups.setdefault(r["g"], []).append(r["v"])
    assert got == {g: tuple(sorted(v)[math.ceil(share * len(v)) - 1] for share in (0.5, 0.9)) for g, v in groups.items()}


def test_every_snapshot_falls_into_one_version(spark, data_dir):
    root = f"{data_dir}/odd"
    snaps = spark.read.parquet(f"{root}/channel_details.parquet").select("Channel_id", "load_id").distinct()
    versions = jobs.channel_version_history(spark, root)
    assert normalise(_rows(with_channel_version(snaps, versions).select("Channel_id", "load_id"))) == normalise(_rows(snaps))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_creator_replies_equal_a_plain_version(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    pages, channel, threads, answers = brute.load_pages(root), {}, {}, {}
    for v in brute.videos(pages):
        channel[v[1], v[0]] = v[2]
    for c in sorted(brute.comments(pages), key=lambda c: (c[2], c[3], c[4])):
        threads.setdefault((c[1], c[0]), (channel.get((c[1], c[5])), c[15]))
    for r in brute.replies(brute.load_pages(root, "reply_pages")):
        answers.setdefault((r[1], r[2]), []).append((json.loads(r[10])["value"] if r[10] else None, r[13 + 1]))
    groups = {}
    for key, (owner, asked) in threads.items():
        if owner is not None:
            own = [at for author, at in answers.get(key, []) if author == owner]
            times = [t for t in map(brute.instant, own) if t]
            start = brute.instant(asked)
            groups.setdefault((key[0], owner), []).append((bool(own), (min(times) - start).total_seconds() / 3600 if times and start else None))
    want = []
    for (load, owner), found in groups.items():
        hours = sorted(h for _, h in found if h is not None)
        n = sum(a for a, _ in found)
        want.append((load, owner, len(found), n, n / len(found), hours[math.ceil(len(hours) / 2) - 1] if hours else None))
    assert normalise(_rows(jobs.creator_reply_rate(spark, root))) == normalise(want)
