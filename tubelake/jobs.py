"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs (Parquet scans with pruned columns and
pushed filters), runs one plan and returns its result as a lazy DataFrame.
Jobs that write (landing, extraction, warehouse maintenance, the lake,
streams) take a `folder` that lasts: a later run on the same folder continues
it, and replaces the loads that it brings. Without one they write into a fresh
folder under the shared checkpoint folder. They return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelake.operators import sketches
from tubelake.operators.snapshots import latest
from tubelake.plans import catalogue, comments, discussion, erasure, growth, harvest, history, listings, reports, search, timeline
from tubelake.runtime import TABLES, new_run_dir, read_table
from tubelake.sinks import lake
from tubelake.sinks.records import cells, record_columns, typed_table
from tubelake.sinks.versions import KeyedTable, VersionedTable
from tubelake.sources import extract as ex
from tubelake.sources.pages import land_facts, page_facts
from tubelake.streaming import pages as streams

LANDED_LOAD = 17
STOPPED_LANDED_LOAD = 18

# Each entity's extractor and the warehouse table of its rows.
EXTRACTORS = {"channels": (ex.extract_channels, "channel_details"), "playlists": (ex.extract_playlists, "playlist_details"),
              "listings": (ex.extract_playlist_video_ids, "playlist_items"), "videos": (ex.extract_videos, "videos"),
              "comments": (ex.extract_comments, "video_comments"), "replies": (ex.extract_replies, "comment_replies")}
SEARCHES = ("live stream", "behind the scenes", "full episode")
WAREHOUSE_ENTITIES = ("channels", "playlists", "videos", "comments")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- landing and extraction -------------------------------------------------

def _folder(spark: SparkSession, job: str, folder: str | None) -> str:
    return folder.rstrip("/") if folder else new_run_dir(spark, job)


def _stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Writes rows that several outputs need and reads them back, so that they are computed once."""
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    # Read with the known schema: without rows there may be no data files.
    return spark.read.schema(df.schema).parquet(path)


def _loads(pages: DataFrame) -> list[int]:
    """The loads that pages belong to; as many as there were harvests."""
    return [r["load_id"] for r in pages.select("load_id").distinct().collect()]


def land_api_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Keep the winning usable copy of every raw page; store it and the page quarantine by load."""
    out = _folder(spark, "land_api_pages", folder)
    facts = _stored(spark, page_facts(_t(spark, root, "api_pages")), "page_facts")
    landing, loads = land_facts(facts), _loads(facts)
    VersionedTable(spark, f"{out}/page_quarantine").replace(landing.quarantine, loads)
    landed = VersionedTable(spark, f"{out}/landed_pages")
    landed.replace(landing.pages, loads)
    return landed.read()


def _load_entity(spark: SparkSession, root: str, out: str, pages: DataFrame, entity: str, loads: list[int],
                 keep_history: bool = False) -> tuple[DataFrame, DataFrame]:
    """Extracts an entity and puts its rows and its quarantine in place of those that the tables under `out` hold for `loads`.

    With `keep_history` a table that is new starts with the rows of `root`'s table of that
    name. Returns the whole table and the quarantine of these loads: rejected pages have no
    position, rejected items have one.
    """
    extract, name = EXTRACTORS[entity]
    parsed = _stored(spark, ex.parse_pages(pages, entity), f"{entity}_pages")
    extraction = extract(pages, parsed=parsed)
    bad_pages = land_facts(parsed).quarantine.withColumn("position", F.lit(None).cast("int")).select(*ex.QUARANTINE_COLUMNS)
    quarantine = VersionedTable(spark, f"{out}/{name}_quarantine")
    quarantine.replace(extraction.quarantine.unionByName(bad_pages), loads)
    table = VersionedTable(spark, f"{out}/{name}", base=f"{root.rstrip('/')}/{name}.parquet" if keep_history else None)
    table.replace(extraction.rows, loads)
    return table.read(), quarantine.read(loads)


def _extract(spark: SparkSession, root: str, entity: str, folder: str | None, source: str = "api_pages") -> DataFrame:
    pages = _t(spark, root, source)
    return _load_entity(spark, root, _folder(spark, f"extract_{entity}", folder), pages, entity, _loads(pages))[0]


def extract_channels(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _extract(spark, root, "channels", folder)


def extract_playlists(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _extract(spark, root, "playlists", folder)


def extract_playlist_video_ids(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _extract(spark, root, "listings", folder)


def extract_videos(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _extract(spark, root, "videos", folder)


def extract_comments(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _extract(spark, root, "comments", folder)


def extract_comment_replies(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Flatten the landed reply pages of comment threads into reply rows."""
    return _extract(spark, root, "replies", folder, "reply_pages")


def records_to_table(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write every comment's whole record as a table with one typed column per key; return its cells."""
    item = "struct<snippet: struct<topLevelComment: struct<snippet: map<string, variant>>>>"
    place = ["load_id", "request_key", "page_no", "position"]
    records = ex.page_items(_t(spark, root, "api_pages"), "commentThreads", item) \
        .select(*place[:3], F.col("position").cast("int").alias("position"), F.col("item.snippet.topLevelComment.snippet").alias("record")) \
        .where("record is not null")
    records = _stored(spark, records, "comment_records")
    columns = record_columns(records, taken=[*place, "run"])
    table = VersionedTable(spark, f"{_folder(spark, 'records_to_table', folder)}/comment_records-{len(columns)}")
    table.replace(typed_table(records, columns), _loads(records))
    return cells(table.read(_loads(records)), columns)


def comment_snippet_keys(spark: SparkSession, root: str) -> DataFrame:
    return ex.comment_snippet_keys(_t(spark, root, "api_pages"))


def comment_reply_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ex.comment_reply_coverage(_t(spark, root, "api_pages"))


def migrate_lake_to_warehouse(spark: SparkSession, root: str, load_id: int = LANDED_LOAD, folder: str | None = None) -> DataFrame:
    """Extract one landed load into the four warehouse tables and count what was written."""
    out = _folder(spark, "migrate_lake_to_warehouse", folder)
    pages = _t(spark, root, "api_pages").where(F.col("load_id") == load_id)
    counts = []
    for entity in WAREHOUSE_ENTITIES:
        table, rejected = _load_entity(spark, root, out, pages, entity, [load_id])
        counts.append((EXTRACTORS[entity][1], load_id, table.where(F.col("load_id") == load_id).count(), rejected.where("position is not null").count()))
    return spark.createDataFrame(counts, "table_name string, load_id bigint, rows_written bigint, rows_quarantined bigint")


def refresh_ranked_reports(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring a lasting warehouse up to date with every landed load, then run the ranked reports over all of it."""
    out = _folder(spark, "warehouse", folder)
    pages = _t(spark, root, "api_pages")
    loads = _loads(pages)
    tables = {entity: _load_entity(spark, root, out, pages, entity, loads, keep_history=True)[0] for entity in WAREHOUSE_ENTITIES}
    return reports.ranked_reports(tables["videos"], tables["channels"])


# --- the standing reports ---------------------------------------------------

def videos_with_channels(spark: SparkSession, root: str) -> DataFrame:
    return reports.videos_with_channels(_t(spark, root, "videos"), _t(spark, root, "channel_details"))


def channel_with_most_videos(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_with_most_videos(_t(spark, root, "channel_details"))


def top_viewed_videos(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_viewed_videos(_t(spark, root, "videos"))


def video_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.video_comment_counts(_t(spark, root, "videos"))


def top_liked_videos(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_liked_videos(_t(spark, root, "videos"), _t(spark, root, "channel_details"))


def channel_total_views(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_total_views(_t(spark, root, "channel_details"))


def channels_published_in_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.channels_published_in_year(_t(spark, root, "videos"), _t(spark, root, "channel_details"))


def top_commented_videos(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_commented_videos(_t(spark, root, "videos"), _t(spark, root, "channel_details"))


def top_liked_videos_from_pages(spark: SparkSession, root: str, load_id: int = LANDED_LOAD) -> DataFrame:
    """Channels and videos of one landed load, straight from validated pages, then the likes report."""
    pages = _t(spark, root, "api_pages")
    return reports.top_liked_videos(ex.extract_videos(pages, load_id).rows, ex.extract_channels(pages, load_id).rows)


# --- warehouse maintenance --------------------------------------------------

def scan_load(spark: SparkSession, root: str, load_id: int = 12) -> DataFrame:
    return history.scan_load(_t(spark, root, "channel_details"), load_id)


def warehouse_sql(spark: SparkSession, root: str, sql: str | None = None) -> DataFrame:
    """Run SQL text over the tables, each registered as a view under its name."""
    for name in TABLES:
        _t(spark, root, name).createOrReplaceTempView(name)
    return spark.sql(sql or "SELECT Channel_name, SUM(Channel_views) AS Total_Views FROM channel_details "
                            "GROUP BY Channel_name ORDER BY Total_Views DESC NULLS LAST, Channel_name")


def _warehouse_table(spark: SparkSession, root: str, name: str, folder: str | None) -> VersionedTable:
    """A lasting table that starts with the rows of `root`'s table, which is only read."""
    return VersionedTable(spark, f"{_folder(spark, 'warehouse', folder)}/{name}", base=f"{root.rstrip('/')}/{name}.parquet")


def dedupe_double_appends(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rewrite only the loads that hold doubled rows, each with one copy per snapshot."""
    table = _warehouse_table(spark, root, "videos", folder)
    rows = table.read()
    # At most one row per load (bounded by harvest runs).
    doubled = rows.groupBy("video_id", "load_id").count().where(F.col("count") > 1).select("load_id").distinct()
    loads = [r["load_id"] for r in doubled.collect()]
    if loads:
        table.replace(history.dedupe_double_appends(table.read(loads)))
    return table.read()


def dedupe_comment_pages(spark: SparkSession, root: str) -> DataFrame:
    return history.dedupe_comment_pages(_t(spark, root, "video_comments"))


def _replace_videos_of_load(spark: SparkSession, root: str, load_id: int, folder: str | None) -> DataFrame:
    pages = _t(spark, root, "api_pages").where(F.col("load_id") == load_id)
    # A load without pages must not keep its old rows.
    return _load_entity(spark, root, _folder(spark, "warehouse", folder), pages, "videos", [load_id], keep_history=True)[0]


def reload_load_replace(spark: SparkSession, root: str, load_id: int = STOPPED_LANDED_LOAD, folder: str | None = None) -> DataFrame:
    """Re-extract one load's videos from its pages and replace only that load in the warehouse."""
    return _replace_videos_of_load(spark, root, load_id, folder)


def warehouse_append_videos(spark: SparkSession, root: str, load_id: int = LANDED_LOAD, folder: str | None = None) -> DataFrame:
    """Append one landed load's extracted videos to the warehouse; a rerun replaces it, never doubles it."""
    return _replace_videos_of_load(spark, root, load_id, folder)


def lake_append_documents(spark: SparkSession, root: str, load_id: int = 12, folder: str | None = None) -> DataFrame:
    """Append one load's video rows to the document lake and read that load's documents back."""
    out = _folder(spark, "lake", folder)
    lake.append_rows(_t(spark, root, "videos").where(F.col("load_id") == load_id), out, "videos")
    return lake.read_documents(spark, out, "videos", load_id).select("load_id", F.get_json_object("doc", "$.video_id").alias("video_id"), "doc")


def lake_append_all_collections(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Append the rows of all loads to the four collections of the document lake and read the documents back."""
    out = _folder(spark, "lake", folder)
    docs = None
    for table, collection in lake.COLLECTIONS.items():
        lake.append_rows(_t(spark, root, table), out, table)
        part = lake.read_documents(spark, out, table).select(F.lit(collection).alias("collection"), "load_id", "doc")
        docs = part if docs is None else docs.unionByName(part)
    return docs


# What a restored row shows of each table: record id, label, counter, publication and fetch time.
RESTORED = {"channel_details": ["Channel_id", "Channel_name", "Channel_subscribers", "Channel_published", "fetched_at"],
            "playlist_details": ["request_key", "playlist_title", "playlist_views", None, None],
            "videos": ["video_id", "title", "viewCount", "publishedAt", "fetched_at"],
            "video_comments": ["comment_id", "textOriginal", "likeCount", None, None]}


def restore_warehouse(spark: SparkSession, lake_folder: str, folder: str, load_id: int | None = None) -> dict[str, VersionedTable]:
    """Rebuild the four warehouse tables, or one load of them, in `folder` from the lake's documents alone."""
    tables = {}
    for name in lake.COLLECTIONS:
        tables[name] = VersionedTable(spark, f"{folder}/{name}")
        tables[name].replace(lake.read_rows(spark, lake_folder, name, load_id), grouped=True)
    return tables


def restore_warehouse_from_lake(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write all rows to the lake, rebuild the warehouse from the documents and show what was restored."""
    out = _folder(spark, "restored", folder)
    run = new_run_dir(spark, "lake")
    for name in lake.COLLECTIONS:
        lake.append_rows(_t(spark, root, name), run, name)
    shown = None
    for name, table in restore_warehouse(spark, run, out).items():
        kinds = ["string", "string", "bigint", "timestamp", "timestamp"]
        cols = [(F.col(c) if c else F.lit(None)).cast(kind).alias(alias) for c, kind, alias in
                zip(RESTORED[name], kinds, ["record_id", "label", "counter", "published_at", "fetched_at"])]
        part = table.read().select(F.lit(name).alias("table_name"), "load_id", *cols)
        shown = part if shown is None else shown.unionByName(part)
    return shown


def warehouse_row_index(spark: SparkSession, root: str) -> DataFrame:
    return history.warehouse_row_index(_t(spark, root, "videos"))


def _upsert(spark: SparkSession, root: str, table: str, key: str, entity: str, folder: str | None) -> DataFrame:
    order = ["load_id", "fetched_at"]
    state = KeyedTable(spark, f"{_folder(spark, 'latest', folder)}/{table}_latest", key, lambda rows: latest(rows, [key], order),
                       adds="struct(n.load_id, n.fetched_at) > struct(s.load_id, s.fetched_at)")
    rows = _t(spark, root, table)
    if not state.exists():
        state.merge(rows)
    pages = _t(spark, root, "api_pages")
    extracted = EXTRACTORS[entity][0](pages, parsed=_stored(spark, ex.parse_pages(pages, entity), f"{entity}_pages")).rows
    state.merge(_stored(spark, latest(extracted, [key], order), f"new_{entity}"))
    return state.read().select(*rows.columns)


def upsert_video_latest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge videos extracted from landed pages into a latest-snapshot-per-video table."""
    return _upsert(spark, root, "videos", "video_id", "videos", folder)


def upsert_channel_latest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge channels extracted from landed pages into a latest-snapshot-per-channel table."""
    return _upsert(spark, root, "channel_details", "Channel_id", "channels", folder)


# --- history and audits -------------------------------------------------------

def video_view_growth(spark: SparkSession, root: str) -> DataFrame:
    return history.video_view_growth(_t(spark, root, "videos"))


def channel_subscriber_growth(spark: SparkSession, root: str) -> DataFrame:
    return history.channel_subscriber_growth(_t(spark, root, "channel_details"))


def counter_regressions(spark: SparkSession, root: str) -> DataFrame:
    return history.counter_regressions(_t(spark, root, "videos"))


def renamed_channels(spark: SparkSession, root: str) -> DataFrame:
    return history.renamed_channels(_t(spark, root, "channel_details"))


def namesake_channels(spark: SparkSession, root: str) -> DataFrame:
    return history.namesake_channels(_t(spark, root, "channel_details"))


def channel_load_history(spark: SparkSession, root: str) -> DataFrame:
    return history.channel_load_history(_t(spark, root, "channel_details"))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return history.late_rows_report(_t(spark, root, "videos"), _t(spark, root, "channel_details"),
                                    _t(spark, root, "harvest_loads"))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    return history.load_audit(_t(spark, root, "harvest_loads"), _t(spark, root, "channel_details"),
                              _t(spark, root, "videos"), _t(spark, root, "playlist_details"),
                              _t(spark, root, "video_comments"))


def stopped_load_gaps(spark: SparkSession, root: str) -> DataFrame:
    return history.stopped_load_gaps(_t(spark, root, "harvest_loads"), _t(spark, root, "channel_details"))


def channel_version_history(spark: SparkSession, root: str) -> DataFrame:
    return timeline.channel_version_history(_t(spark, root, "channel_details"))


def channel_views_by_month(spark: SparkSession, root: str) -> DataFrame:
    return timeline.channel_views_by_month(_t(spark, root, "channel_details"))


def video_vs_channel_norm(spark: SparkSession, root: str) -> DataFrame:
    """Each video beside the ten that its channel published before it, at the same age."""
    return growth.video_vs_channel_norm(_t(spark, root, "videos"))


def forecast_video_views(spark: SparkSession, root: str) -> DataFrame:
    """Each video's predicted views at the next harvest, with the predictions for past ones."""
    return growth.forecast_video_views(_t(spark, root, "videos"))


def channel_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    return history.channel_state_as_of(_t(spark, root, "channel_details"))


def videos_missing_statistics(spark: SparkSession, root: str) -> DataFrame:
    return history.videos_missing_statistics(_t(spark, root, "videos"))


def new_videos_per_load(spark: SparkSession, root: str) -> DataFrame:
    return history.new_videos_per_load(_t(spark, root, "videos"))


def orphan_videos(spark: SparkSession, root: str) -> DataFrame:
    return history.orphan_videos(_t(spark, root, "videos"), _t(spark, root, "channel_details"))


def channel_video_count_check(spark: SparkSession, root: str) -> DataFrame:
    return history.channel_video_count_check(_t(spark, root, "channel_details"), _t(spark, root, "videos"))


def video_engagement_trend(spark: SparkSession, root: str) -> DataFrame:
    return history.video_engagement_trend(_t(spark, root, "videos"))


def shared_video_titles(spark: SparkSession, root: str) -> DataFrame:
    return history.shared_video_titles(_t(spark, root, "videos"))


# --- latest-snapshot analytics --------------------------------------------------

def top_videos_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.top_videos_per_channel(_t(spark, root, "videos"))


def channel_engagement_latest(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.channel_engagement_latest(_t(spark, root, "videos"))


def videos_per_channel_year(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.videos_per_channel_year(_t(spark, root, "videos"))


def top_videos_per_year(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.top_videos_per_year(_t(spark, root, "videos"))


def channel_upload_cadence(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.channel_upload_cadence(_t(spark, root, "videos"))


def video_daily_view_rate(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.video_daily_view_rate(_t(spark, root, "videos"))


def channel_leaderboard_latest(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.channel_leaderboard_latest(_t(spark, root, "channel_details"))


def channel_publish_calendar(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.channel_publish_calendar(_t(spark, root, "videos"))


def channel_report_card(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.channel_report_card(_t(spark, root, "channel_details"), _t(spark, root, "videos"),
                                         _t(spark, root, "video_comments"))


def search_videos_by_title(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.search_videos_by_title(_t(spark, root, "videos"), _t(spark, root, "channel_details"))


def approx_view_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_view_quantiles(_t(spark, root, "videos"))


# --- listings -------------------------------------------------------------------

def batch_video_requests(spark: SparkSession, root: str) -> DataFrame:
    return listings.batch_video_requests(_t(spark, root, "playlist_items"))


def pick_nth_video(spark: SparkSession, root: str) -> DataFrame:
    return listings.pick_nth_video(_t(spark, root, "playlist_items"))


def listing_churn(spark: SparkSession, root: str) -> DataFrame:
    return listings.listing_churn(_t(spark, root, "playlist_items"), _t(spark, root, "playlist_items_history"))


def listed_but_unknown_videos(spark: SparkSession, root: str) -> DataFrame:
    return listings.listed_but_unknown_videos(_t(spark, root, "playlist_items"), _t(spark, root, "videos"))


def duplicate_listing_entries(spark: SparkSession, root: str) -> DataFrame:
    return listings.duplicate_listing_entries(_t(spark, root, "playlist_items"))


def listing_coverage(spark: SparkSession, root: str) -> DataFrame:
    return listings.listing_coverage(_t(spark, root, "playlist_items"), _t(spark, root, "videos"))


def parse_playlist_published(spark: SparkSession, root: str) -> DataFrame:
    return listings.parse_playlist_published(_t(spark, root, "playlist_details"))


def playlist_summary_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return listings.playlist_summary_per_channel(_t(spark, root, "playlist_details"))


def order_listing_pages_by_token(spark: SparkSession, root: str) -> DataFrame:
    return listings.order_listing_pages_by_token(_t(spark, root, "api_pages"))


def new_videos_since_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return listings.new_videos_since_warehouse(_t(spark, root, "api_pages"), _t(spark, root, "videos"))


# --- harvest planning -------------------------------------------------------------

def validate_tracked_channels(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on every tracked-channel entry; entries whose id can't be repaired are stored in a quarantine as well."""
    entries = _t(spark, root, "tracked_channels")
    verdicts = harvest.validate_tracked_channels(entries)
    entries.join(verdicts.where("verdict = 'invalid'").select("entry_id"), "entry_id", "left_semi") \
        .write.parquet(new_run_dir(spark, "tracked_channels_quarantine"))
    return verdicts


def plan_channel_requests(spark: SparkSession, root: str) -> DataFrame:
    return harvest.plan_channel_requests(_t(spark, root, "tracked_channels"))


def plan_full_harvest(spark: SparkSession, root: str) -> DataFrame:
    return harvest.plan_full_harvest(_t(spark, root, "tracked_channels"), _t(spark, root, "channel_details"),
                                     _t(spark, root, "playlist_items"), _t(spark, root, "videos"))


def resume_stopped_harvest(spark: SparkSession, root: str) -> DataFrame:
    return harvest.resume_stopped_harvest(_t(spark, root, "api_pages"), _t(spark, root, "harvest_loads"))


# --- comments -------------------------------------------------------------------------

def comment_latest_version(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge all fetched comments into a table of each one's current version, with the loads that fetched it."""
    state = KeyedTable(spark, f"{_folder(spark, 'latest', folder)}/comments_latest", "comment_id", comments.merge_versions,
                       adds="not array_contains(s.loads, n.load_id)")
    state.merge(comments.fetched_versions(_t(spark, root, "video_comments")))
    return state.read().select(*comments.VERSION_COLUMNS, F.size("loads").cast("bigint").alias("fetches"))


def comment_edit_latency(spark: SparkSession, root: str) -> DataFrame:
    return comments.comment_edit_latency(_t(spark, root, "video_comments"), _t(spark, root, "videos"))


def _landed(spark: SparkSession, root: str, entity: str, source: str = "api_pages") -> DataFrame:
    """The rows of an entity in landed pages; their bodies are read once."""
    pages = _t(spark, root, source)
    return EXTRACTORS[entity][0](pages, parsed=_stored(spark, ex.parse_pages(pages, entity), f"{entity}_pages")).rows


def creator_reply_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often and how fast channels answer the comment threads on their videos, from landed pages."""
    return comments.creator_reply_rate(_landed(spark, root, "comments"), _landed(spark, root, "videos"), _landed(spark, root, "replies", "reply_pages"))


def discussion_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Influence of commenters by the replies they draw, from landed comment and reply pages."""
    return discussion.discussion_leaders(discussion.reply_links(_landed(spark, root, "comments"), _landed(spark, root, "replies", "reply_pages")))


def erase_authors(spark: SparkSession, root: str, authors: Sequence[str] | None = None, folder: str | None = None) -> DataFrame:
    """Write the comment table and the raw pages without what `authors` wrote (default: the top commenters), and report every row left.

    `folder` must be new. It then holds the three tables under their names, so that other
    jobs can run on it. The old tables stay; whoever owns them deletes them.
    """
    if authors is None:
        # As many as the report of top commenters has rows.
        authors = [r["author_channel_id"] for r in top_commenters(spark, root).select("author_channel_id").collect()]
    out = _folder(spark, "erased", folder)
    none = F.lit(None).cast("bigint")
    erased = {"video_comments": erasure.erase_from_comments(_t(spark, root, "video_comments"), authors),
              **{name: erasure.erase_from_pages(_t(spark, root, name), authors) for name in ("api_pages", "reply_pages")}}
    report = None
    for name, rows in erased.items():
        rows.write.parquet(f"{out}/{name}.parquet")
        left = spark.read.schema(rows.schema).parquet(f"{out}/{name}.parquet")
        counts = [none.alias("items_removed"), none.alias("items_left")] if name == "video_comments" else ["items_removed", "items_left"]
        part = left.select(F.lit(name).alias("table_name"), "load_id",
                           F.col("comment_id" if name == "video_comments" else "page_id").cast("string").alias("record_id"), *counts)
        report = part if report is None else report.unionByName(part)
    return report


def search_catalogue(spark: SparkSession, root: str, folder: str | None = None, queries: Sequence[str] = SEARCHES, k: int = 10) -> DataFrame:
    """The best matches for each query among all videos, channels and comments; `folder` keeps the word index for later searches."""
    index = search.WordIndex(spark, f"{_folder(spark, 'search', folder)}/words")
    if not index.exists():
        index.build(_stored(spark, search.catalogue_texts(*[_t(spark, root, t) for t in ("videos", "channel_details", "video_comments")]), "texts"))
    return index.search(queries, k)


def edited_comments(spark: SparkSession, root: str) -> DataFrame:
    return comments.edited_comments(_t(spark, root, "video_comments"))


def copied_comments(spark: SparkSession, root: str) -> DataFrame:
    return comments.copied_comments(_t(spark, root, "video_comments"))


def comment_counts_observed_vs_reported(spark: SparkSession, root: str) -> DataFrame:
    return comments.comment_counts_observed_vs_reported(_t(spark, root, "video_comments"), _t(spark, root, "videos"))


def top_commenters(spark: SparkSession, root: str) -> DataFrame:
    return comments.top_commenters(_t(spark, root, "video_comments"))


def comment_display_to_plain(spark: SparkSession, root: str) -> DataFrame:
    return comments.comment_display_to_plain(_t(spark, root, "video_comments"))


def top_comment_terms(spark: SparkSession, root: str) -> DataFrame:
    return comments.top_comment_terms(_t(spark, root, "video_comments"))


def comment_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return comments.comment_hashtags(_t(spark, root, "video_comments"))


def comments_per_day(spark: SparkSession, root: str) -> DataFrame:
    return comments.comments_per_day(_t(spark, root, "video_comments"))


def comment_author_ids(spark: SparkSession, root: str) -> DataFrame:
    return comments.comment_author_ids(_t(spark, root, "video_comments"))


def comment_page_gaps(spark: SparkSession, root: str) -> DataFrame:
    return comments.comment_page_gaps(_t(spark, root, "video_comments"))


def channel_comment_totals(spark: SparkSession, root: str) -> DataFrame:
    return comments.channel_comment_totals(_t(spark, root, "video_comments"), _t(spark, root, "videos"))


def channel_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    return comments.channel_audience_overlap(_t(spark, root, "video_comments"), _t(spark, root, "videos"))


def channel_comment_response_time(spark: SparkSession, root: str) -> DataFrame:
    return comments.channel_comment_response_time(_t(spark, root, "video_comments"), _t(spark, root, "videos"))


def comment_author_retention(spark: SparkSession, root: str) -> DataFrame:
    return comments.comment_author_retention(_t(spark, root, "video_comments"), _t(spark, root, "videos"))


def approx_distinct_commenters(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_commenters(_t(spark, root, "video_comments"))


def approx_top_commented_videos(spark: SparkSession, root: str) -> DataFrame:
    """The ten videos with the most comment rows, by merged per-partition Misra-Gries summaries."""
    return sketches.heavy_hitters(_t(spark, root, "video_comments"), "videoId")


# --- streams --------------------------------------------------------------------------

def _page_source(root: str) -> str:
    # A glob naming the page file(s); a landing folder works the same way.
    return f"{root.rstrip('/')}/api_page[s].parquet"


def stream_land_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return streams.stream_land_pages(spark, _page_source(root), _folder(spark, "stream_land_pages", folder))


def stream_extract_videos(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return streams.stream_extract_videos(spark, _page_source(root), _folder(spark, "stream_extract_videos", folder))


def stream_comment_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return streams.stream_comment_counts(spark, _page_source(root), _folder(spark, "stream_comment_counts", folder))
