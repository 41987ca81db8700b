"""Session-level helpers: where jobs write, and how tables are read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables a harvest produces, each stored as `<root>/<name>.parquet`.
TABLES = (
    "harvest_loads",
    "tracked_channels",
    "channel_details",
    "videos",
    "playlist_details",
    "playlist_items",
    "playlist_items_history",
    "video_comments",
    "api_pages",
    "reply_pages",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as `<root>/<name>.parquet` (file or folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    It is `spark.checkpoint.dir` as the cluster names it. Only a local
    session without that setting gets a private folder, so that tests and
    single-machine runs work out of the box.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    folder = tempfile.mkdtemp(prefix="tubelake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
