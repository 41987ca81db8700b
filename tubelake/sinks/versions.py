"""Tables that last in a folder and change in whole steps.

A table is split by one column: by load, or by hash bucket of a key. A write puts the
files of the splits it replaces beside the old ones; then one line in the folder
`versions` names the current files of every split. Readers follow the newest line, so
they see a write whole or not at all, and a write that stopped half-way changes nothing.
Old files stay, for readers that still use them. One job at a time writes to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class VersionedTable:
    """A Parquet table in `folder`, replaced split by split.

    `base` names an existing Parquet table that holds the rows of all splits not yet
    written here; it is only read. `schema` is needed until the first write or base.
    """

    def __init__(self, spark: SparkSession, folder: str, split: str = "load_id", base: str | None = None, schema: StructType | None = None):
        self.spark, self.split = spark, split
        self.data, self.log = f"{folder.rstrip('/')}/data", f"{folder.rstrip('/')}/versions"
        self._start = {"version": 0, "base": base, "schema": schema.json() if schema else None, "runs": {}}

    def state(self) -> dict:
        """The newest version: its number and, by split, the run that wrote the files (null: the split is empty)."""
        try:
            lines = self.spark.read.text(self.log)
        except AnalysisException:  # nothing was written yet
            return self._start
        versions = [json.loads(r["value"]) for r in lines.orderBy(F.get_json_object("value", "$.version").cast("long").desc()).limit(1).collect()]
        return versions[0] if versions else self._start

    def exists(self) -> bool:
        return self.state()["version"] > 0

    def replace(self, rows: DataFrame, splits: Iterable[int] = (), sort: Sequence[str] = (), grouped: bool = False) -> None:
        """Makes `rows` the whole content of the splits they belong to; of `splits`, those without rows become empty.

        With `sort`, files are sorted by these columns, so that filters on them skip parts of a file.
        `grouped` rows come from files kept by split, and are written without a shuffle.
        """
        state, run = self.state(), uuid.uuid4().hex
        placed = rows.withColumn("run", F.lit(run))
        if not grouped:
            placed = placed.hint("rebalance", self.split)
        if sort:
            placed = placed.sortWithinPartitions(self.split, "run", *sort)
        placed.write.mode("append").partitionBy(self.split, "run").parquet(self.data)
        runs = {str(s): None for s in splits} | dict.fromkeys(self._written(run), run)
        schema = state["schema"] or rows.schema.json()
        self._commit(state | {"version": state["version"] + 1, "schema": schema, "runs": state["runs"] | runs})

    def _written(self, run: str) -> set[str]:
        """The splits that a run has written, by the names of its files; no rows are read."""
        try:
            files = self.spark.read.schema("run string").parquet(f"{self.data}/{self.split}=*/run={run}")
        except AnalysisException:  # there were no rows
            return set()
        return {f.split(f"/{self.split}=")[-1].split("/")[0] for f in files.inputFiles()}

    def _commit(self, state: dict) -> None:
        # A single file, which appears when it is complete.
        self.spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.mode("append").text(self.log)

    def read(self, splits: Iterable[int] | None = None) -> DataFrame:
        """The current rows, or those of some splits; only their files are opened."""
        state = self.state()
        wanted = None if splits is None else {str(s) for s in splits}
        runs = {s: run for s, run in state["runs"].items() if wanted is None or s in wanted}
        paths = [f"{self.data}/{self.split}={s}/run={run}" for s, run in runs.items() if run]
        base = self.spark.read.parquet(state["base"]) if state["base"] else None
        schema = StructType.fromJson(json.loads(state["schema"])) if state["schema"] else base.schema
        if paths:
            own = self.spark.read.schema(schema).option("basePath", self.data).parquet(*paths).select(*schema.names)
        else:
            own = self.spark.createDataFrame([], schema)
        if base is None:
            return own
        rest = base.where(~F.col(self.split).isin([int(s) for s in state["runs"]])) if state["runs"] else base
        if wanted is not None:
            rest = rest.where(F.col(self.split).isin([int(s) for s in wanted]))
        return rest.select(*schema.names).unionByName(own) if paths else rest.select(*schema.names)


class KeyedTable:
    """A lasting table with one row per key, kept in hash buckets; a merge rewrites only buckets that change.

    `combine` reduces stored and new rows together to one row per key. `adds` is a
    condition that tells whether a new row `n` changes the stored row `s` of its key,
    whose columns are null if there is none.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, combine: Callable[[DataFrame], DataFrame], adds: str, buckets: int = 64):
        self.table = VersionedTable(spark, folder, "bucket")
        self.key, self.combine, self.adds, self.buckets = key, combine, adds, buckets

    def exists(self) -> bool:
        return self.table.exists()

    def merge(self, rows: DataFrame) -> list[int]:
        """Merges rows and returns the buckets that were rewritten. `rows` are read more than once."""
        new = self._bucketed(rows)
        if not self.table.exists():
            self.table.replace(self._bucketed(self.combine(rows)))
            return list(range(self.buckets))
        stored = self.table.read()
        known = stored.withColumn("_known", F.lit(True)).alias("s")
        changed = new.alias("n").join(known, F.col(f"n.{self.key}") == F.col(f"s.{self.key}"), "left").where(F.expr(f"s._known is null or ({self.adds})"))
        touched = sorted(r[0] for r in changed.select("n.bucket").distinct().collect())
        if touched:
            both = self.table.read(touched).unionByName(new.where(F.col("bucket").isin(touched)))
            self.table.replace(self._bucketed(self.combine(both.drop("bucket"))))
        return touched

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")
