"""Find credentials, and tell live-looking ones from widely copied examples.

Everything runs as DataFrame expressions. Three exact formats are always
reported. Other long mixed tokens are candidates: how many owners and
repositories hold the same value, over the whole corpus, decides whether one
looks like a credential of its owner or like an example that many copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubelake.runtime import shared_dir

KINDS = ("assign", "access", "hex", "token")
PATTERNS = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    r"()(AKIA[A-Z0-9]+)",
    r"()([0-9a-f]{32,})",
    r"()((?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}(?![A-Za-z0-9_-]))",
)
LEAST_LENGTH = (8, 16, 32, 20)
MAX_OWNERS, MAX_REPOSITORIES = 2, 20


def _matches_of(text: Column, kind: int) -> Column:
    pattern = PATTERNS[kind]
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    rows = F.transform(pairs, lambda pair, i: F.struct(F.lit(kind).alias("kind"), i.alias("place"), F.length(pair["gap"]).alias("gap"),
                                                       pair["found"].alias("found")))
    # What follows the last match comes without one.
    rows = F.filter(rows, lambda m: m["found"].isNotNull())
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast("array<struct<kind:int,place:int,gap:int,found:string>>"))


def _matches(text: Column) -> Column:
    """Array of (kind, place, gap, found) for all matches: `gap` characters lie between one match and the one before."""
    return F.concat(*(_matches_of(text, kind) for kind in range(len(PATTERNS))))


def _listed(kind: Column, values: tuple) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), kind + 1)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", _listed(s["kind"], KINDS), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str = "doc_id", max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """One row per document: id, n_assign, n_access, n_hex, base_sha256, spans, n_live and n_copied.

    The first three and the digest are of the exact formats, as kind:start:end in
    characters, by start and kind. `spans` adds tokens of mixed letters and
    digits that touch none of those and are held by few owners and repositories.
    n_live and n_copied split all values found by that measure. A null text is
    empty; null owners or repositories count as none. Repeated rows give
    repeated rows.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(owner_col).alias("owner"),
                       F.col(repository_col).alias("repository"), F.coalesce(text_col, F.lit("")).alias("text")) \
        .select("row", "id", "owner", "repository", F.explode_outer(_matches(F.col("text"))).alias("m")) \
        .select("row", "id", "owner", "repository", "m.*").repartition("row")
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.length("found")).over(so_far).alias("end")
    spans = rows.select("*", end).withColumn("start", F.col("end") - F.length("found"))
    value = F.when(F.col("kind") == 0, F.regexp_extract("found", PATTERNS[0], 2)).otherwise(F.col("found"))
    mixed = F.col("found").rlike("[0-9]") & F.col("found").rlike("[A-Z]") & F.col("found").rlike("[a-z]")
    valid = (F.length(value) >= _listed(F.col("kind"), LEAST_LENGTH)) & ((F.col("kind") < 3) | mixed)
    spans = spans.withColumn("value", F.when(valid, F.sha2(value, 256)))
    # A token may touch no exact match: neither the furthest end before it nor the nearest start after it.
    exact = F.col("value").isNotNull() & (F.col("kind") < 3)
    before = F.max(F.when(exact, F.col("end"))).over(Window.partitionBy("row").orderBy("start", "kind"))
    after = F.min(F.when(exact, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")))
    clear = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    spans = spans.withColumn("clear", exact | clear) \
        .select("row", "id", "owner", "repository", "kind", "start", "end", F.when(F.col("clear"), F.col("value")).alias("value")).checkpoint()

    found = spans.where("value is not null")
    uses = found.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")) \
        .select("value", ((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)).alias("live"))
    judged = found.join(uses, "value").select("row", "id", "kind", "start", "end", "live") \
        .unionByName(spans.where("value is null").select("row", "id", F.lit(None).cast("int").alias("kind"), "start", "end", F.lit(None).cast("boolean").alias("live")))
    span = F.struct("start", "kind", "end")
    count = lambda condition: F.count(F.when(condition, 1))
    return judged.groupBy("row").agg(
        F.first("id").alias(id_col), *(count(F.col("kind") == k).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.collect_list(F.when(F.col("kind") < 3, span)).alias("exact"),
        F.collect_list(F.when((F.col("kind") < 3) | F.col("live"), span)).alias("every"),
        count(F.col("live")).alias("n_live"), count(~F.col("live")).alias("n_copied")) \
        .select(id_col, "n_assign", "n_access", "n_hex", F.sha2(_joined(F.col("exact")), 256).alias("base_sha256"),
                _joined(F.col("every")).alias("spans"), "n_live", "n_copied")
