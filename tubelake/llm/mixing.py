"""Mix sources to target weights by hash thresholds, without sorting documents.

Each source gets a share of the token budget by its weight, at most
`max_repeats` times its own size. Whole copies come first; the rest of a
target is the set of documents whose hash lies below the source's threshold.
The threshold comes from a histogram of tokens by source and hash bucket: the
buckets below the budget are taken whole and only the boundary bucket is
divided again, so thresholds for growing budgets are nested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubelake.llm.columns import set_apart
from tubelake.runtime import shared_dir

BUCKET_BITS = 12
LEVELS = 3
BROADCAST_SOURCES = 1_000_000


def word_count(text: Column) -> Column:
    """Number of words, runs of other characters than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Target tokens per source, from (source, source_size).

    Sources in code point order, null last, take `weights` in turn. A target
    above `max_repeats` times its source's size stops there and the excess is
    shared anew by weight. That is one level for all: target = min(limit, level * weight),
    found by adding up sources in the order of limit / weight. The table has one
    row per source, so its windows are small however many documents there are.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    ranked = sizes.withColumn("_n", F.row_number().over(order) - 1) \
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                            (F.col("_n") % len(weights) + 1).cast("int"))) \
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
    fill = Window.orderBy(F.col("_limit") / F.col("_weight"), "_n")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(float(share))
             - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    # The level that holds is that of the first source it doesn't fill to its limit.
    found = ranked.withColumn("_level", level) \
        .withColumn("_open", F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"),
                                          F.struct(F.col("_limit") / F.col("_weight"), "_n", "_level")))
                    .over(everything)["_level"])
    return found.select("source", "source_size", F.coalesce(
        F.least(F.col("_limit"), F.col("_open") * F.col("_weight")), F.col("_limit")).alias("target"))


def _boundary(sized: DataFrame, edge: DataFrame, level: int) -> DataFrame:
    """Divides each source's boundary bucket anew: the part in which the rest of the budget ends.

    `edge` has per source the bucket (by its leading hash bits, `_prefix`) and the budget within it, `_left`.
    """
    bits = BUCKET_BITS * level
    wider = F.shiftrightunsigned("_hash", 64 - bits + BUCKET_BITS) if level > 1 else F.lit(0).cast("long")
    rows = sized.select(F.col("source").alias("_source"), "size", wider.alias("_wider"),
                        F.shiftrightunsigned("_hash", 64 - bits).alias("_bucket"))
    if level > 1:
        rows = rows.join(edge, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_wider") == F.col("_prefix")),
                         "left_semi")
    counts = rows.groupBy("_source", "_bucket").agg(F.sum("size").alias("_tokens"))
    so_far = F.sum("_tokens").over(Window.partitionBy("_source").orderBy("_bucket"))
    return counts.withColumn("_before", so_far - F.col("_tokens")) \
        .join(edge.select("source", "_left"), F.col("_source").eqNullSafe(F.col("source"))) \
        .where((F.col("_before") <= F.col("_left")) & (F.col("_before") + F.col("_tokens") > F.col("_left"))) \
        .select("source", F.col("_bucket").alias("_prefix"), (F.col("_left") - F.col("_before")).alias("_left"), "_tokens")


def _hash(id_col: str) -> Column:
    return F.xxhash64(F.lit("mix"), id_col)


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    shared_dir(docs.sparkSession)
    return docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size")) \
        .withColumn("_hash", _hash("_id")).checkpoint()


def _plan(sized: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """How many whole copies each source gives, and which hashes give one more."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, max_repeats) \
        .withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")
                                                                       + F.lit(1e-9))).otherwise(F.lit(0))) \
        .withColumn("_left", F.greatest(F.lit(0.0), F.col("target") - F.col("_whole") * F.col("source_size"))) \
        .checkpoint()
    edge = targets.select("source", "_left")
    for level in range(1, LEVELS + 1):
        edge = _boundary(sized, edge, level).checkpoint()

    last = edge.select(F.col("source").alias("_source"), "_prefix",
                       (F.col("_left") * 2 >= F.col("_tokens")).alias("_include"))
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("_source")), "left") \
        .select(F.col("source").alias("_source"), "source_size", "target", "_whole", "_prefix", "_include")
    return F.broadcast(plan) if targets.count() <= BROADCAST_SOURCES else plan


def _copies() -> Column:
    """Copies of a row that has `_hash` and the plan of its source."""
    place = F.shiftrightunsigned("_hash", 64 - BUCKET_BITS * LEVELS)
    below = (place < F.col("_prefix")) | ((place == F.col("_prefix")) & F.col("_include"))
    return F.col("_whole") + F.coalesce(below, F.lit(False)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                max_repeats: float = 2.0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per document: id, source, size, source_size, target, copies and taken (size times copies).

    `share` is the budget as a part of all tokens. A source's taken tokens miss
    its target by half a document at most, as long as hashes differ in their
    first 36 bits. A null text has size 0; a null source is a source of its own,
    the last. Rows that repeat an id share its hash and are taken or left
    together. Empty input gives no rows. Only the id, source and text columns
    are read. Equal input gives equal output.
    """
    sized = _sized(docs, id_col, text_col, source_col)
    plan = _plan(sized, weights, share, max_repeats)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("copies", _copies()) \
        .select(F.col("_id").alias(id_col), "source", "size", "source_size", "target", "copies",
                (F.col("size") * F.col("copies")).alias("taken"))


def take_documents(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                   max_repeats: float = 2.0, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """The documents that `mix_sources` takes, all columns kept, with `copies`: how often the mix holds each.

    Decided in place from the id and source, so that no text is shuffled. A null text has no
    words, but is taken like any other; a null source is a source of its own. Rows that repeat
    an id are taken together. A column `copies` of the input is replaced. An empty table stays empty.
    """
    plan = _plan(_sized(docs, id_col, text_col, source_col), weights, share, max_repeats) \
        .withColumnsRenamed({"source_size": "_source_size", "target": "_target"})

    def take(docs: DataFrame) -> DataFrame:
        return docs.withColumn("_hash", _hash(id_col)).join(plan, F.col(source_col).eqNullSafe(F.col("_source"))) \
            .select(*docs.columns, _copies().alias("copies")).where("copies > 0")
    return set_apart(docs.drop("copies"), [id_col, source_col], take)
