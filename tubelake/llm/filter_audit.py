"""Count what each filter removes under every order in which the filters can run.

A document is known by the set of filters it fails. Under all orders that begin the
same way, such a set is removed at the same step, and in lexicographic order these
orders stand side by side. So each set adds its documents where such a run of orders
begins and takes them off where it ends; running sums over the ranks then give every
order's counts. The work per document is one grouped count.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubelake.runtime import shared_dir

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("docs", "good", "toxic")


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails.

    A: under 200 words. B: less than half of the words are distinct. C: over 3 % of the
    characters are capitals A-Z. D: holds one of # $ % & * |.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    symbols = F.length(text) > F.length(F.translate(text, "#$%&*|", ""))
    tests = [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words), 100 * capitals > 3 * F.length(text), symbols]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(tests)), F.lit(0))


def removal_intervals() -> list[tuple[int, int, int, int]]:
    """(failed, step, first, after): documents failing the filters `failed` go at `step` in the orders of these ranks."""
    out = []
    for step in range(1, len(FILTERS) + 1):
        below = factorial(len(FILTERS) - step)  # orders that share their first `step` filters
        for place, start in enumerate(permutations(range(len(FILTERS)), step)):
            before, bit = sum(1 << f for f in start[:-1]), 1 << start[-1]
            out += [(failed, step, place * below, (place + 1) * below) for failed in range(1 << len(FILTERS))
                    if failed & bit and not failed & before]
    return out


def count_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents, good ones and toxic ones by part and set of failed filters: at most 32 rows a part.

    Only an id, a digest and a few bits of each document are shuffled. Copies of a text
    fail filter E unless they have its smallest id. They are counted as if all did;
    then the first ones, found by one join on digest and id, are moved.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    facts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), text_failures(text).alias("failed"))
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    # Rows without an id match no label, and would all go to one task.
    named = facts.where("id is not null").join(known, "id", "left").fillna(0, ["good", "toxic"])
    unnamed = facts.where("id is null").withColumn("good", F.lit(0)).withColumn("toxic", F.lit(0))
    rows = named.unionByName(unnamed).checkpoint()
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id"))
    stays = rows.where("id is not null").join(firsts, ["digest", "id"], "left_semi").unionByName(rows.where("id is null"), allowMissingColumns=True)
    last = 1 << FILTERS.index("E")

    def counted(rows: DataFrame, sign: int, failed: Column) -> DataFrame:
        return rows.groupBy("part", failed.alias("failed")).agg(F.lit(sign) * F.count("*"), sign * F.sum("good"), sign * F.sum("toxic")) \
            .toDF("part", "failed", *COUNTS)

    parts = [counted(rows, 1, F.col("failed") + last), counted(stays, -1, F.col("failed") + last), counted(stays, 1, F.col("failed"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS]) \
        .where("docs > 0")


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """One row per part, filter order and step, with what the step's filter does there.

    kept: documents left after the step; removed: taken out by it; redundant: failing it
    but gone before; unique_fails: failing no other filter; good_lost and toxic_lost:
    removed ones labelled so; shapley: its removals summed over all orders.

    A null text is empty. A null part is the empty string. A document without an id has no
    label and is no copy; rows with equal text and id are not copies of each other. Of
    repeated labels the larger values count. An empty table gives no rows.
    """
    spark = docs.sparkSession
    failures = count_failures(docs, labels, id_col, text_col, part_col).checkpoint()
    bits = {f: F.col("failed").bitwiseAND(1 << i) > 0 for i, f in enumerate(FILTERS)}
    totals = failures.groupBy("part").agg(
        F.sum("docs").alias("total"),
        F.array(*[F.sum(F.when(bits[f], F.col("docs")).otherwise(0)) for f in FILTERS]).alias("fails"),
        F.array(*[F.sum(F.when(F.col("failed") == 1 << i, F.col("docs")).otherwise(0)) for i in range(len(FILTERS))]).alias("only"))

    intervals = spark.createDataFrame(removal_intervals(), "failed int, step int, first int, after int")
    ends = failures.join(F.broadcast(intervals), "failed").select("part", "step", F.explode(F.array(
        F.struct(F.col("first").alias("rank"), *COUNTS), F.struct(F.col("after").alias("rank"), *[(-F.col(c)).alias(c) for c in COUNTS]))).alias("end")) \
        .select("part", "step", "end.*")
    grid = totals.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")) \
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(factorial(len(FILTERS)) - 1))).alias("rank"), *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    changes = grid.unionByName(ends).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS])
    along = Window.partitionBy("part", "step").orderBy("rank")
    removed = changes.select("part", "step", "rank", *[F.sum(c).over(along).alias(c) for c in COUNTS])

    orders = spark.createDataFrame([(rank, "".join(order)) for rank, order in enumerate(permutations(FILTERS))], "rank int, filter_order string")
    steps = removed.join(F.broadcast(orders), "rank").join(totals, "part") \
        .withColumn("_filter", F.instr(F.lit(FILTERS), F.substring("filter_order", F.col("step"), F.lit(1))))
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("docs").over(so_far)).alias("kept"), F.col("docs").alias("removed"),
        (F.element_at("fails", F.col("_filter")) - F.col("docs")).alias("redundant"), F.element_at("only", F.col("_filter")).alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "_filter")).alias("shapley"))
