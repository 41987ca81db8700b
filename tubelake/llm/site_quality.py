"""Quality and toxicity of documents, with what is known of their site.

A logistic model reads a document's words, word stems and statistics. Sites and
their sections get posterior rates of good documents by hierarchical empirical
Bayes: a section with few documents leans on its site, a site with few on the
rate of all. The rate of its section then weighs in on each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubelake.llm.quality_rules import FEATURES, statistics
from tubelake.llm.texts import LOWER, Texts, blocks, mix, row_of, span_hash
from tubelake.runtime import shared_dir

SAMPLE_LABELS = 10_000
BUCKETS = 1 << 18
STEMS = (4, 6)  # bytes
TELLING = 30.0  # least chi-square statistic of a term's presence against the label

_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, bucket) pairs of words and word stems, by document."""
    starts, ends, first = texts.words(_SEPARATORS)
    prefix, row = texts.prefix(LOWER), row_of(first)
    keys = [span_hash(prefix, starts, ends)]
    for n in STEMS:
        keys.append(mix(span_hash(prefix, starts, np.minimum(starts + n, ends)) + np.uint64(n)))
    bucket = np.concatenate(keys) >> np.uint64(64 - 18)
    pairs = np.unique(np.tile(row, len(keys)).astype(np.uint64) * np.uint64(BUCKETS) + bucket)
    return (pairs // np.uint64(BUCKETS)).astype(np.int64), (pairs % np.uint64(BUCKETS)).astype(np.int64)


def telling_terms(row: np.ndarray, column: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Which buckets stand in good and other documents more unequally than chance explains."""
    with_term = np.bincount(column, minlength=BUCKETS)
    with_good = np.bincount(column, good[row], BUCKETS)
    n, share = len(good), good.mean()
    expected = with_term * share
    spread = with_term * share * (1 - share) * (1 - with_term / n)
    return (with_good - expected) ** 2 > TELLING * np.maximum(spread, 1e-9)


class DocumentModel:
    """Logistic regression over telling terms and standardised text statistics."""

    def __init__(self, terms: list[np.ndarray], stats: np.ndarray, good: np.ndarray, steps: int = 300, rate: float = 0.05,
                 decay: float = 1e-4):
        self.mean, self.spread = stats.mean(axis=0), stats.std(axis=0) + 1e-6
        self.weights, self.dense = np.zeros(BUCKETS), np.zeros(stats.shape[1])
        share = (good.sum() + 1) / (len(good) + 2)
        self.prior = self.bias = float(np.log(share / (1 - share)))
        row, column, x = np.repeat(np.arange(len(terms)), list(map(len, terms))), np.concatenate(terms), self._scaled(stats)
        telling = telling_terms(row, column, good)
        row, column = row[telling[column]], column[telling[column]]
        moments = [np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(x.shape[1]), np.zeros(x.shape[1])]
        for step in range(1, steps + 1):
            score = self.bias + x @ self.dense + np.bincount(row, self.weights[column], len(terms))
            error = (good - 1 / (1 + np.exp(-np.clip(score, -40, 40)))) / len(good)
            for values, gradient, first, second in (
                    (self.weights, np.bincount(column, error[row], BUCKETS) - decay * self.weights, *moments[:2]),
                    (self.dense, x.T @ error - decay * self.dense, *moments[2:])):
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient ** 2 - second)
                values += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
            self.bias += error.sum()

    def _scaled(self, stats: np.ndarray) -> np.ndarray:
        return np.clip((stats - self.mean) / self.spread, -5, 5)

    def log_odds(self, texts: Texts) -> np.ndarray:
        row, column = _terms(texts)
        return self.bias + self._scaled(_matrix(texts)) @ self.dense + np.bincount(row, self.weights[column], texts.rows)


def _matrix(texts: Texts) -> np.ndarray:
    found = statistics(texts)
    return np.stack([found[f].astype(np.float64) for f in FEATURES], axis=1)


def train_model(docs: DataFrame, labels: DataFrame, good: Column, id_col: str = "doc_id", text_col: str = "text",
                sample: int = SAMPLE_LABELS) -> DocumentModel | None:
    """Learns from at most `sample` labelled documents, chosen by a hash of their id; none without labels."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = Texts(block.column("text"))
            row, column = _terms(texts)
            cuts = np.searchsorted(row, np.arange(texts.rows + 1))
            terms = [column[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(terms, pa.binary()), block.column("good"), *map(pa.array, _matrix(texts).T)],
                                             ["id", "terms", "good", *FEATURES])

    id_type = docs.schema[id_col].dataType.simpleString()
    chosen = labels.select(F.col(id_col).alias("id"), good.cast("double").alias("good")).dropna() \
        .orderBy(F.xxhash64("id"), "id", "good").limit(sample)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(F.broadcast(chosen), "id") \
        .mapInArrow(run, f"id {id_type}, terms binary, good double, " + ", ".join(f"{f} double" for f in FEATURES)).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["id", "good", *FEATURES])  # the order of tasks makes no difference
    return DocumentModel([np.frombuffer(t, np.int32) for t in rows["terms"]], rows[list(FEATURES)].to_numpy(), rows["good"].to_numpy())


def _inside(rate: float) -> float:
    """A rate kept away from 0 and 1, where no evidence could move it."""
    return min(max(rate, 1e-6), 1 - 1e-6)


def parent_weight(groups: DataFrame, parent: Column) -> float:
    """How many documents the `parent` rate counts for in the rates of groups with columns good (expected number) and n.

    It comes from how far the groups' rates spread beyond chance, by the method of
    moments: the less, the heavier. It is at least 1.
    """
    rate = F.col("good") / F.col("n")
    found = groups.select(rate.alias("rate"), parent.alias("parent"), "n") \
        .agg(F.sum(F.col("n") * (F.col("rate") - F.col("parent")) ** 2).alias("between"),
             F.sum(F.col("parent") * (1 - F.col("parent"))).alias("chance"),
             F.sum(F.col("n") * F.col("parent") * (1 - F.col("parent"))).alias("within")).first()
    excess = max((found["between"] or 0) - (found["chance"] or 0), 0.0)
    return min(max((found["within"] or 0) / excess - 1, 1.0), 1e6) if excess else 1e6


def shrunk(good: Column, n: Column, parent: Column, weight: float) -> Column:
    """Posterior rate of a group whose prior is the `parent` rate with the weight of so many documents."""
    return (good + weight * parent) / (n + weight)


def site_quality(docs: DataFrame, labels: DataFrame, good: Column, site_col: str = "source", section_col: str = "lang",
                 id_col: str = "doc_id", text_col: str = "text", cutoff: float = 0.5) -> DataFrame:
    """One row per document: id, site, section, evidence, site_rate, section_rate, score and kept.

    `good` is a condition over `labels` that tells good documents. evidence is
    the document's own probability to be good, score the one with its section's
    rate as prior. site_rate and section_rate come from the other documents there. A null site or section is one of its own. Null texts have no
    words. Without labels every score is 0.5, and all stay. Repeated rows give
    repeated rows.
    """
    shared_dir(docs.sparkSession)
    model = train_model(docs, labels, good, id_col, text_col)
    prior = model.prior if model else 0.0

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            odds = model.log_odds(Texts(block.column("text"))) if model else np.zeros(block.num_rows)
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in ("id", "site", "section")), pa.array(odds)], ["id", "site", "section", "odds"])

    types = [docs.schema[c].dataType.simpleString() for c in (id_col, site_col, section_col)]
    scored = docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(section_col).alias("section"),
                         F.col(text_col).cast("binary").alias("text")) \
        .mapInArrow(run, f"id {types[0]}, site {types[1]}, section {types[2]}, odds double") \
        .withColumn("evidence", 1 / (1 + F.exp(-F.col("odds")))).checkpoint()

    sections = scored.groupBy("site", "section").agg(F.sum("evidence").alias("good"), F.count("*").alias("n")).checkpoint()
    good_all, n_all = (x or 0 for x in sections.agg(F.sum("good"), F.sum("n")).first())
    overall = F.lit(_inside(good_all / n_all) if n_all else 0.5)
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    site_weight = parent_weight(sites, overall)
    groups = sections.select(F.col("site").alias("_site"), F.col("section").alias("_section"), "good", "n") \
        .join(sites.select("site", F.col("good").alias("site_good"), F.col("n").alias("site_n")), F.col("_site").eqNullSafe(F.col("site"))).drop("site")
    section_weight = parent_weight(groups, shrunk(F.col("site_good"), F.col("site_n"), overall, site_weight))
    scored = scored.join(groups, F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section")))
    # A document's prior comes from all others, so its own evidence counts once.
    own = F.col("evidence")
    others = F.greatest(F.least((F.lit(good_all) - own) / max(n_all - 1, 1), F.lit(_inside(1.0))), F.lit(_inside(0.0)))
    scored = scored.withColumn("site_rate", shrunk(F.greatest(F.col("site_good") - own, F.lit(0.0)), F.col("site_n") - 1, others, site_weight)) \
        .withColumn("section_rate", shrunk(F.greatest(F.col("good") - own, F.lit(0.0)), F.col("n") - 1, F.col("site_rate"), section_weight))
    # The model learned with the labels' own rate as prior; the section's rate takes its place.
    moved = F.col("odds") - F.lit(prior) + F.log(F.col("section_rate") / (1 - F.col("section_rate")))
    return scored.withColumn("score", 1 / (1 + F.exp(-moved)) if model else F.lit(0.5)) \
        .select(F.col("id").alias(id_col), "site", "section", "evidence", "site_rate", "section_rate", "score",
                (F.col("score") >= cutoff).alias("kept"))
