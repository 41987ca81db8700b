"""Tell a text's language by logistic regression on its character n-grams.

Letters are lower-cased and everything else counts as a gap between words, so that
only spelling decides. Runs of one to three characters are hashed into a fixed
number of features, weighted by how few documents of the corpus have them. The
weights are learned one document at a time by the follow-the-regularised-leader
rule, whose elastic-net penalty leaves most of them at zero. A temperature, fitted
on documents kept aside, makes the score a usable probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.llm.texts import blocks

FEATURE_BITS = 14
LONGEST = 3
DOCS_AT_ONCE = 1 << 12
UNKNOWN = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@dataclass
class Grams:
    """The features of some texts: feature[i] occurs count[i] times in text row[i]; sorted by row, then feature."""
    texts: int
    row: np.ndarray
    feature: np.ndarray
    count: np.ndarray
    has_letter: np.ndarray

    def weights(self, rarity: np.ndarray) -> np.ndarray:
        """TF-IDF values, scaled so that each text's vector has length one."""
        value = np.log1p(self.count, dtype=np.float32) * rarity[self.feature]
        return value / np.sqrt(np.bincount(self.row, value ** 2, self.texts))[self.row].astype(np.float32)

    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.row, np.arange(self.texts + 1))


def count_grams(texts: pa.Array) -> Grams:
    """Counts the runs of one to LONGEST characters of each text; null is empty."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    length = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    chars = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(length), dtype=np.uint32), length)
    letter = _letters()[chars]
    # Of a run without letters only its first character stays, as a gap.
    kept = letter.copy()
    kept[1:] |= letter[:-1] & (row[1:] == row[:-1])
    chars, row = (chars * letter)[kept], row[kept]
    code, keys = np.zeros(len(chars), np.uint32), []
    for size in range(1, min(LONGEST, len(chars)) + 1):
        code = code[:len(chars) - size + 1] * np.uint32(0x01000193) + chars[size - 1:] * _FACTORS[size - 1]
        mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        key = (row[:len(code)] << np.uint32(FEATURE_BITS)) | (mixed >> np.uint32(32 - FEATURE_BITS))
        keys.append(key[row[:len(code)] == row[size - 1:]])
    key, count = np.unique(np.concatenate(keys) if keys else code, return_counts=True)
    return Grams(len(length), (key >> np.uint32(FEATURE_BITS)).astype(np.int64), (key & np.uint32((1 << FEATURE_BITS) - 1)).astype(np.int64), count,
                 np.bincount(row[chars > 0], minlength=len(length)) > 0)


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        for start in range(0, block.num_rows, DOCS_AT_ONCE):
            yield block.slice(start, DOCS_AT_ONCE)


def feature_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature over all texts; tasks add up their own documents first."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for group in _groups(batches):
            held += np.bincount(count_grams(group.column("text")).feature, minlength=len(held))
            docs += group.num_rows
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(held[used], docs))], ["feature", "docs"])

    found = texts.select("text").mapInArrow(count, "feature bigint, docs bigint").groupBy("feature").agg(F.sum("docs").alias("docs")).toPandas()
    docs = found.loc[found["feature"] < 0, "docs"].sum()
    held = np.zeros(1 << FEATURE_BITS)
    used = found[found["feature"] >= 0]
    held[used["feature"]] = used["docs"]
    return (np.log((docs + 1) / (held + 1)) + 1).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class Classifier:
    """Sparse weights (features x languages) with what turns scores into probabilities."""
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def log_odds(self, feature: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Texts x languages; text i has the features bounds[i]:bounds[i + 1], at least one."""
        return np.add.reduceat(value[:, None] * self.weights[feature], bounds[:-1], axis=0) + self.bias

    def probability(self, *features: np.ndarray) -> np.ndarray:
        return _softmax(self.log_odds(*features) / self.temperature)


def fit(features: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, languages: list[str], passes: int = 2,
        rate: float = 0.5, l1: float = 0.02, l2: float = 0.1) -> Classifier:
    """Learns texts of languages y by follow-the-regularised-leader steps with an elastic-net penalty."""
    shape = ((1 << FEATURE_BITS) + 1, len(languages))
    gradients, squares, weights = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    penalty = np.full((shape[0], 1), l1)
    penalty[-1] = 0  # the last row is the bias
    features, values = [np.append(f, shape[0] - 1) for f in features], [np.append(v, 1.0) for v in values]
    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(passes):
        for i in order.permutation(len(y)):
            at, v = features[i], values[i]
            slope = _softmax(v @ weights[at])
            slope[y[i]] -= 1
            g = v[:, None] * slope
            grown = squares[at] + g ** 2
            z = gradients[at] + g - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights[at]
            gradients[at], squares[at] = z, grown
            weights[at] = np.where(np.abs(z) <= penalty[at], 0, (np.sign(z) * penalty[at] - z) / ((1 + np.sqrt(grown)) / rate + l2))
    return Classifier(languages, weights[:-1].astype(np.float32), weights[-1].astype(np.float32))


def calibrate(model: Classifier, features: list[np.ndarray], values: list[np.ndarray], y: np.ndarray) -> None:
    """Sets the temperature under which texts that weren't learned from are likeliest.

    One more text counts as wrong for each language, so that a model without errors isn't taken as certain.
    """
    if not len(y):
        return
    odds = model.log_odds(np.concatenate(features), np.concatenate(values), np.cumsum([0, *map(len, features)]))
    share = np.full(odds.shape, 1 / (len(y) + len(model.languages)))
    share[np.arange(len(y)), y] += 1 - share.sum(1)
    tried = np.geomspace(0.05, 20, 200)
    model.temperature = float(min(tried, key=lambda t: -(share * np.log(_softmax(odds / t) + 1e-30)).sum()))


def _sample(docs: DataFrame, examples: int, most_languages: int) -> DataFrame:
    """Text and language of about `examples` documents with an id, as many of each language as its share allows.

    A document is chosen by a hash of its id alone, so no language's documents are gathered to choose from.
    """
    named = docs.where("lang is not null and text is not null and id is not null")
    found = named.groupBy("lang").count().orderBy(F.col("count").desc(), "lang").limit(most_languages).collect()
    if not found:
        return named.select("text", "lang")
    share = examples / len(found)
    rates = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], share / r["count"])])
    return named.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < rates[F.col("lang")] * (1 << 30)).dropDuplicates(["id"]).select("text", "lang")


def train(docs: DataFrame, examples: int = 6000, most_languages: int = 200) -> tuple[np.ndarray, Classifier | None]:
    """Feature weights from all of `docs` (id, text, lang) and a classifier from at most about `examples` of them."""
    rarity = feature_rarity(docs)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            grams = count_grams(group.column("text"))
            value, bounds = grams.weights(rarity), grams.bounds()
            spans = list(zip(bounds.tolist(), bounds[1:].tolist()))
            out = pa.RecordBatch.from_arrays([group.column("lang"), pa.array([grams.feature[a:b].tobytes() for a, b in spans], pa.binary()),
                                              pa.array([value[a:b].tobytes() for a, b in spans], pa.binary())], ["lang", "features", "values"])
            yield out.filter(pa.array(grams.has_letter))

    rows = _sample(docs, examples, most_languages).mapInArrow(weigh, "lang string, features binary, values binary").toPandas()
    if rows.empty:
        return rarity, None
    rows = rows.sort_values(["lang", "features", "values"], ignore_index=True)
    y, languages = pd.factorize(rows["lang"])
    features = [np.frombuffer(x, np.int64) for x in rows["features"]]
    values = [np.frombuffer(x, np.float32) for x in rows["values"]]
    aside = 4  # of five texts, the last sets the temperature
    model = fit(*[[x for i, x in enumerate(column) if i % 5 != aside] for column in (features, values)], y[np.arange(len(y)) % 5 != aside], list(languages))
    calibrate(model, features[aside::5], values[aside::5], y[aside::5])
    return rarity, model


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       folds: int = 4, held_out_fold: int = 2, examples: int = 6000) -> DataFrame:
    """One row per document: id, held_out, lang_pred and score, the probability of that language.

    Documents teach or are held out by crc32 of their id as text, modulo `folds`; one
    without id teaches. The n-grams' weights come from all teaching texts, those of the
    classifier from about `examples` labelled ones with an id, evenly by language (the 200
    most frequent at most). Only the text decides a prediction. A text that is null or has
    no letter gets "und" and score 0, as does every text if none is labelled. Repeated
    rows are answered each; an empty table gives no rows.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == held_out_fold, F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = docs.sparkSession.sparkContext.broadcast(train(rows.where("not held_out").drop("held_out"), examples))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, model = known.value
        for group in _groups(batches):
            language, score = np.full(group.num_rows, UNKNOWN, object), np.zeros(group.num_rows)
            grams = count_grams(group.column("text"))
            if model and grams.has_letter.any():
                # Texts without a letter have no features and add no bounds of their own.
                found, bounds = grams.has_letter, np.unique(grams.bounds())
                p = model.probability(grams.feature, grams.weights(rarity), bounds).astype(np.float64)
                language[found], score[found] = np.array(model.languages, object)[p.argmax(1)], np.clip(p.max(1), 0, 1)
            yield pa.RecordBatch.from_arrays([group.column("id"), group.column("held_out"), pa.array(language, pa.string()), pa.array(score)],
                                             ["id", "held_out", "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.drop("lang").mapInArrow(predict, f"id {id_type}, held_out boolean, lang_pred string, score double").withColumnRenamed("id", id_col)
