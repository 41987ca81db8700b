"""Quality rules: boosted trees over document statistics decide which documents to keep.

Statistics of whole texts are computed a block of documents at a time. The
trees learn from labelled documents, under monotonic constraints that keep
them from rewarding more symbols, repeats or shouting. Two plain rules stand
before them: very short texts and texts made of repeated phrases fail.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.llm.boosting import Forest, train
from tubelake.llm.texts import Texts, blocks, mix, repeats, row_of, row_sums, span_hash

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_LABELS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "distinct_share",
            "capital_share", "digit_share", "mark_share", "line_words", "doubled_share")
# The score never rises with these.
FALLING = ("symbol_share", "dup_line_share", "repeat_share", "capital_share", "doubled_share")


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _bytes("#*$%&|<>")
_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes("0123456789")
_MARKS = _bytes("!?.,;:-()[]{}\"'/\\_=+@~^`")
_NEWLINE = _bytes("\n")
_FOLLOWS = np.array([b & 0xC0 == 0x80 for b in range(256)])  # bytes of a character after its first


def statistics(texts: Texts) -> dict[str, np.ndarray]:
    """COUNTS and FEATURES of each document of a block."""
    def count(table: np.ndarray) -> np.ndarray:
        return row_sums(table[texts.data], texts.bounds)

    prefix = texts.prefix()
    starts, ends, first = texts.words()
    n, row, hashes = np.diff(first), row_of(first), span_hash(prefix, starts, ends)
    spaces = row_sums(~np.isin(texts.data, (0x20, *range(0x09, 0x0E))), texts.bounds)
    out = {"n_words": n, "word_chars": spaces - count(_FOLLOWS), "n_symbols": count(_SYMBOLS)}

    line_starts, line_ends, line_first = texts.words(_NEWLINE)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = mix(span_hash(prefix, line_starts, line_ends) + row_of(line_first).astype(np.uint64))
    later = np.zeros(len(lines), bool)
    later[worded] = repeats(lines[worded])[1]
    out["n_dup_lines"] = row_sums(later, line_first)

    # A window's hash is a sum over its words, each weighted by its place.
    inside = np.flatnonzero(np.arange(len(row)) + WINDOW <= first[row + 1]) if len(row) else np.zeros(0, np.int64)
    keys = row[inside].astype(np.uint64)
    for k in range(WINDOW):
        keys = mix(keys * np.uint64(31) + hashes[inside + k])
    change = np.zeros(len(row) + 1, np.int64)
    found = inside[repeats(keys)[0]]
    np.add.at(change, found, 1)
    np.add.at(change, found + WINDOW, -1)
    out["n_repeat_words"] = row_sums(np.cumsum(change[:-1]) > 0, first)

    again = row_sums(repeats(mix(hashes + row.astype(np.uint64)))[1], first)
    doubled = np.zeros(len(row), bool)
    doubled[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    n_lines = row_sums(worded, line_first)
    words, chars, size = np.maximum(n, 1), np.maximum(out["word_chars"], 1), np.maximum(np.diff(texts.bounds), 1)
    return out | {
        "log_words": np.log1p(n), "word_length": out["word_chars"] / words, "symbol_share": out["n_symbols"] / chars,
        "dup_line_share": out["n_dup_lines"] / np.maximum(n_lines, 1), "repeat_share": out["n_repeat_words"] / words,
        "distinct_share": 1 - again / words, "capital_share": count(_CAPITALS) / size, "digit_share": count(_DIGITS) / size,
        "mark_share": count(_MARKS) / size, "line_words": n / np.maximum(n_lines, 1),
        "doubled_share": row_sums(doubled, first) / words}


def _matrix(found: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([found[f].astype(np.float64) for f in FEATURES], axis=1)


def train_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample: int = SAMPLE_LABELS) -> Forest:
    """Learns from at most `sample` labelled documents, chosen by a hash of their id.

    Rows without id or label are left out. Without labels every document gets the same score.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            x = _matrix(statistics(Texts(block.column("text"))))
            yield pa.RecordBatch.from_arrays([*map(pa.array, x.T), block.column("label")], [*FEATURES, "label"])

    chosen = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label")).dropna() \
        .orderBy(F.xxhash64("_id"), "_id", "label").limit(sample)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text")) \
        .join(F.broadcast(chosen), "_id").select("text", "label") \
        .mapInArrow(run, ", ".join(f"{c} double" for c in (*FEATURES, "label"))).toPandas()
    rows = rows.sort_values([*FEATURES, "label"])  # the order of tasks makes no difference
    return train(rows[list(FEATURES)].to_numpy(), rows["label"].to_numpy(), {FEATURES.index(f): -1 for f in FALLING})


def _verdicts(model: Forest, block: pa.RecordBatch, text_col: str, cutoff: float) -> dict[str, np.ndarray]:
    found = statistics(Texts(block.column(text_col)))
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
    score = model.probability(_matrix(found))
    return {c: found[c].astype(np.int64) for c in COUNTS} | {"base_failed": failed, "score": score, "kept": ~failed & (score >= cutoff)}


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    cutoff: float = 0.5) -> DataFrame:
    """One row per document: id, COUNTS, base_failed, score (probability of good quality) and kept.

    A null or empty text has no words and fails. Repeated rows get equal verdicts. Other columns are not read.
    """
    model = train_rules(docs, labels, id_col, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            out = _verdicts(model, block, "text", cutoff)
            yield pa.RecordBatch.from_arrays([block.column("id"), *map(pa.array, out.values())], ["id", *out])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .mapInArrow(run, f"id {id_type}, " + ", ".join(f"{c} bigint" for c in COUNTS)
                    + ", base_failed boolean, score double, kept boolean").withColumnRenamed("id", id_col)


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        cutoff: float = 0.5) -> DataFrame:
    """The documents that pass, all columns kept; decided in place, so that no text is shuffled."""
    model = train_rules(docs, labels, id_col, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_col):
            yield block.filter(pa.array(_verdicts(model, block, text_col, cutoff)["kept"]))

    return docs.mapInArrow(run, docs.schema)
