"""Vector codes, language identification and the filter audit, on small made-up rows, odd ones included."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tubelake.llm import filter_audit, language_id, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string, error string, _id int"


@pytest.mark.parametrize("high", [2, 300, 5_000_000, 200_000_000])
def test_nearest_entry_equals_full_search(high):
    r = np.random.default_rng(high)
    parts, entries = r.integers(-high, high, (1100, 16)), r.integers(-high, high, (200, 16))
    entries[7], parts[:5] = entries[3], entries[3]
    index, distance = vector_codes.nearest(parts, entries)
    every = ((parts[:, None] - entries[None]) ** 2).sum(2)
    assert (index == every.argmin(1)).all() and (distance == every.min(1)).all()


def _plain_codes(rows, parts=4, entries=256, rounds=4):
    rows = sorted((x for x in rows if x[1] is not None and all(v is not None and math.isfinite(v) for v in x[1])), key=lambda x: x[0])
    vectors = np.array([[math.floor(1024 * v) for v in x[1]] for x in rows])
    cut = np.split(vectors, parts, axis=1)
    books = [part[:entries].copy() for part in cut]

    def assign(p):
        every = ((cut[p][:, None] - books[p][None]) ** 2).sum(2)
        return every.argmin(1), every.min(1)
    for _ in range(rounds):
        for p in range(parts):
            chosen, _ = assign(p)
            for e in set(chosen.tolist()):
                books[p][e] = cut[p][chosen == e].sum(0) // (chosen == e).sum()
    found = [assign(p) for p in range(parts)]
    errors = sum(f[1] for f in found).tolist()
    by_label = Counter()
    for row, error in zip(rows, errors):
        by_label[row[2]] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    return Counter((row[0], "".join(f"{f[0][i]:02x}" for f in found), error, by_label[row[2]], digest) for i, (row, error) in enumerate(zip(rows, errors)))


def test_vector_codes_equal_plain_version(spark):
    r = np.random.default_rng(5)
    rows = [(i, r.normal(0, 0.2, 16).tolist(), None if i % 5 == 0 else i % 3) for i in range(400)]
    rows[40:60] = [(i, rows[7][1], 1) for i in range(40, 60)]
    rows += [(400, None, 1), (401, [float("nan")] * 16, 1), (402, [None] * 16, 1), (403, [float("inf")] * 16, None), rows[399]]
    df = spark.createDataFrame([(*x, "x", "y", 1) for x in rows], VECTORS)
    out = vector_codes.encode_vectors(df.repartition(5))
    assert out.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert Counter(map(tuple, out.collect())) == _plain_codes(rows)


def test_labels_beyond_the_broadcast_limit_keep_their_totals(spark, monkeypatch):
    rows = [(i, [i % 7 / 8] * 4, None if i % 3 else i % 11) for i in range(300)]
    df = spark.createDataFrame([(*x, "x", "y", 1) for x in rows], VECTORS)
    few = Counter(map(tuple, vector_codes.encode_vectors(df).collect()))
    monkeypatch.setattr(vector_codes, "FEW_LABELS", 0)
    assert Counter(map(tuple, vector_codes.encode_vectors(df).collect())) == few


def test_vector_codes_of_odd_tables(spark):
    assert vector_codes.encode_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    # Lengths that don't divide, a vector of another length, a missing id and a very large component.
    rows = [(1, [0.5] * 6, 1), (2, [0.5] * 5, 1), (None, [1e30, *[0.0] * 5], None), (3, [], 1)]
    out = vector_codes.encode_vectors(spark.createDataFrame([(*x, "x", "y", 1) for x in rows], VECTORS)).collect()
    assert {x["vec_id"]: x["error"] for x in out} == {1: 0, None: 0}


DOCS = "doc_id long, text string, lang string, source string, id string, score string, part string, failed string"
SPELLING = {"aa": "the then other with", "bb": "ñandú año niño señor", "cc": "über schön straße für"}


def _written(lang, r):
    return " ".join(r.choice(SPELLING[lang].split()) for _ in range(r.randint(4, 30))).capitalize() + f" {r.randint(0, 99)}."


def test_languages_are_told_by_text_alone(spark):
    r = random.Random(2)
    rows = [(i, _written(lang := r.choice(sorted(SPELLING)), r), lang) for i in range(300)]
    rows += [(300, None, "aa"), (301, "", "aa"), (302, "12 + 34", "bb"), (None, "the other", None), (303, "über " * 60_000, None), rows[0]]
    df = spark.createDataFrame([(*x, "s", "i", "x", "p", "f") for x in rows], DOCS)
    out = language_id.identify_languages(df)
    assert out.columns == ["doc_id", "held_out", "lang_pred", "score"]
    got = out.collect()
    assert len(got) == len(rows)
    by_id = {x["doc_id"]: x for x in got}
    assert [by_id[i]["lang_pred"] for i in (300, 301, 302, None, 303)] == ["und", "und", "und", "aa", "cc"]
    held = [x for x in rows[:300] if by_id[x[0]]["held_out"]]
    assert len(held) > 40 and all(by_id[i]["lang_pred"] == lang for i, _, lang in held)
    assert all(0 <= x["score"] <= 1 for x in got)
    # A prediction changes with neither the partitioning nor the labels of held-out documents.
    held_ids = [x[0] for x in held]
    other = df.withColumn("lang", F.when(F.col("doc_id").isin(held_ids), "zz").otherwise(F.col("lang"))).repartition(7)
    again = {x["doc_id"]: x["lang_pred"] for x in language_id.identify_languages(other).collect()}
    assert again == {i: x["lang_pred"] for i, x in by_id.items()}


def test_languages_without_labels_or_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert language_id.identify_languages(empty).count() == 0
    bare = spark.createDataFrame([(1, "some text", None, "s", "i", "x", "p", "f")], DOCS)
    assert [x["lang_pred"] for x in language_id.identify_languages(bare).collect()] == ["und"]


def test_grams_of_a_text_ignore_its_neighbours():
    alone, both = language_id.count_grams(pa.array(["- über"])), language_id.count_grams(pa.array(["abc", "- über"]))
    assert (both.feature[both.row == 1] == alone.feature).all() and (both.count[both.row == 1] == alone.count).all()


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _failed(doc_id, text, smallest):
    words = WORD.findall(text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
             "D": bool(set(text) & set("#$%&*|")), "E": doc_id is not None and doc_id > smallest[text]}
    return {f for f, failed in tests.items() if failed}


def _plain_audit(rows, good, toxic):
    """Runs the filters one after the other, in all orders."""
    smallest, parts = {}, defaultdict(list)
    for doc_id, text, _ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(smallest.get(text or "", doc_id), doc_id)
    for doc_id, text, lang in rows:
        parts[lang or ""].append((_failed(doc_id, text or "", smallest), doc_id in good, doc_id in toxic))
    out = {}
    for part, docs in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(f in d[0] for d in docs) - len(gone), sum(d[0] == {f} for d in docs),
                                                   sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (name, order, step), counts in out.items():
            if name == part:
                counts.append(shapley[order[step - 1]])
    return {(*key, *counts) for key, counts in out.items()}


def test_filter_audit_equals_running_the_filters(spark):
    r = random.Random(8)
    words = ["the", "Thing", "of", "é", "100%", "UP", "then", *[f"w{i}" for i in range(150)]]
    texts = [" ".join(r.choice(words[:r.choice([6, 150])]) for _ in range(r.choice([3, 190, 200, 260]))) for _ in range(60)]
    rows = [(i, r.choice(texts), r.choice(["en", "de", None])) for i in range(150)]
    rows += [(500, None, "en"), (501, "", ""), (502, " \n", "xx"), (None, texts[0], "en"), (None, None, None), rows[0], rows[0], (503, "a b\x0b" * 70_000, "xx")]
    labels = [(i, i % 2, i % 3 == 0) for i in range(100)] + [(None, 1, True), (7, None, None), (8, 1, True)]
    df = spark.createDataFrame([(*x, "s", "i", "x", "p", "f") for x in rows], DOCS)
    out = filter_audit.audit_filters(df, spark.createDataFrame([(i, q, None if t is None else int(t)) for i, q, t in labels], "doc_id long, quality int, toxic int"))
    got = [tuple(x) for x in out.collect()]
    good, toxic = ({x[0] for x in labels if x[0] is not None and x[k]} for k in (1, 2))
    assert len(got) == len(set(got)) and set(got) == _plain_audit(rows, good, toxic)


def test_filter_audit_of_an_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0
