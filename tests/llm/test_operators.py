"""Training-data operators against plain-Python versions, on small made-up rows with nulls, repeats and empty texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tubelake.llm import (decontamination, language_model, line_dedup, mixing, personal_data, quality_rules, repeated_passages,
                          secrets, simhash, site_quality)
from tubelake.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, id string, kept int"
GOOD = "quality = 1 and toxic = 0"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "x", None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    words = ["the", "of", "Thing", "é", "x1", "and", "then", "##", "more", "words", "here", "zebra", "low"]
    lines = [" ".join(r.choice(words) for _ in range(r.randint(1, 14))) for _ in range(40)]
    out = ["\n".join(r.choice(lines) for _ in range(r.randint(0, 8))) for _ in range(150)]
    return [None, "", " \n\t", "a", *out, out[5], out[5], "ab" * 3000, "the " * 500]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(60)] + [(None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def _operators(docs, labels, benchmark):
    return {
        "personal": lambda: personal_data.personal_data(docs), "passages": lambda: repeated_passages.remove_repeated_passages(docs),
        "rules": lambda: quality_rules.judge_documents(docs, labels), "good": lambda: quality_rules.keep_good_documents(docs, labels),
        "simhash": lambda: simhash.simhash_groups(docs), "unlike": lambda: simhash.drop_near_duplicates(docs),
        "leaks": lambda: decontamination.benchmark_overlaps(docs, benchmark), "clean": lambda: decontamination.drop_contaminated(docs, benchmark),
        "secrets": lambda: secrets.find_secrets(docs), "lines": lambda: line_dedup.drop_repeated_lines(docs, length_col="n_chars"),
        "site": lambda: site_quality.site_quality(docs, labels, F.expr(GOOD)), "scores": lambda: language_model.score_texts(docs),
        "mix": lambda: mixing.mix_sources(docs)}


NAMES = sorted(_operators(None, None, None))
ONE_ROW_EACH = {"personal", "passages", "rules", "simhash", "secrets", "lines", "site", "scores", "mix"}


@pytest.mark.parametrize("name", NAMES)
def test_empty_tables_give_no_rows(spark, labels, name):
    docs, benchmark = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert _operators(docs, labels.where("false"), benchmark)[name]().count() == 0


@pytest.mark.parametrize("name", NAMES)
def test_nulls_repeated_rows_and_clashing_columns(spark, labels, name):
    text = "some words that stand here once and again, with a token = abcdefgh12 and more of them"
    rows = [(1, text, "en", "a", 5, "x", None, 1)] * 2 + [(None, text, None, None, None, None, None, None), (None,) * 8, (2, "", None, "a", 0, "", "", 0)]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(None, None), (1, ""), (2, "one")], "item_id long, text string")
    found = _operators(docs, labels, benchmark)[name]().count()
    assert found == len(rows) if name in ONE_ROW_EACH else found <= len(rows)


HELPERS = ["_hash", "_source", "_prefix", "_row", "_gone", "_removed_id", "_removed_row", "_kept", "_whole", "_include", "row", "node"]


@pytest.mark.parametrize("stage", ["line dedup", "near duplicates", "source mix"])
def test_stages_keep_columns_named_like_their_own(spark, stage):
    rows = [(i, f"text {i} has words of its own, such as {i * 7919}", "en", f"s{i % 2}", 9) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in HELPERS], F.lit(-1).alias("copies"))
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert found.columns == docs.columns
    got = found.collect()
    assert len(got) > 5 and all(r[c] == f"{c} {r['doc_id']}" for r in got for c in HELPERS)


@pytest.mark.parametrize("wide_key", [3, 5000])
def test_repeated_passages_match_a_direct_search(spark, texts, wide_key):
    length, seen, expected = 20, set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = True
            seen.add(data[p:p + length])
        expected[i] = (len(data), int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g))
    found = repeated_passages.remove_repeated_passages(_docs(spark, texts).repartition(5), length, anchor=8, wide_key=wide_key)
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in found.collect()} == expected


def test_repeated_rows_keep_their_passages_and_documents_without_id_stay_apart(spark):
    long, other, third = (" ".join(f"{w}{k}" for k in range(60)) for w in ("word", "other", "third"))
    rows = [(1, long), (1, long), (2, other), (2, third), (None, third), (None, "new words " * 3 + long), (None, other[::-1]), (None, other[::-1])]
    for parts in (1, 8):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        found = repeated_passages.remove_repeated_passages(docs).collect()
        kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found)
        assert kept == sorted([(1, long), (1, long), (2, other), (2, third), (0, ""), (0, "new words " * 3), (0, other[::-1]), (0, "")])


def test_a_passage_of_very_many_documents_fills_no_suffix_array(spark, monkeypatch):
    direct = repeated_passages.earlier_matches

    def checked(data, starts, length):
        alike = np.unique(repeated_passages.suffix_ranks(data, length)[starts], return_counts=True)[1]
        assert alike.max(initial=0) <= 20
        return direct(data, starts, length)

    monkeypatch.setattr(repeated_passages, "earlier_matches", checked)
    shared = " ".join(f"term{k}" for k in range(40))
    # Each document has other words around the passage, so that no whole fragment repeats at its edges.
    docs = _docs(spark, [f"{hashlib.sha256(b'%d' % i).hexdigest()} {shared} {hashlib.md5(b'%d' % i).hexdigest()}" for i in range(200)])
    found = {r["doc_id"]: r["n_removed"] for r in repeated_passages.remove_repeated_passages(docs, wide_key=20).collect()}
    assert found[0] == 0 and all(found[i] >= len(shared) for i in range(1, 200))


def test_simhash_groups_match_all_pairs(spark, texts):
    prints = {}
    for i, text in enumerate(texts):
        words = WORD.findall(_lower(text or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = dict(zip(prints, prints))
    for _ in range(20):
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.simhash_groups(_docs(spark, texts)).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}


@pytest.mark.parametrize("wide_key", [4, 20_000])
def test_near_links_connect_what_all_pairs_connect(spark, wide_key):
    rng = np.random.default_rng(3)
    centres = rng.integers(-2**63, 2**63 - 1, 12)
    values = {int(c) ^ int(np.int64(sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 6), False)))) for c in centres for _ in range(40)}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4, wide_key)
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    expected = {v: v for v in values}
    for _ in range(12):
        for a in values:
            expected[a] = min(expected[b] for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    assert {v: roots.get(v, v) for v in values} == expected


def test_quality_counts_match_a_direct_count(spark, texts, labels):
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(_docs(spark, texts), labels).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][c] for c in quality_rules.COUNTS) == expected
        assert found[i]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_language_model_has_exact_base_scores_and_beats_them(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 6)
    tokens = {i: [*WORD.findall(_lower(t or "")), None] for i, t in enumerate(texts)}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(w for i, t in tokens.items() if not held_out[i] for w in t)
    total, words, base, model = sum(counts.values()), len(counts), 0.0, 0.0
    for r in language_model.score_texts(_docs(spark, texts)).collect():
        own = tokens[r["doc_id"]]
        expected = sum(math.log10((counts[w] + 1) / (total + words + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["held_out"] == held_out[r["doc_id"]] and math.isclose(r["base_score"], expected, rel_tol=1e-9)
        base, model = base + r["base_score"] * r["held_out"], model + r["score"] * r["held_out"]
    assert model > base


def _mean(count):
    """The count that a power of two stands for."""
    low = 1 << (count.bit_length() - 1) if count else 0
    return (low + 2 * low - 1) / 2 if count else 0.0


# The smallest filter has no room for most of the words either.
@pytest.mark.parametrize("bits", [28, 15, 12])
def test_language_model_keeps_every_pair_whatever_the_filter_holds(spark, monkeypatch, bits):
    monkeypatch.setattr(language_model, "FILTER_BITS", bits)
    r = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(r.choice(words[:r.choice([20, 400])]) for _ in range(r.randint(0, 60))) for _ in range(400)]
    tokens = {i: [None, *t.split(), None] for i, t in enumerate(texts)}
    learned = [t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    counts, pairs = Counter(w for t in learned for w in t[1:]), Counter(p for t in learned for p in zip(t, t[1:]))
    total, error, sizes = sum(counts.values()) + len(counts) + 1, [], []
    for row in language_model.score_texts(_docs(spark, texts)).collect():
        own = tokens[row["doc_id"]]
        expected = 0.0
        for before, word in zip(own, own[1:]):
            alone, seen = (_mean(counts[word]) + 1) / total, _mean(counts[before])
            expected += math.log10(0.5 * min(_mean(pairs[before, word]), seen) / seen + 0.5 * alone if seen else alone)
        error.append(abs(row["score"] - expected))
        sizes.append(-expected)
    # The filter takes a few absent pairs for present ones.
    assert sum(error) < 0.03 * sum(sizes)


def test_prose_is_likelier_than_random_letters(spark):
    r = random.Random(9)
    words = ["the", "harbour", "was", "quiet", "and", "old", "boats", "came", "home", "late", "in", "autumn"]
    prose = [" ".join(r.choice(words) for _ in range(30)) for _ in range(300)]
    noise = [" ".join("".join(r.choice("bcdfgxyz") for _ in range(6)) for _ in range(30)) for _ in range(300)]
    # Only held-out documents are noise, so none of its words is known.
    texts = [noise[i] if zlib.crc32(str(i).encode()) % 7 == 2 and i % 2 else prose[i] for i in range(300)]
    found = {x["doc_id"]: x["score"] for x in language_model.score_texts(_docs(spark, texts)).collect()}
    assert max(s for i, s in found.items() if texts[i] == noise[i]) < min(s for i, s in found.items() if texts[i] == prose[i])


def test_exact_personal_data_matches_plain_patterns():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
                r"\+[0-9][\x20().0-9-]+[0-9]")
    r = random.Random(3)
    # Made-up fragments, not anyone's data.
    parts = ["a", "@", ".", "1", "23", "+", "-", " ", "(", ")", "b.c", "_", "5555", "@x.y", "\n", "é", "10.0.0.1", "4111111111111111"]
    for _ in range(20_000):
        text, expected = "".join(r.choice(parts) for _ in range(r.randint(0, 16))), []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                        or kind == 2 and 13 <= len(digits) <= 19 and personal_data.luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                    expected.append((kind, *m.span()))
        assert personal_data.exact_spans(text) == expected


def test_added_personal_data_is_precise_on_unseen_examples():
    model, thresholds = personal_data.train_selector()
    x, y = personal_data._examples(2000, 9)
    chosen = model.probability(x) >= thresholds[x[:, 0].astype(int)]
    assert y[chosen].mean() > 0.97 and chosen[y == 1].mean() > 0.9


def test_dates_years_and_logs_are_not_personal():
    r, selector = random.Random(12), personal_data.train_selector()

    def day():
        return f"{r.randint(1950, 2030)}-{r.randint(1, 12):02}-{r.randint(1, 28):02}"

    def hour():
        return f"{r.randint(0, 23):02}:{r.randint(0, 59):02}"
    # Made-up lines, worded unlike those that the trees learn from.
    lines = {"time": lambda: f"The meeting moved to {day()} {hour()} because of the storm", "years": lambda: "Floods: " + " ".join(str(r.randint(1900, 2030)) for _ in range(4)),
             "log": lambda: f"{day()} {hour()}:{r.randint(0, 59):02} WARN worker {r.randint(1, 99)} restarted", "place": lambda: f"anchored near {r.uniform(10, 80):.4f} {r.uniform(10, 99):.4f} overnight"}
    for name, line in lines.items():
        # Years whose digits happen to pass as a card number are found by the exact format, not added.
        found = [t for t in (line() for _ in range(300)) if personal_data.find_spans(t, *selector)[1]]
        assert len(found) <= 3, (name, found[:3])


@pytest.mark.parametrize("text, numbers", [
    # Made-up numbers.
    ("212-555-1234 646-555-9876", ["212-555-1234", "646-555-9876"]),
    ("call 212-555-1234 24 hours", ["212-555-1234"]),
    ("call (212) 555-1234 (646) 555-9876 now", ["(212) 555-1234", "(646) 555-9876"])])
def test_numbers_next_to_other_numbers_are_found(text, numbers):
    exact, added = personal_data.find_spans(text, *personal_data.train_selector())
    assert exact == [] and [text[a:b] for _, a, b in added] == numbers


def test_exact_secrets_match_plain_patterns(spark):
    r = random.Random(5)
    # Made-up fragments that look like credentials.
    parts = ["password", "TOKEN", "api_key", "secret", "=", ":", " ", '"', "abcd1234", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é", "😀", "\n"]
    texts = [None, *("".join(r.choice(parts) for _ in range(r.randint(0, 14))) for _ in range(800))]
    found = {x["doc_id"]: x for x in secrets.find_secrets(_docs(spark, texts)).collect()}
    assign = r"""((?:password|passwd|secret|token|api_?key|TOKEN))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text or "") if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        joined = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert found[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert set(joined.split(",")) - {""} <= set(found[i]["spans"].split(","))


def test_widely_copied_tokens_are_told_from_live_ones(spark):
    # Made-up tokens.
    copied, own = "Example0Example1Example2", "Zx81Qw92Er73Ty64Ui55Op46"
    rows = [(i, f"use {copied} here", f"owner{i}") for i in range(5)] + [(9, f"key {own}", "owner9")]
    found = {r["doc_id"]: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[9]["spans"] == "token:4:28" and all(found[i]["spans"] == "" and found[i]["n_copied"] == 1 for i in range(5))


def test_the_first_of_similar_lines_stays(spark):
    line = "The committee published its full report on the state of the northern harbour early on Monday morning"
    near, other = line.replace("Monday", "Sunday"), "An entirely different sentence about gardens, tools and the weather in spring"
    docs = _docs(spark, [other, f"{line}\n{other}", f"{near.upper()}\n\nnew words", None, f"  {line}"])
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {0: other, 1: line, 2: "\nnew words", 3: None, 4: ""}


def test_lines_go_from_the_document_that_repeats_them(spark):
    a, b, c, d = "a line about harbours", "some words on gardens", "the price of copper", "weather for tomorrow"
    rows = [(1, a), (None, f"{a}\n{b}"), (None, f"{c}\n{d}"), (None, c), (2, f"{a}\nfirst text"), (2, "second text\nits end"), (3, "twice"), (3, "twice")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == sorted(
        [(1, a), (0, b), (0, f"{c}\n{d}"), (0, ""), (2, "first text"), (2, "second text\nits end"), (3, "twice"), (3, "twice")])


def test_lines_of_many_groups_are_compared_like_those_of_one():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, line_dedup.SMALL_GROUP + 1, 60)
    group = np.repeat(np.arange(60), sizes)
    words = rng.integers(0, 2**63, 40).astype(np.uint64)
    # Few shingles, many of them repeated within a line and shared between groups.
    held = [words[rng.integers(0, 40 if i % 3 else 12, rng.integers(1, 60))] for i in range(len(group))]
    line, shingle = np.repeat(np.arange(len(group)), [len(h) for h in held]), np.concatenate(held)
    sets = [set(h.tolist()) for h in held]
    want = {(a, b) for a in range(len(group)) for b in range(a + 1, len(group))
            if group[a] == group[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    a, b = line_dedup.similar_pairs_of_groups(line, shingle, group, 0.8)
    assert want and set(zip(a.tolist(), b.tolist())) == want


def _band_rows_of(texts):
    return pa.Table.from_batches(line_dedup._band_rows([pa.record_batch([pa.array([t.encode() for t in texts])], ["text"])]))


def test_a_line_in_many_blocks_is_filed_once():
    line = "The harbour was quiet and the old boats came home late in autumn\n"
    found = _band_rows_of([line * 4000] * 6)
    # Once per band for either length of shingles.
    assert sum(map(len, found["lines"].to_pylist())) == 8 * 2 * line_dedup.BANDS


def test_lines_under_one_key_stay_together(monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_ROW", 3)
    rng = np.random.default_rng(8)
    # Even keys are of one kind of shingles, odd ones of the other; the first key has many lines.
    keys, lines = rng.integers(0, 900, 2000).astype(np.uint64), rng.integers(0, 2**63, 300).astype(np.uint64)[rng.integers(0, 300, 2000)]
    keys[:40] = 7
    rows = pa.record_batch([pa.array([0, 0]), pa.array([keys[:900].tobytes(), keys[900:].tobytes()]), pa.array([lines[:900].tobytes(), lines[900:].tobytes()])],
                           ["bucket", "keys", "lines"])
    groups, got = {}, {}
    for key, line in zip(keys.tolist(), lines.tolist()):
        groups.setdefault(key, set()).add(line)
    for row in (r for batch in line_dedup._shared_keys([rows]) for r in batch.to_pylist()):
        assert len(row["lines"]) <= 3
        got.setdefault(row["key"], set()).update(row["lines"])
    assert {(k & 1, frozenset(g)) for k, g in got.items()} == {(k & 1, frozenset(g)) for k, g in groups.items() if len(g) > 1}


def test_short_lines_with_a_changed_letter_or_word_are_similar(spark):
    pairs = [("Copyright 2019 The Harbour Gazette, Ltd. UK", "Copyright 2018 The Harbour Gazette, Ltd. UK"),
             ("Home | News | Sport | Weather | Travel | Contact", "Home | News | Sport | Weather | Travel | Kontact"),
             ("All rights are reserved by the authors of these pages, ask us", "All rights are reserved by the authors of these pages, ask me"),
             ("Sign up for our free letter and get the best stories of the week by mail today", "Sign up for our free letter and get the best stories of the month by mail today")]
    different = "Home | Shop | Music | Recipes | Garden | Imprint"
    assert all(40 <= len(line) <= 80 for pair in pairs for line in pair)
    docs = _docs(spark, [*(a for a, _ in pairs), *(b for _, b in pairs), different])
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {**{i: a for i, (a, _) in enumerate(pairs)}, **{i + len(pairs): "" for i in range(len(pairs))}, 2 * len(pairs): different}


def test_one_mask_hits_any_window_with_two_replaced_words():
    mask, n = decontamination.MASKS[0], decontamination.WINDOW
    for a in range(n):
        for b in range(n):
            assert any(a not in {s + o for o in mask} and b not in {s + o for o in mask} for s in range(n - mask[-1]))


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen".split()
    replaced, far = [*item], [w if i % 3 else "zzz" for i, w in enumerate(item)]
    replaced[4] = replaced[9] = "other"
    texts = ["before " + " ".join(item).upper() + "!", "x y " + " ".join(replaced) + " z", " ".join(far), " ".join(item[:6]), None]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "tiny item")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(_docs(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 7), (1, 7)]
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(_docs(spark, texts), benchmark).collect()) == [2, 3, 4]


def _weight(groups: list[tuple[float, int, float]]) -> float:
    """The parents' weight for groups of (good, n, parent rate)."""
    excess = sum(n * (g / n - p) ** 2 for g, n, p in groups) - sum(p * (1 - p) for _, _, p in groups)
    return min(max(sum(n * p * (1 - p) for _, n, p in groups) / excess - 1, 1), 1e6) if excess > 0 else 1e6


def test_site_rates_shrink_toward_their_parents_and_leave_the_document_out(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        site = None if i % 50 == 0 else "good" if i % 3 else "bad"
        fine = rng.random() < {"good": 0.95, "bad": 0.1, None: 0.5}[site]
        words = "river garden morning letter window" if fine else "win cash prize click now"
        rows.append((i, " ".join(rng.choice(words.split()) for _ in range(12)), f"l{i % 7 % 2}", site))
        if i % 2:
            labels.append((i, int(fine)))
    rows.append((600, "river cash", "rare", "lonely"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = site_quality.site_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"), F.col("quality") == 1).collect()
    assert len(got) == len(rows)

    sites, sections = {}, {}
    for r in got:
        for groups, key in ((sites, r["site"]), (sections, (r["site"], r["section"]))):
            g, n = groups.get(key, (0, 0))
            groups[key] = (g + r["evidence"], n + 1)
    whole, count = sum(g for g, _ in sites.values()), len(got)
    a = _weight([(g, n, whole / count) for g, n in sites.values()])
    rate = {s: (g + a * whole / count) / (n + a) for s, (g, n) in sites.items()}
    b = _weight([(g, n, rate[s]) for (s, _), (g, n) in sections.items()])
    for r in got:
        (g, n), (sg, sn), e = sites[r["site"]], sections[r["site"], r["section"]], r["evidence"]
        site = (g - e + a * (whole - e) / (count - 1)) / (n - 1 + a)
        assert r["site_rate"] == pytest.approx(site, rel=1e-6)
        assert r["section_rate"] == pytest.approx((sg - e + b * site) / (sn - 1 + b), rel=1e-6)
    alone = next(r for r in got if r["site"] == "lonely")
    assert alone["site_rate"] == pytest.approx((whole - alone["evidence"]) / (count - 1))


def _best_overlap(text: str, item: str) -> float:
    """Share of equal words in the best pair of windows, by trying all of them."""
    a, b = text.split(), item.split()
    width = min(decontamination.WINDOW, len(b))
    return max((sum(x == y for x, y in zip(a[i:i + width], b[j:j + width])) / width
                for i in range(len(a) - width + 1) for j in range(len(b) - width + 1)), default=0)


def test_benchmark_overlaps_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(5)
    items = [" ".join(rng.choice("abcdefghijklmnopqrst") * 2 for _ in range(n)) for n in [*range(1, 20), *range(1, 20)]]
    texts = []
    for item in items:
        for replaced in range(4):
            words = item.split()
            for k in rng.sample(range(len(words)), min(replaced, len(words))):
                words[k] = "other"
            texts.append(" ".join(["before", *words, "after"]))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_overlaps(_docs(spark, texts), benchmark).collect()}
    assert found == {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if _best_overlap(text, item) >= decontamination.SIMILARITY}


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = _docs(spark, ["w " * (i % 9 + 1) for i in range(3000)])
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 2 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 9 for s in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(r["size"] for r in rows))


def test_the_mix_stage_returns_the_documents_taken_with_their_texts(spark):
    docs = _docs(spark, ["w " * (i % 9 + 1) for i in range(600)])
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = dict(corpus_pipeline.STAGES)["source mix"](spark, docs, "").collect()
    assert 0 in copies.values()
    assert sorted((r["doc_id"], r["text"], r["copies"]) for r in found) == sorted((i, texts[i], n) for i, n in copies.items() if n)


def test_toxic_documents_are_rejected_and_others_stay(spark):
    r = random.Random(8)
    words = ["".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    rows = []
    for i in range(900):
        text = [r.choice(words) for _ in range(40)]
        if i % 5 == 0:
            text[r.randrange(40)] = "insultword"  # stands for abuse
        rows.append((i, " ".join(text), "en", f"s{i % 4}", int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int")
    labels = docs.where("doc_id < 600").select("doc_id", F.lit(1).alias("quality"), "toxic")
    found = site_quality.site_quality(docs.drop("toxic"), labels, F.expr(GOOD)).where("doc_id >= 600").collect()
    assert np.mean([r["kept"] == (r["doc_id"] % 5 != 0) for r in found]) > 0.97


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 501), (None, 3)], "a long, b long")
    assert {r["node"]: r["root"] for r in components(links).collect()} == {**{i: 0 for i in range(1, 201)}, 501: 500}
