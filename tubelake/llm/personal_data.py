"""Find personal data: e-mail and IP addresses, card and phone numbers.

Exact formats are always reported. Beyond them, loose generators propose
overlapping candidates such as national phone numbers or spelled-out addresses;
boosted trees weigh format and context, and only candidates above a threshold
calibrated for precision are added. The trees learn from invented examples, as
no corpus comes with its personal data marked.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.llm.boosting import Forest, train
from tubelake.llm.texts import blocks

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # index into KINDS, start, end


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        # Looking back from each @ keeps long runs without one cheap.
        local = _LOCAL.match(text[free:at][::-1])
        domain = _DOMAIN.match(text, at + 1)
        free = at + 1
        if local and domain:
            yield 0, at - local.end(), domain.end()
            free = domain.end()
        at = text.find("@", free)


def exact_spans(text: str) -> list[Span]:
    """Spans of the exact formats, by kind and start."""
    out = list(_emails(text))
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split("."))]
    out += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


# Loose generators: more than is personal, and overlapping.
_GENERATORS = (
    (0, re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]|\bat\b) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]|\bdot\b) ?[A-Za-z0-9-]{2,63}){1,4}")),
    (1, re.compile(r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![0-9A-Fa-f:])")),
    (2, re.compile(r"(?<![0-9])[0-9]{4}(?:[ ./_-]{1,2}[0-9]{4,6}){2}[ ./_-]{0,2}[0-9]{1,7}(?![0-9])")),
    (2, re.compile(r"(?<![0-9])[0-9]{13,19}(?![0-9])")),
    (3, re.compile(r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])")),
    (3, re.compile(r"(?<![0-9])\(?[0-9]{2,4}\)?[ ./-]{0,2}[0-9]{2,4}(?:[ ./-]{0,2}[0-9]{2,5}){1,3}(?![0-9])")),
)
_HINTS = (
    re.compile(r"phone|tel|call|mobile|cell|fax|whatsapp|sms|reach|ring", re.I),
    re.compile(r"mail|contact|write to|address", re.I),
    re.compile(r"card|visa|credit|debit|pay", re.I),
    re.compile(r"\bip\b|ipv6|host|client|login|from", re.I),
    re.compile(r"order|invoice|isbn|version|part|model|page|serial|item|ref|ticket|id\b|no\.|total|price|years?|dated?", re.I),
)
FEATURES = ("kind", "length", "plus", "digits", "groups", "longest_group", "first_group", "checked", "brackets", "slashes", "dots",
            "colons", "last_group", "number_before", "number_after", "bracket_before", "spelled",
            "after_letter", "before_letter", "hint_phone", "hint_mail", "hint_card", "hint_host", "hint_number")


_NUMBERS = re.compile(r"[0-9]+")
_NUMBER_BEFORE, _NUMBER_AFTER = re.compile(r"[0-9]\)?([ ./_-]{1,2})\(?$"), re.compile(r"\)?([ ./_-]{1,2})\(?[0-9]")
_REACH = 48  # no number with its separators is longer


# A calendar date, year first or last, and the minutes of a time whose hour stands before.
_DATE = re.compile(r"(?<![0-9])((19|20)[0-9]{2}([-/. ])[01]?[0-9]\3[0-3]?[0-9]|[0-3]?[0-9]([-/. ])[0-3]?[0-9]\4(19|20)[0-9]{2})(?![0-9])")
_TIME = re.compile(r":[0-5][0-9](?![0-9])")


def _joint(found: re.Match | None) -> int:
    """How a number is joined to the next: 0 for not at all, 1 by a space, 2 by a mark."""
    return 0 if not found else 1 if found[1].isspace() else 2


def _features(text: str, kind: int, start: int, end: int) -> list[float]:
    found, before = text[start:end], text[max(0, start - 24):start]
    digits, groups = _digits(found), re.findall(r"[0-9]+", found)
    return [kind, end - start, found[0] == "+", len(digits), len(groups), max(map(len, groups), default=0), len(groups[0]) if groups else 0,
            luhn(digits) if digits else 0, found.count("("), found.count("/"), found.count("."), found.count(":"),
            len(groups[-1]) if groups else 0, _joint(_NUMBER_BEFORE.search(before)), _joint(_NUMBER_AFTER.match(text, end)), before[-1:] == "(",
            bool(re.search(r"\bat\b", found)), before[-1:].isalpha(), text[end:end + 1].isalpha(),
            sum(len(g) == 4 and g[:2] in ("19", "20") for g in groups), bool(_DATE.search(before[-12:] + found)), bool(_TIME.match(text, end)),
            *(bool(h.search(before)) for h in _HINTS)]


def _aligned(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Every span that matches and ends with a group of digits, from every start; they overlap."""
    ends = [m.end() for m in _NUMBERS.finditer(text)]
    m = pattern.search(text)
    while m:
        start = m.start()
        for end in ends[bisect_right(ends, start):bisect_right(ends, start + _REACH)]:
            if pattern.fullmatch(text, start, end):
                yield start, end
        m = pattern.search(text, start + 1)


def candidates(text: str, taken: list[Span]) -> list[Span]:
    """Candidates of all generators that touch no span of `taken`."""
    used = sorted((s, e) for _, s, e in taken)
    starts, ends = [s for s, _ in used], np.maximum.accumulate([e for _, e in used]) if used else []
    spelled = re.search(r"\bdot\b|[(\[](?:at|dot)[)\]]", text)
    out = []
    for kind, pattern in _GENERATORS:
        if kind or spelled:
            for start, end in _aligned(pattern, text) if kind > 1 else (m.span() for m in pattern.finditer(text)):
                before = bisect_left(starts, end)
                if not before or ends[before - 1] <= start:
                    out.append((kind, start, end))
    return list(dict.fromkeys(out))


# Parts of dates and times in the lines below: least, most, digits.
_RANGES = {"y": (1900, 2099, 4), "m": (1, 12, 2), "d": (1, 31, 2), "h": (0, 23, 2), "n": (0, 59, 2)}


def _examples(rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of candidates in made-up lines. <> marks what is personal (1); other candidates, parts of it included, only look alike (0)."""
    templates = (
        "call <{3}-{3}-{4}> today", "phone: <({3}) {3}-{4}>", "tel <{3}.{3}.{4}>", "my mobile is <{3} {3} {4}>",
        "fax <0{2} {4} {4}>", "reach me on <0{3} {3} {3}>", "<({3}) {3}-{4}>", "<{3}-{3}-{4}>",
        "<{3}-{3}-{4}> <{3}-{3}-{4}>", "call <{3}-{3}-{4}> {2} hours", "<({3}) {3}-{4}> <({3}) {3}-{4}>", "tel <{3}.{3}.{4}> {3} {w}",
        "{2} <{3}-{3}-{4}>", "phone <{3}-{3}-{4}> / <{3}-{3}-{4}>",
        "mail <{w} at {w} dot com>", "<{w}.{w} (at) {w}.org>", "contact <{w}[at]{w}[dot]net>",
        "<+{1} ({3}) {3}-{4}> <{c}>", "<+{1} {3} {3} {4}> <{c}>", "<{c}> <{c}>",
        "card <{4}.{4}.{4}.{4}>", "visa <{4}/{4}/{4}/{4}>", "login from <{x}:{x}:{x}:{x}:{x}:{x}:{x}:{x}>",
        "client <{x}:{x}::{x}:{x}>",
        "{6}{6}{4}", "{w} {6}{6}{2} {w}", "+{6}{6}{6}{6}", "order {3}-{3}-{4}", "isbn {3}-{1}-{2}-{6}-{1}", "version {1}.{2}.{3}.{2}", "on 20{2}-{2}-{2}",
        "dated {2}/{2}/20{2}", "part {4} {4} {3}", "invoice no. {4}/{4}/{2}", "total {3} {3} {3}",
        "ref {3}{4}", "serial {4}-{4}-{4}-{4}", "{w} {5}{4} {w}", "years 19{2} 19{2} 20{2}",
        "look at {w} dot {w} and", "at {w}. {w} the", "at {2}:{2}:{2}:{2}", "{4} {3} {2}", "{2} {2} {2} {2}",
        "ids {6} {6} {6}", "{w} {4}{4}{2} {w}",
        # Dates with times, log lines, years, coordinates, scores and amounts.
        "{y}-{m}-{d} {h}:{n}", "{y}-{m}-{d} {h}:{n}:{n}", "{y}/{m}/{d} {h}:{n} {w}", "{d}.{m}.{y} {h}:{n}", "{d}/{m}/{y} {h}:{n}", "[{y}-{m}-{d} {h}:{n}:{n}.{3}] {w} {2}",
        "{y}-{m}-{d} {y}-{m}-{d}", "{d}.{m}.{y} {d}.{m}.{y}", "{y}-{m}-{d} {h}.{n}", "{y} {m} {d} {h} {n}",
        "{y} {y} {y}", "{y} {y} {y} {y}", "{y}-{y} {y}-{y}", "in {y} {y} {y} {y} {y}", "{y}/{y}/{y}",
        "at {2}.{4} {2}.{4}", "{2}.{6} {3}.{6}", "-{2}.{5} {2}.{5}", "scores {2}-{2} {2}-{2} {2}-{2}", "{1}-{1} {1}-{1} {1}-{1} {1}-{1} {1}-{1}", "won {2} {2} {3} {2} {2}",
        "{y}-{m}-{d} <{3}-{3}-{4}>", "since {y} <({3}) {3}-{4}>")
    rng = np.random.default_rng(seed)

    def fill(m: re.Match) -> str:
        if m[1].isdigit():
            return "".join(map(str, rng.integers(0, 10, int(m[1]))))
        if m[1] in _RANGES:
            low, high, width = _RANGES[m[1]]
            return f"{rng.integers(low, high + 1):0{width}d}"
        if m[1] == "c":  # a number with a right check digit
            number = "".join(map(str, rng.integers(1, 10, 15)))
            return next(number + d for d in "0123456789" if luhn(number + d))
        letters = "0123456789abcdef" if m[1] == "x" else "abcdefghijklmnopqrstuvwxyz"
        return "".join(rng.choice(list(letters), 4 if m[1] == "x" else rng.integers(3, 9)))

    x, y = [], []
    for i in range(rows):
        marked = f"{fill(re.match('(w)', 'w'))} {re.sub('{(.)}', fill, templates[i % len(templates)])} {fill(re.match('(w)', 'w'))}"
        text = re.sub("[<>]", "", marked)
        # Each mark before a span moves it by one.
        personal = {(m.start() - 2 * k, m.end() - 2 * k - 2) for k, m in enumerate(re.finditer("<[^>]*>", marked))}
        for span in candidates(text, exact_spans(text)):
            x.append(_features(text, *span))
            y.append(span[1:] in personal)
    return np.array(x, float), np.array(y, float)


@lru_cache(maxsize=1)
def train_selector(rows: int = 9000, precision: float = PRECISION) -> tuple[Forest, np.ndarray]:
    """The trees, and per kind the least threshold from which on held-out examples reach `precision`."""
    model = train(*_examples(rows, 1))
    x, y = _examples(rows // 2, 2)
    score, thresholds = model.probability(x), np.ones(len(KINDS))
    for kind in range(len(KINDS)):
        own = x[:, 0] == kind
        order = np.argsort(-score[own], kind="stable")
        right = np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, score[own][order][good[-1]]) if len(good) else 1.1
    return model, thresholds


def find_spans(text: str, model: Forest, thresholds: np.ndarray) -> tuple[list[Span], list[Span]]:
    """(exact spans, added spans). Of overlapping candidates the likeliest are added."""
    exact = exact_spans(text)
    proposed = candidates(text, exact)
    if not proposed:
        return exact, []
    score = model.probability(np.array([_features(text, *c) for c in proposed], float))
    # The likeliest come first; as likely ones are told apart by length.
    likely = sorted(((round(p, 2), c[2] - c[1], c) for p, c in zip(score.tolist(), proposed) if p >= thresholds[c[0]]), reverse=True)
    added: list[tuple[int, int, int]] = []  # start, end, kind: in order and apart from each other
    for _, _, (kind, start, end) in likely:
        at = bisect_left(added, (start,))
        if (not at or added[at - 1][1] <= start) and (at == len(added) or added[at][0] >= end):
            added.insert(at, (start, end, kind))
    return exact, sorted((kind, start, end) for start, end, kind in added)


def _joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added.

    The counts and the digest are of the exact formats; `spans` lists those and
    the added ones as kind:start:end in characters, by kind and start. A null
    text is empty. Repeated rows give repeated rows. Other columns are not read.
    """
    model, thresholds = train_selector()
    nothing = hashlib.sha256(b"").hexdigest()
    some = re.compile(r"[0-9@]|\bdot\b|[(\[]at[)\]]")

    def find(text: str | None) -> tuple:
        if not text or not some.search(text):
            return 0, 0, 0, 0, nothing, "", 0
        exact, added = find_spans(text, model, thresholds)
        kinds = [k for k, _, _ in exact]
        return (*map(kinds.count, range(4)), hashlib.sha256(_joined(exact).encode()).hexdigest(), _joined(sorted(exact + added)), len(added))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = zip(*map(find, block.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([block.column("id"), *map(pa.array, found)], names)

    names = ["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"]
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, f"id {id_type}, " + ", ".join(f"n_{k} bigint" for k in KINDS)
                    + ", base_sha256 string, spans string, n_added bigint").withColumnRenamed("id", id_col)
