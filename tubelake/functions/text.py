"""Comment text handling.

Tag stripping and line breaks are JVM regular expressions. Three steps have
no Spark built-in and run as Arrow-batched pandas UDFs: decoding HTML
character references (all HTML5 names), NFC normalisation with full Unicode
case folding, and hashtag extraction after NFC.
"""

from __future__ import annotations

import html
import unicodedata
from collections import Counter

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, MapType, StringType

_WORD = regex.compile(r"[\p{L}\p{N}]+")
_SPACE = regex.compile(r"\p{White_Space}+")
_HASHTAG = regex.compile(r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)")


@pandas_udf(StringType())
def _unescape(text: pd.Series) -> pd.Series:
    return text.map(lambda t: None if t is None else html.unescape(t))


def _split(text: str | None) -> list[str]:
    return [] if text is None else [w.casefold() for w in _WORD.findall(unicodedata.normalize("NFC", text))]


@pandas_udf(ArrayType(StringType()))
def _words(text: pd.Series) -> pd.Series:
    return text.map(_split)


@pandas_udf(MapType(StringType(), LongType()))
def _counts(items: pd.Series) -> pd.Series:
    return items.map(lambda x: dict(Counter(x)))


@pandas_udf(ArrayType(StringType()))
def _hashtags(text: pd.Series) -> pd.Series:
    def tags(t):
        if t is None:
            return []
        return [unicodedata.normalize("NFC", m.lower()) for m in _HASHTAG.findall(unicodedata.normalize("NFC", t))]
    return text.map(tags)


@pandas_udf(StringType())
def _plain_case(text: pd.Series) -> pd.Series:
    def fold(t):
        return None if t is None else _SPACE.sub(" ", unicodedata.normalize("NFC", t).casefold()).strip(" ")
    return text.map(fold)


def folded(text: Column) -> Column:
    """Text in NFC, case-folded, with single spaces between words and none at the ends."""
    return _plain_case(text)


def html_to_plain(display: Column) -> Column:
    """<br> becomes a line feed, other tags go, character references are decoded."""
    broken = F.regexp_replace(display, r"(?i)<br>", "\n")
    untagged = F.regexp_replace(broken, r"<[^>]*>", "")
    return F.coalesce(_unescape(F.when(untagged.contains("&"), untagged)), untagged)


def words(text: Column) -> Column:
    """Case-folded words: maximal runs of Unicode letters and digits, after NFC."""
    return _words(text)


def word_counts(text: Column) -> Column:
    """The distinct `words` of a text, each with its number of occurrences."""
    return _counts(words(text))


def hashtags(text: Column) -> Column:
    """Lower-cased hashtags without '#', in order of appearance."""
    return _hashtags(text)
