"""Column expressions that turn API text into typed values, exactly.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 instant: date, 'T', time, up to six fraction digits, then 'Z' or an offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# The same with optional time, seconds and offset.
ISO_LENIENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"

# A channel id: 'UC' and 22 letters, digits, '-' or '_'.
CHANNEL_ID = r"^UC[A-Za-z0-9_-]{22}\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def is_decimal(text: Column) -> Column:
    """True when text is a base-10 integer that fits in 64 bits."""
    return text.rlike(r"^[0-9]+\z") & text.try_cast("bigint").isNotNull()


def exact_long(text: Column) -> Column:
    """Decimal text as BIGINT; null for absent or non-decimal text."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def bad_counter(text: Column) -> Column:
    """True when a counter is present but not exact decimal text."""
    return text.isNotNull() & ~is_decimal(text)


def instant(text: Column) -> Column:
    """Lenient ISO 8601 parse to a UTC instant: time and offset may be missing, and mean midnight and UTC."""
    timed = F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00"))).otherwise(text)
    zoned = F.when(timed.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})\z") & (F.length(text) > 10), timed).otherwise(F.concat(timed, F.lit("Z")))
    return F.when(text.rlike(ISO_LENIENT), F.try_to_timestamp(zoned))


def strict_instant(text: Column) -> Column:
    """Parse only well-formed ISO 8601 instants with 'Z' or an offset."""
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(utc_date(ts)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """ISO weekday of an instant in UTC: 1 is Monday, 7 is Sunday."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    # 1970-01-01, day 0, was a Thursday (ISO weekday 4).
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_hour(ts: Column) -> Column:
    """Hour of the day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(3_600_000_000)).cast("int")


def utc_instant(text: str) -> Column:
    """A literal UTC instant, e.g. '2022-01-01T00:00:00Z'."""
    return F.to_timestamp(F.lit(text))


def hours_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in hours, as a fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def days_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in days, as a fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_DAY))


def simple_lower(text: Column) -> Column:
    """Lower case, one character for one: unlike `lower`, dotted I gives a plain i, and sigma doesn't change at the end of a word."""
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def clean_channel_id(raw: Column) -> Column:
    """Trim white space and reduce a channel URL to the id after '/channel/'."""
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.when(trimmed.contains("/channel/"), F.substring_index(trimmed, "/channel/", -1)).otherwise(trimmed)


def is_channel_id(text: Column) -> Column:
    return F.coalesce(text.rlike(CHANNEL_ID), F.lit(False))


def author_id(text: Column) -> Column:
    """The "value" string of stored author text such as {"value": "UC..."}."""
    parsed = F.try_parse_json(text)
    value = F.variant_get(parsed, "$.value", "string")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    is_string = F.schema_of_variant(F.try_variant_get(parsed, "$.value", "variant")) == F.lit("STRING")
    return F.when(is_object & is_string, value)


def author_text(value: Column) -> Column:
    """Render an author channel id as stored text: {"value": "<id>"}."""
    encoded = F.to_json(F.struct(value.alias("value")))  # {"value":"<id>"}
    return F.when(value.isNotNull(), F.concat(F.lit('{"value": '), F.substring(encoded, 10, 1 << 30)))
