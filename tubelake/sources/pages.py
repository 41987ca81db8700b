"""Validate landed API pages and keep one usable copy of each request page.

A page is usable when its body is one JSON object without a top-level
"error" key. Retries and pages stored twice share a page key
(load, resource, request key, page number); the copy fetched last, then the
one with the largest page id, wins. Everything else is quarantined with a
reason. The winner is chosen on a narrow projection, so the shuffle never
carries page bodies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE_KEY = ["load_id", "resource", "request_key", "page_no"]

# Closes the array that a body is read in: anything behind the body's own value would stand before it.
_END = "end of page"

PAGE_COLUMNS = ["page_id", "load_id", "resource", "request_key", "page_no", "item_count", "next_page_token", "fetched_at"]
QUARANTINE_COLUMNS = ["page_id", "load_id", "resource", "request_key", "page_no", "fetched_at", "reason"]


@dataclass(frozen=True)
class Landing:
    """Kept pages (one per page key) and quarantined pages with a reason."""

    pages: DataFrame
    quarantine: DataFrame


def page_facts(pages: DataFrame, item_type: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Page rows without their bodies (unless `keep` names them): reason (null when usable), item count and next token.

    With an `item_type` also the array `items`, each element read by itself: one that isn't
    an object is null and spoils no other. Every body is parsed once.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f', "{_END}"]')))
    keys = ["page_id", *PAGE_KEY, "fetched_at", *keep]
    rows = pages.select(*keys, parsed.alias("_body")).select(
        *keys, (F.try_variant_get("_body", "$[1]", "string") == _END).alias("_single"),
        F.try_variant_get("_body", "$[0]", f"struct<error: variant, nextPageToken: string, items: array<{item_type or 'variant'}>>").alias("_page"))
    usable = F.coalesce(F.col("_single"), F.lit(False)) & F.col("_page").isNotNull()
    token = F.col("_page.nextPageToken")
    out = rows.select(*keys, F.when(~usable, "malformed").when(F.col("_page.error").isNotNull(), "error").alias("reason"),
                      F.coalesce(F.size("_page.items"), F.lit(0)).alias("item_count"), F.when(token != "", token).alias("next_page_token"),
                      *([F.col("_page.items").alias("items")] if item_type else []))
    return out.withColumn("item_count", F.greatest(F.col("item_count"), F.lit(0)))


def land_facts(facts: DataFrame) -> Landing:
    """Keep the winning usable copy of every page key among `page_facts` rows; quarantine the rest."""
    rows = facts.select(*PAGE_COLUMNS, "reason")
    copies = Window.partitionBy(*PAGE_KEY).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    usable = rows.where(F.col("reason").isNull()).withColumn("_copy", F.row_number().over(copies))
    kept = usable.where(F.col("_copy") == 1).select(*PAGE_COLUMNS)
    superseded = usable.where(F.col("_copy") > 1).withColumn("reason", F.lit("superseded"))
    bad = rows.where(F.col("reason").isNotNull())
    quarantine = bad.select(*QUARANTINE_COLUMNS).unionByName(superseded.select(*QUARANTINE_COLUMNS))
    return Landing(kept, quarantine)


def land_pages(pages: DataFrame) -> Landing:
    """Keep the winning usable copy of every raw page; quarantine the rest."""
    return land_facts(page_facts(pages))


def pages_of(pages: DataFrame, resource: str, load_id: int | None = None) -> DataFrame:
    """Pages of one resource (and optionally one load); filters reach the scan."""
    cond = F.col("resource") == resource
    if load_id is not None:
        cond = cond & (F.col("load_id") == F.lit(load_id))
    return pages.where(cond)
