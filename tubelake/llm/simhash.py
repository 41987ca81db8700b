"""Near-duplicate documents by SimHash, with links found through a generalised pigeonhole.

The 64 fingerprint bits are grouped into partitions, correlated bits together.
Two fingerprints that differ in at most `distance` bits agree up to a
partition's threshold in at least one partition, if the thresholds add up to
distance - partitions + 1. A dynamic programme chooses unequal thresholds that
keep the expected number of candidates low, from bit statistics over all
fingerprints. Fingerprints are filed under their partitions' values, probe the
values within each threshold, and candidates are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.llm.columns import set_apart
from tubelake.llm.components import components, spanning_links
from tubelake.llm.texts import blocks, mix, whole_groups
from tubelake.runtime import shared_dir

SEED = 42
BITS = 64
WIDE_KEY = 20_000
PAIRS = 1 << 21


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    n = len(words) - width + 1
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[width - 1:].tolist())),
                         np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed 64-bit integer) of every document.

    Words are runs of other bytes than ASCII white space, with A-Z lower-cased;
    shingles count as often as they occur. A shorter text is one shingle. Texts
    without words, null ones included, have fingerprint 0.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = np.fromiter((_fingerprint(t or b"", shingle) for t in block.column("text").to_pylist()),
                                np.uint64, block.num_rows)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .mapInArrow(run, f"id {id_type}, fingerprint bigint")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set: one 64 x 64 matrix from all of them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            for part in range(0, len(values), 1 << 16):
                bits = np.unpackbits(values[part:part + (1 << 16)].copy().view(np.uint8).reshape(-1, 8), axis=1,
                                     bitorder="little").astype(np.float32)
                both += bits.T @ bits
            n += len(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(both.ravel(), n))], ["k", "v"])

    found = prints.select("fingerprint").mapInArrow(run, "k bigint, v double").groupBy("k").agg(F.sum("v").alias("v")).toPandas()
    values = np.zeros(BITS * BITS + 1)
    values[found["k"].to_numpy()] = found["v"].to_numpy()
    return int(values[-1]), values[:-1].reshape(BITS, BITS)


def _groups(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in `parts` groups of about equal width; each group grows by the bit most correlated with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for g in range(parts):
        group = [min(left)]
        left.remove(group[0])
        for _ in range(BITS * (g + 1) // parts - BITS * g // parts - 1):
            group.append(max(left, key=lambda b: (tied[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(group)
    return groups


def plan_partitions(n: int, both: np.ndarray, distance: int, row_cost: float = 100.0) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each partition to probe, of the cheapest plan over all numbers of partitions.

    The cost is the expected number of candidate pairs plus `row_cost` for each
    row that is filed or probes. A threshold of -1 leaves a partition out.
    """
    share = np.diag(both) / max(n, 1)
    same = share ** 2 + (1 - share) ** 2
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, distance + 2):
        groups, total = _groups(n, both, parts), distance - parts + 1
        costs = []
        for group in groups:
            chance = np.zeros(distance + 2)  # of so many differing bits within the group
            chance[0] = 1.0
            for b in group:
                chance[1:] = chance[1:] * same[b] + chance[:-1] * (1 - same[b])
                chance[0] *= same[b]
            costs.append([0.0, *(row_cost * n * sum(comb(len(group), i) for i in range(t + 1)) + n * n / 2 * chance[:t + 1].sum()
                                 for t in range(distance + 1))])
        table: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # sum of thresholds -> least cost so far
        for cost in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for s, (c, chosen) in table.items():
                for t in range(-1, distance + 1):
                    if c + cost[t + 1] < step.get(s + t, (np.inf, []))[0]:
                        step[s + t] = (c + cost[t + 1], [*chosen, t])
            table = step
        if total in table and table[total][0] < best[0]:
            best = table[total][0], [(g, t) for g, t in zip(groups, table[total][1]) if t >= 0]
    return best[1]


def _mask(bits: Iterable[int]) -> np.uint64:
    return np.uint64(sum(1 << b for b in bits))


def _probe(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """A row (key, query, fingerprint) for each value under which a fingerprint is filed, or sought if `query`."""
    steps = [(np.uint64(i), _mask(group), [_mask(c) for t in range(threshold + 1) for c in combinations(group, t)])
             for i, (group, threshold) in enumerate(plan)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stored = batch.column("fingerprint")
            values = stored.to_numpy(zero_copy_only=False).view(np.uint64)
            for i, mask, flips in steps:
                for flip in flips:
                    key = mix(mix((values & mask) ^ flip) + i)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(np.full(len(key), flip > 0)), stored],
                                                     ["key", "query", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "key bigint, query boolean, fingerprint bigint")


def _split_wide(rows: DataFrame, wide_key: int) -> DataFrame:
    """Divides keys of more than `wide_key` rows into blocks, and files a row once for each pair of blocks it is in.

    Any two rows of a key still meet, while no task holds more than two blocks.
    """
    wide = rows.groupBy("key").count().where(F.col("count") > wide_key) \
        .select(F.col("key").alias("_key"), F.ceil(F.col("count") / wide_key).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1),
                        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    # At most rows / wide_key keys are wide.
    return rows.join(F.broadcast(wide), F.col("key") == F.col("_key"), "left") \
        .select(F.explode(F.when(F.col("_blocks").isNull(), F.array("key")).otherwise(pairs)).alias("key"), "query", "fingerprint")


def _verified(distance: int):
    """For mapInArrow over rows sorted by key, filed ones first: links within the distance, reduced to a spanning forest."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            key, query, values = (table.column(c).to_numpy() for c in ("key", "query", "fingerprint"))
            cuts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
            group = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
            first = cuts[group]
            filed = np.bincount(group, ~query, len(cuts) - 1).astype(np.int64)[group]
            # Each row meets the filed rows before it.
            partners = np.minimum(np.arange(len(key)) - first, filed)
            total = np.cumsum(partners)
            a, b = values[:0], values[:0]
            start = 0
            while start < len(key):
                stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS, "right")))
                n = partners[start:stop]
                right = np.repeat(np.arange(start, stop), n)
                left = np.arange(len(right)) - np.repeat(np.cumsum(n) - n, n) + first[right]
                near = np.bitwise_count(values[left] ^ values[right]) <= distance
                near &= values[left] != values[right]
                if near.any():
                    a, b = spanning_links(np.concatenate([a, values[left[near]]]), np.concatenate([b, values[right[near]]]))
                start = stop
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def near_links(prints: DataFrame, distance: int, wide_key: int = WIDE_KEY) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `distance` bits, directly or through others."""
    plan = plan_partitions(*bit_statistics(prints), distance)
    rows = _split_wide(_probe(prints, plan), wide_key)
    return rows.repartition("key").sortWithinPartitions("key", "query").mapInArrow(_verified(distance), "a bigint, b bigint")


def simhash_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint (16 hexadecimal digits) and component_id.

    Fingerprints link at `distance` or fewer differing bits; component_id is the
    smallest id reachable over links, the document's own included. Documents
    without words share fingerprint 0 and link like any other. Rows that repeat
    an id are kept. A null id never names a component, unless all of its
    component's ids are null. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("low")).checkpoint()
    roots = components(near_links(firsts, distance))
    rooted = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.select("fingerprint", "root").join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint") \
        .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of each SimHash group, all columns kept.

    Rows that repeat that id stay together; a document with a null id stays if
    no document of its group has an id.
    """
    groups = simhash_groups(docs, shingle, distance, id_col, text_col)
    kept = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept")).distinct()
    return set_apart(docs, [id_col], lambda rows: rows.join(kept, F.col(id_col).eqNullSafe(F.col("_kept")), "left_semi"))
