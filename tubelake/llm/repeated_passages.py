"""Remove passages that an earlier document, or an earlier place, already holds.

Every position whose next `length` bytes also start earlier in the corpus is
found by longest previous factors: in suffix order, the nearest neighbours with
smaller positions hold the longest earlier matches. Suffixes are sorted in
buckets. Positions whose windows share their least-hashed short string, the
anchor, form a fragment; equal windows always fall to equal anchors. A fragment
that occurs again as a whole is decided for its first copy only, and one whose
anchor occurs nowhere else has no earlier match, so suffix arrays are built of
the small rest. Anchors of very many fragments are decided by hashes of whole windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubelake.llm.membership import Membership
from tubelake.llm.row_keys import with_row_keys
from tubelake.llm.texts import Texts, blocks, gram_hashes, mix, repeats, span_hash, whole_groups
from tubelake.operators.skew import salted_lookup

LENGTH = 100
ANCHOR = 40
WIDE_KEY = 5_000
WINDOWS_PER_TASK = 100_000
_NO_ID = 2**63 - 1
_PLAIN, _PERIODIC, _COPY = 0, 1, 2

_FRAGMENTS = "key bigint, content bigint, id bigint, row bigint, start bigint, size bigint, kind int"


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for the size of each range, one range after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - width + step], values[width - step:]) if width > step else values


def _fragments(texts: Texts, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(document, start, size, key, content, periodic): runs of `size` positions whose windows share an anchor."""
    none = np.zeros(0, np.int64)
    if len(texts.data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool)
    prefix, width = texts.prefix(), length - anchor + 1
    grams = gram_hashes(prefix, anchor)
    least = _least(grams, width)
    whole = np.zeros(len(least) + 1, bool)  # windows that end within their document
    sizes = np.maximum(np.diff(texts.bounds) - length + 1, 0)
    whole[_ranges(texts.bounds[:-1], sizes)] = True
    first = np.zeros(len(texts.data) + 1, bool)
    first[texts.bounds] = True
    change = np.ones(len(least) + 1, bool)
    change[1:-1] = (least[1:] != least[:-1]) | (whole[1:-1] != whole[:-2]) | first[1:len(least)]
    cuts = np.flatnonzero(change)
    starts, sizes = cuts[:-1][whole[cuts[:-1]]], np.diff(cuts)[whole[cuts[:-1]]]
    # An anchor that recurs within its fragment may hide a repeat inside it.
    spread = sizes + width - 1
    same = grams[_ranges(starts, spread)] == np.repeat(least[starts], spread)
    periodic = np.add.reduceat(same, np.cumsum(spread) - spread, dtype=np.int64) > 1 if len(starts) else none.astype(bool)
    document = np.searchsorted(texts.bounds, starts, "right") - 1
    return document, starts - texts.bounds[document], sizes, mix(least[starts]), span_hash(prefix, starts, starts + sizes + length - 1), periodic


def _places_once(ids: np.ndarray, row: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Order by id, row and start; of rows that name the same place, as those of a repeated document do, only one."""
    order = np.lexsort((start, row, ids))
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[order[1:]] != c[order[:-1]] for c in (ids, row, start)], axis=0)
    return order[new]


def _fragment_rows(length: int, anchor: int):
    """For mapInArrow: all fragments. Of equal ones within a task's stretch of text only the first keeps its key."""
    def pack(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, row, start, size, key, content, periodic = (np.concatenate(c) for c in zip(*held))
        order = _places_once(ids, row, start)
        ids, row, start, size, key, content, periodic = (c[order] for c in (ids, row, start, size, key, content, periodic))
        copy = repeats(content)[1]
        kind = np.where(copy, _COPY, np.where(periodic, _PERIODIC, _PLAIN)).astype(np.int32)
        key = np.where(copy, mix((ids ^ row).astype(np.uint64) * np.uint64(31) + start.astype(np.uint64)), key)
        return pa.RecordBatch.from_arrays([*map(pa.array, (key.view(np.int64), content.view(np.int64), ids, row, start, size, kind))],
                                          ["key", "content", "id", "row", "start", "size", "kind"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for block in blocks(batches):
            document, *rest = _fragments(Texts(block.column("text")), length, anchor)
            held.append((block.column("id").to_numpy()[document], block.column("row").to_numpy()[document], *rest))
            if sum(len(h[0]) for h in held) > 1 << 17:
                yield pack(held)
                held = []
        if held:
            yield pack(held)
    return run


def _sorted_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by key, content, id, row and start: copies of an earlier fragment, and those that need a closer look (`open`)."""
    last: list[int] | None = None  # the row before, without size and kind
    waiting: pa.RecordBatch | None = None  # the first fragment of a key, while no other content has come
    names = ["key", "id", "row", "start", "size", "open"]

    def out(batch: pa.RecordBatch, is_open: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:5]), pa.array(np.full(batch.num_rows, is_open))], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        # A place named twice comes from a repeated document and is one occurrence, not a copy.
        values = [batch.column(c).to_numpy() for c in ("key", "content", "id", "row", "start")]
        other = np.ones(batch.num_rows, bool)
        other[1:] = np.any([v[1:] != v[:-1] for v in values], axis=0)
        other[0] = [v[0] for v in values] != last
        before, last = last, [v[-1] for v in values]
        batch = batch.filter(pa.array(other))
        if not batch.num_rows:
            continue
        key, content, kind = (batch.column(c).to_numpy() for c in ("key", "content", "kind"))
        new_key, new = np.ones(len(key), bool), np.ones(len(key), bool)
        new_key[1:] = key[1:] != key[:-1]
        new[1:] = new_key[1:] | (content[1:] != content[:-1])
        if before:
            new_key[0] = key[0] != before[0]
            new[0] = new_key[0] or content[0] != before[1]
        yield out(batch.filter(pa.array(~new | (kind == _COPY))), False)

        firsts = np.flatnonzero(new & (kind != _COPY))
        if not len(firsts):
            continue
        if waiting and not new_key[:firsts[0] + 1].any():
            yield out(waiting, True)
        others = ~new_key[firsts] | (kind[firsts] == _PERIODIC)
        others[:-1] |= ~new_key[firsts[1:]]
        yield out(batch.take(pa.array(firsts[others])), True)
        waiting = None if others[-1] else batch.slice(int(firsts[-1]), 1)


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of each suffix by its first `length` bytes, equal ones alike, by doubling the compared length."""
    rank = data.astype(np.uint64)
    done = 1
    while done < length:
        step = min(done, length - done)
        after = np.zeros(len(rank), np.uint64)
        after[:-step] = rank[step:]
        if done < 8:  # up to eight bytes fit a number as they are
            rank = (rank << np.uint64(8 * step)) | (after & np.uint64((1 << (8 * step)) - 1))
        else:
            rank = (rank << np.uint64(32)) | after
        done += step
        if done >= 8:
            rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    return rank


def smaller_before(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each one, or -1."""
    found = np.arange(-1, len(values) - 1)
    active = np.flatnonzero(found >= 0)
    while len(active):
        active = active[values[found[active]] > values[active]]
        found[active] = found[found[active]]
        active = active[found[active] >= 0]
    return found


def earlier_matches(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the ascending positions `starts` have a previous factor of `length` bytes that starts at one of them."""
    rank = suffix_ranks(data, length)[starts]
    order = np.argsort(rank, kind="stable")
    rank = rank[order]
    before, after = smaller_before(order), len(order) - 1 - smaller_before(order[::-1])[::-1]
    matched = (before >= 0) & (rank[before] == rank) | (after < len(order)) & (rank[np.minimum(after, len(order) - 1)] == rank)
    out = np.zeros(len(starts), bool)
    out[order] = matched
    return out


def _open_texts(length: int):
    """For mapInArrow over documents with their open fragments: the text of each."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, row, text, spans in zip(*(batch.column(c).to_pylist() for c in ("id", "row", "text", "spans"))):
                key, start, size = zip(*((s["key"], s["start"], s["size"]) for s in spans))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.int64()), pa.array([ids] * len(key)), pa.array([row] * len(key)), pa.array(start), pa.array(size),
                     pa.array([text[p:p + n + length - 1] for p, n in zip(start, size)], pa.binary())], ["key", "id", "row", "start", "size", "content"])
    return run


def _windows(length: int):
    """For mapInArrow over documents with their open fragments: a 128-bit hash of the window at each position."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, row, text, spans in zip(*(batch.column(c).to_pylist() for c in ("id", "row", "text", "spans"))):
                start = [p for s in spans for p in range(s["start"], s["start"] + s["size"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xxhash.xxh3_128_digest(text[p:p + length]) for p in start], pa.binary()),
                     pa.array([ids] * len(start)), pa.array([row] * len(start)), pa.array(start)], ["window", "id", "row", "start"])
    return run


def _later_windows(windows: DataFrame, per_task: int) -> DataFrame:
    """The positions whose window also starts earlier. Only the first place of a window is gathered, so one that very many documents hold is spread."""
    place = F.struct("id", "row", "start")
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("window", "first")
    return salted_lookup(windows, firsts, "window", place, per_task).where(place != F.col("first")) \
        .select("id", "row", "start", F.lit(1).cast("long").alias("size"))


def _factored(length: int):
    """For mapInArrow over fragment texts sorted by key: runs of positions with an earlier match."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            ids, row, start, size = (table.column(c).to_numpy() for c in ("id", "row", "start", "size"))
            order = _places_once(ids, row, start)
            ids, row, start, size = ids[order], row[order], start[order], size[order]
            texts = Texts(table.column("content").combine_chunks().take(pa.array(order)))
            at = _ranges(texts.bounds[:-1], size)
            fragment = np.repeat(np.arange(len(ids)), size)
            found = np.flatnonzero(earlier_matches(texts.data, at, length))
            place, owner = at[found] - texts.bounds[fragment[found]] + start[fragment[found]], fragment[found]
            cuts = np.flatnonzero(np.concatenate(([True], (np.diff(found) > 1) | (owner[1:] != owner[:-1]), [True]))) if len(found) else np.zeros(1, int)
            first = owner[cuts[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(row[first]), pa.array(place[cuts[:-1]]), pa.array(np.diff(cuts))],
                                             ["id", "row", "start", "size"])
    return run


def _without(length: int):
    """For mapInArrow over documents with their repeated positions: what stays, and how much goes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                change = np.zeros(len(text) + 1, np.int64)
                for s in spans or ():
                    change[min(s["start"], len(text))] += 1
                    change[min(s["start"] + s["size"] + length - 1, len(text))] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int((gone & ~np.concatenate(([False], gone[:-1]))).sum()) if len(text) else 0)
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), pa.array([len(t) for t in batch.column("text").to_pylist()]), pa.array(removed),
                                              pa.array(runs), pa.array(kept, pa.binary())], ["row_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                             anchor: int = ANCHOR, wide_key: int = WIDE_KEY) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans and kept, the bytes left.

    A byte goes if any `length` bytes around it, within its document, also start
    earlier: in a document with a smaller id, or further ahead in the same one.
    Matches are judged on the input. Ids are integers; a null id comes after all
    others, and documents without one are told apart. Rows with the same id and
    text are one document, and lose the same. Different texts under one id are
    documents of their own, in a fixed order. Null texts are empty. Only documents
    concerned are shuffled.
    """
    texts = with_row_keys(docs.select(F.col(id_col).alias("row_id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text")), "row_id") \
        .withColumn("id", F.coalesce(F.col("row_id").cast("long"), F.lit(_NO_ID)))
    found = texts.select("id", "row", "text").mapInArrow(_fragment_rows(length, anchor), _FRAGMENTS) \
        .repartition("key").sortWithinPartitions("key", "content", "id", "row", "start") \
        .mapInArrow(_sorted_out, "key bigint, id bigint, row bigint, start bigint, size bigint, open boolean").checkpoint()

    def with_spans(spans: DataFrame, *columns: str) -> tuple[DataFrame, Column]:
        """Spans by document, and which documents may have some."""
        by_document = spans.groupBy(F.col("id").alias("_id"), F.col("row").alias("_row")).agg(F.collect_list(F.struct(*columns)).alias("spans"))
        return by_document, Membership(spans, F.xxhash64("id", "row")).may_hold(F.xxhash64("id", "row"))

    same = (F.col("id") == F.col("_id")) & (F.col("row") == F.col("_row"))
    still_open = found.where("open")
    # At most rows / wide_key keys are wide.
    wide = F.broadcast(still_open.groupBy("key").count().where(F.col("count") > wide_key).select("key").checkpoint())
    spans, concerned = with_spans(still_open.join(wide, "key", "left_anti"), "key", "start", "size")
    matched = texts.where(concerned).join(spans, same).select("id", "row", "text", "spans") \
        .mapInArrow(_open_texts(length), "key bigint, id bigint, row bigint, start bigint, size bigint, content binary") \
        .repartition("key").sortWithinPartitions("key").mapInArrow(_factored(length), "id bigint, row bigint, start bigint, size bigint")
    gone = found.where("not open").select("id", "row", "start", "size").unionByName(matched)
    if not wide.isEmpty():
        spans, concerned = with_spans(still_open.join(wide, "key", "left_semi"), "start", "size")
        windows = texts.where(concerned).join(spans, same).select("id", "row", "text", "spans") \
            .mapInArrow(_windows(length), "window binary, id bigint, row bigint, start bigint").checkpoint()
        gone = gone.unionByName(_later_windows(windows, WINDOWS_PER_TASK))

    gone = gone.checkpoint()
    spans, concerned = with_spans(gone, "start", "size")
    row_type = docs.schema[id_col].dataType.simpleString()
    cut = texts.where(concerned).join(spans, same, "left").select("row_id", "text", "spans") \
        .mapInArrow(_without(length), f"row_id {row_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    whole = texts.where(~concerned).select("row_id", F.length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                                           F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept"))
    return cut.unionByName(whole).withColumnRenamed("row_id", id_col)
