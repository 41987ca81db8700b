"""Remove lines that repeat across documents, near copies included, keeping the first.

Each line is a set of character shingles with a MinHash signature: one hash per
shingle, the least per bin. Bands of bins file lines that are probably alike
under a common key; their exact Jaccard similarity decides; connected lines form
a component, of which the earliest line stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.llm.columns import set_apart
from tubelake.llm.components import components, spanning_links
from tubelake.llm.membership import Membership
from tubelake.llm.row_keys import with_row_keys
from tubelake.llm.texts import BLOCK_BYTES, LOWER, Texts, blocks, gram_hashes, mix, row_of, span_hash, whole_groups
from tubelake.runtime import shared_dir

# All lines are compared by shingles of 8 bytes. A changed word alters too many of
# those in a line of under 160 bytes, so such lines are compared by 4 bytes as well.
SHINGLES = (8, 4)
SHORT_LINE = 160
SIMILARITY = 0.8
BANDS, BAND_BINS = 12, 5
WIDE_KEY = 500
# Keys of up to so many lines are compared together.
SMALL_GROUP = 16
SEEN_BITS = 18
BUCKET_BITS = 13          # keys travel in 2 ** 13 buckets
KEYS_AT_ONCE = 1 << 21
BUCKETS_BYTES = 1 << 22
LINES_PER_ROW = 4096

_NOT_NEWLINE = np.zeros(256, bool)
_NOT_NEWLINE[10] = True
_EMPTY = np.uint64(2**64 - 1)


class _Lines:
    """Lines with a word of one block: document, number within it (from 0, all lines counted), place and hash."""

    def __init__(self, texts: Texts):
        self.prefix = texts.prefix(LOWER)
        words, ends, _ = texts.words()
        breaks = np.flatnonzero(texts.data == 10)
        starts, stops, first = texts.words(_NOT_NEWLINE)
        document = row_of(first)
        low, high = np.searchsorted(words, starts), np.searchsorted(words, stops)
        some = high > low
        # Surrounding white space is no part of a line.
        self.starts, self.ends, self.document = words[low[some]], ends[high[some] - 1], document[some]
        self.number = np.searchsorted(breaks, self.starts) - np.searchsorted(breaks, texts.bounds[self.document])
        self.hash = span_hash(self.prefix, self.starts, self.ends)

    def shingles(self, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(index into `chosen`, hash) of every shingle; a shorter line is one shingle."""
        starts, ends = self.starts[chosen], self.ends[chosen]
        n = np.maximum(ends - starts - size + 1, 1)
        before = np.cumsum(n) - n
        hashes = np.zeros(n.sum(), np.uint64)
        long = ends - starts >= size
        if long.any():
            at = np.arange(len(hashes)) + np.repeat(starts - before, n)
            grams = gram_hashes(self.prefix, size)
            hashes = grams[np.minimum(at, len(grams) - 1)]
        hashes[before[~long]] = span_hash(self.prefix, starts[~long], ends[~long])
        return np.repeat(np.arange(len(chosen)), n), hashes


def signatures(line: np.ndarray, hashes: np.ndarray, lines: int) -> np.ndarray:
    """Least hash per bin; an empty bin borrows from the next one that isn't, marked with the distance."""
    bins = BANDS * BAND_BINS
    least = np.full(lines * bins, _EMPTY)
    place = ((hashes >> np.uint64(40)) * np.uint64(bins) >> np.uint64(24)).astype(np.int64)
    np.minimum.at(least, line * bins + place, hashes & np.uint64((1 << 40) - 1))
    least = least.reshape(lines, bins)
    gaps = np.flatnonzero((least == _EMPTY).any(axis=1))
    part = least[gaps]
    # The next bin that isn't empty, going round once.
    places = np.arange(2 * bins, dtype=np.int32)
    following = np.where(np.tile(part != _EMPTY, 2), places, np.int32(2 * bins))
    following = np.minimum.accumulate(following[:, ::-1], axis=1)[:, :bins - 1:-1]
    row, place = np.nonzero(part == _EMPTY)
    following = following[row, place]
    part[row, place] = mix(part[row, following % bins] + (following - place).astype(np.uint64)) >> np.uint64(1)
    least[gaps] = part
    return least


class _Seen:
    """Tells which lines a task has not had before; it forgets some, so a line may count as new more than once."""

    def __init__(self):
        self._held = np.zeros(1 << SEEN_BITS, np.uint64)

    def new(self, hashes: np.ndarray) -> np.ndarray:
        """Index of one line of each hash that is new."""
        place = hashes >> np.uint64(64 - SEEN_BITS)
        fresh = np.flatnonzero(self._held[place] != hashes)
        fresh = fresh[np.unique(hashes[fresh], return_index=True)[1]]
        self._held[place[fresh]] = hashes[fresh]
        return fresh


def _band_keys(lines: _Lines, chosen: np.ndarray, family: int) -> np.ndarray:
    """A key per band for each chosen line; the last bit tells which shingles its lines are compared by."""
    least = signatures(*lines.shingles(chosen, SHINGLES[family]), len(chosen)).reshape(len(chosen), BANDS, BAND_BINS)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(chosen), 1))
    for k in range(BAND_BINS):
        key = mix(key * np.uint64(31) + least[:, :, k])
    return key.ravel() & ~np.uint64(1) | np.uint64(family)


def _band_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys and their lines, packed by the leading bits of the key."""
    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        key, line = (np.concatenate(x) for x in zip(*held))
        bucket = (key >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)
        order = np.argsort(bucket, kind="stable")
        key, line, bucket = key[order], line[order], bucket[order]
        cuts = np.concatenate(([0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(key)]))
        bounds = pa.array((cuts * 8).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts[:-1]].astype(np.int32)),
             *(pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, bounds.buffers()[1], pa.py_buffer(x)]) for x in (key, line))],
            ["bucket", "keys", "lines"])

    seen, held = _Seen(), []
    for block in blocks(batches):
        lines = _Lines(Texts(block.column("text")))
        new = seen.new(lines.hash)
        short = new[lines.ends[new] - lines.starts[new] < SHORT_LINE]
        held += [(_band_keys(lines, chosen, family), np.repeat(lines.hash[chosen], BANDS)) for family, chosen in enumerate((new, short)) if len(chosen)]
        if sum(len(key) for key, _ in held) > KEYS_AT_ONCE:
            yield packed(held)
            held = []
    if held:
        yield packed(held)


def _shared_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over packed rows sorted by bucket: the lines of each key that has two at least, under a key made of the lines.

    Near copies meet under many keys. Keys with the same lines become one, as those are compared once.
    """
    for table in whole_groups(batches, "bucket", BUCKETS_BYTES):
        key, line = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint64) for c in ("keys", "lines"))
        order = np.argsort(key)
        key, line = key[order], line[order]
        some = _has_equal_neighbour(key)
        key, line = key[some], line[some]
        order = np.lexsort((line, key))
        key, line = key[order], line[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (line[1:] != line[:-1])
        key, line = key[new], line[new]
        some = _has_equal_neighbour(key)
        key, line = key[some], line[some]
        if not len(key):
            continue
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        size = np.diff(np.append(first, len(key)))
        members = mix(np.add.reduceat(mix(line), first) + size.astype(np.uint64)) & ~np.uint64(1) | key[first] & np.uint64(1)
        # The lines of a large key take several rows.
        cuts = np.flatnonzero((np.arange(len(key)) - np.repeat(first, size)) % LINES_PER_ROW == 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(members, size)[cuts].view(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.append(cuts, len(key)).astype(np.int32)), pa.array(line.view(np.int64)))], ["key", "lines"])


def _has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    out, same = np.zeros(len(values), bool), values[1:] == values[:-1]
    out[1:] = same
    out[:-1] |= same
    return out


def _line_texts(needed: Membership):
    """For mapInArrow: (line, content) of the lines that may be in `needed`."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for block in blocks(batches):
            texts = Texts(block.column("text"))
            lines = _Lines(texts)
            at = np.flatnonzero(needed.test(lines.hash))
            at = at[seen.new(lines.hash[at])]
            data = texts.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines.hash[at].view(np.int64)),
                 pa.array([data[a:b] for a, b in zip(lines.starts[at].tolist(), lines.ends[at].tolist())], pa.binary())],
                ["line", "content"])
    return run


def _distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, which takes several times as long here, as it hashes whole numbers before it sorts them."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def similar_pairs(line: np.ndarray, shingle: np.ndarray, lines: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of lines whose sets of shingles have that Jaccard similarity, from (line, shingle) entries."""
    shingle = np.unique(shingle, return_inverse=True)[1]
    line, shingle = np.divmod(_distinct(line * (shingle.max() + 1) + shingle), shingle.max() + 1)
    size, common = np.bincount(line, minlength=lines), np.zeros((lines, lines), np.float32)
    order = np.argsort(shingle, kind="stable")
    line, shingle = line[order], shingle[order]
    for start in range(0, int(shingle[-1]) + 1, 4096):
        low, high = np.searchsorted(shingle, (start, start + 4096))
        holds = np.zeros((lines, min(4096, int(shingle[-1]) + 1 - start)), np.float32)
        holds[line[low:high], shingle[low:high] - start] = 1
        common += holds @ holds.T
    return np.nonzero(np.triu(common >= similarity * (size[:, None] + size[None, :] - common), 1))


def similar_pairs_of_groups(line: np.ndarray, shingle: np.ndarray, group: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """`similar_pairs` within each of many groups at once: `group` tells each line's, of SMALL_GROUP lines at most that stand together."""
    # The lowest bits of a shingle give way to its line, so one sort brings the lines of a group that share a shingle together.
    bits = np.uint64(len(group).bit_length())
    held = _distinct(shingle >> bits << bits | line.astype(np.uint64))
    shingle, line = held >> bits, (held & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    size, common = np.bincount(line, minlength=len(group)), np.zeros(len(group) * SMALL_GROUP, np.int64)
    for step in range(1, SMALL_GROUP):
        both = np.flatnonzero(shingle[step:] == shingle[:-step])
        a, b = line[both], line[both + step]
        same = group[a] == group[b]
        if not same.any():
            break
        common += np.bincount(a[same] * SMALL_GROUP + (b - a)[same], minlength=len(common))
    pairs = np.flatnonzero(common)
    a, common = pairs // SMALL_GROUP, common[pairs]
    b = a + pairs % SMALL_GROUP
    alike = common >= similarity * (size[a] + size[b] - common)
    return a[alike], b[alike]


def _similar_lines(similarity: float):
    """For mapInArrow over rows sorted by key: links (a, b) that connect the lines of each key that are alike."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            key, line = table.column("key").to_numpy(), table.column("line").to_numpy()
            found = _Lines(Texts(table.column("content").combine_chunks()))
            a, b = [line[:0]], [line[:0]]
            for family, size in enumerate(SHINGLES):
                own = np.flatnonzero(key & 1 == family)
                if not len(own):
                    continue
                owner, hashes = found.shingles(own, size)
                edges = np.flatnonzero(np.concatenate(([True], key[own[1:]] != key[own[:-1]], [True])))
                counts = np.diff(edges)
                group = np.repeat(np.arange(len(counts)), counts)
                small = counts[group[owner]] <= SMALL_GROUP
                left, right = similar_pairs_of_groups(owner[small], hashes[small], group, similarity)
                a.append(line[own[left]]), b.append(line[own[right]])
                for large in np.flatnonzero(counts > SMALL_GROUP):
                    start, stop = edges[large:large + 2]
                    low, high = np.searchsorted(owner, (start, stop))
                    left, right = similar_pairs(owner[low:high] - start, hashes[low:high], stop - start, similarity)
                    a.append(line[own[start + left]]), b.append(line[own[start + right]])
            a, b = spanning_links(np.concatenate(a), np.concatenate(b))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _split_wide(rows: DataFrame, wide_key: int) -> DataFrame:
    """Divides keys of more than `wide_key` lines, or BLOCK_BYTES, into blocks, and files a line once for each pair of blocks it is in."""
    wide = rows.groupBy("key").agg(F.greatest(F.ceil(F.count("*") / wide_key), F.ceil(F.sum(F.length("content")) / BLOCK_BYTES))
                                   .cast("int").alias("_blocks")) \
        .where("_blocks > 1").withColumnRenamed("key", "_key")
    own = F.pmod(F.xxhash64("line"), F.col("_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1),
                        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)).bitwiseAND(F.lit(-2)).bitwiseOR(F.col("key").bitwiseAND(F.lit(1))))
    return rows.join(wide, F.col("key") == F.col("_key"), "left") \
        .select("line", "content", F.explode(F.when(F.col("_blocks").isNull(), F.array("key")).otherwise(pairs)).alias("key"))


def similar_line_links(texts: DataFrame, similarity: float = SIMILARITY, wide_key: int = WIDE_KEY) -> DataFrame:
    """Links (a, b) between hashes of lines alike, from a column `text` of bytes."""
    keys = texts.mapInArrow(_band_rows, "bucket int, keys binary, lines binary") \
        .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_shared_keys, "key bigint, lines array<bigint>") \
        .distinct().select("key", F.explode("lines").alias("line")).checkpoint()
    contents = texts.mapInArrow(_line_texts(Membership(keys, F.col("line"))), "line bigint, content binary") \
        .groupBy("line").agg(F.min("content").alias("content"))
    rows = _split_wide(keys.join(contents, "line").checkpoint(), wide_key)
    return rows.repartition("key").sortWithinPartitions("key", "line").mapInArrow(_similar_lines(similarity), "a bigint, b bigint")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text",
                   row_col: str = "row") -> DataFrame:
    """(id, row, numbers): for each document with such lines, the numbers (from 0) of lines that an earlier one stands for.

    `row_col` is the key that `with_row_keys` adds.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            lines = _Lines(Texts(block.column("text")))
            document = pa.array(lines.document)
            yield pa.RecordBatch.from_arrays([block.column("id").take(document), block.column("row").take(document), pa.array(lines.number),
                                              pa.array(lines.hash.view(np.int64))], ["id", "row", "number", "line"])

    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(row_col).alias("row"), F.col(text_col).cast("binary").alias("text"))
    roots = components(similar_line_links(texts.select("text"), similarity))
    id_type = docs.schema[id_col].dataType.simpleString()
    lines = texts.mapInArrow(run, f"id {id_type}, row bigint, number bigint, line bigint").checkpoint()
    # Nulls sort last, so a line of a document without id gives way to any other.
    place = F.struct(F.col("id").isNull().alias("none"), "id", "row", "number")
    linked = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    # Most lines stand alone and go no further.
    firsts = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("times")) \
        .join(linked, F.col("line") == F.col("node"), "left").where("times > 1 or root is not null") \
        .select("line", "first", F.coalesce("root", "line").alias("root")).checkpoint()
    groups = firsts.groupBy("root").agg(F.min("first").alias("kept"))
    stands = firsts.join(groups, "root").select(F.col("line").alias("_line"), "kept")
    return lines.join(stands, F.col("line") == F.col("_line")).where(~place.eqNullSafe(F.col("kept"))) \
        .groupBy("id", "row").agg(F.collect_set("number").alias("numbers"))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text",
                        length_col: str | None = None) -> DataFrame:
    """All documents, without the lines that an earlier line of the corpus stands for.

    Earlier means a smaller id, or an earlier line of the same document. Lines
    are compared without case and surrounding white space; blank lines stay. A
    document may be left without lines: it stays, with an empty text. Null texts
    stay null. Rows with the same id and text are one document, and lose the same
    lines. Different texts under one id are documents of their own, in a fixed
    order; so are all rows without an id, after the others. `length_col`, if
    given, is set to the new number of characters. Only documents that may have
    such lines are shuffled.
    """
    return set_apart(docs, [id_col, text_col, length_col], lambda rows: _drop_lines(rows, similarity, id_col, text_col, length_col))


def _drop_lines(docs: DataFrame, similarity: float, id_col: str, text_col: str, length_col: str | None) -> DataFrame:
    columns, schema = docs.columns, docs.schema
    docs = with_row_keys(docs, id_col, text_col, "_row")
    removed = repeated_lines(docs, similarity, id_col, text_col, "_row") \
        .select(F.col("id").alias("_removed_id"), F.col("row").alias("_removed_row"), F.col("numbers").alias("_gone")).checkpoint()
    concerned = Membership(removed, F.xxhash64("_removed_id", "_removed_row")).may_hold(F.xxhash64(id_col, "_row"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = columns.index(text_col)
        for batch in batches:
            texts = []
            for text, numbers in zip(batch.column(at).to_pylist(), batch.column(len(columns)).to_pylist()):
                if text is not None and numbers:
                    gone = set(numbers)
                    text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
                texts.append(text)
            out = batch.columns[:len(columns)]
            out[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(out, columns)

    same = F.col(id_col).eqNullSafe(F.col("_removed_id")) & (F.col("_row") == F.col("_removed_row"))
    joined = docs.where(concerned).join(removed, same, "left").select(*columns, "_gone")
    out = docs.where(~concerned).select(*columns).unionByName(joined.mapInArrow(run, schema))
    return out.withColumn(length_col, F.length(text_col).cast(schema[length_col].dataType)) if length_col else out
