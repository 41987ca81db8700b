"""Find documents that contain benchmark passages, a few substituted words tolerated.

Spaced seeds: a mask selects some of the words at a position and ignores the
others, so a seed still hits when an ignored word was replaced. Every position
of every document is looked up among the benchmark's seeds; around each hit,
document and benchmark item are compared word by word. Short items have masks
of their own, which leave no allowed replacement unseen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.llm.texts import LOWER, Texts, blocks, mix, row_of, span_hash

WINDOW = 13
SIMILARITY = 0.8
# Each mask selects five words. The first alone hits any 13 words with two replaced.
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 5, 8))
BLOCK_BYTES = 16 << 20

# Words are letters, digits and all that isn't ASCII; marks and spaces separate them.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and by document the index of its first word."""
    starts, ends, first = texts.words(_SEPARATORS)
    return span_hash(texts.prefix(LOWER), starts, ends), first


def _seeds(words: np.ndarray, first: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """(position, seed) for each position from which the mask stays within the document."""
    at = np.flatnonzero(np.arange(len(words)) + mask[-1] < first[row_of(first) + 1]) if len(words) else np.zeros(0, np.int64)
    total = np.full(len(at), sum(1 << o for o in mask), np.uint64)
    for k, offset in enumerate(mask):
        total += words[at + offset] * np.uint64(2 * k + 0x9E3779B1)
    return at, mix(total)


def short_masks(n: int, similarity: float) -> list[tuple[int, ...]]:
    """Masks over an item of `n` words; one of them misses every replaced word that `similarity` allows, wherever they are.

    The words are dealt into two parts more than may be replaced. Each mask leaves out as many
    parts as words may be replaced, so it keeps at least two of them.
    """
    replaced = n - ceil(similarity * n)
    parts = replaced + 2
    return sorted({tuple(o for o in range(n) if o % parts in kept) for kept in combinations(range(parts), parts - replaced)})


class _Benchmark:
    """Seeds of one block of benchmark items, sorted, with a bitmap in front of them."""

    def __init__(self, ids: list, texts: list[bytes], similarity: float):
        self.ids = ids
        self.words, self.first = _words(Texts(pa.array(texts, pa.large_binary())))
        lengths = np.diff(self.first)
        found = {mask: [] for mask in MASKS}
        for mask in MASKS:
            at, seed = _seeds(self.words, self.first, mask)
            long = lengths[row_of(self.first)[at]] >= WINDOW
            found[mask].append((at[long], seed[long]))
        for n in range(1, WINDOW):
            if (lengths == n).any():
                for mask in short_masks(n, similarity):
                    at, seed = _seeds(self.words, self.first, mask)
                    item = row_of(self.first)[at]
                    whole = (lengths[item] == n) & (at == self.first[item])
                    found.setdefault(mask, []).append((at[whole], seed[whole]))
        self.masks = [mask for mask, parts in found.items() if any(len(at) for at, _ in parts)]
        found = [part for parts in found.values() for part in parts]
        at, seed = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        order = np.argsort(seed, kind="stable")
        self.at, self.seeds = at[order], seed[order]
        self.some = np.zeros(1 << 22, bool)
        self.some[self.seeds >> np.uint64(42)] = True

    def overlaps(self, texts: Texts, similarity: float) -> Iterator[tuple[int, int, int, int, int]]:
        """(document, item, first word in the document, words compared, words equal): the best window of each pair."""
        words, first = _words(texts)
        row, item = row_of(first), row_of(self.first)
        hits = set()
        for mask in self.masks:
            at, seed = _seeds(words, first, mask)
            likely = self.some[seed >> np.uint64(42)]
            at, seed = at[likely], seed[likely]
            low, high = np.searchsorted(self.seeds, seed, "left"), np.searchsorted(self.seeds, seed, "right")
            n = high - low
            place = self.at[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
            at = np.repeat(at, n)
            # One entry per document, item and alignment: where the item's first word would stand.
            hits |= set(zip(row[at].tolist(), item[place].tolist(), (at - place + self.first[item[place]]).tolist()))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for d, i, start in hits:
            a, b = max(start, first[d]), min(start + self.first[i + 1] - self.first[i], first[d + 1])
            width = min(WINDOW, self.first[i + 1] - self.first[i])
            if b - a < width:
                continue
            equal = np.concatenate(([0], np.cumsum(words[a:b] == self.words[a - start + self.first[i]:b - start + self.first[i]])))
            within = equal[width:] - equal[:-width]
            k = int(within.argmax())
            if within[k] >= similarity * width:
                best[d, i] = max(best.get((d, i), (0, 0, 0)), (int(within[k]), int(width), -int(a + k - first[d])))
        for (d, i), (same, width, start) in sorted(best.items()):
            yield d, i, -start, width, same


def _benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, similarity: float) -> Iterator[_Benchmark]:
    """The benchmark in blocks of about BLOCK_BYTES of text, so that what tasks hold has a bound."""
    rows = benchmark.select(F.col(item_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n = ceil(size / BLOCK_BYTES)
    for i in range(n):
        items = rows.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i).orderBy("id", "text").toPandas()
        yield _Benchmark(items["id"].tolist(), [bytes(t) for t in items["text"]], similarity)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item it overlaps: id, item_id, first_word, compared and equal.

    They overlap if `similarity` of WINDOW consecutive words, or of a shorter
    item, stand in the same places; case and marks don't count. The row names the
    best such window. Null texts, and texts or items without words, overlap
    nothing. A repeated document or item gives repeated rows.
    """
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"id {id_type}, item {item_type}, first_word bigint, compared bigint, equal bigint"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def search(known) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                found = list(known.value.overlaps(Texts(block.column("text")), similarity))
                if found:
                    d, i, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [block.column("id").take(pa.array(d)), pa.array([known.value.ids[k] for k in i]).cast(item_arrow),
                         *map(pa.array, rest)], ["id", "item", "first_word", "compared", "equal"])
        return run

    from pyspark.sql.pandas.types import to_arrow_type
    item_arrow = to_arrow_type(benchmark.schema[item_col].dataType)
    context = docs.sparkSession.sparkContext
    parts = [texts.mapInArrow(search(context.broadcast(b)), schema) for b in _benchmark_blocks(benchmark, item_col, item_text_col, similarity)]
    out = reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)
    return out.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that overlap no benchmark item, all columns kept; decided in place, so that no text is shuffled.

    Documents with a null or empty text stay, repeated rows stay or go together, and an empty benchmark drops nothing.
    """
    def clean(known) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, text_col):
                keep = np.ones(block.num_rows, bool)
                keep[[d for d, *_ in known.value.overlaps(Texts(block.column(text_col)), similarity)]] = False
                yield block.filter(pa.array(keep))
        return run

    for block in _benchmark_blocks(benchmark, item_col, item_text_col, similarity):
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(block)), docs.schema)
    return docs
