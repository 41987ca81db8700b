"""Arrow batches of texts as byte arrays, with vectorised words and hashes.

Texts travel to Python as UTF-8 bytes. A block of documents is one byte array
with document bounds, so that words, hashes and windows of all its documents
come from a few numpy calls instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# A random 64-bit value for each byte value, the same in every process.
_VALUES = np.random.Generator(np.random.PCG64(20240601)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
EXACT = _VALUES
_FOLD = np.arange(256)
_FOLD[65:91] += 32
LOWER = _VALUES[_FOLD]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about `limit` bytes of text; a longer text stays whole in its own block."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(size, dtype=np.int64) - size) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class Texts:
    """The texts of one block: `data` holds their bytes, document i at bounds[i]:bounds[i + 1]. Null is empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]
        self.rows = len(column)

    def prefix(self, values: np.ndarray = EXACT) -> np.ndarray:
        """Running polynomial sums, from which `span_hash` takes the hash of any span."""
        power, _ = _powers(1 << max(19, int(len(self.data)).bit_length()))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * power[:len(self.data)], out=sums[1:])
        return sums

    def words(self, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of other bytes than `separators`, and by document the index of its first word."""
        inside = ~separators[self.data]
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = self.bounds[1:-1]
        before[edges[edges < len(inside)]] = False
        after[edges[edges > 0] - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes give equal hashes wherever they stand."""
    _, inverse = _powers(1 << max(19, int(len(prefix) - 1).bit_length()))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def gram_hashes(prefix: np.ndarray, size: int) -> np.ndarray:
    """`span_hash` of the `size` bytes from each position on."""
    _, inverse = _powers(1 << max(19, int(len(prefix) - 1).bit_length()))
    return mix((prefix[size:] - prefix[:-size]) * inverse[:len(prefix) - size])


def row_of(first: np.ndarray) -> np.ndarray:
    """The row that each item belongs to, from the index of each row's first item and the total at the end."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the items of each row."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shared, later): whether an equal key stands anywhere else, and whether one stands before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return shared, later


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, limit: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Joins batches sorted by `key` into tables of about `limit` bytes that never cut a run of equal keys."""
    held: list[pa.RecordBatch] = []
    size = 0
    for whole in batches:
        step = max(1, int(limit * whole.num_rows / max(whole.nbytes, 1)))
        for start in range(0, whole.num_rows, step):
            batch = whole.slice(start, step)
            held.append(batch)
            size += batch.nbytes
            if size < limit:
                continue
            keys = batch.column(key)
            if len(held) > 1:
                keys = pa.concat_arrays([held[-2].column(key)[-1:], keys])
            new = np.flatnonzero(pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False))
            if len(new):
                cut = int(new[-1]) + (len(held) == 1)
                yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
                held = [batch.slice(cut)]
                size = held[0].nbytes
    if held:
        yield pa.Table.from_batches(held)
