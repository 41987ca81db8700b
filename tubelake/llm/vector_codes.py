"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are compared as whole numbers, so every run and every partitioning gives
the same codebooks. The nearest entry is found by equal-average search: the
squared gap between two sums, over the number of components, never exceeds the
squared distance. Entries sorted by their sum are tried outward from a part's own
sum, until that bound rules out all that are left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubelake.operators.skew import salted_lookup
from tubelake.runtime import shared_dir

ROWS_AT_ONCE, ENTRIES_AT_ONCE = 512, 16
FEW_LABELS = 100_000  # totals of so many labels are broadcast


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the entry nearest to each part; of equally near ones the first."""
    width = parts.shape[1]
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * int(largest) ** 2 * max(width, 1) < 1 << 53:  # then sums of floats are exact, and products of matrices fast
        parts, entries = parts.astype(np.float64), entries.astype(np.float64)
    sums, own = entries.sum(1), parts.sum(1)
    order = np.argsort(sums, kind="stable")
    sums, entries = sums[order], entries[order]
    squares, own_squares = (entries ** 2).sum(1), (parts ** 2).sum(1)
    index = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.iinfo(np.int64).max if parts.dtype == np.int64 else np.inf, parts.dtype)

    def compare(rows: np.ndarray, start: int, stop: int) -> None:
        distance = own_squares[rows, None] - 2 * (parts[rows] @ entries[start:stop].T) + squares[start:stop]
        least = distance.min(1)
        first = np.where(distance == least[:, None], order[start:stop], len(entries)).min(1)
        better = (least < best[rows]) | ((least == best[rows]) & (first < index[rows]))
        best[rows[better]], index[rows[better]] = least[better], first[better]

    by_sum = np.argsort(own, kind="stable")
    for begin in range(0, len(parts), ROWS_AT_ONCE):
        lower = upper = by_sum[begin:begin + ROWS_AT_ONCE]
        left = right = int(np.searchsorted(sums, own[upper[len(upper) // 2]]))
        while len(lower) or len(upper):
            if right < len(sums):
                gap = np.maximum(sums[right] - own[upper], 0).astype(np.float64)
                upper = upper[~(gap ** 2 / max(width, 1) > best[upper])]
            else:
                upper = upper[:0]
            if len(upper):
                compare(upper, right, min(right + ENTRIES_AT_ONCE, len(sums)))
                right += ENTRIES_AT_ONCE
            if left > 0:
                gap = np.maximum(own[lower] - sums[left - 1], 0).astype(np.float64)
                lower = lower[~(gap ** 2 / max(width, 1) > best[lower])]
            else:
                lower = lower[:0]
            if len(lower):
                compare(lower, max(left - ENTRIES_AT_ONCE, 0), left)
                left -= ENTRIES_AT_ONCE
    return index, best.astype(np.int64)


def _whole(column: pa.Array, scale: int, parts: int, width: int) -> np.ndarray:
    """Vectors as whole numbers: rows x parts x width."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Squared distances of larger numbers don't fit into 64 bits.
    most = int((2 ** 61 / max(width, 1)) ** 0.5)
    out = np.zeros((len(values), parts * width), np.int64)
    out[:, :values.shape[1]] = np.clip(np.floor(values * scale), -most, most)
    return out.reshape(len(values), parts, width)


def _is_complete(vector: Column) -> Column:
    """True for a vector of finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def train_codebooks(vectors: DataFrame, seeds: np.ndarray, scale: int, rounds: int) -> np.ndarray:
    """Codebooks (parts x entries x width) after `rounds` of assigning all vectors and averaging; `seeds` has the first ones.

    Each task adds up its own parts by entry, so only sums are shuffled, and only
    the codebooks' sums reach the driver. An entry that no part chose stays.
    """
    books = seeds
    parts, entries, width = seeds.shape

    def add_up(books: np.ndarray):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
            for batch in batches:
                rows = _whole(batch.column(0), scale, parts, width)
                for p in range(parts):
                    chosen, _ = nearest(rows[:, p], books[p])
                    order = np.argsort(chosen, kind="stable")
                    used, first = np.unique(chosen[order], return_index=True)
                    if len(used):
                        total[p, used] += np.add.reduceat(rows[order, p], first, axis=0)
                        count[p] += np.bincount(chosen, minlength=entries)
            p, e = np.nonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(e), pa.array(count[p, e]), pa.array(list(total[p, e]), pa.list_(pa.int64()))],
                                             ["part", "entry", "n", "total"])
        return run

    for _ in range(rounds):
        sums = vectors.mapInArrow(add_up(books), "part bigint, entry bigint, n bigint, total array<bigint>").groupBy("part", "entry") \
            .agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)]).collect()
        books = books.copy()
        for part, entry, n, *total in sums:
            books[part, entry] = [x // n for x in total]
    return books


def _add_label_totals(rows: DataFrame) -> DataFrame:
    """Adds label_error, the sum of `error` over the rows with the same label; rows without one share a total."""
    rows = rows.withColumn("_key", F.coalesce(F.concat(F.lit("="), F.col("_label").cast("string")), F.lit("")))
    totals = rows.groupBy("_key").agg(F.sum("error").alias("label_error")).checkpoint()
    if totals.count() <= FEW_LABELS:
        return rows.join(F.broadcast(totals), "_key")
    return salted_lookup(rows, totals, "_key", F.col("code"))


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """One row per complete vector: id, code, error, label_error and codebooks_sha256.

    Components become floor(scale * x). Vectors are cut into `parts` equal parts,
    with zeros added if the length doesn't divide. Each part's codebook starts from
    the vectors of the smallest ids (at most `entries`, 256 at most) and is averaged
    `rounds` times over all vectors. `code` has two hex digits per part, `error` is
    the squared distance to the entries, `label_error` its sum over the label, and
    the digest covers all final entries.

    Vectors that are null or hold a null or infinite component are left out, as are
    those of another length than the first one by id. Repeated rows count each and
    are returned each; a missing id comes last in the order of ids. Components beyond
    what squared distances of 64 bits allow (about 370,000 for 16 a part) count as
    that limit. An empty table gives no rows.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(vector_col).alias("_vector"), F.col(id_col).alias("_id"), F.col(label_col).alias("_label")) \
        .where(_is_complete(F.col("_vector")))
    first = rows.orderBy(F.col("_id").asc_nulls_last(), "_vector").limit(1).select(F.size("_vector")).first()
    length = first[0] if first else 0
    rows, width = rows.where(F.size("_vector") == length), -(-length // parts)
    seeds = rows.orderBy(F.col("_id").asc_nulls_last(), "_vector").limit(entries).select("_vector").toArrow()["_vector"].combine_chunks()
    books = _whole(seeds, scale, parts, width).transpose(1, 0, 2) if first else np.zeros((parts, 0, 0), np.int64)
    if first:
        books = train_codebooks(rows.select("_vector"), books, scale, rounds)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column("_vector"), scale, parts, width)
            found = [nearest(whole[:, p], books[p]) for p in range(parts)]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8).tobytes().hex()
            size = 2 * parts
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_label"), pa.array([codes[i:i + size] for i in range(0, len(codes), size)], pa.string()),
                 pa.array(sum(distance for _, distance in found))], ["_id", "_label", "code", "error"])

    id_type, label_type = (rows.schema[c].dataType.simpleString() for c in ("_id", "_label"))
    coded = rows.mapInArrow(encode, f"_id {id_type}, _label {label_type}, code string, error bigint").checkpoint()
    return _add_label_totals(coded).select(F.col("_id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
