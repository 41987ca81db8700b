"""Score texts by a bigram model whose counts live in a log-frequency Bloom filter.

Counts are rounded to powers of two. The filter holds an n-gram once for each
level up to its own, so probing level by level until one is missing gives the
count back. Words and the more frequent word pairs are in a filter of bounded
size that every worker gets. Most pairs occur once and would fill any memory as the
corpus grows. Those are looked up by a join: texts send the pairs that the filter
lacks to where the corpus's rare pairs are, and get back what they add to the score.
If the filter has no room for all words either, the exact counts of the rarest come
by a join too, before the pairs next to them are scored. So no word or pair is left
out, whatever the size of the corpus.

Beside the model, each text gets its exact add-one unigram score: counts of frequent
words are broadcast, the other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.llm.texts import LOWER, Texts, blocks, mix, row_of, row_sums, span_hash, whole_groups
from tubelake.runtime import shared_dir

FILTER_BITS = 28          # at most 2 ** 28 bits, 32 MB
BITS_PER_ITEM, PROBES = 8, 3
SEGMENTS = 8              # the filter is built in 2 ** 8 parts
FREQUENT_WORDS = 1 << 20
PAIR_SHARE = 0.5          # what the pair's own frequency counts beside the word's
BUCKET_BYTES = 1 << 22    # text per bucket of n-gram counts
KEYS_AT_ONCE = 1 << 22
LEVELS = 64
# The count that a level stands for: none, 1, 2 to 3, 4 to 7, ...
MEANS = np.concatenate(([0.0], 0.75 * 2.0 ** np.arange(1, LEVELS) - 0.5))

_ODD = np.uint64(1)
_END = np.uint64(0x5D588B656C078966)


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's words and its end mark, and by document the index of its first token."""
    starts, ends, first = texts.words()
    out = np.full(len(starts) + texts.rows, _END)
    out[np.arange(len(starts)) + row_of(first)] = span_hash(texts.prefix(LOWER), starts, ends) & ~_ODD
    return out, first + np.arange(texts.rows + 1)


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each; a document's first follows an end mark."""
    return np.concatenate(([_END], tokens[:-1]))


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before."""
    return mix(before * np.uint64(3) + tokens) | _ODD


def _by_bucket(bits: int, keys: np.ndarray, *values: np.ndarray) -> dict[int, list[bytes]]:
    """Sorted keys with their values, as bytes, by the leading `bits` of a key."""
    bucket = (keys >> np.uint64(64 - bits)).view(np.int64)
    cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True]))) if len(keys) else np.zeros(1, np.int64)
    return {int(bucket[a]): [x[a:b].tobytes() for x in (keys, *values)] for a, b in zip(cuts.tolist(), cuts[1:].tolist())}


def _batch(columns: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, pa.int64() if name == "bucket" else pa.binary()) for name, values in columns.items()], list(columns))


def _joined(rows: pa.Table | pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x or b"" for x in rows.column(name).to_pylist()), kind)


def _level(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1].astype(np.uint8)  # 1 for 1, 2 for 2 and 3, 3 for 4 to 7, ...


_GRAMS = "bucket bigint, words binary, counts binary, pairs binary, levels binary"


def bucket_bits(texts: DataFrame) -> int:
    """How many leading bits of a key name its bucket, so that a bucket holds about BUCKET_BYTES of text."""
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(SEGMENTS, ceil(log2(max(size / BUCKET_BYTES, 1))))


def count_grams(texts: DataFrame, bits: int) -> DataFrame:
    """Exact counts of all words and levels of word pairs, sorted and packed by bucket; from `text` (bytes) and `held_out`.

    A pair seen once is kept only if a held-out text has it as well. A text that was
    learned from needs none of these: what the counts lack there was seen there alone.
    """

    def packed(held: list[np.ndarray], learned: bool) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        found = _by_bucket(bits, keys, counts.astype(np.uint32) * np.uint32(learned))
        return _batch({"bucket": list(found), "keys": [x[0] for x in found.values()], "counts": [x[1] for x in found.values()]})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[np.ndarray]] = {True: [], False: []}
        for block in blocks(batches):
            for learned, keys in held.items():
                own = block.filter(pc.equal(block.column("held_out"), not learned))
                if own.num_rows:
                    tokens, _ = _tokens(Texts(own.column("text")))
                    pairs = _pairs(_before(tokens), tokens)
                    keys += [tokens, pairs] if learned else [pairs]
                if sum(map(len, keys)) > KEYS_AT_ONCE:
                    yield packed(keys, learned)
                    keys.clear()
        for learned, keys in held.items():
            if keys:
                yield packed(keys, learned)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            keys, counts = _joined(table, "keys", np.uint64), _joined(table, "counts", np.uint32).astype(np.uint64)
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            # A count of zero comes from a held-out text.
            asked = np.logical_or.reduceat(counts == 0, new)
            keys, counts = keys[new], np.add.reduceat(counts, new)
            word = keys & _ODD == 0
            kept = word | (counts > 1) | (asked & (counts == 1))
            keys, counts, word = keys[kept], counts[kept], word[kept]
            words, pairs = _by_bucket(bits, keys[word], counts[word]), _by_bucket(bits, keys[~word], _level(counts[~word]))
            found = {b: [*words.get(b, (b"", b"")), *pairs.get(b, (b"", b""))] for b in sorted({*words, *pairs})}
            yield _batch({"bucket": list(found), **{name: [x[i] for x in found.values()] for i, name in enumerate(("words", "counts", "pairs", "levels"))}})

    return texts.mapInArrow(count, "bucket bigint, keys binary, counts binary").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, _GRAMS)


def _places(keys: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    """Places within a key's segment that stand for the key at this level."""
    for probe in range(PROBES):
        yield mix(keys + np.uint64(level * PROBES + probe + 1)) & np.uint64((1 << (bits - SEGMENTS)) - 1)


class BigramModel:
    """The filter and what turns levels into probabilities; small enough to broadcast."""

    def __init__(self, grams: DataFrame):
        def levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, total = np.zeros(2 * LEVELS, np.int64), 0
            for batch in batches:
                counts = _joined(batch, "counts", np.uint64)
                n[:LEVELS] += np.bincount(_level(counts), minlength=LEVELS)
                n[LEVELS:] += np.bincount(_joined(batch, "levels", np.uint8), minlength=LEVELS)
                total += int(counts.sum())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, 2 * LEVELS)), pa.array([total, *n.tolist()])], ["place", "n"])

        found = grams.mapInArrow(levels, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        n = np.zeros(2 * LEVELS + 1, np.int64)
        n[found["place"] + 1] = found["n"]
        self.tokens, n = int(n[0]), n[1:].reshape(2, LEVELS)
        self.words = int(n[0].sum())

        # An n-gram takes one item for each level from the least to its own.
        def items(order: int, least: int) -> int:
            return sum(int(n[order, k]) * (k - least + 1) for k in range(least, LEVELS))
        room = (1 << FILTER_BITS) // BITS_PER_ITEM
        least_word = next(k for k in range(1, LEVELS + 1) if items(0, k) <= room)
        least_pair = next(k for k in range(2, LEVELS + 1) if items(0, least_word) + items(1, k) <= room)
        self.least = np.array([least_word, least_pair])
        # Frequent words are all in the filter, so a word that it lacks is never one of them.
        self.frequent_level = next(k for k in range(least_word, LEVELS + 1) if n[0, k:].sum() <= FREQUENT_WORDS)
        self.bits = min(FILTER_BITS, max(SEGMENTS + 6, ceil(log2(max((items(0, least_word) + items(1, least_pair)) * BITS_PER_ITEM, 1)))))
        self.filter = self._filled(grams)

    def _filled(self, grams: DataFrame) -> np.ndarray:
        bits, least = self.bits, self.least

        def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = np.concatenate((_joined(batch, "words", np.uint64), _joined(batch, "pairs", np.uint64)))
                level = np.concatenate((_level(_joined(batch, "counts", np.uint64)), _joined(batch, "levels", np.uint8)))
                kept = np.flatnonzero(level >= least[(keys & _ODD).astype(np.int64)])
                kept = kept[np.argsort(keys[kept])]
                found = _by_bucket(SEGMENTS, keys[kept], level[kept])
                yield _batch({"bucket": list(found), "keys": [x[0] for x in found.values()], "levels": [x[1] for x in found.values()]})

        def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in whole_groups(batches, "bucket"):
                keys, level = _joined(table, "keys", np.uint64), _joined(table, "levels", np.uint8)
                segment, first = (keys >> np.uint64(64 - SEGMENTS)).view(np.int64), least[(keys & _ODD).astype(np.int64)]
                for s in np.unique(segment).tolist():
                    part, own = np.zeros(1 << (bits - SEGMENTS), bool), segment == s
                    for k in range(int(first[own].min()), int(level[own].max()) + 1):
                        for place in _places(keys[own & (first <= k) & (k <= level)], k, bits):
                            part[place] = True
                    yield pa.RecordBatch.from_arrays([pa.array([s]), pa.array([np.packbits(part, bitorder="little").tobytes()])], ["segment", "part"])

        parts = grams.mapInArrow(choose, "bucket bigint, keys binary, levels binary").repartition("bucket").sortWithinPartitions("bucket") \
            .mapInArrow(fill, "segment bigint, part binary").toArrow()
        out = np.zeros((1 << SEGMENTS, 1 << (bits - SEGMENTS - 3)), np.uint8)
        for segment, part in zip(parts["segment"].to_pylist(), parts["part"]):
            out[segment] = np.frombuffer(part.as_buffer(), np.uint8)
        return out.ravel()

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level up to which the filter holds each key; 0 if it doesn't."""
        first = self.least[(keys & _ODD).astype(np.int64)]
        level, start = np.zeros(len(keys), np.int64), (keys >> np.uint64(64 - SEGMENTS)) << np.uint64(self.bits - SEGMENTS)
        at, k = np.arange(len(keys)), first.copy()
        while len(at):
            held = np.ones(len(at), bool)
            for probe in range(PROBES):
                place = mix(keys[at] + (k * PROBES + probe + 1).astype(np.uint64)) & np.uint64((1 << (self.bits - SEGMENTS)) - 1)
                place += start[at]
                held &= self.filter[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
            at, k = at[held], k[held]
            level[at] = k
            at, k = at[k < LEVELS - 1], k[k < LEVELS - 1] + 1
        return level

    def alone(self, level: np.ndarray) -> np.ndarray:
        """Probability of a word by its level; every unknown word has its own small one."""
        return (MEANS[level] + 1) / (self.tokens + self.words + 1)

    def scores(self, pairs: np.ndarray, before: np.ndarray, own: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(log10 probability of each token after the one before, a code of both words' levels, and whether to look the pair up).

        `before` and `own` are the levels of both words. `learned` marks tokens of texts that
        the model learned from. A pair that the filter lacks was seen there at least once; the
        last bit of the code says so.
        """
        different, pair_at = np.unique(pairs, return_inverse=True)
        pair = self.levels(different)[pair_at]
        lacking = pair == 0
        pair[learned & lacking] = 1
        share = np.where(before > 0, PAIR_SHARE, 0.0)
        follows = np.minimum(MEANS[pair], MEANS[before]) / np.maximum(MEANS[before], 1)
        # If the filter lacks only pairs seen once, the texts learned from have nothing to look up.
        rare = lacking & (own > 0) & (before > 0) & (~learned | (self.least[1] > 2))
        return np.log10(share * follows + (1 - share) * self.alone(own)), ((own * LEVELS + before) * 2 + learned).astype(np.uint16), rare

    def gains(self, level: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """What a pair of this level adds to the score that was made before its count was known."""
        own, before = np.divmod(levels.astype(np.int64) // 2, LEVELS)

        def probability(level: np.ndarray) -> np.ndarray:
            return PAIR_SHARE * np.minimum(MEANS[level], MEANS[before]) / MEANS[before] + (1 - PAIR_SHARE) * self.alone(own)
        return np.log10(probability(level) / probability(levels & 1))


def _packed_by_row(first: np.ndarray, chosen: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
    """The chosen items of each value as bytes, one entry per row."""
    cuts = np.concatenate(([0], np.cumsum(chosen)))[first].tolist()
    return [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (v[chosen] for v in values)]


def _settled(open_tokens: DataFrame, known) -> DataFrame:
    """(row, gain, pairs, levels): scores of the tokens that wait for words too rare for the filter, and their pairs to look up.

    `open_tokens` has, by row, those tokens after the ones before them (`open`) and the
    exact counts of the row's rare words (`rare`).
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value[0]
        for batch in batches:
            both = _joined(batch, "open", np.uint64).reshape(-1, 2)
            first = np.concatenate(([0], np.cumsum(pc.binary_length(batch.column("open")).to_numpy() // 16, dtype=np.int64)))
            rare = batch.column("rare").flatten()
            words, at = np.unique(rare.field("word").to_numpy().view(np.uint64), return_index=True)
            different, back = np.unique(both, return_inverse=True)
            level = model.levels(different)
            _, place, own = np.intersect1d(different, words, assume_unique=True, return_indices=True)
            level[place] = _level(rare.field("count").to_numpy()[at[own]])
            before, own = level[back.reshape(-1, 2)].T
            pairs, learned = _pairs(*both.T), pc.invert(batch.column("held_out")).to_numpy(zero_copy_only=False)
            scores, levels, asked = model.scores(pairs, before, own, learned[row_of(first)])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(row_sums(scores, first)), *_packed_by_row(first, asked, pairs, levels)],
                                             ["row", "gain", "pairs", "levels"])
    return open_tokens.mapInArrow(run, "row bigint, gain double, pairs binary, levels binary")


def _rare_pairs(scored: DataFrame, grams: DataFrame, known, bits: int) -> DataFrame:
    """(row, gain): what pairs too rare for the filter add to the texts that hold them; a row may repeat.

    `scored` has each text's unknown pairs. They go to the buckets that hold the corpus's
    pairs. A bucket's own pairs come first there, so texts' pairs pass by in batches and are
    never gathered, however many texts share one.
    """
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            keys, levels, rows = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(keys)
            found = _by_bucket(bits, keys[order], levels[order], rows[order])
            return _batch({"bucket": list(found), **{name: [x[i] for x in found.values()] for i, name in enumerate(("pairs", "levels", "rows"))}})
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            keys = _joined(batch, "pairs", np.uint64)
            size = np.array([len(x) // 8 for x in batch.column("pairs").to_pylist()], np.int64)
            if len(keys):
                held.append((keys, _joined(batch, "levels", np.uint16), np.repeat(batch.column("row").to_numpy(), size)))
            if sum(len(x[0]) for x in held) > KEYS_AT_ONCE:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def below_filter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, levels = _joined(batch, "pairs", np.uint64), _joined(batch, "levels", np.uint8)
            own = levels < known.value[0].least[1]
            found = _by_bucket(bits, keys[own], levels[own])
            yield _batch({"bucket": list(found), "pairs": [x[0] for x in found.values()], "levels": [x[1] for x in found.values()]})

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value[0]
        bucket, pairs, level = None, np.zeros(0, np.uint64), np.zeros(0, np.uint8)
        for batch in batches:
            rows, gains = [], []
            for at, keys, levels, places in zip(*(batch.column(c).to_pylist() for c in ("bucket", "pairs", "levels", "rows"))):
                keys = np.frombuffer(keys, np.uint64)
                if places is None:
                    bucket, pairs, level = at, keys, np.frombuffer(levels, np.uint8)
                elif at == bucket and len(pairs):
                    place = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
                    found = pairs[place] == keys
                    own, back = np.unique(np.frombuffer(places, np.int64)[found], return_inverse=True)
                    rows.append(own)
                    gains.append(np.bincount(back, model.gains(level[place[found]], np.frombuffer(levels, np.uint16)[found]), len(own)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows)), pa.array(np.concatenate(gains))], ["row", "gain"])

    asked = scored.select("row", "pairs", "levels").mapInArrow(ask, "bucket bigint, pairs binary, levels binary, rows binary")
    rare = grams.mapInArrow(below_filter, "bucket bigint, pairs binary, levels binary")
    held = rare.select("bucket", "pairs", "levels", F.lit(None).cast("binary").alias("rows"))
    return asked.unionByName(held).repartition("bucket").sortWithinPartitions("bucket", F.col("rows").isNotNull()) \
        .mapInArrow(answer, "row bigint, gain double")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Documents learn or are held out by crc32 of their id as text, modulo `folds`;
    one without id learns. Tokens are lower-cased words and an end mark, so an
    empty or null text has one. base_score is the exact add-one unigram log10
    probability, score that of the model, in which half of a word's probability comes
    from the word before. Repeated rows count and are scored each.
    """
    shared_dir(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == held_out_fold, F.lit(False))
    texts = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    bits = bucket_bits(texts)
    grams = count_grams(texts.select("held_out", "text"), bits).checkpoint()
    model = BigramModel(grams)
    least = model.frequent_level

    def words(frequent: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, counts = _joined(batch, "words", np.uint64), _joined(batch, "counts", np.uint64)
                own = (_level(counts) >= least) == frequent
                yield pa.RecordBatch.from_arrays([pa.array(keys[own].view(np.int64)), pa.array(counts[own].astype(np.int64))], ["word", "count"])
        return grams.mapInArrow(run, "word bigint, count bigint")

    frequent = words(True).toArrow()
    keys, counts = frequent["word"].to_numpy().view(np.uint64), frequent["count"].to_numpy()
    order = np.argsort(keys)
    known = docs.sparkSession.sparkContext.broadcast((model, keys[order], counts[order]))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, counts = known.value
        for block in blocks(batches):
            tokens, first = _tokens(Texts(block.column("text")))
            place = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
            found = words[place] == tokens if len(words) else np.zeros(len(tokens), bool)
            exact = np.zeros(len(tokens))
            exact[found] = np.log10(counts[place[found]] + 1.0)
            rest = np.concatenate(([0], np.cumsum(~found)))[first].astype(np.int32)
            learned = pc.invert(block.column("held_out")).to_numpy(zero_copy_only=False)
            different, at = np.unique(tokens, return_inverse=True)
            own, last = model.levels(different)[at], _before(tokens)
            before = np.concatenate((model.levels(last[:1]), own[:-1]))
            pairs = _pairs(last, tokens)
            scores, levels, rare = model.scores(pairs, before, own, learned[row_of(first)])
            # Where the filter has no room for all words, one that it lacks may still be known.
            waits = ((own == 0) | (before == 0)) & (model.least[0] > 1)
            scores[waits] = 0
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("held_out"), pa.array(np.diff(first)), pa.array(row_sums(found, first)),
                 pa.array(row_sums(exact, first)), pa.array(row_sums(scores, first)),
                 pa.ListArray.from_arrays(pa.array(rest), pa.array(tokens[~found].view(np.int64))),
                 *_packed_by_row(first, rare & ~waits, pairs, levels), *_packed_by_row(first, waits, np.stack((last, tokens), axis=1))],
                ["id", "held_out", "n_tokens", "n_known", "exact", "score", "rest", "pairs", "levels", "open"])

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = texts.mapInArrow(score, f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, exact double, score double, rest array<bigint>,"
                                     " pairs binary, levels binary, open binary").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # The filter lacks words of fewer occurrences than this.
    rare = F.when(F.col("count") < 1 << int(model.least[0]) - 1, F.struct("word", "count"))
    rest = scored.select("row", F.explode("rest").alias("word")).join(words(False), "word") \
        .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more"),
                            *([F.collect_set(rare).alias("rare")] if model.least[0] > 1 else []))
    asked = scored.select("row", "pairs", "levels")
    if model.least[0] > 1:
        rest = rest.checkpoint()
        settled = _settled(scored.where(F.length("open") > 0).select("row", "held_out", "open").join(rest.select("row", "rare"), "row", "left"), known).checkpoint()
        gains = _rare_pairs(asked.unionByName(settled.select("row", "pairs", "levels")), grams, known, bits).unionByName(settled.select("row", "gain"))
    else:
        gains = _rare_pairs(asked, grams, known, bits)
    gains = gains.groupBy("row").agg(F.sum("gain").alias("gain"))
    return scored.drop("rest", "pairs", "levels", "open").join(rest.drop("rare"), "row", "left").join(gains, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("exact") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(model.tokens + model.words + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"))
