"""How surprising the words of every text are, by a trigram model of all the others.

Modified Kneser-Ney over whole words. Texts are dealt to two halves by the least hash of their
word pairs, and each half is judged by the counts of the other, so no text vouches for itself or
for its copies, and few do for near copies.

Texts are held as blocks of words. For each order, blocks send their distinct n-grams to the range
of hashes that these fall into. There they are merged into one sorted array with their counts, and
each block is answered with the counts of its n-grams. For each half, one block is told that it
owns an n-gram; it counts it once towards the next lower order. Neither the number of n-grams nor
that of words is bounded, and no task holds more than a range of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsync.llm.text_batches import mix, range_hashes, words

#: Distinct n-grams that one range of hashes holds at about most.
RANGE_GRAMS = 3_000_000
#: Words in a row, each seen elsewhere behind the same two words, that make a copied passage.
COPIED_WORDS = 10
_BITS = 48
_START = np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: What a block stores of its words: hashes of the distinct ones, the place of each word among them, words per text.
BLOCK = "block long, half long, vocabulary binary, places binary, sizes binary"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers of at least zero as compressed bytes, equal bytes of all numbers side by side."""
    planes = np.ascontiguousarray(values, np.uint64).reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """The numbers of :func:`pack`."""
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, list]]:
    """The texts of each half, by number, and their block as the values of ``BLOCK``."""
    starts, ends, first = words(data, offsets)
    hashes, sizes = range_hashes(data, starts, ends), np.diff(first)
    pairs, least, full = mix(hashes * _STEP + np.roll(hashes, -1)), np.zeros(len(sizes), np.uint64), sizes > 0
    pairs[first[1:][sizes > 1] - 1] = np.iinfo(np.uint64).max  # the last word of a text has none behind it
    pairs[first[1:][sizes == 1] - 1] = hashes[first[1:][sizes == 1] - 1]
    if full.any():
        least[full] = np.minimum.reduceat(pairs, first[:-1][full])
    half = (mix(least) >> np.uint64(63)).astype(np.int64)
    for k in (0, 1):
        texts = np.flatnonzero(half == k)
        if len(texts):
            vocabulary, places = np.unique(hashes[np.repeat(half, sizes) == k], return_inverse=True)
            yield texts, [uuid.uuid4().int >> 65, k, pack(np.diff(vocabulary, prepend=np.uint64(0))), pack(places),
                          pack(sizes[texts])]


class _Grams:
    """The n-grams of a block. Two start marks stand before every text."""

    def __init__(self, row: dict):
        self.sizes = unpack(row["sizes"]).astype(np.int64)
        vocabulary = np.cumsum(unpack(row["vocabulary"]), dtype=np.uint64)
        starts = np.cumsum(self.sizes + 2) - self.sizes - 2
        real = np.ones(int((self.sizes + 2).sum()), bool)
        real[starts] = real[starts + 1] = False
        stream = np.full(len(real), _START)
        stream[real] = vocabulary[unpack(row["places"]).astype(np.int64)]
        pairs = mix(np.roll(stream, 1) * _STEP + stream)
        self.real, inner = np.flatnonzero(real), np.ones(len(real), bool)
        inner[starts] = False
        #: By order: where its n-grams end, and their hashes.
        self.ends = {1: np.arange(len(real)), 2: np.flatnonzero(inner), 3: self.real}
        self._hashes = {1: mix(stream), 2: pairs, 3: mix(np.roll(pairs, 1) * _STEP + stream)}

    def distinct(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct hashes, where each first ends, and for every place of the block its number among them."""
        ends = self.ends[order]
        keys, first, inverse = np.unique(self._hashes[order][ends] >> np.uint64(64 - _BITS), return_index=True,
                                         return_inverse=True)
        at = np.zeros(len(self._hashes[1]), np.int64)
        at[ends] = inverse
        return keys, ends[first], at


def _sent(row: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's n-grams and what it counts for them.

    That is how often an n-gram occurs, or for lower orders behind how many different words; then, over the words
    that follow it, the sum of their counts, and how many of them have a count of one, two and more.
    """
    grams = _Grams(row)
    keys, _, at = grams.distinct(order)
    if order == 3:
        return keys, np.bincount(at[grams.real], minlength=len(keys))[None]
    _, ends, _ = grams.distinct(order + 1)
    own = _answers(row, order + 1)[0]
    ends, own = ends[own > 0], own[own > 0]
    before = at[ends - 1]
    follow = [np.bincount(before, w, len(keys)) for w in (own, own == 1, own == 2, own > 2)]
    return keys, np.stack([np.bincount(at[ends], minlength=len(keys)), *follow]).astype(np.int64)


def _answers(row: dict, order: int) -> np.ndarray:
    parts = sorted(row[f"answers{order}"] or [], key=lambda part: part["range"])
    width = 2 if order == 3 else 6
    return np.concatenate([np.zeros((width, 0), np.int64),
                           *(unpack(p["counts"]).astype(np.int64).reshape(width, -1) for p in parts)], axis=1)


def _merge(table: pa.Table) -> pa.Table:
    """Merge one range of hashes and answer every block: what it owns, then the counts in the other half."""
    rows = table.to_pylist()
    keys = [np.cumsum(unpack(r["keys"]), dtype=np.uint64) * np.uint64(2) + np.uint64(r["half"]) for r in rows]
    counts = np.concatenate([unpack(r["counts"]).astype(np.int64).reshape(-1, len(k)) for r, k in zip(rows, keys)], axis=1)
    merged, first, inverse = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    sums = np.stack([np.bincount(inverse, c, len(merged)) for c in counts]).astype(np.int64)
    twin = np.minimum(np.searchsorted(merged, merged ^ np.uint64(1)), len(merged) - 1)
    other = np.where(merged[twin] == merged ^ np.uint64(1), sums[:, twin], 0)
    own = np.zeros(len(inverse), np.int64)
    own[first] = sums[0]
    ends = np.cumsum([0, *map(len, keys)])
    answers = [pack(np.concatenate([own[None, a:b], other[:, inverse[a:b]]]).ravel()) for a, b in zip(ends, ends[1:])]
    totals = []
    for half in (0, 1):
        mine = sums[0][(merged & np.uint64(1)) == half]
        totals += [*(int((mine == k).sum()) for k in (1, 2, 3, 4)), int((mine > 0).sum()), int(mine.sum())]
    return pa.table({"block": table["block"], "range": table["range"], "counts": pa.array(answers, pa.binary()),
                     "totals": pa.array([totals] + [None] * (len(rows) - 1), pa.list_(pa.int64()))})


def _discounts(n: list[int]) -> np.ndarray:
    """What counts of none, one, two and more are lowered by; one half where too few n-grams tell."""
    if min(n[:4]) == 0:
        return np.array([0, 0.5, 0.5, 0.5])
    ratio = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * ratio * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0, *np.clip(found, 0.05, [0.95, 1.95, 2.95])])


def _surprise(row: dict, totals: dict[int, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Negative log probability of the words of a block that are judged, and how many those are for each text.

    A text is judged by the first occurrence of each of its words, so that one sign between all words doesn't
    decide. Passages of ``COPIED_WORDS`` words that the other half has too are left out: they are copies.
    """
    grams, other = _Grams(row), 1 - row["half"]
    prob = following = None
    for order in (1, 2, 3):
        n = totals[order][6 * other:6 * other + 6]
        cut, at = _discounts(n), grams.distinct(order)[2]
        answers = _answers(row, order)
        count = answers[1][at[grams.real]]
        if order == 1:
            # All words that the other half lacks share the chance of one more word.
            total, kinds, prob = n[5], (n[0], n[1], n[4] - n[0] - n[1]), 1 / (n[4] + 1)
        else:
            total, *kinds = following
        left = np.where(total > 0, sum(k * c for k, c in zip(kinds, cut[1:])) / np.maximum(total, 1), 1.0)
        prob = (count - cut[np.minimum(count, 3)]) / np.maximum(total, 1) + left * prob
        if order < 3:
            following = answers[2:][:, at[grams.real - 1]]
    texts, seen = np.repeat(np.arange(len(grams.sizes)), grams.sizes), count > 0
    judged = np.zeros(len(texts), bool)
    places = unpack(row["places"]).astype(np.int64)
    judged[np.unique(texts * (places.max(initial=0) + 1) + places, return_index=True)[1]] = True
    turns = np.flatnonzero(np.diff(texts * 2 + seen, prepend=-1))
    judged &= ~(seen & np.repeat(np.diff(np.append(turns, len(texts))) >= COPIED_WORDS, np.diff(np.append(turns, len(texts)))))
    return -np.log(prob[judged]), np.bincount(texts[judged], minlength=len(grams.sizes))


def score_blocks(stored: DataFrame, folder: str, carried: list[str]) -> DataFrame:
    """Mean surprise of the texts in ``stored``: a table with the columns of ``BLOCK``, ``n_block_words`` and ``carried``.

    Returns ``carried``, ``surprise`` and ``chance``, the standard error of that mean. Both have one value per text of
    the block, null for texts without words to judge.
    Steps are written under ``folder``.
    """
    spark, totals, answered = stored.sparkSession, {}, {}
    size = stored.agg(F.sum("n_block_words")).first()[0] or 0
    ranges = size // RANGE_GRAMS + 1
    columns = [c.split()[0] for c in BLOCK.split(", ")]
    for order in (3, 2, 1):
        def send(batches, order=order):
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    keys, counts = _sent(row, order)
                    cuts = np.searchsorted(keys, [(r << _BITS) // ranges for r in range(ranges + 1)])
                    for r, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        if b > a:
                            yield pa.RecordBatch.from_pylist([{
                                "range": r, "block": row["block"], "half": row["half"],
                                "keys": pack(np.diff(keys[a:b], prepend=np.uint64(0))), "counts": pack(counts[:, a:b].ravel())}])

        asked = stored.select(*columns)
        if order < 3:
            asked = asked.join(answered[order + 1], "block", "left")
        (asked.mapInArrow(send, "range long, block long, half long, keys binary, counts binary").groupBy("range")
         .applyInArrow(_merge, "block long, range long, counts binary, totals array<long>")
         .write.parquet(f"{folder}/order{order}"))
        answers = spark.read.parquet(f"{folder}/order{order}")
        summed = answers.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
        totals[order] = [n for _, n in sorted(summed)] or [0] * 12
        answered[order] = answers.groupBy("block").agg(F.collect_list(F.struct("range", "counts")).alias(f"answers{order}"))

    def judge(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                one = batch.slice(k, 1)
                each, sizes = _surprise(one.select([*columns, "answers1", "answers2", "answers3"]).to_pylist()[0], totals)
                ends, count = np.concatenate([[0], np.cumsum(sizes)]), np.maximum(sizes, 1)
                mean, square = (np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) / count for x in (each, each**2))
                chance = np.sqrt(np.maximum(square - mean**2, 0) / count)
                yield pa.RecordBatch.from_arrays(
                    [*(one.column(c) for c in carried),
                     *(pa.ListArray.from_arrays([0, len(x)], pa.array(x, mask=sizes == 0)) for x in (mean, chance))],
                    [*carried, "surprise", "chance"])

    joined = stored
    for order in (1, 2, 3):
        joined = joined.join(answered[order], "block", "left")
    kinds = ", ".join(f"{c} {stored.schema[c].dataType.simpleString()}" for c in carried)
    return joined.mapInArrow(judge, f"{kinds}, surprise array<double>, chance array<double>")
