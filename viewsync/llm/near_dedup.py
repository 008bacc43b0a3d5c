"""Near-duplicate documents by b-bit MinHash.

Bands of minima find candidates. The signatures that compare them keep four low bits of each
minimum, packed, so counting bits estimates the similarity; agreement by chance is taken off.
Pairs that may reach the threshold are confirmed on their full shingle sets.

Documents with the same shingles are one from the start. Candidates are gathered by components,
whose members are dealt into bounded chunks, and each pair of chunks is compared by itself. It
returns a spanning forest of its links, never all pairs, so nothing grows with the square of a
group and no link between different texts is missed for want of room.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsync.llm.components import connected_components
from viewsync.llm.packed_rows import packed
from viewsync.llm.text_batches import lower_ascii, mix, range_hashes, text_slices, words
from viewsync.session import scratch_path

#: Minima per band; the number of bands follows from the threshold.
_ROWS = 6
#: Chance to miss a pair just at the threshold.
_MISS = 1e-6
#: Documents and shingles of a chunk, on average.
_CHUNK_DOCS, _CHUNK_SHINGLES = 128, 400_000
#: Standard errors by which an estimate may fall short of the threshold before a pair is confirmed.
_MARGIN = 4.5


def _bands(percent: int) -> int:
    return math.ceil(math.log(_MISS) / math.log1p(-((percent / 100) ** _ROWS)))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``size``-word shingles of each text, sorted, and the texts' offsets among them.

    A-Z count as lower case. A text with fewer words has all of them as its one shingle.
    """
    starts, ends, first = words(lower_ascii(data), offsets)
    hashes = np.concatenate([range_hashes(lower_ascii(data), starts, ends), np.zeros(size, np.uint64)])
    n_words = np.diff(first)
    last = np.repeat(first[1:], n_words)  # behind the last word of the text that each word is in
    place = np.arange(len(starts))
    joined = np.zeros(len(starts), np.uint64)
    for k in range(size):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + np.where(place + k < last, hashes[k:k + len(starts)], 0)
    full = (place + size <= last) | (place == np.repeat(first[:-1], n_words))
    joined, counts = mix(joined), np.concatenate([[0], np.cumsum(full)])[first]
    joined = joined[full]
    sets = [np.unique(joined[a:b]) for a, b in zip(counts[:-1], counts[1:])]
    return (np.concatenate(sets) if sets else joined), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def minima(shingles: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """``count`` independent minima per set, one row for each set that isn't empty."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    factors = np.random.default_rng(17).integers(1, 2**32, (count, 2), dtype=np.uint32)
    found = np.empty((count, len(starts)), np.uint32)
    if len(starts):
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        for k, (a, b) in enumerate(factors):
            found[k] = np.minimum.reduceat(values * (a | np.uint32(1)) + b, starts)
    return found.T


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document its number of shingles, the hash of its set and its band keys."""
    bands = _bands(percent)

    def run(batches):
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(2)):
                shingles, ends = shingle_sets(data, offsets, size)
                counts = np.diff(ends)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
                lowest = minima(shingles, ends, _ROWS * bands).astype(np.uint64).reshape(-1, bands, _ROWS)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), lowest.shape[:2])
                for k in range(_ROWS):
                    keys = mix(keys + lowest[:, :, k] * np.uint64(0x9E3779B97F4A7C15))
                lists = np.concatenate([[0], np.cumsum((counts > 0) * bands)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(first, last - first) for c in (0, 1)]
                    + [pa.array(counts), pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)),
                       pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(keys.ravel().view(np.int64)))],
                    ["doc_id", "text_key", "n_shingles", "set_id", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, text_key long, n_shingles long, set_id long, bands array<long>")


def estimate(packed: np.ndarray, others: np.ndarray, count: int) -> np.ndarray:
    """Similarity of every row of ``packed`` to every row of ``others`` from four bits of each minimum."""
    differ = np.zeros((len(packed), len(others)), np.int64)
    ones = np.uint64(0x1111111111111111)
    for column in range(packed.shape[1]):
        x = packed[:, column, None] ^ others[None, :, column]
        x |= x >> np.uint64(2)
        x |= x >> np.uint64(1)
        differ += np.bitwise_count(x & ones)
    return (1 - differ / count - 1 / 16) / (1 - 1 / 16)


def _pack(lowest: np.ndarray) -> np.ndarray:
    """The four low bits of each minimum, sixteen to a word."""
    bits = (lowest & 15).astype(np.uint64).reshape(len(lowest), -1, 16)
    return (bits << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(2, dtype=np.uint64)


def compare_chunks(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links between the texts of two chunks (or inside one) that a spanning forest needs."""
    count = math.ceil(_ROWS * _bands(percent) / 16) * 16
    table = table.sort_by("chunk")
    ids, chunks = (table.column(c).to_numpy() for c in ("set_id", "chunk"))
    sets, packed = [], []
    for _, _, data, offsets in text_slices(table.column("text")):
        shingles, ends = shingle_sets(data, offsets, size)
        sets += [shingles[a:b] for a, b in zip(ends[:-1], ends[1:])]
        packed.append(_pack(minima(shingles, ends, count)))
    packed = np.concatenate(packed)
    half = int(np.searchsorted(chunks, chunks[-1]))  # zero inside one chunk
    left, right = (slice(0, half), slice(half, None)) if half else (slice(None), slice(None))
    guess = estimate(packed[left], packed[right], count)
    wanted = percent / 100
    near = guess >= wanted - _MARGIN * math.sqrt(wanted * (1 - wanted) / count) * 16 / 15
    a, b = np.nonzero(near if half else np.triu(near, 1))
    order = np.argsort(-guess[a, b], kind="stable")
    root = list(range(len(ids)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for x, y in zip(a[order].tolist(), (b[order] + half).tolist()):
        if find(x) != find(y):
            both = np.concatenate([sets[x], sets[y]])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            if 100 * shared >= percent * (len(both) - shared):
                root[find(x)] = find(y)
                links.append((ids[x], ids[y]))
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": ends[:, 0], "b": ends[:, 1]})


def _links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links inside candidate components; ``members`` holds ``cluster`` and one document of each set."""
    parts = F.ceil(F.greatest(F.count("*") / _CHUNK_DOCS, F.sum("n_shingles") / _CHUNK_SHINGLES)).cast("int")
    sizes = members.groupBy(F.col("cluster").alias("_cluster")).agg(parts.alias("parts"))
    dealt = (members.join(sizes, F.col("cluster") == F.col("_cluster"))
             .withColumn("chunk", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
             .select("cluster", "set_id", "chunk", "parts", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")))
    # Few documents may be left, but their number grows with the corpus, so the join is never a broadcast.
    texts = docs.join(dealt.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    other = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (other.select("cluster", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two"),
                         "set_id", "chunk", "text")
            .groupBy("cluster", "one", "two").applyInArrow(lambda table: compare_chunks(table, size, percent), "a long, b long"))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                 percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more, over any number of steps.

    Returns, per row of ``docs``, ``doc_id``, ``text_key`` (hash of the text), ``n_shingles``,
    ``component_id`` (least id of the group) and ``kept`` (whether the row has that id). Texts without
    words, null ones included, are linked with nothing. Repeated rows are in one group and share a verdict.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "near_dedup")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(_sketches(texts, shingle_words, percent), "sketches")
    sets = stored(sketches.filter("n_shingles > 0").groupBy("set_id", "n_shingles")
                  .agg(F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_key", "bands")).alias("one"))
                  .select("set_id", "n_shingles", "least_id", "one.*"), "sets")
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    leaders = (banded.groupBy("band").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("_last"))
               .filter("leader != _last").select("band", "leader"))
    # A document and all leaders of its bands belong together. Linking them to the least of these leaders
    # says the same with few links, since documents of a large group have most leaders in common.
    led = (banded.join(leaders, "band").filter("set_id != leader").groupBy("set_id")
           .agg(F.min("leader").alias("b"), F.collect_set("leader").alias("leaders")))
    candidates = led.select(F.explode(F.concat(F.array("set_id"), "leaders")).alias("a"), "b").distinct()
    clusters = connected_components(candidates, f"{folder}/candidates")
    members = stored(sets.drop("bands").join(clusters.select(F.col("id").alias("set_id"), F.col("component").alias("cluster")),
                                             "set_id"), "members")
    links = stored(_links(texts, members, shingle_words, percent), "links")
    linked = connected_components(links, f"{folder}/groups")
    rooted = sets.join(linked, F.col("set_id") == F.col("id"), "left").select(
        "set_id", "least_id", F.coalesce("component", "set_id").alias("root"))
    least = rooted.groupBy(F.col("root").alias("_root")).agg(F.min("least_id").alias("component_id"))
    groups = stored(rooted.join(least, F.col("root") == F.col("_root")).select(F.col("set_id").alias("_set"), "component_id"), "groups_of_sets")
    alone = F.col("n_shingles") == 0
    return (sketches.join(groups, (F.col("set_id") == F.col("_set")) & ~alone, "left")
            .withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "text_key", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group, all columns kept; they may have any names.

    Texts without words, null ones included, all stay, as do rows that repeat a kept one.
    """
    kept = (group_copies(docs, id_col, text_col, **options).filter("kept")
            .select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")))
    rows = packed(docs, id=F.col(id_col), key=F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    return rows.join(kept, F.expr("id <=> kept_id and key = kept_key"), "left_semi").select("row.*")
