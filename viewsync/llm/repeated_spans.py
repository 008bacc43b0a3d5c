"""Removing long byte strings that occur more than once in a corpus, with suffix arrays.

A string of ``length`` bytes is found again by the least hash among its short substrings, its
mark, which every copy of it shares. Consecutive strings with one mark form a segment. Segments
whose mark is unique hold nothing repeated, and segments with equal content are repeated as a
whole. Only where segments share a mark but differ, or where one may repeat itself, are their strings
put in suffix order. There
the previous and next smaller positions tell whether a string has an earlier match of full length
(its longest previous factor), and the mirrored test tells whether it has a later one.

Marks with many different segments are dealt into chunks that are compared pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsync.llm.text_batches import range_hashes, text_slices
from viewsync.session import scratch_path

#: Different segments of one mark, and strings, that one comparison takes on average.
_CHUNK_SEGMENTS, _CHUNK_STRINGS = 512, 100_000


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values, from running minima to both sides of block borders."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Segments of all texts: text, start in the text, number of strings, mark, hash of the content, looped.

    A segment is looped if its mark may occur twice in it, as it must where a string repeats in its segment.
    """
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    # Short marks would meet in many unlike texts, and long ones cut texts into many segments.
    gram = max(1, length // 3)
    at = np.arange(len(data) - gram + 1)
    hashes, width = range_hashes(data, at, at + gram), length - gram + 1
    marks = window_minima(hashes, width)
    edge = np.full(width - 1, np.iinfo(np.uint64).max, np.uint64)
    chosen = np.flatnonzero(~window_minima(np.concatenate([edge, ~marks, edge]), width) == hashes)
    twins = np.flatnonzero(hashes[chosen[1:]] == hashes[chosen[:-1]])
    change = np.zeros(len(data) + 1, np.int64)
    long = np.diff(offsets) >= length
    change[offsets[:-1][long]] += 1
    change[offsets[1:][long] - length + 1] -= 1
    inside = np.cumsum(change)[:len(marks)] > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (marks[1:] != marks[:-1])
    starts = np.flatnonzero(new)
    stops = np.flatnonzero(inside & np.append(~inside[1:] | new[1:], True)) + 1
    texts = np.searchsorted(offsets, starts, "right") - 1
    looped = (np.searchsorted(chosen[twins + 1], stops + length - 1 - gram, "right")
              > np.searchsorted(chosen[twins], starts))
    return (texts, starts - offsets[texts], stops - starts, marks[starts],
            range_hashes(data, starts, stops + length - 1), looped)


def matched_strings(pieces: list[bytes], ranks: np.ndarray, length: int, keep_first: bool) -> list[np.ndarray]:
    """Per piece, which of its strings of ``length`` bytes also start elsewhere in the pieces.

    ``ranks`` orders the pieces by place in the corpus; with ``keep_first`` only earlier matches count.
    """
    counts = np.array([len(p) - length + 1 for p in pieces])
    strings = np.concatenate([np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(p, np.uint8), length)).view(f"S{length}").ravel() for p in pieces])
    order = np.argsort(strings, kind="stable")
    differ = np.zeros(len(order), np.int64)  # from the one before in suffix order, somewhere in the full length
    for at in range(1, len(order), 4096):
        differ[at:at + 4096] = strings[order[at:at + 4096]] != strings[order[at - 1:at + 4095][:len(order[at:at + 4096])]]
    group = np.cumsum(differ)
    begins = np.concatenate([[0], np.cumsum(counts)])
    place = np.argsort(np.argsort(np.repeat(ranks, counts), kind="stable"), kind="stable")[order]
    span = len(place) + 1

    def smaller_before(place: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Whether a smaller place stands before each one in its group; later groups lie lower, so none counts there."""
        level = place - group * span
        least = np.minimum.accumulate(level)
        return np.concatenate([[False], least[:-1] < level[1:]]) & np.concatenate([[False], group[1:] == group[:-1]])

    backwards = (group[-1] - group)[::-1]
    matched = smaller_before(place, group) | smaller_before(place[::-1], backwards)[::-1]
    if not keep_first:
        matched |= smaller_before(-place, group) | smaller_before(-place[::-1], backwards)[::-1]
    found = np.empty(len(matched), bool)
    found[order] = matched
    return [found[a:b] for a, b in zip(begins[:-1], begins[1:])]


def _segment_table(texts: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(2)):
                rows, starts, strings, marks, contents, looped = segments(data, offsets, length)
                owners = pa.array(first + rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owners), batch.column(1).take(owners), pa.array(starts), pa.array(strings),
                     pa.array(marks.view(np.int64)), pa.array(contents.view(np.int64)), pa.array(looped)],
                    ["doc_id", "text_key", "start", "strings", "mark", "content", "looped"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, text_key long, start long, strings long, mark long, content long, "
                                 "looped boolean")


def _partial_matches(texts: DataFrame, classes: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Strings that repeat between different segments of one mark, as runs ``doc_id, text_key, start, strings``."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    sizes = classes.groupBy(F.col("mark").alias("_mark")).agg(F.ceil(F.greatest(
        F.count("*") / _CHUNK_SEGMENTS, F.sum("strings") / _CHUNK_STRINGS)).cast("int").alias("parts"))
    total = classes.agg(F.greatest(F.count("*") / _CHUNK_SEGMENTS, F.sum("strings") / _CHUNK_STRINGS)).first()[0]
    shelves = int(total or 0) + 1  # marks that fit into one comparison share one with others
    alone = F.col("parts") > 1
    dealt = (classes.join(sizes, F.col("mark") == F.col("_mark"))
             .withColumn("chunk", F.pmod(F.xxhash64("content"), F.col("parts")).cast("int"))
             .withColumn("shelf", F.when(alone, F.col("mark")).otherwise(F.pmod("mark", F.lit(shelves))))
             .select(F.struct("shelf", "parts", "chunk", "start", "strings").alias("piece"),
                     F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
             .groupBy("_id", "_key").agg(F.collect_list("piece").alias("pieces")))
    found = texts.join(dealt, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    cut = (found.select("doc_id", "text_key", F.col("text").cast("binary").alias("text"), F.explode("pieces").alias("p"))
           .select("doc_id", "text_key", "p.*",
                   F.expr(f"substring(text, cast(p.start + 1 as int), cast(p.strings + {length - 1} as int))").alias("bytes")))
    others = F.when(alone, F.expr("filter(sequence(0, parts - 1), x -> x != chunk)")).otherwise(F.array(F.lit(0)))
    pairs = cut.withColumn("other", F.explode(others)).withColumn("one", F.least("chunk", "other")).withColumn(
        "two", F.greatest("chunk", "other") + alone.cast("int"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text_key", "ascending"), ("start", "ascending")])
        matched = matched_strings(table["bytes"].to_pylist(), np.arange(len(table)), length, keep_first)
        rows, starts, strings = [], [], []
        for row, (start, hits) in enumerate(zip(table["start"].to_pylist(), matched)):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hits, [0]])))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                rows.append(row)
                starts.append(start + a)
                strings.append(b - a)
        owners = table.select(["doc_id", "text_key"]).take(pa.array(rows, pa.int64()))
        return owners.append_column("start", pa.array(starts, pa.int64())).append_column("strings", pa.array(strings, pa.int64()))

    return (pairs.select("shelf", "one", "two", "doc_id", "text_key", "start", "bytes").groupBy("shelf", "one", "two")
            .applyInArrow(compare, f"doc_id {kind}, text_key long, start long, strings long"))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                keep_first: bool = False) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    Texts are taken as UTF-8; matches stay inside texts, may overlap and are judged on the input. With
    ``keep_first``, the first place of each string (by id, then text) stays. Returns, per row of ``docs``,
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes that are left. A cut
    can fall inside a character. Null texts are empty; texts under ``length`` bytes stay whole. Repeated
    rows are copies of each other, and with ``keep_first`` both keep what either keeps.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "repeated_spans")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(_segment_table(texts, length), "segments")
    marks = stored(rows.groupBy(F.col("mark").alias("_mark")).agg(
        F.count("*").alias("n"), ((F.min("content") != F.max("content")) | F.max("looped")).alias("mixed"))
        .filter("n > 1 or mixed").drop("n"), "marks")
    repeated = stored(rows.join(marks, F.col("mark") == F.col("_mark")).drop("_mark"), "repeated")
    classes = stored(repeated.groupBy("mark", "content", "strings", "mixed").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "start")).alias("first"))
        .select("mark", "content", "strings", "mixed", "copies", "first.*"), "classes")
    copied = classes.filter("copies > 1").select(
        F.col("content").alias("_content"), F.col("mark").alias("_mark"), F.struct("doc_id", "text_key", "start").alias("_first"))
    whole = repeated.join(copied, (F.col("mark") == F.col("_mark")) & (F.col("content") == F.col("_content")))
    if keep_first:
        whole = whole.filter(~F.struct("doc_id", "text_key", "start").eqNullSafe(F.col("_first")))
    partial = _partial_matches(texts, classes.filter("mixed"), length, keep_first)
    spans = stored(whole.select("doc_id", "text_key", "start", "strings").unionByName(partial), "spans")
    per_text = spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct("start", "strings")).alias("spans")).select(
        "_id", "_key", F.col("spans.start").alias("starts"), F.col("spans.strings").alias("strings"))
    joined = texts.join(per_text, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")

    def cut(batches):
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                change = np.zeros(len(data) + 1, np.int64)
                for row in range(first, last):
                    if batch.column(2)[row].is_valid:
                        starts, strings = (batch.column(c)[row].values.to_numpy() for c in (2, 3))
                        begin = offsets[row - first]
                        np.add.at(change, begin + starts, 1)
                        np.add.at(change, begin + starts + strings + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                fresh = gone.copy()
                fresh[1:] &= ~gone[:-1]
                edges = offsets[:-1][np.diff(offsets) > 0]
                fresh[edges] = gone[edges]
                removed, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, fresh))
                left = pa.Array.from_buffers(pa.large_binary(), last - first, [
                    None, pa.py_buffer((offsets - removed).astype(np.int64)), pa.py_buffer(data[~gone])]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *map(pa.array, map(np.diff, (offsets, removed, runs))), left],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "starts", "strings").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
