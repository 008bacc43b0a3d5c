"""Dropping lines that follow a template which recurs across documents.

Lines are sorted into leaves by their number of words and their leading words. Within a leaf, the
texts are counted that have a word at a position. Positions where a line's word is much rarer than
its commonest one are the variable fields of its template, as are words with digits; the other
words are fixed. A template is boilerplate if it recurs in enough texts for its fixed words, and
far more often than these words would meet by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsync.llm.text_batches import mix, range_hashes, text_slices, words
from viewsync.session import scratch_path

#: Words that choose the leaf, behind the number of words.
_DEPTH = 2
#: Templates with fewer fixed words than this must recur in proportionally more texts.
_FULL_WORDS = 6
#: Fewest fixed words of a template.
_LEAST_WORDS = 3
#: How many times as often as by chance a template must recur.
_ABOVE_CHANCE = 10
#: Least share of a template's texts that must differ in their other lines; versions of one text don't.
_DIFFERENT = 0.2
_STEP = np.uint64(0xD6E8FEB86659FD93)


def line_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lines with enough words without digits: text, number in the text, leaf, hash of the line, and its words.

    Words are 32-bit hashes, as one array and the offsets of the lines in it. Those with digits are 0.
    """
    starts, ends, _ = words(data, offsets)
    fields = range_hashes(data, starts, ends)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    fields = np.where(digits[ends] > digits[starts], 0, (fields >> np.uint64(32)) | np.uint64(1))
    breaks = np.flatnonzero(data == 10) + 1
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks]))
    first = np.searchsorted(starts, np.append(line_starts, len(data)))
    count = np.diff(first)
    texts = np.searchsorted(offsets, line_starts, "right") - 1
    behind = np.searchsorted(breaks, line_starts, "right")
    numbers = behind - np.searchsorted(breaks, offsets[texts], "right")
    fixed = np.concatenate([[0], np.cumsum(fields > 0)])
    full = fixed[first[1:]] - fixed[first[:-1]] >= _LEAST_WORDS
    place = np.arange(len(fields)) - np.repeat(first[:-1], count)  # of each word in its line
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(fields + place.astype(np.uint64) * _STEP), dtype=np.uint64)])
    kept = fields[np.repeat(full, count)].astype(np.uint32)
    texts, numbers, count, first = texts[full], numbers[full], count[full], first[:-1][full]
    leaf, line = (mix(count.astype(np.uint64) + (sums[first + n] - sums[first])) for n in (np.minimum(_DEPTH, count), count))
    return texts, numbers, leaf.view(np.int64), line.view(np.int64), kept, np.concatenate([[0], np.cumsum(count)])


def other_lines(owners: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """For each line the least hash among the other lines of its text, or 0; versions of a text mostly agree in it."""
    order = np.lexsort((lines, owners))
    kept = order[np.append(True, (np.diff(owners[order]) != 0) | (np.diff(lines[order]) != 0))] if len(order) else order
    own, first = np.unique(owners[kept], return_index=True)
    least, counts = lines[kept[first]], np.diff(np.append(first, len(kept)))
    second = np.where(counts > 1, lines[kept[np.minimum(first + 1, len(kept) - 1)]], 0) if len(kept) else least
    text = np.searchsorted(own, owners)
    return np.where(lines == least[text], second[text], least[text])


def find_templates(lines: DataFrame, min_texts: int) -> DataFrame:
    """The template of each distinct line: ``_line``, ``template``, ``fixed`` words and their ``chance``.

    ``lines`` has ``leaf``, ``line_key`` and ``words``. ``chance`` is how many lines would have the fixed
    words at their places if words were drawn by how often they occur.
    """
    distinct = lines.groupBy("leaf", "line_key").agg(F.first("words").alias("words"), F.count("*").alias("n"))
    words = distinct.select("leaf", "line_key", "n", F.posexplode("words").alias("pos", "word")).filter("word != 0")
    at_place = words.groupBy("leaf", "pos", "word").agg(F.sum("n").alias("here"))
    overall = at_place.groupBy(F.col("word").alias("_word")).agg(F.sum("here").alias("everywhere"))
    sizes = distinct.agg(F.sum("n").alias("n_lines"), F.sum(F.col("n") * F.size("words")).alias("n_words")).first()
    # Behind the leading words, a word that too few lines have in its place is never fixed, so it needs no rating.
    rated = at_place.filter((F.col("pos") < _DEPTH) | (F.col("here") >= min_texts)).join(overall, F.col("word") == F.col("_word")).select("leaf", "pos", "word", "here", "everywhere")
    found = (words.join(rated, ["leaf", "pos", "word"]).groupBy("leaf", "line_key")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "word", "here", "everywhere"))).alias("w")))
    most = F.array_max(F.transform(F.filter("w", lambda x: x.pos >= _DEPTH), lambda x: x.here))
    fixed = F.filter("w", lambda x: (x.pos < _DEPTH) | ((x.here >= min_texts) & (x.here * 2 >= F.col("most"))))
    share = F.aggregate("fixed_words", F.lit(0.0), lambda total, x: total + F.log(x.everywhere / float(sizes.n_words or 1)))
    return (found.withColumn("most", most).withColumn("fixed_words", fixed).select(
        F.col("line_key").alias("_line"), F.size("fixed_words").alias("fixed"),
        F.xxhash64("leaf", F.transform("fixed_words", lambda x: F.struct(x.pos, x.word))).alias("template"),
        (F.exp(share) * float(sizes.n_lines or 0)).alias("chance")).filter(F.col("fixed") >= _LEAST_WORDS))


def drop_template_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_texts: int = 5) -> DataFrame:
    """Remove the lines whose template recurs in at least ``min_texts`` different texts.

    Templates with few fixed words need more texts, and common words more than chance would bring together.

    Returns, per row of ``docs``, ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``, what is left. Exact copies
    of a text count once, and lines that mostly recur in versions of one text stay. Lines without a word stay.
    Null texts are empty and have no lines.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "line_templates")
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def parse(batches):
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column(1)):
                owners, numbers, leaves, lines, found, ends = line_words(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + owners)), pa.array(numbers, pa.int32()), pa.array(leaves),
                     pa.array(lines), pa.array(other_lines(owners, lines)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.view(np.int32)))],
                    ["text_key", "line", "leaf", "line_key", "others", "words"])

    (texts.select("text_key", "text").mapInArrow(parse, "text_key long, line int, leaf long, line_key long, others long, words array<int>")
     .write.parquet(f"{folder}/lines"))
    lines = spark.read.parquet(f"{folder}/lines")
    often = lines.groupBy(F.col("leaf").alias("_leaf")).agg(F.count("*").alias("n")).filter(F.col("n") >= min_texts)
    often.write.parquet(f"{folder}/often")
    lines.join(spark.read.parquet(f"{folder}/often"), F.col("leaf") == F.col("_leaf"), "left_semi").write.parquet(f"{folder}/shared")
    lines = spark.read.parquet(f"{folder}/shared").dropDuplicates(["text_key", "line"])
    find_templates(lines.dropDuplicates(["text_key", "line_key"]), min_texts).write.parquet(f"{folder}/templates")
    hits = lines.select("text_key", "line", "line_key", "others").join(
        spark.read.parquet(f"{folder}/templates"), F.col("line_key") == F.col("_line"))
    (hits.groupBy("template", "text_key").agg(F.collect_set("line").alias("lines"), F.max("fixed").alias("fixed"), F.max("chance").alias("chance"),
                                              F.min("others").alias("others")).write.parquet(f"{folder}/hits"))
    hits = spark.read.parquet(f"{folder}/hits")
    alike = hits.groupBy("template", "others").agg(F.count("*").alias("n"), F.max("fixed").alias("fixed"), F.max("chance").alias("chance"))
    recurring = alike.groupBy(F.col("template").alias("_template")).agg(
        F.sum("n").alias("n"), F.count("*").alias("different"), F.max("fixed").alias("fixed"), F.max("chance").alias("chance"))
    recurring = recurring.filter((F.col("different") >= F.greatest(F.lit(min_texts), F.col("n") * _DIFFERENT)) & (F.col("n") * F.col("fixed") >= min_texts * _FULL_WORDS)
                                 & (F.col("n") >= F.col("chance") * _ABOVE_CHANCE))
    recurring.select("_template").write.parquet(f"{folder}/recurring")
    (hits.join(spark.read.parquet(f"{folder}/recurring"), F.col("template") == F.col("_template"))
     .groupBy(F.col("text_key").alias("_key")).agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))
     .write.parquet(f"{folder}/dropped"))

    def cut(batches):
        for batch in batches:
            rows = []
            for text, dropped in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                parts, gone = text.split("\n") if text else [], set(dropped or ())
                rows.append((len(parts), len(gone), "\n".join(p for k, p in enumerate(parts) if k not in gone)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                                 ["doc_id", "n_lines", "n_dropped", "text"])

    joined = texts.join(spark.read.parquet(f"{folder}/dropped").hint("merge"), F.col("text_key") == F.col("_key"), "left")
    return joined.select("doc_id", "text", "lines").mapInArrow(
        cut, f"doc_id {kind}, n_lines long, n_dropped long, text string")
