"""Rejecting documents by simple text statistics and by the perplexity of their words.

Perplexities come from the other documents of the corpus (see :mod:`viewsync.llm.word_model`). Documents
whose perplexity lies outside the band of their language are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsync.llm import word_model
from viewsync.llm.text_batches import mix, range_hashes, text_slices, words
from viewsync.session import scratch_path

def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_WHITE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text: words, characters in words, symbols, repeated lines, words in repeated 5-word windows."""
    starts, ends, first_word = words(data, offsets)
    n_words = np.diff(first_word)
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts, len(data))[1:]
    line_ends = line_ends - ((line_ends > line_starts) & (data[line_ends - 1] == 10))
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    text_of_line = np.searchsorted(offsets, line_starts, "right") - 1
    lines = np.unique(mix(range_hashes(data, line_starts, line_ends) + text_of_line.astype(np.uint64)),
                      return_index=True)[1]
    count = len(offsets) - 1
    dup_lines = np.bincount(text_of_line, minlength=count) - np.bincount(text_of_line[lines], minlength=count)

    covered = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= 5:
        hashes, windows = range_hashes(data, starts, ends), np.zeros(len(starts) - 4, np.uint64)
        for k in range(5):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(starts) - 4 + k]
        text_of_word = np.repeat(np.arange(count), n_words)
        inside = np.flatnonzero(text_of_word[:-4] == text_of_word[4:])
        found = inside[_repeated(mix(windows[inside] + text_of_word[inside].astype(np.uint64)))]
        covered[found] += 1
        covered[found + 5] -= 1
    return {
        "n_words": n_words,
        "word_chars": _per_text(((data & 0xC0) != 0x80) & ~_IS_WHITE[data], offsets),
        "n_symbols": _per_text(_IS_SYMBOL[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": _per_text(np.cumsum(covered)[:-1] > 0, first_word),
    }


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Standard deviations from the median to a quartile of a normal distribution.
_QUARTILE = 0.6745
#: Bytes of text whose words are held together.
_BLOCK_BYTES = 8 << 20


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``doc_id``, ``lang``, the counts of :func:`text_statistics` ``log_perplexity`` and ``chance``, its standard error."""
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "quality_rules")
    kinds = [docs.schema[c].dataType.simpleString() for c in (id_col, lang_col)]
    carried = ["doc_id", "lang", *_COUNTS]

    def run(batches):
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(2), _BLOCK_BYTES):
                found = text_statistics(data, offsets)
                for texts, block in word_model.blocks(data, offsets):
                    columns = [batch.column(c).take(pa.array(first + texts)) for c in (0, 1)]
                    columns += [pa.array(found[n][texts].astype(np.int64)) for n in _COUNTS]
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array([x], t) for x, t in zip(block, [pa.int64()] * 2 + [pa.binary()] * 3)),
                         pa.array([int(found["n_words"][texts].sum())]),
                         *(pa.ListArray.from_arrays([0, len(texts)], c) for c in columns)],
                        [*block_names, "n_block_words", *carried])

    block_names = [c.split()[0] for c in word_model.BLOCK.split(", ")]
    lists = ", ".join(f"{n} array<{k}>" for n, k in zip(carried, [*kinds, *["long"] * len(_COUNTS)]))
    (docs.select(id_col, lang_col, text_col).mapInArrow(run, f"{word_model.BLOCK}, n_block_words long, {lists}")
     .write.parquet(f"{folder}/blocks"))
    scored = word_model.score_blocks(spark.read.parquet(f"{folder}/blocks"), folder, carried)
    (scored.select(F.explode(F.arrays_zip(*carried, "surprise", "chance")).alias("row"))
     .select(*(F.col(f"row.{c}").alias(c) for c in carried), F.col("row.surprise").alias("log_perplexity"),
             F.col("row.chance").alias("chance"))
     .write.parquet(f"{folder}/scores"))
    return spark.read.parquet(f"{folder}/scores")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          below: float = 4.0, above: float = 2.0) -> DataFrame:
    """Apply the rules; one row per row of ``docs``.

    Returns ``doc_id``, the counts of :func:`text_statistics`, ``base_failed`` (under 10 words, or
    over 20 % of the words in repeated windows), ``log_perplexity`` and ``kept``. The band of a language
    is drawn around the median log perplexity of its texts that pass the base rules. Each side has its own
    spread, the standard deviation that its quartile stands for, joined with the standard error of the
    text's own mean. The band reaches ``below`` and ``above`` spreads: texts that share much with others score low
    without being junk, so the lower limit is the wider one. Null texts are empty; texts without
    words to judge have no perplexity, which rejects nothing. Null is a language of its own.
    """
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    rows = measure(docs, id_col, text_col, lang_col).withColumn("base_failed", failed)
    quartiles = F.percentile_approx(F.when(~failed, F.col("log_perplexity")), [0.25, 0.5, 0.75], 10_000)
    bands = rows.groupBy(F.col("lang").alias("_lang")).agg(quartiles.alias("q"))
    first, middle, last = (F.col("q")[k] for k in range(3))
    low = middle - F.hypot((middle - first) / _QUARTILE, F.col("chance")) * below
    high = middle + F.hypot((last - middle) / _QUARTILE, F.col("chance")) * above
    inside = F.coalesce(F.col("log_perplexity").between(low, high), F.lit(True))
    return (rows.join(bands, F.col("lang").eqNullSafe(F.col("_lang")))
            .select("doc_id", *_COUNTS, "base_failed", "log_perplexity", (~F.col("base_failed") & inside).alias("kept")))
