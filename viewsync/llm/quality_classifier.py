"""Quality scores learnt from preferences between documents.

In the Bradley-Terry model a good document beats a bad one with a probability that is logistic
in the difference of their scores. That holds for every pair if each document is good with a
probability logistic in its own score, so the weights come from all labelled documents, both kinds
weighing the same, and no pairs are formed. The score is linear in text features. The cut between
good and bad is a quantile of the scores: the share of bad documents among the labelled ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsync.llm.quality_rules import text_statistics
from viewsync.llm.text_batches import range_hashes, text_slices, words
from viewsync.session import scratch_path
from viewsync.sources.sinks import StepStore


def held_out(id_col: Column) -> Column:
    """Rows kept from training: those whose id has a CRC-32 that leaves one when divided by three."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 3 == 1, F.lit(False))


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers per text: shares of kinds of characters, words and lines; all zero if empty."""
    count = len(offsets) - 1
    stats = text_statistics(data, offsets)
    n_words = np.maximum(stats["n_words"], 1)
    n_bytes = np.maximum(np.diff(offsets), 1)
    text_of_byte = np.repeat(np.arange(count), np.diff(offsets))
    kinds = np.bincount(text_of_byte * 256 + data, minlength=count * 256).reshape(count, 256)
    signs = kinds[:, 33:65] / n_bytes[:, None]
    upper = kinds[:, 65:91].sum(1) / n_bytes
    brackets = kinds[:, [*range(91, 97), *range(123, 127)]].sum(1) / n_bytes
    starts, ends, first = words(data, offsets)
    hashes = range_hashes(data, starts, ends)
    again = np.zeros(len(starts), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    text_of_word = np.repeat(np.arange(count), stats["n_words"])
    stutter = np.bincount(text_of_word, again, minlength=count) / n_words
    shares = np.column_stack([
        signs, upper, brackets, kinds[:, 10] / n_bytes, stutter,
        stats["n_symbols"] / n_words, stats["n_repeat_words"] / n_words,
        stats["n_dup_lines"] / np.maximum(kinds[:, 10] + 1, 1)])
    length = np.log1p(stats["n_words"])
    table = np.column_stack([np.sqrt(shares), shares > 0.02, length, length**2 / 10, stats["word_chars"] / n_words / 10])
    table[stats["n_words"] == 0] = 0
    return table


@dataclass
class PreferenceModel:
    """``weights`` of the features, after they are brought to a common scale, and the ``cut`` in scores."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, table: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; one half lies at the cut."""
        return 1 / (1 + np.exp(-np.clip((table - self.center) / self.scale @ self.weights - self.cut, -50, 50)))


def _tables(batches):
    """The kind and the features of each batch's rows as arrays."""
    for batch in batches:
        if batch.num_rows:
            table = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield batch.column(0).to_numpy(zero_copy_only=False), table.reshape(batch.num_rows, -1)


def _total(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``measure(good, features)`` over all rows, of which each task sends one vector; None without rows."""

    def run(batches):
        parts = [measure(good, table) for good, table in _tables(batches)]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, 0)])], ["total"])

    parts = rows.select("good", "features").mapInArrow(run, "total array<double>").toPandas()["total"]
    return np.sum(np.stack(parts), 0) if len(parts) else None


def fit_preferences(rows: DataFrame, ridge: float = 1e-3) -> PreferenceModel:
    """Learn from all ``rows`` (``good``, ``features``) by Newton steps on the mean logistic loss.

    With rows of one kind only there are no preferences: all weights are zero and every score is one half.
    """
    sums = _total(rows, lambda good, table: np.concatenate([[len(good), good.sum()], table.sum(0), (table**2).sum(0)]))
    if sums is None:
        width = features(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
        return PreferenceModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    count, n_good = sums[:2]
    center, squares = np.split(sums[2:] / count, 2)
    scale, weights = np.maximum(np.sqrt(np.maximum(squares - center**2, 0)), 1e-6), np.zeros(len(center) + 1)
    if n_good in (0, count):
        return PreferenceModel(center, scale, weights[:-1], 0.0)

    def slope_and_curve(good, table):
        scaled = np.column_stack([(table - center) / scale, np.ones(len(table))])
        side, share = np.where(good, 1, -1), np.where(good, 0.5 / n_good, 0.5 / (count - n_good))
        lost = 1 / (1 + np.exp(np.clip(side * (scaled @ weights), -50, 50)))
        curve = (scaled * (share * lost * (1 - lost))[:, None]).T @ scaled
        return np.concatenate([-(side * share * lost) @ scaled, curve.ravel()])

    for _ in range(25):
        slope, curve = np.split(_total(rows, slope_and_curve), [len(weights)])
        move = np.linalg.solve(curve.reshape(len(weights), -1) + ridge * np.eye(len(weights)), slope + ridge * weights)
        weights = weights - move
        if np.abs(move).max() < 1e-6:
            break
    weights = weights[:-1]

    def scores(batches):
        for _, table in _tables(batches):
            yield pa.RecordBatch.from_arrays([pa.array((table - center) / scale @ weights)], ["score"])

    bad = 1 - n_good / count
    around = (rows.select("good", "features").mapInArrow(scores, "score double")
              .agg(F.percentile_approx("score", [float(bad), float(min(bad + 1 / count, 1))], 1_000_000)).first()[0])
    return PreferenceModel(center, scale, weights, float(np.mean(around)))


def _feature_rows(batches):
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(2)):
            rows = features(data, offsets).astype(np.float32)
            ends = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(first, last - first) for c in (0, 1)),
                 pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], ["id", "text_hash", "features"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> PreferenceModel:
    """Fit on every labelled document that is not held out.

    Rows without an id or a label don't count. An id with several labels takes the lowest, one with several texts
    that of the least hash. Features are stored once under the checkpoint folder, and each step of the fit reads them.
    """
    known = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
             .groupBy(F.col(id_col).alias("id")).agg((F.min(label_col) > 0).alias("good")))
    texts = docs.filter(F.col(id_col).isNotNull() & ~held_out(F.col(id_col))).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = (texts.mapInArrow(_feature_rows, f"id {kind}, text_hash long, features array<float>").join(known, "id")
            .groupBy("id").agg(F.min(F.struct("text_hash", "good", "features")).alias("one")).select("one.good", "one.features"))
    return fit_preferences(StepStore(docs.sparkSession, scratch_path(docs.sparkSession, "quality")).put("features", rows))


def score(docs: DataFrame, model: PreferenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` (higher is better), ``predicted`` (1 from one half).

    One row per row of ``docs``; null and empty texts get the score of a text without any feature.
    """

    def run(batches):
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(model.score(features(data, offsets)))],
                    ["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def keep_good(docs: DataFrame, model: PreferenceModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model doesn't reject, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(at)):
                yield batch.slice(first, last - first).filter(pa.array(model.score(features(data, offsets)) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
