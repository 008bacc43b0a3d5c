"""Exact deduplication over an extendible-hash index kept on shared storage.

Every distinct text becomes one index entry under a 64-bit key. The directory maps the
leading bits of a key to a bucket; it doubles while some bucket holds more entries than
fit, and buckets that did not need the extra bits stay shared between slots. Every text is
led to its bucket by the directory. Texts whose keys collide are chained under the key and told
apart by comparing the whole texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsync.llm.packed_rows import packed
from viewsync.session import scratch_path

#: Runs of white space that differ from the single space they are replaced by.
_SPACES = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACES, " ")


def _slot(key: Column, depth: int) -> Column:
    """The leading ``depth`` bits of a key."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory(entries: DataFrame, bucket_size: int) -> tuple[DataFrame, int]:
    """Map slots of the directory to buckets; returns ``(slot, bucket, bits)`` and the depth.

    ``bits`` is the bucket's own depth: a bucket takes as few leading bits as keep it
    within ``bucket_size`` entries, though at the last level it holds any number, and its name is those bits after a leading one.
    """
    depth = max(0, math.ceil(math.log2(max(1, entries.count()) / bucket_size)))
    while depth < 60:
        slots = entries.groupBy(_slot(F.col("key"), depth).alias("slot")).agg(F.count("*").alias("n"))
        if slots.filter(F.col("n") > bucket_size).isEmpty():
            break
        depth += 1
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits"))
    prefix = F.expr(f"shiftrightunsigned(slot, {depth} - bits)")
    filled = (levels.groupBy(prefix.alias("prefix"), "bits").agg(F.sum("n").alias("n"))
              .filter((F.col("n") <= bucket_size) | (F.col("bits") == depth)).select("prefix", "bits"))
    fits = levels.withColumn("prefix", prefix).join(filled, ["prefix", "bits"])
    return (fits.groupBy("slot").agg(F.min("bits").alias("bits"))
            .withColumn("bucket", F.expr(f"shiftleft(1L, bits) + shiftrightunsigned(slot, {depth} - bits)"))
            .select("slot", "bucket", "bits")), depth


@dataclass
class Index:
    """``entries``, one for each distinct text, and the directory (``slots`` and ``depth``) that leads to their buckets."""

    entries: DataFrame
    slots: DataFrame
    depth: int

    def find_bucket(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``bucket`` that the directory names for their ``key``."""
        return _find_bucket(rows, self.slots, self.depth)


def _find_bucket(rows: DataFrame, slots: DataFrame, depth: int) -> DataFrame:
    # The stored directory has a known size: Spark sends it to all tasks while it is small, and sorts both sides beyond.
    return rows.withColumn("slot", _slot(F.col("key"), depth)).join(slots.select("slot", "bucket"), "slot").drop("slot")


def build_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                bucket_size: int = 4096) -> Index:
    """Write the index of ``docs`` under ``folder`` and return it.

    The directory is laid out from the keys alone. It then leads every text to its bucket, where texts of one key
    are compared in whole. Entries are ``bucket``, ``key``, ``sha`` (SHA-256 of the normalised text), ``keep_id`` (least
    id that has the text) and ``group_size``. Copies are combined before they are shuffled, so a text that a
    third of all rows share costs no more than others.
    """
    spark = docs.sparkSession
    text = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text")).withColumn("key", F.xxhash64("text"))
    text.select("key").distinct().write.parquet(f"{folder}/keys")
    slots, depth = directory(spark.read.parquet(f"{folder}/keys"), bucket_size)
    slots.write.parquet(f"{folder}/directory")
    slots = spark.read.parquet(f"{folder}/directory")
    chained = _find_bucket(text, slots, depth).groupBy("bucket", "key", "text").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    (chained.select("bucket", "key", F.sha2(F.col("text").cast("binary"), 256).alias("sha"), "keep_id", "group_size")
     .write.parquet(f"{folder}/entries"))
    return Index(spark.read.parquet(f"{folder}/entries"), slots, depth)


def _keyed(rows: DataFrame) -> DataFrame:
    """``rows`` with the key and the SHA-256 of their ``text`` in its place."""
    return (rows.withColumn("key", F.xxhash64("text")).withColumn("sha", F.sha2(F.col("text").cast("binary"), 256))
            .drop("text"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Null texts
    equal empty ones. A null id is only kept where no row of the group has an id. Rows that
    repeat the id and text of the kept row are all marked as kept, since nothing tells them
    apart; :func:`drop_copies` leaves one of them. An empty table gives an empty result.
    """
    index = build_index(docs, scratch_path(docs.sparkSession, "exact_dedup"), id_col, text_col)
    text = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    return index.find_bucket(_keyed(text)).join(index.entries, ["bucket", "key", "sha"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the least id, all columns kept.

    Null texts equal empty ones, and one of several equal rows stays. Columns may have any names.
    """
    index = build_index(docs, scratch_path(docs.sparkSession, "exact_dedup"), id_col, text_col)
    rows = _keyed(packed(docs, id=F.col(id_col), text=normalised(F.col(text_col))))
    # The hash of the id spreads the rows of a frequent text, and leaves rows that repeat one document together.
    place = ["bucket", "key", "sha", "id_hash"]
    kept = index.entries.withColumn("id_hash", F.xxhash64("keep_id"))
    return (index.find_bucket(rows).withColumn("id_hash", F.xxhash64("id")).join(kept, place)
            .filter(F.col("id").eqNullSafe(F.col("keep_id"))).dropDuplicates(place).select("row.*"))
