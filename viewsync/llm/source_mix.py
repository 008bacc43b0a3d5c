"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected equally often: target size over source size. The
expected copies are summed along the source, one random offset is added, and a document is
emitted once for each whole number that the sum passes at it. Documents are laid out by size,
so each stretch of similar documents is taken at the same rate and the words taken stay
within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewsync.llm.packed_rows import packed
from viewsync.session import scratch_path


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Give each source its target size.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources in code-point order,
    null last, take ``weights`` in turn and divide ``share`` times the whole size by weight. No
    target exceeds ``most`` times its source; what is over goes to the others by weight. That
    is one water level for all: sources whose limit lies below ``level * weight`` take their
    limit, and the level follows from running sums over the sources ordered by limit per weight.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    limits = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(names) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    table = (sizes.withColumn("_weight", turn.cast("double"))
             .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
             .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
             .withColumn("_below", F.sum("_limit").over(limits) - F.col("_limit"))
             .withColumn("_open", F.sum("_weight").over(everything) - F.sum("_weight").over(limits) + F.col("_weight"))
             .withColumn("_level", (F.sum("source_size").over(everything) * share - F.col("_below")) / F.col("_open"))
             .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything)))
    target = F.when(F.col("_level").isNull(), F.col("_limit")).otherwise(
        F.least("_limit", F.col("_level") * F.col("_weight")))
    return table.select("source", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             seed: int = 7) -> DataFrame:
    """How often the mix takes each document; one row per row of ``docs``.

    Returns ``doc_id``, ``text_key`` (hash of the text), ``source``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (``size * copies``). The order along a
    source is total up to rows that repeat id and text, so reruns agree. Null texts have size 0;
    null is a source of its own; a source without words has target 0 and gives no copies.

    Positions come from a range partitioning that spreads a source over many tasks: each stretch
    knows its own positions, and a small table of stretches holds the offsets between them.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "source_mix")
    order = [F.col("source").asc_nulls_last(), F.col("size").desc(), F.col("doc_id"), F.col("text_key")]
    (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                 F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_place", F.monotonically_increasing_id())
     .withColumn("_stretch", F.spark_partition_id()).write.parquet(folder))
    rows = spark.read.parquet(folder)
    stretches = rows.groupBy("source", "_stretch").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_n"), F.sum("size").alias("_size"))
    along = Window.partitionBy("source").orderBy("_stretch")
    targets = source_targets(stretches.groupBy("source").agg(F.sum("_size").alias("source_size")),
                             weights, share, most)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    named = targets.select(F.col("source").alias("_name"), "source_size", "target", offset.alias("_offset"))
    starts = (stretches.withColumn("_before", F.sum("_n").over(along) - F.col("_n"))
              .join(named, F.col("source").eqNullSafe(F.col("_name")))
              .select("_name", F.col("_stretch").alias("_part"), "_first", "_before", "source_size",
                      "target", "_offset"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    place = F.col("_place") - F.col("_first") + F.col("_before")
    copies = F.floor(F.col("_offset") + rate * (place + 1)) - F.floor(F.col("_offset") + rate * place)
    return (rows.join(starts, F.expr("source <=> _name and _stretch = _part"))
            .withColumn("copies", copies)
            .select("doc_id", "text_key", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`plan_mix` takes it, all columns kept.

    Rows that repeat id and text are taken as often as the most taken of them. Columns may have any names.
    """
    plan = (plan_mix(docs, id_col, text_col, **options).filter("copies > 0")
            .groupBy(F.col("doc_id").alias("taken_id"), F.col("text_key").alias("taken_key"))
            .agg(F.max("copies").alias("copies")))
    rows = packed(docs, id=F.col(id_col), key=F.xxhash64(text_col))
    return (rows.join(plan, F.expr("id <=> taken_id and key = taken_key"))
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*"))
