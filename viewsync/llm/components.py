"""Connected components of links between 64-bit ids, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Label every id in ``links`` (``a``, ``b``) with the least id that it is linked to over any way.

    Returns ``id`` and ``component``. Each round, an id joins its least neighbour, and what that one joins,
    if that is lower. Links are then drawn between what was joined, so few are left after a round or two; the
    least id of a component never joins another. A round reads and writes tables under ``folder`` only, so no
    lineage builds up and joins with much linked ids can be split. Rounds end when no link is left.
    """
    spark = links.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def drawn(table: DataFrame) -> DataFrame:
        return table.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    left, labels, number = stored(drawn(links), "links-0"), None, 0
    while labels is None or not left.isEmpty():
        number += 1
        ends = left.select(F.col("a").alias("id"), F.col("b").alias("near")).unionByName(
            left.select(F.col("b").alias("id"), F.col("a").alias("near")))
        least = stored(ends.groupBy("id").agg(F.min("near").alias("near")).select("id", F.least("id", "near").alias("to")),
                       f"least-{number}")
        further = least.select(F.col("id").alias("to"), F.col("to").alias("component"))
        joined = stored(least.join(further, "to").select("id", "component"), f"joined-{number}")
        of_a, of_b = (joined.select(F.col("id").alias(end), F.col("component").alias(f"new_{end}")) for end in "ab")
        left = stored(drawn(left.join(of_a, "a").join(of_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))),
                      f"links-{number}")
        if labels is None:
            labels = joined
        else:
            moved = joined.select(F.col("id").alias("component"), F.col("component").alias("new"))
            labels = stored(labels.join(moved, "component", "left").select("id", F.coalesce("new", "component").alias("component")),
                            f"labels-{number}")
    return labels
