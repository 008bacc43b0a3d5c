"""Connected components with alternating large-star / small-star rounds.

Each round is two aggregations and a join over the edge list, so no component
is ever gathered into one task; the number of rounds grows with the logarithm
of the component size (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014). Every round is written to the step store to cut lineage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsync.sources.sinks import StepStore


def _undirected(edges: DataFrame) -> DataFrame:
    return (edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .filter(F.col("a") != F.col("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (both.filter(F.col("b") > F.col("a")).join(low, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter(
        F.col("u") != F.col("v")).distinct()
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = oriented.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    hubs = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(hubs).filter(F.col("a") != F.col("b")).distinct()


def _signature(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"),
                    F.coalesce(F.sum(F.xxhash64("a", "b") % 1000000007), F.lit(0)).alias("h")).first()
    return int(row["n"]), int(row["h"])


def connected_components(nodes: DataFrame, edges: DataFrame, store: StepStore) -> DataFrame:
    """Label every node with the least node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``a`` and ``b`` of the same
    type. Returns ``(node, component)``.
    """
    current = store.get_or_put("cc-000", lambda: _undirected(edges).select("a", "b"))
    signature = _signature(current)
    for r in count(1):
        current = store.get_or_put(f"cc-{r:03d}", lambda c=current: _small_star(_large_star(c)))
        new_signature = _signature(current)
        if new_signature == signature:
            break
        signature = new_signature
    labels = current.groupBy("a").agg(F.min("b").alias("m"))
    return (nodes.select("node").distinct()
            .join(labels.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.least(F.coalesce("m", "node"), F.col("node")).alias("component")))
