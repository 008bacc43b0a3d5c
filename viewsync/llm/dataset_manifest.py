"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows are the leaves, in a tree for each group (such as a language); the roots of the groups are the
leaves of one more tree. Every ``fanout`` consecutive nodes become a parent. Conditional aggregates
spread the children of a parent into columns: hashing all columns gives the parent, and the columns
without a child's own one are its siblings. With its siblings on every level, a row proves that it
belongs to the dataset without the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsync.operators.pairing import rank_within
from viewsync.session import scratch_path

#: Most nodes that one aggregation spreads into columns; these hold several levels of a narrow tree.
_SLOTS = 16
_NONE = "''"
_PROOF = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (hex) of a row: each value as ``<bytes>:<value>``, or ``-`` if it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings in ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level.left, node, level.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) of all siblings in ``proof``, from the lowest level up."""
    return F.sha2(F.aggregate(proof, F.lit(""), lambda text, level: F.concat(text, level.left, level.right)), 256)


def _joined(nodes: list[str]) -> str:
    return f"concat({', '.join(f'coalesce({n}, {_NONE})' for n in nodes)})" if nodes else _NONE


def _levels(fanout: int) -> int:
    levels = 1
    while fanout ** (levels + 1) <= _SLOTS:
        levels += 1
    return levels


def _hash_blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row per ``fanout ** levels`` consecutive nodes: the slots of every level and the node they end in.

    ``nodes`` has ``tree``, ``pos`` (from 0), ``size`` (nodes of the tree on this level), ``node`` and ``row``.
    """
    levels = _levels(fanout)
    slots = fanout ** levels
    spread = ["max(size) AS size_0"]
    for k in range(slots):
        spread += [f"max(CASE WHEN pos % {slots} = {k} THEN node END) AS n0_{k}",
                   f"first(CASE WHEN pos % {slots} = {k} THEN row END, true) AS row_{k}"]
    blocks = nodes.groupBy("tree", F.floor(F.col("pos") / slots).alias("block")).agg(*map(F.expr, spread))
    for level in range(1, levels + 1):
        below, parents = level - 1, []
        for k in range(fanout ** (levels - level)):
            children = [f"n{below}_{k * fanout + i}" for i in range(fanout)]
            parents.append(f"CASE WHEN size_{below} = 1 THEN {children[0]} WHEN {children[0]} IS NOT NULL "
                           f"THEN sha2({_joined(children)}, 256) END AS n{level}_{k}")
        blocks = blocks.selectExpr("*", f"ceil(size_{below} / {fanout}) AS size_{level}", *parents)
    return blocks.withColumnsRenamed({f"n{levels}_0": "node", f"size_{levels}": "size"})


def _slot_proof(slot: int, fanout: int) -> str:
    """The siblings of a slot on the levels of its block; a level of one node has none to fold."""
    steps = []
    for level in range(_levels(fanout)):
        own = slot // fanout ** level
        first = own - own % fanout
        left = _joined([f"n{level}_{k}" for k in range(first, own)])
        right = _joined([f"n{level}_{k}" for k in range(own + 1, first + fanout)])
        steps.append(f"CASE WHEN size_{level} > 1 THEN struct({left} AS left, {right} AS right) END")
    return f"filter(array({', '.join(steps)}), step -> step IS NOT NULL)"


def _climb(leaves: DataFrame, fanout: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every pass over trees of ``leaves``, lowest first, and the root ``node`` of each ``tree``."""
    spark = leaves.sparkSession
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, stored = leaves, []
    while not stored or largest > 1:
        path = f"{folder}/blocks-{len(stored)}"
        _hash_blocks(nodes, fanout).write.parquet(path)
        stored.append(spark.read.parquet(path))
        nodes = stored[-1].select("tree", F.col("block").alias("pos"), "size", "node",
                                  F.lit(None).cast("struct<none:int>").alias("row"))
        largest = -(-largest // fanout ** _levels(fanout))
    return stored, nodes.select("tree", "node")


def _descend(stored: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """Every leaf's ``node``, ``row`` and ``proof``, from the lowest level up.

    ``above`` has, per ``tree``, the ``proof`` of its root and what its leaves take over as ``top``.
    """
    slots = range(fanout ** _levels(fanout))
    above = above.select("tree", F.lit(0).cast("long").alias("block"), F.col("proof").alias("above"), "top")
    for blocks in reversed(stored):
        kids = [f"CASE WHEN n0_{k} IS NOT NULL THEN struct({k} AS slot, n0_{k} AS node, row_{k} AS row, "
                f"concat({_slot_proof(k, fanout)}, above) AS proof) END" for k in slots]
        spread = blocks.join(above, ["tree", "block"]).selectExpr(
            "tree", "block", "top", f"explode(filter(array({', '.join(kids)}), kid -> kid IS NOT NULL)) AS kid")
        above = spread.select("tree", (F.col("block") * len(slots) + F.col("kid.slot")).alias("block"),
                              F.col("kid.proof").alias("above"), "top")
    return spread.select("tree", "top", "kid.node", "kid.row", "kid.proof")


def build_manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang",
                   carried: dict[str, Column] | None = None, fanout: int = 2) -> DataFrame:
    """The Merkle tree over the values of ``columns`` in every row of ``docs``.

    Returns, per row, ``doc_id``, ``leaf`` (the digest of the row), ``subroot`` (of its group), ``root`` and
    ``proof``, its siblings on every level up to the root. Rows are ordered by id within their group and groups
    by name, nulls first; repeated rows are leaves of their own. ``carried`` names expressions over ``docs``
    that are returned as further columns. An empty table gives an empty manifest.
    """
    if fanout < 2:
        raise ValueError("a parent needs at least two children")
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "manifest")
    carried = carried or {}
    rows = docs.select(F.col(group_col).alias("name"), F.col(id_col).alias("id"),
                       row_digest(*[F.col(c) for c in columns]).alias("node"),
                       F.struct(F.col(id_col).alias("doc_id"), *[c.alias(n) for n, c in carried.items()]).alias("row"))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(rows, "rows")
    groups = stored(rank_within(rows.groupBy("name").agg(F.count("*").alias("size")), [], [F.col("name")], "tree"), "groups")
    ranked = rank_within(rows, ["name"], [F.col("id"), F.col("node")], "number").alias("r")
    leaves = stored(ranked.join(groups.alias("g"), F.col("r.name").eqNullSafe(F.col("g.name"))).select(
        "g.tree", (F.col("number") - 1).alias("pos"), "g.size", "node", "row"), "leaves")
    blocks, subroots = _climb(leaves, fanout, f"{folder}/row-trees")

    tops = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("pos"),
                           F.lit(groups.count()).alias("size"), "node",
                           F.struct(F.col("tree").alias("of"), F.col("node").alias("subroot")).alias("row"))
    top_blocks, root = _climb(tops, fanout, f"{folder}/group-tree")
    start = root.select("tree", F.array().cast(_PROOF).alias("proof"), F.struct(F.col("node").alias("root")).alias("top"))
    tops = _descend(top_blocks, start, fanout).select(
        F.col("row.of").alias("tree"), "proof", F.struct("row.subroot", "top.root").alias("top"))
    return _descend(blocks, stored(tops, "tops"), fanout).select(
        "row.doc_id", F.col("node").alias("leaf"), "top.subroot", "top.root", "proof",
        *[F.col(f"row.{n}") for n in carried])
