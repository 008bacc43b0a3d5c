"""The manifest equals a Merkle tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from viewsync.llm.dataset_manifest import build_manifest, fold_proof, proof_digest

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, tree string, node int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def proofs(nodes, fanout):
    """The root over ``nodes`` and, for each, its siblings from the lowest level up."""
    found, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for start in runs:
            for k in range(start, min(start + fanout, len(nodes))):
                for leaf in owners[k]:
                    found[leaf] += nodes[start:k] + nodes[k + 1:start + fanout]
        owners = [sum(owners[s:s + fanout], []) for s in runs]
        nodes = [sha(*nodes[s:s + fanout]) for s in runs]
    return nodes[0], found


@pytest.mark.parametrize("fanout", [2, 3, 20])
def test_manifest_equals_plain_tree(spark, fanout):
    sizes = {None: 1, "de": 37, "en": 2, "": 3, "é": 20, "fr": 17}
    rows, number = [], 0
    for lang, size in sizes.items():
        for k in range(size):
            number += 7
            rows.append((number % 101, lang, [None, "", "äöü", "x" * k][k % 4], "clash", 1))
    rows += [rows[5], rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = build_manifest(docs, COLUMNS, carried={"size": F.lit(3)}, fanout=fanout)
    got = sorted(map(tuple, manifest.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("p"),
        fold_proof(F.col("leaf"), F.col("proof")), "size").collect()))

    subroots, want = [], []
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    for lang in groups:
        group = sorted((r[0], digest(r[:3])) for r in rows if r[1] == lang)
        subroot, found = proofs([leaf for _, leaf in group], fanout)
        subroots.append(subroot)
        want += [(doc, leaf, len(subroots) - 1, siblings) for (doc, leaf), siblings in zip(group, found)]
    root, above = proofs(subroots, fanout)
    assert got == sorted((doc, leaf, subroots[g], root, sha(*siblings, *above[g]), root, 3)
                         for doc, leaf, g, siblings in want)


def test_empty_table_and_single_row(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA), COLUMNS).collect() == []
    row = build_manifest(spark.createDataFrame([(1, None, None, "", 1)], SCHEMA), COLUMNS).first()
    assert row.leaf == row.subroot == row.root == digest((1, None, None)) and row.proof == []
