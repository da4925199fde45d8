"""Merkle proofs against a plain construction of the same trees."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ratewise.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digest(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def null_first(value):
    return (value is not None, value.encode() if isinstance(value, str) else value or 0)


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and per node all siblings on the way to it."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    rows = sorted(rows, key=lambda r: (null_first(r[1]), null_first(r[0]), digest(*r)))
    trees = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    below = [tree([digest(*r) for r in t]) for t in trees]
    root, above = tree([subroot for subroot, _ in below])
    return sorted((str(r[0]), digest(*r), subroot, root, sha("".join(proof + up)))
                  for t, (subroot, proofs), up in zip(trees, below, above) for r, proof in zip(t, proofs))


def proofs_of(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").repartition(3)
    leaves = docs.withColumn("leaf", manifest.row_digest(*(F.col(c) for c in ("doc_id", "lang", "text"))))
    # A column with a name that the operator uses itself is carried along like any other.
    return manifest.with_proofs(leaves.withColumn("size", F.lit("kept")), "lang", "doc_id")


@pytest.mark.parametrize("rows", [
    [],
    [(5, None, None)],
    [(i, None, f"text {i}") for i in range(9)],
    [(i, "en", f"text {i}") for i in range(1100)] + [(i, None, "") for i in range(65)] + [(7, "ü", "Ünï ☃")]
    + [(3, "de", "twice"), (3, "de", "twice"), (3, "de", "other"), (None, "de", None), (None, "de", "no id")],
    [(i, f"group {i % 70}", "x") for i in range(150)],
], ids=["empty", "one", "one tree", "odd rows", "many trees"])
def test_proofs_equal_a_plain_tree(spark, rows):
    found = proofs_of(spark, rows).select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root",
        F.sha2(manifest.siblings(F.col("path")), 256))
    assert sorted(map(tuple, found.collect())) == (expected(rows) if rows else [])


def test_only_changed_rows_fail(spark):
    rows = [(i, "en" if i % 3 else "de", f"text {i}") for i in range(600)]
    found = proofs_of(spark, rows).withColumn(
        "now", F.when(F.col("doc_id") == 77, manifest.row_digest(F.lit("forged"))).otherwise(F.col("leaf")))
    broken = found.where(manifest.folded(F.col("now"), F.col("path")) != F.col("root"))
    assert [r.doc_id for r in broken.select("doc_id").collect()] == [77]
    assert found.select("size").distinct().collect()[0][0] == "kept"
