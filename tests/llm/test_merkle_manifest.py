"""Manifest proofs against trees built in plain Python, on rows made up here."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from slotwise.llm import merkle_manifest


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the digests of its proof."""
    proofs: list[list[str]] = [[] for _ in nodes]
    owners = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k in range(len(nodes)):
            if k ^ 1 < len(nodes):
                for leaf in owners[k]:
                    proofs[leaf].append(nodes[k ^ 1])
        nodes = [_hash(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
        owners = [sum(owners[k : k + 2], []) for k in range(0, len(owners), 2)]
    return nodes[0], proofs


def _expected(rows: list[tuple]) -> set[tuple]:
    groups: dict = {}
    for key, lang, leaf in sorted(rows, key=lambda r: (r[0], r[2])):
        groups.setdefault(lang, []).append((key, leaf))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_tree([leaf for _, leaf in groups[lang]]) for lang in names]
    root, tops = _tree([subroot for subroot, _ in trees])
    return {
        (key, leaf, subroot, root, _hash(*path, *top))
        for lang, (subroot, paths), top in zip(names, trees, tops) for (key, leaf), path in zip(groups[lang], paths)
    }


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 1}, {"en": 700, None: 65, "é": 64, "z": 1, "": 3, "de": 128}, {f"l{k}": 1 + k % 3 for k in range(70)}])
def test_proofs_equal_plain_trees(spark, sizes):
    rows, key = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            key = (key * 7 + 13) % 100_003
            rows.append((key, lang, _hash(str(key))))
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(5).withColumn("rank", F.lit("x")).withColumn("root", F.lit(1))
    proofs = merkle_manifest.prove_rows(leaves)
    proofs = proofs.withColumn("folded", merkle_manifest.folded_root(F.col("leaf"), F.col("proof")))
    found = proofs.select("doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("proof")), "folded").collect()
    assert {tuple(r)[:5] for r in found} == _expected(rows) and len(found) == len(rows)
    assert all(r.folded == r.root for r in found)


def test_odd_rows(spark):
    long = "é" * 300_000
    rows = [(1, None, None), (2, "en", ""), (2, "en", ""), (3, "en", long), (None, "en", "no key"), (4, "12:x", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    leaves = docs.withColumn("leaf", merkle_manifest.row_digest([F.col("doc_id"), F.col("lang"), F.col("text")]))
    proofs = merkle_manifest.prove_rows(leaves)
    found = proofs.withColumn("folded", merkle_manifest.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows) and len({r.root for r in found}) == 1 and all(r.folded == r.root for r in found)
    assert {r.leaf for r in found if r.doc_id == 3} == {_hash("1:3", "2:en", f"600000:{long}")}
    assert {r.leaf for r in found if r.doc_id == 1} == {_hash("1:1", "-", "-")}
    # A changed row no longer leads to the root.
    assert all(r.root != _fold("0" * 64, r.proof) for r in found)
    assert merkle_manifest.prove_rows(leaves.limit(0)).count() == 0


def _fold(node: str, proof) -> str:
    for step in proof:
        node = _hash(*step.siblings[: step.position], node, *step.siblings[step.position :])
    return node
