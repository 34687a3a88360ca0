"""Manifests against trees built row by row, on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from geocount.llm import merkle_manifest
from geocount.llm.merkle_manifest import build_manifest, fold_proof, leaf_digest, siblings


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root, and for every leaf its siblings as one text."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            start = i - i % fanout
            proofs[leaf] += "".join(n for k, n in enumerate(nodes[start : start + fanout], start) if k != i)
            at[leaf] = i // fanout
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def _expected(rows: list[tuple], fanout: int) -> set[tuple]:
    groups: dict = {}
    for doc, source, text in rows:
        groups.setdefault(source, []).append((doc is not None, doc or 0, _leaf(doc, text), doc))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([x[2] for x in sorted(groups[s])], fanout) for s in names}
    root, upper = _tree([trees[s][0] for s in names], fanout)
    return {
        (x[3], x[2], trees[s][0], root, proof + upper[names.index(s)])
        for s in names
        for x, proof in zip(sorted(groups[s]), trees[s][1])
    }


@pytest.mark.parametrize("fanout,sizes", [(2, [1, 2, 3, 4, 5, 9, 77]), (3, [40, 28, 1]), (16, [300, 17, 16, 1]), (2, [1])])
def test_proofs_match_trees_built_by_hand(spark, fanout, sizes):
    rows = [(1000 * s + i, f"s{s}" if s else None, f"text é {i}") for s, n in enumerate(sizes) for i in range(n)]
    rows += [(None, "odd", None), (1, "odd", ""), (1, "odd", "again"), (2, "Ödd", "x" * 100_000)] if len(sizes) > 1 else []
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, leaf string").repartition(5)
    found = build_manifest(docs, leaf_digest(F.col("doc_id"), F.col("text")), keep=[F.col("text")], fanout=fanout)
    found = found.withColumns({"siblings": siblings(F.col("proof")), "folded": fold_proof(F.col("leaf"), F.col("proof"))}).collect()
    assert len(found) == len(rows)
    assert {(r.id, r.leaf, r.subroot, r.root, r.siblings) for r in found} == _expected(rows, fanout)
    assert all(r.folded == r.root and r.leaf == _leaf(r.id, r.kept.text) for r in found)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame([(i, "s", "text") for i in range(20)], "doc_id long, source string, text string")
    found = build_manifest(docs, leaf_digest(F.col("doc_id"), F.col("text")))
    assert found.where(fold_proof(leaf_digest(F.col("id"), F.lit("Text")), F.col("proof")) == F.col("root")).count() == 0


def test_no_rows_have_no_manifest(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert build_manifest(docs, leaf_digest(F.col("text"))).count() == 0


def test_stored_blocks_hold_leaves_without_their_proofs(spark, monkeypatch):
    """Proofs take many times the space of the leaves."""
    tables, write = {}, merkle_manifest.stored
    monkeypatch.setattr(merkle_manifest, "stored", lambda df, name: (tables.setdefault(name, df.schema.simpleString()), write(df, name))[1])
    docs = spark.createDataFrame([(i, "s", "text") for i in range(20)], "doc_id long, source string, text string")
    assert build_manifest(docs, leaf_digest(F.col("doc_id"))).where(F.size("proof") == 2).count() == 20
    assert "leaf" in tables["blocks"] and "proof" not in tables["blocks"]
