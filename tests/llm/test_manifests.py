"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, odd_rows
from tidemark.llm.manifests import merkle_manifest

COLUMNS = ("doc_id", "source", "text")


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes, fanout):
    """Root and, per node, its siblings from the lowest level up."""
    proofs, groups = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for member in groups[i]:
                    proofs[member] += "".join(nodes[j] for j in run if j != i)
        groups = [[m for i in run for m in groups[i]] for run in runs]
        nodes = [h(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 16])
def test_roots_and_proofs(spark, fanout):
    rows = [*odd_rows(), *[(i, f"Text {i}", "hot") for i in range(100, 417)], (500, "Alone", "s9"), (501, "last", "é")]
    sources = defaultdict(list)
    for i, text, source in rows:
        sources[source].append((i, source, text))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    expected, subroots = [], []
    for source in order:
        leaves = sorted((i is not None, i or 0, leaf((i, s, t))) for i, s, t in sources[source])
        subroot, proofs = tree([x[2] for x in leaves], fanout)
        subroots.append(subroot)
        expected.append([(x[2], subroot, p) for x, p in zip(leaves, proofs)])
    root, above = tree(subroots, fanout)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["behind"])), "")
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    found = merkle_manifest(documents(spark, rows), COLUMNS, {"text": changed}, fanout=fanout).withColumn("proof", siblings).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == \
        sorted((a, b, root, p + over) for group, over in zip(expected, above) for a, b, p in group)
    texts = {i: t for i, t, _ in rows}
    for r in found:
        same = r.doc_id is None or r.doc_id % 5 or (texts[r.doc_id] or "").lower() == (texts[r.doc_id] or "")
        assert r.verified == bool(same) == (r.folded_root == root)


def test_small_tables(spark):
    one = merkle_manifest(documents(spark, [(1, "a", None)]), COLUMNS).collect()
    assert [(r.leaf, r.root, r.path, r.verified) for r in one] == [(leaf((1, None, "a")), leaf((1, None, "a")), [], True)]
    assert merkle_manifest(documents(spark, []), COLUMNS).count() == 0
