"""Fill-in-the-middle examples against plain slicing."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents, odd_rows, prose
from tidemark.llm import infilling
from tidemark.llm.infilling import fill_in_middle, gather_parts, restore_order, scatter_parts


def example(doc_id, text):
    """Form, part sizes and output of one text, by slicing it."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    text = text or ""
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_and_restored_texts(spark):
    rows = [*odd_rows(), (40, "holds <M> itself", "s0"), (41, "<<P", "s0"), (42, "é", "s0"), (43, "<P>", "s1")]
    rows += [(i, "ñ<S é漢🙂 >M> " * (i % 7) + prose(i, i % 5), "s0") for i in range(100, 400)]
    found = restore_order(fill_in_middle(documents(spark, rows))).collect()
    assert sorted(((r.doc_id or 0, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found), key=repr) == \
        sorted(((i or 0, *example(i, t)) for i, t, _ in rows), key=repr)
    assert sorted((r.doc_id or 0, r.n, r.restored) for r in found) == sorted((i or 0, len(t or ""), t or "") for i, t, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert restore_order(fill_in_middle(documents(spark, []))).count() == 0


@pytest.mark.parametrize("window", [1, 3, 50])
def test_any_window_moves_the_same_bytes(monkeypatch, window):
    monkeypatch.setattr(infilling, "WINDOW", window)
    texts = ["", "añb", "<", "", "漢字🙂<S", "plain <P> text", "x"]
    forms = np.array(["plain", "psm", "spm", "plain", "spm", "plain", "psm"])
    cuts = np.array([(0, 0), (1, 2), (0, 1), (0, 0), (2, 2), (3, 5), (1, 1)])
    column = pa.array(["skipped", *texts])[1:]
    outputs = scatter_parts(column, forms, cuts, np.array([len(t) for t in texts]))
    assert outputs.to_pylist() == ["", "<P>a<S>b<M>ñ", "<S><P><M><", "", "<S>🙂<S<P>漢字<M>", "plain <P> text", "<P>x<S><M>"]
    assert gather_parts(outputs, forms).to_pylist() == texts
