"""The corpus pipeline on a small invented corpus, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import prose

STEMS = {"xa": "ra me lo tin sak ve dor un pel ish", "xb": "schu ber gen ung zei kor lich pfa ein tes"}


def corpus():
    """Good texts in two languages, shouted junk, a foreign text, near copies, and rows without text."""
    good = [(i, prose(i, 120, STEMS[lang]), lang, f"s{i % 3}") for i in range(300) for lang in [("xa", "xb")[i % 2]]]
    junk = [(i, " | ".join(prose(i, 120).upper().split()), "xa", "s0") for i in range(300, 500)]
    copies = [(500 + i, f"{prose(i, 120, STEMS[('xa', 'xb')[i % 2]])} end", "xa", "s1") for i in range(20)]
    foreign = [(600, " ".join(["すべての人間は", "生まれながらにして"] * 20), None, "s2")]
    return good + junk + copies + foreign, [(601, None, None, None), (602, "", "xa", "s1")]


def test_stages(spark, tmp_path):
    rows, empty = corpus()
    table = spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows + empty],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int(not 300 <= r[0] < 500), 0) for r in rows], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    documents, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, documents, str(tmp_path)).write.parquet(f"{tmp_path}/stage{number}")
        documents = spark.read.parquet(f"{tmp_path}/stage{number}")
        kept.append({r.doc_id for r in documents.select("doc_id").collect()})
        if number < len(corpus_pipeline.STAGES) - 1:
            assert documents.columns == table.columns
    good, languages, single, mixed, encoded = kept
    clean = set(range(300))
    assert clean <= good and not good & set(range(300, 500))
    assert clean <= languages and not languages & {600, 601, 602}
    assert single == clean                     # each near copy goes, its original stays
    assert mixed <= single and encoded == mixed and len(mixed) > 150
    texts = {r[0]: r[1] for r in rows}
    assert all(r.text == texts[r.doc_id] for r in documents.collect())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == documents.count()
