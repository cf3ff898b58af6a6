"""Secret scans. All credentials here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import string

from pyspark.sql import functions as F

from tests.llm.texts import documents, odd_rows, prose
from tidemark.llm.secrets import find_secrets, listed

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def spans_of(spark, texts):
    found = find_secrets(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), RANKS)
    return [r.listed for r in found.orderBy("doc_id").select(listed(F.col("spans")).alias("listed")).collect()]


def test_known_forms(spark):
    hexed = "0123456789abcdef" * 2
    texts = [f'é API-key: x, Api_Key = "{hexed}"', "password=short", "token : 'abc.DEF_ghi=jkl/mn'", "AKIA" + "Q7" * 7, "AKIA" + "Q7" * 6,
             "ab" * 7, "ab" * 8, "ſecret=0123.456.789.ab", None, ""]
    assert spans_of(spark, texts) == [
        f"assign:14:{len(texts[0]) - 1},hex:25:57", "", "assign:0:27", "access:0:18,random:0:18", "random:0:16", "", "hex:0:16", "", "", ""]


def test_random_strings_are_found_and_words_left(spark):
    rng = random.Random(7)
    alphabet = string.ascii_letters + string.digits
    secrets = ["".join(rng.choice(alphabet) for _ in range(rng.randint(24, 60))) for _ in range(200)]
    found = spans_of(spark, [f"{prose(i, 8)} {s}, {prose(i + 1, 5)}" for i, s in enumerate(secrets)])
    assert sum("random" in f for f in found) >= 196
    clean = ["Donaudampfschifffahrtsgesellschaft und Geschwindigkeitsbegrenzungen", "internationalization_of_applications", "einieerpfverkeit Einstschkeitieein eineeinkeitlichpf gepfzuchpfkeitbe.",
             "4929 1234 5678 9012 4929123456789012", "550e8400-e29b-41d4-a716-446655440000", "static.images.example.com/photographs/holidays",
             "SHA256 " + "9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B2B0B822CD15D6C15B0F00A08"]
    assert not any("random" in f for f in spans_of(spark, clean))


def test_very_long_and_odd_rows(spark):
    rows = [*odd_rows(), (90, "a" * 300_000, "s"), (91, "x9Q" * 100_000, "s")]
    found = {r.doc_id: r.spans for r in find_secrets(documents(spark, rows), RANKS).where("doc_id is not null").collect()}
    assert len(found) == len({i for i, _, _ in rows}) - 1
    assert [s.kind for s in found[90]] == ["hex"] and [(s.start, s.end, s.kind) for s in found[91]] == [(0, 300_000, "random")]
    assert find_secrets(documents(spark, []), RANKS).count() == 0


def test_patterns_equal_their_loose_forms():
    """Runs with a least length equal all runs of which the short ones are dropped."""
    rng = random.Random(3)
    text = "".join(rng.choice("AKIA9 f0x") for _ in range(50_000)) + "AKIAAKIA" * 5
    from tidemark.llm.secrets import ACCESS_KEY, HEX_RUN
    for strict, loose, least in ((ACCESS_KEY, "AKIA[A-Z0-9]+", 18), (HEX_RUN, "[0-9a-f]+", 16)):
        assert [m.span() for m in strict.finditer(text)] == [m.span() for m in re.finditer(loose, text) if len(m[0]) >= least]
